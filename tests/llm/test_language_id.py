import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, desc, lit, when

from scoreloom.llm.language_id import (
    LanguageIdentifier,
    LanguageSettings,
    compute_kernel,
    ngram_presence,
)
from scoreloom.llm.queries import predicted_languages, read_table
from scoreloom.llm.samples import is_held_out
from tests.helpers import assert_same_rows, get_query_plan
from tests.llm import corpus


@pytest.fixture(scope="module")
def identifier(spark):
    languages = ["aa"] * 300 + ["bb"] * 20 + ["cc"] * 5
    texts = [
        corpus.prose(seed, 5 + seed % 70, language)
        for seed, language in enumerate(languages)
    ]
    return LanguageIdentifier.fit(
        corpus.make_documents_df(spark, texts, lang=languages),
        LanguageSettings(60, n_landmarks=12),
    )


def test_predicts_languages_of_held_out_documents(spark, corpus_dir):
    rows = (
        predicted_languages(spark, corpus_dir)
        .toArrow()
        .join(corpus.read_table(corpus_dir), "doc_id")
        .to_pandas()
    )
    held_out_rows = rows[rows.held_out].dropna(subset="lang")
    assert (
        held_out_rows.lang_pred == held_out_rows.lang
    ).mean() >= 0.97 and rows.score.between(0, 1).all()
    assert (rows.lang_pred == "und").tolist() == [
        not any(map(str.isalpha, text)) for text in rows.text.fillna("")
    ]


def test_held_out_labels_do_not_affect_predictions(spark, odd_corpus_dir, tmp_path):
    relabelled_lang = when(is_held_out(4), "zz").otherwise(col("lang"))
    docs = (
        read_table(spark, odd_corpus_dir, "documents")
        .withColumn("lang", relabelled_lang)
        .orderBy(desc("doc_id"))
    )
    relabelled_dir = corpus.write_tables(tmp_path, documents=docs.toArrow())
    assert_same_rows(
        predicted_languages(spark, relabelled_dir),
        predicted_languages(spark, odd_corpus_dir),
    )


def test_kernel_counts_shared_ngrams_of_all_lengths():
    def extract_ngrams(text: str) -> set[bytes]:
        padded = f"    {text}    ".encode()
        return {
            padded[i : i + size]
            for size in range(1, 5)
            for i in range(len(padded) - size + 1)
        }

    texts = ["kalo mitu kalo", "mitu ran", "zsé ółw"]
    presence = ngram_presence(pa.array(texts))
    ngram_sets = list(map(extract_ngrams, texts))
    expected = [
        [len(a & b) / np.sqrt(len(a) * len(b)) for b in ngram_sets] for a in ngram_sets
    ]
    assert compute_kernel(presence, np.packbits(presence, axis=1)) == pytest.approx(
        np.array(expected), abs=0.03
    )


def test_matches_exact_kernel_ridge_regression_when_all_texts_are_landmarks(spark):
    languages = ["aa", "bb", "cc"] * 8
    texts = [
        corpus.prose(seed, 3 + seed, language)
        for seed, language in enumerate(languages)
    ]
    config = LanguageSettings(n_landmarks=18, ridge=0.01)
    train_df = corpus.make_documents_df(spark, texts[:18], lang=languages[:18])
    predictions = (
        LanguageIdentifier.fit(train_df, config)
        .predict(corpus.make_documents_df(spark, texts))
        .orderBy("doc_id")
        .collect()
    )

    presence = ngram_presence(pa.array(texts)).astype(float)
    unit_vectors = presence / np.linalg.norm(presence, axis=1, keepdims=True)
    similarities = unit_vectors @ unit_vectors[:18].T
    scores = similarities @ np.linalg.solve(
        similarities[:18] + 0.01 * 18 * np.eye(18), np.tile(np.eye(3), (6, 1))
    )
    assert [row.score for row in predictions] == pytest.approx(
        scores.max(axis=1).clip(0, 1), abs=1e-4
    )
    assert [row.lang_pred for row in predictions] == [
        languages[i] for i in scores.argmax(axis=1)
    ]


def test_learns_rare_language_and_scores_full_text(spark, identifier):
    texts = [
        corpus.prose(900, 8, "cc").upper(),
        corpus.prose(901, 3) + "1 " * 50_000 + corpus.prose(902, 500, "bb"),
    ]
    predictions = (
        identifier.predict(
            corpus.make_documents_df(spark, [*texts, "日本語の文章です"])
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row.lang_pred for row in predictions[:2]] == ["cc", "bb"]
    assert predictions[2].score < 0.2 < predictions[0].score


def test_handles_edge_case_rows_and_empty_training_set(spark, identifier):
    docs = corpus.make_edge_case_df(spark, "score", "label")
    predictions_df = identifier.predict(docs)
    assert predictions_df.columns == [
        "doc_id",
        "text",
        "label",
        "a.b",
        "lang_pred",
        "score",
    ]
    assert predictions_df.count() == docs.count() and "Exchange" not in get_query_plan(
        predictions_df
    )
    empty_model = LanguageIdentifier.fit(
        docs.withColumn("lang", lit(None).cast("string"))
    )
    assert {
        (row.lang_pred, row.score) for row in empty_model.predict(docs).collect()
    } == {("und", 0)}
