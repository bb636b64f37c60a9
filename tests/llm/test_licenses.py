"""Tests for license detection. The notices here are synthetic test data and do not license anything."""

import itertools
import random
import re

import pytest

from scoreloom.llm.license_templates import NOTICE_TEMPLATES, Template
from scoreloom.llm.licenses import WORD_PATTERN, LicenseIndex
from scoreloom.llm.queries import license_findings
from scoreloom.llm.queries_sql import LICENSE_PHRASE_PLACES
from scoreloom.sources.stored import VersionedFolder
from tests.helpers import assert_same_rows, get_query_plan
from tests.llm import corpus


def assert_base_matches_sql(spark, data_dir: str) -> None:
    result_df = license_findings(spark, data_dir)
    expected = corpus.run_sql(data_dir, LICENSE_PHRASE_PLACES)
    assert not re.search("Python|Pandas|Arrow|RDD", get_query_plan(result_df))
    rows = result_df.toArrow()
    assert_same_rows(rows.select(expected.column_names), expected)
    for row in rows.to_pylist():
        assert (
            set(row["base_labels"].split(",")) - {""} <= set(row["labels"].split(","))
            and 0 <= row["score"] <= 1
        )


def get_license_scores(spark, texts: list[str], *templates) -> list[dict[str, float]]:
    docs = corpus.make_documents_df(spark, texts)
    rows = LicenseIndex.fit(docs, *templates).scan(docs).orderBy("doc_id").collect()
    return [{match.label: match.score for match in row.matches} for row in rows]


def test_phrase_positions_match_sql(spark, corpus_dir):
    assert_base_matches_sql(spark, corpus_dir)


def test_phrase_positions_match_sql_on_random_phrase_fragments(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        "cc",
        "BY",
        "general public",
        "License",
        "all",
        "rights reserved",
        "é",
        "rights",
    ]
    texts = [
        rng.choice(" -_\n").join(rng.choices(fragments, k=rng.randrange(12)))
        for _ in range(400)
    ]
    assert_base_matches_sql(
        spark,
        corpus.write_tables(
            tmp_path, documents=corpus.documents([*texts, "cc by " * 9_000])
        ),
    )


def test_detects_every_notice_embedded_in_long_text(spark):
    texts = [
        f"{corpus.prose(0, 300)} {notice.wording} {corpus.prose(1, 9)}"
        for notice in NOTICE_TEMPLATES
    ]
    *notice_scores, no_notice_scores = get_license_scores(
        spark, [*texts, corpus.prose(2) + " mit apache version public license"]
    )
    assert [
        scores[notice.label] for notice, scores in zip(NOTICE_TEMPLATES, notice_scores)
    ] == [1] * len(NOTICE_TEMPLATES) and no_notice_scores == {}


def test_restrictive_license_is_not_misclassified_as_permissive(spark):
    names = [
        "Attribution 4.0",
        "Attribution-NonCommercial 4.0",
        "Attribution-NonCommercial-ShareAlike",
    ]
    scores = get_license_scores(
        spark,
        [
            *(f"under a Creative Commons {name} License" for name in names),
            "CC BY-NC-SA",
            "CC BY-NC",
        ],
    )
    abbreviation_labels = [{"cc-by", "cc-by-nc-sa"}, {"cc-by", "cc-by-nc"}]
    assert list(map(set, scores)) == [
        {"cc-by"},
        {"cc-by-nc"},
        {"cc-by-nc-sa"},
        *abbreviation_labels,
    ]


def test_saved_index_matches_brute_force_search(spark, tmp_path):
    def iter_expected_matches(words: list[str]):
        def occurs_near(phrase: list[str], position: int, tolerance: int) -> bool:
            return any(
                words[start : start + len(phrase)] == phrase
                for start in range(
                    max(position - tolerance, 0), position + tolerance + 1
                )
            )

        for start, (template_id, template) in itertools.product(
            range(len(words)), enumerate(index.templates)
        ):
            parts = [
                re.findall(WORD_PATTERN, part)
                for part in re.split(r"[][]", template.wording.lower())
            ]
            positions = list(
                itertools.accumulate(map(len, parts), initial=start - len(parts[0]))
            )
            has_phrases = all(
                occurs_near(parts[n], positions[n], 3 * (n > 1))
                for n in range(1, len(parts), 2)
            )
            if has_phrases and not any(
                occurs_near([word], positions[2], 0) for word in template.not_before
            ):
                template_words = list(enumerate(itertools.chain(*parts), positions[0]))
                matched_weight = sum(
                    index.idf[word]
                    for position, word in template_words
                    if occurs_near([word], position, 3)
                )
                if (
                    score := matched_weight
                    / sum(index.idf[word] for _, word in template_words)
                ) >= index.min_score:
                    yield start, template_id, template.label, pytest.approx(score)

    rng = random.Random(0)
    notices = (
        " ".join(notice.wording for notice in rng.sample(NOTICE_TEMPLATES, 3)).split()
        for _ in range(80)
    )
    docs = corpus.make_documents_df(
        spark,
        [" ".join(word for word in notice if rng.random() < 0.9) for notice in notices],
    )
    index = LicenseIndex.fit(docs)
    store = VersionedFolder(spark, str(tmp_path))
    index.save(store)
    assert LicenseIndex.load(store) == index
    for row in LicenseIndex.load(store).scan(docs).collect():
        assert list(map(tuple, row.matches)) == list(
            iter_expected_matches(re.findall(WORD_PATTERN, row.text.lower()))
        )


def test_key_phrases_are_required_and_other_words_only_affect_score(spark):
    texts = [
        "Licensed under the Apache License, Version 2.0",
        "Apache License (see below) Version 2.0",
        "Licensed under the Apache License, Version 1.1",
        "Apache License " + "far " * 9 + "2.0",
    ]
    exact, shifted, other_version, distant_phrases = get_license_scores(spark, texts)
    assert (
        exact == {"apache-2.0": 1}
        and 0.3 < shifted["apache-2.0"] < 1
        and other_version == distant_phrases == {}
    )


def test_custom_templates_are_idf_weighted_and_validated(spark):
    texts = ["common own terms", "own terms scarce", *["common"] * 20]
    common_word_scores, rare_word_scores, *_ = get_license_scores(
        spark, texts, [Template("own", "common [own terms] scarce")]
    )
    assert common_word_scores["own"] < rare_word_scores["own"] < 1
    with pytest.raises(ValueError, match="key phrase"):
        get_license_scores(spark, texts, [Template("own", "no brackets")])


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    docs = corpus.make_edge_case_df(spark, "matches", "word")
    result_df = LicenseIndex.fit(docs).scan(docs)
    assert result_df.columns == [
        "doc_id",
        "text",
        "word",
        "a.b",
        "n_words",
        "matches",
    ] and "Exchange" not in get_query_plan(result_df)
    assert sorted(len(row.matches) for row in result_df.collect()) == [0] * (
        docs.count() - 1
    ) + [4]
