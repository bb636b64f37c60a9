import math
import random
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from scoreloom.llm.language_model import (
    LanguageModel,
    LanguageModelSettings,
    compute_token_keys,
)
from scoreloom.llm.log_bilinear import END_SYMBOL, LogBilinear, get_context_symbols
from scoreloom.llm.queries import language_model_scores
from tests.helpers import assert_same_rows, to_pandas
from tests.llm import corpus

SMALL_MODEL_SETTINGS = LanguageModelSettings(
    n_classes=16, n_members=8, n_broadcast=60, shard_tokens=2_000, n_waves=2
)


def make_random_model(n_classes: int, n_members: int) -> LogBilinear:
    rng = np.random.default_rng(0)
    return LogBilinear(
        *(
            rng.normal(0, 0.5, param.shape)
            for param in LogBilinear.untrained(n_classes, n_members, 4, 0)
        )
    )


def test_counts_are_exact_and_model_beats_unigram_baseline_on_held_out_texts(
    spark, corpus_dir
):
    rows = corpus.read_table(corpus_dir).to_pylist()
    tokens = {
        row["doc_id"]: [*corpus.split_words(row["text"], lower=True), None]
        for row in rows
    }
    held_out = {doc_id for doc_id in tokens if zlib.crc32(b"%d" % doc_id) % 7 == 2}
    counts = Counter(
        token for doc_id in tokens.keys() - held_out for token in tokens[doc_id]
    )

    result = to_pandas(language_model_scores(spark, corpus_dir))
    assert sorted(result.doc_id) == sorted(tokens)
    for row in result.itertuples():
        token_counts = [counts[token] for token in tokens[row.doc_id]]
        assert row[2:6] == (
            row.doc_id in held_out,
            len(token_counts),
            np.count_nonzero(token_counts),
            counts.total(),
        )
        assert row.base_score == pytest.approx(
            np.log10(np.add(token_counts, 1) / (counts.total() + len(counts) + 1)).sum()
        )
    assert (result.score < 0).all() and np.isfinite(result.score).all()
    assert (
        result.score[result.held_out].sum() > result.base_score[result.held_out].sum()
    )


def test_probabilities_sum_to_one_in_every_context():
    unigram = np.random.default_rng(1).dirichlet(np.ones(9)).reshape(3, 3)
    prev2, prev1, symbols = np.indices((9, 9, 9)).reshape(3, -1)
    log_probs, first_member_log_probs = (
        make_random_model(3, 3)
        .normalized(unigram)
        .log_probabilities(prev2, prev1, symbols)
    )
    assert first_member_log_probs == pytest.approx(log_probs[::3].repeat(3))
    assert np.exp(log_probs).reshape(81, 9).sum(axis=1) == pytest.approx(1, abs=1e-5)


def test_contrastive_loss_gradients_match_finite_differences():
    rng = np.random.default_rng(2)
    model = make_random_model(2, 3)
    context = rng.integers(0, 6, (8, 2))
    target = rng.integers(0, 6, 8)
    noise_classes = rng.integers(0, 2, (2, 3))
    noise_members = target[:, None] // 3 * 3 + rng.integers(0, 3, (8, 2))

    def compute_loss() -> float:
        scores = (
            model.inputs[context].reshape(8, -1) @ model.positions @ model.outputs.T
            + model.bias
        )
        total = 0.0
        for positives, noise in (
            (6 + target // 3, 6 + noise_classes.repeat(4, axis=0)),
            (target, noise_members),
        ):
            logits = scores - math.log(noise.shape[1])
            total += np.logaddexp(0, -logits[np.arange(8), positives]).sum()
            total += np.logaddexp(0, np.take_along_axis(logits, noise, axis=1)).sum()
        return total

    grads = model.gradients(context, target, noise_classes, noise_members, (2, 3))
    dense_grads = [0 * param for param in model]
    row_indices = grads.read, slice(None), grads.scored, grads.scored
    for dense_grad, indices, values in zip(
        dense_grads,
        row_indices,
        (grads.inputs, grads.positions, grads.outputs, grads.bias),
    ):
        np.add.at(dense_grad, indices, values)
    for param, grad in zip(model, dense_grads):
        for index in np.ndindex(param.shape):
            loss_before = compute_loss()
            param[index] += 1e-7
            assert (compute_loss() - loss_before) / 1e-7 == pytest.approx(
                grad[index], abs=1e-4
            )


def test_context_does_not_cross_document_boundaries():
    prev2, prev1 = get_context_symbols(
        np.array([5, 6, 7, END_SYMBOL, 8, END_SYMBOL, END_SYMBOL])
    )
    assert (prev2.tolist(), prev1.tolist()) == (
        [END_SYMBOL, END_SYMBOL, 5, 6, END_SYMBOL, END_SYMBOL, END_SYMBOL],
        [END_SYMBOL, 5, 6, 7, END_SYMBOL, 8, END_SYMBOL],
    )


def test_document_score_matches_per_token_softmax_reference(spark):
    train_texts = [corpus.prose(seed) for seed in range(80)]
    model = LanguageModel.fit(
        corpus.make_documents_df(spark, train_texts), SMALL_MODEL_SETTINGS
    )
    text = corpus.prose(99, 60) + " unheard of"
    counts = Counter(
        token
        for train_text in train_texts
        for token in [*corpus.split_words(train_text), None]
    )
    tokens = [*corpus.split_words(text), None]
    symbols = (
        compute_token_keys(pa.array([text]), SMALL_MODEL_SETTINGS)[0]
        % SMALL_MODEL_SETTINGS.n_symbols
    )

    def softmax(vectors: np.ndarray) -> np.ndarray:
        weights = np.exp(
            vectors.astype(float)
            @ (model.network.far[prev2] + model.network.near[prev1])
        )
        return weights / weights.sum()

    expected = 0.0
    for token, symbol, prev1, prev2 in zip(
        tokens, symbols, [END_SYMBOL, *symbols], [END_SYMBOL, END_SYMBOL, *symbols]
    ):
        class_id, member_id = divmod(symbol, SMALL_MODEL_SETTINGS.n_members)
        token_share = (
            (counts[token] + 1) / model.symbol_mass[symbol] if counts[token] else 1
        )
        member_prob = softmax(model.network.members[class_id])[
            member_id if counts[token] else 0
        ]
        expected += math.log10(
            softmax(model.network.classes)[class_id] * member_prob * token_share
        )
    assert (
        model.symbol_mass.sum()
        == counts.total() + len(counts) + SMALL_MODEL_SETTINGS.n_classes
    )
    assert model.score(
        corpus.make_documents_df(spark, [text])
    ).first().score == pytest.approx(expected)


def test_training_stays_finite_on_a_shard_of_one_rare_word():
    unigram = np.random.default_rng(0).dirichlet(np.ones(4_096)).reshape(64, 64)
    model = LogBilinear.untrained(64, 64, 16, 0).trained(
        np.full(60_000, 77), unigram, 0.1, [0]
    )
    log_probs, _ = model.normalized(unigram).log_probabilities(
        *np.array([[77, 77], [77, 5], [77, 900]])
    )
    assert np.isfinite(log_probs).all() and log_probs[0] > -1


def test_word_order_is_learned(spark):
    def make_cyclic_words(start: int) -> list[str]:
        return [f"w{(start + 3 * step) % 20}" for step in range(200)]

    model = LanguageModel.fit(
        corpus.make_documents_df(
            spark, [" ".join(make_cyclic_words(start)) for start in range(200)]
        )
    )
    texts = [
        " ".join(make_cyclic_words(1)),
        " ".join(random.Random(0).sample(make_cyclic_words(1), 200)),
    ]
    in_order, shuffled = (
        model.score(corpus.make_documents_df(spark, texts)).orderBy("doc_id").collect()
    )
    assert in_order.base_score == pytest.approx(shuffled.base_score)
    assert (
        in_order.score > in_order.base_score / 2
        and shuffled.score < shuffled.base_score
    )


def test_scores_are_independent_of_partitioning_and_broadcast_size(spark, as_if_large):
    docs = corpus.make_documents_df(spark, [corpus.prose(seed) for seed in range(80)])
    input_df = (
        corpus.make_edge_case_df(spark, "row", "score")
        .select("doc_id", "text", "row")
        .unionByName(docs, True)
    )
    baseline_df = LanguageModel.fit(docs.coalesce(1), SMALL_MODEL_SETTINGS).score(
        input_df
    )
    repartitioned_df = LanguageModel.fit(
        docs.repartition(5), replace(SMALL_MODEL_SETTINGS, n_broadcast=10**6)
    ).score(input_df.repartition(3))
    assert baseline_df.count() == input_df.count()
    assert_same_rows(baseline_df, repartitioned_df)
