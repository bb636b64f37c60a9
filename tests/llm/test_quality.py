from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from scoreloom.llm import quality_ranking as ranking
from scoreloom.llm.quality_rules import Condition, DecisionList, RuleSettings
from scoreloom.llm.queries import quality_scores, read_table, rule_verdicts
from scoreloom.llm.queries_sql import TEXT_COUNTS
from scoreloom.llm.samples import is_held_out, sample_labels
from tests.helpers import assert_same_rows, get_query_plan, to_pandas
from tests.llm import corpus


def test_counts_match_sql_and_predictions_match_labels(spark, corpus_dir):
    predictions = rule_verdicts(spark, corpus_dir).toArrow()
    expected = corpus.run_sql(corpus_dir, TEXT_COUNTS)
    assert_same_rows(predictions.select(expected.column_names), expected)
    rows = predictions.join(
        corpus.read_table(corpus_dir, "labels").drop_null(), "doc_id", join_type="inner"
    ).to_pandas()
    assert not rows.kept[rows.base_failed].any()
    assert (rows.kept == rows.quality)[~rows.base_failed].mean() >= 0.95


def test_counts_and_predictions_match_python_reference(spark, odd_corpus_dir):
    docs, labels = (
        read_table(spark, odd_corpus_dir, name) for name in ("documents", "labels")
    )
    model = DecisionList.fit(docs, labels)
    for row in model.apply(docs).collect():
        words, text = corpus.split_words(row.text), row.text or ""
        lines = [line for line in text.split("\n") if corpus.split_words(line)]
        ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
        ngram_counts = Counter(ngrams)
        repeated_positions = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
        counts = (
            len(words),
            len(b"".join(words).decode()),
            sum(map(text.count, "#*$%&|<>")),
        )
        assert (row.n_words, row.word_chars, row.n_symbols) == counts
        assert (row.n_dup_lines, row.n_repeat_words) == (
            len(lines) - len(set(lines)),
            len(repeated_positions),
        )
        rejected = any(
            all((row[name] > threshold) == above for name, above, threshold in rule)
            for rule in model.rules
        )
        assert row.kept == (
            len(words) >= 10
            and 5 * len(repeated_positions) <= len(words)
            and not rejected
        )


def test_logs_warning_when_rule_or_step_limit_is_reached(caplog):
    x = np.random.default_rng(0).random((2, 500))
    DecisionList.learn(
        {"x": x[0], "y": x[1]}, (x > 0.8).any(axis=0), RuleSettings(max_rules=1)
    )
    ranking.fit_strengths(
        x.T, np.arange(500).reshape(-1, 2), ranking.RankingSettings(max_steps=1)
    )
    assert "reached max_rules" in caplog.text and "still improving" in caplog.text


def test_ranking_loss_matches_newtons_method():
    rng = np.random.default_rng(2)
    settings = ranking.RankingSettings()
    features = rng.normal(size=(80, 6))
    pairs = np.array(
        [
            sorted(pair, key=lambda row: -features[row, 0])
            for pair in rng.integers(0, 80, (400, 2))
        ]
    )
    differences = features[pairs[:, 0]] - features[pairs[:, 1]]
    newton_weights = np.zeros(6)

    def compute_loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, -differences @ weights).mean()
            + settings.penalty * weights @ weights / 2
        )

    for _ in range(30):
        misrank_prob = 1 / (1 + np.exp(differences @ newton_weights))
        hessian = differences.T * (
            misrank_prob * (1 - misrank_prob)
        ) @ differences / len(pairs) + settings.penalty * np.eye(6)
        newton_weights -= np.linalg.solve(
            hessian,
            settings.penalty * newton_weights - misrank_prob @ differences / len(pairs),
        )
    assert compute_loss(
        ranking.fit_strengths(features, pairs, settings)
    ) == pytest.approx(compute_loss(newton_weights), abs=settings.tolerance)


def test_threshold_minimizes_misclassifications(spark):
    df = spark.range(200).selectExpr(
        "id AS doc_id", "id / 10 AS strength", "int(id + hash(id) % 40 > 60) AS quality"
    )
    quality = to_pandas(df, "doc_id").quality
    predicted = to_pandas(
        ranking.threshold_by_quantile(df, labels=df), "doc_id"
    ).predicted
    assert (predicted != quality).sum() == min(
        ((quality.index >= threshold) != quality).sum() for threshold in range(200)
    )


def test_rules_generalize_to_unseen_and_very_long_texts(spark, odd_corpus_dir):
    model = DecisionList.fit(
        *(read_table(spark, odd_corpus_dir, name) for name in ("documents", "labels"))
    )
    clean_texts = [
        corpus.prose(seed, n_words)
        for seed, n_words in enumerate([40, 200, 30_000], 500)
    ]
    predictions = model.apply(
        corpus.make_documents_df(
            spark, [*clean_texts, *map(corpus.junk, range(600, 606))], kept=[0] * 9
        )
    )
    assert [row.kept for row in predictions.orderBy("doc_id").collect()] == [
        True
    ] * 3 + [False] * 6
    assert "Exchange" not in get_query_plan(predictions)


def test_ground_truth_rules_are_recovered_from_noisy_labels():
    rng = np.random.default_rng(0)
    x, y, z, noise = rng.random((4, 6_000))
    is_bad = ((x > 0.6) & (y <= 0.4) | (z > 0.9)) ^ (rng.random(6_000) < 0.03)
    model = DecisionList.learn({"x": x, "y": y, "z": z, "noise": noise}, is_bad)
    rounded_rules = {
        frozenset((name, above, round(threshold, 1)) for name, above, threshold in rule)
        for rule in model.rules
    }
    assert rounded_rules == {
        frozenset({("x", True, 0.6), ("y", False, 0.4)}),
        frozenset({("z", True, 0.9)}),
    }


@pytest.mark.parametrize("labels", [[], [True] * 9, [False] * 9, [True, False] * 9])
def test_uninformative_labels_produce_no_rules(labels):
    assert (
        DecisionList.learn({"x": np.ones(len(labels))}, np.array(labels, bool)).rules
        == ()
    )


def test_rejected_by_reports_first_matching_rule(spark):
    specific_rule = (Condition("n_words", True, 5), Condition("n_symbols", False, 0))
    general_rule = (Condition("n_words", True, 3),)
    model = DecisionList((specific_rule, general_rule))
    predictions = model.apply(
        corpus.make_edge_case_df(spark, "n_words", "rejected_by")
    ).collect()
    rule_by_text = {row.text: row.rejected_by for row in predictions}
    assert (
        len(predictions) == len(corpus.EDGE_CASE_TEXTS) + 2
        and rule_by_text[None] is None
    )
    assert (rule_by_text["a a a a a a"], rule_by_text["one two three four"]) == (
        "n_words > 5 and n_symbols <= 0",
        "n_words > 3",
    )


def test_samples_are_bounded_deterministic_and_keep_rare_labels(spark):
    kind_expr = "if(id % 250 = 0, 'rare', nullif(string(id % 3), '0')) AS kind"
    labels = spark.range(5_000).selectExpr("id AS doc_id", kind_expr)
    balanced = sample_labels(labels, "kind", 300, balanced=True)
    label_counts = dict(balanced.groupBy("label").count().collect())
    assert (
        sum(label_counts.values()) == 300
        and label_counts["rare"] == 20
        and None not in label_counts
    )
    assert_same_rows(
        balanced, sample_labels(labels.repartition(7), "kind", 300, balanced=True)
    )
    assert sample_labels(labels, "kind", 10_000).count() == labels.dropna().count()


def test_predicts_quality_of_held_out_documents(spark, corpus_dir):
    scores = quality_scores(spark, corpus_dir).toArrow()
    rows = scores.join(corpus.read_table(corpus_dir, "labels"), "doc_id").to_pandas()
    assert len(rows) == len(corpus.read_table(corpus_dir))
    assert (
        rows.score.between(0, 1).all() and (rows.predicted == (rows.score >= 0.7)).all()
    )
    held_out_rows = rows[rows.held_out].dropna(subset="quality")
    assert (held_out_rows.predicted == held_out_rows.quality).mean() >= 0.9


def test_held_out_labels_do_not_leak_into_scores(spark, odd_corpus_dir, tmp_path):
    flipped_quality = when(is_held_out(4), 1 - col("quality")).otherwise(col("quality"))
    labels = (
        read_table(spark, odd_corpus_dir, "labels")
        .withColumn("quality", flipped_quality)
        .toArrow()
    )
    flipped_dir = corpus.write_tables(
        tmp_path, documents=corpus.read_table(odd_corpus_dir), labels=labels
    )
    assert_same_rows(
        quality_scores(spark, flipped_dir), quality_scores(spark, odd_corpus_dir)
    )


def test_weights_are_recovered_from_noisy_pairwise_preferences():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(300, 3))
    weights = np.array([2.0, -1.0, 0.0])
    pairs = rng.integers(0, 300, (30_000, 2))
    first_wins = (
        rng.logistic(size=30_000)
        < (features[pairs[:, 0]] - features[pairs[:, 1]]) @ weights
    )
    preferences = np.where(first_wins[:, None], pairs, pairs[:, ::-1])
    assert ranking.fit_strengths(
        features, preferences, ranking.RankingSettings()
    ) == pytest.approx(weights, abs=0.1)


@pytest.mark.parametrize(
    "quantile, n_passing", [(0.0, 100), (0.25, 75), (0.6, 50), (1.0, 0)]
)
def test_explicit_quantile_rejects_expected_fraction_without_splitting_ties(
    spark, quantile, n_passing
):
    strengths = spark.range(100).selectExpr(
        "id AS doc_id", "least(id, 50) / 10 AS strength"
    )
    assert (
        ranking.threshold_by_quantile(strengths, quantile)
        .where("predicted = 1")
        .count()
        == n_passing
    )


def test_without_usable_preferences_all_rows_tie_and_pass(spark):
    docs = corpus.make_edge_case_df(spark, "strength", "label")
    preferences = spark.createDataFrame(
        pa.table({"winner_id": [1, None], "loser_id": [999, 2]})
    )
    scored = ranking.threshold_by_quantile(
        ranking.QualityRanker.fit(docs, preferences).strengths(docs)
    ).collect()
    assert len(scored) == docs.count() and {
        (row.strength, row.predicted) for row in scored
    } == {(0, 1)}
    oversized_preferences = spark.range(9).selectExpr(
        "id AS winner_id", "id + 1 AS loser_id"
    )
    with pytest.raises(ValueError, match="At most"):
        ranking.QualityRanker.fit(
            docs, oversized_preferences, ranking.RankingSettings(max_documents=5)
        )


def test_duplicate_join_keys_do_not_cause_row_explosion(spark):
    df = spark.range(900_000).selectExpr(
        "id % 3 AS doc_id", "double(id % 3) AS strength", "sign(id % 3) AS quality"
    )
    predictions = (
        ranking.threshold_by_quantile(df, labels=df)
        .select("doc_id", "predicted")
        .distinct()
    )
    assert dict(predictions.collect()) == {0: 0, 1: 1, 2: 1}
