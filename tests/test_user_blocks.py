"""Repartitioning by user shuffles rows once, before joins widen them, and gives the same results as plain joins."""

import pytest
from pyspark.sql.functions import spark_partition_id

from scoreloom.operators import joins
from scoreloom.operators.baselines import compute_user_mean_curves
from scoreloom.operators.counts import build_user_profiles
from scoreloom.operators.joins import (
    USER_BLOCK,
    repartition_by_user,
    lookup_join,
    get_user_grouping_columns,
)
from scoreloom.plans.baselines import error_by_segment
from scoreloom.plans.encoding import count_matrices, encoded_features
from scoreloom.plans.features import user_franchise_count, user_genre_count
from scoreloom.sources.inputs import Inputs
from tests.helpers import assert_same_rows, get_query_plan, get_shuffle_columns


@pytest.mark.parametrize(
    "user_id",
    ["nullif(id % 500, 7)", "if(id < 2000, 0, id % 500)"],
    ids=["even", "hot"],
)
def test_repartition_by_user_preserves_join_and_aggregation_results(
    spark, as_if_large, monkeypatch, user_id
):
    monkeypatch.setattr(joins, "ROWS_PER_USER_BLOCK", 500)
    reference_df = spark.range(6_000).selectExpr(
        "id AS row_id", f"{user_id} AS user_id", "nullif(id % 7, 0) AS anime_id"
    )
    users_df = spark.range(400).selectExpr("int(id) AS user_id", "-id AS of_user")
    titles_df = spark.range(5).selectExpr("nullif(id, 0) AS anime_id", "id % 2 AS kind")
    pairs_df = spark.range(700).selectExpr(
        "id DIV 2 AS user_id", "id % 2 AS kind", "id AS of_pair"
    )
    actual_df = repartitioned_df = repartition_by_user(reference_df, users_df)
    for lookup_df, join_keys in (
        (users_df, ["user_id"]),
        (titles_df, ["anime_id"]),
        (pairs_df, ["user_id", "kind"]),
    ):
        actual_df, reference_df = lookup_join(
            actual_df, lookup_df, join_keys, keys_from=repartitioned_df
        ), reference_df.join(lookup_df, join_keys, "left")

    assert [
        columns for columns in get_shuffle_columns(actual_df) if "row_id" in columns
    ] == [set(repartitioned_df.columns)]
    assert_same_rows(actual_df.select(reference_df.columns), reference_df)
    assert_same_rows(
        repartitioned_df.groupBy(*get_user_grouping_columns(repartitioned_df))
        .count()
        .drop(USER_BLOCK),
        reference_df.groupBy("user_id").count(),
    )
    partition_sizes = [
        row["count"]
        for row in repartitioned_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) == 12 and max(partition_sizes) < 1_000


def test_encoded_features_shuffles_rows_once(spark, odd_dir, request):
    expected = encoded_features(spark, odd_dir).toArrow()
    request.getfixturevalue("as_if_large")
    actual_df = encoded_features(spark, odd_dir)
    assert sum("row_id" in columns for columns in get_shuffle_columns(actual_df)) == 1
    assert_same_rows(actual_df, expected)


@pytest.mark.parametrize(
    "job", [user_genre_count, user_franchise_count, count_matrices, error_by_segment]
)
def test_jobs_partitioned_by_user_do_not_shuffle_joined_columns(
    spark, odd_dir, request, monkeypatch, job
):
    expected = job(spark, odd_dir).toArrow()
    request.getfixturevalue("as_if_large")
    monkeypatch.setattr(joins, "salts_per_key", lambda *_: None)
    actual_df = job(spark, odd_dir)
    joined_column_pairs = (
        {"user_id", "tag"},
        {"user_id", "franchise"},
        {"user_id", "attr_value"},
        {"anime_id", "user_means"},
    )
    assert not any(
        pair <= columns
        for columns in get_shuffle_columns(actual_df)
        for pair in joined_column_pairs
    )
    assert_same_rows(actual_df, expected)


def test_user_genre_counts_are_aggregated_within_one_partition(
    spark, odd_dir, as_if_large, monkeypatch
):
    monkeypatch.setattr(joins, "salts_per_key", lambda *_: None)
    inputs = Inputs(spark, odd_dir)
    shuffle_columns = get_shuffle_columns(
        build_user_profiles(inputs.interactions, inputs.catalogue, inputs.genres)
    )
    assert [columns for columns in shuffle_columns if "user_id" in columns] == [
        {"user_id", "anime_id", USER_BLOCK}
    ]


def test_user_mean_curves_partition_count_scales_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_USER_BLOCK", 100)
    train_df = spark.range(460).selectExpr(
        "id % 90 AS user_id", "int(id % 5) AS fold", "id % 9 AS score"
    )
    assert ", 23), REPARTITION_BY_NUM" in get_query_plan(
        compute_user_mean_curves(train_df, 5, 0.1, 3)
    )
