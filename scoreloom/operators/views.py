"""Aggregations by view. A view is a title attribute used to group and count a user's interactions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    spark_partition_id,
    when,
    xxhash64,
    zeroifnull,
)

from scoreloom.functions.text import franchise_key
from scoreloom.operators.joins import (
    USER_BLOCK,
    repartition_by_user,
    lookup_join,
    get_user_grouping_columns,
)

# Maps each view to its value column. Delimited list columns are treated as single strings.
VIEW_COLUMNS = {
    "anime": "anime_id",
    "genres": "genres",
    "producers": "producers",
    "licensors": "licensors",
    "studios": "studios",
    "source": "source",
    "franchise": "franchise",
}
VIEWS = tuple(VIEW_COLUMNS)

SKETCH_MERGE_BUCKETS = 512


def select_title_attributes(catalogue: DataFrame) -> DataFrame:
    """Select the value columns of all views, one row per title."""
    return catalogue.withColumn(
        "franchise", franchise_key(col("japanese_name"))
    ).select(*VIEW_COLUMNS.values())


def get_observed_titles(
    interactions: DataFrame, catalogue: DataFrame | None
) -> DataFrame:
    """Count interactions per ``anime_id``, including null and unmatched IDs, and join any catalogue attributes."""
    title_counts = interactions.groupBy("anime_id").agg(count("*").alias("n_rows"))
    return (
        title_counts
        if catalogue is None
        else title_counts.join(select_title_attributes(catalogue), "anime_id", "left")
    )


def explode_view_values(views: Sequence[str] = VIEWS) -> Column:
    """Unpivot the value columns into one ``(view_name, attr_value)`` row per view, casting IDs to strings."""
    structs = ", ".join(
        f"('{view}' AS view_name, string({VIEW_COLUMNS[view]}) AS attr_value)"
        for view in views
    )
    return expr(f"inline(array({structs}))")


def compute_view_counts(
    interactions: DataFrame, catalogue: DataFrame, views: Sequence[str] = VIEWS
) -> DataFrame:
    """Return the non-zero cells of each view's user-by-value count matrix. Null counts as a distinct value."""
    partitioned_df = repartition_by_user(
        interactions, catalogue, weight=(len(views) + 1) // 2
    )
    return (
        lookup_join(partitioned_df, select_title_attributes(catalogue), "anime_id")
        .select(*get_user_grouping_columns(partitioned_df), explode_view_values(views))
        .groupBy("view_name", *get_user_grouping_columns(partitioned_df), "attr_value")
        .agg(count("*").alias("n_rows"))
        .drop(USER_BLOCK)
    )


def find_hot_values(
    interactions: DataFrame, catalogue: DataFrame, min_share: float
) -> DataFrame:
    """Return the values that account for at least ``min_share`` of the interactions, with their ``n_rows``.

    Pre-aggregating by title reduces the data enough that exact counts cost no more than a sketch would.
    """
    return (
        get_observed_titles(interactions, catalogue)
        .select("n_rows", explode_view_values())
        .groupBy("view_name", "attr_value")
        .agg(F.sum("n_rows").alias("n_rows"))
        .filter(col("n_rows") / max(1, interactions.count()) >= min_share)
    )


def estimate_view_sizes(
    interactions: DataFrame, catalogue: DataFrame, sketch_bits: int = 14
) -> DataFrame:
    """Estimate the distinct users, values and cells of each view in a single pass using HyperLogLog sketches.

    The standard error is about ``2 ** -(sketch_bits / 2)``. Strings are hashed per title so that the join carries only
    numeric attributes, and partial sketches are merged in two stages so that no single task receives them all.
    """
    string_columns = [
        column for column in VIEW_COLUMNS.values() if column != "anime_id"
    ]
    hashes = {
        column: when(col(column).isNotNull(), xxhash64(column))
        for column in string_columns
    }
    sketch_keys = {"users": ["user_id"]}
    for view, column in VIEW_COLUMNS.items():
        sketch_keys |= {
            f"{view}_values": [column],
            f"{view}_cells": ["user_id", column],
        }

    sketches = (
        hll_sketch_agg(xxhash64(*columns), sketch_bits).alias(name)
        for name, columns in sketch_keys.items()
    )
    estimates = (
        hll_sketch_estimate(hll_union_agg(name, True)).alias(name)
        for name in sketch_keys
    )
    view_structs = (
        f"('{view}' AS view_name, n_rows, users AS est_users, {view}_values AS est_values, {view}_cells AS est_cells)"
        for view in VIEWS
    )
    return (
        lookup_join(
            interactions,
            select_title_attributes(catalogue).withColumns(hashes),
            "anime_id",
        )
        .withColumn("merger", spark_partition_id() % SKETCH_MERGE_BUCKETS)
        .groupBy("merger")
        .agg(count("*").alias("n_rows"), *sketches)
        .agg(zeroifnull(F.sum("n_rows")).alias("n_rows"), *estimates)
        .selectExpr(f"inline(array({', '.join(view_structs)}))")
    )
