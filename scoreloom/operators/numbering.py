"""Consecutive, globally ordered row indices, computed without moving all rows to a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    get,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from scoreloom.functions.arrays import int_array_literal
from scoreloom.sources.workspace import materialize


def add_row_index(
    df: DataFrame, order: Sequence[Column | str], name: str, within: str | None = None
) -> DataFrame:
    """Add a zero-based row index column ``name``, sorted by ``order``, which must have no ties.

    Rows are range-partitioned, numbered within each partition and materialized, so that a task retry cannot renumber
    them. Partition offsets are then computed from the partition sizes. If ``within`` names a non-null, low-cardinality
    column, the index restarts for each of its values; a large group can still span many partitions.
    """
    group_cols = [within] if within else []
    indexed_df = materialize(
        df.repartitionByRange(*group_cols, *order)
        .sortWithinPartitions(*group_cols, *order)
        .withColumns(
            {"_part": spark_partition_id(), "_place": monotonically_increasing_id()}
        )
    )
    runs_df = indexed_df.groupBy("_part", *group_cols).agg(
        F.min("_place").alias("first"), count("*").alias("size")
    )

    n_preceding = 0
    partition_offsets = {}
    group_starts = {}
    for run in sorted(runs_df.collect(), key=lambda run: run["first"]):
        partition_offsets.setdefault(run["_part"], n_preceding - run["first"])
        if within:
            group_starts.setdefault(run[within], n_preceding)
        n_preceding += run["size"]

    offsets = int_array_literal(
        partition_offsets.get(i, 0)
        for i in range(max(partition_offsets, default=0) + 1)
    )
    group_start = coalesce(
        *(when(col(within) == group, n) for group, n in group_starts.items()), lit(0)
    )
    return indexed_df.withColumn(
        name, col("_place") + get(offsets, "_part") - group_start
    ).drop("_part", "_place")


def add_row_index_from_runs(
    df: DataFrame, run_key: Sequence[str], name: str
) -> DataFrame:
    """Like :func:`add_row_index`, but without a shuffle, for rows already in sorted runs such as file splits.

    Rows sharing a non-null ``run_key`` must be contiguous within one partition. Runs are numbered in key order.
    """
    indexed_df = materialize(df.withColumn("_place", monotonically_increasing_id()))
    runs_df = indexed_df.groupBy(*run_key).agg(
        F.min("_place").alias("_offset"), count("*").alias("_size")
    )
    n_preceding, offsets = 0, []
    for *key, first_id, size in sorted(runs_df.collect()):
        offsets.append((*key, n_preceding - first_id))
        n_preceding += size
    offsets = df.sparkSession.createDataFrame(offsets, runs_df.drop("_size").schema)
    joined_df = indexed_df.join(broadcast(offsets), list(run_key))
    return joined_df.withColumn(name, col("_place") + col("_offset")).drop(
        "_place", "_offset"
    )
