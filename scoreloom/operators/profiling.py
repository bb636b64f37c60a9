"""Summary statistics for scores and features."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    covar_pop,
    expr,
    floor,
    get,
    least,
    lit,
    percentile_approx,
    posexplode,
    posexplode_outer,
    sequence,
    sqrt,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from scoreloom.functions.arrays import int_array_literal
from scoreloom.functions.numeric import is_finite
from scoreloom.operators.design import Design


def compute_histogram(df: DataFrame, column: str, n_bins: int = 10) -> DataFrame:
    """Count non-null values in equal-width bins between their minimum and maximum.

    The last bin includes its upper edge, and empty bins are retained. If all values are equal, the range is widened
    by 0.5 on each side. The result is empty if there are no non-null values.
    """
    values = df.select(col(column).cast("double").alias("value")).dropna()
    low, high = values.agg(F.min("value"), F.max("value")).first()
    bins = df.sparkSession.range(0 if low is None else n_bins).select(
        col("id").cast("int").alias("bin_no")
    )
    if low == high:
        low = (low or 0.0) - 0.5
        high = (high or 0.0) + 0.5
    # Multiply before dividing so that integers exactly on a bin edge fall into the upper bin.
    bin_no = least(
        floor((col("value") - low) * n_bins / (high - low)), lit(n_bins - 1)
    ).cast("int")
    return bins.join(
        values.groupBy(bin_no.alias("bin_no")).count(), "bin_no", "left"
    ).select(
        "bin_no",
        (low + col("bin_no") * (high - low) / n_bins).alias("lower_edge"),
        (low + (col("bin_no") + 1) * (high - low) / n_bins).alias("upper_edge"),
        zeroifnull("count").alias("n_rows"),
    )


def profile_features(design: Design, by: str) -> DataFrame:
    """Count null, infinite and finite values per group and feature, and compute statistics of the finite values."""
    value = col("value")
    finite_value = when(is_finite(value), value)
    stats_by_weight = (
        _explode_weighted_values(design, by)
        .groupBy(by, "feature", "weight")
        .agg(
            (count_if(value.isNull()) * col("weight")).alias("n_null"),
            (count_if(~is_finite(value)) * col("weight")).alias("n_infinite"),
            (count(finite_value) * col("weight")).alias("n"),
            *_moment_aggregates(finite_value, "value"),
        )
    )
    profile = (
        _with_mean_deviations(stats_by_weight, [by, "feature"], "value")
        .groupBy(by, "feature")
        .agg(
            F.sum("n_null").alias("n_null"),
            F.sum("n_infinite").alias("n_infinite"),
            F.sum("n").alias("n_finite"),
            F.min("value_min").alias("min_value"),
            F.max("value_max").alias("max_value"),
            F.min("value_centre").alias("mean_value"),
            _pooled_stddev("value").alias("std_value"),
        )
    )
    return _with_feature_names(profile, design.names)


def correlate_features(design: Design, label_col: str) -> DataFrame:
    """Compute the Pearson correlation between each feature and ``label_col``.

    Only rows with a finite feature value and a non-null label are used. The correlation is null if either is constant.
    """
    value = col("value")
    label = col(label_col).cast("double")
    stats_by_weight = (
        _explode_weighted_values(
            design.with_rows(design.rows.dropna(subset=label_col)), label_col
        )
        .filter(is_finite(value))
        .groupBy("feature", "weight")
        .agg(
            F.sum("weight").alias("n"),
            covar_pop(value, label).alias("covariance"),
            *_moment_aggregates(value, "value"),
            *_moment_aggregates(label, "label"),
        )
    )
    has_variance = (F.min("value_min") < F.max("value_max")) & (
        F.min("label_min") < F.max("label_max")
    )
    covariance = _weighted_mean(col("covariance") + col("value_gap") * col("label_gap"))
    coefficient = try_divide(
        covariance, _pooled_stddev("value") * _pooled_stddev("label")
    )
    correlations = (
        _with_mean_deviations(stats_by_weight, ["feature"], "value", "label")
        .groupBy("feature")
        .agg(
            F.sum("n").alias("n_rows"),
            when(has_variance, coefficient).alias("correlation"),
        )
    )
    all_features = design.rows.sparkSession.range(len(design.names)).select(
        col("id").cast("int").alias("feature")
    )
    return _with_feature_names(
        all_features.join(correlations, "feature", "left").fillna(0, "n_rows"),
        design.names,
    )


def compute_quantile_cuts(
    design: Design, n_bins: int, rank_error: float = 0.0005
) -> DataFrame:
    """Compute equal-frequency cut points for each feature's finite values, using mergeable single-pass sketches."""
    sides, row_design = design.by_side()
    cut_dfs = (
        [_compute_unweighted_cuts(row_design, n_bins, rank_error)]
        if row_design.layout or not sides
        else []
    )
    if sides:
        side_design = design.select([name for side in sides for name in side.layout])
        cut_dfs.append(_compute_weighted_cuts(side_design, n_bins, rank_error))
    return reduce(DataFrame.unionByName, cut_dfs)


def _compute_unweighted_cuts(
    design: Design, n_bins: int, rank_error: float
) -> DataFrame:
    probs = expr(f"array({', '.join(f'{cut / n_bins}D' for cut in range(1, n_bins))})")
    cuts = (
        _explode_feature_values(design)
        .filter(is_finite(col("value")))
        .groupBy("feature")
        .agg(
            percentile_approx("value", probs, round(1 / rank_error)).alias("cuts"),
            count("*").alias("n_values"),
        )
        .select("feature", posexplode("cuts").alias("cut_no", "cut_value"), "n_values")
        .withColumn("cut_no", col("cut_no") + 1)
    )
    return _with_feature_names(cuts, design.names)


def _compute_weighted_cuts(design: Design, n_bins: int, rank_error: float) -> DataFrame:
    """Compute cut points for user-level and title-level features, weighting each value by its row count.

    Sketches do not support weights, so a value is added to one sketch per set bit of its weight. Each sketch is
    sampled at evenly spaced quantiles, which are then merged by weight. The sketches and the sampling each account
    for half of ``rank_error``.
    """
    n_points = math.ceil(1 / rank_error)
    probs = expr(
        f"array({', '.join(f'{(point + 0.5) / n_points}D' for point in range(n_points))})"
    )
    powers = "filter(transform(sequence(0, int(log2(weight)) + 1), bit -> shiftleft(1L, bit)), n -> (weight & n) > 0)"
    window = Window.partitionBy("feature")
    cumulative = window.orderBy("cut_value").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    cuts = (
        _explode_weighted_values(design)
        .filter(is_finite(col("value")))
        .withColumn("power", F.explode(expr(powers)))
        .groupBy("feature", "power")
        .agg(
            percentile_approx("value", probs, 2 * n_points).alias("points"),
            F.sum("power").alias("n"),
        )
        .select("feature", "n", F.explode("points").alias("cut_value"))
        .withColumns(
            {
                "reached": F.sum("n").over(cumulative).cast("decimal(20)"),
                "total": F.sum("n").over(window),
            }
        )
        .withColumn("first", expr(f"int((reached - n) * {n_bins} DIV total) + 1"))
        .withColumn(
            "last", expr(f"least(int(reached * {n_bins} DIV total), {n_bins - 1})")
        )
        .filter(col("first") <= col("last"))
        .withColumn("cut_no", F.explode(sequence("first", "last")))
        .selectExpr(
            "feature", "cut_no", "cut_value", f"total DIV {n_points} AS n_values"
        )
    )
    return _with_feature_names(cuts, design.names)


def _explode_feature_values(design: Design) -> DataFrame:
    """Return one row per feature value. Callers aggregate map-side, so the exploded rows are never shuffled."""
    return design.assemble().select(
        posexplode_outer("features").alias("feature", "value")
    )


def _explode_weighted_values(design: Design, *group_cols: str) -> DataFrame:
    """Like :func:`_explode_feature_values`, but emit each user or title value once, with a row count as ``weight``."""

    def explode(names: list[str], weighted_df: DataFrame) -> DataFrame:
        df = weighted_df.select(
            *group_cols,
            "weight",
            posexplode_outer("features").alias("feature", "value"),
        )
        return df.withColumn(
            "feature",
            get(int_array_literal(map(design.names.index, names), "int"), "feature"),
        )

    return reduce(
        DataFrame.union, (explode(*part) for part in design.tallies(*group_cols))
    )


def _moment_aggregates(value: Column, prefix: str) -> list[Column]:
    """Return min, max, mean and variance aggregates for values of equal weight.

    Spark's numerically stable variance does not support weights, so the results are pooled across weights later.
    """
    aggregates = {"min": F.min, "max": F.max, "mean": avg, "variance": var_pop}
    return [
        aggregate(value).alias(f"{prefix}_{suffix}")
        for suffix, aggregate in aggregates.items()
    ]


def _with_mean_deviations(
    stats: DataFrame, keys: Sequence[str], *prefixes: str
) -> DataFrame:
    """Add the pooled mean per ``keys`` (``*_centre``) and each subgroup mean's deviation from it (``*_gap``).

    Each row of ``stats`` summarizes a subgroup of ``n`` rows.
    """
    window = Window.partitionBy(*keys)
    for prefix in prefixes:
        mean = try_divide(
            F.sum(col("n") * col(f"{prefix}_mean")).over(window),
            F.sum("n").over(window),
        )
        low = F.min(f"{prefix}_min").over(window)
        high = F.max(f"{prefix}_max").over(window)
        delta = when(low < high, col(f"{prefix}_mean") - mean).otherwise(0.0)
        stats = stats.withColumns(
            {
                f"{prefix}_centre": when(low < high, mean).otherwise(low),
                f"{prefix}_gap": delta,
            }
        )
    return stats


def _weighted_mean(value: Column) -> Column:
    return try_divide(F.sum(col("n") * value), F.sum("n"))


def _pooled_stddev(prefix: str) -> Column:
    return sqrt(_weighted_mean(col(f"{prefix}_variance") + col(f"{prefix}_gap") ** 2))


def _with_feature_names(df: DataFrame, names: Sequence[str]) -> DataFrame:
    named_df = df.withColumn("feature", get(lit(list(names)), "feature"))
    return named_df.withColumnRenamed("feature", "feature_name")
