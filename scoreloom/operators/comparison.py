"""Paired comparison of out-of-fold prediction files that cover the same rows."""

import math
from collections.abc import Mapping
from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, least, lit, struct, when

from scoreloom.sources.workspace import materialized

# Critical value for a two-sided z-test at the 5% significance level.
Z_CRITICAL = 1.96

_RESULT_SCHEMA = (
    "file_a string, file_b string, version_a int, version_b int, n_rows bigint, n_users bigint, rmse_a double, "
    "rmse_b double, mse_diff double, std_error double, better_file string"
)


def compare_files(
    spark: SparkSession, predictions: Mapping[tuple[int, str], DataFrame]
) -> DataFrame:
    """Return the RMSEs, the MSE difference and the significantly better file, if any, for each pair of files.

    Files are keyed by version and name. Errors are correlated within a user, so the standard error is clustered by
    user. Rows without a score are excluded. The files must match on ``row_id``, ids and ``score``.
    """
    if len(predictions) < 2:
        return spark.createDataFrame([], _RESULT_SCHEMA)
    versions, names = zip(*sorted(predictions))
    file_ids = range(len(names))
    pairs = {
        (a, b): (names[a], names[b], versions[a], versions[b])
        for a, b in combinations(file_ids, 2)
    }
    tagged_dfs = (
        predictions[versions[i], names[i]].withColumn("file", lit(i)) for i in file_ids
    )
    # A row occurs once per file, so partial aggregation before the shuffle would only make it several times wider.
    union_df = reduce(DataFrame.unionByName, tagged_dfs).repartition("row_id")
    ground_truth = struct("user_id", "anime_id", "score")
    squared_error = F.pow(col("score") - col("pred"), 2)
    occurs_once_per_file = least(*(count_if(col("file") == i) == 1 for i in file_ids))
    row_errors_df = union_df.groupBy("row_id").agg(
        F.min(ground_truth).alias("given"),
        (occurs_once_per_file & (F.min(ground_truth) == F.max(ground_truth))).alias(
            "agrees"
        ),
        *(
            F.max(when(col("file") == i, squared_error)).alias(f"error_{i}")
            for i in file_ids
        ),
    )
    error_sums = [F.sum(f"error_{i}").alias(f"error_{i}") for i in file_ids]
    counts = count("given.score").alias("n"), count_if(~col("agrees")).alias(
        "n_disputed"
    )

    with materialized(
        row_errors_df.groupBy("given.user_id").agg(*counts, *error_sums)
    ) as user_errors_df:
        totals_df = user_errors_df.agg(
            F.sum("n_disputed"), F.sum("n"), count_if(col("n") > 0), *error_sums
        )
        n_mismatched, n_rows, n_users, *sse_by_file = totals_df.first()
        if n_mismatched:
            raise ValueError(
                f"The files disagree on the presence, ids or score of {n_mismatched} rows."
            )
        if not n_rows:
            return spark.createDataFrame(
                [(*key, 0, 0, *[None] * 5) for key in pairs.values()], _RESULT_SCHEMA
            )
        mse = [sse / n_rows for sse in sse_by_file]
        deviations = (
            col(f"error_{a}") - col(f"error_{b}") - col("n") * (mse[a] - mse[b])
            for a, b in pairs
        )
        sums_sq = user_errors_df.agg(
            *(F.sum(deviation * deviation) for deviation in deviations)
        ).first()

    def compare_pair(a: int, b: int, sum_sq: float) -> tuple:
        mse_diff = mse[a] - mse[b]
        std_error = math.sqrt(sum_sq) / n_rows
        better_file = (
            names[a if mse_diff < 0 else b]
            if abs(mse_diff) > Z_CRITICAL * std_error
            else None
        )
        return (
            *pairs[a, b],
            n_rows,
            n_users,
            math.sqrt(mse[a]),
            math.sqrt(mse[b]),
            mse_diff,
            std_error,
            better_file,
        )

    return spark.createDataFrame(
        [compare_pair(*pair, sum_sq) for pair, sum_sq in zip(pairs, sums_sq)],
        _RESULT_SCHEMA,
    )
