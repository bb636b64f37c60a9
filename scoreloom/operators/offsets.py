"""Regularized user and title offsets (bias terms), which separate user rating bias from title quality."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, lit

from scoreloom.operators.joins import (
    USER_BLOCK,
    repartition_by_user,
    lookup_join,
    get_user_grouping_columns,
)
from scoreloom.sources.workspace import Scratch, materialize

RESIDUAL_NORM_SQL = "sum(residual * residual / diagonal)"


def fit_offsets(
    ratings: DataFrame,
    penalty: float = 10.0,
    tolerance: float = 5e-4,
    max_iterations: int = 500,
) -> DataFrame:
    """Return ``side``, ``entity_id``, ``n_rows`` and ``adjusted_score`` (mean plus offset) for each user and title.

    The offsets minimize the squared error of mean + user offset + title offset, with an L2 ``penalty`` on the offsets.
    User offsets have a closed form given the title offsets, which leaves a linear system in the titles alone. It is
    solved by conjugate gradients, since alternating updates converge slowly when one user or title has many of the
    rows. The system is diagonally dominant, so the largest ratio of residual to row sum bounds the error: every offset
    is accurate to within ``tolerance``.
    """
    rows = ratings.dropna(subset=["score", "anime_id"])
    mean = rows.agg(avg("score")).first()[0] or 0.0
    rows = rows.select(
        "row_id", "user_id", "anime_id", (col("score") - mean).alias("excess")
    )
    users = rows.groupBy("user_id").agg(
        (1 / (count("*") + penalty)).alias("weight"), F.sum("excess").alias("total")
    )
    rows = materialize(lookup_join(rows, users, "user_id"))

    titles = rows.groupBy("anime_id").agg(
        count("*").alias("n_rows"),
        (count("*") + penalty).alias("diagonal"),
        (penalty * (1 + F.sum("weight"))).alias("row_sum"),
        expr("sum(excess - total * weight) AS residual"),
    )
    titles = materialize(
        titles.withColumns(
            {"offset": lit(0.0), "direction": expr("residual / diagonal")}
        )
    )
    interactions = repartition_by_user(
        rows.select("row_id", "user_id", "anime_id", "weight"), rows
    ).persist()
    try:
        interactions.count()
        return _build_offsets_table(
            rows,
            _solve_title_offsets(titles, interactions, tolerance, max_iterations),
            mean,
        )
    finally:
        interactions.unpersist()


def _solve_title_offsets(
    titles: DataFrame, rows: DataFrame, tolerance: float, max_iterations: int
) -> DataFrame:
    """Return ``titles`` with the converged ``offset``. The cached ``rows`` stay partitioned by user throughout."""
    scratch = Scratch()
    for _ in range(max_iterations):
        titles = scratch.replace(_with_image(titles, rows))
        sq_norm, curvature = titles.selectExpr(
            RESIDUAL_NORM_SQL, "sum(direction * image)"
        ).first()
        step_size = sq_norm / curvature if curvature else 0.0
        titles = titles.withColumn(
            "offset", col("offset") + step_size * col("direction")
        )
        titles = titles.withColumn(
            "residual", col("residual") - step_size * col("image")
        )
        new_sq_norm, error_bound = titles.selectExpr(
            RESIDUAL_NORM_SQL, "max(abs(residual) / row_sum)"
        ).first()
        if (error_bound or 0.0) <= tolerance:
            return titles
        titles = titles.withColumn(
            "direction",
            expr("residual / diagonal") + new_sq_norm / sq_norm * col("direction"),
        )
    raise RuntimeError(
        f"The offsets did not come within {tolerance} in {max_iterations} iterations."
    )


def _with_image(titles: DataFrame, rows: DataFrame) -> DataFrame:
    """Set ``image`` to the product of the system matrix and ``direction``, aggregating by user and then by title."""
    user_sums = (
        lookup_join(rows, titles.select("anime_id", "direction"), "anime_id")
        .groupBy(*get_user_grouping_columns(rows))
        .agg(expr("sum(direction * weight) AS pull"))
        .drop(USER_BLOCK)
    )
    title_sums = (
        lookup_join(rows, user_sums, "user_id")
        .groupBy("anime_id")
        .agg(F.sum("pull").alias("echo"))
    )
    return (
        titles.join(title_sums, "anime_id")
        .withColumn("image", expr("diagonal * direction - echo"))
        .drop("echo")
    )


def _build_offsets_table(rows: DataFrame, titles: DataFrame, mean: float) -> DataFrame:
    users = (
        lookup_join(rows, titles.select("anime_id", "offset"), "anime_id")
        .groupBy("user_id")
        .agg(
            count("*").alias("n_rows"),
            expr("sum((excess - offset) * weight) AS offset"),
        )
    )
    users, titles = (
        df.select(
            lit(side).alias("side"),
            col(f"{side}_id").alias("entity_id"),
            "n_rows",
            (col("offset") + mean).alias("adjusted_score"),
        )
        for side, df in (("user", users), ("anime", titles))
    )
    return users.unionByName(titles)
