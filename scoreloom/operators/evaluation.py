"""Merge, evaluate and clamp predictions.

Metrics are always computed on the raw predictions, and folds are averaged before clamping. Per-fold prediction
tables have the columns ``row_id``, ``fold`` and ``raw_pred``.
"""

from collections.abc import Callable, Iterable, Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    lit,
    max_by,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from scoreloom.functions.numeric import clamp_score, rmse
from scoreloom.operators.interactions import TEST
from scoreloom.operators.joins import lookup_join

Metric = Callable[[Column, Column], Column]
PostProcess = Callable[[Column], Column]

POOLED_FOLD = -1


def compute_pooled_metric(rows: DataFrame, metric: Metric = rmse) -> float | None:
    """Compute ``metric`` for ``raw_pred`` over all rows with a ``score``, or return None if there are none."""
    return rows.agg(metric(col("score"), col("raw_pred"))).first()[0]


def get_last_fold_predictions(predictions: DataFrame) -> DataFrame:
    """Deduplicate by ``row_id``, keeping the prediction from the highest fold, and add ``n_predictions``."""
    last_values = (
        max_by(name, "fold").alias(name)
        for name in predictions.columns
        if name not in ("row_id", "fold")
    )
    n_predictions = count("*").cast("int").alias("n_predictions")
    return predictions.groupBy("row_id").agg(
        F.max("fold").alias("fold"), n_predictions, *last_values
    )


def merge_out_of_fold(
    rows: DataFrame, predictions: DataFrame, fill_value: float | None = 0.0
) -> DataFrame:
    """Left-join each row to its last fold's prediction, using ``fill_value`` for rows without one."""
    merged = rows.join(
        get_last_fold_predictions(predictions.select("row_id", "fold", "raw_pred")),
        "row_id",
        "left",
    )
    return merged.withColumns(
        {
            "n_predictions": zeroifnull("n_predictions"),
            "raw_pred": coalesce("raw_pred", lit(fill_value)),
        }
    )


def average_fold_predictions(predictions: DataFrame) -> DataFrame:
    return predictions.groupBy("row_id").agg(avg("raw_pred").alias("raw_pred"))


def compute_errors_by_fold(predictions: DataFrame, folds: Iterable[int]) -> DataFrame:
    """Compute ``n_rows``, ``rmse`` and ``clamped_rmse`` for each of ``folds`` from predictions with a ``score``.

    Fold -1 holds the pooled metrics, which count each row once using the prediction from its last fold.
    """
    labeled = predictions.select("row_id", "fold", "score", "raw_pred").filter(
        col("score").isNotNull()
    )
    pooled = get_last_fold_predictions(labeled).withColumn("fold", lit(POOLED_FOLD))
    all_folds = labeled.sparkSession.range(1).select(
        explode(lit([POOLED_FOLD, *folds])).alias("fold")
    )
    score = col("score")
    raw_pred = col("raw_pred")
    return (
        labeled.unionByName(pooled, allowMissingColumns=True)
        .unionByName(all_folds, allowMissingColumns=True)
        .groupBy("fold")
        .agg(
            count(score).alias("n_rows"),
            rmse(score, raw_pred).alias("rmse"),
            rmse(score, clamp_score(raw_pred)).alias("clamped_rmse"),
        )
    )


def compute_cold_start_errors(predictions: DataFrame, eval_filter: Column) -> DataFrame:
    """Compute out-of-fold RMSE and test share for seen and unseen users, plus the test-weighted ``expected_rmse``.

    ``predictions`` contains both splits. A train row's user is seen if they have a score in another fold, and a test
    row's user is seen if they have any score. Seen users are determined from all rows, but metrics only cover the
    rows that match ``eval_filter``.
    """
    has_score = col("score").isNotNull()
    is_test = col("split") == TEST
    fold_ranges = (
        predictions.filter(has_score)
        .groupBy("user_id")
        .agg(expr("min(fold) AS low"), expr("max(fold) AS high"))
    )
    # This unpartitioned window only spans the two result rows (seen and unseen).
    global_window = Window.partitionBy()
    return (
        lookup_join(predictions.filter(eval_filter), fold_ranges, "user_id")
        .groupBy(
            when(is_test, expr("low IS NOT NULL"))
            .when(has_score, expr("low < high"))
            .alias("user_seen")
        )
        .agg(
            count("score").alias("n_valid"),
            rmse(col("score"), col("raw_pred")).alias("rmse"),
            count_if(is_test).alias("n_test"),
        )
        .dropna(subset="user_seen")
        .withColumn(
            "valid_share", try_divide("n_valid", F.sum("n_valid").over(global_window))
        )
        .withColumn(
            "test_share", try_divide("n_test", F.sum("n_test").over(global_window))
        )
        .withColumn(
            "expected_rmse",
            sqrt(F.sum(expr("test_share * rmse * rmse")).over(global_window)),
        )
    )


def compute_calibration(predictions: DataFrame, bin_width: float = 0.5) -> DataFrame:
    """Bin labeled rows by clamped prediction and compute each bin's mean prediction, mean score and RMSE."""
    pred = clamp_score(col("raw_pred"))
    return (
        predictions.dropna(subset="score")
        .groupBy((floor(pred / bin_width) * bin_width).alias("band_from"))
        .agg(
            count("*").alias("n_rows"),
            avg(pred).alias("mean_pred"),
            avg("score").alias("mean_score"),
            rmse(col("score"), pred).alias("rmse"),
        )
    )


def blend_predictions(rows: DataFrame, prediction_cols: Sequence[str]) -> DataFrame:
    """Add ``raw_pred``, a linear blend of ``prediction_cols`` fitted on the labeled rows.

    The predictions must be out-of-fold, or the model that overfits most would get the highest weight.
    """
    with_vectors = rows.withColumn("mixed", array_to_vector(array(*prediction_cols)))
    regression = LinearRegression(
        featuresCol="mixed", labelCol="score", predictionCol="raw_pred", regParam=1e-9
    )
    return (
        regression.fit(with_vectors.dropna(subset="score"))
        .transform(with_vectors)
        .drop("mixed")
    )


def apply_early_stopping(curves: DataFrame, patience: int) -> DataFrame:
    """Truncate each fold's learning curve once ``valid_rmse`` has not improved for ``patience`` rounds.

    ``is_best`` marks the last improvement before stopping. Window partition size is bounded by the number of rounds.
    """
    fold_window = Window.partitionBy("fold")
    ordered_window = fold_window.orderBy("round_no")
    round_no = col("round_no")
    previous_best = F.min("valid_rmse").over(
        ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_improvement = previous_best.isNull() | (col("valid_rmse") < previous_best)
    return (
        curves.withColumn("improved_in", when(is_improvement, round_no))
        .withColumn("best", F.max("improved_in").over(ordered_window))
        .withColumn(
            "stop",
            F.min(when(round_no - col("best") >= patience, round_no)).over(fold_window),
        )
        .filter(col("stop").isNull() | (round_no <= col("stop")))
        .select(
            *curves.columns,
            (round_no == F.max("best").over(fold_window)).alias("is_best")
        )
    )


def build_oof_table(
    rows: DataFrame, post_process: PostProcess = clamp_score
) -> DataFrame:
    """Select the ids, score and post-processed ``pred`` from train rows with a ``raw_pred`` column."""
    return rows.select(
        "row_id",
        "user_id",
        "anime_id",
        "score",
        post_process(col("raw_pred")).alias("pred"),
    )


def build_submission_table(
    template: DataFrame, predictions: DataFrame, post_process: PostProcess = clamp_score
) -> DataFrame:
    """Replace the template's ``score`` with the post-processed prediction, or null for rows without one."""
    scores = predictions.select("row_id", post_process(col("raw_pred")).alias("score"))
    return template.drop("score").join(scores, "row_id", "left")


def count_unmatched_rows(template: DataFrame, test: DataFrame) -> DataFrame:
    """Return a single row with the counts ``test_without_template`` and ``template_without_test``."""
    joined = template.select(col("row_id").alias("wanted")).join(
        test, col("wanted") == col("row_id"), "full"
    )
    return joined.agg(
        count_if(col("wanted").isNull()).alias("test_without_template"),
        count_if(col("row_id").isNull()).alias("template_without_test"),
    )
