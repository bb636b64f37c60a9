"""Mean-based baseline models that learned models are compared against."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    explode,
    expr,
    get,
    lit,
    sequence,
    when,
    zeroifnull,
)

from scoreloom.functions.numeric import array_mean, rmse
from scoreloom.operators.joins import lookup_join, compute_block_count
from scoreloom.session import run_concurrently
from scoreloom.sources.workspace import materialize

HISTORY_BANDS = ((100, "100+"), (10, "10-99"), (1, "1-9"), (0, "0"))


@dataclass(frozen=True)
class FoldMeans:
    """Per-fold baseline that predicts user mean + title mean - global mean.

    Each mean is computed out of fold, over the scored rows of the other folds. Means are stored as arrays indexed by
    fold, so a single aggregation fits all folds.
    """

    overall: list[float]
    users: DataFrame
    titles: DataFrame

    @classmethod
    def fit(cls, train: DataFrame, n_folds: int) -> "FoldMeans":
        def compute_stats(key: str, prefix: str) -> DataFrame:
            means = _out_of_fold_agg("avg", n_folds)
            counts = _out_of_fold_agg("count", n_folds)
            return materialize(
                train.groupBy(key).agg(
                    means.alias(f"{prefix}_means"), counts.alias(f"{prefix}_sizes")
                )
            )

        global_means, user_stats, title_stats = run_concurrently(
            train.sparkSession,
            lambda: train.agg(_out_of_fold_agg("avg", n_folds)).first()[0],
            lambda: compute_stats("user_id", "user"),
            lambda: compute_stats("anime_id", "title"),
        )
        return cls([mean or 0.0 for mean in global_means], user_stats, title_stats)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``raw_pred`` from the model for each row's ``fold``, or the average over all folds if ``fold`` is null.

        Unseen users and titles fall back to the global mean. ``user_rows`` and ``title_rows`` count the user's and
        title's training rows in that fold's model. Input rows are narrower than the arrays of means, so they are
        shuffled to the arrays and keep a single mean. This avoids copying a title's array to every task that has a
        row for that title.
        """
        n_folds = len(self.overall)

        def with_means(
            left: DataFrame, stats: DataFrame, key: str, prefix: str
        ) -> DataFrame:
            means = array(
                *(
                    expr(f"coalesce({prefix}_means[{k}], {mean}D)")
                    for k, mean in enumerate(self.overall)
                )
            )
            n_train = zeroifnull(get(f"{prefix}_sizes", "fold"))
            joined = lookup_join(left, stats, key, keys_from=df)
            return joined.select(
                *left.columns,
                get_fold_mean(means).alias(f"_{prefix}_mean"),
                n_train.alias(f"{prefix}_rows"),
            )

        def get_fold_mean(means: Column) -> Column:
            return coalesce(get(means, "fold"), array_mean(means, n_folds))

        joined = with_means(
            with_means(df, self.titles, "anime_id", "title"),
            self.users,
            "user_id",
            "user",
        )
        raw_pred = (
            col("_user_mean") + col("_title_mean") - get_fold_mean(lit(self.overall))
        )
        return joined.select(
            *df.columns, raw_pred.alias("raw_pred"), "user_rows", "title_rows"
        )


def errors_by_history(predictions: DataFrame) -> DataFrame:
    """Return the count, mean score, mean prediction and RMSE of scored rows per ``user_rows`` and ``title_rows`` band."""

    def to_band(count_col: str) -> Column:
        return coalesce(
            *(
                when(col(count_col) >= min_rows, label)
                for min_rows, label in HISTORY_BANDS
            )
        )

    return (
        predictions.filter(col("score").isNotNull())
        .groupBy(
            to_band("user_rows").alias("user_history"),
            to_band("title_rows").alias("title_history"),
        )
        .agg(
            count("*").alias("n_rows"),
            avg("score").alias("mean_score"),
            avg("raw_pred").alias("mean_pred"),
            rmse(col("score"), col("raw_pred")).alias("rmse"),
        )
    )


def compute_user_mean_curves(
    train: DataFrame, n_folds: int, learning_rate: float, max_rounds: int
) -> DataFrame:
    """Compute ``train_rmse`` and ``valid_rmse`` per ``fold`` and ``round_no`` for boosting with one leaf per user.

    After t rounds, a prediction has moved a fraction s = 1 - (1 - learning_rate)^t of the way from the training mean
    to the user mean. If e and d are the deviations of the score and the user mean from the training mean, the squared
    error is e^2 - 2sed + s^2 d^2, so three moments per fold and split (training or validation) determine every round.
    Folds with no training or no validation rows are dropped.
    """
    scored = train.dropna(subset="score")
    score = col("score").cast("double")
    is_train = col("trains")
    training_means = lit(scored.agg(_out_of_fold_agg("avg", n_folds)).first()[0]).cast(
        "array<double>"
    )
    window = Window.partitionBy("user_id", "fold")
    user_mean = F.sum(when(is_train, col("total"))).over(window) / F.sum(
        when(is_train, col("n"))
    ).over(window)
    moments = (
        scored.groupBy("user_id", col("fold").alias("own_fold"))
        .agg(
            count("*").alias("n"),
            F.sum(score).alias("total"),
            F.sum(score * score).alias("squares"),
        )
        .repartition(
            compute_block_count(train.sparkSession, n_folds * scored.count()), "user_id"
        )
        .withColumn("fold", explode(sequence(lit(0), lit(n_folds - 1))))
        .withColumns(
            {
                "trains": col("fold") != col("own_fold"),
                "mean": get(training_means, "fold"),
            }
        )
        .withColumn("d", coalesce(user_mean - col("mean"), lit(0.0)))
        .groupBy("fold", "trains")
        .agg(
            expr("sum(squares - 2 * mean * total + mean * mean * n) / sum(n) AS ee"),
            expr("sum((total - mean * n) * d) / sum(n) AS ed"),
            expr("sum(n * d * d) / sum(n) AS dd"),
        )
    )
    error = expr("sqrt(greatest(ee - 2 * s * ed + s * s * dd, 0))")
    return (
        moments.withColumn("round_no", explode(sequence(lit(1), lit(max_rounds))))
        .withColumn("s", 1 - F.pow(1 - learning_rate, "round_no"))
        .groupBy("fold", "round_no")
        .agg(
            F.max(when(is_train, error)).alias("train_rmse"),
            F.max(when(~is_train, error)).alias("valid_rmse"),
        )
        .dropna()
    )


def _out_of_fold_agg(agg_func: str, n_folds: int) -> Column:
    """Build an aggregate array whose k-th element applies ``agg_func`` to the scores outside fold k."""
    return array(
        *(
            expr(f"{agg_func}(if(fold != {fold}, score, NULL))")
            for fold in range(n_folds)
        )
    )
