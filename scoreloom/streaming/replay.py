"""Backfill-style jobs that replay the stored feed through a consumer and return the consumer's tables.

To process a live feed instead, create the consumer and call its ``start`` method.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_micros

from scoreloom.operators.boosting import BoostingSettings
from scoreloom.operators.features import PlainFeatures
from scoreloom.operators.partitioning import (
    estimate_input_bytes,
    get_shuffle_partitions,
    repartition_small_input,
)
from scoreloom.plans.models import load_fold_models
from scoreloom.plans.retraining import current_models
from scoreloom.sources.deliveries import split_into_batches
from scoreloom.sources.inputs import InputSource, Inputs
from scoreloom.sources.workspace import resolve_output_folder
from scoreloom.streaming import consumers

FEED_BYTES_PER_STATE_PARTITION = 1 << 20


def replay(
    feed: DataFrame, consumer: consumers.FeedConsumer, n_batches: int = 3
) -> DataFrame:
    """Replay ``feed`` in arrival order. The query stops after each batch and restarts from its checkpoint."""
    input_dir = f"{consumer.folder}/inbox"
    n_partitions = min(
        get_shuffle_partitions(consumer.spark),
        estimate_input_bytes(feed) // FEED_BYTES_PER_STATE_PARTITION + 1,
    )
    for batch_df in split_into_batches(feed, unix_micros("received_at"), n_batches):
        batch_df.write.mode("append").parquet(input_dir)
        consumer.start(
            input_dir, state_partitions=n_partitions, schema=feed.schema.toDDL()
        ).awaitTermination()
    return consumer.result()


def stream_ingest_ratings(
    spark: SparkSession, data_dir: InputSource, output_dir: str | None = None
) -> DataFrame:
    """Ingest ratings exactly once into a date-partitioned table, quarantining invalid ones and flagging late ones."""
    inputs = Inputs.of(spark, data_dir)
    folder = resolve_output_folder(spark, "stream_ingest_ratings", output_dir)
    return replay(inputs.feed, consumers.IngestionConsumer(folder, inputs.catalogue))


def stream_latest_ratings(
    spark: SparkSession, data_dir: InputSource, output_dir: str | None = None
) -> DataFrame:
    """Maintain the latest score for each user and title, handling late, duplicate and updated ratings."""
    folder = resolve_output_folder(spark, "stream_latest_ratings", output_dir)
    return replay(
        Inputs.of(spark, data_dir).feed, consumers.LatestRatingsConsumer(spark, folder)
    )


def stream_user_counts(
    spark: SparkSession, data_dir: InputSource, output_dir: str | None = None
) -> DataFrame:
    """Maintain running total, genre and franchise counts per user, initialized from the train and test sets."""
    inputs = Inputs.of(spark, data_dir)
    folder = resolve_output_folder(spark, "stream_user_counts", output_dir)
    base_tables = inputs.fingerprint("train_ratings", "test_pairs", "anime")
    return replay(
        inputs.feed,
        consumers.UserCountsConsumer(
            folder,
            repartition_small_input(inputs.interactions),
            inputs.catalogue,
            base_tables,
        ),
    )


def stream_features(
    spark: SparkSession, data_dir: InputSource, output_dir: str | None = None
) -> DataFrame:
    """Compute scalar features for each incoming user-title pair from the catalogue and the batch counts."""
    inputs = Inputs.of(spark, data_dir)
    folder = resolve_output_folder(spark, "stream_features", output_dir)
    features = PlainFeatures.build(inputs.interactions, inputs.catalogue)
    return replay(inputs.feed, consumers.EventFeaturesConsumer(folder, features))


def stream_predictions(
    spark: SparkSession,
    data_dir: InputSource,
    output_dir: str | None = None,
    training_dir: str | None = None,
    settings: BoostingSettings | None = None,
    promoted: bool = False,
) -> DataFrame:
    """Predict the score of each incoming pair with the fold models that ``cv_train`` saved in ``training_dir``.

    If ``promoted`` is set, use the retrained models instead, provided they have been promoted.
    """
    inputs = Inputs.of(spark, data_dir)
    folder = resolve_output_folder(spark, "stream_predictions", output_dir)
    if promoted:
        models, features = current_models(inputs, training_dir or output_dir, settings)
    else:
        models = load_fold_models(inputs, training_dir or output_dir, settings)
        features = PlainFeatures.build(
            inputs.interactions, inputs.catalogue, inputs.genres
        )
    return replay(
        inputs.feed, consumers.EventPredictionsConsumer(folder, features, models)
    )


def stream_daily_error(
    spark: SparkSession, data_dir: InputSource, output_dir: str | None = None
) -> DataFrame:
    """Track the daily RMSE of incoming scores against the training title means, to detect when retraining is due."""
    inputs = Inputs.of(spark, data_dir)
    folder = resolve_output_folder(spark, "stream_daily_error", output_dir)
    return replay(inputs.feed, consumers.DailyErrorConsumer(folder, inputs.train))
