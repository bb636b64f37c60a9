"""Consumers of the rating feed. Each incrementally updates one or two stored tables with exactly-once semantics."""

import threading
from abc import ABC, abstractmethod
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    count,
    count_if,
    lit,
    posexplode,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from scoreloom.functions.numeric import (
    MAX_SCORE,
    MIN_SCORE,
    clamp_score,
    is_valid_score,
)
from scoreloom.functions.text import franchise_key, split_tags
from scoreloom.functions.times import is_late, utc_date
from scoreloom.operators.cross_validation import FoldModels
from scoreloom.operators.features import SCALAR_FEATURES, PlainFeatures
from scoreloom.operators.interactions import with_catalogue
from scoreloom.operators.joins import (
    USER_BLOCK,
    repartition_by_user,
    lookup_join,
    get_user_grouping_columns,
)
from scoreloom.operators.upserts import PAIR, add_up
from scoreloom.session import using_settings
from scoreloom.sources.schemas import to_ddl, get_table_schema
from scoreloom.sources.stored import BatchTable, register_base_tables
from scoreloom.sources.workspace import materialize, scratch_scope

# Deduplication state never expires, so keep it on disk in RocksDB and checkpoint only the changelog.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

FEED_SCHEMA = to_ddl(get_table_schema("rating_feed"))

# A streaming query copies the session config on start, so queries must start one at a time.
_QUERY_START_LOCK = threading.Lock()


class FeedConsumer(ABC):
    """Streams Parquet files from a folder and passes each deduplicated micro-batch to :meth:`store`.

    Events may be redelivered at any later time, so they are deduplicated by ``event_id`` without a watermark. After a
    restart Spark replays the unfinished micro-batch with the same batch id, which the tables commit only once.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def store(self, events: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of deduplicated events to the stored tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current result from the stored tables."""

    def start(
        self,
        input_dir: str,
        trigger_interval: str | None = None,
        state_partitions: int | None = None,
        schema: str = FEED_SCHEMA,
        max_batch_bytes: int = 4 << 30,
    ) -> StreamingQuery:
        """Process the files available in ``input_dir`` and stop, or keep polling if ``trigger_interval`` is set.

        ``state_partitions`` is fixed on the first start and defaults to the session's shuffle partitions. ``schema``
        describes the input files. A backlog is processed in micro-batches of whole files up to ``max_batch_bytes``.
        """
        events = (
            self.spark.readStream.schema(schema)
            .option("maxBytesPerTrigger", max_batch_bytes)
            .parquet(input_dir)
        )
        writer = (
            events.dropDuplicates(["event_id"])
            .writeStream.foreachBatch(self._take)
            .option("checkpointLocation", f"{self.folder}/progress")
            .trigger(
                **(
                    {"processingTime": trigger_interval}
                    if trigger_interval
                    else {"availableNow": True}
                )
            )
        )
        shuffle_config = (
            {"spark.sql.shuffle.partitions": str(state_partitions)}
            if state_partitions
            else {}
        )
        with _QUERY_START_LOCK, using_settings(
            self.spark, STATE_STORE_CONFIG | shuffle_config
        ):
            return writer.start()

    @scratch_scope()
    def _take(self, events: DataFrame, batch_id: int) -> None:
        events.persist()
        try:
            # Read every partition so its ids reach the state store, even if the tables already committed this batch.
            events.count()
            self.store(events, batch_id)
        finally:
            events.unpersist()


class IngestionConsumer(FeedConsumer):
    """Writes valid events to ``ratings``, partitioned by date received, and invalid events to ``quarantine``."""

    def __init__(self, folder: str, catalogue: DataFrame):
        super().__init__(catalogue.sparkSession, folder)
        self.titles = catalogue.select("anime_id")
        self.ratings = BatchTable(
            self.spark, f"{folder}/ratings", partition_by=["received_on"]
        )
        self.quarantine = BatchTable(self.spark, f"{folder}/quarantine")

    def store(self, events: DataFrame, batch_id: int) -> None:
        status = (
            when(col("anime_id").isNull(), "no_title")
            .when(~col("score").between(MIN_SCORE, MAX_SCORE), "bad_score")
            .when(col("rated_at").isNull(), "no_time")
            .otherwise("ok")
        )
        flagged_df = with_catalogue(events, self.titles, salt_by="event_id").select(
            "event_id",
            *PAIR,
            "score",
            "rated_at",
            utc_date(col("received_at")).alias("received_on"),
            status.alias("status"),
            col("matched").alias("in_catalogue"),
            is_late(col("rated_at"), col("received_at")).alias("is_late"),
        )
        self.ratings.add(flagged_df.filter("status = 'ok'"), batch_id)
        self.quarantine.add(flagged_df.filter("status != 'ok'"), batch_id)

    def result(self) -> DataFrame:
        return self.ratings.read().unionByName(self.quarantine.read())


class LatestRatingsConsumer(FeedConsumer):
    """Upserts the latest score for each user and title, ordered by ``rated_at`` with ``event_id`` as tiebreaker."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = BatchTable(spark, f"{folder}/latest_ratings", self._merge)

    @staticmethod
    def _merge(df: DataFrame) -> DataFrame:
        return df.groupBy(*PAIR).agg(
            F.max("latest").alias("latest"), F.sum("n_events").alias("n_events")
        )

    def store(self, events: DataFrame, batch_id: int) -> None:
        valid_df = events.filter(
            col("anime_id").isNotNull() & is_valid_score(col("score"))
        )
        updates_df = valid_df.withColumns(
            {"latest": struct("rated_at", "event_id", "score"), "n_events": lit(1)}
        )
        self.table.add(self._merge(updates_df), batch_id)

    def result(self) -> DataFrame:
        return self.table.read().select(
            *PAIR, "latest.event_id", "latest.score", "latest.rated_at", "n_events"
        )


class UserCountsConsumer(FeedConsumer):
    """Maintains running total, genre and franchise counts per user, initialized from ``interactions``.

    ``base_tables`` is the fingerprint of the source tables. A folder initialized from different tables is rejected.
    """

    KEYS = ("user_id", "counter", "attr_value")
    OPENING_BATCH = -1

    def __init__(
        self,
        folder: str,
        interactions: DataFrame,
        catalogue: DataFrame,
        base_tables: dict[str, str],
    ):
        super().__init__(catalogue.sparkSession, folder)
        register_base_tables(self.spark, f"{folder}/user_counts", base_tables)
        tags = split_tags(col("genres"))
        franchise = franchise_key(col("japanese_name"))
        self.titles = materialize(
            catalogue.select(
                "anime_id", tags.alias("tags"), franchise.alias("franchise")
            )
        )
        self.table = BatchTable(
            self.spark,
            f"{folder}/user_counts",
            partial(add_up, keys=self.KEYS, count="n_rows"),
        )
        if not self.table.exists():
            self.table.add(
                self._count(interactions, salt_by="row_id"), self.OPENING_BATCH
            )

    def _count(self, df: DataFrame, salt_by: str) -> DataFrame:
        attr_values = concat(array(lit(""), "franchise"), coalesce("tags", array()))
        counter = (
            when(col("place") == 0, "total")
            .when(col("place") == 1, "franchise")
            .otherwise("genre")
        )
        df = repartition_by_user(df, self.titles, salt_by=salt_by, weight=2)
        return (
            lookup_join(df, self.titles, "anime_id", salt_by=salt_by)
            .select(
                *get_user_grouping_columns(df),
                posexplode(attr_values).alias("place", "attr_value"),
            )
            .filter(col("attr_value").isNotNull())
            .withColumn("counter", counter)
            .groupBy(*get_user_grouping_columns(df), "counter", "attr_value")
            .agg(count("*").alias("n_rows"))
            .drop(USER_BLOCK)
        )

    def store(self, events: DataFrame, batch_id: int) -> None:
        self.table.add(self._count(events, salt_by="event_id"), batch_id)

    def result(self) -> DataFrame:
        return self.table.read()


class EventFeaturesConsumer(FeedConsumer):
    """Appends scalar features for each event, computed from static counts that the feed does not update."""

    def __init__(self, folder: str, features: PlainFeatures):
        super().__init__(features.titles.sparkSession, folder)
        self.features = features
        self.table = BatchTable(self.spark, f"{folder}/event_features")

    def store(self, events: DataFrame, batch_id: int) -> None:
        features_df = self.features.attach(events, salt_by="event_id")
        self.table.add(
            features_df.select("event_id", *PAIR, "franchise", *SCALAR_FEATURES),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.table.read()


class EventPredictionsConsumer(FeedConsumer):
    """Appends the fold models' mean prediction for each event, clamped to the rating scale."""

    def __init__(self, folder: str, features: PlainFeatures, models: FoldModels):
        super().__init__(features.titles.sparkSession, folder)
        self.features, self.models = features, models
        self.table = BatchTable(self.spark, f"{folder}/event_predictions")

    def store(self, events: DataFrame, batch_id: int) -> None:
        df = self.models.predict_average(
            self.features.design(events, salt_by="event_id")
        )
        self.table.add(
            df.select(
                "event_id", *PAIR, "score", clamp_score(col("raw_pred")).alias("pred")
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.table.read()


class DailyErrorConsumer(FeedConsumer):
    """Maintains daily aggregates for the RMSE of a baseline that predicts each title's mean training score.

    Late events are counted toward the date they were rated, no matter how late they arrive.
    """

    def __init__(self, folder: str, train_df: DataFrame):
        super().__init__(train_df.sparkSession, folder)
        self.title_means = materialize(
            train_df.groupBy("anime_id").agg(avg("score").alias("title_mean"))
        )
        self.overall_mean = train_df.agg(avg("score")).first()[0] or 0.0
        sum_by_day = partial(add_up, keys=["rated_on"], count="n_events")
        self.table = BatchTable(self.spark, f"{folder}/daily_error", sum_by_day)

    def store(self, events: DataFrame, batch_id: int) -> None:
        valid_df = events.filter(
            col("rated_at").isNotNull() & is_valid_score(col("score"))
        )
        pred = clamp_score(coalesce("title_mean", lit(self.overall_mean)))
        daily_df = (
            lookup_join(valid_df, self.title_means, "anime_id", salt_by="event_id")
            .groupBy(utc_date(col("rated_at")).alias("rated_on"))
            .agg(
                count("*").alias("n_events"),
                count_if(is_late(col("rated_at"), col("received_at"))).alias("n_late"),
                F.sum("score").alias("scores"),
                F.sum(pred).alias("preds"),
                F.sum(F.pow(col("score") - pred, 2)).alias("squared_errors"),
            )
        )
        self.table.add(daily_df, batch_id)

    def result(self) -> DataFrame:
        return self.table.read().selectExpr(
            "rated_on",
            "n_events",
            "n_late",
            "scores / n_events AS mean_score",
            "preds / n_events AS mean_pred",
            "sqrt(squared_errors / n_events) AS rmse",
        )
