"""Jobs that apply incremental updates to stored tables."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from scoreloom.operators import upserts
from scoreloom.operators.counts import user_tag_counts
from scoreloom.operators.partitioning import repartition_small_input
from scoreloom.sources.deliveries import split_into_batches
from scoreloom.sources.inputs import InputSource, Inputs
from scoreloom.sources.schemas import CATALOGUE_COLUMNS
from scoreloom.sources.stored import BatchTable, StoredTable, register_base_tables
from scoreloom.sources.workspace import resolve_output_folder

_USER_TAG_KEY = ["user_id", "tag"]
_MERGE_TAG_COUNTS = partial(upserts.add_up, keys=_USER_TAG_KEY, count="n_rows")


def merge_anime_updates(
    spark: SparkSession,
    data_dir: InputSource,
    output_dir: str | None = None,
    n_batches: int = 3,
) -> DataFrame:
    """Upsert catalogue updates into the stored catalogue, keeping the latest row per title.

    Duplicate updates and stale, out-of-order updates have no effect. Fails if the stored table was initialized
    from a different catalogue.
    """
    inputs = Inputs.of(spark, data_dir)
    folder = resolve_output_folder(spark, "merge_anime_updates", output_dir)
    updates_df = inputs.table("anime_updates").withColumn("original", lit(False))
    register_base_tables(spark, f"{folder}/catalogue", inputs.fingerprint("anime"))
    table = BatchTable(spark, f"{folder}/catalogue", upserts.merge_titles)
    base_df = inputs.catalogue.withColumn("original", lit(True))
    table.add(
        updates_df.limit(0).unionByName(base_df, allowMissingColumns=True), batch=0
    )
    for batch_df in split_into_batches(updates_df, col("update_id"), n_batches):
        table.append(batch_df)

    outcome = _upsert_outcome(
        changed=col("update_id").isNotNull(), known=col("original")
    )
    return table.read().select("anime_id", *CATALOGUE_COLUMNS, "update_id", outcome)


def merge_rating_feed(
    spark: SparkSession,
    data_dir: InputSource,
    output_dir: str | None = None,
    n_batches: int = 3,
) -> DataFrame:
    """Upsert the rating feed into the stored train ratings, keeping the latest score per user and title.

    Rows with a null title or a null or out-of-range score go to ``quarantine``. Replaying a batch leaves both
    tables unchanged. Fails if the stored table was initialized from different train ratings.
    """
    inputs = Inputs.of(spark, data_dir)
    folder = resolve_output_folder(spark, "merge_rating_feed", output_dir)
    register_base_tables(
        spark, f"{folder}/ratings", inputs.fingerprint("train_ratings")
    )
    ratings_table = BatchTable(spark, f"{folder}/ratings", upserts.merge_ratings)
    quarantine_table = BatchTable(
        spark, f"{folder}/quarantine", lambda df: df.distinct()
    )
    schema_df = inputs.train.unionByName(inputs.feed, allowMissingColumns=True).limit(0)

    def upsert_batch(df: DataFrame) -> None:
        valid_df, rejected_df = upserts.split_usable(
            schema_df.unionByName(df, allowMissingColumns=True)
        )
        quarantine_table.append(rejected_df)
        ratings_table.append(upserts.as_rating_states(valid_df))

    if not ratings_table.exists():
        upsert_batch(inputs.train)
    for batch_df in split_into_batches(inputs.feed, col("event_id"), n_batches):
        upsert_batch(batch_df)

    return ratings_table.read().select(
        *upserts.PAIR,
        upserts.current_score(),
        col("trained.score").alias("old_score"),
        "event.event_id",
        _upsert_outcome(
            changed=col("event").isNotNull(), known=col("trained").isNotNull()
        ),
    )


def refresh_user_genre_counts(
    spark: SparkSession, data_dir: InputSource, output_dir: str | None = None
) -> DataFrame:
    """Incrementally apply catalogue updates to the stored user genre counts and return the changed counts.

    A full recompute runs only if the stored counts don't match the current interactions and catalogue. Otherwise
    a run appends only the delta from new updates, and writes nothing if there are none.
    """
    inputs = Inputs.of(spark, data_dir)
    folder = resolve_output_folder(spark, "refresh_user_genre_counts", output_dir)
    table = get_genre_counts_table(spark, folder)
    changes = StoredTable(spark, f"{folder}/genre_count_changes")
    interactions = repartition_small_input(inputs.interactions)
    catalogue = inputs.catalogue
    base_metadata = {
        "inputs": inputs.fingerprint("train_ratings", "test_pairs", "anime")
    }
    update_metadata = base_metadata | {"updates": inputs.fingerprint("anime_updates")}
    if table.details().get("inputs") != base_metadata["inputs"]:
        table.start_over(
            user_tag_counts(interactions, catalogue), **base_metadata, changes=None
        )
    if not changes.was_made_with(**update_metadata):
        changes.save(
            upserts.tag_count_changes(
                interactions, catalogue, inputs.table("anime_updates")
            ),
            **update_metadata,
        )

    if (applied_version := table.details()["changes"]) != changes.latest():
        reversal_df = (
            changes.load(applied_version).withColumn("n_rows", -col("n_rows"))
            if applied_version
            else changes.load().limit(0)
        )
        table.append(
            _MERGE_TAG_COUNTS(changes.load().union(reversal_df)),
            **base_metadata,
            changes=changes.latest(),
        )

    changed_df = changes.load().join(
        table.read().withColumnRenamed("n_rows", "new_count"), _USER_TAG_KEY, "left"
    )
    old_count = (col("new_count") - col("n_rows")).alias("old_count")
    return changed_df.fillna(0, "new_count").select(
        *_USER_TAG_KEY, old_count, "new_count"
    )


def get_genre_counts_table(spark: SparkSession, output_dir: str) -> BatchTable:
    """Return the table maintained by :func:`refresh_user_genre_counts`."""
    return BatchTable(spark, f"{output_dir}/user_genre_counts", _MERGE_TAG_COUNTS)


def _upsert_outcome(changed: Column, known: Column) -> Column:
    return (
        when(~changed, "kept")
        .when(known, "updated")
        .otherwise("inserted")
        .alias("outcome")
    )
