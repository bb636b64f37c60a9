"""Jobs that compute the base features, individually or as a combined table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col

from scoreloom.operators import counts
from scoreloom.operators.features import (
    RATE_FEATURES,
    USER_FEATURES,
    PlainFeatures,
    build_title_features,
)
from scoreloom.operators.interactions import (
    ROW_COLUMNS,
    ROW_KEY,
    check_row_count,
    mask_test_scores,
)
from scoreloom.operators.partitioning import repartition_small_input
from scoreloom.session import using_settings
from scoreloom.sources.inputs import InputSource, Inputs
from scoreloom.sources.schemas import CATALOGUE_COUNT_COLUMNS
from scoreloom.sources.stored import StoredTable, VersionedFolder
from scoreloom.sources.workspace import resolve_output_folder

# Concurrent writers keep one file open per split, so tasks can skip sorting the wide rows by split before writing.
_UNSORTED_WRITE_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "4"}


def franchise_key(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Derive a short franchise key from each title's name to group related sequels and films."""
    return counts.title_franchises(Inputs.of(spark, data_dir).catalogue)


def aired_year(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Extract the first year aired from each title's free-text air dates."""
    return build_title_features(Inputs.of(spark, data_dir).catalogue).select(
        "anime_id", "aired_year"
    )


def duration_minutes(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Parse each title's free-text duration into minutes."""
    return build_title_features(Inputs.of(spark, data_dir).catalogue).select(
        "anime_id", "duration_min"
    )


def engagement_rates(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Compute the ratios of each title's dropped, completed and watching counts to its plan-to-watch count."""
    return build_title_features(Inputs.of(spark, data_dir).catalogue).select(
        "anime_id", *RATE_FEATURES
    )


def explode_genres(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Explode each title's genre list into one row per tag."""
    return counts.explode_title_tags(Inputs.of(spark, data_dir).catalogue)


def user_count(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Count each user's interactions across train and test."""
    return counts.user_counts(Inputs.of(spark, data_dir).interactions)


def user_genre_count(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Count each user's interactions per genre tag."""
    inputs = Inputs.of(spark, data_dir)
    return counts.user_tag_counts(
        repartition_small_input(inputs.interactions), inputs.catalogue
    )


def user_franchise_count(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Count each user's interactions per franchise."""
    inputs = Inputs.of(spark, data_dir)
    return counts.user_franchise_counts(
        inputs.interactions, counts.title_franchises(inputs.catalogue)
    )


def user_genre_pivot(
    spark: SparkSession, data_dir: InputSource, output_dir: str | None = None
) -> DataFrame:
    """Pivot user genre counts to one column per model genre and save the table, omitting users with no genre data."""
    inputs = Inputs.of(spark, data_dir)
    profiles = counts.build_user_profiles(
        inputs.interactions, inputs.catalogue, inputs.genres
    ).dropna(subset="genre_counts")
    table = StoredTable(
        spark,
        f"{resolve_output_folder(spark, 'user_genre_pivot', output_dir)}/user_genres",
    )
    count_columns = [f"count_{i}" for i in range(len(inputs.genres))]
    saved_df = table.save(counts.widen_genre_counts(profiles, inputs.genres)).toDF(
        "user_id", *count_columns
    )
    return saved_df.select(
        "user_id", array(*count_columns).cast("array<bigint>").alias("genre_counts")
    )


def feature_table(
    spark: SparkSession, data_dir: InputSource, output_dir: str | None = None
) -> DataFrame:
    """Build all text, count and ratio features across train and test, and save them partitioned by split."""
    inputs = Inputs.of(spark, data_dir)
    features = PlainFeatures.build(inputs.interactions, inputs.catalogue, inputs.genres)
    features_df = features.attach(repartition_small_input(inputs.interactions)).select(
        *ROW_COLUMNS,
        "franchise",
        *CATALOGUE_COUNT_COLUMNS,
        *USER_FEATURES,
        "genre_counts",
        "aired_year",
        "duration_min",
        *RATE_FEATURES,
    )
    table = StoredTable(
        spark,
        f"{resolve_output_folder(spark, 'feature_table', output_dir)}/plain_features",
    )
    with using_settings(spark, _UNSORTED_WRITE_CONF):
        return table.save(
            features_df,
            partition_by=["split"],
            check=lambda saved_df: check_row_count(saved_df, inputs.interactions),
            compact=True,
            genres=inputs.genres,
        )


def design_matrix(
    spark: SparkSession, data_dir: InputSource, output_dir: str | None = None
) -> DataFrame:
    """Return each row's label and base features assembled in model input order, and save the ordered feature names."""
    inputs = Inputs.of(spark, data_dir)
    features = PlainFeatures.build(inputs.interactions, inputs.catalogue, inputs.genres)
    design = features.design(
        repartition_small_input(mask_test_scores(inputs.interactions))
    )
    names_folder = VersionedFolder(
        spark,
        f"{resolve_output_folder(spark, 'design_matrix', output_dir)}/feature_names",
    )
    names_folder.add_version(feature_names=design.names)
    return design.assemble().select(
        *ROW_KEY, col("score").cast("double").alias("label"), "features"
    )
