"""Jobs that label-encode categorical columns and build count matrices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from scoreloom.operators.encoding import (
    CATEGORICAL_COLUMNS,
    Encoding,
    code_column,
    build_id_dictionaries,
    assign_new_id_codes,
)
from scoreloom.operators.features import PlainFeatures
from scoreloom.operators.folds import FoldScheme, assign_balanced_user_folds
from scoreloom.operators.interactions import (
    ROW_COLUMNS,
    ROW_KEY,
    TRAIN,
    mask_test_scores,
)
from scoreloom.operators.joins import repartition_by_user, lookup_join
from scoreloom.operators.partitioning import repartition_small_input
from scoreloom.operators.views import compute_view_counts
from scoreloom.session import run_concurrently
from scoreloom.sources.inputs import InputSource, Inputs
from scoreloom.sources.schemas import ID_COLUMNS
from scoreloom.sources.stored import BatchTable, StoredTable
from scoreloom.sources.workspace import resolve_output_folder


def label_dictionaries(
    spark: SparkSession, data_dir: InputSource, output_dir: str | None = None
) -> DataFrame:
    """Build and save the sorted value-to-code dictionaries for the eight categorical columns."""
    inputs = Inputs.of(spark, data_dir)
    table = StoredTable(
        spark,
        f"{resolve_output_folder(spark, 'label_dictionaries', output_dir)}/dictionaries",
    )
    return table.save(Encoding.fit(inputs.interactions, inputs.catalogue).dictionaries)


def label_encode(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Label-encode the eight categorical columns of each interaction with consecutive codes in sorted value order."""
    inputs = Inputs.of(spark, data_dir)
    encoded_df = Encoding.fit(inputs.interactions, inputs.catalogue).encode(
        inputs.interactions
    )
    return encoded_df.select(*ROW_KEY, *map(code_column, CATEGORICAL_COLUMNS))


def encoded_features(
    spark: SparkSession, data_dir: InputSource, scheme: FoldScheme = FoldScheme()
) -> DataFrame:
    """Return each row with its base features, label-encoded IDs (numeric or string, in sorted order) and user fold."""
    inputs = Inputs.of(spark, data_dir)
    interactions = inputs.interactions
    features, encoding, folds = run_concurrently(
        spark,
        lambda: PlainFeatures.build(interactions, inputs.catalogue, inputs.genres),
        lambda: Encoding.fit(interactions, None, ID_COLUMNS),
        lambda: assign_balanced_user_folds(inputs.train, scheme.n_user_folds),
    )
    partitioned_df = repartition_by_user(
        mask_test_scores(interactions), encoding.dictionaries, features.user_franchises
    )
    df = encoding.encode(partitioned_df)
    df = lookup_join(
        df, folds.select("user_id", "user_fold"), "user_id", keys_from=partitioned_df
    )
    user_fold = when(col("split") == TRAIN, col("user_fold")).alias("user_fold")
    return (
        features.design(df)
        .assemble()
        .select(*ROW_COLUMNS, "features", *map(code_column, ID_COLUMNS), user_fold)
    )


def count_matrices(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Count interactions per user and attribute value for all seven views, as sparse matrices."""
    inputs = Inputs.of(spark, data_dir)
    return compute_view_counts(
        repartition_small_input(inputs.interactions), inputs.catalogue
    )


def extend_dictionaries(
    spark: SparkSession, data_dir: InputSource, output_dir: str | None = None
) -> DataFrame:
    """Append new users and titles from the feed to the stored ID dictionaries, preserving existing codes."""
    inputs = Inputs.of(spark, data_dir)
    table = BatchTable(
        spark,
        f"{resolve_output_folder(spark, 'extend_dictionaries', output_dir)}/id_dictionaries",
    )
    if not table.exists():
        table.append(
            build_id_dictionaries(inputs.interactions).withColumn("is_new", lit(False))
        )
    new_codes = assign_new_id_codes(table.read(), inputs.feed)
    if not new_codes.isEmpty():
        table.append(new_codes.withColumn("is_new", lit(True)))
    entity_id = col("attr_value").cast(inputs.id_type).alias("entity_id")
    return table.read().select("column_name", entity_id, "code", "is_new")
