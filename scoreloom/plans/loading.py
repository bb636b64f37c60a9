"""Jobs that load, validate and union the input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, count

from scoreloom.operators import csv_lines
from scoreloom.operators.audits import run_input_checks
from scoreloom.operators.counts import user_counts
from scoreloom.operators.interactions import (
    ROW_COLUMNS,
    ROW_KEY,
    check_row_count,
    get_first_rows_per_split,
    build_oof_base,
    with_catalogue,
    with_row_numbers,
)
from scoreloom.session import run_concurrently
from scoreloom.sources.inputs import PIPELINE_TABLES, InputSource, Inputs
from scoreloom.sources.schemas import CATALOGUE_COLUMNS
from scoreloom.sources.stored import BatchTable, StoredTable
from scoreloom.sources.workspace import materialize, resolve_output_folder


def load_inputs(
    spark: SparkSession, data_dir: InputSource, output_dir: str | None = None
) -> DataFrame:
    """Export the four inputs to CSV, reload them and return the union of train and test with catalogue columns."""
    folder = resolve_output_folder(spark, "load_inputs", output_dir)
    return load_rows(Inputs.of(spark, data_dir).export_csv(f"{folder}/csv"), folder)


def load_rows(inputs: Inputs, output_dir: str) -> DataFrame:
    """Union and enrich the interactions and save the out-of-fold base table. Fail on missing or malformed input."""
    inputs.require(*PIPELINE_TABLES)
    enriched_df = with_catalogue(inputs.interactions, inputs.catalogue).select(
        *ROW_COLUMNS, *CATALOGUE_COLUMNS
    )
    check_row_count(enriched_df, inputs.interactions)
    # Force the template to be parsed: it contributes no output columns, so no other action would read its rows.
    inputs.template.agg(*map(count, inputs.template.columns)).first()
    StoredTable(inputs.spark, f"{output_dir}/oof_skeleton").save(
        build_oof_base(inputs.interactions)
    )
    return enriched_df


def validate_inputs(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Count the rows that violate each data quality check on train, test, catalogue and template, without raising."""
    inputs = Inputs.of(spark, data_dir)
    return run_input_checks(inputs.interactions, inputs.catalogue, inputs.template)


def stack_and_number_rows(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Union train and test with consecutive row numbers, train first, so they can be split again by position."""
    return with_row_numbers(Inputs.of(spark, data_dir).interactions).select(
        "row_no", *ROW_COLUMNS
    )


def enrich_interactions(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Left join the catalogue columns onto the interactions, keeping rows with no matching title."""
    inputs = Inputs.of(spark, data_dir)
    enriched_df = with_catalogue(inputs.interactions, inputs.catalogue)
    return enriched_df.select(
        *ROW_KEY, "user_id", "anime_id", "matched", *CATALOGUE_COLUMNS
    )


def preview_rows(spark: SparkSession, data_dir: InputSource, n: int = 5) -> DataFrame:
    """Return the first ``n`` rows of each split with the title name and the user's interaction count."""
    inputs = Inputs.of(spark, data_dir)
    head_df = get_first_rows_per_split(inputs.interactions, n)
    names = inputs.catalogue.join(broadcast(head_df), "anime_id", "left_semi").select(
        "anime_id", "japanese_name"
    )
    counts = user_counts(
        inputs.interactions.join(broadcast(head_df), "user_id", "left_semi")
    )
    preview_df = head_df.join(names, "anime_id", "left").join(counts, "user_id")
    return preview_df.select("place", *ROW_COLUMNS, "japanese_name", "user_count")


def ingest_rating_csv(
    spark: SparkSession, data_dir: InputSource, output_dir: str | None = None
) -> DataFrame:
    """Parse raw CSV exports into the typed ``ratings`` table and write invalid lines to ``quarantine``.

    Previously ingested lines are skipped, so the job is idempotent and can be rerun as new exports arrive.
    """
    folder = resolve_output_folder(spark, "ingest_rating_csv", output_dir)
    parsed_df = materialize(
        csv_lines.parse_ratings(Inputs.of(spark, data_dir).table("rating_csv_lines"))
    )
    is_valid = col("status") == csv_lines.STATUS_OK

    def append_new_lines(table_name: str, lines: DataFrame) -> DataFrame:
        table = BatchTable(spark, f"{folder}/{table_name}")
        if table.exists():
            lines = lines.join(table.read(), ["file_name", "line_id"], "left_anti")
        if not (table.exists() and lines.isEmpty()):
            table.append(lines.orderBy("line_id"))
        return table.read()

    ratings, quarantine = run_concurrently(
        spark,
        lambda: append_new_lines(
            "ratings", parsed_df.filter(is_valid).drop("line_text")
        ),
        lambda: append_new_lines(
            "quarantine", parsed_df.filter(~is_valid).drop(*csv_lines.RATING_FIELDS)
        ),
    )
    return ratings.unionByName(quarantine.drop("line_text"), allowMissingColumns=True)


def infer_csv_types(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Infer the column types of each raw CSV export from all its lines."""
    return csv_lines.infer_types(Inputs.of(spark, data_dir).table("rating_csv_lines"))
