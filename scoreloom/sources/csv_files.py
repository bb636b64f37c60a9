"""Read and write UTF-8 CSV with headers, using RFC 4180 quoting so that any text survives a round trip."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import DataType, StructField, StructType

from scoreloom.operators.numbering import add_row_index_from_runs
from scoreloom.sources import files
from scoreloom.sources.schemas import require_columns

CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(frame: DataFrame, path: str) -> None:
    frame.write.options(**CSV_OPTIONS).csv(path)


def write_single_csv(ordered: DataFrame, path: str) -> None:
    """Write a single new CSV file with one header, preserving row order.

    Tasks write headerless part files in parallel, which are then concatenated.
    """
    spark = ordered.sparkSession
    staging_dir = files.TemporaryFolder(spark, path.rpartition("/")[0] or ".")
    parts_dir = f"{staging_dir.path}/parts"
    try:
        ordered.write.options(**CSV_OPTIONS | {"header": False}).csv(parts_dir)
        files.write_text(
            spark,
            f"{parts_dir}/header",
            ",".join(map(_quote_field, ordered.columns)) + "\n",
        )
        parts = sorted(
            (
                name
                for name in files.list_names(spark, parts_dir)
                if name.startswith("part-")
            ),
            key=_part_sort_key,
        )
        files.concat_files(
            spark,
            [f"{parts_dir}/{name}" for name in ("header", *parts)],
            f"{parts_dir}/whole",
        )
        files.move(spark, f"{parts_dir}/whole", path)
    finally:
        staging_dir.remove()


def _quote_field(field: str) -> str:
    return (
        '"' + field.replace('"', '""') + '"' if re.search(r'[",\r\n]', field) else field
    )


def _part_sort_key(name: str) -> tuple[int, ...]:
    """Return a part file's task number and file counter. Lexicographic order is wrong beyond 100,000 parts."""
    return tuple(map(int, re.fullmatch(r"part-(\d+)-.*-c(\d+)\.csv", name).groups()))


def with_row_index(df: DataFrame, name: str) -> DataFrame:
    """Add a zero-based row index ordered by file path and position in the file. ``df`` must be a direct file scan."""
    split_cols = {
        "_file": col("_metadata.file_path"),
        "_start": col("_metadata.file_block_start"),
    }
    return add_row_index_from_runs(
        df.withColumns(split_cols), list(split_cols), name
    ).drop(*split_cols)


def read_csv(
    spark: SparkSession,
    path: str,
    columns: dict[str, str] | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Read a CSV file or directory. Empty strings become null, and a malformed record fails the job.

    ``columns`` maps names to types. Columns are matched by header name, and extra columns are dropped. If it includes
    ``row_id`` and the header doesn't, a zero-based row index is generated. Without ``columns``, the schema is inferred.
    ``multi_line`` allows line breaks in quoted fields, at the cost of reading each file in a single task.
    """

    def make_reader(**options):
        return spark.read.options(
            **CSV_OPTIONS, multiLine=multi_line, mode="FAILFAST", **options
        )

    if columns is None:
        return make_reader(inferSchema=True).csv(path)

    header = make_reader().csv(path).columns
    source_cols = [name for name in columns if name != "row_id" or name in header]
    require_columns(header, source_cols, path)
    schema = StructType(
        [
            StructField(name, DataType.fromDDL(columns.get(name, "string")))
            for name in header
        ]
    )
    df = make_reader(enforceSchema=False).schema(schema).csv(path)
    if len(source_cols) < len(columns):
        df = with_row_index(df.select(*source_cols), "row_id")
    return df.select(*columns)


def require_single_lines(spark: SparkSession, path: str) -> None:
    """Raise if a line ends inside a quoted field. The CSV parser only detects this in the columns a job reads."""
    field_pattern = r'(?:"(?:[^"]++|"")*+"|[^",][^,]*+)?+'
    unterminated_df = spark.read.text(path).filter(
        col("value").rlike(rf'^(?:{field_pattern},)*+"(?:[^"]++|"")*+$')
    )
    if (line := unterminated_df.first()) is not None:
        raise ValueError(
            f"{path} has a field with a line break, so it needs multi_line: {line.value[:80]}"
        )
