"""Parse rating exports from raw lines ``(line_id, file_name, line_text)``, where each file has its own header.

Spark's CSV reader applies one column order to all files and does not report why a line is malformed, so lines are split
with column expressions and joined to their file's header. A large file is never collected into a single task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count_if,
    get,
    lit,
    posexplode,
    posexplode_outer,
    regexp_replace,
    size,
    split,
    transform,
    trim,
    when,
)

from scoreloom.operators.joins import lookup_join

STATUS_OK = "ok"
RATING_FIELDS = {"user_id": "bigint", "anime_id": "bigint", "score": "double"}

ID_PATTERN = r"\A[0-9]+\z"
SCORE_PATTERN = r"\A0*([1-9](\.[0-9]+)?|10(\.0+)?)\z"
INTEGER_PATTERN = r"\A-?[0-9]+\z"
NUMBER_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"

# Ordered from narrowest to widest.
FIELD_TYPES = ["bigint", "double", "string"]


def parse_ratings(lines: DataFrame) -> DataFrame:
    """Return one row per data line with its text and ``status``. ``ok`` lines have typed values, null if empty."""
    positions = (
        array_position("names", name).cast("int").alias(f"{name}_place")
        for name in RATING_FIELDS
    )
    df = _extract_data_lines(
        lines,
        _extract_headers(lines).select(
            "file_name", "header_id", "n_fields", *positions
        ),
    )
    df = df.withColumns(
        {
            name: coalesce(
                _trim_and_unquote(get("fields", col(f"{name}_place") - 1)), lit("")
            )
            for name in RATING_FIELDS
        }
    )
    user_id, anime_id, score = map(col, RATING_FIELDS)
    status = (
        when(size("fields") != col("n_fields"), "field_count")
        .when(~_is_bigint(user_id, ID_PATTERN), "bad_user")
        .when((anime_id != "") & ~_is_bigint(anime_id, ID_PATTERN), "bad_title")
        .when((score != "") & ~score.rlike(SCORE_PATTERN), "bad_score")
        .otherwise(STATUS_OK)
    )
    is_ok = col("status") == STATUS_OK
    typed_columns = (
        when(is_ok, col(name).try_cast(dtype)).alias(name)
        for name, dtype in RATING_FIELDS.items()
    )
    return df.withColumn("status", status).select(
        "line_id", "file_name", "line_text", "status", *typed_columns
    )


def infer_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type for each column of each file, using all lines whose field count matches the header.

    Columns with no values default to ``double``.
    """
    headers = _extract_headers(lines)
    field = col("field")
    type_index = (
        when(_is_bigint(field, INTEGER_PATTERN), 0)
        .when(field.rlike(NUMBER_PATTERN), 1)
        .when(field != "", 2)
    )
    column_stats = (
        _extract_data_lines(lines, headers.drop("names"))
        .filter(size("fields") == col("n_fields"))
        .select("file_name", posexplode_outer("fields").alias("column_no", "field"))
        .withColumn("field", _trim_and_unquote(field))
        .groupBy("file_name", "column_no")
        .agg(
            F.max(type_index).alias("width"),
            count_if(field != "").alias("n_values"),
            count_if(field == "").alias("n_empty"),
        )
    )
    return (
        headers.select(
            "file_name", posexplode("names").alias("column_no", "column_name")
        )
        .join(column_stats, ["file_name", "column_no"], "left")
        .fillna({"width": FIELD_TYPES.index("double"), "n_values": 0, "n_empty": 0})
        .withColumn("inferred_type", get(lit(FIELD_TYPES), "width"))
        .select(
            "file_name",
            "column_no",
            "column_name",
            "inferred_type",
            "n_values",
            "n_empty",
        )
    )


def _extract_headers(lines: DataFrame) -> DataFrame:
    header_ids = lines.groupBy("file_name").agg(F.min("line_id").alias("line_id"))
    fields = split(_clean_line(col("line_text")), ",")
    return lines.join(header_ids, ["file_name", "line_id"], "left_semi").select(
        "file_name",
        col("line_id").alias("header_id"),
        transform(fields, _trim_and_unquote).alias("names"),
        size(fields).alias("n_fields"),
    )


def _extract_data_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    content = _clean_line(col("line_text"))
    return (
        lookup_join(lines, headers, "file_name", "inner", salt_by="line_id")
        .filter((col("line_id") > col("header_id")) & (content != ""))
        .withColumn("fields", split(content, ","))
    )


def _clean_line(line: Column) -> Column:
    """Strip a leading byte order mark and a trailing carriage return."""
    return regexp_replace(line, r"\A\x{FEFF}|\r\z", "")


def _trim_and_unquote(field: Column) -> Column:
    """Trim surrounding spaces, then remove one pair of enclosing quotes."""
    return regexp_replace(trim(field), r'(?s)\A"(.*)"\z', "$1")


def _is_bigint(text: Column, pattern: str) -> Column:
    return text.rlike(pattern) & text.try_cast("bigint").isNotNull()
