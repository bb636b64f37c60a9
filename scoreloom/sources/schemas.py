"""Input table schemas, declared as mappings from column name to Spark SQL type."""

from collections.abc import Container, Iterable

CATALOGUE_TEXT_COLUMNS = (
    "japanese_name",
    "genres",
    "producers",
    "licensors",
    "studios",
    "source",
    "aired",
    "duration",
)
CATALOGUE_COUNT_COLUMNS = (
    "members",
    "watching",
    "completed",
    "on_hold",
    "dropped",
    "plan_to_watch",
)
CATALOGUE_COLUMNS = CATALOGUE_TEXT_COLUMNS + CATALOGUE_COUNT_COLUMNS

ID_COLUMNS = ("user_id", "anime_id")

_PAIR_SCHEMA = {"user_id": "bigint", "anime_id": "bigint"}
_ANIME_SCHEMA = {
    "anime_id": "bigint",
    **dict.fromkeys(CATALOGUE_TEXT_COLUMNS, "string"),
    **dict.fromkeys(CATALOGUE_COUNT_COLUMNS, "bigint"),
}

TABLES = {
    "train_ratings": {"row_id": "bigint", **_PAIR_SCHEMA, "score": "int"},
    "test_pairs": {"row_id": "bigint", **_PAIR_SCHEMA},
    "sample_submission": {"row_id": "bigint", "score": "double"},
    "anime": _ANIME_SCHEMA,
    "model_genres": {"genre": "string"},
    "anime_updates": {
        "update_id": "bigint",
        "updated_at": "timestamp",
        **_ANIME_SCHEMA,
    },
    "rating_feed": {
        "event_id": "bigint",
        **_PAIR_SCHEMA,
        "score": "int",
        "rated_at": "timestamp",
        "received_at": "timestamp",
    },
    "rating_csv_lines": {
        "line_id": "bigint",
        "file_name": "string",
        "line_text": "string",
    },
}


def get_table_schema(
    table: str, id_type: str = "bigint", score_type: str = "int"
) -> dict[str, str]:
    """Return an input table's schema, using ``id_type`` for user and title IDs and ``score_type`` for rating scores."""
    columns = {
        name: id_type if name in ID_COLUMNS else dtype
        for name, dtype in TABLES[table].items()
    }
    return columns | {"score": score_type} if columns.get("score") == "int" else columns


def to_ddl(columns: dict[str, str]) -> str:
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())


def require_columns(
    actual_cols: Container[str], required_cols: Iterable[str], source_name: str
) -> None:
    """Raise a ``ValueError`` listing all required columns that are missing from ``source_name``."""
    missing_cols = [name for name in required_cols if name not in actual_cols]
    if missing_cols:
        raise ValueError(f"{source_name} lacks the columns {missing_cols}.")
