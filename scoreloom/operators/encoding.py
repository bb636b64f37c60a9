"""Dictionary encoding of the categorical columns, with dense, sorted codes.

All dictionaries are stored in one table ``(column_name, attr_value, code)``, with ids as strings. Codes start at 0 and
follow ascending order: ids by their native type, strings by code point, and null last with its own code. MLlib's
``StringIndexer`` is not used because it would sort ids as strings and hold every value in a single process.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    broadcast,
    col,
    count,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from scoreloom.operators.joins import lookup_join
from scoreloom.operators.numbering import add_row_index
from scoreloom.operators.views import VIEW_COLUMNS, get_observed_titles
from scoreloom.sources.schemas import ID_COLUMNS
from scoreloom.sources.workspace import materialize

CATEGORICAL_COLUMNS = ("user_id", *VIEW_COLUMNS.values())
VALUE_KEY = ("column_name", "attr_value")


def code_column(column: str) -> str:
    return f"{column}_encoded"


@dataclass(frozen=True)
class Encoding:
    """The code ``dictionaries``, and ``titles``, which maps each observed ``anime_id`` to its attribute codes."""

    dictionaries: DataFrame
    titles: DataFrame

    @classmethod
    def fit(
        cls,
        interactions: DataFrame,
        catalogue: DataFrame | None,
        columns: Sequence[str] = CATEGORICAL_COLUMNS,
    ) -> "Encoding":
        """Assign codes to the values of ``columns`` observed in ``interactions``. The id columns need no catalogue."""
        title_columns = [column for column in columns if column != "user_id"]
        title_values = materialize(
            _unpivot_columns(
                get_observed_titles(interactions, catalogue), title_columns, "anime_id"
            )
        )
        values = title_values.drop("anime_id").distinct()
        if "user_id" in columns:
            values = values.unionByName(
                _unpivot_columns(interactions.select("user_id").distinct(), ["user_id"])
            )
        dictionaries = _assign_codes(values)
        codes = [
            F.max(when(col("column_name") == c, col("code"))).alias(code_column(c))
            for c in title_columns
        ]
        encoded_df = lookup_join(
            title_values, dictionaries, VALUE_KEY, salt_by="anime_id", null_safe=True
        )
        return cls(
            dictionaries, materialize(encoded_df.groupBy("anime_id").agg(*codes))
        )

    def dictionary(self, column: str) -> DataFrame:
        return self.dictionaries.filter(col("column_name") == column).select(
            "attr_value", "code"
        )

    def user_codes(self) -> DataFrame:
        user_id = (
            col("attr_value")
            .cast(self.titles.schema["anime_id"].dataType)
            .alias("user_id")
        )
        return self.dictionary("user_id").select(
            user_id, col("code").alias(code_column("user_id"))
        )

    def encode(self, interactions: DataFrame) -> DataFrame:
        """Add ``<column>_encoded`` for every column, using two joins regardless of the number of columns."""
        df = lookup_join(interactions, self.user_codes(), "user_id")
        return lookup_join(
            df, self.titles, "anime_id", null_safe=True, keys_from=interactions
        )


def build_id_dictionaries(interactions: DataFrame) -> DataFrame:
    """Build the ``user_id`` and ``anime_id`` dictionaries, which need no catalogue."""
    users, titles = (
        _unpivot_columns(interactions.select(column).distinct(), [column])
        for column in ID_COLUMNS
    )
    return _assign_codes(users.unionByName(titles))


def assign_new_id_codes(dictionaries: DataFrame, events: DataFrame) -> DataFrame:
    """Return dictionary rows for the unseen ids in ``events``, assigning the next available codes in arrival order."""
    users, titles = (
        _unpivot_columns(
            events.groupBy(column).agg(F.min("received_at").alias("first_seen")),
            [column],
            "first_seen",
        )
        for column in ID_COLUMNS
    )
    new_ids = lookup_join(
        users.unionByName(titles),
        dictionaries,
        VALUE_KEY,
        "left_anti",
        salt_by="id",
        null_safe=True,
    )
    sizes = dictionaries.groupBy("column_name").agg(count("*").alias("size"))
    return (
        _assign_codes(new_ids, "first_seen")
        .join(
            broadcast(sizes.filter(col("column_name").isin(*ID_COLUMNS))),
            "column_name",
            "left",
        )
        .select(*VALUE_KEY, (col("code") + zeroifnull("size")).alias("code"))
    )


def _unpivot_columns(
    df: DataFrame, columns: Sequence[str], *passthrough_columns: str
) -> DataFrame:
    """Unpivot ``columns`` to long format. For id columns, ``id`` holds the value in its native type for sorting."""
    id_type = next(dtype for name, dtype in df.dtypes if name in ID_COLUMNS)
    entries = [
        struct(
            lit(column).alias("column_name"),
            col(column).cast("string").alias("attr_value"),
            (col(column) if column in ID_COLUMNS else lit(None).cast(id_type)).alias(
                "id"
            ),
        )
        for column in columns
    ]
    return df.select(*passthrough_columns, inline(array(*entries)))


def _assign_codes(values: DataFrame, *leading_sort_keys: str) -> DataFrame:
    sort_keys = [*leading_sort_keys, asc_nulls_last("id"), asc_nulls_last("attr_value")]
    return add_row_index(values, sort_keys, "code", within="column_name").select(
        *VALUE_KEY, "code"
    )
