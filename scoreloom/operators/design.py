"""The design matrix: rows with named features in a fixed order."""

import itertools
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, count, expr, lit, zeroifnull

from scoreloom.operators.joins import (
    USER_BLOCK,
    repartition_by_user,
    equi_join,
    lookup_join,
)
from scoreloom.operators.partitioning import is_broadcastable
from scoreloom.sources.schemas import require_columns

# MLlib requires finite features. Trees depend only on ordering, so these sentinels replace infinite and missing values.
MAX_FEATURE_VALUE = 1e30
MISSING_SENTINEL = -2 * MAX_FEATURE_VALUE


class FeatureSource(NamedTuple):
    """The location of a feature: a scalar column, or index ``place`` in an array column of ``length`` elements."""

    column: str
    place: int | None = None
    length: int | None = None


FeatureLayout = Mapping[str, FeatureSource]


def scalar_layout(columns: Iterable[str]) -> FeatureLayout:
    return {column: FeatureSource(column) for column in columns}


def list_layout(column: str, names: Sequence[str]) -> FeatureLayout:
    """Map feature names to the elements of an array column. The array may be null, but its elements must be finite."""
    return {
        name: FeatureSource(column, index, len(names))
        for index, name in enumerate(names)
    }


class SideTable(NamedTuple):
    """A lookup ``table`` of features determined by a single join ``key``. The lookup is null-safe."""

    key: str
    table: DataFrame
    layout: FeatureLayout
    zero_if_null: Sequence[str]

    def features(self, rows: DataFrame, *kept: str) -> DataFrame:
        """Select the ``kept`` columns and the ``features`` array. ``rows`` must already have the table's columns."""
        filled_df = rows.withColumns(
            {
                name: zeroifnull(name)
                for name in self.zero_if_null
                if name in self.layout
            }
        )
        return filled_df.select(
            *kept, assemble_feature_array(filled_df, self.layout).alias("features")
        )


@dataclass(frozen=True)
class SideTables:
    """A design's feature sources: lookup ``tables`` by join key, and a function that attaches all other features."""

    tables: Mapping[str, DataFrame]
    attach_rest: Callable[[DataFrame], DataFrame] = lambda rows: rows
    zero_if_null: Sequence[str] = ()

    @cached_property
    def have_unique_keys(self) -> bool:
        return all(
            table.groupBy(key).count().filter("count > 1").isEmpty()
            for key, table in self.tables.items()
        )

    def without(
        self, columns: Iterable[str], attach_rest: Callable[[DataFrame], DataFrame]
    ) -> "SideTables":
        tables = {key: table.drop(*columns) for key, table in self.tables.items()}
        return replace(self, tables=tables, attach_rest=attach_rest)


@dataclass(frozen=True)
class Design:
    """Narrow ``rows``, a function to ``attach`` the feature columns to them, and the feature ``layout``.

    Features are many times larger than the narrow rows, so they are attached after filtering, counting and shuffling.
    The layout holds the continuous features; ``categorical`` lists additional columns that models treat as categories.
    With ``side_tables``, steps that process features independently can run per user and per title instead of per row.
    """

    rows: DataFrame
    layout: FeatureLayout
    attach: Callable[[DataFrame], DataFrame] = lambda rows: rows
    categorical: tuple[str, ...] = ()
    side_tables: SideTables | None = None

    @property
    def names(self) -> list[str]:
        return list(self.layout)

    def with_rows(self, rows: DataFrame) -> "Design":
        return replace(self, rows=rows)

    def select(self, names: Sequence[str]) -> "Design":
        """Select the given features in the given order, failing if any is missing."""
        require_columns(self.layout, names, "The design matrix")
        return replace(self, layout={name: self.layout[name] for name in names})

    def with_derived(self, expressions: Mapping[str, str]) -> "Design":
        """Add features defined as SQL expressions over the feature columns."""

        def attach(rows: DataFrame) -> DataFrame:
            return self.attach(rows).withColumns(
                {name: expr(sql) for name, sql in expressions.items()}
            )

        if not expressions:
            return self
        no_name_conflicts = self.rows.drop(*expressions).columns == self.rows.columns
        side_tables = (
            self.side_tables.without(expressions, attach)
            if self.side_tables and no_name_conflicts
            else None
        )
        return replace(
            self,
            layout={**self.layout, **scalar_layout(expressions)},
            attach=attach,
            side_tables=side_tables,
        )

    def with_categorical(self, names: Sequence[str], catalogue: DataFrame) -> "Design":
        """Treat ``names``, which must be scalar features or catalogue columns, as unordered categorical features."""

        def attach(rows: DataFrame) -> DataFrame:
            partitioned_df = (
                repartition_by_user(rows, catalogue)
                if set(names) & set(catalogue.columns)
                else rows
            )
            wide_df = self.attach(partitioned_df)
            missing = [name for name in names if name not in wide_df.columns]
            require_columns(catalogue.columns, missing, "The catalogue")
            if missing:
                wide_df = lookup_join(
                    wide_df,
                    catalogue.select("anime_id", *missing),
                    "anime_id",
                    keys_from=partitioned_df,
                )
            return wide_df if partitioned_df is rows else wide_df.drop(USER_BLOCK)

        continuous = {
            name: source for name, source in self.layout.items() if name not in names
        }
        side_tables = (
            self.side_tables.without([], attach)
            if self.side_tables and names
            else self.side_tables
        )
        return Design(self.rows, continuous, attach, tuple(names), side_tables)

    def by_side(self) -> tuple[list[SideTable], "Design"]:
        """Split the features into side tables, each with a single join key, and a design with the remaining features.

        All features stay in that design if the rows are small enough to broadcast, or if duplicate keys would fan out.
        """
        side_tables = self.side_tables
        if (
            side_tables is None
            or is_broadcastable(self.rows)
            or not side_tables.have_unique_keys
        ):
            return [], self
        sides, remaining = [], dict(self.layout)
        for key, table in side_tables.tables.items():
            columns = set(table.columns) - {key}
            if layout := {
                name: remaining.pop(name)
                for name, source in list(remaining.items())
                if source.column in columns
            }:
                sides.append(SideTable(key, table, layout, side_tables.zero_if_null))
        return sides, Design(
            self.rows, remaining, side_tables.attach_rest, self.categorical
        )

    def tallies(self, *kept: str) -> list[tuple[list[str], DataFrame]]:
        """Return each feature group as its feature names and a DataFrame of ``features`` and the ``kept`` columns.

        Each DataFrame row represents ``weight`` rows of the design.
        """
        sides, remaining = self.by_side()
        groups = []
        for side in sides:
            key_counts = self.rows.groupBy(*dict.fromkeys([side.key, *kept])).agg(
                count("*").alias("weight")
            )
            joined_df = equi_join(key_counts, side.table, [side.key], "left", True)
            groups.append(
                (list(side.layout), side.features(joined_df, *kept, "weight"))
            )
        if remaining.layout or not sides:
            weight = lit(1).cast("bigint").alias("weight")
            groups.append(
                (
                    remaining.names,
                    remaining.assemble().select(*kept, weight, "features"),
                )
            )
        return groups

    def assemble(self, finite: bool = False) -> DataFrame:
        """Return the rows with a ``features`` array. If ``finite`` is set, sentinels replace nulls and infinities."""
        wide_df = self.attach(self.rows)
        passthrough_columns = dict.fromkeys([*self.rows.columns, *self.categorical])
        return wide_df.select(
            *passthrough_columns,
            assemble_feature_array(wide_df, self.layout, finite).alias("features"),
        )


def assemble_feature_array(
    rows: DataFrame, layout: FeatureLayout, finite: bool = False
) -> Column:
    """Combine the features into a single array of doubles.

    Array columns are read whole or in slices rather than element by element, which keeps the generated code small
    enough for the JVM to compile.
    """
    require_columns(
        rows.columns,
        dict.fromkeys(source.column for source in layout.values()),
        "The feature table",
    )

    def slice_key(indexed_source: tuple[int, FeatureSource]) -> tuple | None:
        position, source = indexed_source
        return (
            None if source.place is None else (source.column, position - source.place)
        )

    array_exprs = []
    for array_slice, group in itertools.groupby(enumerate(layout.values()), slice_key):
        sources = [source for _, source in group]
        if array_slice:
            (column, start, length), size = sources[0], len(sources)
            slice_sql = (
                f"`{column}`"
                if size == length
                else f"slice(`{column}`, {start + 1}, {size})"
            )
            default_sql = f"array_repeat(double({MISSING_SENTINEL if finite else 'NULL'}), {size})"
            array_exprs.append(
                f"coalesce(CAST({slice_sql} AS array<double>), {default_sql})"
            )
        else:
            values = (f"double(`{source.column}`)" for source in sources)
            array_exprs.append(
                f"array({', '.join(map(_to_finite_sql, values) if finite else values)})"
            )
    return (
        expr(f"concat({', '.join(array_exprs)})")
        if array_exprs
        else array().cast("array<double>")
    )


def _to_finite_sql(value: str) -> str:
    return f"if({value} IS NULL OR isnan({value}), {MISSING_SENTINEL}, greatest(least({value}, {MAX_FEATURE_VALUE}), {-MAX_FEATURE_VALUE}))"
