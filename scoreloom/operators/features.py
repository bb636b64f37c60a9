"""Base features: catalogue counts, parsed text fields, ratios and user counts.

Features are precomputed per title, per user and per (user, franchise) pair, then joined to the interaction rows.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when, zeroifnull

from scoreloom.functions.numeric import ratio
from scoreloom.functions.text import duration_minutes, first_year, franchise_key
from scoreloom.operators.counts import (
    genre_feature_names,
    user_counts,
    user_franchise_counts,
    build_user_profiles,
)
from scoreloom.operators.design import (
    Design,
    FeatureLayout,
    SideTables,
    list_layout,
    scalar_layout,
)
from scoreloom.operators.joins import USER_BLOCK, repartition_by_user, lookup_join
from scoreloom.session import run_concurrently
from scoreloom.sources import files
from scoreloom.sources.schemas import CATALOGUE_COUNT_COLUMNS
from scoreloom.sources.workspace import materialize

RATE_STATUSES = ("dropped", "completed", "watching")
RATE_FEATURES = tuple(f"{status}_rate" for status in RATE_STATUSES)
USER_FEATURES = ("user_count", "user_franchise_count")
USER_FRANCHISE_KEY = ("user_id", "franchise")
ZERO_FILL_COLUMNS = ("duration_min", "user_count")

# Scalar features in model input order; the genre counts follow.
SCALAR_FEATURES = (
    *CATALOGUE_COUNT_COLUMNS,
    *USER_FEATURES,
    "aired_year",
    "duration_min",
    *RATE_FEATURES,
)
TITLE_FEATURES = tuple(name for name in SCALAR_FEATURES if name not in USER_FEATURES)


def build_title_features(catalogue: DataFrame) -> DataFrame:
    """Return one row per title with ``franchise`` and all title features."""
    return catalogue.select(
        "anime_id",
        franchise_key(col("japanese_name")).alias("franchise"),
        *CATALOGUE_COUNT_COLUMNS,
        first_year(col("aired")).alias("aired_year"),
        duration_minutes(col("duration")).alias("duration_min"),
        *(
            ratio(col(status), col("plan_to_watch")).alias(f"{status}_rate")
            for status in RATE_STATUSES
        ),
    )


def fill_feature_defaults(rows: DataFrame) -> DataFrame:
    """Fill the nulls left by unmatched feature joins.

    An unknown title gets a duration of 0 and its other features stay null. Missing user and franchise counts default
    to 0, but a row without a franchise keeps a null ``user_franchise_count``.
    """
    return _fill_user_franchise_count(
        rows.withColumns({name: zeroifnull(name) for name in ZERO_FILL_COLUMNS})
    )


def _fill_user_franchise_count(rows: DataFrame) -> DataFrame:
    count = when(col("franchise").isNotNull(), zeroifnull("user_franchise_count"))
    return rows.withColumn("user_franchise_count", count)


@contextmanager
def _cache_partitioned_by_user(
    interactions: DataFrame, catalogue: DataFrame
) -> Iterator[DataFrame]:
    """If the interactions need repartitioning by user, cache their ids so that the aggregations share one shuffle."""
    partitioned = repartition_by_user(interactions, catalogue)
    if partitioned is interactions:
        yield interactions
        return
    pairs = partitioned.select("user_id", "anime_id", USER_BLOCK).persist()
    try:
        pairs.count()
        yield pairs
    finally:
        pairs.unpersist()


def plain_feature_layout(genres: Sequence[str]) -> FeatureLayout:
    return {
        **scalar_layout(SCALAR_FEATURES),
        **list_layout("genre_counts", genre_feature_names(genres)),
    }


@dataclass(frozen=True)
class PlainFeatures:
    """The three lookup tables that provide the base features for any (user, title) pair."""

    titles: DataFrame
    user_franchises: DataFrame
    users: DataFrame
    layout: FeatureLayout

    TABLES = ("titles", "user_franchises", "users")

    @classmethod
    def build(
        cls,
        interactions: DataFrame,
        catalogue: DataFrame,
        genres: Sequence[str] | None = None,
        folder: str | None = None,
    ) -> "PlainFeatures":
        """Compute and materialize the tables from ``interactions``. Genre counts are omitted if ``genres`` is None.

        The tables are written to ``folder`` if given, as in :meth:`save`, and otherwise stored as intermediate data.
        """

        def store_table(name: str, table: DataFrame) -> DataFrame:
            if folder is None:
                return materialize(table)
            files.write_parquet(table, f"{folder}/{name}")
            return table.sparkSession.read.schema(table.schema).parquet(
                f"{folder}/{name}"
            )

        def build_title_tables() -> tuple[DataFrame, DataFrame]:
            titles = store_table("titles", build_title_features(catalogue))
            return titles, store_table(
                "user_franchises", user_franchise_counts(pairs, titles)
            )

        def build_user_table() -> DataFrame:
            if genres is None:
                return store_table("users", user_counts(pairs))
            return store_table("users", build_user_profiles(pairs, catalogue, genres))

        with (
            nullcontext(interactions)
            if genres is None
            else _cache_partitioned_by_user(interactions, catalogue)
        ) as pairs:
            (titles, user_franchises), users = run_concurrently(
                catalogue.sparkSession, build_title_tables, build_user_table
            )
        return cls(titles, user_franchises, users, plain_feature_layout(genres or []))

    def save(self, folder: str) -> None:
        for name in self.TABLES:
            files.write_parquet(getattr(self, name), f"{folder}/{name}")

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, genres: Sequence[str]
    ) -> "PlainFeatures":
        return cls(
            *(spark.read.parquet(f"{folder}/{name}") for name in cls.TABLES),
            plain_feature_layout(genres),
        )

    def attach(self, pairs: DataFrame, salt_by: str = "row_id") -> DataFrame:
        """Add ``franchise`` and all feature columns. Rows are shuffled at most once, before the joins widen them."""
        rows = partitioned = repartition_by_user(
            pairs, self.users, self.titles, self.user_franchises, salt_by=salt_by
        )
        for table, join_keys in (
            (self.users, "user_id"),
            (self.titles, "anime_id"),
            (self.user_franchises, USER_FRANCHISE_KEY),
        ):
            rows = lookup_join(
                rows, table, join_keys, salt_by=salt_by, keys_from=partitioned
            )
        return fill_feature_defaults(
            rows if partitioned is pairs else rows.drop(USER_BLOCK)
        )

    def with_pair_count(self, pairs: DataFrame, salt_by: str = "row_id") -> DataFrame:
        """Add ``user_franchise_count``, the only feature that depends on both the user and the title."""
        partitioned = repartition_by_user(
            pairs, self.titles, self.user_franchises, salt_by=salt_by
        )
        rows = lookup_join(
            partitioned,
            self.titles.select("anime_id", "franchise"),
            "anime_id",
            salt_by=salt_by,
        )
        rows = lookup_join(
            rows,
            self.user_franchises,
            USER_FRANCHISE_KEY,
            salt_by=salt_by,
            keys_from=partitioned,
        )
        return _fill_user_franchise_count(rows).select(
            *pairs.columns, "user_franchise_count"
        )

    def design(self, pairs: DataFrame, salt_by: str = "row_id") -> Design:
        tables = {
            "user_id": self.users.dropna(subset="user_id"),
            "anime_id": self.titles.dropna(subset="anime_id"),
        }
        side_tables = SideTables(
            tables, partial(self.with_pair_count, salt_by=salt_by), ZERO_FILL_COLUMNS
        )
        return Design(
            pairs,
            self.layout,
            partial(self.attach, salt_by=salt_by),
            side_tables=side_tables,
        )

    def training_design(self, pairs: DataFrame) -> Design:
        """Like :meth:`design`, but for rows that are reused for binning, encoding and prediction.

        Large inputs are materialized with ``user_franchise_count`` so that these steps don't repeat its two joins.
        """
        design = self.design(pairs)
        if not design.by_side()[0]:
            return design
        return replace(
            design,
            rows=materialize(self.with_pair_count(pairs)),
            attach=lambda rows: self.attach(rows.drop("user_franchise_count")),
            side_tables=replace(design.side_tables, attach_rest=lambda rows: rows),
        )
