"""User and value embeddings from one non-negative matrix factorization per view."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    lit,
    map_from_entries,
    posexplode,
    row_number,
    struct,
)

from scoreloom.operators.design import FeatureLayout, FeatureSource
from scoreloom.operators.encoding import Encoding, code_column
from scoreloom.operators.factorization import NmfSettings, Problem, factorize, fold_in
from scoreloom.operators.grid_join import grid_lookup_join
from scoreloom.operators.joins import (
    USER_BLOCK,
    repartition_by_user,
    lookup_join,
    get_user_grouping_columns,
)
from scoreloom.operators.partitioning import is_broadcastable
from scoreloom.operators.sparse_matrices import build_count_blocks, unpack_cells
from scoreloom.operators.views import (
    VIEW_COLUMNS,
    VIEWS,
    get_observed_titles,
    select_title_attributes,
)
from scoreloom.session import map_concurrently
from scoreloom.sources.stored import CheckpointStore, StoredTable
from scoreloom.sources.workspace import materialize

USER_SIDE = "w"
VALUE_SIDE = "h"


@dataclass(frozen=True)
class CountMatrices:
    """User-by-value interaction count matrices. Values are dictionary-encoded to avoid shuffling strings.

    For large inputs with several views, ``counted`` holds the counts for all views, computed with a single shuffle.
    If each user's rows fit in one task, the cells are also ``packed`` there into the block format factorization uses.
    """

    interactions: DataFrame
    encoding: Encoding
    counted: Mapping[str, DataFrame] = field(default_factory=dict)
    packed: Mapping[str, DataFrame] = field(default_factory=dict)

    @classmethod
    def build(
        cls,
        interactions: DataFrame,
        catalogue: DataFrame | None,
        views: Sequence[str] = VIEWS,
        encode_users: bool = False,
    ) -> "CountMatrices":
        """Build the count matrices for ``views``. No catalogue is required if ``anime`` is the only view."""
        columns = [VIEW_COLUMNS[view] for view in views] + (
            ["user_id"] if encode_users else []
        )
        encoding = Encoding.fit(interactions, catalogue, columns)
        if len(views) <= 2 or is_broadcastable(interactions):
            return cls(interactions, encoding)
        code_columns = {view: code_column(VIEW_COLUMNS[view]) for view in views}
        df = repartition_by_user(
            interactions, encoding.titles, weight=(len(views) + 1) // 2
        )
        df = lookup_join(
            df,
            encoding.titles.select("anime_id", *code_columns.values()),
            "anime_id",
            null_safe=True,
        )
        if USER_BLOCK not in get_user_grouping_columns(df):
            return cls(interactions, encoding, _split_cells_by_view(df, code_columns))
        blocks = build_count_blocks(
            df.withColumnRenamed("user_id", "row_key"), list(code_columns.values())
        )
        blocks = materialize(blocks, compact=True)
        packed = {
            view: blocks.select("row_keys", f"{code_col}.*")
            for view, code_col in code_columns.items()
        }
        return cls(
            interactions,
            encoding,
            {view: unpack_cells(view_df) for view, view_df in packed.items()},
            packed,
        )

    def cells(self, view: str) -> DataFrame:
        """Return the view's matrix in coordinate format, ``(row_key, col_key, n)``."""
        if view in self.counted:
            return self.counted[view]
        code_col = code_column(VIEW_COLUMNS[view])
        df = lookup_join(
            self.interactions,
            self.encoding.titles.select("anime_id", code_col),
            "anime_id",
            null_safe=True,
        )
        return df.groupBy("user_id", code_col).count().toDF("row_key", "col_key", "n")

    def values(self, view: str) -> DataFrame:
        return self.encoding.dictionary(VIEW_COLUMNS[view])


def _split_cells_by_view(
    df: DataFrame, code_columns: Mapping[str, str]
) -> dict[str, DataFrame]:
    cells = materialize(
        df.select(
            *get_user_grouping_columns(df),
            posexplode(array(*code_columns.values())).alias("view_no", "col_key"),
        )
        .groupBy("view_no", *get_user_grouping_columns(df), "col_key")
        .agg(count("*").alias("n"))
        .drop(USER_BLOCK)
        .withColumnRenamed("user_id", "row_key")
    )
    return {
        view: cells.filter(col("view_no") == view_no).drop("view_no")
        for view_no, view in enumerate(code_columns)
    }


@dataclass(frozen=True)
class Embedding:
    """One view's ``users`` (user_id, factors) and ``values`` (attr_value, code, factors), with fit metadata."""

    view: str
    users: DataFrame
    values: DataFrame
    settings: NmfSettings
    problem: Problem
    objective: float
    iterations: int
    converged: bool
    version: int

    @classmethod
    def fit(
        cls,
        matrices: CountMatrices,
        view: str,
        settings: NmfSettings,
        folder: str,
        start: "Embedding | None" = None,
        **lineage,
    ) -> "Embedding":
        """Factorize a view's matrix and save both sides as one new version under ``folder``, with ``lineage`` metadata.

        If ``start`` is given, the fit is warm-started from that embedding's value factors. An interrupted fit resumes
        from its checkpoint in the same folder.
        """
        spark = matrices.interactions.sparkSession
        values = matrices.values(view)
        initial_factors = None
        if start:
            initial_factors = lookup_join(
                values,
                start.values.drop("code"),
                "attr_value",
                "inner",
                salt_by="code",
                null_safe=True,
            )
            initial_factors = initial_factors.selectExpr("code AS col_key", "factors")
        checkpoints = CheckpointStore(spark, f"{folder}/progress/{view}")
        packed = matrices.packed.get(view)
        with factorize(
            matrices.cells(view),
            values.count(),
            settings,
            initial_factors,
            checkpoints,
            packed,
        ) as result:
            user_factors = result.rows.selectExpr(
                "row_key AS user_id", "factors", f"'{USER_SIDE}' AS side"
            )
            value_factors = result.columns.selectExpr(
                "col_key AS code", "factors", f"'{VALUE_SIDE}' AS side"
            )
            StoredTable(spark, f"{folder}/{view}").save(
                user_factors.unionByName(
                    values.join(value_factors, "code"), allowMissingColumns=True
                ),
                partition_by=["side"],
                settings=asdict(settings),
                problem=asdict(result.problem),
                objective=result.objective,
                iterations=result.iterations,
                converged=result.converged,
                **lineage,
            )
        return cls.load(spark, folder, view)

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, view: str, version: int | None = None
    ) -> "Embedding":
        table = StoredTable(spark, f"{folder}/{view}")
        version = version or table.latest()
        factors_df = table.load(version)
        metadata = table.details(version)
        return cls(
            view,
            factors_df.filter(col("side") == USER_SIDE).select("user_id", "factors"),
            factors_df.filter(col("side") == VALUE_SIDE).select(
                "attr_value", "code", "factors"
            ),
            NmfSettings(**metadata["settings"]),
            Problem(**metadata["problem"]),
            metadata["objective"],
            metadata["iterations"],
            metadata["converged"],
            version,
        )

    def embed_users(self, interactions: DataFrame, catalogue: DataFrame) -> DataFrame:
        """Compute factors for the users in ``interactions``, holding the value factors fixed.

        Values not seen during training are ignored, and a user with only unseen values gets a zero vector.
        """
        attr_value = col(VIEW_COLUMNS[self.view]).cast("string").alias("attr_value")
        counts = (
            lookup_join(interactions, select_title_attributes(catalogue), "anime_id")
            .groupBy(col("user_id").alias("row_key"), attr_value)
            .agg(count("*").alias("n"))
        )
        value_factors = self.values.withColumnRenamed("code", "col_key")
        cells = materialize(
            lookup_join(
                counts,
                value_factors.drop("factors"),
                "attr_value",
                salt_by="row_key",
                null_safe=True,
            )
        )
        user_factors = fold_in(
            cells, value_factors, self.settings.rank, self.problem.row_penalty
        )
        factors = coalesce("factors", array_repeat(lit(0.0), self.settings.rank)).alias(
            "factors"
        )
        users = cells.select("row_key").distinct().join(user_factors, "row_key", "left")
        return users.select(col("row_key").alias("user_id"), factors)

    def leading_values(self, n: int) -> DataFrame:
        """Return the top ``n`` values by positive ``weight`` for each component."""
        weights = self.values.select(
            "attr_value", posexplode("factors").alias("component", "weight")
        )
        weight_rank = row_number().over(
            Window.partitionBy("component").orderBy(desc("weight"), "attr_value")
        )
        return (
            weights.filter("weight > 0")
            .select(
                lit(self.view).alias("view_name"),
                "component",
                weight_rank.alias("place"),
                "attr_value",
                "weight",
            )
            .filter(col("place") <= n)
        )

    def listing(self) -> DataFrame:
        """Union user and value factors into ``(view_name, side, entity, factors)``, with ids cast to strings."""
        users = self.users.select(
            lit(USER_SIDE), col("user_id").cast("string"), "factors"
        )
        values = self.values.select(lit(VALUE_SIDE), "attr_value", "factors")
        return (
            users.union(values)
            .toDF("side", "entity", "factors")
            .select(lit(self.view).alias("view_name"), "*")
        )


def factor_column(view: str, side: str) -> str:
    return f"user_{view}_{side}"


def factor_columns(views: Sequence[str]) -> list[str]:
    return [
        factor_column(view, side) for view in views for side in (USER_SIDE, VALUE_SIDE)
    ]


def factor_layout(views: Sequence[str], rank: int) -> FeatureLayout:
    """Return a layout with one feature per view, side and component, such as ``user_genres_w_0``."""
    return {
        f"{column}_{i}": FeatureSource(column, i, rank)
        for column in factor_columns(views)
        for i in range(rank)
    }


def feature_group(feature_name: str) -> str:
    """Return ``<view>_embedding`` for a user or value factor, and the name unchanged for any other feature."""
    return re.sub(
        rf"\Auser_(\w+)_[{USER_SIDE}{VALUE_SIDE}]_\d+\Z", r"\1_embedding", feature_name
    )


@dataclass(frozen=True)
class FactorTables:
    """The ``user_<view>_w`` arrays per user and ``user_<view>_h`` arrays per title, so two joins attach all factors."""

    users: DataFrame
    titles: DataFrame

    @classmethod
    def combine(
        cls,
        title_codes: DataFrame,
        user_factors: Mapping[str, DataFrame],
        value_factors: Mapping[str, DataFrame],
    ) -> "FactorTables":
        """Join the per-view ``(user_id, factors)`` and ``(code, factors)`` tables into wide user and title tables."""
        user_tables = (
            table.withColumnRenamed("factors", factor_column(view, USER_SIDE))
            for view, table in user_factors.items()
        )
        users = reduce(lambda left, right: left.join(right, "user_id"), user_tables)
        titles = title_codes
        for view, table in value_factors.items():
            code_col = code_column(VIEW_COLUMNS[view])
            renamed_df = table.select("code", "factors").toDF(
                code_col, factor_column(view, VALUE_SIDE)
            )
            titles = lookup_join(
                titles, renamed_df, code_col, salt_by="anime_id", keys_from=title_codes
            )
        return cls(
            users,
            titles.select(
                "anime_id", *(factor_column(view, VALUE_SIDE) for view in value_factors)
            ),
        )

    @classmethod
    def for_pairs(
        cls,
        embeddings: Sequence[Embedding],
        pairs: DataFrame,
        new_user_rows: DataFrame,
        catalogue: DataFrame,
    ) -> "FactorTables":
        """Build factor tables for new ``pairs`` without refitting the embeddings.

        Users missing from the embeddings are folded in from ``new_user_rows``. Values keep their saved factors, so a
        new title uses the existing factors of its studio, for example. Unseen values get a zero vector.
        """
        titles = materialize(get_observed_titles(pairs, catalogue))
        user_ids = pairs.select("user_id").distinct()

        def get_view_factors(embedding: Embedding) -> tuple[DataFrame, DataFrame]:
            view = embedding.view
            zeros = array_repeat(lit(0.0), embedding.settings.rank)
            known_users = embedding.users.join(user_ids, "user_id", "left_semi")
            users = known_users.union(embedding.embed_users(new_user_rows, catalogue))
            values = titles.select(
                "anime_id", col(VIEW_COLUMNS[view]).cast("string").alias("attr_value")
            )
            values = lookup_join(
                values,
                embedding.values,
                "attr_value",
                salt_by="anime_id",
                null_safe=True,
            )
            return (
                users.select("user_id", lit(view).alias("view"), "factors"),
                values.select(
                    "anime_id",
                    lit(view).alias("view"),
                    coalesce("factors", zeros).alias("factors"),
                ),
            )

        def pivot_by_view(
            tables: Sequence[DataFrame], key: str, side: str
        ) -> DataFrame:
            by_view = map_from_entries(collect_list(struct("view", "factors")))
            columns = (
                by_view[embedding.view].alias(factor_column(embedding.view, side))
                for embedding in embeddings
            )
            return materialize(
                reduce(DataFrame.union, tables).groupBy(key).agg(*columns)
            )

        users, values = zip(
            *map_concurrently(pairs.sparkSession, get_view_factors, embeddings)
        )
        return cls(
            pivot_by_view(users, "user_id", USER_SIDE),
            pivot_by_view(values, "anime_id", VALUE_SIDE),
        )

    def attach(self, df: DataFrame) -> DataFrame:
        """Join the user and title factors to ``df``. The title join is null-safe, so a null title also gets factors.

        Rows are shuffled only before the factor columns are added. If neither table can be broadcast, use a grid join.
        """
        sides = sorted(
            {"user_id": self.users, "anime_id": self.titles}.items(),
            key=lambda s: is_broadcastable(s[1]),
        )
        if not is_broadcastable(sides[-1][1]):
            return grid_lookup_join(df, self.users, self.titles)
        wide_df = df
        for key, table in sides:
            wide_df = lookup_join(
                wide_df, table, key, null_safe=key == "anime_id", keys_from=df
            )
        return wide_df


def expand_factor_columns(df: DataFrame, views: Sequence[str], rank: int) -> DataFrame:
    """Replace each factor array with one column per component."""
    components = (
        f"{column}[{i}] AS {name}"
        for name, (column, i, _) in factor_layout(views, rank).items()
    )
    return df.selectExpr("*", *components).drop(*factor_columns(views))
