"""Preprocessing job that computes the features for all rows from the input tables."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from scoreloom.operators.design import Design, SideTables, FeatureSource
from scoreloom.operators.embeddings import (
    CountMatrices,
    Embedding,
    FactorTables,
    factor_layout,
)
from scoreloom.operators.factorization import NmfSettings
from scoreloom.operators.features import (
    ZERO_FILL_COLUMNS,
    PlainFeatures,
    fill_feature_defaults,
)
from scoreloom.operators.folds import FoldScheme
from scoreloom.operators.interactions import (
    check_row_count,
    split_train_test,
    mask_test_scores,
)
from scoreloom.operators.joins import lookup_join
from scoreloom.operators.partitioning import repartition_small_input
from scoreloom.operators.views import VIEWS
from scoreloom.session import map_concurrently, run_concurrently
from scoreloom.sources.inputs import Inputs
from scoreloom.sources.stored import StoredTable, VersionedFolder
from scoreloom.sources.workspace import materialize, scratch_scope


@dataclass(frozen=True)
class FeatureSettings:
    """Feature configuration: whether to build the ``plain`` features, the ``views`` to embed, and the NMF settings."""

    plain: bool = True
    views: tuple[str, ...] = VIEWS
    nmf: NmfSettings = NmfSettings()

    def __post_init__(self):
        if not set(self.views) <= set(VIEWS) or not (self.plain or self.views):
            raise ValueError(f"Choose the plain features or some of the views {VIEWS}.")


def fit_embeddings(
    matrices: CountMatrices,
    views: Sequence[str],
    settings: NmfSettings,
    folder: str,
    **lineage,
) -> list[Embedding]:
    """Fit one embedding per view concurrently and save each under ``folder``."""
    spark = matrices.interactions.sparkSession
    return map_concurrently(
        spark,
        lambda view: Embedding.fit(matrices, view, settings, folder, **lineage),
        views,
    )


class FeatureStore:
    """Versioned store for the ``features`` of all rows and the underlying ``dictionaries`` and ``embeddings``.

    All features but one are user-level or title-level, so they are normalized into three tables (``rows``, ``users``
    and ``titles``) that are a fraction of the size of one wide table. Counts and embeddings are computed over train
    and test combined, and no feature depends on the score.
    """

    def __init__(self, inputs: Inputs, folder: str):
        self.inputs = inputs
        self.folder = folder
        self.builds = VersionedFolder(inputs.spark, f"{folder}/features")
        self._embeddings = f"{folder}/embeddings"

    def is_current(
        self, settings: FeatureSettings, scheme: FoldScheme | None = None
    ) -> bool:
        """Return whether the latest build matches ``settings``, ``scheme`` and the current inputs."""
        return self.builds.was_made_with(**self._origin(settings, scheme))

    @scratch_scope()
    def build(
        self, settings: FeatureSettings, scheme: FoldScheme | None = None
    ) -> None:
        """Compute and save a new version. If ``scheme`` is given, also assign folds to the train rows."""
        # Fingerprint the inputs before reading them, so that any change during the build makes this version stale.
        lineage = self._origin(settings, scheme)
        spark = self.inputs.spark
        interactions = self.inputs.interactions

        def save_rows() -> PlainFeatures | None:
            rows, plain = run_concurrently(
                spark,
                lambda: self._rows(scheme),
                lambda: self._plain_features(settings),
            )
            rows = plain.with_pair_count(rows) if plain else rows
            self._table("rows").save(
                rows,
                ["split"],
                lambda saved_df: check_row_count(saved_df, interactions),
            )
            return plain

        plain, factors = run_concurrently(
            spark, save_rows, lambda: self._factors(settings)
        )
        users, titles = _join_feature_tables(plain, factors)
        run_concurrently(
            spark,
            lambda: self._table("users").save(users),
            lambda: self._table("titles").save(titles),
        )
        self.builds.add_version(
            tables={
                name: self._table(name).latest() for name in ("rows", "users", "titles")
            },
            layout={
                **(plain.layout if plain else {}),
                **factor_layout(settings.views, settings.nmf.rank),
            },
            embeddings={
                view: StoredTable(spark, f"{self._embeddings}/{view}").latest()
                for view in settings.views
            },
            **lineage,
        )

    def design(self, version: int | None = None) -> Design:
        """Load the design matrix of a build (the latest by default). Test rows have no score."""
        metadata = self.builds.details(version)
        rows, users, titles = (
            self._table(name).load(table_version)
            for name, table_version in metadata["tables"].items()
        )
        return _build_design(rows, users, titles, metadata)

    def design_for(self, pairs: DataFrame, version: int | None = None) -> Design:
        """The same features for later ``pairs``, which gain ``is_new_user``. Nothing is refitted or changed.

        A user whom the build lacks gets counts and factors from all of their own pairs. Everyone else keeps those of
        the build, where an unmet franchise counts 0.
        """
        metadata = self.builds.details(version)
        inputs = self.inputs
        embeddings = [
            Embedding.load(inputs.spark, self._embeddings, *entry)
            for entry in metadata["embeddings"].items()
        ]
        rows, users = (
            self._table(name).load(metadata["tables"][name])
            for name in ("rows", "users")
        )
        flagged_pairs = lookup_join(
            pairs, users.select("user_id", lit(False).alias("is_new_user")), "user_id"
        )
        pairs = materialize(flagged_pairs.fillna(True, "is_new_user"))
        new_user_pairs = pairs.filter("is_new_user").select(
            "row_id", "user_id", "anime_id"
        )

        def build_plain_features() -> PlainFeatures | None:
            if not metadata["settings"]["plain"]:
                return None
            histories = lookup_join(
                rows, pairs.select("user_id").distinct(), "user_id", "left_semi"
            )
            interactions = materialize(
                histories.select(*new_user_pairs.columns).union(new_user_pairs)
            )
            return PlainFeatures.build(interactions, inputs.catalogue, inputs.genres)

        def build_factor_tables() -> FactorTables | None:
            return (
                FactorTables.for_pairs(
                    embeddings, pairs, new_user_pairs, inputs.catalogue
                )
                if embeddings
                else None
            )

        plain, factors = run_concurrently(
            inputs.spark, build_plain_features, build_factor_tables
        )
        pairs = materialize(plain.with_pair_count(pairs)) if plain else pairs
        return _build_design(pairs, *_join_feature_tables(plain, factors), metadata)

    def _table(self, name: str) -> StoredTable:
        return StoredTable(self.inputs.spark, f"{self.builds.path}/{name}")

    def _origin(self, settings: FeatureSettings, scheme: FoldScheme | None) -> dict:
        return {
            "inputs": self.inputs.fingerprint(),
            "settings": asdict(settings),
            "scheme": scheme and asdict(scheme),
        }

    def _rows(self, scheme: FoldScheme | None) -> DataFrame:
        train, test = split_train_test(mask_test_scores(self.inputs.interactions))
        if scheme:
            # Materialize so that the coverage check, sizing and repartitioning don't each recompute the user fold join.
            train = materialize(scheme.assign(train), compact=True)
            scheme.check_coverage(train)
        return repartition_small_input(
            train.unionByName(test, allowMissingColumns=True)
        )

    def _plain_features(self, settings: FeatureSettings) -> PlainFeatures | None:
        if not settings.plain:
            return None
        return PlainFeatures.build(
            self.inputs.interactions, self.inputs.catalogue, self.inputs.genres
        )

    def _factors(self, settings: FeatureSettings) -> FactorTables | None:
        if not settings.views:
            return None
        inputs = self.inputs
        matrices = CountMatrices.build(
            inputs.interactions, inputs.catalogue, settings.views, encode_users=True
        )
        embeddings, _ = run_concurrently(
            inputs.spark,
            lambda: fit_embeddings(
                matrices, settings.views, settings.nmf, self._embeddings
            ),
            lambda: StoredTable(inputs.spark, f"{self.folder}/dictionaries").save(
                matrices.encoding.dictionaries
            ),
        )
        users = {emb.view: emb.users for emb in embeddings}
        values = {emb.view: emb.values for emb in embeddings}
        return FactorTables.combine(matrices.encoding.titles, users, values)


def _join_feature_tables(
    plain: PlainFeatures | None, factors: FactorTables | None
) -> tuple[DataFrame, DataFrame]:
    """Join the plain features and factors into one user feature table and one title feature table."""
    if plain and factors:
        return factors.users.join(plain.users, "user_id"), factors.titles.join(
            plain.titles, "anime_id", "left"
        )
    return (factors or plain).users, (factors or plain).titles


def _build_design(
    rows: DataFrame, users: DataFrame, titles: DataFrame, metadata: dict
) -> Design:
    def join_features(df: DataFrame) -> DataFrame:
        wide_df = FactorTables(users, titles).attach(df)
        return (
            fill_feature_defaults(wide_df) if metadata["settings"]["plain"] else wide_df
        )

    layout = {
        name: FeatureSource(*source) for name, source in metadata["layout"].items()
    }
    side_tables = SideTables(
        {"user_id": users.dropna(subset="user_id"), "anime_id": titles},
        zero_if_null=ZERO_FILL_COLUMNS,
    )
    return Design(rows, layout, join_features, side_tables=side_tables)
