"""Squared-error gradient boosting on MLlib regression trees, with early stopping, learning curves and checkpoints.

``GBTRegressor`` gives its first tree full weight, and cannot stop early based on patience, limit the leaf count or
resume. Each round here therefore grows one tree on the cached bin codes and the current residuals, and every tree is
scaled by the learning rate. For a large matrix, trees are grown by ``packed_trees`` instead of MLlib.
"""

import logging
import math
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, ExitStack, closing, contextmanager
from dataclasses import asdict, dataclass, field, replace
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_xor,
    col,
    expr,
    posexplode,
    rint,
    sqrt,
    try_divide,
)

from scoreloom.operators.code_blocks import TRAINS, VALIDATES, Block, BlockLayout
from scoreloom.operators.packed_trees import PackedTreeGrower
from scoreloom.operators.training_matrix import TrainingMatrix, TreeColumns
from scoreloom.operators.trees import (
    RESIDUAL_QUANTIZATION_STEP,
    VALUE_QUANTIZATION_STEP,
    UnprunedTree,
    Node,
    TreeBuilder,
    TreeGrower,
    as_sql,
    split_model_by_size,
    quantize_value,
    build_ensemble_model,
    prune_tree,
    with_prediction,
)
from scoreloom.sources.stored import VersionedFolder, compute_digest
from scoreloom.sources.workspace import Scratch

logger = logging.getLogger(__name__)

# Limits on the trees shipped with each task when a resumed fit recomputes its residuals.
MAX_REPLAY_BYTES = 32 << 20
MAX_REPLAY_TREES = 1_000


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for gradient boosting.

    Training stops after ``max_rounds`` trees, or after ``patience`` consecutive trees without a lower validation error.

    Each tree is limited to ``max_depth`` and pruned to its ``max_leaves`` most useful leaves. ``l1`` and ``l2``
    regularize node values but do not affect split selection, and ``feature_fraction`` is sampled per node. If
    ``learn_missing_sides`` is false, missing values always follow the lowest values. ``rounds_per_checkpoint`` sets
    how often residuals and progress are checkpointed, and has no effect on the model.
    """

    seed: int = 1013
    learning_rate: float = 0.01
    max_depth: int = 7
    max_leaves: int = 64
    min_leaf_rows: int = 100
    max_bins: int = 500
    l1: float = 0.1
    l2: float = 0.1
    feature_fraction: float = 1.0
    learn_missing_sides: bool = True
    max_rounds: int = 10_000
    patience: int = 500
    rounds_per_checkpoint: int = 20

    def __post_init__(self):
        if not (0 < self.learning_rate <= 1 and 0 < self.feature_fraction <= 1):
            raise ValueError(
                "learning_rate and feature_fraction must lie above 0 and at most at 1."
            )
        if (
            min(
                self.max_rounds,
                self.patience,
                self.rounds_per_checkpoint,
                self.max_leaves,
                self.min_leaf_rows,
            )
            < 1
        ):
            raise ValueError(
                "Rounds, patience, leaves and rows per leaf must be positive."
            )
        if min(self.l1, self.l2) < 0:
            raise ValueError("l1 and l2 must not be negative.")

    def node_value(self, mean_residual: float, n_rows: float) -> float:
        shrunk_sum = math.copysign(
            max(abs(mean_residual) * n_rows - self.l1, 0.0), mean_residual
        )
        return self.learning_rate * shrunk_sum / (n_rows + self.l2)


@dataclass(frozen=True)
class BoostedModel:
    """A fitted model: the training mean ``base``, the ``trees`` up to the best round, and the full learning curves.

    The trees split ``columns`` on raw feature values, so prediction requires no binning.
    """

    base: float
    trees: GBTRegressionModel
    columns: TreeColumns
    settings: BoostingSettings
    best_round: int
    valid_curve: list[float]
    train_curve: list[float]

    @property
    def feature_names(self) -> list[str]:
        return self.columns.feature_names

    @property
    def best_error(self) -> float:
        return self.valid_curve[self.best_round - 1]

    @property
    def stopped_by_patience(self) -> bool:
        """Whether early stopping ended training. If ``max_rounds`` did, more trees might still have helped."""
        return len(self.valid_curve) - self.best_round >= self.settings.patience

    def parts(self, spark: SparkSession, max_bytes: int) -> list[GBTRegressionModel]:
        """Split the ensemble into MLlib models whose predictions, plus ``base``, sum to this model's prediction."""
        return split_model_by_size(spark, self.trees, max_bytes)

    def save(self, store: VersionedFolder, **metadata) -> None:
        fields = {
            name: value
            for name, value in vars(self).items()
            if name not in ("trees", "columns", "settings")
        }
        metadata |= {
            "settings": asdict(self.settings),
            "columns": asdict(self.columns),
            "model": fields,
        }
        store.add_version(lambda folder: self.trees.save(f"{folder}/trees"), **metadata)

    @classmethod
    def load(cls, store: VersionedFolder) -> "BoostedModel":
        version = store.latest()
        metadata = store.details(version)
        trees = GBTRegressionModel.load(f"{store.folder(version)}/trees")
        columns = TreeColumns(**metadata["columns"])
        settings = BoostingSettings(**metadata["settings"])
        return cls(trees=trees, columns=columns, settings=settings, **metadata["model"])


def check_early_stopping(
    errors: Sequence[float], patience: int
) -> tuple[int, int | None]:
    """Return the earliest round with the lowest error (1-based), and the early stopping round or None."""
    best_round = 1
    for round_num, error in enumerate(errors, start=1):
        if error < errors[best_round - 1] or math.isnan(error):
            best_round = round_num
        if round_num - best_round >= patience:
            return best_round, round_num
    return best_round, None


def fit_boosted(
    matrix: TrainingMatrix,
    is_valid: Column,
    settings: BoostingSettings,
    progress: VersionedFolder | None = None,
) -> BoostedModel:
    """Fit ``score`` on the rows where ``is_valid`` is false. Validation rows are used only for early stopping.

    If there are no validation rows, all rounds are kept. Each checkpoint appends the new trees to ``progress``. A fit
    with the same rows and tree settings resumes from there and produces the same model as an uninterrupted run.
    """
    spark = matrix.rows.sparkSession
    tree_settings = replace(settings, max_rounds=1, patience=1, rounds_per_checkpoint=1)
    with (_init_packed_residuals if matrix.is_large else _start)(matrix, is_valid) as (
        residuals,
        base,
        digests,
    ):
        data_key = matrix.bins.digest(), asdict(matrix.columns), digests
        history = _History.restored(
            progress,
            compute_digest([asdict(tree_settings), *data_key]),
            settings.max_rounds,
        )
        _run_boosting_rounds(matrix, residuals, history, settings)

    best_round, last_round = check_early_stopping(
        history.valid_curve, settings.patience
    )
    builder = TreeBuilder(spark, matrix.n_codes, matrix.threshold)
    ensemble = build_ensemble_model(
        spark, [builder.tree(root) for root in history.trees[:best_round]]
    )
    curves = history.valid_curve[:last_round], history.train_curve[:last_round]
    return BoostedModel(base, ensemble, matrix.columns, settings, best_round, *curves)


@contextmanager
def _start(
    matrix: TrainingMatrix, is_valid: Column
) -> Iterator[tuple["_Residuals", float, list]]:
    """Yield the initial residuals, the training mean, and digests of the training and validation rows."""
    rows = matrix.rows.select("codes", "score", "digest", is_valid.alias("is_valid"))
    summary_df = rows.groupBy("is_valid").agg(
        avg("score").alias("mean"), bit_xor("digest").alias("digest")
    )
    split_stats = {row.is_valid: row for row in summary_df.collect()}
    base = _base_prediction(split_stats[False].mean if False in split_stats else None)
    with closing(_Residuals(rows, matrix.n_codes, base)) as residuals:
        yield residuals, base, sorted(
            (key, row.digest) for key, row in split_stats.items()
        )


@contextmanager
def _init_packed_residuals(
    matrix: TrainingMatrix, is_valid: Column
) -> Iterator[tuple["_PackedResiduals", float, list]]:
    with matrix.blocks(is_valid) as blocks_df:
        mean = try_divide(F.sum("train_total"), F.sum("n_train"))
        mean, *digests = blocks_df.agg(
            mean, bit_xor("train_digest"), bit_xor("valid_digest")
        ).first()
        base = _base_prediction(mean)
        with closing(
            _PackedResiduals(blocks_df, matrix.layout, base, matrix.sharing(is_valid))
        ) as residuals:
            yield residuals, base, digests


def _base_prediction(training_mean: float | None) -> float:
    if training_mean is None:
        raise ValueError("There is no scored row to train on.")
    return quantize_value(training_mean)


def _run_boosting_rounds(
    matrix: TrainingMatrix,
    residuals: "_Residuals | _PackedResiduals",
    history: "_History",
    settings: BoostingSettings,
) -> None:
    """Append trees to ``history`` until ``max_rounds`` is reached or early stopping triggers."""

    def get_remaining_rounds() -> int:
        """Return the number of rounds until training could stop.

        Errors are evaluated only at that point and at checkpoints, covering many rounds in a single pass.
        """
        best_round, _ = check_early_stopping(history.valid_curve, settings.patience)
        return min(settings.max_rounds, best_round + settings.patience) - len(
            history.trees
        )

    if get_remaining_rounds() <= 0:
        return
    tree_params = (
        min(settings.max_depth, settings.max_leaves - 1),
        settings.min_leaf_rows,
        settings.feature_fraction,
    )
    grower_args = matrix.columns.unordered, *tree_params
    if matrix.is_large:
        grower = PackedTreeGrower(matrix.layout, *grower_args)
    else:
        grower = TreeGrower(residuals.spark, matrix.n_codes, *grower_args)
    if history.trees:
        residuals.replay(history.trees)
    while (n_rounds := get_remaining_rounds()) > 0:
        if len(residuals.recent) == settings.rounds_per_checkpoint:
            residuals.store()
        for _ in range(
            min(n_rounds, settings.rounds_per_checkpoint - len(residuals.recent))
        ):
            unpruned_tree = residuals.next_tree(
                grower, settings.seed + len(history.trees)
            )
            history.trees.append(
                prune_tree(unpruned_tree, settings.max_leaves, settings.node_value)
            )
            residuals.recent.append(history.trees[-1])
        n_checkpointed = len(history.trees) - len(residuals.recent)
        history.train_curve[n_checkpointed:], history.valid_curve[n_checkpointed:] = (
            residuals.errors()
        )
        logger.info(
            "%d trees: validation RMSE %.4f",
            len(history.trees),
            history.valid_curve[-1],
        )
        if len(residuals.recent) == settings.rounds_per_checkpoint:
            history.save(n_checkpointed)


@dataclass
class _History:
    """The trees (split on bin codes) and errors of a fit. Each checkpoint holds the rounds since the previous one."""

    store: VersionedFolder | None
    identity: str
    version: int | None = None
    trees: list = field(default_factory=list)
    train_curve: list[float] = field(default_factory=list)
    valid_curve: list[float] = field(default_factory=list)

    _PER_ROUND = ("trees", "train_curve", "valid_curve")

    @classmethod
    def restored(
        cls, store: VersionedFolder | None, identity: str, max_rounds: int
    ) -> "_History":
        latest_version = version = store and store.find(identity=identity)
        checkpoints = []
        while version:
            checkpoints.insert(0, store.details(version))
            version = checkpoints[0]["follows"]
        rounds = (
            [entry for ckpt in checkpoints for entry in ckpt[name]][:max_rounds]
            for name in cls._PER_ROUND
        )
        history = cls(store, identity, latest_version, *rounds)
        if checkpoints:
            logger.info(
                "Continuing after the %d trees in %s.", len(history.trees), store.path
            )
        return history

    def save(self, first_round: int) -> None:
        if self.store:
            rounds = {
                name: getattr(self, name)[first_round:] for name in self._PER_ROUND
            }
            self.version = self.store.add_version(
                identity=self.identity, follows=self.version, **rounds
            )


class _Residuals:
    """Bin codes and residuals, where a residual is the stored ``label`` minus the ``recent`` trees' predictions.

    Checkpoints write codes and labels together to the shared folder, so no round needs a join and lineage stays short.
    """

    def __init__(self, rows: DataFrame, n_codes: Sequence[int], base: float):
        self.spark = rows.sparkSession
        self._n_codes = n_codes
        self._scratch = Scratch()
        label = (
            rint(col("score") / VALUE_QUANTIZATION_STEP) * VALUE_QUANTIZATION_STEP
            - base
        )
        self._stored = rows.select("codes", "is_valid", label.alias("label"))
        self.recent: list[Node] = []

    def next_tree(self, grower: TreeGrower, seed: int) -> UnprunedTree:
        label = (
            rint(col("label") / RESIDUAL_QUANTIZATION_STEP) * RESIDUAL_QUANTIZATION_STEP
        )
        return grower.grow(
            self._current()
            .filter(~col("is_valid"))
            .select("codes", label.alias("label")),
            seed,
        )

    def errors(self) -> list[list[float]]:
        """Return the training and validation RMSE after each recent tree."""
        merge_fn = (
            "(labels, step) -> array_append(labels, element_at(labels, -1) - step)"
        )
        labels = posexplode(
            expr(f"aggregate({self._steps()}, array(label), {merge_fn})")
        ).alias("n_trees", "label")
        rmse = F.round(sqrt(avg(col("label") * col("label"))), 12)
        rmse_df = (
            self._stored.select("is_valid", labels)
            .groupBy("is_valid", "n_trees")
            .agg(rmse)
        )
        metrics = {
            (is_valid, n_trees): value for is_valid, n_trees, value in rmse_df.collect()
        }
        return [
            [metrics.get((split, n + 1), math.nan) for n in range(len(self.recent))]
            for split in (False, True)
        ]

    def store(self) -> None:
        self._replace(self._current())
        self.recent = []

    def replay(self, trees: Sequence) -> None:
        """Subtract earlier trees' predictions from the stored labels. There may be too many for one SQL expression."""
        builder = TreeBuilder(self.spark, self._n_codes, lambda column, code: code)
        for submodel in split_model_by_size(
            self.spark,
            build_ensemble_model(self.spark, list(map(builder.tree, trees))),
            MAX_REPLAY_BYTES,
        ):
            pred_df = with_prediction(
                self._stored.withColumn("features", array_to_vector(col("codes"))),
                submodel,
            )
            self._replace(pred_df.withColumn("label", col("label") - col("prediction")))

    def close(self) -> None:
        self._stored.unpersist()
        self._scratch.release()

    def _steps(self) -> str:
        return f"array({', '.join(map(as_sql, self.recent)) or '0D'})"

    def _current(self) -> DataFrame:
        # Spark interprets ``aggregate``, which is cheaper than running codegen for the recent trees in every round.
        label = expr(f"aggregate({self._steps()}, label, (rest, step) -> rest - step)")
        return self._stored.withColumn("label", label)

    def _replace(self, rows: DataFrame) -> None:
        previous_df, self._stored = (
            self._stored,
            self._scratch.replace(rows.select(*self._stored.columns)).persist(),
        )
        previous_df.unpersist()


class _PackedResiduals:
    """The ``_Residuals`` interface for packed blocks. The blocks are not copied until labels are first checkpointed."""

    def __init__(
        self,
        blocks_df: DataFrame,
        layout: BlockLayout,
        base: float,
        sharing_context: AbstractContextManager,
    ):
        self._stored = blocks_df.select("codes", "labels", "roles")
        self._layout = layout
        self._scratch = Scratch()
        # The initial labels still include the mean, so subtract it as a single-leaf tree.
        self._pending = [Node(base)]
        self.recent: list[Node] = []
        self._sharing = ExitStack()
        self._shared = self._sharing.enter_context(sharing_context)

    def next_tree(self, grower: PackedTreeGrower, seed: int) -> UnprunedTree:
        return grower.grow(
            self._stored, [*self._pending, *self.recent], seed, self._shared
        )

    def errors(self) -> list[list[float]]:
        layout = self._layout
        pending = self._pending
        recent = self.recent
        roles = (TRAINS, VALIDATES)

        def sum_squared_errors(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in Block.each(batches, layout):
                residuals = block.residuals(pending)
                indices = [np.flatnonzero(block.roles == role) for role in roles]
                sums = []
                for tree_idx, root in enumerate(recent):
                    residuals -= block.values(root)
                    for role, row_indices in zip(roles, indices):
                        sums.append(
                            (
                                role,
                                tree_idx,
                                np.square(residuals.take(row_indices)).sum(),
                                len(row_indices),
                            )
                        )
                yield pa.record_batch(
                    list(map(list, zip(*sums))),
                    ["role", "tree_no", "squares", "n_rows"],
                )

        sse_df = self._stored.mapInArrow(
            sum_squared_errors,
            "role bigint, tree_no bigint, squares double, n_rows bigint",
        )
        rmse = F.round(sqrt(try_divide(F.sum("squares"), F.sum("n_rows"))), 12)
        rmse_df = sse_df.filter("n_rows > 0").groupBy("role", "tree_no").agg(rmse)
        metrics = {
            (role, tree_idx): value for role, tree_idx, value in rmse_df.collect()
        }
        return [
            [metrics.get((role, tree_idx), math.nan) for tree_idx in range(len(recent))]
            for role in roles
        ]

    def store(self) -> None:
        self.replay(self.recent)
        self.recent = []

    def replay(self, trees: Sequence) -> None:
        for tree_batch in batched(trees, MAX_REPLAY_TREES):
            self._subtract([*self._pending, *tree_batch])
            self._pending = []

    def close(self) -> None:
        self._stop_sharing()
        self._stored.unpersist()
        self._scratch.release()

    def _stop_sharing(self) -> None:
        self._sharing.close()
        self._shared = None

    def _subtract(self, trees: Sequence) -> None:
        self._stop_sharing()
        layout = self._layout

        def update_labels(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                block.relabelled(block.residuals(trees))
                for block in Block.each(batches, layout)
            )

        updated_df = self._scratch.replace(
            self._stored.mapInArrow(update_labels, Block.SCHEMA)
        )
        previous_df, self._stored = self._stored, updated_df.persist()
        previous_df.unpersist()
