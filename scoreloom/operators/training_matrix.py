"""Cached bin codes for tree training, and the matching transformation of raw features for inference.

A tree splits a column at a single threshold, and missing values have the lowest bin code. To let them follow either
branch, each feature with missing values in the training data gets a duplicate column in which they have the highest
code. By choosing between the two columns, each split learns its default direction for missing values.
"""

from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager, nullcontext
from dataclasses import dataclass, field, replace

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, expr, xxhash64

from scoreloom.operators.binning import MISSING_CODE, Bins, CodedRows
from scoreloom.operators.categories import Categories, encode_categories
from scoreloom.operators.code_blocks import BlockLayout, project_blocks, pack
from scoreloom.operators.design import MAX_FEATURE_VALUE, MISSING_SENTINEL
from scoreloom.operators.packed_trees import SharedScanCoordinator
from scoreloom.operators.partitioning import compute_task_count
from scoreloom.sources.workspace import materialized

# A cached row uses about as much memory as this many codes, even if it has fewer features.
MIN_ROW_VALUES = 32
# MLlib's internal copy of the rows uses about six bytes per code, so matrices with more codes than this are packed.
MAX_UNPACKED_VALUES = 100_000_000


@dataclass(frozen=True)
class TreeColumns:
    """Tree input columns: numeric features, categorical features, then copies of the features at ``two_sided``."""

    feature_names: list[str]
    categories: Categories = field(default_factory=dict)
    two_sided: list[int] = field(default_factory=list)

    @property
    def names(self) -> list[str]:
        return [
            *self.feature_names,
            *self.categories,
            *(self.feature_names[index] for index in self.two_sided),
        ]

    @property
    def first_high(self) -> int:
        """Index of the first column in which missing values sort above all other values."""
        return len(self.feature_names) + len(self.categories)

    @property
    def unordered(self) -> range:
        return range(len(self.feature_names), self.first_high)

    def vector(self) -> Column:
        """Build a trained model's input vector from a row's finite ``features`` and its categorical columns."""
        high = _impute_missing(
            "features",
            dict.fromkeys(self.two_sided, f"{-MISSING_SENTINEL}D"),
            f"{MISSING_SENTINEL}D",
        )
        return array_to_vector(
            concat("features", encode_categories(self.categories), high)
        )


@dataclass(frozen=True)
class TrainingMatrix:
    """Labeled ``rows`` with one entry in ``codes`` per tree column and a ``digest`` hash of row id, score and codes.

    If ``is_large`` is set, the rows are not cached and fits read :meth:`blocks` packed from ``coded`` instead. Fits
    that hold out one of the ``validations`` read the same blocks, in scans coordinated by ``shared``. ``per_user``
    and ``per_title`` hold the indices of the columns that depend only on the user and only on the title, respectively.
    """

    rows: DataFrame
    bins: Bins
    columns: TreeColumns
    n_codes: list[int]
    coded: CodedRows
    is_large: bool = False
    validations: Sequence[Column] = ()
    shared: SharedScanCoordinator | None = None
    per_user: Sequence[int] = ()
    per_title: Sequence[int] = ()

    @property
    def layout(self) -> BlockLayout:
        return BlockLayout(
            self.n_codes, self.columns.two_sided, self.per_user, self.per_title
        )

    @contextmanager
    def blocks(self, is_validation: Column) -> Iterator[DataFrame]:
        """Yield cached blocks of all rows, with the fields of the train/validation split given by ``is_validation``."""
        if (split_index := self._division(is_validation)) is not None:
            yield _select_validation_split(self.shared.blocks, split_index)
            return
        with _cached_blocks(self, [is_validation]) as blocks:
            yield _select_validation_split(blocks, 0)

    def sharing(self, is_validation: Column) -> AbstractContextManager:
        """Return a context that registers a fit for shared scans, or yields None if its :meth:`blocks` are unshared."""
        split_index = self._division(is_validation)
        return nullcontext() if split_index is None else self.shared.joined(split_index)

    def _division(self, is_validation: Column) -> int | None:
        return next(
            (
                index
                for index, split in enumerate(self.validations)
                if split is is_validation
            ),
            None,
        )

    def threshold(self, column: int, code: int) -> float:
        """Return the largest raw value whose bin code is at most ``code``."""
        is_missing_high = column >= self.columns.first_high
        edges = self.bins.edges[
            (
                self.columns.two_sided[column - self.columns.first_high]
                if is_missing_high
                else column
            )
        ]
        return (
            MISSING_SENTINEL
            if code == MISSING_CODE
            else edges[code - 1] if code <= len(edges) else MAX_FEATURE_VALUE
        )


@contextmanager
def training_matrix(
    coded: CodedRows,
    n_rows: int,
    learn_missing_sides: bool = True,
    validations: Sequence[Column] = (),
    part_of: TrainingMatrix | None = None,
) -> Iterator[TrainingMatrix]:
    """Cache the rows with a non-null score for the duration of the context, so that all fits within it share them.

    ``n_rows`` is the approximate row count. Each row uses two bytes per column, and lost cache blocks are recomputed
    from ``coded``. A large matrix is shared only by fits whose split is listed in ``validations``. If ``part_of`` is a
    matrix with the same rows and validations and a superset of the features, the blocks are projected from it.
    """
    bins, categories = coded.bins, coded.categories
    two_sided = [
        index
        for index, has_missing in enumerate(bins.has_missing)
        if has_missing and len(bins.edges[index])
    ]
    columns = TreeColumns(
        bins.names, categories, two_sided if learn_missing_sides else []
    )
    n_numeric_codes = [len(edges) + 2 for edges in bins.edges]
    n_codes = [*n_numeric_codes, *(len(values) + 1 for values in categories.values())]
    n_codes += [n_numeric_codes[index] + 1 for index in columns.two_sided]

    missing_high = _impute_missing(
        "codes",
        {i: f"{n_numeric_codes[i]}S" for i in columns.two_sided},
        f"{MISSING_CODE}S",
    )
    n_values = n_rows * max(len(n_codes), MIN_ROW_VALUES)
    rows = (
        coded.rows.filter(col("score").isNotNull())
        .repartition(compute_task_count(n_values), "row_id")
        .withColumn(
            "codes", concat("codes", encode_categories(categories), missing_high)
        )
        .withColumn("digest", xxhash64("row_id", "score", "codes"))
        .drop(*categories)
    )
    matrix = TrainingMatrix(
        rows, bins, columns, n_codes, coded, n_values > MAX_UNPACKED_VALUES
    )
    if matrix.is_large:
        matrix = replace(
            matrix,
            per_user=_get_column_indices(coded, "user_id"),
            per_title=_get_column_indices(coded, "anime_id"),
        )
    if matrix.is_large and validations:
        is_subset = part_of and part_of.shared
        with (
            _cached(_project_blocks(matrix, part_of))
            if is_subset
            else _cached_blocks(matrix, validations)
        ) as blocks:
            yield replace(
                matrix,
                validations=validations,
                shared=SharedScanCoordinator(blocks, matrix.layout),
            )
    elif matrix.is_large:
        yield matrix
    else:
        with _cached(rows):
            yield matrix


def _get_column_indices(coded: CodedRows, key: str) -> list[int]:
    sides = coded.design.by_side()[0] if coded.design else []
    names = {name for side in sides if side.key == key for name in side.layout}
    return [index for index, name in enumerate(coded.bins.names) if name in names]


@contextmanager
def _cached(frame: DataFrame) -> Iterator[DataFrame]:
    try:
        frame.persist().count()
        yield frame
    finally:
        frame.unpersist()


@contextmanager
def _cached_blocks(
    matrix: TrainingMatrix, validations: Sequence[Column]
) -> Iterator[DataFrame]:
    """Pack and cache the matrix's blocks.

    Materializing them first truncates the lineage. Otherwise, the driver would retain the full join plan for every
    tree level.
    """
    packed = pack(matrix.coded, matrix.layout, validations)
    with materialized(packed, compact=True) as materialized_df, _cached(
        materialized_df
    ) as blocks:
        yield blocks


def _project_blocks(matrix: TrainingMatrix, parent: TrainingMatrix) -> DataFrame:
    column_indices = [
        *map(parent.bins.names.index, matrix.bins.names),
        *parent.columns.unordered,
    ]
    return project_blocks(
        parent.shared.blocks, parent.layout, column_indices, matrix.layout
    )


def _select_validation_split(blocks: DataFrame, place: int) -> DataFrame:
    return blocks.withColumn("division", col("divisions")[place]).select(
        "codes", "labels", "division.*"
    )


def _impute_missing(column: str, fill_values: dict[int, str], sentinel: str) -> Column:
    """Select the array elements at the indices in ``fill_values``, replacing ``sentinel`` with each fill value."""
    elements = (
        f"if({column}[{i}] = {sentinel}, {fill_value}, {column}[{i}])"
        for i, fill_value in fill_values.items()
    )
    return expr(f"array({', '.join(elements)})")
