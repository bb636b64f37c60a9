"""Distributed sparse count matrix X, used to fit row factors W and column factors H.

X is a DataFrame ``(row_key, col_key, n)`` with one row per non-zero cell and contiguous, zero-based column keys.
Factor tables have a key column and a ``factors`` array. See ``blocked_matrices`` for an implementation that supports
an H of any size.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from scoreloom.functions.arrays import to_lists, to_matrix
from scoreloom.operators.array_sums import sum_over_partitions
from scoreloom.operators.joins import lookup_join
from scoreloom.operators.least_squares import solve_non_negative
from scoreloom.operators.partitioning import (
    estimate_input_bytes,
    get_shuffle_partitions,
)

CELLS_PER_BLOCK = 50_000
# Task sizing targets: minimum work (input bytes times rank) and maximum input bytes per task.
MIN_WORK_PER_TASK = 12 << 20
MAX_INPUT_PER_TASK = 128 << 20

_PACKED_CELLS_SCHEMA = "row binary, column binary, n binary"


class MatrixStats(NamedTuple):
    n_rows: int
    n_columns: int
    n_cells: int
    sum_squares: int


class Moments(NamedTuple):
    """The Gram matrices of W and H, and the inner product of X and WH."""

    row_gram: np.ndarray
    column_gram: np.ndarray
    overlap: float


# Takes the rows of X'W and the current factors for a subset of columns, and returns their updated factors.
ColumnUpdate = Callable[[np.ndarray, np.ndarray], np.ndarray]


class BroadcastMatrix:
    """Sparse matrix for an H that the caller has verified is small enough to broadcast.

    Complete rows are packed into cached blocks, and no iteration shuffles them or materializes W. The size limit on H
    also bounds the number of cells in the densest row. Lost blocks are recomputed from lineage. Pass the output of
    :func:`build_count_blocks` as ``packed_blocks`` to reuse it without a shuffle.
    """

    def __init__(
        self,
        cells: DataFrame,
        n_columns: int,
        rank: int,
        packed_blocks: DataFrame | None = None,
    ):
        self.spark = cells.sparkSession
        self.rank = rank
        input_bytes = estimate_input_bytes(cells)
        self.key_type = dict(cells.dtypes)["row_key"]
        parallelism = min(
            self.spark.sparkContext.defaultParallelism,
            input_bytes * rank // MIN_WORK_PER_TASK,
        )
        n_partitions = max(
            1,
            parallelism,
            min(get_shuffle_partitions(self.spark), input_bytes // MAX_INPUT_PER_TASK),
        )
        if packed_blocks is None:
            by_row = cells.repartition(n_partitions, "row_key").sortWithinPartitions(
                "row_key", "col_key"
            )
            self.blocks = by_row.mapInArrow(
                _pack, f"row_keys array<{self.key_type}>, {_PACKED_CELLS_SCHEMA}"
            ).persist()
        else:
            self.blocks = packed_blocks.coalesce(n_partitions).persist()

        def compute_partition_stats(batches):
            sums = np.zeros(2 + n_columns)
            for row, column, n in (
                block for batch in batches for block in _unpack_blocks(batch)
            ):
                sums[:2] += row[-1] + 1, len(row)
                np.add.at(sums[2:], column, n * n)
            return sums

        self.cells = self.blocks.drop("row_keys")
        sums = sum_over_partitions(self.cells, compute_partition_stats, 2 + n_columns)
        self.shape = MatrixStats(
            int(sums[0]), n_columns, int(sums[1]), int(sums[2:].sum())
        )
        self.lengths = self._column_table(length=np.sqrt(sums[2:]))
        self.columns = self.products = self.gram = None

    def start(self, columns: DataFrame) -> None:
        initial_factors = columns.toArrow()
        self.columns = np.zeros((self.shape.n_columns, self.rank))
        self.columns[initial_factors["col_key"].to_numpy()] = to_matrix(
            initial_factors["factors"], self.rank
        )

    def solve_rows(self, penalty: float) -> Moments:
        (n_columns, rank), column_gram = (
            self.columns.shape,
            self.columns.T @ self.columns,
        )
        self.gram = column_gram + penalty * np.eye(rank)
        broadcast = self._share()

        def sum_products_and_gram(batches):
            sums = np.zeros((rank, n_columns + rank))
            for row, column, n in (
                block for batch in batches for block in _unpack_blocks(batch)
            ):
                factors = _solve_block(row, column, n, *broadcast.value)
                for j in range(rank):
                    np.add.at(sums[j], column, factors[:, j].take(row) * n)
                sums[:, n_columns:] += factors.T @ factors
            return sums.ravel()

        sums = (
            sum_over_partitions(
                self.cells, sum_products_and_gram, rank * (n_columns + rank)
            )
            .reshape(rank, -1)
            .T
        )
        broadcast.destroy()
        self.products = sums[:n_columns]
        return Moments(
            sums[n_columns:], column_gram, np.sum(self.products * self.columns)
        )

    def update_columns(self, update_fn: ColumnUpdate) -> None:
        self.columns = np.ascontiguousarray(update_fn(self.products, self.columns))

    def column_state(self) -> DataFrame:
        """Return H at full precision, in the format that :meth:`start` accepts."""
        return self._column_table(factors=to_lists(self.columns))

    def factors(self) -> tuple[DataFrame, DataFrame]:
        broadcast = self._share()

        def compute_row_factors(batches):
            for batch in batches:
                for keys, block in zip(batch["row_keys"], _unpack_blocks(batch)):
                    factors = _solve_block(*block, *broadcast.value)
                    yield pa.record_batch(
                        {"row_key": keys.values, "factors": factor_lists(factors)}
                    )

        row_factors = self.blocks.mapInArrow(
            compute_row_factors, f"row_key {self.key_type}, factors array<double>"
        )
        return row_factors, self._column_table(factors=factor_lists(self.columns))

    def close(self) -> None:
        self.blocks.unpersist()

    def _share(self):
        return self.spark.sparkContext.broadcast(
            (np.ascontiguousarray(self.columns.T), self.gram)
        )

    def _column_table(self, **values) -> DataFrame:
        return self.spark.createDataFrame(
            pa.table({"col_key": np.arange(self.shape.n_columns), **values})
        )


def build_count_blocks(rows: DataFrame, matrix_cols: Sequence[str]) -> DataFrame:
    """Build one packed count matrix per column in ``matrix_cols``, counting rows by ``row_key`` and that column.

    The values of each such column are its matrix's column keys. The input must be partitioned by ``row_key``. Each
    output block contains its ``row_keys`` and the packed cells of every matrix.
    """

    def count_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_on_row_boundaries(batches):
            keys = batch["row_key"].dictionary_encode()
            block = {
                "row_keys": pa.ListArray.from_arrays(
                    [0, len(keys.dictionary)], keys.dictionary
                )
            }
            shifted_rows = keys.indices.to_numpy().astype(np.int64) << 32
            for name in matrix_cols:
                cells, n = np.unique(
                    shifted_rows | batch[name].cast("int32").to_numpy(),
                    return_counts=True,
                )
                arrays = {
                    "row": (cells >> 32).astype(np.int32),
                    "column": cells.astype(np.int32),
                    "n": n.astype(float),
                }
                block[name] = pa.record_batch(
                    {key: [arr.tobytes()] for key, arr in arrays.items()}
                ).to_struct_array()
            yield pa.record_batch(block)

    fields = ", ".join(f"{name} struct<{_PACKED_CELLS_SCHEMA}>" for name in matrix_cols)
    sorted_df = rows.select("row_key", *matrix_cols).sortWithinPartitions("row_key")
    return sorted_df.mapInArrow(
        count_cells, f"row_keys array<{dict(rows.dtypes)['row_key']}>, {fields}"
    )


def unpack_cells(packed_blocks: DataFrame) -> DataFrame:
    """Unpack the blocks of one matrix into ``(row_key, col_key, n)`` rows."""

    def unpack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, (row, column, n) in zip(batch["row_keys"], _unpack_blocks(batch)):
                yield pa.record_batch(
                    {
                        "row_key": keys.values.take(row),
                        "col_key": column,
                        "n": n.astype(np.int64),
                    }
                )

    key_type = packed_blocks.schema["row_keys"].dataType.elementType.simpleString()
    return packed_blocks.mapInArrow(
        unpack_partition, f"row_key {key_type}, col_key bigint, n bigint"
    )


def sparse_product(
    row: np.ndarray, column: np.ndarray, n: np.ndarray, components: np.ndarray
) -> np.ndarray:
    """Multiply a sparse matrix in coordinate (COO) format by the transpose of ``components``."""
    return np.stack(
        [
            np.bincount(row, component.take(column) * n)
            for component in np.ascontiguousarray(components)
        ]
    ).T


def factor_lists(factors: np.ndarray) -> pa.ListArray:
    """Convert final factors to Arrow lists, rounding off floating-point noise that depends on partitioning."""
    return to_lists(factors.round(10))


def compute_gram_matrix(table: DataFrame, rank: int) -> np.ndarray:
    def compute_partial_gram(batches):
        blocks = (to_matrix(batch["factors"], rank) for batch in batches)
        return sum(
            (block.T @ block for block in blocks), np.zeros((rank, rank))
        ).ravel()

    return sum_over_partitions(
        table.select("factors"), compute_partial_gram, rank * rank
    ).reshape(rank, rank)


def solve_row_factors(
    cells: DataFrame, columns: DataFrame, gram: np.ndarray
) -> DataFrame:
    """Solve for each row's ``factors``, given fixed column factors and their regularized ``gram`` matrix.

    The ``overlap`` column holds the row's contribution to the inner product of X and WH.
    """

    def solve(batches):
        for batch in batches:
            products = to_matrix(batch["products"], len(gram))
            factors = solve_non_negative(gram, products)
            overlap = np.sum(factors * products, axis=1)
            yield pa.record_batch(
                {
                    "row_key": batch["row_key"],
                    "factors": to_lists(factors),
                    "overlap": overlap,
                }
            )

    schema = f"row_key {dict(cells.dtypes)['row_key']}, factors array<double>, overlap double"
    return _products(cells, columns, "col_key", "row_key", len(gram)).mapInArrow(
        solve, schema
    )


def _products(
    cells: DataFrame, factors: DataFrame, source: str, target: str, rank: int
) -> DataFrame:
    """Join ``factors`` to ``cells`` on the ``source`` key and compute their count-weighted sum per ``target`` key."""
    sum_exprs = ", ".join(f"sum(n * factors[{j}])" for j in range(rank))
    joined = lookup_join(
        cells, factors.select(source, "factors"), source, "inner", salt_by=target
    )
    return joined.groupBy(target).agg(expr(f"array({sum_exprs})").alias("products"))


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack cells sorted by row into one record per block, so later passes avoid per-cell serialization."""
    for cells in _rebatch_on_row_boundaries(batches):
        keys = cells["row_key"].dictionary_encode()
        arrays = {
            "row": keys.indices,
            "column": cells["col_key"].cast("int32"),
            "n": cells["n"].cast("double"),
        }
        packed = {name: [array.to_numpy().tobytes()] for name, array in arrays.items()}
        row_keys = pa.ListArray.from_arrays([0, len(keys.dictionary)], keys.dictionary)
        yield pa.record_batch({"row_keys": row_keys, **packed})


def _unpack_blocks(
    batch: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the block-local row indices, column indices and counts of each block's cells."""
    for row, column, n in zip(batch["row"], batch["column"], batch["n"]):
        row, column = (
            np.frombuffer(indices.as_buffer(), np.int32).astype(np.intp)
            for indices in (row, column)
        )
        yield row, column, np.frombuffer(n.as_buffer())


def _rebatch_on_row_boundaries(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Regroup batches into blocks without splitting a ``row_key`` across blocks."""
    buffered = []
    for batch in batches:
        last_row_start = pc.index(batch["row_key"], batch["row_key"][-1]).as_py()
        if (
            last_row_start
            and sum(map(len, buffered)) + last_row_start >= CELLS_PER_BLOCK
        ):
            yield pa.concat_batches([*buffered, batch[:last_row_start]])
            buffered, batch = [], batch[last_row_start:]
        buffered.append(batch)
    if buffered:
        yield pa.concat_batches(buffered)


def _solve_block(
    row: np.ndarray,
    column: np.ndarray,
    n: np.ndarray,
    components: np.ndarray,
    gram: np.ndarray,
) -> np.ndarray:
    return solve_non_negative(gram, sparse_product(row, column, n, components))
