"""Block-partitioned sparse count matrix X of any size, for fitting row factors W and column factors H.

Rows and columns are partitioned into blocks. Blocks are sized by the factors a task can hold in memory, regardless of
their cell count, because fewer blocks mean fewer copies of each vector to shuffle.

A tile is the intersection of a row block and a column block. It is split into chunks of bounded size, called
*parcels*. Each parcel has one record (a *half*) per side: the block with more distinct keys in the parcel stores the
cells, and the other stores only its own keys. The two blocks therefore exchange one vector per key of the smaller
side: either that key's factors or its pre-aggregated sum. This also handles skew: a very active row or very popular
column is on the smaller side of its parcels, so its work is spread over all blocks of the other dimension.

A task holds one block's factors in memory and streams its parcels and their messages through a sort-merge join. X is
shuffled only while the grid is built. A lost block is recomputed from the stored parcels.
"""

import math
from collections.abc import Callable, Iterator
from itertools import count, groupby, pairwise
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, expr, lit, pmod
from pyspark.sql.pandas.types import from_arrow_schema

from scoreloom.functions.arrays import to_lists, to_matrix
from scoreloom.operators.array_sums import sum_over_partitions
from scoreloom.operators.least_squares import solve_non_negative
from scoreloom.operators.sparse_matrices import (
    ColumnUpdate,
    Moments,
    MatrixStats,
    factor_lists,
    sparse_product,
)
from scoreloom.sources.workspace import Scratch

# Upper limits on the number of cells per parcel and bytes per message.
PARCEL_CELLS = 1 << 19
MESSAGE_BYTES = 2 << 20
# Use more blocks than memory requires only if each still gets this much work, measured in cells times rank.
MIN_WORK_PER_BLOCK = 2_000_000

# Besides parcels, each block has *pieces*: contiguous ranges of its own keys, with parcel IDs -1, -2 and so on.
_IS_PIECE = "parcel < 0"
_IS_TILE = "parcel >= 0"
_RECEIVING, _SENDING = 0, 1

_ADDRESS_FIELDS = {"block": pa.int32(), "parcel": pa.int64()}
_MESSAGE_SCHEMA = pa.schema(
    _ADDRESS_FIELDS | dict.fromkeys(("values", "moments"), pa.binary())
)
_STATE_SCHEMA = _MESSAGE_SCHEMA.append(pa.field("products", pa.binary()))
_TILE_HALF_FIELDS = {"peer": pa.int32()} | dict.fromkeys(
    ("keys", "key", "slot", "n"), pa.binary()
)


class Grid(NamedTuple):
    """Block layout. Column c is key ``c // n_column_blocks`` of block ``c % n_column_blocks``. Rows are hash-partitioned."""

    n_row_blocks: int
    n_column_blocks: int
    rank: int
    keys_per_message: int

    @classmethod
    def of(cls, stats: MatrixStats, rank: int, block_bytes: int, cores: int) -> "Grid":
        # Use at least two blocks: Spark doesn't treat two single-partition join inputs as co-partitioned.
        parallelism = max(2, min(cores, stats.n_cells * rank // MIN_WORK_PER_BLOCK))
        row_bytes = 8 * rank * stats.n_rows
        column_bytes = 8 * rank * stats.n_columns
        n_row_blocks = max(parallelism, math.ceil(row_bytes / block_bytes))
        n_column_blocks = max(
            2,
            min(parallelism, 2 * column_bytes // MESSAGE_BYTES),
            math.ceil(column_bytes / block_bytes),
        )
        return cls(
            n_row_blocks, n_column_blocks, rank, max(1, MESSAGE_BYTES // (8 * rank))
        )

    def piece(self, parcel: int) -> slice:
        return slice(
            (-1 - parcel) * self.keys_per_message, -parcel * self.keys_per_message
        )


class BlockedMatrix:
    """Has the same interface as ``BroadcastMatrix``, but no task or process holds more than one block of W or H."""

    def __init__(self, cells: DataFrame, n_columns: int, rank: int, block_bytes: int):
        self.spark, self.rank = cells.sparkSession, rank
        self._cells = Scratch()
        self._parcels = Scratch()
        self._state = Scratch()
        cells = self._cells.replace(
            cells.selectExpr("row_key", "bigint(col_key)", "double(n)")
        )
        stats_exprs = (
            "approx_count_distinct(row_key)",
            "count(*)",
            "bigint(zeroifnull(sum(n * n)))",
        )
        approx_n_rows, n_cells, sum_squares = cells.selectExpr(*stats_exprs).first()
        stats = MatrixStats(approx_n_rows, n_columns, n_cells, sum_squares)
        grid = self.grid = Grid.of(
            stats, rank, block_bytes, self.spark.sparkContext.defaultParallelism
        )

        halves = self._parcels.replace(_build_tile_halves(cells, grid))
        self._row_keys = halves.where(_IS_PIECE).select(*_ADDRESS_FIELDS, "row_keys")
        row_block_sizes = dict(
            self._row_keys.groupBy("block").agg(F.sum(F.size("row_keys"))).collect()
        )
        self.rows = _Side.of(
            halves.where("of_rows"),
            grid,
            [row_block_sizes.get(block, 0) for block in range(grid.n_row_blocks)],
        )
        column_block_sizes = [
            len(range(block, n_columns, grid.n_column_blocks))
            for block in range(grid.n_column_blocks)
        ]
        piece_starts = self.spark.range(n_columns).where(
            f"id div {grid.n_column_blocks} % {grid.keys_per_message} = 0"
        )
        self._column_pieces = piece_starts.select(*self._address(col("id")))
        column_halves = halves.where("NOT of_rows").unionByName(
            self._column_pieces, allowMissingColumns=True
        )
        self.columns = _Side.of(column_halves, grid, column_block_sizes)

        self.shape = stats._replace(n_rows=sum(row_block_sizes.values()))
        self.lengths = cells.groupBy("col_key").agg(expr("sqrt(sum(n * n)) AS length"))
        self._factors = self._products = self._gram = None

    def start(self, columns: DataFrame) -> None:
        grid, block_sizes = self.grid, self.columns.sizes

        def pack_piece(group_key: tuple, group: pa.Table) -> pa.Table:
            block, parcel = (scalar.as_py() for scalar in group_key)
            keys = range(block_sizes[block])[grid.piece(parcel)]
            group = group.drop_null()
            factors = np.zeros((len(keys), grid.rank))
            indices = group["col_key"].to_numpy() // grid.n_column_blocks - keys.start
            factors[indices] = to_matrix(group["factors"], grid.rank)
            return pa.table(
                _single_row_batch(_MESSAGE_SCHEMA, block, parcel, factors, None)
            )

        keyed_factors = columns.select(
            "col_key", "factors", *self._address(col("col_key"))
        )
        keyed_factors = keyed_factors.unionByName(
            self._column_pieces, allowMissingColumns=True
        )
        self._hold(
            keyed_factors.groupBy(*_ADDRESS_FIELDS).applyInArrow(
                pack_piece, from_arrow_schema(_MESSAGE_SCHEMA)
            )
        )

    def solve_rows(self, penalty: float) -> Moments:
        rank = self.rank
        column_gram = _sum_arrays(
            self._factors,
            "values",
            rank * rank,
            lambda flat: _gram(flat.reshape(-1, rank)),
        )
        gram = self._gram = column_gram.reshape(rank, rank) + penalty * np.eye(rank)

        def solve_block(
            products: np.ndarray, _, halves: Iterator["_Half"]
        ) -> Iterator[pa.RecordBatch]:
            factors = np.ascontiguousarray(solve_non_negative(gram, products))
            moments = np.append(_gram(factors), np.vdot(factors, products))
            for half in halves:
                yield _single_row_batch(
                    _MESSAGE_SCHEMA,
                    half.peer,
                    half.parcel,
                    half.message(factors),
                    moments,
                )
                moments = None

        def emit_state(
            products: np.ndarray, moments, pieces: Iterator["_Half"]
        ) -> Iterator[pa.RecordBatch]:
            for piece in pieces:
                yield _single_row_batch(
                    _STATE_SCHEMA,
                    piece.block,
                    piece.parcel,
                    piece.array("values"),
                    moments,
                    products[piece.keys],
                )
                moments = None

        row_messages = self.rows.relay(
            self._offers(),
            _IS_TILE,
            solve_block,
            _IS_TILE,
            from_arrow_schema(_MESSAGE_SCHEMA),
        )
        messages = row_messages.union(self._factors)
        schema = from_arrow_schema(_STATE_SCHEMA)
        self._products = self._state.replace(
            self.columns.relay(messages, _IS_TILE, emit_state, _IS_PIECE, schema)
        )
        self._factors.unpersist()
        self._factors = self._products.select(
            *_ADDRESS_FIELDS, "values", lit(None).cast("binary").alias("moments")
        )
        moments = _sum_arrays(self._products, "moments", rank * rank + 1)
        return Moments(
            moments[:-1].reshape(rank, rank),
            column_gram.reshape(rank, rank),
            moments[-1],
        )

    def update_columns(self, update: ColumnUpdate) -> None:
        grid = self.grid

        def apply_update(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for piece in _Half.each(batches, grid):
                factors = update(
                    *(
                        piece.array(name).reshape(-1, grid.rank)
                        for name in ("products", "values")
                    )
                )
                yield _single_row_batch(
                    _MESSAGE_SCHEMA, piece.block, piece.parcel, factors, None
                )

        self._hold(
            self._products.drop("moments").mapInArrow(
                apply_update, from_arrow_schema(_MESSAGE_SCHEMA)
            )
        )

    def column_state(self, as_lists: Callable = to_lists) -> DataFrame:
        """Return H in the format that ``start`` accepts, at full precision by default."""
        grid = self.grid

        def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for piece in _Half.each(batches, grid):
                factors = piece.array("values").reshape(-1, grid.rank)
                keys = (
                    piece.keys.start + np.arange(len(factors))
                ) * grid.n_column_blocks + piece.block
                yield pa.record_batch({"col_key": keys, "factors": as_lists(factors)})

        return self._factors.drop("moments").mapInArrow(
            unpack, "col_key bigint, factors array<double>"
        )

    def factors(self) -> tuple[DataFrame, DataFrame]:
        gram = self._gram
        key_type = self._row_keys.schema["row_keys"].dataType.elementType.simpleString()

        def solve_row_factors(
            products: np.ndarray, _, pieces: Iterator["_Half"]
        ) -> Iterator[pa.RecordBatch]:
            for piece in pieces:
                factors = factor_lists(solve_non_negative(gram, products[piece.keys]))
                yield pa.record_batch(
                    {"row_key": piece.field("row_keys").values, "factors": factors}
                )

        messages = self._offers().unionByName(self._row_keys, allowMissingColumns=True)
        schema = f"row_key {key_type}, factors array<double>"
        return self.rows.relay(
            messages, _IS_TILE, solve_row_factors, _IS_PIECE, schema
        ), self.column_state(factor_lists)

    def close(self) -> None:
        for cached in (self.rows.halves, self.columns.halves, self._factors):
            if cached is not None:
                cached.unpersist()
        for scratch in (self._cells, self._parcels, self._state):
            scratch.release()

    def _address(self, column: Column) -> tuple[Column, Column]:
        """Return the block ID and piece ID for a column key."""
        piece_index = call_function(
            "div", column, lit(self.grid.n_column_blocks * self.grid.keys_per_message)
        )
        return (column % self.grid.n_column_blocks).cast("int").alias("block"), (
            -1 - piece_index
        ).alias("parcel")

    def _hold(self, factors: DataFrame) -> None:
        """Cache ``factors`` as H. They can be recomputed from stored tables until the next ``solve_rows`` stores them."""
        self._factors = factors.persist()

    def _offers(self) -> DataFrame:
        def emit_messages(
            factors: np.ndarray, _, halves: Iterator["_Half"]
        ) -> Iterator[pa.RecordBatch]:
            return (
                _single_row_batch(
                    _MESSAGE_SCHEMA, half.peer, half.parcel, half.message(factors), None
                )
                for half in halves
            )

        return self.columns.relay(
            self._factors,
            _IS_PIECE,
            emit_messages,
            _IS_TILE,
            from_arrow_schema(_MESSAGE_SCHEMA),
        )


class _Side(NamedTuple):
    """The row blocks or the column blocks, with their cached pieces and parcel halves and the key count per block."""

    halves: DataFrame
    grid: Grid
    sizes: list[int]

    @classmethod
    def of(cls, halves: DataFrame, grid: Grid, block_sizes: list[int]) -> "_Side":
        return cls(
            halves.select(*_ADDRESS_FIELDS, *_TILE_HALF_FIELDS)
            .repartitionById(len(block_sizes), "block")
            .persist(),
            grid,
            block_sizes,
        )

    def relay(
        self,
        messages: DataFrame,
        receiver_filter: str,
        block_fn: Callable,
        sender_filter: str,
        schema,
    ) -> DataFrame:
        """Shuffle ``messages`` to their blocks and process each block, without shuffling the blocks themselves.

        Each block sums the messages for records matching ``receiver_filter`` into one vector per key. ``block_fn``
        takes these sums, the sum of the messages' ``moments`` and the block's records matching ``sender_filter``, and
        yields the output batches.
        """
        grid, block_sizes = self.grid, self.sizes

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block, halves in groupby(
                _Half.each(batches, grid), attrgetter("block")
            ):
                sums = np.zeros((block_sizes[block], grid.rank))
                moments = np.zeros(grid.rank**2 + 1)
                for phase, phase_halves in groupby(
                    halves, lambda half: half.field("phase").as_py()
                ):
                    if phase == _SENDING:
                        yield from block_fn(sums, moments, phase_halves)
                        continue
                    for half in phase_halves:
                        half.add_message(sums)
                        if half.field("moments").is_valid:
                            moments += half.array("moments")

        join_keys = ["block", "phase", "parcel"]
        phase_expr = f"explode(array_compact(array(if({receiver_filter}, {_RECEIVING}, NULL), if({sender_filter}, {_SENDING}, NULL))))"
        incoming = messages.selectExpr(
            "*", f"if({receiver_filter}, {_RECEIVING}, {_SENDING}) AS phase"
        )
        incoming = incoming.repartitionById(len(block_sizes), "block").hint("merge")
        joined = self.halves.selectExpr("*", f"{phase_expr} AS phase").join(
            incoming, join_keys, "left"
        )
        return joined.sortWithinPartitions(*join_keys).mapInArrow(
            process_partition, schema
        )


class _Half:
    """One block's record for a parcel or piece, joined with its incoming message.

    ``keys`` are the block's keys covered by the record. If this half stores the cells, each cell maps a ``key`` (an
    index into ``keys``) to a ``slot`` (a row of the message). Otherwise the slots correspond one-to-one to ``keys``.
    """

    def __init__(self, batch: pa.RecordBatch, place: int, grid: Grid):
        self._batch = batch
        self._place = place
        self._grid = grid
        self.block, self.parcel = (
            self.field("block").as_py(),
            self.field("parcel").as_py(),
        )

    @classmethod
    def each(cls, batches: Iterator[pa.RecordBatch], grid: Grid) -> Iterator["_Half"]:
        return (cls(batch, i, grid) for batch in batches for i in range(len(batch)))

    def field(self, name: str) -> pa.Scalar:
        return self._batch[name][self._place]

    def array(self, name: str, kind: type = np.float64) -> np.ndarray:
        return np.frombuffer(self.field(name).as_buffer(), kind)

    @property
    def peer(self) -> int:
        return self.field("peer").as_py()

    @property
    def keys(self) -> np.ndarray | slice:
        return (
            self._grid.piece(self.parcel)
            if self.parcel < 0
            else self.array("keys", np.int32)
        )

    def message(self, factors: np.ndarray) -> np.ndarray:
        return self._across_cells("slot", "key", factors[self.keys])

    def add_message(self, sums: np.ndarray) -> None:
        sums[self.keys] += self._across_cells(
            "key", "slot", self.array("values").reshape(-1, self._grid.rank)
        )

    def _across_cells(
        self, target: str, source: str, vectors: np.ndarray
    ) -> np.ndarray:
        if not self.field("n").is_valid:
            return vectors
        indices = (
            self.array(name, np.int32).astype(np.intp) for name in (target, source)
        )
        return sparse_product(*indices, self.array("n"), vectors.T)


def _build_tile_halves(cells: DataFrame, grid: Grid) -> DataFrame:
    """Build both halves of every parcel, distinguished by ``of_rows``, and the row blocks' pieces with ``row_keys``."""
    base_schema = pa.schema(
        {"of_rows": pa.bool_()} | _ADDRESS_FIELDS | _TILE_HALF_FIELDS
    )
    parcel_cells = PARCEL_CELLS

    def pack_row_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, parcel_counter = None, count()
        for batch in _rebatch(batches, parcel_cells):
            block = batch["block"][0].as_py()
            keys = (
                batch["row_key"].unique()
                if keys is None
                else pa.concat_arrays([keys, batch["row_key"]]).unique()
            )
            row = pc.index_in(batch["row_key"], keys).to_numpy()
            n = batch["n"].to_numpy()
            column, peer = np.divmod(batch["col_key"].to_numpy(), grid.n_column_blocks)
            for cell_slice in _iter_tile_slices(peer, column, grid.keys_per_message):
                parcel = next(parcel_counter) * grid.n_row_blocks + block
                for half in _tile_half_values(
                    parcel,
                    (block, row[cell_slice]),
                    (int(peer[cell_slice.start]), column[cell_slice]),
                    n[cell_slice],
                ):
                    yield _single_row_batch(base_schema, *half).append_column(
                        "row_keys", pa.nulls(1, pa.list_(keys.type))
                    )
        for piece_index in range(math.ceil(len(keys or ()) / grid.keys_per_message)):
            piece_keys = keys[grid.piece(-1 - piece_index)]
            record = _single_row_batch(
                base_schema,
                True,
                block,
                -1 - piece_index,
                *[None] * len(_TILE_HALF_FIELDS),
            )
            yield record.append_column(
                "row_keys", pa.ListArray.from_arrays([0, len(piece_keys)], piece_keys)
            )

    blocked_cells = cells.withColumn(
        "block", pmod(F.hash("row_key"), lit(grid.n_row_blocks))
    )
    # Rotate the column block order per row block, because the first column block receives that row block's moments.
    column_block_order = pmod(col("col_key") - col("block"), lit(grid.n_column_blocks))
    sorted_cells = blocked_cells.repartitionById(
        grid.n_row_blocks, "block"
    ).sortWithinPartitions(column_block_order, "col_key", "row_key")
    schema = f"{from_arrow_schema(base_schema).toDDL()}, row_keys array<{dict(cells.dtypes)['row_key']}>"
    return sorted_cells.mapInArrow(pack_row_block, schema)


def _rebatch(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Regroup the rows into batches of ``size``. The last batch may be smaller."""
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered += len(batch)
        while n_buffered >= size:
            combined = pa.concat_batches(buffer)
            yield combined[:size]
            buffer = [combined[size:]]
            n_buffered = n_buffered - size
    if n_buffered:
        yield pa.concat_batches(buffer)


def _iter_tile_slices(
    peer: np.ndarray, column: np.ndarray, max_columns: int
) -> Iterator[slice]:
    """Slice cells sorted by column block and column, so each slice has one block and at most ``max_columns`` columns."""
    for start, stop in pairwise([0, *np.flatnonzero(np.diff(peer)) + 1, len(peer)]):
        slice_starts = (
            start
            + np.flatnonzero(np.diff(column[start:stop], prepend=-1))[::max_columns]
        )
        yield from (slice(*bounds) for bounds in pairwise([*slice_starts, stop]))


def _tile_half_values(
    parcel: int,
    rows: tuple[int, np.ndarray],
    columns: tuple[int, np.ndarray],
    n: np.ndarray,
) -> list:
    """Return the field values of a parcel's two halves, given each side's block ID and the cells' keys in that block."""
    blocks, factorized = zip(
        *(
            (block, np.unique(cell_keys, return_inverse=True))
            for block, cell_keys in (rows, columns)
        )
    )
    keys, indices = (
        [array.astype(np.int32) for array in arrays] for arrays in zip(*factorized)
    )
    larger_side = int(len(keys[1]) > len(keys[0]))
    cells = [
        (indices[side], indices[1 - side], n) if side == larger_side else (None,) * 3
        for side in (0, 1)
    ]
    return [
        (side == 0, blocks[side], parcel, blocks[1 - side], keys[side], *cells[side])
        for side in (0, 1)
    ]


def _single_row_batch(schema: pa.Schema, *values) -> pa.RecordBatch:
    return pa.record_batch(
        [[v.tobytes() if isinstance(v, np.ndarray) else v] for v in values],
        schema=schema,
    )


def _gram(factors: np.ndarray) -> np.ndarray:
    return (factors.T @ factors).ravel()


def _sum_arrays(
    df: DataFrame, column: str, size: int, transform: Callable = np.asarray
) -> np.ndarray:
    """Apply ``transform`` to each non-null packed array in ``column`` and return the element-wise sum."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        arrays = (
            np.frombuffer(packed.as_buffer())
            for batch in batches
            for packed in batch[column].drop_null()
        )
        return sum(map(transform, arrays), np.zeros(size))

    return sum_over_partitions(df.select(column), sum_partition, size)
