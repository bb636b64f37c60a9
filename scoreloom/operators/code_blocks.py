"""Columnar blocks of bin codes for large fits, which tasks can load without per-row deserialization."""

from collections.abc import Callable, Iterator, Sequence
from functools import cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from scoreloom.functions.arrays import (
    byte_rows_to_matrix,
    matrix_to_byte_rows,
    to_matrix,
)
from scoreloom.operators.binning import MISSING_CODE, CodedRows
from scoreloom.operators.categories import encode_categories
from scoreloom.operators.trees import VALUE_QUANTIZATION_STEP, UnprunedNode, Node

CODES_PER_BLOCK = 32_000_000
MAX_ROWS_PER_BLOCK = 200_000
TRAINS, VALIDATES = 0, 1
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_DATA_SPLIT_TYPE = pa.struct(
    {"roles": pa.binary(), "train_total": pa.float64()}
    | dict.fromkeys(("n_train", "train_digest", "valid_digest"), pa.int64())
)
_BLOCK_SCHEMA = pa.schema(
    {
        "codes": pa.binary(),
        "labels": pa.binary(),
        "divisions": pa.list_(_DATA_SPLIT_TYPE),
    }
)


class BlockLayout(NamedTuple):
    """The code count and encoding of each tree column. The trailing columns duplicate ``two_sided`` and are not stored.

    The ``per_run`` columns, such as user features, are run-length encoded: stored once per run of rows that match on
    all of them. The ``per_entry`` columns, such as title features, are dictionary encoded: stored once per distinct
    combination in a block.
    """

    n_codes: Sequence[int]
    two_sided: Sequence[int]
    per_run: Sequence[int] = ()
    per_entry: Sequence[int] = ()

    @property
    def per_row(self) -> list[int]:
        return sorted(set(range(self.n_stored)) - {*self.per_run, *self.per_entry})

    @property
    def n_stored(self) -> int:
        return len(self.n_codes) - len(self.two_sided)

    @property
    def kind(self) -> np.dtype:
        return np.min_scalar_type(max(self.n_codes) - 1)

    def source(self, column: int) -> int:
        """Return the index of the stored column that a tree column is derived from."""
        return (
            column if column < self.n_stored else self.two_sided[column - self.n_stored]
        )


def pack(
    coded: CodedRows, layout: BlockLayout, validations: Sequence[Column]
) -> DataFrame:
    """Pack the scored rows into blocks of ``codes`` and ``labels`` within their existing partitions.

    ``divisions`` has one entry per train/validation split in ``validations``: the row ``roles``, the count and total
    score of the training rows, and order-independent digests of the training and validation rows.
    """
    (df, read_codes), dtype, n_categories = (
        coded.for_tasks(),
        layout.kind,
        len(coded.categories),
    )
    valid_flags = {f"role_{i}": is_valid for i, is_valid in enumerate(validations)}
    role_cols = list(valid_flags)

    def extract_codes(batch: pa.RecordBatch) -> np.ndarray:
        categories = (
            [to_matrix(batch["categories"], n_categories).T] if n_categories else []
        )
        return np.concatenate(
            [read_codes(batch), *categories], dtype=dtype, casting="unsafe"
        )

    def build_block(chunks: list[tuple]) -> pa.RecordBatch:
        codes, labels, digests, *roles_by_split = (
            np.concatenate(arrays, axis=-1) for arrays in zip(*chunks)
        )
        digests = digests.view(np.uint64)
        for column in (codes := np.ascontiguousarray(codes)):
            digests = (digests ^ column) * _HASH_MULTIPLIER
        data_splits = [
            (
                roles.tobytes(),
                labels[roles == TRAINS].sum(),
                np.count_nonzero(roles == TRAINS),
            )
            + tuple(
                np.bitwise_xor.reduce(digests.view(np.int64)[roles == role])
                for role in (TRAINS, VALIDATES)
            )
            for roles in roles_by_split
        ]
        packed = _Codes.of(codes, layout).tobytes(layout)
        return pa.record_batch(
            [[packed], [labels.tobytes()], [data_splits]], schema=_BLOCK_SCHEMA
        )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = []
        for batch in batches:
            chunks.append(
                (
                    extract_codes(batch),
                    *(
                        np.array(batch[name])
                        for name in ("label", "digest", *role_cols)
                    ),
                )
            )
            if (
                sum(chunk[0].size for chunk in chunks) >= CODES_PER_BLOCK
                or _count_rows(chunks) >= MAX_ROWS_PER_BLOCK
            ):
                yield build_block(chunks)
                chunks = []
        if chunks:
            yield build_block(chunks)

    scored_df = df.where(col("score").isNotNull()).select(
        "codes",
        *(
            [encode_categories(coded.categories).alias("categories")]
            if n_categories
            else []
        ),
        col("score").cast("double").alias("label"),
        xxhash64("row_id", "score").alias("digest"),
        *(
            _train_valid_role(is_valid).alias(name)
            for name, is_valid in valid_flags.items()
        ),
    )
    return scored_df.mapInArrow(pack_partition, from_arrow_schema(_BLOCK_SCHEMA))


def project_blocks(
    blocks_df: DataFrame,
    layout: BlockLayout,
    columns: Sequence[int],
    new_layout: BlockLayout,
) -> DataFrame:
    """Project blocks onto the stored ``columns`` using ``new_layout``, preserving runs and dictionary entries."""
    per_row = [layout.per_row.index(columns[i]) for i in new_layout.per_row]
    per_run = [layout.per_run.index(columns[i]) for i in new_layout.per_run]
    per_entry = [layout.per_entry.index(columns[i]) for i in new_layout.per_entry]

    def project_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in (batch[i : i + 1] for batch in batches for i in range(len(batch))):
            n_rows = len(np.frombuffer(block["labels"][0].as_buffer()))
            entry_ids, run_starts, by_row, by_run, by_entry = _Codes.read(
                block["codes"][0].as_buffer(), n_rows, layout
            )
            codes = _Codes(
                entry_ids,
                run_starts,
                by_row[per_row],
                by_run[per_run],
                by_entry[per_entry],
            )
            yield block.set_column(0, "codes", pa.array([codes.tobytes(new_layout)]))

    return blocks_df.mapInArrow(project_partition, from_arrow_schema(_BLOCK_SCHEMA))


class _Codes(NamedTuple):
    """A block's stored codes: each row's dictionary index (``entry``) and run-start flag (``begins``), then columns."""

    entry: np.ndarray
    begins: np.ndarray
    by_row: np.ndarray
    by_run: np.ndarray
    by_entry: np.ndarray

    @classmethod
    def of(cls, codes: np.ndarray, layout: BlockLayout) -> "_Codes":
        run_codes = codes[list(layout.per_run)]
        run_starts = np.ones(codes.shape[1], bool)
        run_starts[1:] = (run_codes[:, 1:] != run_codes[:, :-1]).any(axis=0)
        entry_ids = np.zeros(0, np.int32)
        by_entry = codes[list(layout.per_entry)]
        if layout.per_entry:
            encoded = matrix_to_byte_rows(by_entry.T).dictionary_encode()
            entry_ids = encoded.indices.to_numpy()
            by_entry = byte_rows_to_matrix(
                encoded.dictionary, len(by_entry), codes.dtype
            ).T
        return cls(
            entry_ids,
            run_starts,
            codes[layout.per_row],
            run_codes.compress(run_starts, axis=1),
            by_entry,
        )

    def tobytes(self, layout: BlockLayout) -> bytes:
        entry_bytes = self.entry.tobytes() if layout.per_entry else b""
        return b"".join(
            [
                entry_bytes,
                *(
                    array.astype(layout.kind, copy=False).tobytes()
                    for array in self[1:]
                ),
            ]
        )

    @classmethod
    def read(cls, buffer: pa.Buffer, n_rows: int, layout: BlockLayout) -> "_Codes":
        entry_ids = np.frombuffer(buffer, np.int32, n_rows if layout.per_entry else 0)
        codes = np.frombuffer(buffer, layout.kind, offset=entry_ids.nbytes)
        run_starts, by_row, remaining = np.split(
            codes, [n_rows, n_rows * (1 + len(layout.per_row))]
        )
        n_runs = np.count_nonzero(run_starts)
        by_run, by_entry = np.split(remaining, [n_runs * len(layout.per_run)])
        by_entry = by_entry.reshape(-1, entry_ids.max(initial=0) + 1)
        return cls(
            entry_ids,
            run_starts,
            by_row.reshape(-1, n_rows),
            by_run.reshape(-1, n_runs),
            by_entry,
        )


def _build_leaf_bitmask(
    node: Node, leaf_values: list[float], splits: list[tuple[Node, int, int]]
) -> int:
    """Return a bitmask with one bit per leaf under ``node``.

    Appends each leaf's value to ``leaf_values``, and each split with its left and right bitmasks to ``splits``.
    """
    if node.column is None:
        leaf_values.append(node.value)
        return 1 << (len(leaf_values) - 1)
    left, right = (
        _build_leaf_bitmask(Node(*child), leaf_values, splits)
        for child in (node.left, node.right)
    )
    splits.append((node, left, right))
    return left | right


def _train_valid_role(is_valid: Column) -> Column:
    """Map ``is_valid`` to a role. Rows where it is null are excluded from both training and validation."""
    return (
        when(is_valid, VALIDATES).when(~is_valid, TRAINS).otherwise(-1).cast("tinyint")
    )


def _count_rows(chunks: list[tuple]) -> int:
    return sum(len(labels) for _, labels, *_ in chunks)


class CodedColumns:
    """Evaluates trees on binned rows. ``column`` returns the codes of a stored column, one per row."""

    def __init__(self, column: Callable[[int], np.ndarray], layout: BlockLayout):
        self._column, self._layout = column, layout

    def goes_left(self, node: Node | UnprunedNode) -> np.ndarray:
        codes = self._column(self._layout.source(node.column))
        if not isinstance(node.left_codes, int):
            return np.isin(codes, node.left_codes)
        is_left = codes <= node.left_codes
        return (
            is_left
            if node.column < self._layout.n_stored
            else is_left & (codes != MISSING_CODE)
        )

    def values(self, root: Sequence) -> np.ndarray:
        """Return each row's prediction for a tree, given as a ``Node`` or as its nested-list JSON form."""
        leaf_values = []
        leaf_indices = self._leaf_numbers(Node(*root), leaf_values)
        return np.take(leaf_values, leaf_indices)

    def _leaf_numbers(self, node: Node, leaf_values: list[float]) -> np.ndarray:
        """Return each row's leaf index using branchless arithmetic, which is faster than conditional selection."""
        if node.column is None:
            leaf_values.append(node.value)
            return np.min_scalar_type(len(leaf_values)).type(len(leaf_values) - 1)
        left, right = (
            self._leaf_numbers(Node(*child), leaf_values)
            for child in (node.left, node.right)
        )
        return right - self.goes_left(node).view(np.uint8) * (right - left)


class Block(CodedColumns):
    """A deserialized block used during training.

    Exposes the ``by_row``, ``by_run`` and ``by_entry`` codes, and per-row ``run``, ``entry``, ``labels`` and ``roles``.
    """

    SCHEMA = "codes binary, labels binary, roles binary"

    def __init__(
        self, codes: pa.Buffer, labels: pa.Buffer, roles: pa.Buffer, layout: BlockLayout
    ):
        self.labels = np.frombuffer(labels)
        self.roles = np.frombuffer(roles, np.int8)
        self._packed = np.frombuffer(codes, np.uint8)
        entry_ids, run_starts, self.by_row, self.by_run, self.by_entry = _Codes.read(
            codes, len(self.labels), layout
        )
        self.run = run_starts.cumsum(dtype=np.intp) - 1
        self.entry = entry_ids.astype(np.intp)
        groups = layout.per_row, layout.per_run, layout.per_entry
        stored_codes = dict(
            zip(chain(*groups), chain(self.by_row, self.by_run, self.by_entry))
        )
        col_to_group = self._part_of = {
            idx: group
            for group, col_indices in enumerate(groups)
            for idx in col_indices
        }
        self._stored, indexers = CodedColumns(stored_codes.__getitem__, layout), (
            None,
            self.run,
            self.entry,
        )

        @cache
        def decode_column(idx: int) -> np.ndarray:
            return (
                stored_codes[idx].take(indexers[col_to_group[idx]])
                if col_to_group[idx]
                else stored_codes[idx]
            )

        super().__init__(decode_column, layout)

    @classmethod
    def each(
        cls, batches: Iterator[pa.RecordBatch], layout: BlockLayout
    ) -> Iterator["Block"]:
        for batch in batches:
            for fields in zip(batch["codes"], batch["labels"], batch["roles"]):
                yield cls(*(field.as_buffer() for field in fields), layout)

    def values(self, root: Sequence) -> np.ndarray:
        """Return each row's prediction for a tree, using leaf bitmasks.

        A split on an encoded column is evaluated once per run or dictionary entry. Each split masks out the leaves it
        makes unreachable, leaving exactly one leaf per row.
        """
        leaf_values, splits = [], []
        full_mask = _build_leaf_bitmask(Node(*root), leaf_values, splits)
        if not splits or len(leaf_values) > np.iinfo(np.uint64).bits:
            return super().values(root)
        dtype = np.min_scalar_type(full_mask).type
        excluded = [
            np.zeros(codes.shape[1], dtype)
            for codes in (self.by_row, self.by_run, self.by_entry)
        ]
        for node, left, right in splits:
            goes_left = self._stored.goes_left(node).astype(dtype)
            excluded[
                self._part_of[self._layout.source(node.column)]
            ] |= goes_left * dtype(left | right) ^ dtype(left)
        by_row, by_run, by_entry = excluded
        leaf_bit = (
            by_row
            | by_run.take(self.run)
            | (by_entry.take(self.entry) if len(self.entry) else 0)
        ) ^ full_mask
        return np.take(leaf_values, np.bitwise_count(leaf_bit - 1))

    def relabelled(self, labels: np.ndarray) -> pa.RecordBatch:
        fields = {"codes": self._packed, "labels": labels, "roles": self.roles}
        return pa.record_batch(
            {name: [values.tobytes()] for name, values in fields.items()}
        )

    def residuals(self, trees: Sequence[Node]) -> np.ndarray:
        """Return each row's quantized label minus the predictions of ``trees``."""
        residuals = (
            np.rint(self.labels / VALUE_QUANTIZATION_STEP) * VALUE_QUANTIZATION_STEP
        )
        for root in trees:
            residuals -= self.values(root)
        return residuals
