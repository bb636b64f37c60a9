"""Histogram-based regression trees for datasets too large for MLlib, which copies each row into JVM objects per tree.

Rows are packed once into cached blocks with one or two bytes per bin code. For each tree level, tasks accumulate label
sums and row counts per node, column and code. A shuffle merges these histograms and selects the splits, so only the
splits are collected to the driver. Column sampling and split evaluation follow MLlib.
"""

from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import Future
from contextlib import contextmanager
from functools import partial
from itertools import batched
from threading import Condition
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import from_arrow_schema

from scoreloom.operators.binning import MISSING_CODE
from scoreloom.operators.code_blocks import TRAINS, Block, BlockLayout
from scoreloom.operators.trees import (
    RESIDUAL_QUANTIZATION_STEP,
    UnprunedNode,
    UnprunedTree,
    Node,
    sample_node_columns,
)

# Codes are accumulated in chunks that fit in the CPU cache.
CODES_PER_CHUNK = 16_384
# Two columns share a joint histogram when a block has at least this many of a node's rows per pair of codes.
MIN_ROWS_PER_CODE_PAIR = 3
# Histogram bin limits: for one task's pass over its blocks, and for one group that is merged and searched together.
BINS_PER_PASS = 8_000_000
BINS_PER_GROUP = 16_384

_SPLIT_SCHEMA = pa.schema(
    {
        "search": pa.int64(),
        "group": pa.int64(),
        "column": pa.int64(),
        "left_codes": pa.list_(pa.int64()),
    }
    | dict.fromkeys(("gain", "total", "n_rows", "left_total", "n_left"), pa.float64())
)


class _ColumnGroup(NamedTuple):
    """A subset of one node's candidate split columns."""

    node: int
    columns: tuple[int, ...]


class _SplitSearch(NamedTuple):
    """A single-pass request for the best split of each of the ``groups`` at the current leaves of ``tree``."""

    earlier: Sequence[Node]
    tree: UnprunedTree
    groups: Sequence[_ColumnGroup]
    unordered: Sequence[int]
    min_leaf_rows: int


class SharedScanCoordinator:
    """Batches split searches so that concurrent fits on the same blocks share one scan per tree level."""

    def __init__(self, blocks: DataFrame, layout: BlockLayout):
        self.blocks, self._layout = blocks, layout
        self._changed = Condition()
        self._n_fits = 0
        self._waiting = []

    @contextmanager
    def joined(self, division: int) -> Iterator[Callable[[_SplitSearch], list]]:
        """Register a fit and yield a search function for ``division`` that blocks until all fits have submitted."""
        self._count_in(1)
        try:
            yield partial(self._ask, division)
        finally:
            self._count_in(-1)

    def _count_in(self, delta: int) -> None:
        with self._changed:
            self._n_fits += delta
            self._changed.notify_all()

    def _ask(self, division: int, search: _SplitSearch) -> list:
        future = Future()
        with self._changed:
            requests = self._waiting
            requests.append((division, search, future))
            self._changed.wait_for(
                lambda: requests is not self._waiting or len(requests) >= self._n_fits
            )
            if is_leader := requests is self._waiting:
                self._waiting = []
                self._changed.notify_all()
        if is_leader:
            try:
                self._answer(requests)
            except BaseException as error:
                for *_, request_future in requests:
                    if not request_future.done():
                        request_future.set_exception(error)
                raise
        return future.result()

    def _answer(self, requests: Sequence[tuple[int, _SplitSearch, Future]]) -> None:
        n_columns = max(
            sum(len(group.columns) for group in search.groups)
            for _, search, _ in requests
        )
        for batch in batched(
            requests, max(1, BINS_PER_PASS // (n_columns * max(self._layout.n_codes)))
        ):
            divisions, searches, futures = zip(*batch)
            roles = expr(
                f"concat({', '.join(f'divisions[{index}].roles' for index in divisions)}) AS roles"
            )
            results = _best_splits(
                self.blocks.select("codes", "labels", roles), searches, self._layout
            )
            for future, splits in zip(futures, results):
                future.set_result(splits)


class PackedTreeGrower:
    """Grows the same trees as ``TreeGrower`` given the same settings, except when splits tie on gain."""

    def __init__(
        self,
        layout: BlockLayout,
        unordered: Sequence[int],
        max_depth: int,
        min_leaf_rows: int,
        fraction: float,
    ):
        self._layout = layout
        self._n_columns = len(layout.n_codes)
        self._n_bins = max(layout.n_codes)
        self._max_depth = max_depth
        self._fraction = fraction
        self._unordered = unordered
        self._min_leaf_rows = min_leaf_rows

    def grow(
        self,
        blocks: DataFrame,
        earlier: Sequence[Node],
        seed: int,
        shared: Callable | None = None,
    ) -> UnprunedTree:
        """Fit a tree to the residuals of the ``earlier`` trees on the training rows in ``blocks``.

        If other fits scan the same blocks, ``shared`` is the function from :meth:`SharedScanCoordinator.joined`.
        """
        column_samples = sample_node_columns(
            blocks.sparkSession, self._n_columns, self._fraction, seed
        )
        group_size = max(1, BINS_PER_GROUP // self._n_bins)
        tree, frontier = {}, [1]
        while frontier:
            groups = [
                _ColumnGroup(node, cols)
                for node in frontier
                for cols in batched(next(column_samples), group_size)
            ]
            best_splits = {}
            for batch in batched(
                groups, max(1, BINS_PER_PASS // (group_size * self._n_bins))
            ):
                search = _SplitSearch(
                    earlier, tree, batch, self._unordered, self._min_leaf_rows
                )
                for split in (
                    shared(search)
                    if shared
                    else _best_splits(blocks, [search], self._layout)[0]
                ):
                    node = batch[split.group].node
                    if node not in best_splits or split.gain > best_splits[node].gain:
                        best_splits[node] = split
            # Reverse the order to match MLlib, which pops the next level's nodes from a stack.
            frontier = [
                child
                for node in frontier
                for child in self._add(tree, node, best_splits[node])
            ][::-1]
        return tree

    def _add(self, tree: UnprunedTree, node: int, split) -> list[int]:
        """Add a node and any children to ``tree``, and return the children that can be split further."""
        tree[node], depth = (
            UnprunedNode(split.total / split.n_rows, split.n_rows),
            node.bit_length() - 1,
        )
        if split.gain <= 0 or depth == self._max_depth:
            return []
        left_codes = (
            split.left_codes if split.column in self._unordered else split.left_codes[0]
        )
        tree[node] = tree[node]._replace(
            gain=split.gain, column=split.column, left_codes=left_codes
        )
        n_right = split.n_rows - split.n_left
        tree[2 * node] = UnprunedNode(split.left_total / split.n_left, split.n_left)
        tree[2 * node + 1] = UnprunedNode(
            (split.total - split.left_total) / n_right, n_right
        )
        return [2 * node, 2 * node + 1] if depth + 1 < self._max_depth else []


def _best_splits(
    blocks: DataFrame, searches: Sequence[_SplitSearch], layout: BlockLayout
) -> list[list]:
    """Return each search's best splits in group order. The blocks' ``roles`` must be concatenated in search order."""

    def build_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        histograms = [_Histograms(search, layout) for search in searches]
        for block in Block.each(batches, layout):
            for search_histograms, roles in zip(
                histograms, block.roles.reshape(len(searches), -1)
            ):
                search_histograms.add(block, roles)
        for search_idx, search_histograms in enumerate(histograms):
            for group_idx, sums in enumerate(search_histograms.by_group()):
                yield pa.record_batch(
                    {
                        "search": [search_idx],
                        "group": [group_idx],
                        "sums": [sums.tobytes()],
                    }
                )

    def select_split(partials: pa.Table) -> pa.Table:
        return _find_best_split(partials, searches)

    hist_df = blocks.mapInArrow(
        build_histograms, "search bigint, group bigint, sums binary"
    )
    splits = sorted(
        hist_df.groupBy("search", "group")
        .applyInArrow(select_split, from_arrow_schema(_SPLIT_SCHEMA))
        .collect()
    )
    return [
        [split for split in splits if split.search == search_idx]
        for search_idx in range(len(searches))
    ]


class _Histograms:
    """Accumulates one complex number per group, column and code: the label sum (real) and row count (imaginary)."""

    def __init__(self, search: _SplitSearch, layout: BlockLayout):
        self._search, self._layout = search, layout
        self._stored = [
            np.array(columns, int)
            for columns in (layout.per_row, layout.per_run, layout.per_entry)
        ]
        sources = (list(map(layout.source, group.columns)) for group in search.groups)
        self._places = [
            [np.flatnonzero(np.isin(stored, cols)) for stored in self._stored]
            for cols in sources
        ]
        n_bins = max(layout.n_codes)
        self._sums = [
            [np.zeros((len(idx), n_bins), complex) for idx in col_indices]
            for col_indices in self._places
        ]

    def add(self, block: Block, roles: np.ndarray) -> None:
        earlier, tree, groups, *_ = self._search
        weights = (
            np.rint(block.residuals(earlier) / RESIDUAL_QUANTIZATION_STEP)
            * RESIDUAL_QUANTIZATION_STEP
            + 1j
        )
        node_rows = {1: np.flatnonzero(roles == TRAINS)}
        for node_id, node in sorted(tree.items()):
            if node.column is not None:
                rows = node_rows.pop(node_id)
                is_left = block.goes_left(node).take(rows)
                node_rows[2 * node_id], node_rows[2 * node_id + 1] = rows.compress(
                    is_left
                ), rows.compress(~is_left)
        for group, col_indices, sums in zip(groups, self._places, self._sums):
            if not len(rows := node_rows[group.node]):
                continue
            (per_row, per_run, per_entry), (row_sums, run_sums, entry_sums) = (
                col_indices,
                sums,
            )
            node_weights = weights.take(rows)
            runs = block.run.take(rows)
            _count(row_sums, block.by_row, per_row, rows, node_weights)
            run_starts = np.flatnonzero(np.append(True, runs[1:] != runs[:-1]))
            _count(
                run_sums,
                block.by_run,
                per_run,
                runs.take(run_starts),
                np.add.reduceat(node_weights, run_starts),
            )
            if len(per_entry):
                totals = np.zeros(block.by_entry.shape[1], complex)
                np.add.at(totals, block.entry.take(rows), node_weights)
                entries = np.flatnonzero(totals.imag > 0)
                _count(
                    entry_sums, block.by_entry, per_entry, entries, totals.take(entries)
                )

    def by_group(self) -> Iterator[np.ndarray]:
        layout = self._layout
        for group, col_indices, sums in zip(
            self._search.groups, self._places, self._sums
        ):
            sources = np.concatenate(
                [stored[idx] for stored, idx in zip(self._stored, col_indices)]
            )
            by_source = dict(zip(sources.tolist(), np.concatenate(sums)))
            by_column = np.array(
                [by_source[layout.source(column)] for column in group.columns]
            )
            for column, histogram in zip(group.columns, by_column):
                if column >= layout.n_stored:
                    histogram[layout.n_codes[column] - 1], histogram[MISSING_CODE] = (
                        histogram[MISSING_CODE],
                        0,
                    )
            yield by_column


def _count(
    sums: np.ndarray,
    codes: np.ndarray,
    columns: Sequence[int],
    rows: np.ndarray,
    weights,
) -> None:
    """Add the ``weights`` of the given ``rows`` to the histograms of ``columns``."""
    if len(columns):
        accumulate = (
            _accumulate_histograms_pairwise
            if len(rows) >= MIN_ROWS_PER_CODE_PAIR * sums.shape[1] ** 2
            else _accumulate_histograms
        )
        accumulate(sums, codes, columns, rows, weights)


def _accumulate_histograms(
    sums: np.ndarray,
    codes: np.ndarray,
    columns: Sequence[int],
    rows: np.ndarray,
    weights,
) -> None:
    chunk_size = min(len(columns), max(1, CODES_PER_CHUNK // max(1, len(rows))))
    offsets = sums.shape[1] * np.arange(len(columns))[:, None]
    tiled_weights = np.tile(weights, chunk_size)
    for start in range(0, len(columns), chunk_size):
        chunk = codes.take(columns[start : start + chunk_size], axis=0)
        bins = (chunk.take(rows, axis=1) + offsets[start : start + chunk_size]).ravel()
        np.add.at(sums.reshape(-1), bins, tiled_weights[: len(bins)])


def _accumulate_histograms_pairwise(
    sums: np.ndarray,
    codes: np.ndarray,
    columns: Sequence[int],
    rows: np.ndarray,
    weights,
) -> None:
    """Accumulate histograms with half the additions, by taking the marginals of each column pair's joint histogram."""
    n_bins = sums.shape[1]
    base = np.min_scalar_type(n_bins**2).type(n_bins)
    for i in range(0, len(columns) - 1, 2):
        joint = np.zeros((n_bins, n_bins), complex)
        high = codes[columns[i]]
        low = codes[columns[i + 1]]
        pairs = (
            high.take(rows) * base + low.take(rows)
            if 2 * len(rows) < len(low)
            else (high * base + low).take(rows)
        )
        np.add.at(joint.reshape(-1), pairs.astype(np.intp), weights)
        sums[i] += joint.sum(axis=1)
        sums[i + 1] += joint.sum(axis=0)
    if len(columns) % 2:
        _accumulate_histograms(sums[-1:], codes, columns[-1:], rows, weights)


def _find_best_split(partials: pa.Table, searches: Sequence[_SplitSearch]) -> pa.Table:
    """Return the group's split that reduces squared error most (the first on ties). Categories are sorted by mean."""
    search_idx = partials["search"][0].as_py()
    group_idx = partials["group"][0].as_py()
    *_, groups, unordered, min_leaf_rows = searches[search_idx]
    columns = groups[group_idx].columns
    sums = sum(
        np.frombuffer(blob.as_buffer(), complex) for blob in partials["sums"]
    ).reshape(len(columns), -1)
    means = np.divide(
        sums.real, sums.imag, out=np.full(sums.shape, np.inf), where=sums.imag > 0
    )
    is_unordered = np.isin(columns, unordered)
    order = np.where(is_unordered[:, None], means, 0).argsort(kind="stable")
    left = np.take_along_axis(sums, order, axis=1).cumsum(axis=1)
    parent, right = left[0, -1], left[:, -1:] - left
    delta = left.real / np.maximum(left.imag, 1) - right.real / np.maximum(
        right.imag, 1
    )
    gains = np.where(
        np.minimum(left.imag, right.imag) >= min_leaf_rows,
        delta * delta * (left.imag * right.imag),
        0,
    )
    best = column_idx, split_bin = np.unravel_index(gains.argmax(), gains.shape)
    left_codes = (
        sorted(order[column_idx, : split_bin + 1])
        if is_unordered[column_idx]
        else [split_bin]
    )
    stats = parent.real, parent.imag, left[best].real, left[best].imag
    record = (
        search_idx,
        group_idx,
        columns[column_idx],
        left_codes,
        gains[best] / parent.imag,
        *stats,
    )
    return pa.table([[value] for value in record], schema=_SPLIT_SCHEMA)
