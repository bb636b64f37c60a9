"""Per-task co-occurrence counting: the users shared between a task's titles and all others, in bounded batches.

Titles are identified by their rank when sorted by audience size and id. If two titles share the same number of users
with a third, the one with the lower rank is therefore the nearer neighbor.
"""

from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PAIRS_PER_BATCH = 50_000


def leading_pairs(
    batches: Iterator[pa.RecordBatch],
    audiences: np.ndarray,
    ends: np.ndarray,
    first_hot: int,
    n_words: int,
    k: int,
) -> Iterator[pa.RecordBatch]:
    """Yield candidate top-``k`` neighbor pairs for this task's titles and for titles with rank >= ``first_hot``.

    Each input row represents one user and pairs each of ``titles`` (assigned to this task) with each of ``others``.
    Rows of heavy users, which have a non-null ``bit``, must come last and only increment the counts of existing
    pairs. Ranks below ``ends[i]`` have an audience size of at most ``audiences[i]``.
    """
    regular_batches, heavy_batches = [], []
    for batch in batches:
        regular_batches.append(batch[: batch["bit"].null_count])
        if len(regular_batches[-1]) < len(batch):
            heavy_batches.append(batch[len(regular_batches[-1]) :])
            break
    if not regular_batches:
        return
    lists = pa.Table.from_batches(regular_batches)
    ranks = np.sort(pc.unique(pc.list_flatten(lists["others"])).to_numpy())
    (titles, n_titles), (others, n_others) = (
        _places(lists[name], ranks) for name in ("titles", "others")
    )
    del regular_batches, lists
    masks = _build_user_bitmasks(chain(heavy_batches, batches), ranks, n_words)
    merged_masks = np.bitwise_or.reduce(masks, axis=1)
    audience = audiences[ends.searchsorted(ranks, "right")]

    for title, other, count in _count_cooccurrences(titles, n_titles, others, n_others):
        overlaps = np.flatnonzero(merged_masks[title] & merged_masks[other])
        count[overlaps] += np.bitwise_count(
            masks[title[overlaps]] & masks[other[overlaps]]
        ).sum(axis=1, dtype=np.int64)
        forward = (count > 1) | (_row_numbers_within_runs(title) < k)
        backward = ranks[other] >= first_hot
        for src, dst, is_candidate in (
            (title, other, forward),
            (other, title, backward),
        ):
            src = src[is_candidate]
            dst = dst[is_candidate]
            n_shared = count[is_candidate]
            top_k = _select_top_k_candidates(
                src, dst, n_shared, n_shared * n_shared / audience[dst], k
            )
            yield pa.record_batch(
                {
                    "rank": ranks[src[top_k]],
                    "other_rank": ranks[dst[top_k]],
                    "count": n_shared[top_k],
                }
            )


def _places(lists: pa.ChunkedArray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened list elements as indices into ``ranks``, and the length of each list."""
    indices = pc.index_in(pc.list_flatten(lists), pa.array(ranks))
    return indices.to_numpy(), pc.list_value_length(lists).to_numpy().astype(np.int64)


def _build_user_bitmasks(
    batches: Iterator[pa.RecordBatch], ranks: np.ndarray, n_words: int
) -> np.ndarray:
    masks = np.zeros((len(ranks), n_words), np.uint64)
    for batch in batches:
        for bit, user_titles in zip(batch["bit"].to_pylist(), batch["others"]):
            start, end = (
                ranks.searchsorted(user_titles.values.to_numpy(), side)
                for side in ("left", "right")
            )
            masks[start[start < end], bit // 64] |= np.uint64(1 << bit % 64)
    return masks


def _count_cooccurrences(
    titles: np.ndarray, n_titles: np.ndarray, others: np.ndarray, n_others: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield sorted batches of ``(title, other, count)`` without self-pairs. A title is never split across batches."""
    order = np.argsort(titles)
    titles = titles[order].astype(np.int64)
    list_indices = np.repeat(np.arange(len(n_titles)), n_titles)[order]
    offsets = (np.cumsum(n_others) - n_others)[list_indices]
    lengths = n_others[list_indices]
    title_starts = np.flatnonzero(np.diff(titles, prepend=-1))
    batch_ids = (np.cumsum(lengths) - lengths)[title_starts] // PAIRS_PER_BATCH
    for start, end in pairwise(
        [*title_starts[np.diff(batch_ids, prepend=-1) > 0], len(titles)]
    ):
        n = lengths[start:end]
        indices = np.repeat(offsets[start:end] - (np.cumsum(n) - n), n) + np.arange(
            n.sum()
        )
        pairs, count = np.unique(
            np.repeat(titles[start:end] << 32, n) | others[indices], return_counts=True
        )
        title, other = pairs >> 32, pairs & 0xFFFFFFFF
        is_distinct = title != other
        yield title[is_distinct], other[is_distinct], count[is_distinct]


def _select_top_k_candidates(
    title: np.ndarray,
    other: np.ndarray,
    count: np.ndarray,
    similarity: np.ndarray,
    k: int,
) -> np.ndarray:
    """Return the indices of each title's top-``k`` pairs, plus ties at the cutoff that need exact sums and ids."""
    order = np.lexsort((other, -similarity, title))
    title = title[order]
    count = count[order]
    similarity = similarity[order]
    row_number = _row_numbers_within_runs(title)
    n_more_similar = row_number - _row_numbers_within_runs(title, similarity)
    return order[
        (n_more_similar < k) & (_row_numbers_within_runs(title, similarity, count) < k)
    ]


def _row_numbers_within_runs(*columns: np.ndarray) -> np.ndarray:
    """Return the zero-based row number within each run of consecutive rows that are equal in all columns."""
    indices = np.arange(len(columns[0]))
    is_run_start = np.logical_or.reduce(
        [np.diff(column, prepend=-1) != 0 for column in columns]
    )
    return indices - np.maximum.accumulate(indices * is_run_start)
