"""T-occurrence search within one bounded group of sets (DivideSkip; Li, Lu and Lu, 2008).

Each set is queried against an inverted index of the preceding sets. An inverted list is weighted by the number of
shingles that occur in exactly the sets it contains, so a set's weighted occurrence count is its overlap with the query.
"""

import math
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator, Sequence
from heapq import heapify, heappop, heappush
from typing import NamedTuple

import numpy as np

# Cost of probing relative to merging. Determines how much of the threshold is allocated to the long lists.
PROBE_COST = 0.0085
# Lists are hashed into N_BUCKETS buckets to upper-bound overlaps, which only pays off from MIN_BOUNDED_SETS sets up.
N_BUCKETS, MIN_BOUNDED_SETS = 1_024, 16

InvertedList = tuple[list[int], int]


class ShingleSet(NamedTuple):
    """A set of ``size`` shingles. Those shared with other sets are represented by ``lists`` and their ``weights``."""

    doc_id: int
    component_id: int
    size: int
    lists: Sequence[int]
    weights: Sequence[int]


def find_similar_pairs(
    sets: list[ShingleSet], threshold_pct: int, spanning: bool
) -> Iterator[tuple[ShingleSet, ShingleSet, int]]:
    """Yield the pairs with a Jaccard similarity of at least ``threshold_pct`` percent, along with their overlap.

    With ``spanning``, sets already known to be connected to the query are skipped. The result is then a spanning
    forest: it has fewer pairs than there are sets, and yields the same connected components as the full result.
    """

    def overlap_deficit(shingle_set: ShingleSet) -> int:
        """Score a set by its unshared shingles. Two sets can match only if their deficits sum to 0 or less."""
        return 2 * threshold_pct * shingle_set.size - (100 + threshold_pct) * sum(
            shingle_set.weights
        )

    sets = sorted(sets, key=lambda s: (overlap_deficit(s), s.doc_id))
    deficits = [overlap_deficit(s) for s in sets]
    sizes = [s.size for s in sets]
    components = _UnionFind(
        [s.component_id for s in sets] if spanning else range(len(sets))
    )
    inverted_index: dict[int, list[int]] = {}
    min_size = min(sizes)
    may_match = _may_match_earlier(sets, threshold_pct)

    def min_overlap(other_size: int) -> int:
        return -(-threshold_pct * (query.size + other_size) // (100 + threshold_pct))

    for query_idx, query in enumerate(sets):
        stop = bisect_right(deficits, -deficits[query_idx], 0, query_idx)
        if may_match[query_idx] and components.first_stranger(0, query_idx) < stop:
            threshold = max(
                min_overlap(min_size), -(-threshold_pct * query.size // 100)
            )
            lists = [
                (inverted_index[key], weight)
                for key, weight in zip(query.lists, query.weights)
                if key in inverted_index
            ]
            short_lists, long_lists, long_weight = _split_lists_by_length(
                lists, threshold
            )
            candidates = merge_skip(
                short_lists,
                threshold - long_weight,
                stop,
                lambda idx: components.first_stranger(idx, query_idx),
            )
            for candidate_idx, short_weight in candidates:
                required_overlap = min_overlap(sizes[candidate_idx])
                overlap = _probe_lists(
                    long_lists,
                    candidate_idx,
                    short_weight + long_weight,
                    required_overlap,
                )
                if overlap >= required_overlap:
                    yield sets[candidate_idx], query, overlap
                    if spanning:
                        components.join(candidate_idx, query_idx)
        if deficits[query_idx] <= 0:
            for key in query.lists:
                inverted_index.setdefault(key, []).append(query_idx)


def _may_match_earlier(sets: list[ShingleSet], threshold_pct: int) -> Sequence[bool]:
    """Return a mask that is False for sets that cannot match any earlier set. This prunes most templated texts.

    The overlap of two sets is at most the weight of either set's lists in the buckets that both sets occupy.
    """
    if len(sets) < MIN_BOUNDED_SETS:
        return [True] * len(sets)
    weights = np.array(
        [np.bincount(np.mod(s.lists, N_BUCKETS), s.weights, N_BUCKETS) for s in sets]
    )
    weights = weights[:, weights.any(axis=0)]
    bounds = weights @ np.sign(weights).T
    sizes = np.array([s.size for s in sets])
    is_candidate = (100 + threshold_pct) * np.minimum(
        bounds, bounds.T
    ) >= threshold_pct * (sizes[:, None] + sizes)
    return np.tril(is_candidate, -1).any(axis=1)


def _split_lists_by_length(
    lists: list[InvertedList], threshold: int
) -> tuple[list[InvertedList], list[InvertedList], int]:
    """Return the short lists, the long lists and the total weight of the long lists.

    That weight stays below the threshold, so every match appears in at least one short list.
    """
    lists.sort(key=lambda entry: len(entry[0]))
    weight_budget = (
        threshold / (PROBE_COST * math.log2(len(lists[-1][0])) + 1) if lists else 0
    )
    n_short, long_weight = len(lists), 0
    while n_short and long_weight + lists[n_short - 1][1] < weight_budget:
        n_short -= 1
        long_weight += lists[n_short][1]
    return lists[:n_short], lists[n_short:], long_weight


def merge_skip(
    lists: list[InvertedList],
    threshold: int,
    stop: int,
    next_eligible: Callable[[int], int],
) -> Iterator[tuple[int, int]]:
    """Yield ``(entry, weight)`` in order for eligible entries below ``stop`` whose weight reaches ``threshold``."""
    heap = [(entries[0], list_idx) for list_idx, (entries, _) in enumerate(lists)]
    heapify(heap)
    while heap and (target := next_eligible(heap[0][0])) < stop:
        popped, weight = [], 0
        while heap and heap[0][0] == target:
            popped.append(heappop(heap)[1])
            weight += lists[popped[-1]][1]
        if weight >= threshold:
            yield target, weight
            target = next_eligible(target + 1)
        elif popped:
            # Skip to the head of the list that brings the weight up to the threshold; no earlier entry can reach it.
            while heap and weight + lists[heap[0][1]][1] < threshold:
                popped.append(heappop(heap)[1])
                weight += lists[popped[-1]][1]
            target = heap[0][0] if heap else stop
        if target >= stop:
            return
        while heap and heap[0][0] < target:
            popped.append(heappop(heap)[1])
        for list_idx in popped:
            entries = lists[list_idx][0]
            if (pos := bisect_left(entries, target)) < len(entries):
                heappush(heap, (entries[pos], list_idx))


def _probe_lists(
    lists: list[InvertedList], entry: int, max_overlap: int, required_overlap: int
) -> int:
    """Subtract the weight of lists missing ``entry`` from ``max_overlap``, exiting early below ``required_overlap``."""
    for entries, weight in lists:
        if max_overlap < required_overlap:
            break
        if entries[bisect_right(entries, entry) - 1] != entry:
            max_overlap -= weight
    return max_overlap


class _UnionFind:
    """Union-find over indices 0, 1, ... that caches runs of consecutive indices in one component to skip them."""

    def __init__(self, labels: Sequence[int]):
        root_by_label = {}
        self._parent = [
            root_by_label.setdefault(label, idx) for idx, label in enumerate(labels)
        ]
        self._run_end = list(range(1, len(labels) + 1))

    def _root(self, idx: int) -> int:
        parent = self._parent
        while parent[idx] != idx:
            parent[idx] = parent[parent[idx]]
            idx = parent[idx]
        return idx

    def join(self, earlier_idx: int, later_idx: int) -> None:
        self._parent[self._root(later_idx)] = self._root(earlier_idx)

    def first_stranger(self, start: int, query_idx: int) -> int:
        """Return the first index from ``start`` outside the query's component, or at least ``query_idx`` if none."""
        root, idx = self._root(query_idx), start
        while idx < query_idx and self._root(idx) == root:
            idx = self._run_end[start] = self._run_end[idx]
        return idx
