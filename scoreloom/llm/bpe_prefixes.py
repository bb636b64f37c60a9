"""Byte-pair encoding by dynamic programming over prefixes.

A token sequence is the encoding of its text if and only if every adjacent pair is compatible, meaning that encoding
the pair's concatenated text returns the same two tokens. So among the tokens that end a prefix, exactly one is
compatible with the last token of the text before it. Storing that token for every prefix gives back-pointers from
which the ids are recovered.
"""

from functools import cached_property

import numpy as np
import pandas as pd

from scoreloom.llm.blocks import sizes_to_offsets, run_start_mask

MAX_LOCKSTEP_SYMBOLS = 96


class PrefixEncoder:
    """BPE encoder where ids below ``n_symbols`` are base symbols and id ``n_symbols + k`` results from ``merges[k]``."""

    def __init__(self, n_symbols: int, merges: list[tuple[int, int]]):
        self.n_symbols = n_symbols
        self.n_tokens = n_symbols + len(merges)
        self.head, self.tail = np.array(
            [*((symbol, symbol) for symbol in range(n_symbols)), *merges]
        ).T.copy()
        self.merges = pd.Index((self.head * self.n_tokens + self.tail)[n_symbols:])

        # A token is unreachable if an earlier merge crosses the boundary between its two halves.
        merged_ids = np.arange(n_symbols, self.n_tokens)
        token_texts = [chr(symbol) for symbol in range(n_symbols)]
        reachable = [True] * n_symbols
        for (head, tail), is_compatible in zip(
            merges,
            self._compatible(self.head[merged_ids], self.tail[merged_ids], merged_ids),
        ):
            token_texts.append(token_texts[head] + token_texts[tail])
            reachable.append(is_compatible and reachable[head] and reachable[tail])
        self.length = np.array([len(text) for text in token_texts])
        self._build_automaton(
            token_texts,
            {text: token for token, text in enumerate(token_texts) if reachable[token]},
        )

    def _build_automaton(
        self, token_texts: list[str], token_to_id: dict[str, int]
    ) -> None:
        """Build an Aho-Corasick automaton, whose states are token prefixes linked to the tokens that end there."""
        prefixes = sorted(
            {text[:size] for text in token_to_id for size in range(len(text) + 1)}
        )
        states = {text: state for state, text in enumerate(prefixes)}

        def find_longest_suffix(text: str, lookup: dict[str, int]) -> int:
            while text and text not in lookup:
                text = text[1:]
            return lookup.get(text, -1)

        self.edges = pd.Index(
            [
                -1,
                *(
                    states[text[:-1]] * self.n_symbols + ord(text[-1])
                    for text in prefixes[1:]
                ),
            ]
        )
        self.suffix_link = np.array(
            [find_longest_suffix(text[1:], states) for text in prefixes]
        )
        self.longest_match = np.array(
            [find_longest_suffix(text, token_to_id) for text in prefixes]
        )
        self.shorter_match = np.array(
            [find_longest_suffix(text[1:], token_to_id) for text in token_texts]
        )

    def encode(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode flattened, non-empty symbol lists into tokens and offsets. Sorted lists reuse work on shared prefixes.

        Most lists are vectorized and advance in lockstep, one symbol at a time. Very long lists would be the only
        active ones for most of those steps, so it is cheaper to encode them individually.
        """
        last_tokens = np.zeros(len(symbols), np.int32)
        is_token_end = np.zeros(len(symbols), bool)
        is_long = np.diff(offsets) > MAX_LOCKSTEP_SYMBOLS
        for start, end in zip(offsets[:-1][is_long], offsets[1:][is_long]):
            last_tokens[start:end] = self._walk_alone(symbols[start:end].tolist())
            while end > start:
                is_token_end[end - 1] = True
                end -= self.length[last_tokens[end - 1]]

        starts = offsets[:-1][~is_long]
        ends = offsets[1:][~is_long]
        self._walk_in_lockstep(symbols, starts, ends, last_tokens)
        while len(ends):
            is_token_end[ends - 1] = True
            ends = ends - self.length[last_tokens[ends - 1]]
            starts, ends = starts[ends > starts], ends[ends > starts]
        end_positions = np.flatnonzero(is_token_end)
        return last_tokens[end_positions], np.searchsorted(end_positions, offsets)

    def _walk_in_lockstep(
        self,
        symbols: np.ndarray,
        cursors: np.ndarray,
        ends: np.ndarray,
        last_tokens: np.ndarray,
    ) -> None:
        prefix_ids = np.zeros(len(cursors), np.int64)
        states = np.zeros(1, np.int64)
        depth = 1
        while len(cursors):
            is_new_prefix = run_start_mask(
                prefix_ids * self.n_symbols + symbols[cursors]
            )
            positions = cursors[is_new_prefix]
            states = self._advance(
                states[prefix_ids[is_new_prefix]], symbols[positions]
            )
            tokens = self.longest_match[states]
            pending = np.flatnonzero(self.length[tokens] < depth)
            while len(pending):
                candidates = tokens[pending]
                pending = pending[
                    ~self._compatible(
                        last_tokens[positions[pending] - self.length[candidates]],
                        candidates,
                    )
                ]
                tokens[pending] = self.shorter_match[tokens[pending]]
            prefix_ids = np.cumsum(is_new_prefix) - 1
            last_tokens[cursors] = tokens[prefix_ids]
            active = np.flatnonzero(cursors + 1 < ends)
            cursors = cursors[active] + 1
            ends = ends[active]
            prefix_ids = prefix_ids[active]
            depth = depth + 1

    def _advance(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        next_states = self.edges.get_indexer(states * self.n_symbols + symbols)
        unmatched = np.flatnonzero(next_states < 0)
        if len(unmatched):
            next_states[unmatched] = self._advance(
                self.suffix_link[states[unmatched]], symbols[unmatched]
            )
        return next_states

    def _compatible(
        self, left: np.ndarray, right: np.ndarray, id_limit: np.ndarray | None = None
    ) -> np.ndarray:
        """Check each pair by undoing its merges, latest first. It fails if the boundary tokens would merge earlier."""
        is_compatible = np.ones(len(left), bool)
        rows = np.arange(len(left))
        left = left.astype(np.int64)
        id_limit = self.n_tokens if id_limit is None else id_limit
        while len(rows):
            merge_rank = self.merges.get_indexer(left * self.n_tokens + right)
            crosses_boundary = (merge_rank >= 0) & (
                merge_rank + self.n_symbols < id_limit
            )
            is_compatible[rows[crosses_boundary]] = False
            active = np.flatnonzero(
                ~crosses_boundary & (np.maximum(left, right) >= self.n_symbols)
            )
            rows = rows[active]
            left = left[active]
            right = right[active]
            id_limit = np.maximum(left, right + 1)
            undo_left = left > right
            left = np.where(undo_left, self.tail[left], left)
            right = np.where(undo_left, right, self.head[right])
        return is_compatible

    @cached_property
    def _plain_tables(self) -> tuple:
        edges = {key: state for state, key in enumerate(self.edges.tolist())}
        merges = {
            key: token for token, key in enumerate(self.merges.tolist(), self.n_symbols)
        }
        arrays = (
            self.suffix_link,
            self.longest_match,
            self.shorter_match,
            self.length,
            self.head,
            self.tail,
        )
        return edges, merges, *map(memoryview, arrays)

    def _walk_alone(self, symbols: list[int]) -> list[int]:
        edges, merges, suffix_link, longest_match, shorter_match, length, head, tail = (
            self._plain_tables
        )

        def is_compatible(left: int, right: int) -> bool:
            id_limit = self.n_tokens
            while merges.get(left * self.n_tokens + right, id_limit) >= id_limit:
                if max(left, right) < self.n_symbols:
                    return True
                id_limit = max(left, right + 1)
                left, right = (
                    (tail[left], right) if left > right else (left, head[right])
                )
            return False

        last_tokens, state = [], 0
        for symbol in symbols:
            while state * self.n_symbols + symbol not in edges:
                state = suffix_link[state]
            state = edges[state * self.n_symbols + symbol]
            token = longest_match[state]
            while length[token] <= len(last_tokens) and not is_compatible(
                last_tokens[-length[token]], token
            ):
                token = shorter_match[token]
            last_tokens.append(token)
        return last_tokens
