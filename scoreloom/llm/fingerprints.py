"""Document fingerprints based on locally consistent parsing.

A text's bytes are grouped into short phrases, each phrase is hashed, and the hashes are parsed recursively until one
remains. Phrase boundaries are chosen by deterministic coin tossing, which depends on only a few neighbors. A passage is
therefore parsed identically wherever it occurs, except near its ends, so texts that share it share its interior hashes.
"""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit, sequence, size, substring, unhex, when

from scoreloom.llm.blocks import (
    ODD_MULTIPLIER,
    TextBlock,
    map_text_blocks,
    mix64,
    sizes_to_offsets,
    offsets_to_parent_indices,
    run_start_mask,
)
from scoreloom.llm.expressions import bind_once

N_SLOTS = 128
# Skip the first level: its phrases are only about three bytes long, so unrelated texts share most of them.
FIRST_SKETCHED_LEVEL = 2
_ROOT_BYTES = 8
_N_COIN_TOSS_ROUNDS = 4


def iter_phrase_levels(
    texts: pa.StringArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the phrase hashes and per-text offsets of each parse level, until one hash per text remains."""
    block = TextBlock(texts)
    hashes = mix64(np.arange(1, 257, dtype=np.uint64)).take(block.data)
    offsets = block.offsets
    while True:
        hashes, offsets = _parse_level(*_collapse_runs(hashes, offsets))
        yield hashes, offsets
        if len(hashes) == block.size:
            return


def _collapse_runs(
    hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Replace each run of equal hashes with a single hash, since coin tossing requires adjacent values to differ."""
    is_start = run_start_mask(hashes)
    is_start[offsets[:-1]] = True
    starts = np.flatnonzero(is_start)
    lengths = np.diff(starts, append=len(hashes))
    hashes = hashes.take(starts)
    runs = np.flatnonzero(lengths > 1)
    hashes[runs] = mix64(hashes[runs] + lengths[runs].view(np.uint64))
    return hashes, np.searchsorted(starts, offsets)


def _parse_level(
    hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce the hashes to six colors by coin tossing, and start a phrase at each local maximum (2 to 10 apart)."""
    text_starts, colors = offsets[:-1], hashes
    for _ in range(_N_COIN_TOSS_ROUNDS):
        diff_bits = colors ^ np.roll(colors, 1)
        diff_bits[text_starts] = 1
        lowest_bit = diff_bits & -diff_bits
        colors = 2 * np.bitwise_count(lowest_bit - 1) + (colors & lowest_bit != 0)
    is_start = (colors > np.roll(colors, 1)) & (colors > np.roll(colors, -1))
    is_start[offsets[1:] - 1] = False
    is_start[text_starts] = True

    boundaries = np.append(np.flatnonzero(is_start), len(hashes))
    lengths = np.diff(boundaries)
    positions = np.arange(len(hashes)) - np.repeat(boundaries[:-1], lengths)
    sums = np.diff(
        sizes_to_offsets(
            mix64(hashes + positions.view(np.uint64) * ODD_MULTIPLIER).view(np.int64)
        )[boundaries]
    )
    return np.where(
        lengths > 1, sums.view(np.uint64), hashes[boundaries[:-1]]
    ), np.searchsorted(boundaries, offsets)


def fingerprint_texts(texts: pa.StringArray) -> pa.StringArray:
    """Hex-encode each text's root hash followed by a one-permutation MinHash of its phrases; 0 marks an empty slot."""
    sentinel = np.iinfo(np.uint64).max
    min_hashes = np.full(len(texts) * N_SLOTS, sentinel, np.uint64)
    for level, (hashes, offsets) in enumerate(iter_phrase_levels(texts), 1):
        if level >= FIRST_SKETCHED_LEVEL or len(hashes) == len(texts):
            np.minimum.at(
                min_hashes,
                offsets_to_parent_indices(offsets) * N_SLOTS
                + (hashes >> 16 & N_SLOTS - 1).view(np.int64),
                hashes,
            )
    slots = (
        np.where(min_hashes == sentinel, 0, np.maximum(min_hashes & 0xFFFF, 1))
        .astype(">u2")
        .reshape(-1, N_SLOTS)
    )
    return pa.array(
        [
            f"{root:016x}{row.tobytes().hex()}"
            for root, row in zip(hashes.tolist(), slots)
        ],
        pa.string(),
    )


def with_fingerprints(
    docs: DataFrame,
    columns: Mapping[str, str] | None = None,
    *,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add a fingerprint of each text. ``columns`` maps input to output columns (default: ``text`` to ``fingerprint``).

    Identical texts get identical fingerprints, and distinct texts get distinct ones barring a 64-bit hash collision.
    Null is treated as an empty text. Each input row yields one output row, and the columns in ``keep`` (default: all)
    are retained unless replaced. No shuffle is required.
    """
    columns = columns or {"text": "fingerprint"}

    def fingerprint_block(*texts: pa.StringArray) -> list:
        encoded = pa.concat_arrays(texts).dictionary_encode()
        fingerprints = fingerprint_texts(encoded.dictionary).take(encoded.indices)
        n_rows = len(texts[0])
        return [
            fingerprints[start : start + n_rows]
            for start in range(0, len(fingerprints), n_rows)
        ]

    schema = ", ".join(f"{name} string" for name in columns.values())
    return map_text_blocks(
        docs,
        fingerprint_block,
        schema,
        inputs=list(columns),
        keep=keep,
        block_bytes=1 << 17,
    )


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate the Jaccard similarity (0 to 1) of two texts' phrase hashes from their fingerprints."""

    def compare_sketches(pair: Column) -> Column:
        slot_positions = sequence(
            lit(_ROOT_BYTES + 1), lit(_ROOT_BYTES + 2 * N_SLOTS), lit(2)
        )
        equal_slots = F.filter(
            slot_positions,
            lambda pos: substring(pair[0], pos, 2) == substring(pair[1], pos, 2),
        )

        def match_ratio(matches: Column) -> Column:
            n_empty = size(
                F.filter(
                    matches, lambda pos: substring(pair[0], pos, 2) == lit(b"\0\0")
                )
            )
            return 1 - (N_SLOTS - size(matches)) / (N_SLOTS - n_empty)

        return when(
            pair[0].isNotNull() & pair[1].isNotNull(),
            bind_once(equal_slots, match_ratio),
        )

    return bind_once(array(unhex(left), unhex(right)), compare_sketches)
