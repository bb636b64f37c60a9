"""Document-level counts and ratios used to distinguish prose from low-quality text."""

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from scoreloom.llm.blocks import (
    ODD_MULTIPLIER,
    TextBlock,
    distinct_per_list,
    map_text_blocks,
    sizes_to_offsets,
    offsets_to_parent_indices,
    run_start_mask,
)

REPEAT_WINDOW_WORDS = 5
# Lexical diversity is measured per segment of this many words, because over a whole text it decreases with length.
SEGMENT_WORDS = 50
SYMBOLS = "#*$%&|<>"
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
RATIO_COLUMNS = (
    "symbol_share",
    "upper_share",
    "digit_share",
    "punctuation_share",
    "exclamation_share",
    "dup_line_share",
    "repeat_share",
    "stutter_share",
    "distinct_word_share",
)
MEAN_COLUMNS = ("word_length", "line_words")


def byte_counts(block: TextBlock) -> np.ndarray:
    """Return a histogram of the 256 byte values for each text."""
    flat_indices = (
        np.repeat(np.arange(block.size) * 256, np.diff(block.offsets)) + block.data
    )
    return np.bincount(flat_indices, minlength=256 * block.size).reshape(-1, 256)


def compute_statistics(
    block: TextBlock, histogram: np.ndarray
) -> dict[str, np.ndarray]:
    """Compute all statistics for each text in a block, given its ``byte_counts`` histogram."""

    def count_chars(characters: str) -> np.ndarray:
        return histogram[:, list(characters.encode())].sum(axis=1)

    def count_per_text(
        mask: np.ndarray, offsets: np.ndarray = block.word_offsets
    ) -> np.ndarray:
        return np.diff(sizes_to_offsets(mask)[offsets])

    def safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        return numerator / np.maximum(denominator, 1)

    n_words = np.diff(block.word_offsets)
    word_chars = (
        histogram[:, :0x80].sum(axis=1)
        + histogram[:, 0xC0:].sum(axis=1)
        - count_chars(string.whitespace)
    )
    text_indices = offsets_to_parent_indices(block.word_offsets)
    salts = text_indices.view(np.uint64) * ODD_MULTIPLIER

    segment_ids = (
        np.arange(len(text_indices)) - block.word_offsets[text_indices]
    ) // SEGMENT_WORDS
    is_new_word = run_start_mask(
        np.maximum.accumulate(
            _factorize(block.word_hashes + salts + segment_ids.view(np.uint64))
        )
    )

    window_hashes, is_full_window = block.window_hashes(REPEAT_WINDOW_WORDS)
    window_codes = _factorize(window_hashes + salts)
    is_repeat_start = (np.bincount(window_codes)[window_codes] > 1) & is_full_window
    in_repeat = is_repeat_start.copy()
    for shift in range(1, REPEAT_WINDOW_WORDS):
        in_repeat[shift:] |= is_repeat_start[:-shift]

    newlines = np.flatnonzero(block.data == 10)
    has_word = np.diff(np.searchsorted(block.word_spans[0], newlines), prepend=0) > 0
    line_starts = np.append(0, newlines[:-1] + 1)[has_word]
    line_ends = newlines[has_word]
    line_offsets = np.searchsorted(line_starts, block.offsets)
    n_lines = np.diff(line_offsets)
    n_dup_lines = n_lines - np.diff(
        distinct_per_list(block.span_hashes(line_starts, line_ends), line_offsets)[1]
    )

    n_repeat_words = count_per_text(in_repeat)
    return {
        "n_words": n_words,
        "word_chars": word_chars,
        "n_symbols": count_chars(SYMBOLS),
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": n_repeat_words,
        "symbol_share": safe_divide(count_chars(SYMBOLS), word_chars),
        "upper_share": safe_divide(count_chars(string.ascii_uppercase), word_chars),
        "digit_share": safe_divide(count_chars(string.digits), word_chars),
        "punctuation_share": safe_divide(count_chars(string.punctuation), word_chars),
        "exclamation_share": safe_divide(count_chars("!?"), word_chars),
        "dup_line_share": safe_divide(n_dup_lines, n_lines),
        "repeat_share": safe_divide(n_repeat_words, n_words),
        "stutter_share": safe_divide(
            count_per_text(~run_start_mask(block.word_hashes + salts)), n_words
        ),
        "distinct_word_share": safe_divide(count_per_text(is_new_word), n_words),
        "word_length": safe_divide(word_chars, n_words),
        "line_words": safe_divide(n_words, n_lines),
    }


def _factorize(keys: np.ndarray) -> np.ndarray:
    """Encode keys as integer codes, assigned in order of first occurrence."""
    return pa.array(keys).dictionary_encode().indices.to_numpy()


def with_statistics(docs: DataFrame, *, keep: Sequence[str] | None = None) -> DataFrame:
    """Add ``COUNT_COLUMNS``, ``RATIO_COLUMNS`` and ``MEAN_COLUMNS``, computed on the full ``text`` without a shuffle.

    ``word_chars`` counts code points in words, ``n_symbols`` characters in ``SYMBOLS``, ``n_dup_lines`` non-blank
    lines that duplicate an earlier line, and ``n_repeat_words`` words covered by a five-word window that occurs more
    than once. ``stutter_share`` is the fraction of words equal to the previous word. All statistics are 0 for null or
    blank text. Returns one row per input row, preserving the ``keep`` columns (default: all) unless overwritten.
    """

    def process_block(texts: pa.StringArray) -> list:
        block = TextBlock(texts)
        stats = compute_statistics(block, byte_counts(block))
        return [stats[name] for name in (*COUNT_COLUMNS, *RATIO_COLUMNS, *MEAN_COLUMNS)]

    schema = ", ".join(
        [
            *(f"{name} long" for name in COUNT_COLUMNS),
            *(f"{name} double" for name in (*RATIO_COLUMNS, *MEAN_COLUMNS)),
        ]
    )
    return map_text_blocks(docs, process_block, schema, keep=keep, block_bytes=1 << 18)
