"""Helpers for processing whole texts on executors in size-bounded blocks, as flat NumPy arrays."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# By default, batches of long texts can reach 64 MB, and the JVM and Python each hold several copies per core.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = "4m"

ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def limit_batch_bytes(spark: SparkSession) -> None:
    """Set an Arrow batch size limit suited to long texts, unless the session already has one.

    Spark reads the limit at execution time, so it must remain set after the call that builds the query plan.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def quoted_col(name: str) -> Column:
    """Reference a column by its backtick-quoted name, so that dots are treated literally."""
    return col(f"`{name.replace('`', '``')}`")


def map_text_blocks(
    df: DataFrame,
    compute_fn: Callable[..., Sequence],
    schema: str,
    *,
    inputs: Sequence[str] = ("text",),
    keep: Sequence[str] | None = None,
    block_bytes: int = 1 << 20,
    block_rows: int = 2_048,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute_fn`` to Arrow arrays of ``inputs``, without a shuffle.

    Rows are processed in blocks of about ``block_bytes``. Texts are never split, so task memory depends on the block
    size and the longest text. Null texts are passed as empty values.

    Columns in ``keep`` (default: all) are preserved, unless a new column has the same name. Also sets the session's
    Arrow batch size limit if it is unset.
    """
    limit_batch_bytes(df.sparkSession)
    added_schema = StructType.fromDDL(schema)
    arrow_types = [to_arrow_type(field.dataType) for field in added_schema]
    replaced_cols = {name.lower() for name in added_schema.names}
    passthrough_cols = [
        name
        for name in (df.columns if keep is None else keep)
        if name.lower() not in replaced_cols
    ]
    # Use positional aliases, because ``mapInArrow`` cannot handle column names that contain a dot.
    aliases = {
        name: f"_{i}"
        for i, name in enumerate(dict.fromkeys([*passthrough_cols, *inputs]))
    }
    input_df = df.select(*(quoted_col(name).alias(aliases[name]) for name in aliases))
    output_schema = StructType(
        [*input_df.schema.toNullable().fields[: len(passthrough_cols)], *added_schema]
    )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block, texts in iter_text_blocks(
            batches, [aliases[name] for name in inputs], block_bytes, block_rows
        ):
            columns = [
                _as_arrow(values, dtype)
                for values, dtype in zip(compute_fn(*texts), arrow_types, strict=True)
            ]
            yield pa.record_batch(
                [*block.columns[: len(passthrough_cols)], *columns], output_schema.names
            )

    return input_df.mapInArrow(process_partition, output_schema).toDF(
        *passthrough_cols, *added_schema.names
    )


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch],
    inputs: Sequence[str],
    block_bytes: int,
    block_rows: int,
) -> Iterator[tuple[pa.RecordBatch, list[pa.Array]]]:
    """Split batches into blocks of rows. Yield each with its ``inputs`` columns, nulls replaced by empty values."""
    for batch in batches:
        texts = [_fill_null_texts(batch[name]) for name in inputs]
        row_sizes = sum(
            pc.binary_length(column).to_numpy().astype(np.int64) for column in texts
        )
        block_ids = (
            sizes_to_offsets(np.maximum(row_sizes, block_bytes // block_rows))[:-1]
            // block_bytes
        )
        starts = np.flatnonzero(run_start_mask(block_ids))
        for start, stop in zip(starts, [*starts[1:], len(batch)]):
            yield batch[start:stop], [column[start:stop] for column in texts]
    # Release memory, because the idle Python worker stays alive during stages that need the full JVM heap.
    pa.default_memory_pool().release_unused()


def _fill_null_texts(texts: pa.Array) -> pa.Array:
    is_binary = pa.types.is_binary(texts.type) or pa.types.is_large_binary(texts.type)
    texts = texts.cast(pa.binary() if is_binary else pa.string())
    return texts.fill_null("") if texts.null_count else texts


def _as_arrow(values, dtype: pa.DataType) -> pa.Array:
    return (
        values.cast(dtype) if isinstance(values, pa.Array) else pa.array(values, dtype)
    )


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and zero-based value offsets of a string or binary array without nulls."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset).astype(
        np.int64
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_lists(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Pack numeric lists into binary values, which Spark transfers without per-element processing."""
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int32)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of ``sizes`` with a leading 0."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each element of the flattened lists."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the start of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start


def distinct_per_list(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each of the flattened lists, returning the new values and offsets."""
    values = values.copy()
    for start, stop in pairwise(offsets.tolist()):
        values[start:stop].sort()
    is_first = run_start_mask(values)
    is_first[offsets[offsets < len(values)]] = True
    indices = np.flatnonzero(is_first)
    return values[indices], np.searchsorted(indices, offsets)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit values."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


class TextBlock:
    """Newline-terminated texts in one contiguous UTF-8 buffer. Words are delimited by ASCII whitespace."""

    def __init__(self, texts: pa.StringArray):
        self.size = len(texts)
        self.data, self.offsets = get_bytes_and_offsets(
            pc.binary_join_element_wise(texts, "", "\n")
        )

    @cached_property
    def word_spans(self) -> tuple[np.ndarray, np.ndarray]:
        in_word = (self.data != 32) & (self.data - np.uint8(9) > 4)
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        return boundaries[::2].copy(), boundaries[1::2].copy()

    @cached_property
    def word_offsets(self) -> np.ndarray:
        return np.searchsorted(self.word_spans[0], self.offsets)

    @cached_property
    def word_hashes(self) -> np.ndarray:
        return self.span_hashes(*self.word_spans)

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of each full byte span, reading it in 8-byte chunks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        offsets = sizes_to_offsets((ends - starts + 7) >> 3)
        span_idx = offsets_to_parent_indices(offsets)
        chunk_idx = np.arange(len(span_idx)) - offsets[span_idx]
        chunk_starts = starts[span_idx] + 8 * chunk_idx
        chunks = (
            uint64_view[chunk_starts]
            & _LOW_BYTE_MASKS[np.minimum(ends[span_idx] - chunk_starts, 8)]
        )
        prefix_sums = sizes_to_offsets(
            mix64(chunks + chunk_idx.view(np.uint64) * ODD_MULTIPLIER).view(np.int64)
        )
        return mix64((np.diff(prefix_sums[offsets]) + ends - starts).view(np.uint64))

    def window_hashes(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of the ``width``-word shingle starting at each word, and whether it fits within its text."""
        word_hashes = self.word_hashes
        n_remaining = np.repeat(
            self.word_offsets[1:], np.diff(self.word_offsets)
        ) - np.arange(len(word_hashes))
        hashes = word_hashes.copy()
        for step in range(1, width):
            hashes *= ODD_MULTIPLIER
            hashes[:-step] += word_hashes[step:] * (n_remaining[:-step] > step)
        return mix64(hashes), n_remaining >= width
