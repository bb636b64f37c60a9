"""Exact deduplication that compares full texts byte by byte, so hash collisions can never merge distinct texts.

Length and content hash are used only to partition the rows. Each task inserts its texts into a Patricia trie, where
identical texts reach the same terminal node. A terminal stores the id to keep and a count, but no list of members.

A terminal is *unresolved* if another terminal may represent the same text. This happens when a hot key is salted across
several partitions, or when a subtree is spilled because the trie exceeded its memory limit. Unresolved terminals are
written to shared storage with their texts and become the input of another, much smaller pass.
"""

import logging
import operator
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import count

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    greatest,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema

from scoreloom.llm.blocks import limit_batch_bytes, quoted_col
from scoreloom.llm.patricia import ENTRY_BYTES, PatriciaTrie
from scoreloom.operators.partitioning import get_shuffle_partitions
from scoreloom.sources.workspace import materialize, materialized

logger = logging.getLogger(__name__)

RESULT_COLUMNS = ("keep_id", "group_size", "kept")
# A hot key's rows are split until each split is at most this fraction of the average partition load.
SPLIT_SIZE_FRACTION = 0.25
_OUTPUT_BATCH_BYTES = 4 << 20
# Deduplication state carried by each input row or unresolved terminal.
_STATE_COLUMNS = ("key", "keep_id", "keep_row", "group_size")


@dataclass(frozen=True)
class DedupSettings:
    """Deduplication settings. The smallest id of each group is kept, unless ``keep_largest`` is set.

    Each task's trie is limited to about ``trie_bytes``, and the partition count is chosen so that the average trie uses
    the fraction ``fill`` of that limit. Neither setting affects the result.
    """

    keep_largest: bool = False
    trie_bytes: int = 64 << 20
    fill: float = 0.5


def fold_ascii_case(text: Column) -> Column:
    """Lowercase only A-Z. Spark's ``lower`` also changes non-ASCII letters, and ``translate`` is slow."""

    @arrow_udf("string")
    def ascii_lower(texts: pa.Array) -> pa.Array:
        return pc.ascii_lower(texts)

    return ascii_lower(text.cast("string"))


def find_duplicate_groups(
    docs: DataFrame,
    settings: DedupSettings = DedupSettings(),
    *,
    by: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each row's ``keep`` columns, its group's ``keep_id`` and ``group_size``, and a ``kept`` flag.

    Rows are grouped by the exact string or binary value of the ``by`` column, with null treated as empty. Exactly one
    row per group is kept, even if rows or ids are duplicated. Ids may be numbers or strings; a null id is kept only if
    the group has no other. Columns named like the result columns are replaced, and an empty input yields no rows.
    """
    limit_batch_bytes(docs.sparkSession)
    passthrough_cols = [name for name in keep if name.lower() not in RESULT_COLUMNS]
    rows = docs.select(
        coalesce(quoted_col(by).cast("binary"), lit(b"")).alias("key"),
        col("doc_id").alias("keep_id"),
        lit(None).cast("long").alias("keep_row"),
        lit(1).cast("long").alias("group_size"),
        *(quoted_col(name).alias(f"_{i}") for i, name in enumerate(passthrough_cols)),
    )
    grouped = _resolve_duplicates(rows, settings, pass_no=0).withColumn(
        "kept", col("row") == col("keep_row")
    )
    return grouped.select(*rows.columns[len(_STATE_COLUMNS) :], *RESULT_COLUMNS).toDF(
        *passthrough_cols, *RESULT_COLUMNS
    )


def drop_exact_duplicates(
    docs: DataFrame, settings: DedupSettings = DedupSettings(), *, by: str = "text"
) -> DataFrame:
    """Return the rows of ``docs`` that :func:`find_duplicate_groups` marks as kept, with all their columns."""
    rows = docs.select(
        "doc_id", quoted_col(by).alias("text"), struct("*").alias("whole")
    )
    return (
        find_duplicate_groups(rows, settings, keep=["whole"])
        .where("kept")
        .select("whole.*")
    )


@dataclass(slots=True)
class _Terminal:
    """The state of a duplicate group, identified by the row number of the first row to reach the terminal.

    ``keep_row`` distinguishes rows that share the same ``keep_id``.
    """

    terminal: int
    keep_id: int | str | None
    keep_row: int
    group_size: int

    def absorb(self, other: "_Terminal", is_preferred: Callable) -> None:
        self.group_size += other.group_size
        if other.keep_id is not None and (
            self.keep_id is None or is_preferred(other.keep_id, self.keep_id)
        ):
            self.keep_id, self.keep_row = other.keep_id, other.keep_row


def _resolve_duplicates(
    rows: DataFrame, settings: DedupSettings, pass_no: int
) -> DataFrame:
    """Return each row's passthrough columns with its ``row`` number and the final state of its terminal."""
    hashed_df = rows.withColumns(
        {"length": octet_length("key"), "hash": _content_hash(col("key"))}
    )
    with materialized(hashed_df.groupBy("length", "hash").count()) as key_counts:
        pass_output = materialize(
            _own(_partition_rows(hashed_df, key_counts, settings, pass_no), settings)
        )
    terminals = pass_output.where("row IS NULL").select(*_STATE_COLUMNS, "terminal")
    resolved = terminals.where("key IS NULL").drop("key")
    unresolved = terminals.where("key IS NOT NULL")
    if not unresolved.isEmpty():
        merged = _resolve_duplicates(
            unresolved.withColumnRenamed("terminal", "earlier"), settings, pass_no + 1
        )
        resolved = resolved.union(merged.select(*_STATE_COLUMNS[1:], "earlier"))
    return (
        pass_output.where("row IS NOT NULL")
        .drop(*_STATE_COLUMNS)
        .join(resolved, "terminal")
    )


def _content_hash(key: Column) -> Column:
    return xxhash64(key)


def _partition_rows(
    hashed_df: DataFrame, key_counts: DataFrame, settings: DedupSettings, pass_no: int
) -> DataFrame:
    """Repartition by length and hash. In pass 0 only, hot keys are salted and flagged with ``is_shared``."""
    key_bytes = col("count") * (col("length") + ENTRY_BYTES)
    n_rows, total_bytes = (
        value or 1 for value in key_counts.agg(F.sum("count"), F.sum(key_bytes)).first()
    )
    n_partitions = max(
        get_shuffle_partitions(hashed_df.sparkSession),
        int(total_bytes / settings.trie_bytes / settings.fill) + 1,
    )
    logger.info("Pass %d deals %d rows to %d owners.", pass_no, n_rows, n_partitions)

    # The load fractions sum to at most 2, so at most 2 * n_partitions / SPLIT_SIZE_FRACTION keys are split.
    n_splits = ceil(
        greatest(col("count") / n_rows, key_bytes / total_bytes)
        * n_partitions
        / SPLIT_SIZE_FRACTION
    ).alias("n_parts")
    hot_keys = (
        key_counts.where(lit(pass_no == 0) & (col("count") > 1))
        .select("length", "hash", n_splits)
        .where("n_parts > 1")
    )
    salt = pmod(xxhash64("keep_id"), coalesce("n_parts", lit(1)))
    return (
        hashed_df.join(broadcast(hot_keys), ["length", "hash"], "left")
        .repartition(n_partitions, "length", "hash", salt + pass_no)
        .withColumn("is_shared", col("n_parts").isNotNull())
        .drop("length", "hash", "n_parts")
    )


def _own(dealt: DataFrame, settings: DedupSettings) -> DataFrame:
    """Group identical texts within each partition.

    Emits one record per input row, with its passthrough columns, ``row`` number and ``terminal``, and one record per
    terminal, with its state and a null ``row``. Only unresolved terminals retain their ``key``.
    """
    output_schema = (
        dealt.drop("is_shared")
        .schema.toNullable()
        .add("row", "long")
        .add("terminal", "long")
    )
    schema = to_arrow_schema(output_schema)
    is_preferred = operator.gt if settings.keep_largest else operator.lt

    def deduplicate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # A partition has only a few hot keys. They are never spilled, so their rows are always combined.
        local_trie = PatriciaTrie()
        hot_key_trie = PatriciaTrie()
        row_ids = count(TaskContext.get().partitionId() << 36)
        for batch in batches:
            assignments = {"row": [], "terminal": []}
            spilled = []
            entries = zip(
                *(batch[name].to_pylist() for name in (*_STATE_COLUMNS, "is_shared"))
            )
            for (key, keep_id, keep_row, group_size, is_shared), row_id in zip(
                entries, row_ids
            ):
                incoming = terminal = _Terminal(
                    row_id,
                    keep_id,
                    row_id if keep_row is None else keep_row,
                    group_size,
                )
                trie = hot_key_trie if is_shared else local_trie
                if not trie.covers(key):
                    spilled.append((key, incoming))
                elif (terminal := trie.setdefault(key, incoming)) is not incoming:
                    terminal.absorb(incoming, is_preferred)
                assignments["row"].append(row_id)
                assignments["terminal"].append(terminal.terminal)
            yield _build_null_padded_batch(
                assignments
                | {
                    name: batch[name]
                    for name in batch.schema.names
                    if name not in _STATE_COLUMNS
                },
                schema,
            )
            yield from _iter_terminal_batches(spilled, schema)
            if local_trie.n_bytes > settings.trie_bytes:
                yield from _iter_terminal_batches(
                    local_trie.spill(settings.trie_bytes * 3 // 4), schema
                )
        yield from _iter_terminal_batches(hot_key_trie.items(), schema)
        yield from _iter_terminal_batches(
            ((None, terminal) for _, terminal in local_trie.items()), schema
        )

    return dealt.mapInArrow(deduplicate_partition, output_schema)


def _iter_terminal_batches(
    entries: Iterable[tuple[bytes | None, _Terminal]], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, n_bytes = [], 0
    for key, state in entries:
        buffer.append(
            (key, state.keep_id, state.keep_row, state.group_size, state.terminal)
        )
        n_bytes += len(key or b"") + ENTRY_BYTES
        if n_bytes >= _OUTPUT_BATCH_BYTES:
            yield _build_null_padded_batch(
                dict(zip((*_STATE_COLUMNS, "terminal"), zip(*buffer))), schema
            )
            buffer, n_bytes = [], 0
    if buffer:
        yield _build_null_padded_batch(
            dict(zip((*_STATE_COLUMNS, "terminal"), zip(*buffer))), schema
        )


def _build_null_padded_batch(
    columns: dict[str, Sequence], schema: pa.Schema
) -> pa.RecordBatch:
    """Build a record batch matching ``schema``, filling missing columns with nulls."""
    n_rows = len(columns["terminal"])
    return pa.record_batch(
        [columns.get(field.name, pa.nulls(n_rows, field.type)) for field in schema],
        schema=schema,
    )
