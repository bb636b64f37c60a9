"""Count the alignment links between the tokens of two tokenizers over a corpus, and derive per-text statistics.

1. The first pass aligns all texts, and each task materializes partial counts of its token id pairs.
2. A minimal perfect hash is built over the distinct pairs, whose number is bounded by the vocabularies, not the corpus.
3. Tasks convert the partial counts to dense vectors indexed by that hash, which are summed by tree aggregation.
4. The second pass aligns the texts again and looks up their links. Texts and individual links are never shuffled.

If there are too many pairs for one task's memory, they are range-partitioned by B id into shards that are looked up
sequentially.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_remove,
    col,
    expr,
    lit,
    split,
    split_part,
    struct,
    transform,
)

from scoreloom.llm.blocks import (
    get_bytes_and_offsets,
    limit_batch_bytes,
    map_text_blocks,
    sizes_to_offsets,
    pack_lists,
    run_start_mask,
    iter_text_blocks,
)
from scoreloom.llm.perfect_hash import NOT_FOUND, PerfectHash
from scoreloom.llm.token_alignment import Aligner, TokenizerPair
from scoreloom.sources.workspace import Scratch, materialize, materialized

# A shard uses 18 bytes per pair in every task.
PAIRS_PER_SHARD = 4_000_000
# A task merges and flushes its buffered per-block counts whenever they reach this many entries.
TALLY_ENTRIES = 2_000_000
# Each tree aggregation node sums up to FAN_IN count vector slices of SLICE_SLOTS slots each.
FAN_IN, SLICE_SLOTS = 32, 1 << 16
BLOCK_BYTES, BLOCK_ROWS = 2 << 20, 10_000

_SLICE_SCHEMA = "start long, node long, counts binary"


@dataclass(frozen=True)
class Shard:
    """Counts for the pairs in the ``keys`` range. ``is_best`` flags pairs with the highest count for their B id."""

    keys: range
    index: PerfectHash
    counts: np.ndarray
    is_best: np.ndarray

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each pair's ``is_best`` flag and count, or False and 0 for pairs not in this shard."""
        slots = self.index.slots(keys)
        is_best = np.zeros(len(keys), bool)
        counts = np.zeros(len(keys), np.int64)
        found = slots != NOT_FOUND
        is_best[found], counts[found] = (
            self.is_best[slots[found]],
            self.counts[slots[found]],
        )
        return is_best, counts

    def settle(
        self, keys: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, pa.BinaryArray]:
        """Return, per list of links, the number of best links, the sum of counts and the keys left for later shards."""
        n_best, count_sum = (
            np.diff(sizes_to_offsets(values)[offsets]) for values in self.look_up(keys)
        )
        pending_idx = np.flatnonzero(keys >= self.keys.stop)
        return (
            n_best,
            count_sum,
            pack_lists(keys[pending_idx], pending_idx.searchsorted(offsets)),
        )


@dataclass(frozen=True)
class LinkCounts:
    """The distinct token ``pairs`` linked in a corpus, with their counts stored in broadcast ``shards``."""

    tokenizers: TokenizerPair
    pairs: DataFrame
    shards: list[tuple[range, Broadcast]]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        tokenizers: TokenizerPair,
        pairs_per_shard: int = PAIRS_PER_SHARD,
    ) -> "LinkCounts":
        """Count the links in each full ``text``. Duplicate rows are counted each time, and other columns are ignored.

        A shard holds at most ``pairs_per_shard`` pairs plus those of one B id. Shard size does not affect results.
        """
        sc = docs.sparkSession.sparkContext
        a_vocab_size = len(tokenizers.a_bytes)
        with materialized(_partial_pair_counts(docs, tokenizers)) as partial_counts:
            pairs = materialize(partial_counts.select("pair").distinct())
            shards = [
                (
                    keys,
                    sc.broadcast(
                        _count_shard(pairs, partial_counts, keys, a_vocab_size)
                    ),
                )
                for keys in _compute_key_ranges(pairs, tokenizers, pairs_per_shard)
            ]
        return cls(tokenizers, pairs, shards)

    def align(self, docs: DataFrame, *, keep: Sequence[str] | None = None) -> DataFrame:
        """Add the token alignment of each ``text`` and the frequency of its links in the fitted corpus.

        ``groups`` lists the ids in the format ``a1,a2|b1;a3|b2,b3``, and ``n_a``, ``n_b``, ``n_groups`` and ``n_links``
        are its sizes. ``count_sum`` is the sum of the links' pair counts. ``n_best`` is the number of links whose pair
        has the highest count for its B id, including ties. Unseen pairs have count 0 and are never best.

        A text that is null, empty or does not round-trip through a tokenizer gets zeros and empty ``groups``. Returns
        one row per input row. Columns in ``keep`` (default: all) are preserved unless overwritten.
        """
        aligner, (_, first_shard) = Aligner(self.tokenizers), self.shards[0]
        pending_col = "_" * max(map(len, docs.columns)) + "unsettled"

        def align_block(texts: pa.StringArray) -> list:
            block = aligner.align(texts)
            keys, offsets = block.links()
            *link_stats, pending = first_shard.value.settle(keys, offsets)
            stats = [
                *(block.segments[name] for name in ("n_a", "n_b", "n_groups")),
                np.diff(offsets),
                *link_stats,
            ]
            return [
                *map(block.sums, stats),
                block.joined(block.segments["groups"], ";"),
                block.joined(pending, b""),
            ]

        size_fields = "n_a long, n_b long, n_groups long, n_links long"
        schema = f"{size_fields}, n_best long, count_sum long, groups string, {pending_col} binary"
        aligned = map_text_blocks(
            docs,
            align_block,
            schema,
            keep=keep,
            block_bytes=BLOCK_BYTES,
            block_rows=BLOCK_ROWS,
        )
        scratch = Scratch()
        for _, shard in self.shards[1:]:
            aligned = _apply_shard_counts(scratch.replace(aligned), shard, pending_col)
        return aligned.drop(pending_col)

    def table(self) -> DataFrame:
        """Return ``a_id``, ``b_id``, ``n_links`` and ``is_best`` for each linked pair. The best pairs map B to A."""
        a_vocab_size = len(self.tokenizers.a_bytes)

        def shard_to_df(keys: range, shard: Broadcast) -> DataFrame:
            def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
                for batch in batches:
                    pairs = batch["pair"].to_numpy()
                    is_best, counts = shard.value.look_up(pairs)
                    yield pa.record_batch(
                        [pairs % a_vocab_size, pairs // a_vocab_size, counts, is_best],
                        column_names,
                    )

            column_names = ["a_id", "b_id", "n_links", "is_best"]
            schema = "a_id long, b_id long, n_links long, is_best boolean"
            return self.pairs.filter(_in_key_range(keys)).mapInArrow(look_up, schema)

        return reduce(
            DataFrame.union, (shard_to_df(keys, shard) for keys, shard in self.shards)
        )


def parse_groups(groups: Column) -> Column:
    """Parse a ``groups`` string into an array of structs with the id arrays ``a`` and ``b``."""

    def parse_ids(group: Column, side: int) -> Column:
        return split(split_part(group, lit("|"), lit(side)), ",").cast("array<int>")

    parts = array_remove(split(groups, ";"), "")
    return transform(
        parts,
        lambda group: struct(
            parse_ids(group, 1).alias("a"), parse_ids(group, 2).alias("b")
        ),
    )


def _in_key_range(keys: range) -> Column:
    return col("pair").between(keys.start, keys.stop - 1)


def _partial_pair_counts(docs: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    """Return map-side partial link counts as (``pair``, ``n``). A task may emit the same pair more than once."""
    limit_batch_bytes(docs.sparkSession)
    aligner = Aligner(tokenizers)

    def merge_counts(*tables: pa.Table) -> pa.Table:
        sums = (
            pa.concat_tables(tables)
            .group_by("pair", use_threads=False)
            .aggregate([("n", "sum")])
        )
        return sums.select(["pair", "n_sum"]).rename_columns(["pair", "n"])

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for _, (texts,) in iter_text_blocks(batches, ["text"], BLOCK_BYTES, BLOCK_ROWS):
            block = aligner.align(texts)
            keys, offsets = block.links()
            segment_counts = np.bincount(
                block.occurrences, minlength=len(block.segments)
            )
            buffer.append(
                merge_counts(
                    pa.table(
                        {"pair": keys, "n": np.repeat(segment_counts, np.diff(offsets))}
                    )
                )
            )
            if sum(map(len, buffer)) >= TALLY_ENTRIES:
                yield from merge_counts(*buffer).to_batches()
                buffer = []
        if buffer:
            yield from merge_counts(*buffer).to_batches()

    return (
        docs.select(col("text").cast("string"))
        .mapInArrow(count_pairs, "pair long, n long")
        .filter("n > 0")
    )


def _compute_key_ranges(
    pairs: DataFrame, tokenizers: TokenizerPair, pairs_per_shard: int
) -> list[range]:
    """Split the whole key space into contiguous ranges, keeping all pairs of a B id in the same range."""
    b_id_col = expr(f"pair div {len(tokenizers.a_bytes)}").alias("b_id")
    b_id_counts = pairs.groupBy(b_id_col).count().toArrow().sort_by("b_id")
    shard_ids = (
        sizes_to_offsets(b_id_counts["count"].to_numpy())[:-1] // pairs_per_shard
    )
    boundaries = [
        0,
        *b_id_counts["b_id"].to_numpy()[run_start_mask(shard_ids)][1:].tolist(),
        len(tokenizers.b_bytes),
    ]
    return [
        range(*bounds)
        for bounds in pairwise(tokenizers.pair_keys(0, b_id) for b_id in boundaries)
    ]


def _count_shard(
    pairs: DataFrame, partial_counts: DataFrame, keys: range, a_vocab_size: int
) -> Shard:
    index = PerfectHash.of(
        pairs.filter(_in_key_range(keys)).toArrow()["pair"].to_numpy()
    )
    counts = _tree_sum(partial_counts.filter(_in_key_range(keys)), index)
    b_ids = index.keys // a_vocab_size
    max_counts = np.zeros(keys.stop // a_vocab_size, np.int64)
    np.maximum.at(max_counts, b_ids, counts)
    return Shard(keys, index, counts, counts == max_counts[b_ids])


def _tree_sum(partial_counts: DataFrame, index: PerfectHash) -> np.ndarray:
    """Return the total count per hash slot, using tree aggregation.

    Each task builds one dense vector, and no process merges more than ``FAN_IN`` slices at a time.
    """
    index_bc = partial_counts.sparkSession.sparkContext.broadcast(index)

    def build_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(index_bc.value), np.int64)
        partition_id = TaskContext.get().partitionId()
        for batch in batches:
            slots = index_bc.value.slots(batch["pair"].to_numpy())
            if (slots == NOT_FOUND).any():
                raise RuntimeError(
                    "A tallied pair is missing from the hash that was built from the tallies."
                )
            np.add.at(counts, slots, batch["n"].to_numpy())
        for start in range(0, len(counts), SLICE_SLOTS):
            part = counts[start : start + SLICE_SLOTS].tobytes()
            yield pa.record_batch(
                {"start": [start], "node": [partition_id], "counts": [part]}
            )

    def sum_slices(children: pa.Table) -> pa.Table:
        total = sum(
            np.frombuffer(part.as_buffer(), np.int64) for part in children["counts"]
        )
        return children[:1].set_column(2, "counts", pa.array([total.tobytes()]))

    slices = partial_counts.mapInArrow(build_slices, _SLICE_SCHEMA)
    n_nodes = partial_counts.rdd.getNumPartitions()
    while n_nodes > 1:
        parents = slices.withColumn("node", expr(f"node div {FAN_IN}"))
        slices = parents.groupBy("start", "node").applyInArrow(
            sum_slices, _SLICE_SCHEMA
        )
        n_nodes = -(-n_nodes // FAN_IN)
    counts = np.zeros(len(index), np.int64)
    for start, _, part in slices.collect():
        counts[start : start + SLICE_SLOTS] += np.frombuffer(part, np.int64)
    index_bc.destroy()
    return counts


def _apply_shard_counts(
    aligned: DataFrame, shard: Broadcast, pending_col: str
) -> DataFrame:
    def resolve_links(links: pa.BinaryArray) -> tuple:
        data, offsets = get_bytes_and_offsets(links)
        return shard.value.settle(data.view(np.int64), offsets // 8)

    deltas = {name: f"{pending_col}_{name}" for name in ("n_best", "count_sum")}
    schema = (
        f"{deltas['n_best']} long, {deltas['count_sum']} long, {pending_col} binary"
    )
    df = map_text_blocks(aligned, resolve_links, schema, inputs=[pending_col])
    return df.withColumns(
        {name: col(name) + col(delta) for name, delta in deltas.items()}
    ).drop(*deltas.values())
