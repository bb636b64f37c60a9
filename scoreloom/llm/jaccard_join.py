"""Exact similarity self-join of documents, using the Jaccard similarity of their word shingle sets.

1. Screen out documents that have too many unique shingles to match. Counting these over a fixed part of the hash range
   prunes most documents at a fraction of the cost of a full index, with no false negatives.
2. Assign each row a numeric *node* id, and collapse rows with identical sets into one representative.
3. Build an inverted index of the representatives' shingles. Shingles that occur in exactly the same sets are merged
   into one weighted posting list.
4. Apply prefix filtering: the rarest posting list shared by two matching sets lies in a short prefix of both. Each set
   is sent to the bucket of each of its prefix lists, keyed by the list's smallest node (``home``). Matching sets
   therefore share a bucket, while common passages generate no candidates.
5. Split buckets into blocks of bounded size. ``divide_skip`` searches each block, then the block pairs that could still
   merge components. The first pass is already enough to connect a large cluster of near duplicates.
6. Before blocks are paired, ``pigeonhole`` splits buckets that are still oversized on additional exact keys.

Shingles and posting lists are identified by 64-bit hashes, and sets by 128-bit hashes.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_sort,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    desc,
    explode,
    flatten,
    greatest,
    isnull,
    least,
    lit,
    map_from_entries,
    map_keys,
    max_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from scoreloom.llm.blocks import (
    TextBlock,
    distinct_per_list,
    to_list_array,
    map_text_blocks,
)
from scoreloom.llm.components import connected_components
from scoreloom.llm.divide_skip import ShingleSet, find_similar_pairs
from scoreloom.llm.pigeonhole import split_large_buckets
from scoreloom.operators.joins import lookup_join
from scoreloom.operators.partitioning import get_shuffle_partitions
from scoreloom.session import using_settings
from scoreloom.sources.workspace import materialize, materialized

# Every step materializes its result, so its shuffle files can be cleaned up.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# The screened fraction of the hash range, as a multiple of the largest unique-shingle fraction that allows a match.
_SCREENING_MARGIN = 1.5
# Bucket member flags. _CORE: can be the smaller set of a match in this bucket. _LOOSE: no known path to the pivot.
_CORE, _LOOSE = 1, 2
# Key for joining back to the input. Rows with equal values in both columns are interchangeable.
_ROW_KEY_COLUMNS = ["doc_id", "text_hash"]


@dataclass(frozen=True)
class JoinSettings:
    """Shingle ``width`` in words and minimum similarity in ``percent``. Block sizes don't affect the result."""

    width: int = 5
    percent: int = 80
    block_sets: int = 512
    block_entries: int = 1 << 18

    def __post_init__(self):
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError("width must be positive, and percent between 1 and 100.")


@dataclass(frozen=True)
class JaccardJoin:
    """An indexed corpus. ``documents`` has one row per input row, with the ``node`` that represents its shingle set.

    Only ASCII letters are lowercased. A text shorter than the shingle width has its full word sequence as its only
    shingle. A null or blank text has no shingles and never matches. Each row is a separate document, even if its
    ``doc_id`` is null or duplicated. Ids only label the results, so any orderable type works. Other columns are
    ignored.
    """

    documents: DataFrame
    members: DataFrame
    settings: JoinSettings

    @classmethod
    def of(
        cls, docs_df: DataFrame, settings: JoinSettings = JoinSettings()
    ) -> "JaccardJoin":
        texts_df = docs_df.select("doc_id", col("text").cast("string")).withColumn(
            "text_hash", xxhash64("text")
        )
        with using_settings(docs_df.sparkSession, _SHUFFLE_CLEANUP_CONF):
            documents_df = _screen_candidates(texts_df, settings)
            candidate_keys_df = documents_df.filter("may_link AND row = node").select(
                _row_key(), "node"
            )
            candidates_df = (
                texts_df.select(_row_key(), "text")
                .join(candidate_keys_df, "key")
                .dropDuplicates(["key"])
            )
            with materialized(
                _build_shingle_sets(candidates_df, settings.width, 1.0, keep=["node"])
            ) as sets_df:
                members_df = _assign_prefix_buckets(sets_df, settings.percent)
        return cls(documents_df, members_df, settings)

    def components(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``representative_id`` for each input row.

        ``component_id`` is the smallest id in the row's connected component, and ``representative_id`` is the smallest
        id with an identical shingle set. Each is null only if all of those rows have a null id.
        """
        labelled_df = self._labelled()
        component_ids_df = (
            labelled_df.filter("row = node")
            .groupBy("component")
            .agg(F.min("representative_id").alias("component_id"))
        )
        joined_df = lookup_join(
            labelled_df, component_ids_df, "component", salt_by="row", skewed=True
        )
        return joined_df.select(
            "doc_id", "n_shingles", "component_id", "representative_id"
        )

    def keepers(self) -> DataFrame:
        """Return ``doc_id`` and ``text_hash`` of the row with the smallest id (nulls last) in each component."""
        first_row = F.min(struct(isnull("doc_id"), *_ROW_KEY_COLUMNS)).alias("first")
        return (
            self._labelled()
            .groupBy("component")
            .agg(first_row)
            .select(*(f"first.{name}" for name in _ROW_KEY_COLUMNS))
        )

    def pairs(self) -> DataFrame:
        """Return all matching pairs of distinct sets: their smallest ids (sorted), ``overlap`` and ``similarity``."""
        members_df = self.members.withColumns(
            {"component": col("node"), "is_loose": lit(True)}
        )
        edges_df = materialize(
            self._search(self._block_pairs(members_df), False).distinct()
        )
        node_ids_df = self.documents.filter("row = node").select(
            "node", "representative_id"
        )
        for id_col, other_col in (("first_id", "second_id"), ("second_id", "first_id")):
            edges_df = lookup_join(
                edges_df,
                node_ids_df.toDF(id_col, f"{id_col}_name"),
                id_col,
                salt_by=other_col,
            )
        sorted_ids = array_sort(array("first_id_name", "second_id_name"))
        return edges_df.select(
            sorted_ids[0].alias("first_id"),
            sorted_ids[1].alias("second_id"),
            "overlap",
            "similarity",
        )

    def _labelled(self) -> DataFrame:
        """Return ``documents`` with ``component``, the smallest connected node. Searches for spanning edges only."""
        with using_settings(self.members.sparkSession, _SHUFFLE_CLEANUP_CONF):
            # Replicate the member with the highest shared ratio to all blocks of its bucket; it tends to connect them.
            pivot = max_by(
                "node", struct(col("n_shared") / col("n_shingles"), "node")
            ).alias("pivot_id")
            large_buckets_df = materialize(
                self.members.groupBy("home")
                .agg(self._n_blocks(), pivot)
                .filter("n_blocks > 1")
            )
            members_df = lookup_join(
                self.members, large_buckets_df, "home", salt_by="node"
            ).fillna({"n_blocks": 1})
            pivot_blocks = when(
                col("node") == col("pivot_id"), sequence(lit(0), col("n_blocks") - 1)
            )
            tiles_df = members_df.withColumn(
                "tile",
                explode(pivot_blocks.otherwise(array(_block_id(col("n_blocks"))))),
            )
            labels_df = connected_components(
                self._search(tiles_df.withColumn("component", col("node")), True)
            )
            if not large_buckets_df.isEmpty():
                with materialized(
                    self._links_across_blocks(
                        large_buckets_df, labels_df.toDF("node", "component")
                    )
                ) as cross_edges_df:
                    if not cross_edges_df.isEmpty():
                        labels_df = connected_components(
                            cross_edges_df.select("first_id", "second_id").union(
                                labels_df
                            )
                        )
            labelled_df = lookup_join(
                self.documents,
                labels_df.toDF("node", "component"),
                "node",
                salt_by="row",
                skewed=True,
            )
            return materialize(
                labelled_df.withColumn("component", coalesce("component", "node"))
            )

    def _n_blocks(self) -> Column:
        block_fraction = greatest(
            size("lists") / self.settings.block_entries,
            lit(1 / self.settings.block_sets),
        )
        return ceil(F.sum(block_fraction)).alias("n_blocks")

    def _links_across_blocks(
        self, large_buckets_df: DataFrame, labels_df: DataFrame
    ) -> DataFrame:
        pivots_df = large_buckets_df.join(
            labels_df.toDF("pivot_id", "pivot_label"), "pivot_id", "left"
        )
        members_df = lookup_join(
            self.members, pivots_df, "home", "inner", salt_by="node"
        ).join(labels_df, "node", "left")
        members_df = members_df.withColumn("component", coalesce("component", "node"))
        is_loose = col("component") != coalesce("pivot_label", "pivot_id")
        return self._search(
            self._block_pairs(materialize(members_df.withColumn("is_loose", is_loose))),
            True,
        )

    def _block_pairs(self, members_df: DataFrame) -> DataFrame:
        """Split members into blocks by flags, and assign a ``tile`` to each block pair that covers both flags."""
        members_df = split_large_buckets(
            members_df, self.settings.percent, self.settings.block_sets
        )
        members_df = members_df.withColumn(
            "flags", col("is_core").cast("int") + col("is_loose").cast("int") * _LOOSE
        )
        block_counts_df = members_df.groupBy("home", "flags").agg(self._n_blocks())
        block_counts_df = block_counts_df.groupBy("home").agg(
            map_from_entries(collect_list(struct("flags", "n_blocks"))).alias("n")
        )
        block_key = struct(
            col("flags"), _block_id(col("n")[col("flags")]).alias("block")
        )

        def get_tile_ids(flags: Column) -> Column:
            block_ids = sequence(lit(0), col("n")[flags] - 1)
            other_keys = transform(
                block_ids,
                lambda block_id: struct(flags.alias("flags"), block_id.alias("block")),
            )
            return transform(
                other_keys,
                lambda other_key: xxhash64(
                    least(block_key, other_key), greatest(block_key, other_key)
                ),
            )

        compatible_flags = F.filter(
            map_keys("n"), lambda flags: flags.bitwiseOR(col("flags")) == _CORE | _LOOSE
        )
        joined_df = lookup_join(
            members_df, materialize(block_counts_df), "home", "inner", salt_by="node"
        )
        return joined_df.withColumn(
            "tile", explode(flatten(transform(compatible_flags, get_tile_ids)))
        )

    def _search(self, tiles_df: DataFrame, spanning_only: bool) -> DataFrame:
        percent = self.settings.percent
        output_cols = ["first_id", "second_id", "overlap", "similarity"]

        def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            for batch in batches:
                scalar_columns = (
                    column.to_numpy().tolist() for column in batch.columns[:-2]
                )
                yield from zip(
                    *scalar_columns, *map(_iter_python_lists, batch.columns[-2:])
                )

        def iter_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            for _, tile_rows in groupby(iter_rows(batches), itemgetter(0, 1)):
                for left, right, overlap in find_similar_pairs(
                    [ShingleSet(*row[2:]) for row in tile_rows], percent, spanning_only
                ):
                    yield *sorted((left.doc_id, right.doc_id)), overlap, overlap / (
                        left.size + right.size - overlap
                    )

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for edges in batched(iter_edges(batches), 10_000):
                yield pa.record_batch(
                    [pa.array(column) for column in zip(*edges)], output_cols
                )

        return (
            tiles_df.select(
                "home", "tile", "node", "component", "n_shingles", "lists", "weights"
            )
            .repartition(get_shuffle_partitions(tiles_df.sparkSession), "home", "tile")
            .sortWithinPartitions("home", "tile")
            .mapInArrow(
                search_partition,
                "first_id long, second_id long, overlap long, similarity double",
            )
        )


def drop_near_duplicates(
    docs_df: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep the full row with the smallest id (nulls last) from each connected component of near duplicates."""
    retained_df = JaccardJoin.of(docs_df, settings).keepers()
    text_hash = xxhash64(col("text").cast("string")).alias("text_hash")
    rows_df = docs_df.select("doc_id", text_hash, struct("*").alias("row"))
    distinct_df = rows_df.select(_row_key(), "row").dropDuplicates(["key"])
    return distinct_df.join(retained_df.select(_row_key()), "key", "left_semi").select(
        "row.*"
    )


def _row_key() -> Column:
    """Build a null-safe string join key. A struct key would be cast by the join, which prevents shuffle reuse."""
    return concat_ws(
        ":", col("text_hash").cast("string"), col("doc_id").cast("string")
    ).alias("key")


def _block_id(n_blocks: Column) -> Column:
    return pmod(xxhash64("node", "home"), n_blocks)


def _iter_python_lists(lists: pa.ListArray) -> Iterator[list[int]]:
    values = lists.values.to_numpy()
    return (
        values[start:stop].tolist()
        for start, stop in pairwise(lists.offsets.to_numpy())
    )


def _build_shingle_sets(
    texts_df: DataFrame, width: int, hash_fraction: float, keep: list[str]
) -> DataFrame:
    """Compute each text's shingle count, set signature, and shingles in the lowest ``hash_fraction`` of the range."""
    max_hash = np.uint64(min(int(hash_fraction * 2**64), 2**64 - 1))

    def shingle_batch(texts: pa.StringArray) -> list:
        block = TextBlock(pc.ascii_lower(texts))
        hashes, is_shingle = block.window_hashes(width)
        is_shingle[block.word_offsets[block.word_offsets < len(hashes)]] = True
        positions = np.flatnonzero(is_shingle)
        shingles, offsets = distinct_per_list(
            hashes[positions], np.searchsorted(positions, block.word_offsets)
        )
        signatures = [
            hashlib.sha256(shingles[start:stop]).digest()[:16]
            for start, stop in pairwise(offsets)
        ]
        sampled_idx = np.flatnonzero(shingles <= max_hash)
        return [
            np.diff(offsets),
            signatures,
            to_list_array(
                shingles[sampled_idx].view(np.int64),
                np.searchsorted(sampled_idx, offsets),
            ),
        ]

    schema = "n_shingles long, signature binary, shingles array<long>"
    return map_text_blocks(
        texts_df, shingle_batch, schema, keep=keep, block_bytes=1 << 18
    )


def _screen_candidates(texts_df: DataFrame, settings: JoinSettings) -> DataFrame:
    """Assign row ids, flag the rows that could match, and map each row to the representative ``node`` of its set."""
    hash_fraction = _SCREENING_MARGIN * (100 - settings.percent) / 100
    sets_df = _build_shingle_sets(
        texts_df, settings.width, hash_fraction, keep=_ROW_KEY_COLUMNS
    )
    # Materialize the generated ids immediately so that task retries cannot change them.
    with materialized(
        sets_df.withColumn("row", monotonically_increasing_id())
    ) as rows_df:
        postings_df = rows_df.select(explode("shingles").alias("shingle"), "row")
        shingle_counts_df = postings_df.groupBy("shingle").agg(
            count("*").alias("n"), F.min("row").alias("row")
        )
        unique_counts_df = (
            shingle_counts_df.filter("n = 1")
            .groupBy("row")
            .agg(count("*").alias("n_private"))
        )
        within_unique_limit = 100 * coalesce("n_private", lit(0)) <= (
            100 - settings.percent
        ) * col("n_shingles")
        is_candidate = (col("n_shingles") > 0) & within_unique_limit
        screened_df = materialize(
            rows_df.drop("shingles")
            .join(unique_counts_df, "row", "left")
            .withColumn("may_link", is_candidate)
        )

    min_aggs = F.min("row").alias("least_row"), F.min("doc_id").alias("least_id")
    representatives_df = (
        screened_df.filter("may_link").groupBy("signature").agg(*min_aggs)
    )
    joined_df = lookup_join(
        screened_df, representatives_df, "signature", salt_by="row", skewed=True
    )
    node = coalesce("least_row", "row").alias("node")
    representative_id = coalesce("least_id", "doc_id").alias("representative_id")
    return materialize(
        joined_df.select(
            *_ROW_KEY_COLUMNS, "row", "n_shingles", "may_link", node, representative_id
        )
    )


def _assign_prefix_buckets(sets_df: DataFrame, percent: int) -> DataFrame:
    """Return one row per set and prefix bucket (``home``), with all of the set's posting lists and weights."""
    postings_df = sets_df.select(explode("shingles").alias("shingle"), "node")
    fingerprint_aggs = [
        count("*").alias("n_sets"),
        F.min("node").alias("home"),
        bit_xor(xxhash64("node")).alias("x"),
    ]
    shared_df = (
        postings_df.groupBy("shingle").agg(*fingerprint_aggs).filter("n_sets > 1")
    )
    merged_df = shared_df.groupBy("n_sets", "home", "x").agg(
        F.min("shingle").alias("shingle"), count("*").alias("weight")
    )

    # "reach" is the upper bound on a pair's overlap if this is the rarest posting list they share.
    frequency_window = Window.partitionBy("node").orderBy(
        desc("n_sets"), desc("home"), "shingle"
    )
    max_overlap = F.sum("weight").over(
        frequency_window.rowsBetween(Window.unboundedPreceding, 0)
    )

    def get_prefix_buckets(numerator: int, denominator: int) -> Column:
        prefix_entries = F.filter(
            "entries",
            lambda entry: denominator * entry.reach >= numerator * col("n_shingles"),
        )
        return array_distinct(prefix_entries["home"])

    with materialized(merged_df) as posting_lists_df:
        entries_df = lookup_join(
            postings_df, posting_lists_df, "shingle", "inner", salt_by="node"
        ).withColumn("reach", max_overlap)
        entries_agg = collect_list(struct("shingle", "weight", "home", "reach")).alias(
            "entries"
        )
        vectors_df = entries_df.groupBy("node").agg(
            entries_agg, F.max("reach").alias("n_shared")
        )
        members_df = (
            vectors_df.join(sets_df.select("node", "n_shingles"), "node")
            .withColumn("core_homes", get_prefix_buckets(2 * percent, 100 + percent))
            .withColumn("home", explode(get_prefix_buckets(percent, 100)))
            .withColumn("is_core", array_contains("core_homes", col("home")))
            .withColumns(
                {"lists": col("entries.shingle"), "weights": col("entries.weight")}
            )
        )
        return materialize(members_df.drop("entries", "core_homes"))
