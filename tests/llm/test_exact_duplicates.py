import logging
import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit, spark_partition_id

from scoreloom.llm import exact_duplicates
from scoreloom.llm.exact_duplicates import (
    DedupSettings,
    drop_exact_duplicates,
    find_duplicate_groups,
)
from scoreloom.llm.patricia import ENTRY_BYTES, PatriciaTrie
from scoreloom.llm.queries import exact_duplicate_groups
from scoreloom.llm.queries_sql import EXACT_DUPLICATE_GROUPS
from scoreloom.session import using_settings
from tests.helpers import assert_same_rows
from tests.llm import corpus

KEYS = st.lists(st.text("ab\0", max_size=6).map(str.encode), max_size=60)


def assert_matches_reference_dedup(
    actual_df, ids: list, texts: list, select_keep_id=min
) -> None:
    groups = defaultdict(list)
    for doc_id, text in zip(ids, texts):
        groups[text or ""].append(doc_id)
    expected = Counter()
    for members in groups.values():
        keep_id = select_keep_id(
            (doc_id for doc_id in members if doc_id is not None), default=None
        )
        expected.update(
            (doc_id, keep_id, len(members), i == members.index(keep_id))
            for i, doc_id in enumerate(members)
        )
    assert Counter(map(tuple, actual_df.collect())) == expected


def copies(n_rows: int) -> list[str]:
    """Generate skewed texts: a third are one hot key, and the rest are often duplicates or prefixes of each other."""
    rng = random.Random(0)
    return [
        "hot" if i % 3 == 0 else "".join(rng.choices("abé", k=rng.randint(0, 6)))
        for i in range(n_rows)
    ]


def test_groups_match_sql(spark, corpus_dir):
    assert_same_rows(
        exact_duplicate_groups(spark, corpus_dir),
        corpus.run_sql(corpus_dir, EXACT_DUPLICATE_GROUPS),
    )


@pytest.mark.parametrize(
    "texts, keep_ids",
    [
        (
            ["Éa", "ÉA", "éa", "k", "\N{KELVIN SIGN}", "K", None, ""],
            [1, 1, 2, 5, 4, 5, 7, 7],
        ),
        ([], []),
    ],
)
def test_ignores_only_ascii_case_and_treats_null_as_empty(
    spark, tmp_path, texts, keep_ids
):
    groups_df = exact_duplicate_groups(
        spark, corpus.write_tables(tmp_path, documents=corpus.documents(texts))
    )
    assert [row.keep_id for row in sorted(groups_df.collect())] == keep_ids


@given(KEYS)
def test_trie_behaves_like_sorted_dict(keys):
    trie, reference = PatriciaTrie(), {}
    assert all(
        trie.setdefault(key, i) == reference.setdefault(key, i)
        for i, key in enumerate(keys)
    )
    assert list(trie.items()) == sorted(reference.items())


@given(KEYS, st.integers(0, 8))
def test_spilled_and_retained_keys_are_complete_and_disjoint(keys, n_entries):
    trie = PatriciaTrie()
    spilled = set()
    limit = n_entries * ENTRY_BYTES
    for i, key in enumerate(keys):
        if trie.covers(key):
            trie.setdefault(key, key)
        else:
            spilled.add(key)
        if i % 7 == 0:
            entries = dict(trie.spill(limit))
            assert list(entries) == list(entries.values()) and (
                trie.n_bytes <= limit or len(list(trie.items())) == 1
            )
            spilled |= entries.keys()
    retained = dict(trie.items()).keys()
    assert (
        retained | spilled == set(keys)
        and not retained & spilled
        and bool(retained) == bool(keys)
    )


def test_deep_trie_does_not_hit_recursion_limit():
    trie = PatriciaTrie()
    for length in range(2_000, 0, -1):
        trie.setdefault(b"a" * length, length)
    assert len(list(trie.spill(trie.n_bytes // 2))) + len(list(trie.items())) == 2_000


def test_trie_overflow_spills_to_additional_passes(spark, caplog):
    texts = copies(900)
    config = DedupSettings(keep_largest=True, trie_bytes=24 * ENTRY_BYTES, fill=100)
    with using_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "9"}
    ), caplog.at_level(logging.INFO):
        assert_matches_reference_dedup(
            find_duplicate_groups(corpus.make_documents_df(spark, texts), config),
            range(900),
            texts,
            max,
        )
    rows_per_pass = [
        record.args[1]
        for record in caplog.records
        if record.name == exact_duplicates.__name__
    ]
    assert rows_per_pass[0] == 900 and 100 < rows_per_pass[1] < 600


def test_hash_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(exact_duplicates, "_content_hash", lambda key: lit(0))
    texts = copies(300)
    assert_matches_reference_dedup(
        find_duplicate_groups(corpus.make_documents_df(spark, texts)), range(300), texts
    )


def test_hot_key_is_spread_across_partitions(spark, monkeypatch):
    partition_sizes = []

    def record_partition_sizes(partitioned_df, config, original=exact_duplicates._own):
        partition_sizes.append(
            [
                row["count"]
                for row in partitioned_df.groupBy(spark_partition_id())
                .count()
                .collect()
            ]
        )
        return original(partitioned_df, config)

    monkeypatch.setattr(exact_duplicates, "_own", record_partition_sizes)
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, 'hot', string(id)) AS text"
    )
    with using_settings(spark, {"spark.sql.shuffle.partitions": "24"}):
        assert (
            find_duplicate_groups(docs)
            .filter("keep_id = 0 AND group_size = 10000")
            .count()
            == 10_000
        )
    assert max(partition_sizes[0]) < 2 * 30_000 / 24 and sum(partition_sizes[1]) <= 24


def test_handles_null_duplicate_and_string_ids(spark):
    ids = ["b", "b", None, "é", None, None, "b", "a"]
    texts = ["x", "x", "x", "x", "y", "y", None, ""]
    docs = spark.createDataFrame(pa.table({"doc_id": ids, "text": texts}))
    assert_matches_reference_dedup(find_duplicate_groups(docs), ids, texts)


def test_keeps_one_full_row_per_text_despite_column_collisions(spark):
    docs = corpus.make_edge_case_df(
        spark, "key", "row", "kept", "terminal", "whole", "hash"
    )
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert Counter(deduped_df.collect()) == Counter(
        set(docs.filter("doc_id IS DISTINCT FROM 1").collect())
    )
