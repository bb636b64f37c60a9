import itertools
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scoreloom.llm.components import connected_components
from scoreloom.llm.divide_skip import ShingleSet, find_similar_pairs, merge_skip
from scoreloom.llm.jaccard_join import JaccardJoin, JoinSettings, drop_near_duplicates
from scoreloom.llm.pigeonhole import split_large_buckets
from scoreloom.llm.queries import near_duplicate_groups, read_documents
from scoreloom.llm.queries_sql import NEAR_DUPLICATE_GROUPS
from tests.helpers import assert_same_rows
from tests.llm import corpus


def make_shingles(text: str | None, width: int) -> frozenset:
    words = corpus.split_words(text, lower=True)
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    )


def brute_force_jaccard_join(
    sets: list[frozenset], percent: int
) -> dict[tuple[int, int], int]:
    pairs = itertools.combinations(enumerate(sets), 2)
    return {
        (i, j): len(a & b)
        for (i, a), (j, b) in pairs
        if a and 100 * len(a & b) >= percent * len(a | b)
    }


def reference_connected_components(n_nodes: int, edges) -> list[int]:
    labels = list(range(n_nodes))
    for edge in edges:
        low, high = sorted(labels[node] for node in edge)
        labels = (
            [low if label == high else label for label in labels]
            if low != high
            else labels
        )
    return labels


def make_near_duplicates(seed: int) -> list[str]:
    """Generate near-duplicate groups by replacing, inserting or deleting a few words in earlier texts.

    Many pairs fall just below the similarity threshold.
    """
    rng, texts = random.Random(seed), []
    for group_id, (n_words, n_members) in enumerate(
        [(120, 130), (60, 40), (14, 20), (300, 10)]
    ):
        members = [corpus.prose(group_id, n_words).split()]
        for _ in range(n_members):
            words = list(rng.choice([members[0], members[-1], rng.choice(members)]))
            for _ in range(rng.randint(0, 3)):
                pos = rng.randrange(len(words) + 1)
                words[pos : pos + rng.randint(0, 2)] = [
                    f"new{rng.randrange(9)}"
                ] * rng.randint(0, 1)
            members.append(words)
        texts += map(" ".join, members)
    texts += [corpus.prose(50 + i, 30) + texts[0][:400] for i in range(30)]
    return rng.sample(texts, len(texts))


def test_groups_match_sql(spark, corpus_dir):
    assert_same_rows(
        near_duplicate_groups(spark, corpus_dir),
        corpus.run_sql(corpus_dir, NEAR_DUPLICATE_GROUPS),
    )


@pytest.mark.parametrize(
    "chosen",
    [JoinSettings(block_sets=4), JoinSettings(width=2, percent=91, block_sets=16)],
    ids=["five", "two"],
)
def test_groups_and_pairs_match_brute_force_across_many_blocks(spark, chosen):
    texts = make_near_duplicates(chosen.width)
    sets = [make_shingles(text, chosen.width) for text in texts]
    edges = brute_force_jaccard_join(sets, chosen.percent)
    join = JaccardJoin.of(corpus.make_documents_df(spark, texts), chosen)
    expected = zip(
        itertools.count(),
        map(len, sets),
        reference_connected_components(len(sets), edges),
        map(sets.index, sets),
    )
    assert sorted(map(tuple, join.components().collect())) == list(expected)

    representative_pairs = [
        (*pair, n)
        for pair, n in edges.items()
        if all(sets.index(sets[i]) == i for i in pair)
    ]
    assert sorted(row[:3] for row in join.pairs().collect()) == representative_pairs


def make_templated_texts(n_texts: int) -> list[str]:
    """Generate distinct texts from a template with 20 slots, each taking one of three values.

    Every second variant copies the previous one and changes one to three slots.
    """
    rng = random.Random(0)
    words = [f"word{pos}" for pos in range(100)]
    variants = []
    for i in range(n_texts):
        variant = list(variants[-1]) if i % 2 else rng.choices(range(3), k=20)
        for slot in rng.sample(range(20), rng.randint(1, 3)):
            variant[slot] = (variant[slot] + 1) % 3
        variants.append(variant)
    rendered = (
        [
            word if pos % 5 else f"value{values[pos // 5]}"
            for pos, word in enumerate(words)
        ]
        for values in variants
    )
    return list(dict.fromkeys(map(" ".join, rendered)))


def test_bucket_splitting_reduces_templated_candidate_pairs_without_losing_matches(
    spark,
):
    texts = make_templated_texts(400)
    edges = brute_force_jaccard_join([make_shingles(text, 5) for text in texts], 80)
    join = JaccardJoin.of(
        corpus.make_documents_df(spark, texts), JoinSettings(block_sets=4)
    )
    assert (
        len(edges) > 100
        and {row[:2]: row.overlap for row in join.pairs().collect()} == edges
    )
    assert [
        row.component_id for row in sorted(join.components().collect())
    ] == reference_connected_components(len(texts), edges)

    def count_candidate_pairs(members_df) -> int:
        return sum(
            n * (n - 1) // 2 for _, n in members_df.groupBy("home").count().collect()
        )

    unsplit_df = join.members.selectExpr("*", "true AS is_loose")
    assert (
        count_candidate_pairs(split_large_buckets(unsplit_df, 80, 4))
        < count_candidate_pairs(unsplit_df) / 3
    )


def test_similar_sets_of_different_sizes_share_a_bucket_after_splitting(
    spark, as_if_large
):
    rng = random.Random(1)
    key_lists = [rng.sample(range(200), rng.randint(10, 20)) for _ in range(150)]
    key_lists += [keys[: -(len(keys) // 5)] for keys in key_lists] + [
        [*keys[1:], 200] for keys in key_lists
    ]
    rows = [
        (0, node, len(keys), len(keys), keys, [1] * len(keys), True)
        for node, keys in enumerate(key_lists)
    ]
    columns = ["home", "node", "n_shingles", "n_shared", "lists", "weights", "is_loose"]
    buckets = [set() for _ in key_lists]
    for member in split_large_buckets(
        spark.createDataFrame(pa.table(list(zip(*rows)), columns)), 80, 2
    ).collect():
        buckets[member.node].add(member.home)
    assert all(len(node_buckets) > 1 for node_buckets in buckets)
    assert all(
        buckets[i] & buckets[j]
        for i, j in brute_force_jaccard_join(list(map(frozenset, key_lists)), 80)
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.frozensets(st.integers(0, 9), min_size=1), min_size=1, max_size=25),
    st.integers(1, 100),
)
def test_divide_skip_finds_all_pairs_or_a_spanning_forest(key_sets, percent):
    sets = [
        frozenset((key, n) for key in keys for n in range(key % 3 + 1))
        for keys in key_sets
    ]
    sets[::3] = [shared | {("own", i)} for i, shared in enumerate(sets[::3])]
    members = [
        ShingleSet(i, i, len(sets[i]), list(keys), [key % 3 + 1 for key in keys])
        for i, keys in enumerate(key_sets)
    ]
    expected = brute_force_jaccard_join(sets, percent)
    assert {
        tuple(sorted((a.doc_id, b.doc_id))): n
        for a, b, n in find_similar_pairs(members, percent, False)
    } == expected

    spanning = [
        (a.doc_id, b.doc_id) for a, b, _ in find_similar_pairs(members, percent, True)
    ]
    labels = reference_connected_components(len(sets), expected)
    assert reference_connected_components(len(sets), spanning) == labels and len(
        spanning
    ) == len(sets) - len(set(labels))


@given(
    st.lists(
        st.tuples(
            st.sets(st.integers(0, 30), min_size=1).map(sorted), st.integers(1, 4)
        )
    ),
    st.integers(1, 12),
)
def test_merge_skip_matches_brute_force_counting(posting_lists, threshold):
    weights = Counter(
        entry for entries, weight in posting_lists for entry in entries * weight
    )
    expected = sorted(
        (entry, weight)
        for entry, weight in weights.items()
        if weight >= threshold and entry < 25
    )
    assert (
        list(merge_skip(posting_lists, threshold, 25, lambda entry: entry)) == expected
    )


def test_connected_components_of_long_chain_and_star_graph(spark, as_if_large):
    chain = random.Random(0).sample(range(300), 300)
    edges = [
        *itertools.pairwise(chain),
        *((999, leaf) for leaf in range(500, 900)),
        (950, 950),
    ]
    result_df = connected_components(
        spark.createDataFrame(pa.table(list(zip(*edges)), ["first_id", "second_id"]))
    )
    assert dict(result_df.collect()) == dict.fromkeys(range(1, 300), 0) | dict.fromkeys(
        [*range(501, 900), 999], 500
    )


def test_keeps_one_row_per_group_despite_column_collisions(spark):
    columns = ("row", "hash", "place", "component_id", "text_hash")
    duplicate_id_df = corpus.make_documents_df(
        spark, ["another text under a used id"], doc_id=[10]
    )
    docs = corpus.make_edge_case_df(spark, *columns).unionByName(
        duplicate_id_df, allowMissingColumns=True
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert Counter(row.doc_id for row in deduped_df.collect()) == Counter(
        [10, *{None, *range(len(corpus.EDGE_CASE_TEXTS))} - {5}]
    )


def test_dedup_join_shuffles_full_rows_once(spark, corpus_dir, as_if_large):
    deduped_df = drop_near_duplicates(read_documents(spark, corpus_dir))
    shuffles = re.findall(
        r"Exchange hashpartitioning\((?:cast\()?key#",
        deduped_df._jdf.queryExecution().simpleString(),
    )
    assert len(shuffles) == 2


@pytest.mark.parametrize("name", [int, str], ids=["numbers", "text_ids"])
def test_duplicate_and_null_ids_do_not_lose_rows_or_matches(spark, name):
    a, b, c = (corpus.prose(seed, 100) for seed in range(3))
    rows = [
        (1, a),
        (1, b),
        (2, a),
        (3, f"{b} more"),
        (None, f"{a} more"),
        (None, c),
        (None, c),
        (None, f"{c} more"),
    ]
    ids = [None if doc_id is None else name(doc_id) for doc_id, _ in rows]
    docs = spark.createDataFrame(
        pa.table({"doc_id": ids, "text": [text for _, text in rows]})
    )
    components = (
        JaccardJoin.of(docs).components().select("doc_id", "component_id").collect()
    )
    assert Counter(map(tuple, components)) == Counter(
        zip(ids, [name(1)] * 5 + [None] * 3)
    )
    deduped = Counter(
        (row.doc_id, row.text.removesuffix(" more"))
        for row in drop_near_duplicates(docs).collect()
    )
    assert deduped == Counter([(name(1), a), (name(1), b), (None, c)])
