from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from scoreloom.llm.blocks import ODD_MULTIPLIER, mix64
from scoreloom.llm.fingerprints import (
    fingerprint_texts,
    fingerprint_similarity,
    iter_phrase_levels,
    with_fingerprints,
)
from tests.helpers import get_query_plan
from tests.llm import corpus


def levels(text: str) -> list[list[int]]:
    return [hashes.tolist() for hashes, _ in iter_phrase_levels(pa.array([text]))]


def reference_parse_levels(text: str) -> list[list[int]]:
    """Return the phrase hashes at each level, using a non-vectorized reference parser."""

    def mix_hash(value: int) -> int:
        return int(mix64(np.array([value % 2**64], np.uint64))[0])

    def deterministic_coin_toss(previous: int, current: int) -> int:
        bit = next(i for i in range(64) if (previous ^ current) >> i & 1)
        return 2 * bit + (current >> bit & 1)

    def hash_phrase(phrase: list[int]) -> int:
        total = sum(
            mix_hash(symbol + i * int(ODD_MULTIPLIER))
            for i, symbol in enumerate(phrase)
        )
        return total % 2**64 if len(phrase) > 1 else phrase[0]

    parse_levels = [[mix_hash(byte + 1) for byte in f"{text}\n".encode()]]
    while len(parse_levels) == 1 or len(parse_levels[-1]) > 1:
        runs = [(symbol, len(list(run))) for symbol, run in groupby(parse_levels[-1])]
        hashes = colours = [
            mix_hash(symbol + length) if length > 1 else symbol
            for symbol, length in runs
        ]
        for _ in range(4):
            colours = [
                colours[0] & 1,
                *(deterministic_coin_toss(*pair) for pair in pairwise(colours)),
            ]
        peaks = [
            i
            for i in range(1, len(hashes) - 1)
            if colours[i - 1] < colours[i] > colours[i + 1]
        ]
        parse_levels.append(
            [
                hash_phrase(hashes[start:stop])
                for start, stop in pairwise([0, *peaks, len(hashes)])
            ]
        )
    return parse_levels[1:]


@settings(deadline=None)
@given(st.text("ab ", max_size=200) | st.text())
def test_parsing_matches_reference_parser(text):
    assert levels(text) == reference_parse_levels(text)


@settings(deadline=None, max_examples=40)
@given(st.text(), st.text())
def test_interior_phrase_hashes_are_shift_invariant(prefix, suffix):
    passage = corpus.prose(0, 1_500)
    for standalone, embedded in zip(
        levels(passage)[:5], levels(prefix + passage + suffix)
    ):
        interior, full = (
            np.array(hashes, np.uint64).tobytes()
            for hashes in (standalone[12:-12], embedded)
        )
        assert len(standalone) > 40 and interior in full


@pytest.mark.parametrize(
    "text",
    [corpus.prose(1, 900), "ab" * 999, "abc" * 999],
    ids=["prose", "two", "three"],
)
def test_each_level_shrinks_by_about_half_or_more(text):
    sizes = [len(text) + 1, *map(len, levels(text))]
    assert sizes[-1] == 1 and all(
        after <= before // 2 + 1 for before, after in zip(sizes, sizes[1:])
    )


@settings(deadline=None, max_examples=60)
@given(st.lists(st.text("ab \n") | st.text(), min_size=1, max_size=6))
def test_fingerprints_are_batch_independent_and_unique_per_text(texts):
    batch_fingerprints = fingerprint_texts(pa.array(texts)).to_pylist()
    assert batch_fingerprints == [
        fingerprint_texts(pa.array([text]))[0].as_py() for text in texts
    ]
    assert len(set(batch_fingerprints)) == len(set(texts))


def test_similarity_estimates_jaccard_index_of_phrase_hashes(spark):
    text = corpus.prose(2, 2_000)
    other = corpus.prose(3, 2_000, "bb")
    edits = [
        text,
        other[:33] + text,
        text[:9_000] + other[:3_000],
        text[:3_000] + other[:9_000],
        other,
        "",
    ]
    docs = corpus.make_documents_df(spark, [text] * len(edits), edited=edits)
    result_df = with_fingerprints(docs, {"text": "first", "edited": "second"})
    estimates = [
        row[0]
        for row in result_df.orderBy("doc_id")
        .select(fingerprint_similarity("first", "second"))
        .collect()
    ]

    original_hashes = set().union(*reference_parse_levels(text)[1:])
    edited_hash_sets = (
        set().union(*reference_parse_levels(edit)[1:]) for edit in edits
    )
    exact = [
        len(original_hashes & hashes) / len(original_hashes | hashes)
        for hashes in edited_hash_sets
    ]
    assert estimates[0] == 1 and estimates == pytest.approx(exact, abs=0.13)
    assert (
        result_df.select(
            fingerprint_similarity("first", lit(None).cast("string"))
        ).first()[0]
        is None
    )


def test_handles_edge_case_rows_and_column_collisions(spark):
    result_df = with_fingerprints(corpus.make_edge_case_df(spark, "fingerprint"))
    rows = result_df.withColumn(
        "own", fingerprint_similarity("fingerprint", "fingerprint")
    ).collect()
    assert result_df.columns == [
        "doc_id",
        "text",
        "a.b",
        "fingerprint",
    ] and "Exchange" not in get_query_plan(result_df)
    assert (
        len({row.fingerprint for row in rows})
        == len({row.text or "" for row in rows})
        == len(rows) - 2
    )
    assert {row.own for row in rows} == {1}
    assert not with_fingerprints(corpus.make_documents_df(spark, [])).collect()
