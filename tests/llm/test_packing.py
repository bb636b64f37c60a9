import math
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scoreloom.llm.bpe import encode_texts, load_vocabulary
from scoreloom.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from scoreloom.llm.packing_plan import (
    n_sequences_of,
    place_by_best_fit,
    plan_sequences,
    iter_rounding_stages,
    solve_configuration_program,
)
from scoreloom.llm.queries import packed_pieces
from tests.helpers import to_pandas
from tests.llm import corpus


def assert_no_gaps(pieces, capacity: int) -> None:
    ordered = pieces.sort_values(["sequence_id", "offset"])
    end_offsets = ordered.groupby("sequence_id").length.cumsum()
    assert (
        ordered.offset == end_offsets - ordered.length
    ).all() and end_offsets.max() <= capacity
    assert set(pieces.sequence_id) == set(range(pieces.sequence_id.nunique()))


def count_packed_sequences(counts: np.ndarray) -> int:
    plan = plan_sequences(counts)
    packed_counts = np.zeros_like(counts)
    for configuration, n in plan:
        assert sum(length * copies for length, copies in configuration) < len(counts)
        for length, copies in configuration:
            packed_counts[length] += copies * n
    assert packed_counts.tolist() == counts.tolist()
    return sum(n for _, n in plan)


def test_packs_every_token_once_with_near_optimal_sequence_count(
    spark, corpus_dir, library_tokenizer
):
    expected = []
    for row in corpus.read_table(corpus_dir).sort_by("doc_id").to_pylist():
        token_ids = np.array(
            [
                *library_tokenizer.encode(
                    row["text"] or "", add_special_tokens=False
                ).ids,
                1,
            ],
            "<u4",
        )
        for piece_index, start in enumerate(range(0, len(token_ids), 4096)):
            piece_tokens = token_ids[start : start + 4096]
            expected.append(
                [
                    row["doc_id"],
                    piece_index,
                    start,
                    len(piece_tokens),
                    zlib.crc32(piece_tokens),
                ]
            )
    pieces = to_pandas(packed_pieces(spark, corpus_dir), "doc_id", "piece")
    assert (
        pieces[["doc_id", "piece", "start", "length", "ids_crc32"]].values.tolist()
        == expected
    )
    assert_no_gaps(pieces, 4096)
    assert pieces.sequence_id.nunique() <= math.ceil(1.005 * pieces.length.sum() / 4096)


@settings(deadline=None, max_examples=40)
@given(
    st.lists(st.sampled_from([0, 0, 1, 2, 7, 1_000, 10**12]), min_size=1, max_size=24)
)
def test_plan_covers_histogram_exactly_and_is_no_worse_than_best_fit(counts):
    counts = np.array([0, *counts])
    assert count_packed_sequences(counts) <= n_sequences_of(
        place_by_best_fit([], counts)
    )


def test_small_cases_against_exhaustive_search():
    def find_min_bins(lengths: list[int], free_capacities: tuple[int, ...] = ()) -> int:
        if not lengths:
            return len(free_capacities)
        candidate_bins = (
            bin_index
            for bin_index, free in enumerate((*free_capacities, 20))
            if free >= lengths[0]
        )
        return min(
            find_min_bins(
                lengths[1:],
                (
                    *free_capacities[:i],
                    (*free_capacities, 20)[i] - lengths[0],
                    *free_capacities[i + 1 :],
                ),
            )
            for i in candidate_bins
        )

    cases = np.random.default_rng(0).integers(3, 14, (60, 8))
    optimality_gaps = [
        count_packed_sequences(np.bincount(lengths, minlength=21))
        - find_min_bins(lengths.tolist())
        for lengths in cases
    ]
    assert set(optimality_gaps) <= {0, 1} and sum(optimality_gaps) <= 1


def test_lp_rounding_assigns_most_pieces():
    counts = np.bincount(
        np.random.default_rng(0).lognormal(4, 1, 5_000).astype(int) % 512 + 1,
        minlength=513,
    )
    final_plan = plan_sequences(counts)
    n_unassigned = min(
        remaining.sum()
        for plan, remaining in iter_rounding_stages(counts)
        if final_plan[: len(plan)] == plan
    )
    assert n_unassigned < 0.15 * counts.sum() and n_sequences_of(
        final_plan
    ) == math.ceil(counts @ np.arange(513) / 512)


@pytest.mark.parametrize("scale", [1, 10**9])
def test_lp_finds_optimum_on_best_fit_decreasing_worst_case(scale):
    counts = np.zeros(101, np.int64)
    counts[[51, 27, 26, 23]] = np.array([60, 60, 60, 120]) * scale
    assert count_packed_sequences(counts) == pytest.approx(90 * scale, rel=1e-3)
    assert sum(solve_configuration_program(counts).values()) == pytest.approx(
        90 * scale, rel=1e-2
    )


@pytest.mark.parametrize("n_bins", [30, 3_000])
def test_randomly_split_sequences_are_repacked_near_optimally(n_bins):
    split_points = np.sort(
        np.random.default_rng(n_bins).integers(1, 512, (n_bins, 3)), axis=1
    )
    counts = np.bincount(
        np.diff(split_points, prepend=0, append=512).ravel(), minlength=513
    )
    counts[0] = 0
    assert count_packed_sequences(counts) <= 1.002 * n_bins + 1


def test_assembled_sequences_preserve_token_and_document_ids(spark):
    encoded = encode_texts(
        corpus.make_edge_case_df(spark, "piece", "start"), load_vocabulary()
    )
    packed = pack_pieces(split_into_pieces(encoded, capacity=64), capacity=64)
    sequences = {row.sequence_id: row for row in assemble_sequences(packed).collect()}
    pieces = packed.collect()
    assert sum(row.length for row in pieces) == sum(
        row.n_tokens + 1 for row in encoded.collect()
    )
    for row in pieces:
        sequence = sequences[row.sequence_id]
        assert (
            sequence.token_ids[4 * row.offset : 4 * (row.offset + row.length)]
            == row.token_ids
        )
        assert sequence.doc_ids[sequence.offsets.index(row.offset)] == row.doc_id


def test_handles_ties_invalid_lengths_and_column_name_collisions(spark):
    lengths = [3] * 100 + [None, 0, -1]
    colliding_columns = dict.fromkeys(
        ["doc_id", "piece", "offset", "rank", "row", "copies", "_part"], [7] * 103
    )
    packed = to_pandas(
        pack_pieces(
            spark.createDataFrame(pa.table({"length": lengths} | colliding_columns)),
            capacity=10,
        )
    )
    assert packed.sequence_id.isna().sum() == 3 and (
        packed[["rank", "row", "copies", "_part"]] == 7
    ).all(axis=None)
    assert_no_gaps(packed.dropna().astype(int), 10)
    assert packed.sequence_id.nunique() == 34
    with pytest.raises(ValueError, match="cut them first"):
        pack_pieces(
            spark.range(11, 12).selectExpr("id AS length"),
            capacity=10,
            order=["length"],
        )
