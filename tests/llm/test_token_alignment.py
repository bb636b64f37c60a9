import hashlib
import itertools
import os
from base64 import b64decode
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from scoreloom.llm import link_counts, token_alignment
from scoreloom.llm.link_counts import LinkCounts, parse_groups
from scoreloom.llm.perfect_hash import NOT_FOUND, PerfectHash
from scoreloom.llm.queries import token_alignments
from scoreloom.llm.token_alignment import (
    DEFAULT_A_FILE,
    DEFAULT_B_FILE,
    SPACE_MARKER,
    Aligner,
    TokenizerPair,
)
from tests.helpers import get_query_plan
from tests.llm import corpus

METRIC_COLUMNS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
WHITESPACE_CHARS = "  \n\t\r\0\x1c\x85\xa0\N{EM SPACE}\N{LINE SEPARATOR}\N{IDEOGRAPHIC SPACE}\N{ZERO WIDTH NO-BREAK SPACE}"
TEXT_FRAGMENTS = [
    *WHITESPACE_CHARS,
    *"'sa1.é語の😀",
    SPACE_MARKER,
    "the",
    "<s>",
    "<|endoftext|>",
    "<0x41>",
]


class ReferenceAligner:
    """Reference implementation that tokenizes each unsegmented text with both libraries and aligns it byte by byte."""

    def __init__(self):
        tokenizer_dir = Path(os.environ["TOKENIZER_DIR"])
        self.a = Tokenizer.from_file(str(tokenizer_dir / DEFAULT_A_FILE))
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=str(tokenizer_dir / DEFAULT_B_FILE))
        ranks = map(
            bytes.split,
            (tokenizer_dir / DEFAULT_A_FILE)
            .with_suffix(".tiktoken")
            .read_bytes()
            .splitlines(),
        )
        self.a_bytes = {int(rank): b64decode(token) for token, rank in ranks}

    def b_bytes(self, token: int) -> bytes:
        piece = self.b.id_to_piece(token)
        return (
            bytes([int(piece[1:-1], 16)])
            if self.b.is_byte(token)
            else piece.replace(SPACE_MARKER, " ").encode()
        )

    def align(
        self, text: str | None
    ) -> tuple[list[tuple[list, list]], list[tuple[int, int]]]:
        """Return the aligned token groups and the links (ID pairs of tokens whose byte ranges overlap)."""
        a_ids = self.a.encode(f" {text}", add_special_tokens=False).ids
        b_ids = self.b.encode(text or "")
        token_bytes = [self.a_bytes[token] for token in a_ids], list(
            map(self.b_bytes, b_ids)
        )
        if any(b"".join(tokens) != f" {text}".encode() for tokens in token_bytes):
            return [], []
        index_pairs = list(
            dict.fromkeys(
                zip(
                    *(
                        [n for n, token in enumerate(tokens) for _ in token]
                        for tokens in token_bytes
                    )
                )
            )
        )
        group_starts = [
            (i, j)
            for (prev_i, prev_j), (i, j) in itertools.pairwise([(-1, -1), *index_pairs])
            if prev_i != i and prev_j != j
        ]
        bounds = itertools.pairwise([*group_starts, (len(a_ids), len(b_ids))])
        return [
            (a_ids[prev_i:i], b_ids[prev_j:j]) for (prev_i, prev_j), (i, j) in bounds
        ], [(a_ids[i], b_ids[j]) for i, j in index_pairs]

    def rows(
        self, texts: list, train_texts: list | None = None
    ) -> tuple[list[tuple], Counter]:
        """Return each text's ``METRIC_COLUMNS`` and serialized groups, plus the link counts from ``train_texts``."""
        aligned = list(map(self.align, texts))
        train_alignments = (
            aligned if train_texts is None else map(self.align, train_texts)
        )
        counts = Counter(link for _, links in train_alignments for link in links)
        max_count_by_b_id = {b: n for (_, b), n in reversed(counts.most_common())}

        def build_row(groups: list, links: list) -> tuple:
            sizes = (
                sum(len(a) for a, _ in groups),
                sum(len(b) for _, b in groups),
                len(groups),
                len(links),
            )
            n_best = sum(
                counts[link] == max_count_by_b_id.get(link[1]) for link in links
            )
            serialized_groups = ";".join(
                "|".join(",".join(map(str, token_ids)) for token_ids in group)
                for group in groups
            )
            return (
                *sizes,
                n_best,
                sum(counts[link] for link in links),
                serialized_groups,
            )

        return list(itertools.starmap(build_row, aligned)), counts


@pytest.fixture(scope="module")
def whole():
    return ReferenceAligner()


@pytest.fixture(scope="module")
def pair():
    return TokenizerPair.load()


@pytest.fixture(scope="module")
def aligner(pair):
    return Aligner(pair)


def test_query_matches_reference_aligner(spark, corpus_dir, whole):
    table = corpus.read_table(corpus_dir)
    rows, _ = whole.rows(table["text"].to_pylist())
    expected = [
        (doc_id, *metrics, groups and hashlib.sha256(groups.encode()).hexdigest())
        for doc_id, (*metrics, groups) in zip(table["doc_id"].to_pylist(), rows)
    ]
    result_df = token_alignments(spark, corpus_dir)
    assert result_df.columns == ["doc_id", *METRIC_COLUMNS, "groups_sha256"]
    assert sorted(map(tuple, result_df.collect())) == sorted(expected)


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.lists(
            st.sampled_from(TEXT_FRAGMENTS) | st.characters(codec="utf-8"), max_size=12
        ).map("".join),
        max_size=6,
    )
)
def test_segmentation_preserves_tokens(aligner, whole, texts):
    block = aligner.align(pa.array(texts, pa.string()))
    assert block.joined(block.segments["groups"], ";").to_pylist() == [
        row[-1] for row in whole.rows(texts)[0]
    ]


def test_rank_based_encoding_matches_reference_for_all_supported_characters(
    aligner, whole
):
    texts = [f"a{c}s {c}{c}'s 1{c}0 .{c}.  {c} \n{c}" for c in map(chr, range(0x500))]
    block = aligner.align(pa.array(texts))
    assert aligner.pair.n_ranked == 50_256
    assert block.joined(block.segments["groups"], ";").to_pylist() == [
        row[-1] for row in whole.rows(texts)[0]
    ]


def test_segment_cache_eviction_does_not_change_alignment(pair, whole, monkeypatch):
    monkeypatch.setattr(token_alignment, "MEMO_BYTES", 9_000)
    small_cache_aligner = Aligner(pair)
    for text in map(corpus.prose, [0, 1, 2, 0, 3, 1]):
        block = small_cache_aligner.align(pa.array([text]))
        assert (
            block.joined(block.segments["groups"], ";")[0].as_py()
            == whole.rows([text])[0][0][-1]
        )


@given(st.sets(st.integers(0, 2**62)), st.integers(0, 3_000))
def test_hash_is_minimal_perfect_and_detects_unknown_keys(sparse_keys, n_dense):
    keys = np.array(sorted(sparse_keys | set(range(0, 2 * n_dense, 2))), np.int64)
    index = PerfectHash.of(keys)
    assert sorted(index.slots(keys)) == list(range(len(keys)))
    assert (index.slots(np.setdiff1d(np.arange(7_000), keys)) == NOT_FOUND).all()
    assert 64 * len(index.words) <= 4 * len(keys) + 1_000


def test_sharded_tree_aggregation_matches_reference_for_seen_and_unseen_texts(
    spark, pair, whole, monkeypatch
):
    monkeypatch.setattr(link_counts, "FAN_IN", 2)
    monkeypatch.setattr(link_counts, "SLICE_SLOTS", 50)
    monkeypatch.setattr(link_counts, "TALLY_ENTRIES", 1)
    train_texts = [*map(corpus.prose, range(12)), f"lossy {SPACE_MARKER} text"]
    texts = [*train_texts[:3], corpus.prose(0, language="bb"), "lossy text"]
    expected, counts = whole.rows(texts, train_texts)
    fitted = LinkCounts.fit(
        corpus.make_documents_df(spark, train_texts).repartition(5),
        pair,
        len(counts) // 3 + 1,
    )
    assert len(fitted.shards) == 3
    assert {
        (row.a_id, row.b_id): row.n_links for row in fitted.table().collect()
    } == counts
    assert [
        row[1:]
        for row in sorted(
            fitted.align(
                corpus.make_documents_df(spark, texts), keep=["doc_id"]
            ).collect()
        )
    ] == expected


def test_edge_case_rows_and_columns_pass_through_without_a_shuffle(spark, pair, whole):
    docs = corpus.make_edge_case_df(spark, "n_best", "groups", "pair", "unsettled")
    aligned = LinkCounts.fit(docs, pair).align(docs)
    assert aligned.columns == [
        "doc_id",
        "text",
        "pair",
        "unsettled",
        "a.b",
        *METRIC_COLUMNS,
        "groups",
    ]
    assert "Exchange" not in get_query_plan(aligned)
    rows = aligned.select("text", parse_groups(col("groups"))).collect()
    assert len(rows) == docs.count() and all(
        list(map(tuple, groups)) == whole.align(text)[0] for text, groups in rows
    )


@pytest.mark.parametrize(
    "texts", [[], [None, "", SPACE_MARKER]], ids=["no_rows", "no_tokens"]
)
def test_corpus_without_links_returns_zero_metrics(spark, tmp_path, texts):
    result_df = token_alignments(
        spark, corpus.write_tables(tmp_path, documents=corpus.documents(texts))
    )
    assert [row[1:] for row in result_df.collect()] == [(0, 0, 0, 0, 0, 0, "")] * len(
        texts
    )


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        TokenizerPair.load(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )
