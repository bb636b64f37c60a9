import hashlib
import itertools
import json
import os
import sys
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from scoreloom.llm import bpe_prefixes
from scoreloom.llm.blocks import sizes_to_offsets
from scoreloom.llm.bpe import (
    DEFAULT_FILE,
    Vocabulary,
    decode_ids,
    encode_texts,
    load_vocabulary,
)
from scoreloom.llm.queries import token_round_trip
from tests.helpers import assert_same_rows, get_query_plan
from tests.llm import corpus

LOSSLESS_TOKENIZER_FILE = "byte_bpe_50k.json"


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module", params=[LOSSLESS_TOKENIZER_FILE, DEFAULT_FILE])
def both_tokenizers(request):
    return load_vocabulary(tokenizer_path(request.param)), Tokenizer.from_file(
        tokenizer_path(request.param)
    )


def assert_matches_reference_tokenizer(
    texts: list[str], vocabulary: Vocabulary, reference: Tokenizer
) -> None:
    expected = [
        encoding.ids
        for encoding in reference.encode_batch(texts, add_special_tokens=False)
    ]
    ids = vocabulary.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == expected
    assert vocabulary.decode(ids).to_pylist() == reference.decode_batch(
        expected, skip_special_tokens=False
    )


def test_digests_match_reference_tokenizer(spark, corpus_dir, library_tokenizer):
    expected = []
    for row in corpus.read_table(corpus_dir).to_pylist():
        ids = library_tokenizer.encode(row["text"] or "", add_special_tokens=False).ids
        parts = (
            np.array(ids, "<u4").tobytes(),
            library_tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                row["doc_id"],
                len(ids),
                *(hashlib.sha256(part).hexdigest() for part in parts),
            )
        )
    assert sorted(map(tuple, token_round_trip(spark, corpus_dir).collect())) == sorted(
        expected
    )


@settings(deadline=None, max_examples=60)
@given(st.lists(st.text() | st.text("ab'stİΣé1! \n<|>"), min_size=1, max_size=8))
def test_encoding_arbitrary_text_matches_reference(both_tokenizers, texts):
    assert_matches_reference_tokenizer(texts, *both_tokenizers)


def test_whitespace_splitting_around_words_and_special_tokens_matches_reference(
    both_tokenizers,
):
    parts = ["", " ", "\n", "\N{NO-BREAK SPACE}", "a", "'s", "é", "1", "<|endoftext|>"]
    assert_matches_reference_tokenizer(
        ["".join(combo) for combo in itertools.product(parts, repeat=4)],
        *both_tokenizers,
    )


def test_code_point_classification_matches_reference(both_tokenizers):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x20000),
        *range(0x20000, sys.maxunicode, 97),
    ]
    words = (f"a{chr(code_point)}B" for code_point in code_points)
    assert_matches_reference_tokenizer(
        [" ".join(line) for line in itertools.batched(words, 2_000)], *both_tokenizers
    )


def test_decoding_arbitrary_ids_matches_reference(both_tokenizers):
    vocabulary, reference = both_tokenizers
    ids = [
        list(batch)
        for batch in itertools.batched(range(reference.get_vocab_size() + 9), 3)
    ]
    assert vocabulary.decode(pa.array(ids)).to_pylist() == reference.decode_batch(
        ids, skip_special_tokens=False
    )


@pytest.mark.parametrize("lockstep", [0, 96], ids=["alone", "lockstep"])
def test_prefix_encoder_matches_pairwise_merging(monkeypatch, lockstep):
    monkeypatch.setattr(bpe_prefixes, "MAX_LOCKSTEP_SYMBOLS", lockstep)
    # The third merge is unreachable because the second consumes its middle token first.
    merges = [
        (0, 0),
        (1, 0),
        (1, 1),
        (0, 1),
        (5, 0),
        (2, 2),
        (3, 1),
        (2, 3),
        (7, 0),
        (4, 4),
    ]

    def apply_merges(tokens: list[int]) -> list[int]:
        while ranks := [
            (merges.index(pair), i)
            for i, pair in enumerate(zip(tokens, tokens[1:]))
            if pair in merges
        ]:
            rank, i = min(ranks)
            tokens[i : i + 2] = [rank + 2]
        return tokens

    words = sorted(
        word for size in range(1, 11) for word in itertools.product((0, 1), repeat=size)
    )
    encoder = bpe_prefixes.PrefixEncoder(2, merges)
    tokens, offsets = encoder.encode(
        np.concatenate(words), sizes_to_offsets([len(word) for word in words])
    )
    assert [part.tolist() for part in np.split(tokens, offsets[1:-1])] == [
        apply_merges(list(word)) for word in words
    ]


def test_inline_decoding_matches_decode_ids_and_preserves_other_columns(spark):
    docs = corpus.make_edge_case_df(spark, "N_TOKENS")
    vocabulary = load_vocabulary()
    round_trip_df = encode_texts(docs, vocabulary, with_decoded=True)
    assert round_trip_df.columns == [
        "doc_id",
        "text",
        "a.b",
        "n_tokens",
        "token_ids",
        "decoded",
    ]
    assert (
        "Exchange" not in get_query_plan(round_trip_df)
        and round_trip_df.count() == docs.count()
    )
    assert_same_rows(
        decode_ids(encode_texts(docs, vocabulary), vocabulary), round_trip_df
    )


def test_null_and_unknown_ids_decode_to_empty_string(spark):
    df = spark.createDataFrame(
        pa.table({"token_ids": [None, np.array([99_999, 320], "<u4").tobytes()]})
    )
    assert [row.decoded for row in decode_ids(df, load_vocabulary()).collect()] == [
        "",
        "a</w>",
    ]


def test_lossless_vocabulary_round_trips_all_texts(spark):
    vocabulary = load_vocabulary(tokenizer_path(LOSSLESS_TOKENIZER_FILE))
    rows = decode_ids(
        encode_texts(corpus.make_edge_case_df(spark), vocabulary), vocabulary
    ).collect()
    assert len(rows) > len(corpus.EDGE_CASE_TEXTS) and all(
        row.decoded == (row.text or "") for row in rows
    )


@pytest.mark.parametrize("name", [LOSSLESS_TOKENIZER_FILE, DEFAULT_FILE])
def test_rejects_unsupported_tokenizer(tmp_path, name):
    definition = json.loads(Path(tokenizer_path(name)).read_bytes()) | {
        "normalizer": {"type": "NFKC"}
    }
    (tmp_path / name).write_text(json.dumps(definition))
    with pytest.raises(ValueError, match="end-of-word"):
        load_vocabulary(str(tmp_path / name))
