"""Align two tokenizations of the same texts by byte offset.

Tokenizer A is a byte-level BPE from the ``tokenizers`` library, and B is a SentencePiece BPE. Both encode the text with
a leading space and treat special token strings as plain text. Token boundaries shared by both split a text into
*groups*, and each pair of an A token and a B token with overlapping bytes forms a *link*.

Neither tokenizer merges a non-whitespace character with the following space. Texts are therefore split into segments
at those positions, and each task caches its results so that repeated segments are tokenized and aligned only once.
"""

import json
import os
import re
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, count
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding
from tokenizers import Tokenizer

from scoreloom.llm.blocks import (
    get_bytes_and_offsets,
    to_list_array,
    sizes_to_offsets,
    pack_lists,
    run_start_mask,
)

DEFAULT_A_FILE = "byte_bpe_50k.json"
DEFAULT_B_FILE = "piece_bpe_32k.model"
SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"

# Once a task's cache of aligned segments exceeds this size, all but the current block's segments are evicted.
MEMO_BYTES = 48 << 20
# Segments are concatenated into runs of about this size before tokenization.
RUN_BYTES = 512

# The pre-tokenization regex that byte-level tokenizers apply before BPE merges.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Texts that tiktoken and tokenizers are guaranteed to split identically: short, in scripts stable across Unicode versions.
_PLAIN_TEXT_PATTERN = re.compile(r"[\x20-\u04ff\t\n\r]{1,4096}")


@dataclass(frozen=True)
class TokenizerPair:
    """The file contents of both tokenizers, and the bytes of each token in their vocabularies.

    If A's token ids equal its merge ranks, ``tiktoken`` needs only the first ``n_ranked`` tokens to produce the same
    ids four times as fast.
    """

    a_file: str
    b_file: bytes
    a_bytes: pa.BinaryArray
    b_bytes: pa.BinaryArray
    n_ranked: int

    @classmethod
    def load(
        cls, a_path: str | None = None, b_path: str | None = None
    ) -> "TokenizerPair":
        """Load both files, by default from ``$TOKENIZER_DIR``. Executors receive the contents and need no local copy."""
        a_file = Path(
            a_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_A_FILE)
        ).read_text("utf-8")
        b_file = Path(
            b_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_B_FILE)
        ).read_bytes()
        return cls(
            a_file,
            b_file,
            _load_byte_level_tokens(a_file),
            _load_sentencepiece_tokens(b_file),
            _count_ranked_tokens(a_file),
        )

    def pair_keys(self, a_ids, b_ids):
        """Encode each pair of token ids as one integer key. Keys with the same B id are contiguous."""
        return b_ids * len(self.a_bytes) + a_ids


def _load_byte_level_tokens(tokenizer_json: str) -> pa.BinaryArray:
    pre_tokenizer = json.loads(tokenizer_json)["pre_tokenizer"] or {}
    if pre_tokenizer.get("type") != "ByteLevel" or not pre_tokenizer.get(
        "use_regex", True
    ):
        raise ValueError(
            "Tokenizer A must be byte-level, and split texts by the usual pattern."
        )
    # Byte-level vocabularies map printable bytes to themselves and the rest to code points starting at U+0100.
    printable_bytes = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    fallback_code_points = count(0x100)
    byte_decoder = {
        byte if byte in printable_bytes else next(fallback_code_points): byte
        for byte in range(256)
    }
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokens = (
        tokenizer.id_to_token(token_id)
        for token_id in range(tokenizer.get_vocab_size())
    )
    return pa.array(
        [
            token.translate(byte_decoder).encode("latin-1", "replace")
            for token in tokens
        ],
        pa.binary(),
    )


def _count_ranked_tokens(tokenizer_json: str) -> int:
    """Return the number of byte and merge tokens, or 0 if the tokenizer is not compatible with ``tiktoken``.

    Each merge must encode to a single token whose id is its rank, with no normalizer or non-special added tokens.
    """
    tokenizer = Tokenizer.from_str(tokenizer_json)
    merges = json.loads(tokenizer_json)["model"]["merges"]
    encoded_merges = (
        tokenizer.model.tokenize("".join(merge).replace(" ", "")) for merge in merges
    )
    ids_match_ranks = all(
        [token.id for token in tokens] == [rank]
        for rank, tokens in enumerate(encoded_merges, 256)
    )
    has_non_special_added_tokens = not all(
        token.special for token in tokenizer.get_added_tokens_decoder().values()
    )
    return (
        256 + len(merges)
        if ids_match_ranks
        and not has_non_special_added_tokens
        and tokenizer.normalizer is None
        else 0
    )


def _load_sentencepiece_tokens(model_proto: bytes) -> pa.BinaryArray:
    model = SentencePieceProcessor(model_proto=model_proto)
    pieces = model.id_to_piece(list(range(len(model))))
    if any(re.search(f"[^{SPACE_MARKER}]{SPACE_MARKER}", piece) for piece in pieces):
        raise ValueError("Tokenizer B must have no piece that reaches across words.")
    token_bytes = (
        (
            bytes.fromhex(piece[3:-1])
            if model.is_byte(piece_id)
            else piece.replace(SPACE_MARKER, " ").encode()
        )
        for piece_id, piece in enumerate(pieces)
    )
    return pa.array(token_bytes, pa.binary())


class AlignedBlock(NamedTuple):
    """Dictionary-encoded texts: each is a list of ``occurrences``, which index into the distinct ``segments``.

    A text without tokens has an empty list. ``segments`` has the columns ``n_a``, ``n_b``, ``n_groups``, ``groups``
    (serialized as a string) and ``links`` (pair keys).
    """

    segments: pa.RecordBatch
    occurrences: np.ndarray
    offsets: np.ndarray

    def sums(self, segment_values) -> np.ndarray:
        """Sum the per-segment values for each text."""
        return np.diff(
            sizes_to_offsets(np.asarray(segment_values)[self.occurrences])[self.offsets]
        )

    def joined(self, segment_values: pa.Array, separator: str | bytes) -> pa.Array:
        """Concatenate the per-segment strings for each text."""
        return pc.binary_join(
            to_list_array(segment_values.take(self.occurrences), self.offsets),
            separator,
        )

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened pair keys of all links and the per-segment offsets into them."""
        links = self.segments["links"]
        return links.flatten().to_numpy(), sizes_to_offsets(
            pc.list_value_length(links).to_numpy()
        )


class Aligner:
    """Per-task aligner that holds both tokenizers and a cache of aligned segments."""

    def __init__(self, pair: TokenizerPair):
        self.pair = pair
        self._known: pa.RecordBatch | None = None

    @cached_property
    def _a(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.pair.a_file)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = True
        return tokenizer

    @cached_property
    def _a_by_ranks(self) -> Encoding:
        ranks = dict(zip(self.pair.a_bytes.to_pylist(), range(self.pair.n_ranked)))
        return Encoding(
            "a", pat_str=_PRETOKENIZE_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )

    def _a_ids(self, text: str) -> list[int]:
        if self.pair.n_ranked and _PLAIN_TEXT_PATTERN.fullmatch(text):
            return self._a_by_ranks.encode_ordinary(text)
        return self._a.encode(text, add_special_tokens=False).ids

    @cached_property
    def _b(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.pair.b_file)

    def align(self, texts: pa.StringArray) -> AlignedBlock:
        """Align a block of texts. Empty texts and texts that fail to round-trip in either tokenizer get no tokens."""
        raw_segments, offsets = _split_segments(texts)
        encoded = raw_segments.dictionary_encode()
        segments = self._recall(encoded.dictionary)
        occurrences = encoded.indices.to_numpy()
        is_lossless = (
            AlignedBlock(segments, occurrences, offsets).sums(
                segments["n_a"].to_numpy() == 0
            )
            == 0
        )
        sizes = np.diff(offsets)
        return AlignedBlock(
            segments,
            occurrences[np.repeat(is_lossless, sizes)],
            sizes_to_offsets(sizes * is_lossless),
        )

    def _recall(self, segments: pa.BinaryArray) -> pa.RecordBatch:
        cache = self._aligned(segments[:0]) if self._known is None else self._known
        indices = (
            pc.index_in(segments, cache["segment"]).fill_null(-1).to_numpy().copy()
        )
        is_cache_miss = indices < 0
        indices[is_cache_miss] = len(cache) + np.arange(is_cache_miss.sum())
        cache = pa.concat_batches(
            [cache, self._aligned(segments.filter(is_cache_miss))]
        )
        alignments = cache.take(indices)
        self._known = cache if cache.nbytes <= MEMO_BYTES else alignments
        return alignments

    def _aligned(self, segments: pa.BinaryArray) -> pa.RecordBatch:
        """Tokenize the segments and align them as one concatenated text, in which lossy segments have zero length."""
        a_ids, b_ids, is_lossless = self._tokenized(segments)
        segment_offsets = sizes_to_offsets(
            pc.binary_length(segments).to_numpy() * is_lossless
        )
        a_ends = np.cumsum(pc.binary_length(self.pair.a_bytes).to_numpy()[a_ids])
        b_ends = np.cumsum(pc.binary_length(self.pair.b_bytes).to_numpy()[b_ids])

        # Between consecutive token boundaries from either tokenizer, exactly one A token overlaps one B token.
        ends = np.sort(np.concatenate([a_ends, b_ends]), kind="stable")
        is_first = run_start_mask(ends)
        link_ends = ends[is_first]
        group_ends = ends[~is_first]
        links = self.pair.pair_keys(
            a_ids[a_ends.searchsorted(link_ends)], b_ids[b_ends.searchsorted(link_ends)]
        )

        def split_at(
            values: pa.Array, value_ends: np.ndarray, boundaries: np.ndarray
        ) -> pa.ListArray:
            return to_list_array(values, value_ends.searchsorted(boundaries, "right"))

        id_strings = (
            pc.binary_join(
                split_at(
                    pa.array(ids).cast(pa.string()),
                    token_ends,
                    np.append(0, group_ends),
                ),
                ",",
            )
            for ids, token_ends in ((a_ids, a_ends), (b_ids, b_ends))
        )
        groups = pc.binary_join(
            split_at(
                pc.binary_join_element_wise(*id_strings, "|"),
                group_ends,
                segment_offsets,
            ),
            ";",
        )
        counts = (
            np.diff(end_offsets.searchsorted(segment_offsets, "right"))
            for end_offsets in (a_ends, b_ends, group_ends)
        )
        columns = [
            segments,
            *(n.astype(np.int32) for n in counts),
            groups,
            split_at(pa.array(links), link_ends, segment_offsets),
        ]
        return pa.record_batch(
            columns, ["segment", "n_a", "n_b", "n_groups", "groups", "links"]
        )

    def _tokenized(
        self, segments: pa.BinaryArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the flattened A ids and B ids of all lossless segments, and a mask of those segments."""
        data, offsets = get_bytes_and_offsets(segments)
        is_run_start = run_start_mask(
            offsets[:-1] // RUN_BYTES
        ) | ~_follows_non_whitespace(data, offsets[:-1])
        while True:
            run_offsets = np.append(np.flatnonzero(is_run_start), len(segments))
            runs = pack_lists(data, offsets[run_offsets])
            texts = [run.decode(errors="replace") for run in runs.to_pylist()]
            a_ids = _to_id_list_array([self._a_ids(text) for text in texts])
            b_ids = _to_id_list_array([self._b.encode(text[1:]) for text in texts])
            is_lossless_run = pc.and_(
                _tokens_match_bytes(a_ids, self.pair.a_bytes, runs),
                _tokens_match_bytes(b_ids, self.pair.b_bytes, runs),
            )
            is_lossless_segment = np.repeat(
                is_lossless_run.to_numpy(zero_copy_only=False), np.diff(run_offsets)
            )
            if (is_lossless_segment | is_run_start).all():
                return (
                    *(
                        ids.filter(is_lossless_run).flatten().to_numpy()
                        for ids in (a_ids, b_ids)
                    ),
                    is_lossless_segment,
                )
            is_run_start |= ~is_lossless_segment


def _to_id_list_array(lists: list[list[int]]) -> pa.ListArray:
    return to_list_array(
        np.fromiter(chain.from_iterable(lists), np.int64),
        sizes_to_offsets(list(map(len, lists))),
    )


def _tokens_match_bytes(
    ids: pa.ListArray, token_bytes: pa.BinaryArray, expected: pa.BinaryArray
) -> pa.BooleanArray:
    """Check whether each list of token ids decodes to the expected bytes."""
    return pc.equal(
        pc.binary_join(to_list_array(token_bytes.take(ids.values), ids.offsets), b""),
        expected,
    )


def _split_segments(texts: pa.StringArray) -> tuple[pa.BinaryArray, np.ndarray]:
    """Prefix each non-empty text with a space and split it, returning the segments and the per-text offsets.

    Every segment starts with a space and has at least one more byte, because B would drop a lone space.
    """
    prefixed = pc.if_else(
        pc.equal(texts, ""), texts, pc.binary_join_element_wise("", texts, " ")
    )
    data, offsets = get_bytes_and_offsets(prefixed)
    is_boundary = np.append(data == ord(" "), False)
    is_boundary[offsets - 1] = False
    space_positions = np.flatnonzero(is_boundary)
    is_boundary[space_positions] = _follows_non_whitespace(data, space_positions)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return pack_lists(data, boundaries), boundaries.searchsorted(offsets)


def _follows_non_whitespace(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Check whether the character before each position is guaranteed not to be whitespace.

    In UTF-8, non-ASCII whitespace is either two bytes starting with C2 or three bytes starting with E1 to E3.
    """
    last, second_last, third_last = (
        data.take(positions - lag, mode="clip") for lag in (1, 2, 3)
    )
    return (
        (last > 0x20)
        & (second_last != 0xC2)
        & ((third_last < 0xE1) | (third_last > 0xE3))
    )
