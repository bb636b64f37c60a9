"""Encode texts to the exact token ids of a published BPE vocabulary, and decode ids back to text.

Each text's ids are stored as one binary value of little-endian uint32s, the format that training data loaders
memory-map. Neither encoding nor decoding shuffles. Within a block, each distinct word is pre-tokenized once and each
distinct piece is encoded once, by ``bpe_prefixes``.
"""

import json
import os
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from tokenizers import Regex, normalizers, pre_tokenizers

from scoreloom.llm.blocks import (
    get_bytes_and_offsets,
    to_list_array,
    map_text_blocks,
    pack_lists,
)
from scoreloom.llm.bpe_prefixes import PrefixEncoder

DEFAULT_FILE = "word_bpe_49k.json"
BLOCK_BYTES = 6 << 20

# Byte-level vocabularies map these bytes to the same code points, and all other bytes to code points from U+0100 up.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
_NON_PRINTABLE_BYTES = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
_BYTE_ALPHABET = "".join(
    chr(byte if byte in _PRINTABLE_BYTES else 256 + _NON_PRINTABLE_BYTES.index(byte))
    for byte in range(256)
)
# Default pattern of the byte-level pre-tokenizer, used when the tokenizer file doesn't define one.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# ASCII and Latin letters are stable across Unicode versions, and none of them are combining characters.
_NON_LATIN_PATTERN = r"[^\x21-\x7e\x{a1}-\x{24f}]"
# This byte never occurs in valid UTF-8, so it distinguishes special tokens from ordinary text.
_SPECIAL_TOKEN_MARKER = b"\xff"


class Vocabulary(ABC):
    """A byte-level BPE vocabulary from a ``tokenizer.json``. Subclasses define pre-tokenization and decoding."""

    def __init__(self, config: dict, pattern: str):
        self.pattern, model = pattern, config["model"]
        token_to_id = model["vocab"]
        word_suffix = model.get("end_of_word_suffix") or ""
        self.inner_symbol = np.array(
            [token_to_id[char] for char in _BYTE_ALPHABET], np.int16
        )
        self.final_symbol = np.array(
            [token_to_id[char + word_suffix] for char in _BYTE_ALPHABET], np.int16
        )

        n_symbols = 512 if word_suffix else 256
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        if any(
            token_to_id[left + right] != token_id
            for token_id, (left, right) in enumerate(merges, n_symbols)
        ):
            raise ValueError(
                "Tokens must be numbered in the order of their merges, after the single symbols."
            )
        self.encoder = PrefixEncoder(
            n_symbols,
            [(token_to_id[left], token_to_id[right]) for left, right in merges],
        )
        self.special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        id_to_bytes = {
            token_id: self._spelling(text) for text, token_id in token_to_id.items()
        }
        id_to_bytes |= {
            token_id: text.encode() for text, token_id in self.special.items()
        }
        self.spellings = pa.array(
            [id_to_bytes.get(token_id) for token_id in range(max(id_to_bytes) + 1)],
            pa.binary(),
        )

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        """Encode each text to token ids. Special tokens in the text are recognized, but none are added."""
        words = self._words(texts)
        dict_encoded = words.values.dictionary_encode()
        pieces = self._split(dict_encoded.dictionary)
        word_ids = _concat_lists_by_group(
            self._encode_pieces(pieces.values), pieces.offsets
        )
        return _concat_lists_by_group(
            word_ids.take(dict_encoded.indices), words.offsets
        )

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """Decode each list of ids to text, including special tokens. Unknown ids are skipped."""
        flat_ids = ids.values.to_numpy()
        token_bytes = self.spellings.take(
            pa.array(flat_ids, mask=flat_ids >= len(self.spellings))
        )
        offsets = ids.offsets.to_numpy()
        if token_bytes.null_count:
            token_bytes, offsets = token_bytes.drop_null(), np.searchsorted(
                np.flatnonzero(token_bytes.is_valid()), offsets
            )
        return self._joined(to_list_array(token_bytes, offsets))

    @abstractmethod
    def _words(self, texts: pa.StringArray) -> pa.ListArray:
        """Split each text into words, at boundaries that no pre-tokenized piece can cross."""

    @abstractmethod
    def _split(self, words: pa.StringArray) -> pa.ListArray:
        """Normalize and pre-tokenize each word into pieces."""

    @abstractmethod
    def _spelling(self, token: str) -> bytes:
        """Return the bytes that a vocabulary token decodes to."""

    @abstractmethod
    def _joined(self, token_bytes: pa.ListArray) -> pa.StringArray:
        """Join each list of decoded tokens into a string."""

    @property
    def _special_patterns(self) -> list[str]:
        return [
            regex.escape(text) for text in sorted(self.special, key=len, reverse=True)
        ]

    def _split_any_script(
        self, words: pa.StringArray, normalize: Callable[[str], str]
    ) -> pa.ListArray:
        """Pre-tokenize with the tokenizers library, whose Unicode tables differ from Python's on recent characters."""
        pre_tokenizer = pre_tokenizers.Split(
            Regex(self.pattern), "removed", invert=True
        )
        special_regex = regex.compile(f"({'|'.join(self._special_patterns) or '(?!)'})")

        def pre_tokenize(part: str) -> list[bytes]:
            if part in self.special:
                return [_SPECIAL_TOKEN_MARKER + part.encode()]
            return [
                piece.encode()
                for piece, _ in pre_tokenizer.pre_tokenize_str(normalize(part))
            ]

        pieces = [
            [
                piece
                for part in special_regex.split(word)
                for piece in pre_tokenize(part)
            ]
            for word in words.to_pylist()
        ]
        return pa.array(pieces, pa.list_(pa.binary()))

    def _encode_pieces(self, pieces: pa.BinaryArray) -> pa.ListArray:
        distinct = pieces.unique().sort()
        data, offsets = get_bytes_and_offsets(distinct)
        symbols = self.inner_symbol[data]
        symbols[offsets[1:] - 1] = self.final_symbol[data[offsets[1:] - 1]]
        encoded = to_list_array(*self.encoder.encode(symbols, offsets))
        special_pieces = pa.array(
            [_SPECIAL_TOKEN_MARKER + text.encode() for text in self.special],
            pa.binary(),
        )
        special_ids = pa.array(
            [[token_id] for token_id in self.special.values()], encoded.type
        )
        return pa.concat_arrays([special_ids, encoded]).take(
            pc.index_in(pieces, pa.concat_arrays([special_pieces, distinct]))
        )


class WordVocabulary(Vocabulary):
    """Applies NFC, lowercases, drops whitespace and marks word ends. Decoding joins the token strings with spaces."""

    def _words(self, texts: pa.StringArray) -> pa.ListArray:
        return pc.ascii_split_whitespace(texts)

    def _split(self, words: pa.StringArray) -> pa.ListArray:
        use_fallback = np.asarray(
            pc.match_substring_regex(
                words, "|".join([_NON_LATIN_PATTERN, *self._special_patterns])
            )
        )
        normalize = normalizers.Sequence(
            [normalizers.NFC(), normalizers.Lowercase()]
        ).normalize_str
        parts = [
            self._split_latin(words.filter(~use_fallback)),
            self._split_any_script(words.filter(use_fallback), normalize),
        ]
        return pa.concat_arrays(parts).take(
            np.argsort(np.argsort(use_fallback, kind="stable"), kind="stable")
        )

    def _split_latin(self, words: pa.StringArray) -> pa.ListArray:
        joined, _ = get_bytes_and_offsets(pc.binary_join_element_wise(words, "", " "))
        matches = pa.array(
            regex.findall(f" |{self.pattern}", joined.tobytes().decode().lower()),
            pa.string(),
        )
        is_separator = np.asarray(pc.equal(matches, " "))
        offsets = np.append(0, np.flatnonzero(is_separator) - np.arange(len(words)))
        return to_list_array(matches.filter(~is_separator).cast(pa.binary()), offsets)

    def _spelling(self, token: str) -> bytes:
        return token.encode()

    def _joined(self, token_bytes: pa.ListArray) -> pa.StringArray:
        return pc.binary_join(token_bytes, b" ").cast(pa.string())


class LosslessVocabulary(Vocabulary):
    """Preserves every byte, so texts round-trip. A character cut off by truncating the ids decodes to U+FFFD."""

    def _words(self, texts: pa.StringArray) -> pa.ListArray:
        """Split before each space that follows a visible ASCII character, since it always starts a new piece."""
        data, offsets = get_bytes_and_offsets(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (data[1:] == 0x20) & (data[:-1] > 0x20) & (data[:-1] < 0x7F)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return to_list_array(
            pack_lists(data, boundaries).cast(pa.string()),
            np.searchsorted(boundaries, offsets),
        )

    def _split(self, words: pa.StringArray) -> pa.ListArray:
        return self._split_any_script(words, str)

    def _spelling(self, token: str) -> bytes:
        return bytes(map(_BYTE_ALPHABET.index, token))

    def _joined(self, token_bytes: pa.ListArray) -> pa.StringArray:
        texts = pc.binary_join(token_bytes, b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())


def _concat_lists_by_group(
    lists: pa.ListArray, group_offsets: pa.Array
) -> pa.ListArray:
    return pa.ListArray.from_arrays(lists.offsets.take(group_offsets), lists.values)


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Read a tokenizer file on the submitting machine; by default ``word_bpe_49k.json`` in ``$TOKENIZER_DIR``."""
    return _parse_vocabulary(
        Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)).read_bytes()
    )


@lru_cache(maxsize=1)
def _parse_vocabulary(content: bytes) -> Vocabulary:
    config = json.loads(content)
    normalizer, pre_tokenizer, decoder = (
        config[key] or {} for key in ("normalizer", "pre_tokenizer", "decoder")
    )
    if config["model"].get("end_of_word_suffix"):
        steps = [
            *normalizer.get("normalizers", []),
            *pre_tokenizer.get("pretokenizers", []),
        ]
        if [step["type"] for step in steps] == [
            "NFC",
            "Replace",
            "Lowercase",
            "Split",
            "ByteLevel",
        ] and not decoder:
            return WordVocabulary(config, steps[3]["pattern"]["Regex"])
    elif (
        not normalizer
        and pre_tokenizer.get("type") == decoder.get("type") == "ByteLevel"
    ):
        if (
            pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
        ):
            return LosslessVocabulary(config, _BYTE_LEVEL_PATTERN)
    raise ValueError(
        "Expected byte-level BPE that keeps texts as they are, or lower-cases with an end-of-word suffix."
    )


def encode_texts(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    keep: Sequence[str] | None = None,
    with_decoded: bool = False,
) -> DataFrame:
    """Tokenize each full ``text``, adding ``n_tokens``, ``token_ids`` and optionally the round-tripped ``decoded``.

    A null or blank text has no tokens. Each input row, including duplicates, produces one output row. Columns in
    ``keep`` (default: all) are preserved, unless a new column has the same name.
    """

    def encode_block(texts: pa.StringArray) -> list:
        ids = vocabulary.encode(texts)
        offsets = ids.offsets.to_numpy()
        columns = [
            np.diff(offsets),
            pack_lists(ids.values.to_numpy().astype("<u4"), offsets),
        ]
        return [*columns, vocabulary.decode(ids)] if with_decoded else columns

    schema = "n_tokens long, token_ids binary" + (
        ", decoded string" if with_decoded else ""
    )
    return map_text_blocks(
        docs,
        encode_block,
        schema,
        keep=keep,
        block_bytes=BLOCK_BYTES,
        block_rows=1 << 16,
    )


def decode_ids(
    encoded_df: DataFrame, vocabulary: Vocabulary, *, keep: Sequence[str] | None = None
) -> DataFrame:
    """Decode each row's ``token_ids`` into a ``decoded`` column. Null or empty ids decode to an empty string."""

    def decode_block(packed_ids: pa.BinaryArray) -> list:
        data, offsets = get_bytes_and_offsets(packed_ids)
        return [vocabulary.decode(to_list_array(data.view("<u4"), offsets // 4))]

    return map_text_blocks(
        encoded_df, decode_block, "decoded string", inputs=["token_ids"], keep=keep
    )
