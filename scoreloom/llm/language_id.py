"""Language identification with a string kernel.

The kernel of two texts is the number of distinct byte n-grams (lengths one to four) they share, divided by the
geometric mean of their distinct n-gram counts. It is approximated with a few hundred landmark texts (the Nystrom
method), and a one-vs-rest ridge regression is fitted for each language.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import broadcast, col, row_number, xxhash64

from scoreloom.llm.blocks import get_bytes_and_offsets, map_text_blocks, pack_lists
from scoreloom.llm.samples import sample_labels, with_texts
from scoreloom.sources.workspace import materialized

UNDETERMINED = "und"
MAX_ORDER = 4
BUCKET_BITS = 15
N_BUCKETS = 1 << BUCKET_BITS
_BLOCK_LIMITS = {"block_bytes": 1 << 17, "block_rows": 64}
_LETTERS_ONLY_TABLE = np.array(
    [b if b > 127 or chr(b) in string.ascii_letters else 32 for b in range(256)],
    np.uint8,
)


@dataclass(frozen=True)
class LanguageSettings:
    """Training settings. At most ``max_rows`` labelled documents are sampled, roughly balanced across languages."""

    max_rows: int = 8_000
    n_landmarks: int = 256
    ridge: float = 1e-5


def ngram_presence(texts: pa.StringArray) -> np.ndarray:
    """Return the hashed n-gram presence matrix of the full texts, lowercased and with ASCII non-letters as spaces."""
    data, offsets = get_bytes_and_offsets(
        pc.binary_join_element_wise(
            " " * (MAX_ORDER - 1), pc.utf8_lower(texts), "  ", " "
        )
    )
    letters = _LETTERS_ONLY_TABLE.take(data)
    ngrams = np.ndarray(
        len(letters) - MAX_ORDER + 1, "<u4", letters, strides=(1,)
    ).copy()
    row_offsets = np.repeat(np.arange(len(texts)) * N_BUCKETS, np.diff(offsets))[
        : len(ngrams)
    ]
    presence = np.zeros(len(texts) * N_BUCKETS, bool)
    for order in range(1, MAX_ORDER + 1):
        hashes = (ngrams & np.uint32(256**order - 1)) * np.uint32(0x9E3779B1)
        presence[row_offsets + (hashes >> 32 - BUCKET_BITS)] = True
    return presence.reshape(-1, N_BUCKETS)


def _row_norms(presence: np.ndarray) -> np.ndarray:
    return np.sqrt([np.count_nonzero(row) for row in presence])


def compute_kernel(presence: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    """Compute the kernel between the rows of two presence matrices. ``landmarks`` must be bit-packed."""
    packed = np.packbits(presence, axis=1).view(np.uint64)
    landmarks = landmarks.view(np.uint64)
    shared_counts = np.array(
        [
            np.bitwise_count(landmarks & row).sum(axis=1, dtype=np.int32)
            for row in packed
        ]
    )
    return shared_counts / np.outer(
        _row_norms(presence), np.sqrt(np.bitwise_count(landmarks).sum(axis=1))
    )


@dataclass(frozen=True)
class LanguageIdentifier:
    """``weights`` is the landmark presence matrix times the dual coefficients, so scoring is one matrix product."""

    languages: tuple[str, ...]
    weights: np.ndarray

    @classmethod
    def fit(
        cls, docs_df: DataFrame, settings: LanguageSettings = LanguageSettings()
    ) -> "LanguageIdentifier":
        """Train on rows with a non-null ``doc_id`` and ``lang`` and at least one letter in ``text``."""
        sample_df = with_texts(
            sample_labels(docs_df, "lang", settings.max_rows, balanced=True), docs_df
        )
        with materialized(sample_df.filter(col("text").rlike(r"\p{L}"))) as sample_df:
            landmarks = _select_landmarks(sample_df, settings.n_landmarks)
            if not len(landmarks):
                return cls((UNDETERMINED,), np.zeros((N_BUCKETS, 1)))

            def compute_similarities(texts: pa.StringArray) -> list:
                kernel_matrix = compute_kernel(ngram_presence(texts), landmarks)
                return [
                    pack_lists(
                        kernel_matrix, np.arange(len(texts) + 1) * len(landmarks)
                    )
                ]

            table = map_text_blocks(
                sample_df,
                compute_similarities,
                "kernel binary",
                keep=["doc_id", "label"],
                **_BLOCK_LIMITS,
            ).toArrow()

        table = table.sort_by("doc_id")
        kernel_matrix = (
            get_bytes_and_offsets(table["kernel"].combine_chunks())[0]
            .view(np.float64)
            .reshape(len(table), -1)
        )
        languages, label_indices = np.unique(
            table["label"].cast(pa.string()).to_numpy(), return_inverse=True
        )
        presence = np.unpackbits(landmarks, axis=1).view(bool)
        penalty = settings.ridge * len(table) * compute_kernel(presence, landmarks)
        targets = np.column_stack(
            [
                kernel_matrix[label_indices == idx].sum(axis=0)
                for idx in range(len(languages))
            ]
        )
        dual_coefs = (
            np.linalg.pinv(
                kernel_matrix.T @ kernel_matrix + penalty, rtol=1e-12, hermitian=True
            )
            @ targets
        )
        scaled_coefs = dual_coefs / _row_norms(presence)[:, None]
        return cls(
            tuple(languages),
            np.vstack([chunk.T @ scaled_coefs for chunk in np.hsplit(presence, 16)]),
        )

    def predict(
        self, docs_df: DataFrame, *, keep: Sequence[str] | None = None
    ) -> DataFrame:
        """Add ``lang_pred`` and ``score`` (the highest regression output, clipped to 0..1) from the full ``text``.

        The result is ``und`` with score 0 if the text is null or has no letters, or if the model had no training data.
        Ties go to the alphabetically first language. Returns one row per input row, without a shuffle. The columns in
        ``keep`` (default: all) are preserved unless overwritten.
        """
        # Quantize the weights to integers that sum exactly in float32, so scores don't depend on batching.
        scale = max(np.abs(self.weights).sum(axis=0).max(), 1e-9) / (2**24 - N_BUCKETS)
        weights = np.rint(self.weights / scale).astype(np.float32)
        labels = pa.array([*self.languages, UNDETERMINED])

        def predict_batch(texts: pa.StringArray) -> list:
            presence = ngram_presence(texts)
            scores = (presence.astype(np.float32) @ weights) * (
                scale / _row_norms(presence)
            )[:, None]
            has_letter = np.asarray(pc.match_substring_regex(texts, r"\pL"))
            predicted_idx = np.where(has_letter, scores.argmax(axis=1), len(labels) - 1)
            return [
                labels.take(predicted_idx),
                np.where(has_letter, np.clip(scores.max(axis=1), 0, 1), 0.0),
            ]

        return map_text_blocks(
            docs_df,
            predict_batch,
            "lang_pred string, score double",
            keep=keep,
            **_BLOCK_LIMITS,
        )


def _select_landmarks(sample_df: DataFrame, n_landmarks: int) -> np.ndarray:
    """Select landmark texts round-robin across languages and return their bit-packed n-gram presence matrix."""
    rank_in_label = row_number().over(
        Window.partitionBy("label").orderBy(xxhash64("doc_id"), "doc_id")
    )
    landmark_ids_df = (
        sample_df.select("doc_id", rank_in_label.alias("turn"))
        .orderBy("turn", "doc_id")
        .limit(n_landmarks)
    )

    def pack_presence(texts: pa.StringArray) -> list:
        return [
            pack_lists(
                np.packbits(ngram_presence(texts), axis=1),
                np.arange(len(texts) + 1) * (N_BUCKETS // 8),
            )
        ]

    landmarks_df = sample_df.join(broadcast(landmark_ids_df), "doc_id", "left_semi")
    table = (
        map_text_blocks(
            landmarks_df, pack_presence, "bits binary", keep=["doc_id"], **_BLOCK_LIMITS
        )
        .toArrow()
        .sort_by("doc_id")
    )
    return (
        get_bytes_and_offsets(table["bits"].combine_chunks())[0]
        .reshape(-1, N_BUCKETS // 8)
        .copy()
    )
