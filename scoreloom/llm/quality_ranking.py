"""Learn a document quality score from pairwise preferences using the Bradley-Terry model."""

import logging
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    count,
    exp,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    row_number,
    sequence,
    transform,
    xxhash64,
)

from scoreloom.llm.blocks import (
    TextBlock,
    get_bytes_and_offsets,
    map_text_blocks,
    offsets_to_parent_indices,
    pack_lists,
)
from scoreloom.llm.samples import sample_labels, with_texts
from scoreloom.llm.text_statistics import (
    MEAN_COLUMNS,
    RATIO_COLUMNS,
    byte_counts,
    compute_statistics,
)
from scoreloom.sources.workspace import materialize

logger = logging.getLogger(__name__)

N_STATISTICS = len(RATIO_COLUMNS) + len(MEAN_COLUMNS) + 1
N_WORD_BUCKETS = 1_024
N_FEATURES = N_STATISTICS + 256 + N_WORD_BUCKETS
PASS_THRESHOLD = 0.7
N_QUANTILES = 1_000
# Bin width and limit of the strength histogram. Values beyond the limit are clipped to the outermost bins.
_BIN_WIDTH, _STRENGTH_LIMIT = 1 / 256, 64.0


@dataclass(frozen=True)
class RankingSettings:
    """Settings for sampling preference pairs and training the ranker.

    At most ``max_documents`` labelled documents are used, and each positive is paired with ``n_partners`` negatives.
    Gradient descent stops once the loss is provably within ``tolerance`` of its minimum, or with a warning after
    ``max_steps``.
    """

    max_documents: int = 8_000
    n_partners: int = 8
    penalty: float = 3e-4
    tolerance: float = 1e-5
    max_steps: int = 5_000


def extract_text_features(texts: pa.StringArray) -> np.ndarray:
    """Return one row per text: its statistics, then the square roots of its byte and hashed-word frequencies."""
    block = TextBlock(texts)
    histogram = byte_counts(block)
    statistics = compute_statistics(block, histogram)
    flat_indices = offsets_to_parent_indices(block.word_offsets) * N_WORD_BUCKETS + (
        block.word_hashes & N_WORD_BUCKETS - 1
    ).view(np.int64)
    word_counts = np.bincount(
        flat_indices, minlength=block.size * N_WORD_BUCKETS
    ).reshape(block.size, -1)
    columns = [
        *(np.sqrt(statistics[name]) for name in RATIO_COLUMNS),
        *(np.log1p(statistics[name]) / 8 for name in (*MEAN_COLUMNS, "n_words")),
        *(
            np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))
            for counts in (histogram, word_counts)
        ),
    ]
    return np.column_stack(columns).astype(np.float32)


def build_preference_pairs(
    labels: DataFrame, settings: RankingSettings = RankingSettings()
) -> DataFrame:
    """Build (``winner_id``, ``loser_id``) pairs from a bounded sample of ``labels`` whose ``quality`` is 1 or 0."""
    valid_labels = labels.filter(col("quality").isin(0, 1))
    sample = sample_labels(
        valid_labels, "quality", settings.max_documents, balanced=True
    )
    row_index = (
        row_number().over(
            Window.partitionBy("label").orderBy(xxhash64("doc_id"), "doc_id")
        )
        - 1
    )
    indexed = materialize(sample.withColumn("seat", row_index))
    losers = indexed.filter("label = 0").select(col("doc_id").alias("loser_id"), "seat")
    pair_indices = sequence(
        col("seat") * settings.n_partners, (col("seat") + 1) * settings.n_partners - 1
    )
    n_losers = max(losers.count(), 1)
    loser_index = explode(
        array_distinct(transform(pair_indices, lambda index: index % n_losers))
    )
    winners = indexed.filter("label = 1").select(
        col("doc_id").alias("winner_id"), loser_index.alias("seat")
    )
    return winners.join(broadcast(losers), "seat").drop("seat")


@dataclass(frozen=True)
class QualityRanker:
    """A Bradley-Terry ranker in which a document's strength is a linear function of its features.

    One document is preferred over another with probability sigmoid(difference in strength).
    """

    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        preferences: DataFrame,
        settings: RankingSettings = RankingSettings(),
    ) -> "QualityRanker":
        """Fit the ranker on ``preferences``.

        Pairs with a null or unknown id are ignored, and duplicate pairs count each time. With no pairs, all texts get
        the same strength. Raises ``ValueError`` if there are more than ``max_documents`` distinct ids or more than
        ``max_documents * n_partners`` pairs.
        """
        max_pairs = settings.max_documents * settings.n_partners
        table = (
            preferences.select("winner_id", "loser_id")
            .dropna()
            .limit(max_pairs + 1)
            .toArrow()
        )
        pairs = np.column_stack([column.to_numpy() for column in table.columns])
        unique_ids = np.unique(pairs)
        if len(pairs) > max_pairs or len(unique_ids) > settings.max_documents:
            raise ValueError(
                f"At most {max_pairs} preferences among {settings.max_documents} documents can be fitted."
            )

        def pack_features(texts: pa.StringArray) -> list:
            return [
                pack_lists(
                    extract_text_features(texts).astype(np.float16),
                    np.arange(len(texts) + 1) * N_FEATURES,
                )
            ]

        texts = with_texts(
            docs.sparkSession.createDataFrame(pa.table({"doc_id": unique_ids})), docs
        )
        rows = map_text_blocks(
            texts, pack_features, "features binary", keep=["doc_id"], block_rows=256
        ).toArrow()
        rows = rows.sort_by("doc_id")
        ids, (packed, _) = rows["doc_id"].to_numpy(), get_bytes_and_offsets(
            rows["features"].combine_chunks()
        )
        pairs = np.searchsorted(ids, pairs[np.isin(pairs, ids).all(axis=1)])
        features = packed.view(np.float16).reshape(-1, N_FEATURES).astype(np.float32)
        return cls(fit_strengths(features, pairs[np.lexsort(pairs.T)], settings))

    def strengths(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and ``strength``, based only on its full ``text``. Null is treated as empty."""

        def score_block(texts: pa.StringArray) -> list:
            return [(extract_text_features(texts) * self.weights).sum(axis=1)]

        return map_text_blocks(
            docs,
            score_block,
            "strength double",
            keep=["doc_id"],
            block_bytes=1 << 18,
            block_rows=256,
        )


def fit_strengths(
    features: np.ndarray, pairs: np.ndarray, settings: RankingSettings
) -> np.ndarray:
    """Minimize L2-regularized logistic loss on (winner, loser) feature differences by accelerated gradient descent."""
    winners, losers = pairs.T

    def compute_margins(weights: np.ndarray) -> np.ndarray:
        strengths = features @ weights.astype(features.dtype)
        return strengths[winners] - strengths[losers]

    def average_differences(pair_weights: np.ndarray) -> np.ndarray:
        row_weights = np.bincount(winners, pair_weights, len(features)) - np.bincount(
            losers, pair_weights, len(features)
        )
        return row_weights.astype(features.dtype) @ features / max(len(pairs), 1)

    eigenvector = np.random.default_rng(0).normal(size=features.shape[1])
    for _ in range(20):
        eigenvector = average_differences(
            compute_margins(eigenvector / max(np.linalg.norm(eigenvector), 1e-12))
        )
    lipschitz_constant = 1.1 * np.linalg.norm(eigenvector) / 4 + settings.penalty

    weights = lookahead = np.zeros(features.shape[1])
    for step in range(settings.max_steps):
        gradient = settings.penalty * lookahead - average_differences(
            0.5 - 0.5 * np.tanh(compute_margins(lookahead) / 2)
        )
        weights, prev_weights = lookahead - gradient / lipschitz_constant, weights
        if gradient @ gradient <= 2 * settings.penalty * settings.tolerance:
            return weights
        lookahead = weights + step / (step + 3) * (weights - prev_weights)
    logger.warning(
        "The ranking was still improving after its %d steps.", settings.max_steps
    )
    return weights


def threshold_by_quantile(
    strengths: DataFrame, quantile: float | None = None, labels: DataFrame | None = None
) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1), ``predicted`` (1 if score >= 0.7), ``strength`` and ``quantile``.

    The threshold is a quantile of all strengths, estimated from a fixed-size histogram. If ``quantile`` is not given,
    it is the multiple of 0.001 that misclassifies the fewest ``labels``, or 0 if there are none. The score is the
    sigmoid of the strength, shifted so that the threshold maps to 0.7. Equal strengths always get the same prediction,
    and ties at the quantile pass.
    """
    strengths = materialize(strengths.select("doc_id", "strength"))
    clipped = greatest(least("strength", lit(_STRENGTH_LIMIT)), lit(-_STRENGTH_LIMIT))
    binned = strengths.filter("strength IS NOT NULL").select(
        "doc_id", floor(clipped / _BIN_WIDTH).alias("bin")
    )
    bins, bin_counts = np.array(
        sorted(binned.groupBy("bin").count().collect()) or [(0, 1)]
    ).T

    # Each threshold is the bin edge midway between the last failing bin and the first passing bin.
    quantiles = (
        np.arange(N_QUANTILES) / N_QUANTILES
        if quantile is None
        else np.array([quantile])
    )
    first_passing = np.searchsorted(
        np.cumsum(bin_counts), quantiles * bin_counts.sum() + 1e-6, side="right"
    )
    padded_bins = np.concatenate([[bins[0] - 2], bins, [bins[-1] + 2]])
    thresholds = (padded_bins[first_passing] + 1 + padded_bins[first_passing + 1]) // 2

    errors = np.zeros(len(quantiles))
    if labels is not None:
        # Pre-aggregate both sides so that an id heavily duplicated in both tables does not cause a join explosion.
        label_counts = (
            labels.filter(col("quality").isin(0, 1))
            .groupBy("doc_id", "quality")
            .agg(count("*").alias("n"))
        )
        joined = binned.groupBy("doc_id", "bin").count().join(label_counts, "doc_id")
        for bin_id, quality, n in (
            joined.groupBy("bin", "quality")
            .agg(expr("sum(double(n) * count)"))
            .collect()
        ):
            errors += n * ((bin_id >= thresholds) != quality)
    min_error_indices = np.flatnonzero(errors == errors.min())
    best_index = (
        min_error_indices[len(min_error_indices) // 2] if min_error_indices[0] else 0
    )

    log_odds = (
        col("strength")
        - float(thresholds[best_index] * _BIN_WIDTH)
        + math.log(PASS_THRESHOLD / (1 - PASS_THRESHOLD))
    )
    score = 1 / (1 + exp(-log_odds))
    predicted = (score >= PASS_THRESHOLD).cast("int")
    quantile_col = lit(float(quantiles[best_index])).alias("quantile")
    return strengths.select(
        "doc_id",
        score.alias("score"),
        predicted.alias("predicted"),
        "strength",
        quantile_col,
    )
