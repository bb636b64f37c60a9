"""Score whole texts with a neural language model that is trained on the corpus itself.

A text is tokenized into words, with A-Z lower-cased, followed by an end-of-text token. There is no fixed embedding
vocabulary. Every word, regardless of frequency, is hashed to a class by its last two bytes and to a symbol within that
class by its first two, and the log-bilinear model learns embeddings for both. A symbol's probability is split among its
words in proportion to their add-one smoothed counts. The model is therefore normalized over all known words, plus one
unknown word per class, for any vocabulary size. Words are identified by 64-bit keys.
"""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    inline,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    rint,
    xxhash64,
    zeroifnull,
)

from scoreloom.llm.blocks import (
    TextBlock,
    get_bytes_and_offsets,
    to_list_array,
    map_text_blocks,
    pack_lists,
)
from scoreloom.llm.log_bilinear import (
    END_SYMBOL,
    LogBilinear,
    NormalizedModel,
    get_context_symbols,
)
from scoreloom.operators.joins import lookup_join
from scoreloom.operators.partitioning import get_shuffle_partitions
from scoreloom.sources.workspace import materialize, materialized

END_KEY = END_SYMBOL
# Sums across tasks use fixed-point arithmetic, so that summation order cannot change the last digits of a result.
_LOG_PROB_SCALE = 2.0**36
# Maximum number of bytes a task receives when the per-shard models are averaged.
_AVERAGING_CHUNK_BYTES = 8 << 20


@dataclass(frozen=True)
class LanguageModelSettings:
    """Model and training hyperparameters.

    Words are hashed into ``n_classes`` classes of ``n_members`` symbols each. The cost of scoring a token is roughly
    proportional to the sum of the two.

    Training runs for ``n_passes`` epochs, regardless of corpus size. Each epoch splits the texts into ``n_waves``
    rounds of shards with at most about ``shard_tokens`` tokens each. The shards of a round are trained in parallel,
    starting from the previous round's averaged model. The counts of up to ``n_broadcast`` frequent words are sent to
    every task and the rest are joined. This cutoff does not affect scores.
    """

    n_classes: int = 256
    n_members: int = 64
    dimensions: int = 16
    n_broadcast: int = 1 << 18
    shard_tokens: int = 1 << 20
    n_passes: int = 1
    n_waves: int = 4
    learning_rate: float = 0.15
    seed: int = 0

    def __post_init__(self):
        if (
            self.n_symbols.bit_count() != 1
            or self.n_members < 4
            or self.n_classes > 1 << 16
            or self.dimensions % 2
        ):
            raise ValueError(
                "Classes (up to 65,536) and members (from 4) must be powers of two, and dimensions even."
            )

    @property
    def n_symbols(self) -> int:
        return self.n_classes * self.n_members


def compute_token_keys(
    texts: pa.StringArray, settings: LanguageModelSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token keys of all texts and the per-text offsets. The low bits of a key encode its symbol.

    Two members are reserved: member 0 for each class's unknown words, and member 1 for end-of-text (in class 0).
    """
    block = TextBlock(pc.ascii_lower(texts))
    starts, ends = block.word_spans
    suffix = (
        block.data[np.maximum(ends - 2, starts)].astype(np.int32) * 53
        + block.data[ends - 1]
    )
    prefix = (
        block.data[starts].astype(np.int32) * 53
        + block.data[np.minimum(starts + 1, ends - 1)]
    )
    symbols = (
        (suffix & settings.n_classes - 1) * settings.n_members
        + 2
        + prefix % (settings.n_members - 2)
    )
    keys = block.word_hashes.view(np.int64) & -settings.n_symbols | symbols
    return np.insert(
        keys, block.word_offsets[1:], END_KEY
    ), block.word_offsets + np.arange(block.size + 1)


@dataclass
class FrequentTokens:
    keys: np.ndarray
    counts: np.ndarray

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.keys)

    def counts_of(self, keys: np.ndarray) -> np.ndarray:
        """Return the count for each key, or 0 if it is not a frequent token."""
        return np.append(self.counts, 0)[self._index.get_indexer(keys)]


@dataclass(frozen=True)
class LanguageModel:
    counts: DataFrame
    n_tokens: int
    n_distinct: int
    frequent: FrequentTokens
    symbol_mass: np.ndarray
    network: NormalizedModel
    settings: LanguageModelSettings

    @classmethod
    def fit(
        cls, docs: DataFrame, settings: LanguageModelSettings = LanguageModelSettings()
    ) -> "LanguageModel":
        """Count and train on every token in the ``text`` column. The result is independent of input partitioning.

        Null texts are treated as empty and duplicate rows are counted each time. Empty input gives a uniform
        distribution over classes.
        """

        def tokenize(texts: pa.StringArray) -> list:
            return [to_list_array(*compute_token_keys(texts, settings))]

        keys_df = map_text_blocks(docs, tokenize, "keys array<long>", keep=[])
        counts = materialize(
            keys_df.select(explode("keys").alias("key"))
            .groupBy("key")
            .agg(count("*").alias("n"))
        )
        totals = (
            counts.groupBy(pmod("key", lit(settings.n_symbols)))
            .agg(F.sum("n"), count("*"))
            .toArrow()
        )
        symbols, n_tokens, n_distinct = (column.to_numpy() for column in totals.columns)
        mass = np.zeros((settings.n_classes, settings.n_members))
        mass.flat[symbols], mass[:, 0] = n_tokens + n_distinct, 1

        frequent = FrequentTokens(*_select_most_frequent(counts, settings.n_broadcast))
        network = _train(
            docs, mass / mass.sum(), int(n_tokens.sum()), settings
        ).normalized(mass / mass.sum())
        return cls(
            counts,
            int(n_tokens.sum()),
            int(n_distinct.sum()),
            frequent,
            mass.ravel(),
            network,
            settings,
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known`` and the text's log10 probability under two models, per row.

        ``base_score`` comes from an add-one smoothed unigram model and ``score`` from the neural model. A null text is
        treated as empty and has only the end-of-text token. Duplicate rows and null ids each produce an output row.
        Other columns are ignored.
        """
        frequent = self.frequent
        network = self.network
        settings = self.settings
        log_mass = np.log(np.maximum(self.symbol_mass, 1))

        def compute_partial_scores(texts: pa.StringArray) -> list:
            """Score rare words as unknown, and emit the log-probability gain to add if the join matches them."""
            keys, offsets = compute_token_keys(texts, settings)
            counts = frequent.counts_of(keys)
            symbols = keys & settings.n_symbols - 1
            symbol_logp, unknown_logp = network.log_probabilities(
                *get_context_symbols(symbols), symbols
            )
            gains = (symbol_logp - log_mass[symbols] - unknown_logp).astype(np.float32)
            terms = (
                np.sign(counts),
                np.log10(counts + 1),
                unknown_logp + gains * (counts > 0),
            )
            sums = (np.add.reduceat(term, offsets[:-1]) for term in terms)
            rare_idx = np.flatnonzero(counts == 0)
            rare_tokens = pa.StructArray.from_arrays(
                [keys[rare_idx], gains[rare_idx]], ["key", "gain"]
            )
            return [
                np.diff(offsets),
                *sums,
                to_list_array(rare_tokens, np.searchsorted(rare_idx, offsets)),
            ]

        def exact_sum(term: Column) -> Column:
            return (
                F.sum(
                    rint(term * _LOG_PROB_SCALE).cast("long").cast("decimal(18, 0)")
                ).cast("double")
                / _LOG_PROB_SCALE
            )

        schema = "n_tokens long, n_known long, log_counts double, logs double, rare array<struct<key long, gain float>>"
        partial_df = map_text_blocks(
            docs, compute_partial_scores, schema, keep=["doc_id"], block_bytes=2 << 20
        )
        partial_df = materialize(
            partial_df.withColumn("row", monotonically_increasing_id())
        )
        rare_df = (
            lookup_join(
                partial_df.select("row", inline("rare")),
                self.counts,
                "key",
                "inner",
                salt_by="row",
            )
            .groupBy("row")
            .agg(
                count("*"),
                exact_sum(log10(col("n") + 1)),
                exact_sum(col("gain").cast("double")),
            )
            .toDF("row", "n_rare", "rare_counts", "rare_gains")
        )
        log_counts = col("log_counts") + zeroifnull("rare_counts")
        return (
            partial_df.drop("rare")
            .join(rare_df, "row", "left")
            .select(
                "doc_id",
                "n_tokens",
                (col("n_known") + zeroifnull("n_rare")).alias("n_known"),
                (
                    log_counts
                    - col("n_tokens") * math.log10(self.n_tokens + self.n_distinct + 1)
                ).alias("base_score"),
                (
                    log_counts + (col("logs") + zeroifnull("rare_gains")) / math.log(10)
                ).alias("score"),
            )
        )


def _select_most_frequent(
    counts: DataFrame, max_keys: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``max_keys`` keys and their counts, most frequent first. Ties are all included or all excluded."""
    min_count, running_total = None, 0
    for n, n_keys in counts.groupBy("n").count().orderBy(desc("n")).take(max_keys):
        running_total += n_keys
        min_count = n if running_total <= max_keys else min_count
    selected = (
        counts.where(col("n") >= min_count)
        .toArrow()
        .sort_by([("n", "descending"), ("key", "ascending")])
    )
    return selected["key"].to_numpy(), selected["n"].to_numpy()


def _train(
    docs: DataFrame, unigram: np.ndarray, n_tokens: int, settings: LanguageModelSettings
) -> LogBilinear:
    def encode(texts: pa.StringArray) -> list:
        keys, offsets = compute_token_keys(texts, settings)
        return [
            pack_lists(
                (keys & unigram.size - 1).astype(np.min_scalar_type(unigram.size - 1)),
                offsets,
            )
        ]

    model = LogBilinear.untrained(*unigram.shape, settings.dimensions, settings.seed)
    if not n_tokens:
        return model
    shards_per_round = math.ceil(n_tokens / settings.shard_tokens / settings.n_waves)
    n_tasks = min(shards_per_round, get_shuffle_partitions(docs.sparkSession))
    encoded = map_text_blocks(
        docs, encode, "symbols binary", keep=["doc_id"], block_bytes=1 << 18
    )
    with materialized(
        encoded.select(xxhash64("doc_id", "symbols").alias("place"), "symbols")
    ) as train_df:
        train_df = train_df.withColumn(
            "shard", pmod("place", lit(shards_per_round * settings.n_waves))
        )
        # A round waits for its slowest task, so assign shards round-robin. Hash partitioning would skew the load.
        train_df = train_df.withColumn(
            "turn", expr(f"int(shard div {settings.n_waves})")
        )
        for round_idx in range(settings.n_passes * settings.n_waves):
            shards = train_df.where(
                col("shard") % settings.n_waves == round_idx % settings.n_waves
            )
            lr, seed = settings.learning_rate / (1 + round_idx / settings.n_passes), [
                settings.seed,
                round_idx,
            ]
            model = _train_round(
                model,
                shards.repartitionById(n_tasks, "turn"),
                shards_per_round,
                unigram,
                lr,
                seed,
            )
    return model


def _train_round(
    model: LogBilinear,
    train_df: DataFrame,
    n_shards: int,
    unigram: np.ndarray,
    lr: float,
    seed: list[int],
) -> LogBilinear:
    """Train each shard from ``model`` in parallel and apply the mean parameter delta.

    Deltas are shuffled as float16, so their sums are exact in float64.
    """
    slice_size = max(1, _AVERAGING_CHUNK_BYTES // 2 // n_shards)
    schema = "first long, change binary"

    def train_shard(shard: pa.Table) -> pa.Table:
        packed, _ = get_bytes_and_offsets(
            shard.sort_by("place")["symbols"].combine_chunks().cast(pa.binary())
        )
        symbols = packed.view(np.min_scalar_type(unigram.size - 1))
        trained = model.trained(
            symbols, unigram, lr, [*seed, shard["shard"][0].as_py()]
        )
        delta = (trained.flat() - model.flat()).astype(np.float16)
        slice_starts = np.arange(0, len(delta), slice_size)
        return pa.table(
            {
                "first": slice_starts,
                "change": pack_lists(delta, np.append(slice_starts, len(delta))),
            }
        )

    def average(slices: pa.Table) -> pa.Table:
        total = sum(
            np.frombuffer(part.as_buffer(), np.float16).astype(np.float64)
            for part in slices["change"]
        )
        return pa.table(
            {
                "first": slices["first"][:1],
                "change": [(total / len(slices)).astype(np.float32).tobytes()],
            }
        )

    means = (
        train_df.groupBy("turn")
        .applyInArrow(train_shard, schema)
        .groupBy("first")
        .applyInArrow(average, schema)
    )
    mean_delta = np.frombuffer(
        b"".join(part for _, part in sorted(means.collect())), np.float32
    )
    return model.with_flat(model.flat() + mean_delta) if len(mean_delta) else model
