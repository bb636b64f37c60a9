"""Equal-frequency feature binning. Bins are fitted once, and every boosting round reuses the integer bin codes.

A hash-based sample yields several times more candidate edges than there are bins. An exact histogram of all training
rows over those candidates then determines the final edges. Neither step depends on how the rows are partitioned, and
the data that tasks exchange is bounded by the number of features times the number of bins.
"""

import hashlib
import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    shiftrightunsigned,
    struct,
    transform,
    when,
    xxhash64,
)

from scoreloom.functions.arrays import (
    byte_rows_to_matrix,
    matrix_to_byte_rows,
    to_lists,
    to_matrix,
)
from scoreloom.operators.array_sums import sum_over_partitions
from scoreloom.operators.categories import Categories, find_frequent_categories
from scoreloom.operators.design import (
    MAX_FEATURE_VALUE,
    MISSING_SENTINEL,
    Design,
    SideTable,
)
from scoreloom.operators.joins import repartition_by_user, lookup_join
from scoreloom.operators.partitioning import get_shuffle_partitions
from scoreloom.session import map_concurrently
from scoreloom.sources import files
from scoreloom.sources.stored import VersionedFolder

# Code 0 is reserved for missing values, so bin b is encoded as b + 1.
MISSING_CODE = 0
# Codes must fit in two bytes.
MAX_BINS = 32_000

CANDIDATES_PER_BIN = 4
SAMPLED_PER_CANDIDATE = 10
MIN_CANDIDATES = 512

# Converts a record batch to a matrix of bin codes with one row per feature.
CodeReader = Callable[[pa.RecordBatch], np.ndarray]

_SAVED_BINS_SCHEMA = pa.schema(
    {
        "place": pa.int32(),
        "feature_name": pa.string(),
        "edges": pa.list_(pa.float64()),
        "has_missing": pa.bool_(),
    }
)


@dataclass(frozen=True)
class Bins:
    """Per feature, the inclusive upper ``edges`` of all bins but the last, and whether training had missing values."""

    names: list[str]
    edges: list[np.ndarray]
    has_missing: list[bool]

    @classmethod
    def fit(cls, training: Design, n_bins: int) -> "Bins":
        """Fit at most ``n_bins`` non-empty bins per feature, covering all values including infinities.

        A value whose count exceeds the target bin size gets a single bin. The other values are split evenly across
        the remaining bins.
        """
        if not 2 <= n_bins <= MAX_BINS:
            raise ValueError(f"The number of bins must lie between 2 and {MAX_BINS}.")
        n_rows = training.rows.count()
        n_candidates = max(CANDIDATES_PER_BIN * n_bins, MIN_CANDIDATES)
        histograms = _compute_histograms(
            training, dict.fromkeys(training.names, n_rows), n_candidates
        )
        # Features that are mostly missing get too few sampled values, so resample them at a higher rate.
        undersampled = {
            name: hist.size
            for name, hist in histograms.items()
            if hist.n_sampled < min(hist.size, 3 * n_candidates)
        }
        histograms |= _compute_histograms(
            training.select(list(undersampled)), undersampled, n_candidates
        )
        cut_points = (
            np.maximum(
                merge_equal_frequency_bins(hist.bounds, hist.counts, n_bins)[0][:-1],
                -MAX_FEATURE_VALUE,
            )
            for hist in histograms.values()
        )
        edges = [np.unique(cuts[cuts < MAX_FEATURE_VALUE]) for cuts in cut_points]
        return cls(
            training.names, edges, [hist.size < n_rows for hist in histograms.values()]
        )

    @classmethod
    def at_thresholds(cls, thresholds: Iterable[tuple[str, float]]) -> "Bins":
        """Build the coarsest bins that resolve the given (feature, threshold) splits. Values <= threshold go left."""
        thresholds_by_feature = defaultdict(set)
        for name, threshold in thresholds:
            thresholds_by_feature[name].add(threshold)
        edges = [
            np.array(
                sorted(
                    edge
                    for edge in cuts
                    if -MAX_FEATURE_VALUE <= edge < MAX_FEATURE_VALUE
                ),
                float,
            )
            for cuts in thresholds_by_feature.values()
        ]
        return cls(list(thresholds_by_feature), edges, [True] * len(edges))

    def select(self, names: Sequence[str]) -> "Bins":
        indices = [self.names.index(name) for name in names]
        return Bins(
            *(
                [values[i] for i in indices]
                for values in (self.names, self.edges, self.has_missing)
            )
        )

    def highest_values(self) -> list[np.ndarray]:
        """Return each feature's upper bound per code, using finite sentinels for missing values and the last bin."""
        return [
            np.array([MISSING_SENTINEL, *edges, MAX_FEATURE_VALUE])
            for edges in self.edges
        ]

    def code(self, design: Design) -> DataFrame:
        """Add a ``codes`` array to the design's rows. Values outside the training range go to the first or last bin."""
        df, read_codes = self.code_in_tasks(design)

        def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.drop_columns("codes").append_column(
                    "codes", to_lists(read_codes(batch).T.astype(np.int16))
                )

        return df.mapInArrow(
            encode,
            f"{df.drop('codes').schema.toNullable().toDDL()}, codes array<smallint>",
        )

    def code_in_tasks(self, design: Design) -> tuple[DataFrame, CodeReader]:
        """Return the design's rows with partially encoded ``codes``, and a reader that completes them inside a task.

        User and title features are encoded once per key, then joined to the rows as one or two bytes per feature.
        """
        sides, row_design = design.select(self.names).by_side()
        index_by_name = {name: i for i, name in enumerate(self.names)}
        dtype = self._kind
        broadcast_edges = design.rows.sparkSession.sparkContext.broadcast(self.edges)
        row_feature_indices = [index_by_name[name] for name in row_design.names]
        side_feature_indices = {}
        partitioned = (
            repartition_by_user(design.rows, *(side.table for side in sides))
            if sides
            else design.rows
        )
        df = row_design.with_rows(partitioned).assemble()
        struct_fields = [col("features")]
        for side in sides:
            codes_col = f"{side.key}_codes"
            indices = side_feature_indices[codes_col] = [
                index_by_name[feature] for feature in side.layout
            ]
            side_codes = _encode_side_table(side, indices, broadcast_edges, dtype).toDF(
                side.key, codes_col
            )
            df = lookup_join(
                df, side_codes, side.key, null_safe=True, keys_from=partitioned
            )
            defaults = np.array(
                [
                    [0.0 if feature in side.zero_if_null else np.nan]
                    for feature in side.layout
                ]
            )
            default_codes = _encode_columns(
                defaults, [self.edges[i] for i in indices], dtype
            ).tobytes()
            struct_fields.append(
                coalesce(codes_col, lit(default_codes)).alias(codes_col)
            )

        def read_codes(batch: pa.RecordBatch) -> np.ndarray:
            batch = pa.RecordBatch.from_struct_array(batch["codes"])
            edges = broadcast_edges.value
            codes = np.empty((len(edges), len(batch)), dtype)
            codes[row_feature_indices] = _encode_columns(
                _to_feature_major_matrix(batch, len(row_feature_indices)),
                [edges[i] for i in row_feature_indices],
                dtype,
            )
            for column, feature_indices in side_feature_indices.items():
                codes[feature_indices] = byte_rows_to_matrix(
                    batch[column], len(feature_indices), dtype
                ).T
            return codes

        passthrough_cols = dict.fromkeys([*design.rows.columns, *design.categorical])
        return (
            df.select(*passthrough_cols, struct(*struct_fields).alias("codes")),
            read_codes,
        )

    @property
    def _kind(self) -> np.dtype:
        return np.min_scalar_type(max(map(len, self.edges), default=0) + 1)

    def digest(self) -> str:
        return hashlib.sha256(
            b"|".join(edges.tobytes() for edges in self.edges)
        ).hexdigest()

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the bins to Parquet, one row per feature."""
        columns = [
            list(range(len(self.names))),
            self.names,
            self.edges,
            self.has_missing,
        ]
        files.write_parquet(
            spark.createDataFrame(pa.table(columns, schema=_SAVED_BINS_SCHEMA)), path
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Bins":
        _, names, edges, has_missing = (
            spark.read.parquet(path).toArrow().sort_by("place").columns
        )
        return cls(
            names.to_pylist(),
            [feature_edges.values.to_numpy() for feature_edges in edges],
            has_missing.to_pylist(),
        )


@dataclass(frozen=True)
class CodedRows:
    """Binned input for boosting: ``rows`` with ``score``, ``codes`` and the columns listed in ``categories``.

    ``design`` is set when the rows are computed from a design rather than loaded from storage.
    """

    rows: DataFrame
    bins: Bins
    categories: Categories = field(default_factory=dict)
    design: Design | None = None

    @classmethod
    def fit(
        cls, design: Design, n_bins: int, is_training: Column | None = None
    ) -> "CodedRows":
        """Fit bins and categories on the ``is_training`` rows (default: all), then encode every row of ``design``."""
        training = (
            design
            if is_training is None
            else design.with_rows(design.rows.filter(is_training))
        )
        bins = Bins.fit(training, n_bins)
        categorical_df = (
            training.select([]).assemble() if design.categorical else training.rows
        )
        return cls(
            bins.code(design),
            bins,
            find_frequent_categories(categorical_df, design.categorical, n_bins),
            design,
        )

    def select(self, names: Sequence[str]) -> "CodedRows":
        """Encode a subset of the features of ``design``, reusing their fitted bins."""
        bins = self.bins.select(names)
        design = self.design.select(names)
        return CodedRows(bins.code(design), bins, self.categories, design)

    def for_tasks(self) -> tuple[DataFrame, CodeReader]:
        """Return the rows with ``codes`` in their cheapest representation, and a reader to use inside a task."""
        if self.design is not None:
            return self.bins.code_in_tasks(self.design)
        n_features = len(self.bins.names)
        return self.rows, lambda batch: to_matrix(batch["codes"], n_features).T

    def save(self, store: VersionedFolder, **metadata) -> None:
        def write(folder: str) -> None:
            self.bins.save(store.spark, f"{folder}/bins")
            files.write_parquet(self.rows, f"{folder}/rows", compact=True)

        store.add_version(write, categories=self.categories, **metadata)

    @classmethod
    def load(cls, store: VersionedFolder) -> "CodedRows":
        version = store.latest()
        folder = store.folder(version)
        categories = store.details(version)["categories"]
        return cls(
            store.spark.read.parquet(f"{folder}/rows"),
            Bins.load(store.spark, f"{folder}/bins"),
            categories,
        )


def codes_to_bin_indices(codes: Column) -> Column:
    """Convert an array of codes to zero-based bin indices, with null for missing values."""
    return transform(codes, lambda code: when(code != MISSING_CODE, code - 1))


def merge_equal_frequency_bins(
    values: np.ndarray, counts: np.ndarray, max_bins: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge ascending values into at most ``max_bins`` bins of similar count. Return their upper bounds and counts."""
    if len(values) <= max_bins:
        return values, counts
    # Find the target count per bin, given that each value exceeding it gets its own bin.
    top_counts = np.sort(counts)[::-1][:max_bins]
    target_count = np.min(
        (counts.sum() - np.cumsum(top_counts) + top_counts) / np.arange(max_bins, 0, -1)
    )
    weights = np.minimum(counts, target_count)
    bin_ids = (np.cumsum(weights) - weights / 2) // target_count
    last_indices = np.flatnonzero(np.diff(bin_ids, append=math.inf))
    return values[last_indices], np.diff(np.cumsum(counts)[last_indices], prepend=0)


class _Histogram(NamedTuple):
    """Histogram of one feature, as the inclusive upper bound and count of each bucket. No bucket is empty."""

    bounds: np.ndarray
    counts: np.ndarray
    n_sampled: int

    @property
    def size(self) -> int:
        return int(self.counts.sum())


def _compute_histograms(
    design: Design, max_counts: dict[str, int], n_candidates: int
) -> dict[str, _Histogram]:
    """Compute exact histograms over sampled candidate edges. Each feature has at most ``max_counts[name]`` values."""
    if not max_counts:
        return {}
    fractions = (
        SAMPLED_PER_CANDIDATE * n_candidates / np.maximum(list(max_counts.values()), 1)
    )
    sampled = _compute_sampled_histograms(design, fractions, n_candidates)
    return dict(
        zip(
            max_counts,
            (
                sampled
                if fractions.min() >= 1
                else _compute_exact_histograms(design, sampled)
            ),
        )
    )


def _compute_sampled_histograms(
    design: Design, fractions: np.ndarray, n_candidates: int
) -> list[_Histogram]:
    """Compute histograms with a sampling fraction per feature. Rows are sampled before features are assembled."""

    def sample_by_feature(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = _to_feature_major_matrix(batch, len(fractions))
            masks = ~np.isnan(columns) & (batch["draw"].to_numpy() < fractions[:, None])
            values = [column[mask].tobytes() for column, mask in zip(columns, masks)]
            yield pa.record_batch(
                {"feature": np.arange(len(fractions)), "values": values}
            )

    def build_histogram(group: pa.Table) -> pa.Table:
        # Adding 0.0 normalizes -0.0 to 0.0.
        values = (
            np.concatenate(
                [np.frombuffer(chunk.as_buffer()) for chunk in group["values"]]
            )
            + 0.0
        )
        bounds, counts = merge_equal_frequency_bins(
            *np.unique(values, return_counts=True), n_candidates
        )
        return pa.table(
            {
                "feature": group["feature"][:1],
                "bounds": [bounds.tobytes()],
                "counts": [counts.tobytes()],
            }
        )

    uniform_hash = shiftrightunsigned(xxhash64("row_id"), 11) / 2.0**53
    sample = design.with_rows(
        design.rows.filter(uniform_hash < float(fractions.max()))
    ).assemble()
    chunks = sample.select(uniform_hash.alias("draw"), "features").mapInArrow(
        sample_by_feature, "feature long, values binary"
    )
    histograms_df = chunks.groupBy("feature").applyInArrow(
        build_histogram, "feature long, bounds binary, counts binary"
    )
    histograms = [_Histogram(np.zeros(0), np.zeros(0, np.int64), 0)] * len(fractions)
    for feature, bounds, counts in histograms_df.collect():
        counts = np.frombuffer(counts, np.int64)
        histograms[feature] = _Histogram(
            np.frombuffer(bounds), counts, int(counts.sum())
        )
    return histograms


def _compute_exact_histograms(
    design: Design, sampled: list[_Histogram]
) -> list[_Histogram]:
    histograms = dict(zip(design.names, sampled))

    def recount(feature_group: tuple[list[str], DataFrame]) -> dict[str, _Histogram]:
        names, weighted_df = feature_group
        return dict(
            zip(
                names,
                _compute_weighted_histograms(
                    weighted_df, [histograms[name] for name in names]
                ),
            )
        )

    for exact_histograms in map_concurrently(
        design.rows.sparkSession, recount, design.tallies()
    ):
        histograms |= exact_histograms
    return list(histograms.values())


def _compute_weighted_histograms(
    weighted_df: DataFrame, sampled: list[_Histogram]
) -> list[_Histogram]:
    bounds = [np.union1d(hist.bounds, [math.inf]) for hist in sampled]
    end_offsets = np.cumsum([len(edges) for edges in bounds])
    broadcast_bounds = weighted_df.sparkSession.sparkContext.broadcast(bounds)

    def count_per_bucket(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        totals = np.zeros(end_offsets[-1])
        for batch in batches:
            weights = batch["weight"].to_numpy().astype(float)
            for column, edges, end in zip(
                _to_feature_major_matrix(batch, len(end_offsets)),
                broadcast_bounds.value,
                end_offsets,
            ):
                # Missing values (NaN) sort after the last bound, so the slice drops them.
                totals[end - len(edges) : end] += np.bincount(
                    edges.searchsorted(column), weights, len(edges)
                )[: len(edges)]
        return totals

    totals = sum_over_partitions(
        weighted_df,
        count_per_bucket,
        end_offsets[-1],
        get_shuffle_partitions(weighted_df.sparkSession),
    )
    broadcast_bounds.destroy()
    counts = np.split(totals.astype(np.int64), end_offsets[:-1])
    return [
        _Histogram(edges[n > 0], n[n > 0], hist.n_sampled)
        for edges, n, hist in zip(bounds, counts, sampled)
    ]


def _to_feature_major_matrix(batch: pa.RecordBatch, n_features: int) -> np.ndarray:
    """Return ``features`` as a matrix with one row per feature and NaN for missing values."""
    return np.ascontiguousarray(to_matrix(batch["features"], n_features).T)


def _encode_columns(
    columns: np.ndarray, edges: Sequence[np.ndarray], dtype: np.dtype
) -> np.ndarray:
    codes = np.empty(columns.shape, dtype)
    for i, feature_edges in enumerate(edges):
        codes[i] = feature_edges.searchsorted(columns[i]) + 1
    codes[np.isnan(columns)] = MISSING_CODE
    return codes


def _encode_side_table(
    side: SideTable, indices: Sequence[int], broadcast_edges: Broadcast, dtype: np.dtype
) -> DataFrame:
    """Return a side table's join key and packed codes. ``indices`` locates its features in ``broadcast_edges``."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = [broadcast_edges.value[i] for i in indices]
        for batch in batches:
            codes = _encode_columns(
                _to_feature_major_matrix(batch, len(edges)), edges, dtype
            )
            yield batch.drop_columns("features").append_column(
                "codes", matrix_to_byte_rows(codes.T)
            )

    features_df = side.features(side.table, side.key)
    return features_df.mapInArrow(
        encode,
        f"{features_df.drop('features').schema.toNullable().toDDL()}, codes binary",
    )
