"""Exact k-means on integer vectors that uses distance bounds to skip vectors whose assignment cannot have changed.

Each vector stores a lower bound on its distance to all centroids other than its own. When centroids move, the triangle
inequality would lower that bound by the largest drift. Enclosing each cluster in a sphere gives a tighter update: a
centroid moving past or away from the sphere approaches its points by less than that (Rysavy and Hamerly, 2016).

Vectors are never shuffled. Each round is materialized to shared storage, and tasks exchange only per-cluster sums.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    concat,
    count,
    count_if,
    lit,
    posexplode,
    sha2,
)

from scoreloom.functions.arrays import to_lists, to_matrix
from scoreloom.llm.blocks import get_bytes_and_offsets, pack_lists
from scoreloom.sources.workspace import Scratch

logger = logging.getLogger(__name__)

# Number of nested bounding spheres per cluster, so that one outlier doesn't loosen the bounds of all its vectors.
N_SPHERES = 8
# Centroids are sent to every task; this limit keeps them within 64 MB.
MAX_CENTROID_VALUES = 8_000_000
# Relative safety margin applied to the bounds, well above their floating-point error.
_BOUND_EPSILON = 1e-6


@dataclass(frozen=True)
class ClusteringSettings:
    """K-means settings. Each component x is quantized to ``floor(scale * x)``.

    Initial centroids are selected by a hash of ``seed`` and the vector id.
    """

    n_clusters: int = 16
    n_rounds: int = 3
    dimensions: int = 64
    scale: float = 64.0
    seed: int = 1

    def __post_init__(self):
        if min(self.n_clusters, self.dimensions) < 1 or self.n_rounds < 0:
            raise ValueError(
                "n_clusters and dimensions must be positive, and n_rounds must not be negative."
            )
        if self.n_clusters * self.dimensions > MAX_CENTROID_VALUES:
            raise ValueError(
                f"The centroids may have at most {MAX_CENTROID_VALUES} components in all."
            )

    @property
    def largest_component(self) -> int:
        """The largest component magnitude for which every squared distance fits in an int64."""
        return math.isqrt((2**63 - 1) // (4 * self.dimensions))


@dataclass(frozen=True)
class Clustering:
    """The result of a k-means run.

    ``assignments`` has ``vec_id``, ``cluster`` and the squared ``distance`` to that row of ``centroids``. ``sizes`` and
    ``inertias`` are per cluster. ``n_scanned`` is the number of vectors compared with all centroids in each assignment
    step.
    """

    assignments: DataFrame
    centroids: np.ndarray
    sizes: list[int]
    inertias: list[int]
    n_scanned: list[int]


def cluster_vectors(
    embeddings: DataFrame, settings: ClusteringSettings = ClusteringSettings()
) -> Clustering:
    """Cluster rows of ``vec_id`` and ``embedding``, producing exactly the same result as Lloyd's algorithm.

    Each vector is assigned to its nearest centroid, with ties going to the lowest index. Each centroid is updated to
    the floor of its vectors' mean, or left unchanged if its cluster is empty. A final assignment follows the last round.

    Vectors that are null, have the wrong length, or contain a null or non-finite component are dropped. A vector large
    enough to overflow the distances fails the job. Duplicate rows count separately, rows with a null id are selected
    last as initial centroids, and other columns are ignored. There are never more clusters than vectors, so an empty
    input yields no clusters.
    """
    scratch = Scratch()
    points_df = scratch.replace(_quantize_embeddings(embeddings, settings))
    centroids = _init_centroids(points_df, settings)
    max_drift = np.zeros((len(centroids), N_SPHERES))
    n_scanned = []
    radii = np.zeros(len(centroids))
    for iteration in range(settings.n_rounds + 1):
        points_df = scratch.replace(
            _assign_clusters(points_df, centroids, radii, max_drift)
        )
        stats = _aggregate_cluster_stats(points_df, *centroids.shape)
        n_scanned.append(stats.n_scanned)
        logger.info(
            "Assignment %d scanned %d of %d vectors.",
            iteration,
            stats.n_scanned,
            stats.sizes.sum(),
        )
        is_nonempty = stats.sizes[:, None] > 0
        new_centroids = np.where(
            is_nonempty, stats.sums // np.maximum(stats.sizes, 1)[:, None], centroids
        )
        if iteration == settings.n_rounds or np.array_equal(new_centroids, centroids):
            break
        radii = stats.radii
        max_drift = compute_max_centroid_drift(centroids, new_centroids, radii)
        centroids = new_centroids
    assignments = points_df.select("vec_id", "cluster", "distance")
    return Clustering(
        assignments, centroids, stats.sizes.tolist(), stats.inertias, n_scanned
    )


def compute_max_centroid_drift(
    old_centroids: np.ndarray, new_centroids: np.ndarray, radii: np.ndarray
) -> np.ndarray:
    """Bound, per cluster and nested sphere, how much closer any other centroid has moved to a point in the sphere.

    The worst-case point lies in the plane spanned by the sphere's center and the centroid's path. The distance to a
    point decreases by at most the drift times the cosine of the point's angle to that path. This holds for the angle at
    the start of the path and, for points ahead of the centroid, also for the wider angle at its midpoint.
    """
    old_centroids, shifts = old_centroids.astype(np.float64), (
        new_centroids - old_centroids
    ).astype(np.float64)
    drifts = np.linalg.norm(shifts, axis=1)
    directions = shifts / np.where(drifts > 0, drifts, 1)[:, None]
    max_drift = np.zeros((len(old_centroids), N_SPHERES))
    for cluster, center in enumerate(old_centroids):
        sphere_radii = (
            radii[cluster]
            * (1 + _BOUND_EPSILON)
            * np.arange(1, N_SPHERES + 1)[:, None]
            / N_SPHERES
        )
        start_cos = _max_cosine(center - old_centroids, directions, sphere_radii)
        midpoint_cos = _max_cosine(
            center - old_centroids - shifts / 2, directions, sphere_radii
        )
        reductions = drifts * (
            np.minimum(start_cos, np.maximum(midpoint_cos, 0)) + _BOUND_EPSILON
        )
        max_drift[cluster] = np.delete(reductions, cluster, axis=1).max(
            axis=1, initial=-drifts.max()
        )
    return max_drift


def _max_cosine(
    to_center: np.ndarray, directions: np.ndarray, sphere_radii: np.ndarray
) -> np.ndarray:
    """Return the maximum cosine between each direction and any point in each sphere.

    This is the cosine of the angle to the nearer tangent, or 1 if the direction intersects the sphere.
    """
    parallel = np.einsum("ij,ij->i", to_center, directions)
    perpendicular = np.linalg.norm(to_center - parallel[:, None] * directions, axis=1)
    distance = np.hypot(parallel, perpendicular)
    half_angle = np.arcsin(
        np.minimum(sphere_radii / np.where(distance > 0, distance, 1), 1)
    )
    return np.where(
        distance > sphere_radii,
        np.cos(np.maximum(np.arctan2(perpendicular, parallel) - half_angle, 0)),
        1.0,
    )


def _quantize_embeddings(
    embeddings: DataFrame, settings: ClusteringSettings
) -> DataFrame:
    """Quantize valid vectors to packed integers, initialized to cluster 0 with a bound that forces a full scan."""

    def quantize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = to_matrix(batch["embedding"], settings.dimensions)
            is_valid = np.isfinite(values).all(axis=1)
            points = np.floor(settings.scale * values[is_valid])
            if np.abs(points).max(initial=0) > settings.largest_component:
                raise ValueError(
                    f"A component exceeds {settings.largest_component} once scaled; lower the scale."
                )
            packed = pack_lists(
                points.astype(np.int32).ravel(),
                np.arange(len(points) + 1) * settings.dimensions,
            )
            yield pa.record_batch(
                {"vec_id": batch["vec_id"].filter(is_valid), "point": packed}
            )

    vectors_df = embeddings.select("vec_id", col("embedding").cast("array<double>"))
    vectors_df = vectors_df.filter(F.size("embedding") == settings.dimensions)
    points_df = vectors_df.mapInArrow(
        quantize, f"vec_id {vectors_df.dtypes[0][1]}, point binary"
    )
    return points_df.selectExpr(
        "*", "0 AS cluster", "0L AS distance", "0D AS bound", "false AS scanned"
    )


def _unpack_points(packed: pa.BinaryArray, dimensions: int) -> np.ndarray:
    return (
        get_bytes_and_offsets(packed.cast(pa.binary()))[0]
        .view(np.int32)
        .reshape(-1, dimensions)
        .astype(np.int64)
    )


def _init_centroids(points_df: DataFrame, settings: ClusteringSettings) -> np.ndarray:
    sort_key = sha2(
        concat(lit(f"{settings.seed}:"), col("vec_id").cast("string")), 256
    ).alias("draw")
    sample = (
        points_df.select(sort_key, "point")
        .orderBy(asc_nulls_last("draw"), "point")
        .take(settings.n_clusters)
    )
    return _unpack_points(
        pa.array([row.point for row in sample], pa.binary()), settings.dimensions
    )


def _assign_clusters(
    points_df: DataFrame,
    centroids: np.ndarray,
    radii: np.ndarray,
    max_drift: np.ndarray,
) -> DataFrame:
    """Lower each vector's bound by its sphere's maximum drift, and rescan those whose nearest centroid may differ."""

    def assign_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        points = _unpack_points(batch["point"], centroids.shape[1])
        cluster = batch["cluster"].to_numpy().copy()
        relative_radius = np.sqrt(batch["distance"].to_numpy()) / np.maximum(
            radii[cluster], 1
        )
        sphere_idx = np.minimum(relative_radius * N_SPHERES, N_SPHERES - 1).astype(
            np.intp
        )
        bound = batch["bound"].to_numpy() - max_drift[cluster, sphere_idx]
        distance = np.square(points - centroids[cluster]).sum(axis=1)
        needs_scan = np.sqrt(distance) >= bound
        cluster[needs_scan], distance[needs_scan], bound[needs_scan] = (
            _find_nearest_centroids(points[needs_scan], centroids)
        )
        return pa.record_batch(
            [*batch.columns[:2], cluster, distance, bound, needs_scan],
            batch.schema.names,
        )

    def assign_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk_size = MAX_CENTROID_VALUES // max(len(centroids), 1)
        return (
            assign_batch(batch[i : i + chunk_size])
            for batch in batches
            for i in range(0, len(batch), chunk_size)
        )

    return points_df.mapInArrow(assign_partition, points_df.schema)


def _find_nearest_centroids(
    points: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each point's nearest centroid, its squared distance, and a lower bound on the second-nearest distance."""
    point_sq_norms = np.square(points).sum(axis=1)
    centroid_sq_norms = np.square(centroids).sum(axis=1)
    # Matrix multiplication is much faster in float64, and exact while the products stay below 2^53.
    dtype = (
        np.float64
        if max(point_sq_norms.max(initial=0), centroid_sq_norms.max()) < 2**53
        else np.int64
    )
    dot_products = (points.astype(dtype) @ centroids.T.astype(dtype)).astype(np.int64)
    distances = point_sq_norms[:, None] - 2 * dot_products + centroid_sq_norms
    nearest_idx = np.arange(len(points)), distances.argmin(axis=1)
    min_distances = distances[nearest_idx]
    distances[nearest_idx] = np.iinfo(np.int64).max
    return (
        nearest_idx[1],
        min_distances,
        np.sqrt(distances.min(axis=1)) * (1 - _BOUND_EPSILON),
    )


class _ClusterStats(NamedTuple):
    sizes: np.ndarray
    sums: np.ndarray
    radii: np.ndarray
    inertias: list[int]
    n_scanned: int


def _aggregate_cluster_stats(
    points_df: DataFrame, n_clusters: int, dimensions: int
) -> _ClusterStats:
    """Compute exact per-cluster statistics. Each task pre-aggregates its vectors, so large clusters cause no skew."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sums = np.zeros((n_clusters, dimensions), np.int64)
        for batch in batches:
            np.add.at(
                partial_sums,
                batch["cluster"].to_numpy(),
                _unpack_points(batch["point"], dimensions),
            )
        nonzero_clusters = np.flatnonzero(partial_sums.any(axis=1))
        yield pa.record_batch(
            {
                "cluster": nonzero_clusters,
                "sums": to_lists(partial_sums[nonzero_clusters]),
            }
        )

    partials_df = points_df.select("cluster", "point").mapInArrow(
        sum_partition, "cluster long, sums array<long>"
    )
    sums_table = (
        partials_df.select("cluster", posexplode("sums"))
        .groupBy("cluster", "pos")
        .sum("col")
        .toArrow()
    )
    sums = np.zeros((n_clusters, dimensions), np.int64)
    sums[sums_table[0].to_numpy(), sums_table[1].to_numpy()] = sums_table[2].to_numpy()

    inertia = F.sum(col("distance").cast("decimal(28, 0)"))
    stats_df = points_df.groupBy("cluster").agg(
        count("*"), F.max("distance"), inertia, count_if("scanned")
    )
    sizes = np.zeros(n_clusters, np.int64)
    radii = np.zeros(n_clusters)
    inertias = [0] * n_clusters
    n_scanned = 0
    for cluster, size, max_distance, total_distance, scan_count in stats_df.collect():
        sizes[cluster], radii[cluster], inertias[cluster] = (
            size,
            math.sqrt(max_distance),
            int(total_distance),
        )
        n_scanned += scan_count
    return _ClusterStats(sizes, sums, radii, inertias, n_scanned)
