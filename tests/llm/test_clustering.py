import hashlib
import math

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from scoreloom.llm.clustering import (
    N_SPHERES,
    ClusteringSettings,
    compute_max_centroid_drift,
    cluster_vectors,
)
from scoreloom.llm.queries import vector_clusters
from scoreloom.llm.queries_sql import VECTOR_CLUSTERS
from tests.helpers import assert_same_rows
from tests.llm import corpus


def make_embeddings_table(
    vectors: list, ids: list | None = None, **columns
) -> pa.Table:
    ids = pa.array(range(len(vectors)) if ids is None else ids, pa.int64())
    return pa.table(
        {
            "vec_id": ids,
            "embedding": pa.array(vectors, pa.list_(pa.float64())),
            **columns,
        }
    )


def reference_kmeans(
    points: list[list[int]], config: ClusteringSettings
) -> tuple[list, list]:
    """Run k-means in pure Python and return the centroids and each point's cluster and squared distance."""

    def find_nearest_centroid(point: list[int]) -> tuple[int, int]:
        distances = [
            sum((x - c) ** 2 for x, c in zip(point, centroid)) for centroid in centroids
        ]
        return distances.index(min(distances)), min(distances)

    order = sorted(
        range(len(points)),
        key=lambda i: hashlib.sha256(f"{config.seed}:{i}".encode()).hexdigest(),
    )
    centroids = [points[i] for i in order[: config.n_clusters]]
    for _ in range(config.n_rounds):
        clusters = [find_nearest_centroid(point)[0] for point in points]
        for cluster_id in set(clusters):
            members = [
                point
                for point, cluster in zip(points, clusters)
                if cluster == cluster_id
            ]
            centroids[cluster_id] = [
                sum(column) // len(members) for column in zip(*members)
            ]
    return centroids, list(map(find_nearest_centroid, points))


def assert_matches_reference_kmeans(
    spark, points: np.ndarray, config: ClusteringSettings
):
    result = cluster_vectors(
        spark.createDataFrame(make_embeddings_table(points.tolist())).repartition(3),
        config,
    )
    centroids, assignments = reference_kmeans(points.tolist(), config)
    assert result.centroids.tolist() == centroids
    assert [row[1:] for row in sorted(result.assignments.collect())] == assignments
    assert sum(result.inertias) == sum(distance for _, distance in assignments) and sum(
        result.sizes
    ) == len(points)
    return result


def test_clusters_match_sql(spark, given_dir):
    assert_same_rows(
        vector_clusters(spark, given_dir),
        corpus.run_sql(given_dir, VECTOR_CLUSTERS, "embeddings"),
    )


def test_pruning_skips_most_scans_and_matches_lloyds_algorithm(spark):
    rng = np.random.default_rng(0)
    points = (
        rng.integers(-900, 900, (9, 3))[rng.integers(0, 9, 900)]
        + rng.normal(0, 70, (900, 3))
    ).astype(int)
    result = assert_matches_reference_kmeans(
        spark,
        points,
        ClusteringSettings(n_clusters=7, n_rounds=5, dimensions=3, scale=1),
    )
    assert result.n_scanned[0] == len(points) and result.n_scanned[-1] < len(points) / 4


@pytest.mark.parametrize("unit", [1, 2**28 + 1], ids=["small", "beyond_doubles"])
def test_handles_ties_duplicates_and_empty_clusters(spark, unit):
    points = np.random.default_rng(1).integers(-2, 2, (80, 2)) * unit
    assert_matches_reference_kmeans(
        spark,
        points,
        ClusteringSettings(n_clusters=12, n_rounds=2, dimensions=2, scale=1),
    )


@settings(deadline=None)
@given(st.integers(0, 10_000), st.integers(1, 4))
def test_distance_decrease_never_exceeds_drift_bound(seed, dimensions):
    rng = np.random.default_rng(seed)
    before = rng.integers(-20, 20, (3, dimensions))
    after = before + rng.integers(-9, 9, before.shape)
    radii = rng.uniform(0, 25, 3)
    bounds = compute_max_centroid_drift(before, after, radii)
    directions = rng.normal(size=(500, 1, dimensions))
    for sphere in range(N_SPHERES):
        sample_radii = (
            radii[0]
            * (sphere + 1)
            / N_SPHERES
            * rng.choice([1, rng.random()], (500, 1, 1))
        )
        points = before[0] + sample_radii * directions / np.linalg.norm(
            directions, axis=2, keepdims=True
        )
        decreases = np.linalg.norm(points - before[1:], axis=2) - np.linalg.norm(
            points - after[1:], axis=2
        )
        assert (
            decreases.max()
            <= bounds[0, sphere]
            <= 1.001 * np.linalg.norm(after - before, axis=1)[1:].max()
        )


@pytest.mark.parametrize(
    "target, low, high",
    [((90, 0), 10, 10.01), ((100, 10), 0, 1), ((110, 0), -10, -9.9)],
)
def test_bound_equals_full_drift_only_when_centroid_moves_toward_sphere(
    target, low, high
):
    bounds = compute_max_centroid_drift(
        np.array([[0, 0], [100, 0]]), np.array([[0, 0], target]), np.array([10.0, 10.0])
    )
    assert low <= bounds[0, -1] <= high


def test_handles_invalid_vectors_edge_case_ids_and_column_collisions(spark):
    invalid = [
        None,
        [],
        [1.0],
        [1.0, 2.0, 3.0],
        [1.0, None],
        [math.nan, 0.0],
        [-math.inf, 0.0],
    ]
    vectors = [*invalid, [-0.001, 0.5], [-0.001, 0.5], [3.0, 3.0]]
    ids = [*range(len(invalid)), 20, 20, None]
    table = make_embeddings_table(
        vectors,
        ids,
        **{name: ["clash"] * len(ids) for name in ("cluster", "point", "distance")},
    )
    result = cluster_vectors(
        spark.createDataFrame(table), ClusteringSettings(dimensions=2)
    )
    assert result.centroids.tolist() == [
        [-1, 32],
        [-1, 32],
        [192, 192],
    ] and result.sizes == [2, 0, 1]
    assert sorted(map(tuple, result.assignments.collect()), key=str) == [
        (20, 0, 0),
        (20, 0, 0),
        (None, 2, 0),
    ]


def test_empty_table_has_no_clusters(spark, tmp_path):
    assert not vector_clusters(
        spark, corpus.write_tables(tmp_path, embeddings=make_embeddings_table([]))
    ).collect()


def test_rejects_vector_whose_distances_would_overflow(spark):
    with pytest.raises(PythonException, match="lower the scale"):
        cluster_vectors(
            spark.createDataFrame(make_embeddings_table([[1e30]])),
            ClusteringSettings(dimensions=1),
        )
