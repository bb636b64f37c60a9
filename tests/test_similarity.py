import numpy as np
import pyarrow as pa
import pytest

from scoreloom.functions.arrays import to_lists
from scoreloom.operators import audience_similarity, neighbours, shared_users
from scoreloom.operators.audience_similarity import find_nearest_titles
from scoreloom.plans.reports_sql import NEAREST_TITLES
from scoreloom.sources.inputs import Inputs
from tests.helpers import assert_same_rows, run_sql, to_pandas
from tests.sample_tables import write_tables


@pytest.fixture(scope="module")
def collectors_dir(tmp_path_factory):
    """Write a skewed dataset in which one user rates every title, 70 rate 12 each, and 150 rate only a few."""
    rng = np.random.default_rng(5)
    sizes = [300, *[12] * 70, *rng.integers(1, 7, 150)]
    pairs = [
        (user, int(title))
        for user, size in enumerate(sizes)
        for title in rng.choice(300, size, replace=False)
    ]
    train = [
        (row_id, *pair, 5)
        for row_id, pair in enumerate([*pairs, *pairs[::9], (3, None)])
    ]
    return write_tables(
        tmp_path_factory.mktemp("collectors"),
        train_ratings=train,
        test_pairs=[(0, 999, 999)],
    )


@pytest.mark.parametrize(
    "chunk_size, max_collectors",
    [(100, 8), (8, 1_024), (8, 3), (40, 0)],
    ids=["one", "two_words", "overflow", "tiles"],
)
def test_heavy_user_handling_does_not_change_results(
    spark, collectors_dir, chunk_size, max_collectors
):
    actual = find_nearest_titles(
        Inputs(spark, collectors_dir).interactions, 10, chunk_size, max_collectors
    )
    assert_same_rows(actual, run_sql(collectors_dir, NEAREST_TITLES))


def test_hot_title_handling_does_not_change_results(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(audience_similarity, "MIN_HOT_AUDIENCE", 0)
    rng = np.random.default_rng(6)
    train = [
        (i, i // 4, int(rng.integers(0, 3 if i % 2 else 90)), 5) for i in range(800)
    ]
    data_dir = write_tables(tmp_path, train_ratings=train, test_pairs=[])
    assert_same_rows(
        find_nearest_titles(Inputs(spark, data_dir).interactions),
        run_sql(data_dir, NEAREST_TITLES),
    )


def test_title_lists_are_shuffled_as_int_ranks_into_memory_sized_partitions(
    spark, collectors_dir, monkeypatch
):
    def shuffle_spy(*args, original=audience_similarity._sent_to_owners):
        shuffled.append(original(*args))
        return shuffled[-1]

    shuffled = []
    interactions = Inputs(spark, collectors_dir).interactions
    monkeypatch.setattr(audience_similarity, "_sent_to_owners", shuffle_spy)
    monkeypatch.setattr(audience_similarity, "ENTRIES_PER_TASK", 600)
    assert_same_rows(
        find_nearest_titles(interactions, chunk_size=100),
        run_sql(collectors_dir, NEAREST_TITLES),
    )
    assert dict(shuffled[0].dtypes)["others"] == "array<int>"
    n_entries = (
        shuffled[0].where("bit IS NULL").selectExpr("sum(size(others))").first()[0]
    )
    assert (
        n_entries / 600
        <= shuffled[0].rdd.getNumPartitions()
        <= n_entries / 300 + spark.sparkContext.defaultParallelism
    )


@pytest.mark.parametrize("pairs_per_batch", [1, 1_000])
def test_per_task_top_k_keeps_ties_across_audience_sizes(monkeypatch, pairs_per_batch):
    monkeypatch.setattr(shared_users, "PAIRS_PER_BATCH", pairs_per_batch)
    lists = {
        "bit": [None, None, 3],
        "titles": [[4], [0], None],
        "others": [[0, 1, 2, 3, 4], [0, 1], [3, 4]],
    }
    batches = shared_users.leading_pairs(
        iter([pa.record_batch(lists)]), np.array([2, 8]), np.array([3, 5]), 5, 1, k=1
    )
    rows = [tuple(row.values()) for batch in batches for row in batch.to_pylist()]
    assert rows == [(0, 1, 1), (4, 0, 1), (4, 3, 2)]


def make_user_factors_df(spark, factors: np.ndarray):
    return spark.createDataFrame(
        pa.table({"user_id": np.arange(len(factors)), "factors": to_lists(factors)})
    )


@pytest.mark.parametrize("tolerance, fan_out", [(0.0, 512), (0.01, 512), (0.0, 4)])
def test_nearest_users_stay_within_tolerance_across_cells_and_slices(
    spark, monkeypatch, tolerance, fan_out
):
    monkeypatch.setattr(neighbours, "FAN_OUT", fan_out)
    monkeypatch.setattr(neighbours, "USERS_PER_BLOCK", 40)
    rng = np.random.default_rng(1)
    users = rng.random((150, 5)) ** 3
    candidates = rng.random((900, 5)) ** 3
    users[:50], candidates[:300] = users[0], candidates[0]
    actual = to_pandas(
        neighbours.find_nearest_users(
            make_user_factors_df(spark, users),
            make_user_factors_df(spark, candidates),
            5,
            10,
            tolerance,
            slice_size=100,
        ),
        "user_id",
    )

    cosines = (users @ candidates.T) / np.outer(
        np.linalg.norm(users, axis=1), np.linalg.norm(candidates, axis=1)
    )
    actual_cosines = np.stack(actual.cosines)
    assert actual.neighbour_ids.map(lambda ids: len(set(ids))).tolist() == [10] * 150
    assert actual_cosines == pytest.approx(
        np.take_along_axis(cosines, np.stack(actual.neighbour_ids), axis=1)
    )
    assert (
        actual_cosines[:, -1] >= np.sort(cosines, axis=1)[:, -10] - tolerance - 1e-7
    ).all()


def test_nearest_users_handles_zero_vectors_and_too_few_candidates(spark):
    users = make_user_factors_df(spark, np.array([[0.0, 0.0], [1e-200, 0.0]]))
    actual = neighbours.find_nearest_users(
        users,
        make_user_factors_df(spark, np.array([[0.0, 2.0], [0.0, 0.0], [3.0, 0.0]])),
        2,
    )
    assert [tuple(row) for row in actual.collect()] == [(1, [2, 0], [1.0, 0.0])]
    assert (
        neighbours.find_nearest_users(
            users, make_user_factors_df(spark, np.zeros((2, 2))), 2
        ).count()
        == 0
    )
