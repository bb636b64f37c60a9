from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import explode, lit

from scoreloom.operators import folds
from scoreloom.operators.folds import FoldScheme, assign_users_to_folds, with_row_folds
from scoreloom.plans import folds as jobs
from scoreloom.plans.folds_sql import BALANCED_USER_FOLDS
from tests.helpers import run_sql, to_pandas


@settings(database=None, deadline=None, max_examples=300)
@given(
    st.dictionaries(st.integers(1, 200), st.integers(1, 40), max_size=8),
    st.integers(1, 19),
)
def test_batched_fold_assignment_matches_greedy_per_user_assignment(
    users_by_size, n_folds
):
    loads = [0] * n_folds
    expected_loads = [0] * n_folds
    for n_rows, n_users in sorted(users_by_size.items(), reverse=True):
        actual = [
            cycle[i % len(cycle)]
            for n_assigned, cycle in assign_users_to_folds(loads, n_rows, n_users)
            for i in range(n_assigned)
        ]
        expected = []
        for _ in range(n_users):
            expected.append(expected_loads.index(min(expected_loads)))
            expected_loads[expected[-1]] += n_rows
        assert (actual, loads) == (expected, expected_loads)


@pytest.mark.parametrize(
    "n_rows, collected", [(0, 100), (3, 100), (20_003, 100_000), (20_003, 0)]
)
def test_row_fold_sizes_are_exact(spark, monkeypatch, n_rows, collected):
    monkeypatch.setattr(folds, "MAX_COLLECTED_HASHES", collected)
    sizes = Counter(
        to_pandas(
            with_row_folds(spark.range(n_rows).toDF("row_id"), 5, seed=0)
        ).row_fold
    )
    assert [sizes[fold] for fold in range(5)] == [
        n_rows // 5 + (fold < n_rows % 5) for fold in range(5)
    ]


def test_row_folds_depend_on_seed_not_partitioning(spark, given_dir):
    original = to_pandas(jobs.row_kfold(spark, given_dir), "row_id")
    repartitioned_df = spark.createDataFrame(original[["row_id"]]).repartition(7)
    assert to_pandas(with_row_folds(repartitioned_df, 5, seed=0), "row_id").equals(
        original
    )

    reseeded = to_pandas(with_row_folds(repartitioned_df, 5, seed=1), "row_id")
    assert (reseeded.row_fold == original.row_fold).mean() == pytest.approx(
        0.2, abs=0.03
    )
    assert (original.row_fold.diff() == 0).mean() == pytest.approx(0.2, abs=0.03)


def test_fold_table_uses_last_validation_fold(spark, odd_dir, as_if_large):
    assignments = to_pandas(jobs.fold_table(spark, odd_dir))
    users = run_sql(odd_dir, BALANCED_USER_FOLDS).to_pandas().set_index("user_id")
    assert assignments.row_id.is_unique and len(assignments) == users.n_rows.sum()
    assert (assignments.user_fold == assignments.user_id.map(users.user_fold)).all()
    assert assignments.fold.tolist() == [
        max(r, u) if u < 5 else r
        for r, u in zip(assignments.row_fold, assignments.user_fold)
    ]


def test_overlapping_folds_never_train_on_their_held_out_users(spark, odd_dir):
    roles = to_pandas(jobs.cold_start_folds(spark, odd_dir))
    is_validation = roles.fold_role == "valid"
    assert (roles.groupby("row_id").fold.nunique() == 5).all()
    assert (
        is_validation
        == ((roles.row_fold == roles.fold) | (roles.user_fold == roles.fold))
    ).all()
    assert set(is_validation.groupby(roles.row_id).sum()) == {1, 2}


@pytest.mark.parametrize(
    "overlapping, expected", [(True, [0, 1, 2, 3, 4, 6, 8]), (False, [0, 2, 8])]
)
def test_fold_splits_rows_into_train_and_validation_sets(spark, overlapping, expected):
    scheme = FoldScheme(n_folds=2, n_user_folds=3, overlapping=overlapping)
    user_fold_expr = "array(0, 0, 0, 0, 1, 1, 1, 2, 2, 2)[id] AS user_fold"
    df = spark.range(10).selectExpr("id", "id % 2 AS row_fold", user_fold_expr)
    train_ids, validation_ids = (
        sorted(row.id for row in split_df.collect())
        for split_df in scheme.split(scheme.with_last_fold(df), 0)
    )
    assert validation_ids == expected
    assert sorted(train_ids + validation_ids) == list(range(10))


def test_fold_scheme_rejects_too_few_user_folds():
    with pytest.raises(ValueError, match="user folds"):
        FoldScheme(n_folds=5, n_user_folds=4)


def test_check_coverage_raises_on_null_or_out_of_range_folds(spark):
    df = spark.range(1).select(explode(lit([0, 4, 5, -1, None])).alias("fold"))
    with pytest.raises(ValueError, match="3 train rows"):
        FoldScheme().check_coverage(df)
