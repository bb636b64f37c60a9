from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, length

from scoreloom.operators import boosting, code_blocks, packed_trees, training_matrix
from scoreloom.operators.binning import CodedRows
from scoreloom.operators.boosting import BoostingSettings
from scoreloom.operators.cross_validation import FoldModels, fit_holdout
from scoreloom.operators.design import Design, SideTables, scalar_layout
from scoreloom.operators.folds import FoldScheme
from scoreloom.sources.stored import VersionedFolder
from tests.helpers import get_query_plan, forbid_training

SMALL_BOOSTING_SETTINGS = BoostingSettings(
    learning_rate=0.5, max_bins=8, max_depth=2, min_leaf_rows=5, max_rounds=2
)


@pytest.fixture
def gappy(spark):
    """Return a design in which rows with a null ``x`` have scores close to those with the highest ``x``."""
    x_expr = "if(id % 4 = 0, NULL, id % 9) AS x"
    df = spark.range(0, 600, 1, 2).selectExpr(
        "id AS row_id", x_expr, "id % 7 AS y", "ifnull(x, 9) + y / 3 AS score"
    )
    return Design(df, scalar_layout(["x", "y"]))


@pytest.mark.parametrize(
    "max_bins, fraction, bins_per_pass", [(32, 0.5, 1_000), (300, 1.0, 1)]
)
def test_packed_trees_match_mllib_without_mllib_training(
    spark, monkeypatch, max_bins, fraction, bins_per_pass
):
    feature_exprs = (
        "hash(id) / 1e9 AS x",
        "hash(id, 1) / 1e9 AS y",
        "id % 11 AS z",
        "string(id % 7) AS kind",
    )
    df = spark.range(3_000).selectExpr(
        "id AS row_id", *feature_exprs, "x * y + y + z / 5 + id % 7 % 3 AS score"
    )
    df = df.withColumn("y", expr("if(y > 1, NULL, y)"))
    design = Design(df, scalar_layout(["x", "y", "z"]), categorical=("kind",))
    params = {
        "max_depth": 3 if fraction < 1 else 1,
        "max_leaves": 6,
        "max_rounds": 3,
        "rounds_per_checkpoint": 2,
    }
    settings = BoostingSettings(
        learning_rate=0.5, max_bins=max_bins, feature_fraction=fraction, **params
    )
    expected = fit_holdout(design, expr("row_id % 5 = 0"), settings)

    monkeypatch.setattr(training_matrix, "MAX_UNPACKED_VALUES", 0)
    monkeypatch.setattr(packed_trees, "BINS_PER_GROUP", 3 * (max_bins + 2))
    monkeypatch.setattr(packed_trees, "BINS_PER_PASS", bins_per_pass)
    with forbid_training():
        actual = fit_holdout(design, expr("row_id % 5 = 0"), settings)
    assert actual.trees.toDebugString == expected.trees.toDebugString
    assert actual.valid_curve == pytest.approx(expected.valid_curve, abs=1e-11)


def test_packed_fit_computes_metrics_and_resumes_without_per_row_tree_evaluation(
    spark, gappy, monkeypatch, tmp_path
):
    is_validation = expr("row_id % 5 = 0")
    settings = replace(SMALL_BOOSTING_SETTINGS, rounds_per_checkpoint=1)
    expected = fit_holdout(gappy, is_validation, settings)

    monkeypatch.setattr(training_matrix, "MAX_UNPACKED_VALUES", 0)
    monkeypatch.setattr(
        boosting, "as_sql", lambda _: pytest.fail("A tree became an expression.")
    )
    checkpoints = VersionedFolder(spark, str(tmp_path / "progress"))
    fit_holdout(gappy, is_validation, replace(settings, max_rounds=1), checkpoints)
    actual = fit_holdout(
        gappy.with_rows(gappy.rows.repartition(3)), is_validation, settings, checkpoints
    )
    assert checkpoints.details()["follows"] == 1
    assert actual.trees.toDebugString == expected.trees.toDebugString
    assert actual.train_curve == pytest.approx(expected.train_curve, abs=1e-11)
    assert actual.valid_curve == pytest.approx(expected.valid_curve, abs=1e-11)


def test_packed_fit_query_plans_exclude_upstream_joins(spark, gappy, monkeypatch):
    plans = []

    def grow_spy(grower, blocks, *args, original=packed_trees.PackedTreeGrower.grow):
        plans.append(get_query_plan(blocks))
        return original(grower, blocks, *args)

    monkeypatch.setattr(training_matrix, "MAX_UNPACKED_VALUES", 0)
    monkeypatch.setattr(packed_trees.PackedTreeGrower, "grow", grow_spy)
    joined_design = replace(
        gappy, attach=lambda df: df.join(spark.range(7).toDF("y"), "y")
    )
    fit_holdout(joined_design, expr("row_id % 5 = 0"), SMALL_BOOSTING_SETTINGS)
    assert len(plans) == 2 and not any("Join" in plan for plan in plans)


def test_folds_share_one_cached_packed_matrix(spark, gappy, monkeypatch):
    # With five folds, each fold trains on every value, so equal-gain splits route its validation rows identically.
    scheme = FoldScheme(n_folds=5, overlapping=True)
    seen_rdd_ids = set()
    design = gappy.with_rows(
        scheme.assign_by_id(gappy.rows.withColumn("user_id", expr("row_id DIV 10")))
    )
    (expected,) = FoldModels.try_out(design, scheme, [SMALL_BOOSTING_SETTINGS])

    def get_cached_rdd_ids() -> set[int]:
        return set(spark.sparkContext._jsc.getPersistentRDDs())

    def grow_spy(*args, original=packed_trees.PackedTreeGrower.grow):
        tree = original(*args)
        seen_rdd_ids.update(get_cached_rdd_ids())
        return tree

    monkeypatch.setattr(training_matrix, "MAX_UNPACKED_VALUES", 0)
    monkeypatch.setattr(packed_trees.PackedTreeGrower, "grow", grow_spy)
    initial_rdd_ids = get_cached_rdd_ids()
    (actual,) = FoldModels.try_out(design, scheme, [SMALL_BOOSTING_SETTINGS])
    assert (
        len(seen_rdd_ids - initial_rdd_ids) == 1
        and get_cached_rdd_ids() <= initial_rdd_ids
    )
    for fold, model in expected.by_fold.items():
        assert actual.by_fold[fold].train_curve == pytest.approx(
            model.train_curve, abs=1e-11
        )
        assert actual.by_fold[fold].valid_curve == pytest.approx(
            model.valid_curve, abs=1e-11
        )


def test_paired_column_histograms_do_not_change_trees(gappy, monkeypatch):
    monkeypatch.setattr(training_matrix, "MAX_UNPACKED_VALUES", 0)
    design = gappy.with_derived({"z": "row_id % 11"})
    trees = []
    for min_rows in (0, 1_000):
        monkeypatch.setattr(packed_trees, "MIN_ROWS_PER_CODE_PAIR", min_rows)
        trees.append(
            fit_holdout(
                design, expr("row_id % 5 = 0"), SMALL_BOOSTING_SETTINGS
            ).trees.toDebugString
        )
    assert trees[0] == trees[1]


@pytest.mark.parametrize("fails", [False, True])
def test_folds_share_block_scans_and_propagate_failures(gappy, monkeypatch, fails):
    scheme = FoldScheme(n_folds=3, overlapping=True)
    batch_sizes = []
    design = gappy.with_rows(
        scheme.assign_by_id(gappy.rows.withColumn("user_id", expr("row_id DIV 10")))
    )

    def best_splits_spy(blocks, searches, layout, original=packed_trees._best_splits):
        batch_sizes.append(len(searches))
        if fails and len(searches) > 1:
            raise TimeoutError
        return original(blocks, searches, layout)

    monkeypatch.setattr(training_matrix, "MAX_UNPACKED_VALUES", 0)
    monkeypatch.setattr(packed_trees, "_best_splits", best_splits_spy)
    if fails:
        with pytest.raises(TimeoutError):
            FoldModels.try_out(design, scheme, [SMALL_BOOSTING_SETTINGS])
    else:
        FoldModels.try_out(
            design,
            scheme,
            [replace(SMALL_BOOSTING_SETTINGS, max_rounds=3, rounds_per_checkpoint=2)],
        )
        assert len(batch_sizes) < sum(batch_sizes) == 3 * 3 * 2


def test_user_codes_are_stored_once_per_user_without_changing_trees(
    spark, gappy, monkeypatch, as_if_large
):
    users = spark.range(20).selectExpr(
        "id AS user_id", "nullif(id % 6, 2) AS u", "id % 5 AS v", "id AS w"
    )
    rows = gappy.rows.withColumn("user_id", expr("row_id DIV 30")).withColumn(
        "score", expr("score + user_id % 6")
    )
    layout = scalar_layout("uxvyw")
    is_validation = expr("row_id % 5 = 0")
    design = Design(
        rows,
        layout,
        lambda df: df.join(users, "user_id"),
        side_tables=SideTables({"user_id": users}),
    )
    expected = fit_holdout(design, is_validation, SMALL_BOOSTING_SETTINGS)

    monkeypatch.setattr(training_matrix, "MAX_UNPACKED_VALUES", 0)
    with training_matrix.training_matrix(
        CodedRows.fit(design, SMALL_BOOSTING_SETTINGS.max_bins, ~is_validation), 600
    ) as matrix:
        blocks = code_blocks.pack(matrix.coded, matrix.layout, [is_validation])
        assert blocks.agg(F.sum(length("codes"))).first()[0] == 600 * (1 + 2) + 20 * 3
        assert (
            boosting.fit_boosted(
                matrix, is_validation, SMALL_BOOSTING_SETTINGS
            ).trees.toDebugString
            == expected.trees.toDebugString
        )
