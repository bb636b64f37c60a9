"""Operators must avoid unnecessary shuffles and feature joins."""

from pyspark.sql.functions import col, expr, xxhash64

from scoreloom.operators import features, numbering, partitioning
from scoreloom.operators.boosting import BoostingSettings
from scoreloom.operators.cross_validation import FoldModels, fit_holdout
from scoreloom.operators.design import Design, scalar_layout
from scoreloom.operators.embeddings import CountMatrices
from scoreloom.operators.grid_join import TASK_COLUMN, grid_lookup_join
from scoreloom.session import using_settings
from scoreloom.sources.csv_files import with_row_index
from scoreloom.sources.inputs import Inputs
from tests.helpers import assert_same_rows, get_query_plan, get_shuffle_columns


def test_input_with_one_file_per_core_is_not_repartitioned(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(partitioning, "MIN_BYTES_PER_CORE", 1)
    for name, n_files in (("many", spark.sparkContext.defaultParallelism), ("one", 1)):
        spark.range(0, 1_000, 1, n_files).select(
            col("id").alias("row_id")
        ).write.parquet(str(tmp_path / name))
        df = partitioning.repartition_small_input(
            spark.read.parquet(str(tmp_path / name))
        )
        assert ("Exchange" in get_query_plan(df)) == (
            n_files < spark.sparkContext.defaultParallelism
        )


def test_grid_join_filters_factors_to_sampled_keys_before_shuffle(spark):
    rows = (
        spark.range(2_000)
        .filter("hash(id) % 100 = 0")
        .selectExpr("id AS row_id", "id AS user_id", "id AS anime_id")
    )
    users = spark.range(1_500).selectExpr("id AS user_id", "array(id / 2) AS w")
    titles = spark.range(1_500).selectExpr("id AS anime_id", "array(id / 3) AS h")
    with using_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1000"}):
        actual = grid_lookup_join(rows, users, titles)
        assert all(
            any(TASK_COLUMN in name for name in columns)
            for columns in get_shuffle_columns(actual)
        )
        assert_same_rows(
            actual,
            rows.join(users, "user_id", "left").join(titles, "anime_id", "left")[
                actual.columns
            ],
        )


def test_predict_splits_attaches_features_once_and_skips_folds_without_model(spark):
    rows = spark.range(120).selectExpr(
        "id AS row_id", "nullif(id % 4, 3) AS fold", "id % 7 AS x", "id % 9 AS score"
    )
    design = Design(rows, scalar_layout(["x"]))
    is_test = col("fold").isNull()
    attached_row_counts = []
    settings = BoostingSettings(max_rounds=1, max_depth=1, min_leaf_rows=1)
    models = FoldModels(
        {
            fold: fit_holdout(design, col("fold").eqNullSafe(fold), settings)
            for fold in (0, 2)
        }
    )

    def attach_spy(df):
        attached_row_counts.append(df.count())
        return df

    actual = models.predict_splits(Design(rows, design.layout, attach_spy), is_test)
    train_preds = models.predict_out_of_fold(design.with_rows(rows.filter(~is_test)))
    test_preds = models.predict_average(design.with_rows(rows.filter(is_test)))
    assert attached_row_counts == [90]
    assert_same_rows(
        actual,
        train_preds.unionByName(test_preds, allowMissingColumns=True)[actual.columns],
    )


def test_interactions_are_not_shuffled_per_view(spark, odd_dir, as_if_large):
    inputs = Inputs(spark, odd_dir)
    views = ["anime", "genres", "source"]
    packed = CountMatrices.build(inputs.interactions, inputs.catalogue, views)
    per_view = CountMatrices(inputs.interactions, packed.encoding)
    for view in views:
        assert "Exchange" not in get_query_plan(packed.cells(view))
        assert_same_rows(packed.cells(view), per_view.cells(view))


def test_row_index_is_assigned_without_shuffle(spark, tmp_path, monkeypatch):
    for name, numbers in {"a.csv": range(20), "b.csv": range(20, 700)}.items():
        (tmp_path / name).write_text("".join(f"{number}\n" for number in numbers))
    plans = []

    def materialize_spy(df, original=numbering.materialize):
        plans.append(get_query_plan(df))
        return original(df)

    monkeypatch.setattr(numbering, "materialize", materialize_spy)
    with using_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "1000",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        actual = with_row_index(
            spark.read.schema("number bigint").csv(str(tmp_path)), "position"
        )
    assert len(plans) == 1 and "Exchange" not in plans[0]
    assert sorted(actual.collect()) == [(number, number) for number in range(700)]


def test_plain_feature_counts_share_one_shuffle(spark, odd_dir, monkeypatch, request):
    inputs, shuffles = Inputs(spark, odd_dir), []
    interactions = inputs.interactions.withColumn(
        "user_id", xxhash64("split", expr("row_id DIV 2"))
    )
    expected = features.PlainFeatures.build(
        interactions, inputs.catalogue, inputs.genres
    )

    def materialize_spy(df, original=features.materialize):
        if "user_id" in df.columns:
            shuffles.extend(get_shuffle_columns(df))
        return original(df)

    request.getfixturevalue("as_if_large")
    monkeypatch.setattr(features, "materialize", materialize_spy)
    initial_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())
    actual = features.PlainFeatures.build(interactions, inputs.catalogue, inputs.genres)
    assert shuffles and not any("user_id" in columns for columns in shuffles)
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= initial_rdd_ids
    assert_same_rows(actual.users, expected.users)
    assert_same_rows(actual.user_franchises, expected.user_franchises)
