from scoreloom.plans.features import feature_table


def test_feature_table_is_partitioned_by_split_without_sorting(
    spark, odd_dir, tmp_path
):
    features_df = feature_table(spark, odd_dir, str(tmp_path))
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = (
        spark._jsparkSession.sharedState().statusStore().executionsList().takeRight(20)
    )
    plans = (
        executions.apply(i).physicalPlanDescription() for i in range(executions.size())
    )
    (write_plan,) = (
        plan
        for plan in plans
        if "InsertIntoHadoopFsRelation" in plan and f"{tmp_path}/plain_features" in plan
    )
    assert not any(
        "[split#" in line and " ASC " in line for line in write_plan.splitlines()
    )
    assert {path.split("/")[-2] for path in features_df.inputFiles()} == {
        "split=train",
        "split=test",
    }
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"
