from scoreloom.operators import comparison
from tests.helpers import get_shuffle_columns


def test_compare_files_shuffles_raw_rows_instead_of_partial_aggregates(
    spark, monkeypatch
):
    def record_shuffles(df, original_materialized=comparison.materialized):
        shuffle_columns.extend(
            columns for columns in get_shuffle_columns(df) if "row_id" in columns
        )
        return original_materialized(df)

    ratings_df = spark.range(40).selectExpr(
        "id AS row_id", "id % 8 AS user_id", "1 AS anime_id", "5 AS score"
    )
    shuffle_columns = []
    files = {
        (version, f"v{version}"): ratings_df.selectExpr("*", f"{5 + version}D AS pred")
        for version in (1, 2)
    }
    monkeypatch.setattr(comparison, "materialized", record_shuffles)
    assert comparison.compare_files(spark, files).first().better_file == "v1"
    assert shuffle_columns == [{*ratings_df.columns, "pred", "file"}]
