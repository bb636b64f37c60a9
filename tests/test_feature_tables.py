import pytest

from scoreloom.operators.embeddings import expand_factor_columns
from scoreloom.plans.features import feature_table, user_genre_pivot
from scoreloom.sources.stored import StoredTable
from tests import sample_tables


def test_genre_column_names_preserve_original_spelling(spark, odd_dir, tmp_path):
    user_genre_pivot(spark, odd_dir, str(tmp_path))
    columns = StoredTable(spark, f"{tmp_path}/user_genres").load().columns
    assert {"genre_Sky Racing", "genre_Time-Loop", "genre_Duel", "genre2_duel"} < set(
        columns
    )


def test_factor_arrays_expand_to_one_column_per_component(spark):
    df = spark.range(1).selectExpr(
        "id", "array(1, 2) AS user_source_w", "array(3, 4) AS user_source_h"
    )
    expected = {
        "id": 0,
        "user_source_w_0": 1,
        "user_source_w_1": 2,
        "user_source_h_0": 3,
        "user_source_h_1": 4,
    }
    assert expand_factor_columns(df, ["source"], rank=2).first().asDict() == expected


def test_feature_table_raises_on_duplicate_catalogue_rows(spark, tmp_path):
    tables = sample_tables.make_edge_case_tables()
    data_dir = sample_tables.write_tables(
        tmp_path, **tables | {"anime": tables["anime"] * 2}
    )
    with pytest.raises(ValueError, match="train and test rows"):
        feature_table(spark, data_dir)
