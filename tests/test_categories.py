from scoreloom.operators.categories import find_frequent_categories
from scoreloom.plans.models import build_holdout_design
from scoreloom.sources.inputs import Inputs
from tests.helpers import assert_same_rows, get_shuffle_columns


def test_categories_are_ranked_by_count_and_then_by_value(spark):
    df = spark.range(10).selectExpr(
        "array('b', 'a', 'c', 'c', NULL)[id % 5] AS kind", "string(NULL) AS empty", "id"
    )
    assert find_frequent_categories(df, ["kind", "empty", "id"], 3) == {
        "kind": ["c", "a"],
        "empty": [],
        "id": ["0", "1"],
    }


def test_joining_catalogue_categories_adds_no_shuffle(spark, odd_dir, request):
    inputs = Inputs(spark, odd_dir)
    design = build_holdout_design(inputs).with_categorical(
        ["source", "studios"], inputs.catalogue
    )
    expected = design.assemble().toArrow()
    request.getfixturevalue("as_if_large")
    actual_df = design.assemble()
    assert sum("row_id" in columns for columns in get_shuffle_columns(actual_df)) == 1
    assert_same_rows(actual_df, expected)
