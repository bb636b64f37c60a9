"""Compare each job that can be expressed in SQL against its reference query in DuckDB."""

import re

import pytest

from scoreloom.plans import (
    encoding,
    features,
    folds,
)
from scoreloom.streaming import replay
from tests.helpers import get_query_plan, run_sql

# Matches Cartesian and nested loop joins, row-at-a-time Python UDFs, and single-partition windows.
UNSCALABLE_PLAN_PATTERN = re.compile(
    r"CartesianProduct|NestedLoopJoin|BatchEvalPython|Sort .*\n.*Exchange SinglePartition"
)


def test_detects_unscalable_plans(spark):
    assert UNSCALABLE_PLAN_PATTERN.search(
        get_query_plan(spark.range(9).selectExpr("row_number() OVER (ORDER BY -id)"))
    )
    assert UNSCALABLE_PLAN_PATTERN.search(
        get_query_plan(spark.range(9).join(spark.range(9)))
    )


@pytest.mark.parametrize(
    "job, columns",
    [
        (features.aired_year, {"anime_id", "aired"}),
        (features.user_count, {"user_id"}),
        (features.user_franchise_count, {"user_id", "anime_id", "japanese_name"}),
    ],
)
def test_scans_prune_unused_columns(spark, given_dir, job, columns):
    schemas = re.findall(
        r"ReadSchema: struct<(.*)>", get_query_plan(job(spark, given_dir))
    )
    assert set(re.findall(r"(\w+):", ",".join(schemas))) == columns
