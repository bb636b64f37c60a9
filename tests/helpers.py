"""Shared test assertions and utilities."""

import io
import math
import shutil
from contextlib import redirect_stdout
from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from scoreloom.operators.trees import TreeGrower
from scoreloom.sources.schemas import TABLES


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a query in DuckDB, with the input tables in ``data_dir`` registered as views."""
    with duckdb.connect() as conn:
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                conn.read_parquet(
                    f"{path}/*.parquet" if path.is_dir() else str(path)
                ).create_view(name)
        return conn.sql(query).to_arrow_table()


def to_pandas(df: DataFrame, *sort_columns: str) -> pd.DataFrame:
    table = df.toArrow()
    if sort_columns:
        table = table.sort_by([(name, "ascending") for name in sort_columns])
    return table.to_pandas(integer_object_nulls=True)


def assert_same_rows(
    found: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names and rows are equal, ignoring row order and comparing doubles with a 1e-9 tolerance."""
    found, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (found, expected)
    )
    assert found.column_names == expected.column_names
    assert len(found) == len(expected)
    for found_row, expected_row in zip(_sorted_rows(found), _sorted_rows(expected)):
        assert _is_close(
            found_row, expected_row
        ), f"{found.column_names}\n{found_row}\n{expected_row}"


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def get_shuffle_columns(df: DataFrame) -> list[set[str]]:
    """Return the columns of each shuffle in the physical plan. ``df`` must not have been executed yet."""

    def collect_shuffles(plan) -> list[set[str]]:
        node_shuffles = (
            [set(plan.schema().fieldNames())] if plan.nodeName() == "Exchange" else []
        )
        children = (plan.children().apply(i) for i in range(plan.children().size()))
        return node_shuffles + [
            columns for child in children for columns in collect_shuffles(child)
        ]

    return collect_shuffles(df._jdf.queryExecution().executedPlan().executedPlan())


def copy_folder_excluding(source, target, pattern: str) -> str:
    """Copy ``source`` to ``target``, skipping files and folders that match ``pattern``."""
    return str(shutil.copytree(source, target, ignore=shutil.ignore_patterns(pattern)))


def forbid_training():
    return patch.object(
        TreeGrower, "grow", side_effect=AssertionError("A tree was fitted.")
    )


def root_mean_square(errors) -> float:
    return math.sqrt(np.nanmean(np.square(np.asarray(errors, float))))


def _sorted_rows(table: pa.Table) -> list[list]:
    rows = (
        [
            value.replace(tzinfo=None) if isinstance(value, datetime) else value
            for value in row
        ]
        for row in zip(*(column.to_pylist() for column in table.columns))
    )
    return sorted(
        rows,
        key=lambda row: (
            repr([v for v in row if not isinstance(v, float | list)]),
            repr(row),
        ),
    )


def _is_close(found, expected) -> bool:
    if isinstance(found, list) and isinstance(expected, list):
        return len(found) == len(expected) and all(map(_is_close, found, expected))
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-9)
    return type(found) is type(expected) and found == expected
