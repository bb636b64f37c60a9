import math
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from scoreloom.operators.binning import (
    Bins,
    CodedRows,
    codes_to_bin_indices,
    merge_equal_frequency_bins,
)
from scoreloom.operators.design import Design, scalar_layout
from scoreloom.sources.stored import VersionedFolder
from tests.helpers import run_sql, to_pandas

EDGE_CASE_FEATURES = {
    "even": "hash(id) / 1e9",
    "narrow": "1.7e9 + id / 1e3",
    "mostly_zero": "if(id % 10 = 1, hash(id), if(id % 2 = 0, 0D, -0D))",
    "mostly_missing": "if(id % 41 = 0, hash(id), NULL)",
    "unbounded": "array(double('-inf'), double('inf'), double('nan'), id)[id % 4]",
    "few": "id % 7",
    "constant": "3",
    "unknown": "if(id % 5 = 0, id, NULL)",
}


def assert_binning_invariants(df: pd.DataFrame, n_bins: int = 500) -> None:
    """Assert that each feature's bin codes preserve missing values and are monotonic, contiguous and balanced."""
    for values, codes in zip(
        np.stack(df.features).T, np.stack(df.codes).astype(float).T, strict=True
    ):
        assert np.array_equal(np.isnan(values), np.isnan(codes))
        non_null_df = pd.DataFrame(
            {"value": values + 0.0, "code": codes, "is_training": df.is_training}
        ).dropna()
        code_ranges = non_null_df.groupby("value").code.agg(["min", "max"])
        assert (
            code_ranges["min"].equals(code_ranges["max"])
            and code_ranges["min"].is_monotonic_increasing
        )

        train_df = non_null_df[non_null_df.is_training]
        n_used_bins = int(max(non_null_df.code, default=0)) + 1
        assert n_used_bins <= n_bins and (set(train_df.code) or {0}) == set(
            range(n_used_bins)
        )
        counts_by_bin = train_df.value_counts(["code", "value"]).groupby("code")
        assert (
            counts_by_bin.sum() - counts_by_bin.max() <= 5 * len(train_df) / n_bins
        ).all()


@given(
    st.lists(st.integers(1, 9) | st.integers(1, 5_000), min_size=1, max_size=200),
    st.integers(2, 30),
)
def test_bins_are_balanced_excluding_their_most_frequent_value(counts, n_bins):
    counts = np.array(counts)
    upper_edges, sizes = merge_equal_frequency_bins(
        np.arange(len(counts)), counts, n_bins
    )
    bins = np.split(counts, upper_edges[:-1] + 1)
    assert [bin_counts.sum() for bin_counts in bins] == sizes.tolist() and upper_edges[
        -1
    ] == len(counts) - 1
    assert min(len(counts), n_bins) / 2 <= len(bins) <= n_bins
    assert all(
        bin_counts.sum() - bin_counts.max() <= counts.sum() / n_bins + 1e-6
        for bin_counts in bins
    )


def test_edge_case_features_are_binned_correctly_regardless_of_partitioning(
    spark, tmp_path
):
    def make_design(n_partitions: int) -> Design:
        df = spark.range(0, 60_000, 1, n_partitions).selectExpr(
            "id", "id AS row_id", "id % 5 > 0 AS is_training"
        )
        return Design(df, {}).with_derived(EDGE_CASE_FEATURES)

    store = VersionedFolder(spark, str(tmp_path))
    CodedRows.fit(make_design(7), 500, col("is_training")).save(store)
    coded = CodedRows.load(store)
    assert dict(coded.rows.dtypes)["codes"] == "array<smallint>"
    binned_df = (
        make_design(1)
        .with_rows(coded.rows)
        .assemble()
        .withColumn("codes", codes_to_bin_indices(col("codes")))
    )
    assert_binning_invariants(to_pandas(binned_df))

    n_bins = {
        name: len(edges) + 1 for name, edges in zip(coded.bins.names, coded.bins.edges)
    }
    assert [n_bins.pop(name) for name in ("few", "constant", "unknown")] == [
        7,
        1,
        1,
    ] and min(n_bins.values()) > 450
    assert coded.bins.has_missing == [
        name in ("mostly_missing", "unbounded", "unknown")
        for name in EDGE_CASE_FEATURES
    ]
    assert (
        CodedRows.fit(make_design(2), 500, col("is_training")).bins.digest()
        == coded.bins.digest()
    )


def test_out_of_range_values_are_clamped_and_empty_input_has_one_bin(spark):
    def make_design(*values: float) -> Design:
        df = (
            spark.range(len(values))
            .toDF("row_id")
            .withColumn("x", lit([*values, 0.0])[col("row_id")])
        )
        return Design(df, scalar_layout(["x"]))

    inference_design = make_design(-math.inf, 1.0, 1.5, 3.0, 99.0, math.nan)
    for train_values, expected in (
        ((1.0, 2.0, 3.0), [1, 1, 2, 3, 3, 0]),
        ((), [1, 1, 1, 1, 1, 0]),
    ):
        assert [
            row.codes[0]
            for row in sorted(
                Bins.fit(make_design(*train_values), 9).code(inference_design).collect()
            )
        ] == expected
    with pytest.raises(ValueError, match="number of bins"):
        Bins.fit(inference_design, 40_000)
