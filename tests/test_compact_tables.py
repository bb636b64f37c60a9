import numpy as np

from scoreloom.operators.binning import CodedRows
from scoreloom.operators.design import Design, scalar_layout
from scoreloom.sources.stored import StoredTable, VersionedFolder


def test_binning_avoids_rdd_conversion_and_saves_zstd_parquet(
    spark, tmp_path, monkeypatch
):
    df = spark.range(12_000).selectExpr("id AS row_id", "id % 4 AS x")
    monkeypatch.setattr(type(df), "rdd", None)
    binned = CodedRows.fit(Design(df, scalar_layout(["x"])), 4)
    binned.save(VersionedFolder(spark, str(tmp_path)))
    assert np.array_equal(binned.bins.edges[0], [0, 1, 2])
    assert list(tmp_path.glob("version=1/rows/*.zstd.parquet"))


def test_compact_mode_reduces_file_size_for_widely_spaced_duplicate_arrays(
    spark, tmp_path
):
    df = spark.range(0, 4_000, 1, 1).selectExpr(
        "transform(sequence(1, 50), i -> hash(id % 300, i) / 7) AS factors"
    )
    sizes = {}
    for compact in (False, True):
        assert (
            StoredTable(spark, f"{tmp_path}/{compact}")
            .save(df, compact=compact)
            .count()
            == 4_000
        )
        sizes[compact] = sum(
            path.stat().st_size for path in (tmp_path / str(compact)).rglob("*.parquet")
        )
    assert sizes[True] < sizes[False] / 2
