import numpy as np
import pytest

from scoreloom.operators import sparse_matrices
from scoreloom.operators.embeddings import CountMatrices, Embedding
from scoreloom.operators.factorization import NmfSettings
from scoreloom.session import using_settings
from scoreloom.sources.inputs import Inputs
from tests.helpers import assert_same_rows, to_pandas


@pytest.mark.parametrize("id_type", ["bigint", "string"])
def test_views_are_factorized_without_repacking_counts(
    spark, odd_dir, as_if_large, monkeypatch, tmp_path, id_type
):
    inputs = Inputs(spark, odd_dir, id_type)
    views = ["anime", "genres", "source"]
    df = inputs.interactions.selectExpr(
        "row_id", f"{id_type}(xxhash64(split, row_id DIV 3)) AS user_id", "anime_id"
    )
    monkeypatch.setattr(sparse_matrices, "CELLS_PER_BLOCK", 10)
    with using_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        packed = CountMatrices.build(df.union(df), inputs.catalogue, views)
    per_view = CountMatrices(packed.interactions, packed.encoding)
    settings = NmfSettings(rank=2, max_iterations=2)
    for view in views:
        assert_same_rows(packed.cells(view), per_view.cells(view))

    expected = Embedding.fit(per_view, "genres", settings, str(tmp_path))
    monkeypatch.delattr(sparse_matrices, "_pack")
    actual = Embedding.fit(packed, "genres", settings, str(tmp_path))
    factors = [
        np.stack(to_pandas(embedding.users, "user_id").factors)
        for embedding in (actual, expected)
    ]
    assert actual.problem == expected.problem and factors[0] == pytest.approx(
        factors[1], abs=1e-9
    )
