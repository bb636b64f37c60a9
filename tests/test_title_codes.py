import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, expr

from scoreloom.operators import code_blocks, training_matrix
from scoreloom.operators.binning import CodedRows
from scoreloom.operators.boosting import BoostingSettings, fit_boosted
from scoreloom.operators.code_blocks import Block, BlockLayout, CodedColumns
from scoreloom.operators.cross_validation import fit_holdout
from scoreloom.operators.design import Design, SideTables, scalar_layout
from scoreloom.operators.trees import Node


def test_title_codes_are_stored_once_per_block_without_changing_trees(
    spark, monkeypatch, as_if_large
):
    titles = spark.range(20).selectExpr(
        "id AS anime_id", "nullif(id % 6, 2) AS u", "id % 5 AS v", "id AS w"
    )
    column_exprs = (
        "id AS row_id",
        "id % 20 AS anime_id",
        "id % 7 AS x",
        "x / 2 + anime_id % 6 AS score",
    )
    rows = spark.range(0, 600, 1, 2).selectExpr(*column_exprs)
    side_tables = SideTables({"anime_id": titles})
    design = Design(
        rows,
        scalar_layout("uxvw"),
        lambda df: df.join(titles, "anime_id"),
        side_tables=side_tables,
    )
    design = design.with_rows(rows.withColumn("user_id", col("row_id")))
    is_validation = expr("row_id % 3 = 0")
    settings = BoostingSettings(
        learning_rate=0.5, max_bins=32, max_depth=2, min_leaf_rows=5, max_rounds=2
    )
    expected = fit_holdout(design, is_validation, settings)

    monkeypatch.setattr(training_matrix, "MAX_UNPACKED_VALUES", 0)
    with training_matrix.training_matrix(
        CodedRows.fit(design, settings.max_bins, ~is_validation), 600
    ) as matrix:
        with matrix.blocks(is_validation) as blocks_df:
            blocks = list(Block.each(blocks_df.toArrow().to_batches(), matrix.layout))
        assert all(
            len(block.by_row) == 1 and block.by_entry.size <= 3 * 20 for block in blocks
        )
        assert (
            fit_boosted(matrix, is_validation, settings).trees.toDebugString
            == expected.trees.toDebugString
        )


@pytest.mark.parametrize("depth", range(8))
def test_tree_evaluation_on_encoded_blocks_matches_per_row_evaluation(depth):
    rng = np.random.default_rng(depth)
    layout = BlockLayout([4] * 5 + [5] * 2, [1, 2], [1, 3], [2, 4])
    codes = rng.integers(0, 4, (5, 500), np.uint8)
    fields = (
        code_blocks._Codes.of(codes, layout).tobytes(layout),
        np.zeros(500).tobytes(),
        bytes(500),
    )

    def make_tree(levels: int) -> Node:
        if not levels:
            return Node(rng.random())
        column = int(rng.integers(7))
        return Node(
            0.0,
            column,
            [0, 2] if column == 4 else int(rng.integers(3)),
            make_tree(levels - 1),
            make_tree(levels - 1),
        )

    root = make_tree(depth)
    block = Block(*map(pa.py_buffer, fields), layout)
    assert np.array_equal(
        block.values(root), CodedColumns(codes.__getitem__, layout).values(root)
    )
