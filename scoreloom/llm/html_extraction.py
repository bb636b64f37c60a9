"""Extract the main text of web pages by classifying each block with a decision tree."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    col,
    inline,
    length,
    lit,
    when,
    xxhash64,
)

from scoreloom.llm.blocks import to_list_array, map_text_blocks, sizes_to_offsets
from scoreloom.llm.html_blocks import FEATURES, flatten

BLOCK_SEPARATOR = "\n\n"


def with_blocks(
    pages_df: DataFrame,
    output_col: str = "blocks",
    *,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Parse the full ``html`` of each row and add its blocks as an array of structs of ``text`` and ``FEATURES``."""

    def parse_batch(html_array: pa.StringArray) -> list:
        parsed_pages = [flatten(html) for html in html_array.to_pylist()]
        texts = pa.array(
            [text for page_texts, _ in parsed_pages for text in page_texts], pa.string()
        )
        features = np.array(
            [row for _, page_features in parsed_pages for row in page_features],
            np.float64,
        ).reshape(-1, len(FEATURES))
        blocks = pa.StructArray.from_arrays([texts, *features.T], ["text", *FEATURES])
        return [
            to_list_array(
                blocks,
                sizes_to_offsets([len(page_texts) for page_texts, _ in parsed_pages]),
            )
        ]

    feature_schema = ", ".join(f"{feature}: double" for feature in FEATURES)
    return map_text_blocks(
        pages_df,
        parse_batch,
        f"{output_col} array<struct<text: string, {feature_schema}>>",
        inputs=["html"],
        keep=keep,
    )


@dataclass(frozen=True)
class Split:
    feature: str
    threshold: float
    at_most: "Split | bool"
    above: "Split | bool"


@dataclass(frozen=True)
class BlockClassifier:
    """A decision tree that predicts whether a block is part of the main text."""

    root: Split | bool

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        max_pages: int = 1_000,
        max_depth: int = 11,
        min_leaf_blocks: int = 6,
    ) -> "BlockClassifier":
        """Train on at most ``max_pages`` rows of ``html`` and ``main_text`` (blocks separated by blank lines).

        Rows with a null in either column are ignored. If there are no training blocks, the tree keeps every block.
        """
        pages_df = (
            labelled_df.select("html", "main_text")
            .dropna()
            .orderBy(xxhash64("html", "main_text"))
            .limit(max_pages)
        )
        blocks_df = with_blocks(pages_df.coalesce(1)).select(
            "main_text", inline("blocks")
        )
        is_main = array_contains(
            F.split("main_text", BLOCK_SEPARATOR), col("text")
        ).cast("double")
        train_df = blocks_df.select(
            is_main.alias("label"), array_to_vector(array(*FEATURES)).alias("features")
        ).cache()
        try:
            if not train_df.count():
                return cls(True)
            estimator = DecisionTreeClassifier(
                maxDepth=max_depth, minInstancesPerNode=min_leaf_blocks, seed=0
            )
            return cls(
                _convert_tree_node(
                    estimator.setMaxBins(64).fit(train_df)._java_obj.rootNode()
                )
            )
        finally:
            train_df.unpersist()

    def is_main(self, block: Column) -> Column:
        """Compile the tree into a nested ``when``/``otherwise`` expression that classifies one block."""

        def build_expr(node: Split | bool) -> Column:
            if isinstance(node, bool):
                return lit(node)
            return when(
                block[node.feature] <= node.threshold, build_expr(node.at_most)
            ).otherwise(build_expr(node.above))

        return build_expr(self.root)

    def extract(
        self, pages_df: DataFrame, *, keep: Sequence[str] | None = None
    ) -> DataFrame:
        """Add ``text`` (the main blocks of the full ``html``, in page order, joined by blank lines) and ``n_chars``.

        A null, empty or boilerplate-only page yields an empty string. Returns one row per input row, without a shuffle.
        The columns in ``keep`` (default: all) are preserved unless overwritten.
        """
        main_blocks = F.filter("text", lambda block: self.is_main(block))
        extracted_df = with_blocks(pages_df, "text", keep=keep).withColumn(
            "text", array_join(main_blocks["text"], BLOCK_SEPARATOR)
        )
        return extracted_df.withColumn("n_chars", length("text").cast("long"))


def _convert_tree_node(node) -> Split | bool:
    if not node.numDescendants():
        return node.prediction() == 1
    split = node.split()
    children = (node.leftChild(), node.rightChild())
    return Split(
        FEATURES[split.featureIndex()],
        split.threshold(),
        *map(_convert_tree_node, children),
    )
