"""Batch scoring of boosted trees without materializing a feature vector for each row.

A tree only compares values against thresholds. Each user and title is therefore binned once, on just the features
that some tree splits on, and each row is joined to one or two bytes per feature.
"""

import re
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, lit

from scoreloom.functions.arrays import to_matrix
from scoreloom.operators.binning import Bins
from scoreloom.operators.boosting import BoostedModel
from scoreloom.operators.code_blocks import BlockLayout, CodedColumns
from scoreloom.operators.design import Design
from scoreloom.operators.trees import Node

# MLlib's debug string lists nodes in pre-order (split, left, right). Parsing it fetches all nodes in one JVM call.
_DEBUG_STRING_NODE_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")


def predict_from_codes(
    design: Design, models: Mapping[str, BoostedModel], filters: Mapping[str, Column]
) -> DataFrame:
    """Add a prediction column per model to the design's rows, null for rows that don't match the model's filter.

    Models with categorical splits are not supported.
    """
    parsed = [
        (
            model.columns.names,
            _DEBUG_STRING_NODE_PATTERN.findall(model.trees.toDebugString),
        )
        for model in models.values()
    ]
    splits = (
        (names[int(column)], float(edge))
        for names, nodes in parsed
        for column, edge, _ in nodes
        if column
    )
    bins = Bins.at_thresholds(splits)
    ensembles = {
        name: _extract_trees(model, nodes, bins)
        for (name, model), (_, nodes) in zip(models.items(), parsed)
    }
    layout = BlockLayout(
        2 * [len(edges) + 2 for edges in bins.edges], range(len(bins.names))
    )
    coded_df, read_codes = bins.code_in_tasks(design)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = read_codes(batch)
            masks = to_matrix(batch["_wanted"], len(ensembles)).T
            batch = batch.drop_columns(["codes", "_wanted"])
            for (name, trees), mask in zip(ensembles.items(), masks):
                selected = CodedColumns(
                    codes.compress(mask, axis=1).__getitem__, layout
                )
                preds = np.zeros(len(batch))
                preds[mask] = sum(map(selected.values, trees))
                batch = batch.append_column(name, pa.array(preds, mask=~mask))
            yield batch

    filter_flags = array(*(coalesce(filters[name], lit(False)) for name in models))
    schema = (
        coded_df.drop("codes")
        .withColumns(dict.fromkeys(models, lit(0.0)))
        .schema.toNullable()
    )
    return coded_df.withColumn("_wanted", filter_flags).mapInArrow(predict, schema)


def _extract_trees(
    model: BoostedModel, parsed_nodes: list[tuple[str, str, str]], bins: Bins
) -> list[Node]:
    """Return the base prediction and the trees as nodes that split on the codes of ``bins``.

    Column indices past the end of ``bins.names`` refer to a second copy of the columns, where missing values sort high.
    """
    names = model.columns.names
    name_to_idx = {name: idx for idx, name in enumerate(bins.names)}
    upper_bounds = bins.highest_values()
    stack = [Node(model.base)]
    for column, threshold, value in reversed(parsed_nodes):
        if value:
            stack.append(Node(float(value)))
            continue
        idx, is_missing_high = (
            name_to_idx[names[int(column)]],
            int(column) >= model.columns.first_high,
        )
        code = int(upper_bounds[idx].searchsorted(float(threshold)))
        stack.append(
            Node(
                0.0,
                idx + is_missing_high * len(name_to_idx),
                code,
                stack.pop(),
                stack.pop(),
            )
        )
    return stack
