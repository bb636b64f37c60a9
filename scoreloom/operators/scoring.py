"""Batch scoring with multiple models, with a limit on the serialized model size per task."""

import logging
from collections.abc import Mapping, Sequence
from itertools import groupby

from pyspark.ml.wrapper import JavaModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from scoreloom.operators.boosting import BoostedModel
from scoreloom.operators.coded_scoring import predict_from_codes
from scoreloom.operators.design import Design, assemble_feature_array
from scoreloom.operators.estimators import EstimatorModel
from scoreloom.operators.trees import measure_serialized_bytes, with_prediction
from scoreloom.sources.workspace import Scratch

logger = logging.getLogger(__name__)

Model = BoostedModel | EstimatorModel

# About 5,000 trees of 64 leaves.
MAX_TASK_BYTES = 32 << 20
# Scoring from bin codes evaluates every split for every row, so models with more nodes per feature than this use
# tree traversal on the joined feature rows instead.
MAX_CODED_NODES_PER_FEATURE = 200


def with_predictions(
    design: Design,
    models: Mapping[str, Model],
    row_filters: Mapping[str, Column] | None = None,
    max_task_bytes: int = MAX_TASK_BYTES,
    show: Sequence[str] = (),
) -> DataFrame:
    """Return the design's rows with one column of unclamped predictions per model, named after the model.

    A prediction is null for rows that do not match the model's entry in ``row_filters``. Categorical features and
    those listed in ``show`` are retained; other feature columns are dropped.

    Models whose combined size exceeds ``max_task_bytes`` are split into slices of trees and applied in multiple
    passes. Only the base columns and partial sums are materialized between passes, and the results are identical
    however the trees are sliced. Small boosted models score large inputs from user and title bin codes, with the
    same result.
    """
    output_cols = dict.fromkeys(
        [*design.rows.columns, *design.categorical, *show, *models]
    )
    filters = {name: (row_filters or {}).get(name, lit(True)) for name in models}
    passes = plan_scoring_passes(design.rows.sparkSession, models, max_task_bytes)
    if len(passes) == 1 and not show and _can_score_from_codes(design, models):
        return predict_from_codes(design, models, filters).select(*output_cols)
    df = design.rows.withColumns(
        {name: lit(model.base) for name, model in models.items()}
    )
    scratch = Scratch()
    checkpoint_cols = df.columns
    for pass_index, parts in enumerate(passes):
        df = design.attach(
            scratch.replace(df.select(*checkpoint_cols)) if pass_index else df
        )
        for columns, group in groupby(parts, lambda part: models[part[0]].columns):
            features = assemble_feature_array(
                df, design.select(columns.feature_names).layout, finite=True
            )
            df = df.withColumn("features", features).withColumn(
                "features", columns.vector()
            )
            for name, part in group:
                # Spark evaluates the prediction only for rows that match the filter.
                partial_sum = when(filters[name], col(name) + col("prediction"))
                df = (
                    with_prediction(df, part)
                    .withColumn(name, partial_sum)
                    .drop("prediction")
                )
    return df.select(*output_cols)


def _can_score_from_codes(design: Design, models: Mapping[str, Model]) -> bool:
    def is_eligible(model: Model) -> bool:
        if not isinstance(model, BoostedModel) or model.columns.categories:
            return False
        is_small = model.trees.totalNumNodes <= MAX_CODED_NODES_PER_FEATURE * len(
            model.feature_names
        )
        return is_small and bool(design.select(model.feature_names).by_side()[0])

    return {"codes", *models}.isdisjoint(design.rows.columns) and all(
        map(is_eligible, models.values())
    )


def plan_scoring_passes(
    spark: SparkSession, models: Mapping[str, Model], max_task_bytes: int
) -> list[list[tuple[str, JavaModel]]]:
    """Group ``(model name, model part)`` pairs into passes whose serialized size is at most ``max_task_bytes``."""
    passes, remaining_bytes = [], 0
    for name, model in models.items():
        for part in model.parts(spark, max_task_bytes):
            if (size := measure_serialized_bytes(spark, part)) > max_task_bytes:
                raise ValueError(
                    f"A part of {name} that cannot be divided takes {size} bytes; raise max_task_bytes."
                )
            if size > remaining_bytes:
                passes.append([])
                remaining_bytes = max_task_bytes
            passes[-1].append((name, part))
            remaining_bytes -= size
    if len(passes) > 1:
        logger.info("The models are applied in %d passes.", len(passes))
    return passes
