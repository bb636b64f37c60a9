"""Counts and joins computed during training must be reused rather than recomputed."""

from dataclasses import replace

from scoreloom.operators.binning import Bins
from scoreloom.operators.features import PlainFeatures
from scoreloom.plans.models import cv_predict
from scoreloom.sources.inputs import Inputs
from tests.helpers import assert_same_rows, get_query_plan


def test_training_rows_are_joined_to_franchise_counts_once(spark, odd_dir, as_if_large):
    inputs = Inputs(spark, odd_dir)
    features = PlainFeatures.build(inputs.interactions, inputs.catalogue, inputs.genres)
    baseline = features.design(inputs.train)
    materialized = features.training_design(inputs.train)
    _, per_row = materialized.by_side()
    assert per_row.names == ["user_franchise_count"] and "Join" not in get_query_plan(
        per_row.assemble()
    )
    assert_same_rows(
        materialized.assemble(True).select("row_id", "features"),
        baseline.assemble(True)["row_id", "features"],
    )
    bins = Bins.at_thresholds(
        (name, edge) for name in baseline.names for edge in (0, 1, 2, 5, 100)
    )
    assert_same_rows(
        bins.code(materialized).select("row_id", "codes"),
        bins.code(baseline).select("row_id", "codes"),
    )
