"""Results computed on the user and title side tables must match those computed on the fully joined rows."""

from dataclasses import replace

import numpy as np
import pytest

from scoreloom.operators import binning, profiling
from scoreloom.operators import design as design_module
from scoreloom.operators.features import PlainFeatures
from scoreloom.sources.inputs import Inputs
from tests.helpers import assert_same_rows, get_shuffle_columns


@pytest.fixture(scope="module")
def inputs(spark, odd_dir):
    return Inputs(spark, odd_dir)


@pytest.fixture(scope="module")
def features(inputs):
    """Build features with some users excluded, so their rows fall back to default values."""
    return PlainFeatures.build(
        inputs.interactions.filter("user_id % 3 != 0"), inputs.catalogue, inputs.genres
    )


@pytest.fixture
def designs(inputs, features, monkeypatch):
    """Return two variants of a design: one that requires the feature join, and one that fails if it is attempted."""
    monkeypatch.setattr(design_module, "is_broadcastable", lambda _: False)
    design = features.design(inputs.interactions)
    return replace(design, side_tables=None), replace(
        design, attach=lambda _: pytest.fail("The rows were widened.")
    )


def test_histograms_are_computed_without_feature_join(designs):
    wide, narrow = designs
    exact = binning._compute_histograms(wide, dict.fromkeys(wide.names, 1), 512)
    for actual, expected in zip(
        binning._compute_exact_histograms(narrow, list(exact.values())),
        exact.values(),
        strict=True,
    ):
        assert (list(actual.bounds), list(actual.counts)) == (
            list(expected.bounds),
            list(expected.counts),
        )


def test_derived_features_and_duplicate_titles_fall_back_to_per_row_evaluation(
    features, designs
):
    _, narrow = designs
    _, per_row = narrow.with_derived({"members": "members + row_id"}).by_side()
    assert per_row.names == ["members", "user_franchise_count"]
    with_duplicates = replace(
        features, titles=features.titles.union(features.titles)
    ).design(narrow.rows)
    assert with_duplicates.by_side() == ([], with_duplicates)


def test_rows_are_joined_to_bin_codes_instead_of_raw_features(designs, request):
    wide, narrow = (design.select(design.names[::-1]) for design in designs)
    bins = binning.Bins.fit(wide, 16)
    expected = bins.code(wide).toArrow()
    request.getfixturevalue("as_if_large")
    actual = bins.code(narrow)
    shuffles = get_shuffle_columns(actual)
    assert not any({"members", "genre_counts"} & columns for columns in shuffles)
    assert sum("row_id" in columns for columns in shuffles) == 1
    assert_same_rows(actual, expected)


def test_profiles_are_computed_without_feature_join(designs):
    expected, actual = (
        profiling.profile_features(design, "split") for design in designs
    )
    assert_same_rows(actual, expected)


def test_correlations_are_computed_without_feature_join(designs):
    expected, actual = (
        profiling.correlate_features(design, "score") for design in designs
    )
    assert_same_rows(actual, expected)


def test_quantiles_are_computed_without_feature_join(designs):
    wide, narrow = designs
    columns = np.array([row.features for row in wide.assemble().collect()], float).T
    finite = {
        name: column[np.isfinite(column)]
        for name, column in zip(wide.names, columns)
        if np.isfinite(column).any()
    }
    cuts = profiling.compute_quantile_cuts(narrow, 20).collect()
    assert sorted(cut[:2] for cut in cuts) == [
        (name, cut_no) for name in sorted(finite) for cut_no in range(1, 20)
    ]
    for name, cut_no, value, n_values in cuts:
        column = finite[name]
        assert n_values == len(column) and value in column
        assert (
            (column < value).mean() - 0.0005
            <= cut_no / 20
            <= (column <= value).mean() + 0.0005
        )
