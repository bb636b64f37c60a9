from scoreloom.operators.folds import FoldScheme
from scoreloom.preprocessing import FeatureStore
from scoreloom.sources.inputs import Inputs
from tests.helpers import assert_same_rows, get_query_plan


def test_stored_fold_assignments_are_read_without_join(spark, odd_dir, tmp_path):
    inputs = Inputs(spark, odd_dir)
    scheme = FoldScheme()
    actual = FeatureStore(inputs, str(tmp_path))._rows(scheme)
    expected = scheme.assign(inputs.train)
    assert "Join" not in get_query_plan(actual)
    assert_same_rows(actual.filter("split = 'train'")[expected.columns], expected)
