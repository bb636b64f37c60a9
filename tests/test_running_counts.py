from scoreloom.operators import joins
from scoreloom.sources.inputs import Inputs
from scoreloom.streaming.consumers import UserCountsConsumer
from tests.helpers import assert_same_rows, get_shuffle_columns


def test_counts_are_computed_without_shuffling_exploded_tags(
    spark, odd_dir, tmp_path, request, monkeypatch
):
    inputs = Inputs(spark, odd_dir)
    consumer = UserCountsConsumer(
        str(tmp_path), inputs.interactions, inputs.catalogue, inputs.fingerprint()
    )
    request.getfixturevalue("as_if_large")
    monkeypatch.setattr(joins, "salts_per_key", lambda *_: None)
    actual = consumer._count(inputs.interactions, "row_id")
    assert not any("attr_value" in columns for columns in get_shuffle_columns(actual))
    assert_same_rows(actual, consumer.result())
