import numpy as np

from scoreloom.operators.array_sums import sum_over_partitions


def test_large_partial_sums_are_aggregated_before_collect(spark, monkeypatch):
    input_df = spark.range(0, 6, numPartitions=6)
    collected_bytes = []

    def spy_to_arrow(df, original_to_arrow=type(input_df).toArrow):
        table = original_to_arrow(df)
        collected_bytes.append(table.nbytes)
        return table

    monkeypatch.setattr(type(input_df), "toArrow", spy_to_arrow)
    total = sum_over_partitions(
        input_df, lambda batches: np.full(50_000, float(sum(map(len, batches)))), 50_000
    )
    assert (total == 6).all() and sum(collected_bytes) < 1.1 * total.nbytes
