"""Split a stored backlog into batches for incremental processing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def split_into_batches(
    df: DataFrame, arrival_col: Column, n_batches: int
) -> list[DataFrame]:
    """Split ``df`` into ascending equal-width ranges of ``arrival_col`` (a non-null integer). Batches may be empty."""
    min_arrival, max_arrival = (
        bound or 0 for bound in df.agg(F.min(arrival_col), F.max(arrival_col)).first()
    )
    upper_bounds = [
        min_arrival + (max_arrival - min_arrival) * (batch + 1) // n_batches
        for batch in range(n_batches)
    ]
    return [df.filter(arrival_col <= upper_bounds[0])] + [
        df.filter((arrival_col > lower) & (arrival_col <= upper))
        for lower, upper in zip(upper_bounds, upper_bounds[1:])
    ]
