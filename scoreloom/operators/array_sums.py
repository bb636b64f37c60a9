"""Sum fixed-size NumPy arrays across partitions."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

MAX_GATHERED_VALUES = 16_000_000
MAX_COLLECTED_VALUES = 100_000

_PIECE_SCHEMA = "start bigint, task bigint, piece binary"


def sum_over_partitions(
    frame: DataFrame,
    partial: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    size: int,
    n_partials: int = 0,
) -> np.ndarray:
    """Sum ``partial(batches)``, a flat array of ``size`` doubles, over the partitions of ``frame``.

    Partial results are collected directly to the driver if that transfers at most ``MAX_COLLECTED_VALUES`` more values
    than their sum would. Otherwise they are split into chunks and reduced in a shuffle first, where no task receives
    more than ``MAX_GATHERED_VALUES`` at a time. They are summed in partition order, so the result is deterministic.

    Counting a DataFrame's partitions runs its shuffles an extra time, so pass an estimate as ``n_partials`` unless it
    is cached.
    """
    n_partials = n_partials or max(1, frame.rdd.getNumPartitions())
    chunk_size = max(1, MAX_GATHERED_VALUES // n_partials)

    def compute_partial_chunks(batches):
        values = partial(batches)
        partition_id = TaskContext.get().partitionId()
        starts = range(0, size, chunk_size)
        chunks = [values[start : start + chunk_size].tobytes() for start in starts]
        yield pa.record_batch(
            {
                "start": list(starts),
                "task": [partition_id] * len(chunks),
                "piece": chunks,
            }
        )

    def sum_chunks(group):
        total = sum(
            np.frombuffer(chunk.as_buffer()) for chunk in group.sort_by("task")["piece"]
        )
        return pa.table(
            {"start": group["start"][:1], "task": [0], "piece": [total.tobytes()]}
        )

    chunks_df = frame.mapInArrow(compute_partial_chunks, _PIECE_SCHEMA)
    if chunk_size < size or (n_partials - 1) * size > MAX_COLLECTED_VALUES:
        chunks_df = chunks_df.groupBy("start").applyInArrow(sum_chunks, _PIECE_SCHEMA)
    collected = chunks_df.toArrow().sort_by("task")
    result = np.zeros(size)
    for start, chunk in zip(collected["start"].to_pylist(), collected["piece"]):
        result[start : start + chunk_size] += np.frombuffer(chunk.as_buffer())
    return result
