"""Input size estimates and heuristics for choosing join strategies and parallelism."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

# All sizes are on-disk bytes; the same rows take several times more space in memory.
SMALL_INPUT_BYTES = 32 << 20
HASH_TABLE_BYTES = 8 << 20
MIN_SCAN_SPLIT_BYTES = 4 << 20
MIN_BYTES_PER_CORE = 128 << 10

# Bounds on the bin codes a task holds in memory. Tasks only grow past the minimum once PREFERRED_TASK_COUNT is reached.
MIN_VALUES_PER_TASK = 2_000_000
MAX_VALUES_PER_TASK = 100_000_000
PREFERRED_TASK_COUNT = 8


def estimate_input_bytes(frame: DataFrame) -> int:
    """Estimate the stored size of all inputs to ``frame`` without running a job. Unknown sizes count as very large."""
    leaves = frame._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(i).computeStats().sizeInBytes()))
        for i in range(leaves.size())
    )


def fits_one_task(frame: DataFrame) -> bool:
    return estimate_input_bytes(frame) <= SMALL_INPUT_BYTES


def is_broadcastable(frame: DataFrame) -> bool:
    """Return whether ``frame`` is within the session's auto-broadcast join threshold."""
    return estimate_input_bytes(frame) <= get_broadcast_threshold(frame.sparkSession)


def get_broadcast_threshold(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def can_use_hash_join(frame: DataFrame) -> bool:
    """Return whether each shuffle partition of ``frame`` fits in memory for a hash join, assuming no key skew."""
    return estimate_input_bytes(frame) <= HASH_TABLE_BYTES * get_shuffle_partitions(
        frame.sparkSession
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().numShufflePartitions()


def compute_task_count(n_values: int) -> int:
    """Return the task count for fitting ``n_values`` bin codes. Fewer is better: each emits histograms per node."""
    return max(
        min(PREFERRED_TASK_COUNT, n_values // MIN_VALUES_PER_TASK),
        n_values // MAX_VALUES_PER_TASK + 1,
    )


def repartition_small_input(
    frame: DataFrame, by: str = "shiftright(row_id, 8)"
) -> DataFrame:
    """Repartition a small input across the available cores before it is widened or exploded.

    A few megabytes of ids are read by one or two tasks, which would then do all the downstream work. Large or many-file
    inputs are already split by the scan and are returned unchanged, so this never adds a large shuffle.
    By default adjacent rows stay together, since they tend to share a user and so benefit from partial aggregation.
    """
    n_cores = frame.sparkSession.sparkContext.defaultParallelism
    n_bytes = estimate_input_bytes(frame)
    if (
        not 2 * MIN_BYTES_PER_CORE <= n_bytes <= n_cores * MIN_SCAN_SPLIT_BYTES
        or len(frame.inputFiles()) >= n_cores
    ):
        return frame
    return frame.repartition(min(n_cores, n_bytes // MIN_BYTES_PER_CORE), expr(by))
