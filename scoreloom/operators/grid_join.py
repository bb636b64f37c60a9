"""Join narrow rows to wide user and title tables without shuffling the wide joined rows.

Tasks form a grid of user blocks by title blocks. Each row is routed to the task for its two blocks, and each task
receives only the lookup rows it needs. A user row is therefore replicated at most once per title block, and a title
row at most once per user block. Titles use a hash join and users a streaming sort-merge join, so the number of blocks
required depends only on the size of the title table, not on the number of rows.
"""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, broadcast, count, lit, pmod, zeroifnull

from scoreloom.operators.joins import equi_join, salts_per_key
from scoreloom.operators.partitioning import (
    get_broadcast_threshold,
    get_shuffle_partitions,
)

TASK_COLUMN = "_task"
# Maximum size of a task's title hash table.
TITLE_BLOCK_BYTES = 256 << 20


class JoinGrid(NamedTuple):
    n_user_blocks: int
    n_title_blocks: int

    @property
    def n_tasks(self) -> int:
        return self.n_user_blocks * self.n_title_blocks

    @classmethod
    def of(cls, rows: DataFrame, users: DataFrame, titles: DataFrame) -> "JoinGrid":
        """Choose the grid that replicates the fewest lookup rows while keeping tasks within ``TITLE_BLOCK_BYTES``."""
        # Spark doesn't treat two single-partition join inputs as co-partitioned.
        min_tasks = max(2, get_shuffle_partitions(rows.sparkSession))
        n_titles, title_bytes = titles.agg(
            count("*"), zeroifnull(F.sum(_estimate_row_bytes(titles)))
        ).first()
        n_title_blocks = max(1, math.ceil(title_bytes / TITLE_BLOCK_BYTES))
        title_grid = cls(math.ceil(min_tasks / n_title_blocks), n_title_blocks)
        if n_title_blocks == 1:
            return title_grid

        # With very many title blocks, few of a user's rows would share a task. It is then cheaper to partition by user
        # only, into tasks with so few rows that any titles they reference fit in the hash table.
        n_rows, n_users = rows.count(), users.count()
        user_grid = cls(
            max(min_tasks, math.ceil(n_rows * n_title_blocks / n_titles)), 1
        )
        return min(
            title_grid,
            user_grid,
            key=lambda grid: grid.copies(n_rows, n_users, n_titles),
        )

    def copies(self, n_rows: int, n_users: int, n_titles: int) -> float:
        """Estimate the number of lookup rows shuffled, assuming rows are spread uniformly over users and titles."""
        max_copies = n_users * self.n_title_blocks, n_titles * self.n_user_blocks
        return sum(-n * math.expm1(-n_rows / n) for n in max_copies if n)


def grid_lookup_join(
    rows: DataFrame, users: DataFrame, titles: DataFrame, salt_by: str = "row_id"
) -> DataFrame:
    """Left-join ``rows`` to ``users`` on ``user_id`` and to ``titles`` on ``anime_id``. The title join is null-safe.

    Hot user and title keys are salted across several blocks by a hash of ``salt_by``. For small inputs such as
    samples, the join keys are broadcast to filter the lookup tables first, so that unused lookup rows aren't shuffled.
    """
    grid = JoinGrid.of(rows, users, titles)
    can_broadcast_keys = 8 * rows.count() <= get_broadcast_threshold(rows.sparkSession)
    n_blocks = {"user_id": grid.n_user_blocks, "anime_id": grid.n_title_blocks}
    salts = {
        key: salts_per_key(rows, [key], grid.n_tasks) if n > 1 else None
        for key, n in n_blocks.items()
    }

    def get_block_id(key: str) -> Column:
        salt = 0 if salts[key] is None else pmod(F.hash(salt_by, lit(key)), salts[key])
        return pmod(F.hash(key).cast("long") + salt, lit(n_blocks[key]))

    task_id = get_block_id("user_id") * grid.n_title_blocks + get_block_id("anime_id")
    with_task_id = rows.withColumn(TASK_COLUMN, task_id.cast("int"))
    joined = with_task_id.repartitionById(grid.n_tasks, TASK_COLUMN)
    for key, table, strategy in (
        ("user_id", users, "merge"),
        ("anime_id", titles, "shuffle_hash"),
    ):
        null_safe = key == "anime_id"
        task_keys = with_task_id.select(TASK_COLUMN, key).distinct()
        lookup_rows = equi_join(
            broadcast(task_keys) if can_broadcast_keys else task_keys,
            table,
            [key],
            "inner",
            null_safe,
        )
        partitioned_lookup = lookup_rows.repartitionById(
            grid.n_tasks, TASK_COLUMN
        ).hint(strategy)
        joined = equi_join(
            joined, partitioned_lookup, [key], "left", null_safe, TASK_COLUMN
        )
    return joined.drop(TASK_COLUMN)


def _estimate_row_bytes(table: DataFrame) -> Column:
    """Estimate a row's in-memory size at eight bytes per array element and per column."""
    array_sizes = (
        zeroifnull(array_size(name)) + 2
        for name, dtype in table.dtypes
        if dtype.startswith("array")
    )
    return 8 * sum(array_sizes, lit(len(table.columns)).cast("long"))
