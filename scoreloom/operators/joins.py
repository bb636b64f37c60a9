"""Skew-aware many-to-one joins."""

import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from scoreloom.operators import partitioning
from scoreloom.sources.workspace import materialize

SALTS_PER_TASK = 4
PROBE_SAMPLE_BYTES = 2 << 20
MIN_PROBE_FRACTION = 0.01

USER_BLOCK = "_user_block"
ROWS_PER_USER_BLOCK = 1_000_000
# Maximum stored bytes of an unfiltered lookup table that one block may receive and hold in a hash table.
UNFILTERED_BYTES_PER_BLOCK = 16 << 20


def lookup_join(
    fact_df: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    salt_by: str = "row_id",
    null_safe: bool = False,
    keys_from: DataFrame | None = None,
    skewed: bool = False,
) -> DataFrame:
    """Join ``fact_df`` to a lookup ``table`` with one or a few rows per key. The result matches a regular join.

    The join strategy depends on the input sizes:

    - If the table is within the session's broadcast threshold, Spark plans the join.
    - If the facts come from :func:`repartition_by_user`, the table is co-partitioned with them and they aren't shuffled.
    - If the facts are within the threshold (e.g. a micro-batch), a semi join pre-filters the table to avoid shuffling it.
    - Otherwise hot keys are salted: their facts are spread over several tasks by a hash of ``salt_by``, and their table
      rows are replicated for each salt.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. With ``null_safe``, null keys match each other.
    ``keys_from`` is a cheaper DataFrame containing all the facts' values of some or all join keys, with a similar
    distribution. Facts that fit in one task are only checked for hot keys if ``skewed`` is set.
    """
    keys = [on] if isinstance(on, str) else list(on)
    keys_from = fact_df if keys_from is None else keys_from

    if not partitioning.is_broadcastable(table):
        if USER_BLOCK in fact_df.columns:
            copartitioned_df = _copartition_with_facts(
                table, fact_df, keys, keys_from, null_safe
            )
            return equi_join(
                fact_df, copartitioned_df, keys, how, null_safe, USER_BLOCK
            )
        if partitioning.is_broadcastable(keys_from):
            key_hash = _key_hash(keys_from, keys)
            table = table.join(
                keys_from.select(key_hash.alias("_wanted")),
                key_hash == col("_wanted"),
                "left_semi",
            )
        elif skewed or not partitioning.fits_one_task(fact_df):
            if partitioning.can_use_hash_join(table):
                table = table.hint("shuffle_hash")
            # Check keys_from first: sampling the facts runs all their upstream joins, and a composite key can only
            # be hot if each of its columns is.
            n_salts = salts_per_key(keys_from, keys)
            if n_salts is not None and not set(keys) <= set(keys_from.columns):
                n_salts = salts_per_key(fact_df, keys)
            if n_salts is not None:
                fact_df = fact_df.withColumn("_salt", pmod(F.hash(salt_by), n_salts))
                table = table.withColumn(
                    "_salt", explode(sequence(lit(0), n_salts - 1))
                )
                return equi_join(fact_df, table, keys, how, null_safe, "_salt").drop(
                    "_salt"
                )
    return equi_join(fact_df, table, keys, how, null_safe)


def repartition_by_user(
    rows: DataFrame, *tables: DataFrame, salt_by: str = "row_id", weight: int = 1
) -> DataFrame:
    """Partition narrow ``rows`` into user blocks, so that a :func:`lookup_join` to ``tables`` won't reshuffle them.

    Adds the ``USER_BLOCK`` column, which the caller must drop. Block sizes are bounded, with each row counted
    ``weight`` times, and only hot users span multiple blocks. If the rows or all the tables can be broadcast,
    repartitioning has no benefit and the rows are returned unchanged.
    """
    can_broadcast = partitioning.is_broadcastable
    if (
        USER_BLOCK in rows.columns
        or all(map(can_broadcast, tables))
        or can_broadcast(rows)
    ):
        return rows
    spark, n_rows = rows.sparkSession, rows.count()
    n_blocks = compute_block_count(spark, weight * n_rows)
    n_salts = salts_per_key(rows, ["user_id"], n_blocks)
    block_id = _user_block_id(
        col("user_id"),
        n_blocks,
        0 if n_salts is None else pmod(F.hash(salt_by), n_salts),
    )
    has_few_keys = 8 * n_rows <= partitioning.get_broadcast_threshold(spark)
    layout = {
        "n_blocks": n_blocks,
        "whole_users": n_salts is None,
        "few_keys": has_few_keys,
    }
    return rows.select(
        "*", block_id.alias(USER_BLOCK, metadata=layout)
    ).repartitionById(n_blocks, USER_BLOCK)


def compute_block_count(spark: SparkSession, n_rows: int) -> int:
    """Return the number of blocks needed to keep the rows per task bounded."""
    # Use at least two: Spark doesn't treat two single-partition join sides as co-partitioned.
    return max(
        2,
        partitioning.get_shuffle_partitions(spark),
        math.ceil(n_rows / ROWS_PER_USER_BLOCK),
    )


def get_user_grouping_columns(rows: DataFrame) -> list[str]:
    """Return the columns for grouping by user. After :func:`repartition_by_user`, they usually avoid a shuffle."""
    return [USER_BLOCK, "user_id"] if _has_colocated_users(rows) else ["user_id"]


def _has_colocated_users(rows: DataFrame) -> bool:
    return (
        USER_BLOCK in rows.columns and rows.schema[USER_BLOCK].metadata["whole_users"]
    )


def _user_block_id(user_id: Column, n_blocks: int, salt: Column | int = 0) -> Column:
    return pmod(F.hash(user_id).cast("long") + salt, lit(n_blocks)).cast("int")


def _copartition_with_facts(
    table: DataFrame,
    fact_df: DataFrame,
    keys: list[str],
    keys_from: DataFrame,
    null_safe: bool,
) -> DataFrame:
    """Partition ``table`` like ``fact_df``, routing each row to its user's block or to every block with its key."""
    layout = fact_df.schema[USER_BLOCK].metadata
    is_per_user = keys == ["user_id"]
    n_blocks = layout["n_blocks"]
    hashes_match = (
        "user_id" in keys
        and table.schema["user_id"].dataType == fact_df.schema["user_id"].dataType
    )
    table_fits = (
        is_per_user
        or partitioning.estimate_input_bytes(table)
        <= UNFILTERED_BYTES_PER_BLOCK * n_blocks
    )
    if hashes_match and table_fits and layout["whole_users"] and not layout["few_keys"]:
        routed_df = table.withColumn(
            USER_BLOCK, _user_block_id(col("user_id"), n_blocks)
        )
    else:
        key_source_df = (
            keys_from if {USER_BLOCK, *keys} <= set(keys_from.columns) else fact_df
        )
        key_df = key_source_df.select(USER_BLOCK, *keys).distinct()
        if layout["few_keys"]:
            key_df = broadcast(key_df)
        elif table_fits and not (null_safe or is_per_user):
            # There can be one key per fact row, so stream the keys unsorted and hash the bounded table partitions.
            key_df = key_df.repartition(n_blocks, *keys)
            table = table.repartition(n_blocks, *keys).hint("shuffle_hash")
        elif partitioning.can_use_hash_join(table):
            table = table.hint("shuffle_hash")
        routed_df = equi_join(key_df, table, keys, "inner", null_safe)
    return routed_df.repartitionById(n_blocks, USER_BLOCK).hint(
        "merge" if is_per_user else "shuffle_hash"
    )


def assign_cogroup_blocks(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    block_rows: int,
    salt_by: str,
) -> tuple[DataFrame, DataFrame]:
    """Add a ``block`` column to both sides to bound cogroup size, salting ``rows`` and replicating ``table`` rows."""
    counts = materialize(
        rows.groupBy(*keys).agg(ceil(F.count("*") / block_rows).alias("block"))
    )
    salted = lookup_join(rows, counts, keys, salt_by=salt_by).withColumn(
        "block", pmod(xxhash64(salt_by), "block")
    )
    return salted, table.join(counts, list(keys)).withColumn(
        "block", explode(sequence(lit(0), col("block") - 1))
    )


def salts_per_key(
    df: DataFrame, keys: Sequence[str], n_tasks: int | None = None
) -> Column | None:
    """Return a column with each key's salt count, based on its frequency in ``df``, or None if no key is hot.

    A key is hot if it fills at least half a task, so the number of hot keys and their total salt count are both linear
    in ``n_tasks``, which defaults to the shuffle partition count. Frequencies are estimated from a sample; sampling
    error only affects load balancing.
    """
    n_tasks = n_tasks or partitioning.get_shuffle_partitions(df.sparkSession)
    key_hash = _key_hash(df, keys)
    fraction = min(
        1.0,
        max(
            MIN_PROBE_FRACTION,
            PROBE_SAMPLE_BYTES / max(1, partitioning.estimate_input_bytes(df)),
        ),
    )
    sample_df = df.select(key_hash.alias("key")).sample(fraction, seed=0)
    counts = dict(
        sample_df.rollup("key")
        .count()
        .orderBy(desc("count"), "key")
        .take(2 * n_tasks + 1)
    )
    total = counts.pop(None, 0)
    keys_by_salt_count = defaultdict(list)
    for key, count in counts.items():
        if count >= total / n_tasks / 2:
            keys_by_salt_count[
                2 ** math.ceil(math.log2(SALTS_PER_TASK * n_tasks * count / total))
            ].append(key)
    if not keys_by_salt_count:
        return None
    return coalesce(
        *(
            when(key_hash.isin(hot_keys), n)
            for n, hot_keys in keys_by_salt_count.items()
        ),
        lit(1),
    )


def _key_hash(df: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the ``keys`` present in ``df``, cast to its column types so that both sides of a join hash identically."""
    dtypes = dict(df.dtypes)
    return xxhash64(*(col(key).cast(dtypes[key]) for key in keys if key in dtypes))


def equi_join(
    fact_df: DataFrame,
    table: DataFrame,
    keys: list[str],
    how: str,
    null_safe: bool,
    *non_null_keys: str,
) -> DataFrame:
    """Join on ``keys`` and ``non_null_keys``, using null-safe equality for ``keys`` if ``null_safe`` is set."""
    if not null_safe:
        return fact_df.join(table, [*keys, *non_null_keys], how)
    aliases = {key: f"_table_{key}" for key in (*keys, *non_null_keys)}
    conditions = [col(key).eqNullSafe(col(aliases[key])) for key in keys]
    conditions += [col(key) == col(aliases[key]) for key in non_null_keys]
    return fact_df.join(table.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )
