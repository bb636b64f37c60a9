"""Exact k-nearest neighbours of each title by cosine similarity of their audiences.

All users are counted, but a *heavy user*, one with very many titles, is never exploded into pairs. Titles with the same
heavy users form an equivalence class, and only the ``k + 1`` titles with the smallest audiences in a class can be
neighbours through heavy users alone. Each class therefore contributes only those candidates, shared heavy users are
counted from bitmasks, and pairwise co-occurrences are computed only from the short title lists of regular users.

Those lists are shuffled to the tasks that own their titles, at four bytes per title. Each task then has complete counts
for its titles and ranks them locally: pairs are generated after the shuffle, and only each title's top few are emitted.
"""

from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_position,
    asc_nulls_first,
    ceil,
    col,
    collect_list,
    count,
    dense_rank,
    desc,
    exists,
    explode,
    expr,
    flatten,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from scoreloom.operators.joins import lookup_join
from scoreloom.operators.numbering import add_row_index
from scoreloom.operators.shared_users import leading_pairs
from scoreloom.sources.workspace import materialize

# A list is replicated to every task that owns one of its titles, so use only as many tasks as this limit requires.
ENTRIES_PER_TASK = 16_000_000
MIN_HOT_AUDIENCE = 1_000
PAIR = ["anime_id", "other_anime_id"]
AUDIENCE_COLUMNS = ["audience", "other_audience"]


def find_nearest_titles(
    interactions: DataFrame,
    k: int = 10,
    chunk_size: int = 1_000,
    max_heavy_users: int = 1_024,
) -> DataFrame:
    """Return up to ``k`` other titles sharing a user with each title, ranked by descending cosine and then by id.

    A heavy user has more than ``chunk_size`` titles, and the bitmasks hold the ``max_heavy_users`` most active ones.
    The rest are counted like regular users, still exactly, in bounded-size tiles distributed across all tasks.
    """
    user_titles = materialize(
        interactions.select("user_id", "anime_id").dropna().distinct()
    )
    users = materialize(
        user_titles.groupBy("user_id").agg(count("*").alias("n_titles"))
    )
    most_active = users.filter(col("n_titles") > chunk_size).orderBy(
        desc("n_titles"), "user_id"
    )
    heavy_user_ids = [row.user_id for row in most_active.take(max_heavy_users)]
    n_words = len(heavy_user_ids) // 64 + 1

    titles = materialize(_build_audiences(user_titles, heavy_user_ids, n_words))
    ranked_titles = add_row_index(titles, ["audience", "anime_id"], "rank").withColumn(
        "rank", col("rank").cast("int")
    )
    chunks = _chunk_user_titles(
        user_titles, users.filter("n_titles > 1"), ranked_titles, chunk_size
    )
    chunks = materialize(
        chunks.withColumn("bit", _heavy_user_bit_index(chunks, heavy_user_ids))
    )
    pairs = _generate_candidate_pairs(chunks, ranked_titles, k, n_words)
    if heavy_user_ids:
        candidates = (
            _top_k_per_group(pairs, "anime_id", k)
            .drop("place")
            .unionByName(_generate_heavy_user_candidates(titles, k, n_words))
        )
        pairs = candidates.groupBy(*PAIR, *AUDIENCE_COLUMNS).agg(
            F.max("n_shared").alias("n_shared")
        )
    cosine = expr("n_shared / sqrt(double(audience) * other_audience)")
    return _top_k_per_group(pairs, "anime_id", k).select(
        *PAIR, "place", "n_shared", cosine.alias("cosine")
    )


def _heavy_user_bit_index(rows: DataFrame, heavy_user_ids: list) -> Column:
    """Return the index of each row's user in ``heavy_user_ids``, or null if absent."""
    user_id = col("user_id")
    id_array = lit(heavy_user_ids).cast(f"array<{dict(rows.dtypes)['user_id']}>")
    return when(
        user_id.isin(heavy_user_ids), array_position(id_array, user_id) - 1
    ).cast("int")


def _build_audiences(
    user_titles: DataFrame, heavy_user_ids: list, n_words: int
) -> DataFrame:
    """Compute each title's user count and a ``mask`` with one bit set for each of its heavy users."""
    word_exprs = ", ".join(
        f"bit_or(if(bit DIV 64 = {word}, shiftleft(1L, bit % 64), 0L))"
        for word in range(n_words)
    )
    return (
        user_titles.withColumn(
            "bit", _heavy_user_bit_index(user_titles, heavy_user_ids)
        )
        .groupBy("anime_id")
        .agg(count("*").alias("audience"), expr(f"array({word_exprs})").alias("mask"))
    )


def _chunk_user_titles(
    user_titles: DataFrame, users: DataFrame, ranked_titles: DataFrame, chunk_size: int
) -> DataFrame:
    """Split each user's title ranks into ``n_chunks`` ``titles`` arrays of up to roughly ``chunk_size`` entries."""
    user_title_ranks = lookup_join(
        user_titles,
        ranked_titles.select("anime_id", "rank"),
        "anime_id",
        salt_by="user_id",
    )
    n_chunks = ceil(col("n_titles") / chunk_size)
    return (
        lookup_join(
            user_title_ranks,
            users,
            "user_id",
            "inner",
            salt_by="rank",
            keys_from=user_titles,
        )
        .groupBy(
            "user_id",
            "n_titles",
            n_chunks.alias("n_chunks"),
            pmod(xxhash64("rank"), n_chunks).alias("chunk"),
        )
        .agg(collect_list("rank").alias("titles"))
    )


def _generate_candidate_pairs(
    chunks: DataFrame, ranked_titles: DataFrame, k: int, n_words: int
) -> DataFrame:
    """Return each title's top pairs among those sharing a regular user, with both audiences and total ``n_shared``.

    A hot title, one that would fill half a task, has no owner. Its pairs come from the tasks that own the other titles,
    and only pairs of two hot titles are aggregated across tasks. N rows yield fewer than sqrt(2N) distinct audience
    sizes and list lengths, so both histograms are small enough to collect.
    """
    regular_chunks = chunks.filter("bit IS NULL")
    list_lengths, n_entries = _collect_histogram(
        regular_chunks, "n_titles", F.sum(size("titles"))
    )
    audiences, n_titles = _collect_histogram(ranked_titles, "audience", count("*"))
    tasks = cores = chunks.sparkSession.sparkContext.defaultParallelism
    while np.minimum(list_lengths, tasks) @ n_entries > tasks * ENTRIES_PER_TASK:
        tasks += cores
    first_hot = int(
        n_titles[audiences <= max(n_entries.sum() / tasks / 2, MIN_HOT_AUDIENCE)].sum()
    )

    hot_chunks = regular_chunks.withColumn(
        "titles", F.filter("titles", lambda rank: rank >= first_hot)
    ).filter("size(titles) > 0")
    left_chunks = hot_chunks.filter("n_chunks > 1").withColumn(
        "partner", expr("explode(sequence(0, n_chunks - 1))")
    )
    right_chunks = left_chunks.selectExpr(
        "user_id", "partner AS chunk", "chunk AS partner", "titles AS others"
    )
    single_chunk = hot_chunks.filter("n_chunks = 1").selectExpr(
        "titles", "titles AS others"
    )
    tiles = single_chunk.union(
        left_chunks.join(right_chunks, ["user_id", "chunk", "partner"]).select(
            *single_chunk.columns
        )
    )
    hot_pairs = tiles.withColumn("rank", explode("titles")).withColumn(
        "other_rank", explode("others")
    )
    hot_pairs = (
        hot_pairs.filter("rank != other_rank").groupBy("rank", "other_rank").count()
    )

    def join_titles(pairs: DataFrame, n_shared: Column) -> DataFrame:
        joined = pairs.join(ranked_titles, "rank").join(
            _add_other_prefix(ranked_titles), "other_rank"
        )
        return joined.select(*PAIR, *AUDIENCE_COLUMNS, n_shared.alias("n_shared"))

    rank_pairs = partial(
        leading_pairs,
        audiences=audiences,
        ends=n_titles.cumsum(),
        first_hot=first_hot,
        n_words=n_words,
        k=k,
    )
    local_pairs = _sent_to_owners(chunks, tasks, first_hot).mapInArrow(
        rank_pairs, "rank int, other_rank int, count bigint"
    )
    return join_titles(local_pairs, col("count")).union(
        join_titles(hot_pairs, col("count") + _count_shared_heavy_users(n_words))
    )


def _collect_histogram(rows: DataFrame, by: str, agg_expr: Column) -> np.ndarray:
    """Collect the distinct values of ``by`` in ascending order, along with ``agg_expr`` for each."""
    return (
        np.array(sorted(rows.groupBy(by).agg(agg_expr).collect()), np.int64)
        .reshape(-1, 2)
        .T
    )


def _sent_to_owners(chunks: DataFrame, tasks: int, first_hot: int) -> DataFrame:
    """Repartition chunks to the tasks that own their users' titles.

    Each row holds a chunk as ``others`` and that user's ``titles`` owned by the task. Heavy users' chunks are
    replicated to every task and sorted last.
    """

    def get_owner_task(rank: Column) -> Column:
        return when(rank < first_hot, pmod(F.hash(rank), lit(tasks)))

    regular_chunks = chunks.filter("bit IS NULL").withColumn("others", col("titles"))
    task_chunks = regular_chunks.withColumn(
        "task",
        explode(array_distinct(array_compact(transform("titles", get_owner_task)))),
    )
    task_chunks = task_chunks.withColumn(
        "titles", F.filter("titles", lambda rank: get_owner_task(rank) == col("task"))
    )
    single_chunk = task_chunks.filter("n_chunks = 1").select(
        "task", "bit", "titles", "others"
    )
    multi_chunk = (
        task_chunks.filter("n_chunks > 1")
        .groupBy("user_id", "task")
        .agg(flatten(collect_list("titles")).alias("titles"))
        .join(
            regular_chunks.filter("n_chunks > 1")
            .drop("titles")
            .withColumn("task", _explode_task_ids(tasks)),
            ["user_id", "task"],
        )
    )
    heavy_chunks = (
        chunks.filter("bit IS NOT NULL")
        .selectExpr("bit", "titles AS others")
        .withColumn("task", _explode_task_ids(tasks))
    )
    all_chunks = single_chunk.union(
        multi_chunk.select(*single_chunk.columns)
    ).unionByName(heavy_chunks, allowMissingColumns=True)
    return (
        all_chunks.repartitionById(tasks, "task")
        .sortWithinPartitions(asc_nulls_first("bit"))
        .drop("task")
    )


def _explode_task_ids(tasks: int) -> Column:
    return explode(sequence(lit(0), lit(tasks - 1)))


def _generate_heavy_user_candidates(
    titles: DataFrame, k: int, n_words: int
) -> DataFrame:
    """Return each title's nearest neighbour candidates, counting only shared heavy users."""
    heavy_user_titles = titles.filter(exists("mask", lambda word: word != 0))
    rank_in_class = row_number().over(
        Window.partitionBy("mask").orderBy("audience", "anime_id")
    )
    candidates = materialize(
        heavy_user_titles.withColumn("place", rank_in_class).filter(
            col("place") <= k + 1
        )
    )

    def explode_set_bits(mask_col: str) -> Column:
        return expr(
            f"explode(filter(sequence(0, {64 * n_words - 1}), i -> getbit({mask_col}[i DIV 64], i % 64) = 1))"
        )

    tasks = titles.sparkSession.sparkContext.defaultParallelism
    classes = candidates.filter("place = 1").select(
        "mask", pmod(F.hash("mask"), lit(tasks)).alias("salt")
    )
    salted_candidates = _add_other_prefix(candidates).withColumn(
        "salt", _explode_task_ids(tasks)
    )
    matches = (
        classes.withColumn("bit", explode_set_bits("mask"))
        .repartition(tasks, "bit", "salt")
        .join(
            salted_candidates.withColumn("bit", explode_set_bits("other_mask")),
            ["bit", "salt"],
        )
        .select(
            "mask",
            "other_anime_id",
            "other_audience",
            _count_shared_heavy_users(n_words).alias("n_shared"),
        )
    )
    top_matches = _top_k_per_group(matches, "mask", k + 1).drop("place").distinct()
    return (
        lookup_join(heavy_user_titles, top_matches, "mask", "inner", salt_by="anime_id")
        .filter("anime_id != other_anime_id")
        .drop("mask")
    )


def _add_other_prefix(table: DataFrame) -> DataFrame:
    return table.toDF(*(f"other_{name}" for name in table.columns))


def _count_shared_heavy_users(n_words: int) -> Column:
    return expr(
        " + ".join(
            f"bit_count(mask[{word}] & other_mask[{word}])" for word in range(n_words)
        )
    ).cast("bigint")


def _top_k_per_group(pairs: DataFrame, group_col: str, k: int) -> DataFrame:
    """Keep the ``k`` nearest titles per group, ranked in ``place``. Spark applies the limit per task before shuffling.

    For a given title, ordering by cosine is equivalent to ordering by n_shared^2 / other_audience. Comparing the
    integer quotient and then the remainder avoids square-root rounding errors, which would break exact ties.
    """
    window = Window.partitionBy(group_col).orderBy(
        expr("n_shared * n_shared DIV other_audience").desc(),
        expr("n_shared * n_shared % other_audience / other_audience").desc(),
        "other_anime_id",
    )
    return pairs.withColumn("place", dense_rank().over(window)).filter(
        col("place") <= k
    )
