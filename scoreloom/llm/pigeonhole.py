"""Split skewed buckets of the Jaccard join, such as those caused by templated text, without losing any matches.

Two matching sets differ in at most k inverted lists. If the lists are hashed into k + 1 partitions, the pigeonhole
principle guarantees that the sets are identical on at least one of them. A sub-bucket (``room``) holds the members of
a bucket (``home``) that are identical on one partition, so every matching pair shares a sub-bucket.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, count, count_if, explode, expr

from scoreloom.operators.joins import lookup_join
from scoreloom.sources.workspace import materialize


def split_large_buckets(
    members: DataFrame, threshold_percent: int, sets_per_block: int
) -> DataFrame:
    """Replace each bucket in ``members`` with its sub-buckets if that reduces row replication across block pairs.

    Members that shared a bucket and are at least ``threshold_percent`` similar still share one. All other columns are
    preserved. Only pairs with an ``is_loose`` member are searched, so a bucket costs about one copy of each member per
    block of ``is_loose`` members.
    """
    loose_blocks = ceil(count_if("is_loose") / sets_per_block)
    copies = (count("*") * loose_blocks).alias("copies")

    def join_members(buckets: DataFrame) -> DataFrame:
        return lookup_join(members, buckets, "home", "inner", salt_by="node")

    sizes = members.groupBy("home").agg(
        copies, loose_blocks.alias("loose_blocks"), F.min("n_shingles").alias("least")
    )
    large_buckets = materialize(sizes.filter("loose_blocks > 1"))
    if large_buckets.isEmpty():
        return members
    n_parts = (2 * F.max(_max_missing_lists(threshold_percent)) + 1).alias("n_parts")
    candidates = (
        join_members(large_buckets).groupBy("home", "loose_blocks").agg(n_parts)
    )
    candidates = materialize(
        candidates.filter("n_parts < loose_blocks").select("home", "n_parts")
    )
    if candidates.isEmpty():
        return members

    sub_buckets = (
        join_members(candidates)
        .withColumn("room", explode(_sub_bucket_keys()))
        .groupBy("home", "room")
        .agg(copies)
    )
    costs = (
        sub_buckets.groupBy("home")
        .agg(F.sum("copies").alias("room_copies"))
        .join(large_buckets, "home")
    )
    buckets_to_split = materialize(
        candidates.join(costs.filter("room_copies < copies"), "home", "left_semi")
    )
    rebucketed = (
        join_members(buckets_to_split)
        .withColumn("home", explode(_sub_bucket_keys()))
        .drop("n_parts")
    )
    return lookup_join(
        members, buckets_to_split, "home", "left_anti", salt_by="node"
    ).unionByName(rebucketed)


def _max_missing_lists(percent: int) -> Column:
    """Return the maximum number of a member's lists that a matching set with ``least`` or more shingles can lack."""
    min_other_size = f"greatest(least, ({percent} * n_shingles + 99) DIV 100)"
    slack = f"n_shared - ({percent} * (n_shingles + {min_other_size}) + {99 + percent}) DIV {100 + percent}"
    merge_expr = "(state, weight) -> (state.spare - weight AS spare, state.n + int(weight <= state.spare) AS n)"
    return expr(
        f"aggregate(sort_array(weights), ({slack} AS spare, 0 AS n), {merge_expr}).n"
    )


def _sub_bucket_keys() -> Column:
    partition_lists = (
        "sort_array(filter(lists, list -> pmod(xxhash64(list), n_parts) = part))"
    )
    return expr(
        f"transform(sequence(0, n_parts - 1), part -> xxhash64(home, part, {partition_lists}))"
    )
