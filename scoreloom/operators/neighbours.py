"""Nearest users by the cosine of their embeddings, within a guaranteed tolerance.

Candidates are divided into cells around some of their own number, and those cells again, as often as it takes for a
cell to hold a few hundred. A user is first compared with the cell that they themselves fall into. After that, only
cells that could still hold a clearly better neighbour are opened, level by level; where users lie densely there are
none, so the work grows in step with the users. No level is collected or broadcast.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    min_by,
    pmod,
    row_number,
    sequence,
    shiftrightunsigned,
    sort_array,
    struct,
    xxhash64,
)

from scoreloom.functions.arrays import to_matrix
from scoreloom.operators.joins import assign_cogroup_blocks, lookup_join
from scoreloom.sources.workspace import materialize

FAN_OUT = 512
CELLS_PER_SLICE = 4
USERS_PER_BLOCK = 4_096
COSINE_SENTINEL = -2.0


def find_nearest_users(
    users: DataFrame,
    candidates: DataFrame,
    rank: int,
    k: int = 10,
    tolerance: float = 0.01,
    slice_size: int = 2_048,
) -> DataFrame:
    """``neighbour_ids`` and ``cosines``, best first, for both tables given as ``(user_id, factors)``.

    No listed cosine is more than ``tolerance`` below that of the true ``k``-th nearest candidate, so 0 gives the exact
    answer. All-zero factors have no direction: such users get no row, and such candidates are never listed.
    """
    cells = _Cells.build(_normalize_factors(candidates), rank, slice_size)
    at_home = cells.locate(_normalize_factors(users)).withColumn("slice", lit(0))

    first = materialize(_keep_top_k(cells.compare(at_home, k), k))
    bars = first.filter(col("place") == k).select(
        "user_id", (col("cosine") + tolerance).alias("bar")
    )
    unsettled = (
        at_home.join(bars, "user_id", "left")
        .fillna(COSINE_SENTINEL, "bar")
        .filter("bar < 1")
    )
    further = cells.compare(cells.promising_slices(unsettled), k)

    return (
        _keep_top_k(first.drop("place").unionByName(further), k)
        .groupBy("user_id")
        .agg(sort_array(collect_list(struct("place", "other", "cosine"))).alias("best"))
        .selectExpr("user_id", "best.other AS neighbour_ids", "best.cosine AS cosines")
    )


@dataclass(frozen=True)
class _Cells:
    """Each of the ``levels`` lists a ``cell``'s children, with their centres' ``direction`` and an angular ``radius``.

    ``members`` are the candidates with their last ``cell``. Candidates that are too much alike to be told apart can
    overfill one, which is then cut into several of a ``slice``.
    """

    levels: list[DataFrame]
    members: DataFrame
    rank: int

    @classmethod
    def build(cls, candidates: DataFrame, rank: int, slice_size: int) -> "_Cells":
        members = materialize(_assign_root_cell(candidates))
        levels = []
        n_candidates = max(members.count(), 1)
        n_cells = CELLS_PER_SLICE * n_candidates / slice_size + 1
        depth = math.ceil(math.log(n_cells, FAN_OUT))
        lot = shiftrightunsigned(xxhash64("user_id"), 11)
        for level in range(1, depth + 1):
            drawn = members.filter(
                lot < 2**53 * n_cells ** (level / depth) / n_candidates
            )
            one_each = members.groupBy("cell").agg(
                min_by("direction", lot).alias("direction"), F.min(lot)
            )
            centres = drawn.select("cell", "direction", lot.alias("child")).union(
                one_each
            )
            centres = centres.groupBy("cell", "direction").agg(
                F.min("child").alias("child")
            )
            place = row_number().over(Window.partitionBy("cell").orderBy("child"))
            centres = materialize(
                centres.withColumn("place", place).filter(col("place") <= 4 * FAN_OUT)
            )

            members = _assign_to_nearest_child(members, centres, rank)
            extents = F.max("angle").alias("radius"), ceil(
                count("*") / slice_size
            ).cast("int").alias("n_slices")
            filled = members.groupBy(col("cell").alias("child")).agg(*extents)
            levels.append(materialize(centres.join(filled, "child")))
        sliced = _with_slice_counts(members, levels[-1]).withColumn(
            "slice", pmod(F.hash("user_id"), "n_slices")
        )
        return cls(levels, sliced.select("user_id", "direction", "cell", "slice"), rank)

    def locate(self, users: DataFrame) -> DataFrame:
        users = _assign_root_cell(users)
        for centres in self.levels:
            users = _assign_to_nearest_child(users, centres, self.rank)
        return users

    def promising_slices(self, users: DataFrame) -> DataFrame:
        """All slices but the home slice of the cells that, by the triangle inequality, may beat a user's ``bar``."""

        def within_reach(
            searches: pa.Table, children: pa.Table, cosines: np.ndarray
        ) -> pa.Table:
            highest = np.cos(
                np.maximum(np.arccos(cosines) - children["radius"].to_numpy(), 0)
            )
            search, child = np.nonzero(highest > searches["bar"].to_numpy()[:, None])
            return (
                searches.select(carried)
                .take(search)
                .append_column("cell", children["child"].take(child))
            )

        carried = ["user_id", "direction", "bar", "home"]
        searches = materialize(
            _assign_root_cell(users.withColumnRenamed("cell", "home").select(*carried))
        )
        for centres in self.levels:
            searches = materialize(
                _cogroup_by_cell(
                    searches, centres, self.rank, within_reach, searches.schema.toDDL()
                )
            )
        counted = _with_slice_counts(searches, self.levels[-1])
        slices = explode(sequence(lit(0), col("n_slices") - 1))
        return counted.withColumn("slice", slices).filter("cell != home OR slice > 0")

    def compare(self, searches: DataFrame, k: int) -> DataFrame:
        """The ``k`` nearest members for each user and slice."""

        def nearest(users: pa.Table, others: pa.Table, cosines: np.ndarray) -> pa.Table:
            n = min(k, len(others))
            best = np.argpartition(-cosines, n - 1, axis=1)[:, :n]
            return pa.table(
                {
                    "user_id": users["user_id"].take(
                        np.repeat(np.arange(len(users)), n)
                    ),
                    "other": others["user_id"].take(best.ravel()),
                    "cosine": np.take_along_axis(cosines, best, axis=1).ravel(),
                }
            )

        id_type = dict(searches.dtypes)["user_id"]
        schema = f"user_id {id_type}, other {id_type}, cosine double"
        return _cogroup_by_cell(
            searches, self.members, self.rank, nearest, schema, "slice"
        )


def _cogroup_by_cell(
    users: DataFrame,
    others: DataFrame,
    rank: int,
    step: Callable,
    schema: str,
    *within: str,
) -> DataFrame:
    """Apply ``step`` to the users and others of each cell, and their cosines. A busy cell takes several tasks."""
    keys = ["cell", *within]
    dealt, copies = assign_cogroup_blocks(
        users, others, keys, USERS_PER_BLOCK, salt_by="user_id"
    )

    def apply(own: pa.Table, other: pa.Table) -> pa.Table:
        cosines = (
            to_matrix(own["direction"], rank) @ to_matrix(other["direction"], rank).T
        )
        return step(own, other, cosines.clip(-1, 1)) if cosines.size else pa.table({})

    return (
        dealt.groupBy(*keys, "block")
        .cogroup(copies.groupBy(*keys, "block"))
        .applyInArrow(apply, schema)
    )


def _assign_to_nearest_child(
    users: DataFrame, centres: DataFrame, rank: int
) -> DataFrame:
    """Move each user to the child of their ``cell`` with the nearest centre, and note the ``angle`` to that."""

    def nearest(own: pa.Table, children: pa.Table, cosines: np.ndarray) -> pa.Table:
        found = {
            "cell": children["child"].take(cosines.argmax(axis=1)),
            "angle": np.arccos(cosines.max(axis=1)),
        }
        return pa.table(
            {"user_id": own["user_id"], "direction": own["direction"], **found}
        )

    schema = f"user_id {dict(users.dtypes)['user_id']}, direction array<double>, cell bigint, angle double"
    return materialize(_cogroup_by_cell(users, centres, rank, nearest, schema))


def _assign_root_cell(users: DataFrame) -> DataFrame:
    return users.withColumn("cell", lit(0).cast("bigint"))


def _with_slice_counts(users: DataFrame, last_level: DataFrame) -> DataFrame:
    return lookup_join(
        users,
        last_level.selectExpr("child AS cell", "n_slices"),
        "cell",
        salt_by="user_id",
    )


def _normalize_factors(users: DataFrame) -> DataFrame:
    """Factors scaled to length 1. Dividing by the largest entry first keeps tiny factors from vanishing."""
    return (
        users.selectExpr(
            "user_id",
            "factors",
            "greatest(array_max(factors), -array_min(factors)) AS peak",
        )
        .filter("peak > 0")
        .selectExpr(
            "user_id",
            "zip_with(factors, array_repeat(peak, size(factors)), (x, p) -> x / p) AS scaled",
        )
        .selectExpr(
            "user_id",
            "scaled",
            "sqrt(aggregate(scaled, 0D, (total, x) -> total + x * x)) AS length",
        )
        .selectExpr(
            "user_id",
            "zip_with(scaled, array_repeat(length, size(scaled)), (x, l) -> x / l) AS direction",
        )
    )


def _keep_top_k(pairs: DataFrame, k: int) -> DataFrame:
    place = row_number().over(
        Window.partitionBy("user_id").orderBy(desc("cosine"), "other")
    )
    return pairs.withColumn("place", place).filter(col("place") <= k)
