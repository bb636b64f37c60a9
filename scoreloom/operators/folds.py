"""Cross-validation folds that simulate a test set with cold-start users.

Every train row has a ``row_fold`` and inherits a ``user_fold`` from its user. Fold k is meant to validate the rows
where either equals k. ``fold`` is the last such fold.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    greatest,
    inline,
    lit,
    pmod,
    posexplode,
    shiftright,
    struct,
    when,
    xxhash64,
)

from scoreloom.operators.joins import lookup_join
from scoreloom.operators.numbering import add_row_index
from scoreloom.session import run_concurrently

HASH_BITS_PER_PASS = 12
MAX_COLLECTED_HASHES = 100_000

_ROUND_ROBIN_SCHEMA = pa.schema(
    {
        "n_rows": pa.int64(),
        "first": pa.int64(),
        "end": pa.int64(),
        "cycle": pa.list_(pa.int32()),
    }
)


@dataclass(frozen=True)
class FoldScheme:
    """Defines how rows are assigned to folds and which rows each fold validates.

    With ``overlapping``, a fold validates all its rows, so it never trains on its held-out users, and some rows are
    validated twice. Otherwise each row is validated only by its last fold, and only the final fold is guaranteed not
    to train on its held-out users. User folds from ``n_folds`` upward are never held out, so ``n_user_folds`` controls
    the share of cold-start users.
    """

    n_folds: int = 5
    n_user_folds: int = 18
    seed: int = 0
    overlapping: bool = False

    def __post_init__(self):
        if self.n_folds < 2:
            raise ValueError("Cross-validation needs at least two folds.")
        if self.n_user_folds < self.n_folds:
            raise ValueError(
                f"{self.n_folds} row folds need at least as many user folds, not {self.n_user_folds}."
            )

    @property
    def folds(self) -> range:
        return range(self.n_folds)

    def assign(self, train: DataFrame) -> DataFrame:
        """Add equal-sized random row folds, balanced user folds, and ``fold``."""
        rows, users = run_concurrently(
            train.sparkSession,
            lambda: with_row_folds(train, self.n_folds, self.seed),
            lambda: assign_balanced_user_folds(train, self.n_user_folds),
        )
        return self.with_last_fold(
            lookup_join(rows, users.select("user_id", "user_fold"), "user_id")
        )

    def assign_by_id(self, train: DataFrame) -> DataFrame:
        """Assign folds by id modulo the fold count, hashing string user ids first.

        The folds are less balanced, but existing assignments stay stable when rows are added.
        """
        numeric_user_id = (
            xxhash64("user_id")
            if dict(train.dtypes)["user_id"] == "string"
            else col("user_id")
        )
        row_fold = pmod("row_id", lit(self.n_folds)).cast("int")
        user_fold = pmod(numeric_user_id, lit(self.n_user_folds)).cast("int")
        return self.with_last_fold(
            train.withColumns({"row_fold": row_fold, "user_fold": user_fold})
        )

    def with_last_fold(self, rows: DataFrame) -> DataFrame:
        holdout_fold = when(col("user_fold") < self.n_folds, col("user_fold"))
        return rows.withColumn("fold", greatest("row_fold", holdout_fold))

    def validates(self, fold: int) -> Column:
        """Return a predicate for the validation rows of ``fold``. All other rows are its training rows."""
        if self.overlapping:
            return (col("row_fold") == fold) | (col("user_fold") == fold)
        return col("fold") == fold

    def split(self, rows: DataFrame, fold: int) -> tuple[DataFrame, DataFrame]:
        """Return the training and validation rows for ``fold``."""
        return rows.filter(~self.validates(fold)), rows.filter(self.validates(fold))

    def roles(self, rows: DataFrame) -> DataFrame:
        """Explode each row into one row per ``fold``, with ``fold_role`` set to train or valid."""
        roles = array(
            *(
                when(self.validates(fold), "valid").otherwise("train")
                for fold in self.folds
            )
        )
        return rows.select(
            *rows.drop("fold").columns, posexplode(roles).alias("fold", "fold_role")
        )

    def check_coverage(self, rows: DataFrame) -> None:
        """Raise ``ValueError`` unless every row is validated by at least one fold."""
        is_covered = coalesce(greatest(*map(self.validates, self.folds)), lit(False))
        n_uncovered = rows.filter(~is_covered).count()
        if n_uncovered:
            raise ValueError(f"{n_uncovered} train rows have no fold.")


def with_row_folds(rows: DataFrame, n_folds: int, seed: int) -> DataFrame:
    """Add ``row_fold`` by ranking rows on a seeded hash of ``row_id`` and splitting them into equal-sized folds.

    Remainder rows go to the first folds. The hash is collision-free on 64-bit ids, so the boundary hashes determine
    every row's fold without sorting or shuffling the rows themselves.
    """

    def get_fold_offsets(n_rows: int) -> list[int]:
        offsets = (
            fold * (n_rows // n_folds) + min(fold, n_rows % n_folds)
            for fold in range(1, n_folds)
        )
        return [offset for offset in offsets if offset < n_rows]

    row_hash = xxhash64(lit(seed).cast("bigint"), "row_id")
    boundaries = _find_hashes_at_ranks(
        rows.select(row_hash.alias("hash")), get_fold_offsets
    )
    return rows.withColumn(
        "row_fold",
        sum(((row_hash >= boundary).cast("int") for boundary in boundaries), lit(0)),
    )


def _find_hashes_at_ranks(
    hashes: DataFrame, get_ranks: Callable[[int], list[int]]
) -> list[int]:
    """Find the hashes at the ascending ranks ``get_ranks(n_rows)`` by radix selection on increasingly long prefixes."""
    shift, ranks = 64 - HASH_BITS_PER_PASS, None
    while True:
        prefix = shiftright("hash", shift)
        histogram = (
            hashes.groupBy(prefix.alias("prefix")).count().toArrow().sort_by("prefix")
        )
        prefixes = histogram["prefix"].to_numpy()
        counts = histogram["count"].to_numpy()
        ranks = np.array(get_ranks(int(counts.sum())), int) if ranks is None else ranks
        buckets = np.searchsorted(counts.cumsum(), ranks, side="right")
        if shift == 0 or not len(ranks):
            return prefixes[buckets].tolist()
        is_candidate = np.isin(prefixes, prefixes[buckets])
        ranks = ranks - np.where(is_candidate, 0, counts).cumsum()[buckets]
        hashes = hashes.filter(prefix.isin(prefixes[is_candidate].tolist()))
        shift = (
            0
            if counts[is_candidate].sum() <= MAX_COLLECTED_HASHES
            else max(0, shift - HASH_BITS_PER_PASS)
        )


def assign_balanced_user_folds(rows: DataFrame, n_folds: int) -> DataFrame:
    """Return each user's ``n_rows`` and ``user_fold``, along with that fold's final size, ``fold_rows``.

    Users are ordered by descending row count, then by id, and greedily assigned to the fold with the fewest rows,
    breaking ties by lowest fold number. This depends only on how many users have each row count, and N rows have fewer
    than sqrt(2N) distinct counts. The assignment is therefore computed on the driver from that histogram and joined
    back to the users.
    """
    row_counts = rows.groupBy("user_id").agg(count("*").alias("n_rows"))
    users = add_row_index(row_counts, [desc("n_rows"), "user_id"], "place")

    fold_sizes, batches, offset = [0] * n_folds, [], 0
    for n_rows, n_users in sorted(
        users.groupBy("n_rows").count().collect(), reverse=True
    ):
        for batch_size, cycle in assign_users_to_folds(fold_sizes, n_rows, n_users):
            batches.append(
                {
                    "n_rows": n_rows,
                    "first": offset,
                    "end": offset + batch_size,
                    "cycle": cycle,
                }
            )
            offset += batch_size

    batches = rows.sparkSession.createDataFrame(
        pa.Table.from_pylist(batches, _ROUND_ROBIN_SCHEMA)
    )
    return (
        lookup_join(users, batches, "n_rows", "inner", salt_by="user_id")
        .filter("place >= first AND place < end")
        .selectExpr(
            "user_id", "n_rows", "cycle[(place - first) % size(cycle)] AS user_fold"
        )
        .withColumn(
            "fold_rows", lit(fold_sizes).cast("array<bigint>")[col("user_fold")]
        )
    )


def assign_users_to_folds(
    fold_sizes: list[int], n_rows: int, n_users: int
) -> Iterator[tuple[int, list[int]]]:
    """Greedily assign ``n_users`` users with ``n_rows`` rows each to the smallest fold, mutating ``fold_sizes``.

    Folds within one user of the smallest are filled round-robin until they catch up with the next fold. Yields the
    number of users in each such batch and its round-robin fold order.
    """
    while n_users:
        order = sorted(
            range(len(fold_sizes)), key=lambda fold: (fold_sizes[fold], fold)
        )
        cycle = [
            fold
            for fold in order
            if (fold_sizes[fold], fold) < (fold_sizes[order[0]] + n_rows, order[0])
        ]
        batch_size = n_users
        if len(cycle) < len(order):
            gap = fold_sizes[order[len(cycle)]] - fold_sizes[cycle[-1]]
            batch_size = min(n_users, max(1, gap // n_rows) * len(cycle))
        for i, fold in enumerate(cycle):
            fold_sizes[fold] += n_rows * len(range(i, batch_size, len(cycle)))
        n_users -= batch_size
        yield batch_size, cycle


def compute_leakage_by_fold(
    rows: DataFrame, schemes: dict[str, FoldScheme]
) -> DataFrame:
    """For each named scheme and fold, count the validation rows whose user is absent from the training rows.

    ``n_leaked`` counts the training rows of users that the fold was meant to hold out.
    """
    fold_counts = [
        struct(
            lit(mode).alias("fold_mode"),
            lit(fold).alias("fold"),
            count_if(scheme.validates(fold)).alias("valid"),
        )
        for mode, scheme in schemes.items()
        for fold in scheme.folds
    ]
    aggregations = (count("*").alias("total"), array(*fold_counts).alias("folds"))
    # A row of zeros keeps every fold in the result even if the input is empty.
    zero_row = rows.limit(0).agg(*aggregations)
    per_user = (
        rows.groupBy("user_id", "user_fold")
        .agg(*aggregations)
        .unionByName(zero_row, allowMissingColumns=True)
    )
    return (
        per_user.select("user_fold", "total", inline("folds"))
        .groupBy("fold_mode", "fold")
        .agg(
            expr("sum(total - valid) AS n_train"),
            expr("sum(valid) AS n_valid"),
            expr("sum(if(valid = total, valid, 0)) AS n_unseen"),
            expr(
                "try_divide(sum(if(valid = total, valid, 0)), sum(valid)) AS unseen_share"
            ),
            expr("sum(if(user_fold = fold, total - valid, 0)) AS n_leaked"),
        )
    )
