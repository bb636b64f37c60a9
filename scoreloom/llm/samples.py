"""Held-out splits and size-limited samples of labelled rows for training classifiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    crc32,
    create_map,
    desc,
    lit,
    shiftrightunsigned,
    xxhash64,
)


def is_held_out(modulus: int, remainder: int = 2) -> Column:
    """Test whether the CRC-32 of ``doc_id`` as a string, mod ``modulus``, equals ``remainder``. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % modulus).eqNullSafe(remainder)


def sample_labels(
    labels: DataFrame, label_col: str, max_rows: int, balanced: bool = False
) -> DataFrame:
    """Sample up to ``max_rows`` rows of ``doc_id`` and ``label`` by id hash, so results are the same on any cluster.

    With ``balanced``, each label gets roughly the same number of rows and rare labels keep all of theirs. Rows with a
    null id or label are ignored, and an id sampled with multiple labels keeps the smallest.
    """
    valid_labels = labels.select("doc_id", col(label_col).alias("label")).dropna()
    if balanced:
        label_counts = dict(
            valid_labels.groupBy("label")
            .count()
            .orderBy(desc("count"), "label")
            .take(max_rows)
        )
        stratum_size = (
            create_map(*(lit(x) for item in label_counts.items() for x in item))[
                col("label")
            ]
            if label_counts
            else 0
        )
    else:
        stratum_size = valid_labels.count()
    # Estimate each row's rank within its stratum. Filtering on it bounds what the tasks send to the final sort.
    expected_rank = shiftrightunsigned(xxhash64("doc_id"), 11) / 2.0**53 * stratum_size
    sampled = (
        valid_labels.filter(expected_rank < max_rows)
        .distinct()
        .orderBy(expected_rank, "doc_id", "label")
        .limit(max_rows)
    )
    return sampled.groupBy("doc_id").agg(F.min("label").alias("label"))


def with_texts(sample: DataFrame, docs: DataFrame) -> DataFrame:
    """Join ``text`` onto a small ``sample`` with unique ``doc_id``, broadcasting it to avoid shuffling the corpus.

    Ids missing from ``docs`` are dropped. If an id has multiple texts, the lexicographically largest is used.
    """
    matched = docs.select("doc_id", col("text").cast("string")).join(
        broadcast(sample), "doc_id"
    )
    return matched.groupBy(*sample.columns).agg(F.max("text").alias("text"))
