"""The interaction table: train and test rows stacked, identified by ``(split, row_id)``."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from scoreloom.operators.joins import lookup_join
from scoreloom.operators.numbering import add_row_index

TRAIN = "train"
TEST = "test"
FEED = "feed"
ROW_KEY = ("split", "row_id")
ROW_COLUMNS = (*ROW_KEY, "user_id", "anime_id", "score")


def union_splits(
    train: DataFrame, test: DataFrame, test_score: int | None = 0
) -> DataFrame:
    """Union the train and test splits, using ``test_score`` as a placeholder score for test rows."""
    labeled = train.withColumn("split", lit(TRAIN))
    unlabeled = test.withColumns(
        {"split": lit(TEST), "score": lit(test_score).cast("int")}
    )
    return labeled.select(*ROW_COLUMNS).unionByName(unlabeled.select(*ROW_COLUMNS))


def deduplicate_feed_events(feed: DataFrame) -> DataFrame:
    """Deduplicate the feed events and return them as a third split, with ``event_id`` as the ``row_id``."""
    events = feed.select("event_id", "user_id", "anime_id", "score").distinct()
    return (
        events.withColumnRenamed("event_id", "row_id")
        .withColumn("split", lit(FEED))
        .select(*ROW_COLUMNS)
    )


def split_train_test(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the interaction table into its train and test rows."""
    return rows.filter(col("split") == TRAIN), rows.filter(col("split") == TEST)


def mask_test_scores(rows: DataFrame) -> DataFrame:
    """Set the score of non-train rows to null so that it cannot leak into training or evaluation."""
    return rows.withColumn("score", when(col("split") == TRAIN, col("score")))


def build_oof_base(rows: DataFrame) -> DataFrame:
    """Select the ids and score of the train rows as the base table for out-of-fold predictions."""
    return rows.filter(col("split") == TRAIN).select(
        "row_id", "user_id", "anime_id", "score"
    )


def with_row_numbers(rows: DataFrame) -> DataFrame:
    """Add ``row_no``, a sequential index over the train rows and then the test rows, each ordered by ``row_id``."""
    return add_row_index(rows, [col("split") == TEST, "row_id"], "row_no")


def with_catalogue(
    rows: DataFrame, catalogue: DataFrame, salt_by: str = "row_id"
) -> DataFrame:
    """Left-join the catalogue and add a ``matched`` flag. Rows with a null or unknown title are kept."""
    joined = lookup_join(
        rows, catalogue.withColumn("matched", lit(True)), "anime_id", salt_by=salt_by
    )
    return joined.withColumn("matched", col("matched").isNotNull())


def get_first_rows_per_split(rows: DataFrame, n: int) -> DataFrame:
    """Return the first ``n`` rows of each split by ``row_id``, with their row number in ``place``."""
    train, test = (split.orderBy("row_id").limit(n) for split in split_train_test(rows))
    row_number = F.row_number().over(Window.partitionBy("split").orderBy("row_id"))
    return train.unionByName(test).withColumn("place", row_number)


def check_row_count(rows: DataFrame, interactions: DataFrame) -> None:
    """Raise ``ValueError`` if the row counts differ, as happens when a duplicate title causes join fan-out."""
    actual = rows.count()
    expected = interactions.count()
    if actual != expected:
        raise ValueError(
            f"Expected {expected} train and test rows, but found {actual}."
        )
