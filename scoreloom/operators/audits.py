"""Data quality checks and coverage reports for the input tables."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    lit,
    struct,
    try_divide,
)

from scoreloom.functions.numeric import MAX_SCORE, MIN_SCORE
from scoreloom.functions.text import split_tags
from scoreloom.operators.counts import title_franchises
from scoreloom.operators.evaluation import count_unmatched_rows
from scoreloom.operators.interactions import (
    TEST,
    TRAIN,
    split_train_test,
    with_catalogue,
    mask_test_scores,
)
from scoreloom.operators.joins import lookup_join


def run_input_checks(
    interactions: DataFrame, catalogue: DataFrame, template: DataFrame
) -> DataFrame:
    """Return one row per data quality check, with the number of violating rows in ``n_bad``."""
    score = col("score")
    anime_id = col("anime_id")
    split_filters = {split: col("split") == split for split in (TRAIN, TEST)}
    row_checks = with_catalogue(interactions, catalogue.select("anime_id")).agg(
        count_if(split_filters[TRAIN] & score.isNull()).alias("train_score_null"),
        count_if(split_filters[TRAIN] & ~score.between(MIN_SCORE, MAX_SCORE)).alias(
            "train_score_range"
        ),
        *(
            count_if(in_split & anime_id.isNull()).alias(f"{split}_title_null")
            for split, in_split in split_filters.items()
        ),
        *(
            count_if(in_split & anime_id.isNotNull() & ~col("matched")).alias(
                f"{split}_title_unknown"
            )
            for split, in_split in split_filters.items()
        ),
        F.abs(count("*") - interactions.count()).alias("row_count"),
    )
    pair_checks = (
        interactions.filter(anime_id.isNotNull())
        .groupBy("user_id", "anime_id")
        .agg(
            *(
                count_if(in_split).alias(f"n_{split}")
                for split, in_split in split_filters.items()
            )
        )
        .filter("n_train > 0")
        .agg(
            expr("zeroifnull(sum(n_train - 1)) AS train_pair_repeated"),
            expr("zeroifnull(sum(n_test)) AS test_pair_in_train"),
        )
    )
    template_checks = count_unmatched_rows(template, split_train_test(interactions)[1])
    checks = (
        counts.unpivot([], None, "check_name", "n_bad")
        for counts in (row_checks, pair_checks, template_checks)
    )
    return reduce(DataFrame.union, checks).withColumn("passed", col("n_bad") == 0)


def summarize_cold_start(
    train: DataFrame, test: DataFrame, catalogue: DataFrame
) -> DataFrame:
    """Count test rows, users and titles by whether the user and title are in train and the title is in the catalogue."""
    flag_sources = {
        "user_seen": (train, "user_id"),
        "title_seen": (train, "anime_id"),
        "in_catalogue": (catalogue, "anime_id"),
    }
    train_users, train_titles, catalogue_titles = (
        df.select(key).distinct().withColumn(flag, lit(True))
        for flag, (df, key) in flag_sources.items()
    )
    flagged = lookup_join(test, train_users, "user_id")
    flagged = lookup_join(
        flagged,
        train_titles.join(catalogue_titles, "anime_id", "full"),
        "anime_id",
        keys_from=test,
    )
    return (
        flagged.fillna(False, list(flag_sources))
        .groupBy(*flag_sources)
        .agg(
            count("*").alias("n_rows"),
            count_distinct("user_id").alias("n_users"),
            count_distinct("anime_id").alias("n_titles"),
        )
        .withColumn("row_share", col("n_rows") / max(1, test.count()))
    )


def summarize_franchises(interactions: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return title, interaction and user counts, mean train score and most popular title per catalogue franchise."""
    titles = title_franchises(catalogue).dropna()
    title_stats = (
        mask_test_scores(interactions)
        .groupBy("anime_id")
        .agg(
            count("*").alias("n_rows"),
            F.sum("score").alias("total"),
            count("score").alias("n_scores"),
        )
    )
    franchise_stats = (
        titles.join(title_stats, "anime_id", "left")
        .fillna(0, "n_rows")
        .groupBy("franchise")
        .agg(
            count("*").alias("n_titles"),
            F.sum("n_rows").alias("n_rows"),
            try_divide(F.sum("total"), F.sum("n_scores")).alias("mean_score"),
            F.min(struct(-col("n_rows"), "anime_id"))["anime_id"].alias("top_anime_id"),
        )
    )
    user_counts = (
        lookup_join(interactions, titles, "anime_id", "inner")
        .groupBy("franchise")
        .agg(count_distinct("user_id").alias("n_users"))
    )
    summary = franchise_stats.join(user_counts, "franchise", "left").fillna(
        0, "n_users"
    )
    return summary.select(
        "franchise", "n_titles", "n_rows", "n_users", "mean_score", "top_anime_id"
    )


def audit_tags(
    interactions: DataFrame, catalogue: DataFrame, model_genres: DataFrame
) -> DataFrame:
    """Count titles, interactions and users for every tag that the catalogue uses or the model expects."""
    title_tags = catalogue.select(
        "anime_id", array_distinct(split_tags(col("genres"))).alias("tags")
    )
    tag = explode("tags").alias("tag")
    title_counts = (
        title_tags.select(tag).groupBy("tag").agg(count("*").alias("n_titles"))
    )
    interaction_counts = (
        lookup_join(interactions, title_tags, "anime_id", "inner")
        .select("user_id", tag)
        .groupBy("tag")
        .agg(count("*").alias("n_rows"), count_distinct("user_id").alias("n_users"))
    )
    expected_tags = model_genres.select(
        col("genre").alias("tag"), lit(True).alias("in_model")
    )
    audit = expected_tags.join(title_counts, "tag", "full").join(
        interaction_counts, "tag", "left"
    )
    return audit.fillna({"in_model": False, "n_titles": 0, "n_rows": 0, "n_users": 0})
