"""Per-user interaction counts: overall, by tag and by franchise.

All counts are over rows rather than distinct titles, and none of them uses the score.
"""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_remove,
    col,
    count,
    explode,
    expr,
    lit,
    posexplode_outer,
    size,
    transform,
    when,
)

from scoreloom.functions.text import franchise_key, split_tags
from scoreloom.operators.joins import (
    USER_BLOCK,
    repartition_by_user,
    lookup_join,
    get_user_grouping_columns,
)

MAX_GENRES = 2_000


def explode_title_tags(catalogue: DataFrame) -> DataFrame:
    """Return one row per title and tag, in list order. A title without genres keeps one row with a null tag."""
    tags_df = catalogue.select(
        "anime_id", posexplode_outer(split_tags(col("genres"))).alias("tag_no", "tag")
    )
    return tags_df.fillna(0, "tag_no")


def title_franchises(catalogue: DataFrame) -> DataFrame:
    return catalogue.select(
        "anime_id", franchise_key(col("japanese_name")).alias("franchise")
    )


def get_distinct_tags(catalogue: DataFrame) -> DataFrame:
    return catalogue.select(
        explode(split_tags(col("genres"))).alias("genre")
    ).distinct()


def build_genre_vocabulary(
    genres_df: DataFrame, max_genres: int = MAX_GENRES
) -> list[str]:
    """Return the ``genre`` values sorted by code point. Each becomes a feature, so exceeding ``max_genres`` raises."""
    vocabulary = [row.genre for row in genres_df.select("genre").take(max_genres + 1)]
    if len(vocabulary) > max_genres:
        raise ValueError(
            f"There are more than {max_genres} genres; list fewer in model_genres, or raise max_genres."
        )
    return sorted(vocabulary)


def genre_feature_names(genres: Sequence[str]) -> list[str]:
    return [f"genre_{genre}" for genre in genres]


def user_counts(interactions: DataFrame) -> DataFrame:
    return interactions.groupBy("user_id").agg(count("*").alias("user_count"))


def user_tag_counts(interactions: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Count the occurrences of each tag across each user's interactions, as ``n_rows``."""
    tags_df = catalogue.select("anime_id", split_tags(col("genres")).alias("tags"))
    partitioned_df = repartition_by_user(interactions, tags_df)
    return (
        lookup_join(partitioned_df, tags_df, "anime_id", "inner")
        .select(
            *get_user_grouping_columns(partitioned_df), explode("tags").alias("tag")
        )
        .groupBy(*get_user_grouping_columns(partitioned_df), "tag")
        .agg(count("*").alias("n_rows"))
        .drop(USER_BLOCK)
    )


def user_franchise_counts(
    interactions: DataFrame, franchises_df: DataFrame
) -> DataFrame:
    """Count interactions per user and non-null franchise. ``franchises_df`` maps ``anime_id`` to ``franchise``."""
    lookup_df = franchises_df.select("anime_id", "franchise").dropna()
    partitioned_df = repartition_by_user(interactions, lookup_df)
    return (
        lookup_join(partitioned_df, lookup_df, "anime_id", "inner")
        .groupBy(*get_user_grouping_columns(partitioned_df), "franchise")
        .agg(count("*").alias("user_franchise_count"))
        .drop(USER_BLOCK)
    )


def build_user_profiles(
    interactions: DataFrame, catalogue: DataFrame, genres: Sequence[str]
) -> DataFrame:
    """Compute ``user_count`` and ``genre_counts`` per user in a single aggregation.

    ``genre_counts`` has one entry per genre, and is null if none of the user's titles has a genre list. Genre lists
    are converted to counts once per title, so the interactions are never exploded. The counts are joined as a bitmask
    with one bit per genre; the full array is included only for titles with duplicate genres.
    """
    tags = col("tags")
    counts = transform(
        lit(list(genres)).cast("array<string>"),
        lambda genre: size(tags) - size(array_remove(tags, genre)),
    )
    bitmask_exprs = [
        f"aggregate(reverse(slice(counts, {64 * word + 1}, 64)), 0L, (high, n) -> shiftleft(high, 1) | least(n, 1)) "
        f"AS bits_{word}"
        for word in range(len(genres) // 64 + 1)
    ]
    title_genres_df = (
        catalogue.filter(col("genres").isNotNull())
        .withColumn("tags", split_tags(col("genres")))
        .select("anime_id", counts.alias("counts"))
        .selectExpr(
            "anime_id",
            *bitmask_exprs,
            "if(array_max(counts) > 1, counts, NULL) AS counts",
        )
    )
    sums_sql = ", ".join(
        f"sum(coalesce(counts[{i}], getbit(bits_{i // 64}, {i % 64})))"
        for i in range(len(genres))
    )
    partitioned_df = repartition_by_user(interactions, title_genres_df)
    return (
        lookup_join(partitioned_df, title_genres_df, "anime_id")
        .groupBy(*get_user_grouping_columns(partitioned_df))
        .agg(
            count("*").alias("user_count"),
            when(
                count("bits_0") > 0, expr(f"array({sums_sql})").cast("array<bigint>")
            ).alias("genre_counts"),
        )
        .drop(USER_BLOCK)
    )


def widen_genre_counts(profiles_df: DataFrame, genres: Sequence[str]) -> DataFrame:
    """Return ``user_id`` and one ``genre_<tag>`` column per genre.

    Spark column names are case-insensitive, so a tag differing from an earlier one only by case is ``genre2_<tag>``.
    """
    seen, column_names = Counter(), []
    for genre in genres:
        seen[genre.lower()] += 1
        column_names.append(
            f"genre_{genre}"
            if seen[genre.lower()] == 1
            else f"genre{seen[genre.lower()]}_{genre}"
        )
    count_exprs = (f"genre_counts[{i}]" for i in range(len(genres)))
    return profiles_df.selectExpr("user_id", *count_exprs).toDF(
        "user_id", *column_names
    )
