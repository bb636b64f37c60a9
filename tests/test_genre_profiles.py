import pyarrow as pa

from scoreloom.operators.counts import build_user_profiles
from tests.helpers import get_query_plan, get_shuffle_columns


def test_user_profiles_shuffle_genre_bitmasks_without_sorting_and_count_duplicates(
    spark, as_if_large
):
    genres = [f"g{i}" for i in range(130)]
    genre_strings = ["g0, g63, g64, g129", "g63, g5, g63", "other", None]
    catalogue_df = spark.createDataFrame(
        pa.table({"anime_id": range(len(genre_strings)), "genres": genre_strings})
    )
    titles_by_user = {1: [0, 0, 1, 3, None], 2: [2], 3: [3, 9]}
    pairs = [
        (user, title) for user, titles in titles_by_user.items() for title in titles
    ]
    interactions_df = spark.createDataFrame(
        [(row_id, *pair) for row_id, pair in enumerate(pairs)],
        ["row_id", "user_id", "anime_id"],
    )
    profiles_df = build_user_profiles(interactions_df, catalogue_df, genres)
    assert "Sort" not in get_query_plan(profiles_df) and any(
        "bits_2" in columns for columns in get_shuffle_columns(profiles_df)
    )
    expected_counts = [
        {0: 2, 5: 1, 63: 4, 64: 2, 129: 2}.get(genre_idx, 0) for genre_idx in range(130)
    ]
    assert sorted(profiles_df.collect()) == [
        (1, 5, expected_counts),
        (2, 1, [0] * 130),
        (3, 2, None),
    ]
