"""DuckDB reference queries for the feature jobs."""

from scoreloom.plans.shared_sql import ENRICHED, INTERACTIONS, PARSED_FEATURES, TITLES

FRANCHISE_KEYS = f"WITH {TITLES} SELECT anime_id, franchise FROM titles"

_PARSED_TITLES = f"(SELECT anime_id, {PARSED_FEATURES} FROM anime)"
AIRED_YEARS = f"SELECT anime_id, aired_year FROM {_PARSED_TITLES}"
DURATION_MINUTES = f"SELECT anime_id, duration_min FROM {_PARSED_TITLES}"
ENGAGEMENT_RATES = f"SELECT anime_id, dropped_rate, completed_rate, watching_rate FROM {_PARSED_TITLES}"

TITLE_TAGS = """
SELECT anime_id, unnest(range(len(tags)))::INT AS tag_no, unnest(tags) AS tag
FROM (SELECT anime_id, coalesce(string_split(genres, ', '), [NULL]) AS tags FROM anime)
"""

USER_COUNTS = f"WITH {INTERACTIONS} SELECT user_id, count(*) AS user_count FROM interactions GROUP BY ALL"

_PROFILES = """
user_tags AS (
    SELECT user_id, tag, count(*) AS n_rows
    FROM (SELECT user_id, unnest(string_split(genres, ', ')) AS tag FROM interactions JOIN anime USING (anime_id))
    GROUP BY ALL
),
profiles AS (
    SELECT user_id, coalesce(list(coalesce(n_rows, 0) ORDER BY tag) FILTER (tag IS NOT NULL), []) AS genre_counts
    FROM (SELECT user_id, unnest((SELECT coalesce(list(genre), [NULL]) FROM model_genres)) AS tag
          FROM (SELECT DISTINCT user_id FROM user_tags))
    LEFT JOIN user_tags USING (user_id, tag)
    GROUP BY user_id
)"""

USER_TAG_COUNTS = f"WITH {INTERACTIONS}, {_PROFILES} SELECT * FROM user_tags"
USER_GENRE_PROFILES = f"WITH {INTERACTIONS}, {_PROFILES} SELECT * FROM profiles"

USER_FRANCHISE_COUNTS = f"""
WITH {ENRICHED}
SELECT user_id, franchise, count(*) AS user_franchise_count FROM enriched WHERE franchise IS NOT NULL GROUP BY ALL
"""

PLAIN_FEATURES = f"""
WITH {ENRICHED}, {_PROFILES}
SELECT split, row_id, user_id, anime_id, score, franchise,
       members, watching, completed, on_hold, dropped, plan_to_watch,
       count(*) OVER (PARTITION BY user_id) AS user_count,
       nullif(count(franchise) OVER (PARTITION BY user_id, franchise), 0) AS user_franchise_count,
       genre_counts, {PARSED_FEATURES}
FROM enriched LEFT JOIN profiles USING (user_id)
"""

SCALAR_ORDER = (
    "members, watching, completed, on_hold, dropped, plan_to_watch, user_count, user_franchise_count, "
    "aired_year, duration_min, dropped_rate, completed_rate, watching_rate"
)
_GENRE_LIST = "list_resize(coalesce(genre_counts, [])::DOUBLE[], (SELECT count(*) FROM model_genres))"
FEATURE_LIST = f"[{SCALAR_ORDER}] || {_GENRE_LIST}"

DESIGN_MATRIX = f"""
SELECT split, row_id, CASE WHEN split = 'train' THEN score::DOUBLE END AS label, {FEATURE_LIST} AS features
FROM ({PLAIN_FEATURES})
"""
