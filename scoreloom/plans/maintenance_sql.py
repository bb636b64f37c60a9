"""DuckDB SQL reference queries for the upsert jobs."""

from scoreloom.plans.shared_sql import CATALOGUE_COLUMNS_SQL, INTERACTIONS

CURRENT_CATALOGUE = f"""
SELECT anime_id, {CATALOGUE_COLUMNS_SQL}, update_id, if(anime_id IN (SELECT anime_id FROM anime), 'updated', 'inserted') AS outcome
FROM anime_updates
QUALIFY row_number() OVER (PARTITION BY anime_id ORDER BY updated_at DESC NULLS LAST, update_id DESC) = 1
UNION ALL
SELECT anime_id, {CATALOGUE_COLUMNS_SQL}, NULL, 'kept' FROM anime ANTI JOIN anime_updates USING (anime_id)
"""

CURRENT_RATINGS = """
WITH trained AS (
    SELECT user_id, anime_id, arg_max(score, row_id) AS old_score
    FROM train_ratings WHERE anime_id IS NOT NULL AND score BETWEEN 1 AND 10 GROUP BY ALL
),
winners AS (
    SELECT * FROM rating_feed WHERE anime_id IS NOT NULL AND score BETWEEN 1 AND 10
    QUALIFY row_number() OVER (PARTITION BY user_id, anime_id ORDER BY rated_at DESC NULLS LAST, event_id DESC) = 1
)
SELECT user_id, anime_id, coalesce(score, old_score) AS score, old_score, event_id,
       CASE WHEN event_id IS NULL THEN 'kept' WHEN old_score IS NULL THEN 'inserted' ELSE 'updated' END AS outcome
FROM trained FULL JOIN winners USING (user_id, anime_id)
"""

CHANGED_TAG_COUNTS = f"""
WITH {INTERACTIONS},
tags AS (
    SELECT anime_id, is_new, unnest(string_split(genres, ', ')) AS tag
    FROM (SELECT anime_id, genres, false AS is_new FROM anime
          UNION ALL SELECT anime_id, genres, true FROM ({CURRENT_CATALOGUE}))
)
SELECT user_id, tag, count(*) FILTER (NOT is_new) AS old_count, count(*) FILTER (is_new) AS new_count
FROM interactions JOIN tags USING (anime_id) GROUP BY ALL HAVING old_count <> new_count
"""
