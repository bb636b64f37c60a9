"""DuckDB reference queries for the consumers' expected output after processing the entire feed."""

from scoreloom.plans.shared_sql import ENRICHED, PARSED_FEATURES

_EVENTS_CTE = """
events AS (
    SELECT DISTINCT *, coalesce(epoch_us(received_at) - epoch_us(rated_at) > 3600000000, false) AS is_late
    FROM rating_feed
)"""

INGESTED_EVENTS = f"""
WITH {_EVENTS_CTE}
SELECT event_id, user_id, anime_id, score, make_timestamp(epoch_us(rated_at)) AS rated_at,
       make_timestamp(epoch_us(received_at))::DATE AS received_on,
       CASE WHEN anime_id IS NULL THEN 'no_title' WHEN score < 1 OR score > 10 THEN 'bad_score'
            WHEN rated_at IS NULL THEN 'no_time' ELSE 'ok' END AS status,
       coalesce(anime_id IN (SELECT anime_id FROM anime), false) AS in_catalogue, is_late
FROM events
"""

LATEST_RATINGS = f"""
WITH {_EVENTS_CTE}
SELECT user_id, anime_id, event_id, score, make_timestamp(epoch_us(rated_at)) AS rated_at,
       count(*) OVER (PARTITION BY user_id, anime_id) AS n_events
FROM events WHERE anime_id IS NOT NULL AND score BETWEEN 1 AND 10
QUALIFY row_number() OVER (PARTITION BY user_id, anime_id ORDER BY events.rated_at DESC NULLS LAST, event_id DESC) = 1
"""

RUNNING_USER_COUNTS = f"""
WITH {ENRICHED}, {_EVENTS_CTE},
counted AS (
    SELECT user_id, genres, franchise FROM enriched
    UNION ALL SELECT user_id, genres, franchise FROM events LEFT JOIN titles USING (anime_id)
),
ticks AS (
    SELECT user_id, 'total' AS counter, '' AS attr_value FROM counted
    UNION ALL SELECT user_id, 'genre', unnest(string_split(genres, ', ')) FROM counted
    UNION ALL SELECT user_id, 'franchise', franchise FROM counted WHERE franchise IS NOT NULL
)
SELECT *, count(*) AS n_rows FROM ticks GROUP BY ALL
"""

EVENT_FEATURES = f"""
WITH {ENRICHED}, {_EVENTS_CTE}
SELECT event_id, user_id, anime_id, franchise, members, watching, completed, on_hold, dropped, plan_to_watch,
       (SELECT count(*) FROM enriched i WHERE i.user_id = e.user_id) AS user_count,
       CASE WHEN franchise IS NOT NULL
            THEN (SELECT count(*) FROM enriched i WHERE i.user_id = e.user_id AND i.franchise = t.franchise)
       END AS user_franchise_count, {PARSED_FEATURES}
FROM events e LEFT JOIN titles t USING (anime_id)
"""

DAILY_ERRORS = f"""
WITH {_EVENTS_CTE},
predicted AS (
    SELECT *, least(greatest(coalesce((SELECT avg(score) FROM train_ratings t WHERE t.anime_id = e.anime_id),
                                      (SELECT avg(score) FROM train_ratings), 0), 1), 10) AS pred
    FROM events e WHERE rated_at IS NOT NULL AND score BETWEEN 1 AND 10
)
SELECT make_timestamp(epoch_us(rated_at))::DATE AS rated_on, count(*) AS n_events, count(*) FILTER (is_late) AS n_late,
       avg(score) AS mean_score, avg(pred) AS mean_pred, sqrt(avg((score - pred) ^ 2)) AS rmse
FROM predicted GROUP BY ALL
"""
