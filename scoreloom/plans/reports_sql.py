"""DuckDB SQL reference queries for the reports with exact results."""

from scoreloom.plans.features_sql import FEATURE_LIST, PLAIN_FEATURES, SCALAR_ORDER
from scoreloom.plans.shared_sql import ENRICHED, INTERACTIONS, VIEW_VALUES

SCORE_HISTOGRAM = """
WITH extremes AS (SELECT min(score) AS least_score, max(score) AS top_score FROM train_ratings HAVING count(score) > 0),
bins AS (
    SELECT least_score - if(least_score = top_score, 0.5, 0)::DOUBLE AS lo,
           greatest(top_score::DOUBLE - least_score, 1) AS span, unnest(range(10))::INT AS bin_no
    FROM extremes
)
SELECT bin_no, lo + bin_no * span / 10 AS lower_edge, lo + (bin_no + 1) * span / 10 AS upper_edge,
       (SELECT count(*) FROM train_ratings
        WHERE 10 * (score - lo) >= bin_no * span AND (10 * (score - lo) < (bin_no + 1) * span OR bin_no = 9)) AS n_rows
FROM bins
"""

COLD_START_SHARES = """
WITH flagged AS (
    SELECT *, EXISTS (FROM train_ratings r WHERE r.user_id = t.user_id) AS user_seen,
              EXISTS (FROM train_ratings r WHERE r.anime_id = t.anime_id) AS title_seen,
              EXISTS (FROM anime a WHERE a.anime_id = t.anime_id) AS in_catalogue
    FROM test_pairs t
)
SELECT user_seen, title_seen, in_catalogue, count(*) AS n_rows, count(DISTINCT user_id) AS n_users,
       count(DISTINCT anime_id) AS n_titles, count(*) / (SELECT count(*) FROM test_pairs) AS row_share
FROM flagged GROUP BY user_seen, title_seen, in_catalogue
"""

FEATURE_PROFILE = f"""
WITH cells AS (
    SELECT split, unnest(string_split('{SCALAR_ORDER}', ', ')) AS feature_name, unnest([{SCALAR_ORDER}]) AS x
    FROM ({PLAIN_FEATURES})
)
SELECT split, feature_name, count(*) FILTER (x IS NULL) AS n_null, count(*) FILTER (isinf(x)) AS n_infinite,
       count(finite) AS n_finite, min(finite) AS min_value, max(finite) AS max_value, avg(finite) AS mean_value,
       stddev_pop(finite) AS std_value
FROM (SELECT *, CASE WHEN isfinite(x) THEN x END AS finite FROM cells) GROUP BY ALL
"""

_GENRE_NAMES = (
    "(SELECT coalesce(list('genre_' || genre ORDER BY genre), []) FROM model_genres)"
)
_FEATURE_NAMES = f"string_split('{SCALAR_ORDER}', ', ') || {_GENRE_NAMES}"
FEATURE_SCORE_CORRELATIONS = f"""
WITH cells AS (
    SELECT score, unnest({_FEATURE_NAMES}) AS feature_name, unnest({FEATURE_LIST}) AS x
    FROM ({PLAIN_FEATURES}) WHERE split = 'train' AND score IS NOT NULL
)
SELECT feature_name, count(x) AS n_rows,
       CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT score) > 1 THEN corr(x, score) END AS correlation
FROM (SELECT unnest({_FEATURE_NAMES}) AS feature_name)
LEFT JOIN (SELECT * FROM cells WHERE isfinite(x)) USING (feature_name)
GROUP BY feature_name
"""

FRANCHISE_SUMMARY = f"""
WITH {ENRICHED},
per_title AS (
    SELECT franchise, anime_id, count(row_id) AS n FROM titles LEFT JOIN interactions USING (anime_id) GROUP BY ALL
),
listed AS (
    SELECT franchise, count(*) AS n_titles, first(anime_id ORDER BY n DESC, anime_id) AS top_anime_id
    FROM per_title WHERE franchise IS NOT NULL GROUP BY franchise
)
SELECT franchise, n_titles, count(row_id) AS n_rows, count(DISTINCT user_id) AS n_users,
       avg(score) FILTER (split = 'train') AS mean_score, top_anime_id
FROM listed LEFT JOIN enriched USING (franchise) GROUP BY ALL
"""

TAG_AUDIT = f"""
WITH {INTERACTIONS},
carried AS (SELECT DISTINCT anime_id, unnest(string_split(genres, ', ')) AS tag FROM anime),
tags AS (SELECT tag FROM carried UNION SELECT genre FROM model_genres)
SELECT tag, tag IN (SELECT genre FROM model_genres) AS in_model, count(DISTINCT carried.anime_id) AS n_titles,
       count(row_id) AS n_rows, count(DISTINCT user_id) AS n_users
FROM tags LEFT JOIN carried USING (tag) LEFT JOIN interactions USING (anime_id) GROUP BY tag
"""

HOT_VALUES = f"""
WITH {VIEW_VALUES}
SELECT view_name, attr_value, count(*) AS est_rows FROM view_values
GROUP BY view_name, attr_value HAVING 100 * count(*) >= (SELECT count(*) FROM interactions)
"""

NEAREST_TITLES = f"""
WITH {INTERACTIONS},
met AS (SELECT DISTINCT user_id, anime_id FROM interactions WHERE anime_id IS NOT NULL),
sized AS (SELECT *, count(*) OVER (PARTITION BY anime_id) AS audience FROM met),
shared AS (
    SELECT a.anime_id, b.anime_id AS other_anime_id, a.audience, b.audience AS other_audience, count(*) AS n_shared
    FROM sized a JOIN sized b ON a.user_id = b.user_id AND a.anime_id <> b.anime_id GROUP BY ALL
)
SELECT anime_id, other_anime_id,
       (row_number() OVER (PARTITION BY anime_id
                           ORDER BY n_shared * n_shared / other_audience DESC, other_anime_id))::INT AS place,
       n_shared, n_shared / sqrt(audience * other_audience) AS cosine
FROM shared QUALIFY place <= 10
"""
