"""DuckDB SQL reference queries for the submission files and the popularity baseline backtest."""

from scoreloom.plans.baselines_sql import MEANS_PREDICTIONS
from scoreloom.plans.maintenance_sql import CURRENT_RATINGS

SUBMISSION_LINES = f"""
WITH predicted AS ({MEANS_PREDICTIONS}),
lines AS (
    SELECT 'oof' AS kind, row_id, user_id, anime_id, score::DOUBLE AS score, pred FROM predicted WHERE split = 'train'
    UNION ALL
    SELECT 'submission', row_id, NULL, NULL, pred, NULL
    FROM sample_submission LEFT JOIN (FROM predicted WHERE split = 'test') USING (row_id)
)
SELECT kind, row_number() OVER (PARTITION BY kind ORDER BY row_id) AS line_no,
       printf('v1_%s_cv%.4f.csv', kind, (SELECT coalesce(max(cv_rmse), 'nan'::DOUBLE) FROM predicted)) AS file_name,
       row_id, user_id, anime_id, score, pred
FROM lines
"""

POPULAR_LIST_QUALITY = f"""
WITH met AS (SELECT user_id, anime_id FROM train_ratings UNION ALL SELECT user_id, anime_id FROM test_pairs),
liked AS (
    SELECT user_id, anime_id FROM ({CURRENT_RATINGS}) ANTI JOIN met USING (user_id, anime_id)
    WHERE score >= 8 AND anime_id IN (SELECT anime_id FROM anime) AND user_id IN (SELECT user_id FROM met)
),
users AS (SELECT user_id, count(*) AS n_liked FROM liked GROUP BY ALL),
audiences AS (SELECT anime_id, count(user_id) AS n FROM anime LEFT JOIN met USING (anime_id) GROUP BY ALL),
listed AS (
    SELECT user_id, n_liked, anime_id, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, anime_id) AS place
    FROM (FROM users, audiences) ANTI JOIN met USING (user_id, anime_id)
    QUALIFY place <= 10
),
judged AS (
    SELECT 'popular' AS recommender, user_id, list(anime_id ORDER BY place) AS titles, n_liked,
           count(liked.anime_id)::INT AS n_hits, n_hits / n_liked AS recall,
           sum(if(liked.anime_id IS NULL, 0, 1 / log2(place + 1)))
           / list_sum([1 / log2(p + 2) FOR p IN range(least(n_liked, 10))]) AS ndcg
    FROM listed LEFT JOIN liked USING (user_id, anime_id) GROUP BY user_id, n_liked
)
SELECT *, avg(recall) OVER () AS mean_recall, avg(ndcg) OVER () AS mean_ndcg FROM judged
"""
