"""DuckDB reference queries for the mean baseline jobs."""

from scoreloom.plans.shared_sql import ID_FOLDS

FOLD_PREDICTIONS = f"""{ID_FOLDS},
training AS (
    SELECT * FROM (SELECT *, unnest([0, 1, 2, 3, 4]) AS fold FROM id_folds)
    WHERE fold <> last_fold AND score IS NOT NULL
),
overall AS (SELECT fold, avg(score) AS mean FROM training GROUP BY ALL),
users AS (SELECT fold, user_id, avg(score) AS user_mean, count(*) AS user_rows FROM training GROUP BY ALL),
titles AS (SELECT fold, anime_id, avg(score) AS title_mean, count(*) AS title_rows FROM training GROUP BY ALL),
wanted AS (
    SELECT 'train' AS split, row_id, user_id, anime_id, score, last_fold AS fold FROM id_folds
    UNION ALL
    SELECT 'test', row_id, user_id, anime_id, NULL, unnest([0, 1, 2, 3, 4]) FROM test_pairs
),
predictions AS (
    SELECT *, coalesce(coalesce(user_mean, mean) + coalesce(title_mean, mean) - mean, 0) AS fold_pred
    FROM wanted LEFT JOIN overall USING (fold)
    LEFT JOIN users USING (fold, user_id) LEFT JOIN titles USING (fold, anime_id)
)"""

MEANS_PREDICTIONS = f"""
WITH {FOLD_PREDICTIONS}
SELECT split, row_id, user_id, anime_id, score, min(fold) FILTER (split = 'train') AS fold,
       avg(fold_pred) AS raw_pred, least(greatest(raw_pred, 1), 10) AS pred,
       (SELECT sqrt(avg((score - fold_pred) ^ 2)) FROM predictions) AS cv_rmse
FROM predictions GROUP BY split, row_id, user_id, anime_id, score
"""

_HISTORY_BANDS = ",".join(f"""
    CASE WHEN {entity}_rows >= 100 THEN '100+' WHEN {entity}_rows >= 10 THEN '10-99' WHEN {entity}_rows >= 1 THEN '1-9'
         ELSE '0' END AS {entity}_history""" for entity in ("user", "title"))
ERRORS_BY_HISTORY = f"""
WITH {FOLD_PREDICTIONS}
SELECT {_HISTORY_BANDS}, count(*) AS n_rows, avg(score) AS mean_score, avg(fold_pred) AS mean_pred,
       sqrt(avg((score - fold_pred) ^ 2)) AS rmse
FROM predictions WHERE score IS NOT NULL GROUP BY ALL
"""

STOPPED_USER_MEAN_CURVES = f"""
WITH {ID_FOLDS},
roles AS (
    SELECT user_id, score, fold, fold = row_fold AS valid
    FROM (SELECT *, unnest([0, 1, 2, 3, 4]) AS fold FROM id_folds WHERE score IS NOT NULL)
),
means AS (
    SELECT *, avg(score) FILTER (NOT valid) OVER (PARTITION BY fold) AS m,
           coalesce(avg(score) FILTER (NOT valid) OVER (PARTITION BY fold, user_id), m) AS u
    FROM roles
),
kinds AS (SELECT fold, valid, score, m, u, count(*) AS n FROM means GROUP BY ALL),
errors AS (
    SELECT fold, round_no, valid, n, (score - m - (1 - pow(0.99, round_no)) * (u - m)) ^ 2 AS squared
    FROM (SELECT *, unnest(range(1, 1001))::INT AS round_no FROM kinds)
),
curves AS (
    SELECT fold, round_no, sqrt(fsum(n * squared) FILTER (NOT valid) / sum(n) FILTER (NOT valid)) AS train_rmse,
           sqrt(fsum(n * squared) FILTER (valid) / sum(n) FILTER (valid)) AS valid_rmse
    FROM errors GROUP BY ALL HAVING train_rmse IS NOT NULL AND valid_rmse IS NOT NULL
),
bests AS (SELECT *, (min((valid_rmse, round_no)) OVER (PARTITION BY fold ORDER BY round_no))[2] AS best FROM curves),
stops AS (
    SELECT fold, min(round_no) AS stop, arg_min(best, round_no) AS best_round
    FROM bests WHERE round_no - best >= 500 OR round_no = 1000 GROUP BY fold
)
SELECT fold, round_no, train_rmse, valid_rmse, round_no = best_round AS is_best
FROM curves JOIN stops USING (fold) WHERE round_no <= stop
"""
