"""DuckDB reference queries for the fold jobs that don't use random shuffling."""

from scoreloom.plans.shared_sql import ID_FOLDS

BALANCED_USER_FOLDS = """
WITH RECURSIVE users AS MATERIALIZED (
    SELECT user_id, count(*) AS n_rows, row_number() OVER (ORDER BY count(*) DESC, user_id) AS turn
    FROM train_ratings GROUP BY user_id
),
dealt(turn, chosen, loads) AS (
    SELECT 0::BIGINT, 0, list_resize([]::BIGINT[], 18, 0)
    UNION ALL
    SELECT users.turn, list_position(loads, list_min(loads)),
           list_transform(loads, lambda n, i: n + if(i = list_position(loads, list_min(loads)), n_rows, 0))
    FROM dealt JOIN users ON users.turn = dealt.turn + 1
)
SELECT user_id, n_rows, chosen - 1 AS user_fold, (SELECT arg_max(loads, turn) FROM dealt)[chosen] AS fold_rows
FROM users JOIN dealt USING (turn)
"""

LEAKAGE_BY_FOLD = f"""
WITH {ID_FOLDS},
every_fold AS (
    SELECT fold_mode, unnest([0, 1, 2, 3, 4]) AS fold FROM unnest(['overlapping', 'collapsed']) t(fold_mode)
),
copies AS (SELECT *, unnest((SELECT list(every_fold) FROM every_fold), recursive := true) FROM id_folds),
roles AS (SELECT *, if(fold_mode = 'collapsed', fold = last_fold, fold IN (row_fold, user_fold)) AS valid FROM copies),
marked AS (SELECT *, bool_and(valid) OVER (PARTITION BY fold_mode, fold, user_id) AS unseen FROM roles)
SELECT fold_mode, fold, count(*) FILTER (NOT valid) AS n_train, count(*) FILTER (valid) AS n_valid,
       count(*) FILTER (unseen) AS n_unseen, n_unseen / nullif(n_valid, 0) AS unseen_share,
       count(*) FILTER (NOT valid AND user_fold = fold) AS n_leaked
FROM every_fold LEFT JOIN marked USING (fold_mode, fold)
GROUP BY fold_mode, fold
"""
