"""DuckDB SQL reference queries for the loading jobs."""

from scoreloom.plans.shared_sql import CATALOGUE_COLUMNS_SQL, INTERACTIONS
from scoreloom.sources.schemas import CATALOGUE_COUNT_COLUMNS, CATALOGUE_TEXT_COLUMNS

LOADED_ROWS = f"""
WITH {INTERACTIONS}
SELECT split, row_id, user_id, anime_id, score,
       {", ".join(f"nullif({name}, '') AS {name}" for name in CATALOGUE_TEXT_COLUMNS)}, {", ".join(CATALOGUE_COUNT_COLUMNS)}
FROM interactions LEFT JOIN anime USING (anime_id)
"""

INPUT_CHECKS = f"""
WITH {INTERACTIONS},
checks(check_name, n_bad) AS (
    SELECT 'train_score_null', count(*) FROM train_ratings WHERE score IS NULL
    UNION ALL SELECT 'train_score_range', count(*) FROM train_ratings WHERE score < 1 OR score > 10
    UNION ALL SELECT 'train_title_null', count(*) FROM train_ratings WHERE anime_id IS NULL
    UNION ALL SELECT 'test_title_null', count(*) FROM test_pairs WHERE anime_id IS NULL
    UNION ALL SELECT 'train_title_unknown', count(anime_id) FROM train_ratings ANTI JOIN anime USING (anime_id)
    UNION ALL SELECT 'test_title_unknown', count(anime_id) FROM test_pairs ANTI JOIN anime USING (anime_id)
    UNION ALL SELECT 'train_pair_repeated', count(*) - count(DISTINCT (user_id, anime_id))
              FROM train_ratings WHERE anime_id IS NOT NULL
    UNION ALL SELECT 'test_pair_in_train', count(*) FROM test_pairs SEMI JOIN train_ratings USING (user_id, anime_id)
    UNION ALL SELECT 'test_without_template', count(*) FROM test_pairs ANTI JOIN sample_submission USING (row_id)
    UNION ALL SELECT 'template_without_test', count(*) FROM sample_submission ANTI JOIN test_pairs USING (row_id)
    UNION ALL SELECT 'row_count', abs(count(*) - (SELECT count(*) FROM interactions))
              FROM interactions LEFT JOIN anime USING (anime_id)
)
SELECT *, n_bad = 0 AS passed FROM checks
"""

NUMBERED_ROWS = f"""
WITH {INTERACTIONS}
SELECT row_number() OVER (ORDER BY split DESC, row_id) - 1 AS row_no, * FROM interactions
"""

ENRICHED_INTERACTIONS = f"""
WITH {INTERACTIONS}
SELECT split, row_id, user_id, i.anime_id, a.anime_id IS NOT NULL AS matched, {CATALOGUE_COLUMNS_SQL}
FROM interactions i LEFT JOIN anime a ON i.anime_id = a.anime_id
"""

FIRST_ROWS = f"""
WITH {INTERACTIONS}
SELECT (row_number() OVER (PARTITION BY split ORDER BY row_id))::INT AS place, split, row_id, user_id, anime_id, score,
       japanese_name, count(*) OVER (PARTITION BY user_id) AS user_count
FROM interactions LEFT JOIN anime USING (anime_id)
QUALIFY place <= 5
"""

_CSV_LINE_CTES = r"""
contents AS (
    SELECT line_id, file_name, regexp_replace(regexp_replace(line_text, '^\x{FEFF}', ''), '\r$', '') AS content,
           line_id = min(line_id) OVER (PARTITION BY file_name) AS is_header
    FROM rating_csv_lines
),
lines AS (
    SELECT *, [CASE WHEN f LIKE '"%"' THEN substr(f, 2, length(f) - 2) ELSE f END
               FOR f IN [trim(raw, ' ') FOR raw IN string_split(content, ',')]] AS fields
    FROM contents
),
headers AS (SELECT file_name, fields AS names FROM lines WHERE is_header),
data_lines AS (SELECT * FROM lines JOIN headers USING (file_name) WHERE NOT is_header AND content <> '')"""

PARSED_RATING_LINES = rf"""
WITH {_CSV_LINE_CTES},
picked AS (
    SELECT *, coalesce(fields[list_position(names, 'user_id')], '') AS u,
              coalesce(fields[list_position(names, 'anime_id')], '') AS a,
              coalesce(fields[list_position(names, 'score')], '') AS s
    FROM data_lines
),
checked AS (
    SELECT *, CASE
        WHEN len(fields) <> len(names) THEN 'field_count'
        WHEN NOT regexp_full_match(u, '[0-9]+') OR try_cast(u AS BIGINT) IS NULL THEN 'bad_user'
        WHEN a <> '' AND (NOT regexp_full_match(a, '[0-9]+') OR try_cast(a AS BIGINT) IS NULL) THEN 'bad_title'
        WHEN s <> '' AND NOT (regexp_full_match(s, '[0-9]+(\.[0-9]+)?')
                              AND coalesce(try_cast(s AS DOUBLE) BETWEEN 1 AND 10, false)) THEN 'bad_score'
        ELSE 'ok' END AS status
    FROM picked
)
SELECT line_id, file_name, status,
       CASE WHEN status = 'ok' THEN try_cast(u AS BIGINT) END AS user_id,
       CASE WHEN status = 'ok' THEN try_cast(a AS BIGINT) END AS anime_id,
       CASE WHEN status = 'ok' THEN try_cast(s AS DOUBLE) END AS score
FROM checked
"""

INFERRED_COLUMN_TYPES = rf"""
WITH {_CSV_LINE_CTES},
named AS (SELECT file_name, unnest(range(len(names)))::INT AS column_no, unnest(names) AS column_name FROM headers),
cells AS (
    SELECT file_name, unnest(range(len(fields))) AS column_no, unnest(fields) AS f
    FROM data_lines WHERE len(fields) = len(names)
)
SELECT file_name, named.column_no, column_name,
       CASE WHEN bool_and(regexp_full_match(f, '-?[0-9]+') AND try_cast(f AS BIGINT) IS NOT NULL) FILTER (f <> '')
            THEN 'bigint'
            WHEN bool_or(NOT regexp_full_match(f, '-?[0-9]+(\.[0-9]+)?')) FILTER (f <> '') THEN 'string'
            ELSE 'double' END AS inferred_type,
       count(*) FILTER (f <> '') AS n_values, count(*) FILTER (f = '') AS n_empty
FROM named LEFT JOIN cells USING (file_name, column_no)
GROUP BY ALL
"""
