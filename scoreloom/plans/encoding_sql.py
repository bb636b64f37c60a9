"""DuckDB reference queries for the encoding jobs."""

from scoreloom.plans.features_sql import DESIGN_MATRIX
from scoreloom.plans.folds_sql import BALANCED_USER_FOLDS
from scoreloom.plans.shared_sql import ENRICHED, INTERACTIONS, VIEW_VALUES

_CATEGORICAL_COLUMNS = (
    "user_id",
    "anime_id",
    "genres",
    "producers",
    "licensors",
    "studios",
    "source",
    "franchise",
)

DICTIONARIES = f"WITH {ENRICHED}" + "UNION ALL".join(f"""
    SELECT '{name}' AS column_name, item::VARCHAR AS attr_value,
           row_number() OVER (ORDER BY item NULLS LAST) - 1 AS code
    FROM (SELECT DISTINCT {name} AS item FROM enriched)
    """ for name in _CATEGORICAL_COLUMNS)

ENCODED_ROWS = f"""
WITH {ENRICHED}
SELECT split, row_id,
       {", ".join(f"dense_rank() OVER (ORDER BY {name} NULLS LAST) - 1 AS {name}_encoded" for name in _CATEGORICAL_COLUMNS)}
FROM enriched
"""

ENCODED_FEATURES = f"""
WITH {INTERACTIONS}
SELECT split, row_id, user_id, anime_id, if(split = 'train', score, NULL) AS score, features,
       user_id_encoded, anime_id_encoded, if(split = 'train', user_fold, NULL) AS user_fold
FROM interactions JOIN ({DESIGN_MATRIX}) USING (split, row_id) JOIN ({ENCODED_ROWS}) USING (split, row_id)
LEFT JOIN ({BALANCED_USER_FOLDS}) USING (user_id)
"""

VIEW_COUNTS = f"""
WITH {VIEW_VALUES}
SELECT view_name, user_id, attr_value, count(*) AS n_rows FROM view_values GROUP BY ALL
"""

EXTENDED_DICTIONARIES = f"""
WITH {INTERACTIONS},
sightings AS (
    SELECT unnest(['user_id', 'anime_id']) AS column_name, unnest([user_id, anime_id]) AS entity_id, received_at
    FROM (SELECT user_id, anime_id, received_at FROM rating_feed
          UNION ALL SELECT user_id, anime_id, NULL FROM interactions)
),
entities AS (
    SELECT column_name, entity_id, bool_and(received_at IS NOT NULL) AS is_new, min(received_at) AS first_seen
    FROM sightings GROUP BY ALL
)
SELECT column_name, entity_id,
       row_number() OVER (PARTITION BY column_name
                          ORDER BY is_new, CASE WHEN is_new THEN first_seen END, entity_id NULLS LAST) - 1 AS code,
       is_new
FROM entities
"""
