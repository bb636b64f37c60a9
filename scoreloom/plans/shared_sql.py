"""Common table expressions (CTEs) shared by the DuckDB queries of several jobs."""

import unicodedata

# DuckDB only supports NFC normalization. Emulate NFKC by first replacing these code points with their NFKD forms.
_CHARACTERS = map(
    chr, (*range(0x00A0, 0x3400), *range(0xFB00, 0xFB07), *range(0xFF00, 0xFFF0))
)
_NFKD_FORMS = {
    c: unicodedata.normalize("NFKD", c)
    for c in _CHARACTERS
    if "<" in unicodedata.decomposition(c)
}
_SEPARATOR = "§"
_NFKD_FORM_LIST = _SEPARATOR.join(_NFKD_FORMS.values()).replace("'", "''")
_WHITESPACE_CLASS = r"\t-\r\x{85}\pZ"

INTERACTIONS = """
interactions AS (
    SELECT 'train' AS split, row_id, user_id, anime_id, score FROM train_ratings
    UNION ALL
    SELECT 'test', row_id, user_id, anime_id, 0 FROM test_pairs
)"""

TITLES = rf"""
lowered AS (
    SELECT *, lower(replace(regexp_replace(replace(japanese_name, '劇場版', ''), '^[{_WHITESPACE_CLASS}]+', ''),
                            'İ', 'i' || chr(775))) AS plain_name
    FROM anime
),
titles AS (
    SELECT * EXCLUDE (plain_name), nullif(left(regexp_extract(nfc_normalize(array_to_string(list_transform(
        string_split(plain_name, ''),
        lambda c: coalesce(string_split('{_NFKD_FORM_LIST}', '{_SEPARATOR}')[
            nullif(strpos('{"".join(_NFKD_FORMS)}', nullif(c, '')), 0)], c)
    ), '')), '^[^{_WHITESPACE_CLASS}]+'), 4), '') AS franchise
    FROM lowered
)"""

ENRICHED = f"""{INTERACTIONS}, {TITLES},
enriched AS (SELECT * FROM interactions LEFT JOIN titles USING (anime_id))"""

VIEW_VALUES = f"""{ENRICHED},
view_values AS (
    SELECT user_id,
           unnest(['anime', 'genres', 'producers', 'licensors', 'studios', 'source', 'franchise']) AS view_name,
           unnest([anime_id::VARCHAR, genres, producers, licensors, studios, source, franchise]) AS attr_value
    FROM enriched
)"""

ID_FOLDS = """
id_folds AS (
    SELECT *, CASE WHEN user_fold < 5 THEN greatest(row_fold, user_fold) ELSE row_fold END AS last_fold
    FROM (SELECT *, ((row_id % 5 + 5) % 5)::INT AS row_fold, ((user_id % 18 + 18) % 18)::INT AS user_fold
          FROM train_ratings)
)"""

CATALOGUE_COLUMNS_SQL = """japanese_name, genres, producers, licensors, studios, source, aired, duration,
    members, watching, completed, on_hold, dropped, plan_to_watch"""

_DIGIT_TRANSLATE_ARGS = "'０１２３４５６７８９', '0123456789'"
_RATE_EXPRESSIONS = ",".join(
    f"""
    CASE WHEN plan_to_watch <> 0 THEN {status}::DOUBLE / plan_to_watch
         WHEN plan_to_watch = 0 AND {status} <> 0 THEN sign({status}) * 'inf'::DOUBLE END AS {status}_rate"""
    for status in ("dropped", "completed", "watching")
)
PARSED_FEATURES = f"""
    try_cast(regexp_extract(translate(aired, {_DIGIT_TRANSLATE_ARGS}), '[0-9]{{4}}') AS DOUBLE) AS aired_year,
    60 * coalesce(try_cast(regexp_extract(translate(duration, {_DIGIT_TRANSLATE_ARGS}), '([0-9]+) hr.', 1) AS DOUBLE), 0)
       + coalesce(try_cast(regexp_extract(translate(duration, {_DIGIT_TRANSLATE_ARGS}), '([0-9]+) min.', 1) AS DOUBLE), 0)
       AS duration_min, {_RATE_EXPRESSIONS}"""
