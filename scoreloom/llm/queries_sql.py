"""DuckDB statements for those columns of the corpus queries that SQL can state. Tests compare the two."""

_TEXTS_CTE = r"""
texts AS (
    SELECT doc_id, coalesce(text, '') AS text,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered
    FROM documents
)"""

TEXT_COUNTS = rf"""
WITH {_TEXTS_CTE},
split AS (
    SELECT doc_id, text, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM texts
),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER five AS phrase FROM words
    WINDOW five AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY count(*) OVER five = 5
),
repeated AS (SELECT doc_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1),
covered AS (SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, range(5) AS steps(step) GROUP BY doc_id)
SELECT doc_id,
       len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
"""

NEAR_DUPLICATE_GROUPS = rf"""
WITH RECURSIVE {_TEXTS_CTE},
split AS (SELECT doc_id, regexp_extract_all(lowered, '[^\x20\x09-\x0D]+') AS words FROM texts),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER five AS shingle FROM words
    WINDOW five AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY count(*) OVER five = 5 OR place = 1
),
sizes AS MATERIALIZED (SELECT doc_id, count(shingle) AS n FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles AS a JOIN shingles AS b USING (shingle) GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT one, other, 2 * shared.n = a.n + b.n AS is_equal
    FROM shared JOIN sizes AS a ON a.doc_id = one JOIN sizes AS b ON b.doc_id = other
    WHERE 100 * shared.n >= 80 * (a.n + b.n - shared.n)
),
reached(doc_id, target) AS (
    SELECT doc_id, doc_id FROM sizes UNION SELECT doc_id, other FROM reached JOIN links ON one = target
)
SELECT doc_id,
       n AS n_shingles,
       (SELECT min(target) FROM reached WHERE reached.doc_id = sizes.doc_id) AS component_id,
       coalesce((SELECT min(other) FROM links WHERE one = doc_id AND is_equal), doc_id) AS representative_id
FROM sizes
"""

LICENSE_PHRASE_PLACES = rf"""
WITH {_TEXTS_CTE},
split AS (SELECT doc_id, regexp_extract_all(lowered, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM texts),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM split),
found AS (
    SELECT doc_id, place,
           CASE WHEN word = 'cc' AND lead(word) OVER three = 'by' THEN 'cc-by'
                WHEN string_agg(word, ' ') OVER three = 'general public license' THEN 'gpl'
                WHEN string_agg(word, ' ') OVER three = 'all rights reserved' THEN 'reserved' END AS label
    FROM words
    WINDOW three AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
    QUALIFY label IS NOT NULL
)
SELECT doc_id, any_value(len(words)) AS n_words, count(place) AS n_base,
       min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN found USING (doc_id)
GROUP BY doc_id
"""

EXACT_DUPLICATE_GROUPS = f"""
WITH {_TEXTS_CTE}
SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
       row_number() OVER (PARTITION BY lowered ORDER BY doc_id DESC) = 1 AS kept, sha256(lowered) AS text_sha256
FROM texts
WINDOW equal AS (PARTITION BY lowered)
"""

_ASSIGNMENT_CTE = """
assigned_{n} AS MATERIALIZED (
    SELECT vec_id, cluster, sum((x - c) * (x - c))::BIGINT AS distance
    FROM components JOIN centroids_{n} USING (place)
    GROUP BY vec_id, cluster
    QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1
)"""

_CENTROID_UPDATE_CTE = """
centroids_{next} AS MATERIALIZED (
    SELECT cluster, place, coalesce(mean, c) AS c
    FROM centroids_{n} LEFT JOIN (
        SELECT cluster, place, floor(sum(x) / count(*))::BIGINT AS mean
        FROM assigned_{n} JOIN components USING (vec_id) GROUP BY ALL
    ) USING (cluster, place)
)"""

VECTOR_CLUSTERS = f"""
WITH usable AS (
    SELECT vec_id, embedding FROM embeddings
    WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
),
components AS MATERIALIZED (
    SELECT vec_id, generate_subscripts(embedding, 1) AS place, floor(64 * unnest(embedding)::DOUBLE)::BIGINT AS x
    FROM usable
),
drawn AS (SELECT vec_id, (row_number() OVER (ORDER BY sha256('1:' || vec_id)) - 1)::INT AS cluster FROM usable),
centroids_0 AS (SELECT cluster, place, x AS c FROM drawn JOIN components USING (vec_id) WHERE cluster < 16),
{",".join(f"{_ASSIGNMENT_CTE},{_CENTROID_UPDATE_CTE}".format(n=n, next=n + 1) for n in range(3))},
{_ASSIGNMENT_CTE.format(n=3)},
digests AS (SELECT cluster, sha256(string_agg(c, ',' ORDER BY place)) AS centroid_sha256 FROM centroids_3 GROUP BY ALL)
SELECT vec_id, cluster, distance, (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia,
       (sum(distance) OVER ())::BIGINT AS inertia, centroid_sha256
FROM assigned_3 JOIN digests USING (cluster)
"""
