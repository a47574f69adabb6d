"""DuckDB reference implementations of the corpus queries, where expressible in SQL."""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id,
           strlen(coalesce(html, '')) AS payload_bytes,
           sha1(coalesce(html, '')) AS payload_digest,
           CASE WHEN strlen(html) >= 1000
                THEN nullif(max(page_id) OVER (PARTITION BY html), page_id) END AS refers_to
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type,
       refers_to
FROM payloads
"""

# The `quality_by_divergence` columns that do not need a language profile. Assumes unique ids.
BASE_QUALITY_COUNTS = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10))
                 IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT doc_id, place, list(word) OVER five AS five_words
    FROM placed
    WINDOW five AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
), repeated AS (
    SELECT doc_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, five_words) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT word_place) AS n
    FROM (SELECT doc_id, unnest(range(place, place + 5)) AS word_place FROM repeated)
    GROUP BY doc_id
)
SELECT doc_id,
       len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       length(regexp_replace(body, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)
"""


def _nearest_entries_sql(iteration: int) -> str:
    return f"""
distances{iteration} AS (
    SELECT vec_id, part, entry, sum((x - y) * (x - y)) AS distance
    FROM components JOIN entries{iteration} USING (part, place)
    GROUP BY vec_id, part, entry
), nearest{iteration} AS (
    SELECT vec_id, part, min_by(entry, 256 * distance + entry) AS entry, min(distance) AS distance
    FROM distances{iteration}
    GROUP BY vec_id, part
)"""


def _update_entries_sql(iteration: int) -> str:
    return f"""{_nearest_entries_sql(iteration)}, entries{iteration + 1} AS MATERIALIZED (
    SELECT part, entry, place, coalesce(floor(sum(x) / count(x))::BIGINT, y) AS y
    FROM entries{iteration}
    LEFT JOIN (FROM nearest{iteration} JOIN components USING (vec_id, part))
        USING (part, entry, place)
    GROUP BY part, entry, place, y
)"""


# Assumes unique ids and a fixed vector dimension that is divisible by four.
COMPRESSED_VECTORS = f"""
WITH kept AS (
    SELECT *, row_number() OVER (ORDER BY vec_id) - 1 AS position
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), components AS MATERIALIZED (
    SELECT vec_id, position, 4 * place // dimension AS part, place,
           floor(1024 * value::DOUBLE)::BIGINT AS x
    FROM (SELECT *, len(embedding) AS dimension, unnest(embedding) AS value,
                 generate_subscripts(embedding, 1) - 1 AS place FROM kept)
), entries0 AS (
    SELECT part, position AS entry, place, x AS y FROM components WHERE position < 256
), {",".join(map(_update_entries_sql, range(4)))}, {_nearest_entries_sql(4)}
SELECT vec_id, string_agg(printf('%02x', entry), '' ORDER BY part) AS code,
       sum(distance)::BIGINT AS error,
       (sum(sum(distance)) OVER (PARTITION BY label))::BIGINT AS label_error,
       (SELECT sha256(string_agg(y, ',' ORDER BY part, entry, place)) FROM entries4)
           AS codebooks_sha256
FROM nearest4 JOIN kept USING (vec_id)
GROUP BY vec_id, label
"""

_LOWERED = "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

# Assumes unique ids. Self-joins all documents that share a shingle, so use on small tables only.
MINHASH_GROUPS = rf"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all({_LOWERED}, '[^\x20\x09-\x0D]+') AS words FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word,
           generate_subscripts(words, 1) AS place
    FROM texts
), shingles AS (
    SELECT DISTINCT doc_id, array_to_string(list(word) OVER five, ' ') AS shingle
    FROM placed
    WINDOW five AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY count(*) OVER five = least(n_words, 5)
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), overlapping AS (
    SELECT one.doc_id AS a, other.doc_id AS b, count(*) AS shared
    FROM shingles AS one JOIN shingles AS other USING (shingle)
    GROUP BY a, b
), links AS (
    SELECT a, b
    FROM overlapping JOIN sizes AS one ON one.doc_id = a JOIN sizes AS other ON other.doc_id = b
    WHERE 100 * shared >= 85 * (one.n + other.n - shared)
), reached (doc_id, other) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION
    SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sizes JOIN reached USING (doc_id)
GROUP BY doc_id, n
"""

_TERMS = rf"regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')"

# Assumes unique document ids.
RANKED_DOCUMENTS = f"""
WITH postings AS (
    SELECT doc_id, term, count(*) AS tf
    FROM (SELECT doc_id, unnest({_TERMS}) AS term FROM documents)
    GROUP BY doc_id, term
), lengths AS (
    SELECT doc_id, count(*) OVER () AS n_documents,
           50 + (50 * sum(tf) * count(*) OVER ()) // sum(sum(tf)) OVER () AS m
    FROM postings
    GROUP BY doc_id
), holders AS (
    SELECT term, count(*) AS df FROM postings GROUP BY term
), asked AS (
    SELECT DISTINCT item_id, unnest({_TERMS}) AS term FROM benchmark
), scores AS (
    SELECT item_id, doc_id,
           sum(floor(1000 * ln((2 * n_documents + 2) / (2 * df + 1)))::BIGINT
               * ((1000000000 * tf) // (1000 * tf + 20 * m)))::BIGINT AS score
    FROM asked JOIN holders USING (term) JOIN postings USING (term) JOIN lengths USING (doc_id)
    GROUP BY item_id, doc_id
)
SELECT item_id,
       (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INTEGER AS rank,
       doc_id, score
FROM scores
WHERE score > 0
QUALIFY rank <= 50
"""
