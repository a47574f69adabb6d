"""DuckDB reference SQL for the queries that read HTML, covering the steps after parsing.

Besides the input tables, the statements need `SHARED_STEPS` and two tables from any HTML parser:
`parsed_listings`, which maps each `html` to its listing cards (`found`), and `parsed_downloads`,
which maps each `html` to its visible text (`seen`).
"""

from jobsieve.queries import common_sql as sql
from jobsieve.queries.collection_sql import COLLECT_API_POSTINGS
from jobsieve.queries.curation_sql import (
    FETCH_CANDIDATES,
    REEXTRACT_SKILLS,
    STRIP_BOILERPLATE,
)

_CARD_KEY = "run_id, keyword_seq, page, pos"

SHARED_STEPS = f"""
    CREATE VIEW cards AS
    SELECT * FROM (
        SELECT * EXCLUDE (html, found, keyword), generate_subscripts(found, 1) - 1 AS pos,
            unnest(found, recursive := true)
        FROM (SELECT DISTINCT * FROM listing_pages) JOIN parsed_listings USING (html))
    WHERE title <> '' AND company <> '';

    CREATE VIEW ranges AS
    WITH parts AS (
        SELECT *, lower(experience_raw) AS years,
            regexp_extract(years, '[0-9]+{sql.SPACE}*[-–to]+{sql.SPACE}*[0-9]+') AS span,
            regexp_extract(years, '[0-9]+') AS number,
            CASE WHEN regexp_matches(years, 'fresher|0 year') THEN ['0', '0']
                WHEN span <> '' THEN regexp_extract_all(span, '[0-9]+')
                WHEN number <> '' THEN [number, number] ELSE ['0', '3'] END AS ends,
            [TRY_CAST(run AS DOUBLE)
                FOR run IN regexp_extract_all(replace(salary_raw, ',', ''), '[0-9.]+')[:2]
                IF salary_raw NOT ILIKE '%not disclosed%'] AS amounts,
            list_count(amounts) = len(amounts) AS salary_ok
        FROM cards)
    SELECT {_CARD_KEY}, TRY_CAST(ends[1] AS INT) AS experience_min,
        TRY_CAST(ends[2] AS INT) AS experience_max, if(salary_ok, amounts[1], NULL) AS salary_min,
        if(salary_ok, amounts[-1], NULL) AS salary_max, salary_ok
    FROM parts;

    CREATE VIEW card_labels AS
    SELECT {_CARD_KEY}, CASE WHEN title ILIKE '%mis%' THEN 'MIS'
            WHEN title ILIKE '%business analyst%' THEN 'Business'
            WHEN title ILIKE '%operations%' OR title ILIKE '%ops%' THEN 'Operations'
            WHEN title ILIKE '%reporting%' THEN 'Reporting'
            WHEN title ILIKE '%data analyst%' THEN 'Data' ELSE 'Other' END || ' Analyst'
            AS title_normalized,
        CASE WHEN title || ' ' || description_raw ILIKE '%remote%' THEN 'remote'
            WHEN title || ' ' || description_raw ILIKE '%hybrid%' THEN 'hybrid' ELSE 'onsite' END
            AS work_mode
    FROM cards;

    CREATE VIEW attempts AS
    SELECT * EXCLUDE (html, seen), coalesce(seen, '') AS seen
    FROM (SELECT DISTINCT * FROM page_fetches) LEFT JOIN parsed_downloads USING (html);

    CREATE TABLE judged AS
    WITH jobs AS (SELECT fetch_id AS job_id, seen AS description_full FROM attempts),
    stripped (fetch_id, is_interstitial, content) AS ({STRIP_BOILERPLATE})
    SELECT fetch_id, job_id, fetched_at, CASE
            WHEN error_kind = 'timeout' THEN 'Timeout' WHEN error_kind = 'ssl' THEN 'SSL error'
            WHEN error_kind IS NOT NULL OR status IS NULL
                THEN concat('Error: ', error_message[:100])
            WHEN status <> 200 THEN 'HTTP ' || status WHEN length(content) >= 300 THEN NULL
            WHEN is_interstitial THEN 'Interstitial with no real content after stripping chrome'
            ELSE 'Too short (' || length(concat(content)) || ' chars) — likely blocked/JS-rendered'
        END AS reason,
        reason IS NULL AS ok, if(ok, content[:5000], NULL) AS text
    FROM attempts LEFT JOIN stripped USING (fetch_id);

    CREATE VIEW tried AS
    SELECT job_id, count(*) AS n_attempts,
        first(fetch_id ORDER BY fetched_at, fetch_id) FILTER (ok) AS fetch_id,
        first(text ORDER BY fetched_at, fetch_id) FILTER (ok) AS text,
        if(bool_or(ok), NULL, last(reason ORDER BY fetched_at, fetch_id)) AS reason
    FROM judged WHERE job_id IN (SELECT job_id FROM ({FETCH_CANDIDATES})) GROUP BY job_id;

    CREATE VIEW recovered AS
    SELECT job_id, concat(description_full) ILIKE '%back to last search%' AS was_reset,
        CASE WHEN text IS NOT NULL THEN 'recovered' WHEN reason IS NOT NULL THEN 'failed'
            WHEN job_id IN (SELECT job_id FROM ({FETCH_CANDIDATES})) THEN 'not_fetched'
            ELSE 'skipped' END AS outcome,
        reason, coalesce(text, if(was_reset, NULL, description_full)) AS description_full
    FROM jobs LEFT JOIN tried USING (job_id)"""

EXTRACT_LISTING_CARDS = "SELECT * EXCLUDE (run_date) FROM cards"

PARSE_CARD_RANGES = "FROM ranges"

CLASSIFY_LISTING_CARDS = "FROM card_labels"

COLLECT_LISTING_POSTINGS = f"""
    WITH added AS (
        SELECT *, {sql.posting_key("title", "company", "url")} AS job_id,
            concat_ws(' ', skills_raw, description_raw, title) AS wording
        FROM cards JOIN ranges USING ({_CARD_KEY}) JOIN card_labels USING ({_CARD_KEY})
        WHERE salary_ok
        QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY run_date, {_CARD_KEY}) = 1),
    found AS (
        SELECT DISTINCT * EXCLUDE (pattern_id) FROM {sql.matches("added", "job_id", "wording")})
    SELECT job_id, run_id, title, company, 'Bangalore' AS location, url, description_raw,
        title_normalized, work_mode, experience_min, experience_max, salary_min, salary_max,
        salary_raw, run_date AS date_posted, run_date AS date_scraped, 'board' AS source,
        'clean' AS data_quality_flag,
        ARRAY(SELECT skill FROM found WHERE job_id = added.job_id ORDER BY skill_seq) AS skills
    FROM added WHERE job_id NOT IN (SELECT job_id FROM jobs)"""

INGEST_LISTING_STREAM = f"""
    SELECT job_id, run_id, title, company, url, title_normalized, work_mode, date_posted,
        date_scraped, skills
    FROM ({COLLECT_LISTING_POSTINGS})"""

EXTRACT_VISIBLE_TEXT = (
    "SELECT fetch_id, seen AS text, length(seen) AS n_chars FROM attempts"
)

GATE_FETCHED_TEXT = "SELECT * EXCLUDE (fetched_at) FROM judged"

RECOVER_FULL_DESCRIPTIONS = "FROM recovered"

FETCH_OUTCOMES = """
    SELECT coalesce(reason, 'ok') AS outcome, count(*) AS n, 100 * n / sum(n) OVER () AS pct,
        row_number() OVER (ORDER BY n DESC, outcome) AS rank
    FROM tried GROUP BY outcome"""

FETCH_SUCCESS_BY_HOST = """
    SELECT lower(regexp_extract(split_part(url, '://', 2), '[^/:?#]*')) AS host,
        count(*) AS n_attempts, count(*) FILTER (status = 403) AS n_blocked,
        count(DISTINCT job_id) AS n_postings, count(DISTINCT job_id) FILTER (ok) AS n_recovered,
        100 * n_recovered / n_postings AS pct_recovered
    FROM attempts JOIN judged USING (fetch_id, job_id) GROUP BY host"""

STREAM_FULL_TEXT_MERGE = (
    "SELECT job_id, n_attempts, fetch_id, text AS description_full FROM tried"
)

REFRESH_STORE_END_TO_END = f"""
    CREATE TABLE added AS {COLLECT_API_POSTINGS};
    INSERT INTO jobs BY NAME SELECT * EXCLUDE (run_id, skills) FROM added;
    INSERT INTO job_skills BY NAME SELECT job_id, unnest(skills) AS skill FROM added;
    CREATE OR REPLACE TABLE jobs AS
        SELECT * REPLACE ({sql.flag()} AS data_quality_flag) FROM {sql.signals("jobs")};
    UPDATE jobs SET description_full = recovered.description_full
        FROM recovered WHERE recovered.job_id = jobs.job_id;
    CREATE TABLE tags AS {REEXTRACT_SKILLS};
    SELECT job_id, id IS NULL AS is_new, title_normalized, data_quality_flag,
        length(concat(description_full)) AS full_text_chars,
        ARRAY(SELECT skill FROM tags WHERE job_id = jobs.job_id ORDER BY skill) AS skills
    FROM jobs"""
