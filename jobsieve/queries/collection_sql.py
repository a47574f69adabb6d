"""DuckDB reference SQL for the collection queries. See also `parsed_pages_sql`."""

from jobsieve.queries import common_sql as sql


def _json_member(json_object: str, key: str) -> str:
    """Build SQL for the last value of a key in a JSON object. DuckDB's JSON paths take the first."""
    reverse_index = f"list_position(list_reverse(json_keys({json_object})), '{key}')"
    return f"json_extract({json_object}, '$.*')[-{reverse_index}]"


def _json_string(value: str, default: str = "NULL") -> str:
    return f"""CASE WHEN json_type({value}) IS NULL THEN {default}
        WHEN json_type({value}) = 'VARCHAR' THEN {value} ->> '$' END"""


_KEYS = "title company location description redirect_url created salary_min salary_max".split()

_UNPACKED = f"""
    pages_read AS (
        SELECT *, CASE WHEN status = 200 AND json_valid(body) THEN body END AS answer,
            json_extract({_json_member("answer", "results")}, '$[*]') AS results
        FROM (SELECT DISTINCT * FROM api_pages)),
    elements AS (
        SELECT run_id, run_date, keyword_seq, keyword, page,
            generate_subscripts(results, 1)::INT - 1 AS pos, unnest(results) AS result
        FROM pages_read AS this
        WHERE NOT EXISTS (
            SELECT 1 FROM pages_read AS bad
            WHERE bad.run_id = this.run_id AND bad.keyword_seq = this.keyword_seq
                AND bad.page <= this.page AND coalesce(len(bad.results), 0) = 0)),
    results AS (
        SELECT *, {", ".join(f"{_json_member('result', key)} AS {key}_json" for key in _KEYS)}
        FROM elements)"""

_PROJECTED = f"""{_UNPACKED},
    judged AS (
        SELECT *, {_json_string("title_json")} AS title,
            {_json_string(_json_member("company_json", "display_name"), "'Unknown'")} AS company,
            {_json_string("created_json", "''")} AS created,
            CASE WHEN coalesce(title, '') = '' THEN 'title'
                WHEN json_type(company_json) <> 'OBJECT' OR coalesce(company, '') = ''
                    THEN 'company'
                WHEN json_type(location_json) <> 'OBJECT' THEN 'location'
                WHEN created IS NULL THEN 'created' END AS reject_reason
        FROM results),
    accepted AS (
        SELECT run_id, keyword_seq, page, pos, run_date, title, company,
            {_json_string(_json_member("location_json", "display_name"), "'Bangalore'")} AS location,
            {_json_string("description_json", "''")} AS description_raw,
            {_json_string("redirect_url_json", "''")} AS url,
            CASE WHEN created = '' THEN run_date
                ELSE {sql.iso_date("left(created, 10)")} END AS date_posted,
            TRY_CAST(salary_min_json ->> '$' AS DOUBLE) AS annual_min,
            TRY_CAST(salary_max_json ->> '$' AS DOUBLE) AS annual_max
        FROM judged WHERE reject_reason IS NULL)"""

_ARRIVALS = f"""{_PROJECTED},
    arrivals AS (SELECT *, {sql.posting_key("title", "company", "url")} AS job_id FROM accepted),
    added AS (
        SELECT * FROM arrivals WHERE job_id IS NOT NULL AND job_id NOT IN (SELECT job_id FROM jobs)
        QUALIFY row_number() OVER (
            PARTITION BY job_id ORDER BY run_date, run_id, keyword_seq, page, pos) = 1)"""

LOADED_POSTINGS = f"""
    SELECT * REPLACE ({sql.iso_date("date_posted")} AS date_posted,
        is_active IS DISTINCT FROM 0 AS is_active,
        coalesce(data_quality_flag, 'clean') AS data_quality_flag)
    FROM jobs"""

LOADED_TAGS = "SELECT * FROM job_skills"

LOADED_RUNS = "SELECT * REPLACE (coalesce(errors, 0) AS errors) FROM scrape_log"

SETUP_STORE = f"""
    SELECT id, job_id, title, title_normalized, company, source, date_posted, date_scraped,
        is_active, data_quality_flag, description_full
    FROM ({LOADED_POSTINGS})"""

# Matches the output of `read_search_results`, except for the JSON formatting of `result`.
UNPACKED_PAGES = f"""
    WITH {_UNPACKED}
    SELECT run_id, keyword_seq, page, pos, keyword, {_json_string("title_json")} AS title,
        {_json_string("redirect_url_json")} AS redirect_url, result::VARCHAR AS result
    FROM results"""

PROJECT_API_POSTINGS = f"""
    WITH {_PROJECTED}
    SELECT * EXCLUDE (run_date)
    FROM (SELECT run_id, keyword_seq, page, pos, reject_reason FROM judged)
    LEFT JOIN accepted USING (run_id, keyword_seq, page, pos)"""

COLLECT_API_POSTINGS = f"""
    WITH {_ARRIVALS},
    skill_lists AS (
        SELECT job_id, list(skill ORDER BY skill_seq, skill) AS skills
        FROM (
            SELECT DISTINCT job_id, skill_seq, skill
            FROM {sql.matches("added", "job_id", "description_raw")})
        GROUP BY job_id),
    measured AS (
        SELECT *, {sql.experience("description_raw")} AS years,
            {sql.lakhs("annual_min")} AS salary_min, {sql.lakhs("annual_max")} AS salary_max
        FROM added)
    SELECT job_id, run_id, title, company, location, url, description_raw,
        {sql.role("title")} AS title_normalized,
        {sql.work_mode("title", "description_raw")} AS work_mode,
        years[1] AS experience_min, years[2] AS experience_max, salary_min, salary_max,
        {sql.salary_label("salary_min", "salary_max")} AS salary_raw,
        date_posted, run_date AS date_scraped, 'api' AS source, 'clean' AS data_quality_flag,
        coalesce(skills, []) AS skills
    FROM measured LEFT JOIN skill_lists USING (job_id)"""

LOG_INGEST_RUNS = f"""
    WITH {_ARRIVALS},
    runs AS (
        SELECT run_id, min(run_date) AS run_date,
            (SELECT count(*) FROM arrivals WHERE run_id = run.run_id) AS total_found,
            (SELECT count(*) FROM added WHERE run_id = run.run_id) AS new_added,
            (SELECT count(*) FROM arrivals WHERE run_id = run.run_id AND url IS NULL) AS errors
        FROM api_pages AS run GROUP BY run_id)
    SELECT run_id, run_date, 'api' AS source, 'all keywords' AS keyword, total_found, new_added,
        total_found - new_added - errors AS duplicates, errors
    FROM runs"""

DEDUPE_ARRIVALS = f"""
    WITH {sql.FEED},
    placed AS (
        SELECT result_id, job_id,
            row_number() OVER (PARTITION BY job_id ORDER BY seen_at, result_id) AS place
        FROM sightings)
    SELECT result_id, job_id, CASE
        WHEN coalesce(title, '') = '' OR company = '' THEN 'rejected'
        WHEN redirect_url IS NULL THEN 'error'
        WHEN place > 1 OR job_id IN (SELECT job_id FROM jobs) THEN 'duplicate'
        ELSE 'new' END AS outcome
    FROM feed LEFT JOIN placed USING (result_id)"""

EXTRACT_EXPERIENCE = f"""
    WITH {sql.FEED}
    SELECT result_id, years[1] AS experience_min, years[2] AS experience_max
    FROM (SELECT result_id, {sql.experience("description")} AS years FROM feed)"""

CLASSIFY_WORK_MODE = f"""
    WITH {sql.FEED}
    SELECT result_id, {sql.work_mode("title", "description")} AS work_mode FROM feed"""

NORMALIZE_ANNUAL_SALARY = f"""
    WITH {sql.FEED}
    SELECT result_id, low AS salary_min, high AS salary_max,
        {sql.salary_label("low", "high")} AS salary_raw
    FROM (
        SELECT result_id, {sql.lakhs("salary_min")} AS low, {sql.lakhs("salary_max")} AS high
        FROM feed)"""

SEARCH_KEYWORD_YIELD = f"""
    WITH {sql.FEED},
    postings AS (
        SELECT job_id, first(keyword ORDER BY seen_at, result_id) AS finder,
            count(DISTINCT keyword) AS n_keywords
        FROM sightings GROUP BY job_id)
    SELECT keyword, count(*) AS n_sightings, count(DISTINCT job_id) AS n_postings,
        count(DISTINCT job_id) FILTER (finder = keyword) AS n_first,
        count(DISTINCT job_id) FILTER (n_keywords = 1) AS n_exclusive
    FROM sightings JOIN postings USING (job_id) GROUP BY keyword"""
