"""DuckDB reference SQL for the audit queries."""

from jobsieve.queries import common_sql as sql


def _connected_components(edges_sql: str) -> str:
    """Build CTEs that connect members sharing a `tie`; `grp` is each component's minimum `member`."""
    return f"""
        links AS ({edges_sql}),
        reach AS (
            SELECT member, member AS other FROM links
            UNION
            SELECT reach.member, b.member
            FROM reach JOIN links AS a ON a.member = reach.other JOIN links AS b USING (tie)),
        grouped AS (SELECT member, min(other) AS grp FROM reach GROUP BY member)"""


DATASET_FUNNEL = f"""
    WITH {sql.COHORT},
    sizes AS (
        SELECT count(*) AS stored, count(*) FILTER (data_quality_flag = 'clean') AS clean FROM jobs)
    SELECT item, n, {sql.percent("n", "whole")} AS pct
    FROM (
        SELECT unnest(['all', 'clean', 'cohort']) AS item,
            unnest([stored, clean, {sql.COHORT_SIZE}]) AS n,
            unnest([stored, stored, clean]) AS whole
        FROM sizes)"""

FIELD_COVERAGE = f"""
    WITH {sql.MARKET},
    counts AS (
        SELECT count(salary_min) AS salary, count(experience_min) AS experience,
            count(*) FILTER (work_mode = 'remote') AS remote,
            count(*) FILTER (work_mode = 'hybrid') AS hybrid,
            count(*) FILTER (work_mode = 'onsite') AS onsite,
            count(*) FILTER (n_skills > 0) AS tagged, count(*) FILTER (n_skills = 0) AS untagged,
            count(*) FILTER (is_entry) AS entry_level
        FROM market)
    SELECT item, n, coalesce({sql.percent("n", sql.COHORT_SIZE)}, 0) AS pct
    FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME item VALUE n)"""

TAG_COVERAGE = f"""
    WITH {sql.MARKET}
    SELECT count(*) AS n_postings, count(DISTINCT company) AS n_companies,
        count(*) FILTER (n_skills > 0) AS n_tagged, n_postings - n_tagged AS n_untagged,
        avg(nullif(n_skills, 0)) AS avg_skills,
        {sql.percent("n_tagged", "n_postings")} AS pct_tagged,
        {sql.percent("n_untagged", "n_postings")} AS pct_untagged
    FROM market"""

ROLE_SPREAD = f"""
    SELECT row_number() OVER (ORDER BY n DESC, role NULLS FIRST) AS rank, role, n,
        {sql.percent("n", "sum(n) OVER ()")} AS pct,
        coalesce(role = 'Not Analyst Role', true) AS is_excluded
    FROM (
        SELECT title_normalized AS role, count(*) AS n
        FROM jobs WHERE data_quality_flag = 'clean' GROUP BY ALL)"""

HEALTH_CHECK_REPORT = f"""
    SELECT 'overall' AS section, item, n, pct FROM ({DATASET_FUNNEL})
    UNION ALL SELECT 'coverage', item, n, pct FROM ({FIELD_COVERAGE})
    UNION ALL SELECT 'role', role, n, pct FROM ({ROLE_SPREAD})
    UNION ALL (
        WITH {sql.COHORT}
        SELECT 'company', company, count(*), {sql.percent("count(*)", sql.COHORT_SIZE)}
        FROM cohort GROUP BY company ORDER BY count(*) DESC, company NULLS FIRST LIMIT 10)"""

STORE_INTEGRITY_AUDIT = f"""
    WITH postings AS (
        SELECT count(*) AS n_checked,
            count(*) FILTER (posted IS NULL) AS bad_date,
            count(*) FILTER (posted > date_scraped) AS posted_after_scraped,
            count(*) FILTER (experience_min > experience_max) AS reversed_experience,
            count(*) FILTER (salary_min > salary_max) AS reversed_salary,
            count(*) FILTER (coalesce(data_quality_flag, '')
                NOT IN ('clean', 'vague', 'likely_spam', 'stale')) AS bad_flag,
            count(*) FILTER (job_id <> {sql.posting_key("title", "concat(company)", "concat(url)")})
                AS key_mismatch
        FROM (SELECT *, {sql.iso_date("date_posted")} AS posted FROM jobs)),
    tags AS (
        SELECT count(*) AS n_checked,
            count(*) FILTER (job_id NOT IN (SELECT job_id FROM jobs)) AS orphan_tag,
            count(*) - count(DISTINCT (job_id, skill)) AS repeated_tag,
            count(*) FILTER (skill NOT IN (SELECT skill FROM skill_patterns)) AS unknown_skill
        FROM job_skills)
    SELECT check_name, n_bad, n_checked FROM (
        UNPIVOT (SELECT * FROM postings UNION ALL BY NAME SELECT * FROM tags)
        ON COLUMNS(* EXCLUDE (n_checked)) INTO NAME check_name VALUE n_bad)"""

RECONCILE_RUN_LOG = """
    WITH entries AS (
        SELECT run_date AS day, source, true AS is_run, new_added,
            total_found IS DISTINCT FROM
                coalesce(new_added, 0) + coalesce(duplicates, 0) + coalesce(errors, 0) AS is_off
        FROM scrape_log
        UNION ALL
        SELECT date_scraped, source, false, 0, false FROM jobs)
    SELECT day, source, count(*) FILTER (is_run) AS n_runs,
        coalesce(sum(new_added), 0)::BIGINT AS n_logged, count(*) FILTER (NOT is_run) AS n_stored,
        count(*) FILTER (is_off) AS n_unbalanced,
        CASE WHEN n_runs = 0 THEN 'unlogged' WHEN n_stored < n_logged THEN 'store_short'
            WHEN n_stored > n_logged THEN 'log_short' ELSE 'ok' END AS status
    FROM entries GROUP BY day, source"""

COMPANY_NAME_AUDIT = f"""
    WITH {sql.COHORT}
    SELECT company, count(*) AS n,
        coalesce(regexp_matches(company, '^{sql.SPACE}|{sql.SPACE}$'), false) AS has_edge_space,
        count(company) OVER () AS n_distinct, count(*) OVER () AS n_groups
    FROM cohort GROUP BY company"""

COMPANY_NAME_VARIANTS = f"""
    WITH {sql.COHORT}
    SELECT {sql.normalize_text("company")} AS name_key,
        first(company ORDER BY n DESC, company) AS preferred,
        list(company ORDER BY company) AS variants, count(*) AS n_variants,
        sum(n)::BIGINT AS n_postings
    FROM (SELECT company, count(*) AS n FROM cohort WHERE company IS NOT NULL GROUP BY company)
    GROUP BY name_key HAVING n_variants > 1"""

RESOLVE_EMPLOYERS = rf"""
    WITH RECURSIVE named AS (
        SELECT company, lower(regexp_extract(url, '://([^/:?#]*)', 1)) AS host,
            array_to_string(regexp_extract_all(lower(company), '[\pL\pN]+'), ' ')
                .regexp_replace('( (pvt|private|ltd|limited|llp|inc))+$', '')
                .replace(' ', '') AS form
        FROM jobs WHERE form NOT IN ('', 'unknown')),
    {_connected_components('''
        SELECT company AS member, form AS tie FROM named
        UNION SELECT company, host FROM named WHERE host LIKE 'careers.%' ''')},
    names AS (
        SELECT company, grp, count(*) AS n FROM named JOIN grouped ON member = company GROUP BY ALL)
    SELECT company, first(company) OVER (PARTITION BY grp ORDER BY n DESC, company) AS employer,
        count(*) OVER (PARTITION BY grp) AS n_names,
        (sum(n) OVER (PARTITION BY grp))::BIGINT AS n_postings
    FROM names"""

REPOST_FAMILIES = f"""
    WITH RECURSIVE compared AS (
        SELECT job_id, date_scraped, {sql.normalize_text("company")} AS company,
            {sql.normalize_text("title")} AS title, {sql.words("description_raw")} AS words
        FROM jobs),
    openings AS (
        SELECT *, CASE WHEN company NOT IN ('', 'unknown')
            THEN min(job_id) OVER (PARTITION BY company, title) ELSE job_id END AS member
        FROM compared),
    {_connected_components('''
        SELECT DISTINCT member, CASE WHEN len(words) >= 40 THEN md5(words::VARCHAR) END AS tie
        FROM openings''')}
    SELECT job_id, first(job_id) OVER (PARTITION BY grp ORDER BY date_scraped, job_id) AS family_id,
        count(*) OVER (PARTITION BY grp) AS family_size,
        count(DISTINCT company) OVER (PARTITION BY grp) AS n_companies
    FROM openings JOIN grouped USING (member)"""

TOP_EMPLOYERS = f"""
    WITH {sql.COHORT}
    SELECT row_number() OVER (ORDER BY n DESC, employer) AS rank, *,
        {sql.percent("n", sql.COHORT_SIZE)} AS pct
    FROM (
        SELECT employer, count(DISTINCT company) AS n_names, count(*) AS n
        FROM cohort JOIN ({RESOLVE_EMPLOYERS}) USING (company) GROUP BY employer)
    QUALIFY rank <= 15"""

SKILL_DEMAND_PER_OPENING = f"""
    WITH {sql.MARKET},
    members AS (SELECT job_id, family_id FROM cohort JOIN ({REPOST_FAMILIES}) USING (job_id))
    SELECT skill, count(*) AS n_postings, count(DISTINCT family_id) AS n_openings,
        {sql.percent("n_postings", sql.COHORT_SIZE)} AS pct_postings,
        {sql.percent("n_openings", "(SELECT count(DISTINCT family_id) FROM members)")}
            AS pct_openings
    FROM members JOIN tags USING (job_id) GROUP BY skill"""
