"""DuckDB reference SQL for the market queries, with exact values for the approximate ones."""

from jobsieve.queries import common_sql as sql

_SHARE = f"{sql.percent('n', sql.COHORT_SIZE)} AS pct"
_MEAN_SKILLS = "avg(nullif(n_skills, 0))"

_SKILLS = "(SELECT skill, count(*) AS n FROM tags GROUP BY skill)"
_PAIRS = """(
    SELECT a.skill AS skill_a, b.skill AS skill_b, count(*) AS n
    FROM tags AS a JOIN tags AS b ON a.job_id = b.job_id AND a.skill < b.skill GROUP BY ALL)"""
_COMPANIES = "(SELECT company, count(*) AS n FROM cohort GROUP BY company)"

_RANKED_SKILLS = (
    f"SELECT row_number() OVER (ORDER BY n DESC, skill) AS rank, skill, n, {_SHARE}"
)

TOP_SKILLS = f"WITH {sql.MARKET} {_RANKED_SKILLS} FROM {_SKILLS} QUALIFY rank <= 15"

DOMAIN_DEMAND = f"""
    WITH {sql.MARKET} {_RANKED_SKILLS} FROM {_SKILLS}
    WHERE skill IN ('BFSI Domain', 'Finance Domain', 'Supply Chain', 'HR Analytics')"""

RAW_FEED_TOP_SKILLS = f"""
    WITH {sql.FEED},
    postings AS (
        SELECT job_id, title, company, description AS description_raw,
            left(created, 10) AS date_posted
        FROM sightings
        QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY seen_at, result_id) = 1),
    cohort AS (
        SELECT * FROM {sql.signals("postings")}
        WHERE {sql.flag()} = 'clean' AND {sql.role("title")} <> 'Not Analyst Role'),
    tags AS (
        SELECT DISTINCT job_id, skill FROM {sql.matches("cohort", "job_id", "description_raw")})
    {_RANKED_SKILLS} FROM {_SKILLS} QUALIFY rank <= 15"""

COHORT_TAGS = f"""
    WITH {sql.MARKET} SELECT job_id, role, company, skill FROM cohort JOIN tags USING (job_id)"""

TOP_SKILL_PAIRS = f"""
    WITH {sql.MARKET}
    SELECT row_number() OVER (ORDER BY n DESC, skill_a, skill_b) AS rank, *, {_SHARE}
    FROM {_PAIRS} QUALIFY rank <= 10"""

SKILL_PAIR_LIFT = f"""
    WITH {sql.MARKET}
    SELECT skill_a, skill_b, n, n_a, n_b, {_SHARE},
        {sql.percent("n", "n_a")} AS pct_b_given_a, {sql.percent("n", "n_b")} AS pct_a_given_b,
        n / (n_a * n_b / {sql.COHORT_SIZE}) AS lift
    FROM {_PAIRS}
    JOIN {_SKILLS} AS a (skill_a, n_a) USING (skill_a)
    JOIN {_SKILLS} AS b (skill_b, n_b) USING (skill_b)"""

SKILL_COMBINATION = f"""
    WITH {sql.MARKET},
    wanted AS (
        SELECT 'top' AS basis, list(skill ORDER BY skill) AS skills
        FROM (SELECT skill FROM {_SKILLS} ORDER BY n DESC, skill LIMIT 3) HAVING count(*) > 0
        UNION ALL
        SELECT 'named', ['Advanced Excel', 'BFSI Domain', 'SQL']),
    sets AS (SELECT list(skill) AS has FROM tags GROUP BY job_id)
    SELECT *, {_SHARE}
    FROM (SELECT *, (SELECT count(*) FROM sets WHERE list_has_all(has, skills)) AS n FROM wanted)"""

WEEKLY_SKILL_TREND = f"""
    WITH {sql.MARKET},
    asked AS (
        SELECT job_id, date_trunc('week', date_scraped)::DATE AS week,
            unnest((SELECT list(DISTINCT skill) FROM tags)) AS skill
        FROM cohort),
    cells AS (
        SELECT week, skill, count(tags.job_id) AS n, count(*) AS n_week,
            {sql.percent("n", "n_week")} AS pct
        FROM asked LEFT JOIN tags USING (job_id, skill) GROUP BY week, skill)
    SELECT *,
        (SELECT pct FROM cells WHERE skill = this.skill AND week = this.week - 7) AS prev_pct,
        (SELECT {sql.percent("sum(n)", "sum(n_week)")} FROM cells
            WHERE skill = this.skill AND week BETWEEN this.week - 21 AND this.week) AS pct_4_weeks
    FROM cells AS this"""

FREQUENT_SKILL_BUNDLES = f"""
    WITH RECURSIVE {sql.MARKET},
    bundles AS (
        SELECT job_id, [skill] AS members FROM tags
        UNION ALL
        SELECT job_id, list_append(members, skill)
        FROM bundles JOIN tags USING (job_id) WHERE skill > members[-1]
        QUALIFY count(*) OVER (PARTITION BY members, skill) >= greatest(5, {sql.COHORT_SIZE} / 100))
    SELECT array_to_string(members, ' + ') AS bundle, len(members)::INT AS n_skills, n, {_SHARE}
    FROM (SELECT members, count(*) AS n FROM bundles GROUP BY members) WHERE len(members) > 1"""

SKILL_LEARNING_PATH = f"""
    WITH RECURSIVE {sql.MARKET},
    sets AS (SELECT list(skill) AS has FROM tags GROUP BY job_id),
    path AS (
        SELECT 0 AS step, []::VARCHAR[] AS learned, 0::BIGINT AS n_covered
        UNION ALL
        SELECT * FROM (
            SELECT step + 1, list_append(learned, skill), (
                SELECT count(*) FROM sets WHERE list_has_all(list_append(learned, skill), has))
            FROM path JOIN {_SKILLS} ON step < 10 AND NOT list_contains(learned, skill)
            ORDER BY 3 DESC, n DESC, skill LIMIT 1))
    SELECT step, learned[-1] AS skill, n_covered - lag(n_covered) OVER (ORDER BY step) AS n_gained,
        n_covered, {sql.percent("n_covered", "(SELECT count(*) FROM sets)")} AS pct_covered
    FROM path QUALIFY step > 0"""

ENTRY_LEVEL_SKILL_BAR = f"""
    WITH {sql.MARKET}
    SELECT count(*) AS n_cohort, count(*) FILTER (is_entry) AS n_entry,
        {sql.percent("n_entry", "n_cohort")} AS pct_entry,
        {_MEAN_SKILLS} FILTER (is_entry) AS avg_entry,
        CASE WHEN avg_entry > 0 THEN coalesce({_MEAN_SKILLS} FILTER (NOT is_entry), 0) END
            AS avg_rest,
        CASE WHEN avg_entry > 0 THEN count(*) FILTER (is_entry AND n_skills >= 5) END AS n_high_bar,
        {sql.percent("n_high_bar", "count(*) FILTER (is_entry AND n_skills > 0)")} AS pct_high_bar
    FROM market"""

TOP_ENTRY_POSTINGS = f"""
    WITH {sql.MARKET}
    SELECT row_number() OVER (ORDER BY n_skills DESC, job_id) AS rank,
        job_id, title, company, n_skills
    FROM market WHERE is_entry AND n_skills > 0 QUALIFY rank <= 5"""

ENTRY_SKILL_GAP = f"""
    WITH {sql.MARKET},
    roles AS (
        SELECT role, count(*) FILTER (is_entry) AS entry, count(*) FILTER (NOT is_entry) AS rest
        FROM cohort GROUP BY role)
    SELECT role, skill, count(*) FILTER (is_entry) AS n_entry,
        count(*) FILTER (NOT is_entry) AS n_rest,
        {sql.percent("n_entry", "entry")} AS pct_entry, {sql.percent("n_rest", "rest")} AS pct_rest,
        pct_entry / nullif(pct_rest, 0) AS ratio
    FROM cohort JOIN tags USING (job_id) JOIN roles USING (role)
    GROUP BY role, skill, entry, rest"""

ENTRY_LABEL_MISMATCH = f"""
    WITH {sql.MARKET}
    SELECT company, count(*) AS n_entry, count(*) FILTER (experience_min > 2) AS n_experienced,
        count(*) FILTER (n_skills >= 5) AS n_high_bar,
        count(*) FILTER (experience_min > 2 OR n_skills >= 5) AS n_mismatch,
        {sql.percent("n_mismatch", "n_entry")} AS pct_mismatch
    FROM market WHERE is_entry GROUP BY company"""

ROLE_DEMAND = f"""
    WITH {sql.COHORT}
    SELECT row_number() OVER (ORDER BY n DESC, role) AS rank, *, {_SHARE}
    FROM (SELECT role, count(*) AS n FROM cohort GROUP BY role)"""

SKILL_RATE_BY_ROLE = f"""
    WITH {sql.MARKET}
    SELECT row_number() OVER (ORDER BY n DESC, role) AS rank, *, {sql.percent("n_with", "n")} AS pct
    FROM (
        SELECT role, count(DISTINCT job_id) AS n, count(*) FILTER (skill = 'BFSI Domain') AS n_with
        FROM cohort LEFT JOIN tags USING (job_id) GROUP BY role)"""

ROLE_SKILL_MATRIX = f"""
    WITH {sql.MARKET}
    SELECT role, skill, count(*) AS n, n_role, {sql.percent("n", "n_role")} AS pct
    FROM (SELECT job_id, role, count(*) OVER (PARTITION BY role) AS n_role FROM cohort)
    JOIN tags USING (job_id) GROUP BY role, skill, n_role"""

TOP_SKILLS_BY_ROLE = f"""
    SELECT role, row_number() OVER (PARTITION BY role ORDER BY n DESC, skill) AS rank, skill, n, pct
    FROM ({ROLE_SKILL_MATRIX}) WHERE n_role >= 20 QUALIFY rank <= 5"""

ROLE_PROFILE = f"""
    WITH {sql.MARKET}
    SELECT role, count(*) AS n, coalesce({_MEAN_SKILLS}, 0) AS avg_skills, skill AS leading_skill
    FROM market
    LEFT JOIN (SELECT role, skill FROM ({TOP_SKILLS_BY_ROLE}) WHERE rank = 1) USING (role)
    GROUP BY role, skill HAVING count(*) >= 20"""

ROLE_SIMILARITY = f"""
    WITH cells AS (SELECT * FROM ({ROLE_SKILL_MATRIX}) WHERE n_role >= 20),
    roles AS (SELECT role, n_role, map(list(skill), list(n)) AS counts FROM cells GROUP BY ALL),
    compared AS (
        SELECT role_a, role_b, all_a, all_b, skill,
            coalesce(counts_a[skill], 0) AS a, coalesce(counts_b[skill], 0) AS b
        FROM (
            SELECT *, unnest(list_distinct(map_keys(counts_a) || map_keys(counts_b))) AS skill
            FROM roles AS one (role_a, all_a, counts_a)
            JOIN roles AS other (role_b, all_b, counts_b) ON role_a < role_b))
    SELECT role_a, role_b, sum(a * b) / (sqrt(sum(a * a)) * sqrt(sum(b * b))) AS cosine,
        first(skill ORDER BY abs(a * all_b - b * all_a) DESC, skill) AS widest_gap_skill
    FROM compared GROUP BY ALL"""

TOP_COMPANIES = f"""
    WITH {sql.COHORT}
    SELECT row_number() OVER (ORDER BY n DESC, company NULLS FIRST) AS rank, *, {_SHARE}
    FROM {_COMPANIES} QUALIFY rank <= 15"""

COMPANY_CONCENTRATION = f"""
    WITH {sql.COHORT},
    totals AS (
        SELECT count(*) AS n_postings, count(DISTINCT company) AS n_companies,
            n_postings / nullif(n_companies, 0) AS per_company,
            (SELECT coalesce(sum(n), 0)::BIGINT FROM ({TOP_COMPANIES}) WHERE rank <= 10) AS n_top
        FROM cohort)
    SELECT *, {sql.percent("n_top", "n_postings")} AS pct_top,
        CASE WHEN n_top * 10 > n_postings * 3 THEN 'Highly concentrated'
            WHEN n_postings > 0 THEN 'Broad-based' END AS label
    FROM totals"""

COMPANY_SKILL_BAR = f"""
    WITH {sql.MARKET}
    SELECT row_number() OVER (ORDER BY avg_skills DESC, company NULLS FIRST) AS rank, *
    FROM (
        SELECT company, count(*) AS n_tagged, avg(n_skills) AS avg_skills
        FROM market WHERE n_skills > 0 GROUP BY company HAVING n_tagged >= 3)
    QUALIFY rank <= 10"""

FINDINGS_REPORT = f"""
    SELECT * FROM (
        SELECT 1 AS finding, unnest(['entry_level', 'rest']) AS subject,
            unnest([avg_entry, avg_rest]) AS value
        FROM ({ENTRY_LEVEL_SKILL_BAR})
        UNION ALL SELECT 2, skill, pct FROM ({TOP_SKILLS})
        UNION ALL SELECT 3, role, pct FROM ({ROLE_DEMAND})
        UNION ALL SELECT 4, 'top_ten_companies', pct_top FROM ({COMPANY_CONCENTRATION})
        UNION ALL SELECT 5, role, avg_skills FROM ({ROLE_PROFILE}))
    WHERE value IS NOT NULL"""

REPLAY_STUDY_HISTORY = f"""
    WITH dated AS (
        SELECT * EXCLUDE (n_repeats, n_copies) REPLACE (age_days - ({sql.TODAY} - day) AS age_days),
            count(*) OVER (PARTITION BY day, company, lower({sql.strip("title")})) AS n_so_far
        FROM {sql.signals("jobs")}
        JOIN (SELECT DISTINCT date_scraped AS day FROM jobs) ON date_scraped <= day),
    flagged AS (
        SELECT day, job_id, title, company, title_normalized AS role, {sql.flag()} AS flag
        FROM (SELECT *, max(n_so_far) OVER (PARTITION BY day, company) AS n_repeats FROM dated)),
    tags AS (SELECT DISTINCT job_id, skill FROM job_skills),
    market AS (
        SELECT *, {sql.IS_ENTRY} AS is_entry, count(*) OVER (PARTITION BY day) AS n_cohort
        FROM flagged
        LEFT JOIN (SELECT job_id, count(*) AS n_skills FROM tags GROUP BY job_id) USING (job_id)
        WHERE flag = 'clean' AND role <> 'Not Analyst Role'),
    largest AS (
        SELECT day, count(*) / n_cohort * 100 AS pct FROM market GROUP BY day, n_cohort, company
        QUALIFY row_number() OVER (PARTITION BY day ORDER BY count(*) DESC) <= 10)
    SELECT day, 0 AS finding, subject, count(*) FILTER (flag = subject)::DOUBLE AS value
    FROM flagged, unnest(['likely_spam', 'vague', 'stale', 'clean']) AS flags (subject)
    GROUP BY day, subject
    UNION ALL SELECT day, 1, unnest(['entry_level', 'rest']), unnest(
        [avg(n_skills) FILTER (is_entry), coalesce(avg(n_skills) FILTER (NOT is_entry), 0)])
    FROM market GROUP BY day HAVING count(n_skills) FILTER (is_entry) > 0
    UNION ALL (
        SELECT day, 2, skill, count(*) / n_cohort * 100
        FROM market JOIN tags USING (job_id) GROUP BY day, n_cohort, skill
        QUALIFY row_number() OVER (PARTITION BY day ORDER BY count(*) DESC, skill) <= 15)
    UNION ALL SELECT day, 3, role, count(*) / any_value(n_cohort) * 100
    FROM market GROUP BY day, role
    UNION ALL SELECT day, 4, 'top_ten_companies', sum(pct) FROM largest GROUP BY day
    UNION ALL SELECT day, 5, role, coalesce(avg(n_skills), 0)
    FROM market GROUP BY day, role HAVING count(*) >= 20"""

MARKET_KPIS = f"""
    WITH {sql.MARKET}
    SELECT count(*) AS n_postings, count(*) FILTER (n_skills > 0) AS n_tagged,
        count(DISTINCT company) AS n_companies,
        (SELECT count(DISTINCT skill) FROM tags) AS n_skills,
        {_MEAN_SKILLS} AS avg_skills, count(*) FILTER (is_entry) AS n_entry,
        {sql.percent("n_entry", "n_postings")} AS pct_entry
    FROM market"""

DASHBOARD_EXTRACT = f"""
    WITH {sql.MARKET}
    SELECT job_id, title, role, company, work_mode, date_scraped, is_entry,
        coalesce((SELECT list(skill ORDER BY skill) FROM tags WHERE job_id = market.job_id), [])
            AS skills,
        n_skills
    FROM market"""

DASHBOARD_SLICES = f"""
    WITH {sql.MARKET}
    SELECT coalesce(role, '(all)') AS role, coalesce(mode, '(all)') AS work_mode,
        coalesce(source, '(all)') AS source, count(*) AS n_postings,
        count(*) FILTER (is_entry) AS n_entry, count(DISTINCT company) AS n_companies,
        {_MEAN_SKILLS} AS avg_skills
    FROM (SELECT *, coalesce(work_mode, 'unknown') AS mode FROM market)
    GROUP BY CUBE (role, mode, source) HAVING count(*) > 0"""

SKILL_SALARY_PREMIUM = f"""
    WITH {sql.MARKET},
    paid AS (
        SELECT job_id, role, salary_min FROM cohort WHERE salary_min > 0 AND salary_min <= 200),
    sides AS (
        SELECT role, skill, salary_min, tags.job_id IS NOT NULL AS has
        FROM (SELECT DISTINCT role, skill FROM paid JOIN tags USING (job_id))
        JOIN paid USING (role) LEFT JOIN tags USING (job_id, skill))
    SELECT role, skill, count(*) FILTER (has) AS n_with, count(*) FILTER (NOT has) AS n_without,
        median(salary_min) FILTER (has) AS median_with,
        median(salary_min) FILTER (NOT has) AS median_without, median_with / median_without AS ratio
    FROM sides GROUP BY role, skill"""

EXACT_EMPLOYERS_PER_SKILL = f"""
    WITH {sql.MARKET}
    SELECT coalesce(role, '(all)') AS role, skill, count(*) AS n_postings,
        count(DISTINCT company) AS n_companies
    FROM cohort JOIN tags USING (job_id) GROUP BY skill, ROLLUP (role)"""

SORTED_SALARIES = f"""
    WITH {sql.COHORT}
    SELECT role, is_entry, list(salary_min ORDER BY salary_min) AS salaries
    FROM cohort WHERE salary_min > 0 AND salary_min <= 200 GROUP BY ALL"""

EXACT_TITLE_COUNTS = f"""
    SELECT lower({sql.strip("title")}) AS title_key, count(*) AS n FROM jobs GROUP BY ALL"""
