"""DuckDB reference SQL for the curation queries. See also `parsed_pages_sql`."""

from jobsieve.queries import common_sql as sql

_CLEAN = "clean AS (SELECT * FROM jobs WHERE data_quality_flag = 'clean')"
_TEXT_SOURCE = "CASE WHEN description_full <> '' THEN 'full' ELSE 'snippet' END"
_IS_POLLUTED = "coalesce(description_full ILIKE '%back to last search%', false)"

VALIDATE_POSTINGS = (
    f"SELECT job_id, {sql.flag()} AS data_quality_flag FROM {sql.signals('jobs')}"
)

QUALITY_SIGNALS = f"""
    SELECT job_id, n_repeats >= 8 AS is_repeat_poster, is_agency, is_template, n_words,
        n_stock_phrases, n_words < 40 OR n_words < 80 AND n_stock_phrases >= 2 AS is_vague,
        age_days, coalesce(age_days > 60, false) AS is_stale
    FROM {sql.signals("jobs")}"""

REPEAT_POSTERS = f"""
    SELECT company, first(title_key ORDER BY n DESC, title_key) AS top_title, max(n) AS n_repeats,
        count(*) FILTER (n >= 8) AS n_repeated_titles, sum(n)::BIGINT AS n_postings
    FROM (
        SELECT company, lower({sql.strip("title")}) AS title_key, count(*) AS n
        FROM jobs GROUP BY ALL)
    GROUP BY company HAVING max(n) >= 8"""

REPEAT_POSTER_POSTINGS = f"""
    SELECT job_id, jobs.company, title, top_title, n_repeats
    FROM jobs JOIN ({REPEAT_POSTERS}) AS posters
        ON jobs.company IS NOT DISTINCT FROM posters.company"""

QUALITY_BREAKDOWN = f"""
    SELECT flag, n, {sql.percent("n", "sum(n) OVER ()")} AS pct,
        row_number() OVER (ORDER BY n DESC, flag) AS rank
    FROM (SELECT data_quality_flag AS flag, count(*) AS n
        FROM ({VALIDATE_POSTINGS}) GROUP BY ALL)"""

RULE_CHANGE_IMPACT = f"""
    WITH compared AS (
        SELECT coalesce(data_quality_flag, '(none)') AS old_flag, {sql.flag()} AS new_flag,
            coalesce(title_normalized, '(none)') AS old_role, {sql.role("title")} AS new_role,
            old_flag = 'clean' AND old_role NOT IN ('(none)', 'Not Analyst Role') AS was_in,
            new_flag = 'clean' AND new_role <> 'Not Analyst Role' AS is_in
        FROM {sql.signals("jobs")})
    SELECT old_flag, new_flag, old_role, new_role,
        CASE WHEN was_in AND is_in THEN 'stays' WHEN is_in THEN 'enters' WHEN was_in THEN 'leaves'
            ELSE 'outside' END AS move,
        count(*) AS n
    FROM compared GROUP BY ALL"""

QUALITY_THRESHOLD_SWEEP = f"""
    WITH flags AS (
        SELECT min_words, min_repeats, stale_days, CASE WHEN job_id IS NOT NULL
            THEN {sql.flag("min_words", "min_repeats", "stale_days")} END AS flag
        FROM (
            SELECT *, unnest([30, 60, 90]) AS stale_days FROM (
                SELECT *, unnest([4, 8, 16]) AS min_repeats FROM (
                    SELECT unnest([20, 40, 60]) AS min_words)))
        LEFT JOIN {sql.signals("jobs")} ON true)
    SELECT min_words, min_repeats, stale_days,
        count(*) FILTER (flag = 'likely_spam') AS n_spam,
        count(*) FILTER (flag = 'vague') AS n_vague,
        count(*) FILTER (flag = 'stale') AS n_stale, count(*) FILTER (flag = 'clean') AS n_clean
    FROM flags GROUP BY ALL"""

FETCH_CANDIDATES = f"""
    SELECT job_id, title, company, url, {_IS_POLLUTED} AS was_polluted
    FROM jobs
    WHERE data_quality_flag = 'clean' AND url <> ''
        AND (coalesce(description_full, '') = '' OR was_polluted)"""

STRIP_BOILERPLATE = rf"""
    WITH texts AS (
        SELECT job_id, description_full,
            {_IS_POLLUTED} AND description_full ILIKE '%rolefinder.example%' AS is_interstitial,
            description_full
                .regexp_replace('rolefinder\.example{sql.SPACE}*', '', 'gi')
                .regexp_replace(
                    'What\?{sql.SPACE}*Where\?{sql.SPACE}*Search{sql.SPACE}*Advanced{sql.SPACE}*',
                    '', 'gi')
                .regexp_replace('‹?{sql.SPACE}*back to last search{sql.SPACE}*', '', 'gi')
                .regexp_replace('^[^\n]*?Apply for this job', '', 'i') AS content
        FROM jobs WHERE description_full <> '')
    SELECT job_id, is_interstitial,
        CASE WHEN is_interstitial THEN {sql.strip("content")} ELSE description_full END AS text
    FROM texts"""

TAG_SKILLS = f"""
    WITH skill_lists AS (
        SELECT job_id, list(skill ORDER BY skill_seq, skill) AS found
        FROM (
            SELECT DISTINCT job_id, skill_seq, skill
            FROM {sql.matches("jobs", "job_id", sql.BEST_TEXT)})
        GROUP BY job_id)
    SELECT job_id, {_TEXT_SOURCE} AS text_source, coalesce(found, []) AS skills,
        len(skills)::INT AS n_skills
    FROM jobs LEFT JOIN skill_lists USING (job_id)"""

REEXTRACT_SKILLS = f"""
    WITH {_CLEAN}
    SELECT job_id, skill, {_TEXT_SOURCE} AS origin
    FROM {sql.matches("clean", "job_id", sql.BEST_TEXT)} JOIN clean USING (job_id)
    UNION
    SELECT job_id, skill, 'kept' FROM job_skills WHERE job_id NOT IN (SELECT job_id FROM clean)"""

RETAG_SUMMARY = f"""
    WITH {_CLEAN}
    SELECT count(*) AS n_clean, count(*) FILTER (text_source = 'full') AS n_full,
        count(*) FILTER (text_source = 'snippet') AS n_snippet,
        coalesce(sum(n_skills), 0)::BIGINT AS n_tags, count(*) FILTER (n_skills > 0) AS n_tagged,
        {sql.percent("n_tagged", "n_clean")} AS pct_tagged
    FROM ({TAG_SKILLS}) WHERE job_id IN (SELECT job_id FROM clean)"""

DICTIONARY_PATTERN_AUDIT = f"""
    WITH {_CLEAN},
    in_text AS (
        SELECT *, count(*) OVER (PARTITION BY job_id, skill) AS n_patterns
        FROM {sql.matches("clean", "job_id", sql.BEST_TEXT)}),
    title_only AS (
        SELECT * FROM {sql.matches("clean", "job_id", "title")}
        ANTI JOIN in_text USING (job_id, skill))
    SELECT pattern_id, skill, pattern,
        (SELECT count(*) FROM in_text WHERE pattern_id = p.pattern_id) AS n_matched,
        (SELECT count(*) FROM in_text WHERE pattern_id = p.pattern_id AND n_patterns = 1) AS n_sole,
        (SELECT count(*) FROM title_only WHERE pattern_id = p.pattern_id) AS n_title_only
    FROM skill_patterns AS p"""

FULL_TEXT_SKILL_GAIN = f"""
    WITH {_CLEAN},
    covered AS (SELECT * FROM clean WHERE description_full <> ''),
    found AS (
        SELECT job_id, skill, bool_or(is_full) AS in_full, bool_or(NOT is_full) AS in_snippet
        FROM (
            SELECT *, true AS is_full FROM {sql.matches("covered", "job_id", "description_full")}
            UNION ALL
            SELECT *, false FROM {sql.matches("covered", "job_id", "description_raw")})
        GROUP BY ALL)
    SELECT skill, count(*) FILTER (in_snippet) AS n_snippet, count(*) FILTER (in_full) AS n_full,
        count(*) FILTER (NOT in_snippet) AS n_gained, count(*) FILTER (NOT in_full) AS n_lost,
        {sql.percent("n_gained", "n_full")} AS pct_hidden
    FROM (SELECT DISTINCT skill FROM skill_patterns) LEFT JOIN found USING (skill) GROUP BY skill"""

RECOMPUTE_TITLES = f"""
    SELECT job_id, role AS title_normalized, role IS DISTINCT FROM stored AS changed
    FROM (SELECT job_id, title_normalized AS stored, {sql.role("title")} AS role FROM jobs)"""

BACKFILL_EXPERIENCE = f"""
    WITH sourced AS (
        SELECT job_id, {sql.experience("description_full")} AS found,
            CASE WHEN coalesce(experience_min, experience_max) IS NOT NULL THEN 'stored'
                WHEN coalesce(found[1], found[2]) IS NOT NULL THEN 'full_text'
                ELSE 'none' END AS origin,
            CASE WHEN origin = 'stored' THEN [experience_min, experience_max]
                ELSE found END AS years
        FROM jobs)
    SELECT job_id, years[1] AS experience_min, years[2] AS experience_max, origin FROM sourced"""

MARK_INACTIVE_POSTINGS = f"""
    WITH {sql.FEED},
    seen AS (SELECT job_id, seen_utc::DATE AS day FROM sightings WHERE day <= {sql.TODAY})
    SELECT job_id, count(day) AS n_sightings, greatest(date_scraped, max(day)) AS last_seen,
        {sql.TODAY} - last_seen <= 30 AS is_active
    FROM (SELECT job_id, date_scraped FROM jobs) LEFT JOIN seen USING (job_id)
    GROUP BY job_id, date_scraped"""
