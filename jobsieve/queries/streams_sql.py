"""DuckDB SQL for the expected results of the streaming queries once all input is processed."""

from jobsieve.queries import common_sql as sql
from jobsieve.queries.collection_sql import COLLECT_API_POSTINGS

INGEST_STREAM = f"""
    SELECT job_id, run_id, title, company, url, title_normalized, work_mode, date_posted,
        date_scraped, skills
    FROM ({COLLECT_API_POSTINGS})"""

STREAM_REPEAT_POSTER_ALERTS = f"""
    SELECT company, lower({sql.strip("title")}) AS title_key, count(*) AS n,
        min(date_scraped) AS first_day, list(date_scraped ORDER BY date_scraped)[8] AS reached_day
    FROM jobs GROUP BY company, title_key HAVING n >= 8"""

STREAM_DAILY_SKILL_DEMAND = f"""
    WITH {sql.FEED}
    SELECT seen_utc::DATE AS day, skill, count(DISTINCT job_id) AS n_postings
    FROM {sql.matches("sightings", "job_id, seen_utc", "description")} GROUP BY ALL"""

STREAM_FETCH_HEALTH = f"""
    WITH attempts AS (
        SELECT DISTINCT fetch_id, date_trunc('hour', make_timestamp(epoch_us(fetched_at))) AS hour,
            CASE WHEN error_kind IS NULL THEN status END AS answer
        FROM page_fetches)
    SELECT hour AS hour_start, count(*) AS n_attempts, count(*) FILTER (answer = 200) AS n_answered,
        count(*) FILTER (answer IS NULL) AS n_transport,
        count(*) FILTER (answer IN (403, 429)) AS n_blocked,
        count(*) FILTER (answer NOT IN (200, 403, 429)) AS n_other_http,
        {sql.percent("n_attempts - n_answered", "n_attempts")} AS pct_failed
    FROM attempts GROUP BY hour"""

STREAM_LISTING_SPELLS = f"""
    WITH {sql.FEED},
    gaps AS (
        SELECT job_id, seen_utc, seen_utc > INTERVAL 168 HOURS
            + lag(seen_utc) OVER (PARTITION BY job_id ORDER BY seen_utc) AS starts
        FROM sightings),
    spells AS (
        SELECT *, count(*) FILTER (starts) OVER (PARTITION BY job_id ORDER BY seen_utc) AS spell
        FROM gaps)
    SELECT job_id, min(seen_utc) AS first_seen, max(seen_utc) AS last_seen, count(*) AS n_sightings
    FROM spells GROUP BY job_id, spell"""
