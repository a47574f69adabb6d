"""DuckDB SQL fragments shared by the reference queries."""

SPACE = r"[\s\x0b\x{85}\p{Z}]"
WORD = r"[^\s\x0b\x{85}\p{Z}]+"
TODAY = "DATE '2024-03-01'"


def strip(text: str) -> str:
    return f"regexp_replace({text}, '^{SPACE}+|{SPACE}+$', '', 'g')"


def words(text: str) -> str:
    return f"regexp_extract_all(lower({text}), '{WORD}')"


def normalize_text(text: str) -> str:
    return strip(f"regexp_replace(lower({text}), '{SPACE}+', ' ', 'g')")


def posting_key(title: str, company: str, url: str) -> str:
    return f"md5(lower({strip(title)}) || lower({strip(company)}) || {strip(url)})"


def iso_date(text: str) -> str:
    return f"""CASE WHEN regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}')
        AND {text} NOT LIKE '0000%' THEN TRY_CAST({text} AS DATE) END"""


def percent(numerator: str, denominator: str) -> str:
    return f"({numerator}) / nullif({denominator}, 0) * 100"


def role(title: str) -> str:
    return f"""CASE
        WHEN regexp_matches(lower({title}), 'engineer|developer|scientist|architect|writer')
            AND NOT regexp_matches(lower({title}), 'analyst|analytics')
            OR {title} ILIKE '%manager%' AND {title} NOT ILIKE '%analy%' THEN 'Not Analyst Role'
        WHEN {title} ILIKE '%mis%' THEN 'MIS Analyst'
        WHEN {title} ILIKE '%business analyst%' THEN 'Business Analyst'
        WHEN regexp_matches(lower({title}), 'operations|ops') THEN 'Operations Analyst'
        WHEN {title} ILIKE '%reporting%' THEN 'Reporting Analyst'
        WHEN {title} ILIKE '%data analyst%' THEN 'Data Analyst'
        WHEN regexp_matches(lower({title}), 'analyst|analytics') THEN 'Data/Analytics Analyst'
        ELSE 'Other Analyst' END"""


def work_mode(title: str, description: str) -> str:
    text = f"lower(concat({title}, ' ', {description}))"
    return f"""CASE WHEN regexp_matches({text}, 'remote|work from home') THEN 'remote'
        WHEN contains({text}, 'hybrid') THEN 'hybrid' ELSE 'onsite' END"""


def experience(description: str) -> str:
    """Build SQL that extracts the required years of experience as a `[min, max]` list."""
    text = f"lower({description})"
    range_pattern = f"'([0-9]+){SPACE}*[-–to]+{SPACE}*([0-9]+){SPACE}*year'"
    plus_pattern = f"'([0-9]+){SPACE}*[+]{SPACE}*year'"
    min_pattern = f"'minimum{SPACE}*([0-9]+){SPACE}*year'"

    def extract_int(pattern: str, group: int = 1) -> str:
        return f"TRY_CAST(regexp_extract({text}, {pattern}, {group}) AS INT)"

    return f"""CASE
        WHEN regexp_matches({text}, 'fresher|fresh graduate|entry level') THEN [0, 0]
        WHEN regexp_matches({text}, {range_pattern}) THEN [{extract_int(range_pattern)}, {extract_int(range_pattern, 2)}]
        WHEN regexp_matches({text}, {plus_pattern})
            THEN [{extract_int(plus_pattern)}, TRY_CAST({extract_int(plus_pattern)}::BIGINT + 2 AS INT)]
        WHEN regexp_matches({text}, {min_pattern}) THEN [{extract_int(min_pattern)}, {extract_int(min_pattern)}] END"""


def lakhs(rupees: str) -> str:
    return f"CASE WHEN isfinite({rupees}) THEN floor({rupees} / 1000 + 0.5) / 100 END"


def salary_label(low: str, high: str) -> str:
    return f"""CASE WHEN {low} <> 0 THEN {low} || '-' || coalesce({high}::VARCHAR, 'None') || ' LPA'
        ELSE 'Not Disclosed' END"""


def matches(relation: str, key: str, text: str) -> str:
    """Build a subquery of `key`, `pattern_id`, `skill_seq` and `skill` per pattern matching `text`.

    DuckDB's word boundary is ASCII-only, so it is replaced with a Unicode-aware pattern.
    """
    return rf"""(
        SELECT {key}, pattern_id, skill_seq, skill
        FROM (SELECT {key}, lower({text}) AS lowered FROM {relation})
        JOIN skill_patterns
            ON contains(lowered, regexp_extract(replace(pattern, '\b', ''), '[^.]*'))
        WHERE CASE WHEN contains(lowered, regexp_extract(replace(pattern, '\b', ''), '[^.]*'))
            THEN regexp_matches(lowered, replace(pattern, '\b', '(?:^|$|[^\pL\pN_])')) END)"""


def signals(postings: str) -> str:
    """Build a subquery that adds the signals used by the quality rules to `postings`."""
    return f"""(
        SELECT *,
            max(n_copies) OVER (PARTITION BY company) AS n_repeats,
            regexp_matches(lower(coalesce(company, '')),
                'consultancy|consultants|talent|hr solutions|hr services|manpower|staffing|'
                || 'recruitment|placement|hiring solutions|career|workforce solutions')
                AS is_agency,
            regexp_matches(lower({strip("title")}),
                '^(require{SPACE}+an?{SPACE}|urgent{SPACE}+requirement|'
                || 'urgently{SPACE}+hiring|hiring{SPACE}+for{SPACE})') AS is_template,
            coalesce(len({words("description_raw")}), 0)::INT AS n_words,
            len([phrase FOR phrase IN ['good communication skills required', 'freshers can apply',
                'immediate joiner', 'walk-in interview', 'multiple openings']
                IF contains(lower(description_raw), phrase)])::INT AS n_stock_phrases,
            ({TODAY} - {iso_date("date_posted")})::INT AS age_days
        FROM (
            SELECT *, count(*) OVER (PARTITION BY company, lower({strip("title")})) AS n_copies
            FROM {postings}))"""


def flag(min_words: str = "40", min_repeats: str = "8", stale_days: str = "60") -> str:
    """Build SQL that derives the data quality flag from a row of `signals`."""
    return f"""CASE WHEN n_repeats >= {min_repeats} OR is_agency OR is_template THEN 'likely_spam'
        WHEN n_words < {min_words} OR n_words < 80 AND n_stock_phrases >= 2 THEN 'vague'
        WHEN age_days > {stale_days} THEN 'stale' ELSE 'clean' END"""


BEST_TEXT = "coalesce(nullif(description_full, ''), description_raw, '')"

FEED = f"""
    feed AS (
        SELECT DISTINCT * REPLACE (coalesce(company.display_name, 'Unknown') AS company)
        FROM api_results),
    sightings AS (
        SELECT *, {posting_key("title", "company", "redirect_url")} AS job_id,
            make_timestamp(epoch_us(seen_at)) AS seen_utc
        FROM feed WHERE title <> '' AND company <> '' AND redirect_url IS NOT NULL)"""

IS_ENTRY = "regexp_matches(lower(title), 'trainee|junior|fresher|graduate|entry level|associate')"

COHORT = f"""
    cohort AS (
        SELECT *, title_normalized AS role, {IS_ENTRY} AS is_entry
        FROM jobs WHERE data_quality_flag = 'clean' AND title_normalized <> 'Not Analyst Role')"""

MARKET = f"""{COHORT},
    tags AS (
        SELECT DISTINCT job_id, skill FROM job_skills WHERE job_id IN (SELECT job_id FROM cohort)),
    market AS (
        SELECT *, (SELECT count(*) FROM tags WHERE tags.job_id = cohort.job_id) AS n_skills
        FROM cohort)"""

COHORT_SIZE = "(SELECT count(*) FROM cohort)"
