"""Schemas of the input and store tables, as mappings of column name to Spark type."""

from collections.abc import Mapping

Schema = Mapping[str, str]

_LANDED_PAGE_COLUMNS = {
    "run_id": "bigint",
    "run_date": "date",
    "keyword_seq": "int",
    "keyword": "string",
    "page": "int",
}

# Raw tables landed by the collectors, and loosely typed exports from a legacy store.
INPUT_SCHEMAS: Mapping[str, Schema] = {
    "api_pages": _LANDED_PAGE_COLUMNS | {"status": "int", "body": "string"},
    "listing_pages": _LANDED_PAGE_COLUMNS | {"html": "string"},
    "api_results": {
        "result_id": "bigint",
        "seen_at": "timestamp",
        "keyword": "string",
        "title": "string",
        "company": "struct<display_name: string>",
        "location": "struct<display_name: string, area: array<string>>",
        "description": "string",
        "redirect_url": "string",
        "created": "string",
        "salary_min": "double",
        "salary_max": "double",
    },
    "page_fetches": {
        "fetch_id": "bigint",
        "job_id": "string",
        "url": "string",
        "fetched_at": "timestamp",
        "status": "int",
        "error_kind": "string",
        "error_message": "string",
        "html": "string",
    },
    "skill_patterns": {
        "pattern_id": "bigint",
        "skill_seq": "int",
        "skill": "string",
        "category": "string",
        "pattern": "string",
    },
    "jobs": {
        "id": "bigint",
        "job_id": "string",
        "title": "string",
        "title_normalized": "string",
        "company": "string",
        "company_size": "string",
        "sector": "string",
        "location": "string",
        "work_mode": "string",
        "experience_min": "int",
        "experience_max": "int",
        "experience_raw": "string",
        "salary_min": "double",
        "salary_max": "double",
        "salary_raw": "string",
        "skills_raw": "string",
        "description_raw": "string",
        "source": "string",
        "url": "string",
        "date_posted": "string",
        "date_scraped": "date",
        "is_active": "int",
        "data_quality_flag": "string",
        "description_full": "string",
    },
    "job_skills": {"id": "bigint", "job_id": "string", "skill": "string"},
    "scrape_log": {
        "id": "bigint",
        "run_date": "date",
        "source": "string",
        "keyword": "string",
        "total_found": "bigint",
        "new_added": "bigint",
        "duplicates": "bigint",
        "errors": "bigint",
        "notes": "string",
    },
}

POSTINGS = "jobs"
TAGS = "job_skills"
RUNS = "scrape_log"
PAGES = "collected_pages"
REJECTS = "rejects"

_PAGE_KEY_COLUMNS = {
    "source": "string",
    "run_id": "bigint",
    "run_date": "date",
    "keyword_seq": "int",
    "page": "int",
}

STORE_SCHEMAS: Mapping[str, Schema] = {
    POSTINGS: {
        **INPUT_SCHEMAS[POSTINGS],
        "date_posted": "date",
        "is_active": "boolean",
        "run_id": "bigint",
        "last_seen": "date",
    },
    TAGS: INPUT_SCHEMAS[TAGS],
    RUNS: {**INPUT_SCHEMAS[RUNS], "run_id": "bigint"},
    PAGES: _PAGE_KEY_COLUMNS
    | {
        "is_bad": "boolean",
        "total_found": "bigint",
        "new_added": "bigint",
        "errors": "bigint",
    },
    REJECTS: _PAGE_KEY_COLUMNS
    | {"pos": "int", "reject_reason": "string", "rejected": "string"},
}


def to_ddl(schema: Schema) -> str:
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())
