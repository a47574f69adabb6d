"""Business rules: keyword lists and thresholds that the jobs take as parameters."""

from dataclasses import dataclass

CLEAN = "clean"
VAGUE = "vague"
SPAM = "likely_spam"
STALE = "stale"
FLAGS = (CLEAN, VAGUE, SPAM, STALE)

API_SOURCE = "api"
BOARD_SOURCE = "board"

# Default values for fields missing from the source.
UNKNOWN_COMPANY = "Unknown"
DEFAULT_LOCATION = "Bangalore"
UNDISCLOSED_SALARY = "Not Disclosed"

# Number of pages a collector requests per search.
SEARCH_PAGE_LIMIT = 4

NOT_ANALYST = "Not Analyst Role"
OTHER_ANALYST = "Other Analyst"


@dataclass(frozen=True)
class LabelRule:
    """Matches lowercase text that contains any term in `any_of` and none in `unless`."""

    name: str
    any_of: tuple[str, ...]
    unless: tuple[str, ...] = ()


# Title keywords for each role. The first matching rule applies; the default is OTHER_ANALYST.
CARD_ROLES = (
    LabelRule("MIS Analyst", ("mis",)),
    LabelRule("Business Analyst", ("business analyst",)),
    LabelRule("Operations Analyst", ("operations", "ops")),
    LabelRule("Reporting Analyst", ("reporting",)),
    LabelRule("Data Analyst", ("data analyst",)),
)
ROLES = (
    LabelRule(
        NOT_ANALYST,
        ("engineer", "developer", "scientist", "architect", "writer"),
        unless=("analyst", "analytics"),
    ),
    LabelRule(NOT_ANALYST, ("manager",), unless=("analy",)),
    *CARD_ROLES,
    LabelRule("Data/Analytics Analyst", ("analyst", "analytics")),
)

# Keywords for each work mode. The first matching rule applies; the default is ONSITE.
ONSITE = "onsite"
WORK_MODES = (
    LabelRule("remote", ("remote", "work from home")),
    LabelRule("hybrid", ("hybrid",)),
)
CARD_WORK_MODES = (LabelRule("remote", ("remote",)), LabelRule("hybrid", ("hybrid",)))

# Title keywords that indicate an entry-level posting.
ENTRY_LEVEL_WORDS = (
    "trainee",
    "junior",
    "fresher",
    "graduate",
    "entry level",
    "associate",
)

# Skills that represent industry domain knowledge.
DOMAINS = ("BFSI Domain", "Finance Domain", "Supply Chain", "HR Analytics")

# The skill combination that the dashboard always shows.
TRACKED_SKILL_COMBINATION = ("SQL", "Advanced Excel", "BFSI Domain")

# Minimum number of skills for a posting to count as having high skill requirements.
HIGH_SKILL_COUNT_THRESHOLD = 5

# Minimum sample size for a role to be included in comparisons.
MIN_ROLE_POSTINGS = 20

# Salaries are in lakhs per year; larger values are assumed to be unconverted rupees.
MAX_PLAUSIBLE_LAKHS = 200


@dataclass(frozen=True)
class ReportRules:
    """Report keywords, skills and thresholds. The first domain is also broken down by role."""

    entry_level_words: tuple[str, ...] = ENTRY_LEVEL_WORDS
    domains: tuple[str, ...] = DOMAINS
    watched_combination: tuple[str, ...] = TRACKED_SKILL_COMBINATION
    high_bar_skills: int = HIGH_SKILL_COUNT_THRESHOLD
    min_role_postings: int = MIN_ROLE_POSTINGS

    def __post_init__(self) -> None:
        if not self.domains or not self.watched_combination:
            raise ValueError(
                "domains and watched_combination each need at least one skill"
            )


@dataclass(frozen=True)
class QualityRules:
    """Rules for flagging a posting as likely spam, vague or stale."""

    # A description with fewer words is vague.
    min_words: int = 40
    # A description with fewer words is vague if it also has `min_stock_phrases` stock phrases.
    min_words_with_stock_phrases: int = 80
    min_stock_phrases: int = 2
    # A company that posts the same title at least this many times is a repeat poster.
    min_repeats: int = 8
    # A posting older than this is stale.
    stale_days: int = 60
    # Company name substrings that indicate a recruitment agency.
    agency_phrases: tuple[str, ...] = (
        "consultancy",
        "consultants",
        "talent",
        "hr solutions",
        "hr services",
        "manpower",
        "staffing",
        "recruitment",
        "placement",
        "hiring solutions",
        "career",
        "workforce solutions",
    )
    # Boilerplate phrases with no information about the job.
    stock_phrases: tuple[str, ...] = (
        "good communication skills required",
        "freshers can apply",
        "immediate joiner",
        "walk-in interview",
        "multiple openings",
    )
    # Regular expressions matching the title prefixes of bulk listings.
    title_templates: tuple[str, ...] = (
        r"require\s+an?\s",
        r"urgent\s+requirement",
        r"urgently\s+hiring",
        r"hiring\s+for\s",
    )


@dataclass(frozen=True)
class PageRules:
    """Rules for extracting a posting's full description from a fetched page."""

    # The job portal that may serve an interstitial page before the employer's page.
    portal: str = "rolefinder.example"
    # The portal's navigation: its back link, its search form (a regular expression) and the
    # button that precedes the description.
    back_link: str = "back to last search"
    search_form: str = r"What\?\s*Where\?\s*Search\s*Advanced"
    apply_button: str = "Apply for this job"
    # Shorter text is treated as a login wall or an empty page rather than a description.
    min_chars: int = 300
    # Maximum length of the store's description_full column.
    max_chars: int = 5000
