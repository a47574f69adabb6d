"""Parse posting cards from landed job-board HTML."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsieve.functions.markup import Field, Selector, extract_records
from jobsieve.functions.salary import salary_on_card
from jobsieve.functions.wording import experience_on_card
from jobsieve.operators.search_results import PAGE_KEY
from jobsieve.rules import UNDISCLOSED_SALARY, UNKNOWN_COMPANY

# Selectors for the job board's three card layouts and for the fields within a card.
CARD_LAYOUTS = (
    Selector("article", "jobTuple"),
    Selector("div", "jobTuple"),
    Selector("div", attribute="data-job-id"),
)
_TITLE_LINK = (Selector("a", "title"), Selector("a", attribute="title"))
_COMPANY = (
    Selector("a", "comp-name"),
    Selector("span", "comp-name"),
    Selector("a", "company", any_case=True),
)
CARD_FIELDS = (
    Field("title", _TITLE_LINK),
    Field("url", _TITLE_LINK, attribute="href"),
    Field("company", _COMPANY, default=UNKNOWN_COMPANY),
    Field("experience_raw", (Selector(None, "exp", any_case=True),)),
    Field(
        "salary_raw",
        (Selector(None, "sal", any_case=True),),
        default=UNDISCLOSED_SALARY,
    ),
    Field("skills_raw", (Selector("ul", "tag", any_case=True),), separator=", "),
    Field("description_raw", (Selector(None, "job-desc", any_case=True),)),
)


def explode_cards(listing_pages: DataFrame) -> DataFrame:
    """Return one row per card with its position `pos`; a page without cards yields a null `pos`.

    Cards missing a title or company get a `reject_reason`. Does not shuffle, so duplicate pages
    are kept.
    """
    exploded = F.posexplode_outer(
        extract_records("html", CARD_LAYOUTS, CARD_FIELDS)
    ).alias("pos", "card")
    reason = F.when(F.col("card.title") == "", "title").when(
        F.col("card.company") == "", "company"
    )
    cards = listing_pages.select(*PAGE_KEY, "run_date", exploded)
    return cards.select(
        *PAGE_KEY, "pos", "run_date", reason.alias("reject_reason"), "card.*"
    )


def read_cards(listing_pages: DataFrame) -> DataFrame:
    """Return deduplicated cards that have a title and company. Shuffles cards, but not HTML."""
    cards = explode_cards(listing_pages).filter(
        F.isnotnull("pos") & F.isnull("reject_reason")
    )
    return cards.drop("reject_reason").dropDuplicates([*PAGE_KEY, "pos"])


def parse_card_ranges(cards: DataFrame) -> DataFrame:
    """Add min and max columns for experience and salary, plus `salary_ok`."""
    ranges = {
        "_years": experience_on_card("experience_raw"),
        "_pay": salary_on_card("salary_raw"),
    }
    return cards.withColumns(ranges).select(
        *cards.columns,
        F.col("_years.min").alias("experience_min"),
        F.col("_years.max").alias("experience_max"),
        F.col("_pay.min").alias("salary_min"),
        F.col("_pay.max").alias("salary_max"),
        F.col("_pay.ok").alias("salary_ok"),
    )


def project_cards(cards: DataFrame) -> DataFrame:
    """Add parsed ranges to cards, and also reject cards with an unparseable salary.

    For cards with a `reject_reason`, `rejected` holds the card's fields as JSON.
    """
    reason = F.coalesce("reject_reason", F.when(~F.col("salary_ok"), "salary"))
    card_json = F.to_json(F.struct(*(field.name for field in CARD_FIELDS)))
    return (
        parse_card_ranges(cards)
        .withColumn("reject_reason", reason)
        .withColumn("rejected", F.when(F.isnotnull("reject_reason"), card_json))
        .drop("salary_ok")
    )
