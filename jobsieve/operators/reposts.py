"""Cluster reposts of the same job opening into families, so its demand can be counted once."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobsieve.functions.identity import fingerprint
from jobsieve.functions.measures import percent
from jobsieve.functions.text import has_min_words, squeeze
from jobsieve.operators.components import link_by_shared_value, with_component
from jobsieve.operators.joins import lookup_join
from jobsieve.operators.ranking import count_by
from jobsieve.rules import UNKNOWN_COMPANY
from jobsieve.sources.scratch import materialize


def repost_families(postings: DataFrame, min_words: int = 40) -> DataFrame:
    """Return each posting's `family_id` (the earliest member's `job_id`) and family size.

    Postings are linked if they share a company and title, or a description of at least `min_words`
    words, ignoring case and whitespace. Postings with the same company and title form a single
    graph node, and texts are shuffled only as fingerprints.
    """
    company = F.col("company")
    is_known_company = ~company.isin("", UNKNOWN_COMPANY.lower())
    # `squeeze` leaves no newlines, so a newline delimiter cannot cause key collisions.
    opening_key = F.when(
        is_known_company, F.concat(company, F.lit("\n"), squeeze("title"))
    )
    fallback_key = F.concat(F.lit("\n"), "job_id")
    description = F.when(
        has_min_words("description_raw", min_words), squeeze("description_raw")
    )
    keys = materialize(
        postings.withColumn("company", squeeze("company")).select(
            "job_id",
            "date_scraped",
            "company",
            fingerprint(F.coalesce(opening_key, fallback_key)).alias("node"),
            fingerprint(description).alias("text"),
        )
    )
    components = link_by_shared_value(keys, "node", "text")
    return describe_families(with_component(keys, components, "node"))


def describe_families(members: DataFrame) -> DataFrame:
    """Return each posting's `family_id`, `family_size` and `n_companies`, based on `component`."""
    by_company = members.groupBy("component", "company").agg(
        F.min(F.struct("date_scraped", "job_id")).alias("earliest"),
        F.count("*").alias("n"),
    )
    families = by_company.groupBy("component").agg(
        F.min("earliest")["job_id"].alias("family_id"),
        F.sum("n").alias("family_size"),
        F.count("company").alias("n_companies"),
    )
    non_singletons = materialize(families.filter(F.col("family_size") > 1))
    return lookup_join(
        members.select("job_id", "company", "component"), non_singletons, ["component"]
    ).select(
        "job_id",
        F.coalesce("family_id", "job_id").alias("family_id"),
        F.coalesce("family_size", F.lit(1)).alias("family_size"),
        F.coalesce("n_companies", F.isnotnull("company").cast("long")).alias(
            "n_companies"
        ),
    )


def demand_per_opening(market: DataFrame, families: DataFrame) -> DataFrame:
    """Return each skill's share of the market's postings and of its distinct openings.

    An opening is a family with postings in the market, and requires the union of their skills.
    A lower share of openings than of postings means that reposts inflate the skill's demand.
    """
    members = market.join(families.select("job_id", "family_id"), "job_id")
    # Append a null sentinel skill to every posting; its group yields the posting and opening totals.
    skill_or_total = F.explode(F.array_append("skills", F.lit(None).cast("string")))
    counts = (
        count_by(members.withColumn("skill", skill_or_total), "family_id", "skill")
        .groupBy("skill")
        .agg(F.sum("n").alias("n_postings"), F.count("*").alias("n_openings"))
    )
    shares = {
        f"pct_{unit}": percent(
            f"n_{unit}", F.max(f"n_{unit}").over(Window.partitionBy())
        )
        for unit in ("postings", "openings")
    }
    return counts.withColumns(shares).filter(F.isnotnull("skill"))
