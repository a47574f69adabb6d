"""Audits and resolves company name variants, which split one employer into several in reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsieve.functions.identity import fingerprint, name_form, url_host
from jobsieve.functions.measures import percent
from jobsieve.functions.text import squeeze, strip
from jobsieve.operators.components import link_by_shared_value, with_component
from jobsieve.operators.joins import lookup_join
from jobsieve.operators.ranking import count_by, row_count, top_k
from jobsieve.rules import UNKNOWN_COMPANY
from jobsieve.sources.scratch import materialize


def audit_names(cohort: DataFrame) -> DataFrame:
    """Count postings per exact company name and flag leading or trailing whitespace.

    `n_distinct` excludes the null company while `n_groups` includes it, which explains why
    employer counts differ by one between tools.
    """
    name_counts = count_by(cohort, "company")
    totals = F.struct(
        F.count("company").alias("n_distinct"), F.count("*").alias("n_groups")
    )
    return name_counts.withColumns(
        {
            "has_edge_space": ~F.col("company").eqNullSafe(strip("company")),
            "totals": name_counts.agg(totals).scalar(),
        }
    ).select("company", "n", "has_edge_space", "totals.*")


def name_variants(cohort: DataFrame) -> DataFrame:
    """Group names that differ only in case or whitespace, with the most frequent as `preferred`."""
    name_counts = count_by(cohort.filter(F.isnotnull("company")), "company")
    groups = name_counts.groupBy(squeeze("company").alias("name_key")).agg(
        _most_common_name().alias("preferred"),
        F.sort_array(F.collect_list("company")).alias("variants"),
        F.count("*").alias("n_variants"),
        F.sum("n").alias("n_postings"),
    )
    return groups.filter(F.col("n_variants") > 1)


def resolve_employers(
    postings: DataFrame, career_host_prefix: str = "careers."
) -> DataFrame:
    """Map each exact company name to a canonical `employer`, the most frequent name in its group.

    Names are grouped transitively if they match ignoring punctuation, case and legal form, or
    post on the same career site. Shared job portals do not count as a match.
    """
    host = url_host("url")
    career_host = F.when(host.startswith(career_host_prefix), host).alias("host")
    name_hosts = materialize(
        count_by(postings, "company", career_host).withColumn(
            "form", name_form("company")
        )
    )
    name_hosts = name_hosts.filter(
        ~F.col("form").isin("", UNKNOWN_COMPANY.lower())
    ).select("company", "host", "n", fingerprint("form").alias("node"))
    names = name_hosts.groupBy("company", "node").agg(F.sum("n").alias("n"))
    components = link_by_shared_value(name_hosts, "node", "host")
    names = materialize(with_component(names, components, "node").drop("node"))
    groups = names.groupBy("component").agg(
        _most_common_name().alias("employer"),
        F.count("*").alias("n_names"),
        F.sum("n").alias("n_postings"),
    )
    return lookup_join(
        names, materialize(groups.filter(F.col("n_names") > 1)), ["component"]
    ).select(
        "company",
        F.coalesce("employer", "company").alias("employer"),
        F.coalesce("n_names", F.lit(1)).alias("n_names"),
        F.coalesce("n_postings", "n").alias("n_postings"),
    )


def top_employers(
    cohort: DataFrame, employer_mapping: DataFrame, k: int = 15
) -> DataFrame:
    """Return the top `k` employers by cohort postings, using the `resolve_employers` mapping."""
    employer_counts = (
        count_by(cohort, "company")
        .join(employer_mapping.select("company", "employer"), "company")
        .groupBy("employer")
        .agg(F.count("*").alias("n_names"), F.sum("n").alias("n"))
    )
    top_counts = top_k(employer_counts, k, F.desc("n"), "employer")
    return top_counts.withColumn("pct", percent("n", row_count(cohort)))


def _most_common_name() -> Column:
    return F.min(F.struct(-F.col("n"), "company"))["company"]
