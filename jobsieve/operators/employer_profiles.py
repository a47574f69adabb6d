"""Propagates manually entered sector and company size to all postings of the same employer."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsieve.functions.text import is_non_empty
from jobsieve.operators.joins import semi_join, lookup_join
from jobsieve.operators.ranking import count_by
from jobsieve.sources.scratch import materialize

# Maps each profile field to the column that records its provenance.
_ORIGINS = {"sector": "sector_origin", "company_size": "size_origin"}


def count_entered_values(postings: DataFrame, employers: DataFrame) -> DataFrame:
    """Count postings as `n` per `employer`, `field` and non-empty `value`, matched exactly.

    `employers` is a materialized mapping from `company` to `employer`.
    """
    values = postings.unpivot("company", list(_ORIGINS), "field", "value").filter(
        is_non_empty("value")
    )
    return (
        lookup_join(
            count_by(values, "company", "field", "value"), employers, ["company"]
        )
        .filter(F.isnotnull("employer"))
        .groupBy("employer", "field", "value")
        .agg(F.sum("n").alias("n"))
    )


def fill_profiles(
    postings: DataFrame, employers: DataFrame, value_counts: DataFrame
) -> DataFrame:
    """Impute missing sector and size with the employer's most frequent value in `value_counts`.

    Each value's origin is 'stored', 'employer' or 'none'; in the last case the value is null.
    `has_conflict` flags postings whose employer has multiple distinct values for a field.
    """
    profiles = materialize(
        lookup_join(employers, materialize(_profiles(value_counts)), ["employer"])
    )
    updates = {"has_conflict": F.coalesce("has_conflict", F.lit(False))}
    for field, origin_col in _ORIGINS.items():
        imputed = F.col("usual")[field]
        updates[field] = F.when(is_non_empty(field), F.col(field)).otherwise(imputed)
        updates[origin_col] = (
            F.when(is_non_empty(field), "stored")
            .when(imputed.isNotNull(), "employer")
            .otherwise("none")
        )
    return (
        lookup_join(postings, profiles, ["company"]).withColumns(updates).drop("usual")
    )


def conflicting_entries(value_counts: DataFrame) -> DataFrame:
    """Return all `count_entered_values` rows for employers with conflicting values in any field."""
    conflicting_employers = (
        _profiles(value_counts).filter("has_conflict").select("employer")
    )
    return semi_join(value_counts, materialize(conflicting_employers))


def _profiles(value_counts: DataFrame) -> DataFrame:
    def get_mode(field: str) -> Column:
        sort_key = F.when(F.col("field") == field, F.struct(-F.col("n"), "value"))
        return F.min(sort_key)["value"].alias(field)

    max_distinct = F.greatest(
        *(F.count_if(F.col("field") == field) for field in _ORIGINS)
    )
    return value_counts.groupBy("employer").agg(
        F.struct(*map(get_mode, _ORIGINS)).alias("usual"),
        (max_distinct > 1).alias("has_conflict"),
    )
