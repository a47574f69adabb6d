"""Builds an SCD Type 2 history of each posting's description and salary from its sightings.

A window partitioned by posting would send all sightings of a hot key to one task. To avoid that
skew, rows are numbered by a range sort, which can split a posting across partitions, and then
self-joined to adjacent rows by row number. Descriptions are replaced by fingerprints for these
steps and joined back at the end.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsieve.functions.identity import fingerprint
from jobsieve.operators import feed
from jobsieve.operators.joins import lookup_join
from jobsieve.operators.ranking import numbered
from jobsieve.sources.scratch import materialize

TRACKED = ("description", "salary_min", "salary_max")


def tracked_sightings(api_results: DataFrame) -> DataFrame:
    """Return deduplicated sightings with their `job_id`, `seen_at` and raw `TRACKED` values."""
    df = feed.sightings(api_results)
    df = feed.deduplicate_results(
        df, "job_id", "seen_at", "description_raw", "annual_min", "annual_max"
    )
    return df.toDF("result_id", "job_id", "seen_at", *TRACKED)


def posting_versions(sightings: DataFrame) -> DataFrame:
    """Collapse each posting's consecutive stored `tracked_sightings` with equal values into one row.

    Reverting to earlier values starts a new `version`. Comparison is null-safe, and NaN equals NaN.
    `changed` lists the columns that differ from the previous version. The latest version has a null
    `valid_to`.
    """
    hashed = sightings.withColumn("description", fingerprint("description"))
    indexed = numbered(hashed, "place", "job_id", *feed.SIGHTING_ORDER)
    prev_row = F.col("before")
    next_version = F.col("after")
    changed_cols = (
        F.when(prev_row.isNotNull() & ~prev_row[name].eqNullSafe(F.col(name)), name)
        for name in TRACKED
    )
    version_starts = (
        _with_adjacent_row(indexed, "before", "place", -1, *TRACKED)
        .withColumn("changed", F.array_compact(F.array(*changed_cols)))
        .filter(prev_row.isNull() | (F.size("changed") > 0))
        .select("job_id", *feed.SIGHTING_ORDER, "place", "changed")
    )
    version_starts = numbered(version_starts, "number", "place")
    first_versions = version_starts.groupBy("job_id").agg(
        F.min("number").alias("first")
    )
    end_positions = indexed.groupBy("job_id").agg((F.max("place") + 1).alias("end"))
    spans = _with_adjacent_row(version_starts, "after", "number", 1, "place", "seen_at")
    return (
        lookup_join(
            spans, materialize(first_versions.join(end_positions, "job_id")), ["job_id"]
        )
        .join(sightings.select("result_id", *TRACKED), "result_id")
        .select(
            "job_id",
            (F.col("number") - F.col("first") + 1).cast("int").alias("version"),
            F.col("seen_at").alias("valid_from"),
            next_version["seen_at"].alias("valid_to"),
            *TRACKED,
            (F.coalesce(next_version["place"], "end") - F.col("place")).alias(
                "n_sightings"
            ),
            "changed",
        )
    )


def _with_adjacent_row(
    df: DataFrame, output_col: str, index_col: str, offset: int, *columns: str
) -> DataFrame:
    """Add a struct of `columns` from the posting's row at `offset`, or null if absent (like lag/lead)."""
    shifted_index = (F.col(index_col) - offset).alias(index_col)
    adjacent_rows = df.select(
        "job_id", shifted_index, F.struct(*columns).alias(output_col)
    )
    return df.join(adjacent_rows, ["job_id", index_col], "left")
