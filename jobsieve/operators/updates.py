"""Merges narrow tables of column updates into the postings."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Version column for tables that are upserted by key. Higher values are newer.
REVISION = "_revision"


def get_latest_rows(revisions: DataFrame, key_cols: Iterable[str]) -> DataFrame:
    """Return the rows with the latest `REVISION` for each key."""
    rank = F.rank().over(Window.partitionBy(*key_cols).orderBy(F.desc(REVISION)))
    return (
        revisions.withColumn("_age", rank)
        .filter(F.col("_age") == 1)
        .drop("_age", REVISION)
    )


def with_updates(postings: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply non-null updates. Grouping by key lets Spark prune the join if their columns are unused."""
    dtypes = {
        name: dtype
        for name, dtype in postings.drop("job_id").dtypes
        if name in updates.columns
    }
    deduplicated = updates.groupBy("job_id").agg(
        *(F.first(name).alias(f"_{name}") for name in dtypes)
    )
    merged_cols = {
        name: F.coalesce(F.col(f"_{name}").cast(dtypes[name]), name) for name in dtypes
    }
    return (
        postings.join(deduplicated, "job_id", "left")
        .withColumns(merged_cols)
        .select(postings.columns)
    )
