"""Counting, ranking and row numbering helpers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobsieve.functions.measures import percent
from jobsieve.sources.scratch import materialize

# Number of low bits that `monotonically_increasing_id` uses for the row index within a partition.
_ROW_BITS = 33


def row_count(df: DataFrame) -> Column:
    """Return the row count as a scalar subquery."""
    return df.agg(F.count("*")).scalar()


def count_by(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Group by `keys` and return each group's row count as `n`."""
    return df.groupBy(*keys).agg(F.count("*").alias("n"))


def top_k(df: DataFrame, k: int, *order_by: Column | str) -> DataFrame:
    """Return the top `k` rows with their `rank`. Each task emits only its local top `k`."""
    return with_rank(df.orderBy(*order_by).limit(k), *order_by)


def with_rank(summary: DataFrame, *order_by: Column | str) -> DataFrame:
    """Add `rank` to a summary that has one row per category, such as role or flag."""
    rank = F.row_number().over(Window.orderBy(*order_by)).cast("long")
    return summary.select(rank.alias("rank"), "*")


def breakdown(df: DataFrame, category_col: str) -> DataFrame:
    """Return each category's `rank`, count `n` and `pct` of all rows, most frequent first."""
    counts = with_rank(count_by(df, category_col), F.desc("n"), category_col)
    return counts.withColumn("pct", percent("n", F.sum("n").over(Window.partitionBy())))


def high_cardinality_breakdown(df: DataFrame, category_col: str) -> DataFrame:
    """Like `breakdown`, but scales to free-text columns: no single task processes all values."""
    counts = count_by(df, category_col).orderBy(F.desc("n"), category_col)
    indexed = materialize(
        counts.select(F.monotonically_increasing_id().alias("rank"), "*")
    )
    return make_ids_consecutive(indexed, "rank").withColumns(
        {
            "rank": F.col("rank") + 1,
            "pct": percent("n", indexed.agg(F.sum("n")).scalar()),
        }
    )


def numbered(df: DataFrame, id_col: str, *order_by: Column | str) -> DataFrame:
    """Sort and materialize `df`, adding a zero-based row number `id_col`. Scales to any size."""
    indexed = df.orderBy(*order_by).withColumn(id_col, F.monotonically_increasing_id())
    return make_ids_consecutive(materialize(indexed), id_col)


def make_ids_consecutive(df: DataFrame, id_col: str) -> DataFrame:
    """Convert a materialized `monotonically_increasing_id` to 0, 1, 2, ..., preserving order.

    Avoids shuffling the rows by broadcasting a table with one offset per partition and adding
    that offset to each ID.
    """
    partition_id = F.shiftright(id_col, _ROW_BITS)
    partition_sizes = count_by(df, partition_id.alias("_partition")).coalesce(1)
    preceding_rows = F.sum("n").over(Window.orderBy("_partition")) - F.col("n")
    offset = preceding_rows - F.shiftleft("_partition", _ROW_BITS)
    offsets = partition_sizes.select("_partition", offset.alias("_by"))
    return (
        df.join(F.broadcast(offsets), partition_id == F.col("_partition"))
        .withColumn(id_col, F.col(id_col) + F.col("_by"))
        .drop("_partition", "_by")
    )
