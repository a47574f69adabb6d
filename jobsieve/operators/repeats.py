"""Deduplicate rows that were delivered more than once."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate(df: DataFrame, *key_cols: str) -> DataFrame:
    """Return one row per key from a batch or streaming DataFrame.

    In batch queries, each task deduplicates locally before the shuffle. In streaming, Spark skips
    that step and sends every duplicate to the task holding the key's state, so it is added here.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = pa.table(batch.select(key_cols)).append_column(
                "_row", [np.arange(batch.num_rows)]
            )
            first_indices = keys.group_by(key_cols, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_indices["_row_min"].combine_chunks())

    if df.isStreaming:
        df = df.mapInArrow(deduplicate_batches, df.schema)
    return df.dropDuplicates(list(key_cols))
