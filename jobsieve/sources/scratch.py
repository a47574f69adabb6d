"""Intermediate tables stored in the shared checkpoint directory, so they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from jobsieve.sources.files import WITHOUT_SUCCESS_FILE, TempFolder

_scope: ContextVar[list[TempFolder] | None] = ContextVar("scratch_scope", default=None)


def scratch_folder(spark: SparkSession) -> str:
    """Create a directory that is deleted when the `scratch_scope`, or else the application, exits."""
    temp_dir = TempFolder(spark, _shared_folder(spark))
    if (scope_dirs := _scope.get()) is not None:
        scope_dirs.append(temp_dir)
    return str(temp_dir)


def materialize(df: DataFrame, rows_per_file: int = 0) -> DataFrame:
    """Eagerly write the DataFrame to Parquet and read it back, truncating its lineage.

    Set `rows_per_file` for megabyte-sized rows, as Spark processes a hundred or more at once.
    """
    spark = df.sparkSession
    temp_dir = scratch_folder(spark)
    writer = df.write.options(maxRecordsPerFile=rows_per_file, **WITHOUT_SUCCESS_FILE)
    writer.mode("append").parquet(temp_dir)
    return spark.read.schema(df.schema).parquet(temp_dir)


def materialize_with_metric(
    df: DataFrame, aggregate: Column
) -> tuple[DataFrame, object]:
    """Materialize `df` and compute an aggregate in the same job. The aggregate may be None."""
    observation = Observation()
    materialized_df = materialize(df.observe(observation, aggregate.alias("value")))
    return materialized_df, observation.get.get("value")


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch directories created in the block. Long-running jobs need this."""
    scope_dirs: list[TempFolder] = []
    token = _scope.set(scope_dirs)
    try:
        yield
    finally:
        _scope.reset(token)
        for temp_dir in scope_dirs:
            temp_dir.remove()


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return f"file:{tempfile.gettempdir()}"
