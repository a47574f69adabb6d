"""Batch and streaming readers that apply the declared schemas to the input tables."""

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from jobsieve.sources.files import HadoopPath
from jobsieve.sources.schemas import INPUT_SCHEMAS, to_ddl

_CSV_OPTIONS = {"header": True, "multiLine": True, "escape": '"', "nullValue": "\0"}


def read_landed(
    spark: SparkSession, table: str, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read an `INPUT_SCHEMAS` table from a file or directory. Missing columns are null."""
    reader = spark.read.schema(to_ddl(INPUT_SCHEMAS[table])).option("mode", "FAILFAST")
    return reader.format(file_format).load(path)


def read_export(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read a table exported from a legacy store without enforcing a schema.

    CSV requires a header row; an empty field is null and a quoted empty field is ''.
    """
    options = _CSV_OPTIONS if file_format == "csv" else {}
    return spark.read.options(mode="FAILFAST", **options).format(file_format).load(path)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table from `<data_dir>/<table>.parquet`."""
    return read_landed(spark, table, table_path(data_dir, table))


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table}.parquet"


def stream_landed(
    spark: SparkSession,
    table: str,
    path: str,
    file_format: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read an input table like `read_landed`, but as a stream that picks up files as they land."""
    reader = spark.readStream.schema(to_ddl(INPUT_SCHEMAS[table])).option(
        "mode", "FAILFAST"
    )
    if HadoopPath(spark, path).is_file():
        # Partition discovery requires a directory; this option disables it.
        reader = reader.option("recursiveFileLookup", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.format(file_format).load(path)


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan with few splits across all cores before expensive per-row processing.

    Large inputs already have enough splits and are not shuffled.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores)
        if df.rdd.getNumPartitions() < 0.75 * num_cores
        else df
    )


def compute_aggregates(df: DataFrame, **aggregates: Column) -> dict:
    """Compute global aggregates in a single job without a shuffle and return them by name."""
    observation = Observation()
    metrics = (aggregate.alias(name) for name, aggregate in aggregates.items())
    df.observe(observation, *metrics).write.format("noop").mode("append").save()
    return observation.get
