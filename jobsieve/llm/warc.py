"""Write web pages to indexed WARC archives and read selected records through the index.

The index is a Parquet table with the file, offset, length, URL and digest of every record. Select
from it with any Spark filter or join; only the byte ranges of the selected records are then read.
"""

from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from jobsieve.llm.batches import lengths_to_bounds, iter_sliced_batches
from jobsieve.llm.task_files import create_file, new_file_name, open_file
from jobsieve.llm.texts import sanitize_text
from jobsieve.llm.warc_records import format_record, parse_record
from jobsieve.operators.joins import lookup_join, shuffle_partitions
from jobsieve.sources.files import HadoopPath
from jobsieve.sources.scratch import materialize

_PAGE = {
    "page_id": pa.int64(),
    "url": pa.string(),
    "record_type": pa.string(),
    "refers_to": pa.int64(),
    "payload_bytes": pa.int64(),
    "payload_digest": pa.string(),
}
_RECORD = pa.schema(_PAGE | {"payload": pa.binary()})
_INDEX = pa.schema(
    _PAGE | {"file": pa.string(), "offset": pa.int64(), "length": pa.int64()}
)

# Roll over to a new archive after this many batch slices, about 1 GB before compression.
_SLICES_PER_ARCHIVE = 256

_MAX_READ_BYTES = 2 << 20


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
    compression_level: int = 1,
) -> None:
    """Write a WARC record for each row of `page_id`, `url` and `html`. Fail if an index exists.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest `page_id`
    becomes a response record, and the rest become revisit records that refer to it and omit the
    payload.

    Null `html` is treated as empty. Null ids and URLs are kept, and a null id ranks lowest.
    Duplicate rows produce duplicate records. Whitespace and control characters in a URL are
    percent-encoded in the record. Other columns are ignored. Empty input produces an empty index.
    """
    folder = str(HadoopPath(pages.sparkSession, folder))
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sliced_batches = iter_sliced_batches(batches, "payload")
        for first_batch in sliced_batches:
            file_name, file_size = new_file_name("warc.gz"), 0
            with create_file(f"{folder}/files/{file_name}") as file:
                for batch in chain(
                    [first_batch], islice(sliced_batches, _SLICES_PER_ARCHIVE - 1)
                ):
                    lengths = [
                        file.write(format_record(page, warc_date, compression_level))
                        for page in batch.to_pylist()
                    ]
                    *offsets, file_size = file_size + lengths_to_bounds(lengths)
                    columns = [
                        *batch.select(list(_PAGE)),
                        [file_name] * len(batch),
                        offsets,
                        lengths,
                    ]
                    yield pa.record_batch(columns, _INDEX)

    index = _plan_records(pages, min_revisit_bytes).mapInArrow(
        write_partition, from_arrow_schema(_INDEX)
    )
    index.write.parquet(f"{folder}/index")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read each record's `file`, `offset`, `length` and metadata columns, without the payload."""
    folder = str(HadoopPath(spark, folder))
    index = spark.read.schema(from_arrow_schema(_INDEX)).parquet(f"{folder}/index")
    return index.withColumn("file", F.concat(F.lit(f"{folder}/files/"), "file"))


def read_records(index_rows: DataFrame, max_gap_bytes: int = 64 << 10) -> DataFrame:
    """Read the archived record for each of the given index rows.

    The columns are `page_id`, `url`, `record_type`, `refers_to`, `payload_bytes`, `payload_digest`
    and `payload`. A revisit has the size and digest of the full payload, and a null payload.
    Records at most `max_gap_bytes` apart are fetched in one read.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = chain.from_iterable(
            zip(*batch.to_pydict().values()) for batch in batches
        )
        for path, file_entries in groupby(entries, itemgetter(0)):
            with open_file(path) as file:
                for spans in coalesce_spans(
                    (entry[1:] for entry in file_entries), max_gap_bytes
                ):
                    read_start, read_end = spans[0][0], spans[-1][1]
                    data = memoryview(file.read_at(read_end - read_start, read_start))
                    members = (
                        data[start - read_start : end - read_start]
                        for start, end in spans
                    )
                    yield pa.RecordBatch.from_pylist(
                        list(map(parse_record, members)), _RECORD
                    )

    # Set the partition count explicitly. Spark would otherwise size partitions by the index rows,
    # which are much smaller than the records they point to.
    return (
        index_rows.select(
            "file", "offset", (F.col("offset") + F.col("length")).alias("end")
        )
        .repartitionByRange(shuffle_partitions(index_rows), "file", "offset")
        .sortWithinPartitions("file", "offset")
        .mapInArrow(read_partition, from_arrow_schema(_RECORD))
    )


def coalesce_spans(
    spans: Iterator[tuple[int, int]], max_gap: int, max_read: int = _MAX_READ_BYTES
) -> Iterator[list[tuple[int, int]]]:
    """Group sorted (start, end) byte ranges so that each group can be fetched in one read."""
    group = []
    for start, end in spans:
        if group and (start - group[-1][1] > max_gap or end - group[0][0] > max_read):
            yield group
            group = []
        group.append((start, end))
    if group:
        yield group


def _plan_records(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Classify pages as responses or revisits. The lookup table covers only duplicated payloads."""
    payload = sanitize_text("html").cast("binary")
    pages = pages.select(
        F.col("page_id").cast("long"),
        F.make_valid_utf8("url").alias("url"),
        F.octet_length(payload).cast("long").alias("payload_bytes"),
        F.sha1(payload).alias("payload_digest"),
        payload.alias("payload"),
    )
    canonical_pages = materialize(
        pages.where(F.col("payload_bytes") >= min_revisit_bytes)
        .groupBy("payload_digest")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
        .drop("copies")
    )
    refers_to = F.nullif(F.col("original"), F.col("page_id"))
    record_columns = {
        "refers_to": refers_to,
        "record_type": F.when(refers_to.isNull(), "response").otherwise("revisit"),
        "payload": F.when(refers_to.isNull(), F.col("payload")),
    }
    return (
        lookup_join(pages, canonical_pages, ["payload_digest"])
        .withColumns(record_columns)
        .select(_RECORD.names)
    )
