"""Read and write a tokenized corpus as a folder of bit-packed files, sorted by ascending `doc_id`.

The folder's `manifest` table lists each file and its offset in the global token sequence.
"""

from collections.abc import Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobsieve.llm.batches import to_binary_array, iter_sliced_batches, iter_row_slices
from jobsieve.llm.bit_packing import TokenFile, bits_for, write_token_file
from jobsieve.llm.task_files import create_file, new_file_name, open_file
from jobsieve.llm.texts import sanitize_text
from jobsieve.llm.tokenizing import create_shared_encoder
from jobsieve.sources.files import HadoopPath

_MANIFEST_SCHEMA = "file string, n_documents long, n_tokens long, start long"
_IDS_PER_READ = 1 << 20


def write_token_files(
    documents: DataFrame,
    tokenizer_file: str,
    folder: str,
    end_id: int = 0,
    blocks_per_file: int = 128,
) -> None:
    """Tokenize each `text`, append `end_id` and write the token ids. Fail if a manifest exists.

    Null text is treated as empty and produces only `end_id`. All rows are written, including
    duplicates. Null `doc_id`s sort first, and ties are broken by the CRC-32 of the text. Other
    columns are ignored. Empty input produces an empty manifest. Each text is encoded whole, which
    takes tens of bytes of memory per input byte.
    """
    spark = documents.sparkSession
    folder = str(HadoopPath(spark, folder))
    shared_encoder = create_shared_encoder(spark, tokenizer_file)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder.get()
        bit_width = bits_for(max(encoder.vocabulary_size, end_id + 1))
        blocks = (
            (batch["doc_id"], *encoder.encode(batch["text"], end_id))
            for batch in iter_sliced_batches(batches, "text")
        )
        for file_index, first_block in enumerate(blocks):
            file_name = new_file_name("tokens")
            with create_file(f"{folder}/files/{file_name}") as file:
                file_blocks = chain([first_block], islice(blocks, blocks_per_file - 1))
                n_documents, n_tokens = write_token_file(file, bit_width, file_blocks)
            entry = {
                "file": file_name,
                "n_documents": n_documents,
                "n_tokens": n_tokens,
            }
            sort_key = {"part": TaskContext.get().partitionId(), "number": file_index}
            yield pa.RecordBatch.from_pylist([entry | sort_key])

    sort_columns = "doc_id", F.crc32("text")
    files = (
        documents.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
        .repartitionByRange(*sort_columns)
        .sortWithinPartitions(*sort_columns)
        .mapInArrow(
            write_partition,
            "file string, n_documents long, n_tokens long, part long, number long",
        )
    )
    start = F.sum("n_tokens").over(Window.orderBy("part", "number")) - F.col("n_tokens")
    files.withColumn("start", start).drop("part", "number").write.parquet(
        f"{folder}/manifest"
    )


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read each file's `path`, `n_documents`, `n_tokens` and `start` (global token offset)."""
    folder = str(HadoopPath(spark, folder))
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    return manifest.withColumn(
        "path", F.concat(F.lit(f"{folder}/files/"), "file")
    ).drop("file")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's `doc_id`, `start` (global token offset), `n_tokens` and `ids`.

    `ids` is binary: little-endian unsigned 32-bit integers, ready for `numpy.frombuffer`.
    """
    manifest = read_manifest(spark, folder)
    repartitioned = manifest.repartition(max(1, manifest.count()))
    return repartitioned.mapInArrow(
        _read_token_batches, "doc_id long, start long, n_tokens long, ids binary"
    )


def _read_token_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with open_file(entry["path"]) as file:
            token_file = TokenFile(file)
            for row_slice in iter_row_slices(token_file.bounds, _IDS_PER_READ):
                bounds = token_file.bounds[row_slice.start : row_slice.stop + 1]
                yield pa.record_batch(
                    {
                        "doc_id": token_file.doc_ids[row_slice],
                        "start": entry["start"] + bounds[:-1],
                        "n_tokens": np.diff(bounds),
                        "ids": to_binary_array(
                            token_file.ids(bounds[0], bounds[-1]), bounds - bounds[0]
                        ),
                    }
                )
