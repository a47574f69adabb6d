"""Predefined queries over a corpus directory.

The directory contains the `documents`, `labels`, `pages`, `embeddings` and `benchmark` tables. Each
query applies one operator to a full table and returns counts and digests instead of large outputs.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsieve.llm import (
    language_id,
    lexical_search,
    minhash,
    neighbours,
    packing,
    quality,
    repeated_passages,
    simhash,
    token_files,
    toxicity,
    vector_codes,
    warc,
)
from jobsieve.llm.byte_bpe import ByteBpe
from jobsieve.operators.joins import lookup_join
from jobsieve.sources.files import HadoopPath
from jobsieve.sources.landed import table_path
from jobsieve.sources.scratch import materialize, scratch_folder

_MIN_TASK_BYTES = 2 << 20
_ROW_GROUP_BYTES = 128 << 20


def bit_packed_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as bit-packed token files and read back each document's offset and ids."""
    scratch_dir = scratch_folder(spark)
    documents_df = spark.read.parquet(table_path(data_dir, "documents"))
    token_files.write_token_files(
        documents_df, get_vocabulary_path("byte_bpe_50k.json"), scratch_dir, end_id=0
    )
    tokens_df = token_files.read_token_files(spark, scratch_dir)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document with byte-level BPE, then decode the token ids."""
    bpe = ByteBpe(spark, get_vocabulary_path("byte_bpe_multi_50k.tiktoken"))
    encoded_df = read_corpus(spark, data_dir).select(
        "doc_id", bpe.encode("text")["ids"].alias("ids")
    )
    return encoded_df.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2(bpe.decode("ids"), 256).alias("decoded_sha256"),
    )


def quality_by_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assess document quality by repetition and distance from the corpus's language profiles."""
    documents_df = read_corpus(spark, data_dir)
    return quality.assess_quality(
        documents_df, quality.fit_language_profiles(documents_df)
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences of at most 4,096 tokens."""
    return pack_for_training(
        spark.read.parquet(table_path(data_dir, "documents"))
    ).drop("ids")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model on an 80% split of the labels and score every document."""
    documents_df = read_corpus(spark, data_dir)
    labels_df = spark.read.parquet(table_path(data_dir, "labels"))
    is_held_out = in_fold(0, of=5)
    model = toxicity.learn_toxicity(documents_df, labels_df.filter(~is_held_out))
    predicted = (F.col("score") >= 0.5).cast("int")
    return toxicity.score_toxicity(documents_df, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, deduplicating large payloads, and read them back."""
    scratch_dir = scratch_folder(spark)
    warc.write_archives(spark.read.parquet(table_path(data_dir, "pages")), scratch_dir)
    return warc.read_records(warc.read_index(spark, scratch_dir)).select(
        "page_id",
        F.coalesce(F.octet_length("payload"), "payload_bytes").alias("payload_bytes"),
        F.coalesce(F.sha1("payload"), "payload_digest").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def identified_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on a 75% split and predict the language of every document."""
    documents_df = read_corpus(spark, data_dir)
    is_held_out = in_fold(2, of=4)
    model = language_id.train_language_model(documents_df.filter(~is_held_out))
    predictions_df = language_id.identify_languages(documents_df, model)
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all embeddings and find the 10 nearest neighbours for each id divisible by 100."""
    embeddings_df = spark.read.parquet(table_path(data_dir, "embeddings"))
    index_df = materialize(neighbours.build_index(embeddings_df))
    return neighbours.search(
        index_df, embeddings_df.filter(F.col("vec_id") % 100 == 0), k=10
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of at least 50 bytes that also appear in an earlier document."""
    return repeated_passages.find_repeated_passages(
        read_corpus(spark, data_dir)["doc_id", "text"]
    ).select(
        "row.doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the first document in its near-duplicate group."""
    groups_df = simhash.near_duplicate_groups(read_corpus(spark, data_dir))
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize each embedding to four bytes and sum the quantization error per label."""
    embeddings_df = spark.read.parquet(table_path(data_dir, "embeddings"))
    codebooks = vector_codes.learn_codebooks(embeddings_df)
    encoded_df = vector_codes.encode_vectors(embeddings_df, codebooks)
    encoded_df = materialize(
        encoded_df.select("row.vec_id", "row.label", "code", "error")
    )
    label_errors_df = materialize(
        encoded_df.groupBy("label").agg(F.sum("error").alias("label_error"))
    )
    return lookup_join(encoded_df, label_errors_df, ["label"]).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(codebooks.sha256()).alias("codebooks_sha256"),
    )


def minhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents at 85% Jaccard similarity on 5-word shingles, keeping the first per group."""
    return minhash.near_duplicate_groups(read_corpus(spark, data_dir), min_percent=85)


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all documents and retrieve the top 50 matches for each benchmark item."""
    index = lexical_search.write_index(
        read_corpus(spark, data_dir), scratch_folder(spark)
    )
    return lexical_search.search(
        index, spark.read.parquet(table_path(data_dir, "benchmark")), k=50
    )


def in_fold(fold: int, of: int) -> Column:
    """Check whether the CRC-32 of the decimal `doc_id`, modulo `of`, equals `fold`.

    Null ids belong to no fold.
    """
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def pack_for_training(documents_df: DataFrame) -> DataFrame:
    """Run `pack_documents` with the word vocabulary and add an `ids_crc32` checksum per chunk."""
    chunks_df = packing.pack_documents(
        documents_df, get_vocabulary_path("word_bpe_49k.json"), end_id=2
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def read_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table for operations whose results do not depend on partitioning.

    A single small file may not be splittable, so its rows are repartitioned across the cores.
    """
    path = HadoopPath(spark, table_path(data_dir, "documents"))
    documents_df = spark.read.parquet(str(path))
    if (
        path.is_file()
        and 2 * _MIN_TASK_BYTES <= (file_size := path.size()) <= _ROW_GROUP_BYTES
    ):
        parallelism = spark.sparkContext.defaultParallelism
        return documents_df.repartition(min(file_size // _MIN_TASK_BYTES, parallelism))
    return documents_df


def get_vocabulary_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a tokenizer file in `tokenizer_dir` (default: `$TOKENIZER_DIR`)."""
    if not (tokenizer_dir := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(tokenizer_dir, name)
