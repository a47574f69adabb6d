"""Five-stage pipeline that turns raw documents into packed training sequences.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT [--languages MODEL]

Each stage consumes the full output of the previous one. Results are checkpointed as Parquet in the
shared scratch directory, so losing an executor recomputes at most part of one stage. Every stage
returns an empty DataFrame for empty input.
"""

import argparse
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsieve.llm import language_id, quality, repeated_passages, simhash
from jobsieve.llm.queries import pack_for_training, read_corpus
from jobsieve.session import build_session
from jobsieve.sources.scratch import scratch_folder, scratch_scope


def keep_known_languages(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    languages: DataFrame | None = None,
) -> DataFrame:
    """Drop documents that contain no letters or cannot be assigned to a single known language.

    Uses `languages` as the model if provided, otherwise trains one on the labelled documents. If
    there are none, every text containing a letter is kept. A null `lang` is filled with the
    prediction. Null texts are dropped; duplicate rows and other columns are preserved.
    """
    model = language_id.train_language_model(docs) if languages is None else languages
    return language_id.filter_by_language_score(docs, model)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or do not resemble natural language.

    Null texts are dropped. The common-word check is skipped for documents without a `lang`.
    Duplicate rows and other columns are preserved.
    """
    return quality.filter_by_quality(docs, quality.fit_language_profiles(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster, preserving all columns.

    Identical rows count as duplicates, as do all texts that are null or contain no words.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate passages of 50 bytes or more, keeping each in the first document containing it.

    Documents whose text is entirely removed are dropped, and `n_chars` is recomputed. Null texts
    become empty strings. Rows sharing an ID are not deduplicated against each other. Other columns
    are preserved.
    """
    deduplicated_df = repeated_passages.remove_repeats(docs, width=50)
    return deduplicated_df.withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token IDs and position in a 4,096-token sequence.

    A null text yields only the end token. Duplicate rows are packed separately, and other columns
    are dropped.
    """
    return pack_for_training(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_rules", keep_good_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", remove_repeated_passages),
    ("packing", pack_sequences),
]


def run(
    spark: SparkSession, sf_dir: str, languages: DataFrame | None = None
) -> DataFrame:
    """Clean, deduplicate and pack the `documents` table in the data directory."""
    stages = dict(STAGES)
    if languages is not None:
        stages["language_id"] = partial(keep_known_languages, languages=languages)
    return _run_stages(spark, sf_dir, list(stages.values()))


def _run_stages(
    spark: SparkSession, sf_dir: str, stages: Sequence[Callable]
) -> DataFrame:
    """Run the stages, delete intermediate tables and return the last stage's checkpoint."""
    if not stages:
        return read_corpus(spark, sf_dir)
    checkpoint_dir = scratch_folder(spark)
    with scratch_scope():
        result = stages[-1](spark, _run_stages(spark, sf_dir, stages[:-1]), sf_dir)
        result.write.mode("append").parquet(checkpoint_dir)
    return spark.read.schema(result.schema).parquet(checkpoint_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=run.__doc__)
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the pieces")
    parser.add_argument(
        "--languages", help="a result of learn_languages, written as Parquet"
    )
    arguments = parser.parse_args()
    session = build_session()
    given = session.read.parquet(arguments.languages) if arguments.languages else None
    run(session, arguments.data_dir, given).write.parquet(arguments.output)
