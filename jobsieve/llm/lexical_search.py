"""BM25 ranked search over an inverted index sharded by document.

Shards are built map-side, so no texts or postings are shuffled and common terms do not become hot
keys. Queries are broadcast in blocks and scored against each shard using `accumulators`.

A term is a run of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. Given N
non-empty documents with L terms in total, a term with term frequency tf and document frequency df
contributes the following to the score of a document of length n, with all divisions rounded down:

    floor(1000 ln((2N + 2) / (2 df + 1))) * (10^9 tf / (1000 tf + 10 k1 m))
    where m = 100 - 100 b + 100 b n N / L
"""

import string
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobsieve.llm.accumulators import PostingList, find_top_k_candidates
from jobsieve.llm.batches import (
    lengths_to_bounds,
    get_row_bounds,
    to_list_array,
    expand_ranges,
    release_memory,
    find_run_bounds,
    iter_row_slices,
)
from jobsieve.llm.texts import sanitize_text
from jobsieve.llm.word_numbers import encode_words
from jobsieve.operators.joins import lookup_join, build_bloom_filter, apply_bloom_filter
from jobsieve.sources.scratch import materialize, materialize_with_metric

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_SEPARATORS = bytes(value for value in range(128) if not chr(value).isalnum())

# One row per shard. `postings` concatenates each term's documents as indices into `doc_ids`,
# and `frequencies` holds the corresponding term frequencies.
_INDEX_SCHEMA = (
    "n_documents long, n_terms long, doc_ids array<long>, lengths array<long>, "
    "terms array<string>, holders array<int>, postings binary, frequencies binary"
)
_PLACE = np.dtype("<u2")
_FREQUENCY = np.dtype("<u4")
_POSITION_BITS = 16

# Spark may read or write all of a file's shards at once.
_SHARDS_PER_FILE = 2

# Each query's results are merged in groups of this many tasks, followed by a final merge.
_TASKS_PER_MERGE = 1024


class Bm25Params(NamedTuple):
    """BM25 term frequency saturation (k1) and document length normalisation (b)."""

    k1_tenths: int = 20
    b_percent: int = 50


def write_index(
    documents: DataFrame, path: str, shard_bytes: int = 8 << 20
) -> DataFrame:
    """Append the documents, with all their terms, to the index at `path` and return the index.

    Each row is a separate document, even if its `doc_id` is null or duplicated. Null texts have no
    terms, other columns are ignored, and empty input adds nothing. A shard holds about
    `shard_bytes` of text, or one longer text, and needs tens of times that in memory to build.
    """

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Add a per-row overhead to cap the rows per shard, so row indices fit in a posting.
            overhead = np.arange(len(batch) + 1) * ((shard_bytes >> _POSITION_BITS) + 1)
            for row_slice in iter_row_slices(
                get_row_bounds(batch["text"]) + overhead, shard_bytes
            ):
                yield _build_shard(batch[row_slice])
        release_memory()

    texts = documents.select(
        F.col("doc_id").cast("long"), sanitize_text().alias("text")
    )
    writer = texts.mapInArrow(build_shards, _INDEX_SCHEMA).write.mode("append")
    options = {
        "maxRecordsPerFile": _SHARDS_PER_FILE,
        "parquet.enable.dictionary": False,
    }
    writer.options(**options).parquet(path)
    return documents.sparkSession.read.schema(_INDEX_SCHEMA).parquet(path)


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int = 50,
    params: Bm25Params = Bm25Params(),
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Return `rank`, `doc_id` and `score` of the top `k` documents per `item_id` and its `text`.

    Results are exact. Only positive scores are returned, so a null text, a query with no indexed
    terms or an empty index yields no rows. Ties are broken by ascending id, nulls last. Terms are
    deduplicated per query. Rows with the same `item_id`, including null, form one query.

    The index is scanned once per `block_bytes` of queries, which does not affect the result.
    """
    if k < 1 or params.k1_tenths < 0 or not 0 <= params.b_percent <= 100:
        raise ValueError(
            "k must be positive, k1 not negative, and b from 0 to 100 percent"
        )
    totals = index.agg(
        *(F.zeroifnull(F.sum(name)) for name in ("n_documents", "n_terms"))
    )
    scorer = _Scorer(params, *totals.first())
    text_bytes = F.octet_length(F.concat_ws("", "terms.term"))
    weighted_queries, total_bytes = materialize_with_metric(
        _weight_query_terms(index, queries, scorer.n_documents),
        F.sum(text_bytes + 24 * F.size("terms") + 24 * k),
    )
    n_blocks = (total_bytes or 0) // block_bytes + 1

    def search_block(block_id: int) -> DataFrame:
        block_queries = weighted_queries.filter(
            F.pmod(F.xxhash64("item_id"), F.lit(n_blocks)) == block_id
        )
        block = index.sparkSession.sparkContext.broadcast(block_queries.toArrow())
        return index.mapInArrow(
            lambda shards: _rank(shards, block.value, scorer, k),
            "item_id long, doc_id long, score long",
        )

    def select_top_k(df: DataFrame, *keys: str) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(
            F.desc("score"), F.asc_nulls_last("doc_id")
        )
        return df.withColumn("rank", F.row_number().over(window)).filter(
            F.col("rank") <= k
        )

    candidates = reduce(
        lambda left, right: left.union(right), map(search_block, range(n_blocks))
    )
    merge_groups = candidates.withColumn(
        "merge", F.floor(F.spark_partition_id() / _TASKS_PER_MERGE)
    )
    merged = select_top_k(merge_groups, "item_id", "merge").select(candidates.columns)
    return select_top_k(merged, "item_id").select("item_id", "rank", "doc_id", "score")


def _build_shard(documents: pa.RecordBatch) -> pa.RecordBatch:
    terms, term_ids, lengths = encode_words(documents["text"], _SEPARATORS)
    entries = term_ids.astype(np.int64) << _POSITION_BITS
    entries |= np.repeat(np.arange(len(documents), dtype=_PLACE), lengths)
    entries.sort()
    run_bounds = find_run_bounds(entries)
    entries = entries[run_bounds[:-1]]
    list_columns = {
        "doc_ids": documents["doc_id"],
        "lengths": lengths,
        "terms": terms,
        "holders": np.bincount(entries >> _POSITION_BITS).astype(np.int32),
    }
    return pa.record_batch(
        {"n_documents": [np.count_nonzero(lengths)], "n_terms": [lengths.sum()]}
        | {
            name: to_list_array(values, np.array([0, len(values)]))
            for name, values in list_columns.items()
        }
        | {"postings": [entries.astype(_PLACE).tobytes()]}
        | {"frequencies": [np.diff(run_bounds).astype(_FREQUENCY).tobytes()]}
    )


def _weight_query_terms(
    index: DataFrame, queries: DataFrame, n_documents: int
) -> DataFrame:
    """Return each `item_id` with its indexed `terms` of positive IDF weight, rarest first."""
    lowered = F.translate(
        sanitize_text(), string.ascii_uppercase, string.ascii_lowercase
    )
    term = F.explode(
        F.array_distinct(F.regexp_extract_all(lowered, F.lit(TERM), 0))
    ).alias("term")
    query_terms = materialize(
        queries.select(F.col("item_id").cast("long"), term).distinct()
    )
    index_terms = index.select(F.inline(F.arrays_zip("terms", "holders"))).toDF(
        "term", "holders"
    )
    filtered = apply_bloom_filter(
        index_terms, build_bloom_filter(query_terms.select("term")), ["term"]
    )
    doc_freqs = materialize(
        filtered.groupBy("term").agg(F.sum("holders").alias("holders"))
    )
    idf = F.floor(1000 * F.ln((2 * n_documents + 2) / (2 * F.col("holders") + 1)))
    weighted_terms = (
        lookup_join(query_terms, doc_freqs, ["term"])
        .withColumn("weight", idf)
        .filter("weight > 0")
    )
    terms = F.sort_array(F.collect_list(F.struct("holders", "term", "weight")))
    return weighted_terms.groupBy("item_id").agg(terms.alias("terms"))


class _Scorer(NamedTuple):
    formula: Bm25Params
    n_documents: int
    n_terms: int

    def postings(
        self, shard: pa.StructScalar, terms: pa.Array, weights: np.ndarray
    ) -> dict:
        """Return a `PostingList` for each query term in the shard, keyed by its index in `terms`."""
        term_ids = pc.index_in(shard["terms"].values, terms).fill_null(-1).to_numpy()
        matched = np.flatnonzero(term_ids >= 0)
        doc_freqs = shard["holders"].values.to_numpy()
        entries = expand_ranges(
            lengths_to_bounds(doc_freqs)[matched], doc_freqs[matched]
        )
        counts = doc_freqs[matched]
        doc_indices, term_freqs = (
            np.frombuffer(shard[name].as_buffer(), dtype)[entries].astype(np.int64)
            for name, dtype in (("postings", _PLACE), ("frequencies", _FREQUENCY))
        )
        k1, b = self.formula
        # Use Python integers because the product can overflow 64 bits in a large corpus.
        relative_lengths = [
            b * n * self.n_documents // self.n_terms for n in shard["lengths"].as_py()
        ]
        length_norms = k1 * (100 - b + np.array(relative_lengths))
        scores = 10**9 * term_freqs // (1000 * term_freqs + length_norms[doc_indices])
        scores *= np.repeat(weights[term_ids[matched]], counts)
        bounds = lengths_to_bounds(counts)
        spans = map(slice, bounds[:-1].tolist(), bounds[1:].tolist())
        max_scores = np.maximum.reduceat(scores, bounds[:-1]).tolist()
        return {
            term_id: PostingList(doc_indices[span], scores[span], max_score)
            for term_id, span, max_score in zip(
                term_ids[matched].tolist(), spans, max_scores
            )
        }


def _rank(
    batches: Iterator[pa.RecordBatch], block: pa.Table, scorer: _Scorer, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top `k` in a task's shards. Earlier hits raise the pruning threshold."""
    if not len(block):
        return
    term_lists = block["terms"].combine_chunks()
    _, terms, term_weights = term_lists.flatten().flatten()
    terms = terms.dictionary_encode()
    weights = np.empty(len(terms.dictionary), np.int64)
    weights[terms.indices] = term_weights
    queries = to_list_array(terms.indices, get_row_bounds(term_lists)).to_pylist()

    # Each result is a matrix column of (doc_id, null flag, negated score).
    top_k = [np.empty((3, 0), np.int64)] * len(queries)
    for shard in (shard for batch in batches for shard in batch.to_struct_array()):
        ids, postings = shard["doc_ids"].values, scorer.postings(
            shard, terms.dictionary, weights
        )
        doc_keys = np.array([ids.fill_null(0).to_numpy(), np.array(ids.is_null())])
        for query_index, term_ids in enumerate(queries):
            query_postings = [
                postings[term_id] for term_id in term_ids if term_id in postings
            ]
            doc_indices, scores = find_top_k_candidates(
                query_postings, len(ids), k, -top_k[query_index][2]
            )
            results = np.hstack(
                [top_k[query_index], np.vstack([doc_keys[:, doc_indices], -scores])]
            )
            top_k[query_index] = results[:, np.lexsort(results)[:k]]
    doc_ids, is_null, negated_scores = np.hstack(top_k)
    query_indices = np.repeat(np.arange(len(top_k)), [hits.shape[1] for hits in top_k])
    yield pa.record_batch(
        {
            "item_id": block["item_id"].take(query_indices).combine_chunks(),
            "doc_id": pa.array(doc_ids, mask=is_null > 0),
            "score": -negated_scores,
        }
    )
    release_memory()
