import hashlib
import sys
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from jobsieve.llm import code_points, queries
from jobsieve.llm.batches import flat_bytes
from jobsieve.llm.byte_bpe import ByteBpe, BatchCodec, read_ranks
from jobsieve.llm.pretokenizer import PreTokenizer
from jobsieve.llm.queries import get_vocabulary_path
from tests.llm.corpus import (
    SPLIT_PATTERN,
    EDGE_CASE_CHARS,
    create_documents_df,
    library_bpe,
    numbered,
    make_edge_case_documents,
)
from tests.support import assert_same_rows, read_rows

RANKS = "byte_bpe_multi_50k.tiktoken"
TEXTS = st.lists(
    st.text(EDGE_CASE_CHARS, max_size=25)
    | st.text("'srel \n", max_size=12)
    | st.text(),
    max_size=8,
)


@pytest.mark.parametrize(
    "pattern, kind",
    [
        (r"\p{L}", code_points.LETTER),
        (r"\p{N}", code_points.NUMBER),
        (r"\s", code_points.SPACE),
    ],
)
def test_code_point_classes_match_tiktoken(pattern, kind):
    single_bytes = {bytes([value]): value for value in range(256)}
    encoding = tiktoken.Encoding(
        "", pat_str=pattern, mergeable_ranks=single_bytes, special_tokens={}
    )
    all_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]))
    matched = bytes(encoding.encode_ordinary(all_chars)).decode()
    assert np.flatnonzero(code_points.build_class_table() == kind).tolist() == list(
        map(ord, matched)
    )


def test_pretokenizer_matches_split_pattern():
    pretokenizer = PreTokenizer()

    @settings(max_examples=1000, deadline=None)
    @given(
        st.lists(
            st.text(EDGE_CASE_CHARS, max_size=25) | st.text("'srel \n", max_size=12),
            max_size=8,
        )
    )
    def check(texts):
        data, bounds = flat_bytes(pa.array(texts, pa.string()))
        spans = pairwise(pretokenizer.piece_bounds(data, bounds))
        pieces = [data[start:stop].tobytes().decode() for start, stop in spans]
        assert pieces == [
            piece for text in texts for piece in regex.findall(SPLIT_PATTERN, text)
        ]

    check()


@pytest.mark.parametrize("name", [RANKS, "byte_bpe_50k.tiktoken"])
def test_token_ids_match_tiktoken_and_round_trip(name):
    codec = BatchCodec(read_ranks(get_vocabulary_path(name)))

    @settings(max_examples=300, deadline=None)
    @given(TEXTS, st.text("aehnt", min_size=30, max_size=200))
    def check(texts, long_word):
        texts = [*texts, long_word]
        ids = codec.encode(pa.array(texts)).field("ids")
        assert ids.to_pylist() == list(map(library_bpe(name).encode_ordinary, texts))
        assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]

    check()


def test_handles_edge_case_rows(spark):
    bpe = ByteBpe(spark, get_vocabulary_path(RANKS))
    reference_bpe = library_bpe(RANKS)
    rows = make_edge_case_documents()
    encoded_df = create_documents_df(spark, rows).select(
        "text", bpe.encode("text").alias("encoded")
    )
    actual = encoded_df.select("text", "encoded.*", bpe.decode("encoded.ids")).collect()
    assert len(actual) == len(rows)
    for text, ids, offsets, decoded in actual:
        assert (ids, decoded) == (
            reference_bpe.encode_ordinary(text or ""),
            (text or "").encode(),
        )
        assert (
            offsets
            == [0, *accumulate(map(len, reference_bpe.decode_tokens_bytes(ids)))][:-1]
        )


def test_handles_null_ids_and_empty_input(spark):
    bpe = ByteBpe(spark, get_vocabulary_path(RANKS))
    df = spark.createDataFrame([(None,), ([],), ([64, None],)], "ids array<long>")
    assert [row[0] for row in df.select(bpe.decode("ids")).collect()] == [
        b"",
        b"",
        b"a",
    ]
    assert create_documents_df(spark, []).select(bpe.encode("text")).collect() == []


def test_decodes_arbitrary_byte_ranges(spark):
    bpe = ByteBpe(spark, get_vocabulary_path(RANKS))
    text = "Grüße, dear 😀 reader"
    positions = F.explode(F.sequence(F.lit(0), F.lit(len(text.encode()) + 1)))
    spans_df = (
        create_documents_df(spark, numbered([text]))
        .withColumn("encoded", bpe.encode("text"))
        .withColumn("start", positions)
        .withColumn("stop", positions)
    )
    decoded = bpe.decode_range(spans_df.encoded, spans_df.start, spans_df.stop)
    for start, stop, actual in spans_df.select("start", "stop", decoded).collect():
        assert actual == text.encode()[start:stop]


def test_round_trip_query_matches_tiktoken(spark, sample_dir):
    def build_expected_row(row):
        ids = library_bpe(RANKS).encode_ordinary(row["text"])
        return {
            "doc_id": row["doc_id"],
            "n_tokens": len(ids),
            "ids_sha256": hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
            "decoded_sha256": hashlib.sha256(row["text"].encode()).hexdigest(),
        }

    expected = list(map(build_expected_row, read_rows(sample_dir, "documents")))
    assert_same_rows(queries.byte_bpe_round_trip(spark, sample_dir), expected)
