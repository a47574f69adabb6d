import random
from collections import Counter, defaultdict
from itertools import chain
from unittest.mock import patch

import pytest
from hypothesis import given
from hypothesis import strategies as st

from jobsieve.llm import queries
from jobsieve.llm.differencing import balance, pack_windows
from jobsieve.llm.packing import assemble_sequences, pack_documents
from jobsieve.llm.queries import get_vocabulary_path
from jobsieve.sources.scratch import materialize
from tests.llm.corpus import (
    unpack_token_ids,
    compute_crc32,
    create_documents_df,
    reference_token_ids,
    numbered,
    make_edge_case_documents,
)
from tests.support import read_rows, collect_rows

VOCABULARY = "word_bpe_49k.json"


def get_sequence_sizes(pieces: list[dict], capacity: int) -> dict[int, int]:
    """Return the token count per sequence, asserting each is contiguous and within capacity."""
    sizes = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sizes[piece["sequence_id"]] and piece["length"] > 0
        sizes[piece["sequence_id"]] += piece["length"]
    assert max(sizes.values()) <= capacity
    return sizes


def test_balance_beats_greedy_partitioning_on_textbook_example():
    assert [load for load, _ in balance([8, 7, 6, 5, 4], 2)] == [14, 16]


@pytest.mark.parametrize("count", [1, 2, 3, 7, 50])
def test_balance_matches_reference_differencing(count):
    lengths = random.Random(count).sample(range(1, 10**9), 40)
    tuples = [[0] * (count - 1) + [length] for length in lengths]
    while len(tuples) > 1:
        *tuples, left, right = sorted(tuples, key=lambda loads: loads[-1] - loads[0])
        tuples.append(sorted(map(sum, zip(left, reversed(right)))))
    assert [load for load, _ in balance(lengths, count)] == [
        load for load in tuples[0] if load
    ]


@given(st.lists(st.integers(1, 20), max_size=60))
def test_pack_windows_assigns_each_item_once_within_capacity(lengths):
    windows = pack_windows(lengths, 20)
    assert sorted(part.item for parts in windows for part in parts) == list(
        range(len(lengths))
    )
    assert all(0 < sum(lengths[part.item] for part in parts) <= 20 for parts in windows)


@given(st.lists(st.integers(1, 20), max_size=60))
def test_zero_max_padding_splits_items_to_minimize_window_count(lengths):
    windows = pack_windows(lengths, 20, max_padding=0)
    offsets = [0] * len(lengths)
    assert len(windows) == -(-sum(lengths) // 20)
    assert all(0 < sum(part.length for part in parts) <= 20 for parts in windows)
    for part in sorted(chain.from_iterable(windows), key=lambda part: part.start):
        assert part.start == offsets[part.item] and part.length > 0
        offsets[part.item] += part.length
    assert offsets == lengths


@pytest.mark.parametrize("max_padding, most_passes", [(0.01, 5), (None, 11)])
def test_pass_count_is_bounded_for_pathological_lengths(max_padding, most_passes):
    with patch("jobsieve.llm.differencing.balance", wraps=balance) as balance_spy:
        pack_windows([1366] * 3000, 4096, max_padding)
    assert balance_spy.call_count <= most_passes


def test_window_count_increases_until_all_items_fit():
    assert len(pack_windows([4] * 10, 10)) == 5
    with pytest.raises(ValueError):
        pack_windows([11], 10)


def test_packs_edge_case_documents_across_multiple_pools(spark, monkeypatch):
    monkeypatch.setattr("jobsieve.llm.packing._TEXT_BYTES_AT_ONCE", 2000)
    rows = make_edge_case_documents()
    vocabulary_path = get_vocabulary_path(VOCABULARY)
    options = {"capacity": 100, "max_padding": None, "pool_sequences": 9}
    packed_df = materialize(
        pack_documents(create_documents_df(spark, rows), vocabulary_path, 2, **options)
    )
    pieces = collect_rows(packed_df.orderBy("offset"))
    sizes = get_sequence_sizes(pieces, 100)

    expected = Counter()
    for row in rows:
        ids = (*reference_token_ids(VOCABULARY, row["text"]), 2)
        starts = range(0, len(ids), 100)
        expected.update(
            (row["doc_id"], len(ids), start, ids[start : start + 100])
            for start in starts
        )
    assert expected == Counter(
        (
            piece["doc_id"],
            piece["doc_tokens"],
            piece["start"],
            tuple(unpack_token_ids(piece["ids"])),
        )
        for piece in pieces
    )

    tokens_by_sequence = defaultdict(list)
    for piece in pieces:
        tokens_by_sequence[piece["sequence_id"]] += unpack_token_ids(piece["ids"])
    sequences = assemble_sequences(packed_df, pad_id=70_000, capacity=100).collect()
    assert {row.sequence_id: unpack_token_ids(row.ids) for row in sequences} == {
        seq_id: ids
        + [70_000] * (0 if sizes[seq_id].bit_count() == 1 else 100 - sizes[seq_id])
        for seq_id, ids in tokens_by_sequence.items()
    }


def test_splitting_edge_case_documents_preserves_all_tokens_in_order(spark):
    rows = numbered([row["text"] for row in make_edge_case_documents()])
    options = {"capacity": 100, "pool_sequences": 9}
    packed_df = pack_documents(
        create_documents_df(spark, rows), get_vocabulary_path(VOCABULARY), 2, **options
    )
    pieces = collect_rows(packed_df)
    tokens_by_doc = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        assert piece["start"] == len(tokens_by_doc[piece["doc_id"]])
        tokens_by_doc[piece["doc_id"]] += unpack_token_ids(piece["ids"])
    assert tokens_by_doc == {
        row["doc_id"]: [*reference_token_ids(VOCABULARY, row["text"]), 2]
        for row in rows
    }
    assert get_sequence_sizes(pieces, 100) and any(
        piece["start"] % 100 for piece in pieces
    )


@pytest.mark.parametrize("n_tokens", [4, 1366, 1400, 2100, 4097])
def test_uniform_length_documents_pack_with_low_padding(spark, n_tokens):
    n_docs = min(1_500_000 // n_tokens, 70_000)
    text_expr = f"repeat('a ', {n_tokens - 1}) AS text"
    docs_df = spark.range(n_docs, numPartitions=1).selectExpr("id AS doc_id", text_expr)
    pieces = collect_rows(
        pack_documents(docs_df, get_vocabulary_path(VOCABULARY), 2).drop("ids")
    )
    sizes = get_sequence_sizes(pieces, 4096)
    assert n_docs * n_tokens == sum(sizes.values()) >= 0.98 * 4096 * len(sizes)


def test_empty_input_returns_no_rows(spark):
    assert (
        pack_documents(
            create_documents_df(spark, []), get_vocabulary_path(VOCABULARY), 2
        ).collect()
        == []
    )


def test_query_packs_each_token_once_with_low_padding(spark, sample_dir):
    pieces = collect_rows(queries.packed_sequences(spark, sample_dir))
    rows = read_rows(sample_dir, "documents")
    tokens_by_doc = {
        row["doc_id"]: [*reference_token_ids(VOCABULARY, row["text"]), 2]
        for row in rows
    }
    token_counts = Counter()
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        token_ids, start = tokens_by_doc[piece["doc_id"]], token_counts[piece["doc_id"]]
        assert (piece["start"], piece["doc_tokens"]) == (start, len(token_ids))
        assert piece["ids_crc32"] == compute_crc32(
            token_ids[start : start + piece["length"]]
        )
        token_counts[piece["doc_id"]] += piece["length"]
    assert token_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    assert token_counts.total() >= 0.97 * 4096 * len(get_sequence_sizes(pieces, 4096))
