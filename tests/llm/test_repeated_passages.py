import hashlib
import math
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from jobsieve.llm import queries, suffix_arrays
from jobsieve.llm.anchors import find_anchor_runs
from jobsieve.llm.batches import flat_bytes, expand_ranges
from jobsieve.llm.repeated_passages import find_repeated_passages, remove_repeats
from jobsieve.llm.suffix_arrays import (
    build_lcp_array,
    build_suffix_array,
    flag_duplicate_windows,
)
from tests.llm.corpus import (
    create_documents_df,
    numbered,
    make_edge_case_documents,
    generate_prose,
)
from tests.support import assert_same_rows, read_rows, collect_rows

REPETITIVE_BYTES = st.lists(
    st.sampled_from([b"\0", b"a", b"ab", b"\xff", b"a" * 30]), max_size=40
).map(b"".join)


def reference_repeats(rows: list[dict], width: int = 50) -> list[dict]:
    texts = [(row["text"] or "").encode() for row in rows]
    doc_ids = [math.inf if row["doc_id"] is None else row["doc_id"] for row in rows]
    first_doc_by_window = {}
    for doc_id, text in sorted(zip(doc_ids, texts), reverse=True):
        first_doc_by_window.update(
            (text[i : i + width], doc_id) for i in range(len(text) - width + 1)
        )
    results = []
    for row, doc_id, text in zip(rows, doc_ids, texts):
        duplicate_mask = bytearray(len(text))
        for i in range(len(text) - width + 1):
            if first_doc_by_window[text[i : i + width]] < doc_id:
                duplicate_mask[i : i + width] = b"x" * width
        duplicate_runs = re.finditer(b"x+", duplicate_mask)
        spans = [
            {"start": run.start(), "length": len(run[0])} for run in duplicate_runs
        ]
        retained_bytes = b"".join(
            text[slice(*run.span())] for run in re.finditer(b"\0+", duplicate_mask)
        )
        results.append(
            dict(
                doc_id=row["doc_id"],
                n_bytes=len(text),
                spans=spans,
                kept=retained_bytes,
            )
        )
    return results


def assert_repeats(spark, rows: list[dict], **options) -> None:
    result_df = find_repeated_passages(create_documents_df(spark, rows), **options)
    expected = reference_repeats(rows, options.get("width", 50))
    assert_same_rows(
        result_df.select("row.doc_id", "n_bytes", "spans", "kept"), expected
    )


@settings(max_examples=300, deadline=None)
@given(REPETITIVE_BYTES, st.sampled_from([3, 13, 50, 10_000]))
def test_suffix_array_is_sorted_and_lcp_array_matches_reference(text, depth):
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data, depth)
    prefixes = [text[start : start + depth] for start in suffix_array]
    assert sorted(suffix_array) == list(range(len(text))) and prefixes == sorted(
        prefixes
    )
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)
    ]
    assert build_lcp_array(data, suffix_array, depth).tolist() == expected_lcp


def test_sharded_duplicate_detection_matches_reference(monkeypatch):
    monkeypatch.setattr(suffix_arrays, "_KEYS_AT_ONCE", 5)

    @settings(max_examples=200, deadline=None)
    @given(st.lists(REPETITIVE_BYTES, max_size=8), st.sampled_from([1, 200, 10_000]))
    def check(texts, shard_bytes):
        texts = [text for text in texts if len(text) >= 6]
        doc_ids = np.arange(len(texts)) * 2 // 3
        first_doc_by_window = {}
        expected = [
            first_doc_by_window.setdefault(text[i : i + 6], doc_id) < doc_id
            for doc_id, text in zip(doc_ids, texts)
            for i in range(len(text) - 5)
        ]
        data, offsets = flat_bytes(pa.array(texts, pa.binary()))
        assert (
            flag_duplicate_windows(data, offsets, doc_ids, 6, shard_bytes).tolist()
            == expected
        )

    check()


@pytest.mark.parametrize("width", [12, 24, 50, 100])
def test_runs_cover_all_windows_and_identical_windows_share_an_anchor(width):
    base = generate_prose(9000, 1).encode()
    texts = [base, b"", base[7 : 7 + width], base[: width - 1], base[1001:40_000]]
    data, offsets = flat_bytes(pa.array(texts))
    runs = find_anchor_runs(data, offsets, width)
    starts = expand_ranges(runs.starts, runs.n_windows)
    assert (
        starts
        == expand_ranges(offsets[:-1], np.maximum(np.diff(offsets) - width + 1, 0))
    ).all()
    anchor_by_window = {}
    concatenated = b"".join(texts)
    for start, anchor in zip(starts, runs.anchors.repeat(runs.n_windows)):
        assert (
            anchor_by_window.setdefault(concatenated[start : start + width], anchor)
            == anchor
        )


def test_edge_case_documents_match_reference(spark):
    assert_repeats(spark, make_edge_case_documents())


def test_matches_require_full_width_and_do_not_cross_documents(spark):
    text = generate_prose(60, 3)
    rows = numbered(
        [text[:100], text[100:200], text[70:130], f"<{text[:49]}>", f"<{text[5:55]}>"]
    )
    result_df = find_repeated_passages(create_documents_df(spark, rows)).filter(
        "size(spans) > 0"
    )
    assert collect_rows(result_df.select("row.doc_id", "kept")) == [
        {"doc_id": 4, "kept": b"<>"}
    ]


@pytest.mark.parametrize("width, hot_anchor_holders", [(50, 4096), (50, 48), (13, 48)])
def test_hot_passages_and_near_duplicates_across_blocks(
    spark, width, hot_anchor_holders
):
    rng = random.Random(0)
    template = generate_prose(150, 1)
    line = generate_prose(12, 2)
    edit_offsets = [rng.randrange(len(template)) for _ in range(100)]
    texts = [template] * 100 + [
        f"{template[:i]}#{template[i + 3 :]}" for i in edit_offsets
    ]
    texts += [
        f"{generate_prose(20, n)} {line} {generate_prose(20, n % 7 + 500, 'cc')}"
        for n in range(100)
    ]
    rng.shuffle(texts)
    options = {
        "width": width,
        "block_bytes": 9000,
        "hot_anchor_holders": hot_anchor_holders,
    }
    assert_repeats(spark, numbered(texts), **options)


def test_multi_chunk_documents_with_multi_hop_routing(spark):
    text = generate_prose(5000, 6)
    other_text = generate_prose(3000, 7, "cc")
    snippets = "#".join(text[i : i + 49 + i % 3] for i in range(0, len(text), 53))
    rows = numbered(
        [
            f"{text} {text[:9000]}",
            other_text,
            text,
            snippets,
            f"x{other_text[1:]}",
            "a" * 30_000,
        ]
    )
    assert_repeats(spark, rows, block_bytes=4000, fan_out=4)


def test_removal_respects_character_boundaries_and_preserves_other_columns(spark):
    passage = generate_prose(20, 4)
    docs_df = create_documents_df(
        spark, numbered([f"é{passage}é", f"1ũ{passage}è2", passage, None])
    )
    deduplicated_df = remove_repeats(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df.drop("text"), docs_df.filter("doc_id != 2").drop("text")
    )
    assert [row.text for row in sorted(deduplicated_df.collect())] == [
        f"é{passage}é",
        "12",
        "",
    ]


def test_spans_starting_inside_first_character_are_merged(spark):
    text = generate_prose(20, 5, "cc")
    docs_df = create_documents_df(spark, numbered([text] * 20))
    result_df = find_repeated_passages(
        docs_df, whole_characters=True, hot_anchor_holders=1
    ).filter("row.doc_id > 0")
    expected_row = {"spans": [{"start": 0, "length": len(text.encode())}], "kept": b""}
    assert collect_rows(result_df.select("spans", "kept")) == [expected_row] * 19


def test_empty_input_returns_no_rows(spark):
    assert_repeats(spark, [])


def test_query_matches_reference_with_single_file_scan(spark, sample_dir, capsys):
    expected = [
        {
            "doc_id": row["doc_id"],
            "n_bytes": row["n_bytes"],
            "n_removed": row["n_bytes"] - len(row["kept"]),
            "n_spans": len(row["spans"]),
            "kept_sha256": hashlib.sha256(row["kept"]).hexdigest(),
        }
        for row in reference_repeats(read_rows(sample_dir, "documents"))
    ]
    result_df = queries.repeated_passage_removal(spark, sample_dir)
    assert_same_rows([row.asDict() for row in result_df.collect()], expected)
    result_df.explain()
    final_plan = capsys.readouterr().out.partition("Initial Plan")[0]
    assert final_plan.count("FileScan") == 1
