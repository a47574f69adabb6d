from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from jobsieve.llm.language_id import train_language_model
from jobsieve.sources.scratch import materialize
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    unpack_token_ids,
    create_documents_df,
    make_multilingual_documents,
    reference_token_ids,
    numbered,
    make_edge_case_documents,
    generate_prose,
)


def get_packed_ids(
    spark, data_dir, rows: list[dict], **options
) -> dict[int, list[int]]:
    pq.write_table(
        pa.Table.from_pylist(rows, DOCUMENTS_SCHEMA), data_dir / "documents.parquet"
    )
    tokens_by_doc = defaultdict(list)
    for piece in sorted(corpus_pipeline.run(spark, str(data_dir), **options).collect()):
        tokens_by_doc[piece.doc_id] += unpack_token_ids(piece.ids)
    return tokens_by_doc


def test_each_stage_processes_previous_stage_output(spark):
    original = generate_prose(3000, 200)
    passage = generate_prose(60, 201)
    unique_text = generate_prose(80, 202)
    injected_texts = {
        1000: original,
        1001: "404 500 " * 30,
        1002: generate_prose(200, 203).replace(" ", "$$$ "),
        1003: original + " ka",
        1004: f"{generate_prose(80, 204)} {passage}",
        1005: f"{unique_text}:{passage}",
    }
    rows = [
        {"doc_id": doc_id, "text": text, "lang": "aa"}
        for doc_id, text in injected_texts.items()
    ]
    docs_df = input_df = create_documents_df(spark, make_edge_case_documents() + rows)

    retained_ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, ""))
        assert docs_df.dtypes == input_df.dtypes
        texts = {row.doc_id: row.text for row in docs_df.collect()}
        assert texts.keys() >= set(range(30))
        retained_ids_by_stage.append(sorted(texts.keys() & injected_texts.keys()))
    assert retained_ids_by_stage == [
        [1000, 1002, 1003, 1004, 1005],
        [1000, 1003, 1004, 1005],
        [1000, 1004, 1005],
        [1000, 1004, 1005],
    ]
    assert (texts[1000], texts[1004], texts[1005]) == (
        original,
        injected_texts[1004],
        f"{unique_text}:",
    )
    assert docs_df.filter("NOT n_chars <=> length(text)").isEmpty()

    pieces = corpus_pipeline.STAGES[-1][1](spark, docs_df, "").collect()
    assert {piece.doc_id for piece in pieces} == texts.keys()
    assert [
        unpack_token_ids(piece.ids) for piece in pieces if piece.doc_id == 1005
    ] == [[*reference_token_ids("word_bpe_49k.json", f"{unique_text}:"), 2]]


def test_packs_unlabelled_corpus_and_cleans_up_intermediate_data(
    spark, tmp_path, monkeypatch
):
    scratch_dir = tmp_path / "scratch"
    monkeypatch.setattr(
        "jobsieve.sources.scratch._shared_folder", lambda _: str(scratch_dir)
    )
    texts = [
        generate_prose(300, n, lang)
        for n, lang in enumerate(["aa"] * 20 + ["bb", "cc"])
    ]
    packed = get_packed_ids(
        spark, tmp_path, numbered([*texts, texts[0], None, "1 2 3 " * 9], None)
    )
    assert packed == {
        n: [*reference_token_ids("word_bpe_49k.json", texts[n]), 2] for n in range(22)
    }
    assert len(list(scratch_dir.iterdir())) == 1


def test_retains_300_languages_with_sharded_language_model(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("jobsieve.llm.language_id.GROUP_BYTES", 700_000)
    assert sorted(
        get_packed_ids(spark, tmp_path, make_multilingual_documents(300, 1))
    ) == list(range(300))


def test_provided_model_determines_retained_languages(spark, tmp_path):
    model = train_language_model(
        create_documents_df(spark, numbered([generate_prose(500, 1)]))
    )
    rows = numbered([generate_prose(99, 2), generate_prose(99, 3, "cc")], None)
    assert list(get_packed_ids(spark, tmp_path, rows, languages=model)) == [0]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    pq.write_table(
        pa.Table.from_pylist([], DOCUMENTS_SCHEMA), tmp_path / "documents.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
