import os
import shutil
import subprocess
import sys
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from jobsieve.operators.integrity import IntegrityError, require_valid_postings
from jobsieve.plans.setup import compact_store, setup_store
from jobsieve.queries.collection_sql import LOADED_POSTINGS, LOADED_RUNS, LOADED_TAGS
from jobsieve.sources.files import HadoopPath
from jobsieve.sources.landed import read_export, read_table
from jobsieve.sources.schemas import INPUT_SCHEMAS, POSTINGS, RUNS, STORE_SCHEMAS, TAGS
from jobsieve.sources.scratch import scratch_folder, scratch_scope
from jobsieve.sources.snapshots import ConcurrentChange, Snapshot
from jobsieve.sources.store import Store
from tests.support import (
    assert_same_rows,
    contents,
    make_posting,
    run_sql,
    stop_at_commit,
    table,
)

LOADED = {POSTINGS: LOADED_POSTINGS, TAGS: LOADED_TAGS, RUNS: LOADED_RUNS}


def test_setup_loads_all_rows_and_columns(spark, odd_dir, tmp_path):
    source_tables = {name: read_table(spark, odd_dir, name) for name in LOADED}
    store = setup_store(spark, str(tmp_path / "first"), source_tables)
    for name, query in LOADED.items():
        assert store.table(name).dtypes == list(STORE_SCHEMAS[name].items())
        expected = run_sql(query, odd_dir).to_pylist()
        assert_same_rows(store.table(name).select(*INPUT_SCHEMAS[name]), expected)

    single_row_tables = {name: df.limit(1) for name, df in source_tables.items()}
    assert setup_store(spark, str(tmp_path / "first"), single_row_tables) == store
    stored_tables = {name: store.table(name) for name in LOADED}
    assert contents(
        setup_store(spark, str(tmp_path / "second"), stored_tables)
    ) == contents(store)


def test_empty_store_can_be_loaded_from_legacy_export(spark, tmp_path):
    root = str(tmp_path / "store")
    assert setup_store(spark, root).postings().count() == 0
    export_path = tmp_path / "jobs.csv"
    export_path.write_text(
        'id,job_id,title,company,url,date_posted,is_active\n1,k,"A\n""B""","",,2024-2-3,0\n'
    )
    row = (
        setup_store(
            spark, root, {POSTINGS: read_export(spark, str(export_path), "csv")}
        )
        .postings()
        .first()
    )
    assert (row.id, row.title, row.company, row.url) == (1, 'A\n"B"', "", None)
    assert (row.date_posted, row.is_active, row.description_full) == (
        date(2024, 2, 3),
        False,
        None,
    )


@pytest.mark.parametrize(
    "flaw, message", [({"job_id": "job0001"}, "repeated"), ({"title": None}, "title")]
)
def test_setup_rejects_invalid_postings(spark, tmp_path, flaw, message):
    jobs_df = table(spark, POSTINGS, [make_posting(1), make_posting(2, **flaw)])
    with pytest.raises(IntegrityError, match=message):
        setup_store(spark, str(tmp_path), {POSTINGS: jobs_df})
    with pytest.raises(FileNotFoundError):
        Store.open(spark, str(tmp_path))


def test_detects_missing_posting_when_row_count_is_unchanged(spark):
    before_df, after_df = (
        table(spark, POSTINGS, [make_posting(1), make_posting(n)]) for n in (2, 3)
    )
    with pytest.raises(IntegrityError, match="job0002 is lost"):
        require_valid_postings(after_df, keeping=before_df)


def test_commit_is_atomic_and_preserves_snapshot_isolation(spark, tmp_path):
    first = Snapshot.latest(spark, str(tmp_path)).commit(
        append={"a": spark.range(1), "b": spark.range(2)}
    )
    changes = {"append": {"a": spark.range(3)}, "replace": {"b": spark.range(5)}}
    with stop_at_commit():
        first.commit(**changes)
    assert Snapshot.latest(spark, str(tmp_path)) == first
    second = first.commit(**changes)
    assert [
        snapshot.read(name).count() for snapshot in (first, second) for name in "ab"
    ] == [1, 2, 4, 5]
    unused = second.unused_folders()
    assert (
        len(unused) == 3
        and first.paths("b")[0] in unused
        and first.paths("a")[0] not in unused
    )


def test_concurrent_commits_conflict_only_on_same_table(spark, tmp_path):
    base = Snapshot.latest(spark, str(tmp_path))
    base.commit(append={"a": spark.range(1)})
    assert sorted(base.commit(append={"b": spark.range(1)}).tables) == ["a", "b"]
    with pytest.raises(ConcurrentChange):
        base.commit(append={"a": spark.range(1)})


def test_manifest_write_conflict_leaves_snapshot_unchanged(spark, tmp_path):
    base = Snapshot.latest(spark, str(tmp_path))
    committed = base.commit(append={"a": spark.range(1)})
    with patch.object(Snapshot, "latest", return_value=base), pytest.raises(
        ConcurrentChange
    ):
        base.commit(append={"b": spark.range(1)})
    assert Snapshot.latest(spark, str(tmp_path)) == committed


def test_copied_snapshot_directory_is_self_contained(spark, tmp_path):
    Snapshot.latest(spark, str(tmp_path / "here")).commit(append={"a": spark.range(3)})
    copy = Snapshot.latest(
        spark, str(shutil.copytree(tmp_path / "here", tmp_path / "a copy"))
    )
    assert copy.read("a").count() == 3
    assert all("/a copy/" in path for path in copy.paths("a"))


def test_compaction_preserves_data_and_is_idempotent(spark, new_store):
    store = new_store()
    store = store.commit(append={TAGS: store.tags().withColumn("id", -F.col("id"))})
    compacted = compact_store(store)
    assert len(compacted.snapshot.paths(TAGS)) == 1
    assert contents(compacted) == contents(store)
    assert compact_store(compacted) == compacted


def test_scratch_scope_removes_only_folders_created_in_scope(spark):
    outer_dir = scratch_folder(spark)
    with scratch_scope():
        inner_dir = scratch_folder(spark)
    assert [HadoopPath(spark, path).exists() for path in (outer_dir, inner_dir)] == [
        True,
        False,
    ]


def test_cli_run_cleans_up_scratch_files(sample_dir, tmp_path):
    command = [sys.executable, "-m", "jobsieve", "--master", "local[2]", "query"]
    subprocess.run(
        [*command, "quality_breakdown", sample_dir],
        env=os.environ | {"TMPDIR": str(tmp_path)},
        cwd=Path(__file__).parents[1],
        check=True,
        timeout=300,
    )
    assert not list(tmp_path.iterdir())


def test_exactly_one_concurrent_writer_creates_manifest(spark, tmp_path):
    for attempt in range(10):
        path = HadoopPath(spark, str(tmp_path / f"{attempt}.json"))
        with ThreadPoolExecutor(8) as pool:
            created = list(pool.map(path.create, "01234567"))
        assert created.count(True) == 1 and path.read_text() == str(created.index(True))
    assert len(list(tmp_path.iterdir())) == 10


def test_appends_do_not_rewrite_files_until_compaction(spark, tmp_path):
    store = setup_store(spark, str(tmp_path), {TAGS: spark.range(50_000)})
    for tag_id in range(50_000, 50_050):
        previous_paths = store.snapshot.paths(TAGS)
        assert store.next_id(TAGS) == tag_id
        store = store.commit(append={TAGS: table(spark, TAGS, [{"id": tag_id}])})
        assert (
            store.snapshot.paths(TAGS)[:-1] == previous_paths
            and store.latest() == store
        )
    store = compact_store(store)
    assert len(store.snapshot.paths(TAGS)) == 1 and store.next_id(TAGS) == 50_050
    assert (
        store.tags().count() == store.tags().select("id").distinct().count() == 50_050
    )
