"""Store initialization and compaction."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from jobsieve.operators.integrity import require_valid_postings
from jobsieve.rules import CLEAN
from jobsieve.sources.files import HadoopPath
from jobsieve.sources.schemas import (
    INPUT_SCHEMAS,
    POSTINGS,
    RUNS,
    STORE_SCHEMAS,
    to_ddl,
)
from jobsieve.sources.snapshots import ParquetFiles, Snapshot
from jobsieve.sources.store import ACTIVITY, STREAMED_TEXTS, Store, conform_to_schema

# Default values that replace nulls on load, by table.
_DEFAULTS = {
    POSTINGS: {"is_active": True, "data_quality_flag": CLEAN},
    RUNS: {"errors": 0},
}

_log = logging.getLogger(__name__)


def setup_store(
    spark: SparkSession, root: str, existing: Mapping[str, DataFrame] | None = None
) -> Store:
    """Create any missing store tables and load `existing` rows into the empty ones.

    Loaded rows are cast to the store schema, with missing columns added and defaults applied; no
    rows are dropped or merged. Postings with a duplicate `job_id` or a missing title raise
    `IntegrityError` before anything is written. Tables that already have data are left unchanged.
    """
    store = Store(Snapshot.latest(spark, root))
    missing = {
        name: ParquetFiles(to_ddl(STORE_SCHEMAS[name]))
        for name in STORE_SCHEMAS
        if name not in store
    }
    to_load = {
        name: _with_defaults(conform_to_schema(df, name), name)
        for name, df in (existing or {}).items()
        if not store.has_data(name)
    }
    for name in (existing or {}).keys() - to_load.keys():
        _log.warning("%s: %s has data already and is left as it is", root, name)
    if POSTINGS in to_load:
        require_valid_postings(to_load[POSTINGS])
        to_load[POSTINGS] = _rebalance_by_day(to_load[POSTINGS])
    return store.commit(replace=missing | to_load) if missing or to_load else store


def adopt_tables(spark: SparkSession, root: str, paths: Mapping[str, str]) -> Store:
    """Register exported Parquet tables in a new store, without copying or validating them.

    The source files are never modified; jobs write their changes under `root`. Unlike
    `setup_store`, this does not apply defaults. An existing store is returned unchanged.
    """
    store = Store(Snapshot.latest(spark, root))
    if store.snapshot.tables:
        return store
    tables = {
        name: ParquetFiles(to_ddl(schema)) for name, schema in STORE_SCHEMAS.items()
    }
    for name, path in paths.items():
        tables[name] = ParquetFiles(
            to_ddl(INPUT_SCHEMAS[name]), (str(HadoopPath(spark, path)),)
        )
    return store.commit(replace=tables)


def compact_store(store: Store) -> Store:
    """Compact each table that appends have split across directories into a single directory.

    Posting updates held in side tables are merged into the postings. Old directories stay on
    disk for readers of earlier snapshots.
    """
    fragmented = {name for name in STORE_SCHEMAS if len(store.snapshot.paths(name)) > 1}
    tables = {name: store.as_stored(name) for name in fragmented}
    if (
        POSTINGS in fragmented
        or store.has_data(STREAMED_TEXTS)
        or store.has_data(ACTIVITY)
    ):
        tables[POSTINGS] = _rebalance_by_day(
            store.with_activity(store.as_stored(POSTINGS))
        )
    return store.commit(replace=tables, drop=[ACTIVITY]) if tables else store


def _rebalance_by_day(postings: DataFrame) -> DataFrame:
    """Rebalance by scrape date to write few files per partition, splitting skewed days."""
    return postings.hint("rebalance", "date_scraped")


def _with_defaults(df: DataFrame, table: str) -> DataFrame:
    return df.fillna(_DEFAULTS[table]) if table in _DEFAULTS else df
