"""Versioned store for postings, skill tags, the run log and auxiliary ingestion tables."""

from collections.abc import Iterable
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from jobsieve.functions.dates import iso_date
from jobsieve.operators.updates import get_latest_rows, with_updates
from jobsieve.sources import landed
from jobsieve.sources.schemas import POSTINGS, RUNS, STORE_SCHEMAS, TAGS, Schema, to_ddl
from jobsieve.sources.snapshots import Changes, ParquetFiles, Snapshot, is_partitioned

# Two narrow tables keyed by `job_id` override posting columns on read, so frequent updates avoid
# rewriting the widest table. One holds streamed full texts, the other `is_active` and `last_seen`.
STREAMED_TEXTS = "streamed_texts"
ACTIVITY = "posting_activity"

_TABLES_WITH_IDS = (POSTINGS, TAGS, RUNS)


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Cast legacy or partial rows to a store table's schema. Missing columns are null."""
    return _cast_to_schema(df, STORE_SCHEMAS[table])


@dataclass(frozen=True)
class FilesWithMaxId(ParquetFiles):
    """Staged files and the maximum `id` they contain."""

    last_id: int = 0


@dataclass(frozen=True)
class Store:
    """An immutable version of the store. Jobs take one version and return the next."""

    snapshot: Snapshot

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> "Store":
        store = cls(Snapshot.latest(spark, root))
        if POSTINGS not in store:
            raise FileNotFoundError(f"there is no store at {root}; set one up first")
        return store

    def __contains__(self, table: str) -> bool:
        return table in self.snapshot.tables

    @property
    def spark(self) -> SparkSession:
        return self.snapshot.spark

    def latest(self) -> "Store":
        return Store.open(self.spark, self.snapshot.root)

    def has_data(self, table: str) -> bool:
        return bool(self.snapshot.paths(table))

    def as_stored(self, table: str, spread: bool = False) -> DataFrame:
        """Read a table for rewrites or audits, with its stored types and no `ACTIVITY` updates.

        An adopted legacy table keeps its original types, so unparseable posting dates are not lost.
        """
        layout = self.snapshot.tables.get(table) or (
            ParquetFiles(to_ddl(STORE_SCHEMAS[table])),
        )
        scans = [files.read(self.spark) for files in layout]
        schema = STORE_SCHEMAS[table]
        dtypes = (column for scan in scans for column in scan.dtypes)
        legacy_types = {
            name: dtype for name, dtype in dtypes if schema.get(name, dtype) != dtype
        }
        aligned_dfs = (
            _cast_to_schema(scan, {**schema, **legacy_types}) for scan in scans
        )
        df = reduce(lambda left, right: left.union(right), aligned_dfs)
        df = landed.spread(df) if spread else df
        if table == POSTINGS and self.has_data(STREAMED_TEXTS):
            texts = get_latest_rows(self.snapshot.read(STREAMED_TEXTS), ["job_id"])
            return with_updates(df, texts.withColumnRenamed("text", "description_full"))
        return df

    def table(self, table: str, spread: bool = False) -> DataFrame:
        """Read a `STORE_SCHEMAS` table. `spread` repartitions small scans for costly per-row work."""
        df = conform_to_schema(self.as_stored(table, spread), table)
        return self.with_activity(df) if table == POSTINGS else df

    def with_activity(self, postings: DataFrame) -> DataFrame:
        if not self.has_data(ACTIVITY):
            return postings
        return with_updates(postings, self.snapshot.read(ACTIVITY))

    def postings(self, spread: bool = False) -> DataFrame:
        return self.table(POSTINGS, spread)

    def tags(self) -> DataFrame:
        return self.table(TAGS)

    def runs(self) -> DataFrame:
        return self.table(RUNS)

    def numbered(self) -> "Store":
        """Return this version with the maximum IDs that `next_id` needs.

        Commits record these IDs; adopted legacy tables are scanned once to compute them.
        """
        marks = self.snapshot.marks
        if not (
            missing := [
                name for name in _TABLES_WITH_IDS if _last_id_key(name) not in marks
            ]
        ):
            return self
        id_dfs = (
            self.table(name).select(F.col("id").alias(_last_id_key(name)))
            for name in missing
        )
        df = reduce(lambda left, right: left.unionByName(right, True), id_dfs)
        max_ids = landed.compute_aggregates(
            df, **{name: F.zeroifnull(F.max(name)) for name in df.columns}
        )
        return Store(replace(self.snapshot, marks={**marks, **max_ids}))

    def next_id(self, table: str) -> int:
        """Return the next available `id`, greater than any in the table."""
        return self.numbered().snapshot.marks[_last_id_key(table)] + 1

    def stage(
        self, changes: Changes, keep_layout: bool = False
    ) -> dict[str, ParquetFiles]:
        """Write tables for a later `commit`, partitioning postings by `date_scraped`.

        With `keep_layout`, adopted legacy postings stay unpartitioned. They may be in any order, so
        partitioning would make every task sort its rows and write one file per day.
        """
        partition_by_day = not keep_layout or all(
            map(is_partitioned, self.snapshot.paths(POSTINGS))
        )
        partition_cols = {POSTINGS: "date_scraped"} if partition_by_day else {}
        observations = {
            name: Observation()
            for name in _TABLES_WITH_IDS
            if isinstance(changes.get(name), DataFrame)
        }
        max_id = F.max("id").alias("id")
        observed_dfs = {
            name: changes[name].observe(obs, max_id)
            for name, obs in observations.items()
        }
        staged = self.snapshot.stage({**changes, **observed_dfs}, **partition_cols)
        return staged | {
            name: FilesWithMaxId(
                staged[name].schema, staged[name].paths, obs.get.get("id") or 0
            )
            for name, obs in observations.items()
        }

    def commit(
        self,
        *,
        append: Changes | None = None,
        replace: Changes | None = None,
        drop: Iterable[str] = (),
    ) -> "Store":
        """Commit all changes atomically. Replacement postings must include the streamed texts."""
        append, replace = append or {}, replace or {}
        staged = self.stage({**append, **replace})
        base = self.numbered() if append.keys() & _TABLES_WITH_IDS else self
        marks = {
            _last_id_key(name): max(
                files.last_id, base.snapshot.marks.get(_last_id_key(name), 0)
            )
            for name, files in staged.items()
            if isinstance(files, FilesWithMaxId)
        }
        committed = self.snapshot.commit(
            append={name: staged[name] for name in append},
            replace={name: staged[name] for name in replace},
            drop=[*drop, STREAMED_TEXTS] if POSTINGS in replace else drop,
            marks=marks,
        )
        return Store(committed)


def _last_id_key(table: str) -> str:
    return f"last_id_of_{table}"


def _cast_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    casts = {
        name: (
            iso_date(df[name])
            if schema[name] == "date"
            else df[name].cast(schema[name])
        )
        for name, dtype in df.dtypes
        if schema.get(name, dtype) != dtype
    }
    return df.withColumns(casts).to(StructType.fromDDL(to_ddl(schema)))
