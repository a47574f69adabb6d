"""Atomic commits across a set of Parquet tables.

Spark writes each change to new directories. A small versioned manifest, written last, lists the
directories that make up each table. A job that fails before that point has no visible effect,
readers never see a partial commit, and data is never overwritten or deleted.
"""

import json
import logging
import posixpath
import uuid
from collections.abc import Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from jobsieve.sources.files import WITHOUT_SUCCESS_FILE, HadoopPath
from jobsieve.sources.schemas import to_ddl

_PART = "version"
_PARALLEL_WRITES = 8

_log = logging.getLogger(__name__)


class ConcurrentChange(RuntimeError):
    """Another job made a conflicting commit. This job is safe to retry."""


@dataclass(frozen=True)
class ParquetFiles:
    """Parquet files or directories that share a schema."""

    schema: str
    paths: tuple[str, ...] = ()

    def read(self, spark: SparkSession) -> DataFrame:
        paths_by_base = {} if self.paths else {None: []}
        for path in self.paths:
            base = posixpath.dirname(path) if is_partitioned(path) else None
            paths_by_base.setdefault(base, []).append(path)
        schema = StructType.fromDDL(self.schema)
        dfs = (
            spark.read.schema(schema)
            .options(**{"basePath": base} if base else {})
            .parquet(*paths)
            for base, paths in paths_by_base.items()
        )
        return reduce(
            lambda left, right: left.union(right), (df[schema.names] for df in dfs)
        )


Changes = Mapping[str, DataFrame | ParquetFiles]


@dataclass(frozen=True)
class Snapshot:
    """The tables under `root` at a specific version, isolated from later commits."""

    spark: SparkSession
    root: str
    version: int = 0
    tables: Mapping[str, tuple[ParquetFiles, ...]] = field(default_factory=dict)
    # High-water marks committed with the tables, such as each stream's last micro-batch ID.
    marks: Mapping[str, int] = field(default_factory=dict)

    @classmethod
    def latest(cls, spark: SparkSession, root: str) -> "Snapshot":
        root = str(HadoopPath(spark, root))
        if not (
            manifest_path := HadoopPath(spark, f"{root}/_manifests/*.json").last_match()
        ):
            return cls(spark, root)
        manifest = json.loads(HadoopPath(spark, manifest_path).read_text())
        tables = {
            name: tuple(
                ParquetFiles(
                    schema,
                    tuple(_replace_prefix(path, "./", f"{root}/") for path in paths),
                )
                for schema, paths in layout.items()
            )
            for name, layout in manifest["tables"].items()
        }
        return cls(spark, root, manifest["version"], tables, manifest["batches"])

    def paths(self, name: str) -> list[str]:
        return [path for files in self.tables.get(name, ()) for path in files.paths]

    def read(self, name: str) -> DataFrame:
        if name not in self.tables:
            raise FileNotFoundError(
                f"{self.root} has no table {name!r}: {sorted(self.tables)}"
            )
        dfs = (files.read(self.spark) for files in self.tables[name])
        return reduce(lambda left, right: left.unionByName(right, True), dfs)

    def unused_folders(self) -> list[str]:
        """List unreferenced directories, from older versions, failed jobs or in-progress writes."""
        all_dirs = HadoopPath(self.spark, f"{self.root}/*/{_PART}*").matches()
        # Compare basenames: they are unique, whereas the same full path can take several forms.
        referenced = {
            posixpath.basename(path)
            for name in self.tables
            for path in self.paths(name)
        }
        return sorted(
            path for path in all_dirs if posixpath.basename(path) not in referenced
        )

    def branch(self, root: str) -> "Snapshot":
        """Create a shallow clone of this version in an empty directory. No data is copied."""
        clone = Snapshot(self.spark, str(HadoopPath(self.spark, root)), 1, self.tables)
        if not clone._publish():
            raise FileExistsError(f"{root} holds tables already")
        return clone

    def stage(self, changes: Changes, **partition_cols: str) -> dict[str, ParquetFiles]:
        """Write tables in parallel for a later `commit`, each with an optional partition column."""

        def write_table(name: str, df: DataFrame) -> ParquetFiles:
            dir_prefix = (
                f"{_PART}{'=' if name in partition_cols else '-'}{self.version + 1:06d}"
            )
            path = f"{self.root}/{name}/{dir_prefix}-{uuid.uuid4().hex[:12]}"
            writer = df.write.options(**WITHOUT_SUCCESS_FILE)
            writer.parquet(path, partitionBy=partition_cols.get(name))
            return ParquetFiles(to_ddl(dict(df.dtypes)), (path,))

        with ThreadPoolExecutor(_PARALLEL_WRITES) as pool:
            futures = {
                name: pool.submit(
                    inheritable_thread_target(self.spark)(write_table), name, data
                )
                for name, data in changes.items()
                if not isinstance(data, ParquetFiles)
            }
        return {
            **changes,
            **{name: future.result() for name, future in futures.items()},
        }

    def commit(
        self,
        *,
        append: Changes | None = None,
        replace: Changes | None = None,
        drop: Iterable[str] = (),
        marks: Mapping[str, int] | None = None,
    ) -> "Snapshot":
        """Commit all changes as one new version. Fail if another job modified the same tables."""
        append, replace, drop = append or {}, replace or {}, set(drop)
        staged = self.stage({**append, **replace})
        base = Snapshot.latest(self.spark, self.root)
        tables = {
            name: layout for name, layout in base.tables.items() if name not in drop
        }
        for name, files in staged.items():
            tables[name] = _extend_layout(
                tables.get(name, ()) if name in append else (), files
            )
        merged_marks = {**base.marks, **(marks or {})}
        result = Snapshot(self.spark, self.root, base.version + 1, tables, merged_marks)
        is_stale = any(
            base.tables.get(name) != self.tables.get(name) for name in {*staged, *drop}
        )
        if is_stale or not result._publish():
            raise ConcurrentChange(f"{self.root} has changed since it was read")
        _log.info(
            "%s: version %d changes %s", self.root, result.version, ", ".join(staged)
        )
        return result

    def _publish(self) -> bool:
        """Write the manifest. Paths under the root are relative, so it can be copied or moved."""
        tables = {
            name: {
                files.schema: [
                    _replace_prefix(path, f"{self.root}/", "./") for path in files.paths
                ]
                for files in layout
            }
            for name, layout in self.tables.items()
        }
        manifest = {"version": self.version, "tables": tables, "batches": self.marks}
        path = HadoopPath(
            self.spark, f"{self.root}/_manifests/{self.version:012d}.json"
        )
        return path.create(json.dumps(manifest, indent=1))


def is_partitioned(path: str) -> bool:
    """Check for a Hive-style name, which lets Spark read partitioned directories as one table."""
    return posixpath.basename(path).startswith(f"{_PART}=")


def _extend_layout(
    layout: tuple[ParquetFiles, ...], new_files: ParquetFiles
) -> tuple[ParquetFiles, ...]:
    paths = {files.schema: files.paths for files in layout}
    paths[new_files.schema] = (*paths.get(new_files.schema, ()), *new_files.paths)
    return tuple(ParquetFiles(*entry) for entry in paths.items())


def _replace_prefix(path: str, old: str, new: str) -> str:
    return new + path.removeprefix(old) if path.startswith(old) else path
