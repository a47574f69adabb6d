"""Run a streaming query that commits each micro-batch to a directory of tables."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from jobsieve.operators.joins import semi_join
from jobsieve.operators.updates import REVISION, get_latest_rows
from jobsieve.session import setting
from jobsieve.sources.scratch import scratch_scope
from jobsieve.sources.snapshots import Snapshot

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table that is upserted by key.

    Each batch writes only the keys it changed, and readers select the latest rows per key.
    After `max_folders` batches, the changes are compacted into a single directory.
    """

    name: str
    key: Sequence[str]
    max_folders: int = 32

    def read(self, snapshot: Snapshot) -> DataFrame:
        revisions_df = snapshot.read(self.name)
        if len(snapshot.paths(self.name)) == 1:
            return revisions_df.drop(REVISION)
        return get_latest_rows(revisions_df, self.key)

    def with_current(self, snapshot: Snapshot, df: DataFrame) -> DataFrame:
        """Union `df`, which must be materialized, with the table's current rows for the same keys."""
        if self.name not in snapshot.tables:
            return df
        revisions_df = semi_join(snapshot.read(self.name), df.select(*self.key))
        return df.unionByName(
            get_latest_rows(revisions_df, self.key), allowMissingColumns=True
        )


@dataclass(frozen=True)
class MicroBatch:
    """The `rows` of a micro-batch and the target `snapshot` to apply them to."""

    rows: DataFrame
    snapshot: Snapshot
    stream: str
    number: int

    def upsert(self, *changes: tuple[UpsertTable, DataFrame]) -> None:
        """Replace all rows for the keys in `changes` and mark the batch as committed."""
        appends, replacements = {}, {}
        for table, updates_df in changes:
            updates_df = updates_df.withColumn(
                REVISION, F.lit(self.number).cast("long")
            )
            if len(self.snapshot.paths(table.name)) < table.max_folders:
                appends[table.name] = updates_df
            else:
                compacted_df = get_latest_rows(
                    self.snapshot.read(table.name).unionByName(updates_df), table.key
                )
                replacements[table.name] = compacted_df.withColumn(
                    REVISION, F.lit(self.number).cast("long")
                )
        self.snapshot.commit(
            append=appends, replace=replacements, marks={self.stream: self.number}
        )


def start(
    stream_df: DataFrame,
    name: str,
    root: str,
    process_batch: Callable[[MicroBatch], None],
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Apply each micro-batch to the tables at `root`, skipping an already committed batch.

    With a trigger `interval` such as '1 minute', the query runs until stopped; otherwise it
    processes all available data and terminates. The checkpoint is stored in `root`, alongside the
    tables it tracks. State never expires, so it is stored in RocksDB unless the session configures
    another state store provider.
    """

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        snapshot = Snapshot.latest(batch_df.sparkSession, root)
        last_committed_id = snapshot.marks.get(name, -1)
        if batch_id < last_committed_id:
            raise RuntimeError(
                f"the checkpoint of {name} is older than the tables in {root}"
            )
        if batch_id == last_committed_id:
            # Spark saves the state of a replayed batch only if all its rows are computed.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope():
            process_batch(MicroBatch(batch_df, snapshot, name, batch_id))

    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(handle_batch)
        .option("checkpointLocation", f"{root}/_checkpoints/{name}")
        .trigger(
            **({"processingTime": interval} if interval else {"availableNow": True})
        )
    )
    spark = stream_df.sparkSession
    with setting(
        spark,
        _STATE_STORE_PROVIDER_KEY,
        spark.conf.get(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER),
    ):
        return writer.start()
