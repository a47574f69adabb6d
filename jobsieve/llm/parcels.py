"""Route millions of small items between numbered groups of rows, using few shuffle rows.

Each group batches items with the same next hop into one row, a message. Direct all-to-all messaging
would be quadratic in the number of groups, so messages are rebatched over several hops, each
routing on one more digit of the destination column `to`. Two hops are enough unless the number of
groups exceeds the square of the fan-out.
"""

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from jobsieve.llm.batches import find_run_bounds

MESSAGE_SCHEMA = "group int, parcel binary"


class MessageRouter:
    """Routes Arrow tables of items. Each group sends at most `fan_out` messages per hop."""

    def __init__(self, n_groups: int, n_tasks: int, fan_out: int) -> None:
        if fan_out < 2:
            raise ValueError("fan_out must be at least 2")
        n_hops = next(n_hops for n_hops in count(2) if fan_out**n_hops >= n_groups)
        self._base = next(base for base in count(1) if base**n_hops >= n_groups)
        self._strides = [self._base**hop for hop in reversed(range(n_hops))]
        self._n_tasks = n_tasks

    def grouped(self, df: DataFrame) -> GroupedData:
        """Group rows by `group`, distributing the groups evenly across partitions."""
        return df.repartitionById(self._n_tasks, "group").groupBy("group")

    def deliver(self, messages: DataFrame) -> GroupedData:
        """Forward the output of `send` through the remaining hops and group it by destination."""

        def forward(messages: DataFrame, hop: int) -> DataFrame:
            return self.grouped(messages).applyInArrow(
                lambda received: self.send(
                    deserialize_messages(received), get_group_id(received), hop
                ),
                MESSAGE_SCHEMA,
            )

        for hop in range(1, len(self._strides)):
            messages = forward(messages, hop)
        return self.grouped(messages)

    def send(self, items: pa.Table, sender: int, hop: int = 0) -> pa.Table:
        """Serialize one group's items into `MESSAGE_SCHEMA` rows. Runs inside a task."""
        stride = self._strides[hop]
        routes = items["to"].to_numpy() // stride
        order = np.argsort((routes % self._base).astype(np.uint16), kind="stable")
        items, routes = items.take(order), routes[order]
        run_bounds = find_run_bounds(routes)
        next_groups = pa.array(
            routes[run_bounds[:-1]] * stride + sender % stride, pa.int32()
        )
        payloads = [
            _serialize_items(items[start:stop])
            for start, stop in zip(run_bounds, run_bounds[1:])
        ]
        return pa.table(
            {"group": next_groups, "parcel": pa.array(payloads, pa.binary())}
        )


def get_group_id(rows: pa.Table) -> int:
    return rows["group"][0].as_py()


def deserialize_messages(
    messages: pa.Table, schema: pa.Schema | None = None
) -> pa.Table:
    """Deserialize messages into one table of items. Pass `schema` if there may be no items."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    readers = (
        pa.ipc.open_stream(payload.as_buffer(), options=options)
        for payload in messages["parcel"]
    )
    batches = [
        _transpose_bytes(batch, -1, len(batch))
        for reader in readers
        for batch in reader
    ]
    return (
        pa.Table.from_batches(batches) if batches else schema.empty_table()
    ).combine_chunks()


def _serialize_items(items: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, items.schema, options=options) as writer:
        for batch in items.to_batches():
            writer.write_batch(_transpose_bytes(batch, len(batch), -1))
    return sink.getvalue().to_pybytes()


def _transpose_bytes(batch: pa.RecordBatch, *shape: int) -> pa.RecordBatch:
    """Transpose the bytes of integer columns. Grouping bytes by significance aids compression."""

    def transpose_column(column: pa.Array) -> pa.Array:
        values = column.to_numpy()
        return pa.array(
            values.view(np.uint8).reshape(shape).T.ravel().view(values.dtype)
        )

    columns = [
        transpose_column(col) if pa.types.is_integer(col.type) else col for col in batch
    ]
    return pa.record_batch(columns, schema=batch.schema)
