"""Karmarkar-Karp multiway differencing: partition items into windows of near-equal load."""

import heapq
from bisect import insort
from collections.abc import Iterable, Sequence
from operator import itemgetter
from typing import NamedTuple


class Segment(NamedTuple):
    """A contiguous slice of an item, usually the whole item."""

    length: int
    item: int
    start: int = 0


# A window's load and segments. A partition is a list of non-empty windows in ascending load order.
WindowLoad = tuple[int, list[Segment]]


def pack_windows(
    lengths: Sequence[int], capacity: int, max_padding: float | None = None
) -> list[list[Segment]]:
    """Pack items into non-empty windows and return their segments. No length may exceed `capacity`.

    Starts from the minimum window count and increases it in doubling steps until the balanced
    partition fits. If more windows would push the padding fraction above `max_padding`, items in
    overfull windows are split instead and the overflow is rebalanced.
    """
    if max(lengths, default=0) > capacity:
        raise ValueError("an item is longer than a window")
    total, step = sum(lengths), 1
    count = -(-total // capacity)
    max_count = (
        len(lengths)
        if max_padding is None
        else int(total / capacity / (1 - max_padding))
    )
    while True:
        windows = balance(lengths, count)
        excess = sum(load - capacity for load, _ in windows if load > capacity)
        if not excess or count >= max_count:
            return _split_to_fit(windows, count, capacity)
        count = min(max_count, count + max(step, -(-excess // capacity)))
        step *= 2


def balance(lengths: Sequence[int], count: int) -> list[WindowLoad]:
    """Partition items into at most `count` windows without splitting any item."""
    return _partition_by_differencing(
        [], (Segment(length, item) for item, length in enumerate(lengths)), count
    )


def _split_to_fit(
    windows: list[WindowLoad], count: int, capacity: int
) -> list[list[Segment]]:
    """Split items to fit. Each pass closes full windows and redistributes only their overflow."""
    closed = []
    while windows and windows[-1][0] > capacity:
        overflow = []
        while windows and windows[-1][0] >= capacity:
            load, segments = windows.pop()
            overflow += _trim_excess(segments, load - capacity)
            closed.append(segments)
        windows = _partition_by_differencing(windows, overflow, count - len(closed))
    return [segments for _, segments in windows] + closed


def _trim_excess(segments: list[Segment], excess: int) -> list[Segment]:
    """Trim `excess` in place, longest first to keep short items whole, and return the overflow."""
    segments.sort()
    overflow = []
    while excess > 0:
        length, item, start = segments.pop()
        if retained_length := max(length - excess, 0):
            segments.append(Segment(retained_length, item, start))
        overflow.append(
            Segment(length - retained_length, item, start + retained_length)
        )
        excess -= length
    return overflow


def _partition_by_differencing(
    initial: list[WindowLoad], segments: Iterable[Segment], count: int
) -> list[WindowLoad]:
    """Add segments to an initial partition. Each segment starts as its own partial partition.

    Repeatedly merges the two partitions with the largest spread (maximum minus minimum load) so
    that their spreads offset each other, until one partition remains.
    """

    def get_spread(partition: list[WindowLoad]) -> int:
        return partition[-1][0] - (partition[0][0] if len(partition) == count else 0)

    partitions = [initial, *([(segment.length, [segment])] for segment in segments)]
    heap = [
        (-get_spread(partition), index, partition)
        for index, partition in enumerate(partitions)
        if partition
    ]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, index, first = heapq.heappop(heap)
        merged = _merge_partitions(first, heap[0][2], count)
        heapq.heapreplace(heap, (-get_spread(merged), index, merged))
    return heap[0][2] if heap else []


def _merge_partitions(
    first: list[WindowLoad], second: list[WindowLoad], count: int
) -> list[WindowLoad]:
    """Merge partitions by pairing windows in opposite load order. Empty windows are implicit."""
    if len(first) < len(second):
        first, second = second, first
    overlap = max(0, len(first) + len(second) - count)
    merged = []
    for (load, segments), (other_load, other_segments) in zip(
        first[:overlap], reversed(second[:overlap])
    ):
        segments += other_segments
        merged.append((load + other_load, segments))
    del first[:overlap]
    for window in merged + second[overlap:]:
        insort(first, window, key=itemgetter(0))
    return first
