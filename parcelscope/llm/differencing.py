"""Karmarkar-Karp multiway differencing for packing one pool of sequences within a task."""

from __future__ import annotations

import heapq
from collections.abc import Sequence

# A context window's token count and the indices of its sequences.
Window = tuple[int, list[int]]


def pack_windows(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Pack sequences into balanced windows, adding windows until none exceeds `capacity`."""
    if max(lengths, default=0) > capacity:
        raise ValueError(
            f"a piece of {max(lengths)} tokens fits no window of {capacity}"
        )
    num_windows, overflow, windows = 0, max(sum(lengths), len(lengths)), []
    while overflow:
        num_windows += -(-overflow // capacity)
        windows = partition_into_windows(lengths, num_windows)
        overflow = sum(max(load - capacity, 0) for load, _ in windows)
    return [indices for _, indices in windows]


def partition_into_windows(lengths: Sequence[int], num_windows: int) -> list[Window]:
    """Partition sequences into at most `num_windows` windows by the largest differencing method.

    Each sequence starts as its own partial partition. The two partitions with the largest
    difference between maximum and minimum window load are merged repeatedly until one remains.
    A partition is stored as a min-heap of its non-empty windows.
    """
    queue = [
        (-length, index, length, [(length, [index])])
        for index, length in enumerate(lengths)
    ]
    heapq.heapify(queue)
    while len(queue) > 1:
        _, partition_id, first_max, first = heapq.heappop(queue)
        _, _, second_max, second = heapq.heappop(queue)
        if len(first) < len(second):
            first, second = second, first
        max_load = max(
            first_max, second_max, _merge_partitions(first, second, num_windows)
        )
        min_load = first[0][0] if len(first) == num_windows else 0
        heapq.heappush(queue, (min_load - max_load, partition_id, max_load, first))
    return queue[0][3] if queue else []


def _merge_partitions(
    target: list[Window], source: list[Window], num_windows: int
) -> int:
    """Merge the largest windows of `source` into the smallest of `target`, in place.

    Returns the maximum load among the merged windows.
    """
    source.sort(reverse=True)
    num_empty = num_windows - len(target)
    merged = source[:num_empty]
    for load, indices in source[num_empty:]:
        target_load, target_indices = heapq.heappop(target)
        target_indices += indices
        merged.append((load + target_load, target_indices))
    for window in merged:
        heapq.heappush(target, window)
    return max(merged)[0]
