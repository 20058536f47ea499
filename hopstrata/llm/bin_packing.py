"""Compute a bin-packing plan from a histogram of item lengths.

Items of equal length are interchangeable, so a plan is a list of patterns, each with a bin count.
Plan size and running time depend on the bin capacity rather than on the item counts.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from operator import attrgetter
from typing import NamedTuple

import numpy as np


class BinGroup(NamedTuple):
    """``count`` identical bins with ``items`` as (length, quantity) and free capacity ``room``."""

    items: tuple[tuple[int, int], ...]
    count: int
    room: int


def plan_bins(counts: Mapping[int, int], capacity: int) -> list[BinGroup]:
    """Fix bins known to be in an optimal packing, then pack the rest with best-fit decreasing."""
    fixed, remaining = fix_dominant_bins(counts, capacity)
    return fixed + best_fit_decreasing(remaining, capacity)


def fix_dominant_bins(
    counts: Mapping[int, int], capacity: int
) -> tuple[list[BinGroup], dict[int, int]]:
    """Apply the Martello-Toth (1990) reduction and return the fixed bins and remaining items.

    Set A dominates set B if B can be partitioned into subsets that each fit in place of one item
    of A. A set that dominates every alternative for one of its items can be fixed as a bin. It
    stays dominant as other items are removed, so the bin is repeated until its items run out.
    """
    remaining = np.zeros(capacity + 1, np.int64)
    remaining[list(counts)] = list(counts.values())
    fixed, prev_num_fixed = [], None
    while len(fixed) != prev_num_fixed:
        prev_num_fixed = len(fixed)
        for length in np.flatnonzero(remaining)[::-1].tolist():
            while (
                remaining[length]
                and (completion := _find_dominant_items(length, remaining, capacity))
                is not None
            ):
                items = Counter([length, *completion])
                num_bins = min(
                    int(remaining[item]) // per_bin for item, per_bin in items.items()
                )
                remaining[list(items)] -= [
                    per_bin * num_bins for per_bin in items.values()
                ]
                fixed.append(
                    BinGroup(
                        tuple(items.items()),
                        num_bins,
                        capacity - length - sum(completion),
                    )
                )
    return fixed, {
        length: int(remaining[length]) for length in np.flatnonzero(remaining).tolist()
    }


def best_fit_decreasing(counts: Mapping[int, int], capacity: int) -> list[BinGroup]:
    """Pack items, longest first, into the fullest bin that fits, filling identical bins in bulk."""
    by_room, groups = attrgetter("room"), []
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            index = bisect_left(groups, length, key=by_room)
            bins = (
                groups.pop(index)
                if index < len(groups)
                else BinGroup((), remaining, capacity)
            )
            per_bin = min(bins.room // length, remaining)
            num_bins = min(bins.count, remaining // per_bin)
            if bins.items and num_bins < bins.count:
                groups.insert(index, bins._replace(count=bins.count - num_bins))
            updated = BinGroup(
                (*bins.items, (length, per_bin)), num_bins, bins.room - per_bin * length
            )
            insort(groups, updated, key=by_room)
            remaining -= per_bin * num_bins
    return groups


def _find_dominant_items(
    length: int, counts: np.ndarray, capacity: int
) -> list[int] | None:
    """Return up to two items that form a provably dominant set with ``length``, or None."""
    room = capacity - length
    lengths = np.arange(room + 1)
    # The checks below need at most three items of each length.
    items = np.repeat(lengths, np.minimum(counts[: room + 1] - (lengths == length), 3))
    if not len(items):
        return []
    longest = int(items[-1])
    max_items = np.searchsorted(np.cumsum(items[:3]), room, "right")
    if longest == room or max_items == 1:
        return [longest]
    if max_items > 2:
        return None

    num_compatible = np.searchsorted(items, room - items, "right")
    best_pair_indices = np.minimum(num_compatible, np.arange(len(items))) - 1
    if longest >= (items + items[best_pair_indices])[best_pair_indices >= 0].max():
        return [longest]
    if best_pair_indices[-1] < 0:
        return None
    second = int(items[best_pair_indices[-1]])
    alternative = items[items > second][:2]
    return (
        [longest, second] if len(alternative) < 2 or alternative.sum() > room else None
    )
