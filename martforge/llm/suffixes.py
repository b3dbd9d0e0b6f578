"""Suffix sorting in bounded memory, with a difference cover to settle long ties.

Only suffixes at cover positions are ranked by a long prefix. All suffixes are then sorted
one bucket of leading bytes at a time, by no more bytes than the cover's period. Suffixes
that tie so far reach cover positions by one common shift, where the ranks settle the order.
"""

from __future__ import annotations

import numpy as np

from martforge.llm.covers import BYTE_COVER

BUCKET_SUFFIXES = 1 << 18


def _prefixes(data: np.ndarray, positions: np.ndarray, length: int) -> np.ndarray:
    """The `length` bytes from each position as one sortable value."""
    rows = np.lib.stride_tricks.sliding_window_view(data, length)[positions]
    return np.ascontiguousarray(rows).view(f"S{length}").ravel()


def _same_prefix(data: np.ndarray, left: np.ndarray, right: np.ndarray, length: int) -> np.ndarray:
    windows = np.lib.stride_tricks.sliding_window_view(data, length)
    same = np.empty(len(left), dtype=bool)
    for at in range(0, len(left), BUCKET_SUFFIXES):
        part = slice(at, at + BUCKET_SUFFIXES)
        same[part] = (windows[left[part]] == windows[right[part]]).all(axis=1)
    return same


def _cover_ranks(data: np.ndarray, positions: np.ndarray, depth: int) -> np.ndarray:
    """Ranks by `depth` bytes of the cover positions that ties of `positions` can reach."""
    reach = np.zeros(len(data) + 1, dtype=np.int32)
    np.add.at(reach, positions, 1)
    np.add.at(reach, positions + BYTE_COVER.period, -1)
    samples = np.flatnonzero((np.cumsum(reach[:-1]) > 0) & BYTE_COVER.holds(np.arange(len(data))))
    ranks = np.zeros(len(data), dtype=np.int32)
    first = _prefixes(data, samples, 8).astype("S8").view(">u8").astype(np.uint64)
    order = np.argsort(first)
    samples, first = samples[order], first[order]
    # One bucket of equal leading bytes after another, so long prefixes are held for few samples.
    bounds = np.concatenate(([0], np.flatnonzero(first[1:] != first[:-1]) + 1, [len(first)]))
    start, used = 0, 0
    while start < len(samples):
        end = bounds[max(np.searchsorted(bounds, start + BUCKET_SUFFIXES, "right") - 1, np.searchsorted(bounds, start, "right"))]
        _, rank = np.unique(_prefixes(data, samples[start:end], depth), return_inverse=True)
        ranks[samples[start:end]] = rank + used
        used += int(rank.max()) + 1
        start = end
    return ranks


def _settle_ties(suffixes: np.ndarray, group: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Order suffixes within their groups by comparing them with a pivot through the cover."""
    period = BYTE_COVER.period
    place = np.arange(len(suffixes))
    result = suffixes.copy()
    while len(suffixes):
        bounds = np.concatenate(([0], np.flatnonzero(group[1:] != group[:-1]) + 1, [len(group)]))
        sizes = np.diff(bounds)
        pivot = np.repeat(suffixes[bounds[:-1] + sizes // 2], sizes)
        shift = BYTE_COVER.shift[suffixes % period, pivot % period]
        side = np.sign(ranks[suffixes + shift] - ranks[pivot + shift])
        order = np.lexsort((side, group))
        suffixes, side, group = suffixes[order], side[order], group[order]
        result[place] = suffixes
        part = group * 3 + side + 1
        alone = np.ones(len(part), dtype=bool)
        alone[1:] &= part[1:] != part[:-1]
        alone[:-1] &= part[1:] != part[:-1]
        open_ = ~alone & (side != 0)
        suffixes, place = suffixes[open_], place[open_]
        group = np.unique(part[open_], return_inverse=True)[1]
    return result


def suffix_array(data: np.ndarray, positions: np.ndarray, depth: int) -> np.ndarray:
    """Sort the suffixes at `positions` by at least their first `depth` bytes.

    `data` must go on for `depth` + 2 periods behind the last position. Suffixes that agree
    in `depth` bytes come next to each other, in any order.
    """
    ranks = _cover_ranks(data, positions, depth)
    leading = _prefixes(data, positions, 8).view(">u8").astype(np.uint64)
    order = np.argsort(leading)
    positions, leading = positions[order], leading[order]
    bounds = np.concatenate(([0], np.flatnonzero(leading[1:] != leading[:-1]) + 1, [len(leading)]))
    result = np.empty_like(positions)
    start = 0
    while start < len(positions):
        end = bounds[max(np.searchsorted(bounds, start + BUCKET_SUFFIXES, "right") - 1, np.searchsorted(bounds, start, "right"))]
        bucket = positions[start:end]
        prefix, group = np.unique(_prefixes(data, bucket, BYTE_COVER.period), return_inverse=True)
        order = np.argsort(group, kind="stable")
        result[start:end] = _settle_ties(bucket[order], group[order], ranks)
        start = end
    return result


def repeats_of_earlier(data: np.ndarray, positions: np.ndarray, depth: int) -> np.ndarray:
    """Whether the `depth` bytes from each ascending position also start at an earlier one."""
    if not len(positions):
        return np.zeros(0, dtype=bool)
    data = np.concatenate((data, np.zeros(depth + 2 * BYTE_COVER.period, dtype=np.uint8)))
    order = suffix_array(data, positions, depth)
    new = np.concatenate(([True], ~_same_prefix(data, order[:-1], order[1:], depth)))
    first = np.minimum.reduceat(order, np.flatnonzero(new))
    repeated = order > first[np.cumsum(new) - 1]
    return repeated[np.argsort(order)]
