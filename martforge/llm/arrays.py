"""NumPy views of a batch of texts: word spans and hashes of byte or word runs.

A batch is joined into one UTF-8 buffer, each text followed by a line feed, so that one
vectorised pass serves all its texts and no word crosses two of them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

# Fixed odd multiplier; every value hashed on one worker must agree with every other worker.
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_CHUNK = 1 << 20


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_tables: dict[int, np.ndarray] = {}


def _powers(base: np.uint64, size: int) -> np.ndarray:
    """The first powers of the base; one table of each base is kept, as long as ever needed."""
    table = _tables.get(int(base))
    if table is None or len(table) < size:
        table = np.full(-(-size // _CHUNK) * _CHUNK, base, dtype=np.uint64)
        table[0] = 1
        _tables[int(base)] = np.multiply.accumulate(table, out=table)
    return table[:size]


def run_sums(values: np.ndarray) -> np.ndarray:
    """Prefix sums from which `run_hash` reads the hash of any run of `values`."""
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _powers(_BASE, len(values)), out=sums[1:])
    return sums


def run_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the runs [start, end); equal runs have equal hashes anywhere."""
    return mix((sums[ends] - sums[starts]) * _powers(_BASE_INVERSE, len(sums))[starts])


def runs_of(values: np.ndarray) -> np.ndarray:
    """Bounds of the runs of equal neighbours: n + 1 positions for n runs."""
    if not len(values):
        return np.zeros(1, dtype=np.int64)
    return np.concatenate(([0], np.flatnonzero(values[1:] != values[:-1]) + 1, [len(values)]))


def portions_of(sizes: np.ndarray) -> Iterator[tuple[int, int]]:
    """Bounds of runs of slices that together have about a million values."""
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        end = max(start + 1, int(np.searchsorted(ends, ends[start] - sizes[start] + _CHUNK, "right")))
        yield start, end
        start = end


def slices(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Several slices of an array, one after another."""
    result = np.empty(int(sizes.sum()), dtype=values.dtype)
    done = 0
    for start, end in portions_of(sizes):
        own = sizes[start:end].astype(np.int64)
        ends = np.cumsum(own)
        result[done : done + ends[-1]] = values[np.arange(ends[-1]) + np.repeat(starts[start:end] - ends + own, own)]
        done += ends[-1]
    return result


def slice_hashes(data: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hashes of byte strings that lie one after another in `data`."""
    hashes = np.empty(len(sizes), dtype=np.uint64)
    at = np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))
    for start, end in portions_of(sizes):
        own = at[start : end + 1] - at[start]
        hashes[start:end] = run_hash(byte_sums(data[at[start] : at[end]]), own[:-1], own[1:])
    return hashes


def byte_sums(data: np.ndarray) -> np.ndarray:
    return run_sums(_BYTE_CODES[data])


class TextBatch:
    """The UTF-8 bytes of a batch of texts (NULL counts as empty), with text boundaries."""

    def __init__(self, texts: Sequence[str | None]):
        encoded = [(text or "").encode("utf-8", "surrogatepass") for text in texts]
        self.data = np.frombuffer(b"\n".join([*encoded, b""]), dtype=np.uint8)
        self.sizes = np.fromiter(map(len, encoded), dtype=np.int64, count=len(encoded))
        self.starts = np.concatenate(([0], np.cumsum(self.sizes + 1)))[:-1].astype(np.int64)

    def byte_sums(self) -> np.ndarray:
        return byte_sums(self.data)

    def words(self) -> Words:
        return Words(self)


class Words:
    """Runs of bytes other than space and the controls 9 to 13, in text order."""

    def __init__(self, batch: TextBatch):
        blank = (batch.data == 32) | ((batch.data >= 9) & (batch.data <= 13))
        edge = np.flatnonzero(np.diff(blank.view(np.int8), prepend=np.int8(1), append=np.int8(1)))
        self.starts, self.ends = edge[::2], edge[1::2]
        self.first = np.searchsorted(self.starts, batch.starts)
        self.counts = np.diff(np.append(self.first, len(self.starts)))
        self.text = np.repeat(np.arange(len(self.counts)), self.counts)
        self._batch = batch

    def hashes(self) -> np.ndarray:
        return run_hash(self._batch.byte_sums(), self.starts, self.ends)

    def windows(self, hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Start word and hash of every run of `length` words that lies within one text."""
        last = self.first + self.counts
        starts = np.flatnonzero(np.arange(len(hashes)) + length <= last[self.text]) if len(hashes) else np.empty(0, np.int64)
        return starts, run_hash(run_sums(hashes), starts, starts + length)
