"""Periodic runs: stretches of words that repeat one period four times or more.

Loops of generated text and copied menus repeat a few words over and over. Two equal pieces
that no neighbouring word extends are a maximal pair, and a maximal pair whose distance is at
most a third of its length is exactly one run. The pairs come from the tree of LCP intervals
over the text's sorted suffixes, visited from its longest common prefixes upwards.
"""

from __future__ import annotations

from bisect import bisect, insort
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.llm.arrays import run_hash, run_sums
from martforge.llm.batches import portions

TIMES = 4
LEAST_WORDS = 6
# A run of six equal words holds the pair of its first and second word, with five words in common.
LEAST_COMMON = LEAST_WORDS - 1

Run = tuple[int, int, int]

_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _sorted_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Start of each suffix in sorted order, by comparing twice as many symbols each time."""
    rank = np.unique(symbols, return_inverse=True)[1].astype(np.int64)
    step = 1
    while rank.max() < len(rank) - 1:
        pairs = rank * (len(rank) + 1)
        pairs[:-step] += rank[step:] + 1
        rank = np.unique(pairs, return_inverse=True)[1]
        step *= 2
    return np.argsort(rank)


def _common_lengths(sums: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Number of words that the suffixes of each pair have in common at their start."""
    room = len(sums) - 1 - np.maximum(left, right)
    length = np.zeros(len(left), dtype=np.int64)
    step = 1 << int(room.max()).bit_length()
    while step:
        fits = np.flatnonzero(length + step <= room)
        start, other = left[fits] + length[fits], right[fits] + length[fits]
        length[fits[run_hash(sums, start, start + step) == run_hash(sums, other, other + step)]] += step
        step //= 2
    return length


class _Intervals:
    """Joins LCP intervals from the bottom up and keeps the runs that their pairs show.

    An interval is a list of the places, in text order, whose suffixes share its common prefix.
    `left` has the class of each place's left word; pairs of one class are not maximal.
    """

    def __init__(self, left: list[int]):
        self.left = left
        self.runs: list[Run] = []

    def join(self, one: list[int], other: list[int], common: int) -> list[int]:
        """Unite two intervals whose suffixes share exactly `common` words across them.

        Only neighbours in text order can be a run: a place between them would show a shorter period.
        """
        if len(one) < len(other):
            one, other = other, one
        for i, place in enumerate(other):
            at = bisect(one, place)
            if at and (i == 0 or other[i - 1] < one[at - 1]):
                self.pair(one[at - 1], place, common)
            if at < len(one) and (i + 1 == len(other) or other[i + 1] > one[at]):
                self.pair(place, one[at], common)
        if other[0] > one[-1]:
            one.extend(other)
        elif len(other) * 16 < len(one):
            for place in other:
                insort(one, place)
        else:
            one.extend(other)
            one.sort()
        return one

    def pair(self, first: int, second: int, common: int) -> None:
        period = second - first
        if period * (TIMES - 1) <= common and self.left[first] != self.left[second]:
            self.runs.append((first, common + period, period))

    def visit(self, places: list[int], common: list[int]) -> None:
        """Go through neighbouring suffixes; `common` has what each shares with the one before."""
        waiting: list[tuple[int, list[int]]] = []
        interval = places[:1]
        for place, length in zip(places[1:], common[1:]):
            while waiting and waiting[-1][0] >= length:
                longer, before = waiting.pop()
                interval = self.join(before, interval, longer)
            waiting.append((length, interval))
            interval = [place]
        while waiting:
            longer, before = waiting.pop()
            interval = self.join(before, interval, longer)


def periodic_runs(words: list[bytes]) -> list[Run]:
    """Start, length and smallest period of each run, by start and period.

    A run has at least six words and four periods, and no neighbouring word continues it.
    """
    if len(words) < LEAST_WORDS:
        return []
    symbols = np.fromiter(map(hash, words), dtype=np.int64, count=len(words)).view(np.uint64)
    sums = run_sums(symbols)
    starts = np.arange(len(words) - LEAST_COMMON + 1)
    windows = np.sort(run_hash(sums, starts, starts + LEAST_COMMON))
    if not (windows[1:] == windows[:-1]).any():
        return []
    order = _sorted_suffixes(symbols)
    common = np.concatenate(([0], _common_lengths(sums, order[:-1], order[1:])))
    intervals = _Intervals([-1, *np.unique(symbols, return_inverse=True)[1][:-1].tolist()])
    close = common >= LEAST_COMMON
    edges = np.flatnonzero(np.diff(close.view(np.int8), prepend=np.int8(0), append=np.int8(0)))
    for start, end in zip(edges[::2] - 1, edges[1::2]):
        intervals.visit(order[start:end].tolist(), common[start:end].tolist())
    return sorted(intervals.runs, key=lambda run: (run[0], run[2]))


def _collapsed(words: list[bytes], runs: list[Run]) -> str:
    """The words that are left when each run keeps only its first period."""
    if runs:
        edges = np.zeros(len(words) + 1, dtype=np.int64)
        for start, length, period in runs:
            edges[start + period] += 1
            edges[start + length] -= 1
        words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
    return b" ".join(words).decode("utf-8", "surrogatepass")


def _collapse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in portions(batches):
        runs, texts = [], []
        for text in batch["text"].to_pylist():
            words = (text or "").encode("utf-8", "surrogatepass").split()  # at a space and the controls 9 to 13
            runs.append(periodic_runs(words))
            texts.append(_collapsed(words, runs[-1]))
        found = pa.array([[dict(zip(("start", "length", "period"), run)) for run in row] for row in runs], pa.list_(_RUN))
        yield pa.RecordBatch.from_arrays([batch["doc_id"], found, pa.array(texts, pa.string())], ["doc_id", "runs", "collapsed_text"])


def collapse_periodic_runs(documents: DataFrame) -> DataFrame:
    """Find the periodic runs of each text and shorten every run to its first period.

    Takes `doc_id, text`; other columns are ignored. Returns for each row `doc_id`, `runs`
    (start, length and period in words, by start and period), `n_runs`, the `start`, `length`,
    `period` and `exponent_milli` (thousandths of length / period, rounded down) of the run that
    repeats its period most often, and `collapsed_text`, the remaining words joined by one space.
    Of runs that repeat equally often, the first one counts, then the one with the shorter period.

    A NULL or blank text has no runs and an empty collapsed text; the run columns are NULL
    without a run. Rows that are there twice give two rows, and an empty table gives none.
    A worker holds one text at a time, with about 300 bytes for each of its words.
    """
    found = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        _collapse, "doc_id bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed_text string"
    )
    # The runs are in order, so a later one has to repeat its period more often to be chosen.
    most = F.aggregate(
        "runs", F.get("runs", F.lit(0)),
        lambda best, run: F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best),
    )
    return found.withColumn("most", most).select(
        "doc_id", "runs", F.size("runs").cast("bigint").alias("n_runs"), "most.start", "most.length", "most.period",
        F.expr("1000 * most.length DIV most.period").alias("exponent_milli"), "collapsed_text",
    )
