"""Quality rules: reject poor documents and those that consist of their host's boilerplate.

Lines are normalised and hashed. A line found in many different documents of one host is
boilerplate; a document with little text besides such lines is depleted and rejected.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.llm.arrays import TextBatch, mix, run_hash, run_sums
from martforge.llm.batches import portions
from martforge.tables import read_table
from martforge.workspace import cut_lineage

_SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
# Lines are compared in lower case with all digits alike.
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[65:91] += 32
_PLAIN[48:58] = 48

_STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_SCHEMA = (
    "row bigint, doc_id bigint, source string, "
    + ", ".join(f"{name} bigint" for name in _STATISTICS)
    + ", page bigint, lines array<struct<line: bigint, words: bigint>>"
)


def _repeated_words(words, hashes: np.ndarray) -> np.ndarray:
    """Per text, the words that lie in a three-word run found at least twice in the text."""
    starts, runs = words.windows(hashes, 3)
    _, group, found = np.unique(mix(runs + words.text[starts].astype(np.uint64)), return_inverse=True, return_counts=True)
    repeated = starts[found[group] > 1]
    covered = np.zeros(len(hashes) + 1, dtype=bool)
    for shift in range(3):
        covered[repeated + shift] = True
    return np.bincount(words.text[covered[:-1]], minlength=len(words.counts))


def _per_text(flags: np.ndarray, batch: TextBatch) -> np.ndarray:
    sums = np.concatenate(([0], np.cumsum(flags)))
    return sums[batch.starts + batch.sizes] - sums[batch.starts]


def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word, symbol and repetition counts of each text, and its distinct normalised lines."""
    for part in portions(batches):
        batch = TextBatch(part["text"].to_pylist())
        words = batch.words()
        hashes = words.hashes()
        plain_sums = run_sums(_PLAIN[batch.data].astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93) + np.uint64(1))
        plain_words = run_sums(run_hash(plain_sums, words.starts, words.ends))

        line_ends = np.flatnonzero(batch.data == 10)
        line_starts = np.concatenate(([0], line_ends[:-1] + 1))
        first = np.searchsorted(words.starts, line_starts)
        last = np.searchsorted(words.starts, line_ends)
        full = last > first
        line_starts, line_ends, first, last = line_starts[full], line_ends[full], first[full], last[full]
        text = words.text[first]
        exact = mix(run_hash(batch.byte_sums(), line_starts, line_ends) + text.astype(np.uint64))
        once = np.zeros(len(exact), dtype=bool)
        once[np.unique(exact, return_index=True)[1]] = True
        dup_lines = np.bincount(text[~once], minlength=len(words.counts))

        # One entry for each distinct line of a text, with the words of all its repeats.
        lines = run_hash(plain_words, first, last)
        order = np.lexsort((lines, text))
        text, lines, sizes = text[order], lines[order], (last - first)[order]
        new = np.flatnonzero(np.diff(text, prepend=-1).astype(bool) | np.concatenate(([True], lines[1:] != lines[:-1]))[: len(lines)])
        sizes = np.add.reduceat(sizes, new) if len(new) else sizes
        text, lines = text[new], lines[new]
        bounds = np.searchsorted(text, np.arange(len(words.counts) + 1))
        # Texts with the same set of lines are one page; the sum of the hashes stands for the set.
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(lines, dtype=np.uint64)))
        pages = sums[bounds[1:]] - sums[bounds[:-1]]

        characters = (batch.data & 0xC0) != 0x80
        in_word = np.zeros(len(batch.data) + 1, dtype=np.int8)
        in_word[words.starts] += 1
        in_word[words.ends] -= 1
        counts = {
            "n_words": words.counts,
            "word_chars": _per_text(characters & np.cumsum(in_word[:-1], dtype=np.int8).astype(bool), batch),
            "n_symbols": _per_text(_SYMBOLS[batch.data], batch),
            "n_dup_lines": dup_lines,
            "n_repeat_words": _repeated_words(words, hashes),
        }
        entries = pa.StructArray.from_arrays(
            [pa.array(lines.view(np.int64)), pa.array(sizes.astype(np.int64))], names=["line", "words"]
        )
        yield pa.RecordBatch.from_arrays(
            [
                part["row"],
                part["doc_id"],
                part["source"],
                *[pa.array(counts[name].astype(np.int64)) for name in _STATISTICS],
                pa.array(pages.view(np.int64)),
                pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), entries),
            ],
            names=["row", "doc_id", "source", *_STATISTICS, "page", "lines"],
        )


def judge_documents(
    documents: DataFrame,
    min_words: int = 50,
    max_repeated_percent: int = 50,
    line_documents: int = 20,
    line_share: float = 0.1,
    min_left_share: float = 0.2,
) -> DataFrame:
    """Judge every document by its own counts and by the boilerplate of its host.

    Takes `doc_id, text, source`; other columns are ignored. A document fails its own
    counts with fewer than `min_words` words, or with more than `max_repeated_percent` of
    its words in repeated three-word runs. A line is boilerplate when at least
    `line_documents` different documents of the host (`source`) hold it, and more than
    `line_share` of the host's different documents. Documents with the same set of lines count
    once in both, so copies of a page don't make its own text boilerplate. A document with less than
    `min_left_share` of its words outside boilerplate is depleted.

    Returns one row for each input row: `doc_id`, the counts, `base_failed`,
    `boilerplate_words` and `kept`. A NULL text has no words and fails. Documents with a
    NULL source form one host. Repeated rows are judged each for itself.
    """
    measured = documents.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("bigint").alias("doc_id"), "source", "text"
    ).mapInArrow(measure, _SCHEMA)
    measured = cut_lineage(measured)
    host = F.coalesce("source", F.lit("")).alias("host")
    found = measured.select("row", host, "page", F.inline("lines"))
    hosts = measured.select(host, "page").distinct().groupBy("host").agg(F.count(F.lit(1)).alias("host_documents"))
    boilerplate = (
        found.select("host", "line", "page")
        .distinct()
        .groupBy("host", "line")
        .agg(F.count(F.lit(1)).alias("n_documents"))
        .where(F.col("n_documents") >= line_documents)
        .join(hosts, "host")
        .where(F.col("n_documents") > line_share * F.col("host_documents"))
        .select("host", "line")
    )
    removed = found.join(boilerplate, ["host", "line"]).groupBy("row").agg(F.sum("words").alias("boilerplate_words"))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words"))
    left = F.col("n_words") - F.col("boilerplate_words")
    return (
        measured.drop("page", "lines", "source")
        .join(removed, "row", "left")
        .fillna(0, ["boilerplate_words"])
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (left >= min_left_share * F.col("n_words")))
        .select("doc_id", *_STATISTICS, "base_failed", "kept", "boilerplate_words")
    )


def judge_documents_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return judge_documents(read_table(spark, root, "documents"))
