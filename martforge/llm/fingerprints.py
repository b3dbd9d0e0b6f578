"""Document fingerprints that tell how much two versions of a text have in common.

A fingerprint is an invertible Bloom lookup table of the text's paragraphs. Subtracting two
tables cancels common paragraphs; peeling recovers the digests of the others. If they are
too many for the tables, both are built again twice as large.
"""

from __future__ import annotations

import base64
import hashlib

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.llm.arrays import TextBatch, mix, run_hash
from martforge.llm.batches import group_count, portions, text_bytes
from martforge.tables import read_table

CELLS = 15
HASHES = 3
RANGE_BYTES = 8 << 20
_CHECK = np.uint64(0xA0761D6478BD642F)


class Paragraphs:
    """Digests of the paragraphs of each text of a batch.

    A paragraph ends at a line feed, and is cut behind each full stop or comma before a space. The n-th
    repeat of a paragraph has a digest of its own, so that repeats don't cancel each other.
    """

    def __init__(self, texts: list[str]):
        batch = TextBatch(texts)
        data = batch.data
        ends = np.flatnonzero((data == 10) | ((data == 32) & np.concatenate(([False], np.isin(data[:-1], (44, 46))))))
        starts = np.concatenate(([0], ends[:-1] + 1))
        starts, ends = starts[ends > starts], ends[ends > starts]
        text = np.searchsorted(batch.starts, starts, "right") - 1
        digests = run_hash(batch.byte_sums(), starts, ends)
        order = np.lexsort((digests, text))
        text, digests = text[order], digests[order]
        new = np.concatenate(([True], (digests[1:] != digests[:-1]) | (text[1:] != text[:-1])))[: len(text)]
        first = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
        self.digests = mix(digests + (np.arange(len(new)) - first).astype(np.uint64))
        self.bounds = np.searchsorted(text, np.arange(len(texts) + 1))
        self.counts = np.diff(self.bounds)

    def of(self, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Digests of the chosen texts, with the place of each one's text in the choice."""
        sizes = self.counts[texts]
        ends = np.cumsum(sizes)
        at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.bounds[texts] - ends + sizes, sizes)
        return self.digests[at], np.repeat(np.arange(len(texts)), sizes)


class Sketches:
    """One lookup table for each text: counts, digest sums and check sums of its cells."""

    def __init__(self, n_texts: int, n_cells: int):
        self.n_cells = n_cells
        self.counts = np.zeros(n_texts * n_cells, dtype=np.int64)
        self.digests = np.zeros(n_texts * n_cells, dtype=np.uint64)
        self.checks = np.zeros(n_texts * n_cells, dtype=np.uint64)

    def add(self, digests: np.ndarray, texts: np.ndarray, signs: np.ndarray | int = 1) -> None:
        """Add digests to three cells of their texts' tables, or take those with sign -1 out."""
        signs = np.broadcast_to(np.asarray(signs, dtype=np.int64), len(digests))
        factor = signs.astype(np.uint64)  # -1 becomes 2**64 - 1, its equal modulo 2**64
        third = self.n_cells // HASHES
        for number in range(HASHES):
            cell = mix(digests + np.uint64(number + 1)) % np.uint64(third)
            at = texts * self.n_cells + number * third + cell.astype(np.int64)
            np.add.at(self.counts, at, signs)
            np.add.at(self.digests, at, digests * factor)
            np.add.at(self.checks, at, mix(digests ^ _CHECK) * factor)

    def texts(self) -> list[str]:
        """Each table as text, from the counts and digest sums of its cells."""
        counts = self.counts.astype("<u4").reshape(-1, self.n_cells)
        digests = self.digests.astype("<u8").reshape(-1, self.n_cells)
        return [base64.b64encode(c.tobytes() + d.tobytes()).decode() for c, d in zip(counts, digests)]

    def peel(self) -> tuple[np.ndarray, np.ndarray]:
        """Recover digests until none is alone in a cell: their number, and whether all came out."""
        n_texts = len(self.counts) // self.n_cells
        found = np.zeros(n_texts, dtype=np.int64)
        at = np.flatnonzero(np.abs(self.counts) == 1)
        while len(at):
            signs = self.counts[at]
            digests = self.digests[at] * signs.astype(np.uint64)
            pure = (np.abs(signs) == 1) & (self.checks[at] == mix(digests ^ _CHECK) * signs.astype(np.uint64))
            digests, signs, texts = digests[pure], signs[pure], at[pure] // self.n_cells
            _, once = np.unique(mix(digests) + texts.astype(np.uint64), return_index=True)
            digests, signs, texts = digests[once], signs[once], texts[once]
            if not len(digests):
                break
            self.add(digests, texts, -signs)
            np.add.at(found, texts, 1)
            open_ = np.unique(texts)
            at = (open_[:, None] * self.n_cells + np.arange(self.n_cells)).ravel()
            at = at[np.abs(self.counts[at]) == 1]
        rest = (self.counts != 0) | (self.digests != 0)
        return found, ~rest.reshape(n_texts, self.n_cells).any(axis=1)


def differences(left: Paragraphs, right: Paragraphs, pairs: np.ndarray) -> np.ndarray:
    """Number of paragraphs that only one text of each pair `(left, right)` holds."""
    result = np.zeros(len(pairs), dtype=np.int64)
    open_, cells = np.arange(len(pairs)), CELLS
    while len(open_):
        sketches = Sketches(len(open_), cells)
        sketches.add(*left.of(pairs[open_, 0]))
        sketches.add(*right.of(pairs[open_, 1]), -1)
        found, complete = sketches.peel()
        result[open_[complete]] = found[complete]
        open_, cells = open_[~complete], cells * 2
    return result


def likeness(left: Paragraphs, right: Paragraphs, pairs: np.ndarray) -> np.ndarray:
    """Share of common paragraphs in both texts of each pair; two empty texts are alike."""
    total = left.counts[pairs[:, 0]] + right.counts[pairs[:, 1]]
    return 1 - differences(left, right, pairs) / np.maximum(total, 1)


def _with_next(documents: DataFrame) -> DataFrame:
    """Group documents into ranges of ids, each with the document that follows its last one.

    Documents follow each other by descending id. Only the largest id of each range is
    collected, and the number of ranges depends on the size of the texts.
    """
    n_ranges = max(2, group_count(text_bytes(documents), RANGE_BYTES))
    steps = [i / n_ranges for i in range(1, n_ranges)]
    cuts = sorted(set(documents.approxQuantile("doc_id", steps, 0.1 / n_ranges)))
    splits = [float("-inf"), *(cuts or [0.0]), float("inf")]
    ranged = Bucketizer(splits=splits, inputCol="place", outputCol="range").transform(
        documents.withColumn("place", F.col("doc_id").cast("double"))
    )
    heads = [tuple(row) for row in ranged.groupBy("range").agg(F.max("doc_id")).orderBy("range").collect()]
    if not heads:
        return ranged.select("range", F.lit(False).alias("follows"), "doc_id", "text")
    # The largest id of a range follows the smallest one of the range above it.
    following = [(head, above) for (_, head), (above, _) in zip(heads, [*heads[1:], heads[0]])]
    following = documents.sparkSession.createDataFrame(following, "doc_id bigint, above double")
    copies = ranged.join(F.broadcast(following), "doc_id").select(F.col("above").alias("range"), F.lit(True).alias("follows"), "doc_id", "text")
    return ranged.select("range", F.lit(False).alias("follows"), "doc_id", "text").union(copies)


def fingerprint_documents(documents: DataFrame) -> DataFrame:
    """Fingerprint each text, an edited version of it, and compare it with that and the next text.

    Takes `doc_id, text`; other columns are ignored. In the edited version, the last half of
    the characters (rounded down) is replaced by as many from the start of the next document,
    or all it has. The next document has the next smaller id; the last one is followed by the
    first. Returns for each row `doc_id`, `n_chars`, `edited_sha256`, `fingerprint`,
    `edited_fingerprint`, and from 0 to 1 `near_edited` and `near_next`. A NULL text is empty.
    Rows without an id have no place in the order and are left out. Rows with the same id
    follow each other in the order of their texts.
    """
    documents = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))

    def compare(group: pa.Table) -> pa.Table:
        group = group.sort_by([("follows", "ascending"), ("doc_id", "descending"), ("text", "ascending")]).combine_chunks()
        own = len(group) - sum(group["follows"].to_pylist())
        parts = []
        at = 0
        for part in portions(group.slice(0, own).to_batches()):
            after = at + len(part)
            texts = part["text"].to_pylist() + group["text"].slice(after, 1).to_pylist()
            at = after
            halves = [len(text) // 2 for text in texts[:-1]]
            edited = [a[: len(a) - half] + b[:half] for a, b, half in zip(texts, texts[1:], halves)]
            originals, changed = Paragraphs(texts), Paragraphs(edited)
            rows = np.arange(len(edited))
            prints = []
            for paragraphs in (originals, changed):
                sketches = Sketches(len(edited), CELLS)
                sketches.add(*paragraphs.of(rows))
                prints.append(sketches.texts())
            parts.append(
                pa.table(
                    {
                        "doc_id": part["doc_id"],
                        "n_chars": pa.array(map(len, texts[:-1]), pa.int64()),
                        "edited_sha256": [hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest() for text in edited],
                        "fingerprint": prints[0],
                        "edited_fingerprint": prints[1],
                        "near_edited": likeness(originals, changed, np.stack((rows, rows), axis=1)),
                        "near_next": likeness(originals, originals, np.stack((rows, rows + 1), axis=1)),
                    }
                )
            )
        return pa.concat_tables(parts)

    return (
        _with_next(documents.where("doc_id IS NOT NULL"))
        .groupBy("range")
        .applyInArrow(
            compare,
            "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
            "near_edited double, near_next double",
        )
    )


def fingerprint_documents_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return fingerprint_documents(read_table(spark, root, "documents"))
