"""Line dedup by log templates: drop lines that differ only in variable fields.

Lines go down a tree of fixed depth: first by their number of words, then by their leading
words, with digits masked. In a leaf, lines that agree in most positions form a template;
the differing positions are its variable fields. A short line is a template by itself. Lines of templates that recur in many
documents are boilerplate and stay only where the template occurs first.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from martforge.llm.arrays import TextBatch, byte_sums, mix, run_hash, run_sums, runs_of, slices
from martforge.llm.sharing import NO_ID, binary, by_block, find, in_blocks, joined, ordered_portions
from martforge.tables import read_table

LEADING = 3
LEAF_LINES = 2000

_LINE = np.dtype([("leaf", "<u8"), ("line", "<u8"), ("first_id", "<i8"), ("documents", "<i4"), ("words", "<i4")])
_LINES = "bucket bigint, block bigint, lines binary, codes binary, holders binary"
_REPLY = np.dtype([("line", "<u8"), ("first_id", "<i8")])
_REPLIES = "block bigint, recurring binary"


class _Lines:
    """Lines with a word: place, hash, leaf and the hashes of their words.

    A line of fewer than `min_words` words has a leaf of its own, and keeps its digits.
    """

    def __init__(self, texts: list[str | None], min_words: int):
        self.batch = TextBatch(texts)
        words = self.batch.words()
        data = self.batch.data
        self.all_ends = np.flatnonzero(data == 10)
        self.all_starts = np.concatenate(([0], self.all_ends[:-1] + 1))
        first = np.searchsorted(words.starts, self.all_starts)
        last = np.searchsorted(words.starts, self.all_ends)
        self.index = np.flatnonzero(last > first)
        self.full = np.bincount(words.text[first[last > first]], minlength=len(texts))
        self.first, self.sizes = first[self.index], (last - first)[self.index]
        long = np.repeat(last - first >= min_words, self.all_ends - self.all_starts + 1)
        masked = np.where((data >= 48) & (data <= 57) & long, 48, data)
        self.words = run_hash(byte_sums(masked), words.starts, words.ends)
        self.text = words.text[self.first]
        self.lines = run_hash(run_sums(self.words), self.first, self.first + self.sizes)
        long = self.sizes >= min_words
        leaves = self.sizes[long].astype(np.uint64)
        for depth in range(LEADING):
            leaves = mix(leaves + self.words[self.first[long] + depth])
        self.leaves = self.lines.copy()
        self.leaves[long] = leaves


def _templates(codes: np.ndarray, weights: np.ndarray, min_same: float) -> np.ndarray:
    """Number of the template of each line; all lines of a leaf have equally many words.

    The most frequent line left starts a template and takes all lines that share at least
    `min_same` of its words. In a crowded leaf it is compared only with lines that can.
    """
    n_words = codes.shape[1]
    if len(codes) == 1:
        return np.zeros(1, dtype=np.int64)
    needed = int(np.argmax(np.arange(n_words + 1) / n_words >= min_same))
    if needed <= LEADING:  # the leading words are the same in the whole leaf
        return np.zeros(len(codes), dtype=np.int64)
    number = np.full(len(codes), -1, dtype=np.int64)
    left = np.argsort(-weights, kind="stable")
    count = 0
    if len(codes) > LEAF_LINES:
        return _crowded_templates(codes, left, needed)
    while len(left):
        same = (codes[left] == codes[left[0]]).sum(axis=1) >= needed
        number[left[same]] = count
        left = left[~same]
        count += 1
    return number


def _crowded_templates(codes: np.ndarray, order: np.ndarray, needed: int) -> np.ndarray:
    """The same templates as by comparing each first line with all lines left.

    The words after the leading ones are cut into one section more than words may differ, so
    two lines of a template have at least one section in common.
    """
    n_words = codes.shape[1]
    sections = []
    for places in np.array_split(np.arange(LEADING, n_words), n_words - needed + 1):
        key = np.zeros(len(codes), dtype=np.uint64)
        for place in places:
            key = mix(key + codes[:, place] + np.uint64(1))
        members = np.argsort(key, kind="stable")
        bounds = runs_of(key[members])
        run = np.empty(len(codes), dtype=np.int64)
        run[members] = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        sections.append((members, bounds, run))
    alone = np.all([np.diff(bounds)[run] == 1 for _, bounds, run in sections], axis=0)
    number = np.where(alone, np.cumsum(alone) - 1, -1)
    count = int(alone.sum())
    for first in order[~alone[order]].tolist():
        if number[first] < 0:
            near = np.concatenate([members[bounds[run[first]] : bounds[run[first] + 1]] for members, bounds, run in sections])
            near = near[number[near] < 0]
            number[near[(codes[near] == codes[first]).sum(axis=1) >= needed]] = count
            count += 1
    return number


def _distinct(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
    """How many different values each group has; groups are numbered from 0."""
    order = np.lexsort((values, groups))
    groups, values = groups[order], values[order]
    new = np.concatenate(([True], (groups[1:] != groups[:-1]) | (values[1:] != values[:-1])))
    return np.bincount(groups[new])


def drop_recurring_lines(
    documents: DataFrame, min_documents: int = 10, min_words: int = 5, min_same: float = 0.7, texts: bool = False
) -> DataFrame:
    """Drop lines whose template recurs in at least `min_documents` documents.

    Takes `doc_id, text`; other columns are ignored. Words are separated by spaces or the
    controls 9 to 13. Lines of fewer than `min_words` words are too short to have variable
    fields and recur only as a whole. A document counts once for a template, however many of its lines it has. The
    lines stay in the document with the smallest id that has one, so no text is lost entirely.
    Returns for each row `doc_id`, `n_lines` (lines with a word), `n_dropped` and `kept_sha256`
    of the remaining text; with `texts` also that text as `kept_text`. A NULL text has no
    lines and becomes empty. Documents without an id come after all others.
    """
    min_words = max(min_words, LEADING)
    blocks, n_buckets = in_blocks(documents)

    def send_lines(key: tuple, block: pa.Table) -> pa.Table:
        """Send each different line of the block once, with its first document and their number.

        Which documents hold it is told for the first `min_documents` of them. A line with more
        makes its template recur anyway.
        """
        rows, codes, holders = [np.empty(0, _LINE)], [np.empty(0, np.uint32)], [np.empty(0, np.uint32)]
        n_before = 0
        for ids, part in ordered_portions(block):
            lines = _Lines(part, min_words)
            _, once = np.unique(mix(lines.lines + lines.text.astype(np.uint64)), return_index=True)
            once.sort()
            once = once[np.argsort(lines.lines[once], kind="stable")]
            bounds = runs_of(lines.lines[once])
            first, counts = bounds[:-1], np.diff(bounds)
            pick = once[first]
            holders.append(slices((lines.text[once] + n_before).astype(np.uint32), first, np.minimum(counts, min_documents)))
            n_before += len(ids)
            found = np.empty(len(pick), dtype=_LINE)
            found["leaf"], found["line"], found["first_id"] = lines.leaves[pick], lines.lines[pick], ids[lines.text[pick]]
            found["documents"], found["words"] = counts, lines.sizes[pick]
            rows.append(found)
            codes.append(slices((lines.words >> np.uint64(32)).astype(np.uint32), lines.first[pick], lines.sizes[pick]))
        rows, codes, holders = np.concatenate(rows), np.concatenate(codes), np.concatenate(holders)
        begins = np.cumsum(rows["words"], dtype=np.int64) - rows["words"]
        told = np.minimum(rows["documents"], min_documents)
        told_from = np.cumsum(told, dtype=np.int64) - told
        bucket = (rows["leaf"] % np.uint64(n_buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        bounds = runs_of(bucket[order])
        cuts = [order[start:end] for start, end in zip(bounds, bounds[1:])]
        return pa.table(
            {
                "bucket": pa.array([int(bucket[cut[0]]) for cut in cuts], pa.int64()),
                "block": pa.array([key[0].as_py()] * len(cuts), pa.int64()),
                "lines": binary(*[rows[cut] for cut in cuts]),
                "codes": binary(*[slices(codes, begins[cut], rows["words"][cut]) for cut in cuts]),
                "holders": binary(*[slices(holders, told_from[cut], told[cut]) for cut in cuts]),
            }
        )

    def grow_trees(bucket: pa.Table) -> pa.Table:
        """Parse the leaves that enough documents reach; answer with lines of recurring templates."""
        cells = bucket["lines"].to_pylist()
        rows, codes = joined(bucket["lines"], _LINE), joined(bucket["codes"], "<u4")
        begins = np.cumsum(rows["words"], dtype=np.int64) - rows["words"]
        told = np.minimum(rows["documents"], min_documents)
        told_from = np.cumsum(told, dtype=np.int64) - told
        # Blocks number their documents each for itself.
        blocks_ = np.repeat(np.arange(len(cells), dtype=np.uint64), [len(cell) // 4 for cell in bucket["holders"].to_pylist()])
        holders = (blocks_ << np.uint64(32)) | joined(bucket["holders"], "<u4")
        order = np.lexsort((rows["line"], rows["leaf"]))
        rows, begins, told = rows[order], begins[order], told[order]
        holders = slices(holders, told_from[order], told)
        told_to = np.concatenate(([0], np.cumsum(told, dtype=np.int64)))
        bounds = runs_of(rows["leaf"])
        enough = np.add.reduceat(rows["documents"], bounds[:-1]) >= min_documents if len(rows) else []
        found = [np.empty(0, _REPLY)]
        for start, end in zip(bounds[:-1][enough], bounds[1:][enough]):
            copies = runs_of(rows["line"][start:end])
            same = copies[:-1]
            leaf = rows[start:end][same]
            documents_ = np.add.reduceat(rows["documents"][start:end], same)
            first_id = np.minimum.reduceat(rows["first_id"][start:end], same)
            words = codes[begins[start:end][same][:, None] + np.arange(leaf["words"][0])]
            number = _templates(words, documents_, min_same)
            if np.bincount(number, weights=documents_).max() < min_documents:
                continue
            template = np.repeat(np.repeat(number, np.diff(copies)), told[start:end])
            recurring = _distinct(template, holders[told_to[start] : told_to[end]]) >= min_documents
            earliest = np.full(len(recurring), NO_ID)
            np.minimum.at(earliest, number, first_id)
            hits = recurring[number]
            reply = np.empty(hits.sum(), dtype=_REPLY)
            reply["line"], reply["first_id"] = leaf["line"][hits], earliest[number[hits]]
            found.append(reply)
        found = np.concatenate(found)
        found = found[np.argsort(found["line"])]
        replies = []
        for cell in cells:
            at = find(found["line"], np.frombuffer(cell, _LINE)["line"])
            replies.append(found[at[at >= 0]])
        return pa.table({"block": bucket["block"], "recurring": binary(*replies)})

    def drop(block: pa.Table, replies: pa.Table) -> pa.Table:
        known = joined(replies["recurring"], _REPLY)
        known = known[np.unique(known["line"], return_index=True)[1]]
        parts = []
        for ids, part in ordered_portions(block):
            lines = _Lines(part, min_words)
            batch = lines.batch
            at = find(known["line"], lines.lines)
            hit = at >= 0
            hit[hit] = known["first_id"][at[hit]] < ids[lines.text[hit]]
            dropped = np.zeros(len(lines.all_starts), dtype=bool)
            dropped[lines.index[hit]] = True
            keep = np.repeat(~dropped, lines.all_ends - lines.all_starts + 1)
            # Each line goes with its line feed, and the last one left loses its own.
            ends = batch.starts + batch.sizes
            kept = [batch.data[a : b + 1][keep[a : b + 1]].tobytes() for a, b in zip(batch.starts, ends)]
            kept = [rest[:-1] for rest in kept]
            columns = {
                "doc_id": pa.array(ids, pa.int64(), mask=ids == NO_ID),
                "n_lines": pa.array(lines.full, pa.int64()),
                "n_dropped": pa.array(np.bincount(lines.text[hit], minlength=len(ids)), pa.int64()),
                "kept_sha256": pa.array([hashlib.sha256(rest).hexdigest() for rest in kept], pa.string()),
            }
            if texts:
                columns["kept_text"] = pa.array([rest.decode("utf-8", "ignore") for rest in kept], pa.string())
            parts.append(pa.table(columns))
        return pa.concat_tables(parts)

    schema = "doc_id bigint, n_lines bigint, n_dropped bigint, kept_sha256 string" + ", kept_text string" * texts
    sent = blocks.groupBy("block").applyInArrow(send_lines, _LINES)
    return by_block(blocks, sent.groupBy("bucket").applyInArrow(grow_trees, _REPLIES), drop, schema)


def drop_recurring_lines_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return drop_recurring_lines(read_table(spark, root, "documents"))
