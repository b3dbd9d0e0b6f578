"""Substring dedup on words: remove passages that an earlier document already holds.

Windows of 13 words are too many to compare them all between documents. So each document
first hashes seven-word anchors, only where the word position modulo 7 lies in a difference
cover. Two equal windows always have an equal anchor at the same place inside them. Windows
around shared anchors are then extended to their 13 words and compared as a whole.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from martforge.llm.arrays import TextBatch, Words, runs_of
from martforge.llm.covers import WORD_COVER
from martforge.llm.sharing import (
    NO_ID,
    VALUES,
    address,
    binary,
    by_block,
    find,
    in_blocks,
    joined,
    ordered_portions,
    received_values,
    send_values,
    shared_values,
)
from martforge.tables import read_table

WINDOW = 13
ANCHOR = WINDOW - WORD_COVER.period + 1
_WINDOWS = "bucket bigint, block bigint, hashes binary, first_ids binary"


def _anchors(words: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts, anchors = words.windows(hashes, ANCHOR)
    chosen = WORD_COVER.holds(starts - words.first[words.text[starts]])
    return starts[chosen], anchors[chosen]


def _windows_around(words: Words, hashes: np.ndarray, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Windows that hold one of the anchors within their first period of positions."""
    starts, windows = words.windows(hashes, WINDOW)
    seen = np.zeros(len(hashes) + WINDOW + 1, dtype=np.int64)
    seen[anchors + 1] = 1
    seen = np.cumsum(seen)
    near = seen[starts + WORD_COVER.period] > seen[starts]
    return starts[near], windows[near]


def _without(batch: TextBatch, words: Words, removed: np.ndarray) -> list[str]:
    """SHA-256 of each text's remaining words, joined by one space."""
    kept = np.flatnonzero(~removed)
    text = words.text[kept]
    follows = np.concatenate(([False], text[1:] == text[:-1]))[: len(kept)]
    data = batch.data.copy()
    edges = np.zeros(len(data) + 1, dtype=np.int8)
    edges[words.starts[kept]] += 1
    edges[words.ends[kept]] -= 1
    keep = np.cumsum(edges[:-1], dtype=np.int8).astype(bool)
    spaces = words.starts[kept][follows] - 1  # the blank in front of a word serves as its space
    data[spaces] = 32
    keep[spaces] = True
    sizes = np.concatenate(([0], np.cumsum(keep)))
    rest = data[keep].tobytes()
    return [hashlib.sha256(rest[a:b]).hexdigest() for a, b in zip(sizes[batch.starts], sizes[batch.starts + batch.sizes])]


def remove_repeated_passages(documents: DataFrame) -> DataFrame:
    """Remove every word covered by a 13-word window that starts in an earlier document too.

    Takes `doc_id, text`; other columns are ignored. Earlier means a smaller `doc_id`; a
    document without an id comes after all others. Windows are judged on the input, not on
    what is left. Returns for each row `doc_id`, `n_words`, `n_removed` and `kept_sha256`,
    the digest of the kept words joined by one space. A NULL text has no words. Rows with
    the same id don't remove each other's words.
    """
    blocks, n_buckets = in_blocks(documents)

    def send_anchors(key: tuple, block: pa.Table) -> pa.Table:
        found = []
        for _, texts in ordered_portions(block):
            words = TextBatch(texts).words()
            found.append(_anchors(words, words.hashes())[1])
        return send_values(key[0].as_py(), found, n_buckets)

    def send_windows(key: tuple, block: pa.Table, replies: pa.Table) -> pa.Table:
        shared = received_values(replies)
        found, owners = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
        for ids, texts in ordered_portions(block):
            words = TextBatch(texts).words()
            hashes = words.hashes()
            starts, anchors = _anchors(words, hashes)
            starts, windows = _windows_around(words, hashes, starts[find(shared, address(anchors, n_buckets)) >= 0])
            found.append(windows)
            owners.append(ids[words.text[starts]])
        windows, ids = np.concatenate(found), np.concatenate(owners)
        order = np.argsort(windows, kind="stable")  # ids stay ascending within a window
        windows, ids = windows[order], ids[order]
        bounds = runs_of(windows)
        first, last = bounds[:-1], bounds[1:] - 1
        windows, lowest, several = windows[first], ids[first], ids[first] != ids[last]
        # A window that several documents of the block hold is sent twice, to get an answer.
        times = 1 + several
        windows, lowest = np.repeat(windows, times), np.repeat(lowest, times)
        bucket = ((windows >> np.uint64(32)) % np.uint64(n_buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        bounds = runs_of(bucket[order])
        cuts = [order[start:end] for start, end in zip(bounds, bounds[1:])]
        return pa.table(
            {
                "bucket": pa.array([bucket[cut[0]] for cut in cuts], pa.int64()),
                "block": pa.array([key[0].as_py()] * len(cuts), pa.int64()),
                "hashes": binary(*[windows[cut] for cut in cuts]),
                "first_ids": binary(*[lowest[cut] for cut in cuts]),
            }
        )

    def first_owners(bucket: pa.Table) -> pa.Table:
        """Answer with the smallest id of each window that more than one document holds."""
        windows, ids = joined(bucket["hashes"], "<u8"), joined(bucket["first_ids"], "<i8")
        order = np.argsort(windows)
        bounds = runs_of(windows[order])
        repeated = np.diff(bounds) > 1
        lowest = np.minimum.reduceat(ids[order], bounds[:-1])[repeated]
        known = windows[order][bounds[:-1]][repeated]
        hashes, owners = [], []
        for cell in bucket["hashes"].to_pylist():
            own = np.frombuffer(cell, "<u8")
            own = own[runs_of(own)[:-1]]
            at = find(known, own)
            hashes.append(own[at >= 0])
            owners.append(lowest[at[at >= 0]])
        return pa.table(
            {"bucket": bucket["bucket"], "block": bucket["block"], "hashes": binary(*hashes), "first_ids": binary(*owners)}
        )

    def remove(block: pa.Table, replies: pa.Table) -> pa.Table:
        known, lowest = joined(replies["hashes"], "<u8"), joined(replies["first_ids"], "<i8")
        order = np.argsort(known)
        known, lowest = known[order], lowest[order]
        parts = []
        for ids, texts in ordered_portions(block):
            batch = TextBatch(texts)
            words = batch.words()
            starts, windows = words.windows(words.hashes(), WINDOW)
            at = find(known, windows)
            starts, at = starts[at >= 0], at[at >= 0]
            later = starts[lowest[at] < ids[words.text[starts]]]
            edges = np.zeros(len(words.starts) + 1, dtype=np.int64)
            edges[later] += 1
            edges[later + WINDOW] -= 1
            removed = np.cumsum(edges[:-1]) > 0
            parts.append(
                pa.table(
                    {
                        "doc_id": pa.array(ids, pa.int64(), mask=ids == NO_ID),
                        "n_words": pa.array(words.counts, pa.int64()),
                        "n_removed": pa.array(np.bincount(words.text[removed], minlength=len(ids)), pa.int64()),
                        "kept_sha256": pa.array(_without(batch, words, removed), pa.string()),
                    }
                )
            )
        return pa.concat_tables(parts)

    shared = shared_values(blocks.groupBy("block").applyInArrow(send_anchors, VALUES))
    owners = by_block(blocks, shared, send_windows, _WINDOWS).groupBy("bucket").applyInArrow(first_owners, _WINDOWS)
    return by_block(
        blocks, owners, remove, "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string"
    )


def remove_repeated_passages_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return remove_repeated_passages(read_table(spark, root, "documents"))
