"""Suffix-array dedup: remove byte strings that occur earlier in the corpus.

Two suffixes agree in 100 bytes only if both hold the same 32-byte anchor at the same place:
the one with the smallest hash among all within the 100 bytes. So suffixes whose anchor
occurs once are alone in the suffix array and are left out of it. The others are dealt to
buckets by anchor, each with just the text that decides ties, and every bucket is sorted on
its own by `suffixes`.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession

from martforge.llm.arrays import TextBatch, mix, run_hash, runs_of, slice_hashes, slices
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
from martforge.llm.suffixes import repeats_of_earlier
from martforge.tables import read_table

LENGTH = 100
ANCHOR = 32
# Suffixes of a longer text are searched for anchors in sections; places in one fit into 28 bits.
SECTION = 8 << 20
_PLACE = np.uint64((1 << 28) - 1)

_RUN = np.dtype([("doc_id", "<i8"), ("start", "<i8"), ("end", "<i8")])
# A stretch is a run of neighbouring suffixes with one anchor; its text ends LENGTH - 1 bytes later.
_STRETCH = np.dtype([("anchor", "<u8"), ("doc_id", "<i8"), ("start", "<i8"), ("count", "<i8")])
_STRETCHES = "bucket bigint, block bigint, stretches binary, data binary, repeats binary"
_REPEATS = "block bigint, repeats binary"


def _stretches(batch: TextBatch, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First suffix, end and anchor hash of each stretch of suffixes with a common anchor."""
    found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64))]
    for start in range(0, len(batch.data) - LENGTH + 1, SECTION):
        found.append(_section_stretches(batch, sums, start, min(start + SECTION + LENGTH - 1, len(batch.data))))
    first, end, anchors = map(np.concatenate, zip(*found))
    return first, end, anchors


def _section_stretches(batch: TextBatch, sums: np.ndarray, start: int, end: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The stretches of the suffixes whose first LENGTH bytes lie between two places."""
    places = np.arange(end - start - ANCHOR + 1)
    anchors = run_hash(sums, start + places, start + places + ANCHOR)
    smallest = (anchors & ~_PLACE) | places.astype(np.uint64)
    width, reached = LENGTH - ANCHOR + 1, 1
    while reached < width:
        step = min(reached, width - reached)
        smallest = np.minimum(smallest[:-step], smallest[step:])
        reached += step
    place = (smallest & _PLACE).astype(np.int64)
    suffixes = start + np.arange(len(place))
    text = np.searchsorted(batch.starts, suffixes, "right") - 1
    place[suffixes + LENGTH > (batch.starts + batch.sizes)[text]] = -1
    bounds = runs_of(place)
    first, last = bounds[:-1], bounds[1:]
    whole = place[first] >= 0
    # Runs break between texts, because the last suffixes of a text are shorter than LENGTH.
    return start + first[whole], start + last[whole], anchors[place[first[whole]]]


def _placed_portions(block: pa.Table) -> Iterator[tuple[np.ndarray, TextBatch, np.ndarray]]:
    """Ids and texts of a block, and how many bytes earlier rows with the same id take up."""
    last_id, taken = None, 0
    for ids, part in ordered_portions(block):
        batch = TextBatch(part)
        first = np.searchsorted(ids, ids)
        before = batch.starts - batch.starts[first]
        if ids[0] == last_id:
            before[first == 0] += taken
        last_id, taken = ids[-1], before[-1] + batch.sizes[-1] + 1
        yield ids, batch, before


def _runs(doc_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    runs = np.empty(len(doc_ids), dtype=_RUN)
    runs["doc_id"], runs["start"], runs["end"] = doc_ids, starts, ends
    return runs


def remove_repeated_substrings(documents: DataFrame, texts: bool = False) -> DataFrame:
    """Remove every byte covered by a 100-byte string that also starts earlier in the corpus.

    Takes `doc_id, text`; other columns are ignored. Texts are UTF-8 bytes and matches lie
    within one document. Earlier means in a document with a smaller `doc_id`, or at an earlier
    start of the same one; a document without an id comes after all others. Strings are
    judged on the input, not on what is left. Returns for each row `doc_id`, `n_bytes`,
    `n_removed`, `n_spans` (the removed runs) and `kept_sha256`. With `texts`, the column
    `kept_text` follows, in which a character that lost some of its bytes is left out. A NULL
    text is empty, and an empty table gives no rows. Rows with the same id, or without one, are
    told apart: they count as consecutive documents.
    """
    blocks, n_buckets = in_blocks(documents)

    def send_anchors(key: tuple, block: pa.Table) -> pa.Table:
        found = []
        for _, part in ordered_portions(block):
            batch = TextBatch(part)
            found.append(_stretches(batch, batch.byte_sums())[2])
        return send_values(key[0].as_py(), found, n_buckets)

    def send_stretches(key: tuple, block: pa.Table, replies: pa.Table) -> pa.Table:
        """Send the text around shared anchors, equal stretches of a block only once."""
        shared = received_values(replies)
        stretches, contents, data, known = [], [], [], 0
        for ids, batch, before in _placed_portions(block):
            sums = batch.byte_sums()
            first, end, anchors = _stretches(batch, sums)
            ours = find(shared, address(anchors, n_buckets)) >= 0
            first, end, anchors = first[ours], end[ours], anchors[ours]
            text = np.searchsorted(batch.starts, first, "right") - 1
            rows = np.empty(len(first), dtype=_STRETCH)
            rows["anchor"], rows["doc_id"] = anchors, ids[text]
            rows["start"], rows["count"] = first - batch.starts[text] + before[text], end - first
            stretches.append(rows)
            contents.append(run_hash(sums, first, end + LENGTH - 1))
            data.append(slices(batch.data, first, end - first + LENGTH - 1))
        if not stretches or not sum(map(len, stretches)):
            return pa.table({name: pa.array([], kind) for name, kind in _arrow(_STRETCHES)})
        rows, content, data = map(np.concatenate, (stretches, contents, data))
        sizes = rows["count"] + LENGTH - 1
        at = np.cumsum(sizes) - sizes
        is_first = np.zeros(len(rows), dtype=bool)
        is_first[np.unique(mix(content + rows["count"].astype(np.uint64)), return_index=True)[1]] = True
        bucket = ((rows["anchor"] >> np.uint64(32)) % np.uint64(n_buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        bounds = runs_of(bucket[order])
        compress = zstandard.ZstdCompressor(level=1).compress
        columns = {"bucket": [], "block": [], "stretches": [], "data": [], "repeats": []}
        for start, end in zip(bounds, bounds[1:]):
            cut = order[start:end]
            sent, again = cut[is_first[cut]], rows[cut[~is_first[cut]]]
            columns["bucket"].append(int(bucket[cut[0]]))
            columns["block"].append(key[0].as_py())
            columns["stretches"].append(compress(rows[sent].tobytes()))
            columns["data"].append(compress(slices(data, at[sent], sizes[sent]).tobytes()))
            columns["repeats"].append(_runs(again["doc_id"], again["start"], again["start"] + again["count"]).tobytes())
        return pa.table({name: pa.array(columns[name], kind) for name, kind in _arrow(_STRETCHES)})

    def sort_bucket(bucket: pa.Table) -> pa.Table:
        """Find the suffixes of a bucket that repeat an earlier one, and tell their blocks."""
        expand = zstandard.ZstdDecompressor().decompress
        cells = [np.frombuffer(expand(cell), _STRETCH) for cell in bucket["stretches"].to_pylist()]
        rows = np.concatenate(cells)
        owner = np.repeat(np.arange(len(cells)), list(map(len, cells)))
        data = np.frombuffer(b"".join(map(expand, bucket["data"].to_pylist())), np.uint8)
        sizes = rows["count"] + LENGTH - 1
        at = np.cumsum(sizes) - sizes
        content = mix(slice_hashes(data, sizes) + rows["anchor"])
        # Only rows without an id can have the same one in several blocks.
        order = np.lexsort((rows["start"], bucket["block"].to_numpy()[owner], rows["doc_id"]))
        rows, owner, at, sizes, content = rows[order], owner[order], at[order], sizes[order], content[order]
        # Equal stretches of different blocks: all but the first repeat it as a whole.
        is_first = np.zeros(len(rows), dtype=bool)
        is_first[np.unique(content, return_index=True)[1]] = True
        again = np.flatnonzero(~is_first)
        found = [_runs(rows["doc_id"][again], rows["start"][again], rows["start"][again] + rows["count"][again])]
        owners = [owner[again]]
        # The suffixes of other stretches can tie where an anchor has several surroundings.
        rest = np.flatnonzero(is_first)
        _, group, surroundings = np.unique(rows["anchor"][rest], return_inverse=True, return_counts=True)
        rest = rest[surroundings[group] > 1]
        if len(rest):
            counts, lengths = rows["count"][rest], sizes[rest]
            text = slices(data, at[rest], lengths)
            begins = np.cumsum(lengths) - lengths
            stretch = np.repeat(np.arange(len(rest)), counts)
            inner = np.arange(len(stretch)) - np.repeat(np.cumsum(counts) - counts, counts)
            repeated = np.flatnonzero(repeats_of_earlier(text, begins[stretch] + inner, LENGTH))
            # Neighbouring suffixes of one stretch make one run.
            breaks = np.flatnonzero((np.diff(repeated) != 1) | (np.diff(stretch[repeated]) != 0))
            heads = repeated[np.concatenate(([0], breaks + 1))] if len(repeated) else repeated
            tails = repeated[np.concatenate((breaks, [-1]))] if len(repeated) else repeated
            row = rest[stretch[heads]]
            found.append(_runs(rows["doc_id"][row], rows["start"][row] + inner[heads], rows["start"][row] + inner[tails] + 1))
            owners.append(owner[row])
        found, owners = np.concatenate(found), np.concatenate(owners)
        order = np.argsort(owners, kind="stable")
        found, cuts = found[order], np.searchsorted(owners[order], np.arange(len(cells) + 1))
        own = bucket["repeats"].to_pylist()
        repeats = [cell + found[start:end].tobytes() for cell, start, end in zip(own, cuts, cuts[1:])]
        return pa.table({"block": bucket["block"], "repeats": pa.array(repeats, pa.binary())})

    def remove(block: pa.Table, replies: pa.Table) -> pa.Table:
        runs = joined(replies["repeats"], _RUN)
        runs = runs[np.argsort(runs["doc_id"], kind="stable")]
        parts = [pa.table({name: pa.array([], kind) for name, kind in _arrow(schema)})]
        for ids, batch, before in _placed_portions(block):
            known, text = np.unique(ids, return_index=True)
            ours = runs[np.searchsorted(runs["doc_id"], known[0]) : np.searchsorted(runs["doc_id"], known[-1], "right")]
            begins = (batch.starts - before)[text[np.searchsorted(known, ours["doc_id"])]]
            # Rows with the same id can lie in other portions.
            here = (begins + ours["start"] >= 0) & (begins + ours["start"] < len(batch.data))
            begins, ours = begins[here], ours[here]
            edges = np.zeros(len(batch.data) + 1, dtype=np.int32)
            np.add.at(edges, begins + ours["start"], 1)
            np.add.at(edges, begins + ours["end"] + LENGTH - 1, -1)
            removed = np.cumsum(edges[:-1]) > 0
            heads = removed & ~np.concatenate(([False], removed[:-1]))
            ends = batch.starts + batch.sizes
            count = lambda flags: (sums := np.concatenate(([0], np.cumsum(flags))))[ends] - sums[batch.starts]
            kept = [batch.data[a:b][~removed[a:b]].tobytes() for a, b in zip(batch.starts, ends)]
            columns = [
                pa.array(ids, pa.int64(), mask=ids == NO_ID),
                pa.array(batch.sizes, pa.int64()),
                pa.array(count(removed), pa.int64()),
                pa.array(count(heads), pa.int64()),
                pa.array([hashlib.sha256(rest).hexdigest() for rest in kept], pa.string()),
            ]
            if texts:
                columns.append(pa.array([rest.decode("utf-8", "ignore") for rest in kept], pa.string()))
            parts.append(pa.table(columns, names=[name for name, _ in _arrow(schema)]))
        return pa.concat_tables(parts)

    schema = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"
    schema += ", kept_text string" * texts
    shared = shared_values(blocks.groupBy("block").applyInArrow(send_anchors, VALUES))
    repeats = by_block(blocks, shared, send_stretches, _STRETCHES).groupBy("bucket").applyInArrow(sort_bucket, _REPEATS)
    return by_block(blocks, repeats, remove, schema)


def _arrow(schema: str) -> list[tuple[str, pa.DataType]]:
    kinds = {"bigint": pa.int64(), "binary": pa.binary(), "string": pa.string()}
    return [(name, kinds[kind]) for name, kind in (column.split() for column in schema.split(", "))]


def remove_repeated_substrings_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return remove_repeated_substrings(read_table(spark, root, "documents"))
