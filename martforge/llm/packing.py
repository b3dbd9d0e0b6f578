"""Best-fit packing of tokenised documents into training sequences of fixed length.

Documents are tokenised where they lie; only the lengths of their pieces are shuffled.
Each lot of pieces is packed best-fit first and then improved by a local search that moves
or exchanges pieces between underfull sequences until whole sequences become empty.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.llm.batches import group_count, portions
from martforge.tables import read_table

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
LOT_DOCUMENTS = 20_000


@lru_cache(maxsize=2)
def load_encoder(path: str):
    """The byte-level BPE of a rank file, one `base64(token) rank` a line.

    The vocabulary's one special token follows the ranked ones and may stand in a text.
    """
    import tiktoken

    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("ranks", pat_str=_WORDS, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


def cut_points(size: int, capacity: int) -> list[int]:
    """Piece boundaries of a document: only the first piece may be shorter than `capacity`."""
    return [0, *range(size % capacity or capacity, size + 1, capacity)] if size > capacity else [0, size]


def tokenised_pieces(documents: DataFrame, vocabulary: str, capacity: int, end_id: int) -> DataFrame:
    """Cut each tokenised document into pieces that fit into a sequence.

    A document's ids end with `end_id`. A NULL text counts as empty. Equal texts of a batch
    are encoded once.
    """

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(vocabulary)
        for part in portions(batches):
            known: dict[str, list[tuple[int, int, int, int]]] = {}
            rows = []
            for doc_id, text in zip(part["doc_id"].to_pylist(), part["text"].to_pylist()):
                text = text or ""
                if text not in known:
                    ids = np.array([*encoder.encode(text, allowed_special="all"), end_id], dtype="<u4")
                    cuts = cut_points(len(ids), capacity)
                    known[text] = [
                        (piece, start, end - start, zlib.crc32(ids[start:end]))
                        for piece, (start, end) in enumerate(zip(cuts, cuts[1:]))
                    ]
                rows += [(doc_id, *piece) for piece in known[text]]
            columns = list(zip(*rows))
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(values, kind) for values, kind in zip(columns, types)],
                names=["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    return documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(encode, PIECES)


class _Bins:
    """Sequences under construction, findable by their free space."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.items: list[list[int]] = []
        self.free: list[int] = []
        self._by_free: dict[int, set[int]] = defaultdict(set)
        self._levels = 0  # bit f is set while some sequence has f free places

    def _set_free(self, index: int, free: int, known: bool = True) -> None:
        if known:
            old = self._by_free[self.free[index]]
            old.discard(index)
            if not old:
                self._levels &= ~(1 << self.free[index])
        self.free[index] = free
        self._by_free[free].add(index)
        self._levels |= 1 << free

    def tightest(self, size: int, other_than: int = -1) -> int | None:
        """The fullest sequence with `size` free places."""
        levels = self._levels >> size << size
        while levels:
            lowest = levels & -levels
            for index in self._by_free[lowest.bit_length() - 1]:
                if index != other_than:
                    return index
            levels ^= lowest
        return None

    def open(self) -> int:
        self.items.append([])
        self.free.append(self.capacity)
        self._set_free(len(self.free) - 1, self.capacity, known=False)
        return len(self.free) - 1

    def change(self, index: int, out: Iterable[int], into: Iterable[int], sizes: list[int]) -> None:
        free = self.free[index]
        for item in out:
            self.items[index].remove(item)
            free += sizes[item]
        for item in into:
            self.items[index].append(item)
            free -= sizes[item]
        self._set_free(index, free)


def _exchange(bins: _Bins, poor: int, rich: int, sizes: list[int]) -> bool:
    """Make `rich` fuller at the cost of `poor`: one piece for one, or two pieces for one."""
    room = bins.free[rich]
    best, gain = None, 0
    by_size = {sizes[item]: item for item in bins.items[poor]}
    offered = sorted(by_size)
    for item in bins.items[rich]:
        most = sizes[item] + room
        for size in offered:
            if gain < size - sizes[item] <= room:
                best, gain = ([by_size[size]], [item]), size - sizes[item]
        low, high = 0, len(offered) - 1
        while low < high:  # two pieces of different size for this one
            both = offered[low] + offered[high]
            if both > most:
                high -= 1
            else:
                if both - sizes[item] > gain:
                    best, gain = ([by_size[offered[low]], by_size[offered[high]]], [item]), both - sizes[item]
                low += 1
        if gain == room:
            break
    if best is None:
        return False
    given, taken = best
    bins.change(poor, given, taken, sizes)
    bins.change(rich, taken, given, sizes)
    return True


def pack(sizes: list[int], capacity: int) -> list[list[int]]:
    """Distribute pieces over as few sequences as the search finds; returns their indexes.

    Best-fit in descending size gives a start. The search then takes the emptiest sequence
    and moves its pieces into others, or exchanges pieces so that the fuller sequence gains.
    Each step raises the sum of squared fills, so the search ends: at the latest when no
    step is left, or when the count meets its lower bound.
    """
    bins = _Bins(capacity)
    for item in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        target = bins.tightest(sizes[item])
        bins.change(bins.open() if target is None else target, [], [item], sizes)
    least = -(-sum(sizes) // capacity)
    used = sum(map(bool, bins.items))
    underfull = sorted((i for i, free in enumerate(bins.free) if free), key=lambda i: bins.free[i])
    while used > least and len(underfull) > 1:
        poor = underfull.pop()
        improved = True
        while bins.items[poor] and improved:
            improved = False
            for item in sorted(bins.items[poor], key=lambda i: -sizes[i]):
                target = bins.tightest(sizes[item], other_than=poor)
                if target is not None and bins.free[target] <= bins.free[poor]:
                    bins.change(poor, [item], [], sizes)
                    bins.change(target, [], [item], sizes)
                    improved = True
            if bins.items[poor]:
                improved |= any(
                    _exchange(bins, poor, rich, sizes) for rich in underfull if 0 < bins.free[rich] <= bins.free[poor]
                )
        used -= not bins.items[poor]
    return [items for items in bins.items if items]


def pack_documents(documents: DataFrame, vocabulary: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Place all documents into sequences of at most `capacity` tokens.

    Takes `doc_id, text`; other columns are ignored. `vocabulary` is a rank file that every
    worker can read. Returns one row for each piece of a document: `doc_id`, `piece`, its
    `start` in the document's ids, `length`, `ids_crc32` of its ids, and its place:
    `sequence_id` and `offset`, without gaps from 0. An empty or NULL text is one end id.
    Repeated rows are packed each for itself; an empty table gives no rows.

    Lots of about 20,000 documents are packed apart from each other, which costs at most
    a part of one sequence for each lot.
    """
    lots = group_count(documents.count(), LOT_DOCUMENTS)
    pieces = tokenised_pieces(documents, vocabulary, capacity, end_id)

    def place(key: tuple, lot: pd.DataFrame) -> pd.DataFrame:
        sequence = np.empty(len(lot), dtype=np.int64)
        offset = np.empty(len(lot), dtype=np.int64)
        lot = lot.sort_values(["doc_id", "piece", "ids_crc32"], ignore_index=True)
        sizes = lot["length"].tolist()
        for number, items in enumerate(pack(sizes, capacity)):
            at = 0
            for item in items:
                sequence[item], offset[item] = (int(key[0]) << 32) + number, at
                at += sizes[item]
        return lot.drop(columns="lot").assign(sequence_id=sequence, offset=offset)

    lot = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(lots)).alias("lot")
    return pieces.select("*", lot).groupBy("lot").applyInPandas(place, f"{PIECES}, sequence_id bigint, offset bigint")


def pack_documents_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """Pack the documents with the byte-level BPE in the folder that `TOKENIZER_DIR` names."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack_documents(read_table(spark, root, "documents"), vocabulary)
