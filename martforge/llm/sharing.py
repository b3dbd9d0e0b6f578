"""Finding values that several blocks of documents share, without moving the documents.

Documents are grouped into blocks by a hash of their id, and hashes of their content into
buckets by value. A block sends each bucket its distinct values once, however often they
occur in it, so a value that fills a third of the corpus adds one entry for each block.
The bucket answers each block with those values that were sent more than once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.llm.arrays import runs_of
from martforge.llm.batches import group_count, portions, text_bytes

BLOCK_BYTES = 4 << 20
BUCKET_BYTES = 8 << 20
# Documents without an id come last, behind every document with one.
NO_ID = 2**63 - 1

VALUES = "bucket bigint, block bigint, hashes binary"


def in_blocks(documents: DataFrame) -> tuple[DataFrame, int]:
    """The documents with their `block` number, and a fitting number of buckets.

    Rows with the same id are in one block; those without an id are spread by their text.
    """
    size = text_bytes(documents)
    order = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NO_ID)).alias("doc_id")
    block = F.pmod(
        F.when(F.col("doc_id") == NO_ID, F.xxhash64("text")).otherwise(F.xxhash64("doc_id")),
        F.lit(group_count(size, BLOCK_BYTES)),
    ).alias("block")
    return documents.select(order, "text").select(block, "doc_id", "text"), group_count(size, BUCKET_BYTES)


def ordered_portions(block: pa.Table) -> Iterator[tuple[np.ndarray, list[str | None]]]:
    """Ids and texts of a block in ascending order of ids, a few megabytes at a time."""
    block = block.take(pc.sort_indices(block, sort_keys=[("doc_id", "ascending"), ("text", "ascending")]))
    for part in portions(block.combine_chunks().to_batches()):
        yield part["doc_id"].to_numpy(), part["text"].to_pylist()


def binary(*arrays: np.ndarray) -> pa.Array:
    return pa.array([array.tobytes() for array in arrays], pa.binary())


def joined(column: pa.ChunkedArray, dtype: str) -> np.ndarray:
    """The values of all cells of a binary column, one after another."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype=dtype)


def address(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Bucket number in the high half, 32 further bits of the hash in the low half."""
    return ((hashes >> np.uint64(32)) % np.uint64(n_buckets) << np.uint64(32)) | (hashes & np.uint64(0xFFFFFFFF))


def send_values(block: int, hashes: list[np.ndarray], n_buckets: int) -> pa.Table:
    """One row for each bucket with the block's values, twice those that it holds repeatedly."""
    values, counts = np.unique(address(np.concatenate(hashes or [np.empty(0, np.uint64)]), n_buckets), return_counts=True)
    values = np.repeat(values, np.minimum(counts, 2))
    buckets = (values >> np.uint64(32)).astype(np.int64)
    bounds = runs_of(buckets)
    low = values.astype(np.uint32)
    return pa.table(
        {
            "bucket": pa.array(buckets[bounds[:-1]][: len(bounds) - 1], pa.int64()),
            "block": pa.array(np.full(len(bounds) - 1, block), pa.int64()),
            "hashes": binary(*[low[start:end] for start, end in zip(bounds, bounds[1:])]),
        }
    )


def shared_values(sent: DataFrame) -> DataFrame:
    """Answer each block with the values that were sent twice or more in all."""

    def answer(bucket: pa.Table) -> pa.Table:
        values, counts = np.unique(joined(bucket["hashes"], "<u4"), return_counts=True)
        shared = values[counts > 1]
        replies = []
        for cell in bucket["hashes"].to_pylist():
            own = np.unique(np.frombuffer(cell, "<u4"))
            replies.append(own[find(shared, own) >= 0])
        return pa.table({"bucket": bucket["bucket"], "block": bucket["block"], "hashes": binary(*replies)})

    return sent.groupBy("bucket").applyInArrow(answer, VALUES)


def received_values(replies: pa.Table) -> np.ndarray:
    """All shared values of a block, as sorted addresses."""
    cells = replies["hashes"].to_pylist()
    buckets = np.repeat(replies["bucket"].to_numpy().astype(np.uint64), [len(cell) // 4 for cell in cells])
    return np.sort((buckets << np.uint64(32)) | joined(replies["hashes"], "<u4").astype(np.uint64))


def find(known: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Index of each value in the sorted array `known`, or -1."""
    if not len(known):
        return np.full(len(values), -1)
    at = np.minimum(np.searchsorted(known, values), len(known) - 1)
    return np.where(known[at] == values, at, -1)


def by_block(documents: DataFrame, replies: DataFrame, function: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """Apply a function to each block of documents together with the replies to it."""
    return documents.groupBy("block").cogroup(replies.groupBy("block")).applyInArrow(function, schema)
