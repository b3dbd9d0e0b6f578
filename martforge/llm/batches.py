"""Helpers that feed document texts to Python workers in bounded portions."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PORTION_BYTES = 1 << 20


def portions(batches: Iterable[pa.RecordBatch], limit: int = PORTION_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the `text` of each portion stays near `limit` bytes.

    A text longer than the limit makes a portion of its own; it is never cut.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False)
        lot = np.cumsum(sizes, dtype=np.int64) // limit
        cuts = [0, *(np.flatnonzero(np.diff(lot)) + 1), len(sizes)]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield batch.slice(start, end - start)


def text_bytes(documents: DataFrame) -> int:
    """Total size of the `text` column, from which jobs derive how many groups they need."""
    return documents.agg(F.sum(F.octet_length("text").cast("bigint"))).first()[0] or 0


def group_count(total: int, each: int) -> int:
    return max(1, -(-total // each))
