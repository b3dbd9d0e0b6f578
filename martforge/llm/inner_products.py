"""Exact search for the vectors with the greatest inner products.

Vectors are compared in blocks, the longest first. An SVD of the block turns its main directions
to the front, so the products of a few leading components say most about the whole product.
By Cauchy and Schwarz the rest can add no more than the product of the remaining lengths. Only
vectors that can still reach a query's best scores are computed in full.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martforge.llm.batches import group_count
from martforge.tables import read_table

QUERY_BLOCK = 4096
BLOCK = 2048
STEP = 256
_NONE = np.iinfo(np.int64).min
_PAIRS = "query_id bigint, vec_id bigint, score bigint"


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    values = vectors.combine_chunks()
    return values.flatten().to_numpy().reshape(len(values), -1)


def _lengths(rows: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", rows, rows))


def best_in_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> tuple:
    """Query positions, ids and scores of each query's `k` best vectors, without those of its own id.

    Takes integer matrices. Ties go to the smaller id.
    """
    exact = np.float64 if np.abs(queries).max() * np.abs(vectors).max() * queries.shape[1] < 2.0**53 else np.int64
    lengths = _lengths(vectors.astype(np.float64))
    order = np.argsort(-lengths, kind="stable")
    ids, vectors, lengths = ids[order], vectors[order].astype(exact), lengths[order]
    _, axes = np.linalg.eigh(vectors.T.astype(np.float64) @ vectors)
    head = -(-vectors.shape[1] // 4)
    turned, wanted = vectors @ axes[:, ::-1], queries @ axes[:, ::-1]
    rest, query_rest = _lengths(turned[:, head:]), _lengths(wanted[:, head:])
    query_lengths = _lengths(wanted)
    queries = queries.astype(exact)
    # Rounding may make a bound too small by a tiny share of the lengths.
    margin = 1 + 1e-9 * query_lengths * lengths[0]
    least = np.full(len(queries), -np.inf)
    rows, found, scores = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    for start in range(0, len(ids), STEP):
        part = slice(start, start + STEP)
        open_ = np.flatnonzero(query_lengths * lengths[start] + margin >= least)
        if not len(open_):
            break
        bounds = wanted[open_, :head] @ turned[part, :head].T + np.outer(query_rest[open_], rest[part])
        possible = bounds + margin[open_, None] >= least[open_, None]
        some, others = open_[possible.any(axis=1)], start + np.flatnonzero(possible.any(axis=0))
        if not len(some):
            continue
        products = (queries[some] @ vectors[others].T).astype(np.int64)
        products[query_ids[some][:, None] == ids[others]] = _NONE
        if len(others) > k:
            least[some] = np.maximum(least[some], np.partition(products, -k, axis=1)[:, -k])
        row, column = np.nonzero((products >= least[some, None]) & (products > _NONE))
        rows = np.concatenate((rows, some[row]))
        found = np.concatenate((found, ids[others[column]]))
        scores = np.concatenate((scores, products[row, column]))
        order = np.lexsort((found, -scores, rows))
        rows, found, scores = rows[order], found[order], scores[order]
        place = np.arange(len(rows)) - np.searchsorted(rows, rows)
        least[rows[place == k - 1]] = scores[place == k - 1]
        rows, found, scores = (values[place < k] for values in (rows, found, scores))
    return rows, found, scores


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """Find for each query the `k` other vectors with the greatest inner products.

    Takes `vec_id, embedding`; other columns are ignored. `is_query` chooses the queries among
    the rows. Components are first multiplied by `scale` and rounded down, so that scores are
    exact integers (they must fit into 64 bits). Returns `query_id`, `rank` from 1, `vec_id` and `score`,
    ties to the smaller `vec_id`. A query with fewer than `k` others gets all of them.

    Rows without an id, and vectors that are NULL or hold a NULL, NaN or infinite component,
    take no part. Vectors of different lengths are not compared. A query is not compared with
    rows of its own id; other rows that share an id count as one, with the best of their scores.
    An empty table gives no rows.

    Every block of queries meets every block of vectors, so the work grows with the number of
    queries times the number of vectors. A task holds one block of each.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    usable = vectors.where(F.col("vec_id").isNotNull() & finite & (F.size("embedding") > 0)).select(
        F.col("vec_id").cast("bigint").alias("vec_id"), whole.alias("vector"), F.coalesce(is_query, F.lit(False)).alias("is_query")
    )
    counts = usable.agg(F.count(F.lit(1)).alias("rows"), F.count_if("is_query").alias("queries")).first()
    n_blocks, n_query_blocks = group_count(counts["rows"], BLOCK), group_count(counts["queries"], QUERY_BLOCK)

    def dealt(rows: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        """Give each row its own block, and a copy for every block of the other side."""
        return rows.select(
            "vec_id", "vector", F.size("vector").alias("size"), F.pmod(F.xxhash64("vec_id"), F.lit(n_own)).alias(own),
            F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(n_other - 1).cast("bigint"))).alias(other),
        )

    key = ["size", "query_block", "block"]
    queries = dealt(usable.where("is_query"), "query_block", n_query_blocks, "block", n_blocks)
    others = dealt(usable, "block", n_blocks, "query_block", n_query_blocks)

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        if not len(left) or not len(right):
            return pa.table({name: pa.array([], pa.int64()) for name in ("query_id", "vec_id", "score")})
        query_ids = left["vec_id"].to_numpy()
        rows, found, scores = best_in_block(
            query_ids, _matrix(left["vector"]), right["vec_id"].to_numpy(), _matrix(right["vector"]), k
        )
        return pa.table({"query_id": query_ids[rows], "vec_id": found, "score": scores})

    pairs = queries.groupBy(*key).cogroup(others.groupBy(*key)).applyInArrow(compare, _PAIRS)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        pairs.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
        .select("query_id", F.row_number().over(best).alias("rank"), "vec_id", "score")
        .where(F.col("rank") <= k)
    )


def top_inner_products_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """Every fiftieth vector is a query."""
    return top_inner_products(read_table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)
