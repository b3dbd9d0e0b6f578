import math

import numpy as np
from pyspark.sql import functions as F

from martforge.llm import inner_products
from martforge.llm.inner_products import best_in_block, top_inner_products

SCHEMA = "vec_id bigint, embedding array<float>, score string, rank int"


def best_by_comparison(vectors, queries, k):
    """The best scores of each query among all usable vectors, compared one by one."""
    usable = {
        vec_id: [math.floor(256 * float(np.float32(x))) for x in vector]
        for vec_id, vector in vectors
        if vec_id is not None and vector and all(x is not None and math.isfinite(x) for x in vector)
    }
    found = set()
    for query in queries & usable.keys():
        others = [
            (-sum(a * b for a, b in zip(usable[query], vector)), vec_id)
            for vec_id, vector in usable.items() if vec_id != query and len(vector) == len(usable[query])
        ]
        found |= {(query, rank, vec_id, -score) for rank, (score, vec_id) in enumerate(sorted(others)[:k], 1)}
    return found


def test_scores_equal_those_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(inner_products, "BLOCK", 100)
    monkeypatch.setattr(inner_products, "QUERY_BLOCK", 30)
    chance = np.random.default_rng(4)
    vectors = [(i, [float(x) for x in chance.normal(size=9) * chance.choice([0.1, 1, 5])]) for i in range(400)]
    vectors += [(i, [0.5] * 9) for i in range(400, 460)]
    odd = [None, [], [1.0, None], [float("nan")] * 9, [float("inf")] + [0.0] * 8, [1.0, 2.0], [0.0] * 9]
    vectors += [(500 + i, vector) for i, vector in enumerate(odd)] + [(None, [1.0] * 9)]
    rows = spark.createDataFrame([(*row, "x", 1) for row in vectors], SCHEMA)
    got = top_inner_products(rows, F.col("vec_id") % 5 == 0, k=5)
    want = best_by_comparison(vectors, {i for i, _ in vectors if i is not None and i % 5 == 0}, 5)
    assert sorted(tuple(row) for row in got.collect()) == sorted(want)


def test_short_vectors_behind_long_ones_are_left_out_of_no_result():
    chance = np.random.default_rng(6)
    vectors = np.floor(chance.normal(size=(3000, 16)) * np.exp(chance.normal(size=(3000, 1)) * 2) * 50).astype(np.int64)
    ids = chance.permutation(3000)
    rows, found, scores = best_in_block(ids[:40], vectors[:40], ids, vectors, 3)
    products = vectors[:40] @ vectors.T
    for i in range(40):
        best = sorted((-score, other) for score, other in zip(products[i], ids) if other != ids[i])[:3]
        assert [(-s, v) for s, v in zip(scores[rows == i], found[rows == i])] == best


def test_few_or_no_vectors(spark):
    def scores(rows):
        frame = spark.createDataFrame([(*row, "x", 1) for row in rows], SCHEMA)
        return [tuple(row) for row in top_inner_products(frame, F.lit(True)).collect()]

    assert scores([]) == []
    assert scores([(1, [1.0])]) == []
    assert sorted(scores([(1, [1.0]), (2, [0.5]), (2, [0.25])])) == [(1, 1, 2, 256 * 128), (2, 1, 1, 256 * 128)]
