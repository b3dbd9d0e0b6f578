import random

from martforge.operators import registrations
from martforge.operators.components import connected_components


def test_long_chains_rings_and_stars_become_whole_components(spark):
    chain = [(i, i + 1) for i in range(200)]
    ring = [(1000 + i, 1000 + (i + 7) % 50) for i in range(50)]
    star = [(3000, 3001 + i) for i in range(100)]
    edges = [*chain, *ring, *star, (5, 5), (None, 7)]
    random.Random(1).shuffle(edges)
    rows = connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()
    got = {row.node: row.component for row in rows}
    assert len(rows) == len(got) == 201 + 50 + 101
    assert {got[i] for i in range(201)} == {0}
    assert {got[i] for i in range(1000, 1050)} == {1000}
    assert {got[i] for i in range(3000, 3101)} == {3000}


def test_no_edges_give_no_components(spark):
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def test_a_chain_of_shared_addresses_is_one_household(spark):
    # Made-up consumers: each shares one address with the next.
    uses = [(i, f"home{i + step}@example.test") for i in range(60) for step in (0, 1)] + [(99, None)]
    normalized = spark.createDataFrame(uses, "consumer_id bigint, email string")
    consumers = normalized.select("consumer_id").distinct()
    rows = {row.consumer_id: row for row in registrations.household_links(normalized, consumers).collect()}
    assert {(rows[i].household_id, rows[i].household_size) for i in range(60)} == {(0, 60)}
    assert (rows[99].household_id, rows[99].household_size) == (99, 1)
