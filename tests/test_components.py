"""Connected components of chains, stars and cliques."""

from __future__ import annotations

from tickwise.operators.components import connected_components


def test_long_chains_stars_and_odd_links(spark):
    chain = [(i, i + 1) if i % 2 else (i + 1, i) for i in range(100, 300)]
    star = [(1000, i) for i in range(400, 460)]
    clique = [(i, j) for i in range(10, 18) for j in range(10, 18)]
    links = spark.createDataFrame([*chain, *star, *clique, (1, 1), (None, 5), (2, 3), (2, 3)], "a long, b long")
    got = {row["node"]: row["component"] for row in connected_components(links).collect()}
    want = {i: 100 for i in range(100, 301)} | {i: 400 for i in [*range(400, 460), 1000]} | {i: 10 for i in range(10, 18)}
    assert got == want | {2: 2, 3: 2}


def test_no_links_and_text_nodes(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
    named = spark.createDataFrame([("b", "c"), ("c", "a")], "a string, b string")
    assert {tuple(row) for row in connected_components(named).collect()} == {("a", "a"), ("b", "a"), ("c", "a")}
