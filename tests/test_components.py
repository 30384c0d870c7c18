"""Connected components on long paths, stars and odd edges."""

import random

from marquee.operators.components import connected_components


def test_long_chain_takes_few_rounds(spark):
    ids = random.Random(3).sample(range(10**6), 3000)
    edges = spark.createDataFrame(list(zip(ids[:-1], ids[1:])), "x long, y long")
    stats = {}
    found = connected_components(edges, stats).collect()
    assert len(found) == 3000 and {r["component"] for r in found} == {min(ids)}
    assert stats["rounds"] <= 14


def test_repeats_self_links_and_nulls(spark):
    edges = [("a", "b"), ("b", "a"), ("c", "c"), (None, "a"), ("d", "e"), ("e", "f"), ("f", "d"), ("f", "g")]
    found = connected_components(spark.createDataFrame(edges, "a string, b string")).collect()
    assert sorted(map(tuple, found)) == [("a", "a"), ("b", "a"), ("d", "d"), ("e", "d"), ("f", "d"), ("g", "d")]
