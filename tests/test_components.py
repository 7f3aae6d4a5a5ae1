"""Connected components against a union of sets."""

import random

from velocast.operators.components import connected_components


def plain_components(links):
    groups = {}
    for a, b in links:
        if a is None or b is None or a == b:
            continue
        joined = groups.get(a, {a}) | groups.get(b, {b})
        for node in joined:
            groups[node] = joined
    return {node: min(group) for node, group in groups.items()}


def test_chains_and_random_links(spark):
    draw = random.Random(4)
    chain = list(range(400))
    draw.shuffle(chain)
    links = [(f"c{a:04}", f"c{b:04}") for a, b in zip(chain, chain[1:], strict=False)]
    links += [(f"r{draw.randint(0, 200):04}", f"r{draw.randint(0, 200):04}") for _ in range(120)]
    links += [("hub", f"leaf{n}") for n in range(50)] + [("alone", "alone"), (None, "x"), ("y", None)] + links[:5]
    got = connected_components(spark.createDataFrame(links, "a string, b string"), "a", "b").collect()
    assert {r["node"]: r["component"] for r in got} == plain_components(links)
    assert len(got) == len({r["node"] for r in got})


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long"), "a", "b").count() == 0
