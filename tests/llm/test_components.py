from __future__ import annotations

import numpy as np

from tabular_prep.llm.components import connected_components


def test_components_of_chains_stars_and_random_links(spark):
    rng = np.random.default_rng(5)
    links = [(i, i + 1) for i in range(100, 160)]  # a chain
    links += [(500, i) for i in range(501, 620)] + [(7, 7)]  # a star, and a link to itself
    links += [tuple(x) for x in rng.integers(1000, 1300, (200, 2)).tolist()]
    root: dict[int, int] = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in links:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    linked = {x for a, b in links if a != b for x in (a, b)}
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(got) == len(linked)
    assert {r.node: r.component for r in got} == {x: find(x) for x in linked}


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
