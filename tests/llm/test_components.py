"""Test connected components against a pure-Python reference implementation."""

import random
from itertools import pairwise

from ebbtide.llm.components import connected_components
from ebbtide.operators.reshape import create_small_dataframe
from tests.llm.corpus import components


def test_matches_reference_on_path_star_and_random_graphs(spark):
    rng = random.Random(1)
    edges = [
        *pairwise(range(100)),
        *pairwise(rng.sample(range(-300, -200), 100)),
        *((999, leaf) for leaf in range(500, 700)),
        *((rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(200)),
        (5000, 5000),
        (1, 0),
    ]
    expected = components({node for edge in edges for node in edge}, edges)
    actual = connected_components(
        create_small_dataframe(spark, edges, "a long, b long")
    ).collect()
    assert dict(actual) == {
        node: min(component)
        for node, component in expected.items()
        if len(component) > 1
    }
