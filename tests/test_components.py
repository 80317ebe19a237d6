"""Tests for connected components against a naive union-find implementation."""

import random

from statloom.operators.components import connected_components
from statloom.sinks.workspace import scratch_store
from tests.support import assert_same_rows


def compute_expected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components.update(
                dict.fromkeys(merged := components[src] | components[dst], merged)
            )
    return {node: min(component) for node, component in components.items()}


def test_components_match_reference_for_path_star_and_random_graphs(spark):
    rng = random.Random(1)
    path = rng.sample(range(200), 200)
    edges = [*zip(path, path[1:]), *((999, node) for node in range(200, 500)), (7, 7)]
    edges += [(rng.randrange(500, 900), rng.randrange(500, 900)) for _ in range(250)]
    expected = [
        pair
        for pair in compute_expected_components(range(1000), edges).items()
        if pair[0] != pair[1]
    ]
    with scratch_store(spark, "test") as store:
        assert_same_rows(
            connected_components(
                spark.createDataFrame(edges, "a bigint, b bigint"), store
            ),
            expected,
        )
