import random
from itertools import pairwise

from assaymill.operators.components import connected_components
from tests.support import to_multiset, create_df


def compute_expected_components(edges: list[tuple]) -> list[tuple]:
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]


def test_path_star_and_random_graph_components_resolve_to_min_node_id(spark):
    rng = random.Random(3)
    edges = [
        *pairwise(range(300)),
        *pairwise(rng.sample(range(1000, 1300), 300)),
        *[(2999, leaf) for leaf in range(2000, 2400)],
        *[(rng.randrange(-300, -1), rng.randrange(-300, -1)) for _ in range(200)],
        (5000, 5000),
    ]
    components_df = connected_components(
        create_df(spark, edges, "a bigint, b bigint"), "a", "b"
    )
    assert to_multiset(components_df) == to_multiset(compute_expected_components(edges))


def test_returns_no_components_without_valid_edges(spark):
    assert connected_components(
        create_df(spark, [(1, None)], "a bigint, b bigint"), "a", "b"
    ).isEmpty()
