from random import Random

from floodpulse.operators.graph import find_connected_components
from tests.support import make_df, rows_of


def compute_expected_roots(edges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    components: dict[int, set[int]] = {}
    for left, right in edges:
        merged = components.get(left, {left}) | components.get(right, {right})
        components |= dict.fromkeys(merged, merged)
    return sorted(
        (node, min(nodes)) for node, nodes in components.items() if node != min(nodes)
    )


def test_finds_components_with_chains_hubs_self_loops_and_random_edges(spark):
    rng = Random(6)
    chain = rng.sample(range(1000, 1100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((2999, spoke) for spoke in range(2000, 2200)),
        *((rng.randrange(300), rng.randrange(300)) for _ in range(150)),
        (5000, 5000),
        (5001, 5002),
        (5002, 5001),
    ]
    roots_df = find_connected_components(
        make_df(spark, "a int, b int", edges), "a", "b"
    )
    assert rows_of(roots_df) == compute_expected_roots(edges)


def test_empty_edge_list_returns_no_rows(spark):
    assert find_connected_components(
        make_df(spark, "a int, b int", []), "a", "b"
    ).isEmpty()
