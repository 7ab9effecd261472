import random
from collections import defaultdict

import pytest

from casemart.operators.graph import connected_components, page_rank
from tests.compare import assert_rows_equal, to_sorted_rows
from tests.tables import create_dataframe


def test_connected_components_of_long_chain_star_and_pair(spark):
    chain, star = range(200), range(1000, 1100)
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star),
        (501, 500),
        (500, 501),
        (600, 600),
    ]
    nodes_by_component = defaultdict(set)
    for node, component in to_sorted_rows(
        connected_components(create_dataframe(spark, "source int, target int", edges))
    ):
        nodes_by_component[component].add(node)
    assert sorted(nodes_by_component.values(), key=min) == [
        set(chain),
        {500, 501},
        set(star),
    ]
    assert all(component in nodes for component, nodes in nodes_by_component.items())


@pytest.mark.usefixtures("either_join_strategy")
def test_page_rank_matches_python_reference(spark):
    rng = random.Random(0)
    weights = {
        (rng.randrange(8), rng.randrange(2, 12)): rng.randint(1, 9) for _ in range(30)
    }
    nodes = {node for edge in weights for node in edge}
    out_weights = {
        node: sum(weight for (source, _), weight in weights.items() if source == node)
        for node in nodes
    }
    ranks = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(5):
        contributions = dict.fromkeys(
            nodes,
            sum(ranks[node] for node in nodes if not out_weights[node]) / len(nodes),
        )
        for (source, target), weight in weights.items():
            contributions[target] += ranks[source] * weight / out_weights[source]
        ranks = {node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes}

    edges_df = create_dataframe(
        spark,
        "source int, target int, weight bigint",
        [(*edge, weight) for edge, weight in weights.items()],
    )
    ranks_df = page_rank(edges_df, 5)
    assert_rows_equal(
        ranks_df.select("node", "weight_out", "rank"),
        [(node, out_weights[node], ranks[node]) for node in nodes],
    )
