"""Test the single-task and distributed paths of each graph algorithm against brute force."""

from collections import defaultdict
from random import Random

import pytest

from tarmac.operators.graph import (
    MAX_EDGES_PER_TASK,
    connected_components,
    compute_hop_counts,
    build_star_edges,
)

pytestmark = pytest.mark.side_by_side


@pytest.mark.parametrize("task_limit", [MAX_EDGES_PER_TASK, 20, 0])
def test_connected_components_handles_chains_stars_and_self_loops(spark, task_limit):
    nodes = [f"n{number}é" for number in Random(1).sample(range(1000), 1000)]
    chain = nodes[:600]
    star = nodes[600:990]
    pair = nodes[990:992]
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, star[0]) for leaf in star),
        pair,
        pair[::-1],
        pair,
    ]
    components_df = connected_components(
        spark.createDataFrame(
            [*edges, ("alone", "alone"), (None, "x")], "a string, b string"
        ),
        task_limit,
    )
    nodes_by_component = defaultdict(list)
    for node, component in components_df.select("node", "component").collect():
        nodes_by_component[component].append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, (chain, star, pair))
    )


def test_build_star_edges_emits_one_edge_per_node_with_shared_value(spark):
    df = spark.range(1000).selectExpr("id", "IF(id < 900, 0, id) AS value")
    assert build_star_edges(df, "id", ["value"]).count() == 900


@pytest.mark.parametrize("task_limit", [MAX_EDGES_PER_TASK, 0])
def test_hop_counts_match_repeated_relaxation(spark, task_limit):
    rng = Random(2)
    edges = [(f"c{n}", f"c{n + 1}") for n in range(9)] + [("c9", "a"), ("a", "a")]
    edges += [(rng.choice("abcdef"), rng.choice("abcdefg")) for _ in range(14)]
    min_hops = {edge: 1 for edge in edges}
    for _ in edges:
        for (source, via), hops in list(min_hops.items()):
            for target in (end for start, end in edges if start == via):
                min_hops[source, target] = min(
                    min_hops.get((source, target), hops + 1), hops + 1
                )

    actual_df = compute_hop_counts(
        spark.createDataFrame(edges, "source string, target string"), task_limit
    )
    expected = [(a, b, hops) for (a, b), hops in min_hops.items() if a != b]
    assert sorted(actual_df.collect()) == sorted(expected)
