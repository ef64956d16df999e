import random

from pyspark.sql import functions as F

from cartlake.operators import components
from cartlake.operators.components import connected_components
from tests.support import to_multiset


def reference_components(nodes, edges):
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))
    return [
        (node, min(component), len(component))
        for node, component in component_by_node.items()
    ]


def test_matches_reference_with_hub_self_loops_and_duplicate_edges(spark):
    rng = random.Random(3)
    nodes = ["", "🏠", "\uffff", *(f"n{i}" for i in range(300))]
    edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(110)]
    edges += [("n7", node) for node in rng.sample(nodes, 55)]
    edges += [("n1", "n1"), ("🏠", "\uffff"), ("\uffff", "🏠")]

    result = connected_components(
        spark.createDataFrame(nodes, "string"),
        spark.createDataFrame(edges, "a string, b string"),
    )

    assert to_multiset(result) == to_multiset(reference_components(nodes, edges))


def test_long_chain_converges_in_logarithmic_iterations(spark, monkeypatch):
    iterations = []
    original_choose_targets = components._choose_targets

    def choose_targets_spy(edges, seed):
        iterations.append(seed)
        return original_choose_targets(edges, seed)

    monkeypatch.setattr(components, "_choose_targets", choose_targets_spy)
    chain_df = spark.range(1, 4096).select("id", F.col("id") - 1)

    result = connected_components(spark.range(4096), chain_df)

    assert to_multiset(result.drop("node")) == {(0, 4096): 4096}
    assert len(iterations) <= 16


def test_isolated_nodes_form_singleton_components(spark):
    result = connected_components(
        spark.range(2), spark.createDataFrame([], "a long, b long")
    )
    assert to_multiset(result) == to_multiset([(0, 0, 1), (1, 1, 1)])
