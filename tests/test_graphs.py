"""Test graph algorithms on worst-case topologies: long paths and high-degree nodes."""

import random
from collections import defaultdict

from pyspark.sql import functions as F

from paysieve.operators.graphs import connected_components, find_roots
from tests.support import collect_tuples


def find_connected_components(edges: list[tuple[int, int]]) -> set[frozenset[int]]:
    component_by_node: dict[int, frozenset[int]] = {}
    for a, b in edges:
        merged = frozenset(
            {a, b, *component_by_node.get(a, ()), *component_by_node.get(b, ())}
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return {members for members in component_by_node.values() if len(members) > 1}


def test_connected_components_on_path_star_and_random_edges(spark):
    random_node = random.Random(5).randrange
    path = [(node, node + 1) for node in range(200)]
    star = [(1000, leaf) for leaf in range(1001, 1100)]
    random_edges = [
        (random_node(2000, 2150), random_node(2000, 2150)) for _ in range(80)
    ]
    edges = [*path, *star, *random_edges, (3000, 3000), (4000, 4001), (4001, 4000)]

    nodes_by_component = defaultdict(set)
    labels_df = connected_components(spark.createDataFrame(edges, "a int, b int"))
    for node, component in collect_tuples(labels_df, "node", "component"):
        nodes_by_component[component].add(node)
    assert set(
        map(frozenset, nodes_by_component.values())
    ) == find_connected_components(edges)
    assert all(
        component in members for component, members in nodes_by_component.items()
    )


def test_find_roots_on_long_chain_and_branching_tree(spark):
    parents = {node: node - 1 for node in range(1, 70)}
    parents |= {1000 + node: 1000 + node // 3 for node in range(1, 40)}

    def walk_to_root(node: int, hops: int = 0) -> tuple[int, int]:
        return (
            walk_to_root(parents[node], hops + 1) if node in parents else (node, hops)
        )

    edges_df = spark.createDataFrame(list(parents.items()), "node int, above int")
    roots_df = find_roots(
        edges_df.withColumn("parent", F.struct(F.col("above").alias("node")))
    )
    expected = [(node, *walk_to_root(node)) for node in parents]
    assert (
        collect_tuples(
            roots_df.withColumn("root", F.col("root.node")), "node", "root", "hops"
        )
        == expected
    )
