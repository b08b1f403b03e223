"""Join-based graph algorithms that converge in a logarithmic number of iterations.

Each iteration is materialized to scratch storage. This truncates lineage, tolerates executor loss,
and gives every join two plain inputs of known size, so Spark can broadcast the smaller side or
split the skewed partitions of a high-degree node.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.sources.scratch import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each `node` of the edges `(a, b)` with a `component`, identified by a member node.

    Self-loops are ignored. Uses randomised contraction (Bögeholz, Brand and Todor,
    "In-database connected component analysis", 2020): nodes that pick the same neighbour merge,
    which shrinks any graph, including long paths, by a constant factor per iteration.
    """
    edges = materialize(_distinct_edges(input_edges))
    mappings: list[DataFrame] = []
    while not mappings or not edges.isEmpty():
        mappings.append(materialize(_pick_neighbours(edges, turn=len(mappings))))
        for endpoint in ("a", "b"):
            joined = edges.join(
                mappings[-1].withColumnRenamed("node", endpoint), endpoint
            )
            edges = joined.withColumn(endpoint, F.col("component")).drop("component")
        edges = materialize(_distinct_edges(edges))

    labels = mappings.pop()
    for mapping in reversed(mappings):
        later_labels = labels.toDF("component", "merged_into")
        labels = mapping.join(later_labels, "component", "left").select(
            "node", F.coalesce("merged_into", "component").alias("component")
        )
    return labels


def _distinct_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    return edges.filter(F.col("a") != F.col("b")).select(*endpoints).distinct()


def _pick_neighbours(edges: DataFrame, turn: int) -> DataFrame:
    """Map each node to its neighbour with the lowest hash, seeded by the iteration number `turn`.

    All nodes adjacent only to a hub pick it and merge in one step. On odd iterations a node may
    also pick itself; otherwise the endpoints of an isolated edge would swap labels forever.
    """
    a, b = (
        F.struct(
            F.xxhash64(F.lit(turn), endpoint).alias("lot"),
            F.col(endpoint).alias("component"),
        )
        for endpoint in ("a", "b")
    )
    candidate = (
        F.least(a, b)
        if turn % 2
        else F.when(F.col("node") == F.col("a"), b).otherwise(a)
    )
    node_edges = edges.withColumn("node", F.explode(F.array("a", "b")))
    return node_edges.groupBy("node").agg(
        F.min(candidate)["component"].alias("component")
    )


def find_roots(edges: DataFrame) -> DataFrame:
    """Find the root of each node in a forest by pointer jumping, adding `root` and `hops`.

    Each `node` has one row. Its `parent` is a struct with a `node` field and any other attributes
    needed from the root; `root` is the last such struct on the path. Each iteration advances a
    node's pointer to its ancestor's pointer, doubling the distance covered. Resolved paths are not
    rewritten.
    """
    initial_cols = {
        "root": F.col("parent"),
        "hops": F.lit(1).cast("bigint"),
        "_arrived": F.lit(False),
    }
    paths = materialize(edges.withColumns(initial_cols))
    resolved = []
    while not (unresolved := paths.filter(~F.col("_arrived"))).isEmpty():
        all_paths = reduce(DataFrame.unionByName, resolved, paths)
        ancestors = all_paths.select(F.struct("node", *initial_cols).alias("_above"))
        updated_cols = {
            "root": F.coalesce("_above.root", "root"),
            "hops": F.col("hops") + F.coalesce("_above.hops", F.lit(0)),
            "_arrived": F.coalesce("_above._arrived", F.lit(True)),
        }
        joined = unresolved.join(
            ancestors, F.col("root.node") == F.col("_above.node"), "left"
        )
        resolved.append(paths.filter("_arrived"))
        paths = materialize(joined.withColumns(updated_cols).drop("_above"))
    return reduce(DataFrame.unionByName, resolved, paths).drop("_arrived")
