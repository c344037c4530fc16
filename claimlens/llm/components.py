"""Connected components via alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.llm.steps import store


def connected_components(links: DataFrame) -> DataFrame:
    """Map each ``node`` in ``links`` to its ``root``, the smallest node in its component.

    Self-loops are ignored. The iteration count is logarithmic in the size of the largest component,
    and the edge count never increases. Neighbours are aggregated to their minimum rather than
    collected, so there is no limit on node degree.
    """
    edges = store(
        links.toDF("a", "b")
        .filter("a <> b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS parent")
        .distinct()
    )
    while True:
        nodes = store(
            edges.union(edges.select("parent", "node"))
            .groupBy("node")
            .agg(
                F.least(F.min("parent"), "node").alias("root"),
                F.count("*").alias("degree"),
            )
        )
        if nodes.filter("root < node AND degree > 1").isEmpty():
            return nodes.select("node", "root")
        edges = store(_small_star_step(store(_large_star_step(edges, nodes))))


def _large_star_step(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    roots = nodes.selectExpr("node AS parent", "root")
    return edges.join(roots, "parent").selectExpr("node", "root AS parent").distinct()


def _small_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to the node's smallest parent."""
    roots = store(edges.groupBy("node").agg(F.min("parent").alias("root")))
    return (
        edges.join(roots, "node")
        .selectExpr("if(parent = root, node, parent) AS node", "root AS parent")
        .distinct()
    )
