"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.sources.store import written


def _roots(parents: DataFrame) -> DataFrame:
    """Follow ``parent`` of every ``node`` to the end, doubling the distance each round."""
    while True:
        ahead = parents.select(F.col("node").alias("via"), F.col("parent").alias("next"))
        parents = written(
            parents.join(ahead, F.col("parent") == F.col("via")).select(
                "node", F.col("next").alias("parent"), (F.col("next") != F.col("parent")).alias("moved")
            ),
            "components",
        )
        if parents.filter("moved").isEmpty():
            return parents.select("node", "parent")


def connected_components(links: DataFrame) -> DataFrame:
    """Per linked node its component: ``node, component``, the component's smallest node.

    ``links`` has the columns ``a`` and ``b`` of any one orderable type; direction, repeats and
    links of a node to itself do not matter, and links with a null end are ignored. Every round
    hooks each node to its smallest neighbour, follows those hooks to their ends and merges
    what they join, until no link is left between two components. The number of rounds grows
    with the logarithm of the number of nodes, not with the length of a chain.

    Each step is written to shared storage, which also leaves Spark free to split the
    partition of a node with very many links when joining.
    """
    links = written(links.filter("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "components")
    labels = None
    while labels is None or not links.isEmpty():
        both = links.union(links.select("b", "a"))
        hooks = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("nearest"))
        parents = _roots(written(hooks.select("node", F.least("node", "nearest").alias("parent")), "components"))
        if labels is None:
            labels = parents.withColumnRenamed("parent", "component")
        else:
            merged = labels.join(parents, F.col("component") == parents["node"], "left")
            labels = written(merged.select(labels["node"], F.coalesce("parent", "component").alias("component")), "components")
        of_a, of_b = (parents.select(F.col("node").alias(f"node_{e}"), F.col("parent").alias(f"root_{e}")) for e in "ab")
        joined = links.join(of_a, F.col("a") == F.col("node_a")).join(of_b, F.col("b") == F.col("node_b"))
        merged_links = joined.filter("root_a != root_b").select(
            F.least("root_a", "root_b").alias("a"), F.greatest("root_a", "root_b").alias("b")
        )
        links = written(merged_links.distinct(), "components")
    return labels
