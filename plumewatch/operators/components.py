"""Connected components by randomised contraction (Boegeholz, Brand and Todor 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumewatch.sources.storage import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `node` and `component` for every node in the bigint edge list `(a, b)`, ignoring self-loops.

    Each component is labelled with one of its node IDs. Each iteration merges every node into the highest-degree node
    among itself and its neighbours, breaking near-ties randomly, until no edges remain. A star graph contracts in one
    iteration, and even a long path shrinks by a constant factor per iteration.
    """
    mappings: list[DataFrame] = []
    while not (edges := _deduplicate_edges(edges)).isEmpty():
        mappings.append(materialize(_choose_merge_targets(edges, seed=len(mappings))))
        for endpoint in ("a", "b"):
            edges = (
                edges.join(mappings[-1].toDF(endpoint, "merged"), endpoint)
                .drop(endpoint)
                .withColumnRenamed("merged", endpoint)
            )

    labels = mappings.pop() if mappings else edges.toDF("node", "component")
    for mapping in reversed(mappings):
        joined = mapping.join(labels.toDF("component", "final"), "component", "left")
        labels = joined.select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return labels


def _choose_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    neighbours = edges.selectExpr(
        "inline(array(struct(a AS node, b AS choice), struct(b AS node, a AS choice)))"
    )
    priority = F.shiftleft(F.floor(F.log2(F.count("*"))), 56) + F.shiftrightunsigned(
        F.xxhash64("choice", F.lit(seed)), 8
    )
    nodes = neighbours.groupBy("choice").agg(priority.alias("appeal"))
    candidates = neighbours.join(nodes, "choice").unionByName(
        nodes.withColumn("node", F.col("choice"))
    )
    return candidates.groupBy("node").agg(
        F.max_by("choice", "appeal").alias("component")
    )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.filter("a != b").select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return materialize(canonical_edges.distinct())
