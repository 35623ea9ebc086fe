"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.corpus import hint_shuffle_join, store
from quayside.scratch import frees_scratch


@frees_scratch
def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in the two-column `edges` with its `component`, the smallest reachable node.

    Self-loops and edges with a null endpoint are ignored. Each iteration uses a partially aggregated
    minimum and a join that Spark can split on skew, so a high-degree node is never concentrated in
    one task. Each result is materialized to shared storage. The algorithm converges when the graph
    is a set of stars; the number of iterations is logarithmic in the graph size.
    """
    edges = _orient_edges(edges.toDF("node", "other"))
    for is_large_star in cycle((True, False)):
        symmetric_edges = edges.union(edges.select("other", "node"))
        neighbours = store(
            symmetric_edges.groupBy("node").agg(
                F.min("other").alias("low"), F.max("other").alias("high")
            )
        )
        labels = neighbours.select("node", F.least("node", "low").alias("component"))
        if neighbours.filter(
            (F.col("low") < F.col("node")) & (F.col("low") != F.col("high"))
        ).isEmpty():
            return labels
        if is_large_star:
            new_edges = (
                edges.toDF("other", "node")
                .join(hint_shuffle_join(labels), "node")
                .select("other", "component")
            )
        else:
            new_edges = (
                edges.join(hint_shuffle_join(labels), "node")
                .select("other", "component")
                .union(labels)
            )
        edges = store(_orient_edges(new_edges.toDF("node", "other")).distinct())


def _orient_edges(edges: DataFrame) -> DataFrame:
    valid_edges = edges.filter(F.col("node") != F.col("other"))
    return valid_edges.select(
        F.greatest("node", "other").alias("node"),
        F.least("node", "other").alias("other"),
    )
