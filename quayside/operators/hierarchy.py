"""Transitive closure of parent-child hierarchies that may contain dangling references or cycles."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.scratch import materialize


def build_ancestor_closure(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Return every (`node`, `ancestor`) pair with its distance in `hops`, including self-pairs at 0.

    `edges` has one row per scope and `node`; `parent` may be null or reference a missing node.
    Paths stop before revisiting a node. Each iteration joins a node's farthest known ancestor to
    that ancestor's own path (path doubling), so a path of n edges takes log2(n) iterations.
    """

    def select_pairs(ancestor_col: str, hops: int) -> DataFrame:
        return edges.select(
            *scope,
            "node",
            F.col(ancestor_col).alias("ancestor"),
            F.lit(hops).alias("hops"),
        )

    parents = select_pairs("parent", 1).filter(F.col("ancestor") != F.col("node"))
    closure = materialize(select_pairs("node", 0).unionByName(parents))
    depth = 1
    while not (frontier := closure.filter(F.col("hops") == depth)).isEmpty():
        ancestor_paths = closure.filter(F.col("hops") > 0).withColumnRenamed(
            "node", "_via"
        )
        extended_paths = (
            frontier.select(*scope, "node", F.col("ancestor").alias("_via"))
            .join(ancestor_paths, [*scope, "_via"])
            .select(*scope, "node", "ancestor", (F.col("hops") + depth).alias("hops"))
        )
        grouped_paths = closure.unionByName(extended_paths).groupBy(
            *scope, "node", "ancestor"
        )
        closure = materialize(grouped_paths.agg(F.min("hops").alias("hops")))
        depth = 2 * depth
    return closure
