"""Connected components of a link table, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoal.session import materialize


def _priority(node: str, n: int) -> Column:
    return F.struct(F.xxhash64(F.lit(n), F.col(node)).alias("p"), F.col(node).alias("node"))


def components(links: DataFrame) -> DataFrame:
    """(``node``, ``root``) for every node of the undirected links (``a``, ``b``), both longs.

    Nodes of one component share a root. Each pass gives every node a random
    priority and merges it into its neighbour of lowest priority, so the number of
    nodes falls by a constant factor and chains need as few passes as stars. A pass
    is written to the shared folder, which cuts the lineage. Links with a null end
    or from a node to itself are ignored.
    """
    links = materialize(links.select("a", "b").where("a <> b").distinct(), "links")
    passes: list[DataFrame] = []
    while not links.isEmpty():
        n = len(passes)
        both = links.union(links.select("b", "a"))
        merged = (
            both.groupBy("a")
            .agg(F.min(_priority("b", n)).alias("best"))
            .select(F.col("a").alias("node"), F.least("best", _priority("a", n))["node"].alias("root"))
        )
        merged = materialize(merged, "merged")
        passes.append(merged)
        a, b = (merged.select(F.col("node").alias(c), F.col("root").alias(f"{c}_root")) for c in "ab")
        links = materialize(
            links.join(a, "a").join(b, "b")
            .select(F.least("a_root", "b_root").alias("a"), F.greatest("a_root", "b_root").alias("b"))
            .where("a <> b").distinct(),
            "links",
        )
    if not passes:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    found = passes.pop()
    while passes:
        later = found.select(F.col("node").alias("root"), F.col("root").alias("last"))
        found = passes.pop().join(later, "root", "left").select("node", F.coalesce("last", "root").alias("root"))
    return found
