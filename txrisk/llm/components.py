"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.session import work_root


def component_roots(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a long, b long); root is the smallest node reachable.

    Each round points the larger neighbours of every node at its smallest one,
    then does the same among the smaller neighbours, until all components are
    stars. The number of rounds grows with the logarithm of a component's
    size. Every round is checkpointed to the shared folder. Links with a null
    end or from a node to itself tell nothing and are left out; a node without
    links to others has no row.
    """
    work_root(links.sparkSession)
    links = links.where("a <> b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct().checkpoint()
    state = None
    while True:
        both = links.unionByName(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
        smallest = both.groupBy("node").agg(F.min("root").alias("least"))
        large = both.join(smallest, "node").where("root > node").select(
            F.col("root").alias("node"), F.least("least", "node").alias("root")).distinct()
        smallest = large.groupBy("node").agg(F.min("root").alias("least"))
        links = large.join(smallest, "node").select(
            F.explode(F.array(
                F.struct("node", F.col("least").alias("root")),
                F.struct(F.col("root").alias("node"), F.col("least").alias("root")))).alias("link")
        ).select("link.*").where("node <> root").distinct().checkpoint()
        found = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if found == state:
            return links
        state = found
