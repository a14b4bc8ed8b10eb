"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schemefit.llm.storage import stored


def _towards_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Replace each node's links by links to the smallest node around it.

    With ``larger_only`` the node's larger neighbours move, else its smaller ones and itself.
    Only one minimum per node is grouped, so a node may have any number of links.
    """
    if larger_only:
        links = links.union(links.select("b", "a"))
    else:
        links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    smallest = links.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    joined = links.join(smallest, "a")
    if larger_only:
        return joined.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    return joined.select(F.col("b").alias("a"), F.col("m").alias("b")).union(smallest.select("a", F.col("m").alias("b")))


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each node: (``node``, ``component``).

    ``links`` has the columns ``a`` and ``b``; direction and repeats do not matter.  Links are
    rewired towards small nodes in turn from larger and from smaller neighbours until they form
    stars, which takes a number of steps logarithmic in the number of nodes.
    """
    links = links.where(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links, mark = stored(links.distinct(), "component-links"), None
    while True:
        links = _towards_smallest(links, larger_only=True)
        links = _towards_smallest(links, larger_only=False)
        links = stored(links.where(F.col("a") != F.col("b")).distinct(), "component-links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark:
            break
        mark = now
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(links.select("b", "b").distinct().toDF("node", "component"))
