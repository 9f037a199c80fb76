"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statframe.llm.storage import Workspace


def connected_components(links: DataFrame, work: Workspace) -> DataFrame:
    """Name every linked node by the smallest node that it can reach.

    ``links`` has two columns of one orderable type; direction, repeats and
    links of a node to itself do not matter. Returns ``node`` and ``root`` for
    every node but the roots. Union-find as alternating star steps: each node
    hands its neighbours to the smallest of them, until all links are stars.
    Links with a null end are left out.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    links = work.keep(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
                      .where(a.isNotNull() & b.isNotNull() & (a != b)).distinct())
    while not _all_stars(links):
        links = work.keep(_point_down(_point_up(links)))
    return links


def _all_stars(links: DataFrame) -> bool:
    """Whether each node has one link, to a root that has none itself."""
    ends = links.select("node", F.lit(1).alias("down")).union(links.select("root", F.lit(0)))
    seen = ends.groupBy("node").agg(F.sum("down").alias("down"), F.min("down").alias("least"))
    return seen.where((F.col("down") > 1) | ((F.col("down") == 1) & (F.col("least") == 0))).isEmpty()


def _point_up(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of its neighbours and itself."""
    both = links.union(links.select("root", "node"))
    low = both.groupBy("node").agg(F.least("node", F.min("root")).alias("low"))
    larger = links.select(F.col("root").alias("node"), F.col("node").alias("other"))
    return larger.join(low, "node").select(F.col("other").alias("node"), F.col("low").alias("root")).distinct()


def _point_down(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    low = links.groupBy("node").agg(F.min("root").alias("low"))
    moved = links.join(low, "node").where("root != low").select(F.col("root").alias("node"), F.col("low").alias("root"))
    return low.withColumnRenamed("low", "root").union(moved).distinct()
