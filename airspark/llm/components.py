"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airspark.llm.storage import stored


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node around it: a row for each link, repeats included."""
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("least"))
    return (both.join(least, "a").where("b > a")
            .select(F.col("b").alias("a"), F.least("a", "least").alias("b")))


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("least"))
    return (down.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
            .union(least).distinct())


def _is_settled(links: DataFrame) -> bool:
    """Whether every larger node has one link, to a node that has none to smaller ones."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        links.groupBy("b").agg(F.lit(0), F.lit(1)))
    several = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up > 1 or up * down > 0")
    return several.count() == 0


def stars(links: DataFrame) -> DataFrame:
    """``a, b`` links of the same components, each from a node to the smallest one of its component.

    Alternates the two star steps until nothing is left to change. Each step
    keeps at most one link for each link before, so a node with many neighbours
    is a matter of partial minima, not of one long list.
    """
    links = links.where("a <> b").select("a", "b")
    while True:
        links = stored(_small_star(_large_star(links)), "stars")
        if _is_settled(links):
            return links


def members(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of such stars; a component is named by its smallest node."""
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``a, b`` links."""
    return members(stars(links))
