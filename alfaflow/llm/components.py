"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alfaflow.llm.staging import stage


def _toward_least(links: DataFrame, keep_larger: bool) -> DataFrame:
    """Hang neighbours of each node on the least node around it.

    With ``keep_larger`` only neighbours above the node move, else only those
    below it.  The least neighbour is a pre-aggregated minimum joined back, so
    a node with very many links is never gathered in one task.
    """
    if keep_larger:
        around = links.select("a", "b").union(links.select(F.col("b"), F.col("a")))
    else:
        around = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    moved = around.join(least, "a")
    if keep_larger:
        out = moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        out = moved.select("b", "least").union(least.select("a", "least")).toDF("a", "b")
    return out.where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """Component of each linked node: rows (node, component).

    ``links`` has two columns of longs; each row joins two nodes.  The
    component is its least node.  Alternates the large-star and small-star
    steps until every node hangs on the least one, which takes a number of
    passes logarithmic in the longest path.  Nodes without a link to another
    node are left out; null ends and repeated links are ignored.
    """
    links = stage(links.toDF("a", "b").where("a <> b").distinct(), "links")
    state = None
    while True:
        links = stage(_toward_least(_toward_least(links, True), False), "links")
        # The links have settled when neither their number nor their hash changes.
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct())
        state = now
