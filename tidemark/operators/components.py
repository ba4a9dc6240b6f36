"""Connected groups of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.sources.tables import stored


def connected_groups(links: DataFrame) -> DataFrame:
    """(node, group) for every node of ``links`` (a, b); the group is its least node.

    In each round a node takes the least group among itself and its neighbours
    and then its group's own group, so long chains shorten by half.  Only tables
    of nodes and links move, and a node with many links is reduced in each task
    before the exchange.  The tables are merged where they are stored: a broadcast
    would send all nodes through the driver again in each round.  ``links`` is computed
    once, however costly.
    """
    ways = [F.struct(F.col(x).alias("node"), F.col(y).alias("other")) for x, y in ("ab", "ba")]
    both = stored(links.select(F.inline(F.array(*ways))).distinct(), "links")
    groups = stored(both.groupBy("node").agg(F.least("node", F.min("other")).alias("group")), "groups")
    while True:
        offers = (both.join(groups.select(F.col("node").alias("other"), "group").hint("merge"), "other")
                  .select("node", "group", F.lit(None).alias("old"))
                  .union(groups.select("node", "group", F.col("group").alias("old"))))
        nearer = offers.groupBy("node").agg(F.min("group").alias("near"), F.max("old").alias("old"))
        jumped = (nearer.join(groups.select(F.col("node").alias("near"), F.col("group").alias("far")).hint("merge"), "near")
                  .select("node", F.least("near", "far").alias("group"), "old"))
        after = stored(jumped, "groups")
        groups = after.select("node", "group")
        if after.where("group != old").isEmpty():
            return groups
