"""Connected components of a large undirected graph.

Random contraction: in every round each node picks, among itself and its
neighbours, the one with the smallest hash, and the graph is rewritten in terms
of the picked nodes.  A constant share of the nodes disappears per round
whatever the shape of the graph, so a chain of a million links needs about as
many rounds as a star of a million points, and the rounds grow with the
logarithm of the graph.  The picks of all rounds, followed from the last round
back to the first, name each node's component.

No step gathers a group: picks are minima (combined before the shuffle), and
each join meets a hub's many rows with one row, which adaptive execution splits.
Every round is written to the shared folder, so a lost executor costs one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outlay.sources.workspace import written


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest node reachable from each node that has a link.

    ``edges`` has columns ``src`` and ``dst`` of one orderable type; direction,
    repeats and links of a node to itself do not matter, and links with a null
    end are ignored.  Returns ``node`` and ``component``; nodes that only link
    to themselves, or have no link, are absent.
    """
    ends = lambda a, b: [F.least(a, b).alias("src"), F.greatest(a, b).alias("dst")]
    links = written(
        edges.where(F.col("src") != F.col("dst")).select(*ends(F.col("src"), F.col("dst"))).distinct(), "links"
    )
    rounds: list[DataFrame] = []
    while not links.isEmpty():
        order = lambda c: F.struct(F.xxhash64(F.lit(len(rounds)), c).alias("h"), c.alias("node"))
        both = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        picks = both.groupBy(F.col("src").alias("node")).agg(F.min(order(F.col("dst"))).alias("best"))
        picks = written(
            picks.select("node", F.least("best", order(F.col("node")))["node"].alias("pick")), "picks"
        )
        rounds.append(picks)
        links = written(
            links.join(picks.select(F.col("node").alias("src"), F.col("pick").alias("a")), "src")
            .join(picks.select(F.col("node").alias("dst"), F.col("pick").alias("b")), "dst")
            .where(F.col("a") != F.col("b"))
            .select(*ends(F.col("a"), F.col("b")))
            .distinct(),
            "links",
        )
    if not rounds:
        return links.select(F.col("src").alias("node"), F.col("dst").alias("component"))
    named = rounds.pop()
    while rounds:
        later = named.select(F.col("node").alias("pick"), F.col("pick").alias("last"))
        named = written(
            rounds.pop().join(later, "pick", "left").select("node", F.coalesce("last", "pick").alias("pick")), "picks"
        )
    smallest = written(named.groupBy("pick").agg(F.min(F.least("node", "pick")).alias("component")), "components")
    return named.join(smallest, "pick").select("node", "component")
