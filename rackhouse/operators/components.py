"""Connected components of a graph held in a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rackhouse.session import checkpoint_dir

LINKS_IN_TASK = 100_000  # a smaller graph is spread over fewer tasks than the session's shuffle partitions


def connected_components(links: DataFrame) -> DataFrame:
    """Return (node, component) for links (a, b): component is the smallest node reachable, itself included.

    Alternates two steps until nothing changes: every node hands its smallest neighbour to its larger
    neighbours, then to its smaller ones. Each step is an aggregate and a join on the node, so a node
    with very many links is combined map-side and split across tasks. The joins ask for a merge, as a
    broadcast would send part of the graph through the driver in every step. No links give no rows; a link
    from a node to itself keeps the node. Every task of every step leaves files behind, so there are no more
    tasks than the number of links and the cores ask for.
    """
    checkpoint_dir(links.sparkSession)
    given = links.select("a", "b").distinct().checkpoint()  # what finds the links runs once
    tasks = max(links.sparkSession.sparkContext.defaultParallelism, given.count() // LINKS_IN_TASK)
    given = given.coalesce(tasks)
    nodes = given.select("a").union(given.select("b")).distinct()
    links = given.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().coalesce(tasks)
    state = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m")).coalesce(tasks).checkpoint()
        large = (both.where("b > a").join(least.hint("merge"), "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .coalesce(tasks).distinct().coalesce(tasks).checkpoint())
        least = large.groupBy("a").agg(F.min("b").alias("m")).coalesce(tasks).checkpoint()
        small = (large.join(least.hint("merge"), "a").select(F.col("b").alias("a"), F.col("m").alias("b")).coalesce(tasks)
                 .union(least).where("a <> b").distinct().coalesce(tasks).checkpoint())
        found = small.agg(F.count("*"), F.coalesce(F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")), F.lit(0))).first()
        links = small
        if found == state:
            break
        state = found
    return (nodes.join(links.hint("merge"), nodes["a"] == links["a"], "left")
            .select(nodes["a"].alias("node"), F.coalesce(links["b"], nodes["a"]).alias("component")).coalesce(tasks))
