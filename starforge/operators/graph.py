"""Connected components of large graphs, as rounds of random contraction."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.session import scratch_dir


def _stored(frame: DataFrame, root: str) -> DataFrame:
    """The frame written under ``root`` and read back: computed once, lineage cut."""
    path = f"{root}/{uuid.uuid4().hex[:12]}"
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def pair_components(pairs: DataFrame) -> DataFrame:
    """Components of the graph given by links between two nodes.

    ``pairs`` has columns ``a`` and ``b`` of one type; the order within a pair, repeated
    pairs, pairs of a node with itself and pairs with a NULL change nothing beyond naming
    their nodes. Returns ``node`` and ``component`` (the smallest node reachable), one row
    for each node named in a pair without NULLs.

    Each round gives every node a random rank, replaces it by the lowest ranked node among
    itself and its neighbours, and drops links that became loops. That removes a constant
    share of the nodes on average, whatever the graph's shape, so long chains settle in a
    number of rounds that grows with the logarithm of their length. Tables are written to the
    session's checkpoint folder in every round.
    """
    spark = pairs.sparkSession
    root = scratch_dir(spark, "components")
    ways = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
    both = pairs.where("a IS NOT NULL AND b IS NOT NULL").select(F.explode(ways).alias("way")).select("way.*")
    links = _stored(both.distinct(), root)
    rounds: list[DataFrame] = []
    left = links
    while not rounds or not left.isEmpty():
        seed = F.lit(len(rounds))

        def rank(name: str, seed=seed):
            return F.struct(F.xxhash64(F.col(name), seed).alias("r"), F.col(name).alias("n"))

        near = left.groupBy("a").agg(F.min(rank("b")).alias("near"))
        chosen = F.when(F.col("near") < rank("a"), F.col("near.n")).otherwise(F.col("a"))
        reps = _stored(near.select("a", chosen.alias("rep")), root)
        of_b = reps.select(F.col("a").alias("b"), F.col("rep").alias("b_rep"))
        left = _stored(
            left.join(reps, "a").select(F.col("rep").alias("a"), "b").distinct()
            .join(of_b, "b").select("a", F.col("b_rep").alias("b")).where("a <> b").distinct(),
            root,
        )
        rounds.append(reps)
    labels = rounds[-1]
    for reps in reversed(rounds[:-1]):
        later = labels.select(F.col("a").alias("rep"), F.col("rep").alias("last"))
        labels = reps.join(later, "rep", "left").select("a", F.coalesce("last", "rep").alias("rep"))
    labels = _stored(labels, root)
    least = labels.groupBy("rep").agg(F.min("a").alias("component"))
    return labels.join(least, "rep").select(F.col("a").alias("node"), "component")


def connected_components(edges: DataFrame) -> DataFrame:
    """Components of the graph whose nodes share links.

    ``edges`` has columns ``node`` and ``link``; a row with a NULL link still makes its node
    a member (of its own component, unless other rows link it). Two nodes are connected
    when they share a link, transitively.

    Every node of a link is tied to the link's smallest node, never to all others, so a link
    shared by a huge number of nodes costs one row per node. Links of a single node are
    dropped first.

    Returns ``node``, ``component`` (smallest node of its component) and ``size``.
    """
    named = _stored(edges.select("node", "link").distinct(), scratch_dir(edges.sparkSession, "links"))
    shared = (
        named.where(F.col("link").isNotNull()).groupBy("link")
        .agg(F.min("node").alias("a"), F.max("node").alias("last")).where("a <> last")
    )
    pairs = named.join(shared, "link").select("a", F.col("node").alias("b"))
    found = pair_components(pairs)
    labels = named.select("node").distinct().join(found, "node", "left").select(
        "node", F.coalesce("component", "node").alias("component")
    )
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select("node", "component", F.col("size").cast("bigint").alias("size"))
