"""Connected components of linked records by star contraction.

Every round first links each node's larger neighbours to its smallest one,
then does the same for smaller neighbours, so that components turn into stars
around their smallest member. The number of rounds grows with the logarithm of
the longest chain, not with its length. Each round is stored in the shared
scratch folder, which keeps lineage short, and the one before it is deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.session import Scratch


def _smallest(pairs: DataFrame) -> DataFrame:
    """For every ``u``, its smallest neighbour ``v`` or itself, joined back to all its pairs as ``least``."""
    return pairs.join(pairs.groupBy("u").agg(F.min("v").alias("m")), "u").withColumn("least", F.least("u", "m"))


def linked_components(pairs: DataFrame, scratch: Scratch) -> DataFrame:
    """``id`` and ``component`` (smallest id reachable) of every id in ``pairs`` (``a``, ``b``) that has a link to another."""
    link = pairs.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    stars, before = scratch.store(link, "stars"), None
    while True:
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()
        small = _smallest(large).select(F.explode(F.array(F.struct(F.col("u"), F.col("least")), F.struct(F.col("v").alias("u"), F.col("least")))).alias("e"))
        after = scratch.store(small.select("e.u", F.col("e.least").alias("v")).where("u <> v").distinct(), "stars")
        scratch.drop(stars)
        stars = after
        state = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == before:
            return stars.select(F.col("u").alias("id"), F.col("v").alias("component")).unionByName(stars.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct())
        before = state


def connected_components(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Component label (smallest member id) for every node.

    ``nodes`` has one column ``id`` (bigint, unique); ``edges`` has ``id`` and
    ``link`` (a key shared by linked nodes, never NULL). Returns ``id`` and
    ``component``.
    """
    first = edges.groupBy("link").agg(F.min("id").alias("b"))
    labels = linked_components(edges.join(first, "link").select(F.col("id").alias("a"), "b"), Scratch(nodes.sparkSession))
    return nodes.select("id").join(labels, "id", "left").select("id", F.coalesce("component", "id").alias("component"))
