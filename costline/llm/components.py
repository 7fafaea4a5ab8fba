"""Connected components of a link table, by repeated joins only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costline.llm.frames import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node in ``links`` (columns ``a`` and ``b`` of one type).

    Returns ``node`` and ``component``, the smallest node it is linked with, directly or not.  Links
    with a null end are ignored.  Each pass points the larger neighbours of a node, and then the node
    and its smaller neighbours, at the smallest one (alternating large and small stars), which takes a
    number of passes that grows with the logarithm of the component size.  Every pass is written to
    shared storage, so a lost executor repeats only its tasks.
    """
    high, low = F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")
    edges = stored(links.where("a <> b").select(high, low).distinct(), "links")
    state = _state(edges)
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        smallest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        nearest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(nearest, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(nearest))
        edges = stored(small.distinct(), "links")
        before, state = state, _state(edges)
        if state == before:
            break
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        edges.select("v", "v").distinct())


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")), F.bit_xor(F.xxhash64("v", "u"))).first())
