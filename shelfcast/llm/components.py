"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.common import stored


def _to_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of each node ``a`` to the smallest of them all.

    With ``larger_only`` just the neighbours above ``a`` are linked anew.
    """
    least = links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
    near = links.join(least, "a")
    if larger_only:
        near = near.filter(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("root").alias("b"))
    else:
        both = F.array(F.struct("b", "root"), F.struct(F.col("a").alias("b"), "root"))
        near = near.select(F.explode(both).alias("x"))
        near = near.select(F.col("x.b").alias("a"), F.col("x.root").alias("b"))
    return near.filter(F.col("a") != F.col("b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """``(a, b)`` links of comparable ids to ``(node, root)``, root being the smallest id reached.

    Only nodes other than their root are listed.  Two steps alternate: every
    node links its larger neighbours to its smallest one, then its smaller
    ones, until each component is a star.  A step never makes more links than
    there are, and the smallest neighbour is found by partial minima, so a node
    with very many links does not gather them in one task.
    """
    links = stored(links.filter(F.col("a") != F.col("b")), "links")
    before = None
    while True:
        both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_smallest(both, larger_only=True)
        down = large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        links = stored(_to_smallest(down, larger_only=False), "links")
        now = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
