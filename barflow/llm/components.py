"""Connected components of a link table: a distributed union-find.

Large-star and small-star steps alternate: each step points the neighbours of
a node at the smallest node around it, until every node points at the
smallest node of its component. A step is a grouped minimum joined back to
the links, so a node with many links is never gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.sources.storage import cut_lineage


def _star(pairs: DataFrame, keep_equal: bool) -> DataFrame:
    """Link every ``v`` of the pairs (u, v) to the smallest node around u."""
    pairs = cut_lineage(pairs)
    least = cut_lineage(pairs.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")))
    joined = pairs.join(least, "u")
    if keep_equal:  # small star: u moves too
        moved = joined.select(F.explode(F.array("u", "v")).alias("a"), F.col("m").alias("b"))
    else:
        moved = joined.where("v > u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    return moved.where("a <> b").distinct()


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node, root`` for every node that has a link to another node; ``root``
    is the smallest node its links reach. Links with a NULL end or from a node
    to itself join nothing; repeated links and either direction are fine."""
    links = links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a <> b")
    links = cut_lineage(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    state = None
    while True:
        found = links.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
        ).first()
        if tuple(found) == state or not found[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = tuple(found)
        both = links.select(
            F.explode(
                F.array(
                    F.struct(F.col("a").alias("u"), F.col("b").alias("v")),
                    F.struct(F.col("b").alias("u"), F.col("a").alias("v")),
                )
            ).alias("p")
        ).select("p.*")
        large = _star(both, keep_equal=False)
        down = large.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        links = cut_lineage(_star(down, keep_equal=True))
