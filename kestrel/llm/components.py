"""Connected components of a link table, by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.tables import stored


def connected(links: DataFrame) -> DataFrame:
    """Smallest reachable id of every id in ``links`` (a, b): columns ``id`` and ``root``.

    Each round hangs every neighbour of an id on the smallest one known, which
    shortens chains by half or more; rounds end when the links no longer
    change.  Each one is written to the shared folder, so a lost executor costs one round.
    Ids without a link to another id have no row.
    """
    pairs = stored(_ordered(links))
    seen = None
    while (state := pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()) != seen:
        seen = state
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        wide = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b"))
        wide = _ordered(wide)
        least = wide.groupBy("a").agg(F.min("b").alias("least"))
        near = wide.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        pairs = stored(_ordered(near.unionByName(least.withColumnRenamed("least", "b"))))
    return pairs.select(F.col("a").alias("id"), F.col("b").alias("root")).unionByName(
        pairs.select(F.col("b").alias("id"), F.col("b").alias("root")).distinct())


def _ordered(links: DataFrame) -> DataFrame:
    """Each link once, its larger id first; links of an id to itself or to null go."""
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
