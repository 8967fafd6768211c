"""Exact quantiles of many groups without gathering a group's values in one place.

Equal values are counted first.  Approximate quantiles then cut each group's
distinct values into ranges of about equal size; the exact row counts of the
ranges tell in which one a wanted rank lies, and only those few ranges are
put in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.session import checkpoint

RANGES = 64


def exact_quantiles(rows: DataFrame, by: list[str], value: str, shares: dict[str, float], interpolate: bool = True) -> DataFrame:
    """One row per group with a column for each named share, interpolated between neighbouring values.

    Without ``interpolate`` it is the least value that at least this share of the group does not exceed.

    Null values don't count.  Groups without a value, and rows with a null in
    ``by``, have no row.  Each group keeps a few hundred numbers, which are sent to all tasks.
    """
    # Every step below reads the counts, so they are kept: counting takes far longer than all the rest.
    counts = checkpoint(rows.where(F.col(value).isNotNull()).groupBy(*by, F.col(value).cast("double").alias("_v")).agg(
        F.count("*").alias("_n")))
    edges = counts.groupBy(*by).agg(F.percentile_approx("_v", [i / RANGES for i in range(1, RANGES)], 1000).alias("_edges"))
    ranged = counts.join(F.broadcast(edges), by).withColumn(
        "_range", F.size(F.filter("_edges", lambda edge: edge < F.col("_v")))).drop("_edges")
    held = ranged.groupBy(*by, "_range").agg(F.sum("_n").alias("_held"))
    # At most RANGES rows per group.
    upto = F.sum("_held").over(Window.partitionBy(*by).orderBy("_range"))
    total = F.sum("_held").over(Window.partitionBy(*by))
    held = held.select(*by, "_range", (upto - F.col("_held")).alias("_before"), upto.alias("_upto"), total.alias("_total"))
    place = {name: F.lit(share) * (F.col("_total") - 1) if interpolate
             else F.greatest(F.ceil(F.lit(share) * F.col("_total")) - 1, F.lit(0)).cast("double") for name, share in shares.items()}
    ranks = F.array_distinct(F.array(*(end(p).cast("long") for p in place.values() for end in (F.floor, F.ceil))))
    wanted = held.withColumn("_ranks", F.filter(ranks, lambda r: (r >= F.col("_before")) & (r < F.col("_upto")))).where(F.size("_ranks") > 0)
    inside = Window.partitionBy(*by, "_range").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    found = ranged.join(F.broadcast(wanted), [*by, "_range"]).withColumn("_last", F.col("_before") + F.sum("_n").over(inside))
    found = found.withColumn("_rank", F.explode(F.filter("_ranks", lambda r: (r < F.col("_last")) & (r >= F.col("_last") - F.col("_n")))))

    def quantile(p):
        low, high = (F.max(F.when(F.col("_rank") == end(p).cast("long"), F.col("_v"))) for end in (F.floor, F.ceil))
        at = F.max(p)
        return F.when(F.floor(at) == F.ceil(at), low).otherwise((F.ceil(at) - at) * low + (at - F.floor(at)) * high)

    return found.groupBy(*by).agg(*(quantile(p).alias(name) for name, p in place.items()))
