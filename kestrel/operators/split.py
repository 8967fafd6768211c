"""Reproducible stratified folds and holdout splits.

A fold is a function of (seed, key) and the class sizes only, so the
assignment does not depend on partitioning or on the order rows arrive in.
A plain ``row_number`` over each class would send a whole class to one
task; instead rows are spread over hash buckets, ranked inside each
(class, bucket) in parallel, and shifted by the running size of the
earlier buckets, which is computed on the tiny (class, bucket) count table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 512


def _seeded_hash(key_col: str, seed: int):
    return F.xxhash64(F.lit(seed), F.col(key_col))


def stratified_rank(df: DataFrame, label: str, key: str, seed: int = 42,
                    buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Add ``_rank``: a seeded random 0-based position of each row within its class."""
    h = _seeded_hash(key, seed)
    base = df.withColumn("_h", h).withColumn("_b", F.pmod(F.col("_h"), F.lit(buckets)))
    within = Window.partitionBy(label, "_b").orderBy("_h", key)
    ranked = base.withColumn("_r", F.row_number().over(within) - 1)
    sizes = base.groupBy(label, "_b").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(label).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_off", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    return (ranked.join(offsets, [label, "_b"], "inner")
            .withColumn("_rank", F.col("_off") + F.col("_r"))
            .drop("_h", "_b", "_r", "_off"))


def stratified_folds(df: DataFrame, label: str, key: str, k: int = 5, seed: int = 42,
                     fold_col: str = "fold") -> DataFrame:
    """Assign each row a fold in 0..k-1; per class the fold sizes differ by at most one."""
    ranked = stratified_rank(df, label, key, seed)
    return ranked.withColumn(fold_col, F.pmod(F.col("_rank"), F.lit(k)).cast("int")).drop("_rank")


def stratified_holdout(df: DataFrame, label: str, key: str, test_fraction: float = 0.2,
                       seed: int = 42, split_col: str = "split") -> DataFrame:
    """Exact per-class holdout: ceil(fraction * n) test rows, shared by largest remainder."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("_nc"))
    whole = Window.partitionBy()
    quotas = (counts
              .withColumn("_n", F.sum("_nc").over(whole))
              .withColumn("_t", F.ceil(F.col("_n") * F.lit(test_fraction)))
              .withColumn("_exact", F.col("_t") * F.col("_nc") / F.col("_n"))
              .withColumn("_q", F.floor("_exact"))
              .withColumn("_rem", F.col("_exact") - F.col("_q"))
              .withColumn("_left", F.col("_t") - F.sum("_q").over(whole))
              .withColumn("_order", F.row_number().over(
                  Window.orderBy(F.desc("_rem"), F.col(label))))
              .withColumn("_quota", F.col("_q") + F.when(F.col("_order") <= F.col("_left"), 1).otherwise(0))
              .select(label, "_quota"))
    ranked = stratified_rank(df, label, key, seed)
    return (ranked.join(quotas, label, "inner")
            .withColumn(split_col, F.when(F.col("_rank") < F.col("_quota"), "test").otherwise("train"))
            .drop("_rank", "_quota"))
