"""Category encodings fitted on training rows and applied by joins.

Fitted level tables have one row per (column, level).  Their size depends
on the data, so they are joined without a forced broadcast: adaptive query
execution turns the join into a broadcast at run time when the measured
table is small, and keeps a shuffle join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.operators.clean import long_form


def categorical_long(df: DataFrame, cols: list[str], key: str = "row_id", null_as: str | None = None) -> DataFrame:
    t = long_form(df, key, cols, "string", value_name="level")
    if null_as is not None:
        t = t.withColumn("level", F.coalesce(F.col("level"), F.lit(null_as)))
    return t


def level_codes(train: DataFrame, cols: list[str], key: str = "row_id", null_as: str | None = "nan") -> DataFrame:
    """``(column, level, code)``: 0-based position among sorted distinct training levels."""
    levels = categorical_long(train, cols, key, null_as).where(F.col("level").isNotNull()) \
        .select("column", "level").distinct()
    order = Window.partitionBy("column").orderBy("level")
    return levels.withColumn("code", (F.row_number().over(order) - 1).cast("int"))


def ordinal_encode(train: DataFrame, test: DataFrame, cols: list[str], key: str = "row_id") -> DataFrame:
    codes = level_codes(train, cols, key, "nan")
    t = categorical_long(test, cols, key, "nan")
    return (t.join(codes, ["column", "level"], "left")
            .select(key, "column", F.coalesce(F.col("code"), F.lit(-1)).alias("code")))


def one_hot_long(train: DataFrame, test: DataFrame, cols: list[str], key: str = "row_id") -> DataFrame:
    """Indicators that are 1, in long form; the first sorted training level of each column is dropped."""
    kept = level_codes(train, cols, key, None).where(F.col("code") > 0)
    t = categorical_long(test, cols, key).where(F.col("level").isNotNull())
    return t.join(kept, ["column", "level"], "inner").select(
        key, F.concat_ws("_", F.col("column"), F.col("level")).alias("indicator"))


def first_levels(train: DataFrame, cols: list[str], key: str = "row_id") -> DataFrame:
    """Per column, the level of the training row with the smallest key among non-null values."""
    t = categorical_long(train, cols, key).where(F.col("level").isNotNull())
    return t.groupBy("column").agg(F.min_by("level", key).alias("replacement"))


def replace_unseen(train: DataFrame, test: DataFrame, cols: list[str], key: str = "row_id") -> DataFrame:
    """Cells whose non-null test level never occurs in training, with the replacement level."""
    seen = categorical_long(train, cols, key).where(F.col("level").isNotNull()).select("column", "level").distinct()
    t = categorical_long(test, cols, key).where(F.col("level").isNotNull())
    unseen = t.join(seen, ["column", "level"], "left_anti")
    return unseen.join(F.broadcast(first_levels(train, cols, key)), "column", "inner").select(
        key, "column", F.col("level").alias("original"), "replacement")


def level_shares(train: DataFrame, cols: list[str], key: str = "row_id", null_as: str = "missing") -> DataFrame:
    """``(column, level, count, share)`` over every training row."""
    t = categorical_long(train, cols, key, null_as)
    counts = t.groupBy("column", "level").agg(F.count(F.lit(1)).alias("count"))
    total = counts.groupBy("column").agg(F.sum("count").alias("_total"))
    return counts.join(F.broadcast(total), "column").withColumn(
        "share", F.col("count") / F.col("_total")).drop("_total")


def collapse_rare(train: DataFrame, test: DataFrame, cols: list[str], min_share: float = 0.05,
                  key: str = "row_id") -> DataFrame:
    """Test levels whose training share is below ``min_share`` become 'other'; unseen levels pass."""
    rare = level_shares(train, cols, key).where(F.col("share") < min_share).select(
        "column", "level", F.lit(True).alias("_rare"))
    t = categorical_long(test, cols, key, "missing")
    return (t.join(rare, ["column", "level"], "left")
            .select(key, "column", F.when(F.col("_rare"), F.lit("other")).otherwise(F.col("level")).alias("value")))


def count_encode(train: DataFrame, test: DataFrame, cols: list[str], min_share: float = 0.05,
                 key: str = "row_id") -> DataFrame:
    """Training frequency of each test row's folded level (0 when unseen)."""
    folded_train = collapse_rare(train, train, cols, min_share, key)
    counts = folded_train.groupBy("column", F.col("value").alias("level")).agg(F.count(F.lit(1)).alias("count"))
    folded_test = collapse_rare(train, test, cols, min_share, key).withColumnRenamed("value", "level")
    return (folded_test.join(counts, ["column", "level"], "left")
            .select(key, "column", "level", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count")))


def top_levels(df: DataFrame, col: str, n: int) -> DataFrame:
    """The n most frequent non-null levels, ties by level."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("count"))
    order = Window.orderBy(F.desc("count"), F.asc(col))
    return counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def keep_top(df: DataFrame, col: str, n: int) -> DataFrame:
    return df.join(F.broadcast(top_levels(df, col, n).select(col)), col, "left_semi")
