"""Cleaning and training-fitted statistics for tabular features.

Wide tables are turned into the long form ``(key, column, value)`` with
``unpivot`` so that one aggregation grouped by ``column`` fits a statistic
for every column at once (one job, partial aggregation on the map side)
instead of one job per column.  Fitted statistics have one row per column,
a size fixed by the schema, so they are broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.operators.quantiles import exact_quantiles

INF = float("inf")


def finite_or_null(c) -> Column:
    """The value as a double when it is finite; null for null, NaN and ±inf."""
    x = (F.col(c) if isinstance(c, str) else c).cast("double")
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(INF)), x)


def is_missing(df: DataFrame, name: str) -> Column:
    """Null, or NaN in a floating-point column."""
    dtype = df.schema[name].dataType
    c = F.col(f"`{name}`")
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def long_form(df: DataFrame, key: str, cols: list[str], value_type: str = "double",
              column_name: str = "column", value_name: str = "value") -> DataFrame:
    """Unpivot ``cols`` into ``(key, column, value)``; nulls are kept."""
    cast = df.select(key, *[F.col(c).cast(value_type).alias(c) for c in cols])
    return cast.unpivot([key], cols, column_name, value_name)


def numeric_stats(train: DataFrame, cols: list[str], key: str = "row_id") -> DataFrame:
    """Per column over finite training values: n, mean, population std, min and max."""
    values = long_form(train, key, cols).withColumn("value", finite_or_null("value"))
    return (values.where(F.col("value").isNotNull())
            .groupBy("column").agg(
                F.count("value").alias("n"),
                F.avg("value").alias("mean"),
                F.stddev_pop("value").alias("std"),
                F.min("value").alias("min"),
                F.max("value").alias("max")))


def with_stats(long_df: DataFrame, stats: DataFrame) -> DataFrame:
    """Attach per-column statistics (one row per column, so broadcast)."""
    return long_df.join(F.broadcast(stats), "column", "left")


def impute_median(train: DataFrame, test: DataFrame, cols: list[str], key: str = "row_id") -> DataFrame:
    values = long_form(train, key, cols).withColumn("value", finite_or_null("value"))
    stats = exact_quantiles(values, ["column"], "value", {"median": 0.5})
    t = with_stats(long_form(test, key, cols), stats)
    return t.select(key, "column", F.coalesce(finite_or_null("value"), F.col("median")).alias("value"))


def impute_mean_clamp(train: DataFrame, test: DataFrame, cols: list[str], key: str = "row_id") -> DataFrame:
    stats = numeric_stats(train, cols, key).select("column", "mean", "min", "max")
    t = with_stats(long_form(test, key, cols), stats)
    v = F.col("value")
    out = (F.when(v == F.lit(INF), F.col("max"))
           .when(v == F.lit(-INF), F.col("min"))
           .when(v.isNull() | F.isnan(v), F.col("mean"))
           .otherwise(v))
    return t.select(key, "column", out.alias("value"))


def standard_scale(train: DataFrame, test: DataFrame, cols: list[str], key: str = "row_id") -> DataFrame:
    stats = numeric_stats(train, cols, key).select("column", "mean", "std")
    t = with_stats(long_form(test, key, cols), stats)
    dev = F.when(F.col("std") == 0, F.lit(1.0)).otherwise(F.col("std"))
    return t.select(key, "column", ((finite_or_null("value") - F.col("mean")) / dev).alias("value"))


def minmax_scale(train: DataFrame, test: DataFrame, cols: list[str], key: str = "row_id") -> DataFrame:
    stats = numeric_stats(train, cols, key).select("column", "min", "max")
    t = with_stats(long_form(test, key, cols), stats)
    x = finite_or_null("value")
    span = F.col("max") - F.col("min")
    out = F.when(x.isNull(), F.lit(None).cast("double")) \
        .when(span == 0, F.lit(0.0)) \
        .otherwise((x - F.col("min")) / span)
    return t.select(key, "column", out.alias("value"))


def fill_categories(df: DataFrame, cols: list[str], key: str = "row_id", fill: str = "missing") -> DataFrame:
    t = long_form(df, key, cols, "string")
    return t.select(key, "column", F.coalesce(F.col("value"), F.lit(fill)).alias("value"))


def dedup_groups(df: DataFrame, key: str) -> DataFrame:
    """Whole-row duplicates apart from ``key``: the smallest key of each group and the group size.

    Grouping on the raw columns treats null = null and NaN = NaN, and
    compares strings exactly, with partial aggregation before the shuffle.
    """
    cols = [c for c in df.columns if c != key]
    return df.groupBy(*[F.col(f"`{c}`") for c in cols]).agg(
        F.min(key).alias(key), F.count(F.lit(1)).alias("copies")).select(key, "copies")


def align_columns(df: DataFrame, layout: list[str], fill=0) -> DataFrame:
    """Columns in the fitted layout order: absent ones added as ``fill``, extra ones dropped."""
    present = set(df.columns)
    return df.select(*[F.col(f"`{c}`") if c in present else F.lit(fill).alias(c) for c in layout])
