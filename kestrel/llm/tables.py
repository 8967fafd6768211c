"""Intermediate tables in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from kestrel.session import run_dir


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder and read again.

    This cuts its lineage as a checkpoint does, and tells the optimizer its
    size, so that small tables are broadcast and joined without a shuffle.
    """
    path = run_dir(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
