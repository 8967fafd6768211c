"""Helpers for column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def computed_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once for each row.

    The optimizer may copy an expression to every place that names its
    column, also into a function that runs for each element of an array.  A
    lambda variable can't be copied so.
    """
    return F.get(F.transform(F.array(value), use), F.lit(0))
