"""Small numeric helpers evaluated per row (Arrow-batched).

The chi-square upper tail has no built-in SQL function; it is applied to
one statistic per tested column, so the work is tiny and vectorised with
numpy inside a pandas UDF.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType


def _gamma_q(a: float, x: float) -> float:
    """Regularised upper incomplete gamma Q(a, x) (series / continued fraction)."""
    if x < 0 or a <= 0:
        return float("nan")
    if x == 0:
        return 1.0
    gln = math.lgamma(a)
    if x < a + 1.0:
        term = 1.0 / a
        total = term
        ap = a
        for _ in range(10_000):
            ap += 1.0
            term *= x / ap
            total += term
            if abs(term) < abs(total) * 1e-15:
                break
        return max(0.0, 1.0 - total * math.exp(-x + a * math.log(x) - gln))
    b = x + 1.0 - a
    c = 1.0 / 1e-300
    d = 1.0 / b
    h = d
    for i in range(1, 10_000):
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        if abs(d) < 1e-300:
            d = 1e-300
        c = b + an / c
        if abs(c) < 1e-300:
            c = 1e-300
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-15:
            break
    return math.exp(-x + a * math.log(x) - gln) * h


def chi2_sf_value(stat: float, dof: float) -> float:
    if stat is None or dof is None or dof <= 0 or (isinstance(stat, float) and math.isnan(stat)):
        return float("nan")
    return _gamma_q(dof / 2.0, stat / 2.0)


@F.pandas_udf(DoubleType())
def chi2_upper_tail(stat: pd.Series, dof: pd.Series) -> pd.Series:
    """P(X >= stat) for X ~ chi-square(dof)."""
    out = np.array([chi2_sf_value(s, d) if pd.notna(s) and pd.notna(d) else np.nan
                    for s, d in zip(stat.to_numpy(dtype=float), dof.to_numpy(dtype=float))])
    return pd.Series(out)
