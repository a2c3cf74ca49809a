"""Tail probabilities of Student's t and chi-square distributions.

Test statistics are aggregated by Spark into one row per test; these vectorised helpers turn
that row into a p-value inside an Arrow-batched pandas UDF. They use the regularised
incomplete beta function (continued fraction, Lentz's method) and the regularised incomplete
gamma function (series below ``a + 1``, continued fraction above), as in standard numerical
texts (Press et al., Numerical Recipes, ch. 6).
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

_EPS = 1e-15
_TINY = 1e-300
_MAX_ITER = 500


def _beta_cf(a: float, b: float, x: float) -> float:
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = _TINY if abs(d) < _TINY else d
    d = 1.0 / d
    h = d
    for m in range(1, _MAX_ITER + 1):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = _TINY if abs(d) < _TINY else d
        c = 1.0 + aa / c
        c = _TINY if abs(c) < _TINY else c
        d = 1.0 / d
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = _TINY if abs(d) < _TINY else d
        c = 1.0 + aa / c
        c = _TINY if abs(c) < _TINY else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < _EPS:
            break
    return h


def regularized_beta(a: float, b: float, x: float) -> float:
    """I_x(a, b) for a, b > 0 and 0 <= x <= 1."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    ln_front = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
    front = math.exp(ln_front)
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _beta_cf(a, b, x) / a
    return 1.0 - front * _beta_cf(b, a, 1.0 - x) / b


def student_t_two_sided(t: float, dof: float) -> float:
    """P(|T| >= |t|) for Student's t with ``dof`` degrees of freedom."""
    if t is None or dof is None or not math.isfinite(t) or dof <= 0:
        return float("nan")
    x = dof / (dof + t * t)
    return regularized_beta(dof / 2.0, 0.5, x)


def regularized_gamma_upper(a: float, x: float) -> float:
    """Q(a, x) = Gamma(a, x) / Gamma(a) for a > 0, x >= 0."""
    if x <= 0.0:
        return 1.0
    gln = math.lgamma(a)
    if x < a + 1.0:
        ap, total, delta = a, 1.0 / a, 1.0 / a
        for _ in range(_MAX_ITER):
            ap += 1.0
            delta *= x / ap
            total += delta
            if abs(delta) < abs(total) * _EPS:
                break
        return 1.0 - total * math.exp(-x + a * math.log(x) - gln)
    b = x + 1.0 - a
    c = 1.0 / _TINY
    d = 1.0 / b
    h = d
    for i in range(1, _MAX_ITER + 1):
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        d = _TINY if abs(d) < _TINY else d
        c = b + an / c
        c = _TINY if abs(c) < _TINY else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < _EPS:
            break
    return math.exp(-x + a * math.log(x) - gln) * h


def chi_square_upper(stat: float, dof: float) -> float:
    """P(X >= stat) for a chi-square variable with ``dof`` degrees of freedom."""
    if stat is None or dof is None or not math.isfinite(stat) or dof <= 0:
        return float("nan")
    return regularized_gamma_upper(dof / 2.0, stat / 2.0)


def _apply(fn, a: pd.Series, b: pd.Series) -> pd.Series:
    out = np.full(len(a), np.nan)
    for i, (x, y) in enumerate(zip(a.to_numpy(dtype=float), b.to_numpy(dtype=float))):
        if not (np.isnan(x) or np.isnan(y)):
            out[i] = fn(float(x), float(y))
    return pd.Series(out)


def _t_p_batch(t: pd.Series, dof: pd.Series) -> pd.Series:
    return _apply(student_t_two_sided, t, dof)


def _chi2_p_batch(stat: pd.Series, dof: pd.Series) -> pd.Series:
    return _apply(chi_square_upper, stat, dof)


def t_two_sided_p(t: Column, dof: Column) -> Column:
    """Two-sided p-value column of a t statistic; null where t is null."""
    udf = pandas_udf(_t_p_batch, "double")
    return F.when(t.isNotNull() & dof.isNotNull(), udf(t.cast("double"), dof.cast("double")))


def chi_square_p(stat: Column, dof: Column) -> Column:
    """Upper-tail p-value column of a chi-square statistic; 1 when dof is 0."""
    udf = pandas_udf(_chi2_p_batch, "double")
    return F.when(dof <= 0, F.lit(1.0)).when(stat.isNotNull(), udf(stat.cast("double"), dof.cast("double")))
