"""Tail probabilities of the normal, chi-square and Student t distributions.

The rank tests reduce a whole table to a handful of statistics on the
cluster; only those few result rows reach these functions, through
Arrow-batched pandas UDFs.  The special functions are the textbook series
and continued-fraction expansions of the regularized incomplete gamma and
beta functions.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType
from .._shipping import ship_by_value

ship_by_value(__name__)

_EPS = 1e-15
_TINY = 1e-300
_MAX_ITER = 10000


def normal_upper_tail(z: float) -> float:
    """P(Z > z) for a standard normal Z."""
    return 0.5 * math.erfc(z / math.sqrt(2.0))


def _lower_gamma_series(a: float, x: float) -> float:
    """Regularized lower incomplete gamma P(a, x) by its power series (x < a + 1)."""
    term = 1.0 / a
    total = term
    ap = a
    for _ in range(_MAX_ITER):
        ap += 1.0
        term *= x / ap
        total += term
        if abs(term) < abs(total) * _EPS:
            break
    return total * math.exp(-x + a * math.log(x) - math.lgamma(a))


def _upper_gamma_fraction(a: float, x: float) -> float:
    """Regularized upper incomplete gamma Q(a, x) by continued fraction (x >= a + 1)."""
    b = x + 1.0 - a
    c = 1.0 / _TINY
    d = 1.0 / b
    h = d
    for i in range(1, _MAX_ITER):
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
    return math.exp(-x + a * math.log(x) - math.lgamma(a)) * h


def chi2_upper_tail(x: float, dof: float) -> float:
    """P(X > x) for X chi-square with ``dof`` degrees of freedom."""
    if x <= 0:
        return 1.0
    a, hx = dof / 2.0, x / 2.0
    if hx < a + 1.0:
        return max(0.0, 1.0 - _lower_gamma_series(a, hx))
    return _upper_gamma_fraction(a, hx)


def _beta_fraction(a: float, b: float, x: float) -> float:
    """Continued fraction of the regularized incomplete beta (modified Lentz)."""
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c = 1.0
    d = 1.0 - qab * x / qap
    d = _TINY if abs(d) < _TINY else d
    d = 1.0 / d
    h = d
    for m in range(1, _MAX_ITER):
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


def regularized_beta(x: float, a: float, b: float) -> float:
    """I_x(a, b)."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    front = math.exp(math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
                     + a * math.log(x) + b * math.log1p(-x))
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _beta_fraction(a, b, x) / a
    return 1.0 - front * _beta_fraction(b, a, 1.0 - x) / b


def t_two_sided_p(t: float, dof: float) -> float:
    """P(|T| > |t|) for Student's T with ``dof`` degrees of freedom."""
    if math.isinf(t):
        return 0.0
    return regularized_beta(dof / (dof + t * t), dof / 2.0, 0.5)


def _map2(f, a: pd.Series, b: pd.Series) -> pd.Series:
    out = [None if (pd.isna(x) or pd.isna(y)) else f(float(x), float(y)) for x, y in zip(a, b)]
    return pd.Series(out, dtype="float64")


@pandas_udf(DoubleType())
def _normal_upper_tail_udf(z: pd.Series) -> pd.Series:
    return pd.Series([None if pd.isna(x) else normal_upper_tail(float(x)) for x in z], dtype="float64")


@pandas_udf(DoubleType())
def _chi2_upper_tail_udf(x: pd.Series, dof: pd.Series) -> pd.Series:
    return _map2(chi2_upper_tail, x, dof)


@pandas_udf(DoubleType())
def _t_two_sided_udf(t: pd.Series, dof: pd.Series) -> pd.Series:
    return _map2(t_two_sided_p, t, dof)


def normal_upper_tail_col(z: Column) -> Column:
    """Column version of :func:`normal_upper_tail` (for small result rows)."""
    return _normal_upper_tail_udf(z)


def chi2_upper_tail_col(x: Column, dof: Column) -> Column:
    """Column version of :func:`chi2_upper_tail` (for small result rows)."""
    return _chi2_upper_tail_udf(x, dof)


def t_two_sided_col(t: Column, dof: Column) -> Column:
    """Column version of :func:`t_two_sided_p` (for small result rows)."""
    return _t_two_sided_udf(t, dof)
