"""Driver-side distribution functions for a handful of per-feature statistics.

Spark SQL has no chi-square distribution; the statistics themselves are computed
by Spark, and only one number per feature arrives here.
"""

from __future__ import annotations

import math
from itertools import count

_EPS = 1e-15
_TINY = 1e-300


def _log_prefactor(a: float, x: float) -> float:
    return -x + a * math.log(x) - math.lgamma(a)


def _lower_series(a: float, x: float) -> float:
    """Regularised lower incomplete gamma P(a, x) by its power series (x < a + 1)."""
    term = 1.0 / a
    total = term
    denom = a
    while True:
        denom += 1.0
        term *= x / denom
        total += term
        if abs(term) < abs(total) * _EPS:
            break
    return total * math.exp(_log_prefactor(a, x))


def _upper_fraction(a: float, x: float) -> float:
    """Regularised upper incomplete gamma Q(a, x) by its continued fraction (x >= a + 1)."""
    b = x + 1.0 - a
    c = 1.0 / _TINY
    d = 1.0 / b
    h = d
    for i in count(1):
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        if abs(d) < _TINY:
            d = _TINY
        c = b + an / c
        if abs(c) < _TINY:
            c = _TINY
        d = 1.0 / d
        step = d * c
        h *= step
        if abs(step - 1.0) < _EPS:
            break
    return math.exp(_log_prefactor(a, x)) * h


def gamma_upper_regularized(a: float, x: float) -> float:
    """Q(a, x) = Gamma(a, x) / Gamma(a), computed directly in the tail."""
    if a <= 0:
        raise ValueError("shape must be positive")
    if x <= 0:
        return 1.0
    if x < a + 1.0:
        return max(0.0, 1.0 - _lower_series(a, x))
    return _upper_fraction(a, x)


def chi_square_upper_tail(statistic: float, dof: float) -> float:
    """P(X >= statistic) for a chi-square law with ``dof`` degrees of freedom.

    A feature with one category has no degrees of freedom and no evidence of
    association, so its tail probability is 1.
    """
    if statistic is None or dof is None or math.isnan(statistic):
        return float("nan")
    if dof <= 0:
        return 1.0
    return gamma_upper_regularized(dof / 2.0, statistic / 2.0)
