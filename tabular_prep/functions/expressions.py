"""Column expressions shared by the operators.

Everything here returns a ``Column`` built from Spark's built-in functions, so it
runs inside whole-stage generated code; no Python runs per row.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: ColumnOrName, dtype: DataType | None = None) -> Column:
    """NULL, or NaN when the column is floating point.

    NaN is only tested on float and double columns: under ANSI mode ``isnan`` on
    text would try to cast it and fail.
    """
    col = _col(c)
    if isinstance(dtype, (DoubleType, FloatType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def nan_to_null(c: ColumnOrName, dtype: DataType | None = None) -> Column:
    """The value, with NaN turned into NULL for floating-point columns."""
    col = _col(c)
    if isinstance(dtype, (DoubleType, FloatType)):
        return F.when(~F.isnan(col), col)
    return col


def ratio(num: ColumnOrName, den: ColumnOrName) -> Column:
    """Floating division; a zero or NULL divisor gives NULL instead of an error."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def is_digits(c: ColumnOrName) -> Column:
    """True when the text is non-empty and every character is a Unicode decimal digit.

    Signs, points, spaces, line breaks and superscripts give false, and so does
    NULL. ``\\A`` and ``\\z`` anchor the whole value (``$`` would accept a
    trailing line break).
    """
    return F.coalesce(_col(c).cast("string").rlike(r"\A\p{Nd}+\z"), F.lit(False))


def regex_extract(c: ColumnOrName, pattern: str, group: int) -> Column:
    """Capture group of the first match; '' without a match, NULL on NULL."""
    return F.regexp_extract(_col(c).cast("string"), pattern, group)


def band(c: ColumnOrName, cuts: Sequence[float], labels: Sequence[str]) -> Column:
    """Cut a number into labelled bands; a cut belongs to the band above it.

    ``labels`` has one more entry than ``cuts``. NULL and NaN give NULL.
    """
    if len(labels) != len(cuts) + 1:
        raise ValueError("band needs exactly one more label than cuts")
    col = _col(c)
    expr = None
    for cut, label in zip(cuts, labels[:-1]):
        cond = col < F.lit(cut)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    valid = col.isNotNull() & ~F.isnan(col.cast("double"))
    last = F.lit(labels[-1])
    return F.when(valid, last) if expr is None else F.when(valid, expr.otherwise(last))


def ordinal_encode(c: ColumnOrName, mapping: Mapping[str, int], default: int | None = None) -> Column:
    """Map exact values to integer codes; anything else, NULL included, to ``default``."""
    col = _col(c)
    expr = None
    for key, code in mapping.items():
        cond = col == F.lit(key)
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    default_col = F.lit(default).cast("int")
    return default_col if expr is None else expr.otherwise(default_col)


def keyed_uniform(purpose: str, seed: int, *keys: ColumnOrName) -> Column:
    """A uniform draw in [0, 1) that depends only on the key values.

    The draw is the first 32 bits of ``md5('<purpose>:<seed>:<key>...')``, so it
    is the same whatever the partitioning, on retries, and in any engine that
    has md5. Use a different purpose for every independent draw.
    """
    parts = [F.lit(purpose), F.lit(str(seed))] + [_col(k).cast("string") for k in keys]
    digest = F.md5(F.concat_ws(":", *parts))
    head = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return head.cast("double") / F.lit(4294967296.0)


# Uniform draws are multiples of this.
_SMALLEST_DRAW = 2.0**-53


def poisson_cdf(mean: float, tail: float = 1e-17) -> list[float]:
    """P(K <= j) for j = 0, 1, ... of a Poisson law, until the tail is negligible.

    Built in log space so large means do not underflow.
    """
    if mean < 0 or math.isnan(mean) or math.isinf(mean):
        raise ValueError(f"Poisson mean must be finite and non-negative, got {mean}")
    if mean == 0:
        return [1.0]
    cdf: list[float] = []
    total = 0.0
    j = 0
    log_mean = math.log(mean)
    while True:
        term = math.exp(-mean + j * log_mean - math.lgamma(j + 1))
        total += term
        cdf.append(min(total, 1.0))
        # Past the mode the terms only shrink; stop once they no longer move the sum.
        if total >= 1.0 or (j > mean and (term < tail or 1.0 - total < tail)):
            break
        j += 1
    return cdf


def poisson_count(u: Column, mean: float) -> Column:
    """Poisson count for a uniform draw ``u``: how many CDF values are at or below it.

    Values too small for any draw to fall below are counted beforehand, so the
    expression grows with the law's spread, not with its mean."""
    cdf = poisson_cdf(mean)
    certain = sum(p < _SMALLEST_DRAW for p in cdf)
    steps = F.array(*[F.lit(p) for p in cdf[certain:]])
    return F.size(F.filter(steps, lambda x: x <= u)) + certain
