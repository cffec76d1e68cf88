"""Cleaning: mean imputation and masking of malformed values."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabular_prep.functions.expressions import is_digits, is_missing
from tabular_prep.operators.profile import column_means

INTEGRAL_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def fill_values(df: DataFrame, cols: Sequence[str]) -> dict[str, tuple[float | None, float | int | None]]:
    """``{column: (mean, fill_value)}`` from one aggregate over ``df``.

    The mean leaves out NULL and NaN. Integer columns are filled with the mean
    truncated toward zero, so the column keeps its type; floating columns get
    the mean itself. A column without any value has no fill (None).
    Only one number per column reaches the driver.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    row = column_means(df, cols).first()
    out: dict[str, tuple[float | None, float | int | None]] = {}
    for c in cols:
        mean = row[c]
        if mean is None or math.isnan(mean):
            out[c] = (mean, None)
        elif isinstance(types[c], INTEGRAL_TYPES):
            out[c] = (mean, int(math.trunc(mean)))
        else:
            out[c] = (mean, float(mean))
    return out


def impute_mean(
    df: DataFrame,
    cols: Sequence[str],
    fills: Mapping[str, tuple[float | None, float | int | None]] | None = None,
) -> DataFrame:
    """Replace NULL (and NaN in floating columns) by the column's fill value.

    ``fills`` comes from :func:`fill_values`; pass it when the means should come
    from other rows than the ones being filled, or to reuse one aggregate.
    Columns with no fill value stay as they are. Filling twice changes nothing.
    """
    fills = fills if fills is not None else fill_values(df, cols)
    types = {f.name: f.dataType for f in df.schema.fields}
    exprs = {}
    for c in cols:
        value = fills[c][1]
        if value is None:
            continue
        col = F.col(f"`{c}`")
        exprs[c] = F.when(is_missing(col, types[c]), F.lit(value).cast(types[c])).otherwise(col)
    return df.withColumns(exprs) if exprs else df


def mask_digit_values(df: DataFrame, col: str) -> DataFrame:
    """Set values that are only decimal digits to NULL; the rows stay."""
    c = F.col(col)
    return df.withColumn(col, F.when(~is_digits(c), c))
