"""Generated-input checks of column expressions against plain Python."""

from __future__ import annotations

import math
import unicodedata

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from tabular_prep.functions.expressions import band, is_digits, poisson_cdf

CUTS = [0.3, 0.35]
LABELS = ["LOW", "MID", "HIGH"]


def _python_band(x):
    if x is None or math.isnan(x):
        return None
    for cut, label in zip(CUTS, LABELS):
        if x < cut:
            return label
    return LABELS[-1]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(st.none(), st.floats(allow_infinity=True)), min_size=1, max_size=30))
def test_band_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], T.StructType([T.StructField("v", T.DoubleType())]))
    got = [r[0] for r in df.select(band("v", CUTS, LABELS)).collect()]
    assert got == [_python_band(v) for v in values]


# Decimal digits of several scripts, letters, signs, spaces and superscripts,
# all in Unicode blocks that Java and Python classify the same way.
_CHARS = list("0123456789٠١٢٣٤٥٦٧٨٩०१२३४५६७८९０１２３aZ -+.²³½\n\t")


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet=st.sampled_from(_CHARS), max_size=5)), min_size=1, max_size=30))
def test_is_digits_matches_unicode_decimal_category(spark, values):
    df = spark.createDataFrame([(v,) for v in values], T.StructType([T.StructField("v", T.StringType())]))
    got = [r[0] for r in df.select(is_digits("v")).collect()]
    want = [bool(v) and all(unicodedata.category(ch) == "Nd" for ch in v) for v in values]
    assert got == want


@settings(max_examples=50, deadline=None)
@given(st.floats(min_value=0.0, max_value=200.0))
def test_poisson_cdf_mean_matches(mean):
    cdf = poisson_cdf(mean)
    pmf = [cdf[0]] + [b - a for a, b in zip(cdf, cdf[1:])]
    assert sum(k * p for k, p in enumerate(pmf)) == pytest.approx(mean, rel=1e-6, abs=1e-9)
