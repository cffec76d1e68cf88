"""Forecasts of pupils per grade from a few made-up districts."""

from __future__ import annotations

import pytest

from tabular_prep.plans.grade_forecast import LADDER, forecast_grades


def _panel(spark, rows):
    """(LEAID, YEAR, pupils in kindergarten, pupils in grade 1); other grades are unknown."""
    schema = "LEAID bigint, YEAR int, " + ", ".join(f"{c} int" for c in LADDER)
    return spark.createDataFrame([(*row, *[None] * (len(LADDER) - 2)) for row in rows], schema)


def test_gaps_missing_counts_and_unnamed_districts(spark):
    rows = [
        (1, 2016, 100, 90), (1, 2017, 50, 80), (1, 2018, 10, 40), (1, 2019, 20, 8),
        (2, 2017, 30, 30), (2, 2019, 40, 40),  # no row for 2018
        (3, 2018, -1, 5), (3, 2019, None, 6),  # a negative count is missing
        (4, 2018, 0, 5), (4, 2019, 7, 6),  # nobody in the grade below
        (None, 2018, 10, 1), (None, 2019, 10, 20),
        (5, 2012, 10, 10),  # too old to count
    ]
    out = forecast_grades(_panel(spark, rows), [2019, 2020])
    assert out.columns == ["YEAR", "LEAID", "grade", "ratio", "forecast", "actual"]
    found = out.collect()
    assert len(found) == 12 * 9
    assert all(r.ratio is None and r.forecast is None and r.actual is None for r in found if r.grade > 1)
    got = {(r.LEAID, r.YEAR): (r.ratio, r.forecast, r.actual) for r in found if r.grade == 1}
    assert got == {
        (1, 2019): (pytest.approx(120 / 150), pytest.approx(8), 8),
        (1, 2020): (pytest.approx(128 / 160), pytest.approx(16), None),
        (2, 2020): (None, None, None),
        (3, 2019): (None, None, 6),
        (3, 2020): (None, None, None),
        (4, 2019): (None, None, 6),
        (4, 2020): (None, None, None),
        (None, 2019): (None, None, 20),
        (None, 2020): (2.0, 20.0, None),
    }


def test_rows_are_shuffled_once_and_before_they_are_divided_by_grade(spark):
    plan = forecast_grades(_panel(spark, [(1, 2018, 10, 10)]), [2018, 2019])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(") == 1
    assert plan.index("Generate ") < plan.index("Exchange hashpartitioning(")
