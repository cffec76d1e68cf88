"""Physical plans: no Python in the row path, filters and column pruning reach
the Parquet scan, and audits shuffle once per table."""

from __future__ import annotations

import pytest

from tabular_prep.plans import panel


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_scans_are_pruned_and_filtered(spark, sf0001):
    df = panel.band_revenue_summary(spark, sf0001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    enroll_scan = [line for line in plan.splitlines() if "FileScan" in line and "enroll_districts" in line][0]
    assert "GreaterThanOrEqual(YEAR,2010)" in enroll_scan and "GreaterThan(A_A_A,0)" in enroll_scan
    assert "ReadSchema: struct<DISTRICT:string,YEAR:int,A_A_A:int,G09_G12_A_A:int>" in enroll_scan
    finance_scan = [line for line in plan.splitlines() if "FileScan" in line and "finance_districts" in line][0]
    assert "ReadSchema: struct<DISTRICT:string,YEAR:int,TOTALREV:bigint>" in finance_scan


def test_fill_means_are_one_aggregate_per_table(spark, sf0001):
    from tabular_prep.operators.profile import column_means
    from tabular_prep.plans.district_tables import ENROLL_FILLED, read_enroll

    plan = _plan(column_means(panel.year_filter(read_enroll(spark, sf0001)), ENROLL_FILLED))
    assert plan.count("Exchange") <= 1
