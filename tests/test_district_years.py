"""District-years matched by id: the published panel, peer groups and forecasts."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabular_prep.plans import district_years, landing
from tabular_prep.plans.district_tables import ENROLL_SCHEMA, FINANCE_SCHEMA
from tabular_prep.session import Report
from tests.compare import assert_same, duck


def _rows(spark, schema, rows):
    full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(full, schema)


def _row(key, leaid, year, day, **values):
    return {"PRIMARY_KEY": key, "LEAID": leaid, "YEAR": year, "STATE": "OHIO", "LOADED_AT": dt.datetime(2020, 1, day), **values}


def test_panel_rows_match_by_id_whatever_the_spelling(spark):
    enroll = _rows(spark, ENROLL_SCHEMA, [
        _row("a", 1, 2012, 1, DISTRICT="OLD NAME", A_A_A=100, G09_G12_A_A=10),
        _row("b", 1, 2012, 1, DISTRICT="Akron", A_A_A=100, G09_G12_A_A=32),  # same load, greater key
        _row("c", 2, 2012, 1, DISTRICT="123", A_A_A=0, G09_G12_A_A=5),
        _row("d", 3, None, 1, DISTRICT="NO YEAR"),
    ])
    finance = _rows(spark, FINANCE_SCHEMA, [
        _row("x", 1, 2012, 1, DISTRICT="AKRON CITY", TOTALREV=5),
        _row("w", 1, 2012, 2, DISTRICT="AKRON CITY", TOTALREV=7),
        _row("y", 4, 2012, 1, DISTRICT="DAYTON", TOTALREV=9),
    ])
    got = {r.LEAID: r for r in district_years.match_district_years(enroll, finance).collect()}
    assert {k: (r.coverage, r.DISTRICT, r.high_prop, r.Edu_group, r.TOTALREV) for k, r in got.items()} == {
        1: ("both", "Akron", 0.32, "MID", 7),
        2: ("enroll_only", "123", None, None, None),
        4: ("finance_only", "DAYTON", None, None, 9),
    }


PANEL_SQL = """
WITH e AS (SELECT * FROM enroll_latest WHERE "YEAR" IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY LEAID, "YEAR" ORDER BY LOADED_AT DESC, PRIMARY_KEY DESC) = 1),
f AS (SELECT * FROM finance_latest WHERE "YEAR" IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY LEAID, "YEAR" ORDER BY LOADED_AT DESC, PRIMARY_KEY DESC) = 1),
j AS (SELECT coalesce(e.LEAID, f.LEAID) AS LEAID, coalesce(e."YEAR", f."YEAR") AS "YEAR",
  CASE WHEN f.LEAID IS NULL THEN 'enroll_only' WHEN e.LEAID IS NULL THEN 'finance_only' ELSE 'both' END AS coverage,
  coalesce(e.STATE, f.STATE) AS STATE, coalesce(e.DISTRICT, f.DISTRICT) AS DISTRICT, A_A_A, G09_G12_A_A,
  CASE WHEN A_A_A > 0 AND G09_G12_A_A > 0 AND G09_G12_A_A < A_A_A THEN G09_G12_A_A / A_A_A::DOUBLE END AS high_prop,
  TOTALREV, TFEDREV, TSTREV, TLOCREV, TOTALEXP
  FROM e FULL JOIN f ON e.LEAID = f.LEAID AND e."YEAR" = f."YEAR")
SELECT LEAID, "YEAR", coverage, STATE, DISTRICT, A_A_A, G09_G12_A_A, high_prop,
  CASE WHEN high_prop < 0.3 THEN 'LOW' WHEN high_prop < 0.35 THEN 'MID' WHEN high_prop IS NOT NULL THEN 'HIGH' END AS Edu_group,
  TOTALREV, TFEDREV, TSTREV, TLOCREV, TOTALEXP FROM j
"""


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_published_panel_matches_sql(spark, request, scratch, which):
    folder = request.getfixturevalue(which)
    con = duck(folder)
    for kind, job in (("enroll", landing.enroll_upsert_from_landing), ("finance", landing.finance_upsert_from_landing)):
        job(spark, folder).write.parquet(f"{scratch}/{kind}")
        con.execute(f"CREATE VIEW {kind}_latest AS SELECT * FROM read_parquet('{scratch}/{kind}/*.parquet')")
    assert_same(district_years.district_panel_publish(spark, folder), con, PANEL_SQL)


def test_repair_is_exact_and_stable(spark):
    base = {f"G{g:02d}_A_A": 10 for g in range(1, 13)} | {"G01_G08_A_A": 80, "G09_G12_A_A": 40}
    rows = [
        base | {"G03_A_A": None, "G09_G12_A_A": -2},  # both groups restored
        base | {"G03_A_A": -1, "G01_G08_A_A": 60},  # the others exceed the total
        base | {"G09_A_A": None, "G10_A_A": -9},  # two gaps
        base | {"G09_A_A": 2**31 - 1, "G09_G12_A_A": None},  # total beyond int
        base | {"G01_G08_A_A": 7},  # known, though it does not add up
    ]
    table = _rows(spark, ENROLL_SCHEMA, [_row(str(i), i, 2012, 1, **r) for i, r in enumerate(rows)])
    once = district_years.repair_counts(table)
    got = {r.LEAID: r for r in once.collect()}
    assert [got[i].n_repaired for i in range(5)] == [2, 0, 0, 0, 0]
    assert (got[0].G03_A_A, got[0].G09_G12_A_A) == (10, 40)
    assert got[1].G03_A_A is None and got[2].G10_A_A is None and got[3].G09_G12_A_A is None
    assert got[4].G01_G08_A_A == 7
    again = district_years.repair_counts(once.drop("n_repaired"))
    assert again.agg(F.sum("n_repaired")).first()[0] == 0
    assert sorted(again.drop("n_repaired").collect()) == sorted(once.drop("n_repaired").collect())


@pytest.mark.parametrize("which", ["sf0001", "sf001", "odd"])
def test_peer_groups_are_compact(spark, request, which):
    rows = district_years.peer_district_groups(spark, request.getfixturevalue(which)).collect()
    assert len({r.LEAID for r in rows}) == len(rows)
    x = np.array([[r.high_prop, r.FEDREV_prop, r.TLOCREV_prop] for r in rows])
    x = (x - x.mean(axis=0)) / x.std(axis=0)
    group = np.array([r.peer_group for r in rows])
    assert set(group) == set(range(8))
    means = np.array([x[group == g].mean(axis=0) for g in range(8)])
    distance = ((x[:, None] - means[None]) ** 2).sum(axis=2)
    own = distance[np.arange(len(x)), group]
    assert (own > distance.min(axis=1) + 1e-12).sum() <= max(1, 0.02 * len(x))
    assert own.sum() <= 0.3 * (x**2).sum()


@pytest.mark.parametrize("which", ["sf0001", "sf001", "odd"])
def test_forecast_is_about_as_good_as_no_change(spark, request, which):
    report = Report()
    rows = district_years.next_year_band_forecast(spark, request.getfixturevalue(which), report).collect()
    last = max(r.YEAR for r in rows)
    assert {r.YEAR for r in rows} <= {last - 1, last}
    assert all((r.next_group is None) == (r.YEAR == last) for r in rows)
    assert {r.forecast for r in rows} <= {"LOW", "MID", "HIGH"}
    shares = report["accuracy_in_held_out_year"]
    assert shares["forecast"] is None or shares["forecast"] >= shares["unchanged"] - 0.1
