"""Exact and normalised-name joins of the panel."""

from __future__ import annotations

import pytest

from tabular_prep.plans import panel


def test_normalised_join_gain_against_python(spark, sf001):
    import unicodedata

    from tabular_prep.plans.district_tables import read_finance

    def norm(s):
        return unicodedata.normalize("NFC", " ".join(s.split())).lower()

    banded = [r for r in panel.enrolment_band(spark, sf001).collect() if r.DISTRICT is not None]
    finance = [r for r in read_finance(spark, sf001).select("DISTRICT", "YEAR").collect() if r.DISTRICT is not None]
    exact, loose = {}, {}
    for r in finance:
        exact[(r.DISTRICT, r.YEAR)] = exact.get((r.DISTRICT, r.YEAR), 0) + 1
        loose[(norm(r.DISTRICT), r.YEAR)] = loose.get((norm(r.DISTRICT), r.YEAR), 0) + 1
    want = {}
    for r in banded:
        w = want.setdefault(r.Edu_group, [0, 0, 0, 0, 0])
        e = exact.get((r.DISTRICT, r.YEAR), 0)
        n = loose.get((norm(r.DISTRICT), r.YEAR), 0)
        w[0] += 1
        w[1] += e > 0
        w[2] += n > 0
        w[3] += e
        w[4] += n
    got = {
        r.band: [r.labelled, r.matched_exact, r.matched_normalised, r.pairs_exact, r.pairs_normalised]
        for r in panel.name_normalised_join_gain(spark, sf001).collect()
    }
    assert got == want


def test_built_table_rows_come_from_the_unbalanced_table(spark, sf0001):
    from collections import Counter

    built = Counter(tuple(r) for r in panel.modelling_table_build(spark, sf0001).collect())
    plain = Counter(tuple(r) for r in panel.modelling_table_unbalanced(spark, sf0001).collect())
    assert set(built) <= set(plain)
    band = panel.MODEL_TABLE_COLUMNS.index("Edu_group")
    assert {k: v for k, v in built.items() if k[band] == "LOW"} == {k: v for k, v in plain.items() if k[band] == "LOW"}


def test_high_band_oversample_laws(spark, sf001):
    import math

    banded = panel.enrolment_band(spark, sf001)
    counts = {r.Edu_group: r.n for r in panel.class_counts(spark, sf001).collect()}
    n, f = counts["HIGH"], counts["LOW"] / counts["HIGH"]
    sample = panel.poisson_oversample(spark, sf001)
    rows = [tuple(r) for r in sample.collect()]
    high = {tuple(r) for r in banded.where("Edu_group = 'HIGH'").collect()}
    assert set(rows) <= high
    assert abs(len(rows) - f * n) <= 5 * math.sqrt(f * n)
    assert abs(len(set(rows)) - n * (1 - math.exp(-f))) <= 5 * math.sqrt(n)
    assert sorted(rows, key=repr) == sorted((tuple(r) for r in panel.poisson_oversample(spark, sf001).collect()), key=repr)


def test_band_transitions_against_python(spark, sf001):
    latest = {}
    for r in panel.label_enrolment(panel.read_enroll(spark, sf001)).collect():
        key = (r.LEAID, r.YEAR)
        if key not in latest or (r.LOADED_AT, r.Edu_group) > latest[key]:
            latest[key] = (r.LOADED_AT, r.Edu_group)
    want = {}
    for (leaid, year), (_, band) in latest.items():
        before = latest.get((leaid, year - 1))
        if before is not None:
            want[(before[1], band)] = want.get((before[1], band), 0) + 1
    got = {(r.from_band, r.to_band): r.n for r in panel.band_transitions(spark, sf001).collect()}
    assert got == want


def test_join_by_leaid_against_python(spark, sf001):
    banded = panel.label_enrolment(panel.read_enroll(spark, sf001)).select("Edu_group", "DISTRICT", "LEAID", "YEAR").collect()
    finance = panel.read_finance(spark, sf001).select("DISTRICT", "LEAID", "YEAR").collect()
    by_name, by_id = {}, {}
    for r in finance:
        if r.DISTRICT is not None:
            by_name[(r.DISTRICT, r.YEAR)] = by_name.get((r.DISTRICT, r.YEAR), 0) + 1
        by_id[(r.LEAID, r.YEAR)] = by_id.get((r.LEAID, r.YEAR), 0) + 1
    want = {}
    for r in banded:
        w = want.setdefault(r.Edu_group, [0, 0, 0, 0, 0])
        a = by_name.get((r.DISTRICT, r.YEAR), 0) if r.DISTRICT is not None else 0
        b = by_id.get((r.LEAID, r.YEAR), 0)
        w[0] += 1
        w[1] += a > 0
        w[2] += b > 0
        w[3] += a
        w[4] += b
    got = {
        r.band: [r.labelled, r.matched_by_name, r.matched_by_leaid, r.pairs_by_name, r.pairs_by_leaid]
        for r in panel.panel_join_by_leaid(spark, sf001).collect()
    }
    assert got == want


def test_state_trend_adds_up_to_the_band_summary(spark, sf001):
    rows = panel.state_band_revenue_trend(spark, sf001).collect()
    for band in panel.latest_panel_band_summary(spark, sf001).collect():
        assert sum(r.total_revenue for r in rows if r.band == band.band) == band.total_revenue
    low = {(r.STATE, r.YEAR): r.revenue_per_pupil for r in rows if r.band == "LOW"}
    for r in rows:
        assert r.revenue_per_pupil == pytest.approx(r.total_revenue / r.pupils)
        want = low.get((r.STATE, r.YEAR))
        assert r.gap_to_low is None if want is None else r.gap_to_low == pytest.approx(r.revenue_per_pupil - want)


def test_a_key_with_many_rows_on_both_sides_builds_no_pairs(spark):
    left = spark.range(100_000).selectExpr("'d' AS DISTRICT", "2015 AS YEAR", "'LOW' AS Edu_group")
    right = spark.range(100_000).selectExpr("'d' AS DISTRICT", "2015 AS YEAR", "2L AS TOTALREV")
    assert tuple(panel.band_summary(left, right).first()) == ("LOW", 10**10, 2 * 10**10)
