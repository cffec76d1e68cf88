"""Missing counts filled from the row's other counts, and quantiles by file."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tabular_prep.operators.quantiles import quantiles, take_in_files
from tabular_prep.operators.related import fill_related, learn_ratios
from tabular_prep.plans import measures
from tabular_prep.plans.panel import enroll_year_filter
from tabular_prep.session import Report


def test_estimates_come_from_the_best_known_columns(spark):
    rows = [(i, 2 * i, 10 * i + i % 7, 5) for i in range(1, 60)] + [(None, 40, 200, 5), (None, -1, 300, 5), (-2, None, None, 5), (0, 0, None, 5)]
    df = spark.createDataFrame(rows, "a int, b int, c int, d int")
    filled = fill_related(df, learn_ratios(df, {"a": ["c", "b"], "b": ["a"], "c": ["b", "a"]}))
    last = filled.collect()[59:]
    assert abs(last[0].a - 20) <= 1 and last[0].b == 40
    assert abs(last[1].a - 30) <= 1 and last[1].b == -1  # nothing known to tell b from
    assert (last[2].a, last[2].b, last[2].c) == (-2, None, None)
    assert last[3].c == 0
    assert filled.where("a >= 0").count() == 62 and filled.columns == df.columns


def test_no_known_count_in_a_column(spark):
    df = spark.createDataFrame([(None, 3), (None, None)], "a int, b int")
    assert fill_related(df, learn_ratios(df, {"a": ["b"], "b": ["a"]})).collect() == df.collect()


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_related_fill_beats_the_mean_and_changes_nothing_known(spark, request, which):
    folder = request.getfixturevalue(which)
    report = Report()
    filled = measures.enroll_related_impute(spark, folder, report).cache()
    assert all(error <= 0.2 * plain for error, plain in report["errors_on_hidden_counts"].values())
    before = enroll_year_filter(spark, folder).drop("PK_A_A")
    assert filled.columns == before.columns and filled.dtypes == before.dtypes
    assert filled.count() == before.count()
    for c in measures.RELATED_COUNTS:
        assert filled.where(F.col(c).isNull() | (F.col(c) < 0)).isEmpty()
    again = fill_related(filled, learn_ratios(filled, measures.RELATED_COUNTS))
    assert again.exceptAll(filled).isEmpty()
    filled.unpersist()


def check_quantiles(found, values):
    for r in found:
        mine = values[r.YEAR]
        assert r.n == len(mine) and r.value in mine
        assert sum(v < r.value for v in mine) / r.n <= r.p + 0.01 + 1 / r.n
        assert sum(v <= r.value for v in mine) / r.n >= r.p - 0.01 - 1 / r.n


def test_quantiles_stay_right_as_files_arrive(spark, scratch):
    df = spark.range(60_000).select(
        F.concat(F.lit("f"), (F.col("id") % 40).cast("string")).alias("file"),
        (F.lit(2000) + F.col("id") % 3).cast("int").alias("YEAR"),
        F.when(F.col("id") % 11 > 0, F.pmod(F.xxhash64("id"), F.lit(1_000)) * (F.col("id") % 40)).alias("v"),
    )
    path = f"{scratch}/summaries"
    for low, high in ((0, 1), (1, 25), (20, 40), (0, 40)):  # some files come again
        number = F.substring("file", 2, 2).cast("int")
        take_in_files(df.where((number >= low) & (number < high)), "file", ["YEAR"], "v", path)
    values = {}
    for r in df.where("v IS NOT NULL").collect():
        values.setdefault(r.YEAR, []).append(r.v)
    check_quantiles(quantiles(spark.read.parquet(path), ["YEAR"], measures.SHARES).collect(), values)


def test_panel_quantiles(spark, sf0001):
    rows = measures.panel_quantiles(spark, sf0001).collect()
    for measure, table in (("A_A_A", "enroll"), ("TOTALREV", "finance")):
        values = {}
        for r in spark.read.parquet(f"{sf0001}/{table}_districts.parquet").select("YEAR", measure).dropna().collect():
            values.setdefault(r.YEAR, []).append(r[measure])
        mine = sorted((r for r in rows if r.measure == measure), key=lambda r: (r.YEAR, r.p))
        assert len(mine) == 5 * len(values)
        check_quantiles(mine, values)
        assert all(a.value <= b.value for a, b in zip(mine, mine[1:]) if a.YEAR == b.YEAR)


def test_gini_against_all_pairs(spark):
    rows = [("A", 2000 + i % 2, i % 9 or None, (i * 37) % 101 * 10) for i in range(60)] + [("B", 2000, 5, 50), ("C", 2000, 0, 5)]
    panel = spark.createDataFrame(rows, "STATE string, YEAR int, A_A_A int, TOTALREV bigint")
    found = {(r.STATE, r.YEAR): r for r in measures.revenue_inequality(panel).collect()}
    groups = {}
    for state, year, w, r in rows:
        if w and r:
            groups.setdefault((state, year), []).append((w, r / w))
    assert set(found) == set(groups)
    for key, mine in groups.items():
        pupils, mean = sum(w for w, _ in mine), sum(w * x for w, x in mine) / sum(w for w, _ in mine)
        apart = sum(a * b * abs(x - y) for a, x in mine for b, y in mine)
        r = found[key]
        assert (r.n_districts, r.pupils) == (len(mine), pupils)
        assert r.revenue_per_pupil == pytest.approx(mean) and r.gini == pytest.approx(apart / (2 * pupils**2 * mean), abs=1e-12)
