"""Features, chi-square ranking, models and metrics."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tabular_prep.functions.stats import chi_square_upper_tail
from tabular_prep.operators.features import (
    FeatureLayout,
    _used_slots,
    assemble_features,
    chi_square_select,
    fit_category_encoding,
    vector_as_array,
)
from tabular_prep.plans import training


def _python_chi_square(pairs):
    cells = Counter(pairs)
    rows = Counter(v for v, _ in pairs)
    cols = Counter(y for _, y in pairs)
    n = len(pairs)
    stat = 0.0
    for v in rows:
        for y in cols:
            expected = rows[v] * cols[y] / n
            stat += (cells.get((v, y), 0) - expected) ** 2 / expected
    return stat, (len(rows) - 1) * (len(cols) - 1)


@pytest.mark.parametrize(
    "stat,dof,p",
    [(3.841458820694124, 1, 0.05), (5.991464547107979, 2, 0.05), (18.307038053275146, 10, 0.05), (0.0, 3, 1.0)],
)
def test_chi_square_tail_known_values(stat, dof, p):
    assert chi_square_upper_tail(stat, dof) == pytest.approx(p, rel=1e-9)


def test_chi_square_tail_large_dof_is_finite():
    p = chi_square_upper_tail(20000.0, 19570)
    assert 0.0 < p < 1.0


def test_chi_square_ranking_fixture(spark):
    rows = [(i, i % 3, (i % 3) if i % 5 else 0) for i in range(3000)]
    df = spark.createDataFrame(rows, "id long, label int, a int").withColumn("b", F.col("label"))
    layout = FeatureLayout(before=["a", "b"], categorical=None, after=[])
    assembled = assemble_features(df, layout, None)
    top = chi_square_select(spark, assembled, "features", "label", ["a", "b"], k=2).collect()
    assert [r.feature_name for r in top] == ["b", "a"]
    assert top[0].statistic == pytest.approx(6000.0)
    assert top[1].statistic == pytest.approx(4114.29, rel=1e-5)


def test_chi_square_statistics_against_python(spark, sf0001):
    assembled, categories, _ = training._complete_assembled(spark, sf0001)
    names = training.BASE_LAYOUT.names(categories)
    rows = [(list(r.features), r.Edu_group1) for r in assembled.select(vector_as_array("features").alias("features"), "Edu_group1").collect()]
    top = chi_square_select(spark, assembled, "features", "Edu_group1", names, k=len(names)).collect()
    for r in top[:10]:
        stat, dof = _python_chi_square([(f[r.position], y) for f, y in rows])
        assert r.statistic == pytest.approx(stat, rel=1e-9, abs=1e-9)
        assert r.dof == dof
    keys = [(r.p_value, -r.statistic, r.position) for r in top]
    assert keys == sorted(keys)


def test_zero_slots_cost_no_rows(spark):
    df = spark.createDataFrame([(i % 3, float(i % 5 == 0), 0.0, float(i % 7 - 3)) for i in range(210)], "label int, a double, b double, c double")
    assembled = assemble_features(df, FeatureLayout(before=["a", "b", "c"], categorical=None, after=[]), None)
    assert _used_slots(assembled, "features", "label").count() == 210 + 42 + 180
    top = {r.feature_name: r for r in chi_square_select(spark, assembled, "features", "label", ["a", "b", "c"]).collect()}
    for name in "abc":
        stat, dof = _python_chi_square([(r[name], r.label) for r in df.collect()])
        assert top[name].statistic == pytest.approx(stat, abs=1e-9) and top[name].dof == dof


def test_bins_around_zero_match_bins_counted_by_hand(spark):
    rows = [(i % 3, float((i * 37) % 101 - 50) * (i % 4 > 0)) for i in range(3000)]
    df = spark.createDataFrame(rows, "label int, a double")
    assembled = assemble_features(df, FeatureLayout(before=["a"], categorical=None, after=[]), None)
    (row,) = chi_square_select(spark, assembled, "features", "label", ["a"], binned=True, relative_error=0.0).collect()
    cuts = sorted(set(df.approxQuantile("a", [i / 10 for i in range(1, 10)], 0.0)))
    stat, dof = _python_chi_square([(sum(c <= a for c in cuts), y) for y, a in rows])
    assert row.statistic == pytest.approx(stat) and row.dof == dof


def test_class_weights_follow_the_rows_drawn(spark, sf0001):
    data = training.model_data(spark, sf0001)
    before = Counter(r.Edu_group1 for r in data.train_unbalanced.select("Edu_group1").collect())
    after = Counter(r.Edu_group1 for r in data.train.select("Edu_group1").collect())
    assert data.prior_weights == {c: n / after[c] for c, n in before.items()}


def test_state_encoding_order_and_unseen_error(spark):
    df = spark.createDataFrame([("c",), ("c",), ("b",), ("a",)], "STATE string")
    enc = fit_category_encoding(df, "STATE")
    assert list(enc.stages[0].labels) == ["c", "a", "b"]
    out = {r.STATE: r.v for r in enc.transform(df).select("STATE", vector_as_array("STATEVec").alias("v")).collect()}
    assert out == {"c": [1.0, 0.0], "a": [0.0, 1.0], "b": [0.0, 0.0]}
    with pytest.raises(Exception):
        enc.transform(spark.createDataFrame([("z",)], "STATE string")).collect()


def test_model_train_evaluate_rows(spark, sf001):
    rows = {r.model: r for r in training.model_train_evaluate(spark, sf001).collect()}
    assert set(rows) == {"decision_tree", "random_forest", "linear_regression"}
    assert rows["linear_regression"].rmse is not None and rows["decision_tree"].rmse is None
    assert len({r.n_test for r in rows.values()}) == 1


def test_linear_regression_reaches_least_squares_minimum(spark, sf001):
    import numpy as np

    data = training.model_data(spark, sf001)
    model = training.fit_linear(data)
    rows = data.train.select(vector_as_array("features").alias("f"), "Edu_group1").collect()
    x = np.array([r.f for r in rows])
    y = np.array([r.Edu_group1 for r in rows], dtype=float)
    xa = np.hstack([x, np.ones((len(x), 1))])
    scale = np.abs(xa).max(axis=0)
    scale[scale == 0] = 1.0
    best, *_ = np.linalg.lstsq(xa / scale, y, rcond=None)
    rss_min = float(((xa / scale @ best - y) ** 2).sum())
    weights = np.append(model.coefficients.toArray(), model.intercept)
    rss = float(((xa @ weights - y) ** 2).sum())
    assert abs(rss - rss_min) <= 1e-6 * rss_min
