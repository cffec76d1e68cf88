"""Class sizes, Poisson oversampling, rebalancing and keyed splits."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tabular_prep.functions.expressions import poisson_count
from tabular_prep.operators.sampling import (
    class_counts,
    class_ratios,
    rebalance_classes,
    sample_with_replacement,
    train_test_split,
)
from tabular_prep.plans import panel


def _classes(spark, n_low=1000, n_mid=400, n_high=0):
    rows = [(i, "LOW") for i in range(n_low)]
    rows += [(n_low + i, "MID") for i in range(n_mid)]
    rows += [(n_low + n_mid + i, "HIGH") for i in range(n_high)]
    return spark.createDataFrame(rows, "id long, g string")


def test_class_ratios_with_an_absent_class(spark):
    df = _classes(spark)
    ratios = {r.g: r.ratio for r in class_ratios(class_counts(df, "g"), "g", "LOW").collect()}
    assert ratios == {"LOW": 1.0, "MID": 2.5}


def test_class_ratios_null_without_target(spark):
    df = _classes(spark, n_low=0, n_mid=10)
    assert [r.ratio for r in class_ratios(class_counts(df, "g"), "g", "LOW").collect()] == [None]


def test_rebalance_keeps_target_and_sizes_others(spark):
    df = _classes(spark, 1000, 400, 0)
    out = rebalance_classes(df, "g", target="LOW", seed=1)
    sizes = {r.g: r.n for r in class_counts(out, "g").collect()}
    assert sizes["LOW"] == 1000
    assert abs(sizes["MID"] - 1000) <= 5 * math.sqrt(1000)
    assert "HIGH" not in sizes
    low_ids = sorted(r.id for r in out.where("g = 'LOW'").collect())
    assert low_ids == list(range(1000))
    mid_ids = {r.id for r in out.where("g = 'MID'").collect()}
    assert mid_ids <= set(range(1000, 1400))


def test_rebalance_is_repeatable(spark):
    df = _classes(spark, 300, 100, 50)
    a = sorted(tuple(r) for r in rebalance_classes(df, "g", target="LOW", seed=1).collect())
    b = sorted(tuple(r) for r in rebalance_classes(df, "g", target="LOW", seed=1).collect())
    assert a == b


def test_keyed_rebalance_ignores_partitioning(spark):
    df = _classes(spark, 300, 100, 50)
    a = sorted(tuple(r) for r in rebalance_classes(df, "g", target="LOW", seed=1, key=["id"]).collect())
    b = sorted(tuple(r) for r in rebalance_classes(df.repartition(5), "g", target="LOW", seed=1, key=["id"]).collect())
    assert a == b


def test_poisson_sample_size_and_coverage(spark):
    n, f = 2000, 2.3
    df = spark.range(n)
    out = sample_with_replacement(df, f, seed=1)
    total = out.count()
    distinct = out.distinct().count()
    assert abs(total - f * n) <= 5 * math.sqrt(f * n)
    assert abs(distinct - n * (1 - math.exp(-f))) <= 5 * math.sqrt(n)
    assert set(r.id for r in out.collect()) <= set(range(n))


def test_split_keeps_keys_together_and_ignores_partitioning(spark):
    rows = [(k, c) for k in range(1000) for c in range(3)]
    df = spark.createDataFrame(rows, "k long, c int")
    train, test = train_test_split(df, ["k"], 0.7, seed=1)
    tr = {r.k for r in train.collect()}
    te = {r.k for r in test.collect()}
    assert not tr & te and tr | te == set(range(1000))
    assert train.count() + test.count() == 3000
    share = len(te) / 1000
    assert abs(share - 0.3) <= 5 * math.sqrt(0.21 / 1000)
    tr2, _ = train_test_split(df.repartition(9), ["k"], 0.7, seed=1)
    assert {r.k for r in tr2.collect()} == tr


def test_panel_rebalance_sizes_within_tolerance(spark, sf001):
    banded = panel.enrolment_band(spark, sf001)
    before = {r.Edu_group: r.n for r in class_counts(banded, "Edu_group").collect()}
    after = {r.Edu_group: r.n for r in class_counts(panel.class_rebalance(spark, sf001), "Edu_group").collect()}
    assert after["LOW"] == before["LOW"]
    for band in ("MID", "HIGH"):
        assert abs(after[band] - before["LOW"]) <= 5 * math.sqrt(before["LOW"])


def test_panel_split_share(spark, sf001):
    parts = panel.train_test_split(spark, sf001)
    keys = parts.select("DISTRICT", "YEAR", "part").distinct()
    assert keys.groupBy("DISTRICT", "YEAR").count().where(F.col("count") > 1).count() == 0
    n_keys = keys.count()
    share = keys.where("part = 'test'").count() / n_keys
    assert abs(share - 0.3) <= 5 * math.sqrt(0.21 / n_keys)



@pytest.mark.parametrize("key", [None, ["id"]])
def test_copies_follow_the_poisson_law(spark, key):
    n, mean = 200_000, 1.8
    copies = sample_with_replacement(spark.range(n), mean, seed=1, key=key).groupBy("id").count()
    kept, total, squares = copies.agg(F.count("*"), F.sum("count"), F.sum(F.col("count") ** 2)).first()
    assert abs(total / n - mean) < 5 * math.sqrt(mean / n)
    assert abs((squares / n - (total / n) ** 2) - mean) < 0.05
    assert abs(1 - kept / n - math.exp(-mean)) < 5 * math.sqrt(0.14 / n)


def test_classes_are_drawn_independently(spark):
    """Rows of two classes side by side in one partition: knowing how often one
    is drawn says nothing about the next."""
    df = spark.range(0, 120_000, 1, 4).selectExpr("id", "case id % 3 when 0 then 'MID' when 1 then 'HIGH' else 'LOW' end AS g")
    out = rebalance_classes(df, "g", target="LOW", seed=1, counts={"LOW": 80_000, "MID": 40_000, "HIGH": 40_000})
    counts = df.join(out.groupBy("id").count(), "id", "left").selectExpr("id div 3 AS pair", "g", "coalesce(count, 0) AS n")
    pairs = counts.groupBy("pair").pivot("g", ["MID", "HIGH"]).sum("n")
    assert abs(pairs.stat.corr("MID", "HIGH")) < 5 / math.sqrt(40_000)


def test_a_large_mean_keeps_its_law_and_a_short_expression(spark):
    drawn = spark.range(20_000).select(poisson_count(F.expr("(id + 0.5) / 20000"), 10_000.0).alias("k"))
    row = drawn.agg(F.avg("k").alias("mean"), F.var_pop("k").alias("variance")).first()
    assert abs(row["mean"] - 10_000) < 1 and abs(row["variance"] / 10_000 - 1) < 0.01
    assert len(drawn._jdf.queryExecution().optimizedPlan().toString()) < 60_000
