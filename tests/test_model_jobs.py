"""Jobs that compare models or score held-out rows keep the laws of their results."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tabular_prep.operators.features import FeatureLayout, assemble_features, vector_as_array
from tabular_prep.operators.importance import cuts, permutation_accuracy, shuffled
from tabular_prep.plans import training


@pytest.fixture(scope="module")
def held_out_codes(spark, sf001):
    """Band codes of the held-out rows."""
    return Counter(r.Edu_group1 for r in training.model_data(spark, sf001).test.select("Edu_group1").collect())


def _check_scores(rows, codes, keys):
    assert len(rows) == len(keys) and {tuple(r)[: len(next(iter(keys)))] for r in rows} == keys
    assert len({r.n_test for r in rows}) == 1
    majority = max(codes.values()) / sum(codes.values())
    assert all(r.accuracy >= majority for r in rows)


def test_compared_models_share_their_test_rows(spark, sf001, held_out_codes):
    rows = training.compare_models(spark, sf001).collect()
    _check_scores(rows, held_out_codes, {("decision_tree",), ("random_forest",)})
    assert rows[0].n_test == sum(held_out_codes.values())


@pytest.mark.parametrize(
    ("job", "sets"),
    [(training.feature_set_without_leak, ["all", "no_label_inputs"]), (training.feature_set_comparison, ["base", "shares"])],
)
def test_feature_sets_share_their_test_rows(spark, sf001, held_out_codes, job, sets):
    keys = {(s, m) for s in sets for m in ("decision_tree", "random_forest")}
    _check_scores(job(spark, sf001).collect(), held_out_codes, keys)


def test_boosted_trees_beat_the_majority(spark, sf001, held_out_codes):
    rows = training.boosted_trees_one_vs_rest(spark, sf001).collect()
    assert Counter(r.Edu_group1 for r in rows) == held_out_codes
    assert {r.prediction for r in rows} <= {1.0, 2.0, 3.0}
    assert sum(r.prediction == r.Edu_group1 for r in rows) / len(rows) >= max(held_out_codes.values()) / len(rows)


def test_residuals_and_rounded_accuracy_come_from_one_regression(spark, sf001, held_out_codes):
    rows = training.regression_residuals(spark, sf001).collect()
    assert Counter(r.Edu_group1 for r in rows) == held_out_codes
    assert all(r.residual == r.Edu_group1 - r.prediction for r in rows)
    score = training.rounded_regression_accuracy(spark, sf001).first()
    rounded = np.clip(np.floor([r.prediction + 0.5 for r in rows]), 1, 3)
    assert score.n_test == len(rows) and score.accuracy_exact <= score.accuracy_rounded
    assert score.accuracy_rounded == pytest.approx(np.mean(rounded == [r.Edu_group1 for r in rows]))


def _chi_square(values, labels):
    cells = Counter(zip(values, labels))
    by_value, by_label = Counter(values), Counter(labels)
    return len(values) * (sum(n * n / (by_value[v] * by_label[c]) for (v, c), n in cells.items()) - 1)


def test_binned_ranking_is_close_to_exact_deciles(spark, sf001):
    rows = training.feature_assembly(spark, sf001).collect()
    x, labels = np.array([r.features for r in rows]), [r.Edu_group1 for r in rows]
    for kept in training.chi_square_binned_select(spark, sf001).collect():
        values = x[:, kept.position]
        cuts = np.unique(np.quantile(values, np.arange(1, 10) / 10, method="inverted_cdf"))
        exact = _chi_square(np.searchsorted(cuts, values, side="right").tolist(), labels)
        assert kept.statistic == pytest.approx(exact, rel=0.02)


def test_vectors_are_exchanged_in_stretches():
    assert cuts([5, 1, 2]) == [0, 1, 3, 5, 6]
    assert cuts([0]) == [0, 0, 1]
    assert cuts([-1]) == [0]


def test_slots_apart_from_each_other_are_exchanged_together(spark):
    rows = spark.range(60).selectExpr("cast(id as double) a", "cast(id as double) b", "cast(id as double) c", "1 label")
    assembled = assemble_features(rows, FeatureLayout(before=["a", "b", "c"], categorical=None, after=[]), None).select("label", "features")
    test, n = shuffled(assembled)

    def together(df):
        x = vector_as_array("features")
        return df.withColumn("prediction", ((x[0] == x[2]) & (x[0] != x[1]) & (F.size(x) == 3)).cast("int"))

    found = permutation_accuracy(test, n, "features", "label", {"a and c": [0, 2], "b": [1], "a": [0], "none": [-1]}, together)
    assert found == {"a and c": 1.0, "b": 1.0, "a": 0.0, "none": 0.0}


def test_restated_probabilities_need_no_function_per_element(spark, sf001):
    data = training.model_data(spark, sf001)
    scored = training.corrected_predictions(training.fit_tree(data), data)
    assert "lambdafunction" not in scored.select("probability", "prediction")._jdf.queryExecution().optimizedPlan().toString()


def test_training_rows_are_stored_only_while_models_learn(spark, sf001):
    data = training.model_data(spark, sf001)
    with training.rows_at_hand(data) as ready:
        assert ready.train.storageLevel.useMemory and ready.train.count() == data.train.count()
    assert not ready.train.storageLevel.useMemory


def test_band_models_rely_on_the_grade_counts(spark, sf001):
    rows = training.feature_importance(spark, sf001).collect()
    assert len(rows) == 58
    for name in ("decision_tree", "random_forest"):
        mine = {r.feature: r.importance for r in rows if r.model == name}
        assert len(mine) == 29 and len({r.test_accuracy for r in rows if r.model == name}) == 1
        assert abs(mine["random"]) < 0.03 and max(mine.values()) > mine["random"]
