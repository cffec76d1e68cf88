"""Model jobs on the district panel: encode, assemble, split, rebalance, fit,
score and compare.

Preparation (shared by every job here):

1. modelling rows without rebalancing, DISTRICT carried for the split;
2. the STATE encoding fitted on all modelling rows;
3. rows with a missing feature or label dropped (and counted);
4. split about 70/30 by a hash of (DISTRICT, YEAR), so every copy of a
   district-year lands on one side whatever the partitioning;
5. the assembled rows written once as a reliable checkpoint: the random
   oversampling and every model fit then read the same stored rows, and a
   lost executor recomputes from those files rather than from the raw scan;
6. the training part rebalanced (LOW kept, MID and HIGH Poisson-resampled).

Scores of several models come from one aggregate over their stacked
predictions; only per-class counts reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabular_prep.functions.expressions import ratio
from tabular_prep.operators import metrics, models
from tabular_prep.operators.features import (
    FeatureLayout,
    assemble_features,
    category_labels,
    chi_square_select,
    encoding_from_counts,
    vector_as_array,
)
from tabular_prep.operators.importance import permutation_accuracy, shuffled
from tabular_prep.operators.profile import complete_row
from tabular_prep.operators.sampling import collect_class_counts, rebalance_classes, split_part
from tabular_prep.plans.district_tables import ENROLL_FEATURES, FINANCE_FEATURES, KEY, read_enroll, read_finance
from tabular_prep.plans.panel import CODE, SEED, panel_model_rows
from tabular_prep.session import Report, report_to, shared_dir

TARGET_CODE = 1
CLASSES = [1, 2, 3]

BASE_LAYOUT = FeatureLayout(before=ENROLL_FEATURES, categorical="STATE", after=FINANCE_FEATURES)
NO_LABEL_INPUTS_LAYOUT = FeatureLayout(
    before=[c for c in ENROLL_FEATURES if c not in ("A_A_A", "G09_G12_A_A")],
    categorical="STATE",
    after=FINANCE_FEATURES,
)
SHARES_LAYOUT = FeatureLayout(
    before=ENROLL_FEATURES, categorical="STATE", after=[*FINANCE_FEATURES, "FEDREV_prop", "TLOCREV_prop"]
)
WITH_RANDOM_LAYOUT = FeatureLayout(before=ENROLL_FEATURES, categorical="STATE", after=[*FINANCE_FEATURES, "random"])


@dataclass
class ModelData:
    """Prepared parts: ``train`` is rebalanced, ``test`` is not. Each layout's
    vector is in a column named after the layout."""

    train: DataFrame
    test: DataFrame
    train_unbalanced: DataFrame
    names: dict[str, list[str]]
    n_train: int
    n_test: int
    dropped: int
    test_majority_share: float
    prior_weights: dict[int, float]


@contextmanager
def rows_at_hand(data: ModelData) -> Iterator[ModelData]:
    """``data`` with its training rows stored on the executors, as every fit reads them several times."""
    train = data.train.select(CODE, *data.names).persist()
    try:
        yield replace(data, train=train)
    finally:
        train.unpersist()


def panel_rows_with_district(spark: SparkSession, folder: str) -> DataFrame:
    return panel_model_rows(read_enroll(spark, folder), read_finance(spark, folder), keep=("DISTRICT",))


def rebalanced(
    part: DataFrame, counts: Mapping[int, int], seed: int = SEED, report: Report | None = None
) -> tuple[DataFrame, dict[int, float]]:
    """``part`` with its classes (``counts`` rows each) rebalanced, and per class the
    ratio of original to drawn rows, which undoes the shift in class probabilities."""
    report = report_to(report)
    train = rebalance_classes(part, CODE, target=TARGET_CODE, seed=seed, counts=counts, report=report)
    drawn = collect_class_counts(train, CODE)
    report.put("train_rows_after_rebalancing", sum(drawn.values()))
    return train, {c: n / drawn[c] if drawn.get(c) else 1.0 for c, n in counts.items()}


def prepare_model_data(
    rows: DataFrame,
    layouts: Mapping[str, FeatureLayout],
    report: Report | None = None,
    seed: int = SEED,
) -> ModelData:
    """Steps 2-6 of the module docstring for one or more feature layouts.

    The panel rows are computed once: tagged with their part and
    completeness, sorted within partitions and checkpointed. Class sizes and
    state frequencies then come from one small aggregate over the stored
    rows, and everything after reads the same stored rows.
    """
    report = report_to(report)
    spark = rows.sparkSession
    shared_dir(spark)
    needed = sorted({c for lay in layouts.values() for c in lay.numeric_columns()} | {"STATE", CODE})
    tagged = rows.withColumns({"part": split_part(KEY, 0.7, seed), "__complete": complete_row(rows, needed)})
    # A local sort fixes the row order inside each partition (the join leaves
    # it to shuffle fetch order), so the seeded draw below picks the same rows
    # on every run; the checkpoint keeps that order for every later read.
    content = F.xxhash64(*[F.col(c) for c in tagged.columns])
    stored = tagged.sortWithinPartitions("DISTRICT", "YEAR", CODE, content).checkpoint(eager=True)

    sizes = stored.groupBy("part", "__complete", CODE, "STATE").agg(F.count(F.lit(1)).alias("n")).collect()
    dropped = sum(r["n"] for r in sizes if not r["__complete"])
    train_counts: dict[int, int] = {}
    test_counts: dict[int, int] = {}
    states: dict[str, int] = {}
    for r in sizes:
        states[r["STATE"]] = states.get(r["STATE"], 0) + r["n"]
        if r["__complete"]:
            side = train_counts if r["part"] == "train" else test_counts
            side[r[CODE]] = side.get(r[CODE], 0) + r["n"]
    n_train, n_test = sum(train_counts.values()), sum(test_counts.values())
    report.put("rows_dropped_for_missing_features", dropped)
    report.put("train_rows_before_rebalancing", n_train)
    report.put("test_rows", n_test)

    encoding = encoding_from_counts(spark, "STATE", states)
    categories = category_labels(encoding)
    assembled = encoding.transform(stored.where(F.col("__complete")))
    for name, lay in layouts.items():
        assembled = assemble_features(assembled, lay, None, out=name)
    assembled = assembled.select("DISTRICT", "YEAR", CODE, "part", *layouts.keys())

    train_part = assembled.where(F.col("part") == "train")
    train, weights = rebalanced(train_part, train_counts, seed, report)
    test = assembled.where(F.col("part") == "test")
    majority = max(test_counts.values()) / n_test if n_test else 0.0
    names = {name: lay.names(categories) for name, lay in layouts.items()}
    return ModelData(train, test, train_part, names, n_train, n_test, dropped, majority, weights)


def model_data(spark: SparkSession, folder: str, layouts=None, report: Report | None = None) -> ModelData:
    layouts = layouts or {"features": BASE_LAYOUT}
    return prepare_model_data(panel_rows_with_district(spark, folder), layouts, report)


# ---------------------------------------------------------------------------
# Scoring several models with one aggregate
# ---------------------------------------------------------------------------


def stacked_scores(predictions: Mapping[str, DataFrame]) -> dict[str, dict]:
    """Per model: n, n_correct, squared-error sum and the confusion counts.

    Each DataFrame has columns (label, pred_class, pred_raw). They are stacked
    and aggregated by (model, label, predicted class) in one job.
    """
    stacked = None
    for name, df in predictions.items():
        part = df.select(F.lit(name).alias("model"), "label", "pred_class", "pred_raw")
        stacked = part if stacked is None else stacked.unionByName(part)
    err = F.col("label").cast("double") - F.col("pred_raw")
    cells = stacked.groupBy("model", "label", "pred_class").agg(
        F.count(F.lit(1)).alias("n"), F.sum(err * err).alias("sse")
    )
    out: dict[str, dict] = {name: {"n": 0, "n_correct": 0, "sse": 0.0, "cells": {}} for name in predictions}
    for r in cells.collect():
        s = out[r["model"]]
        s["n"] += r["n"]
        s["sse"] += r["sse"] or 0.0
        if r["label"] is not None and r["pred_class"] is not None and float(r["label"]) == float(r["pred_class"]):
            s["n_correct"] += r["n"]
        s["cells"][(int(r["label"]), int(r["pred_class"]))] = r["n"]
    return out


def confusion_rows(cells: Mapping[tuple[int, int], int]) -> list[tuple[int, int, int]]:
    classes = sorted({c for pair in cells for c in pair})
    return [(a, p, int(cells.get((a, p), 0))) for a in classes for p in classes]


def as_scored(pred: DataFrame, prediction: str = "prediction", classes=(1, 3)) -> DataFrame:
    return pred.select(
        F.col(CODE).alias("label"),
        metrics.round_to_classes(prediction, classes[0], classes[1]).alias("pred_class"),
        F.col(prediction).cast("double").alias("pred_raw"),
    )


def fit_tree(data: ModelData, features: str = "features"):
    return models.decision_tree(data.train, features, CODE)


def fit_forest(data: ModelData, features: str = "features"):
    return models.random_forest(data.train, features, CODE, seed=SEED)


def fit_linear(data: ModelData, features: str = "features"):
    return models.linear_regression(data.train, features, CODE)


def corrected_predictions(model, data: ModelData, rows: DataFrame | None = None) -> DataFrame:
    """Score ``rows``, by default the test part, with a tree or forest fitted on the rebalanced part.

    Class probabilities of trees are class frequencies in their leaves
    (averaged over the trees of a forest); after oversampling those describe
    the rebalanced population, not the one being scored. Each class
    probability is therefore multiplied by that class's original-to-rebalanced
    size ratio and renormalised (the Bayes correction for a changed class
    prior); the prediction is the most probable class, ties to the smaller
    code. ``probability`` holds the corrected probabilities of codes 1, 2, 3.
    """
    scored = model.transform(data.test if rows is None else rows).withColumn("__p", vector_as_array("probability"))
    # Labels are the codes 1..3, so slot 0 of the probability vector is an empty class.
    weighted = [F.get("__p", F.lit(c)) * F.lit(float(data.prior_weights.get(c, 0.0))) for c in CLASSES]
    with_q = scored.withColumn("__q", F.array(*[F.try_divide(w, sum(weighted[1:], weighted[0])) for w in weighted])).drop("__p")
    q = F.col("__q")
    best = F.array_position(q, F.array_max(q)).cast("int")
    codes = F.array(*[F.lit(float(c)) for c in CLASSES])
    picked = with_q.withColumn("prediction", F.element_at(codes, best))
    return picked.drop("probability").withColumnRenamed("__q", "probability")


def _score_table(scores: dict[str, dict], keys: Mapping[str, tuple], report: Report) -> list[tuple]:
    """Rows (key columns..., n_test, accuracy) from stacked scores; logs the
    confusion matrix of every model."""
    rows = []
    for name, s in scores.items():
        report.put(f"confusion_matrix[{name}]", confusion_rows(s["cells"]))
        acc = s["n_correct"] / s["n"] if s["n"] else None
        rows.append((*keys[name], int(s["n"]), acc))
    return rows


# ---------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------


def model_train_evaluate(spark: SparkSession, folder: str) -> DataFrame:
    """Fit tree, forest and least squares on the rebalanced training part and
    score the test part: accuracy (the regression rounded to a class) and the
    regression's RMSE."""
    report = Report()
    data = model_data(spark, folder, report=report)
    tree, forest, linear = fit_tree(data), fit_forest(data), fit_linear(data)
    weights = [*map(float, linear.coefficients.toArray()), float(linear.intercept)]
    report.put("linear_coefficients", dict(zip(data.names["features"] + ["intercept"], weights)))
    scores = stacked_scores(
        {
            "decision_tree": as_scored(corrected_predictions(tree, data)),
            "random_forest": as_scored(corrected_predictions(forest, data)),
            "linear_regression": as_scored(linear.transform(data.test)),
        }
    )
    rows = []
    for name, s in scores.items():
        report.put(f"confusion_matrix[{name}]", confusion_rows(s["cells"]))
        acc = s["n_correct"] / s["n"] if s["n"] else None
        rmse = (s["sse"] / s["n"]) ** 0.5 if name == "linear_regression" and s["n"] else None
        rows.append((name, data.n_train, int(s["n"]), acc, rmse))
    schema = T.StructType(
        [
            T.StructField("model", T.StringType()),
            T.StructField("n_train", T.LongType()),
            T.StructField("n_test", T.LongType()),
            T.StructField("accuracy", T.DoubleType()),
            T.StructField("rmse", T.DoubleType()),
        ]
    )
    return spark.createDataFrame(rows, schema)


def _prediction_rows(pred: DataFrame, prediction: str = "prediction") -> DataFrame:
    return pred.select("DISTRICT", "YEAR", CODE, F.col(prediction).cast("double").alias("prediction"))


def decision_tree_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Predictions of a depth-5 Gini tree for every test row."""
    data = model_data(spark, folder)
    return _prediction_rows(corrected_predictions(fit_tree(data), data))


def random_forest_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Predictions of a 20-tree depth-5 forest for every test row."""
    data = model_data(spark, folder)
    return _prediction_rows(corrected_predictions(fit_forest(data), data))


def model_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Test rows scored by the tree: class probabilities for codes 1, 2, 3 and the prediction."""
    data = model_data(spark, folder)
    pred = corrected_predictions(fit_tree(data), data)
    return pred.select("DISTRICT", "YEAR", CODE, "probability", F.col("prediction").cast("double").alias("prediction"))


def boosted_trees_one_vs_rest(spark: SparkSession, folder: str) -> DataFrame:
    """Predictions of one boosted-tree classifier per band code, highest score winning."""
    data = model_data(spark, folder)
    model, classes = models.boosted_trees_one_vs_rest(data.train, "features", CODE, CLASSES)
    pred = model.transform(data.test)
    return pred.select("DISTRICT", "YEAR", CODE, models.map_back(classes).alias("prediction"))


def linear_regression_band(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares weights per feature and the intercept."""
    data = model_data(spark, folder)
    return metrics.model_coefficients(spark, fit_linear(data), data.names["features"])


def regression_residuals(spark: SparkSession, folder: str) -> DataFrame:
    """Test rows with the regression's prediction and residual."""
    data = model_data(spark, folder)
    pred = fit_linear(data).transform(data.test)
    return pred.select(
        "DISTRICT",
        "YEAR",
        CODE,
        F.col("prediction").cast("double").alias("prediction"),
        metrics.residuals(pred, CODE, "prediction").alias("residual"),
    )


def rounded_regression_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Exact-match accuracy of the raw regression output, and accuracy after
    rounding half up and clamping to 1..3."""
    data = model_data(spark, folder)
    pred = fit_linear(data).transform(data.test)
    label = F.col(CODE).cast("double")
    agg = pred.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.count_if(F.col("prediction") == label).alias("exact"),
        F.count_if(metrics.round_to_classes("prediction", 1, 3) == label).alias("rounded"),
    )
    n = F.col("n_test").cast("double")
    return agg.select(
        "n_test",
        F.try_divide(F.col("exact").cast("double"), n).alias("accuracy_exact"),
        F.try_divide(F.col("rounded").cast("double"), n).alias("accuracy_rounded"),
    )


def _compare(spark: SparkSession, data: ModelData, sets: Mapping[str, str] | None) -> DataFrame:
    """Fit tree and forest per feature set (vector column) and score them all
    with one aggregate."""
    report = Report()
    preds, keys = {}, {}
    for set_name, col in (sets or {None: "features"}).items():
        tree = models.decision_tree(data.train, col, CODE)
        forest = models.random_forest(data.train, col, CODE, seed=SEED)
        scored = {"decision_tree": corrected_predictions(tree, data), "random_forest": corrected_predictions(forest, data)}
        for model_name, pred in scored.items():
            tag = f"{set_name}/{model_name}" if set_name else model_name
            preds[tag] = as_scored(pred)
            keys[tag] = (set_name, model_name) if set_name else (model_name,)
    report.put("test_majority_share", data.test_majority_share)
    rows = _score_table(stacked_scores(preds), keys, report)
    fields = [
        T.StructField("model", T.StringType()),
        T.StructField("n_test", T.LongType()),
        T.StructField("accuracy", T.DoubleType()),
    ]
    if sets:
        fields = [T.StructField("feature_set", T.StringType())] + fields
    return spark.createDataFrame(rows, T.StructType(fields))


def compare_models(spark: SparkSession, folder: str) -> DataFrame:
    """Tree and forest accuracy on one shared split."""
    return _compare(spark, model_data(spark, folder), None)


def feature_set_without_leak(spark: SparkSession, folder: str) -> DataFrame:
    """Tree and forest with all features, and without the two columns the band
    is computed from (A_A_A, G09_G12_A_A), on the same split."""
    layouts = {"features": BASE_LAYOUT, "features_no_label_inputs": NO_LABEL_INPUTS_LAYOUT}
    data = model_data(spark, folder, layouts)
    return _compare(spark, data, {"all": "features", "no_label_inputs": "features_no_label_inputs"})


def feature_set_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Tree and forest with the base features and with two revenue shares added,
    on the same rows and split."""
    rows = panel_rows_with_district(spark, folder)
    rows = rows.where(
        (F.col("TOTALREV") != 0) & F.col("TFEDREV").isNotNull() & F.col("TLOCREV").isNotNull()
    ).withColumns(
        {"FEDREV_prop": ratio("TFEDREV", "TOTALREV"), "TLOCREV_prop": ratio("TLOCREV", "TOTALREV")}
    )
    layouts = {"features": BASE_LAYOUT, "features_shares": SHARES_LAYOUT}
    data = prepare_model_data(rows, layouts)
    return _compare(spark, data, {"base": "features", "shares": "features_shares"})


def feature_importance(spark: SparkSession, folder: str, seed: int = SEED) -> DataFrame:
    """Held-out accuracy that tree and forest lose when the values of one feature
    are exchanged among the test rows, the whole state encoding being one. A
    feature ``random`` shows how far chance alone goes. Features that a model
    doesn't split on lose nothing and aren't scored."""
    rows = panel_rows_with_district(spark, folder).withColumn("random", F.rand(SEED + 1))
    data = prepare_model_data(rows, {"features": WITH_RANDOM_LAYOUT})
    groups: dict[str, list[int]] = {name: [] for name in [*BASE_LAYOUT.numeric_columns(), "STATE", "random"]}
    for position, name in enumerate(data.names["features"]):
        groups[name.split("=")[0]].append(position)
    test, n = shuffled(data.test.select(CODE, "features"), seed)
    with rows_at_hand(data) as ready:
        fitted = {"decision_tree": fit_tree(ready), "random_forest": fit_forest(ready)}
    out = []
    for name, model in fitted.items():
        splits = set(model.featureImportances.indices.tolist())
        used = {g: at for g, at in groups.items() if splits & set(at)}
        found = permutation_accuracy(
            test, n, "features", CODE, used | {"": [-1]}, lambda df, m=model: corrected_predictions(m, data, df), seed=seed
        )
        out += [(name, g, found[""] - found.get(g, found[""]), found[""]) for g in groups if found]
    return spark.createDataFrame(out, "model string, feature string, importance double, test_accuracy double")


def feature_assembly(spark: SparkSession, folder: str) -> DataFrame:
    """The ordered feature vector of every complete modelling row, as an array.

    One small aggregate (rows per state and completeness) gives both the state
    encoding and the number of rows left out for missing features.
    """
    report = Report()
    rows = panel_model_rows(read_enroll(spark, folder), read_finance(spark, folder))
    needed = BASE_LAYOUT.numeric_columns() + ["STATE", CODE]
    flagged = rows.withColumn("__complete", complete_row(rows, needed))
    counts = flagged.groupBy("STATE", "__complete").agg(F.count(F.lit(1)).alias("n")).collect()
    states: dict[str, int] = {}
    for r in counts:
        states[r["STATE"]] = states.get(r["STATE"], 0) + r["n"]
    report.put("rows_left_out_for_missing_features", sum(r["n"] for r in counts if not r["__complete"]))
    encoding = encoding_from_counts(spark, "STATE", states)
    assembled = assemble_features(flagged.where(F.col("__complete")), BASE_LAYOUT, encoding)
    return assembled.select(vector_as_array("features").alias("features"), CODE)


def _complete_assembled(spark: SparkSession, folder: str):
    """Assembled complete rows, the state categories and the label values.

    One small aggregate (rows per state, label and completeness) gives the
    state encoding and the label set, so the panel is read twice in all:
    once for that aggregate and once by the job that consumes the vectors.
    """
    rows = panel_model_rows(read_enroll(spark, folder), read_finance(spark, folder))
    needed = BASE_LAYOUT.numeric_columns() + ["STATE", CODE]
    flagged = rows.withColumn("__complete", complete_row(rows, needed))
    counts = flagged.groupBy("STATE", CODE, "__complete").agg(F.count(F.lit(1)).alias("n")).collect()
    states: dict[str, int] = {}
    for r in counts:
        states[r["STATE"]] = states.get(r["STATE"], 0) + r["n"]
    labels = sorted({r[CODE] for r in counts if r["__complete"]})
    encoding = encoding_from_counts(spark, "STATE", states)
    assembled = assemble_features(flagged.where(F.col("__complete")), BASE_LAYOUT, encoding)
    return assembled.select("features", CODE), category_labels(encoding), labels


def chi_square_top_features(spark: SparkSession, folder: str) -> DataFrame:
    """The three features most associated with the band code, every distinct
    value a category."""
    assembled, categories, labels = _complete_assembled(spark, folder)
    return chi_square_select(spark, assembled, "features", CODE, BASE_LAYOUT.names(categories), k=3, labels=labels)


def chi_square_binned_select(spark: SparkSession, folder: str) -> DataFrame:
    """The three features most associated with the band code after cutting each
    numeric feature at approximate deciles."""
    assembled, categories, labels = _complete_assembled(spark, folder)
    return chi_square_select(
        spark,
        assembled,
        "features",
        CODE,
        BASE_LAYOUT.names(categories),
        k=3,
        binned=True,
        skip_positions=BASE_LAYOUT.one_hot_positions(categories),
        labels=labels,
    )


def chi_square_selected_features(spark: SparkSession, folder: str) -> DataFrame:
    """Every complete modelling row with the values of the three features most
    associated with the band code, in order of their position in the vector."""
    assembled, categories, labels = _complete_assembled(spark, folder)
    names = BASE_LAYOUT.names(categories)
    top = chi_square_select(spark, assembled, "features", CODE, names, k=3, labels=labels)
    kept = sorted(names.index(r["feature_name"]) for r in top.collect())
    rows = assembled.select(vector_as_array("features").alias("features"), CODE)
    return rows.withColumn("selectedFeatures", F.array(*[F.col("features")[i] for i in kept]))


def _counted_encoding(spark: SparkSession, folder: str, col: str):
    """Rows per value of a modelling column, one aggregate over the joined panel,
    and the category encoding that follows from it."""
    rows = panel_model_rows(read_enroll(spark, folder), read_finance(spark, folder))
    counted = [(r[0], r[1]) for r in rows.groupBy(F.col(col).cast("string")).count().collect() if r[0] is not None]
    encoding = encoding_from_counts(spark, col, dict(counted))
    return encoding.transform(spark.createDataFrame(counted, f"{col} string, n bigint"))


def state_index(spark: SparkSession, folder: str) -> DataFrame:
    """States by frequency in the modelling table, most frequent first."""
    return _counted_encoding(spark, folder, "STATE").select("STATE", "n", F.col("STATEIndex").cast("int").alias("state_index"))


def state_one_hot(spark: SparkSession, folder: str) -> DataFrame:
    """One-hot vector of every state's index, the last state all zeros."""
    return _counted_encoding(spark, folder, "STATE").select(
        "STATE", F.col("STATEIndex").cast("int").alias("state_index"), vector_as_array("STATEVec").alias("one_hot")
    )


def band_label_one_hot(spark: SparkSession, folder: str) -> DataFrame:
    """Index and one-hot vector of each band code, most frequent first."""
    return _counted_encoding(spark, folder, CODE).select(
        F.col(CODE).cast("int").alias(CODE),
        "n",
        F.col(f"{CODE}Index").cast("int").alias("label_index"),
        vector_as_array(f"{CODE}Vec").alias("label_vec"),
    )
