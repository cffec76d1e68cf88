"""Edge cases of the column expressions, cleaning and profiling operators."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabular_prep.functions.expressions import (
    band,
    is_digits,
    is_missing,
    keyed_uniform,
    ordinal_encode,
    poisson_cdf,
    ratio,
    regex_extract,
)
from tabular_prep.operators import profile
from tabular_prep.operators.clean import fill_values, impute_mean, mask_digit_values
from tabular_prep.operators.relational import drop_incomplete, filter_open_range, join_on_keys

NAN = float("nan")


def _col(spark, values, dtype):
    return spark.createDataFrame([(v,) for v in values], T.StructType([T.StructField("v", dtype)]))


def test_missing_counts_nan_in_doubles_only(spark):
    dbl = _col(spark, [1.0, NAN, None, 4.0], T.DoubleType())
    txt = _col(spark, ["a", "", "NaN", None], T.StringType())
    assert dbl.select(F.count_if(is_missing("v", T.DoubleType()))).first()[0] == 2
    assert txt.select(F.count_if(is_missing("v", T.StringType()))).first()[0] == 1


def test_missing_ratio_both_denominators(spark):
    dbl = _col(spark, [1.0, NAN, None, 4.0], T.DoubleType())
    row = profile.missing_ratio(dbl).first()
    assert row["n_missing"] == 2
    assert row["ratio_rows"] == pytest.approx(0.5)
    assert row["ratio_non_null"] == pytest.approx(1.0)


def test_missing_ratio_empty_input_is_null(spark):
    empty = _col(spark, [], T.IntegerType())
    row = profile.missing_ratio(empty).first()
    assert row["ratio_rows"] is None and row["ratio_non_null"] is None


def test_incomplete_row_share_and_drop(spark):
    schema = "a int, b double"
    df = spark.createDataFrame([(1, 1.0), (None, 1.0), (1, NAN), (2, 2.0)], schema)
    row = profile.incomplete_row_share(df, "t").first()
    assert (row["n_rows"], row["n_complete"], row["share"]) == (4, 2, 0.5)
    assert drop_incomplete(df).count() == 2
    empty = spark.createDataFrame([], schema)
    assert profile.incomplete_row_share(empty, "t").first()["share"] is None


def test_impute_truncates_toward_zero_and_is_idempotent(spark):
    for values, filled_values in (([1, 2, 5, None], [1, 2, 5, 2]), ([-1, -2, -5, None], [-1, -2, -5, -2])):
        df = _col(spark, values, T.IntegerType())
        filled = impute_mean(df, ["v"])
        assert [r.v for r in filled.collect()] == filled_values
        assert filled.schema["v"].dataType == T.IntegerType()
        assert [r.v for r in impute_mean(filled, ["v"]).collect()] == filled_values


def test_impute_doubles_skips_nan_and_leaves_all_null(spark):
    dbl = _col(spark, [1.0, NAN, None, 4.0], T.DoubleType())
    fills = fill_values(dbl, ["v"])
    assert fills["v"][0] == pytest.approx(2.5)
    assert sorted(r.v for r in impute_mean(dbl, ["v"], fills).collect()) == [1.0, 2.5, 2.5, 4.0]
    nulls = _col(spark, [None, None], T.DoubleType())
    assert [r.v for r in impute_mean(nulls, ["v"]).collect()] == [None, None]


@pytest.mark.parametrize(
    "value,expected",
    [("12", True), ("٣", True), ("12\n", False), ("", False), ("-1", False), ("1.5", False),
     ("²", False), (None, False), (" 12", False)],
)
def test_is_digits(spark, value, expected):
    df = _col(spark, [value], T.StringType())
    assert df.select(is_digits("v")).first()[0] is expected


def test_mask_digit_values_keeps_rows(spark):
    df = _col(spark, ["12", "Lake 1", None], T.StringType())
    out = [r.v for r in mask_digit_values(df, "v").collect()]
    assert out == [None, "Lake 1", None]


def test_ratio_zero_and_null_divisors(spark):
    df = spark.createDataFrame([(1, 4), (1, 0), (None, 2)], "a int, b int")
    assert [r[0] for r in df.select(ratio("a", "b")).collect()] == [0.25, None, None]


def test_regex_extract_pattern_of_the_text_year(spark):
    df = _col(spark, ["2010", "-2010", "7", None], T.StringType())
    got = [r[0] for r in df.select(regex_extract("v", r".(-)*(\w+)", 2)).collect()]
    assert got == ["010", "2010", "", None]


def test_open_range_excludes_ends_nan_and_null(spark):
    df = _col(spark, [0.0, 0.5, 1.0, 1.2, NAN, None], T.DoubleType())
    assert [r.v for r in filter_open_range(df, "v", 0.0, 1.0).collect()] == [0.5]


def test_band_cut_goes_up(spark):
    df = _col(spark, [0.29, 0.3, 0.349, 0.35, NAN, None], T.DoubleType())
    got = [r[0] for r in df.select(band("v", [0.3, 0.35], ["LOW", "MID", "HIGH"])).collect()]
    assert got == ["LOW", "MID", "MID", "HIGH", None, None]


def test_ordinal_encode_default(spark):
    df = _col(spark, ["LOW", "MID", "HIGH", "low", None], T.StringType())
    got = [r[0] for r in df.select(ordinal_encode("v", {"LOW": 1, "MID": 2}, 3)).collect()]
    assert got == [1, 2, 3, 3, 3]


def test_join_null_keys_never_match_and_repeats_multiply(spark):
    left = spark.createDataFrame([("a", 1), ("a", 1), (None, 1), ("b", 1)], "k string, y int")
    right = spark.createDataFrame([("a", 1), ("a", 1), (None, 1)], "k string, y int")
    out = join_on_keys(left, right, ["k", "y"])
    assert out.count() == 4
    assert out.columns == ["k", "y"]


def test_describe_columns_typed_and_nan(spark):
    df = spark.createDataFrame([(1.0, "b"), (NAN, "a"), (3.0, None)], "x double, s string")
    rows = {r.column_name: r for r in profile.describe_columns(df).collect()}
    assert rows["x"].n == 3 and math.isnan(rows["x"].mean) and math.isnan(rows["x"].max_num)
    assert rows["x"].min_num == 1.0
    assert (rows["s"].n, rows["s"].min_text, rows["s"].max_text, rows["s"].mean) == (2, "a", "b", None)


def test_keyed_uniform_is_in_unit_interval_and_stable(spark):
    df = spark.range(2000).withColumn("u", keyed_uniform("t", 1, "id"))
    a = {r.id: r.u for r in df.collect()}
    b = {r.id: r.u for r in df.repartition(7).collect()}
    assert a == b
    assert all(0.0 <= u < 1.0 for u in a.values())
    assert 0.45 < sum(a.values()) / len(a) < 0.55


@pytest.mark.parametrize("mean", [0.0, 0.3, 2.5, 40.0])
def test_poisson_cdf_is_a_cdf(mean):
    cdf = poisson_cdf(mean)
    assert cdf == sorted(cdf) and cdf[-1] == pytest.approx(1.0)
    assert cdf[0] == pytest.approx(math.exp(-mean))


def test_cast_columns_turns_misfits_into_null(spark):
    from tabular_prep.operators.relational import cast_columns

    df = spark.createDataFrame([("12", "1.5"), ("x", "2")], "a string, b string")
    out = cast_columns(df, {"a": "int", "b": T.FloatType()}).collect()
    assert [(r.a, r.b) for r in out] == [(12, 1.5), (None, 2.0)]


def test_sql_view_binds_dataframes_for_one_statement(spark):
    from tabular_prep.operators.relational import sql_view

    df = spark.createDataFrame([(2009, 5), (2010, 0), (2011, 7), (None, 3)], "YEAR int, A_A_A int")
    out = sql_view(spark, "SELECT YEAR FROM {t} WHERE YEAR >= 2010 AND A_A_A > 0", t=df)
    assert [r.YEAR for r in out.collect()] == [2011]
    assert "t" not in [t.name for t in spark.catalog.listTables()]


def test_csv_scan_infers_or_takes_types(spark, scratch):
    from tabular_prep.sources.files import csv_scan

    path = f"{scratch}/in.csv"
    with open(path, "w") as fh:
        fh.write("DISTRICT,YEAR,TCURONON\nLake,2011,1.5\nHill,2012,\n")
    inferred = csv_scan(spark, path)
    assert dict(inferred.dtypes) == {"DISTRICT": "string", "YEAR": "int", "TCURONON": "double"}
    declared = csv_scan(spark, path, T.StructType([
        T.StructField("DISTRICT", T.StringType()), T.StructField("YEAR", T.LongType()), T.StructField("TCURONON", T.DoubleType())
    ]))
    assert [tuple(r) for r in declared.collect()] == [("Lake", 2011, 1.5), ("Hill", 2012, None)]
