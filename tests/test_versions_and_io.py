"""Latest versions, duplicate audits, Parquet and CSV round trips."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabular_prep.operators.versions import duplicate_key_audit, latest_by_key
from tabular_prep.plans import panel
from tabular_prep.plans.district_tables import read_finance
from tabular_prep.sources.files import csv_read_lossless, csv_write, parquet_write, read_saved_table

NAN = float("nan")


def test_latest_by_key_picks_greatest_version(spark):
    t1, t2 = dt.datetime(2020, 1, 1), dt.datetime(2021, 1, 1)
    df = spark.createDataFrame(
        [("k1", t1, 1.0), ("k1", t2, 2.0), ("k1", t2, 2.0), ("k2", t1, NAN), ("k2", t1, NAN)],
        "k string, at timestamp, v double",
    )
    out = {r.k: r for r in latest_by_key(df, ["k"], ["at"]).collect()}
    assert out["k1"].v == 2.0 and out["k1"].at == t2
    assert math.isnan(out["k2"].v)
    assert len(out) == 2


def test_duplicate_audit_counts(spark):
    t1, t2 = dt.datetime(2020, 1, 1), dt.datetime(2021, 1, 1)
    df = spark.createDataFrame(
        [("a", 1, t1, NAN), ("a", 1, t1, NAN), ("a", 1, t2, 1.0), ("b", 1, t1, 1.0), (None, 1, t1, 1.0), (None, 1, t1, 1.0)],
        "d string, y int, at timestamp, v double",
    )
    rows = duplicate_key_audit(df, ["d", "y"], "at", "t").collect()
    assert [(r.d, r.y, r.n_rows, r.n_versions, r.n_distinct) for r in rows] == [("a", 1, 3, 2, 2)]


def test_parquet_write_fails_when_present_and_reload_checks(spark, scratch):
    df = spark.range(5)
    parquet_write(df, f"{scratch}/t")
    with pytest.raises(Exception):
        parquet_write(df, f"{scratch}/t")
    assert read_saved_table(spark, f"{scratch}/t").count() == 5
    with pytest.raises(FileNotFoundError):
        read_saved_table(spark, f"{scratch}/missing")


def test_csv_round_trip_keeps_awkward_text(spark, scratch):
    # Made-up values chosen to stress quoting: commas, quotes, line breaks,
    # outer spaces, empty text, NULL, accents in both Unicode forms.
    texts = ["plain", "a, b", 'say "hi"', "two\nlines", "  padded  ", "", None, "Café", "Café", "\r\n"]
    when = dt.datetime(2021, 3, 4, 5, 6, 7, 123456)
    schema = T.StructType(
        [
            T.StructField("s", T.StringType()),
            T.StructField("n", T.LongType()),
            T.StructField("x", T.DoubleType()),
            T.StructField("t", T.TimestampType()),
        ]
    )
    rows = [(s, i if i % 3 else None, i / 7 if i % 4 else None, when if i % 2 else None) for i, s in enumerate(texts)]
    df = spark.createDataFrame(rows, schema)
    csv_write(df, f"{scratch}/csv")
    back = csv_read_lossless(spark, f"{scratch}/csv", schema)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)


def test_modelling_table_reload_keeps_rows_and_schema(spark, sf0001):
    built = panel.modelling_table_build(spark, sf0001)
    again = panel.modelling_table_reload(spark, sf0001)
    assert built.schema == again.schema
    low_built = built.where("Edu_group = 'LOW'").count()
    low_unbalanced = panel.modelling_table_unbalanced(spark, sf0001).where("Edu_group = 'LOW'").count()
    assert low_built == low_unbalanced
    assert sorted(map(tuple, built.collect()), key=repr) == sorted(map(tuple, again.collect()), key=repr)


def test_csv_text_quotes_what_needs_it(spark, scratch):
    """Made-up values, read back as the text that was written."""
    rows = [("  pad  ", 1, "x"), (None, 2, ""), ('a "b", c', None, "line\nbreak"), ("plain text", 3, "é")]
    df = spark.createDataFrame(rows, "s string, n int, t string").coalesce(1)
    csv_write(df, f"{scratch}/csv")
    (part,) = Path(f"{scratch}/csv").glob("part-*")
    want = 's,n,t\n"  pad  ",1,x\n,2,""\n"a ""b"", c",,"line\nbreak"\nplain text,3,é\n'
    assert part.read_text() == want
    assert sorted(map(repr, csv_read_lossless(spark, f"{scratch}/csv", df.schema).collect())) == sorted(map(repr, df.collect()))


@pytest.mark.parametrize("n", [0, 10])
def test_csv_keeps_every_row_whatever_the_file_limit(spark, scratch, n):
    df = spark.range(n).select(F.col("id"), F.lit("a,b").alias("text"))
    spark.conf.set("spark.sql.files.maxRecordsPerFile", "4")
    try:
        csv_write(df, f"{scratch}/csv")
    finally:
        spark.conf.unset("spark.sql.files.maxRecordsPerFile")
    assert "".join(p.read_text() for p in Path(f"{scratch}/csv").glob("part-*")).startswith("id,text\n")
    assert sorted(csv_read_lossless(spark, f"{scratch}/csv", df.schema).collect()) == sorted(df.collect())
