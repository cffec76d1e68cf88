"""District names matched across spellings."""

from __future__ import annotations

import unicodedata

from pyspark.sql import functions as F

from tabular_prep.operators.names import match_names, name_words, short_forms
from tabular_prep.plans.district_names import district_name_matching

COLUMNS = "s string, name string"


def match(spark, left, right):
    found = match_names(spark.createDataFrame(left, COLUMNS), spark.createDataFrame(right, COLUMNS), "s", "name", "other")
    return {(r.s, r.name): r.other for r in found.collect()}


def test_short_forms_against_a_list(spark):
    df = spark.createDataFrame([("Lake Élan School, No. 12",)], "name string")
    words = name_words(F.col("name"))
    found = set(df.select(F.explode(short_forms(words))).toPandas()["col"])
    want = {"LE SCHOOL NO 12", "LAKE ES NO 12", "LAKE ELAN SN 12", "LAKE ELAN SCHOOL N1", "LES NO 12", "LAKE ESN 12", "LAKE ELAN SN1",
            "LESN 12", "LAKE ESN1"}
    for i, w in enumerate(all_words := ["LAKE", "ELAN", "SCHOOL", "NO", "12"]):
        want |= {" ".join([*all_words[:i], w[:n], *all_words[i + 1 :]]) for n in range(2, len(w))}
    assert found == want


def test_spellings_abbreviations_and_numbers(spark):
    left = [
        ("a", "North  Hill School District"), ("a", "NORTH HILL SCHOOL DISTRICT "), ("a", "Élan Schools"), ("b", "Élan Schools"),
        ("a", unicodedata.normalize("NFD", "ÉLAN SCHOOLS")), ("a", "X SCHOOL DISTRICT NO. 1"), ("a", "EAST SD"), ("a", "..."), ("a", None),
        ("a", "WEST HIGH SCHOOL"), (None, "LOST"),
    ]
    right = [("a", "NORTH HILL SD"), ("a", "Elan Sch"), ("a", "X SD NO. 10"), ("a", "EAST SCHOOL DISTRICT"), ("a", None), ("a", "!"),
             ("a", "WEST HIGH SCHOOL"), ("a", "WEST HS"), (None, "LOST")]
    found = match(spark, left, right)
    assert len(found) == len(left)
    want = {0: "NORTH HILL SD", 1: "NORTH HILL SD", 2: "Elan Sch", 4: "Elan Sch", 6: "EAST SCHOOL DISTRICT", 9: "WEST HIGH SCHOOL"}
    assert [found[x] for x in left] == [want.get(i) for i in range(len(left))]
    assert match(spark, [], right) == {} and set(match(spark, left, []).values()) == {None}


def test_partners_agree_with_the_district_ids(spark, sf001):
    found = district_name_matching(spark, sf001)
    ids = {
        side: spark.read.parquet(f"{sf001}/{side}_districts.parquet").select("STATE", "DISTRICT", "LEAID").dropna().distinct()
        for side in ("enroll", "finance")
    }
    pairs = ids["enroll"].join(ids["finance"].withColumnRenamed("DISTRICT", "other"), ["STATE", "LEAID"])
    right = {(r.STATE, r.DISTRICT, r.other) for r in pairs.collect()}
    possible = {(s, d) for s, d, other in right if not other.isdigit()}
    rows = [(r.STATE, r.DISTRICT, r.finance_district) for r in found.collect()]
    partners = [r for r in rows if r[2] is not None]
    assert sum(r in right for r in partners) >= 0.95 * len(partners)
    known = [r for r in rows if r[:2] in possible]
    assert sum(r in right for r in known) >= 0.9 * len(known) > 0
