"""The landing CSV parser against a plain-Python reading of the same rules,
and the upsert laws."""

from __future__ import annotations

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tabular_prep.operators.versions import latest_by_key
from tabular_prep.plans import landing
from tabular_prep.plans.district_tables import read_enroll, read_landing

INT_RANGE = {"int": 2**31, "bigint": 2**63}


def _split(text: str):
    """Fields of a CSV line, or None when a quote is left open or misplaced."""
    fields, i, n = [], 0, len(text)
    while True:
        if i < n and text[i] == '"':
            j, buf = i + 1, []
            while True:
                k = text.find('"', j)
                if k < 0:
                    return None
                buf.append(text[j:k])
                if k + 1 < n and text[k + 1] == '"':
                    buf.append('"')
                    j = k + 2
                    continue
                i = k + 1
                break
            fields.append("".join(buf))
            if i == n:
                return fields
            if text[i] != ",":
                return None
            i += 1
        else:
            k = text.find(",", i)
            piece = text[i:] if k < 0 else text[i:k]
            if '"' in piece:
                return None
            fields.append(piece)
            if k < 0:
                return fields
            i = k + 1


def _kind(dtype) -> str:
    name = dtype.simpleString()
    return name if name in ("int", "bigint", "double") else "text"


def _number_ok(value, kind) -> bool:
    if value is None or kind == "text":
        return True
    if kind == "double":
        return value == "NaN" or re.fullmatch(r"-?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)", value) is not None
    if re.fullmatch(r"-?[0-9]+", value) is None:
        return False
    return -INT_RANGE[kind] <= int(value) < INT_RANGE[kind]


def brute_force(rows, kind):
    """(valid keys, {(file, line): reason}) for one kind of landing file."""
    prefix, layout = landing.LAYOUTS[kind]
    mine = [r for r in rows if r["file_name"].startswith(prefix)]
    latest = {}
    for r in mine:
        latest[r["file_name"]] = max(latest.get(r["file_name"], r["arrived_at"]), r["arrived_at"])
    current = [r for r in mine if r["arrived_at"] == latest[r["file_name"]]]
    headers = {}
    for r in current:
        if r["line_no"] == 1:
            h = r["line"]
            h = h[:-1] if h.endswith("\r") else h
            h = h[1:] if h.startswith("﻿") else h
            headers[r["file_name"]] = [x.replace("-", "_") for x in _split(h)]
    valid, bad = {}, {}
    for r in current:
        if r["line_no"] == 1:
            continue
        text = r["line"][:-1] if r["line"].endswith("\r") else r["line"]
        if text == "":
            continue
        header = headers.get(r["file_name"])
        fields = _split(text)
        key = (r["file_name"], r["line_no"])
        if header is None or fields is None or len(fields) != len(header):
            bad[key] = "field_count"
            continue
        values = {}
        for name in layout.columns:
            pos = header.index(name) if name in header else -1
            v = fields[pos] if pos >= 0 else None
            values[name] = v if v != "" else None
        if not all(_number_ok(values[c], _kind(t)) for c, t in layout.columns.items()):
            bad[key] = "bad_number"
        elif any(values[c] is None for c in layout.required):
            bad[key] = "missing_key"
        else:
            valid[key] = values
    return valid, bad


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("kind", ["enroll", "finance"])
def test_parser_matches_plain_python(spark, request, which, kind):
    folder = request.getfixturevalue(which)
    lines = read_landing(spark, folder)
    rows = [r.asDict() for r in lines.collect()]
    valid, bad = brute_force(rows, kind)

    parsed = landing.parsed_landing(lines, kind)
    got_bad = {(r.file_name, r.line_no): r.reason for r in parsed.where("NOT blank AND reason IS NOT NULL").collect()}
    assert got_bad == bad
    got = {(r.SOURCE_FILE, r.LINE_NO): r.asDict() for r in landing.landing_rows(lines, kind).collect()}
    assert set(got) == set(valid)
    layout = landing.LAYOUTS[kind][1]
    for key, values in valid.items():
        for name, dtype in layout.columns.items():
            want = values[name]
            have = got[key][name]
            if want is None:
                assert have is None
            elif _kind(dtype) == "text":
                assert have == want
            elif want == "NaN":
                assert have != have
            else:
                assert have == pytest.approx(float(want)) if _kind(dtype) == "double" else have == int(want)


def test_line_accounting_law(spark, sf001):
    lines = read_landing(spark, sf001)
    latest = lines.groupBy("file_name").agg(F.max("arrived_at").alias("arrived_at"))
    current = lines.join(latest, ["file_name", "arrived_at"])
    total = current.count()
    files = current.where("line_no = 1").count()
    blank = current.where("line_no <> 1 AND regexp_replace(line, '\\r$', '') = ''").count()
    valid = landing.landing_rows(lines, "enroll").count() + landing.landing_rows(lines, "finance").count()
    rejected = landing.landing_bad_lines(spark, sf001).count()
    assert valid + rejected + blank + files == total


def test_upsert_is_idempotent_and_order_free(spark, sf001):
    stored = latest_by_key(read_enroll(spark, sf001), ["PRIMARY_KEY"], ["LOADED_AT"])
    delivered = landing.landing_rows(read_landing(spark, sf001), "enroll")
    once = landing.merge_deliveries(stored, delivered)
    twice = landing.merge_deliveries(once, delivered)
    rows_once = sorted(map(tuple, once.collect()), key=repr)
    assert rows_once == sorted(map(tuple, twice.collect()), key=repr)
    # Deliveries are merged whole; split them by file.
    odd_file = F.abs(F.hash("SOURCE_FILE")) % 2 == 1
    halves = [delivered.where(odd_file), delivered.where(~odd_file)]
    a_then_b = landing.merge_deliveries(landing.merge_deliveries(stored, halves[0]), halves[1])
    b_then_a = landing.merge_deliveries(landing.merge_deliveries(stored, halves[1]), halves[0])
    assert sorted(map(tuple, a_then_b.collect()), key=repr) == sorted(map(tuple, b_then_a.collect()), key=repr)
    assert once.select("PRIMARY_KEY").distinct().count() == once.count()


def test_upsert_table_versions(spark, sf0001, scratch):
    delivered = landing.landing_rows(read_landing(spark, sf0001), "enroll")
    initial = read_enroll(spark, sf0001)
    root = f"{scratch}/enroll_latest"
    first = landing.upsert_table(spark, root, delivered, initial=initial)
    second = landing.upsert_table(spark, root, delivered)
    assert first.endswith("v=000001") and second.endswith("v=000002")
    a = sorted(map(tuple, spark.read.parquet(first).collect()), key=repr)
    b = sorted(map(tuple, spark.read.parquet(second).collect()), key=repr)
    assert a == b


def test_header_report_against_python(spark, sf001):
    lines = read_landing(spark, sf001)
    rows = [r.asDict() for r in lines.collect()]
    report = {r.file_name: r for r in landing.landing_header_report(spark, sf001).collect()}
    latest = {}
    for r in rows:
        latest[r["file_name"]] = max(latest.get(r["file_name"], r["arrived_at"]), r["arrived_at"])
    assert set(report) == set(latest)
    for r in rows:
        if r["line_no"] != 1 or r["arrived_at"] != latest[r["file_name"]]:
            continue
        got = report[r["file_name"]]
        layout = landing.LAYOUTS[got.kind][1]
        text = r["line"][:-1] if r["line"].endswith("\r") else r["line"]
        names = [x.replace("-", "_") for x in text.lstrip("﻿").split(",")]
        assert got.n_fields == len(names)
        assert sorted(got.extra) == sorted(set(names) - set(layout.columns))
        assert sorted(got.missing) == sorted(set(layout.columns) - set(names))
        assert got.byte_order_mark == r["line"].startswith("﻿")
        assert got.carriage_return == r["line"].endswith("\r")


def test_change_summary_adds_up(spark, sf001):
    summary = {(r.kind, r.status): r.n for r in landing.upsert_change_summary(spark, sf001).collect()}
    for kind, merged in (("enroll", landing.enroll_upsert_from_landing), ("finance", landing.finance_upsert_from_landing)):
        total = merged(spark, sf001).count()
        parts = {s: summary.get((kind, s), 0) for s in ("inserted", "replaced", "unchanged")}
        assert sum(parts.values()) == total


def test_redeliveries_against_python(spark, sf001):
    rows = [r.asDict() for r in read_landing(spark, sf001).collect()]
    deliveries = {}
    for r in rows:
        deliveries.setdefault((r["file_name"], r["arrived_at"]), set()).add((r["line_no"], r["line"]))
    by_file = {}
    for (f, at), content in deliveries.items():
        by_file.setdefault(f, []).append((at, content))
    want = {}
    for f, items in by_file.items():
        items.sort(key=lambda x: x[0])
        for (prev_at, prev), (at, cur) in zip(items, items[1:]):
            want[(f, at)] = (prev_at, len(cur), len(prev), cur == prev)
    got = {
        (r.file_name, r.arrived_at): (r.previous_arrived_at, r.n_lines, r.previous_n_lines, r.unchanged)
        for r in landing.landing_redeliveries(spark, sf001).collect()
    }
    assert got == want


def test_upsert_against_python(spark, sf001):
    table = [r.asDict() for r in read_enroll(spark, sf001).collect()]
    delivered = [r.asDict() for r in landing.landing_rows(read_landing(spark, sf001), "enroll").collect()]
    best = {}
    for r in table:
        rank = (r["LOADED_AT"], 0, "", -1)
        if r["PRIMARY_KEY"] not in best or rank > best[r["PRIMARY_KEY"]][0]:
            best[r["PRIMARY_KEY"]] = (rank, r)
    for r in delivered:
        rank = (r["LOADED_AT"], 1, r["SOURCE_FILE"], r["LINE_NO"])
        if r["PRIMARY_KEY"] not in best or rank > best[r["PRIMARY_KEY"]][0]:
            best[r["PRIMARY_KEY"]] = (rank, {k: v for k, v in r.items() if k != "LINE_NO"})
    got = {r.PRIMARY_KEY: r.asDict() for r in landing.enroll_upsert_from_landing(spark, sf001).collect()}
    assert set(got) == set(best)
    for key, (_, row) in best.items():
        assert got[key] == row


# Generated field values, including commas, quotes, spaces and accents.
_FIELD_TEXT = st.text(alphabet=st.sampled_from(list('ab ,"Zé1-')), max_size=6)


def _encode(fields):
    out = []
    for f in fields:
        if any(ch in f for ch in ',"') or f != f.strip():
            out.append('"' + f.replace('"', '""') + '"')
        else:
            out.append(f)
    return ",".join(out)


@settings(max_examples=40, deadline=None)
@given(st.lists(_FIELD_TEXT, min_size=1, max_size=6))
def test_csv_fields_round_trip(spark, fields):
    from tabular_prep.sources.landing import WELL_FORMED, csv_fields

    line = _encode(fields)
    df = spark.createDataFrame([(line,)], "line string")
    row = df.select(F.col("line").rlike(WELL_FORMED).alias("ok"), csv_fields(F.col("line")).alias("f")).first()
    assert row.ok
    assert row.f == [f if f != "" else None for f in fields]


def _stored(spark, root, kind):
    rows, rejects = landing.stored_rows(spark, root, kind), landing.stored_rejects(spark, root, kind)
    return sorted(map(repr, rows.collect())), sorted(map(repr, rejects.collect()))


@pytest.mark.parametrize("kind", ["enroll", "finance"])
def test_ingest_in_steps_equals_one_full_ingest(spark, sf001, scratch, kind):
    lines = read_landing(spark, sf001)
    middle = lines.selectExpr("percentile_approx(arrived_at, 0.5)").first()[0]
    landing.ingest_landing(lines.where(F.col("arrived_at") <= F.lit(middle)), kind, f"{scratch}/steps")
    landing.ingest_landing(lines, kind, f"{scratch}/steps")
    landing.ingest_landing(lines, kind, f"{scratch}/whole")
    assert _stored(spark, f"{scratch}/steps", kind) == _stored(spark, f"{scratch}/whole", kind)
    assert len(_stored(spark, f"{scratch}/whole", kind)[0]) == landing.landing_rows(lines, kind).count()
    assert landing.ingest_landing(lines, kind, f"{scratch}/steps") is None


def test_incremental_ingest_adds_up_in_any_time_zone(spark, sf0001):
    lines = read_landing(spark, sf0001)
    utc = {r[0] for r in lines.select(F.to_date(F.date_trunc("quarter", "arrived_at"))).distinct().collect()}
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    try:
        rows = sorted(landing.landing_incremental_ingest(spark, sf0001).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert {r.quarter_start for r in rows} == utc
    for kind in landing.LAYOUTS:
        runs, stored = [r for r in rows if r.kind == kind], 0
        for r in runs:
            stored += r.rows_added - r.rows_removed
            assert r.rows_stored == stored
        assert stored == landing.landing_rows(lines, kind).count()
        assert runs[-1].rejects_stored == landing.rejected_lines(landing.parsed_landing(lines, kind)).count()


def test_stored_lines_are_one_scan_however_many_runs(spark, sf0001, scratch):
    lines = read_landing(spark, sf0001)
    files = sorted(r[0] for r in lines.where("file_name LIKE 'landing/enroll/%'").select("file_name").distinct().collect())

    def scans():
        return landing.stored_landing(spark, scratch, "enroll")._jdf.queryExecution().optimizedPlan().toString().count("Relation [")

    for name in files[:2]:
        landing.ingest_landing(lines.where(F.col("file_name") == name), "enroll", scratch)
    after_two = scans()
    for name in files[2:6]:
        landing.ingest_landing(lines.where(F.col("file_name") == name), "enroll", scratch)
    assert scans() == after_two > 0
