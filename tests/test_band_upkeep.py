"""The stored band summary equals a full count after every quarter."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tabular_prep.operators.versions import latest_of_both
from tabular_prep.plans import band_upkeep, landing
from tabular_prep.plans.district_tables import read_enroll, read_landing


def _full_count(enroll, lines, until):
    """Every district-year as the deliveries before ``until`` leave it, counted in Python."""
    delivered = landing.landing_rows(lines.where(F.col("arrived_at") < F.lit(until)), "enroll")
    rows = latest_of_both(enroll, delivered, *landing.NEWEST_WINS).select("A_A_A", "G09_G12_A_A").collect()
    found = {b: [0, 0] for b in ("LOW", "MID", "HIGH", "NONE")}
    for r in rows:
        share = r.G09_G12_A_A / r.A_A_A if r.A_A_A and r.A_A_A > 0 and r.G09_G12_A_A is not None else 0
        name = "NONE" if not 0 < share < 1 else "LOW" if share < 0.3 else "MID" if share < 0.35 else "HIGH"
        found[name][0] += 1
        found[name][1] += r.A_A_A or 0
    return found


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_every_quarter_equals_a_full_count(spark, request, which):
    folder = request.getfixturevalue(which)
    enroll, lines = read_enroll(spark, folder), read_landing(spark, folder)
    got = {(r.quarter_start, r.band): r for r in band_upkeep.band_summary_upkeep(spark, folder).collect()}
    quarters = [q for q in landing.arrival_quarters(lines) if q.deliveries["enroll"]]
    assert quarters and len(got) == 4 * len(quarters)
    before = _full_count(enroll, lines, quarters[0].start)
    for quarter in quarters:
        after = _full_count(enroll, lines, quarter.end)
        for band, (n, pupils) in after.items():
            row = got[quarter.start.date(), band]
            assert (row.n_rows, row.pupils, row.n_change) == (n, pupils, n - before[band][0])
        before = after


def test_lines_taken_back_and_repeated_quarters(spark, sf0001, scratch):
    """Made-up deliveries: the second one of the file lacks the line of district b."""
    names = [f.name for f in read_enroll(spark, sf0001).schema if f.name not in ("SOURCE_FILE", "LOADED_AT")]
    header = ",".join(n.replace("G01_G08", "G01-G08").replace("G09_G12", "G09-G12") for n in names)

    def line(**values):
        return ",".join(str(values.get(n, "")) for n in names)

    a = line(PRIMARY_KEY="a", LEAID=1, STATE="OHIO", YEAR=2012, A_A_A=100, G09_G12_A_A=40)
    b = line(PRIMARY_KEY="b", LEAID=2, STATE="OHIO", YEAR=2012, A_A_A=50, G09_G12_A_A=10)
    deliveries = [("2020-02-01", [header, a, b]), ("2020-05-01", [header, a])]
    rows = [("landing/enroll/x.csv", i + 1, text, day) for day, texts in deliveries for i, text in enumerate(texts)]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string, day string")
    lines = lines.select("file_name", F.col("line_no").cast(read_landing(spark, sf0001).schema["line_no"].dataType), "line", F.to_timestamp("day").alias("arrived_at"))
    band_upkeep.start_summary(read_enroll(spark, sf0001).limit(0), scratch)
    first, second = landing.arrival_quarters(lines)
    for quarter in (first, first, second, first, second):
        band_upkeep.update_summary(lines, scratch, quarter)
    got = {(r.quarter_start.month, r.band): (r.n_rows, r.pupils, r.n_change) for r in band_upkeep.summaries(spark, scratch).collect()}
    assert {k: v for k, v in got.items() if v != (0, 0, 0)} == {
        (1, "LOW"): (1, 50, 1), (1, "HIGH"): (1, 100, 1), (4, "LOW"): (0, 0, -1), (4, "HIGH"): (1, 100, 0),
    }
