"""Files without a partner are reported once, also across restarts and replays."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from tabular_prep.plans.district_tables import LANDING_SCHEMA
from tabular_prep.streaming import partner_watch

START = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)

# (day, file); the times and regions are made up
ARRIVALS = [
    [(0, "enroll/2019/enroll_districts_ab"), (0, "enroll/2019/enroll_districts_cd"), (1, "enroll/2019/enroll_districts_ef")],
    [(365, "finance/2019/finance_districts_ab"), (365, "enroll/2019/enroll_districts_cd")],
    [(366, "finance/2018/finance_districts_ab"), (366, "other/2019/enroll_districts_xy")],
    [(367, "finance/2019/finance_districts_ef")],
    [(740, "finance/2019/finance_districts_cd")],
]


def run(spark, root):
    query = partner_watch.start_partner_watch(spark, f"{root}/drop", root, f"{root}/checkpoint", max_files_per_trigger=1)
    query.awaitTermination()
    assert query.exception() is None
    return sorted((r.file_name.split("/", 1)[1], r.kind, (r.arrived_at - START.replace(tzinfo=None)).days) for r in partner_watch.missing_partners(spark, root).collect())


def test_reports_across_restarts_and_a_replayed_batch(spark, scratch):
    cd = ("enroll/2019/enroll_districts_cd", "enroll", 0)
    ef = ("enroll/2019/enroll_districts_ef", "enroll", 1)
    late = [("finance/2018/finance_districts_ab", "finance", 366), ("finance/2019/finance_districts_ef", "finance", 367)]
    want = [[], [], [cd], [cd, ef], sorted([cd, ef, *late])]
    for i, files in enumerate(ARRIVALS):
        rows = [(f"landing/{name}", n, START + dt.timedelta(days=day), "x") for day, name in files for n in (1, 2)]
        spark.createDataFrame(rows, LANDING_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/drop")
        assert run(spark, scratch) == want[i]
    for name in ("4", ".4.crc"):
        Path(scratch, "checkpoint", "commits", name).unlink()
    assert run(spark, scratch) == want[-1]
