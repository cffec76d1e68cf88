"""Watch for deliveries whose counterpart fails to arrive.

An enrolment and a finance file of the same folder year and region belong
together. The stream notes when each file first arrived, and reports a file
once its partner has stayed away for the time limit. What it notes and reports
lies in a folder for each micro-batch, which a replayed batch writes anew, so a
restart neither loses a report nor makes it twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tabular_prep.plans.district_tables import LANDING_SCHEMA
from tabular_prep.sources.files import arriving_files, path_exists

TIME_LIMIT = dt.timedelta(days=365)

# landing/enroll/<year>/enroll_districts_<region>, and the same for finance
_PAIRED = r"^landing/(enroll|finance)/([^/]+)/\1_districts_([^/]+)$"

ARRIVALS = "file_name string, arrived_at timestamp, latest timestamp"
REPORTS = "file_name string, kind string, arrived_at timestamp"


def first_arrivals(deliveries: DataFrame) -> DataFrame:
    """The first arrival of each file that can have a partner."""
    paired = deliveries.where(F.col("file_name").rlike(_PAIRED))
    return paired.groupBy("file_name").agg(F.min("arrived_at").alias("arrived_at"))


def overdue_files(arrivals: DataFrame, now: dt.datetime, limit: dt.timedelta = TIME_LIMIT) -> DataFrame:
    """Files that arrived more than ``limit`` before ``now`` and whose partner did
    not arrive within ``limit`` of them, earlier or later."""
    part = {name: F.regexp_extract("file_name", _PAIRED, i) for i, name in enumerate(("kind", "folder", "region"), 1)}
    files = arrivals.withColumns(part)
    partner = files.select(
        F.when(F.col("kind") == "enroll", "finance").otherwise("enroll").alias("kind"),
        "folder",
        "region",
        F.col("arrived_at").alias("partner_at"),
    )
    joined = files.join(partner, ["kind", "folder", "region"], "left")
    within = (F.col("partner_at") >= F.col("arrived_at") - F.lit(limit)) & (F.col("partner_at") <= F.col("arrived_at") + F.lit(limit))
    late = F.col("arrived_at") + F.lit(limit) < F.lit(now)
    return joined.where(late & ~F.coalesce(within, F.lit(False))).select("file_name", "kind", "arrived_at")


def _noted(spark: SparkSession, path: str, schema: str, before: int | None = None) -> DataFrame:
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(f"{schema}, batch_id long").parquet(path)
    return (rows if before is None else rows.where(F.col("batch_id") < before)).drop("batch_id")


def _watch(root: str, limit: dt.timedelta):
    def note(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = batch.groupBy("file_name").agg(F.min("arrived_at").alias("arrived_at"), F.max("arrived_at").alias("latest"))
        new.coalesce(1).write.mode("overwrite").parquet(f"{root}/arrivals/batch_id={batch_id}")
        arrivals = _noted(spark, f"{root}/arrivals", ARRIVALS, batch_id + 1)
        now = arrivals.agg(F.max("latest")).first()[0]
        if now is None:
            return
        reported = _noted(spark, f"{root}/reports", REPORTS, batch_id)
        overdue = overdue_files(first_arrivals(arrivals), now, limit).join(reported, "file_name", "left_anti")
        overdue.coalesce(1).write.mode("overwrite").parquet(f"{root}/reports/batch_id={batch_id}")

    return note


def start_partner_watch(
    spark: SparkSession,
    source_dir: str,
    root: str,
    checkpoint_dir: str,
    limit: dt.timedelta = TIME_LIMIT,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the watch over Parquet files of landing lines in ``source_dir``.

    Files must come in order of arrival; lines taken in one trigger may be in any
    order. One row a delivery is kept. Restarting with the same folders resumes
    after the last committed batch."""
    lines = arriving_files(spark, source_dir, LANDING_SCHEMA, max_files_per_trigger)
    writer = (
        lines.select("file_name", "arrived_at").writeStream.foreachBatch(_watch(root, limit)).option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def missing_partners(spark: SparkSession, root: str) -> DataFrame:
    """Every file reported so far."""
    return _noted(spark, f"{root}/reports", REPORTS)
