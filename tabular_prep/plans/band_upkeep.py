"""A stored summary of districts per enrolment band that follows the deliveries.

Under one folder lie the latest table rows (``table``), the ingested deliveries
(``landing``) and one small summary per quarter (``summary/q=YYYYMM``). A quarter's
summary is the one before it plus what the quarter changed: only district-years
that a delivery of the quarter brings, or that its files held until then, are
decided again, once as things stood before and once as they stand after.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabular_prep.operators.versions import latest_by_key, latest_of_both
from tabular_prep.plans.district_tables import BAND_LABELS, read_enroll, read_landing
from tabular_prep.plans.district_years import high_school_band
from tabular_prep.plans.landing import (
    NEWEST_WINS,
    Quarter,
    arrival_quarters,
    arrived_in,
    ingest_landing,
    stored_deliveries,
    stored_rows,
)
from tabular_prep.session import new_work_path, shared_dir
from tabular_prep.sources.files import completed_numbers, parquet_write

NO_BAND = "NONE"
COLUMNS = ["PRIMARY_KEY", "LOADED_AT", "A_A_A", "G09_G12_A_A"]


def summarise_bands(rows: DataFrame, weight: int = 1) -> DataFrame:
    """(band, n_rows, pupils), every row counting ``weight`` times."""
    pupils = F.coalesce("A_A_A", F.lit(0)).cast("bigint")
    banded = rows.select(F.coalesce(high_school_band()[1], F.lit(NO_BAND)).alias("band"), pupils.alias("pupils"))
    return banded.groupBy("band").agg((F.count(F.lit(1)) * weight).alias("n_rows"), (F.sum("pupils") * weight).alias("pupils"))


def _store_summary(spark: SparkSession, root: str, number: int, parts: DataFrame) -> None:
    """Add up ``parts`` per band and store them with a row for every band."""
    bands = spark.createDataFrame([(b, 0, 0) for b in [*BAND_LABELS, NO_BAND]], "band string, n_rows bigint, pupils bigint")
    total = bands.unionByName(parts).groupBy("band").agg(F.sum("n_rows").alias("n_rows"), F.sum("pupils").alias("pupils"))
    # Overwriting concerns what a stopped run left behind: finished summaries are never written again.
    parquet_write(total.coalesce(1), f"{root}/summary/q={number}", mode="overwrite")


def start_summary(enroll: DataFrame, root: str) -> None:
    """Store the latest row of every key, and the summary before any delivery.
    Nothing is done where both exist."""
    spark = enroll.sparkSession
    if completed_numbers(spark, f"{root}/summary", "q="):
        return
    latest = latest_by_key(enroll.select(*COLUMNS), ["PRIMARY_KEY"], ["LOADED_AT"])
    parquet_write(latest, f"{root}/table", mode="overwrite")
    _store_summary(spark, root, 0, summarise_bands(spark.read.parquet(f"{root}/table")))


def changed_keys(spark: SparkSession, root: str, quarter: Quarter) -> DataFrame:
    """Keys in the deliveries that arrived in the quarter and in those they replaced."""
    landing = f"{root}/landing"
    files = stored_deliveries(spark, landing, quarter.end).where(F.col("arrived_at") >= F.lit(quarter.start))
    files = files.select(F.col("file_name").alias("SOURCE_FILE"))
    sides = [
        stored_rows(spark, landing, "enroll", until).join(files, "SOURCE_FILE", "left_semi").select("PRIMARY_KEY")
        for until in (quarter.start, quarter.end)
    ]
    return sides[0].union(sides[1]).distinct()


def update_summary(lines: DataFrame, root: str, quarter: Quarter) -> None:
    """Take the quarter's enrolment deliveries and store its summary.

    Quarters are taken in time order. One that has its summary is left as it
    is; one that stopped midway can be repeated, since what it changed follows
    from the times of the stored deliveries."""
    spark = lines.sparkSession
    number = quarter.start.year * 100 + quarter.start.month
    done = completed_numbers(spark, f"{root}/summary", "q=")
    if number in done:
        return
    if done[-1] > number:
        raise ValueError(f"a later quarter than {quarter.start:%Y-%m} has been summarised already")
    ingest_landing(arrived_in(lines, quarter), "enroll", f"{root}/landing")
    shared_dir(spark)
    keys = changed_keys(spark, root, quarter).checkpoint()
    table = spark.read.parquet(f"{root}/table").join(keys, "PRIMARY_KEY", "left_semi")
    parts = spark.read.parquet(f"{root}/summary/q={done[-1]}")
    for until, weight in ((quarter.start, -1), (quarter.end, 1)):
        delivered = stored_rows(spark, f"{root}/landing", "enroll", until).join(keys, "PRIMARY_KEY", "left_semi")
        parts = parts.unionByName(summarise_bands(latest_of_both(table, delivered, *NEWEST_WINS), weight))
    _store_summary(spark, root, number, parts)


def summaries(spark: SparkSession, root: str) -> DataFrame:
    """All stored quarters with each band's change against the one before."""
    before = F.lag("n_rows").over(Window.partitionBy("band").orderBy("q"))
    stored = spark.read.parquet(f"{root}/summary").withColumn("n_change", F.col("n_rows") - before)
    start = F.make_date(F.floor(F.col("q") / 100).cast("int"), F.col("q") % 100, F.lit(1))
    return stored.where(F.col("q") > 0).select(start.alias("quarter_start"), "band", "n_rows", "pupils", "n_change")


def band_summary_upkeep(spark: SparkSession, folder: str) -> DataFrame:
    """District-years and pupils per band after every quarter with enrolment
    deliveries, kept up to date from each quarter's changes."""
    root = new_work_path(spark, "band_summary")
    lines = read_landing(spark, folder)
    start_summary(read_enroll(spark, folder), root)
    for quarter in arrival_quarters(lines):
        if quarter.deliveries["enroll"]:
            update_summary(lines, root, quarter)
    return summaries(spark, root)
