"""Landing-area jobs: parse delivered CSV files, set bad lines aside, and merge
the new rows into the latest-version panel tables.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabular_prep.operators.relational import union_all
from tabular_prep.operators.versions import latest_by_key, latest_of_both, merge_latest, merge_outcome
from tabular_prep.plans.district_tables import (
    ENROLL_SCHEMA,
    FINANCE_SCHEMA,
    LANDING_SCHEMA,
    read_enroll,
    read_finance,
    read_landing,
)
from tabular_prep.session import Report, new_work_path, report_to
from tabular_prep.sources.files import completed_numbers, parquet_write, path_exists
from tabular_prep.sources.landing import CsvLayout, header_report, parse_deliveries, rejected_lines, valid_rows

ENROLL_PREFIX = "landing/enroll/"
FINANCE_PREFIX = "landing/finance/"

_BOOKKEEPING = {"SOURCE_FILE", "LOADED_AT"}

ENROLL_LAYOUT = CsvLayout(
    columns={f.name: f.dataType for f in ENROLL_SCHEMA.fields if f.name not in _BOOKKEEPING},
    required=["PRIMARY_KEY", "LEAID", "STATE"],
)
FINANCE_LAYOUT = CsvLayout(
    columns={f.name: f.dataType for f in FINANCE_SCHEMA.fields if f.name not in _BOOKKEEPING},
    required=["PRIMARY_KEY", "LEAID", "STATE", "YEAR"],
)

LAYOUTS = {"enroll": (ENROLL_PREFIX, ENROLL_LAYOUT), "finance": (FINANCE_PREFIX, FINANCE_LAYOUT)}


def parsed_landing(lines: DataFrame, kind: str) -> DataFrame:
    prefix, layout = LAYOUTS[kind]
    return parse_deliveries(lines, prefix, layout)


def landing_rows(lines: DataFrame, kind: str) -> DataFrame:
    """Valid rows of the latest delivery of every ``kind`` file."""
    return valid_rows(parsed_landing(lines, kind), LAYOUTS[kind][1])


def stored_deliveries(spark: SparkSession, root: str, until: dt.datetime | None = None) -> DataFrame:
    """(file_name, arrived_at, run): the newest delivery of every file that a
    completed run has taken, of all or of those that arrived before ``until``."""
    if not path_exists(spark, f"{root}/deliveries"):
        return spark.createDataFrame([], "file_name string, arrived_at timestamp, run string")
    taken = spark.read.parquet(f"{root}/deliveries")
    if until is not None:
        taken = taken.where(F.col("arrived_at") < F.lit(until))
    newest = taken.groupBy("file_name").agg(F.max(F.struct("arrived_at", "run")).alias("newest"))
    return newest.select("file_name", "newest.arrived_at", "newest.run")


def ingest_landing(lines: DataFrame, kind: str, root: str) -> str | None:
    """Take the newest delivery of every ``kind`` file that has arrived since the
    runs before, and store its parsed lines under ``root``.

    Every run adds a folder of lines, valid ones and rejects apart, and then one
    that lists its deliveries. Only lines of listed runs count, and of each file
    only those of its newest delivery; so a new delivery replaces an old one, a
    run that stopped midway leaves nothing behind that is read, and running
    again without new arrivals stores nothing. Each line is parsed once.
    Returns the run's name, or None if there was nothing new.
    """
    spark = lines.sparkSession
    prefix, layout = LAYOUTS[kind]
    arrived = lines.where(F.col("file_name").startswith(prefix)).groupBy("file_name").agg(F.max("arrived_at").alias("arrived_at"))
    known = stored_deliveries(spark, root).select("file_name", F.col("arrived_at").alias("before"))
    new = arrived.join(known, "file_name", "left").where(F.col("before").isNull() | (F.col("arrived_at") > F.col("before"))).drop("before")
    new = new.checkpoint()
    if new.isEmpty():
        return None
    run = f"r{uuid.uuid4().hex}"
    fresh = lines.join(new, ["file_name", "arrived_at"], "left_semi")
    parsed = parse_deliveries(fresh, prefix, layout).where(~F.col("blank"))
    stored = parsed.withColumn("rejected", F.col("reason").isNotNull())
    parquet_write(stored, f"{root}/lines/run={run}", partition_by=["rejected"])
    # One file, so that the list appears whole or not at all.
    new.withColumn("run", F.lit(run)).coalesce(1).write.mode("append").parquet(f"{root}/deliveries")
    return run


def stored_landing(spark: SparkSession, root: str, kind: str, until: dt.datetime | None = None) -> DataFrame:
    """Parsed lines of the newest stored delivery of every file, as
    :func:`stored_deliveries` lists them."""
    if not path_exists(spark, f"{root}/deliveries"):
        return parsed_landing(spark.createDataFrame([], LANDING_SCHEMA), kind)
    stored = spark.read.parquet(f"{root}/lines")
    return stored.join(stored_deliveries(spark, root, until), ["file_name", "arrived_at", "run"], "left_semi").drop("run", "rejected")


def stored_rows(spark: SparkSession, root: str, kind: str, until: dt.datetime | None = None) -> DataFrame:
    return valid_rows(stored_landing(spark, root, kind, until), LAYOUTS[kind][1])


def stored_rejects(spark: SparkSession, root: str, kind: str) -> DataFrame:
    return rejected_lines(stored_landing(spark, root, kind))


def _ingest_job(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    root = new_work_path(spark, f"{kind}_ingest")
    ingest_landing(read_landing(spark, folder), kind, root)
    return stored_rows(spark, root, kind)


@dataclass
class Quarter:
    """A calendar quarter (UTC) from ``start`` to before ``end``, and the
    deliveries of each kind that arrived in it."""

    start: dt.datetime
    end: dt.datetime
    deliveries: dict[str, int]


def arrival_quarters(lines: DataFrame) -> list[Quarter]:
    """The quarters in which anything arrived, in time order."""
    quarter = F.to_date(F.date_trunc("quarter", F.to_utc_timestamp("arrived_at", F.current_timezone())))
    arrivals = lines.select(quarter.alias("quarter"), "file_name", "arrived_at").distinct()
    counts = [F.count_if(F.col("file_name").startswith(prefix)).alias(kind) for kind, (prefix, _) in LAYOUTS.items()]
    found = []
    for row in arrivals.groupBy("quarter").agg(*counts).orderBy("quarter").collect():
        start = dt.datetime.combine(row["quarter"], dt.time(), dt.timezone.utc)
        end = start.replace(year=start.year + start.month // 10, month=(start.month + 2) % 12 + 1)
        found.append(Quarter(start, end, {kind: row[kind] for kind in LAYOUTS}))
    return found


def arrived_in(lines: DataFrame, quarter: Quarter) -> DataFrame:
    return lines.where((F.col("arrived_at") >= F.lit(quarter.start)) & (F.col("arrived_at") < F.lit(quarter.end)))


def landing_incremental_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """One ingest run for every calendar quarter with arrivals, each on the
    tables the run before left: deliveries that arrived, rows added and
    replaced, and what is stored afterwards, per kind."""
    lines = read_landing(spark, folder)
    root = new_work_path(spark, "incremental_ingest")
    totals = {kind: (0, 0) for kind in LAYOUTS}
    report = []
    for quarter in arrival_quarters(lines):
        arrived = arrived_in(lines, quarter)
        for kind in LAYOUTS:
            added, (before, rejects) = 0, totals[kind]
            after = before
            if quarter.deliveries[kind]:
                place = f"{root}/{kind}"
                run = ingest_landing(arrived, kind, place)
                found = stored_landing(spark, place, kind).groupBy(F.col("reason").isNull().alias("valid")).count().collect()
                sizes = {r["valid"]: r["count"] for r in found}
                after, rejects = sizes.get(True, 0), sizes.get(False, 0)
                if run:
                    added = spark.read.parquet(f"{place}/lines/run={run}").where(~F.col("rejected")).count()
            totals[kind] = (after, rejects)
            report.append((quarter.start.date(), kind, quarter.deliveries[kind], added, before + added - after, after, rejects))
    columns = "quarter_start date, kind string, deliveries bigint, rows_added bigint, rows_removed bigint, rows_stored bigint, rejects_stored bigint"
    return spark.createDataFrame(report, columns)


def enroll_csv_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Typed enrolment rows from the latest delivery of every landing CSV file."""
    return _ingest_job(spark, folder, "enroll")


def finance_csv_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Typed finance rows from the latest delivery of every landing CSV file."""
    return _ingest_job(spark, folder, "finance")


def landing_bad_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every data line that the enrolment or finance ingest rejects, with the reason."""
    lines = read_landing(spark, folder)
    return union_all(*[rejected_lines(parsed_landing(lines, kind)) for kind in LAYOUTS])


def landing_header_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivered file (latest delivery), how its header differs from the
    expected layout: missing and extra columns, byte-order mark, CR line ends.
    A delivery with missing columns has every line rejected; this report says
    why in one row instead of one rejected line at a time."""
    lines = read_landing(spark, folder)
    parts = []
    for kind, (prefix, layout) in LAYOUTS.items():
        parts.append(header_report(lines, prefix, layout).select(F.lit(kind).alias("kind"), "*"))
    return union_all(*parts)


def landing_redeliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivery of a file after its first: when the previous one came,
    line counts of both, and whether it repeats the previous one unchanged.

    Each delivery is summarised by one aggregate (line count and two XOR-ed
    64-bit hashes of (line number, text), which do not depend on line order);
    consecutive deliveries of a file are then compared on that one-row-per-
    delivery table.
    """
    lines = read_landing(spark, folder)
    deliveries = lines.groupBy("file_name", "arrived_at").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.bit_xor(F.xxhash64("line_no", "line")).alias("h1"),
        F.bit_xor(F.xxhash64("line", "line_no", F.lit("second"))).alias("h2"),
    )
    previous = Window.partitionBy("file_name").orderBy("arrived_at")
    compared = deliveries.select(
        "file_name",
        "arrived_at",
        F.lag("arrived_at").over(previous).alias("previous_arrived_at"),
        "n_lines",
        F.lag("n_lines").over(previous).alias("previous_n_lines"),
        (
            (F.lag("n_lines").over(previous) == F.col("n_lines"))
            & (F.lag("h1").over(previous) == F.col("h1"))
            & (F.lag("h2").over(previous) == F.col("h2"))
        ).alias("unchanged"),
    )
    return compared.where(F.col("previous_arrived_at").isNotNull())


# ---------------------------------------------------------------------------
# Upserts: newest load wins per PRIMARY_KEY
# ---------------------------------------------------------------------------


# One row per PRIMARY_KEY: the greatest LOADED_AT wins; on a tie a delivered row
# beats a stored one, then the greater file name, then the greater line number.
NEWEST_WINS = (["PRIMARY_KEY"], "LOADED_AT", ["SOURCE_FILE", "LINE_NO"])


def merge_deliveries(current: DataFrame, delivered: DataFrame) -> DataFrame:
    """The latest-version table ``current`` with delivered rows merged in."""
    return merge_latest(current, delivered, *NEWEST_WINS)


def current_version_path(spark: SparkSession, table_root: str) -> str | None:
    """Folder of the newest completely written version, or None."""
    versions = completed_numbers(spark, table_root, "v=")
    return f"{table_root}/v={versions[-1]:06d}" if versions else None


def upsert_table(
    spark: SparkSession,
    table_root: str,
    delivered: DataFrame,
    initial: DataFrame | None = None,
    report: Report | None = None,
) -> str:
    """Merge delivered rows into the table kept under ``table_root``.

    The table is a series of complete versions ``v=NNNNNN``; readers take the
    newest one that has a success marker. The merge writes the next version
    (overwriting a half-written one left by a stop), so the table is replaced
    as a whole and a rerun with the same deliveries writes the same rows.
    ``initial`` seeds the table when it has no version yet; it may hold several
    versions of a key, which are decided together with the delivered ones.
    """
    report = report_to(report)
    versions = completed_numbers(spark, table_root, "v=")
    if versions:
        merged = merge_deliveries(spark.read.parquet(f"{table_root}/v={versions[-1]:06d}"), delivered)
    elif initial is not None:
        merged = latest_of_both(initial, delivered, *NEWEST_WINS)
    else:
        raise FileNotFoundError(f"no table version under {table_root} and no initial rows given")
    nxt = (versions[-1] + 1) if versions else 1
    target = f"{table_root}/v={nxt:06d}"
    parquet_write(merged, target, mode="overwrite")
    report.put("upserted_version", target)
    return target


def _upsert_job(spark: SparkSession, folder: str, kind: str, stored: DataFrame) -> DataFrame:
    root = new_work_path(spark, f"{kind}_latest")
    delivered = landing_rows(read_landing(spark, folder), kind)
    target = upsert_table(spark, root, delivered, initial=stored)
    return spark.read.parquet(target)


def enroll_upsert_from_landing(spark: SparkSession, folder: str) -> DataFrame:
    """The latest-version enrolment table after merging the landing deliveries."""
    return _upsert_job(spark, folder, "enroll", read_enroll(spark, folder))


def finance_upsert_from_landing(spark: SparkSession, folder: str) -> DataFrame:
    """The latest-version finance table after merging the landing deliveries."""
    return _upsert_job(spark, folder, "finance", read_finance(spark, folder))


def upsert_change_summary(spark: SparkSession, folder: str) -> DataFrame:
    """What merging the landing deliveries does to each latest-version table:
    keys inserted (new), replaced (a delivered row won) and unchanged, per kind."""
    lines = read_landing(spark, folder)
    parts = []
    for kind, stored in (("enroll", read_enroll(spark, folder)), ("finance", read_finance(spark, folder))):
        current = latest_by_key(stored.select("PRIMARY_KEY", "LOADED_AT"), ["PRIMARY_KEY"], ["LOADED_AT"])
        outcome = merge_outcome(current, landing_rows(lines, kind), *NEWEST_WINS)
        status = (
            F.when(~F.col("incoming_won"), F.lit("unchanged"))
            .when(F.col("had_current"), F.lit("replaced"))
            .otherwise(F.lit("inserted"))
        )
        counts = outcome.groupBy(status.alias("status")).agg(F.count(F.lit(1)).alias("n"))
        parts.append(counts.select(F.lit(kind).alias("kind"), "status", "n"))
    return union_all(*parts)
