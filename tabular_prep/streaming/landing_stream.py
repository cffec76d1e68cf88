"""Continuous ingest of CSV deliveries arriving as Parquet files of raw lines.

Every micro-batch parses the deliveries it holds (a delivery arrives whole,
header included) and writes valid rows and rejected lines into folders named
after the batch id, replacing whatever a failed earlier attempt of the same
batch left there. Structured Streaming replays an uncommitted batch with the
same id and the same input, so a stop anywhere neither loses nor doubles rows.

The ingested tables are append-only; the current view keeps, for every file,
only the rows of its latest delivery, so a redelivered file replaces the
earlier one as a whole.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tabular_prep.plans.district_tables import LANDING_SCHEMA
from tabular_prep.plans.landing import LAYOUTS
from tabular_prep.sources.files import arriving_files, path_exists
from tabular_prep.sources.landing import parse_deliveries, rejected_lines, valid_rows


def _write_batch(output_root: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # Five writes read this batch; its size is bounded by the trigger's
        # limit, so it is kept for the duration of this call.
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            deliveries = batch.groupBy("file_name").agg(F.max("arrived_at").alias("arrived_at"))
            deliveries.write.mode("overwrite").parquet(f"{output_root}/deliveries/batch_id={batch_id}")
            for kind, (prefix, layout) in LAYOUTS.items():
                parsed = parse_deliveries(batch, prefix, layout)
                valid_rows(parsed, layout).write.mode("overwrite").parquet(
                    f"{output_root}/{kind}/batch_id={batch_id}"
                )
                rejected_lines(parsed).write.mode("overwrite").parquet(
                    f"{output_root}/rejects/{kind}/batch_id={batch_id}"
                )
        finally:
            batch.unpersist()

    return write


def start_landing_ingest(
    spark: SparkSession,
    source_dir: str,
    output_root: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the ingest stream over Parquet files of landing lines in ``source_dir``.

    With ``available_now`` the query processes what is there (in file arrival
    order, in batches as :func:`arriving_files` cuts them) and stops;
    otherwise it keeps running and picks up new files as they land.
    Progress lives in ``checkpoint_dir``; restarting with the same folder
    resumes after the last committed batch.
    """
    lines = arriving_files(spark, source_dir, LANDING_SCHEMA, max_files_per_trigger)
    writer = (
        lines.writeStream.foreachBatch(_write_batch(output_root))
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_landing_ingest(
    spark: SparkSession, source_dir: str, output_root: str, checkpoint_dir: str, max_files_per_trigger: int | None = None
) -> None:
    """Process every file now in ``source_dir`` and return when done."""
    query = start_landing_ingest(spark, source_dir, output_root, checkpoint_dir, max_files_per_trigger, True)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"landing ingest stream failed: {query.exception()}")


def latest_deliveries_seen(spark: SparkSession, output_root: str) -> DataFrame:
    """(SOURCE_FILE, LOADED_AT) of the newest delivery of every file ingested so
    far, whether or not any of its lines were valid."""
    seen = spark.read.parquet(f"{output_root}/deliveries")
    return seen.groupBy(F.col("file_name").alias("SOURCE_FILE")).agg(F.max("arrived_at").alias("LOADED_AT"))


def ingested_rows(spark: SparkSession, output_root: str, kind: str) -> DataFrame:
    """Current rows of one kind: those of the latest delivery of every file."""
    path = f"{output_root}/{kind}"
    if not path_exists(spark, path):
        prefix, layout = LAYOUTS[kind]
        empty = spark.createDataFrame([], LANDING_SCHEMA)
        return valid_rows(parse_deliveries(empty, prefix, layout), layout)
    rows = spark.read.parquet(path).drop("batch_id")
    return rows.join(latest_deliveries_seen(spark, output_root), on=["SOURCE_FILE", "LOADED_AT"], how="left_semi")


def landing_stream_result(spark: SparkSession, output_root: str) -> DataFrame:
    """Both kinds of ingested rows, keyed by file and line."""
    parts = []
    for kind in LAYOUTS:
        rows = ingested_rows(spark, output_root, kind)
        parts.append(
            rows.select(
                F.lit(kind).alias("kind"),
                "SOURCE_FILE",
                F.col("LINE_NO").cast("int").alias("LINE_NO"),
                "PRIMARY_KEY",
                "LEAID",
                "YEAR",
                "LOADED_AT",
            )
        )
    return parts[0].unionByName(parts[1])
