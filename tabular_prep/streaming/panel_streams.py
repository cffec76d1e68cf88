"""Running audits of the enrolment table while its rows arrive as a stream.

Both jobs keep a streaming aggregate whose state is bounded by the number of
groups (three bands) or columns, and write the complete result after every
micro-batch into a folder named after the batch id. The newest folder is the
current answer; a replayed batch rewrites its own folder, and the state store
in the checkpoint makes a restart continue without counting rows twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tabular_prep.functions.expressions import is_missing
from tabular_prep.plans.panel import LABEL, label_enrolment
from tabular_prep.sources.files import arriving_files, completed_numbers


def _snapshot_writer(output_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output_dir}/batch_id={batch_id}")

    return write


def _start(agg: DataFrame, output_dir: str, checkpoint_dir: str, available_now: bool) -> StreamingQuery:
    writer = (
        agg.writeStream.outputMode("complete")
        .foreachBatch(_snapshot_writer(output_dir))
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def enroll_stream(spark: SparkSession, source_dir: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    return arriving_files(spark, source_dir, schema, max_files_per_trigger)


def start_band_counts(
    stream: DataFrame, fills: dict, output_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Rows per band of the arriving enrolment rows, labelled with fill values
    fixed before the stream starts (``fills`` from the whole table)."""
    counts = label_enrolment(stream, fills).groupBy(LABEL).agg(F.count(F.lit(1)).alias("n"))
    return _start(counts, output_dir, checkpoint_dir, available_now)


def start_missing_audit(
    stream: DataFrame, output_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """NULL count per column and rows so far, as one running aggregate."""
    fields = stream.schema.fields
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    aggs += [F.count_if(is_missing(F.col(f"`{f.name}`"), f.dataType)).alias(f"m{i}") for i, f in enumerate(fields)]
    return _start(stream.agg(*aggs), output_dir, checkpoint_dir, available_now)


def await_stream(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream {query.id} failed: {query.exception()}")


def latest_snapshot(spark: SparkSession, output_dir: str) -> DataFrame:
    """Rows of the newest complete batch folder; older ones are not opened."""
    batches = completed_numbers(spark, output_dir, "batch_id=")
    if not batches:
        raise FileNotFoundError(f"no complete snapshot under {output_dir}")
    return spark.read.parquet(f"{output_dir}/batch_id={batches[-1]}")


def band_counts_result(spark: SparkSession, output_dir: str) -> DataFrame:
    return latest_snapshot(spark, output_dir).select(LABEL, F.col("n").cast("bigint").alias("n"))


def missing_audit_result(spark: SparkSession, output_dir: str, schema: T.StructType) -> DataFrame:
    """One row per column: (column_name, n_missing, n_rows)."""
    snap = latest_snapshot(spark, output_dir)
    structs = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.col(f"m{i}").cast("bigint").alias("n_missing"),
            F.col("n_rows").cast("bigint").alias("n_rows"),
        )
        for i, f in enumerate(schema.fields)
    ]
    return snap.select(F.inline(F.array(*structs)))
