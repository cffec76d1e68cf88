"""Parquet and CSV scans and sinks."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# CSV options that make a write/read round trip lossless: quotes are doubled
# rather than backslash-escaped, outer spaces are kept, NULL is an empty
# unquoted field and an empty string is a quoted empty field, times keep
# microseconds and an explicit UTC offset.
CSV_LOSSLESS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
    "encoding": "UTF-8",
    "lineSep": "\n",
}

BATCH_SIZE = 256 << 20  # bytes of Parquet that a micro-batch takes


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the path's own file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def completed_numbers(spark: SparkSession, root: str, prefix: str) -> list[int]:
    """Numbers n, ascending, of the folders ``<prefix><n>`` under ``root`` whose
    write has finished (they hold a success marker)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    found = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith(prefix) and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            found.append(int(name.removeprefix(prefix)))
    return sorted(found)


def parquet_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet with its stored schema (no inference pass)."""
    return spark.read.parquet(path)


def read_saved_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a table this library saved, failing with a clear message if it is gone."""
    if not path_exists(spark, path):
        raise FileNotFoundError(f"no saved table at {path}; build it first")
    return spark.read.parquet(path)


def parquet_write(df: DataFrame, path: str, mode: str = "error", partition_by: list[str] | None = None) -> None:
    """Write Parquet; by default fail if ``path`` already exists."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def csv_scan(spark: SparkSession, path: str, schema: T.StructType | None = None, **options) -> DataFrame:
    """Read CSV with a header. With a schema there is no type-guessing pass over
    the data; without one, types are inferred (an extra full scan)."""
    reader = spark.read.options(header="true", **options)
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", "true").csv(path)


_NEEDS_QUOTES = re.compile(r"""[,"\r\n]|^\s|\s$|^$""")


def _csv_field(field: T.StructField) -> Column:
    value = F.col(f"`{field.name}`")
    if not isinstance(field.dataType, T.StringType):
        options = {k: v for k, v in CSV_LOSSLESS.items() if k not in ("header", "lineSep", "encoding")}
        return F.when(value.isNull(), "").otherwise(F.to_csv(F.struct(value), options))
    quoted = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(value.isNull(), "").when(value.rlike(_NEEDS_QUOTES.pattern), quoted).otherwise(value)


def csv_write(df: DataFrame, path: str, mode: str = "error") -> None:
    """Write CSV that :func:`csv_read_lossless` reads back exactly.

    Text with commas, quotes, line breaks or outer spaces is quoted, and so is
    an empty text; NULL is an empty unquoted field. Spark's own writer leaves
    outer spaces unquoted, so lines are put together here and written as text,
    with the header in front of the first row of every file, or alone where
    there are no rows."""
    header = ",".join(f'"{c.replace(chr(34), chr(34) * 2)}"' if _NEEDS_QUOTES.search(c) else c for c in df.columns)
    line = F.concat_ws(",", *[_csv_field(f) for f in df.schema.fields])
    # The lower 33 bits number the rows of a partition, and each partition is one file.
    first = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1) == 0
    lines = df.select(F.when(first, F.concat(F.lit(header + "\n"), line)).otherwise(line).alias("value"))
    if df.isEmpty():
        lines = df.sparkSession.createDataFrame([(header,)], "value string").coalesce(1)
    lines.write.mode(mode).options(lineSep="\n", maxRecordsPerFile=0).text(path)


def csv_read_lossless(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV written by :func:`csv_write` with a declared schema.

    ``multiLine`` lets quoted fields hold line breaks; ``mode=FAILFAST`` turns a
    malformed record into an error instead of a silently NULL row.
    """
    return (
        spark.read.options(**CSV_LOSSLESS)
        # The reader compares every parsed value with nullValue, quoted ones
        # included; a value that cannot occur in text keeps a quoted empty
        # field an empty string while an unquoted empty field stays NULL.
        .option("nullValue", "\u0000")
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .schema(schema)
        .csv(path)
    )


def arriving_files(spark: SparkSession, source_dir: str, schema: T.StructType, max_files: int | None = None) -> DataFrame:
    """Parquet files in ``source_dir`` as a stream, oldest first.

    A micro-batch takes the waiting files up to ``BATCH_SIZE``, but at least one, so
    the number of batches follows the amount of data and not the number of files.
    With ``max_files`` it takes that many files instead."""
    reader = spark.readStream.schema(schema)
    limited = reader.option("maxBytesPerTrigger", BATCH_SIZE) if max_files is None else reader.option("maxFilesPerTrigger", max_files)
    return limited.parquet(source_dir)
