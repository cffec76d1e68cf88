"""Parse CSV files that arrive as rows of text, one row per physical line.

A delivery is all lines of one file that arrived together; a file may be
delivered again, and then only its latest delivery counts. Line 1 is the
header and may order the columns any way and carry extra columns.

Parsing happens in Spark expressions: one regular expression checks that a
line is well-formed CSV (every quote closed, quoted fields followed by a
comma or the end), another extracts the fields, and higher-order functions
unquote them. Each file's header is parsed once, on a one-row-per-file
aggregate, and joined to its lines. Nothing runs in Python per line.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
_UNQUOTED = r'[^",]*+'
_FIELD = f"(?:{_QUOTED}|{_UNQUOTED})"
WELL_FORMED = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_FIELD_AFTER_COMMA = rf",({_QUOTED}|{_UNQUOTED})"

INTEGER_TEXT = r"\A-?[0-9]+\z"
DECIMAL_TEXT = r"\A-?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)\z|\ANaN\z"

BAD_FIELD_COUNT = "field_count"
BAD_NUMBER = "bad_number"
MISSING_KEY = "missing_key"


def strip_line_end(line: Column) -> Column:
    """Remove one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def strip_bom(text: Column) -> Column:
    return F.regexp_replace(text, "\\A\ufeff", "")


def csv_fields(text: Column) -> Column:
    """The fields of a well-formed CSV line: enclosing quotes removed, doubled
    quotes made single, spaces kept, empty fields NULL.

    A comma is put in front so every field is matched together with the comma
    before it and no match is empty.
    """
    raw = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(_FIELD_AFTER_COMMA), 1)

    def unquote(f: Column) -> Column:
        inner = F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))
        value = F.when(f.startswith('"'), inner).otherwise(f)
        return F.when(value != F.lit(""), value)

    return F.transform(raw, unquote)


@dataclass(frozen=True)
class CsvLayout:
    """What a delivered file must contain.

    ``columns`` maps output names to types, in output order; ``required``
    columns must be non-empty. Header names match output names with hyphens
    read as underscores (``G01-G08_A_A`` is ``G01_G08_A_A``).
    """

    columns: Mapping[str, T.DataType]
    required: Sequence[str]


def _kind(dtype: T.DataType) -> str:
    if isinstance(dtype, T.IntegerType):
        return "int"
    if isinstance(dtype, T.LongType):
        return "bigint"
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return "double"
    return "text"


def _number_ok(value: Column, kind: Column) -> Column:
    """Whether one field fits its column: empty, or digits within the integer
    type's range, or a decimal number or NaN for floating columns."""
    return (
        F.when(value.isNull(), F.lit(True))
        .when(kind == "int", value.rlike(INTEGER_TEXT) & value.try_cast("int").isNotNull())
        .when(kind == "bigint", value.rlike(INTEGER_TEXT) & value.try_cast("bigint").isNotNull())
        .when(kind == "double", value.rlike(DECIMAL_TEXT))
        .otherwise(F.lit(True))
    )


def latest_deliveries(lines: DataFrame, path_prefix: str, layout: CsvLayout) -> DataFrame:
    """Data lines of the latest delivery of every file under ``path_prefix``,
    each with its file's header facts: whether there is a header, how many
    fields it has, and the 1-based header position of every layout column
    (0 when absent).

    Headers are parsed on a one-row-per-file aggregate, not per line. That
    table is small, so Spark can broadcast it once it has measured it.
    """
    chosen = lines.where(F.col("file_name").startswith(path_prefix))
    files = chosen.groupBy("file_name").agg(
        F.max("arrived_at").alias("__latest"),
        F.max_by(
            F.when(F.col("line_no") == 1, F.col("line")),
            F.struct(F.col("arrived_at"), (F.col("line_no") == 1).alias("h")),
        ).alias("__header"),
    )
    header = F.transform(
        csv_fields(strip_bom(strip_line_end(F.col("__header")))), lambda h: F.replace(h, F.lit("-"), F.lit("_"))
    )
    names = F.array(*[F.lit(n) for n in layout.columns])
    facts = files.select(
        "file_name",
        "__latest",
        F.col("__header").isNotNull().alias("__has_header"),
        F.size(header).alias("__n_header"),
        F.transform(names, lambda n: F.array_position(header, n).cast("int")).alias("__pos"),
    )
    joined = chosen.where(F.col("line_no") != 1).join(facts, on="file_name", how="inner")
    return joined.where(F.col("arrived_at") == F.col("__latest")).drop("__latest")


def parse_deliveries(lines: DataFrame, path_prefix: str, layout: CsvLayout) -> DataFrame:
    """Every data line of the latest deliveries, parsed and checked.

    Returns the raw columns (file_name, line_no, arrived_at, line), ``blank``,
    ``reason`` (NULL for a valid line) and one typed column per layout column.
    Header lines are left out. Per line there is one field extraction, one
    ``transform`` that puts the fields in layout order, and one ``zip_with``
    that checks them.
    """
    data = latest_deliveries(lines, path_prefix, layout)
    text = strip_line_end(F.col("line"))
    split = data.select(
        "file_name",
        "line_no",
        "arrived_at",
        "line",
        (text == F.lit("")).alias("blank"),
        (F.col("__has_header") & text.rlike(WELL_FORMED)).alias("__ok"),
        csv_fields(text).alias("__f"),
        "__n_header",
        "__pos",
    )
    ordered = split.select(
        "file_name",
        "line_no",
        "arrived_at",
        "line",
        "blank",
        (F.col("__ok") & (F.size("__f") == F.col("__n_header"))).alias("__count_ok"),
        F.transform(
            "__pos", lambda p: F.when((p > 0) & (p <= F.size("__f")), F.element_at(F.col("__f"), p))
        ).alias("__v"),
    )
    names = list(layout.columns)
    kinds = F.array(*[F.lit(_kind(t)) for t in layout.columns.values()])
    checks = F.zip_with(F.col("__v"), kinds, _number_ok)
    number_ok = ~F.array_contains(checks, False)
    keys_ok = F.lit(True)
    for name in layout.required:
        keys_ok = keys_ok & F.col("__v").getItem(names.index(name)).isNotNull()
    reason = (
        F.when(F.col("blank"), F.lit(None).cast("string"))
        .when(~F.col("__count_ok"), F.lit(BAD_FIELD_COUNT))
        .when(~number_ok, F.lit(BAD_NUMBER))
        .when(~keys_ok, F.lit(MISSING_KEY))
    )
    typed = [F.col("__v").getItem(i).try_cast(t).alias(n) for i, (n, t) in enumerate(layout.columns.items())]
    row = F.struct(
        F.col("file_name"), F.col("line_no"), F.col("arrived_at"), F.col("line"), F.col("blank"), reason.alias("reason"), *typed
    )
    # Emitting the parsed row through a generator keeps later filters on its
    # fields (valid or rejected) above this point. Pushed below it, a filter
    # would inline the field extraction into the per-field lambda and run it
    # once per field instead of once per line.
    return ordered.select(F.inline(F.array(row)))
def valid_rows(parsed: DataFrame, layout: CsvLayout) -> DataFrame:
    """Valid, non-blank lines as typed rows, with their file, line and arrival."""
    ok = parsed.where(~F.col("blank") & F.col("reason").isNull())
    return ok.select(
        *layout.columns.keys(),
        F.col("file_name").alias("SOURCE_FILE"),
        F.col("line_no").alias("LINE_NO"),
        F.col("arrived_at").alias("LOADED_AT"),
    )


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Lines set aside, with the reason and the raw text as stored."""
    bad = parsed.where(~F.col("blank") & F.col("reason").isNotNull())
    return bad.select("file_name", "line_no", "arrived_at", "reason", "line")


def header_report(lines: DataFrame, path_prefix: str, layout: CsvLayout) -> DataFrame:
    """One row per file: its latest delivery's header compared with the layout.

    Columns: file_name, arrived_at, n_fields, missing (layout columns the
    header lacks), extra (header columns outside the layout), byte_order_mark
    and carriage_return (how the header line was written). Header names are
    compared with hyphens read as underscores.
    """
    chosen = lines.where(F.col("file_name").startswith(path_prefix))
    files = chosen.groupBy("file_name").agg(
        F.max("arrived_at").alias("arrived_at"),
        F.max_by(
            F.when(F.col("line_no") == 1, F.col("line")),
            F.struct(F.col("arrived_at"), (F.col("line_no") == 1).alias("h")),
        ).alias("header"),
    )
    names = F.transform(
        csv_fields(strip_bom(strip_line_end(F.col("header")))), lambda h: F.replace(h, F.lit("-"), F.lit("_"))
    )
    expected = F.array(*[F.lit(n) for n in layout.columns])
    return files.select(
        "file_name",
        "arrived_at",
        F.size(names).alias("n_fields"),
        F.array_except(expected, F.coalesce(names, F.array().cast("array<string>"))).alias("missing"),
        F.array_except(F.coalesce(names, F.array().cast("array<string>")), expected).alias("extra"),
        F.coalesce(F.col("header").startswith("﻿"), F.lit(False)).alias("byte_order_mark"),
        F.coalesce(F.col("header").endswith("\r"), F.lit(False)).alias("carriage_return"),
    )
