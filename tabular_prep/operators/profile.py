"""Table profiling: shapes, schemas, summary statistics and missing values.

Each profile is a single aggregate over the table (one pass, one small shuffle
of partial results), reshaped afterwards into one row per column with
``inline``. The number of aggregated values grows with the number of columns,
never with the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabular_prep.functions.expressions import is_missing, nan_to_null

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def simple_type_name(dtype: T.DataType) -> str:
    """Lower-case SQL name of a type: int, bigint, double, string, timestamp..."""
    return dtype.simpleString().lower()


def _fields(df: DataFrame, cols: Sequence[str] | None) -> list[T.StructField]:
    if cols is None:
        return list(df.schema.fields)
    by_name = {f.name: f for f in df.schema.fields}
    return [by_name[c] for c in cols]


def _rows_from_struct_array(agg_row_df: DataFrame, structs: list[Column]) -> DataFrame:
    """Turn a one-row aggregate into one output row per struct."""
    return agg_row_df.select(F.inline(F.array(*structs)))


def table_shape(df: DataFrame, table_name: str) -> DataFrame:
    """One row: table_name, n_rows (all rows, repeats included), n_columns."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(table_name).alias("table_name"),
        F.col("n_rows"),
        F.lit(len(df.columns)).cast("int").alias("n_columns"),
    )


def schema_report(spark: SparkSession, schema: T.StructType, table_name: str) -> DataFrame:
    """One row per stored column: position (1-based), name, simple type, nullability."""
    rows = [
        (table_name, i + 1, f.name, simple_type_name(f.dataType), bool(f.nullable))
        for i, f in enumerate(schema.fields)
    ]
    out = T.StructType(
        [
            T.StructField("table_name", T.StringType()),
            T.StructField("position", T.IntegerType()),
            T.StructField("column_name", T.StringType()),
            T.StructField("data_type", T.StringType()),
            T.StructField("nullable", T.BooleanType()),
        ]
    )
    return spark.createDataFrame(rows, out)


def describe_columns(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """count, mean, sample stddev, min and max per column, as typed values.

    Unlike ``DataFrame.describe`` the results stay numbers. Numeric columns fill
    mean, stddev, min_num and max_num; string columns fill min_text and
    max_text (code point order). NaN counts as a value: it makes mean and
    stddev NaN and sorts above every number.
    """
    aggs: list[Column] = []
    structs: list[Column] = []
    for i, f in enumerate(_fields(df, cols)):
        c = F.col(f"`{f.name}`")
        n = f"n{i}"
        aggs.append(F.count(c).alias(n))
        if isinstance(f.dataType, NUMERIC_TYPES):
            d = c.cast("double")
            aggs += [
                F.avg(d).alias(f"mean{i}"),
                F.stddev_samp(d).alias(f"sd{i}"),
                F.min(d).alias(f"lo{i}"),
                F.max(d).alias(f"hi{i}"),
            ]
            num = [F.col(f"mean{i}"), F.col(f"sd{i}"), F.col(f"lo{i}"), F.col(f"hi{i}")]
            text = [F.lit(None).cast("string")] * 2
        else:
            s = c.cast("string")
            aggs += [F.min(s).alias(f"lo{i}"), F.max(s).alias(f"hi{i}")]
            num = [F.lit(None).cast("double")] * 4
            text = [F.col(f"lo{i}"), F.col(f"hi{i}")]
        structs.append(
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.col(n).cast("bigint").alias("n"),
                num[0].alias("mean"),
                num[1].alias("stddev"),
                num[2].alias("min_num"),
                num[3].alias("max_num"),
                text[0].alias("min_text"),
                text[1].alias("max_text"),
            )
        )
    return _rows_from_struct_array(df.agg(*aggs), structs)


def missing_counts(df: DataFrame, table_name: str, cols: Sequence[str] | None = None) -> DataFrame:
    """Per column: rows that are NULL (or NaN in a floating column), in one pass."""
    fields = _fields(df, cols)
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    aggs += [F.count_if(is_missing(F.col(f"`{f.name}`"), f.dataType)).alias(f"m{i}") for i, f in enumerate(fields)]
    structs = [
        F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(f.name).alias("column_name"),
            F.col(f"m{i}").alias("n_missing"),
            F.col("n_rows").alias("n_rows"),
        )
        for i, f in enumerate(fields)
    ]
    return _rows_from_struct_array(df.agg(*aggs), structs)


def missing_ratio(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Per column: missing count, its share of all rows, and its ratio to the
    non-missing count (NULL when a column has no values)."""
    fields = _fields(df, cols)
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for i, f in enumerate(fields):
        miss = is_missing(F.col(f"`{f.name}`"), f.dataType)
        aggs += [F.count_if(miss).alias(f"m{i}"), F.count_if(~miss).alias(f"v{i}")]
    structs = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.col(f"m{i}").alias("n_missing"),
            F.try_divide(F.col(f"m{i}").cast("double"), F.col("n_rows").cast("double")).alias("ratio_rows"),
            F.try_divide(F.col(f"m{i}").cast("double"), F.col(f"v{i}").cast("double")).alias("ratio_non_null"),
        )
        for i, f in enumerate(fields)
    ]
    return _rows_from_struct_array(df.agg(*aggs), structs)


def complete_row(df: DataFrame, cols: Sequence[str] | None = None) -> Column:
    """True when no column in ``cols`` is missing."""
    fields = _fields(df, cols)
    cond = F.lit(True)
    for f in fields:
        cond = cond & ~is_missing(F.col(f"`{f.name}`"), f.dataType)
    return cond


def incomplete_row_share(df: DataFrame, table_name: str, cols: Sequence[str] | None = None) -> DataFrame:
    """n_rows, complete rows, and the share of rows that dropping incomplete rows loses."""
    agg = df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(complete_row(df, cols)).alias("n_complete"),
    )
    return agg.select(
        F.lit(table_name).alias("table_name"),
        "n_rows",
        "n_complete",
        (F.lit(1.0) - F.try_divide(F.col("n_complete").cast("double"), F.col("n_rows").cast("double"))).alias("share"),
    )


def column_means(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row holding the mean of each column, NULL and NaN left out."""
    fields = _fields(df, cols)
    return df.agg(
        *[F.avg(nan_to_null(F.col(f"`{f.name}`"), f.dataType).cast("double")).alias(f.name) for f in fields]
    )
