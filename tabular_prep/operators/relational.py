"""Projections, filters, joins, unions, sorts and previews.

Most are one Spark call; they exist so that the jobs read as a sequence of named
steps and so each step's semantics (NULL handling, duplicate keys) is pinned
down in one place and tested.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename the columns that exist; names missing from ``df`` are ignored."""
    present = {old: new for old, new in mapping.items() if old in df.columns}
    return df.withColumnsRenamed(present) if present else df


def filter_open_range(df: DataFrame, col: str, lo: float, hi: float) -> DataFrame:
    """Keep ``lo < col < hi``; both ends, NULL and NaN are excluded."""
    c = F.col(col)
    return df.where((c > F.lit(lo)) & (c < F.lit(hi)) & ~F.isnan(c.cast("double")))


def drop_incomplete(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with NULL, or NaN in a floating-point column, in any of ``cols``."""
    return df.dropna(how="any", subset=list(cols) if cols is not None else None)


def join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on same-named keys, keeping each key column once.

    NULL keys never match and repeated keys multiply, as in SQL. No physical
    strategy is forced: Spark picks broadcast or sort-merge from the sides'
    measured sizes, and adaptive execution splits skewed partitions.
    """
    return left.join(right, on=list(keys), how=how)


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union by column name, keeping duplicates."""
    if not dfs:
        raise ValueError("union_all needs at least one DataFrame")
    return reduce(DataFrame.unionByName, dfs)


def preview(df: DataFrame, n: int = 20, order_by: Sequence[str | Column] | None = None) -> DataFrame:
    """The first ``n`` rows; with ``order_by`` a repeatable top-n, planned as a
    bounded per-partition top-n rather than a full sort."""
    if order_by:
        return df.orderBy(*order_by).limit(n)
    return df.limit(n)


def cast_columns(df: DataFrame, types: Mapping[str, DataType | str]) -> DataFrame:
    """Change column types; a value that does not fit becomes NULL instead of
    failing the job."""
    return df.withColumns({c: F.col(f"`{c}`").try_cast(t) for c, t in types.items()})


def sql_view(spark: SparkSession, text: str, **tables: DataFrame) -> DataFrame:
    """Run SQL over DataFrames named in the text as ``{name}``.

    The DataFrames are bound for this statement only, so nothing is added to
    the session catalog and concurrent jobs cannot see each other's views.
    """
    return spark.sql(text, **tables)
