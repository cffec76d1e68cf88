"""Versioned rows: latest version per key, merges of new deliveries, duplicate audits.

"Latest per key" is an aggregation with ``max_by`` rather than a window with
``row_number``: the aggregate combines map-side, so a key that holds a large
share of the rows still reaches the shuffle as one row per input partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def latest_by_key(df: DataFrame, key: Sequence[str], order: Column | Sequence[str]) -> DataFrame:
    """One row per key: the one with the greatest ``order`` (a column or a list of
    columns compared left to right). Rows that tie on the key and the order are
    assumed identical; any of them is returned. Column order is kept."""
    cols = df.columns
    if not isinstance(order, Column):
        order = F.struct(*[_q(c) for c in order])
    picked = df.groupBy(*[_q(k) for k in key]).agg(
        F.max_by(F.struct(*[_q(c) for c in cols]), order).alias("__row")
    )
    return picked.select(*[F.col("__row").getField(c).alias(c) for c in cols])


def latest_of_both(
    stored: DataFrame,
    incoming: DataFrame,
    key: Sequence[str],
    version_col: str,
    tie_breakers_incoming: Sequence[str] = (),
) -> DataFrame:
    """One row per key of either side, the greatest version winning.

    On equal versions an incoming row beats a stored one, then the greater
    tie-breaker values of the incoming side win. Either side may hold several
    rows of a key. The result has the stored side's columns."""
    cols = stored.columns
    tb = list(tie_breakers_incoming)
    old = stored.select(
        *[_q(c) for c in cols],
        F.lit(0).alias("__side"),
        *[F.lit(None).cast(incoming.schema[t].dataType).alias(f"__tb{i}") for i, t in enumerate(tb)],
    )
    new = incoming.select(
        *[_q(c) for c in cols],
        F.lit(1).alias("__side"),
        *[_q(t).alias(f"__tb{i}") for i, t in enumerate(tb)],
    )
    order = F.struct(_q(version_col), F.col("__side"), *[F.col(f"__tb{i}") for i in range(len(tb))])
    both = old.unionByName(new).withColumn("__order", order)
    return latest_by_key(both, key, F.col("__order")).select(*[_q(c) for c in cols])


def merge_latest(
    current: DataFrame,
    incoming: DataFrame,
    key: Sequence[str],
    version_col: str,
    tie_breakers_incoming: Sequence[str] = (),
) -> DataFrame:
    """Upsert into a latest-version table, deciding as :func:`latest_of_both` does.

    ``current`` holds one row per key. Running the merge again with the same
    input changes nothing, and the order in which deliveries are merged does
    not matter.

    Only keys that occur in ``incoming`` are decided again. Current rows of
    other keys pass through an anti join against the delivered keys - a small
    side Spark broadcasts once it has measured it - so a delivery does not
    reshuffle the whole table.
    """
    touched = incoming.select(*[_q(k) for k in key]).distinct()
    untouched = current.join(touched, on=list(key), how="left_anti").select(*[_q(c) for c in current.columns])
    affected = current.join(touched, on=list(key), how="left_semi")
    return untouched.unionByName(latest_of_both(affected, incoming, key, version_col, tie_breakers_incoming))


def merge_outcome(
    current: DataFrame,
    incoming: DataFrame,
    key: Sequence[str],
    version_col: str,
    tie_breakers_incoming: Sequence[str] = (),
) -> DataFrame:
    """Per key of either side, as :func:`merge_latest` decides it: whether the
    incoming side won (``incoming_won``) and whether the current side had the
    key (``had_current``). One aggregation, no join."""
    tb = list(tie_breakers_incoming)
    cur = current.select(
        *[_q(k) for k in key],
        _q(version_col),
        F.lit(0).alias("__side"),
        *[F.lit(None).cast(incoming.schema[t].dataType).alias(f"__tb{i}") for i, t in enumerate(tb)],
    )
    inc = incoming.select(
        *[_q(k) for k in key],
        _q(version_col),
        F.lit(1).alias("__side"),
        *[_q(t).alias(f"__tb{i}") for i, t in enumerate(tb)],
    )
    order = F.struct(_q(version_col), F.col("__side"), *[F.col(f"__tb{i}") for i in range(len(tb))])
    return cur.unionByName(inc).groupBy(*[_q(k) for k in key]).agg(
        (F.max_by(F.col("__side"), order) == 1).alias("incoming_won"),
        F.max(F.col("__side") == 0).alias("had_current"),
    )


def duplicate_key_audit(
    df: DataFrame, key: Sequence[str], version_col: str, table_name: str, identity: Sequence[str] | None = None
) -> DataFrame:
    """Keys (all parts non-NULL) held by more than one row, with how many rows,
    distinct versions and distinct whole rows (NaN equal to NaN) they have.

    ``identity`` names columns whose values tell different rows apart; where a
    table has such columns, only they and the key are read and shuffled.

    Three aggregation levels - whole row, version, key - each combine
    map-side before their shuffle. Partitioning by the key alone would need
    one shuffle fewer, but would put every row of a hot key into one task;
    here a key's rows spread by their other columns until the last level,
    which only sees one partial count per map partition.
    """
    cols = df.columns if identity is None else list(dict.fromkeys([*key, version_col, *identity]))
    keyed = df
    for k in key:
        keyed = keyed.where(_q(k).isNotNull())
    rows = keyed.groupBy(*[_q(c) for c in cols]).agg(F.count(F.lit(1)).alias("__copies"))
    versions = rows.groupBy(*[_q(k) for k in key], _q(version_col)).agg(
        F.sum("__copies").alias("__rows"), F.count(F.lit(1)).alias("__distinct")
    )
    per_key = versions.groupBy(*[_q(k) for k in key]).agg(
        F.sum("__rows").alias("n_rows"),
        F.count(F.lit(1)).alias("n_versions"),
        F.sum("__distinct").alias("n_distinct"),
    )
    return per_key.where(F.col("n_rows") > 1).select(
        F.lit(table_name).alias("table_name"),
        *[_q(k) for k in key],
        F.col("n_rows").cast("bigint").alias("n_rows"),
        F.col("n_versions").cast("bigint").alias("n_versions"),
        F.col("n_distinct").cast("bigint").alias("n_distinct"),
    )
