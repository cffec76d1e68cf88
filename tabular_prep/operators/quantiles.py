"""Quantiles that are kept up to date file by file.

Each source file leaves a small mergeable sketch for every group. Quantiles come
from the merged sketches, so a new file needs no look at the rows of earlier ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabular_prep.sources.files import path_exists

# Sketch size; ranks are then off by less than 0.4 % with a confidence of 99 %.
SKETCH_SIZE = 1000


def take_in_files(rows: DataFrame, file_col: str, groups: Sequence[str], value: str, path: str) -> None:
    """Add a sketch of ``value`` for each file and group to the summaries at ``path``.

    ``rows`` are those of newly arrived files, each file complete. Files that
    have a summary already are left alone, so that repeating a call changes
    nothing. Rows without a group or value are not counted.
    """
    if path_exists(rows.sparkSession, path):
        done = rows.sparkSession.read.parquet(path).select(file_col).distinct()
        rows = rows.join(done, file_col, "left_anti")
    sketch = F.kll_sketch_agg_bigint(F.col(value).cast("bigint"), SKETCH_SIZE).alias("sketch")
    counted = rows.dropna(subset=[*groups, value]).groupBy(file_col, *groups).agg(sketch)
    counted.write.mode("append").parquet(path)


def quantiles(summaries: DataFrame, groups: Sequence[str], shares: Sequence[float]) -> DataFrame:
    """For every group and share ``p``: ``n`` values in all, and the ``value`` near the quantile."""
    merged = summaries.groupBy(*groups).agg(F.kll_merge_agg_bigint("sketch").alias("sketch"))
    at = [F.struct(F.lit(p).alias("p"), F.kll_sketch_get_quantile_bigint("sketch", F.lit(p)).alias("value")) for p in shares]
    found = merged.select(*groups, F.kll_sketch_get_n_bigint("sketch").alias("n"), F.inline(F.array(*at)))
    return found.select(*groups, "p", "n", "value")
