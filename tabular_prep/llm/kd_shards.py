"""Shards of nearly equal size that keep similar documents together.

A k-d tree splits the documents again and again: along the metadata dimension
in which a node is widest, at the weighted median of its bytes, until each leaf
holds one shard's share. Documents are first summed up in cells of equal
metadata. A cell over a small fraction of a shard is divided by a hash of the
id, so the tree works on a table whose size depends on the number of shards and
not on the data, and a source that holds a third of the corpus can be cut anywhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabular_prep.session import new_work_path

LEVELS = 64
CELLS_PER_SHARD = 256
ROWS_PER_CELL = 1_000_000
ROW_OVERHEAD = 16


def position(name: str, kind: str) -> Column:
    """Where a column's values lie between 0 and 1: numbers by magnitude, others by hash."""
    if kind in ("tinyint", "smallint", "int", "bigint", "float", "double"):
        return F.least(F.log2(1 + F.abs(F.coalesce(F.col(name).cast("double"), F.lit(0.0)))) / 64, F.lit(1.0))
    return F.crc32(F.coalesce(F.col(name).cast("string"), F.lit("")).cast("binary")) / 2**32


def split_tree(cells: DataFrame, shards: int, dims: list[str]) -> DataFrame:
    """``cells`` (dimensions, ``piece``, ``bytes``, ``n``) with the ``shard`` of each.

    A node is the range of shards [low, high) still to be told apart in it."""
    node = Window.partitionBy("low", "high")
    tree = cells.withColumns({"low": F.lit(0), "high": F.lit(shards)})
    while shards > 1:
        spans = [F.struct((F.max(d).over(node) - F.min(d).over(node)).alias("width"), F.lit(-i).alias("i")) for i, d in enumerate(dims)]
        widest = F.greatest(*spans) if len(spans) > 1 else spans[0]
        tree = tree.withColumn("widest", widest["i"])
        along = F.coalesce(*[F.when(F.col("widest") == -i, F.col(d)) for i, d in enumerate(dims)])
        order = node.orderBy("along", *dims, "piece")
        middle = F.col("low") + F.floor((F.col("high") - F.col("low")) / 2).cast("int")
        tree = tree.withColumns({"along": along, "middle": middle}).withColumns(
            {
                "before": F.sum("bytes").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("bytes") / 2,
                "goal": F.sum("bytes").over(node) * (F.col("middle") - F.col("low")) / (F.col("high") - F.col("low")),
            }
        )
        left = F.col("before") <= F.col("goal")
        inner = F.col("high") - F.col("low") > 1
        tree = tree.withColumns(
            {
                "low": F.when(inner & ~left, F.col("middle")).otherwise(F.col("low")),
                "high": F.when(inner & left, F.col("middle")).otherwise(F.col("high")),
            }
        ).select(*cells.columns, "low", "high")
        tree = tree.checkpoint()
        shards = -(-shards // 2)
    return tree.withColumnRenamed("low", "shard").drop("high")


def assign_shards(
    docs: DataFrame, shards: int, dimensions: list[str], id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: ``doc_id``, ``size`` (UTF-8 bytes of the text plus
    ``ROW_OVERHEAD``), ``text_crc32``, ``shard`` and ``slot``, its place in the
    shard, counted from 0 without gaps.

    A null text has no bytes; null metadata is a value like any other. Repeated
    rows each get a place of their own. Shards stay empty only when there are
    fewer documents than shards, or one document outweighs a shard.
    """
    spark = docs.sparkSession
    dims = [f"d{i}" for i in range(len(dimensions))]
    kinds = dict(docs.dtypes)
    raw = F.coalesce(F.col(text_col).cast("binary"), F.lit("").cast("binary"))
    path = new_work_path(spark, "shards")
    docs.select(
        F.col(id_col).alias("doc_id"),
        (F.octet_length(raw) + ROW_OVERHEAD).cast("long").alias("size"),
        F.crc32(raw).alias("text_crc32"),
        *[F.floor(position(c, kinds[c]) * (LEVELS - 1)).cast("int").alias(d) for c, d in zip(dimensions, dims)],
    ).write.parquet(path)
    stored = spark.read.parquet(path)

    coarse = stored.groupBy(*dims).agg(F.sum("size").alias("bytes"), F.count("*").alias("n"))
    total = coarse.agg(F.sum("bytes")).first()[0] or 1
    limit = max(total // (shards * CELLS_PER_SHARD), 1)
    pieces = coarse.select(
        *dims, F.greatest(F.ceil(F.col("bytes") / limit), F.ceil(F.col("n") / ROWS_PER_CELL)).alias("pieces")
    )
    placed = stored.join(pieces, dims).withColumn("piece", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.col("pieces"))).drop("pieces")
    cells = placed.groupBy(*dims, "piece").agg(F.sum("size").alias("bytes"), F.count("*").alias("n"))
    leaf = split_tree(cells, shards, dims)
    before = Window.partitionBy("shard").orderBy(*dims, "piece").rowsBetween(Window.unboundedPreceding, -1)
    leaf = leaf.select(*dims, "piece", "shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    within = Window.partitionBy(*dims, "piece").orderBy("doc_id", "text_crc32", "size")
    return (
        placed.withColumn("nth", F.row_number().over(within) - 1)
        .join(leaf, [*dims, "piece"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("first") + F.col("nth")).alias("slot"))
    )
