"""Each operator applied to its whole table, with the settings used in production.

Every function takes the session and the folder that holds the tables. Where a
result is large (token ids, spans), what is returned are its digests.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabular_prep.llm import (
    bpe,
    decontaminate,
    divergence,
    fill_in_middle,
    kd_shards,
    language,
    packing,
    pii,
    repetition,
    simhash,
    token_lengths,
    url_rules,
)

VOCABULARY = "byte_bpe_50k.tiktoken"
SHARDS = 40
SHARD_DIMENSIONS = ["source", "lang", "n_chars"]
FOLDS = 5

# (host, path, verdict)
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]

# DuckDB statements of two results, which tests compare with the queries
_SQL = Path(__file__).parent / "sql"
FILL_IN_MIDDLE_SQL = (_SQL / "fill_in_middle.sql").read_text()
SOURCE_DIVERGENCE_SQL = (_SQL / "source_divergence.sql").read_text()


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _vocabulary(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts and digest of what patterns find, and all spans."""
    found = pii.find_identifiers(_table(spark, folder, "documents"))
    counts = [
        F.size(F.filter("known", lambda s: s["kind"] == k)).cast("long").alias(f"n_{kind}") for k, kind in enumerate(pii.KINDS)
    ]
    known = pii.written_out(F.col("known"))
    return found.select("doc_id", *counts, F.sha2(known, 256).alias("base_sha256"), pii.written_out(F.col("spans")).alias("spans"))


def repetition_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts, repeats and the verdict on every document."""
    return repetition.judge_repetition(_table(spark, folder, "documents"))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and the group of near duplicates it belongs to."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"), shingle_words=3, radius=2)
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that documents contain."""
    return decontaminate.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def token_totals(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Documents and tokens that every context limit keeps."""
    documents = _table(spark, folder, "documents")
    return token_lengths.context_limits(token_lengths.length_histogram(documents, _vocabulary(vocabulary)))


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and place of every document, with shards of nearly equal bytes."""
    placed = kd_shards.assign_shards(_table(spark, folder, "documents"), SHARDS, SHARD_DIMENSIONS)
    return placed.withColumns({"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")}).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The rule that decides on every page's URL."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(_table(spark, folder, "pages"), rules)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from four of five folds by id."""
    documents = _table(spark, folder, "documents")
    name = F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")
    held_out = F.crc32(name) % FOLDS == 0
    found = language.predict(documents, F.col("text"), language.fit(documents.where(~held_out)))
    return documents.select("doc_id", held_out.alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.rejected"
    )


def token_ids(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Token ids of every document and the bytes decoded from them, as digests."""
    coded = bpe.encode_texts(_table(spark, folder, "documents"), _vocabulary(vocabulary))
    return coded.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def middle_filling(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its middle moved to the end, and rebuilt from that, as digests."""
    moved = fill_in_middle.fill_in_middle(_table(spark, folder, "documents"))
    rebuilt = fill_in_middle.restore(F.col("output"), F.col("form"))
    return moved.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(rebuilt, 256).alias("restored_sha256"),
    )


def packed_sequences(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """The place of every piece of every document in sequences of 1024 tokens."""
    documents = _table(spark, folder, "documents")
    cut = documents.select("doc_id", packing.token_pieces(documents, F.col("text"), _vocabulary(vocabulary)).alias("pieces"))
    digests = F.transform("pieces", lambda p: F.struct(p["start"], p["length"], F.crc32(p["ids"]).alias("ids_crc32")))
    tokens = F.aggregate("pieces", F.lit(0).cast("long"), lambda total, p: total + p["length"])
    pieces = cut.select("doc_id", tokens.alias("doc_tokens"), F.inline(digests))
    return packing.pack_pieces(pieces).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How the sources of each language differ, and the terms typical of each source."""
    return divergence.audit_sources(_table(spark, folder, "documents"))
