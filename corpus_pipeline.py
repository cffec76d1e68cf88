"""From raw documents to token ids, in five stages.

Each stage works on everything the one before it kept, and its result is
stored as Parquet before the next one starts, so a lost executor never sends
the work back further than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tabular_prep.llm import bpe, decontaminate, pii, repetition, simhash
from tabular_prep.llm.queries import VOCABULARY
from tabular_prep.session import new_work_path


def drop_repetitive(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without texts that are too short or mostly repeat themselves."""
    return repetition.keep_varied(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.keep_one_of_each(docs, shingle_words=3, radius=2)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without documents that contain a benchmark item."""
    return decontaminate.drop_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """With every piece of personal data replaced by its kind."""
    return pii.redact(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each text, and the bytes they decode to."""
    return bpe.encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


STAGES = [
    ("quality rules", drop_repetitive),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", mask_personal_data),
    ("token ids", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir`` and return the last one's result."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    root = new_work_path(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        path = f"{root}/{i}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
