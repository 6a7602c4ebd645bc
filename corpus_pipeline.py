"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes ``(spark, docs, base)`` and works on what the one before kept;
``base`` is the folder with the tables, here ``documents`` and ``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrina.llm import decontamination, packing, quality, secret_scan, simhash
from vitrina.llm.tokens import tokenizer_path
from vitrina.session import written


def keep_good_text(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Remove lines that aren't prose, and documents that lose too much or repeat themselves."""
    return quality.clean_documents(docs)


def keep_distinct(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.keep_one_of_each(docs, shingle_words=4, distance=4)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Remove documents that hold benchmark questions."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{base}/benchmark.parquet"))


def hide_secrets(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Replace passwords, keys and random-looking strings in the texts."""
    return secret_scan.redact_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Place the documents' tokens in training sequences."""
    return packing.pack_documents(docs, tokenizer_path("word_bpe_49k.json"), 2048)


STAGES = [
    ("quality rules", keep_good_text),
    ("near-duplicates", keep_distinct),
    ("decontamination", keep_uncontaminated),
    ("secrets", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages over the ``documents`` table, each written as Parquet and read again."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, base), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, base)
