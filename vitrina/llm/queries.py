"""The operators over the ``documents`` table of a folder, with production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.llm import (
    decontamination,
    filter_audit,
    language,
    lexical_packing,
    packing,
    personal_data,
    quality,
    ranked_search,
    records,
    secret_scan,
    sharding,
    simhash,
)
from vitrina.llm.token_counts import count_tokens
from vitrina.llm.tokens import tokenizer_path


def documents(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.parquet(f"{base}/documents.parquet")


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    return packing.pack_documents(documents(spark, base), tokenizer_path("word_bpe_49k.json"), 2048)


def contaminated_documents(spark: SparkSession, base: str) -> DataFrame:
    """Documents that hold benchmark questions, also with other numbers or names."""
    return decontamination.find_contamination(documents(spark, base), spark.read.parquet(f"{base}/benchmark.parquet"))


def byte_shards(spark: SparkSession, base: str) -> DataFrame:
    """Sixteen shards of near-equal bytes that keep equal texts together."""
    return sharding.shard_by_bytes(documents(spark, base), 16)


def token_records(spark: SparkSession, base: str) -> DataFrame:
    """Each document's place, count and checksum, read back from binary token records."""
    return records.encode_to_records(documents(spark, base), tokenizer_path("byte_bpe_50k.json"))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Each document's language, learnt from four fifths of the documents by a hash of the id."""
    docs = documents(spark, base).withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 5 == 0)
    network = language.learn_languages(docs.where(~F.col("held_out")))
    found = language.predict_languages(docs, network)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def personal_data_spans(spark: SparkSession, base: str) -> DataFrame:
    """Counts and places of addresses, accounts and numbers of people."""
    return personal_data.find_personal_data(documents(spark, base))


def document_token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds 2048 tokens."""
    return count_tokens(documents(spark, base), tokenizer_path("word_bpe_49k.json"), 2048)


def simhash_components(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents whose fingerprints of 4-word shingles differ in at most 4 bits."""
    return simhash.near_duplicates(documents(spark, base), shingle_words=4, distance=4)


def secret_spans(spark: SparkSession, base: str) -> DataFrame:
    """Counts and places of passwords, keys and random-looking strings."""
    return secret_scan.find_secrets(documents(spark, base))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality figures of each document and whether it is kept after line cleaning."""
    return quality.rate_documents(documents(spark, base))


def related_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 4096 tokens of related documents."""
    return lexical_packing.pack_related(documents(spark, base), tokenizer_path("word_bpe_49k.json"), 4096)


def ranked_documents(spark: SparkSession, base: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return ranked_search.rank_documents(documents(spark, base), spark.read.parquet(f"{base}/benchmark.parquet"), 20)


def filter_interactions(spark: SparkSession, base: str) -> DataFrame:
    """What five text filters remove and lose in each language, in every order."""
    return filter_audit.audit_filters(documents(spark, base), spark.read.parquet(f"{base}/labels.parquet"))
