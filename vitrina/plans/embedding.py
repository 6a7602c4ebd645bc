"""Jobs that encode texts: vectors of product descriptions, and search by text."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.operators import embedding as E
from vitrina.operators import features as FE
from vitrina.operators import search as S
from vitrina.plans.catalog import cleaned_catalog, with_item_ids
from vitrina.session import written
from vitrina.sources.tables import read_table


def text_embedding(spark: SparkSession, base: str, encoder_factory: Callable[[], Callable] | None = None) -> DataFrame:
    """One text vector per cleaned product description, by default from an encoder learned from them."""
    described = FE.with_description(cleaned_catalog(spark, base)).select("product_id", "description")
    if encoder_factory is None:
        learned = E.learn_encoder(described)
        encoder_factory = lambda: learned
    return E.with_embedding(described, encoder_factory=encoder_factory)


def search_by_text(items: DataFrame, requests: DataFrame, encoder_factory: Callable[[], Callable]) -> DataFrame:
    """The items whose ``description`` is closest to each request's ``query``, by cosine.

    ``items`` carry ``item_id``, ``requests`` one ``top_k`` (null: 5) per ``query_id``. Each distinct wording is
    encoded and searched once, as deep as any of its requests goes. Texts without a vector score 0.
    """
    unit = E.unit_vectors(encoder_factory)
    wanted = requests.select("query_id", "query", S.requested_k(F.col("top_k")).alias("k")).where(F.col("k") > 0)
    texts = wanted.groupBy("query").agg(F.min("query_id").alias("text_id"), F.max("k").alias("k"))
    encoded = written(E.with_embedding(texts, "query", "vector", encoder_factory=unit), "encoded-queries")
    vectors = written(E.with_embedding(items.select("item_id", "description"), "description", "vector", encoder_factory=unit), "encoded-items")
    hits = S.exact_topk(vectors, encoded.select(F.col("text_id").alias("query_id"), "k", "vector"))
    found = hits.withColumnRenamed("query_id", "text_id")
    return (
        wanted.join(encoded.select("query", "text_id"), "query")
        .join(found, "text_id").where(F.col("rank") <= F.col("k"))
        .select("query_id", "rank", "item_id", "score")
    )


def text_search(spark: SparkSession, base: str, encoder_factory: Callable[[], Callable] | None = None) -> DataFrame:
    """Answer every search request from its text; the encoder is by default learned from the catalogue."""
    items = written(FE.with_description(with_item_ids(cleaned_catalog(spark, base))).select("item_id", "description"), "described-items")
    if encoder_factory is None:
        learned = E.learn_encoder(items)
        encoder_factory = lambda: learned
    requests = read_table(spark, base, "search_requests").select("query_id", "query", "top_k").dropDuplicates(["query_id"])
    return search_by_text(items, requests, encoder_factory)
