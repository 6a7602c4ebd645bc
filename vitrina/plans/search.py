"""Search jobs: answer tables of search requests from the stored product index."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrina.functions.text import shortest_decimal
from vitrina.operators import search as S
from vitrina.operators.features import TEXT_WIDTH
from vitrina.plans.catalog import EXACT_LIMIT, stored_index
from vitrina.session import run_folder
from vitrina.sources import vector_store as VS
from vitrina.sources.tables import read_table


class StoredIndex:
    """The vectors, centroids and serving records of one built index."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self.vectors = VS.read_vectors(spark, folder)
        self.centroids = VS.read_centroids(spark, folder)
        self.serving = spark.read.parquet(f"{folder}/serving")

    @property
    def is_ivf(self) -> bool:
        return len(self.centroids) > 0


def load_index(spark: SparkSession, base: str) -> StoredIndex:
    return StoredIndex(spark, stored_index(spark, base))


_IVF: dict[str, str] = {}


def ivf_index(spark: SparkSession, base: str, max_cells: int = 50, seed: int = 42) -> StoredIndex:
    """An inverted-file index over the stored vectors.

    The stored index is used when it is already inverted-file; below the
    exact-search limit a separate one is trained (at least one cell) so the
    approximate operators also work on small catalogues.
    """
    index = load_index(spark, base)
    if index.is_ivf:
        return index
    key = index.folder
    if key not in _IVF:
        folder = run_folder(spark, "ivf-index")
        vectors = index.vectors.drop("cell_id")
        n = vectors.count()
        assigned, centroids = S.build_ivf(vectors, max(1, S.ivf_cells(n, max_cells)), seed, TEXT_WIDTH)
        VS.write_store(spark, folder, assigned, centroids)
        index.serving.write.parquet(f"{folder}/serving")
        _IVF[key] = folder
    return StoredIndex(spark, _IVF[key])


def query_vectors(spark: SparkSession, base: str) -> DataFrame:
    return S.query_vectors(read_table(spark, base, "search_requests")).select("query_id", "vector")


def _requests(spark: SparkSession, base: str, depth_factor: int = 1) -> DataFrame:
    qv = S.query_vectors(read_table(spark, base, "search_requests"))
    return S.search_requests_k(qv, depth_factor)


def exact_topk(spark: SparkSession, base: str) -> DataFrame:
    index = load_index(spark, base)
    return S.exact_topk(index.vectors, _requests(spark, base))


def ivf_topk(spark: SparkSession, base: str, nprobe: int = 1) -> DataFrame:
    index = ivf_index(spark, base)
    return S.ivf_topk(index.vectors, _requests(spark, base), index.centroids, nprobe)


def ivf_topk_l2(spark: SparkSession, base: str) -> DataFrame:
    index = ivf_index(spark, base)
    return S.ivf_topk(index.vectors, _requests(spark, base), index.centroids, 1, "l2").select(
        "query_id", "rank", "item_id", "score"
    )


def ivf_recall(spark: SparkSession, base: str, k: int = 5, depths=(1, 2, 4, 8)) -> DataFrame:
    """Recall@k of inverted-file search against exact search per probe depth."""
    index = ivf_index(spark, base)
    qv = S.query_vectors(read_table(spark, base, "search_requests"))
    requests = qv.filter(F.col("vector").isNotNull()).select(
        "query_id", F.lit(k).alias("k"), "vector"
    )
    cells = len(index.centroids)
    levels = sorted(set(min(d, cells) for d in (*depths, cells)))
    by_depth = S.ivf_topk_by_depth(index.vectors, requests, index.centroids, levels)
    exact = by_depth.filter(F.col("nprobe") == cells).drop("nprobe")
    frames = [
        S.recall_at_k(by_depth.filter(F.col("nprobe") == d).drop("nprobe"), exact).select(
            F.lit(d).alias("nprobe"), "*"
        )
        for d in levels
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.select("nprobe", "queries", "recall")


HIT_COLUMNS = (
    "query_id",
    "rank",
    "item_id",
    "name",
    "category",
    "subcategory",
    "price",
    "stock",
    "color",
    "size",
    "score",
)


def hydrate(candidates: DataFrame, serving: DataFrame, ks: DataFrame) -> DataFrame:
    """Keep the first k candidates that have a serving record and fill display fields.

    ``candidates``: ``query_id, rank, item_id, score``; ``ks``: ``query_id, k``.
    """
    na = F.lit("N/A")
    records = serving.select(
        "item_id", "name", "category", "subcategory", "list_price", "stock", "color", "size"
    )
    joined = candidates.join(records, "item_id").join(ks, "query_id")
    ranked = joined.withColumn(
        "_r", F.row_number().over(Window.partitionBy("query_id").orderBy("rank"))
    ).filter(F.col("_r") <= F.col("k"))
    return ranked.select(
        "query_id",
        F.col("_r").cast("int").alias("rank"),
        "item_id",
        F.coalesce("name", na).alias("name"),
        F.coalesce("category", na).alias("category"),
        F.coalesce("subcategory", na).alias("subcategory"),
        F.coalesce(F.col("list_price").cast("double"), F.lit(0.0)).alias("price"),
        F.coalesce(F.col("stock").cast("long"), F.lit(0).cast("long")).alias("stock"),
        F.coalesce("color", na).alias("color"),
        F.coalesce("size", na).alias("size"),
        "score",
    )


def search_hits(index: StoredIndex, requests: DataFrame, nprobe: int = 1) -> DataFrame:
    """Hydrated top-k hits for ``requests`` (``query_id, k, vector``), k > 0.

    Candidates are fetched to depth 2k: exact search on an exact index,
    inverted-file search otherwise.
    """
    deep = requests.withColumn("k", S.deepened(F.col("k"), 2))
    if index.is_ivf:
        candidates = S.ivf_topk(index.vectors, deep, index.centroids, nprobe).drop("cell_id")
    else:
        candidates = S.exact_topk(index.vectors, deep)
    return hydrate(candidates, index.serving, requests.select("query_id", "k"))


def search_hydrate(spark: SparkSession, base: str) -> DataFrame:
    return search_hits(load_index(spark, base), _requests(spark, base))


def product_search(spark: SparkSession, base: str) -> DataFrame:
    """The whole search job: hits are written as a table and read back."""
    hits = search_hydrate(spark, base)
    path = run_folder(spark, "search-hits")
    hits.write.parquet(path)
    return spark.read.parquet(path).select(*HIT_COLUMNS)


def format_results(requests: DataFrame, hits: DataFrame) -> DataFrame:
    """One formatted answer per request: status, hit count and ranked products."""
    product = F.struct(
        F.col("rank").alias("rank"),
        F.col("item_id").alias("item_id"),
        F.col("name").alias("name"),
        F.concat(F.col("category"), F.lit(" > "), F.col("subcategory")).alias("category_path"),
        F.concat(F.lit("$"), shortest_decimal(F.col("price"))).alias("price_text"),
        F.concat(F.col("stock").cast("string"), F.lit(" unidades")).alias("stock_text"),
        F.col("color").alias("color"),
        F.col("size").alias("size"),
    )
    grouped = hits.groupBy("query_id").agg(
        F.array_sort(F.collect_list(product)).alias("products"), F.count(F.lit(1)).alias("_n")
    )
    joined = requests.select("query_id").join(grouped, "query_id", "left")
    return joined.select(
        "query_id",
        F.when(F.col("_n") > 0, "success").otherwise("no_results").alias("status"),
        F.coalesce(F.col("_n"), F.lit(0)).cast("int").alias("hit_count"),
        F.coalesce(
            F.col("products"), F.array().cast(grouped.schema["products"].dataType)
        ).alias("products"),
    )


def search_results(spark: SparkSession, base: str) -> DataFrame:
    requests = read_table(spark, base, "search_requests").select("query_id").distinct()
    return format_results(requests, search_hydrate(spark, base))
