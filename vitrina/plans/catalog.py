"""Catalogue preparation and index build over the catalogue export and text vectors."""

from __future__ import annotations

import datetime as dt
import logging

import numpy as np
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrina.operators import articles as A
from vitrina.operators import cleaning as C
from vitrina.operators import features as FE
from vitrina.operators import search as S
from vitrina.operators.common import gapless_index, ordered_positions
from vitrina.session import run_folder, source_state, written
from vitrina.sources.tables import read_table
from vitrina.sources import vector_store as VS

log = logging.getLogger(__name__)

EXACT_LIMIT = 1000


def catalog_rows(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "catalog_rows")


def cleaned_catalog(spark: SparkSession, base: str) -> DataFrame:
    return C.validated_catalog(catalog_rows(spark, base))


def dedup_keep_first(spark: SparkSession, base: str) -> DataFrame:
    return C.dedup_keep_first(catalog_rows(spark, base)).select("row_no", "product_id")


def drop_incomplete(spark: SparkSession, base: str) -> DataFrame:
    return C.drop_incomplete(catalog_rows(spark, base)).select("row_no", "product_id")


def title_case_columns(spark: SparkSession, base: str) -> DataFrame:
    return C.title_case_columns(catalog_rows(spark, base)).select(
        "row_no", "name", "category", "subcategory"
    )


VALIDATED_COLUMNS = C.CATALOG_EXPORT_SCHEMA.fieldNames()


def validated_catalog(spark: SparkSession, base: str) -> DataFrame:
    """The cleaned catalogue; the input and output row counts are logged."""
    rows = catalog_rows(spark, base)
    cleaned = written(C.validated_catalog(rows).select(*VALIDATED_COLUMNS), "validated-catalog")
    log.info("catalogue: %d rows read, %d kept", rows.count(), cleaned.count())
    return cleaned


def narrow_types(spark: SparkSession, base: str, narrow_money: bool = False) -> DataFrame:
    return C.narrow_types(cleaned_catalog(spark, base), narrow_money)


def price_cost_ratio(spark: SparkSession, base: str) -> DataFrame:
    return C.price_cost_ratio(cleaned_catalog(spark, base)).select("product_id", "price_cost_ratio")


def sales_velocity(spark: SparkSession, base: str) -> DataFrame:
    cleaned = cleaned_catalog(spark, base)
    edges = FE.velocity_edges(cleaned)
    return FE.with_sales_velocity(cleaned, edges).select(
        "product_id", "units_sold", "bucket", "sales_velocity"
    )


def sales_velocity_approx(spark: SparkSession, base: str, accuracy: int = 10_000) -> DataFrame:
    """As ``sales_velocity`` with approximate edges; the edges used are logged."""
    cleaned = cleaned_catalog(spark, base)
    edges = FE.velocity_edges(cleaned, approx_accuracy=accuracy)
    log.info("approximate sales-velocity edges: %s", edges)
    return FE.with_sales_velocity(cleaned, edges).select(
        "product_id", "units_sold", "bucket", "sales_velocity"
    )


def with_item_ids(cleaned: DataFrame) -> DataFrame:
    return gapless_index(cleaned, "row_no", "item_id")


def dense_item_ids(spark: SparkSession, base: str) -> DataFrame:
    return with_item_ids(cleaned_catalog(spark, base)).select("item_id", "product_id", "row_no")


def product_description(spark: SparkSession, base: str) -> DataFrame:
    return FE.with_description(cleaned_catalog(spark, base)).select("product_id", "description")


def standardize_features(spark: SparkSession, base: str, moments_path: str | None = None) -> DataFrame:
    """Z-scored features; the fitted means and deviations are written to ``moments_path``.

    By default that is a new folder under the shared one, named in the log.
    """
    cleaned = cleaned_catalog(spark, base)
    path = moments_path or run_folder(spark, "feature-moments")
    FE.fit_moments(cleaned).write.parquet(path)
    log.info("feature moments: %s", path)
    moments = spark.read.parquet(path).collect()  # one row per feature
    return FE.with_features(cleaned, moments).select("product_id", "features")


def _items(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned products with item ids, description and z-scores."""
    cleaned = cleaned_catalog(spark, base)
    moments = FE.fit_moments(cleaned).collect()
    return FE.with_features(FE.with_description(with_item_ids(cleaned)), moments)


def hybrid_vectors(spark: SparkSession, base: str) -> DataFrame:
    vectors, _ = FE.hybrid_vectors(_items(spark, base), read_table(spark, base, "text_vectors"))
    return vectors


def article_groups(spark: SparkSession, base: str, threshold: float = A.THRESHOLD) -> DataFrame:
    """Products described almost alike, so that each article need be shown only once."""
    texts = hybrid_vectors(spark, base).select("product_id", F.slice("vector", 1, FE.TEXT_WIDTH).alias("vector"))
    return A.article_groups(written(texts, "article-texts"), threshold)


def vector_rejections(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned products left without a vector: no text vector, a null one, or a wrong width."""
    _, rejected = FE.hybrid_vectors(_items(spark, base), read_table(spark, base, "text_vectors"))
    return rejected


SERVING_COLUMNS = (
    "item_id",
    "product_id",
    "product_code",
    "name",
    "category",
    "subcategory",
    "list_price",
    "stock",
    "margin_pct",
    "description",
    "color",
    "size",
    "sales_class",
)


def serving_rows(items: DataFrame) -> DataFrame:
    """One lookup record per cleaned product for search hydration."""
    return items.withColumns(
        {
            "stock": F.coalesce(F.col("stock"), F.lit(0).cast("long")),
            "margin_pct": F.coalesce(F.col("margin_pct"), F.lit(0.0)),
        }
    ).select(*SERVING_COLUMNS)


def _serving(spark: SparkSession, base: str) -> DataFrame:
    return serving_rows(FE.with_description(with_item_ids(cleaned_catalog(spark, base))))


def category_members(spark: SparkSession, base: str) -> DataFrame:
    return category_members_of(_serving(spark, base))


def category_members_of(serving: DataFrame) -> DataFrame:
    facets = serving.select(
        "item_id",
        F.explode(
            F.array(
                F.struct(F.lit("category").alias("facet"), F.col("category").alias("value")),
                F.struct(F.lit("subcategory").alias("facet"), F.col("subcategory").alias("value")),
            )
        ).alias("f"),
    )
    return facets.select("f.facet", "f.value", "item_id").distinct()


def product_sample(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    return product_sample_of(spark, _serving(spark, base), n)


def product_sample_of(spark: SparkSession, serving: DataFrame, n: int = 10) -> DataFrame:
    ids = spark.range(n).select(F.col("id").alias("item_id"))
    found = serving.filter(F.col("item_id") < n).select(
        "item_id", "name", "list_price", "description", F.lit(True).alias("_hit")
    )
    return ids.join(found, "item_id", "left").select(
        "item_id",
        F.coalesce(F.col("_hit"), F.lit(False)).alias("found"),
        "name",
        "list_price",
        F.substring("description", 1, 50).alias("description_head"),
    )


def products_by_price(spark: SparkSession, base: str) -> DataFrame:
    serving = _serving(spark, base).select("item_id", "product_id", "list_price")
    return ordered_positions(serving, [F.col("list_price").asc(), F.col("item_id").asc()]).select(
        "position", "item_id", "product_id", "list_price"
    )


def store_audit(spark: SparkSession, base: str) -> DataFrame:
    return store_audit_of(_serving(spark, base), read_table(spark, base, "order_records"))


def store_audit_of(serving: DataFrame, order_records: DataFrame) -> DataFrame:
    ids = serving.select("item_id")
    stats = ids.agg(
        F.count(F.lit(1)).alias("product_count"),
        F.min("item_id").alias("min_item_id"),
        F.max("item_id").alias("max_item_id"),
        F.count_distinct("item_id").alias("distinct_item_ids"),
    ).withColumn("_k", F.lit(0))
    first = (
        ids.orderBy("item_id")
        .limit(10)
        .agg(F.array_sort(F.collect_list("item_id")).alias("first_ids"))
        .withColumn("_k", F.lit(0))
    )
    orders = order_records.agg(F.count_distinct("order_id").alias("order_count")).withColumn(
        "_k", F.lit(0)
    )
    return (
        stats.join(first, "_k")
        .join(orders, "_k")
        .select(
            "product_count",
            "min_item_id",
            "max_item_id",
            "distinct_item_ids",
            (
                F.col("max_item_id") - F.col("min_item_id") + 1 != F.col("distinct_item_ids")
            ).alias("has_gaps"),
            F.coalesce(F.col("first_ids"), F.array().cast("array<bigint>")).alias("first_ids"),
            "order_count",
        )
    )


def run_index_build(
    spark: SparkSession,
    base: str,
    out_dir: str,
    processed_at: dt.datetime | None = None,
    narrow_money: bool = False,
    max_cells: int = 50,
    seed: int = 42,
    rows: DataFrame | None = None,
) -> dict:
    """The preparation job; every output lands under ``out_dir``.

    ``rows`` is the catalogue export, by default the ``catalog_rows`` table.

    Writes ``snapshot`` (cleaned, typed catalogue with features),
    ``manifest`` (JSON), ``moments``, ``rejected``, ``vectors`` (partitioned
    by cell), ``centroids``, ``serving`` and ``id_map`` (JSON). Returns the
    row counts and the index kind.
    """
    processed_at = processed_at or dt.datetime.now(dt.timezone.utc)
    if processed_at.tzinfo is None:
        processed_at = processed_at.replace(tzinfo=dt.timezone.utc)
    rows = catalog_rows(spark, base) if rows is None else rows
    seen, kept = Observation("rows_in"), Observation("rows_out")
    cleaned = C.validated_catalog(rows.observe(seen, F.count(F.lit(1)).alias("n"))).observe(
        kept, F.count(F.lit(1)).alias("n")
    )
    decisions = [
        (r["column_name"], r["narrowed"], r["result_type"])
        for r in C.narrow_types(C.validated_catalog(rows), narrow_money).collect()
    ]
    edges = FE.velocity_edges(C.validated_catalog(rows))
    featured = FE.with_sales_velocity(C.price_cost_ratio(cleaned), edges).drop("bucket")
    snapshot_path = f"{out_dir}/snapshot"
    C.apply_types(featured.select(*VALIDATED_COLUMNS, "price_cost_ratio", "sales_velocity"), decisions).write.mode(
        "overwrite"
    ).parquet(snapshot_path)
    counts = {"rows_in": seen.get["n"], "rows_out": kept.get["n"]}
    log.info("catalogue rows before cleaning %s, after %s", counts["rows_in"], counts["rows_out"])
    snapshot = spark.read.parquet(snapshot_path)

    manifest = snapshot.agg(
        F.count(F.lit(1)).alias("product_count"),
        F.count_distinct("category").alias("category_count"),
    ).select(
        F.timestamp_micros(F.lit(round(processed_at.timestamp() * 1_000_000))).alias("processed_at"),
        "product_count",
        "category_count",
        F.array(*[F.lit(c) for c in snapshot.columns]).alias("columns"),
    )
    manifest.write.mode("overwrite").json(f"{out_dir}/manifest")

    moments = FE.fit_moments(snapshot)
    moments.write.mode("overwrite").parquet(f"{out_dir}/moments")
    moment_rows = spark.read.parquet(f"{out_dir}/moments").collect()

    items = FE.with_features(FE.with_description(with_item_ids(snapshot)), moment_rows)
    items = items.withColumns({"product_id": F.col("product_id").cast("long"), "stock": F.col("stock").cast("long")})
    serving_rows(items).write.mode("overwrite").parquet(f"{out_dir}/serving")
    serving = spark.read.parquet(f"{out_dir}/serving")
    serving.select("item_id", "product_id", "name", "description").write.mode("overwrite").json(
        f"{out_dir}/id_map"
    )

    vectors, rejected = FE.hybrid_vectors(
        serving.join(items.select("item_id", "features"), "item_id"),
        read_table(spark, base, "text_vectors"),
    )
    rejected.write.mode("overwrite").parquet(f"{out_dir}/rejected")
    raw_path = f"{out_dir}/vectors_unassigned"
    vectors.write.mode("overwrite").parquet(raw_path)
    stored = spark.read.parquet(raw_path)
    n = stored.count()
    if n >= EXACT_LIMIT:
        assigned, centroids = S.build_ivf(stored, S.ivf_cells(n, max_cells), seed, FE.TEXT_WIDTH)
        kind = "ivf"
    else:
        assigned = stored.withColumn("cell_id", F.lit(None).cast("int"))
        centroids = np.zeros((0, FE.VECTOR_WIDTH), dtype=np.float32)
        kind = "exact"
    VS.write_store(spark, out_dir, assigned, centroids)
    return {**counts, "vectors": n, "kind": kind, "edges": edges, "decisions": decisions}


_BUILT: dict[tuple, str] = {}


def _index_key(spark: SparkSession, base: str, processed_at: dt.datetime | None = None) -> tuple:
    """Differs once an input of the index is rewritten."""
    inputs = source_state(spark, f"{base}/catalog_rows.parquet", f"{base}/text_vectors.parquet")
    return spark.sparkContext.applicationId, base, inputs, processed_at


def stored_index(spark: SparkSession, base: str, processed_at: dt.datetime | None = None) -> str:
    """Folder of the index of the tables in ``base`` as they are now, built on first use."""
    key = _index_key(spark, base, processed_at)
    if key not in _BUILT:
        folder = run_folder(spark, "index")
        run_index_build(spark, base, folder, processed_at)
        _BUILT[key] = folder
    return _BUILT[key]


def catalog_index_build(spark: SparkSession, base: str) -> DataFrame:
    """Run the preparation job and return one row per cleaned product."""
    folder = run_folder(spark, "index")
    run_index_build(spark, base, folder)
    _BUILT[_index_key(spark, base)] = folder
    serving = spark.read.parquet(f"{folder}/serving")
    snapshot = spark.read.parquet(f"{folder}/snapshot").select(
        F.col("product_id").cast("long").alias("product_id"), "sales_velocity"
    )
    vectors = VS.read_vectors(spark, folder).select("item_id", F.lit(True).alias("_v"), "cell_id")
    return (
        serving.join(snapshot, "product_id")
        .join(vectors, "item_id", "left")
        .select(
            "item_id",
            "product_id",
            "description",
            "sales_velocity",
            F.coalesce(F.col("_v"), F.lit(False)).alias("has_vector"),
            F.col("cell_id").cast("int").alias("cell_id"),
        )
    )


def parquet_snapshot(spark: SparkSession, base: str) -> DataFrame:
    folder = stored_index(spark, base)
    snap = spark.read.parquet(f"{folder}/snapshot")
    return snap.select(
        F.col("product_id").cast("long").alias("product_id"),
        "row_no",
        "name",
        F.col("list_price").cast("double").alias("list_price"),
        "price_cost_ratio",
        "sales_velocity",
    )


MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("processed_at", T.TimestampType()),
        T.StructField("product_count", T.LongType()),
        T.StructField("category_count", T.LongType()),
        T.StructField("columns", T.ArrayType(T.StringType())),
    ]
)


def dataset_manifest(spark: SparkSession, base: str, processed_at: dt.datetime | None = None) -> DataFrame:
    """Time of processing (UTC, by default that of the build), sizes and columns of the snapshot."""
    folder = stored_index(spark, base, processed_at)
    return spark.read.schema(MANIFEST_SCHEMA).json(f"{folder}/manifest")


def product_serving_table(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.parquet(f"{stored_index(spark, base)}/serving").select(*SERVING_COLUMNS)


ID_MAP_SCHEMA = T.StructType(
    [
        T.StructField("item_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("description", T.StringType()),
    ]
)


def id_map_export(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.schema(ID_MAP_SCHEMA).json(f"{stored_index(spark, base)}/id_map")


def ivf_build(spark: SparkSession, base: str, max_cells: int = 50, seed: int = 42) -> DataFrame:
    """Train and assign cells over the hybrid vectors (only when n >= 1,000)."""
    vectors = hybrid_vectors(spark, base)
    folder = run_folder(spark, "ivf")
    vectors.write.parquet(f"{folder}/unassigned")
    stored = spark.read.parquet(f"{folder}/unassigned")
    n = stored.count()
    if n < EXACT_LIMIT:
        return stored.select("item_id", "product_id", F.lit(None).cast("int").alias("cell_id")).limit(0)
    assigned, centroids = S.build_ivf(stored, S.ivf_cells(n, max_cells), seed, FE.TEXT_WIDTH)
    VS.write_store(spark, folder, assigned, centroids)
    return VS.read_vectors(spark, folder).select("item_id", "product_id", "cell_id")


def vector_store_roundtrip(spark: SparkSession, base: str) -> DataFrame:
    folder = stored_index(spark, base)
    vectors, _moments, _centroids = VS.load_store(spark, folder, expected_width=FE.VECTOR_WIDTH)
    return vectors.select("item_id", "product_id", "vector", "cell_id")
