"""The vector store: vectors partitioned by index cell, centroids and scaler moments."""

from __future__ import annotations

import logging

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

log = logging.getLogger(__name__)

CENTROID_SCHEMA = T.StructType(
    [T.StructField("cell_id", T.IntegerType()), T.StructField("centroid", T.ArrayType(T.FloatType()))]
)


def write_store(spark: SparkSession, folder: str, vectors: DataFrame, centroids: np.ndarray) -> None:
    """Write ``vectors`` (with ``cell_id``) partitioned by cell, and the centroids."""
    vectors.select("item_id", "product_id", "vector", "cell_id").write.mode("overwrite").partitionBy(
        "cell_id"
    ).parquet(f"{folder}/vectors")
    centroid_table(spark, centroids).write.mode("overwrite").parquet(f"{folder}/centroids")


def centroid_table(spark: SparkSession, centroids: np.ndarray) -> DataFrame:
    """One row per centroid. Sent as Arrow: a list of rows would start Python workers on the executors."""
    ids = pa.array(range(len(centroids)), pa.int32())
    vectors = pa.array(list(centroids), pa.list_(pa.float32()))
    return spark.createDataFrame(pa.table({"cell_id": ids, "centroid": vectors}), CENTROID_SCHEMA)


def read_vectors(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/vectors").withColumn(
        "cell_id", F.col("cell_id").cast("int")
    )


def read_centroids(spark: SparkSession, folder: str) -> np.ndarray:
    """Centroids as a ``cells x width`` array (empty for an exact index)."""
    rows = spark.read.parquet(f"{folder}/centroids").orderBy("cell_id").collect()
    if not rows:
        return np.zeros((0, 0), dtype=np.float32)
    return np.array([r["centroid"] for r in rows], dtype=np.float32)


def load_store(spark: SparkSession, folder: str, expected_width: int):
    """Reload vectors, moments and centroids; warn about vectors of another width."""
    vectors = read_vectors(spark, folder)
    wrong = vectors.filter(F.size("vector") != expected_width).count()
    if wrong:
        log.warning("%d stored vectors are not %d wide", wrong, expected_width)
    moments = spark.read.parquet(f"{folder}/moments")
    return vectors, moments, read_centroids(spark, folder)
