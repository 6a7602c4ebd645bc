"""Shared pieces of the streaming jobs: versioned, idempotent per-batch output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.session import path_exists


def write_batch(df: DataFrame, sink: str, batch_id: int) -> None:
    """Write one micro-batch's rows under ``sink/batch_id=<id>``, replacing a replay's."""
    df.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")


def read_batches(spark: SparkSession, sink: str, before: int | None = None) -> DataFrame | None:
    """All written batches (optionally only those before ``before``), or None."""
    if not path_exists(spark, sink):
        return None
    df = spark.read.parquet(sink)
    if before is not None:
        df = df.filter(F.col("batch_id") < before)
    return df


def latest_version(df: DataFrame, key: list[str]) -> DataFrame:
    """Rows of the latest batch that wrote each ``key``."""
    newest = df.groupBy(*key).agg(F.max("batch_id").alias("_newest"))
    return df.join(newest, key).filter(F.col("batch_id") == F.col("_newest")).drop("_newest")


def run_available(writer, checkpoint: str) -> None:
    """Process everything available now, then stop; resumes from ``checkpoint``."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
