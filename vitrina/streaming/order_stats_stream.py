"""Streaming daily order statistics over arriving order records.

Each micro-batch appends its records to the accumulated record log, finds the
order ids it touched and the days those ids had or now have, and recomputes
the statistics of just those days from the winning record of every order id
involved (latest created_at, then larger JSON copy). Output rows are written
under the batch id; the current view keeps each day's latest version, so a
repeated or late copy of an order is counted once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.operators import orders as O
from vitrina.sources.tables import SCHEMAS
from vitrina.streaming.common import latest_version, read_batches, run_available, write_batch


def daily_stats(orders: DataFrame, prefix: str = "ORD-") -> DataFrame:
    """Per creation day: distinct prefixed order ids and their summed amounts."""
    amount = F.coalesce(
        F.expr("try_cast(total_amount AS DECIMAL(38,10))"), F.lit(0).cast("decimal(38,10)")
    )
    return (
        orders.filter(F.col("order_id").startswith(prefix))
        .withColumn("order_date", O.order_date())
        .filter(F.col("order_date").isNotNull())
        .groupBy("order_date")
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            F.sum(amount).cast("double").alias("total_sales"),
        )
    )


def run_order_stats_stream(
    spark: SparkSession, landing: str, out_dir: str, checkpoint: str, files_per_batch: int = 1
) -> None:
    records = (
        spark.readStream.schema(SCHEMAS["order_records"])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing)
    )
    log_dir, stats_dir = f"{out_dir}/log", f"{out_dir}/stats"

    def apply(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, log_dir, batch_id)
        log = spark.read.parquet(log_dir).filter(F.col("batch_id") <= batch_id).drop("batch_id")
        touched_ids = batch.select("order_id").distinct()
        involved = log.join(touched_ids, "order_id", "left_semi")
        days = involved.select(O.order_date().alias("order_date")).filter(
            F.col("order_date").isNotNull()
        ).distinct()
        # Every record of any order id that has a record on one of those days.
        on_days = log.withColumn("order_date", O.order_date()).join(days, "order_date", "left_semi")
        ids = on_days.select("order_id").distinct()
        winners = O.stored_orders(log.join(ids, "order_id", "left_semi"))
        stats = daily_stats(winners).join(days, "order_date", "right").select(
            "order_date",
            F.coalesce("order_count", F.lit(0).cast("long")).alias("order_count"),
            F.coalesce("total_sales", F.lit(0.0)).alias("total_sales"),
        )
        write_batch(stats, stats_dir, batch_id)

    run_available(records.writeStream.foreachBatch(apply), checkpoint)


def current_stats(spark: SparkSession, out_dir: str) -> DataFrame:
    df = read_batches(spark, f"{out_dir}/stats")
    if df is None:
        return spark.createDataFrame([], "order_date date, order_count long, total_sales double")
    return latest_version(df, ["order_date"]).filter(F.col("order_count") > 0).select(
        "order_date", "order_count", "total_sales"
    )
