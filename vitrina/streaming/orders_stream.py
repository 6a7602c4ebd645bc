"""Streaming session replay: orders and outcomes kept current as action files land.

Every micro-batch appends its (deduplicated) actions to the accumulated log
under the job's folder, finds the sessions it touched, and replays exactly
those sessions over their whole log with the batch operators. The log is
partitioned by a hash bucket of the session id, and a batch reads only the
buckets of the sessions it touched (at most ``LOG_BUCKETS`` values come back
to the driver), so a batch that touches few sessions does not scan the
whole history. Of the touched sessions' orders, a batch writes those that are
new or that late actions have changed, and withdraws those that late actions
have undone; an order that stays the same is written once. The current view
keeps the latest version of each order, and the latest outcomes per session.
Because each session is replayed in seq order over all its actions, the
result does not depend on arrival order, and it equals the batch job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.operators import sessions as SS
from vitrina.plans.sessions import ORDER_COLUMNS, replay_log
from vitrina.sources.tables import SCHEMAS
from vitrina.streaming.common import latest_version, read_batches, run_available, write_batch

# Hash buckets of session ids in the accumulated action log.
LOG_BUCKETS = 64
ORDER_KEY = ["session_id", "order_id"]


def run_orders_stream(
    spark: SparkSession,
    base: str,
    landing: str,
    out_dir: str,
    checkpoint: str,
    files_per_batch: int = 1,
) -> None:
    """``base`` holds the search requests and the catalogue the replay searches."""
    actions = (
        spark.readStream.schema(SCHEMAS["session_actions"])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing)
    )
    log_dir, orders_dir, outcomes_dir = (f"{out_dir}/{x}" for x in ("log", "orders", "outcomes"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.dropDuplicates(["session_id", "seq"]).withColumn(
            "bucket", F.pmod(F.xxhash64("session_id"), F.lit(LOG_BUCKETS)).cast("int")
        )
        fresh.write.mode("overwrite").partitionBy("bucket").parquet(f"{log_dir}/batch_id={batch_id}")
        buckets = [r["bucket"] for r in fresh.select("bucket").distinct().collect()]
        log = (
            spark.read.parquet(log_dir)
            .filter((F.col("batch_id") <= batch_id) & F.col("bucket").isin(buckets))
            .drop("batch_id", "bucket")
        )
        touched = fresh.select("session_id").distinct()
        session_log = log.join(touched, "session_id", "left_semi")
        result = replay_log(spark, base, session_log)
        orders = result["orders"].select(*ORDER_COLUMNS)
        earlier = read_batches(spark, orders_dir, before=batch_id)
        write_batch(order_changes(orders, earlier, touched), orders_dir, batch_id)
        write_batch(
            result["cart"].select("session_id", "seq", "epoch", "outcome", "item_id", "line_quantity", "cart_total"),
            outcomes_dir,
            batch_id,
        )

    run_available(actions.writeStream.foreachBatch(apply), checkpoint)


def order_changes(orders: DataFrame, earlier: DataFrame | None, touched: DataFrame) -> DataFrame:
    """What to write so that the stored orders of the ``touched`` sessions become ``orders``.

    New and changed orders, and with ``withdrawn`` set, stored ones that no longer exist.
    """
    if earlier is None:
        return orders.withColumn("withdrawn", F.lit(False))
    stored = latest_orders(earlier.join(touched, "session_id", "left_semi"))
    changed = orders.subtract(stored).withColumn("withdrawn", F.lit(False))
    undone = stored.join(orders.select(*ORDER_KEY), ORDER_KEY, "left_anti")
    return changed.unionByName(undone.withColumn("withdrawn", F.lit(True)))


def latest_orders(written: DataFrame) -> DataFrame:
    """The last version of each order, without withdrawn ones."""
    return latest_version(written, ORDER_KEY).filter(~F.col("withdrawn")).select(*ORDER_COLUMNS)


def current_orders(spark: SparkSession, out_dir: str) -> DataFrame | None:
    df = read_batches(spark, f"{out_dir}/orders")
    return None if df is None else latest_orders(df)
