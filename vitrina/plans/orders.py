"""Reports over stored order records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.operators import migration as G
from vitrina.operators import orders as O
from vitrina.operators.common import ordered_positions
from vitrina.session import run_folder, written
from vitrina.sources.tables import read_table


def stored(spark: SparkSession, base: str) -> DataFrame:
    return O.stored_orders(read_table(spark, base, "order_records"))


def order_lines(spark: SparkSession, base: str) -> DataFrame:
    return O.order_lines(stored(spark, base))


def unparsed_orders(spark: SparkSession, base: str) -> DataFrame:
    return O.unparsed_orders(stored(spark, base))


def order_handoff(
    spark: SparkSession, base: str, recipient: str = "", link_base: str = O.DEFAULT_LINK_BASE
) -> DataFrame:
    return O.order_handoff(stored(spark, base), recipient, link_base)


def order_stats(spark: SparkSession, base: str, as_of_date: str = "2014-06-30") -> DataFrame:
    return O.order_stats(stored(spark, base), as_of_date)


def orders_by_date(spark: SparkSession, base: str) -> DataFrame:
    return O.orders_by_date(stored(spark, base))


def orders_by_customer(spark: SparkSession, base: str) -> DataFrame:
    return O.orders_by_customer(stored(spark, base))


def orders_by_amount(spark: SparkSession, base: str) -> DataFrame:
    amounts = stored(spark, base).select(
        "order_id", F.expr("try_cast(total_amount AS DOUBLE)").alias("amount")
    ).filter(F.col("amount").isNotNull())
    return ordered_positions(amounts, [F.col("amount").asc(), F.col("order_id").asc()]).select(
        "position", "order_id", "amount"
    )


def order_listing(spark: SparkSession, base: str, prefix: str = "ORD-") -> DataFrame:
    orders = stored(spark, base).filter(F.col("order_id").startswith(prefix)).select(
        "order_id",
        "customer_name",
        "total_amount",
        F.substring("created_at", 1, 19).alias("created_at_text"),
    )
    return ordered_positions(orders, [F.col("order_id").desc()]).select(
        "position", "order_id", "customer_name", "total_amount", "created_at_text"
    )


def order_lookup_of(spark: SparkSession, base: str, requested: DataFrame) -> DataFrame:
    """Look up a table of requested ids (column ``requested_id``)."""
    return O.order_lookup(stored(spark, base), requested)


def latest_order(spark: SparkSession, base: str) -> DataFrame:
    return O.latest_order(stored(spark, base))


def run_order_migration(records: DataFrame, out_dir: str) -> DataFrame:
    """Write typed ``orders`` and ``lines`` and the ``quarantine`` under ``out_dir``; returns the checked records."""
    checked = written(G.checked_records(G.numbered_records(records)), "checked-records")
    G.typed_orders(checked).write.parquet(f"{out_dir}/orders")
    G.typed_lines(checked).write.parquet(f"{out_dir}/lines")
    G.quarantined(checked).write.parquet(f"{out_dir}/quarantine")
    return checked


def order_migration(spark: SparkSession, base: str) -> DataFrame:
    """Migrate all stored order records and report what became of each."""
    checked = run_order_migration(read_table(spark, base, "order_records"), run_folder(spark, "order-migration"))
    return checked.select(
        "order_id", "record_no", "new_id", F.col("load_status").alias("status"), "line_count",
        F.col("typed_total").alias("total_amount"), F.col("typed_created_at").alias("created_at"),
    )
