"""Sales analysis jobs over the order tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.operators import mart as M
from vitrina.operators import sales as S
from vitrina.plans import mart
from vitrina.sources.tables import read_table

ALL_TIME = dt.datetime(1, 1, 1)


def bought_together(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """Cross-selling list: what most typically shares an order with each product."""
    return S.bought_together(mart.sales_lines_since(spark, base), k)


def monthly_sales(spark: SparkSession, base: str) -> DataFrame:
    """Monthly sales per category and in total, with growth over a year."""
    return S.monthly_sales(mart.sales_lines_since(spark, base, ALL_TIME), mart.product_dimensions(spark, base))


def demand_forecast(spark: SparkSession, base: str, as_of: dt.datetime = M.DEFAULT_AS_OF) -> DataFrame:
    """Monthly units expected of each product on sale, with a backtest."""
    products = M.active_products(read_table(spark, base, "product"), as_of)
    return S.demand_forecast(products, mart.sales_lines_since(spark, base, ALL_TIME), as_of.date())


def customer_offers(spark: SparkSession, base: str, n: int = 5, companions: int = 20) -> DataFrame:
    """What to offer each customer beside all they bought since the cutoff."""
    lines = mart.sales_lines_since(spark, base)
    customers = read_table(spark, base, "order_header").select("order_id", "customer_id")
    bought = lines.select("order_id", "product_id").join(customers, "order_id").select("customer_id", "product_id").distinct()
    return S.customer_offers(bought, mart.active_products(spark, base), S.companions(lines, companions), n)


# In process, approved and backordered.
OPEN_STATUSES = (1, 2, 3)


def stock_allocation(spark: SparkSession, base: str, statuses: tuple[int, ...] = OPEN_STATUSES) -> DataFrame:
    """Which open order lines the stock on hand can serve, and which orders can ship whole."""
    orders = read_table(spark, base, "order_header").where(F.col("status").isin(*statuses)).select("order_id", "order_date")
    lines = read_table(spark, base, "order_detail").select("detail_id", "order_id", "product_id", "quantity").dropDuplicates(["detail_id"])
    return S.stock_allocation(lines.join(orders, "order_id"), mart.inventory_totals(spark, base))
