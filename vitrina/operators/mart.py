"""Product mart: one row per active product with sales, stock and margin metrics.

Sales and inventory are aggregated per product *before* they meet the product
table, so a product with many lines or locations never fans out, and the
aggregates use partial (map-side) aggregation, so a product holding a large
share of all lines does not overload one task.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.functions.numeric import (
    round_binary_even,
    round_half_even_dec,
    round_half_up,
)
from vitrina.operators.common import bounded_broadcast
from vitrina.session import date_lit, ntz, years_before

DEFAULT_AS_OF = dt.datetime(2014, 7, 1)
DEFAULT_CUTOFF = dt.datetime(2013, 1, 1)


@dataclass(frozen=True)
class SalesClassThresholds:
    """Order and stock thresholds of the sales classification."""

    orders_high: int = 100
    orders_low: int = 50
    stock_high: int = 100
    stock_over: int = 200


# Labels of the classifications, kept in the catalogue's own language.
INVENTORY_LABELS = (
    "Descontinuado",
    "Proximo_Lanzamiento",
    "Fuera_Catalogo",
    "Sin_Stock",
    "Stock_Bajo",
    "Stock_Medio",
    "Stock_Alto",
)
SALES_LABELS = ("Estrella", "Alta_Demanda_Bajo_Stock", "Sobrestockeado", "Sin_Ventas", "Normal")
MARGIN_LABELS = ("Margen_Alto", "Margen_Medio", "Margen_Bajo")
ACQUISITION_LABELS = ("Fabricado_Interno", "Comprado_Externo")


def active_products(product: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Products still on sale, or whose sale ended at most two years before ``as_of``."""
    limit = ntz(years_before(as_of, 2))
    return product.filter(F.col("sell_end").isNull() | (F.col("sell_end") >= limit))


def sales_lines_since(
    order_detail: DataFrame, order_header: DataFrame, cutoff: dt.datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Order lines whose order header is dated on or after ``cutoff`` (inner join)."""
    headers = order_header.filter(F.col("order_date") >= ntz(cutoff)).select(
        "order_id", "order_date"
    )
    lines = order_detail.select(
        "detail_id",
        "order_id",
        "product_id",
        "quantity",
        "unit_price",
        "discount",
        "line_total",
    )
    return lines.join(headers, "order_id").select(
        "detail_id",
        "order_id",
        "product_id",
        "quantity",
        "unit_price",
        "discount",
        "line_total",
        "order_date",
    )


def sales_aggregates(lines: DataFrame) -> DataFrame:
    """Per product sums and extremes of its lines; averages stay as exact sums."""
    return lines.groupBy("product_id").agg(
        F.count_distinct("order_id").alias("order_count"),
        F.sum("quantity").cast("long").alias("units_sold"),
        F.count("unit_price").alias("_n_price"),
        F.sum("unit_price").alias("_sum_price"),
        F.min("unit_price").alias("min_unit_price"),
        F.max("unit_price").alias("max_unit_price"),
        F.count("discount").alias("_n_discount"),
        F.sum("discount").alias("_sum_discount"),
        F.max("discount").alias("max_discount"),
        F.sum("line_total").alias("revenue"),
        F.min("order_date").alias("first_sale"),
        F.max("order_date").alias("last_sale"),
    )


def _exact_mean(total: str, count: str, scale_by: int = 1) -> F.Column:
    """``scale_by * total / count`` as an exact decimal quotient."""
    numerator = F.col(total) * F.lit(scale_by) if scale_by != 1 else F.col(total)
    return numerator / F.col(count).cast("decimal(20,0)")


def sales_history(lines: DataFrame) -> DataFrame:
    """Per product: distinct orders, units, unweighted price and discount stats, revenue."""
    agg = sales_aggregates(lines)
    return agg.select(
        "product_id",
        "order_count",
        "units_sold",
        (F.col("_sum_price").cast("double") / F.col("_n_price")).alias("avg_unit_price"),
        "min_unit_price",
        "max_unit_price",
        (F.col("_sum_discount").cast("double") / F.col("_n_discount")).alias("avg_discount"),
        "max_discount",
        "revenue",
        "first_sale",
        "last_sale",
    )


def inventory_totals(inventory: DataFrame) -> DataFrame:
    """Per product total stock and number of distinct locations."""
    return inventory.groupBy("product_id").agg(
        F.sum("quantity").cast("long").alias("stock_total"),
        F.count_distinct("location_id").alias("location_count"),
    )


def product_dimensions(
    product: DataFrame,
    subcategory: DataFrame,
    category: DataFrame,
    unit_measure: DataFrame,
) -> DataFrame:
    """Left-join subcategory, category (through the subcategory) and size-unit names."""
    sub = bounded_broadcast(
        subcategory.select(
            "subcategory_id",
            F.col("category_id").alias("_category_id"),
            F.col("name").alias("subcategory"),
        )
    )
    cat = bounded_broadcast(
        category.select(F.col("category_id").alias("_category_id"), F.col("name").alias("category"))
    )
    unit = bounded_broadcast(
        unit_measure.select(
            F.col("unit_code").alias("size_unit_code"), F.col("name").alias("size_unit")
        )
    )
    return (
        product.join(sub, "subcategory_id", "left")
        .join(cat, "_category_id", "left")
        .join(unit, "size_unit_code", "left")
        .drop("_category_id")
    )


def product_facts(product: DataFrame, sales: DataFrame, stock: DataFrame) -> DataFrame:
    """Products with their sales and stock aggregates; unmatched sides stay null."""
    return product.join(sales, "product_id", "left").join(stock, "product_id", "left")


def _inventory_status(as_of: dt.datetime) -> F.Column:
    stock = F.col("stock")
    labels = INVENTORY_LABELS
    return (
        F.when(F.col("discontinued").isNotNull(), labels[0])
        .when(F.col("sell_start") > ntz(as_of), labels[1])
        .when(F.col("sell_end") < ntz(as_of), labels[2])
        .when(stock == 0, labels[3])
        .when(stock <= 50, labels[4])
        .when(stock <= 200, labels[5])
        .otherwise(labels[6])
    )


def _sales_class(t: SalesClassThresholds) -> F.Column:
    orders, stock = F.col("order_count"), F.col("stock")
    labels = SALES_LABELS
    return (
        F.when((orders >= t.orders_high) & (stock >= t.stock_high), labels[0])
        .when((orders >= t.orders_high) & (stock < t.stock_high), labels[1])
        .when((orders < t.orders_low) & (stock >= t.stock_over), labels[2])
        .when(orders == 0, labels[3])
        .otherwise(labels[4])
    )


def _margin_class(ratio: F.Column) -> F.Column:
    return (
        F.when(ratio >= F.lit(0.5).cast("decimal(2,1)"), MARGIN_LABELS[0])
        .when(ratio >= F.lit(0.3).cast("decimal(2,1)"), MARGIN_LABELS[1])
        .otherwise(MARGIN_LABELS[2])
    )


MART_COLUMNS = (
    "product_id",
    "product_code",
    "name",
    "category",
    "subcategory",
    "color",
    "size",
    "weight",
    "size_unit",
    "product_line",
    "product_class",
    "style",
    "standard_cost",
    "list_price",
    "margin_amount",
    "margin_pct",
    "stock",
    "stock_value_cost",
    "stock_value_list",
    "location_count",
    "inventory_status",
    "acquisition_type",
    "days_to_manufacture",
    "reorder_point",
    "safety_stock",
    "order_count",
    "units_sold",
    "avg_sold_price",
    "min_sold_price",
    "max_sold_price",
    "revenue",
    "avg_discount_pct",
    "max_discount_pct",
    "suggested_min_discount_pct",
    "suggested_max_discount_pct",
    "rotation_index",
    "days_since_last_sale",
    "sell_start_date",
    "sell_end_date",
    "discontinued_date",
    "first_sale_date",
    "last_sale_date",
    "sales_class",
    "margin_class",
    "price_at_min_discount",
    "price_at_max_discount",
    "profit_at_min_discount",
    "profit_at_max_discount",
    "revenue_potential",
    "priority_score",
)


def with_margin(df: DataFrame) -> DataFrame:
    """Gross margin, suggested discount band and margin class from price and cost."""
    price, cost = F.col("list_price"), F.col("standard_cost")
    price_or_null = F.when(price != 0, price)
    margin = price - cost
    return df.withColumns(
        {
            "margin_amount": round_half_up(margin),
            "margin_pct": round_half_up(margin * F.lit(100) / price_or_null),
            "suggested_min_discount_pct": round_half_up(margin * F.lit(30) / price_or_null),
            "suggested_max_discount_pct": round_half_up(margin * F.lit(70) / price_or_null),
            "margin_class": _margin_class(margin / price_or_null),
        }
    )


def with_stock(df: DataFrame) -> DataFrame:
    """Zero-filled stock and locations, stock valuations and revenue potential."""
    stock = F.coalesce(F.col("stock_total"), F.lit(0).cast("long"))
    stock_dec = stock.cast("decimal(20,0)")
    price, cost = F.col("list_price"), F.col("standard_cost")
    return df.withColumns(
        {
            "stock": stock,
            "location_count": F.coalesce(F.col("location_count"), F.lit(0).cast("long")),
            "stock_value_cost": round_half_up(stock_dec * cost),
            "stock_value_list": round_half_up(stock_dec * price),
            "revenue_potential": round_half_even_dec(stock_dec * price),
        }
    )


def with_acquisition(df: DataFrame) -> DataFrame:
    """Acquisition type from the make flag (null counts as bought)."""
    return df.withColumn(
        "acquisition_type",
        F.when(F.coalesce(F.col("make_flag"), F.lit(False)), ACQUISITION_LABELS[0]).otherwise(
            ACQUISITION_LABELS[1]
        ),
    )


def with_status(df: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Inventory status label (needs ``stock``)."""
    return df.withColumn("inventory_status", _inventory_status(as_of))


def with_sales(df: DataFrame) -> DataFrame:
    """Zero-filled sales metrics from the per-product sales aggregates."""
    zero = F.lit(0.0)
    return df.withColumns(
        {
            "order_count": F.coalesce(F.col("order_count"), F.lit(0).cast("long")),
            "units_sold": F.coalesce(F.col("units_sold"), F.lit(0).cast("long")),
            "avg_sold_price": F.coalesce(
                round_half_up(_exact_mean("_sum_price", "_n_price")), zero
            ),
            "min_sold_price": F.coalesce(round_half_up(F.col("min_unit_price")), zero),
            "max_sold_price": F.coalesce(round_half_up(F.col("max_unit_price")), zero),
            "revenue": F.coalesce(round_half_up(F.col("revenue")), zero),
            "avg_discount_pct": F.coalesce(
                round_half_up(_exact_mean("_sum_discount", "_n_discount", 100)), zero
            ),
            "max_discount_pct": F.coalesce(
                round_half_up(F.col("max_discount") * F.lit(100)), zero
            ),
        }
    )


def with_rotation(df: DataFrame) -> DataFrame:
    """Integer rotation index; null at stock 1, as the source formula divides by NULLIF(stock, 1)."""
    return df.withColumn(
        "rotation_index",
        F.when(F.col("stock") == 0, F.lit(0).cast("long")).when(
            F.col("stock") != 1, F.expr("units_sold div stock")
        ),
    )


def with_control_dates(df: DataFrame) -> DataFrame:
    """The product's sell start, sell end and discontinued timestamps cut to dates."""
    return df.withColumns(
        {
            "sell_start_date": F.to_date("sell_start"),
            "sell_end_date": F.to_date("sell_end"),
            "discontinued_date": F.to_date("discontinued"),
        }
    )


def with_recency(df: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Days since the last counted sale, sale dates and control dates as dates."""
    return with_control_dates(df).withColumns(
        {
            "days_since_last_sale": F.datediff(date_lit(as_of), F.to_date("last_sale")),
            "first_sale_date": F.to_date("first_sale"),
            "last_sale_date": F.to_date("last_sale"),
        }
    )


def with_sales_class(
    df: DataFrame, thresholds: SalesClassThresholds = SalesClassThresholds()
) -> DataFrame:
    """Sales class from zero-filled order count and stock."""
    return df.withColumn("sales_class", _sales_class(thresholds))


def with_discounted_prices(df: DataFrame) -> DataFrame:
    """Prices after the rounded suggested discounts and the unit profit at each."""
    price_d = F.col("list_price").cast("double")
    cost_d = F.col("standard_cost").cast("double")
    priced = df.withColumns(
        {
            "price_at_min_discount": round_binary_even(
                price_d * (F.lit(1.0) - F.col("suggested_min_discount_pct") / F.lit(100.0))
            ),
            "price_at_max_discount": round_binary_even(
                price_d * (F.lit(1.0) - F.col("suggested_max_discount_pct") / F.lit(100.0))
            ),
        }
    )
    return priced.withColumns(
        {
            "profit_at_min_discount": round_binary_even(F.col("price_at_min_discount") - cost_d),
            "profit_at_max_discount": round_binary_even(F.col("price_at_max_discount") - cost_d),
        }
    )


def with_priority(df: DataFrame) -> DataFrame:
    """Weighted priority score from rounded margin, stock, rotation and freshness."""
    return df.withColumn(
        "priority_score",
        round_binary_even(
            F.col("margin_pct") * F.lit(0.3)
            + F.col("stock") / F.lit(100) * F.lit(0.2)
            + F.col("rotation_index") * F.lit(10) * F.lit(0.3)
            + (F.lit(100) - F.coalesce(F.col("days_since_last_sale"), F.lit(365)))
            / F.lit(100)
            * F.lit(0.2)
        ),
    )


def mart_metrics(
    facts: DataFrame,
    as_of: dt.datetime = DEFAULT_AS_OF,
    thresholds: SalesClassThresholds = SalesClassThresholds(),
) -> DataFrame:
    """Derive every mart column from products joined to their aggregates."""
    df = with_margin(facts)
    df = with_stock(df)
    df = with_acquisition(with_status(df, as_of))
    df = with_sales(df)
    df = with_rotation(df)
    df = with_recency(df, as_of)
    df = with_sales_class(df, thresholds)
    df = with_discounted_prices(df)
    return with_priority(df)


def catalog_mart(
    tables: dict[str, DataFrame],
    as_of: dt.datetime = DEFAULT_AS_OF,
    cutoff: dt.datetime = DEFAULT_CUTOFF,
    thresholds: SalesClassThresholds = SalesClassThresholds(),
) -> DataFrame:
    """The whole mart as one lazy plan, in mart order (revenue, stock desc, id).

    ``tables`` maps the seven source names to DataFrames.
    """
    active = active_products(tables["product"], as_of)
    dims = product_dimensions(
        active,
        tables["product_subcategory"],
        tables["product_category"],
        tables["unit_measure"],
    )
    lines = sales_lines_since(tables["order_detail"], tables["order_header"], cutoff)
    facts = product_facts(dims, sales_aggregates(lines), inventory_totals(tables["inventory"]))
    return mart_metrics(facts, as_of, thresholds).select(*MART_COLUMNS)


def mart_order(df: DataFrame) -> list[F.Column]:
    """Sort keys of the mart: revenue desc, stock desc, product_id."""
    return [F.col("revenue").desc(), F.col("stock").desc(), F.col("product_id").asc()]
