"""Product mart jobs over the seven relational source tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.operators import mart as M
from vitrina.operators import reports as R
from vitrina.sources.csv_export import export_chunked_csv, read_chunked_csv
from vitrina.sources.tables import read_table, read_tables
from vitrina.session import run_folder


def _active(spark: SparkSession, base: str, as_of: dt.datetime) -> DataFrame:
    return M.active_products(read_table(spark, base, "product"), as_of)


def _sales(spark: SparkSession, base: str, cutoff: dt.datetime) -> DataFrame:
    lines = M.sales_lines_since(
        read_table(spark, base, "order_detail"), read_table(spark, base, "order_header"), cutoff
    )
    return M.sales_aggregates(lines)


def _stock(spark: SparkSession, base: str) -> DataFrame:
    return M.inventory_totals(read_table(spark, base, "inventory"))


def active_products(
    spark: SparkSession, base: str, as_of: dt.datetime = M.DEFAULT_AS_OF
) -> DataFrame:
    return _active(spark, base, as_of).select("product_id", "sell_start", "sell_end")


def sales_lines_since(
    spark: SparkSession, base: str, cutoff: dt.datetime = M.DEFAULT_CUTOFF
) -> DataFrame:
    return M.sales_lines_since(
        read_table(spark, base, "order_detail"), read_table(spark, base, "order_header"), cutoff
    )


def sales_history(
    spark: SparkSession, base: str, cutoff: dt.datetime = M.DEFAULT_CUTOFF
) -> DataFrame:
    return M.sales_history(sales_lines_since(spark, base, cutoff))


def inventory_totals(spark: SparkSession, base: str) -> DataFrame:
    return _stock(spark, base)


def product_facts(spark: SparkSession, base: str, cutoff: dt.datetime = M.DEFAULT_CUTOFF):
    products = read_table(spark, base, "product").select("product_id")
    sales = _sales(spark, base, cutoff).select(
        "product_id", "order_count", "units_sold", "revenue"
    )
    return M.product_facts(products, sales, _stock(spark, base))


def product_dimensions(spark: SparkSession, base: str) -> DataFrame:
    t = read_tables(spark, base)
    return M.product_dimensions(
        t["product"], t["product_subcategory"], t["product_category"], t["unit_measure"]
    ).select("product_id", "subcategory_id", "subcategory", "category", "size_unit")


def product_attributes(
    spark: SparkSession, base: str, as_of: dt.datetime = M.DEFAULT_AS_OF
) -> DataFrame:
    t = read_tables(spark, base)
    dims = M.product_dimensions(
        M.active_products(t["product"], as_of),
        t["product_subcategory"],
        t["product_category"],
        t["unit_measure"],
    )
    return M.with_control_dates(M.with_acquisition(dims)).select(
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
        "acquisition_type",
        "days_to_manufacture",
        "reorder_point",
        "safety_stock",
        "sell_start_date",
        "sell_end_date",
        "discontinued_date",
    )


def gross_margin(spark: SparkSession, base: str, as_of: dt.datetime = M.DEFAULT_AS_OF):
    return M.with_margin(_active(spark, base, as_of)).select(
        "product_id", "margin_amount", "margin_pct"
    )


def _with_stock(spark, base, as_of):
    return M.with_stock(_active(spark, base, as_of).join(_stock(spark, base), "product_id", "left"))


def inventory_valuation(spark: SparkSession, base: str, as_of: dt.datetime = M.DEFAULT_AS_OF):
    return _with_stock(spark, base, as_of).select(
        "product_id", "stock", "location_count", "stock_value_cost", "stock_value_list"
    )


def inventory_status(spark: SparkSession, base: str, as_of: dt.datetime = M.DEFAULT_AS_OF):
    return M.with_status(_with_stock(spark, base, as_of), as_of).select(
        "product_id", "stock", "inventory_status"
    )


def _with_sales(spark, base, as_of, cutoff):
    return M.with_sales(
        _active(spark, base, as_of).join(_sales(spark, base, cutoff), "product_id", "left")
    )


def sales_metrics(
    spark: SparkSession,
    base: str,
    as_of: dt.datetime = M.DEFAULT_AS_OF,
    cutoff: dt.datetime = M.DEFAULT_CUTOFF,
):
    return _with_sales(spark, base, as_of, cutoff).select(
        "product_id",
        "order_count",
        "units_sold",
        "avg_sold_price",
        "min_sold_price",
        "max_sold_price",
        "revenue",
        "avg_discount_pct",
        "max_discount_pct",
    )


def discount_band(spark: SparkSession, base: str, as_of: dt.datetime = M.DEFAULT_AS_OF):
    return M.with_margin(_active(spark, base, as_of)).select(
        "product_id", "suggested_min_discount_pct", "suggested_max_discount_pct"
    )


def _facts(spark, base, as_of, cutoff):
    active = _active(spark, base, as_of)
    return M.product_facts(active, _sales(spark, base, cutoff), _stock(spark, base))


def rotation_index(
    spark: SparkSession,
    base: str,
    as_of: dt.datetime = M.DEFAULT_AS_OF,
    cutoff: dt.datetime = M.DEFAULT_CUTOFF,
):
    df = M.with_rotation(M.with_sales(M.with_stock(_facts(spark, base, as_of, cutoff))))
    return df.select("product_id", "units_sold", "stock", "rotation_index")


def sale_recency(
    spark: SparkSession,
    base: str,
    as_of: dt.datetime = M.DEFAULT_AS_OF,
    cutoff: dt.datetime = M.DEFAULT_CUTOFF,
):
    active = _active(spark, base, as_of)
    sales = _sales(spark, base, cutoff).select("product_id", "first_sale", "last_sale")
    return M.with_recency(active.join(sales, "product_id", "left"), as_of).select(
        "product_id",
        "days_since_last_sale",
        "first_sale_date",
        "last_sale_date",
        "sell_start_date",
        "sell_end_date",
        "discontinued_date",
    )


def sales_class(
    spark: SparkSession,
    base: str,
    as_of: dt.datetime = M.DEFAULT_AS_OF,
    cutoff: dt.datetime = M.DEFAULT_CUTOFF,
    thresholds: M.SalesClassThresholds = M.SalesClassThresholds(),
):
    df = M.with_sales_class(
        M.with_sales(M.with_stock(_facts(spark, base, as_of, cutoff))), thresholds
    )
    return df.select("product_id", "order_count", "stock", "sales_class")


def margin_class(spark: SparkSession, base: str, as_of: dt.datetime = M.DEFAULT_AS_OF):
    return M.with_margin(_active(spark, base, as_of)).select("product_id", "margin_class")


def discounted_prices(spark: SparkSession, base: str, as_of: dt.datetime = M.DEFAULT_AS_OF):
    return M.with_discounted_prices(M.with_margin(_active(spark, base, as_of))).select(
        "product_id", "price_at_min_discount", "price_at_max_discount"
    )


def unit_profit(spark: SparkSession, base: str, as_of: dt.datetime = M.DEFAULT_AS_OF):
    return M.with_discounted_prices(M.with_margin(_active(spark, base, as_of))).select(
        "product_id", "profit_at_min_discount", "profit_at_max_discount"
    )


def revenue_potential(spark: SparkSession, base: str, as_of: dt.datetime = M.DEFAULT_AS_OF):
    return _with_stock(spark, base, as_of).select("product_id", "revenue_potential")


def priority_score(
    spark: SparkSession,
    base: str,
    as_of: dt.datetime = M.DEFAULT_AS_OF,
    cutoff: dt.datetime = M.DEFAULT_CUTOFF,
):
    df = M.with_margin(_facts(spark, base, as_of, cutoff))
    df = M.with_rotation(M.with_sales(M.with_stock(df)))
    df = M.with_priority(M.with_recency(df, as_of))
    return df.select("product_id", "priority_score")


def mart_frame(
    spark: SparkSession,
    base: str,
    as_of: dt.datetime = M.DEFAULT_AS_OF,
    cutoff: dt.datetime = M.DEFAULT_CUTOFF,
    thresholds: M.SalesClassThresholds = M.SalesClassThresholds(),
) -> DataFrame:
    """The mart as a lazy plan, unordered."""
    return M.catalog_mart(read_tables(spark, base), as_of, cutoff, thresholds)


def catalog_summary(spark: SparkSession, base: str) -> DataFrame:
    return R.catalog_summary(mart_frame(spark, base))


def class_counts(spark: SparkSession, base: str) -> DataFrame:
    return R.class_counts(mart_frame(spark, base))


def catalog_ranked(spark: SparkSession, base: str) -> DataFrame:
    return R.catalog_ranked(mart_frame(spark, base))


def top_products(spark: SparkSession, base: str, n: int = 5) -> DataFrame:
    return R.top_products(mart_frame(spark, base), n)


def catalog_report(spark: SparkSession, base: str) -> DataFrame:
    return R.catalog_report(mart_frame(spark, base))


def run_catalog_job(
    spark: SparkSession,
    base: str,
    out_dir: str,
    as_of: dt.datetime = M.DEFAULT_AS_OF,
    cutoff: dt.datetime = M.DEFAULT_CUTOFF,
    thresholds: M.SalesClassThresholds = M.SalesClassThresholds(),
    chunk_size: int = 10_000,
) -> dict[str, str]:
    """The mart job: build the mart, store it, export CSV chunks and the report.

    Writes ``out_dir/mart`` (Parquet), ``out_dir/csv`` (numbered chunks) and
    ``out_dir/report`` (Parquet). Returns the paths written.
    """
    mart = mart_frame(spark, base, as_of, cutoff, thresholds)
    mart_path = f"{out_dir}/mart"
    mart.write.mode("overwrite").parquet(mart_path)
    stored = spark.read.parquet(mart_path)
    csv_path = f"{out_dir}/csv"
    export_chunked_csv(stored, M.mart_order(stored), csv_path, chunk_size)
    report_path = f"{out_dir}/report"
    R.catalog_report(stored).write.mode("overwrite").parquet(report_path)
    return {"mart": mart_path, "csv": csv_path, "report": report_path}


def catalog_mart(spark: SparkSession, base: str) -> DataFrame:
    """Run the mart job into a fresh folder and return the stored mart in mart order."""
    paths = run_catalog_job(spark, base, run_folder(spark, "catalog-mart"))
    stored = spark.read.parquet(paths["mart"])
    return stored.orderBy(*M.mart_order(stored))


def csv_chunked_export(spark: SparkSession, base: str, chunk_size: int = 10_000) -> DataFrame:
    """Export the mart as numbered CSV chunks and read the files back."""
    mart = mart_frame(spark, base)
    path = run_folder(spark, "mart-csv")
    export_chunked_csv(mart, M.mart_order(mart), path, chunk_size)
    return read_chunked_csv(spark, path, mart.schema).select("product_id", "chunk", "line")
