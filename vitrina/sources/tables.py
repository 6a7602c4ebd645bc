"""Declared schemas of every input table and a reader that applies them.

Reading with a declared schema (never inference) keeps types stable across
files and lets the Parquet reader prune columns and push filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_NTZ = T.TimestampNTZType()
_LTZ = T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


SCHEMAS: dict[str, T.StructType] = {
    "product_category": _schema(
        ("category_id", T.IntegerType()), ("name", T.StringType()), ("modified_at", _NTZ)
    ),
    "product_subcategory": _schema(
        ("subcategory_id", T.IntegerType()),
        ("category_id", T.IntegerType()),
        ("name", T.StringType()),
        ("modified_at", _NTZ),
    ),
    "unit_measure": _schema(
        ("unit_code", T.StringType()), ("name", T.StringType()), ("modified_at", _NTZ)
    ),
    "product": _schema(
        ("product_id", T.LongType()),
        ("product_code", T.StringType()),
        ("name", T.StringType()),
        ("subcategory_id", T.IntegerType()),
        ("color", T.StringType()),
        ("size", T.StringType()),
        ("size_unit_code", T.StringType()),
        ("weight", T.DecimalType(8, 2)),
        ("weight_unit_code", T.StringType()),
        ("product_line", T.StringType()),
        ("product_class", T.StringType()),
        ("style", T.StringType()),
        ("standard_cost", T.DecimalType(15, 4)),
        ("list_price", T.DecimalType(15, 4)),
        ("make_flag", T.BooleanType()),
        ("days_to_manufacture", T.IntegerType()),
        ("reorder_point", T.IntegerType()),
        ("safety_stock", T.IntegerType()),
        ("sell_start", _NTZ),
        ("sell_end", _NTZ),
        ("discontinued", _NTZ),
        ("modified_at", _NTZ),
    ),
    "order_header": _schema(
        ("order_id", T.LongType()),
        ("revision", T.IntegerType()),
        ("order_date", _NTZ),
        ("due_date", _NTZ),
        ("ship_date", _NTZ),
        ("status", T.IntegerType()),
        ("online_order", T.BooleanType()),
        ("customer_id", T.LongType()),
        ("territory_id", T.IntegerType()),
        ("modified_at", _NTZ),
    ),
    "order_detail": _schema(
        ("detail_id", T.LongType()),
        ("order_id", T.LongType()),
        ("carrier_tracking", T.StringType()),
        ("product_id", T.LongType()),
        ("quantity", T.IntegerType()),
        ("unit_price", T.DecimalType(15, 4)),
        ("discount", T.DecimalType(5, 4)),
        ("line_total", T.DecimalType(28, 6)),
        ("modified_at", _NTZ),
    ),
    "inventory": _schema(
        ("product_id", T.LongType()),
        ("location_id", T.IntegerType()),
        ("shelf", T.StringType()),
        ("bin", T.IntegerType()),
        ("quantity", T.IntegerType()),
        ("modified_at", _NTZ),
    ),
    "catalog_rows": _schema(
        ("row_no", T.LongType()),
        ("product_id", T.LongType()),
        ("product_code", T.StringType()),
        ("name", T.StringType()),
        ("category", T.StringType()),
        ("subcategory", T.StringType()),
        ("color", T.StringType()),
        ("size", T.StringType()),
        ("list_price", T.DoubleType()),
        ("standard_cost", T.DoubleType()),
        ("margin_pct", T.DoubleType()),
        ("stock", T.LongType()),
        ("units_sold", T.LongType()),
        ("order_count", T.LongType()),
        ("priority_score", T.DoubleType()),
        ("sales_class", T.StringType()),
        ("margin_class", T.StringType()),
        ("exported_at", _NTZ),
    ),
    "text_vectors": _schema(
        ("product_id", T.LongType()),
        ("model", T.StringType()),
        ("vector", T.ArrayType(T.FloatType())),
        ("encoded_at", _NTZ),
    ),
    "search_requests": _schema(
        ("query_id", T.LongType()),
        ("session_id", T.LongType()),
        ("query", T.StringType()),
        ("top_k", T.IntegerType()),
        ("requested_at", _LTZ),
        ("query_vector", T.ArrayType(T.FloatType())),
    ),
    "session_actions": _schema(
        ("session_id", T.LongType()),
        ("seq", T.LongType()),
        ("ts", _LTZ),
        ("action", T.StringType()),
        ("arguments", T.StringType()),
    ),
    "order_records": _schema(
        *[
            (name, T.StringType())
            for name in (
                "order_id",
                "customer_name",
                "customer_phone",
                "customer_email",
                "customer_address",
                "total_amount",
                "total_items",
                "status",
                "created_at",
                "order_json",
            )
        ]
    ),
    "customer_records": _schema(
        ("record_id", T.LongType()),
        ("customer_name", T.StringType()),
        ("customer_phone", T.StringType()),
        ("customer_email", T.StringType()),
        ("customer_address", T.StringType()),
        ("collected_at", _LTZ),
    ),
    "conversations": _schema(
        ("conv_id", T.LongType()),
        ("turn", T.LongType()),
        ("role", T.StringType()),
        ("text", T.StringType()),
    ),
}

MART_SOURCES = (
    "product",
    "product_subcategory",
    "product_category",
    "unit_measure",
    "order_header",
    "order_detail",
    "inventory",
)


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one input table from ``base`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


def read_tables(spark: SparkSession, base: str, names=MART_SOURCES) -> dict[str, DataFrame]:
    return {name: read_table(spark, base, name) for name in names}
