"""Stored order records: winners per id, parsed lines, reports and hand-off messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrina.functions.text import percent_encode, two_decimals

ITEM_TYPE = T.StructType(
    [
        T.StructField("item_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("color", T.StringType()),
        T.StructField("size", T.StringType()),
        T.StructField("subtotal", T.DoubleType()),
    ]
)
ORDER_JSON_TYPE = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField(
            "customer",
            T.StructType(
                [
                    T.StructField("name", T.StringType()),
                    T.StructField("phone", T.StringType()),
                    T.StructField("email", T.StringType()),
                    T.StructField("address", T.StringType()),
                    T.StructField("collected_at", T.StringType()),
                ]
            ),
        ),
        T.StructField("items", T.ArrayType(ITEM_TYPE)),
        T.StructField("total_items", T.IntegerType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("currency", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("contact_number", T.StringType()),
    ]
)

RECORD_COLUMNS = (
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


def stored_orders(records: DataFrame) -> DataFrame:
    """One row per order_id: the latest created_at wins (a later write overwrote the
    earlier), remaining ties by the larger order_json, a null one last.

    A grouped maximum over a struct led by the ordering keys, so repeated ids
    are combined map-side.
    """
    created = F.try_to_timestamp(F.col("created_at"))
    best = records.groupBy("order_id").agg(
        F.max(
            F.struct(
                created.alias("_ts"),
                F.col("order_json").alias("_order_json"),  # null sorts below any text
                *[F.col(c).alias(f"_{c}") for c in RECORD_COLUMNS if c not in ("order_id", "order_json")],
            )
        ).alias("_w")
    )
    return best.select("order_id", *[F.col(f"_w._{c}").alias(c) for c in RECORD_COLUMNS if c != "order_id"])


def with_parsed_json(orders: DataFrame) -> DataFrame:
    """Add ``doc``: the parsed JSON copy, null when missing or not a JSON object."""
    is_object = F.expr("schema_of_variant(try_parse_json(order_json))").startswith("OBJECT")
    return orders.withColumn(
        "doc", F.when(is_object, F.from_json(F.col("order_json"), ORDER_JSON_TYPE))
    )


def order_lines(orders: DataFrame) -> DataFrame:
    """One row per item of each parsable JSON copy, numbered from 1."""
    parsed = with_parsed_json(orders).filter(F.col("doc").isNotNull())
    lines = parsed.select(
        "order_id",
        F.upper(F.col("doc.status")).alias("status"),
        F.posexplode(F.col("doc.items")).alias("_pos", "item"),
    )
    return lines.select(
        "order_id",
        (F.col("_pos") + 1).cast("int").alias("line_no"),
        F.col("item.name").alias("name"),
        F.col("item.color").alias("color"),
        F.col("item.size").alias("size"),
        F.col("item.price").alias("price"),
        F.col("item.quantity").alias("quantity"),
        F.col("item.subtotal").alias("subtotal"),
        "status",
    )


def unparsed_orders(orders: DataFrame) -> DataFrame:
    """Orders whose JSON copy is missing or unparsable, with the reason."""
    parsed = with_parsed_json(orders)
    return parsed.filter(F.col("doc").isNull()).select(
        "order_id",
        F.when(F.col("order_json").isNull(), "missing").otherwise("unparsable").alias("reason"),
    )


# Hand-off message sent by the customer to the shop; placeholders are filled per order.
HANDOFF_TEMPLATE = (
    "Buenos días, les escribe {name} (tel. {phone}) por la compra {order_id}:\n"
    "{items}\n"
    "Suma: S/ {total}\n"
    "Indíquenme por favor las formas de pago."
)
DEFAULT_LINK_BASE = "https://wa.me/"


def _fill(template: str, values: dict[str, F.Column]) -> F.Column:
    """Fill ``{name}`` placeholders of ``template`` with column values."""
    import re

    parts: list[F.Column] = []
    pos = 0
    for m in re.finditer(r"\{(\w+)\}", template):
        parts.append(F.lit(template[pos : m.start()]))
        parts.append(F.coalesce(values[m.group(1)].cast("string"), F.lit("")))
        pos = m.end()
    parts.append(F.lit(template[pos:]))
    return F.concat(*parts)


def order_handoff(
    orders: DataFrame,
    recipient: str,
    link_base: str = DEFAULT_LINK_BASE,
    template: str = HANDOFF_TEMPLATE,
) -> DataFrame:
    """Per order with a parsable JSON copy: item lines, filled message and chat link."""
    parsed = with_parsed_json(orders).filter(F.col("doc").isNotNull())
    items_text = F.array_join(
        F.transform(
            F.coalesce(F.col("doc.items"), F.array().cast(T.ArrayType(ITEM_TYPE))),
            lambda i: F.concat(
                F.lit("• "),
                F.coalesce(i["name"], F.lit("")),
                F.lit(" x"),
                F.coalesce(i["quantity"].cast("string"), F.lit("")),
                F.lit(" = S/ "),
                F.coalesce(two_decimals(i["subtotal"]), F.lit("")),
            ),
        ),
        "\n",
    )
    with_items = parsed.withColumn("items_text", items_text)
    message = _fill(
        template,
        {
            "name": F.col("doc.customer.name"),
            "order_id": F.col("order_id"),
            "items": F.col("items_text"),
            "total": two_decimals(F.col("doc.total_amount")),
            "phone": F.col("doc.customer.phone"),
        },
    )
    return with_items.withColumn("message", message).select(
        "order_id",
        "items_text",
        "message",
        F.concat(F.lit(link_base + recipient + "?text="), percent_encode(F.col("message"))).alias(
            "link"
        ),
    )


def _amount(col: str = "total_amount") -> F.Column:
    return F.expr(f"try_cast({col} AS DOUBLE)")


def order_stats(orders: DataFrame, as_of_date: str = "2014-06-30", prefix: str = "ORD-") -> DataFrame:
    """Order count, orders created on ``as_of_date``, total sales and average ticket."""
    ord_ = orders.filter(F.col("order_id").startswith(prefix))
    amount = F.coalesce(F.expr("try_cast(total_amount AS DECIMAL(38,10))"), F.lit(0).cast("decimal(38,10)"))
    agg = ord_.agg(
        F.count(F.lit(1)).alias("order_count"),
        F.count_if(F.col("created_at").startswith(as_of_date)).alias("orders_today"),
        F.sum(amount).cast("double").alias("total_sales"),
    )
    return agg.select(
        "order_count",
        "orders_today",
        F.coalesce(F.col("total_sales"), F.lit(0.0)).alias("total_sales"),
        F.when(F.col("order_count") > 0, F.col("total_sales") / F.col("order_count")).alias(
            "avg_ticket"
        ),
    )


def order_date(col: str = "created_at") -> F.Column:
    return F.try_to_timestamp(F.substring(F.col(col), 1, 10), F.lit("yyyy-MM-dd")).cast("date")


def orders_by_date(orders: DataFrame) -> DataFrame:
    return (
        orders.select(order_date().alias("order_date"), "order_id")
        .filter(F.col("order_date").isNotNull())
        .distinct()
    )


def orders_by_customer(orders: DataFrame) -> DataFrame:
    key = F.replace(F.lower(F.col("customer_name")), F.lit(" "), F.lit("_"))
    return (
        orders.filter(F.col("customer_name").isNotNull())
        .select(key.alias("customer_key"), "order_id")
        .distinct()
    )


def order_lookup(orders: DataFrame, requested: DataFrame, prefix: str = "ORD-") -> DataFrame:
    """Left join of requested ids (``requested_id``) to stored orders."""
    req = requested.select(
        "requested_id",
        F.when(F.col("requested_id").startswith(prefix), F.col("requested_id"))
        .otherwise(F.concat(F.lit(prefix), F.col("requested_id")))
        .alias("lookup_id"),
    )
    parsed = with_parsed_json(orders).select(
        F.col("order_id").alias("lookup_id"),
        F.lit(True).alias("_found"),
        "doc",
        "customer_name",
        "total_amount",
        "status",
    )
    joined = req.join(parsed, "lookup_id", "left")
    has_doc = F.col("doc").isNotNull()
    found = F.coalesce(F.col("_found"), F.lit(False))
    return joined.select(
        "requested_id",
        "lookup_id",
        found.alias("found"),
        F.when(found & has_doc, "json").when(found, "flat").alias("source"),
        F.when(has_doc, F.col("doc.customer.name")).otherwise(F.col("customer_name")).alias(
            "customer_name"
        ),
        F.when(has_doc, F.col("doc.total_amount")).otherwise(_amount()).alias("total_amount"),
        F.when(has_doc, F.col("doc.status")).otherwise(F.col("status")).alias("status"),
    )


def latest_order(orders: DataFrame) -> DataFrame:
    """The latest created order (ties: larger order_id) with one row per line."""
    created = F.try_to_timestamp(F.col("created_at"))
    top = orders.withColumn("_ts", created).orderBy(
        F.col("_ts").desc_nulls_last(), F.col("order_id").desc()
    ).limit(1)
    parsed = with_parsed_json(top)
    exploded = parsed.select(
        "order_id",
        "customer_name",
        "customer_phone",
        "total_amount",
        "status",
        F.posexplode_outer(F.col("doc.items")).alias("_pos", "item"),
    )
    return exploded.select(
        "order_id",
        "customer_name",
        "customer_phone",
        "total_amount",
        "status",
        F.when(F.col("item").isNotNull(), (F.col("_pos") + 1).cast("int")).alias("line_no"),
        F.col("item.name").alias("name"),
        F.col("item.quantity").alias("quantity"),
        F.col("item.subtotal").alias("subtotal"),
    )
