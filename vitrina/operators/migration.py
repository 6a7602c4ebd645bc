"""Migration of loosely typed order records to typed orders and lines.

Records were stored as text beside a JSON copy of the whole order, and orders made in
the same second overwrote each other's id. Every record gets an id of its own and a
status: ``loaded`` with its lines, ``no_lines`` without a usable copy, or ``rejected``
when it is malformed or its copy contradicts it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrina.operators.common import ordered_positions
from vitrina.operators.orders import ITEM_TYPE, RECORD_COLUMNS

# A subtotal sum may be off the order's total by so much.
TOLERANCE = "0.005"
_TIME = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"
_NUMBER, _DIGITS = r"\A-?[0-9]+(\.[0-9]+)?\z", r"\A[0-9]+\z"


def numbered_records(records: DataFrame) -> DataFrame:
    """Distinct records with ``record_no``, from 1 within an order id by time and then by content.

    Records are numbered in one total order over all ids, so an id with very many
    records doesn't fall to one task.
    """
    rest = [c for c in RECORD_COLUMNS if c not in ("order_id", "created_at", "order_json")]
    order = ["order_id", "created_at", F.asc_nulls_last("order_json"), *rest]
    placed = ordered_positions(records.select(*RECORD_COLUMNS).distinct(), order, "place", dtype="long")
    first = placed.groupBy(F.col("order_id").alias("shared_id")).agg(F.min("place").alias("first_place"))
    return placed.join(first, F.col("order_id").eqNullSafe(F.col("shared_id"))).select(*RECORD_COLUMNS, (F.col("place") - F.col("first_place") + 1).cast("int").alias("record_no"))


def _exact(column: str) -> Column:
    return F.expr(f"try_cast({column} AS DECIMAL(38,10))")


def checked_records(records: DataFrame) -> DataFrame:
    """``numbered_records`` with ``new_id, load_status, line_count``, typed values and the copy's ``lines``.

    The copy is read value by value, so numbers written as text still count; a value of
    another kind is null.
    """
    copy = records.withColumn("copy", F.expr("try_parse_json(order_json)")).withColumns({
        "copied_id": F.expr("try_variant_get(copy, '$.order_id', 'string')"),
        "copied_items": F.expr("try_variant_get(copy, '$.items', 'array<variant>')"),
    })
    subtotals = F.expr("transform(copied_items, i -> coalesce(try_variant_get(i, '$.subtotal', 'decimal(38,10)'), 0))")
    total = F.aggregate(subtotals, F.lit(0).cast("decimal(38,10)"), lambda s, x: (s + x).cast("decimal(38,10)"))
    well_formed = F.col("typed_created_at").isNotNull() & F.col("typed_total").isNotNull() & F.col("total_items").rlike(_DIGITS)
    agrees = (
        (F.col("copied_id") == F.col("order_id"))
        & (_exact("total_items") == F.col("line_count"))
        & (F.abs(total - _exact("total_amount")) <= F.lit(TOLERANCE).cast("decimal(38,10)"))
    )
    fields = ", ".join(f"'{f.name}', try_variant_get(i, '$.{f.name}', '{f.dataType.simpleString()}')" for f in ITEM_TYPE.fields)
    return (
        copy.withColumns({
            "typed_created_at": F.when(F.col("created_at").rlike(_TIME), F.expr("try_cast(created_at AS TIMESTAMP_NTZ)")),
            "typed_total": F.when(F.col("total_amount").rlike(_NUMBER), F.expr("try_cast(total_amount AS DOUBLE)")),
            "line_count": F.when(F.col("copied_items").isNotNull(), F.size("copied_items")),
            "lines": F.expr(f"transform(copied_items, i -> named_struct({fields}))"),
            "new_id": F.when(F.col("record_no") == 1, F.col("order_id")).otherwise(F.concat_ws("-", "order_id", "record_no")),
        })
        .withColumn(
            "load_status",
            F.when(~F.coalesce(well_formed, F.lit(False)), "rejected")
            .when(F.col("line_count").isNull(), "no_lines")
            .when(~F.coalesce(agrees, F.lit(False)), "rejected")
            .otherwise("loaded"),
        )
        .drop("copy", "copied_id", "copied_items")
    )


def typed_orders(checked: DataFrame) -> DataFrame:
    """The accepted records as typed orders under their new ids."""
    return checked.where("load_status <> 'rejected'").select(
        F.col("new_id").alias("order_id"), F.col("order_id").alias("former_id"),
        "customer_name", "customer_phone", "customer_email", "customer_address",
        F.col("typed_total").alias("total_amount"), F.expr("try_cast(total_items AS BIGINT)").alias("total_items"),
        "status", F.col("typed_created_at").alias("created_at"), (F.col("load_status") == "loaded").alias("has_lines"),
    )


def typed_lines(checked: DataFrame) -> DataFrame:
    """The lines of loaded orders, numbered from 1."""
    lines = checked.where("load_status = 'loaded'").select(F.col("new_id").alias("order_id"), F.posexplode("lines").alias("place", "line"))
    return lines.select("order_id", (F.col("place") + 1).alias("line_no"), "line.*")


def quarantined(checked: DataFrame) -> DataFrame:
    """The rejected records, unchanged."""
    return checked.where("load_status = 'rejected'").select(*RECORD_COLUMNS)
