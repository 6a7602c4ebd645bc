"""Cleaning of the catalogue export: dedup, completeness, title-case, price check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrina.functions.text import strip_unicode, title_case

REQUIRED = ("product_id", "product_code", "name", "category", "subcategory", "list_price")
TITLED = ("name", "category", "subcategory")


def dedup_keep_first(rows: DataFrame, key: str = "product_id", order: str = "row_no") -> DataFrame:
    """Keep the row with the smallest ``order`` per ``key``; null keys form one group.

    Written as a grouped minimum over a struct led by ``order`` (unique), so
    the work is combined map-side and a key holding many copies, the null
    key included, never lands whole in one task.
    """
    others = [c for c in rows.columns if c not in (key, order)]
    first = rows.groupBy(key).agg(F.min(F.struct(order, *others)).alias("_first"))
    return first.select(F.col(f"_first.{order}").alias(order), key, *[f"_first.{c}" for c in others]).select(
        *rows.columns
    )


def drop_incomplete(rows: DataFrame, required=REQUIRED) -> DataFrame:
    """Drop rows with a null in any required field; blank strings stay."""
    return rows.dropna(how="any", subset=list(required))


def title_case_columns(rows: DataFrame, columns=TITLED) -> DataFrame:
    """Strip Unicode white space and title-case each letter run of ``columns``."""
    return rows.withColumns({c: title_case(strip_unicode(F.col(c))) for c in columns})


def validated_catalog(rows: DataFrame) -> DataFrame:
    """Dedup, then drop incomplete rows, then title-case, then keep positive prices.

    The order matters: an invalid first copy of a product hides any valid
    later copy.
    """
    cleaned = title_case_columns(drop_incomplete(dedup_keep_first(rows)))
    return cleaned.filter(F.col("list_price") > 0)


INT_CANDIDATES = ("product_id", "stock")
DICT_CANDIDATES = ("category", "subcategory", "color")
MONEY_CANDIDATES = ("list_price", "standard_cost", "margin_pct")

_INT_MIN, _INT_MAX = -(2**31), 2**31 - 1
_FLOAT_MAX = 3.4028234663852886e38


def narrow_types(catalog: DataFrame, narrow_money: bool = False) -> DataFrame:
    """Decide per candidate column whether it narrows; one aggregate pass.

    Integer candidates narrow to ``int`` when every value fits; text
    candidates are stored dictionary-encoded by Parquet and keep ``string``;
    money narrows to ``float`` only when asked and every value is in range.
    """
    present = set(catalog.columns)
    checks = []
    for c in INT_CANDIDATES:
        if c in present:
            bad = F.count_if(
                F.col(c).isNotNull() & ((F.col(c) < _INT_MIN) | (F.col(c) > _INT_MAX))
            )
            checks.append((c, bad, "int", catalog.schema[c].dataType))
    for c in DICT_CANDIDATES:
        if c in present:
            checks.append((c, F.lit(0), "string", catalog.schema[c].dataType))
    for c in MONEY_CANDIDATES:
        if c in present:
            if narrow_money:
                bad = F.count_if(F.col(c).isNotNull() & (F.abs(F.col(c)) > _FLOAT_MAX))
            else:
                bad = F.lit(1)
            checks.append((c, bad, "float", catalog.schema[c].dataType))
    counts = catalog.agg(*[bad.alias(name) for name, bad, _, _ in checks])
    structs = [
        F.struct(
            F.lit(name).alias("column_name"),
            (F.col(name) == 0).alias("narrowed"),
            F.when(F.col(name) == 0, F.lit(target))
            .otherwise(F.lit(current.simpleString()))
            .alias("result_type"),
        )
        for name, _, target, current in checks
    ]
    return counts.select(F.explode(F.array(*structs)).alias("d")).select("d.*")


def apply_types(catalog: DataFrame, decisions: list[tuple[str, bool, str]]) -> DataFrame:
    """Cast the columns whose narrowing was decided."""
    casts = {name: F.col(name).cast(kind) for name, ok, kind in decisions if ok}
    return catalog.withColumns(casts) if casts else catalog


def price_cost_ratio(catalog: DataFrame) -> DataFrame:
    """``list_price / standard_cost`` with a cost of 0 read as 1; not rounded."""
    cost = F.col("standard_cost")
    return catalog.withColumn(
        "price_cost_ratio",
        F.col("list_price").cast("double")
        / F.when(cost == 0, F.lit(1.0)).otherwise(cost.cast("double")),
    )


CATALOG_EXPORT_SCHEMA = T.StructType(
    [
        T.StructField("row_no", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("product_code", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("subcategory", T.StringType()),
        T.StructField("color", T.StringType()),
        T.StructField("size", T.StringType()),
        T.StructField("list_price", T.DoubleType()),
        T.StructField("standard_cost", T.DoubleType()),
        T.StructField("margin_pct", T.DoubleType()),
        T.StructField("stock", T.LongType()),
        T.StructField("units_sold", T.LongType()),
        T.StructField("order_count", T.LongType()),
        T.StructField("priority_score", T.DoubleType()),
        T.StructField("sales_class", T.StringType()),
        T.StructField("margin_class", T.StringType()),
        T.StructField("exported_at", T.TimestampNTZType()),
    ]
)
