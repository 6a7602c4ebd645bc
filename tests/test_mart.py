"""Mart queries against their reference SQL, and hand-worked metric cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tests.compare import assert_same_rows
from vitrina.operators import mart as M
from vitrina.plans import mart as P
from vitrina.plans import mart_sql as Q

NAMES = sorted(n[: -len("_SQL")].lower() for n in dir(Q) if n.endswith("_SQL"))


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, base, duck, name):
    assert_same_rows(getattr(P, name)(spark, base), duck, getattr(Q, name.upper() + "_SQL"))


def _tables(spark, products, stock, sales):
    """Small made-up source tables: (id, price, cost), (id, qty), (id, orders, units, days)."""
    ts = dt.datetime(2010, 1, 1)
    as_of = M.DEFAULT_AS_OF
    product_rows = [
        (pid, f"P{pid}", f"p{pid}", None, None, None, None, None, None, None, None, None,
         Decimal(cost), Decimal(price), False, 0, 0, 0, ts, None, None, ts)
        for pid, price, cost in products
    ]
    from vitrina.sources.tables import SCHEMAS

    header, detail = [], []
    oid = 1
    for pid, orders, units, days in sales:
        for i in range(orders):
            when = as_of - dt.timedelta(days=days)
            header.append((oid, 1, when, when, None, 5, True, 1, None, when))
            qty = units // orders + (1 if i < units % orders else 0)
            detail.append((oid, oid, None, pid, qty, Decimal("1"), Decimal("0"), Decimal(qty), when))
            oid += 1
    inv = [(pid, 1, "A", 1, qty, ts) for pid, qty in stock if qty is not None]
    return {
        "product": spark.createDataFrame(product_rows, SCHEMAS["product"]),
        "product_subcategory": spark.createDataFrame([], SCHEMAS["product_subcategory"]),
        "product_category": spark.createDataFrame([], SCHEMAS["product_category"]),
        "unit_measure": spark.createDataFrame([], SCHEMAS["unit_measure"]),
        "order_header": spark.createDataFrame(header, SCHEMAS["order_header"]),
        "order_detail": spark.createDataFrame(detail, SCHEMAS["order_detail"]),
        "inventory": spark.createDataFrame(inv, SCHEMAS["inventory"]),
    }


def test_hand_worked_metrics(spark):
    # price, cost, stock, orders, units, days since last sale
    cases = {
        1: (100, 40, 120, 150, 300, 10),
        2: (200, 100, 50, 100, 149, 0),
        3: (50, 35, 1, 3, 5, 30),
        4: (80, 72, 200, 0, 0, None),
        5: (0, 0, 0, 0, 0, None),
    }
    tables = _tables(
        spark,
        [(k, str(v[0]), str(v[1])) for k, v in cases.items()],
        [(k, v[2]) for k, v in cases.items()],
        [(k, v[3], v[4], v[5]) for k, v in cases.items() if v[3]],
    )
    rows = {r["product_id"]: r for r in M.catalog_mart(tables).collect()}
    expect = {
        1: (60.0, "Stock_Medio", 2, 24.42, "Estrella", "Margen_Alto"),
        2: (50.0, "Stock_Bajo", 2, 21.3, "Alta_Demanda_Bajo_Stock", "Margen_Alto"),
        3: (30.0, "Stock_Bajo", None, None, "Normal", "Margen_Medio"),
        4: (10.0, "Stock_Medio", 0, 2.87, "Sobrestockeado", "Margen_Bajo"),
        5: (None, "Sin_Stock", 0, None, "Sin_Ventas", "Margen_Bajo"),
    }
    for pid, (margin, status, rotation, score, sales, margin_class) in expect.items():
        r = rows[pid]
        got = (
            r["margin_pct"],
            r["inventory_status"],
            r["rotation_index"],
            r["priority_score"],
            r["sales_class"],
            r["margin_class"],
        )
        assert got == (margin, status, rotation, score, sales, margin_class), pid
    first = rows[1]
    assert (first["suggested_min_discount_pct"], first["suggested_max_discount_pct"]) == (18.0, 42.0)
    assert (first["price_at_min_discount"], first["price_at_max_discount"]) == (82.0, 58.0)
    assert (first["profit_at_min_discount"], first["profit_at_max_discount"]) == (42.0, 18.0)


def test_one_row_per_product_and_mart_order(spark, base):
    mart = P.catalog_mart(spark, base)
    rows = mart.collect()
    ids = [r["product_id"] for r in rows]
    assert len(ids) == len(set(ids))
    keys = [(-r["revenue"], -r["stock"], r["product_id"]) for r in rows]
    assert keys == sorted(keys)
