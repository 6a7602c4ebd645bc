"""Stored order records: winner per id, parsed lines, reports."""

from __future__ import annotations

import json

from vitrina.operators import orders as O
from vitrina.sources.tables import SCHEMAS


def _records(spark):
    # Made-up stored orders for the test.
    doc = {
        "order_id": "ORD-1",
        "customer": {"name": "Ana", "phone": "900000001", "email": None, "address": None},
        "items": [
            {"item_id": 1, "name": "a", "price": 1.5, "quantity": 2, "color": "N/A", "size": "N/A", "subtotal": 3.0},
            {"item_id": 2, "name": "b", "price": 2.675, "quantity": 1, "color": "Red", "size": "M", "subtotal": 2.675},
        ],
        "total_items": 2,
        "total_amount": 5.675,
        "currency": "PEN",
        "status": "pending_payment",
        "created_at": "2014-06-30T10:00:00.000001",
    }
    rows = [
        ("ORD-1", "Ana", "900000001", "", "", "5.675", "2", "pending_payment", "2014-06-30T10:00:00.000001", json.dumps(doc)),
        ("ORD-1", "Old", "900000001", "", "", "1.0", "1", "pending_payment", "2014-06-30T09:00:00.000001", None),
        ("ORD-2", "Luis Vega", "900000002", "", "", "bad", "1", "cancelled", "2014-06-29T10:00:00.000001", '{"order_id": "ORD-2", "items": [{"na'),
        ("TEST-3", "Luis Vega", "900000003", "", "", "7", "1", "pending_payment", "2014-06-30T11:00:00.000001", None),
    ]
    return spark.createDataFrame(rows, SCHEMAS["order_records"])


def test_winner_and_lines(spark):
    stored = O.stored_orders(_records(spark))
    assert stored.count() == 3
    assert stored.filter("order_id = 'ORD-1'").first()["customer_name"] == "Ana"
    lines = O.order_lines(stored).orderBy("line_no").collect()
    assert [(r["line_no"], r["name"], r["status"]) for r in lines] == [(1, "a", "PENDING_PAYMENT"), (2, "b", "PENDING_PAYMENT")]
    assert {r["order_id"]: r["reason"] for r in O.unparsed_orders(stored).collect()} == {"ORD-2": "unparsable", "TEST-3": "missing"}


def test_stats_and_keys(spark):
    stored = O.stored_orders(_records(spark))
    s = O.order_stats(stored).first()
    assert (s["order_count"], s["orders_today"], s["total_sales"]) == (2, 1, 5.675)
    keys = sorted(tuple(r) for r in O.orders_by_customer(stored).collect())
    assert ("luis_vega", "ORD-2") in keys and ("luis_vega", "TEST-3") in keys


def test_handoff_message(spark):
    stored = O.stored_orders(_records(spark))
    r = O.order_handoff(stored, recipient="100").first()
    assert r["items_text"] == "• a x2 = S/ 3.00\n• b x1 = S/ 2.67"
    assert "S/ 5.67" in r["message"] or "S/ 5.68" in r["message"]
    assert r["link"].startswith("https://wa.me/100?text=Buenos%20d%C3%ADas%2C%20les%20escribe%20Ana%20")


def test_lookup_prefix_and_fallback(spark):
    stored = O.stored_orders(_records(spark))
    req = spark.createDataFrame([("1",), ("ORD-2",), ("9",)], "requested_id string")
    got = {r["requested_id"]: r for r in O.order_lookup(stored, req).collect()}
    assert (got["1"]["lookup_id"], got["1"]["source"], got["1"]["total_amount"]) == ("ORD-1", "json", 5.675)
    assert (got["ORD-2"]["source"], got["ORD-2"]["total_amount"]) == ("flat", None)
    assert got["9"]["found"] is False and got["9"]["source"] is None
