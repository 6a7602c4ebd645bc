"""The worked session script: carts, confirmations by message and explicit, reset."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from vitrina.operators import sessions as SS

SCRIPT = [
    ("search_products", {"query": "x", "query_id": 1}),
    ("add_to_cart", {"product_id": 7, "quantity": 2}),
    ("add_to_cart", {"product_id": 1, "quantity": 1}),
    ("add_to_cart", {"product_id": 3, "quantity": 1}),
    ("add_to_cart", {"product_id": 7, "quantity": 5}),
    ("add_to_cart", {"product_id": 42, "quantity": 1}),
    ("confirm_order", {}),
    # A made-up contact for the test.
    ("collect_customer_data", {"raw_input": "ana torres, 900000001"}),
    ("message", {"text": "no confirmo"}),
    ("message", {"text": "ok"}),
    ("confirm_order", {}),
    ("reset", {}),
    ("confirm_order", {}),
]


def _replay(spark):
    start = dt.datetime(2014, 6, 1, 10, 0, 0, tzinfo=dt.timezone.utc)
    rows = [
        (5, seq, start + dt.timedelta(minutes=seq), name, json.dumps(args))
        for seq, (name, args) in enumerate(SCRIPT, start=1)
    ]
    actions = spark.createDataFrame(rows, "session_id long, seq long, ts timestamp, action string, arguments string")
    decoded = SS.with_epochs(SS.decode_actions(actions))
    search = spark.createDataFrame([(1, 5)], "query_id long, k int")
    req = search.select(SS.request_key("query_id", "k")).first()[0]
    hits = spark.createDataFrame(
        [
            (req, 1, 7, "siete", 10.0, 3, "N/A", "N/A"),
            (req, 2, 1, "uno", 20.0, 0, "N/A", "N/A"),
            (req, 3, 9, "nueve", 2.5, 5, "N/A", "N/A"),
        ],
        "req long, rank int, item_id long, name string, price double, stock long, color string, size string",
    )
    return SS.replay(decoded, hits)


def test_session_script(spark):
    out = _replay(spark)
    cart = {r["seq"]: (r["outcome"], r["cart_total"]) for r in out["cart"].collect()}
    assert cart == {
        2: ("success", 20.0),
        3: ("insufficient_stock", 20.0),
        4: ("success", 22.5),
        5: ("updated", 72.5),
        6: ("error", 72.5),
    }
    resolved = {r["seq"]: r["matched_by"] for r in out["resolved"].collect()}
    assert resolved[3] == "id" and resolved[4] == "rank" and resolved[6] is None
    confirms = {r["seq"]: r["confirm_status"] for r in out["confirmations"].collect()}
    assert confirms == {7: "no_customer", 9: "success", 11: "success", 13: "empty_cart"}
    orders = sorted(out["orders"].collect(), key=lambda r: r["seq"])
    assert [o["seq"] for o in orders] == [9, 11]
    for o in orders:
        assert o["total_items"] == 2 and o["total_amount"] == 72.5
        assert [(i["item_id"], i["quantity"]) for i in o["items"]] == [(7, 7), (9, 1)]
        assert o["order_id"].startswith("ORD-20140601") and o["order_id"].endswith(f"-5-{o['seq']}")
    ctx = {r["seq"]: r["awaiting"] for r in out["context"].collect()}
    assert ctx[9] is True and ctx[10] is False and ctx[13] is False
    summary = out["summary"].collect()
    by_epoch = {r["epoch"]: r for r in summary}
    assert by_epoch[0]["line_count"] == 2 and by_epoch[0]["last_order_id"] == orders[1]["order_id"]
    assert by_epoch[1]["line_count"] == 0 and by_epoch[1]["cart_total"] == 0.0


def test_decode_defaults_and_errors(spark):
    rows = [
        (1, 1, dt.datetime(2014, 6, 1), "add_to_cart", '{"product_id": "7"}'),
        (1, 2, dt.datetime(2014, 6, 1), "add_to_cart", '{"product_id": 7}'),
        (1, 3, dt.datetime(2014, 6, 1), "view_cart", "{}"),
        (1, 4, dt.datetime(2014, 6, 1), "search_products", '{"query": "a'),
        (1, 4, dt.datetime(2014, 6, 1), "search_products", '{"query": "a'),
    ]
    df = spark.createDataFrame(rows, "session_id long, seq long, ts timestamp, action string, arguments string")
    got = {r["seq"]: r for r in SS.decode_actions(df).collect()}
    assert len(got) == 4
    assert (got[1]["kind"], got[1]["product_ref"], got[1]["error"]) == ("add_to_cart", None, "bad_arguments")
    assert (got[2]["product_ref"], got[2]["quantity"], got[2]["error"]) == (7, 1, None)
    assert (got[3]["kind"], got[3]["error"]) == ("error", "unknown_action")
    assert (got[4]["kind"], got[4]["error"]) == ("error", "bad_arguments")


def test_flattened_orders_round_trip(spark):
    orders = _replay(spark)["orders"]
    flat = SS.flatten_orders(orders).collect()
    for r in flat:
        doc = json.loads(r["order_json"])
        assert doc["total_amount"] == 72.5 and doc["customer"]["email"] is None
        assert r["customer_email"] == "" and r["total_amount"] == "72.5"
        assert r["created_at"].startswith("2014-06-01T10:")


def test_flagged_outcomes_and_failed_confirmations(spark):
    from vitrina.plans.sessions import failed, flagged_outcomes

    out = _replay(spark)
    flags = {r["seq"]: r["exceeds_stock"] for r in flagged_outcomes(out["cart"]).collect()}
    # Item 7 has stock 3: admitted with 2, then raised to 7 without a check.
    assert flags == {2: False, 3: None, 4: False, 5: True, 6: None}
    reasons = {r["seq"]: r["reason"] for r in failed(out["confirmations"]).collect()}
    assert reasons == {7: "no_customer", 13: "empty_cart"}
