"""Order migration and the product funnel. The order records are made up for the test."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from tests.conftest import data_root
from vitrina.operators.orders import RECORD_COLUMNS
from vitrina.plans import orders, sessions
from vitrina.session import run_folder
from vitrina.sources.tables import read_table

SCHEMA = ", ".join(f"{c} string" for c in RECORD_COLUMNS)


def _record(order_id, created="2014-05-01T10:00:00.5", total="30", items="2", copy="", **changes):
    if copy == "":
        copy = {"order_id": order_id, "items": [{"item_id": 1, "name": "Casco", "quantity": "2", "subtotal": "10.5"}, {"item_id": 2, "subtotal": 19.5}], **changes}
    return order_id, "Ana", "999", "", "", total, items, "pending", created, copy if copy is None or isinstance(copy, str) else json.dumps(copy)


def test_each_record_gets_its_status(spark):
    rows = {
        "loaded": [_record("a"), _record("b", total="30.005"), _record("c", items="0", total="-0", copy={"order_id": "c", "items": []}), _record("d", items="002")],
        "no_lines": [_record("e", copy=None), _record("f", copy='{"order_id": "f", "ite'), _record("g", copy="[1]"), _record("h", copy={"order_id": "h", "items": "2"}), _record("i", copy={"order_id": "i"})],
        "rejected": [
            _record("j", created="2014-02-30T10:00:00"), _record("k", created="2014-05-01 10:00:00"), _record("l", created="2014-05-01T10:00:00.1234567"),
            _record("m", total="1e3"), _record("n", total="30."), _record("o", items="2.0"), _record("p", items="٢"), _record("q", total="30\n"),
            _record("r", copy={"order_id": "x", "items": [1, 2]}), _record("s", items="3"), _record("t", total="30.006"), _record("u", total="12", copy=None, created=""),
            _record("v", items="9" * 60),
        ],
    }
    every = [r for some in rows.values() for r in some]
    folder = run_folder(spark, "migration")
    found = orders.run_order_migration(spark.createDataFrame([*every, *every[:3]], SCHEMA).repartition(3), folder)
    status = {r["order_id"]: r["load_status"] for r in found.collect()}
    assert status == {r[0]: name for name, some in rows.items() for r in some}
    stored, lines, aside = (spark.read.parquet(f"{folder}/{t}") for t in ("orders", "lines", "quarantine"))
    assert stored.count() + aside.count() == len(every) and stored.where("has_lines").count() == len(rows["loaded"])
    assert {tuple(r) for r in aside.collect()} == set(rows["rejected"])
    assert [tuple(r)[:5] for r in lines.where("order_id = 'a'").orderBy("line_no").collect()] == [("a", 1, 1, "Casco", None), ("a", 2, 2, None, None)]
    assert lines.where("order_id = 'a'").agg(F.sum("subtotal")).first()[0] == 30.0
    assert stored.where("order_id = 'a'").first()["created_at"] == dt.datetime(2014, 5, 1, 10, 0, 0, 500_000)


def test_records_that_share_an_id_are_numbered(spark):
    same = [_record("a", created="2014-05-02T00:00:00"), _record("a", copy=None), _record("a"), _record("a", total="31"), _record("a")]
    found = orders.run_order_migration(spark.createDataFrame(same, SCHEMA), run_folder(spark, "migration")).orderBy("record_no").collect()
    assert [(r["record_no"], r["new_id"], r["total_amount"]) for r in found] == [(1, "a", "30"), (2, "a-2", "31"), (3, "a-3", "30"), (4, "a-4", "30")]
    assert found[2]["order_json"] is None and found[3]["created_at"] == "2014-05-02T00:00:00"


def test_whole_table_is_migrated(spark, base):
    for folder in (base, os.path.join(data_root(), "odd")):
        rows = orders.order_migration(spark, folder).collect()
        assert len(rows) == read_table(spark, folder, "order_records").distinct().count() == len({r["new_id"] for r in rows})
        assert {r["status"] for r in rows} >= {"loaded", "no_lines"}


def test_funnel_laws(spark, base):
    rows = sessions.product_funnel(spark, base).collect()
    assert sum(r["shown"] for r in rows) > 0 and sum(r["orders"] for r in rows) > 0
    for r in rows:
        assert r["shown"] or not (r["added"] or r["refused"])
        assert r["added"] or not r["orders"]
    total = sessions.confirm_orders(spark, base).agg(F.sum("total_amount")).first()[0]
    assert abs(sum(r["revenue"] for r in rows) - float(total)) < 0.01
    actions = sessions.decode_actions(spark, base).where("kind = 'search_products'")
    hits = sessions.session_hits(spark, base, actions)
    shown = actions.join(hits, sessions.SS.request_key("query_id", "top_k") == F.col("req")).groupBy("item_id").count().collect()
    assert {r["item_id"]: r["shown"] for r in rows if r["shown"]} == {r[0]: r[1] for r in shown}
