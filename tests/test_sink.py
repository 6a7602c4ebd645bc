"""The order sink keeps exactly one row per order and loses none."""

from __future__ import annotations

import datetime as dt

import pytest

from vitrina.plans.sessions import write_orders
from vitrina.session import run_folder

DAY = dt.datetime(2014, 6, 1, 10)


def _orders(spark, *rows, more=""):
    # Made-up orders for the test.
    return spark.createDataFrame([(i, DAY, *rest) for i, *rest in rows], f"order_id string, created_at timestamp, total_amount double{more}")


def _stored(spark, path):
    return {r["order_id"]: r["total_amount"] for r in spark.read.option("mergeSchema", True).parquet(path).collect()}


def test_new_column_rerun_and_rewrite(spark):
    path = run_folder(spark, "sink")
    write_orders(_orders(spark, ("A", 1.0), ("B", 2.0)), path)
    write_orders(_orders(spark, ("C", 3.0, "x"), more=", note string"), path)
    assert _stored(spark, path) == {"A": 1.0, "B": 2.0, "C": 3.0}
    write_orders(_orders(spark, ("B", 5.0)), path)
    write_orders(_orders(spark, ("B", 5.0)), path)
    rows = spark.read.parquet(path)
    assert rows.count() == 3 and _stored(spark, path) == {"A": 1.0, "B": 5.0, "C": 3.0}


def test_staged_orders_of_a_broken_run_return(spark):
    path = run_folder(spark, "sink")
    write_orders(_orders(spark, ("A", 1.0)), path)
    lost = _orders(spark, ("B", 2.0)).selectExpr("*", "to_date(created_at) as order_date")
    lost.write.parquet(f"{path}-staging-0")
    write_orders(_orders(spark, ("C", 3.0)), path)
    assert _stored(spark, path) == {"A": 1.0, "B": 2.0, "C": 3.0}


def test_unreadable_table_is_an_error(spark, tmp_path):
    (tmp_path / "orders").mkdir()
    (tmp_path / "orders" / "part-0.parquet").write_text("not a table")
    with pytest.raises(Exception):
        write_orders(_orders(spark, ("A", 1.0)), str(tmp_path / "orders"))
