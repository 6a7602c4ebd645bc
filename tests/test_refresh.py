"""Refreshing the published catalogue."""

from __future__ import annotations

import os

from tests.compare import _norm
from vitrina.plans import catalog, refresh
from vitrina.plans.mart import mart_frame
from vitrina.session import run_folder

TABLES = ["snapshot", "manifest", "moments", "rejected", "vectors", "centroids", "serving", "id_map"]


def _serving(spark, folder):
    return {r["product_id"]: r for r in spark.read.parquet(f"{folder}/serving").collect()}


def test_refresh_reports_every_difference_and_a_second_one_reports_none(spark, base):
    store = run_folder(spark, "store")
    old = _serving(spark, refresh.publish_catalog(spark, base, store))
    changes = {r["product_id"]: r for r in refresh.refresh_catalog(spark, base, store).collect()}
    folder = refresh.published_folder(spark, store)
    new = _serving(spark, folder)
    assert set(changes) == set(old) | set(new)
    for p, r in changes.items():
        a, b = old.get(p), new.get(p)
        differing = [c for c in catalog.SERVING_COLUMNS if c != "item_id" and a and b and _norm(a[c], 12) != _norm(b[c], 12)]
        assert list(r["changed_columns"]) == differing
        assert r["change"] == ("added" if not a else "removed" if not b else "changed" if differing else "unchanged")
        assert (r["old_item_id"], r["new_item_id"]) == (a and a["item_id"], b and b["item_id"])
        assert (r["old_list_price"], r["new_list_price"]) == (a and a["list_price"], b and b["list_price"])
    assert len({r["change"] for r in changes.values()}) > 1
    assert all(os.path.isdir(f"{folder.removeprefix('file:')}/{t}") for t in TABLES)

    again = refresh.refresh_catalog(spark, base, store).collect()
    assert refresh.published_folder(spark, store) != folder and len(again) == len(new)
    assert all(r["change"] == "unchanged" and r["old_item_id"] == r["new_item_id"] for r in again)


def test_failed_refresh_changes_nothing(spark, small_base, monkeypatch):
    store = run_folder(spark, "store")
    folder = refresh.publish_catalog(spark, small_base, store)

    def fail(*_, **__):
        raise OSError("disk full")

    monkeypatch.setattr("vitrina.sources.vector_store.write_store", fail)
    try:
        refresh.refresh_catalog(spark, small_base, store)
    except OSError:
        pass
    assert refresh.published_folder(spark, store) == folder


def test_export_follows_mart_order(spark, small_base):
    import datetime as dt

    rows = refresh.export_from_mart(mart_frame(spark, small_base), dt.datetime(2014, 7, 1, 8)).orderBy("row_no").collect()
    mart = {r["product_id"]: r for r in mart_frame(spark, small_base).collect()}
    order = sorted(mart, key=lambda p: (-(mart[p]["revenue"] or 0), -mart[p]["stock"], p))
    assert [r["row_no"] for r in rows] == list(range(len(mart))) and [r["product_id"] for r in rows] == order
    assert {r["exported_at"] for r in rows} == {dt.datetime(2014, 7, 1, 8)}
