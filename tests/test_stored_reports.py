"""Reports on what is stored, and searches, against plain recomputation."""

from __future__ import annotations

import os

import numpy as np
import pytest

from tests.compare import assert_same_rows, duck_views
from tests.conftest import data_root
from vitrina.plans import catalog, orders, sales, sales_sql, search


@pytest.mark.parametrize("name", ["bought_together", "monthly_sales", "customer_offers", "stock_allocation"])
def test_sales_analysis_of_repeated_and_missing_rows(spark, name):
    odd = os.path.join(data_root(), "odd")
    assert_same_rows(getattr(sales, name)(spark, odd), duck_views(odd), getattr(sales_sql, f"{name.upper()}_SQL"))


def test_store_audit(spark, base, duck):
    found = catalog.store_audit(spark, base).first()
    n = catalog.cleaned_catalog(spark, base).count()
    stored = duck.execute("SELECT count(DISTINCT order_id) FROM order_records").fetchall()[0][0]
    assert tuple(found) == (n, 0, n - 1, n, False, list(range(10)), stored)


def test_latest_order_is_the_last_one_with_all_its_lines(spark, base):
    rows = orders.latest_order(spark, base).collect()
    stored = max(orders.stored(spark, base).collect(), key=lambda r: (r["created_at"], r["order_id"]))
    assert {r["order_id"] for r in rows} == {stored["order_id"]} and rows[0]["total_amount"] == stored["total_amount"]
    lines = orders.order_lines(spark, base).where(f"order_id = '{stored['order_id']}'").collect()
    want = sorted((r["line_no"], r["name"], r["quantity"], r["subtotal"]) for r in lines) or [(None, None, None, None)]
    assert sorted(tuple(r)[5:] for r in rows) == want


def test_approximate_velocity_edges_lie_near_the_exact_ranks(spark, base):
    rows = catalog.sales_velocity_approx(spark, base).collect()
    units = np.sort([r["units_sold"] for r in rows if r["units_sold"] is not None])
    for bucket in range(4):  # the edge lies between the highest value up to it and the lowest above
        below = [r["units_sold"] for r in rows if r["bucket"] is not None and r["bucket"] <= bucket]
        share = (bucket + 1) / 5 * (len(units) - 1)
        low, high = np.searchsorted(units, max(below), "left"), np.searchsorted(units, max(below), "right")
        assert low - 0.01 * len(units) - 1 <= share <= high + 0.01 * len(units) + 1


def test_squared_distances_rank_items_of_the_nearest_cell(spark, base):
    index = search.ivf_index(spark, base)
    items = {r["item_id"]: (r["cell_id"], np.array(r["vector"], float)) for r in index.vectors.collect()}
    queries = {r["query_id"]: np.array(r["vector"], float) for r in search.query_vectors(spark, base).where("vector is not null").collect()}
    found: dict[int, list] = {}
    for r in search.ivf_topk_l2(spark, base).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["item_id"], r["score"]))
    assert found
    for query_id, hits in list(found.items())[:60]:
        q = queries[query_id]
        cell = int(((index.centroids.astype(float) - q) ** 2).sum(1).argmin())
        want = sorted((round(((v - q) ** 2).sum(), 6), i) for i, (c, v) in items.items() if c == cell)
        assert np.allclose([s for _, s in hits], [s for s, _ in want[: len(hits)]], atol=2e-6)


def test_hits_are_hydrated_and_formatted(spark, base):
    hits: dict[int, list] = {}
    serving = {r["item_id"]: r for r in catalog.product_serving_table(spark, base).collect()}
    for r in search.search_hydrate(spark, base).orderBy("query_id", "rank").collect():
        hits.setdefault(r["query_id"], []).append(r)
        record = serving[r["item_id"]]
        assert (r["name"], r["price"], r["stock"], r["color"]) == (record["name"], record["list_price"], record["stock"], record["color"] or "N/A")
    answers = search.search_results(spark, base).collect()
    assert len(answers) == len({r["query_id"] for r in answers}) >= len(hits) > 0
    for r in answers:
        own = hits.get(r["query_id"], [])
        assert (r["status"], r["hit_count"]) == ("success" if own else "no_results", len(own))
        assert [(p["rank"], p["item_id"]) for p in r["products"]] == [(i, h["item_id"]) for i, h in enumerate(own, 1)]
        assert all(p["stock_text"] == f"{h['stock']} unidades" for p, h in zip(r["products"], own))
