"""Sales analysis against reference SQL, brute force and the promised quality of forecasts."""

from __future__ import annotations

import datetime as dt
import re
from collections import defaultdict
from decimal import Decimal
from itertools import combinations

import pytest

from tests.compare import assert_same_rows
from vitrina.operators import sales as S
from vitrina.plans import sales, sales_sql


@pytest.mark.parametrize("name", ["bought_together", "monthly_sales", "customer_offers", "stock_allocation"])
def test_matches_reference_sql(spark, base, duck, name):
    assert_same_rows(getattr(sales, name)(spark, base), duck, getattr(sales_sql, f"{name.upper()}_SQL"))


def test_large_orders_are_dealt_out_and_ties_go_to_the_lower_id(spark):
    orders = {1: range(40), 2: [3, 5], 3: [5, 3, 3], 4: [7], 5: [100, 101], 6: range(20, 60)}
    rows = [(o, p) for o, items in orders.items() for p in items]
    found = S.bought_together(spark.createDataFrame(rows, "order_id long, product_id long"), 5, order_block=7).collect()
    having = defaultdict(set)
    for o, p in rows:
        having[p].add(o)
    want = set()
    rated = defaultdict(list)
    for a, b in combinations(having, 2):
        if both := len(having[a] & having[b]):
            rated[a].append((-both / len(having[a] | having[b]), b, both))
            rated[b].append((-both / len(having[a] | having[b]), a, both))
    for p, companions in rated.items():
        want |= {(p, rank, c, n, -s) for rank, (s, c, n) in enumerate(sorted(companions)[:5], 1)}
    assert {tuple(r) for r in found} == want


def test_tasks_grow_with_the_pairs_formed(spark, monkeypatch):
    monkeypatch.setattr(S, "TASK_PAIRS", 100)
    lines = spark.range(900).selectExpr("id div 30 as order_id", "(id * 7) % 211 as product_id")  # 30 orders of 30 products
    plan = S.companions(lines, 5)._jdf.queryExecution().optimizedPlan().toString()
    tasks = 1 + 30 * (30 * 29 // 2) // 100
    assert len(re.findall(rf"RepartitionByExpression \[order_id.*\], {tasks}\b", plan)) == 2
    assert plan.count("Join Inner") == 3  # both sides look up their products' orders, then meet: none on pairs


def test_pairs_are_shuffled_once_and_frequent_products_dealt_out(spark, monkeypatch):
    lines = spark.range(900).selectExpr("id div 9 as order_id", "if(id % 9 = 0, 0, (id * 7) % 101) as product_id")  # product 0 is in every order
    whole = {tuple(r) for r in S.companions(lines, 5).collect()}
    monkeypatch.setattr(S, "RANKED_ORDERS", 10)
    dealt = S.companions(lines, 5)
    assert {tuple(r) for r in dealt.collect()} == whole
    plan = dealt._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"Exchange hashpartitioning\(product_id#\d+L, companion_id#", plan)  # not by pair, and then again by product


def test_offers_shuffle_purchases_and_not_candidates(spark):
    frame = lambda rows, names: spark.createDataFrame(rows, ", ".join(f"{n} long" for n in names.split()))
    bought = frame([(1, 10), (1, 11), (2, 10), (3, 99)], "customer_id product_id")
    going_with = frame([(10, 11, 1, 2), (10, 12, 1, 3), (10, 13, 1, 3), (11, 12, 2, 3), (11, 14, 1, 1)], "product_id companion_id together either")
    offers = S.customer_offers(bought, frame([(11,), (12,), (13,)], "product_id"), going_with)
    found = {tuple(r) for r in offers.collect()}
    assert found == {(1, 1, 12, Decimal("0.999999")), (1, 2, 13, Decimal("0.333333")), (2, 1, 11, Decimal("0.500000")), (2, 2, 12, Decimal("0.333333")), (2, 3, 13, Decimal("0.333333"))}
    planned = offers._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1]
    assert planned.count("Exchange hashpartitioning(customer_id") == 1


def test_stock_goes_to_the_earliest_lines(spark):
    day = lambda d: dt.datetime(2014, 5, d)
    lines = [(1, 10, 7, 4, day(2)), (2, 11, 7, 4, day(1)), (3, 12, 7, 4, day(3)), (4, 12, 8, 0, day(3)), (5, 13, 8, -2, day(3)), (6, 14, 9, 1, day(1)), (7, 14, 8, 3, day(9))]
    lines = spark.createDataFrame(lines, "detail_id long, order_id long, product_id long, quantity int, order_date timestamp_ntz")
    stock = spark.createDataFrame([(7, 6), (8, 3), (9, -5)], "product_id long, stock_total long")
    found = {r["detail_id"]: tuple(r)[4:] for r in S.stock_allocation(lines, stock).collect()}
    assert found == {1: (2, 2, False), 2: (4, 0, True), 3: (0, 4, False), 4: (0, 0, False), 5: (0, 0, True), 6: (0, 1, False), 7: (3, 0, False)}


def _lines(rows):
    return [(i, p, q, Decimal(t), dt.datetime(y, m, 5)) for i, p, q, t, y, m in rows]


def test_months_without_sales_and_growth(spark):
    lines = _lines([(1, 1, 2, "10", 2012, 1), (1, 2, 1, "5", 2012, 1), (2, 1, 1, "15", 2013, 1), (3, 99, 1, "4", 2013, 3)])
    lines = spark.createDataFrame(lines, "order_id long, product_id long, quantity int, line_total decimal(28,6), order_date timestamp_ntz")
    categories = spark.createDataFrame([(1, "Bikes"), (2, None)], "product_id long, category string")
    found = {(r["month"], r["category"]): r for r in S.monthly_sales(lines, categories).collect()}
    assert len(found) == 15 * 3
    row = lambda y, m, c: tuple(found[dt.date(y, m, 1), c])[3:]
    assert row(2012, 1, "Total") == (1, 3, 15, None)
    assert row(2013, 1, "Bikes") == (1, 1, 15, 50.0)
    assert row(2013, 1, "Sin_Categoria") == (0, 0, 0, -100.0)
    assert row(2012, 7, "Bikes") == (0, 0, 0, None)
    assert row(2013, 3, "Sin_Categoria") == (1, 1, 4, None)
    assert S.monthly_sales(lines.limit(0), categories).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_backtest_is_near_or_better_than_the_yearly_mean(spark, base, scale):
    base = base.replace("sf0.01", scale)
    rows = sales.demand_forecast(spark, base).collect()
    months = sorted({r["month"] for r in rows})
    assert months == [dt.date(2014, m, 1) for m in range(4, 10)] and len(rows) == 6 * len({r["product_id"] for r in rows})
    assert all(r["forecast"] >= 0 and (r["units"] is None) != r["backtest"] for r in rows)
    lines = sales.mart.sales_lines_since(spark, base, sales.ALL_TIME)
    year = lines.where("order_date >= '2013-04-01' and order_date < '2014-04-01'").groupBy("product_id").sum("quantity").collect()
    mean = {r[0]: r[1] / 12 for r in year}
    tested = [r for r in rows if r["backtest"]]
    error = sum((r["units"] - r["forecast"]) ** 2 for r in tested)
    plain = sum((r["units"] - mean.get(r["product_id"], 0)) ** 2 for r in tested)
    print(scale, error / plain)
    assert error <= 1.1 * plain


def test_backtest_knows_no_later_month(spark):
    products = spark.createDataFrame([(1,), (2,), (3,)], "product_id long")
    past = [(p, 3 * p + m % 4, dt.datetime(y, m, 9)) for p in (1, 2) for y in (2012, 2013) for m in range(1, 13)]
    kind = "product_id long, quantity int, order_date timestamp_ntz"
    forecast = lambda rows: {tuple(r)[:2]: r["forecast"] for r in S.demand_forecast(products, spark.createDataFrame(rows, kind), dt.date(2014, 4, 1)).collect() if r["backtest"]}
    assert forecast(past) == forecast([*past, (1, 900, dt.datetime(2014, 2, 2)), (3, 50, dt.datetime(2014, 1, 1))])
