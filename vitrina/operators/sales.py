"""Sales analysis over order lines: products bought together, monthly sales, demand forecasts."""

from __future__ import annotations

import datetime as dt
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrina.operators.common import ordered_positions, running_aggregates
from vitrina.session import date_lit, written

# Products of one order that a task pairs with the order's others.
ORDER_BLOCK = 1024
# Pairs of products that a task forms, on average, before it hands on their counts.
TASK_PAIRS = 2_000_000
# Orders of one product whose pairs a task ranks.
RANKED_ORDERS = 200_000
NO_CATEGORY, ALL_CATEGORIES = "Sin_Categoria", "Total"


def bought_together(lines: DataFrame, k: int = 5, order_block: int = ORDER_BLOCK) -> DataFrame:
    """The ``k`` products that most typically share an order with each product."""
    return companions(lines, k, order_block).drop("either")


def companions(lines: DataFrame, k: int, order_block: int = ORDER_BLOCK) -> DataFrame:
    """``product_id, rank, companion_id, together, either, similarity`` for the ``k`` closest companions.

    Similarity is the share of orders with both among the orders with either. Pairs are
    formed within orders. An order with more than ``order_block`` products is dealt out in
    blocks, each of which meets all of the order's products in a task of its own. There are as
    many tasks as the number of pairs calls for, since few products make many pairs. Products
    bring along in how many orders they are, so that the pairs need no further join.

    Pairs are shuffled once, to the task that ranks their product, so only the ``k`` best leave it.
    The companions of a product in very many orders are dealt out to several such tasks.
    """
    items = written(lines.select("order_id", "product_id").distinct(), "ordered-products")
    sizes = items.groupBy("order_id").agg(F.count(F.lit(1)).alias("products"))
    formed = sizes.agg(F.sum(F.col("products") * (F.col("products") - 1) / 2)).first()[0] or 0
    tasks = 1 + int(formed // TASK_PAIRS)
    blocks = sizes.select("order_id", F.ceil(F.col("products") / order_block).cast("int").alias("blocks")).where(F.col("blocks") > 1)
    orders = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    sized = items.join(orders, "product_id").join(blocks, "order_id", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    own = sized.select("order_id", F.pmod(F.xxhash64("product_id"), "blocks").alias("block"), "product_id", "orders")
    every = sized.select(
        "order_id", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - F.lit(1).cast("long"))).alias("block"),
        F.col("product_id").alias("companion_id"), F.col("orders").alias("companion_orders"),
    )
    share = F.pmod(F.xxhash64("companion_id"), 1 + F.floor(F.col("orders") / RANKED_ORDERS)).alias("share")
    rated = (
        own.repartition(tasks, "order_id", "block").join(every.repartition(tasks, "order_id", "block"), ["order_id", "block"])
        .where(F.col("product_id") != F.col("companion_id"))
        .select("product_id", share, "companion_id", (F.col("orders") + F.col("companion_orders")).alias("orders"))
        .repartition(tasks, "product_id", "share")
        .groupBy("product_id", "share", "companion_id")
        .agg(F.count(F.lit(1)).alias("together"), F.max("orders").alias("orders"))
        .withColumn("either", F.col("orders") - F.col("together"))
        .withColumn("similarity", F.col("together") / F.col("either"))
    )
    best = lambda *keys: F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("similarity"), "companion_id"))
    near = rated.withColumn("rank", best("product_id", "share")).where(F.col("rank") <= k)
    return near.withColumn("rank", best("product_id")).where(F.col("rank") <= k).select(
        "product_id", "rank", "companion_id", "together", "either", "similarity"
    )


def customer_offers(bought: DataFrame, offered: DataFrame, going_with: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` products that go best with all that each customer bought, without those.

    ``bought`` has a row per ``customer_id`` and ``product_id``; ``offered`` the ``product_id`` that may be
    offered; ``going_with`` the companions of products. A candidate scores the sum of its similarities
    to the customer's products, each cut to six decimals so that sums are exact.

    Each purchase takes the list of its companions to the task of its customer, where all else is
    done, so candidates are never shuffled one by one.
    """
    allowed = going_with.join(offered.select(F.col("product_id").alias("companion_id")), "companion_id", "left_semi")
    millionths = F.expr("cast((1000000 * together) div either as int)").alias("share")
    lists = allowed.select("product_id", F.struct("companion_id", millionths).alias("c")).groupBy("product_id").agg(F.collect_list("c").alias("c"))
    compact = lists.select("product_id", F.col("c.companion_id").alias("companions"), F.col("c.share").alias("shares"))
    met = bought.join(compact, "product_id", "left").repartition("customer_id")
    # A product that the customer has is listed without a share.
    has = F.array(F.struct(F.col("product_id").alias("product_id"), F.lit(None).cast("int").alias("share")))
    goes = F.zip_with("companions", "shares", lambda c, share: F.struct(c.alias("product_id"), share.alias("share")))
    candidates = met.select("customer_id", F.inline(F.when(F.col("companions").isNull(), has).otherwise(F.concat(has, goes))))
    scored = candidates.groupBy("customer_id", "product_id").agg(F.sum("share").alias("share"), F.bool_or(F.col("share").isNull()).alias("has"))
    fresh = scored.where(F.col("share").isNotNull() & (~F.col("has") | F.col("customer_id").isNull()))
    best = Window.partitionBy("customer_id").orderBy(F.desc("share"), "product_id")
    return fresh.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n).select(
        "customer_id", "rank", "product_id", F.expr("cast(cast(share as decimal(32,0)) * 0.000001BD as decimal(38,6))").alias("score")
    )


def stock_allocation(lines: DataFrame, stock: DataFrame) -> DataFrame:
    """Allot stock to open order lines, first come first served.

    ``lines`` carry ``detail_id, order_id, product_id, quantity, order_date``, and ``stock`` one
    ``stock_total`` per product. Lines are numbered in one total order, and what earlier lines
    of a product asked for is summed in blocks, so a product on very many lines spreads over tasks.
    """
    placed = ordered_positions(lines, ["order_date", "order_id", "detail_id"], "place", dtype="long")
    wanted = F.greatest(F.col("quantity"), F.lit(0)).cast("long")
    asked = running_aggregates(placed.withColumn("wanted", wanted), ["product_id"], "place", {"earlier": ("sum", F.col("wanted"), "before")})
    left = F.greatest(F.coalesce("stock_total", F.lit(0)), F.lit(0)) - F.coalesce("earlier", F.lit(0))
    served = written(
        asked.join(stock.select("product_id", "stock_total"), "product_id", "left")
        .withColumn("allotted", F.greatest(F.least(F.col("wanted"), left), F.lit(0)).cast("long"))
        .select("detail_id", "order_id", "product_id", "quantity", "allotted", (F.col("wanted") - F.col("allotted")).alias("missing")),
        "allotted-lines",
    )
    orders = served.groupBy("order_id").agg((F.max("missing") == 0).alias("order_complete"))
    return served.join(orders, "order_id").select("detail_id", "order_id", "product_id", "quantity", "allotted", "missing", "order_complete")


def _month(column: str) -> Column:
    return F.trunc(F.col(column).cast("date"), "month")


def monthly_sales(lines: DataFrame, categories: DataFrame) -> DataFrame:
    """Orders, units and revenue per month and category and in total, without gaps.

    ``lines`` carry ``order_id, product_id, quantity, line_total, order_date``, and
    ``categories`` one ``category`` per ``product_id``. Every category has a row for each
    month from the first to the last with a line. ``growth_pct`` compares revenue with that of
    twelve months before; it is null where there is no such month or it sold nothing.
    """
    sold = lines.join(categories.select("product_id", "category"), "product_id", "left").select(
        _month("order_date").alias("month"), F.coalesce("category", F.lit(NO_CATEGORY)).alias("category"), "order_id", "quantity", "line_total"
    )
    sums = written(
        sold.groupingSets([["month", "category"], ["month"]], "month", "category").agg(
            (F.grouping("category") == 1).alias("is_total"),
            F.count_distinct("order_id").alias("order_count"),
            F.sum("quantity").cast("long").alias("units"),
            F.sum("line_total").cast("decimal(38,6)").alias("revenue"),
        ).withColumn("category", F.when(F.col("is_total"), ALL_CATEGORIES).otherwise(F.col("category"))),
        "monthly-sums",
    )
    first, last = sums.agg(F.min("month"), F.max("month")).first()
    if first is None:
        return sums.select("month", "is_total", "category", "order_count", "units", "revenue", F.lit(None).cast("double").alias("growth_pct"))
    months = F.explode(F.sequence(date_lit(first), date_lit(last), F.expr("interval 1 month"))).alias("month")
    calendar = sums.select("is_total", "category").distinct().select("is_total", "category", months)
    filled = calendar.join(sums, ["month", "is_total", "category"], "left")
    revenue = F.coalesce("revenue", F.lit(0).cast("decimal(38,6)"))
    earlier = F.lag("revenue", 12).over(Window.partitionBy("is_total", "category").orderBy("month"))
    return (
        filled.select(
            "month", "is_total", "category", F.coalesce("order_count", F.lit(0).cast("long")).alias("order_count"),
            F.coalesce("units", F.lit(0).cast("long")).alias("units"), revenue.alias("revenue"),
        )
        .withColumn("earlier", earlier)
        .withColumn("growth_pct", F.when(F.col("earlier") != 0, F.lit(100.0) * (F.col("revenue") - F.col("earlier")).cast("double") / F.col("earlier").cast("double")))
        .drop("earlier")
    )


# Months that a forecast looks at, and months forecast at once.
YEAR, AHEAD = 12, 3
# Starting points in the past, one month apart, from which the forecast's weights are learnt.
ORIGINS = 9
_SIGNALS = ["year", "quarter", "last_year"]


def _signals(origin: int | Column, ahead: int | Column) -> Column:
    """What is known of a product before month ``origin`` (counted back), for the month ``ahead`` of it.

    Units of the year and of the quarter before, and of the same month a year earlier,
    from the array ``demand`` whose first entry is the latest month.
    """
    demand = F.col("demand")
    total = lambda n: F.aggregate(F.slice(demand, origin + 1, n), F.lit(0).cast("long"), lambda s, x: s + x)
    return F.struct(total(YEAR).alias("year"), total(3).alias("quarter"), F.element_at(demand, origin + YEAR - ahead).alias("last_year"))


def _least_squares(gram: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Weights of at least zero with the smallest squared error, from sums of products."""
    best, least = np.array([1 / YEAR, 0, 0]), 0.0
    if gram[0, 0]:
        least = best @ gram @ best - 2 * best @ target
    for n in range(1, len(target) + 1):
        for used in map(list, combinations(range(len(target)), n)):
            weights = np.zeros(len(target))
            weights[used] = np.linalg.lstsq(gram[np.ix_(used, used)], target[used], rcond=1e-10)[0]
            error = weights @ gram @ weights - 2 * weights @ target
            if (weights >= 0).all() and error < least:
                best, least = weights, error
    return best


def _weights(history: DataFrame, start: int) -> np.ndarray:
    """Fit the forecast to months before month ``start`` (counted back), all products together.

    Products only contribute sums of products of whole numbers, so the driver sees one row
    and the weights don't depend on the order in which tasks finish.
    """
    cases = F.array(*(F.struct(_signals(start + AHEAD + o, a).alias("x"), F.element_at(F.col("demand"), start + AHEAD + o - a + 1).alias("y")) for o in range(ORIGINS) for a in range(1, AHEAD + 1)))
    rows = history.select(F.explode(cases).alias("c"))
    exact = lambda a, b: F.sum(F.col(a).cast("decimal(19,0)") * F.col(b).cast("decimal(19,0)"))
    names = [f"c.x.{s}" for s in _SIGNALS]
    sums = rows.agg(*(exact(a, b) for a in names for b in [*names, "c.y"])).first()
    table = np.array([float(s or 0) for s in sums]).reshape(len(names), -1)
    return _least_squares(table[:, :-1], table[:, -1])


def demand_forecast(products: DataFrame, lines: DataFrame, as_of: dt.date) -> DataFrame:
    """Expected monthly units of each product for three months from ``as_of``, with a backtest.

    ``lines`` carry ``product_id, quantity, order_date``. A forecast weighs the mean of the year before, that
    of the quarter before and the same month a year earlier. The weights are shared by all products and
    fitted to earlier months, so sparse products borrow from the others. The backtest forecasts the
    three months before ``as_of`` from data before them alone, weights included.
    """
    back = F.months_between(date_lit(as_of), _month("order_date")).cast("int")  # 1: the month before as_of
    length = 2 * AHEAD + ORIGINS + YEAR
    monthly = lines.where(F.col("order_date") < F.lit(as_of).cast("timestamp_ntz")).select("product_id", back.alias("back"), "quantity").where(F.col("back") <= length)
    sums = monthly.groupBy("product_id", "back").agg(F.sum("quantity").cast("long").alias("units"))
    sold = sums.groupBy("product_id").agg(F.map_from_entries(F.collect_list(F.struct("back", "units"))).alias("sold"))  # at most `length` entries
    demand = F.transform(F.sequence(F.lit(1), F.lit(length)), lambda b: F.coalesce(F.element_at("sold", b), F.lit(0).cast("long")))
    history = written(products.select("product_id").join(sold, "product_id", "left").select("product_id", demand.alias("demand")), "monthly-demand")
    months = []
    for start in (AHEAD, 0):
        weights = _weights(history, start)
        for ahead in range(1, AHEAD + 1):
            known = _signals(start, ahead)
            forecast = sum((F.lit(float(w)) * known[s].cast("double") for w, s in zip(weights, _SIGNALS)), F.lit(0.0))
            units = F.element_at(F.col("demand"), start - ahead + 1) if start else F.lit(None).cast("long")
            month = F.add_months(date_lit(as_of), ahead - 1 - start)
            months.append(F.struct(month.alias("month"), F.lit(bool(start)).alias("backtest"), units.alias("units"), F.greatest(forecast, F.lit(0.0)).alias("forecast")))
    return history.select("product_id", F.explode(F.array(*months)).alias("m")).select("product_id", "m.*")
