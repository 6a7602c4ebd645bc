"""What shoppers ask for: wordings, answers and what went into the cart."""

from __future__ import annotations

from pyspark.sql import functions as F

from vitrina.plans import sessions
from vitrina.sources.tables import read_table


def test_counts_by_wording(spark):
    requests = [(1, "Red  Bike"), (1, "Red  Bike"), (2, " red\tbike "), (3, "red bike!"), (4, None), (5, " ")]
    ids = lambda *found: spark.createDataFrame([(i,) for i in found], "query_id long")
    found = sessions.term_figures(spark.createDataFrame(requests, "query_id long, query string"), ids(1, 1, 2, 5), ids(2, 2, 77))
    assert {tuple(r) for r in found.collect()} == {("red bike", 2, 2, 1), ("red bike!", 1, 0, 0), ("", 2, 1, 0)}


def test_the_latest_search_gets_the_credit(spark):
    actions = spark.createDataFrame([(1, 1, "search_products", 10), (1, 2, "search_products", 11), (1, 3, "add_to_cart", None), (2, 1, "search_products", 12), (2, 2, "add_to_cart", None)], "session_id long, seq long, kind string, query_id long")
    context = spark.createDataFrame([(1, 3, 2), (2, 2, 1)], "session_id long, seq long, last_search_seq long")
    cart = spark.createDataFrame([(1, 3, "updated"), (2, 2, "insufficient_stock")], "session_id long, seq long, outcome string")
    assert [r[0] for r in sessions.carted_searches(actions, context, cart).collect()] == [11]


def test_whole_log(spark, small_base):
    terms = sessions.search_terms(spark, small_base).cache()
    assert terms.agg(F.sum("requests")).first()[0] == read_table(spark, small_base, "search_requests").select("query_id").distinct().count()
    assert terms.where("answered > requests or carted > requests").isEmpty()
    assert terms.agg(F.sum("carted")).first()[0] > 0
