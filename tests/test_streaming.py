"""Streams equal their batch jobs, also when stopped and restarted from the checkpoint."""

from __future__ import annotations

from pyspark.sql import functions as F

from vitrina.operators import orders as O
from vitrina.session import run_folder
from vitrina.sources.tables import read_table
from vitrina.streaming import order_stats_stream as OS


def test_order_stats_stream_restart_equals_batch(spark, base):
    records = read_table(spark, base, "order_records")
    landing = run_folder(spark, "landing-test")
    folder = run_folder(spark, "stats-test")
    ranked = records.withColumn("_half", F.xxhash64("order_id", "created_at") % 2 == 0)
    # First half of the files arrive, the stream runs and stops; the rest arrive
    # later, and a restart from the same checkpoint picks them up.
    ranked.filter("_half").drop("_half").repartition(2).write.mode("append").parquet(landing)
    OS.run_order_stats_stream(spark, landing, folder, f"{folder}/checkpoint")
    ranked.filter("not _half").drop("_half").repartition(2).write.mode("append").parquet(landing)
    OS.run_order_stats_stream(spark, landing, folder, f"{folder}/checkpoint")
    # Running again with nothing new changes nothing.
    OS.run_order_stats_stream(spark, landing, folder, f"{folder}/checkpoint")
    got = sorted(tuple(r) for r in OS.current_stats(spark, folder).collect())
    want = sorted(tuple(r) for r in OS.daily_stats(O.stored_orders(records)).collect())
    assert got == want


def test_search_stream_answers_late_copies_once(spark, base):
    from vitrina.plans import search
    from vitrina.plans.catalog import stored_index
    from vitrina.streaming import search_stream as SST

    requests = read_table(spark, base, "search_requests")
    landing = run_folder(spark, "landing-search-test")
    folder = run_folder(spark, "search-stream-test")
    first = requests.filter(F.xxhash64("query_id") % 2 == 0)
    first.repartition(2).write.mode("append").parquet(landing)
    index = stored_index(spark, base)
    SST.run_search_stream(spark, index, landing, f"{folder}/sink", f"{folder}/checkpoint")
    # After a restart the rest arrives, together with copies of requests already answered.
    requests.exceptAll(first).unionByName(first).repartition(2).write.mode("append").parquet(landing)
    SST.run_search_stream(spark, index, landing, f"{folder}/sink", f"{folder}/checkpoint")
    got = sorted(tuple(r) for r in SST.read_answers(spark, f"{folder}/sink").collect())
    want = sorted(
        tuple(r)
        for r in search.product_search(spark, base).select("query_id", "rank", "item_id", "score").collect()
    )
    assert got == want
    # The sink itself holds each answer once, not only the view of it.
    sink = spark.read.parquet(f"{folder}/sink")
    assert sink.count() == sink.select("query_id", "rank").distinct().count() == len(want)


def test_orders_stream_restart_equals_batch(spark, small_base):
    from vitrina.plans import sessions
    from vitrina.streaming import orders_stream as OST

    actions = read_table(spark, small_base, "session_actions")
    landing = run_folder(spark, "landing-actions-test")
    folder = run_folder(spark, "orders-stream-test")
    # Actions of one session are split over both arrivals, in no particular order.
    early = actions.filter(F.xxhash64("session_id", "seq") % 2 == 0)
    early.repartition(2).write.mode("append").parquet(landing)
    OST.run_orders_stream(spark, small_base, landing, folder, f"{folder}/checkpoint")
    actions.exceptAll(early).repartition(2).write.mode("append").parquet(landing)
    OST.run_orders_stream(spark, small_base, landing, folder, f"{folder}/checkpoint")
    cols = ["order_id", "session_id", "seq", "total_items", "total_amount", "created_at"]
    got = sorted(tuple(r) for r in OST.current_orders(spark, folder).select(*cols).collect())
    want = sorted(tuple(r) for r in sessions.session_orders(spark, small_base).select(*cols).collect())
    assert got and got == want
    # Copies of all actions touch every session again, but no stored order is written anew.
    sink = f"{folder}/orders"
    before = spark.read.parquet(sink).count()
    actions.repartition(1).write.mode("append").parquet(landing)
    OST.run_orders_stream(spark, small_base, landing, folder, f"{folder}/checkpoint")
    assert spark.read.parquet(sink).count() == before
    assert sorted(tuple(r) for r in OST.current_orders(spark, folder).select(*cols).collect()) == want


def test_order_changes_write_new_changed_and_undone_orders(spark):
    from vitrina.plans.sessions import ORDER_COLUMNS
    from vitrina.streaming import orders_stream as OST

    def orders(*rows):
        df = spark.createDataFrame(rows, "session_id long, order_id string, total_items int")
        return df.select(*(F.col(c) if c in df.columns else F.lit("x").alias(c) for c in ORDER_COLUMNS))

    earlier = orders((1, "same", 1), (1, "changed", 1), (1, "undone", 1), (2, "untouched", 1))
    earlier = earlier.withColumns({"withdrawn": F.lit(False), "batch_id": F.lit(0)})
    now = orders((1, "same", 1), (1, "changed", 2), (1, "new", 1))
    found = OST.order_changes(now, earlier, spark.createDataFrame([(1,)], "session_id long"))
    got = {(r["order_id"], r["total_items"], r["withdrawn"]) for r in found.collect()}
    assert got == {("changed", 2, False), ("new", 1, False), ("undone", 1, True)}
