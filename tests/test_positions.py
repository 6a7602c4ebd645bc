"""Gapless numbering does not depend on how the input is partitioned."""

from __future__ import annotations

from pyspark.sql import functions as F

from vitrina.operators.common import gapless_index, ordered_positions


def test_gapless_index_any_partitioning(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7 + 3).alias("row_no"))
    for parts in (1, 3, 11):
        got = gapless_index(df.repartition(parts), "row_no", target_rows_per_range=700)
        rows = sorted((r["row_no"], r["item_id"]) for r in got.collect())
        assert [i for _, i in rows] == list(range(5000))


def test_ordered_positions_with_hot_ties(spark):
    # A third of the rows share one revenue value; positions still follow the full key.
    df = spark.range(0, 3000).select(
        F.col("id").alias("product_id"),
        F.when(F.col("id") % 3 == 0, F.lit(0.0)).otherwise(F.col("id").cast("double")).alias("revenue"),
    )
    got = ordered_positions(df, [F.col("revenue").desc(), F.col("product_id").asc()], rows_per_partition=400)
    rows = sorted(got.collect(), key=lambda r: r["position"])
    assert [r["position"] for r in rows] == list(range(1, 3001))
    keys = [(-r["revenue"], r["product_id"]) for r in rows]
    assert keys == sorted(keys)
