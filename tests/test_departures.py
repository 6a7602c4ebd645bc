"""Edge cases of texts, times, depths and changed inputs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from vitrina.functions.text import shortest_decimal
from vitrina.operators import features as FE
from vitrina.operators import orders as O
from vitrina.operators import search as S
from vitrina.operators.contacts import with_split_contact
from vitrina.operators.embedding import hashing_encoder
from vitrina.operators.sessions import request_key
from vitrina.plans import catalog
from vitrina.session import run_folder, utc_text
from vitrina.sources.tables import SCHEMAS


def test_small_and_large_numbers_keep_their_digits(spark):
    values = [0.000123456789012, 12345678.9012, 1e10, -2.5e-7, 17.8, 100.0]
    got = [r[0] for r in spark.createDataFrame([(v,) for v in values], "v double").select(shortest_decimal(F.col("v"))).collect()]
    assert got == ["0.000123456789012", "12345678.9012", "10000000000.0", "-0.00000025", "17.8", "100.0"]


def test_encoder_reads_whole_texts():
    words = [f"w{i}" for i in range(500)]
    whole, head = hashing_encoder()([" ".join(words), " ".join(words[:128])])
    assert not np.allclose(whole, head)


def test_depths_of_any_size(spark):
    rows = spark.createDataFrame([(1, 1 << 20), (1, (1 << 20) + 1), (1 << 43, 5)], "query_id long, k int")
    assert rows.select(request_key("query_id", "k")).distinct().count() == 3
    deep = spark.createDataFrame([((1 << 31) - 1,)], "k int").select(S.deepened(F.col("k"), 2)).first()[0]
    assert deep == (1 << 31) - 1


def test_utc_text_in_a_skipped_hour(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        instant = F.timestamp_micros(F.lit(1394332200000007))  # 2014-03-09 02:30 UTC
        assert spark.range(1).select(utc_text(instant)).first()[0] == "2014-03-09T02:30:00.000007"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_contact_over_two_lines(spark):
    # A made-up contact for the test.
    row = with_split_contact(spark.createDataFrame([("ana\ntorres 900000001",)], "raw_input string")).first()
    assert row["raw_phone"] == "900000001" and row["raw_name"].split() == ["ana", "torres"]


def test_larger_json_wins_a_tie(spark):
    # Made-up stored orders for the test.
    rows = [("ORD-1", name, "1", "", "", "1", "1", "new", "2014-06-30T10:00:00", json) for name, json in (("Zoe", '{"a": 1}'), ("Ana", '{"b": 1}'))]
    assert O.stored_orders(spark.createDataFrame(rows, SCHEMAS["order_records"])).first()["customer_name"] == "Ana"


def test_every_trained_cell_has_items(spark):
    random = np.random.default_rng(3)
    vectors = (random.normal(size=(6, 8)) * 3)[random.integers(0, 6, 600)] + random.normal(size=(600, 8)) * random.uniform(0.1, 2, (600, 1))
    rows = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in enumerate(vectors)], "item_id long, vector array<float>")
    assigned, centroids = S.build_ivf(rows, 12)
    assert len(centroids) == 12 == assigned.select("cell_id").distinct().count()


def test_stored_tables_follow_the_catalogue(spark, small_base):
    base = run_folder(spark, "changing")
    for table in ("catalog_rows", "text_vectors"):
        spark.read.parquet(f"{small_base}/{table}.parquet").write.parquet(f"{base}/{table}.parquet")
    before = catalog.parquet_snapshot(spark, base).count()
    half = spark.read.parquet(f"{small_base}/catalog_rows.parquet").where("product_id % 2 = 0")
    half.write.mode("overwrite").parquet(f"{base}/catalog_rows.parquet")
    want = catalog.validated_catalog(spark, base).count()
    assert 0 < want < before
    assert catalog.parquet_snapshot(spark, base).count() == want
    assert catalog.product_serving_table(spark, base).count() == want
    assert catalog.id_map_export(spark, base).count() == want
    assert catalog.dataset_manifest(spark, base).first()["product_count"] == want
    assert catalog.vector_store_roundtrip(spark, base).count() <= want


def test_validated_catalog_reports_row_counts(spark, small_base, caplog):
    with caplog.at_level("INFO", logger="vitrina.plans.catalog"):
        kept = catalog.validated_catalog(spark, small_base).count()
    read = catalog.catalog_rows(spark, small_base).count()
    assert f"catalogue: {read} rows read, {kept} kept" in caplog.text


def test_standardize_features_writes_its_moments(spark, small_base):
    path = run_folder(spark, "moments")
    assert catalog.standardize_features(spark, small_base, path).count() > 0
    want = FE.fit_moments(catalog.cleaned_catalog(spark, small_base)).collect()
    assert sorted(map(str, spark.read.parquet(path).collect())) == sorted(map(str, want))
