"""Cleaning and feature operators on hand-worked cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from vitrina.operators import cleaning as C
from vitrina.operators import features as FE


def test_quintile_edges_and_buckets(spark):
    values = [1, 2, 2, 2, 3, 5, 8, 13, 21, 34, 55]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "product_id long, units_sold long")
    edges = FE.velocity_edges(df)
    assert edges == [2.0, 3.0, 8.0, 21.0]
    out = FE.with_sales_velocity(df, edges).orderBy("product_id").collect()
    assert [r["bucket"] for r in out] == [0, 0, 0, 0, 1, 2, 2, 3, 3, 4, 4]
    assert out[-1]["sales_velocity"] == "Muy_Rápida"


def test_standardize_population_deviation(spark):
    df = spark.createDataFrame([(1, 1.0), (2, 2.0), (3, 3.0)], "product_id long, list_price double")
    moments = FE.fit_moments(df, features=("list_price",)).collect()
    z = FE.with_features(df, moments, features=("list_price",)).orderBy("product_id").collect()
    assert [round(r["features"][0], 6) for r in z] == [-1.224745, 0.0, 1.224745]


def test_zero_variance_scales_by_one(spark):
    df = spark.createDataFrame([(1, 5.0), (2, 5.0)], "product_id long, list_price double")
    moments = FE.fit_moments(df, features=("list_price",)).collect()
    assert moments[0]["std"] == 1.0


def test_description_translates_and_lowercases(spark):
    row = ("Bikes", "Mountain Bikes", "Trail-9", "Black", "42", "Estrella")
    df = spark.createDataFrame([row], "category string, subcategory string, name string, color string, size string, sales_class string")
    got = FE.with_description(df).first()["description"]
    assert got == "bicicleta de montaña Trail-9 color negro talla 42 estrella"


def test_invalid_first_copy_hides_valid_later_copy(spark):
    schema = C.CATALOG_EXPORT_SCHEMA
    base = dict.fromkeys(schema.fieldNames())
    first = {**base, "row_no": 1, "product_id": 7, "product_code": "A", "name": "x", "category": None,
             "subcategory": "s", "list_price": 3.0, "standard_cost": 1.0, "stock": 1, "units_sold": 1,
             "order_count": 1, "sales_class": "Normal", "margin_class": "Margen_Bajo"}
    second = {**first, "row_no": 2, "category": "c"}
    df = spark.createDataFrame([tuple(first.values()), tuple(second.values())], schema)
    assert C.validated_catalog(df).count() == 0
    assert [r["row_no"] for r in C.dedup_keep_first(df).collect()] == [1]


def test_dedup_null_ids_form_one_group(spark):
    df = spark.createDataFrame([(3, None), (1, None), (2, 5)], "row_no long, product_id long")
    got = sorted((r["row_no"], r["product_id"]) for r in C.dedup_keep_first(df).collect())
    assert got == [(1, None), (2, 5)]


@pytest.mark.parametrize("narrow_money", [False, True])
def test_narrow_types_decisions(spark, narrow_money):
    df = spark.createDataFrame(
        [(1, 2**40, "a", "b", None, 1.5, 1.0, 10.0)],
        "product_id long, stock long, category string, subcategory string, color string, list_price double, standard_cost double, margin_pct double",
    )
    got = {r["column_name"]: (r["narrowed"], r["result_type"]) for r in C.narrow_types(df, narrow_money).collect()}
    assert got["product_id"] == (True, "int")
    assert got["stock"] == (False, "bigint")
    assert got["category"] == (True, "string")
    assert got["list_price"] == ((True, "float") if narrow_money else (False, "double"))


def test_price_cost_ratio_zero_cost(spark):
    df = spark.createDataFrame([(10.0, 0.0), (10.0, 4.0), (10.0, None)], "list_price double, standard_cost double")
    got = [r[0] for r in C.price_cost_ratio(df).select("price_cost_ratio").collect()]
    assert got == [10.0, 2.5, None]


def test_vector_rejections_reasons(spark):
    z = [0.5, -1.0, 0.0, 2.0, 1.5]
    items = spark.createDataFrame(
        [(0, 10, z), (1, 11, z), (2, 12, z), (3, 13, z)],
        "item_id long, product_id long, features array<double>",
    )
    text = spark.createDataFrame(
        [(10, [0.1] * 384), (11, None), (12, [0.1] * 383)],
        "product_id long, vector array<float>",
    )
    vectors, rejected = FE.hybrid_vectors(items, text)
    assert {r["product_id"]: r["reason"] for r in rejected.collect()} == {
        11: "null",
        12: "width",
        13: "missing",
    }
    kept = vectors.collect()
    assert [r["product_id"] for r in kept] == [10] and len(kept[0]["vector"]) == 389
    # Every item is either vectorised or rejected, never both.
    assert vectors.count() + rejected.count() == items.count()
