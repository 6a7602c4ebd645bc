"""Groups of products described alike, against all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from vitrina.operators.articles import article_groups
from vitrina.plans import catalog


def _expected(ids: np.ndarray, x: np.ndarray, threshold: float) -> dict[int, tuple[int, float]]:
    x = x / np.linalg.norm(x, axis=1, keepdims=True)
    cosine = np.round(x @ x.T, 6)
    np.fill_diagonal(cosine, -2)
    group = ids.copy()
    while True:
        lower = np.minimum(group, np.where(cosine >= threshold, group, ids.max()).min(1))
        if (lower == group).all():
            break
        group = lower
    return {int(i): (int(g), float(c)) for i, g, c in zip(ids, group, cosine.max(1)) if c >= threshold}


def _found(df) -> dict[int, tuple[int, float]]:
    return {r["product_id"]: (r["group_id"], pytest.approx(r["similarity"], abs=2e-6)) for r in df.collect()}


@pytest.mark.parametrize("sizes", [{}, {"cells": 6, "block": 17}])
def test_equals_all_pairs(spark, sizes):
    random = np.random.default_rng(3)
    seeds = random.normal(size=(25, 12))
    x = np.concatenate([seeds + random.normal(scale=s, size=seeds.shape) for s in (0, 0.1, 0.2, 0.3, 0.4)] + [seeds[:5] * 3, seeds[:5]])
    x = x.astype(np.float32)
    ids = random.permutation(len(x)) + 10
    rows = [(int(i), v.tolist()) for i, v in zip(ids, x)]
    odd = [(1, [0.0] * 12), (2, [0.0] * 12), (3, [float("nan")] * 12), (4, [float("inf")] * 12), (5, [None] * 12), (6, None)]
    products = spark.createDataFrame(rows + odd, "product_id long, vector array<float>")
    assert _expected(ids, x.astype(float), 0.95) == _found(article_groups(products, 0.95, **sizes))


def test_whole_catalogue(spark, base):
    rows = catalog.hybrid_vectors(spark, base).collect()
    x = np.array([r["vector"][:384] for r in rows], float)
    usable = np.isfinite(x).all(1) & x.any(1)
    ids = np.array([r["product_id"] for r in rows])
    assert _expected(ids[usable], x[usable], 0.95) == _found(catalog.article_groups(spark, base))


def test_no_products(spark):
    assert article_groups(spark.createDataFrame([], "product_id long, vector array<float>")).isEmpty()
