"""Exact quantiles and search cells that fit the requests."""

from __future__ import annotations

import os

import numpy as np
import pytest

from tests.conftest import data_root
from vitrina.operators.common import exact_quantiles
from vitrina.plans import catalog, search
from vitrina.sources import vector_store


@pytest.mark.parametrize("values", [[3], [1, 2], [5] * 40, list(range(101)), [0] * 70 + [7, 7, 9] + [None] * 5])
def test_quantiles_interpolate_between_ranks(spark, values):
    probs = (0.2, 0.4, 0.6, 0.8, 1.0)
    found = exact_quantiles(spark.createDataFrame([(v,) for v in values], "v long"), "v", probs)
    assert found == pytest.approx(np.quantile([v for v in values if v is not None], probs))


def test_no_values_have_no_quantiles(spark):
    assert exact_quantiles(spark.createDataFrame([(None,)], "v long"), "v", (0.5,)) is None


def test_one_probed_cell_finds_nine_of_ten(spark):
    base = os.path.join(data_root(), "sf0.1")
    recall = {r["nprobe"]: r["recall"] for r in search.ivf_recall(spark, base).collect()}
    assert recall[1] >= 0.9 and max(recall.values()) == 1.0
    folder = catalog.stored_index(spark, base)
    centroids = vector_store.read_centroids(spark, folder).astype(np.float64)
    items = vector_store.read_vectors(spark, folder).collect()
    assert {r["cell_id"] for r in items} == set(range(len(centroids)))
    scores = np.array([r["vector"] for r in items], np.float64) @ centroids.T
    assert (scores.argmax(1) == [r["cell_id"] for r in items]).all()
