"""Vector search against brute force, and the full-probe law of the inverted file."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from vitrina.operators import search as S
from vitrina.sources.vector_store import centroid_table


def _vectors(spark, base, n_queries=25):
    emb = spark.read.parquet(f"{base}/embeddings.parquet")
    items = emb.select(F.col("vec_id").alias("item_id"), F.col("embedding").alias("vector"))
    queries = emb.filter(F.col("vec_id") < n_queries).select(
        F.col("vec_id").alias("query_id"), F.lit(5).alias("k"), F.col("embedding").alias("vector")
    )
    return items, queries


def _brute(items, queries, k=5):
    ids = np.array([r["item_id"] for r in items])
    x = np.array([r["vector"] for r in items], dtype=np.float64)
    out = {}
    for q in queries:
        s = x @ np.array(q["vector"], dtype=np.float64)
        s = np.sign(s) * np.floor(np.abs(s) * 1e6 + 0.5) / 1e6
        order = sorted(range(len(ids)), key=lambda i: (-s[i], ids[i]))[:k]
        out[q["query_id"]] = [int(ids[i]) for i in order]
    return out


def test_exact_matches_brute_force(spark, base):
    items, queries = _vectors(spark, base)
    got = {}
    for r in S.exact_topk(items, queries, item_block=64, query_block=7).collect():
        got.setdefault(r["query_id"], []).append((r["rank"], r["item_id"]))
    got = {q: [i for _, i in sorted(v)] for q, v in got.items()}
    assert got == _brute(items.collect(), queries.collect())


def test_ivf_with_all_cells_equals_exact(spark, base):
    items, queries = _vectors(spark, base)
    assigned, centroids = S.build_ivf(items, 8, seed=3)
    counts = {r["cell_id"]: r["count"] for r in assigned.groupBy("cell_id").count().collect()}
    assert sorted(counts) == list(range(len(centroids))) and min(counts.values()) > 0
    exact = sorted(tuple(r) for r in S.exact_topk(items, queries).collect())
    full = S.ivf_topk(assigned, queries, centroids, nprobe=len(centroids))
    assert sorted(tuple(r) for r in full.drop("cell_id").collect()) == exact


def test_every_probe_depth_equals_its_own_search(spark, base, monkeypatch):
    copied = []
    probe = S.probe_cells
    monkeypatch.setattr(S, "probe_cells", lambda *a, **kw: copied.append(1) or probe(*a, **kw))
    items, queries = _vectors(spark, base)
    assigned, centroids = S.build_ivf(items, 8, seed=3)
    found = S.ivf_topk_by_depth(assigned, queries, centroids, [1, 3, 8], item_block=300, query_block=7).collect()
    assert not copied  # no copy of a query's vector per cell
    for depth in (1, 3, 8):
        alone = S.ivf_topk(assigned, queries, centroids, depth).drop("cell_id").collect()
        assert sorted(tuple(r)[1:] for r in found if r["nprobe"] == depth) == sorted(tuple(r) for r in alone)


def test_close_scores_and_copies_rank_exactly(spark):
    random = np.random.default_rng(5)
    x = np.float32(random.normal(size=(1, 16)) + random.normal(size=(300, 16)) * 1e-6)
    x = np.concatenate([x, x, np.float32(random.normal(size=(3000, 16)))])
    items = spark.createDataFrame([(0, i, v.tolist()) for i, v in enumerate(x)], "cell_id int, item_id long, vector array<float>")
    queries = spark.createDataFrame([(0, i, 1 + i * 70, x[i].tolist()) for i in range(9)], "cell_id int, query_id long, k int, vector array<float>")
    exact = x.astype(np.float64)
    for metric in ("ip", "l2"):
        found = S.blocked_topk(items, queries, metric).orderBy("query_id", "rank").collect()
        for i in range(9):
            scores = exact @ exact[i] if metric == "ip" else ((exact - exact[i]) ** 2).sum(axis=1)
            scores = S.round_half_away(scores, 6)
            best = np.lexsort((np.arange(len(x)), -scores if metric == "ip" else scores))[: 1 + i * 70]
            assert [r["item_id"] for r in found if r["query_id"] == i] == best.tolist()


def test_ivf_assigns_best_inner_product(spark, base):
    items, _ = _vectors(spark, base)
    assigned, centroids = S.build_ivf(items, 6, seed=1)
    for r in assigned.limit(50).collect():
        scores = centroids.astype(np.float64) @ np.array(r["vector"], dtype=np.float64)
        assert r["cell_id"] == int(np.argmax(scores))


def test_index_is_built_without_python_workers(spark):
    random = np.random.default_rng(8)
    x = np.float32(random.normal(size=(400, 12)) * random.uniform(0.1, 5, (400, 1)))
    x[:7, :8] = 0  # no text: no angle to any centroid
    items = spark.createDataFrame(pa.table({"item_id": range(400), "vector": pa.array(list(x), pa.list_(pa.float32()))}))
    assigned, centroids = S.build_ivf(items, 9, seed=2, text_width=8)
    assert "Python" not in assigned._jdf.queryExecution().toRdd().toDebugString()
    assert assigned.columns == ["item_id", "vector", "cell_id"] and not centroids[:, 8:].any()
    best = (x.astype(np.float64) @ centroids.T.astype(np.float64)).argmax(axis=1)
    assert [r["cell_id"] for r in assigned.orderBy("item_id").collect()] == best.tolist()


def test_inner_product_and_l2_examples(spark):
    items = spark.createDataFrame(
        [(0, 1, [1.0, 0.0, 3.0]), (0, 2, [0.6, 0.8, 0.0])], "cell_id int, item_id long, vector array<float>"
    )
    queries = spark.createDataFrame([(0, 1, 2, [1.0, 0.0, 0.0])], "cell_id int, query_id long, k int, vector array<float>")
    ip = [(r["item_id"], r["score"]) for r in S.blocked_topk(items, queries).orderBy("rank").collect()]
    l2 = [(r["item_id"], r["score"]) for r in S.blocked_topk(items, queries, metric="l2").orderBy("rank").collect()]
    assert ip == [(1, 1.0), (2, 0.6)]
    assert l2 == [(2, 0.8), (1, 9.0)]


def test_query_vectors_pad_and_normalise(spark):
    df = spark.createDataFrame(
        [(1, [3.0] + [0.0] * 383, 5), (2, None, 5), (3, [1.0] * 10, None)],
        "query_id long, query_vector array<float>, top_k int",
    )
    rows = {r["query_id"]: r["vector"] for r in S.query_vectors(df).collect()}
    assert len(rows[1]) == 389 and rows[1][0] == 1.0 and sum(rows[1][1:]) == 0
    assert rows[2] is None and rows[3] is None


@pytest.mark.parametrize("cells", [0, 3])
def test_centroids_are_stored_without_python_workers(spark, cells):
    centroids = np.arange(cells * 4, dtype=np.float32).reshape(cells, 4)
    table = centroid_table(spark, centroids)
    assert "Python" not in table._jdf.queryExecution().toRdd().toDebugString()
    assert [(r["cell_id"], r["centroid"]) for r in table.orderBy("cell_id").collect()] == list(enumerate(centroids.tolist()))


def test_held_queries_are_not_copied():
    vectors = pa.array([[1.0, 0.0], [0.0, 1.0]], pa.list_(pa.float32()))
    bands = pa.array([[0], [0]], pa.list_(pa.int32()))
    queries = pa.RecordBatch.from_arrays([pa.array([1, 2]), pa.array([1, 1], pa.int32()), vectors, bands], ["id", "k", "vector", "bands"])
    best = S._BestItems(queries, "ip", 6)
    assert np.shares_memory(best.single, best.vectors)
