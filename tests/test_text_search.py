"""Search by text: its laws hold for a learned and a hashing encoder."""

from __future__ import annotations

import weakref

import numpy as np
import pytest

from vitrina.operators.embedding import TEXT_WIDTH, hashing_encoder, learn_encoder, with_embedding
from vitrina.plans import embedding
from vitrina.plans.catalog import _serving


@pytest.fixture(scope="module")
def items(spark, base):
    return _serving(spark, base).select("item_id", "description")


@pytest.fixture(scope="module")
def learned(items):
    return learn_encoder(items)


@pytest.mark.parametrize("kind", ["learned", "hashing"])
def test_laws(spark, items, learned, kind):
    factory = (lambda: learned) if kind == "learned" else hashing_encoder
    texts = {r["item_id"]: r["description"] for r in items.collect()}
    asked = [(1, "casco rojo", None), (2, "casco rojo", 3), (3, "", 4), (4, "   ", 2), (5, "bici", 0), (6, "bici", -1), (7, "casco rojo", 9), (8, "x" * 5000, 1), (9, "casco", 10_000)]
    asked += [(100 + i, text, 2) for i, text in list(texts.items())[:30]]
    found = {}
    rows = embedding.search_by_text(items, spark.createDataFrame(asked, "query_id long, query string, top_k int"), factory).collect()
    for r in sorted(rows, key=lambda r: r["rank"]):
        found.setdefault(r["query_id"], []).append((r["item_id"], r["score"]))
        assert r["rank"] == len(found[r["query_id"]])
    encode = factory()
    vectors = encode([texts[i] for i in sorted(texts)]).astype(float)
    for query_id, text, k in asked:
        k = 5 if k is None else k
        hits = found.get(query_id, [])
        assert len(hits) == max(0, min(k, len(texts)))
        if hits:
            scores = vectors @ encode([text]).astype(float)[0]
            assert np.allclose([s for _, s in hits], np.sort(scores)[::-1][: len(hits)], atol=2e-6)
            assert hits == sorted(hits, key=lambda h: (-h[1], h[0]))
        if query_id >= 100:
            assert hits[0][1] == 1.0 and texts[hits[0][0]] == text
    assert found[1] == found[7][:5] and found[2] == found[1][:3]


def test_learned_vectors_bring_like_texts_together(spark, learned):
    assert learned(["casco", ""]).shape == (2, TEXT_WIDTH)
    near, far = learned(["cascos rojos", "ropa guantes negro"]) @ learned(["casco rojo accesorio"])[0]
    assert near > 2 * far


def test_vectors_of_differing_width_fail(spark, items):
    def uneven():
        return lambda texts: np.ones((len(texts), 7 if any("casco" in t for t in texts) else 8))

    with pytest.raises(Exception, match="8 wide"):
        embedding.search_by_text(items, spark.createDataFrame([(1, "casco", 5)], "query_id long, query string, top_k int"), uneven).collect()


def test_encoding_hands_vectors_on_before_the_batch_ends(spark):
    def factory():
        made = []

        def encode(texts):
            if sum(m() is not None for m in made) > 40:
                raise MemoryError("too many vectors are held at once")
            vectors = np.full((len(texts), 2048), len(texts[0]), np.float32)
            made.append(weakref.ref(vectors))
            return vectors

        return encode

    texts = spark.range(3000, numPartitions=1).selectExpr("id", "cast(id as string) as description")
    sizes = with_embedding(texts, encoder_factory=factory).selectExpr("size(text_vector) as n").groupBy("n").count().collect()
    assert [tuple(r) for r in sizes] == [(2048, 3000)]
