"""Ranked search against scoring every document for every item."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from vitrina.llm import ranked_search
from vitrina.llm.ball_tree import BallTree, SparseRows

SCHEMA = "doc_id long, text string, score string, rank string, terms string, n string, item_id string"
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return ["".join(c.lower() if "A" <= c <= "Z" else c for c in t) for t in TERM.findall(text or "")]


def brute_force(docs, items, k):
    held = [(i, Counter(found), len(found)) for i, text in docs if (found := terms(text))]
    n_docs, n_terms = len(held), sum(n for *_, n in held)
    df = Counter(t for _, c, _ in held for t in c)
    rows = set()
    for item, text in items:
        scored = []
        for i, c, n in held:
            m = 100 - 25 + 25 * n * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (1_000_000_000 * c[t] // (1000 * c[t] + 12 * m)) for t in terms(text))
            if score > 0:
                scored.append((-score, i is None, i))
        rows |= {(item, rank, i, -s) for rank, (s, _, i) in enumerate(sorted(scored)[:k], 1)}
    return rows


@pytest.mark.parametrize("block, tree", [(1000, 2_000_000), (3, 500)])
def test_search_equals_brute_force(spark, monkeypatch, block, tree):
    monkeypatch.setattr(ranked_search, "BLOCK_ITEMS", block)
    monkeypatch.setattr(ranked_search, "TREE_TERMS", tree)
    draw = np.random.default_rng(5)
    words = [f"w{int(x)}" for x in range(60)] + ["Été", "été", "naïve", "A1", "İx", "日本"]
    text = lambda n: "".join(draw.choice(words) + draw.choice([" ", ", ", "-", "\n", "_", "\0"]) for _ in range(n))
    docs = [(i, text(int(draw.integers(1, 60)))) for i in range(400)]
    docs += [(500 + i, "w1 w2 w3") for i in range(50)] + [(3, "w1 w2 w3"), (3, "w1 w2 w3"), (None, "w1 w2 w3"), (900, None), (901, ""), (902, "?!"), (903, "w5 " * 30_000)]
    items = [(i, text(int(draw.integers(1, 30)))) for i in range(8)] + [(20, "w1 W2 w3 w1"), (21, None), (22, "unknown"), (23, "..."), (None, "w7")]
    rows = spark.createDataFrame([(*d, "a", "b", "c", None, "e") for d in docs], SCHEMA).repartition(3)
    asked = spark.createDataFrame([(*i, "x") for i in [*items, items[0]]], "item_id int, text string, doc_id string")
    found = {tuple(r) for r in ranked_search.rank_documents(rows, asked, 20).collect()}
    assert found == brute_force(docs, items, 20)


def test_empty_tables(spark):
    none, items = spark.createDataFrame([], SCHEMA), spark.createDataFrame([(1, "a b")], "item_id int, text string")
    assert ranked_search.rank_documents(none, items).count() == 0
    assert ranked_search.rank_documents(none, items.limit(0)).count() == 0


def test_tree_skips_far_rows_and_loses_none():
    draw = np.random.default_rng(2)
    kinds = np.arange(300).reshape(25, 12)  # groups of rows that share terms
    columns = np.concatenate([kinds[i % 25] for i in range(4000)])
    rows = SparseRows(np.full(4000, 12), columns, draw.integers(900_000, 1_000_000, len(columns)))
    tree = BallTree(rows, np.ones(300), 32)
    query, weight = kinds[7], draw.integers(1, 9000, 12)
    dense = np.zeros(300, np.int64)
    dense[query] = weight
    every = np.sort(rows.dot(dense))
    read = []
    for node, (members, own) in tree.leaves.items():
        own.dot = lambda q, own=own, node=node: (read.append(node), SparseRows.dot(own, q))[1]
    assert tree.search(query, weight, np.ones(20, np.int64))[2].tolist() == every[-20:].tolist()
    assert len(read) < len(tree.leaves) / 2
