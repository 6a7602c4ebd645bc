"""The filter audit against a plain replay of every order over every document."""

from __future__ import annotations

import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest

from vitrina.llm import filter_audit

# Texts made up for the test, each failing another set of filters.
VARIED = " ".join(f"word{i}" for i in range(220))
TEXTS = [VARIED, VARIED, VARIED + " #", "a " * 300, "a " * 300, "ABC def", None, "", " \x0b\n", "x\x1cy & z", VARIED.upper(), "é" * 5000, VARIED + " 😀"]
SCHEMA = "doc_id long, text string, lang string, part string, low string, first_id string, fails string"


def replay(docs, labels):
    """Count by applying each order to each document, one step at a time."""
    good = {i for i, q, _ in labels if q == 1 and i is not None}
    toxic = {i for i, _, t in labels if t == 1 and i is not None}
    failed = []
    for i, text, lang in docs:
        text = text or ""
        words = re.findall("[^ \t-\r]+", text)
        copy = i is not None and any(j is not None and j < i and (other or "") == text for j, other, _ in docs)
        fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search("[#$%&*|]", text)), "E": copy}
        failed.append((i, lang or "", {f for f, bad in fails.items() if bad}))
    found, shapley = {}, Counter()
    for part in {lang for _, lang, _ in failed}:
        for order in map("".join, permutations("ABCDE")):
            left = [(i, f) for i, lang, f in failed if lang == part]
            gone = []
            for step, name in enumerate(order, 1):
                removed = [(i, f) for i, f in left if name in f]
                redundant = sum(name in f for _, f in gone)
                left = [(i, f) for i, f in left if name not in f]
                gone += removed
                only = sum(f == {name} for _, lang, f in failed if lang == part)
                found[part, order, step] = [len(left), len(removed), redundant, only, sum(i in good for i, _ in removed), sum(i in toxic for i, _ in removed)]
                shapley[part, name] += len(removed)
    return {key: (*values, shapley[key[0], key[1][key[2] - 1]]) for key, values in found.items()}


@pytest.mark.parametrize("cell_bits", [29, 3])
def test_audit_equals_a_replay(spark, monkeypatch, cell_bits):
    monkeypatch.setattr(filter_audit, "MAX_CELL_BITS", cell_bits)
    ids = [7, 3, 4, 5, 6, 1, 2, 9, None, 8, 10, 11, 12]
    langs = ["en", None, "en", "", "de"]
    docs = [(i, t, langs[k % 5]) for k, (i, t) in enumerate(zip(ids, TEXTS))]
    docs += [(7, VARIED, "en"), (None, VARIED, "en"), (50, TEXTS[11], "de"), (51, TEXTS[11], "de")]
    labels = [(7, 1, 0), (5, 0, 1), (6, 1, 1), (6, 0, 0), (11, None, 1), (99, 1, 1), (None, 1, 1)]
    rows = spark.createDataFrame([(*d, None, "x", "y", None) for d in docs], SCHEMA).repartition(4)
    found = filter_audit.audit_filters(rows, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    assert {(r["part"], r["filter_order"], r["step"]): tuple(r)[3:] for r in found.collect()} == replay(docs, labels)


def test_empty_tables_give_no_rows(spark):
    docs, labels = spark.createDataFrame([], SCHEMA), spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_filters(docs, labels).count() == 0


def test_sketch_marks_every_repeated_cell(spark):
    low = np.random.default_rng(3).integers(0, 1 << 40, 5000)
    rows = spark.createDataFrame([(int(x), int(x) * 7) for x in [*low, *low[:40]]], "low long, high long").repartition(5)
    bits = np.unpackbits(filter_audit.repeated_cells(rows, 21), bitorder="little")
    counts = Counter((int(x) + i * (int(x) * 7 | 1)) % (1 << 21) for x in [*low, *low[:40]] for i in range(filter_audit.PROBES))
    assert set(np.flatnonzero(bits)) == {c for c, n in counts.items() if n > 1}
