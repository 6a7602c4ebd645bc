"""Packing of related documents: an exact round trip, no padding, and neighbours that share terms."""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from vitrina.llm import lexical_packing
from vitrina.llm.lexical_packing import LexicalIndex, pack_related
from vitrina.llm.tokens import tokenizer_path

SCHEMA = "doc_id long, text string, length string, start string, offset string"
PATH = tokenizer_path("word_bpe_49k.json")


@pytest.mark.parametrize("shard_rows", [2048, 7])
def test_every_token_lies_in_one_full_sequence(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(lexical_packing, "SHARD_ROWS", shard_rows)
    texts = [None, "", " ", "a b c", "a b c", "river " * 9000, "é 日本 😀", *(f"word{i} of many " * (i % 90) for i in range(300))]
    docs = spark.createDataFrame([(None if i == 3 else i, t, "x", None, "y") for i, t in enumerate(texts)], SCHEMA).repartition(3)
    rows = pack_related(docs, PATH).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    tokenizer = Tokenizer.from_file(PATH)
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        at = 0
        for r in sorted(pieces[None if i == 3 else i], key=lambda r: r["start"]):
            assert (r["start"], r["doc_tokens"]) == (at, len(ids)) and r["length"] > 0
            at += r["length"]
            assert r["ids_crc32"] == zlib.crc32(ids[r["start"] : at].tobytes())
        assert at == len(ids)
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 4096 and at.bit_count() == 1
    assert sum(sum(n for _, n in p) < 4096 for p in sequences.values()) <= 3 * 12


def test_sequences_hold_documents_of_one_subject(spark):
    draw = np.random.default_rng(0)
    subjects = [[f"{a}{b}" for b in ("stone", "river", "lamp", "bread", "cloud", "wheel")] for a in ("red", "blue", "dark", "old")]
    texts = [" ".join(draw.choice(subjects[i % 4], 150)) for i in range(400)]
    rows = pack_related(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1), PATH).collect()
    found = defaultdict(list)
    for r in rows:
        found[r["sequence_id"]].append(r["doc_id"] % 4)
    share = np.mean([max(map(f.count, range(4))) / len(f) for f in found.values() if len(f) > 4])
    assert share > 0.9  # dealt at random, it would be near 0.4


def test_scores_equal_the_formula():
    docs = [np.array(d) for d in ([5, 5, 9], [5, 7, 7, 8], [1, 2], [3, 4, 3], [9, 9, 9, 9, 1])]
    index, seed = LexicalIndex(docs), np.array([9, 7, 7, 100])
    found = index.scores(seed)
    index.keep(np.array([True, False, True, True, True]))
    assert index.scores(seed).tolist() == [s if i != 1 else 0 for i, s in enumerate(found.tolist())]
    mean = np.mean([len(d) for d in docs])
    for doc, score in zip(docs, found):
        want = 0.0
        for term in (9, 7):
            df, tf = sum(term in d for d in docs), int((doc == term).sum())
            want += max(0, np.log((5 - df + 0.5) / (df + 0.5))) * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * len(doc) / mean))
        assert score == pytest.approx(want)


def test_empty_table(spark):
    assert pack_related(spark.createDataFrame([], SCHEMA), PATH).count() == 0
