"""Blocked running aggregates against a brute-force scan, with many small blocks."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from vitrina.operators import common
from vitrina.operators.common import running_aggregates


def _rows(seed: int):
    rng = random.Random(seed)
    rows = []
    # Keys include nulls and one hot key holding most rows.
    for g, size in [("hot", 60), ("a", 5), (None, 7), ("b", 1)]:
        for h in (0, None):
            seqs = rng.sample(range(0, 200), size)
            for s in seqs:
                v = rng.choice([None, rng.randint(-5, 9)])
                t = rng.choice([None, f"t{rng.randint(0, 99)}"])
                rows.append((g, h, s, v, t))
    return rows


def _brute(rows, op, field, frame):
    out = {}
    groups: dict = {}
    for r in rows:
        groups.setdefault((r[0], r[1]), []).append(r)
    for key, members in groups.items():
        members.sort(key=lambda r: r[2])
        for i, r in enumerate(members):
            window = members[: i + 1] if frame == "upto" else members[:i]
            vals = [m[field] for m in window if m[field] is not None]
            if op == "sum":
                res = sum(vals) if vals else None
            elif op == "count":
                res = len(vals)
            elif op == "max":
                res = max(vals) if vals else None
            elif op == "min":
                res = min(vals) if vals else None
            else:
                res = vals[-1] if vals else None
            out[(key, r[2])] = res
    return out


@pytest.mark.parametrize("block_bits", [0, 2, 12])
def test_running_matches_brute_force(spark, block_bits):
    rows = _rows(7)
    df = spark.createDataFrame(rows, "g string, h int, seq long, v int, t string")
    specs = {}
    for op in ("sum", "count", "max", "min", "last"):
        for frame in ("upto", "before"):
            specs[f"{op}_{frame}"] = (op, F.col("v"), frame)
    specs["last_text"] = ("last", F.col("t"), "before")
    got = running_aggregates(df, ["g", "h"], "seq", specs, block_bits=block_bits).collect()
    assert len(got) == len(rows)
    for name, (op, _, frame) in specs.items():
        field = 4 if name == "last_text" else 3
        want = _brute(rows, op, field, frame)
        for r in got:
            assert r[name] == want[((r["g"], r["h"]), r["seq"])], (name, r)


def test_session_script_with_tiny_blocks(spark, monkeypatch):
    """The worked session script gives the same replay when every block holds two seqs."""
    from tests.test_sessions import _replay

    def table(out, name, cols):
        return sorted(tuple(r) for r in out[name].select(*cols).collect())

    wide = _replay(spark)
    monkeypatch.setattr(common, "BLOCK_BITS", 1)
    narrow = _replay(spark)
    for name, cols in [
        ("cart", ["seq", "outcome", "line_quantity", "cart_total"]),
        ("context", ["seq", "epoch", "last_search_seq", "top_item_id", "awaiting"]),
        ("confirmations", ["seq", "confirm_status", "customer_name"]),
        ("orders", ["order_id", "total_items", "total_amount", "items"]),
        ("summary", ["epoch", "line_count", "cart_total", "last_order_id"]),
    ]:
        assert table(wide, name, cols) == table(narrow, name, cols), name
