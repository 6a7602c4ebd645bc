"""Customers recognised in contact details, against a plain union of records. All contacts are made up."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from vitrina.operators import customers as C
from vitrina.plans.customers import unified_customers
from vitrina.sources.tables import SCHEMAS, read_table


def _unified(spark, rows):
    records = spark.createDataFrame(rows, SCHEMAS["customer_records"])
    return {r["customer_id"]: tuple(r)[1:] for r in C.latest_details(C.with_customer(C.clean_records(records))).collect()}


def test_chains_blanks_and_latest_details(spark):
    day = lambda d: dt.datetime(2013, 1, d, tzinfo=dt.timezone.utc)
    rows = [
        (7, "ana  RUIZ", "+51 900-000-001", None, " Calle 1 ", day(1)),
        (7, "ana  RUIZ", "+51 900-000-001", None, " Calle 1 ", day(1)),
        (3, None, "900000001", " ANA@example.org", " ", day(3)),
        (5, "Ana", "12", "ana@example.org ", None, day(2)),
        (9, "Ana", "", " ", None, day(9)),
        (8, "Ana", None, None, None, None),
    ]
    assert _unified(spark, rows) == {
        3: (3, "Ana", "900000001", "ana@example.org", "Calle 1"),
        8: (1, "Ana", None, None, None),
        9: (1, "Ana", None, None, None),
    }
    assert _unified(spark, []) == {}


def test_long_chain_is_one_customer(spark):
    at = dt.datetime(2013, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(100 + i, None, f"9{(i + 1) // 2:08d}", f"m{i // 2}@example.org", None, at) for i in range(300)]
    assert {k: v[0] for k, v in _unified(spark, rows).items()} == {100: 300}


def test_all_records_against_union(spark, base):
    clean = C.clean_records(read_table(spark, base, "customer_records")).collect()
    owner = {r["record_id"]: r["record_id"] for r in clean}

    def top(x):
        while owner[x] != x:
            x = owner[x]
        return x

    holders = defaultdict(list)
    for r in clean:
        for kind in ("phone", "email"):
            if r[kind]:
                holders[kind, r[kind]].append(r["record_id"])
    for first, *others in holders.values():
        for other in others:
            a, b = sorted((top(first), top(other)))
            owner[b] = a
    want = defaultdict(list)
    for r in sorted(clean, key=lambda r: (r["collected_at"], r["record_id"])):
        want[top(r["record_id"])].append(r)
    latest = lambda rows, c: next((r[c] for r in reversed(rows) if r[c]), None)
    found = {tuple(r) for r in unified_customers(spark, base).collect()}
    assert found == {(i, len(rows), *(latest(rows, c) for c in ("name", "phone", "email", "address"))) for i, rows in want.items()}
