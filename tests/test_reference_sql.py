"""Catalogue, conversation and order-report queries against their reference SQL."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows
from vitrina.plans import catalog, catalog_sql, orders, orders_sql, sessions


def _cases(module, *plans):
    out = []
    for const in sorted(n for n in dir(module) if n.endswith("_SQL")):
        name = const[: -len("_SQL")].lower()
        plan = next(p for p in plans if hasattr(p, name))
        out.append(pytest.param(getattr(plan, name), getattr(module, const), id=name))
    return out


@pytest.mark.parametrize("query, sql", _cases(catalog_sql, catalog) + _cases(orders_sql, orders, sessions))
def test_matches_reference_sql(spark, base, duck, query, sql):
    assert_same_rows(query(spark, base), duck, sql)
