"""Differential tests of the text expressions against Python's own behaviour."""

from __future__ import annotations

import urllib.parse

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from vitrina.functions.text import (
    capitalize_words,
    percent_encode,
    shortest_decimal,
    strip_unicode,
    title_case,
    two_decimals,
)

ALPHABET = "abcXYZ ñÁéü'-,.09 \t"


def _eval(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet=ALPHABET, max_size=20), min_size=1, max_size=20))
def test_title_case_matches_python(spark, values):
    got = _eval(spark, values, lambda c: title_case(strip_unicode(c)))
    assert got == [v.strip().title() for v in values]


def test_title_case_examples(spark):
    got = _eval(spark, ["men's bib-shorts", "HL mountain-200 black, 42", None, ""], title_case)
    assert got == ["Men'S Bib-Shorts", "Hl Mountain-200 Black, 42", None, ""]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet="ab Z'-é", max_size=15), min_size=1, max_size=10))
def test_capitalize_words_matches_python(spark, values):
    got = _eval(spark, values, capitalize_words)
    assert got == [" ".join(w.capitalize() for w in v.split()) for v in values]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(max_size=12), min_size=1, max_size=10))
def test_percent_encode_matches_quote(spark, values):
    got = _eval(spark, values, percent_encode)
    assert got == [urllib.parse.quote(v) for v in values]


def test_percent_encode_example(spark):
    assert _eval(spark, ["a b*~/+é"], percent_encode) == ["a%20b%2A~/%2B%C3%A9"]


@pytest.mark.parametrize("value", [2.675, 1.005, 0.125, 100.0, 17.8, 123456.785, 0.0])
def test_two_decimals_matches_python(spark, value):
    df = spark.createDataFrame([(value,)], "v double")
    assert df.select(two_decimals(F.col("v"))).first()[0] == f"{value:.2f}"


@pytest.mark.parametrize("value", [17.8, 100.0, 0.1, 1234.5678, 99.99])
def test_shortest_decimal_matches_repr(spark, value):
    df = spark.createDataFrame([(value,)], "v double")
    assert df.select(shortest_decimal(F.col("v"))).first()[0] == repr(value)
