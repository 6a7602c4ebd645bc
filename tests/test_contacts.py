"""Contact cleansing and consent detection on hand-worked cases."""

from __future__ import annotations

from pyspark.sql import functions as F

from vitrina.operators.contacts import cleanse_contacts, consent, recent_turns

# Made-up contact texts for the test; the numbers are not real phones.
CASES = [
    ("ana torres, 900000001", "Ana Torres", "900000001", "ok"),
    ("ana torres 900000001", "Ana Torres", "900000001", "ok"),
    ("nombre: luis vega, tel: 900 000 002", "Luis Vega", "900000002", "ok"),
    ("ana, +51 900 000 003", "Ana", "900000003", "ok"),
    ("ana +51900000003", "Ana +", "900000003", "ok"),
    ("ana, torres, 900000006", "Ana, Torres,", "900000006", "ok"),
    ("ana, 123456789012", "Ana", "12345678901", "ok"),
    ("ana 123456789012", "Ana 1", "23456789012", "ok"),
    ("o'neil díaz-paz, 510000009", "O'neil Díaz-paz", "510000009", "ok"),
    ("ana, 5190000000", "Ana", "90000000", "short_phone"),
    ("a, 900000005", "A", "900000005", "short_name"),
    ("nombre:, 900000008", "", "900000008", "unparsed"),
    ("ana 900 000 004", "", "", "unparsed"),
    ("900000007", "", "", "unparsed"),
    ("ana ９００００００１０", "Ana", "９００００００１０", "ok"),
]


def test_contact_cases(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(CASES)], "id long, raw_input string")
    rows = {r["id"]: r for r in cleanse_contacts(df).collect()}
    for i, (_, name, phone, reason) in enumerate(CASES):
        r = rows[i]
        assert (r["name"], r["phone"], r["reason"]) == (name, phone, reason), CASES[i][0]
        assert r["is_valid"] == (reason == "ok")


def test_consent_substring_and_whole_words(spark):
    texts = ["necesito", "incorrecto", "no confirmo", "ok", "hola", None, "Sí, dale"]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    sub = [r[0] for r in df.select(consent(F.col("text"))).collect()]
    whole = [r[0] for r in df.select(consent(F.col("text"), whole_words=True)).collect()]
    assert sub == [True, True, True, True, False, False, True]
    assert whole == [False, False, True, True, False, False, True]


def test_recent_turns_keeps_highest(spark):
    rows = [(1, t, "user", f"m{t}") for t in range(8)] + [(2, 0, "user", "x")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    kept = sorted((r["conv_id"], r["turn"]) for r in recent_turns(df, 3).collect())
    assert kept == [(1, 5), (1, 6), (1, 7), (2, 0)]
