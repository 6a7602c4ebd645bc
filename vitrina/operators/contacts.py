"""Contact cleansing: split raw contact texts into name and phone, normalise, validate.

All steps are regular-expression and string expressions over a column, so a
table of millions of contacts is cleaned without leaving the JVM. Digits are
Unicode decimal digits (``(?U)\\d``), as written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.functions.text import capitalize_words, strip_unicode

_TRAILING_PHONE = r"(?sU)^(.*?)(\d{9,11})\s*$"
_LABEL = r"(?iU)^(nombre|name|cliente|client)\s*:\s*"
_NON_DIGIT = r"(?U)\D"


def with_split_contact(df: DataFrame, raw: str = "raw_input") -> DataFrame:
    """Add ``raw_name`` and ``raw_phone``: comma form first, trailing-digits form second."""
    text = strip_unicode(F.coalesce(F.col(raw), F.lit("")))
    parts = F.split(text, ",", -1)
    comma_name = strip_unicode(F.element_at(parts, 1))
    second_digits = F.regexp_replace(F.coalesce(F.get(parts, 1), F.lit("")), _NON_DIGIT, "")
    comma_phone = F.when(F.length(second_digits) >= 9, F.substring(second_digits, 1, 11)).otherwise(
        F.lit("")
    )
    comma_ok = text.contains(",") & (F.length(comma_name) > 0) & (F.length(comma_phone) > 0)
    tail_name = strip_unicode(F.regexp_extract(text, _TRAILING_PHONE, 1))
    tail_phone = F.regexp_extract(text, _TRAILING_PHONE, 2)
    tail_ok = (F.length(tail_phone) > 0) & (F.length(tail_name) > 0)
    return df.withColumns(
        {
            "raw_name": F.when(comma_ok, comma_name).when(tail_ok, tail_name).otherwise(F.lit("")),
            "raw_phone": F.when(comma_ok, comma_phone)
            .when(tail_ok, tail_phone)
            .otherwise(F.lit("")),
        }
    )


def normalize_name(col: F.Column) -> F.Column:
    """Drop a leading label, collapse white space, capitalise each word."""
    unlabelled = F.regexp_replace(strip_unicode(col), _LABEL, "")
    return capitalize_words(unlabelled)


def normalize_phone(col: F.Column, country_prefix: str = "51") -> F.Column:
    """Keep digits; drop a leading country prefix when more than nine digits remain."""
    digits = F.regexp_replace(col, _NON_DIGIT, "")
    return F.when(
        digits.startswith(country_prefix) & (F.length(digits) > 9),
        F.substring(digits, len(country_prefix) + 1, 1 << 30),
    ).otherwise(digits)


def validation_reason(name: F.Column, phone: F.Column) -> F.Column:
    """First failing check, or ``ok``."""
    return (
        F.when((F.length(name) == 0) | (F.length(phone) == 0), "unparsed")
        .when(F.length(name) < 2, "short_name")
        .when(F.length(phone) < 9, "short_phone")
        .when(~phone.rlike(r"(?U)^\d+$"), "not_numeric")
        .otherwise("ok")
    )


def cleanse_contacts(df: DataFrame, raw: str = "raw_input", country_prefix: str = "51") -> DataFrame:
    """Split, normalise and validate; adds raw_name, raw_phone, name, phone, is_valid, reason."""
    split = with_split_contact(df, raw)
    named = split.withColumns(
        {
            "name": normalize_name(F.col("raw_name")),
            "phone": normalize_phone(F.col("raw_phone"), country_prefix),
        }
    )
    reason = validation_reason(F.col("name"), F.col("phone"))
    return named.withColumn("reason", reason).withColumn("is_valid", F.col("reason") == "ok")


# Words whose presence in a lower-cased message counts as consent.
CONSENT_WORDS = ("sí", "si", "confirmo", "ok", "dale", "yes", "afirmativo", "correcto")


def consent(text: F.Column, words=CONSENT_WORDS, whole_words: bool = False) -> F.Column:
    """True when the lower-cased text contains a consent word (as a substring by default)."""
    low = F.lower(text)
    if whole_words:
        pattern = r"(?U)(?<!\p{L})(" + "|".join(words) + r")(?!\p{L})"
        hit = low.rlike(pattern)
    else:
        hit = F.lit(False)
        for w in words:
            hit = hit | low.contains(w)
    return F.coalesce(hit, F.lit(False))


def recent_turns(messages: DataFrame, limit: int = 20) -> DataFrame:
    """The ``limit`` highest turns of each conversation (ties by role, then text)."""
    from pyspark.sql import Window

    w = Window.partitionBy("conv_id").orderBy(
        F.col("turn").desc(), F.col("role").asc_nulls_first(), F.col("text").asc_nulls_first()
    )
    return (
        messages.withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") <= limit)
        .drop("_rn")
    )
