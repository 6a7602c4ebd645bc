"""Text expressions: Unicode-aware stripping, title-casing, formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Python's str.isspace() set: Unicode White_Space plus the four separators
# U+001C..U+001F.
_SPACE = r"[\s\x{1C}-\x{1F}]"
_EDGE_SPACE = rf"(?U)^{_SPACE}+|{_SPACE}+$"


def strip_unicode(col: Column) -> Column:
    """Remove leading and trailing Unicode white space (tabs included)."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def collapse_spaces(col: Column) -> Column:
    """Strip and turn every run of Unicode white space into one space."""
    return F.regexp_replace(strip_unicode(col), rf"(?U){_SPACE}+", " ")


def title_case(col: Column) -> Column:
    """Title-case every maximal run of letters; other characters unchanged.

    ``men's bib-shorts`` gives ``Men'S Bib-Shorts``: an apostrophe or a
    digit ends a run, unlike ``initcap``, which only splits on spaces.
    """
    runs = F.regexp_extract_all(col, F.lit(r"(\p{L}+|\P{L}+)"), 1)
    cased = F.transform(
        runs,
        lambda r: F.when(
            r.rlike(r"^\p{L}"), F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30)))
        ).otherwise(r),
    )
    return F.when(col.isNull(), F.lit(None).cast("string")).otherwise(F.array_join(cased, ""))


def capitalize_words(col: Column) -> Column:
    """Split on white space; upper-case each word's first character, lower-case the rest."""
    words = F.split(collapse_spaces(col), " ")
    cased = F.transform(
        words, lambda w: F.concat(F.upper(F.substring(w, 1, 1)), F.lower(F.substring(w, 2, 1 << 30)))
    )
    return F.array_join(cased, " ")


def shortest_decimal(col: Column) -> Column:
    """Shortest round-trip decimal text of a double with at least one decimal.

    ``17.8 -> '17.8'``, ``100 -> '100.0'``. Where Spark writes scientific notation,
    the same digits are written out plainly.
    """
    text = col.cast("string")
    part = lambda i: F.regexp_extract(text, r"^(-?)(\d)\.(\d+)E(-?\d+)$", i)
    digits = F.concat(part(2), F.when(part(3) == "0", "").otherwise(part(3)))
    power = F.coalesce(part(4).try_cast("int"), F.lit(0))
    whole = F.rpad(digits, F.greatest(F.length(digits), power + 1), "0")
    rest = F.substring(whole, power + 2, F.length(whole))
    large = F.concat(F.substring(whole, F.lit(1), power + 1), F.lit("."), F.when(rest == "", "0").otherwise(rest))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)
    plain = F.concat(part(1), F.when(power < 0, small).otherwise(large))
    return F.when(text.contains("E"), plain).otherwise(text)


def percent_encode(col: Column) -> Column:
    """UTF-8 percent-encoding leaving letters, digits, ``_.-~`` and ``/`` as they are."""
    encoded = F.url_encode(col)
    encoded = F.replace(encoded, F.lit("+"), F.lit("%20"))
    encoded = F.replace(encoded, F.lit("*"), F.lit("%2A"))
    encoded = F.replace(encoded, F.lit("%7E"), F.lit("~"))
    return F.replace(encoded, F.lit("%2F"), F.lit("/"))


def two_decimals(col: Column) -> Column:
    """A double with two decimals, rounded from its exact binary value (2.675 -> 2.67)."""
    return F.regexp_replace(F.format_number(col, 2), ",", "")
