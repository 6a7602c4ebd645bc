"""Rounding rules.

The mart mixes two rules: SQL-style rounding of exact decimals, half away
from zero, and NumPy-style rounding of doubles, half to even on the binary
value. Both are reproduced exactly here so that results do not depend on the
engine.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_up(col: Column, places: int = 2) -> Column:
    """Half away from zero on an exact decimal, returned as double."""
    return F.round(col, places).cast("double")


def round_half_even_dec(col: Column, places: int = 2) -> Column:
    """Half to even on an exact decimal, returned as double."""
    return F.bround(col, places).cast("double")


def round_binary_even(col: Column, places: int = 2) -> Column:
    """NumPy's ``round``: ``rint(x * 10**p) / 10**p`` on a double."""
    scale = float(10**places)
    return F.rint(col * F.lit(scale)) / F.lit(scale)


def as_decimal(col: Column, precision: int = 20, scale: int = 0) -> Column:
    return col.cast(f"decimal({precision},{scale})")
