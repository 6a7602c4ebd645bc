"""Keys that tell rows apart where ids are missing or repeated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def free_name(docs: DataFrame) -> str:
    """A name that no column of ``docs`` has, whatever its case."""
    return "_" * (1 + max(map(len, docs.columns)))


def row_key(docs: DataFrame) -> Column:
    """A key from id and text: only rows that agree in both share it.

    What an operator finds depends on the text alone, so it holds for all rows of a
    key. Keys sort by id, with missing ids last, and compare equal where both ids are null.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    key = F.struct(F.col("doc_id").isNull(), "doc_id", F.xxhash64("text"), F.xxhash64(F.lit(1), "text"))
    return key.cast(f"struct<missing: boolean, id: {kind}, low: bigint, high: bigint>")
