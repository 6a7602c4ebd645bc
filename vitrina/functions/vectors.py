"""Vector expressions on ``array<float>`` columns, evaluated in the JVM."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def squared_norm(v: Column) -> Column:
    """Sum of squares in double precision, added in element order."""
    return F.aggregate(v, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double"))


def with_padded_unit(df: DataFrame, src: str, out: str, pad: int) -> DataFrame:
    """Add ``out``: ``src`` with ``pad`` zeros appended, divided by its norm when positive.

    The norm is repeated into an array and zipped with the vector, so it is
    computed once per row: a lambda that referred to it directly would
    evaluate it again for every element.
    """
    padded = F.concat(F.col(src), F.array_repeat(F.lit(0.0).cast("float"), pad))
    staged = df.withColumn("_padded", padded).withColumn(
        "_norm", F.sqrt(squared_norm(F.col("_padded")))
    )
    scaled = F.zip_with(
        F.col("_padded"),
        F.array_repeat(F.col("_norm"), F.size("_padded")),
        lambda x, n: (x.cast("double") / n).cast("float"),
    )
    return staged.withColumn(
        out,
        F.when(F.col("_norm") > 0, scaled)
        .otherwise(F.col("_padded"))
        .cast(T.ArrayType(T.FloatType())),
    ).drop("_padded", "_norm")
