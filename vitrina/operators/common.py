"""Helpers shared by operators: size-checked broadcast, gapless numbering."""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest row count a side may have to be broadcast without further thought.
BROADCAST_ROWS = 200_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``df`` only when it provably holds at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows. Beyond the bound the frame
    is returned as is, and the planner (with AQE) picks a shuffled join.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def gapless_index(
    df: DataFrame,
    order_col: str,
    out_col: str = "item_id",
    target_rows_per_range: int = 1_000_000,
) -> DataFrame:
    """0-based, gapless, repeat-free position of each row in ``order_col`` order.

    ``order_col`` must be unique. The column is split into ranges at
    approximate quantiles (one small action); each range is numbered by a
    window partitioned on the range, and the ranges' sizes, a table with one
    row per range, give the offsets. No step puts all rows in one task and the
    result does not depend on how the input is partitioned.
    """
    total = df.count()
    ranges = max(1, -(-total // target_rows_per_range))
    edges: list[float] = []
    if ranges > 1:
        probs = [i / ranges for i in range(1, ranges)]
        edges = sorted(set(df.approxQuantile(order_col, probs, 0.0001)))
    with_order = df.withColumn("_order_d", F.col(order_col).cast("double"))
    if edges:
        splits = [float("-inf"), *edges, float("inf")]
        ranged = Bucketizer(splits=splits, inputCol="_order_d", outputCol="_range").transform(
            with_order
        )
    else:
        ranged = with_order.withColumn("_range", F.lit(0.0))
    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(
                Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).select("_range", "_offset")
    numbered = ranged.withColumn(
        "_rn", F.row_number().over(Window.partitionBy("_range").orderBy(order_col))
    )
    return (
        numbered.join(F.broadcast(offsets), "_range")
        .withColumn(out_col, (F.col("_offset") + F.col("_rn") - 1).cast("long"))
        .drop("_range", "_offset", "_rn", "_order_d")
    )


def ordered_positions(
    df: DataFrame,
    order: list,
    out_col: str = "position",
    start: int = 1,
    rows_per_partition: int = 2_000_000,
    dtype: str = "int",
) -> DataFrame:
    """Number rows ``start, start+1, ...`` in a total order given by ``order``.

    ``order`` must end in a unique key so that the order is total. The rows
    are range-partitioned on the whole sort key (so ties of a hot leading
    value still spread over partitions), sorted within partitions and
    checkpointed to the session's shared folder so that the per-partition
    counts and the numbering see identical partitions. Offsets come from a
    table with one row per partition.
    """
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        from vitrina.session import shared_dir

        spark.sparkContext.setCheckpointDir(shared_dir(spark))
    total = df.count()
    parts = max(1, -(-total // rows_per_partition))
    ranged = (
        df.repartitionByRange(parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_part", "_offset")
    numbered = ranged.withColumn(
        "_rn", F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    )
    return (
        numbered.join(F.broadcast(offsets), "_part")
        .withColumn(out_col, (F.col("_offset") + F.col("_rn") - 1 + F.lit(start)).cast(dtype))
        .drop("_part", "_offset", "_rn")
    )


def exact_quantiles(df: DataFrame, column: str, probs: tuple[float, ...]) -> list[float] | None:
    """Values at positions ``p * (n - 1)`` of a column in order, interpolated linearly.

    Equal values are counted first. The counts are split into ranges, whose sums (one row
    each) tell in which range a position lies; only these ranges are then read. No task holds
    all distinct values. None when the column holds only nulls.
    """
    from vitrina.session import written

    values = df.select(F.col(column).alias("value")).where(F.col("value").isNotNull())
    counts = values.groupBy("value").agg(F.count(F.lit(1)).alias("n"))
    ranged = written(counts.repartitionByRange("value").withColumn("range", F.spark_partition_id()), "value-counts")
    sums = ranged.groupBy("range").agg(F.sum("n").alias("n")).orderBy("range").collect()
    total = sum(r["n"] for r in sums)
    if not total:
        return None
    wanted: dict[int, tuple[int, int]] = {}  # position: its range, and its place there
    for position in {int(p * (total - 1) + up) for p in probs for up in (0, 1)}:
        before = 0
        for r in sums:
            if position < before + r["n"]:
                wanted[position] = r["range"], position - before
                break
            before += r["n"]
    upto = F.sum("n").over(Window.partitionBy("range").orderBy("value"))
    near = ranged.where(F.col("range").isin(list({r for r, _ in wanted.values()}))).withColumn("upto", upto)
    found = near.agg(*(F.min(F.when((F.col("range") == r) & (F.col("upto") > place), F.col("value"))).alias(str(at)) for at, (r, place) in wanted.items())).first()
    out = []
    for p in probs:
        position = p * (total - 1)
        low, share = int(position), position - int(position)
        out.append(float(found[str(low)]) * (1 - share) + (float(found[str(low + 1)]) * share if share else 0.0))
    return out


# A key's rows are scanned in blocks of 2**BLOCK_BITS consecutive order values.
BLOCK_BITS = 12

_COMBINE = {"sum": F.sum, "count": F.sum, "max": F.max, "min": F.min, "last": F.max}


def _key_default(dtype: T.DataType) -> F.Column:
    """A non-null stand-in for a null key; a separate flag keeps the two apart."""
    if isinstance(dtype, T.StringType):
        return F.lit("")
    if isinstance(dtype, T.BooleanType):
        return F.lit(False)
    if isinstance(dtype, T.NumericType):
        return F.lit(0).cast(dtype)
    if isinstance(dtype, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        return F.lit("1970-01-01").cast(dtype)
    raise TypeError(f"running_aggregates does not support keys of type {dtype.simpleString()}")


def running_aggregates(
    df: DataFrame,
    keys: list[str],
    order: str,
    specs: dict[str, tuple[str, F.Column, str]],
    block_bits: int | None = None,
) -> DataFrame:
    """Add running aggregates per ``keys`` in ``order``, without one task per key.

    ``specs`` maps an output column to ``(op, column, frame)``: ``op`` is
    ``sum``, ``count`` (non-null values), ``max``, ``min`` or ``last`` (the
    latest non-null value); ``frame`` is ``upto`` (rows up to and including
    this one) or ``before`` (strictly earlier rows). ``order`` is an integral
    column, unique within a key.

    A plain window sends every row of a key to one task, so one key holding a
    third of the data would run as one task. Here each key's rows are cut
    into blocks of ``2**block_bits`` consecutive order values (so a block
    holds at most that many rows). A window partitioned on ``(keys, block)``
    gives each row its in-block value; block totals (a partial aggregation,
    one row per block) are scanned per key into block offsets and joined
    back. Keys are first made non-null (value or a default, plus a null
    flag), so the block windows and the join share one hash partitioning and
    the large side is shuffled once. ``block_bits`` defaults to
    ``BLOCK_BITS``.
    """
    block_bits = BLOCK_BITS if block_bits is None else block_bits
    blk = "_scan_blk"
    part = []
    normalised = {blk: F.shiftright(F.col(order).cast("long"), block_bits)}
    for i, k in enumerate(keys):
        field = df.schema[k]
        normalised[f"_sk_{i}"] = F.coalesce(F.col(k), _key_default(field.dataType))
        part.append(f"_sk_{i}")
        if field.nullable:
            normalised[f"_sn_{i}"] = F.col(k).isNull()
            part.append(f"_sn_{i}")
    part.append(blk)
    values = {}
    for name, (op, col, _) in specs.items():
        if op == "last":
            values[f"_sv_{name}"] = F.when(
                col.isNotNull(), F.struct(F.col(order).alias("o"), col.alias("v"))
            )
        elif op == "count":
            values[f"_sv_{name}"] = F.when(col.isNotNull(), F.lit(1).cast("long")).otherwise(
                F.lit(0).cast("long")
            )
        else:
            values[f"_sv_{name}"] = col
    stamped = df.withColumns(normalised).withColumns(values)

    totals = stamped.groupBy(*part).agg(
        *[_COMBINE[op](f"_sv_{name}").alias(f"_st_{name}") for name, (op, _, _) in specs.items()]
    )
    prior = Window.partitionBy(*part[:-1]).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *part,
        *[
            _COMBINE[op](f"_st_{name}").over(prior).alias(f"_so_{name}")
            for name, (op, _, _) in specs.items()
        ],
    )

    within = Window.partitionBy(*part).orderBy(order)
    frames = {
        "upto": within.rowsBetween(Window.unboundedPreceding, 0),
        "before": within.rowsBetween(Window.unboundedPreceding, -1),
    }
    local = stamped.withColumns(
        {
            f"_sl_{name}": _COMBINE[op](f"_sv_{name}").over(frames[frame])
            for name, (op, _, frame) in specs.items()
        }
    )
    joined = local.join(offsets, part, "left")

    outputs = {}
    for name, (op, _, _) in specs.items():
        here, before = F.col(f"_sl_{name}"), F.col(f"_so_{name}")
        if op in ("sum", "count"):
            both = F.coalesce(here, F.lit(0)) + F.coalesce(before, F.lit(0))
            outputs[name] = both if op == "count" else F.when(
                here.isNotNull() | before.isNotNull(), both
            )
        elif op == "max":
            outputs[name] = F.greatest(here, before)
        elif op == "min":
            outputs[name] = F.least(here, before)
        else:
            outputs[name] = F.greatest(here, before)["v"]
    scratch = [
        c for c in joined.columns if c.startswith(("_sv_", "_sl_", "_so_", "_sk_", "_sn_"))
    ]
    return joined.withColumns(outputs).drop(*scratch, blk)
