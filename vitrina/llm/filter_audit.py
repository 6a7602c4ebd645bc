"""How text filters interact: what each removes, repeats or loses in every order.

A document's outcome under any order of the filters follows from the set of
filters it fails. So documents are counted once per set of failures, and the
120 orders are read off these few counts.

Only one filter needs other documents: whether a smaller id has the same text.
A counting Bloom sketch of text hashes finds texts that can't repeat: tasks
count cells up to two, the counts are merged, and a text with a cell that was
counted once is unique. Only the other texts are shuffled and compared in full.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrina.session import written

FILTERS = "ABCDE"
MIN_WORDS, MIN_DISTINCT_PERCENT, MAX_CAPITALS_PERCENT = 200, 50, 3
# Cells per document and, as a power of two, at most in all: 64 MB as bits. Past 30 million
# documents a sketch fills up and clears fewer texts; more are then compared in full.
CELLS_PER_ROW, MAX_CELL_BITS = 16, 29
PROBES = 4
_SEGMENT_BITS = 20


def text_failures(text: Column) -> Column:
    """Bits 0 to 3 for the filters that judge a text by itself.

    A: too few words. B: too few different ones. C: too many capitals. D: holds symbols of markup.
    """
    words = F.array_remove(F.split(text, "[ \t-\r]+"), "")
    n_words = F.size(words)
    failed = [
        n_words < MIN_WORDS,
        100 * F.size(F.array_distinct(words)) < MIN_DISTINCT_PERCENT * n_words,
        100 * F.length(F.regexp_replace(text, "[^A-Z]+", "")) > MAX_CAPITALS_PERCENT * F.length(text),
        text.rlike("[#$%&*|]"),
    ]
    return sum((F.when(f, 1 << bit).otherwise(0) for bit, f in enumerate(failed)), F.lit(0))


def _cells(batch: pa.RecordBatch, bits: int) -> np.ndarray:
    """The cells of each row's text hash, all different within a row."""
    low, high = (batch.column(c).to_numpy().view(np.uint64) for c in ("low", "high"))
    step = high | np.uint64(1)
    return np.stack([low + np.uint64(i) * step for i in range(PROBES)], 1) & np.uint64((1 << bits) - 1)


def repeated_cells(hashes: DataFrame, bits: int) -> np.ndarray:
    """The merged sketch of ``low, high``, as bits: whether at least two rows counted a cell."""
    segment = min(bits, _SEGMENT_BITS)

    def count(batches):
        for batch in batches:
            cells, times = np.unique(_cells(batch, bits), return_counts=True)
            part = (cells >> np.uint64(segment)).astype(np.int64)
            inside = (cells & np.uint64((1 << segment) - 1)).astype("<u4")
            edges = np.flatnonzero(np.diff(part, prepend=-1, append=-1))
            spans = list(zip(edges[:-1], edges[1:]))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(part[edges[:-1]]),
                    pa.array([inside[a:b].tobytes() for a, b in spans], pa.binary()),
                    pa.array([inside[a:b][times[a:b] > 1].tobytes() for a, b in spans], pa.binary()),
                ],
                names=["segment", "seen", "again"],
            )

    def merge(batches):
        counts: dict[int, np.ndarray] = {}
        for batch in batches:
            for at, seen, again in zip(*(c.to_pylist() for c in batch.columns)):
                held = counts.setdefault(at, np.zeros(1 << segment, np.uint8))
                for cells in (seen, again):
                    cells = np.frombuffer(cells, "<u4")
                    held[cells] = np.minimum(held[cells] + 1, 2)
        for at, held in counts.items():
            yield pa.RecordBatch.from_arrays([pa.array([at]), pa.array([np.packbits(held > 1, bitorder="little").tobytes()])], names=["segment", "bits"])

    counted = hashes.select("low", "high").mapInArrow(count, "segment long, seen binary, again binary")
    found = np.zeros(max(1, 1 << bits >> 3), np.uint8)
    for row in counted.repartition("segment").mapInArrow(merge, "segment long, bits binary").toLocalIterator():
        at = row["segment"] << segment >> 3
        found[at : at + len(row["bits"])] = np.frombuffer(row["bits"], np.uint8)
    return found


def later_copies(docs: DataFrame, hashes: DataFrame) -> DataFrame:
    """``hashes`` with ``copy``: whether a smaller id has the same text in ``docs``.

    ``docs`` has ``doc_id, text, low, high`` and ``hashes`` the same rows without texts.
    """
    bits = max(10, min(MAX_CELL_BITS, (CELLS_PER_ROW * hashes.count()).bit_length()))
    sketch = docs.sparkSession.sparkContext.broadcast(repeated_cells(hashes, bits))

    def may_repeat(batch: pa.RecordBatch) -> np.ndarray:
        cells = _cells(batch, bits)
        return (sketch.value[(cells >> np.uint64(3)).astype(np.int64)] >> (cells & np.uint64(7)).astype(np.uint8) & 1).all(1)

    def possible(batches):
        for batch in batches:
            yield batch.filter(pa.array(may_repeat(batch)))

    def marked(batches):
        for batch in batches:
            yield batch.append_column("may_repeat", pa.array(may_repeat(batch)))

    texts = docs.select("doc_id", "text", "low", "high").mapInArrow(possible, docs.select("doc_id", "text", "low", "high").schema)
    first = texts.groupBy("text").agg(F.min("doc_id").alias("first_id"), F.first("low").alias("first_low"), F.first("high").alias("first_high"))
    rows = hashes.mapInArrow(marked, hashes.withColumn("may_repeat", F.lit(True)).schema)
    same = (F.col("doc_id") == F.col("first_id")) & (F.col("low") == F.col("first_low")) & (F.col("high") == F.col("first_high"))
    copy = F.col("may_repeat") & F.col("doc_id").isNotNull() & F.col("first_id").isNull()
    return rows.join(first.drop("text"), same, "left").withColumn("copy", copy).select(*hashes.columns, "copy")


MEASURES = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]


def _order_table() -> tuple[pd.DataFrame, np.ndarray]:
    """Every order's steps, and for each step and measure which of the 128 kinds of documents count.

    A kind is its failures in bits 0 to 4, good in bit 5 and toxic in bit 6.
    """
    kind = np.arange(128)
    fails, good, toxic = kind & 31, kind >> 5 & 1 == 1, kind >> 6 == 1
    steps, counted = [], []
    for order in permutations(range(len(FILTERS))):
        before = 0
        for step, number in enumerate(order, 1):
            own = fails >> number & 1 == 1
            gone = fails & before != 0
            removed = own & ~gone
            steps.append(("".join(FILTERS[i] for i in order), step, number))
            before |= 1 << number
            counted.append([fails & before == 0, removed, own & gone, fails == 1 << number, removed & good, removed & toxic])
    return pd.DataFrame(steps, columns=["filter_order", "step", "number"]), np.array(counted, np.int64)


def audit_filters(docs: DataFrame, labels: DataFrame, part: str = "lang") -> DataFrame:
    """One row per part, order of the five filters and step, with counts of documents.

    Returns ``part, filter_order, step, kept, removed, redundant, unique_fails,
    good_lost, toxic_lost, shapley``. ``docs`` needs ``doc_id``, ``text`` and the column
    named by ``part``, whose nulls count as the empty string; ``labels`` needs ``doc_id,
    quality, toxic``. A null text counts as empty. A row without an id is never a
    later copy; repeated rows count each time and aren't copies of each other. Of
    several labels for one id, each that says 1 counts. An empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    full = docs.select(
        "doc_id", text.alias("text"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
        F.xxhash64(text).alias("low"), F.xxhash64(F.lit(1), text).alias("high"),
    )
    rows = written(full.select("doc_id", "part", "low", "high", text_failures(F.col("text")).alias("fails")), "filter-failures")
    marked = later_copies(full, rows)

    says = labels.groupBy(F.col("doc_id").alias("label_id")).agg(
        F.max(F.when(F.col("quality") == 1, 32).otherwise(0)).alias("good"), F.max(F.when(F.col("toxic") == 1, 64).otherwise(0)).alias("toxic")
    )
    # Rows without an id find no label; their hashes spread them over the join's tasks.
    spread = F.when(F.col("doc_id").isNull(), F.col("low")).otherwise(0)
    labelled = marked.withColumn("spread", spread).join(says.withColumn("none", F.lit(0).cast("long")), (F.col("doc_id") == F.col("label_id")) & (F.col("spread") == F.col("none")), "left")
    kind = F.col("fails") + F.when(F.col("copy"), 16).otherwise(0) + F.coalesce("good", F.lit(0)) + F.coalesce("toxic", F.lit(0))
    counts = labelled.groupBy("part", kind.alias("kind")).agg(F.count(F.lit(1)).alias("n"))

    def outcomes(group: pd.DataFrame) -> pd.DataFrame:
        steps, counted = _order_table()
        n = np.zeros(128, np.int64)
        n[group["kind"]] = group["n"]
        found = steps.join(pd.DataFrame(counted @ n, columns=MEASURES))
        found["shapley"] = found.groupby("number")["removed"].transform("sum")
        return found.drop(columns="number").assign(part=group["part"].iloc[0])

    schema = f"part string, filter_order string, step int, {', '.join(f'{m} long' for m in MEASURES)}, shapley long"
    return counts.groupBy("part").applyInPandas(outcomes, schema)
