"""Shards of near-equal bytes that keep equal texts together.

Texts are ordered by a 64-bit hash, so all rows of one text form an atomic group.
The best contiguous partition has the smallest shard capacity for which filling
shards greedily in that order needs no more shards than there are; a binary
search finds it. The driver holds sums over ranges of hashes, never groups: it
starts with equal ranges and splits only those in which a cut can fall, until
each of these holds a single text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrina.session import written

# Hash bits that the first pass tells apart, and those by which a further pass divides a cell.
FIRST_BITS, PART_BITS = 14, 8
# Cells that one pass divides; with PART_BITS this bounds what it sends to the driver.
SPLIT_CELLS = 512


def _greedy(ends: np.ndarray, capacity: int, shards: int) -> list[int]:
    """Where each shard ends when each takes all that fits; the last is len(ends) if all fit."""
    cuts, filled = [], 0
    for _ in range(shards):
        cuts.append(int(np.searchsorted(ends, filled + capacity, "right")))
        filled = int(ends[cuts[-1] - 1]) if cuts[-1] else 0
    return cuts


def smallest_capacity(sizes: np.ndarray, shards: int) -> int:
    """The smallest capacity for which greedy filling in order needs at most ``shards``."""
    ends = np.cumsum(sizes)
    low, high = max(int(sizes.max()), -(-int(ends[-1]) // shards)), int(ends[-1])
    while low < high:
        middle = (low + high) // 2
        if _greedy(ends, middle, shards)[-1] == len(sizes):
            high = middle
        else:
            low = middle + 1
    return low


def _farthest(ends: np.ndarray, single: np.ndarray, capacity: int, shards: int) -> np.ndarray:
    """The most bytes that each shard and those before it can hold if other cells than ``single`` ones can be cut anywhere."""
    reached = np.zeros(shards + 1, np.int64)
    for i in range(shards):
        full = int(reached[i]) + capacity
        cell = int(np.searchsorted(ends, full, "right"))
        reached[i + 1] = ends[-1] if cell == len(ends) else full if not single[cell] else ends[cell - 1] if cell else 0
    return reached[1:]


def _open_cells(sizes: np.ndarray, single: np.ndarray, capacity: int, shards: int) -> np.ndarray:
    """Which cells the best cuts may divide, if whole cells need ``capacity``."""
    ends = np.cumsum(sizes)
    low, high = max(int(sizes[single].max(initial=1)), -(-int(ends[-1]) // shards)), capacity
    while low < high:
        middle = (low + high) // 2
        if _farthest(ends, single, middle, shards)[-1] == ends[-1]:
            high = middle
        else:
            low = middle + 1
    cuts = np.array(_greedy(ends, low, shards)[:-1], np.int64)
    first = np.concatenate([[0], ends])[cuts]
    last = _farthest(ends, single, capacity, shards)[:-1]
    near = np.zeros(len(sizes), bool)
    for least, most in zip(first, last):
        near |= (ends > least) & (ends - sizes < most)
    return near & ~single


def _parts(rows: DataFrame, first: np.ndarray, last: np.ndarray) -> DataFrame:
    """The rows whose ``key`` lies in one of many ranges, in order and apart, each cut into at most ``2**PART_BITS`` cells."""
    width = last.view(np.uint64) - first.view(np.uint64)
    shift = np.array([max(0, int(w).bit_length() - PART_BITS) for w in width], np.uint64)

    def place(batches):
        for batch in batches:
            key = batch.column("key").to_numpy()
            at = np.searchsorted(first, key, "right") - 1
            inside = (at >= 0) & (key <= last[at])
            key, at = key[inside], at[inside]
            part = (key.view(np.uint64) - first[at].view(np.uint64)) >> shift[at]
            cell = (at << PART_BITS) + part.astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(key), batch.column("size").filter(pa.array(inside))], ["cell", "key", "size"])

    return rows.select("key", "size").mapInArrow(place, "cell long, key long, size long")


def cut_hashes(rows: DataFrame, shards: int) -> list[int]:
    """The last hash of each shard but the last, for rows with ``key`` and ``size``."""
    def sums(some: DataFrame) -> np.ndarray:
        found = some.groupBy("cell").agg(F.sum("size").alias("size"), F.min("key").alias("low"), F.max("key").alias("high")).toArrow()
        return np.column_stack([found.column(c).to_numpy() for c in ("size", "low", "high")]).astype(np.int64)

    cells = sums(rows.withColumn("cell", F.shiftright("key", 64 - FIRST_BITS)))
    while len(cells):
        cells = cells[cells[:, 1].argsort()]
        sizes, single = cells[:, 0], cells[:, 1] == cells[:, 2]
        capacity = smallest_capacity(sizes, shards)
        near = np.flatnonzero(_open_cells(sizes, single, capacity, shards))
        if not len(near):
            return [int(cells[c - 1, 2]) for c in _greedy(np.cumsum(sizes), capacity, shards)[:-1]]
        # The largest first: they leave most room for the cuts. The others may then be clear of any.
        near = np.sort(near[np.argsort(-sizes[near], kind="stable")[:SPLIT_CELLS]])
        finer = sums(_parts(rows, cells[near, 1].copy(), cells[near, 2].copy()))
        cells = np.concatenate([np.delete(cells, near, 0), finer])
    return []


def shard_by_bytes(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Put every document into one of ``shards`` so that the largest shard is as small as can be.

    A document counts the UTF-8 bytes of its text plus one. Returns ``doc_id, size,
    text_crc32, law, shard, slot, grown_shard``; slots run from 0 without gaps in each
    shard. A null text counts and groups as an empty one; repeated rows each get a
    slot; shards may stay empty when one text outweighs an even share.
    """
    text = F.coalesce("text", F.lit(""))
    rows = written(
        docs.select(
            "doc_id",
            (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.xxhash64(text).alias("key"),
            F.spark_partition_id().alias("block"),
        ),
        "sizes",
    )
    cuts = cut_hashes(rows, shards)
    shard = sum((F.when(F.col("key") > cut, 1).otherwise(0) for cut in cuts), F.lit(0))
    dealt = rows.withColumn("shard", shard)
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (
        dealt.groupBy("shard", "block")
        .agg(F.count(F.lit(1)).alias("n"))
        .select("shard", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    )
    within = Window.partitionBy("shard", "block").orderBy("doc_id", "key")
    return (
        dealt.withColumn("place", F.row_number().over(within))
        .join(earlier, ["shard", "block"])
        .select(
            "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
            (F.col("earlier") + F.col("place") - 1).alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
        )
    )
