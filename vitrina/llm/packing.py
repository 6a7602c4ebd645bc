"""Best-fit packing of documents into training sequences.

The fewest sequences for given piece lengths is the configuration linear
program: choose how often to use each way of filling one sequence so that all
pieces are covered. Only the length histogram matters, whose size is the
capacity, so the program is solved on the driver: a knapsack over prices finds,
for each length, the best sequence that holds it, and multiplicative weights
raise the prices of lengths that end up in badly filled sequences. The amounts are
rounded down, and the few pieces left over are placed longest first.

The tables stay distributed: each piece gets its rank among the pieces of its
length, and the plan says which ranks go to which sequences.
"""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrina.llm.tokens import text_encoder
from vitrina.llm.words import ENCODED_SLICE_BYTES, slices, texts_of
from vitrina.session import written

END_ID = 0
# The most rounds of one solution, and how fast prices follow what is covered in it.
TURNS, STEP = 200, 0.0005
# Into how many parts each solution is dealt: finely at first, then coarsely with better prices.
ROUNDS = (TURNS, 5, 5, 5, 5, 5, 5)
# A plan is good enough at so many times the sequences that the pieces would fill without a gap.
CLOSE_ENOUGH = 1.002


def cut_documents(docs: DataFrame, tokenizer: str, capacity: int) -> DataFrame:
    """Each document's ids and an end id, cut into pieces of at most ``capacity`` ids.

    ``place`` is a piece's rank among the pieces of its length in its ``block``,
    the task that made it.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, block int, place long"

    def cut(batches):
        encoder, seen = text_encoder(tokenizer), np.zeros(capacity + 1, np.int64)
        block, end = TaskContext.get().partitionId(), np.array([END_ID], "<u4")
        for batch in slices(batches, ENCODED_SLICE_BYTES):
            rows, piece, start, length, crc = [], [], [], [], []
            for row, ids in enumerate(encoder.ids(texts_of(batch))):
                ids = np.append(ids, end)
                for k, at in enumerate(range(0, len(ids), capacity)):
                    part = ids[at : at + capacity]
                    rows.append(row), piece.append(k), start.append(at), length.append(len(part))
                    crc.append(zlib.crc32(part.tobytes()))
            sizes = np.array(length, np.int64)
            order = np.argsort(sizes, kind="stable")
            ranked = sizes[order]
            place = np.empty(len(sizes), np.int64)
            place[order] = np.arange(len(sizes)) - np.searchsorted(ranked, ranked) + seen[ranked]
            seen += np.bincount(sizes, minlength=capacity + 1)
            columns = [pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(sizes), pa.array(crc, pa.int64())]
            columns += [pa.array(np.full(len(sizes), block, np.int32)), pa.array(place)]
            ids = batch.column("doc_id").take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays([ids, *columns], names=["doc_id", "piece", "start", "length", "ids_crc32", "block", "place"])

    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def _priced_fills(prices: np.ndarray) -> np.ndarray:
    """Unbounded knapsack: for each room, the length to place first at the highest price (0: none)."""
    best, first = np.zeros(len(prices)), np.zeros(len(prices), np.int64)
    for room in range(1, len(prices)):
        gains = prices[1 : room + 1] + best[room - 1 :: -1]
        pick = int(gains.argmax())
        if gains[pick] > 0:
            best[room], first[room] = gains[pick], pick + 1
    return first


def solve_configurations(counts: np.ndarray, prices: np.ndarray, rounds: int) -> tuple[dict[tuple[int, ...], float], np.ndarray]:
    """How often to use each way of filling a sequence, as fractions, and how dear each length was.

    ``counts[l]`` pieces have length l; the last length is the capacity. Each round
    covers an even part of what is left, led by the longest pieces, which have the
    fewest partners, and at prices that rise for lengths that lag behind; what ``TURNS`` rounds don't cover is left over. A length is dear by the factor by which the sequences that hold
    it are larger than their pieces.
    """
    capacity = len(counts) - 1
    left, sizes = counts.astype(float), np.arange(capacity + 1)
    used: Counter[tuple[int, ...]] = Counter()
    dear = np.zeros(capacity + 1)
    for turn in range(TURNS):
        if not len(open_ := np.flatnonzero(left)):
            break
        behind = np.divide(left, counts, out=np.zeros(capacity + 1), where=counts > 0)
        prices = prices * np.exp(STEP * (behind - np.average(behind, weights=counts * sizes)))
        first = _priced_fills(np.where(left > 0, prices, -1.0))
        goal = left @ sizes / max(1, rounds - turn)
        for length in open_[::-1].tolist():
            fill, room = [length], capacity - length
            while room and first[room]:
                fill.append(int(first[room]))
                room -= fill[-1]
            need = Counter(fill)
            amount = min(left[size] / n for size, n in need.items())
            if amount > 1e-9:
                used[tuple(sorted(fill, reverse=True))] += amount
                for size, n in need.items():
                    left[size] -= amount * n
                    dear[size] += amount * n / counts[size] * capacity / (capacity - room)
                goal -= amount * (capacity - room)
                if goal <= 0:
                    break
        left[left <= 1e-9] = 0
    return used, np.where(counts > 0, dear + left / np.maximum(counts, 1), 1.0)


def _fullest(left: np.ndarray) -> tuple[int, ...]:
    """The longest piece left, with those others that fill its sequence best (a subset sum in bits)."""
    sizes = np.flatnonzero(left).tolist()
    room = len(left) - 1 - sizes[-1]
    reached, steps = 1, []
    for size in sizes:
        if size > room or reached >> room & 1:
            break
        n, some = min(int(left[size]) - (size == sizes[-1]), room // size), 1
        while n > 0:
            some = min(some, n)
            steps.append((reached, size, some))
            reached |= (reached << size * some) & ((2 << room) - 1)
            n, some = n - some, 2 * some
    fill, at = [sizes[-1]], reached.bit_length() - 1
    for before, size, some in reversed(steps):
        if not before >> at & 1:
            fill += [size] * some
            at -= size * some
    return tuple(fill)


def _rounded(solved: dict[tuple[int, ...], float], counts: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Whole numbers of sequences: the amounts rounded down, then up while pieces last, then what is left."""
    left, fills = counts.copy(), []

    def use(fill: tuple[int, ...], times: int) -> None:
        need = Counter(fill)
        times = min([times, *(int(left[size]) // n for size, n in need.items())])
        if times > 0:
            fills.append((fill, times))
            for size, n in need.items():
                left[size] -= n * times

    least = (counts @ np.arange(len(counts))) / max(1.0, sum(solved.values()))  # an average fill
    good = {fill: amount for fill, amount in solved.items() if sum(fill) >= min(least, len(counts) - 1)}
    for fill, amount in good.items():
        use(fill, int(amount + 1e-9))
    for fill in sorted(good, key=lambda f: (-sum(f), int(good[f]) - good[f], f)):
        use(fill, 1)
    while left.any():
        fill = _fullest(left)
        use(fill, max(1, min(int(left[size]) // n for size, n in Counter(fill).items()) // 2))
    return fills


def plan_sequences(counts: np.ndarray) -> np.ndarray:
    """Rows (length, first rank, first sequence, offset) that place every piece.

    The pieces of a length from one row's first rank to the next row's go to
    consecutive sequences, at the row's offset. The number of rows depends on
    the capacity, not on how many pieces there are.

    Prices start in proportion to length. While the plan needs clearly more sequences
    than the pieces would fill, the price of each length is multiplied by how dear it
    was, and the program is solved again; the best plan counts.
    """
    capacity = len(counts) - 1
    sizes = np.arange(capacity + 1)
    prices, enough = sizes / capacity, 1 + CLOSE_ENOUGH * (counts @ sizes) / capacity
    number = lambda fills: sum(times for _, times in fills)
    fills: list[tuple[tuple[int, ...], int]] | None = None
    for rounds in ROUNDS:
        solved, dear = solve_configurations(counts, prices, rounds)
        found = _rounded(solved, counts)
        fills = found if fills is None or number(found) < number(fills) else fills
        if number(fills) <= enough:
            break
        prices = prices * dear
    rows, rank, sequence = [], np.zeros(capacity + 1, np.int64), 0
    for fill, times in fills:
        offset = 0
        for size in fill:
            rows.append((size, int(rank[size]), sequence, offset))
            rank[size] += times
            offset += size
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048) -> DataFrame:
    """Place every document, with an end id, into as few sequences as possible.

    Only documents longer than ``capacity`` are cut. Returns one row per piece:
    ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``. A null text
    counts as empty and gives a piece of just the end id; repeated rows are packed
    each for itself; an empty table gives no rows.
    """
    pieces = written(cut_documents(docs, tokenizer, capacity), "pieces")
    groups = pieces.groupBy("length", "block").agg(F.count(F.lit(1)).alias("n"))
    counts = np.zeros(capacity + 1, np.int64)
    for row in groups.groupBy("length").agg(F.sum("n").alias("n")).collect():  # at most `capacity` rows
        counts[row["length"]] = row["n"]
    plan = plan_sequences(counts)
    keys = plan[:, 0] << 40 | plan[:, 1]

    before = Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    earlier = groups.select("length", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))

    @F.pandas_udf("sequence_id long, offset long")
    def placed(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        row = np.searchsorted(keys, length.to_numpy() << 40 | rank.to_numpy(), "right") - 1
        return pd.DataFrame({"sequence_id": plan[row, 2] + rank.to_numpy() - plan[row, 1], "offset": plan[row, 3]})

    return (
        pieces.join(earlier, ["length", "block"])
        .withColumn("placed", placed("length", F.col("earlier") + F.col("place")))
        .select("doc_id", "piece", "start", "length", "ids_crc32", "placed.sequence_id", "placed.offset")
    )
