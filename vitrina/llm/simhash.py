"""SimHash near-duplicates by covering codes.

A document's fingerprint has a bit set where more than half of its shingles'
hashes have it. To find fingerprints that differ in few bits without comparing
all of them, the bits are cut into parts so small that two linked fingerprints
differ by at most one bit in one of them. In each part, the codewords of a
covering code serve as anchors: every value lies within the covering radius of
one, its home. A fingerprint is replicated to every anchor within that radius
plus one bit, so it meets all its partners at their homes, and fingerprints are
compared in full per anchor.

An anchor with very many fingerprints is dealt out as pairs of blocks. A task
returns a spanning forest of the links it finds, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.llm.row_keys import free_name, row_key
from vitrina.llm.words import slices
from vitrina.operators.components import forest, smallest_reachable
from vitrina.session import written

BITS, SEED = 64, 42
# Fingerprints of one anchor compared in one task; an anchor with more is dealt out in blocks.
BLOCK_ROWS = 16_384
# Bits of a part under the (15, 11) Hamming code, whose covering radius is 1; the others are kept.
CODE_BITS = 15
_PAIRS_AT_ONCE = 1 << 19


def _shingle_hashes(text: str, size: int) -> np.ndarray:
    words = text.encode().lower().split()  # on bytes: only A-Z, only ASCII white space
    if not words:
        return np.empty(0, np.uint64)
    runs = zip(*(words[i:] for i in range(size))) if len(words) >= size else [words]
    return np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, runs), repeat(SEED)), np.uint64)


def _majority(hashes: list[np.ndarray]) -> np.ndarray:
    """For each list of hashes, the bits set in more than half of them."""
    found = np.zeros(len(hashes), np.uint64)
    sizes = np.fromiter(map(len, hashes), np.int64, len(hashes))
    rows = np.flatnonzero(sizes)
    if not len(rows):
        return found
    lanes = np.uint64(0x0001000100010001)
    chunks = [(row, at) for row in rows.tolist() for at in range(0, int(sizes[row]), 65_535)]  # what a 16-bit lane can count
    owner = np.array([row for row, _ in chunks])
    base = np.cumsum(sizes) - sizes
    starts = base[owner] + np.array([at for _, at in chunks])
    flat = np.concatenate(hashes)
    for shift in range(16):
        sums = np.add.reduceat(flat >> np.uint64(shift) & lanes, starts)
        for lane in range(4):
            counts = np.zeros(len(hashes), np.int64)
            np.add.at(counts, owner, (sums >> np.uint64(16 * lane) & np.uint64(0xFFFF)).astype(np.int64))
            found |= (2 * counts > sizes).astype(np.uint64) << np.uint64(16 * lane + shift)
    return found


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id`` and the 64-bit fingerprint of its word shingles, zero without words."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def read(batches):
        for batch in slices(batches):
            hashes = [_shingle_hashes(t or "", shingle_words) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(_majority(hashes).view(np.int64))], names=["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(read, f"doc_id {kind}, fingerprint long")


def _codewords() -> np.ndarray:
    """The 2048 words of the (15, 11) Hamming code: those whose set places XOR to zero."""
    value = np.arange(1 << CODE_BITS)
    places = np.zeros_like(value)
    for bit in range(CODE_BITS):
        places ^= np.where(value >> bit & 1, bit + 1, 0)
    return value[places == 0]


def _nearby() -> tuple[np.ndarray, np.ndarray]:
    """For each 15-bit value, its home codeword, and then all codewords within two bits (-1: none)."""
    value = np.arange(1 << CODE_BITS)
    flips = [0, *(1 << i for i in range(CODE_BITS)), *(1 << i | 1 << j for i in range(CODE_BITS) for j in range(i))]
    is_code = np.zeros(1 << CODE_BITS, bool)
    is_code[_codewords()] = True
    near = np.stack([np.where(is_code[value ^ f], value ^ f, -1) for f in flips], 1)
    near = -np.sort(-near, axis=1)[:, : int((near >= 0).sum(1).max())]
    home = np.zeros_like(value)
    for flip in flips[: CODE_BITS + 1]:
        home = np.where(is_code[value ^ flip], value ^ flip, home)
    return home, near


def anchors_of(prints: np.ndarray, parts: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Batches (row, anchor, whether it is the row's home) for fingerprints.

    An anchor is its part's number, a codeword and the part's other bits.
    """
    home, near = _nearby()
    edges = [BITS * i // parts for i in range(parts + 1)]
    rows = np.arange(len(prints))
    for part, (low, high) in enumerate(zip(edges, edges[1:])):
        value = (prints >> np.uint64(low)).astype(np.int64) & ((1 << high - low) - 1)
        code, rest = value & ((1 << CODE_BITS) - 1), value >> CODE_BITS
        name = lambda rest, code: (rest << CODE_BITS | code) * parts + part
        for column in range(near.shape[1]):
            found = near[code, column]
            some = found >= 0
            yield rows[some], name(rest[some], found[some]), found[some] == home[code[some]]
        for bit in range(high - low - CODE_BITS):  # one bit of the rest, one of the code
            yield rows, name(rest ^ 1 << bit, home[code]), np.zeros(len(rows), bool)


def _compare(table: pa.Table, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between the fingerprints of each anchor, as a spanning forest."""
    group = table["group"].to_numpy()
    prints, at = np.unique(table["fingerprint"].to_numpy(), return_inverse=True)
    bits = prints.view(np.uint64)
    starts = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
    sizes = np.diff(np.append(starts, len(group)))
    homes = np.flatnonzero(table["home"].to_numpy(zero_copy_only=False))
    of = np.searchsorted(starts, homes, "right") - 1
    ends = np.cumsum(sizes[of])
    root = np.arange(len(prints))
    first = 0
    while first < len(homes):
        done = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, done + _PAIRS_AT_ONCE, "right")))
        n = sizes[of[first:last]]
        left = np.repeat(at[homes[first:last]], n)
        right = at[np.arange(n.sum()) + np.repeat(starts[of[first:last]] - (np.cumsum(n) - n), n)]
        close = (np.bitwise_count(bits[left] ^ bits[right]) <= distance) & (left != right)
        root = forest(root, left[close], right[close])
        first = last
    linked = np.flatnonzero(root != np.arange(len(root)))
    return prints[linked], prints[root[linked]]


def linked_fingerprints(prints: DataFrame, distance: int, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Pairs ``a, b`` that connect all of the distinct ``prints`` within ``distance`` bits."""
    parts = distance // 2 + 1  # so that one part differs by at most one bit
    if BITS // parts < CODE_BITS:
        raise ValueError(f"at most {2 * (BITS // CODE_BITS) - 1} differing bits")

    def spread(batches):
        for batch in batches:
            values = batch.column("fingerprint").to_numpy()
            for row, anchor, home in anchors_of(values.view(np.uint64), parts):
                yield pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(values[row]), pa.array(home)], names=["anchor", "fingerprint", "home"])

    spreaded = prints.select("fingerprint").mapInArrow(spread, "anchor long, fingerprint long, home boolean")
    large = spreaded.groupBy("anchor").count().where(F.col("count") > block_rows)
    large = written(large.select("anchor", F.ceil(F.col("count") / block_rows * 2).cast("int").alias("blocks")), "large-anchors")
    if large.isEmpty():
        dealt = spreaded.withColumn("group", F.col("anchor"))
    else:
        own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
        other = F.explode(F.when(F.col("blocks").isNull(), F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.col("blocks") - 1)))
        dealt = (
            spreaded.join(large, "anchor", "left")
            .withColumn("own", F.coalesce(own, F.lit(0)))
            .withColumn("other", other)
            .withColumn("group", F.xxhash64("anchor", F.least("own", "other"), F.greatest("own", "other")))
        )

    def compare(batches):
        held: list[pa.RecordBatch] = []

        def flush(rows: list[pa.RecordBatch]):
            a, b = _compare(pa.Table.from_batches(rows), distance)
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) < 1 << 20:
                continue
            group = batch.column("group")
            last = pc.index(pc.equal(group, group[-1]), True).as_py()  # a group may go on in the next batch
            if last:
                yield flush([*held[:-1], batch.slice(0, last)])
                held = [batch.slice(last)]
        if held:
            yield flush(held)

    return (
        dealt.select("group", "fingerprint", "home")
        .repartition("group")
        .sortWithinPartitions("group")
        .mapInArrow(compare, "a long, b long")
    )


def near_duplicates(docs: DataFrame, shingle_words: int = 4, distance: int = 4) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row.

    Fingerprints that differ in at most ``distance`` bits are linked; a component's
    id is the smallest ``doc_id`` reachable over links. A null or blank text has
    fingerprint zero and is linked like any other. A component whose ids are all null
    has a null id; repeated rows all appear; an empty table gives no rows.
    """
    prints = written(fingerprints(docs, shingle_words), "fingerprints")
    smallest = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    labels = smallest_reachable(linked_fingerprints(smallest, distance))
    rooted = smallest.join(labels, smallest["fingerprint"] == labels["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    component = written(rooted.join(named, "root").select("fingerprint", "component_id"), "components")
    return prints.join(component, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_of_each(docs: DataFrame, shingle_words: int = 4, distance: int = 4) -> DataFrame:
    """The documents, all columns, with one left of each group of near-duplicates.

    It is the one with the smallest id. Ids may be missing or repeated: rows are told
    apart by their texts too, and of rows equal in both, one stays.
    """
    found = near_duplicates(docs.select(row_key(docs).alias("doc_id"), "text"), shingle_words, distance)
    keep = written(
        found.where(F.col("doc_id") == F.col("component_id")).groupBy(F.col("doc_id").alias("kept_key")).agg(F.count(F.lit(1)).alias("copies")),
        "kept-documents",
    )

    def kept(which: str) -> DataFrame:
        keys = keep.where(which).select("kept_key")
        return docs.join(keys, row_key(docs) == keys["kept_key"], "left_semi")

    again, name = kept("copies > 1"), free_name(docs)
    return kept("copies = 1").unionByName(again.withColumn(name, row_key(again)).dropDuplicates([name]).drop(name))
