"""The best documents for each search text, by exact BM25-like scores in whole numbers.

Only terms of the search texts matter, so documents become sparse rows over these.
Each task holds the rows it reads in ball trees and searches them for every text,
carrying the scores to beat from one tree to the next. What the tasks found is
ranked in a last step. Search texts are taken in blocks of bounded size.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from vitrina.llm.ball_tree import BallTree, SparseRows
from vitrina.llm.words import slices, split_words, texts_of
from vitrina.session import written

# Search texts handled in one pass over the documents: at most so many, and so many characters
# unless a single text is longer.
BLOCK_ITEMS, BLOCK_CHARS = 1000, 200_000
# Terms held in one tree, and numbers in its centres.
TREE_TERMS, TREE_CELLS = 2_000_000, 4_000_000

# ASCII letters in lower case, digits and all bytes of other characters; the rest is space.
_TERM_BYTES = np.array([b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower()], np.uint8)


def terms_only(texts: pa.Array) -> pa.Array:
    """The texts with their terms in lower case and spaces between them."""
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or ends[0] == ends[-1]:
        return texts
    data = _TERM_BYTES[np.frombuffer(texts.buffers()[2], np.uint8)[ends[0] : ends[-1]]]
    return pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(ends - ends[0]), pa.py_buffer(data))


def _blocks(items: DataFrame) -> Iterator[list[tuple]]:
    """(id, terms) of the search texts, in blocks."""
    block, chars = [], 0
    for row in items.toLocalIterator():
        text = row["item_text"] or ""
        if block and (len(block) == BLOCK_ITEMS or chars + len(text) > BLOCK_CHARS):
            yield block
            block, chars = [], 0
        block.append((row["item_id"], terms_only(pa.array([text], pa.large_string()))[0].as_py().split()))
        chars += len(text)
    if block:
        yield block


def term_rows(docs: DataFrame, terms: list[str]) -> DataFrame:
    """``doc_id``, its ``n`` terms, and which of ``terms`` it holds how often, as packed integers."""
    kind, known = docs.schema["doc_id"].dataType.simpleString(), pa.array(terms, pa.string())

    def read(batches):
        for batch in slices(batches):
            words = split_words(terms_only(texts_of(batch)))
            place = pc.fill_null(pc.index_in(pa.array(words.distinct, pa.string()), known), -1).to_numpy()
            found = place[words.codes].astype(np.int64)
            doc = np.repeat(np.arange(batch.num_rows), np.diff(words.bounds))[found >= 0]
            pairs, times = np.unique(doc * len(terms) + found[found >= 0], return_counts=True)
            cuts = np.searchsorted(pairs, np.arange(batch.num_rows + 1) * len(terms)).tolist()
            held, times = (pairs % len(terms)).astype("<u4"), times.astype("<u4")
            packed = lambda values: pa.array([values[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.diff(words.bounds)), packed(held), packed(times)], names=["doc_id", "n", "terms", "times"])

    return docs.select("doc_id", "text").mapInArrow(read, f"doc_id {kind}, n long, terms binary, times binary")


def document_counts(rows: DataFrame, width: int) -> np.ndarray:
    """In how many documents each term occurs."""
    def count(batches):
        held = np.zeros(width, np.int64)
        for batch in batches:
            held += np.bincount(np.frombuffer(b"".join(batch.column("terms").to_pylist()), "<u4"), minlength=width)
        some = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(held[some])], names=["term", "df"])

    found = np.zeros(width, np.int64)
    for row in rows.select("terms").mapInArrow(count, "term long, df long").groupBy("term").agg(F.sum("df").alias("df")).collect():  # at most `width` rows
        found[row["term"]] = row["df"]
    return found


def _search_block(docs: DataFrame, block: list[tuple], item_kind: DataType, k: int) -> DataFrame:
    terms = sorted({t for _, found in block for t in found})
    at = {t: i for i, t in enumerate(terms)}
    width = max(1, len(terms))
    rows = written(term_rows(docs, terms), "term-rows")
    n_docs, n_terms = rows.select(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in document_counts(rows, width).tolist()]
    queries = []
    for _, found in block:
        times = Counter(at[t] for t in found)
        queries.append((np.array(list(times), np.int64), np.array([n * weights[t] for t, n in times.items()], np.int64)))
    # Balance what a column adds to a query's length against what it adds to distances.
    squares = np.ones(width)
    for columns, values in queries:
        squares[columns] += values.astype(float) ** 2
    scale = squares**0.25
    kind = docs.schema["doc_id"].dataType.simpleString()
    item_ids = pa.array([i for i, _ in block], to_arrow_type(item_kind))

    def search(batches):
        best = np.full((len(queries), k), 1, np.int64)  # a result scores above 0
        held: list[pa.RecordBatch] = []

        def found() -> Iterator[pa.RecordBatch]:
            table = pa.Table.from_batches(held)
            packed, times = (np.frombuffer(b"".join(table[c].to_pylist()), "<u4").astype(np.int64) for c in ("terms", "times"))
            sizes = pc.binary_length(table["terms"]).to_numpy().astype(np.int64) // 4
            length = 75 + 25 * table["n"].to_numpy() * n_docs // n_terms
            values = 1_000_000_000 * times // (1000 * times + 12 * np.repeat(length, sizes))
            most = max(1, TREE_CELLS // width // 2)
            tree = BallTree(SparseRows(sizes, packed, values), scale, max(128, -(-2 * len(sizes) // most)))
            ids = table["doc_id"].combine_chunks()
            rank = np.empty(len(ids), np.int64)
            rank[pc.sort_indices(ids).to_numpy()] = np.arange(len(ids))
            for item, (columns, values) in enumerate(queries):
                if len(columns):
                    which, scores, best[item] = tree.search(columns, values, best[item])
                    first = np.lexsort([rank[which], -scores])[:k]
                    first = first[scores[first] >= best[item][0]]
                    if len(first):
                        own = item_ids.take(pa.array(np.full(len(first), item)))
                        yield pa.RecordBatch.from_arrays([own, ids.take(pa.array(which[first])), pa.array(scores[first])], names=["item_id", "doc_id", "score"])

        size = 0
        for batch in batches:
            batch = batch.filter(pc.greater(pc.binary_length(batch.column("terms")), 0))
            held.append(batch)
            size += sum(len(t) for t in batch.column("terms").to_pylist()) // 4
            if size >= TREE_TERMS:
                yield from found()
                held, size = [], 0
        if size:
            yield from found()

    return rows.mapInArrow(search, f"item_id {item_kind.simpleString()}, doc_id {kind}, score long")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each item: ``item_id, rank, doc_id, score``.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` the columns ``item_id`` and ``text``.
    Equal scores rank by ``doc_id``, nulls last. A null or empty text has no terms: such
    documents don't count and such items have no rows. Repeated documents rank each for
    itself; of rows that share an ``item_id``, the one with the smallest text counts.
    """
    item_kind, doc_kind = items.schema["item_id"].dataType, docs.schema["doc_id"].dataType
    found = docs.sparkSession.createDataFrame([], f"item_id {item_kind.simpleString()}, doc_id {doc_kind.simpleString()}, score long")
    for block in _blocks(items.groupBy("item_id").agg(F.min("text").alias("item_text"))):
        found = found.union(_search_block(docs, block, item_kind, k))
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
