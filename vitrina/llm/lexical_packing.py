"""Training sequences of related documents, filled from a sharded BM25 index.

Each task indexes the token ids of the documents it reads, shard by shard. A window
starts with a seed document and takes its best unused neighbours in the shard until
it is full. The last one is cut; its rest is the next window's seed. A window that
outlasts its shard goes on in the next one, so only a task's very last tokens can
leave room, and these are laid in windows of powers of two.

A shard holds at most ``SHARD_ROWS`` documents, so memory and time per document
don't depend on how many there are.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from vitrina.llm.tokens import text_encoder
from vitrina.llm.words import ENCODED_SLICE_BYTES, slices, texts_of

END_ID = 2
SHARD_ROWS = 2048
# The usual BM25 settings: how fast repeats saturate, and how far length counts.
K1, B = 1.2, 0.75


class LexicalIndex:
    """A BM25 inverted index of a shard, over token ids."""

    def __init__(self, docs: list[np.ndarray]):
        self.n = len(docs)
        sizes = np.fromiter(map(len, docs), np.int64, self.n)
        keys, times = np.unique(np.concatenate(docs).astype(np.int64) * self.n + np.repeat(np.arange(self.n), sizes), return_counts=True)
        terms, self.docs = keys // self.n, keys % self.n
        self.terms, self.starts, self.sizes = np.unique(terms, return_index=True, return_counts=True)
        # A term in half the documents or more tells nothing and weighs nothing.
        weight = np.maximum(0, np.log((self.n - self.sizes + 0.5) / (self.sizes + 0.5)))
        self.telling = weight > 0
        self.impact = np.repeat(weight, self.sizes) * times * (K1 + 1) / (times + K1 * (1 - B + B * sizes[self.docs] / sizes.mean()))

    def scores(self, seed: np.ndarray) -> np.ndarray:
        """The score of each document for the terms of ``seed``."""
        wanted = np.unique(seed)
        at = np.minimum(np.searchsorted(self.terms, wanted), len(self.terms) - 1)
        at = at[(self.terms[at] == wanted) & self.telling[at]]
        sizes = self.sizes[at]
        places = np.arange(sizes.sum()) + np.repeat(self.starts[at] - (np.cumsum(sizes) - sizes), sizes)
        return np.bincount(self.docs[places], self.impact[places], self.n)

    def keep(self, wanted: np.ndarray) -> None:
        """Drop the postings of other documents; the scores of the wanted ones stay as they are."""
        kept = wanted[self.docs]
        before = np.concatenate([[0], np.cumsum(kept)])
        self.sizes = before[self.starts + self.sizes] - before[self.starts]
        self.starts = before[self.starts]
        self.docs, self.impact = self.docs[kept], self.impact[kept]


class _Packer:
    """Fills windows and holds the pieces of closed ones until they are taken."""

    def __init__(self, capacity: int, first_sequence: int):
        self.capacity, self.sequence = capacity, first_sequence
        self.window: list[tuple] = []  # (doc_id, start, ids, doc_tokens)
        self.room, self.seed = capacity, None
        self.closed: list[tuple] = []

    def _close(self, window: list[tuple]) -> None:
        offset = 0
        for doc_id, start, ids, doc_tokens in window:
            self.closed.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes()), doc_tokens, self.sequence, offset))
            offset += len(ids)
        self.sequence += 1

    def _place(self, doc_id, ids: np.ndarray) -> None:
        """Lay ``ids`` into the window and, while they fill it, into next ones of their own."""
        start = 0
        while start < len(ids):
            if not self.window:
                self.seed = ids
            part = ids[start : start + self.room]
            self.window.append((doc_id, start, part, len(ids)))
            self.room -= len(part)
            start += len(part)
            if not self.room:
                self._close(self.window)
                self.window, self.room = [], self.capacity

    def add(self, doc_ids: list, docs: list[np.ndarray]) -> None:
        """Place every document of a shard."""
        index, unused = LexicalIndex(docs), np.ones(len(docs), bool)
        first, indexed = 0, len(docs)
        while first < len(docs):
            if not self.window:
                unused[first] = False
                self._place(doc_ids[first], docs[first])
            else:
                near = np.flatnonzero(unused)
                if len(near) < 0.8 * indexed:
                    index.keep(unused)
                    indexed = len(near)
                near = near[np.argsort(-index.scores(self.seed)[near], kind="stable")]
                sequence = self.sequence
                for doc in near.tolist():
                    unused[doc] = False
                    self._place(doc_ids[doc], docs[doc])
                    if self.sequence != sequence:
                        break
            while first < len(docs) and not unused[first]:
                first += 1

    def finish(self) -> None:
        """Lay what is left of the last window into windows of powers of two."""
        left = self.capacity - self.room
        for size in (1 << bit for bit in range(left.bit_length() - 1, -1, -1) if left >> bit & 1):
            part = []
            while size:
                doc_id, start, ids, doc_tokens = self.window.pop(0)
                part.append((doc_id, start, ids[:size], doc_tokens))
                if len(ids) > size:
                    self.window.insert(0, (doc_id, start + size, ids[size:], doc_tokens))
                size -= len(part[-1][2])
            self._close(part)


def pack_related(docs: DataFrame, tokenizer: str, capacity: int = 4096) -> DataFrame:
    """Place every document, with an end id, in sequences beside documents that share its terms.

    Returns one row per piece: ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id,
    offset``. A sequence has ``capacity`` ids, or a smaller power of two at the end of a
    task, so none needs padding. A null text counts as empty and gives a piece of just the
    end id; repeated rows are packed each for itself; an empty table gives no rows.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    numbers = ["start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]

    def pack(batches):
        encoder, end = text_encoder(tokenizer), np.array([END_ID], "<u4")
        packer, id_type = _Packer(capacity, TaskContext.get().partitionId() << 40), None

        def taken():
            columns = list(zip(*packer.closed)) or [[]] * 7
            packer.closed = []
            return pa.RecordBatch.from_arrays([pa.array(columns[0], id_type), *(pa.array(c, pa.int64()) for c in columns[1:])], names=["doc_id", *numbers])

        for batch in slices(batches, ENCODED_SLICE_BYTES):
            id_type = batch.schema.field("doc_id").type
            found = [np.append(ids, end) for ids in encoder.ids(texts_of(batch))]
            doc_ids = batch.column("doc_id").to_pylist()
            for at in range(0, len(found), SHARD_ROWS):
                packer.add(doc_ids[at : at + SHARD_ROWS], found[at : at + SHARD_ROWS])
            yield taken()
        if packer.window:
            packer.finish()
            yield taken()

    return docs.select("doc_id", "text").mapInArrow(pack, f"doc_id {kind}, {', '.join(f'{c} long' for c in numbers)}")
