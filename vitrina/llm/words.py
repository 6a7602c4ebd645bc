"""Texts as columns of word codes: work once per distinct word, then vector sums.

Words of a batch are split and numbered by Arrow, exactly and without a Python
object per word. Operators compute what they need for each distinct word and
gather it over the codes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text handled at once by a task; one longer text is a slice of its own. Tokenizers learn
# new words by the slice and are faster on large ones.
SLICE_BYTES, ENCODED_SLICE_BYTES = 3 << 20, 12 << 20


@dataclass
class Words:
    """``codes[bounds[i]:bounds[i + 1]]`` are text i's words, as places in ``distinct``."""

    bounds: np.ndarray
    codes: np.ndarray
    distinct: list[str]

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Per text, the sum of ``values`` (one row per word in ``codes``)."""
        ends = np.zeros((len(values) + 1, *values.shape[1:]), np.float64 if values.dtype.kind == "f" else np.int64)
        np.cumsum(values, axis=0, out=ends[1:])
        return ends[self.bounds[1:]] - ends[self.bounds[:-1]]


def texts_of(batch: pa.RecordBatch, column: str = "text") -> pa.Array:
    """The text column with null as the empty text."""
    return pc.fill_null(batch.column(column).cast(pa.large_string()), "")


def slices(batches: Iterator[pa.RecordBatch], size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``size`` bytes of text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < len(ends):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + size, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def number_words(lists: pa.ListArray) -> Words:
    """Codes for lists of words, in the order of first appearance."""
    bounds = lists.offsets.to_numpy().astype(np.int64)
    found = lists.values.slice(bounds[0], bounds[-1] - bounds[0]).dictionary_encode()
    return Words(bounds - bounds[0], found.indices.to_numpy(), found.dictionary.to_pylist())


def split_words(texts: pa.Array) -> Words:
    """Words between ASCII white space."""
    words = number_words(pc.ascii_split_whitespace(texts))
    if "" not in words.distinct:
        return words
    kept = words.codes != words.distinct.index("")  # beside white space at either end of a text
    before = np.concatenate([[0], np.cumsum(kept)])
    return Words(before[words.bounds], words.codes[kept], words.distinct)
