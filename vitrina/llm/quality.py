"""Line-first cleaning: drop lines that aren't prose, then documents that lose too much.

A line fails as

* punctuation: signs other than those of plain prose follow at least every fourth word
* navigation: a row of at least three short entries between bars or arrows
* boilerplate: a short line with a stock phrase of web pages and licences
* repetition: an earlier line of the document is the same

Documents also fail on their own when they are very short or repeat themselves.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from vitrina.llm.words import Words, number_words, slices, split_words, texts_of

SYMBOLS = "#*$%&|<>"
# A document fails below this many words, or with more than this share of words in repeated windows.
MIN_WORDS, MAX_REPEATED_PERCENT, WINDOW = 20, 30, 8
# Share of its text that a document may lose with its failed lines.
MAX_LOST = 0.5

_BLANK = " \t\n\r\v\f"
_ODD_SIGNS = re.compile(r"[#*$%&|<>{}=\\^~_]+|[!?.,;:]{2,}(?<!\.\.\.)")
_ENTRIES = re.compile(r"\s*[|»›>·•]\s*")
_STOCK = re.compile(
    r"all rights reserved|cookies? policy|use of cookies|privacy policy|terms of (?:use|service)|enable javascript"
    r"|licensed under|permission is hereby granted|without warranty|copyright (?:\(c\)|©|\d)|click here|subscribe to our",
    re.IGNORECASE,
)


def line_fault(line: str) -> str | None:
    """Why a line isn't prose, or None."""
    n_words = len(line.split())
    entries = [e for e in _ENTRIES.split(line) if e]
    if len(entries) >= 3 and n_words <= 4 * len(entries):
        return "navigation"
    if 4 * sum(1 for _ in _ODD_SIGNS.finditer(line)) >= n_words > 0:
        return "punctuation"
    if n_words <= 60 and _STOCK.search(line):
        return "boilerplate"
    return None


def repeated_words(words: Words) -> np.ndarray:
    """Per text, the words in windows of ``WINDOW`` (a power of two) that occur in it again."""
    n = len(words.codes)
    if n < WINDOW:
        return np.zeros(len(words.bounds) - 1, np.int64)
    code, span = words.codes.astype(np.int64), 1
    while span < WINDOW:  # number the windows of twice the span by their two halves
        pairs = code[:-span] * (code.max() + 1) + code[span:]
        code, span = np.unique(pairs, return_inverse=True)[1], 2 * span
    doc = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
    starts = np.flatnonzero(doc[: len(code)] == doc[WINDOW - 1 :])
    _, which, times = np.unique(doc[starts] * (code.max() + 1) + code[starts], return_inverse=True, return_counts=True)
    starts = starts[times[which] > 1]
    change = np.zeros(n + 1, np.int64)
    change[starts] += 1
    change[starts + WINDOW] -= 1
    return words.totals((np.cumsum(change[:-1]) > 0).astype(np.int64))


class _Rated:
    """Figures and verdicts of a slice of texts, and their lines."""

    def __init__(self, texts: pa.Array):
        words = split_words(texts)
        per_word = lambda f: words.totals(np.fromiter(map(f, words.distinct), np.int64, len(words.distinct))[words.codes])
        symbols = re.compile(f"[{re.escape(SYMBOLS)}]")
        self.n_words = np.diff(words.bounds)
        self.word_chars = per_word(len)
        self.n_symbols = per_word(lambda w: 0 if w.isalnum() else len(symbols.findall(w)))
        self.n_repeat_words = repeated_words(words)

        self.lines = lines = number_words(pc.split_pattern(texts, "\n"))
        filled = np.fromiter((bool(x.strip(_BLANK)) for x in lines.distinct), bool, len(lines.distinct))
        doc = np.repeat(np.arange(len(texts)), np.diff(lines.bounds))
        again = np.ones(len(lines.codes), bool)
        again[np.unique(doc * (len(lines.distinct) + 1) + lines.codes, return_index=True)[1]] = False
        again &= filled[lines.codes]
        self.n_dup_lines = lines.totals(again.astype(np.int64))

        faulty = np.fromiter((line_fault(x) is not None for x in lines.distinct), bool, len(lines.distinct))
        self.failed = faulty[lines.codes] | again
        sizes = np.fromiter(map(len, lines.distinct), np.int64, len(lines.distinct))[lines.codes]
        lost, total = lines.totals(sizes * self.failed), lines.totals(sizes)
        self.base_failed = (self.n_words < MIN_WORDS) | (100 * self.n_repeat_words > MAX_REPEATED_PERCENT * self.n_words)
        self.kept = ~self.base_failed & (lost <= MAX_LOST * total)

    def cleaned(self, row: int) -> str:
        """The text without its failed lines."""
        at = slice(self.lines.bounds[row], self.lines.bounds[row + 1])
        return "\n".join(self.lines.distinct[c] for c, bad in zip(self.lines.codes[at], self.failed[at]) if not bad)


FIGURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def rate_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, the figures, ``base_failed`` and ``kept`` for every row.

    A null text has no words and fails, as an empty one does; repeated rows are rated
    each for itself; an empty table gives no rows.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def rate(batches):
        for batch in slices(batches):
            rated = _Rated(texts_of(batch))
            figures = [pa.array(getattr(rated, f), pa.int64()) for f in FIGURES]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *figures, pa.array(rated.base_failed), pa.array(rated.kept)], names=["doc_id", *FIGURES, "base_failed", "kept"])

    return docs.select("doc_id", "text").mapInArrow(rate, f"doc_id {kind}, {', '.join(f'{f} long' for f in FIGURES)}, base_failed boolean, kept boolean")


def clean_documents(docs: DataFrame) -> DataFrame:
    """The kept documents, all columns, without the failed lines in ``text``.

    ``n_chars``, where there is such a column, follows the text.
    """
    def clean(batches):
        for batch in slices(batches):
            rated = _Rated(texts_of(batch))
            rows = np.flatnonzero(rated.kept)
            kept = batch.take(pa.array(rows))
            texts = pa.array([rated.cleaned(r) for r in rows.tolist()], batch.schema.field("text").type)
            kept = kept.set_column(batch.schema.get_field_index("text"), "text", texts)
            if (at := batch.schema.get_field_index("n_chars")) >= 0:
                kept = kept.set_column(at, "n_chars", pc.utf8_length(texts).cast(batch.schema.field("n_chars").type))
            yield kept

    return docs.mapInArrow(clean, docs.schema)
