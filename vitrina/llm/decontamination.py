"""Documents that hold benchmark questions, also with other numbers or names.

Texts are cut into windows of words without case and punctuation, and each window
is read in several ways: as it is, and as templates in which numbers, units and
names are typed placeholders. How a window is read depends on its own words only,
never on what stands around it, so a question reads the same wherever it is copied
to. Hashes of windows are joined to those of the benchmark. Where a template
matches, the placeholders' values are compared: a question asked anew with other
values maps each old value to one new value, and chance matches of a template don't.
A window in which one value became two doesn't count; the others of its passage do.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.llm.row_keys import row_key
from vitrina.llm.words import Words, slices, split_words, texts_of
from vitrina.session import written

# Words of a window; a shorter question is one window. At least half of a template's words are no placeholders.
WINDOW = 12
# Questions of fewer words could be part of any sentence: they count where case and punctuation are the same too.
FEW_WORDS = 4
# Buckets of window hashes sent to every task: at most this many, however large the benchmark.
FILTER_BITS = 22

_NUMBER = re.compile(r"[$€£]?[0-9][0-9.,:/]*(?:st|nd|rd|th|%)?")
_NUMBER_UNIT = re.compile(r"([0-9][0-9.,]*)([a-z°µ]{1,3})")
_UNITS = frozenset(
    "mm cm m km in ft yd mi mg g kg lb lbs oz ml l gal s sec min h hr hrs ms kb mb gb tb hz khz mhz ghz w kw kwh v a mph kmh "
    "metres meters kilometres kilometers miles inches feet yards grams kilograms pounds ounces litres liters gallons "
    "seconds minutes hours days weeks months years dollars euros cents percent degrees".split()
)
# Units that are also common words or letters: only right after a number do they measure something.
_WORDLIKE_UNITS = frozenset("in a m s g h l v w mi min sec ms".split())
# Words that often open a sentence with a capital and are no names.
_OPENERS = frozenset(
    "the this that these those there what which who whose when where why how if it he she they we you in on at for from "
    "and but or so then each every after before find calculate suppose given let is are do does "
    "el la los las un una qué que cuál cuánto cuántos cuántas cómo si en le les une des quel quelle combien comment "
    "der die das ein eine wie was wer wo wenn es er sie".split()
)
_NUMBER_KIND, _UNIT_KIND, _NAME_KIND, _WORD_KIND = 1, 2, 3, 0
_PRIME = 0x9E3779B97F4A7C15
_MARKS = "\"'()[]{}«»“”‘’*#&%$|<>_"


def _hashed(texts: list[str]) -> np.ndarray:
    """Two-part polynomial hashes of short strings, the same in every process."""
    import xxhash

    return np.fromiter(map(xxhash.xxh64_intdigest, texts), np.uint64, len(texts))


class Templates:
    """The words of a slice of texts, and the ways to read a window of them.

    A reading has the kind of each word inside a window, and the one it has as the
    window's first word, where nothing is known of the word before.
    """

    def __init__(self, texts: pa.Array):
        words: Words = split_words(texts)
        plain = [w.strip(".,;:!?¡¿\"'()[]{}«»“”‘’…*#&%$|<>-_") for w in words.distinct]
        lower = [p.lower() for p in plain]
        flags = lambda values: np.fromiter(values, bool, len(plain))
        kept = flags(map(bool, plain))[words.codes]
        before = np.concatenate([[0], np.cumsum(kept)])
        self.bounds, self.codes, self.lower = before[words.bounds], words.codes[kept], lower
        codes = self.codes

        number = flags(bool(p and (_NUMBER.fullmatch(p) or _NUMBER_UNIT.fullmatch(p))) for p in lower)[codes]
        unit, wordlike = flags(p in _UNITS for p in lower)[codes], flags(p in _WORDLIKE_UNITS for p in lower)[codes]
        capital = flags(p[:1].isupper() and p[1:].islower() for p in plain)[codes] & ~number & ~unit
        named = capital & ~flags(p in _OPENERS for p in lower)[codes]
        follows = lambda told: np.concatenate([[False], told[:-1]])[: len(codes)]
        opens = follows(flags(w.rstrip("\"')»”’")[-1:] in ".!?:" for w in words.distinct)[codes])

        first = np.where(number, _NUMBER_KIND, np.where(unit & ~wordlike, _UNIT_KIND, _WORD_KIND)).astype(np.int8)
        inside = np.where(unit & wordlike & follows(number), _UNIT_KIND, first).astype(np.int8)
        with_names = lambda kinds, names: np.where(names & (kinds == _WORD_KIND), _NAME_KIND, kinds).astype(np.int8)
        none = np.zeros(len(codes), np.int8)
        self.readings = [
            (none, none),
            (inside, first),
            (with_names(inside, capital & ~opens), first),
            (with_names(inside, named), with_names(first, named)),
        ]
        self.words = _hashed(lower)[codes]
        self.written = _hashed([w.strip(_MARKS) for w in words.distinct])[codes]
        self.doc = np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))
        powers = lambda base: np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(len(codes), base, np.uint64)]), dtype=np.uint64)
        self.up, self.down = powers(_PRIME), powers(pow(_PRIME, -1, 1 << 64))

    def windows(self, size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each reading, start and hash of the windows inside one text that no earlier reading has given."""
        n = len(self.codes) - size + 1
        if n <= 0:
            return
        whole = self.doc[:n] == self.doc[size - 1 :]
        slots = _hashed(["", "<number>", "<unit>", "<name>"])
        seen: list[np.ndarray] = []
        for reading, (inside, first) in enumerate(self.readings if size >= FEW_WORDS else self.readings[:1]):
            words = self.words if size >= FEW_WORDS else self.written
            value = lambda kinds: np.where(kinds > 0, slots[kinds], words)
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(value(inside) * self.down[:-1], dtype=np.uint64)])
            total = (sums[size:] - sums[1 : n + 1]) * self.up[size - 1 : size - 1 + n] + value(first)[:n] * self.up[size - 1]
            filled = np.concatenate([[0], np.cumsum(inside > 0)])
            good = whole & (2 * (filled[size:] - filled[1 : n + 1] + (first[:n] > 0)) <= size)
            for other in seen:
                good &= total != other
            seen.append(total)
            yield reading, np.flatnonzero(good), total[good]

    def slots(self, start: int, size: int, reading: int) -> list[str]:
        """The placeholders' values in a window."""
        inside, first = self.readings[reading]
        kinds = [first[start], *inside[start + 1 : start + size]]
        return [self.lower[c] for c, k in zip(self.codes[start : start + size], kinds) if k]


_FOUND = "window long, size int, place long, slots array<string>"


def _rows(batch, templates: Templates, reading: int, starts, hashes, size: int, name: str) -> pa.RecordBatch:
    rows = templates.doc[starts]
    columns = [batch.column(name).take(pa.array(rows)), pa.array(hashes.view(np.int64)), pa.array(np.full(len(starts), size, np.int32))]
    columns += [pa.array(starts - templates.bounds[rows]), pa.array([templates.slots(int(s), size, reading) for s in starts], pa.list_(pa.string()))]
    return pa.RecordBatch.from_arrays(columns, names=[name, "window", "size", "place", "slots"])


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """``item_id, window, size, place, slots`` of every question."""
    kind = benchmark.schema["item_id"].dataType.simpleString()

    def read(batches):
        for batch in slices(batches):
            templates = Templates(texts_of(batch))
            sizes = np.diff(templates.bounds)
            for size in range(1, WINDOW + 1):
                for reading, starts, hashes in templates.windows(size):
                    some = (sizes[templates.doc[starts]] == size) | (size == WINDOW)
                    yield _rows(batch, templates, reading, starts[some], hashes[some], size, "item_id")

    return benchmark.select("item_id", "text").mapInArrow(read, f"item_id {kind}, {_FOUND}")


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, n_windows, same_values`` for each question found in a document.

    ``same_values`` is false where numbers, units or names were changed. A
    null text or question matches nothing; repeated rows count together; empty
    tables give no rows.
    """
    theirs = written(benchmark_windows(benchmark), "benchmark-windows")
    bucket = F.shiftrightunsigned("window", 64 - FILTER_BITS).cast("int")
    buckets = theirs.select("size", bucket.alias("bucket")).distinct().toPandas()  # bounded by FILTER_BITS and WINDOW
    wanted = {int(size): np.sort(part.to_numpy()) for size, part in buckets.groupby("size")["bucket"]}
    kind = docs.schema["doc_id"].dataType.simpleString()

    def read(batches):
        known = {}
        for size, found in wanted.items():
            known[size] = np.zeros(1 << FILTER_BITS, bool)
            known[size][found] = True
        for batch in slices(batches):
            templates = Templates(texts_of(batch))
            for size, table in known.items():
                for reading, starts, hashes in templates.windows(size):
                    some = table[hashes >> np.uint64(64 - FILTER_BITS)]
                    yield _rows(batch, templates, reading, starts[some], hashes[some], size, "doc_id")

    ours = docs.select("doc_id", "text").mapInArrow(read, f"doc_id {kind}, {_FOUND}")
    matched = ours.join(
        theirs.select("item_id", "window", "size", F.col("place").alias("item_place"), F.col("slots").alias("item_slots")),
        ["window", "size"],
    )
    # Windows of one passage lie at the same distance from those of the question.
    passage = ["doc_id", "item_id", (F.col("place") - F.col("item_place")).alias("shift")]
    changes = F.array_distinct(F.arrays_zip(F.col("item_slots").alias("old"), F.col("slots").alias("new")))
    consistent = F.size(F.array_distinct(F.transform(changes, lambda v: v["old"]))) == F.size(changes)
    passages = matched.groupBy(*passage).agg(
        F.count_distinct(F.when(consistent, F.col("item_place"))).alias("n_windows"),
        F.min(F.col("slots") == F.col("item_slots")).alias("same_values"),
    )
    return (
        passages.where("n_windows > 0")
        .groupBy("doc_id", "item_id")
        .agg(F.max("n_windows").alias("n_windows"), F.max("same_values").alias("same_values"))
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, all columns, that hold no benchmark question, whatever their ids."""
    keyed = docs.select(row_key(docs).alias("doc_id"), "text")
    found = written(find_contamination(keyed, benchmark).select(F.col("doc_id").alias("found_key")).distinct(), "contaminated")
    return docs.join(found, row_key(docs) == found["found_key"], "left_anti")
