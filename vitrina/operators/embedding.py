"""Text encoding of product descriptions into unit vectors, batch by batch.

The encoder is pluggable: any callable that maps a list of texts to an
``n x width`` float array, built once per Python worker. ``learn_encoder`` fits
one to a table of texts and needs no model files: terms that occur in like
texts get like vectors. ``hashing_encoder`` needs no fitting and only
sees which words texts share.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrina.session import written

TEXT_WIDTH = 384
BATCH = 32
# Numbers of the vectors that a worker holds before it hands them on (about 2 MB).
PART_VALUES = 1 << 19

_WORD = re.compile(r"\w+", re.UNICODE)


def hashing_encoder(width: int = TEXT_WIDTH) -> Callable:
    import xxhash

    def encode(texts: list[str]) -> np.ndarray:
        out = np.zeros((len(texts), width), dtype=np.float32)
        for row, text in enumerate(texts):
            words = _WORD.findall((text or "").lower())
            grams = words + [f"{a} {b}" for a, b in zip(words, words[1:])]
            for g in grams:
                h = xxhash.xxh64_intdigest(g)
                out[row, h % width] += 1.0 if (h >> 63) else -1.0
        norms = np.linalg.norm(out, axis=1, keepdims=True)
        return np.divide(out, norms, out=np.zeros_like(out), where=norms > 0)

    return encode


# Buckets that terms are hashed into before the learned encoder's projection.
TERM_BUCKETS = 2048


def _terms(text: str) -> Iterator[str]:
    """Words and their runs of four letters, so that inflected and misspelt words still meet."""
    for word in _WORD.findall((text or "").lower()):
        yield word
        padded = f" {word} "
        yield from (padded[i : i + 4] for i in range(len(padded) - 3))


def _term_counts(texts: list[str]) -> np.ndarray:
    import xxhash

    counts = np.zeros((len(texts), TERM_BUCKETS), np.float32)
    for row, text in zip(counts, texts):
        for term in _terms(text):
            row[xxhash.xxh64_intdigest(term) % TERM_BUCKETS] += 1
    return counts


def scaled_to_one(vectors: np.ndarray, least: float = 0.0) -> np.ndarray:
    """The rows at length 1; rows no longer than ``least`` become zeros."""
    sizes = np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.divide(vectors, sizes, out=np.zeros_like(vectors), where=sizes > least)


def unit_vectors(encoder_factory: Callable[[], Callable]) -> Callable[[], Callable]:
    """The same encoder with its vectors scaled to length 1."""
    def factory() -> Callable:
        encode = encoder_factory()
        return lambda texts: scaled_to_one(np.asarray(encode(texts), np.float64))

    return factory


class LearnedEncoder:
    """Weighs a text's terms, projects them and scales the result to length 1 (0 without known terms)."""

    def __init__(self, projection: np.ndarray):
        self.projection = projection

    def __call__(self, texts: list[str]) -> np.ndarray:
        return scaled_to_one(_term_counts(texts) @ self.projection, 1e-6)


def learn_encoder(texts: DataFrame, column: str = "description", width: int = TEXT_WIDTH) -> LearnedEncoder:
    """Latent semantic analysis: the truncated singular vectors of the texts' weighted terms.

    Rare terms weigh more. Spark adds up the products of terms over all texts; the driver
    sees that one table, whose size is fixed by ``TERM_BUCKETS``.
    """
    from pyspark.ml.feature import IDF
    from pyspark.ml.functions import array_to_vector
    from pyspark.mllib.linalg.distributed import RowMatrix
    from pyspark.mllib.util import MLUtils

    counted = texts.select(array_to_vector(encode_column(F.col(column), lambda: _term_counts, width=TERM_BUCKETS).cast("array<double>")).alias("terms"))
    counted = written(counted, "text-terms")
    weigh = IDF(inputCol="terms", outputCol="weighted").fit(counted)
    weighted = MLUtils.convertVectorColumnsFromML(weigh.transform(counted).select("weighted"), "weighted")
    products = RowMatrix(weighted).computeGramianMatrix().toArray()
    _, directions = np.linalg.eigh(products)  # ascending
    return LearnedEncoder((weigh.idf.toArray()[:, None] * directions[:, ::-1][:, :width]).astype(np.float32))


def encode_column(
    text: Column,
    encoder_factory: Callable[[], Callable] = hashing_encoder,
    batch: int = BATCH,
    width: int | None = None,
) -> Column:
    """``array<float>`` embedding of ``text``; the encoder is built once per worker.

    The job fails when a vector isn't ``width`` wide, by default as wide as that of an empty text.
    """
    width = encoder_factory()([""]).shape[1] if width is None else width
    part = batch * max(1, PART_VALUES // (batch * width))

    @F.pandas_udf(T.ArrayType(T.FloatType()))
    def embed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encode = encoder_factory()
        for series in batches:
            texts = series.fillna("").tolist()
            # Handed on in small parts: vectors take far more room than the texts of a batch.
            for start in range(0, len(texts), part):
                some = texts[start : start + part]
                rows = [np.asarray(row, np.float32) for i in range(0, len(some), batch) for row in encode(some[i : i + batch])]
                if any(len(row) != width for row in rows):
                    raise ValueError(f"the encoder's vectors are not all {width} wide")
                yield pd.Series(rows, dtype=object)

    return embed(text)


def with_embedding(df: DataFrame, text_col: str = "description", out: str = "text_vector", **kw):
    return df.withColumn(out, encode_column(F.col(text_col), **kw))
