"""Token counts of whole texts from piece counts of distinct words.

The tokens of a word are counted once per distinct word, joined by word code to
each document's words and summed; a document's ids are never built.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.llm.tokens import text_encoder
from vitrina.llm.words import ENCODED_SLICE_BYTES, slices, texts_of


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 2048) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every row.

    Counts are those of the tokenizers library without added special tokens;
    ``over_limit`` is n_tokens > ``limit``. A null text counts as empty; repeated rows
    are counted each for itself; an empty table gives no rows.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def count(batches):
        encoder = text_encoder(tokenizer)
        for batch in slices(batches, ENCODED_SLICE_BYTES):
            texts = texts_of(batch)
            n_bytes = pc.binary_length(texts).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), n_bytes, pa.array(encoder.counts(texts))], names=["doc_id", "n_bytes", "n_tokens"])

    counted = docs.select("doc_id", "text").mapInArrow(count, f"doc_id {kind}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
