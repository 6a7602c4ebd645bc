"""Token ids in length-delimited binary record files with an offset index.

A file is a row of frames. A frame is, in little-endian order:

* the payload's length, unsigned 64 bits
* the masked CRC-32 of these eight bytes, unsigned 32 bits
* the payload: the document's ids, 16 bits each where the vocabulary fits, else 32
* the masked CRC-32 of the payload, unsigned 32 bits

A mask keeps checksums apart from data that itself holds checksums. The index is
a separate table with the file, offset and length of every frame, so a reader
can take records in any order.
"""

from __future__ import annotations

import posixpath
import struct
import uuid
import zlib

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrina.llm.tokens import text_encoder
from vitrina.llm.words import ENCODED_SLICE_BYTES, slices, texts_of
from vitrina.session import delete_on_exit, run_folder, written

END_ID = 0
HEAD, TAIL = "<QI", "<I"


def masked_crc(data: bytes | memoryview) -> int:
    """CRC-32 rotated right by 15 bits plus a constant, modulo 2**32."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    length = struct.pack("<Q", len(payload))
    return length + struct.pack(TAIL, masked_crc(length)) + payload + struct.pack(TAIL, masked_crc(payload))


def read_frame(data: memoryview, at: int) -> memoryview:
    """The payload of the frame at ``at``; ValueError if a checksum differs."""
    length, crc = struct.unpack_from(HEAD, data, at)
    start = at + struct.calcsize(HEAD)
    payload = data[start : start + length]
    if crc != masked_crc(data[at : at + 8]) or len(payload) < length or struct.unpack_from(TAIL, data, start + length)[0] != masked_crc(payload):
        raise ValueError(f"damaged record at byte {at}")
    return payload


def write_records(docs: DataFrame, tokenizer: str, folder: str, rows_per_file: int = 20_000) -> DataFrame:
    """Encode every text, append the end id and write record files in ascending doc_id order.

    Each task writes a file of its own name, so one that is run again leaves no
    torn or doubled records: only files named in the returned index count. The
    index has ``doc_id, file_no, row_no, file, offset, length``.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    files = max(1, -(-docs.count() // rows_per_file))
    ranged = (
        docs.select("doc_id", "text", F.monotonically_increasing_id().alias("tie"))
        .repartitionByRange(files, F.col("doc_id").asc_nulls_first(), "tie")
        .sortWithinPartitions(F.col("doc_id").asc_nulls_first(), "tie")
        .select("doc_id", "text", F.spark_partition_id().alias("file_no"))
    )

    def write(batches):
        encoder, sink, at, row_no = text_encoder(tokenizer), None, 0, 0
        width = "<u2" if encoder.tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        try:
            for batch in slices(batches, ENCODED_SLICE_BYTES):
                if sink is None:
                    store, root = fs.FileSystem.from_uri(folder)
                    name = f"{uuid.uuid4().hex}.{width[1:]}"
                    store.create_dir(root, recursive=True)
                    sink = store.open_output_stream(posixpath.join(root, name))
                frames = [frame(np.append(ids, END_ID).astype(width).tobytes()) for ids in encoder.ids(texts_of(batch))]
                sink.write(b"".join(frames))
                sizes = np.fromiter(map(len, frames), np.int64, len(frames))
                ends = np.cumsum(sizes) + at
                columns = [batch.column("doc_id"), batch.column("file_no"), pa.array(np.arange(row_no, row_no + len(frames)))]
                columns += [pa.array([name] * len(frames)), pa.array(ends - sizes), pa.array(sizes)]
                at, row_no = int(ends[-1]), row_no + len(frames)
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "file_no", "row_no", "file", "offset", "length"])
        finally:
            if sink is not None:
                sink.close()

    return ranged.mapInArrow(write, f"doc_id {kind}, file_no int, row_no long, file string, offset long, length long")


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Read the records an index names and return each one's count and checksum of ids.

    ``ids_crc32`` is over all ids as little-endian unsigned 32-bit integers. Damaged
    records raise an error. The index may hold any part of the rows in any order.
    """
    kind = index.schema["doc_id"].dataType.simpleString()

    def read(batches):
        store = None
        for batch in batches:
            table = batch.to_pandas()
            n, crc = np.zeros(len(table), np.int64), np.zeros(len(table), np.int64)
            for name, part in table.groupby("file"):
                if store is None:
                    store, root = fs.FileSystem.from_uri(folder)
                with store.open_input_file(posixpath.join(root, name)) as source:
                    for row, at, length in zip(part.index, part["offset"], part["length"]):
                        ids = np.frombuffer(read_frame(memoryview(source.read_at(length, at)), 0), "<" + name.rpartition(".")[2])
                        n[row], crc[row] = len(ids), zlib.crc32(ids.astype("<u4").tobytes())
            kept = [batch.column(c) for c in ("doc_id", "file_no", "row_no")]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(n), pa.array(crc)], names=["doc_id", "file_no", "row_no", "n_tokens", "ids_crc32"])

    return index.mapInArrow(read, f"doc_id {kind}, file_no int, row_no long, n_tokens long, ids_crc32 long")


def stored_documents(index: DataFrame, folder: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every record, ``start`` counting the ids before it."""
    read = written(read_records(index, folder), "records-read")
    before = Window.orderBy("file_no").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (  # one row per file
        read.groupBy("file_no")
        .agg(F.sum("n_tokens").alias("n"))
        .select("file_no", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    )
    within = Window.partitionBy("file_no").orderBy("row_no").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum("n_tokens").over(within), F.lit(0))
    return (
        read.withColumn("start", start)
        .join(earlier, "file_no")
        .select("doc_id", (F.col("earlier") + F.col("start")).alias("start"), "n_tokens", "ids_crc32")
    )


def encode_to_records(docs: DataFrame, tokenizer: str, folder: str | None = None) -> DataFrame:
    """Write all documents as record files with an index, then read them back.

    ``folder`` defaults to a new one under the session's shared folder, dropped at
    the session's end. The index is the Parquet table ``index`` in it. A null text
    counts as empty and gives a record of just the end id; rows with equal or null
    ids keep a record each, nulls first; an empty table gives an empty index.
    """
    spark: SparkSession = docs.sparkSession
    if folder is None:
        folder = run_folder(spark, "token-records")
        delete_on_exit(spark, folder)
    write_records(docs, tokenizer, f"{folder}/files").write.parquet(f"{folder}/index")
    return stored_documents(spark.read.parquet(f"{folder}/index"), f"{folder}/files")
