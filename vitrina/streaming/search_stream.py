"""Streaming search: answer requests as their files land, against a stored index.

The stream remembers the ids it has answered as keyed state in its checkpoint,
so a copy of a request is dropped whenever it lands, also after a restart, and
a batch costs what its own requests cost. Copies may come at any time, so the
state is kept for good: one id for each distinct request, spread over the
shuffle partitions. Each micro-batch writes its answers under its batch id, and
a replayed batch overwrites its own output, so the sink holds each answer once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrina.operators import search as S
from vitrina.plans.search import StoredIndex, search_hits
from vitrina.sources.tables import SCHEMAS
from vitrina.streaming.common import read_batches, run_available, write_batch


def run_search_stream(
    spark: SparkSession,
    index_folder: str,
    landing: str,
    sink: str,
    checkpoint: str,
    files_per_batch: int = 1,
) -> None:
    index = StoredIndex(spark, index_folder)
    requests = (
        spark.readStream.schema(SCHEMAS["search_requests"])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing)
        .dropDuplicates(["query_id"])
    )

    def answer(batch: DataFrame, batch_id: int) -> None:
        qv = S.search_requests_k(S.query_vectors(batch))
        hits = search_hits(index, qv).select("query_id", "rank", "item_id", "score")
        write_batch(hits, sink, batch_id)

    run_available(requests.writeStream.foreachBatch(answer), checkpoint)


def read_answers(spark: SparkSession, sink: str) -> DataFrame:
    df = read_batches(spark, sink)
    if df is None:
        return spark.createDataFrame([], "query_id long, rank int, item_id long, score double")
    return df.select("query_id", "rank", "item_id", "score")
