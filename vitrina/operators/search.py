"""Vector search over product vectors: query vectors, exact and inverted-file top-k.

Scoring never materialises all (query, item) pairs. Within each index cell,
items and queries are split into blocks of bounded size. A task holds one block
of queries, lets a block of items stream past in small batches, and keeps only
each query's best candidates. Products in single precision rule out most
items; the rest are scored in double precision, so results are exact. The final
top-k per query is then a window over at most ``item blocks x k`` candidates.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrina.functions.vectors import with_padded_unit
from vitrina.operators.common import bounded_broadcast
from vitrina.session import materialize

DEFAULT_K = 5
# Queries that a task holds (about 100 MB of vectors), and items that stream past them.
QUERY_BLOCK, ITEM_BLOCK = 65_536, 131_072
# Queries and items scored at once, and pairs scored in double precision at once.
QUERY_STEP, ITEM_STEP, PAIR_STEP = 1024, 1024, 2048
SCORE_PLACES = 6

CANDIDATE_SCHEMA = "query_id long, k int, cell_id int, band int, item_id long, score double"


def query_vectors(requests: DataFrame, text_width: int = 384, pad: int = 5) -> DataFrame:
    """One row per query_id: its text vector padded with zeros and unit-normalised.

    A null vector, or one not ``text_width`` wide, gives a null vector.
    Repeated request rows are copies, so any one of them stands for the
    request.
    """
    one = requests.groupBy("query_id").agg(
        F.first("query_vector", ignorenulls=False).alias("query_vector"),
        F.first("top_k", ignorenulls=False).alias("top_k"),
    )
    qv = F.col("query_vector")
    valid = one.withColumn(
        "query_vector", F.when(qv.isNotNull() & (F.size(qv) == text_width), qv)
    )
    return with_padded_unit(valid, "query_vector", "vector", pad).select(
        "query_id", "top_k", "vector"
    )


def requested_k(top_k: F.Column, default: int = DEFAULT_K) -> F.Column:
    """Requested depth: ``top_k``, or the default when null."""
    return F.coalesce(top_k, F.lit(default))


def round_half_away(x: np.ndarray, places: int) -> np.ndarray:
    scale = 10.0**places
    return np.sign(x) * np.floor(np.abs(x) * scale + 0.5) / scale


def as_matrix(lists: pa.Array) -> np.ndarray:
    """A column of equally long lists as one array of rows."""
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


class _BestItems:
    """The best items so far of some queries, per band of index parts."""

    def __init__(self, queries: pa.RecordBatch, metric: str, places: int):
        self.l2, self.places = metric == "l2", places
        self.ids, self.k = queries.column("id").to_numpy(), queries.column("k").to_numpy().astype(np.int64)
        self.vectors, self.bands = as_matrix(queries.column("vector")), as_matrix(queries.column("bands"))
        self.single = self.vectors.astype(np.float32, copy=False)
        self.used = self.vectors.any(axis=0)  # only these entries can cause rounding errors
        self.squares = np.einsum("ij,ij->i", self.vectors, self.vectors, dtype=np.float64)
        # The loss (distance, or score below zero) of the last item kept; infinite while there is room.
        self.last = np.full((len(self.ids), int(self.bands.max()) + 1), np.inf)
        self.row, self.band, self.item = np.empty((3, 0), np.int64)
        self.loss = np.empty(0)

    def _candidates(self, x: np.ndarray, squares: np.ndarray, band: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of queries and items that may be among the best: rounding errors never drop one."""
        near = self.single @ x.astype(np.float32, copy=False).T
        half = squares.astype(np.float32) / 2 if self.l2 else np.zeros(1, np.float32)
        if self.l2:
            near -= half
        used = x if self.used.all() else x[:, self.used]
        size = np.sqrt(self.squares * np.einsum("ij,ij->i", used, used, dtype=np.float64).max())
        slack = (x.shape[1] + 8) * 2.0**-24 * size + 2.0**-21 * (size + half.max()) + 10.0**-self.places
        last = self.last[np.arange(len(band)), band]
        least = ((self.squares - last) / 2 if self.l2 else -last) - slack
        room = np.flatnonzero(np.isinf(last) & (self.k < len(x)))
        if len(room):
            least[room] = np.sort(near[room], axis=1)[np.arange(len(room)), len(x) - self.k[room]] - 2 * slack[room]
        return np.divmod(np.flatnonzero(near >= least.astype(np.float32)[:, None]), len(x))

    def meet(self, item_ids: np.ndarray, x: np.ndarray, part: int) -> None:
        """Let items of one index part compete."""
        squares = np.einsum("ij,ij->i", x, x, dtype=np.float64)
        band = self.bands[:, part].astype(np.int64)
        row, col = self._candidates(x, squares, band)
        if not len(row):
            return
        loss = np.empty(len(row))
        for i in range(0, len(row), PAIR_STEP):
            r, c = row[i : i + PAIR_STEP], col[i : i + PAIR_STEP]
            dots = np.einsum("ij,ij->i", self.vectors[r].astype(np.float64), x[c].astype(np.float64))
            found = np.maximum(self.squares[r] + squares[c] - 2.0 * dots, 0.0) if self.l2 else -dots
            loss[i : i + PAIR_STEP] = round_half_away(found, self.places)
        # Only queries with a candidate are ranked anew.
        touched = np.zeros(len(self.ids), bool)
        touched[row] = True
        again = touched[self.row]
        others = [kept[~again] for kept in (self.row, self.band, self.item, self.loss)]
        row, band = np.concatenate([self.row[again], row]), np.concatenate([self.band[again], band[row]])
        item, loss = np.concatenate([self.item[again], item_ids[col]]), np.concatenate([self.loss[again], loss])
        order = np.lexsort((item, loss, band, row))
        row, band, item, loss = row[order], band[order], item[order], loss[order]
        starts = np.flatnonzero(np.r_[True, (row[1:] != row[:-1]) | (band[1:] != band[:-1])])
        place = np.arange(len(row)) - np.repeat(starts, np.diff(np.r_[starts, len(row)]))
        full = place == self.k[row] - 1
        self.last[row[full], band[full]] = loss[full]
        keep = place < self.k[row]
        self.row, self.band, self.item, self.loss = (np.concatenate([old, new[keep]]) for old, new in zip(others, (row, band, item, loss)))

    def rows(self, cell: int) -> pa.RecordBatch:
        score = self.loss if self.l2 else 0.0 - self.loss
        columns = [self.ids[self.row], self.k[self.row].astype(np.int32), np.full(len(score), cell, np.int32), self.band.astype(np.int32), self.item, score]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "k", "cell_id", "band", "item_id", "score"])


def _score_blocks(metric: str, places: int):
    """Best items per query of each block; a block's queries come before its items."""
    def score(batches):
        block, held = None, []
        for batch in batches:
            keys = np.stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("cell_id", "_ib", "_qb", "is_item", "part")], axis=1)
            starts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)]) if len(keys) else []
            for start, end in zip(starts, [*starts[1:], len(keys)]):
                *here, is_item, part = keys[start].tolist()
                if here != block:
                    yield from (h.rows(block[0]) for h in held)
                    block, held = here, []
                for at in range(start, end, ITEM_STEP if is_item else QUERY_STEP):
                    some = batch.slice(at, min(end - at, ITEM_STEP if is_item else QUERY_STEP))
                    if is_item:
                        ids, x = some.column("id").to_numpy(), as_matrix(some.column("vector"))
                        for h in held:
                            h.meet(ids, x, part)
                    else:
                        held.append(_BestItems(some, metric, places))
        yield from (h.rows(block[0]) for h in held)

    return score


def blocked_topk(
    items: DataFrame,
    queries: DataFrame,
    metric: str = "ip",
    item_block: int = ITEM_BLOCK,
    query_block: int = QUERY_BLOCK,
    places: int = SCORE_PLACES,
) -> DataFrame:
    """Top-``k`` items per query within shared cells.

    ``items``: ``cell_id, item_id, vector``; ``queries``: ``cell_id, query_id,
    k, vector`` (a query may appear in several cells). Returns ``query_id,
    rank, item_id, score`` ranked by score (descending for inner product,
    ascending for squared L2), then item_id.
    """
    raw = blocked_topk_raw(items, queries, metric, item_block, query_block, places)
    return rank_candidates(raw, metric, k_bound=largest_k(queries))


def blocked_topk_raw(
    items: DataFrame,
    queries: DataFrame,
    metric: str = "ip",
    item_block: int = ITEM_BLOCK,
    query_block: int = QUERY_BLOCK,
    places: int = SCORE_PLACES,
) -> DataFrame:
    """Unranked candidates: each query's best ``k`` per scored block.

    ``items``: ``cell_id, item_id, vector``; ``queries``: ``cell_id, query_id,
    k, vector`` (a query may appear in several cells). Returns ``query_id, k,
    cell_id, band, item_id, score``.

    Items may also carry a ``part``, numbered from 0, and queries ``bands``: an array that
    gives each part's band. A query then keeps its best ``k`` of every band.
    """
    if "part" not in items.columns:
        items = items.withColumn("part", F.lit(0))
        queries = queries.withColumn("bands", F.array(F.lit(0)))
    item_counts = items.groupBy("cell_id").agg(F.count(F.lit(1)).alias("_ni"))
    query_counts = queries.groupBy("cell_id").agg(F.count(F.lit(1)).alias("_nq"))
    blocks = item_counts.join(query_counts, "cell_id").select(
        "cell_id",
        F.ceil(F.col("_ni") / F.lit(item_block)).cast("int").alias("_ib_n"),
        F.ceil(F.col("_nq") / F.lit(query_block)).cast("int").alias("_qb_n"),
    )
    blocks = bounded_broadcast(blocks)
    items_rep = (
        items.join(blocks, "cell_id")
        .withColumn("_ib", F.pmod(F.xxhash64("item_id"), F.col("_ib_n")).cast("int"))
        .withColumn("_qb", F.explode(F.sequence(F.lit(0), F.col("_qb_n") - 1)))
        .select("cell_id", "_ib", "_qb", F.lit(True).alias("is_item"), "part", F.lit(0).alias("k"), F.col("item_id").alias("id"), F.lit(None).cast("array<int>").alias("bands"), "vector")
    )
    queries_rep = (
        queries.join(blocks, "cell_id")
        .withColumn("_qb", F.pmod(F.xxhash64("query_id"), F.col("_qb_n")).cast("int"))
        .withColumn("_ib", F.explode(F.sequence(F.lit(0), F.col("_ib_n") - 1)))
        .select("cell_id", "_ib", "_qb", F.lit(False).alias("is_item"), F.lit(0).alias("part"), "k", F.col("query_id").alias("id"), "bands", "vector")
    )
    block = ["cell_id", "_ib", "_qb"]
    return (
        queries_rep.unionByName(items_rep)
        .repartition(*block)
        .sortWithinPartitions(*block, "is_item", "part", "k")
        .mapInArrow(_score_blocks(metric, places), CANDIDATE_SCHEMA)
    )


def largest_k(queries: DataFrame) -> int | None:
    """The largest requested depth (one aggregated row), or None without queries."""
    return queries.agg(F.max("k")).first()[0]


def rank_candidates(
    candidates: DataFrame,
    metric: str = "ip",
    by: tuple[str, ...] = (),
    k_bound: int | None = None,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """Keep the best ``k`` candidates per query (and per ``by`` columns), numbered from 1.

    ``carry`` names further columns of the candidates to return.

    ``k_bound``, the largest ``k`` of any query, lets Spark keep at most that
    many candidates per query in each partition before the shuffle (a
    partial group limit), so a query's candidates from many blocks are cut
    down map-side instead of all meeting in one task.
    """
    direction = F.col("score").asc() if metric == "l2" else F.col("score").desc()
    w = Window.partitionBy("query_id", *by).orderBy(direction, F.col("item_id"))
    ranked = candidates.withColumn("rank", F.row_number().over(w))
    keep = F.col("rank") <= F.col("k")
    if k_bound is not None:
        keep = (F.col("rank") <= F.lit(int(k_bound))) & keep
    return ranked.filter(keep).select(
        "query_id", *by, F.col("rank").cast("int").alias("rank"), "item_id", "score", *carry
    )


def deepened(k: F.Column, factor: int) -> F.Column:
    """``k * factor``, at most the largest rank, an int."""
    return F.least(k.cast("long") * factor, F.lit((1 << 31) - 1)).cast("int")


def search_requests_k(qvecs: DataFrame, depth_factor: int = 1, default_k: int = DEFAULT_K):
    """Requests with a vector and a positive depth ``k * depth_factor``."""
    k = requested_k(F.col("top_k"), default_k)
    return qvecs.filter(F.col("vector").isNotNull() & (k > 0)).select(
        "query_id", deepened(k, depth_factor).alias("k"), "vector"
    )


def exact_topk(items: DataFrame, requests: DataFrame, **kw) -> DataFrame:
    """Exhaustive inner-product top-k; ``requests`` carry ``query_id, k, vector``."""
    return blocked_topk(
        items.select(F.lit(0).alias("cell_id"), "item_id", "vector"),
        requests.select(F.lit(0).alias("cell_id"), "query_id", "k", "vector"),
        **kw,
    )


def _nearest_cells(centroids: np.ndarray, nprobe: int, metric: str):
    """Add ``cells``: each query's ``nprobe`` best centroids, best first."""
    cents = centroids.astype(np.float64)
    cnorm = (cents * cents).sum(axis=1)

    def probe(batches):
        for batch in batches:
            for start in range(0, len(batch), QUERY_STEP):
                some = batch.slice(start, QUERY_STEP)
                q = as_matrix(some.column("vector")).astype(np.float64)
                dots = q @ cents.T
                if metric == "l2":
                    key = (q * q).sum(axis=1)[:, None] + cnorm[None, :] - 2.0 * dots
                else:
                    key = -dots
                order = np.argsort(key, axis=1, kind="stable")[:, :nprobe].astype(np.int32)
                cells = pa.ListArray.from_arrays(np.arange(len(q) + 1, dtype=np.int32) * order.shape[1], order.reshape(-1))
                yield pa.RecordBatch.from_arrays([*some.columns, cells], [*some.schema.names, "cells"])

    return probe


def probe_cells(
    requests: DataFrame, centroids: np.ndarray, nprobe: int = 1, metric: str = "ip"
) -> DataFrame:
    """Each request once per probed cell: its ``nprobe`` best centroids, ranked.

    The result is checkpointed, since the scoring plan reads it several times
    and it comes from a Python step.
    """
    near = with_nearest_cells(requests, centroids, nprobe, metric)
    return materialize(near.select("query_id", "k", F.posexplode("cells").alias("probe_rank", "cell_id"), "vector"))


def with_nearest_cells(requests: DataFrame, centroids: np.ndarray, nprobe: int = 1, metric: str = "ip") -> DataFrame:
    """``query_id, k, vector`` and ``cells``, the request's ``nprobe`` best centroids in order."""
    nprobe = max(1, min(int(nprobe), len(centroids)))
    return requests.select("query_id", "k", "vector").mapInArrow(
        _nearest_cells(centroids, nprobe, metric), "query_id long, k int, vector array<float>, cells array<int>"
    )


def ivf_topk(
    items: DataFrame,
    requests: DataFrame,
    centroids: np.ndarray,
    nprobe: int = 1,
    metric: str = "ip",
    **kw,
) -> DataFrame:
    """Top-k restricted to the items of each request's probed cells.

    ``items`` carry ``cell_id``; the result adds the hit's ``cell_id``.
    """
    probed = probe_cells(requests, centroids, nprobe, metric).drop("probe_rank")
    raw = blocked_topk_raw(
        items.select("cell_id", "item_id", "vector"), probed, metric=metric, **kw
    )
    return rank_candidates(raw, metric, k_bound=largest_k(probed), carry=("cell_id",))


def _text_direction(text_width: int | None) -> F.Column:
    """The entries of ``vector`` that cells are formed by."""
    return F.slice("vector", 1, text_width) if text_width else F.col("vector")


def _fit_cells(vectors: DataFrame, cells: int, seed: int, text_width: int | None, max_iter: int = 20):
    """K-means on angles. Vectors of zeros have no angle and take no part."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    used = _text_direction(text_width)
    data = vectors.where(F.exists(used, lambda x: x != 0)).select(array_to_vector(used).alias("_direction"))
    return KMeans(k=cells, seed=seed, maxIter=max_iter, featuresCol="_direction", predictionCol="cell_id", distanceMeasure="cosine").fit(data)


def _unit_centroids(model, vectors: DataFrame) -> np.ndarray:
    """The model's centroids as unit vectors, with zeros up to the width of ``vectors``."""
    width = vectors.select(F.max(F.size("vector"))).first()[0]
    centres = np.array(model.clusterCenters())
    centres /= np.linalg.norm(centres, axis=1, keepdims=True)
    return np.pad(centres, ((0, 0), (0, width - centres.shape[1]))).astype(np.float32)


def train_centroids(
    vectors: DataFrame, cells: int, seed: int = 42, max_iter: int = 20, text_width: int | None = None
) -> np.ndarray:
    """Unit centroids of the vectors by k-means on angles (``cells x width``).

    With ``text_width`` only that many leading entries count and centroids are zero in the
    others. Search requests have no figures, only text, so cells formed by text are the
    ones that requests can tell apart. Vectors of zeros take no part in the training.
    """
    return _unit_centroids(_fit_cells(vectors, cells, seed, text_width, max_iter), vectors)


def assign_cells(vectors: DataFrame, model, text_width: int | None = None) -> DataFrame:
    """Add ``cell_id``: the unit centroid with the largest inner product (ties: lowest id).

    That is the centroid at the smallest angle, so the trained model itself assigns
    the vectors and they never leave the JVM. Vectors of zeros go to the first cell.
    """
    from pyspark.ml.functions import array_to_vector

    used = _text_direction(text_width)
    has_angle = F.exists(used, lambda x: x != 0)
    direction = F.when(has_angle, used).otherwise(F.transform(used, lambda _: F.lit(1.0).cast("float")))
    found = model.transform(vectors.withColumn("_direction", array_to_vector(direction)))
    return found.withColumn("cell_id", F.when(has_angle, F.col("cell_id")).otherwise(0)).drop("_direction")


def build_ivf(
    vectors: DataFrame, cells: int, seed: int = 42, text_width: int | None = None
) -> tuple[DataFrame, np.ndarray]:
    """Train cells and assign every vector; cells that win no vector are dropped.

    Dropping a centroid that no vector prefers changes no assignment, so
    afterwards every cell has at least one item and ids are ``0..cells'-1``.
    """
    model = _fit_cells(vectors, cells, seed, text_width)
    centroids = _unit_centroids(model, vectors)
    assigned = assign_cells(vectors, model, text_width)
    used = sorted(r["cell_id"] for r in assigned.select("cell_id").distinct().collect())
    if len(used) != len(centroids):
        place = F.array_position(F.array(*map(F.lit, used)), F.col("cell_id")) - 1
        assigned = assigned.withColumn("cell_id", place.cast("int"))
    return assigned, centroids[used]


def ivf_cells(n: int, max_cells: int = 50, per_cell: int = 10) -> int:
    """Number of cells for ``n`` vectors: ``min(max_cells, n div per_cell)``."""
    return min(max_cells, n // per_cell)


def recall_at_k(ivf_hits: DataFrame, exact_hits: DataFrame) -> DataFrame:
    """Mean over queries with an exact hit of |ivf ∩ exact| / |exact|."""
    exact = exact_hits.select("query_id", "item_id", F.lit(1).alias("_e"))
    ivf = ivf_hits.select("query_id", "item_id", F.lit(1).alias("_i"))
    per_query = (
        exact.join(ivf, ["query_id", "item_id"], "left")
        .groupBy("query_id")
        .agg((F.count("_i") / F.count("_e")).alias("_r"))
    )
    return per_query.agg(F.count(F.lit(1)).alias("queries"), F.avg("_r").alias("recall"))


def ivf_topk_by_depth(
    items: DataFrame,
    requests: DataFrame,
    centroids: np.ndarray,
    depths: list[int],
    **kw,
) -> DataFrame:
    """Inverted-file top-k for several probe depths from one scoring pass.

    Every query meets every item once and keeps its best ``k`` of the cells that each
    depth adds to the one before; depth ``d`` then ranks what the depths up to ``d`` kept.
    Depths beyond the number of cells probe all. Returns ``nprobe, query_id, rank, item_id, score``.
    """
    near = with_nearest_cells(requests, centroids, len(centroids))
    levels = sorted({min(d, len(centroids)) for d in depths})
    # A cell's band is the first depth that probes it; cells that no depth reaches share the last.
    band = lambda cell: sum((F.when(F.array_position("cells", cell) > d, 1).otherwise(0) for d in levels), F.lit(0))
    bands = F.transform(F.sequence(F.lit(0), F.lit(len(centroids) - 1)), band)
    queries = materialize(near.select(F.lit(0).alias("cell_id"), "query_id", "k", bands.alias("bands"), "vector"))
    raw = blocked_topk_raw(items.select(F.lit(0).alias("cell_id"), F.col("cell_id").alias("part"), "item_id", "vector"), queries, **kw)
    per_band = materialize(raw.drop("cell_id"))
    k_bound = largest_k(requests)
    frames = []
    for d in depths:
        shallow = per_band.filter(F.col("band") <= levels.index(min(d, len(centroids)))).drop("band")
        frames.append(
            rank_candidates(shallow, k_bound=k_bound).select(F.lit(d).alias("nprobe"), "*")
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
