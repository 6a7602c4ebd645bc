"""Groups of products that are described almost alike, by the cosine of their text vectors.

Equal vectors are merged first. The others are dealt to cells around trained
centres. Two unit vectors are alike when they lie within a certain distance, so a
vector also visits every other cell whose border is no farther away: each alike pair
then meets in both of its cells, and no other pairs of cells are compared. Large
cells are compared in blocks. A block returns one row per vector, however many are
alike: a link to the smallest one it is connected with, and its highest cosine.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.operators.components import forest, smallest_reachable
from vitrina.operators.search import round_half_away, train_centroids
from vitrina.session import written

THRESHOLD, PLACES = 0.95, 6
# Vectors of an average cell, and the most cells (their centres are held by every task).
CELL_ROWS, MAX_CELLS = 4_096, 1_024
# Vectors of each side that meet in one task, and the smaller steps in which they are compared.
BLOCK, STEP = 16_384, 1_024


def _visits(centres: np.ndarray, reach: float):
    """Each vector once for its own cell, and once for every cell within ``reach`` of it."""
    apart = np.sqrt(np.maximum(2 - 2 * centres @ centres.T, 0))

    def visit(batches):
        for rows in batches:
            for start in range(0, len(rows), STEP):
                some = rows.iloc[start : start + STEP]
                x = np.stack(some["vector"].to_numpy()).astype(np.float64)
                near = x / np.linalg.norm(x, axis=1, keepdims=True) @ centres.T
                own = near.argmax(1)
                border = near.max(1)[:, None] - near <= reach * apart[own] + 1e-6
                row, cell = np.nonzero(border)
                found = some.iloc[row]
                yield pd.DataFrame({"cell": cell, "home": own[row] == cell, "item": found["item"], "vector": found["vector"]})

    return visit


def _compare(threshold: float):
    """Links and highest cosines of one block of a cell's own vectors against one of its visitors."""

    def unit(rows: pd.DataFrame) -> np.ndarray:
        x = np.stack(rows["vector"].to_numpy()).astype(np.float64)
        return x / np.linalg.norm(x, axis=1, keepdims=True)

    def compare(own: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        if own.empty or others.empty:
            return pd.DataFrame({"item": [], "linked": [], "similarity": []})
        x, y = unit(own), unit(others)
        items, at = np.unique(np.concatenate([own["item"], others["item"]]), return_inverse=True)
        left, right = at[: len(x)], at[len(x) :]
        root, best = np.arange(len(items)), np.full(len(items), -1.0)
        for i in range(0, len(x), STEP):
            for j in range(0, len(y), STEP):
                cosine = round_half_away(x[i : i + STEP] @ y[j : j + STEP].T, PLACES)
                cosine[left[i : i + STEP, None] == right[j : j + STEP]] = -np.inf
                a, b = np.nonzero(cosine >= threshold)
                if len(a):
                    root = forest(root, left[i + a], right[j + b])
                    np.maximum.at(best, left[i : i + STEP], cosine.max(1))
        found = np.flatnonzero((best >= threshold) | (root != np.arange(len(items))))
        return pd.DataFrame({"item": items[found], "linked": items[root[found]], "similarity": best[found]})

    return compare


def alike_vectors(vectors: DataFrame, threshold: float = THRESHOLD, cells: int | None = None, block: int = BLOCK) -> DataFrame:
    """``item, linked, similarity`` for distinct vectors (``item, vector``) that have an alike one.

    The links connect just what alike pairs connect. An item may have several rows;
    the highest ``similarity`` of them is its highest cosine with any other.
    """
    cells = cells or min(MAX_CELLS, -(-vectors.count() // CELL_ROWS))
    width = vectors.select(F.max(F.size("vector"))).first()[0] or 0
    centres = np.zeros((1, width))
    if cells > 1:
        centres = train_centroids(vectors, cells).astype(np.float64)
        centres /= np.linalg.norm(centres, axis=1, keepdims=True)
    reach = (2 - 2 * min(1.0, threshold - 10.0**-PLACES)) ** 0.5
    visits = written(vectors.mapInPandas(_visits(centres, reach), "cell int, home boolean, item long, vector array<float>"), "cell-visits")
    sizes = visits.groupBy("cell").agg(F.ceil(F.count_if("home") / block).alias("own_blocks"), F.ceil(F.count(F.lit(1)) / block).alias("blocks"))
    dealt = visits.join(F.broadcast(sizes), "cell")  # at most MAX_CELLS rows
    part = lambda n: F.pmod(F.xxhash64("item"), F.greatest(n, F.lit(1)))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), n - 1))
    own = dealt.where("home").select("cell", part(F.col("own_blocks")).alias("x"), every(F.col("blocks")).alias("y"), "item", "vector")
    others = dealt.where("own_blocks > 0").select("cell", every(F.col("own_blocks")).alias("x"), part(F.col("blocks")).alias("y"), "item", "vector")
    others = others.toDF(*others.columns)  # columns of their own, so that both sides can be grouped together
    keys = ["cell", "x", "y"]
    compare = _compare(threshold)
    return own.groupBy(*keys).cogroup(others.groupBy(*keys)).applyInPandas(lambda a, b: compare(a, b), "item long, linked long, similarity double")


def article_groups(products: DataFrame, threshold: float = THRESHOLD, **kw) -> DataFrame:
    """``product_id, group_id, similarity`` of products (``product_id, vector``) with an alike one.

    Groups are connected by alike pairs, whatever the length of the vectors. Vectors of zeros, or with
    a missing or endless value, are like no other.
    """
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    usable = ~F.exists("vector", bad) & F.exists("vector", lambda x: x != 0)
    key = F.struct(F.xxhash64("vector").alias("low"), F.xxhash64(F.lit(1), "vector").alias("high"))
    rows = products.where(usable).select("product_id", key.alias("key"), "vector")
    distinct = rows.groupBy("key").agg(F.min("product_id").alias("item"), F.count(F.lit(1)).alias("copies"), F.first("vector").alias("vector"))
    distinct = written(distinct, "distinct-vectors")
    alike = written(alike_vectors(distinct.select("item", "vector"), threshold, **kw), "alike-vectors")
    roots = smallest_reachable(alike.select(F.col("item").alias("a"), F.col("linked").alias("b"))).withColumnRenamed("node", "item")
    best = alike.groupBy("item").agg(F.max("similarity").alias("similarity"))
    similarity = F.when(F.col("copies") > 1, 1.0).otherwise(F.col("similarity"))
    found = (
        distinct.drop("vector").join(roots, "item", "left").join(best, "item", "left")
        .where((F.col("copies") > 1) | F.col("root").isNotNull())
        .select("key", F.coalesce("root", "item").alias("group_id"), similarity.alias("similarity"))
    )
    return rows.select("product_id", "key").join(found, "key").select("product_id", "group_id", "similarity")
