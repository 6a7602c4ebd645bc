"""Connected components, in one task's arrays and over a whole table."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.session import written


def forest(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union the sets of ``a[i]`` and ``b[i]``; ``root`` maps each node to its set's smallest."""
    while True:
        while not np.array_equal(root, up := root[root]):
            root = up
        x, y = root[a], root[b]
        apart = x != y
        if not apart.any():
            return root
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        root = root.copy()
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``node, root`` for every node in the pairs ``a, b``: the smallest node it is connected to.

    In each pass every node points to its smallest neighbour and then to where that
    one points; links are redrawn between the nodes pointed to. What is left shrinks by a
    factor in each pass, and a node with very many links is only ever grouped.
    """
    links = written(links.where("a <> b").distinct(), "links")
    passes = []
    while not links.isEmpty():
        both = links.union(links.select("b", "a")).toDF("node", "next")
        step = both.groupBy("node").agg(F.least(F.min("next"), F.col("node")).alias("root"))
        for _ in range(2):
            step = written(step, "roots")
            up = step.select(F.col("node").alias("root"), F.col("root").alias("up"))
            step = step.join(up, "root").select("node", F.col("up").alias("root"))
        step = written(step, "roots")
        passes.append(step)
        a, b = step.toDF("a", "root_a"), step.toDF("b", "root_b")
        links = links.join(a, "a").join(b, "b").where("root_a <> root_b").select(F.col("root_a").alias("a"), F.col("root_b").alias("b"))
        links = written(links.distinct(), "links")
    if not passes:
        return links.toDF("node", "root")
    found = passes.pop()
    while passes:
        later = found.toDF("root", "later")
        found = passes.pop().join(later, "root", "left").select("node", F.coalesce("later", "root").alias("root"))
    return found
