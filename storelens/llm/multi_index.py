"""Approximate nearest neighbours by inner product with an inverted multi-index.

The two halves of the vectors are quantised separately, so a few hundred
centroids give tens of thousands of cells, each a pair of centroids.  A query
visits cells in the order of their summed distance, read off two sorted lists
with a heap, until they hold enough candidates; those are reranked exactly.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.llm.common import written

# Vectors that are stored and compared in one piece.
BLOCK = 4096
# Vectors that the centroids are fitted on, and centroids of a half, at most.
SAMPLE, MOST_CENTROIDS = 20_000, 1024
# Vectors that a cell should hold on average.
PER_CELL = 12


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id, v`` for the vectors that take part: of the commonest length, finite and not zero."""
    v = F.col("embedding").cast("array<double>")
    good = F.expr("size(v) > 0 and not exists(v, x -> x is null or isnan(x) or abs(x) = double('infinity')) and exists(v, x -> x <> 0)")
    rows = vectors.select(F.col("vec_id").cast("long"), v.alias("v")).filter(good & F.col("vec_id").isNotNull())
    length = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.filter(F.size("v") == (length[0] if length else 0))


def centroids(x: np.ndarray, k: int, rounds: int = 12, seed: int = 5) -> np.ndarray:
    """k-means of the rows of ``x``; a centroid that loses all its rows stays where it is."""
    x = np.unique(x, axis=0)
    c = x[np.random.default_rng(seed).permutation(len(x))[:k]]
    for _ in range(rounds):
        own = np.argmin((c**2).sum(axis=1) - 2 * x @ c.T, axis=1)
        n = np.bincount(own, minlength=len(c))
        total = np.zeros_like(c)
        np.add.at(total, own, x)
        c = np.where(n[:, None] > 0, total / np.maximum(n, 1)[:, None], c)
    return c


def cells_in_order(first: np.ndarray, second: np.ndarray) -> Iterator[tuple[int, int]]:
    """Pairs of indexes by rising sum of their distances, by the multi-sequence algorithm."""
    a, b = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    heap, seen = [(first[a[0]] + second[b[0]], 0, 0)], {(0, 0)}
    while heap:
        _, i, j = heapq.heappop(heap)
        yield int(a[i]), int(b[j])
        for x, y in ((i + 1, j), (i, j + 1)):
            if x < len(a) and y < len(b) and (x, y) not in seen:
                seen.add((x, y))
                heapq.heappush(heap, (first[a[x]] + second[b[y]], x, y))


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, share: float = 0.55, least: int = 4000) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest rows found for each query, itself left out.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` chooses the
    queries among its rows.  Nearness is the inner product of the original
    vectors in double precision; ties go to the smaller ``vec_id``.  Centroids
    are fitted on :data:`SAMPLE` rows, and every row is indexed.  A query visits
    cells until they hold a ``share`` of the rows, ``least`` at any rate; vectors
    that cluster well need a far smaller share.  Of equal vectors only the
    ``k + 1`` with the smallest ids are filed, since no answer can hold others.
    Vectors that are null, zero, of another length or hold a null or non-finite
    component take no part.  Repeated ids are separate candidates.
    """
    same = Window.partitionBy("v").orderBy("vec_id")
    rows = written(usable(vectors), "vectors")
    entries = rows.withColumn("copy", F.row_number().over(same)).filter(F.col("copy") <= k + 1).drop("copy")
    sample = np.array([r[0] for r in rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("v").collect()])
    if not len(sample):
        return rows.selectExpr("vec_id query_id", "1 rank", "vec_id", "double(0) score").limit(0)
    half = sample.shape[1] // 2
    n = min(MOST_CENTROIDS, max(1, math.isqrt(rows.count() // PER_CELL)))
    first, second = centroids(sample[:, :half], n), centroids(sample[:, half:], n)

    def filed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            if len(b):
                x = np.stack(b["v"])
                a, c = (np.argmin((m**2).sum(axis=1) - 2 * p @ m.T, axis=1) for p, m in ((x[:, :half], first), (x[:, half:], second)))
                yield b.assign(cell=(a * len(second) + c).astype("int32"))

    index = written(entries.mapInPandas(filed, "vec_id long, v array<double>, cell int"), "multi_index")
    held = np.zeros(len(first) * len(second), np.int64)
    for cell, count in index.groupBy("cell").count().collect():  # one row a cell
        held[cell] = count
    goal = max(least, share * held.sum())
    # Cells are stored next to each other in blocks; a large cell spans several.
    begin = (np.cumsum(held) - held) // BLOCK
    blocks = -(-held // BLOCK)

    def stored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            cell = b["cell"].to_numpy()
            yield b.assign(row_block=begin[cell] + b["vec_id"].to_numpy() % np.maximum(blocks[cell], 1))

    def visits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """A row for each block that a query reads; ``bound`` is the summed nearness of its last cell."""
        for b in batches:
            for q, v, query_block in zip(b["vec_id"], b["v"], b["query_block"], strict=True):
                left, near, found = goal, (first @ v[:half], second @ v[half:]), set()
                for i, j in cells_in_order(-near[0], -near[1]):
                    cell = i * len(second) + j
                    if held[cell]:
                        found.update(range(begin[cell], begin[cell] + blocks[cell]))
                        left -= held[cell]
                    if left <= 0:
                        break
                yield pd.DataFrame({"query_id": q, "q": [v] * len(found), "bound": near[0][i] + near[1][j], "query_block": query_block, "row_block": sorted(found)})

    def compared(q: pd.DataFrame, x: pd.DataFrame) -> pd.DataFrame:
        out = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []})]
        if len(q) and len(x):
            ids, vectors, cell = x["vec_id"].to_numpy(), np.stack(x["v"]), x["cell"].to_numpy()
            for name, v, bound in zip(q["query_id"], q["q"], q["bound"], strict=True):
                near = (first @ v[:half])[cell // len(second)] + (second @ v[half:])[cell % len(second)]
                at = np.flatnonzero((near >= bound) & (ids != name))
                score = vectors[at] @ v
                if len(at) > k:
                    best = score >= np.partition(score, -k)[-k]
                    at, score = at[best], score[best]
                best = np.lexsort((ids[at], -score))[:k]
                out.append(pd.DataFrame({"query_id": name, "vec_id": ids[at][best], "score": score[best]}))
        return pd.concat(out)

    # So many query blocks that each holds some hundred queries.
    queries = rows.filter(is_query).dropDuplicates(["vec_id", "v"])
    query_blocks = max(1, queries.count() // 512)
    asked = queries.withColumn("query_block", F.pmod(F.xxhash64("vec_id"), F.lit(query_blocks))).repartition(4 * query_blocks, "vec_id")
    visited = asked.mapInPandas(visits, "query_id long, q array<double>, bound double, query_block long, row_block long")
    keys = ["query_block", "row_block"]
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(query_blocks - 1).cast("long")))
    filed_rows = index.mapInPandas(stored, "vec_id long, v array<double>, cell int, row_block long").withColumn("query_block", every)
    found = visited.groupBy(*keys).cogroup(filed_rows.groupBy(*keys)).applyInPandas(compared, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
