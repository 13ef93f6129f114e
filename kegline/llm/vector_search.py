"""Exact search for the vectors with the highest inner products.

Each dimension of a block of vectors is a list sorted by value. A query reads
a list from its high end where its own component is positive, and from its low
end where it is negative. So what it has not read yet can only add less. Every
vector then has a lower bound (what was read, and the worst for the rest) and
an upper bound (what was read, and the last value read for the rest). Vectors
whose upper bound is below the k-th best lower bound drop out. Reading ends
when few are left, and these are scored in full.

Lists are read in a few long steps, for all queries of a task together, so
that bounds are matrix products. Scores are sums of whole numbers and exact.

Queries and vectors are dealt into blocks, and each pair of blocks is one task.
The blocks' best results are then merged for each query.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kegline.sources import tables

# Executors receive this module with each task and need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SCALE = 1024
VECTOR_BLOCK, QUERY_BLOCK = 8192, 2048
# Shares of the lists that are read before bounds are compared again.
DEPTHS = (0.125, 0.375)
QUERIES_AT_ONCE = 256


def search_block(queries: np.ndarray, vectors: np.ndarray, ids: np.ndarray, own: np.ndarray, k: int) -> list[tuple[int, int, int]]:
    """(query's row, vector's id, score) of the ``k`` best vectors for each query; ``own`` ids don't count."""
    ranked = np.sort(vectors, axis=0)
    low, high = ranked[0], ranked[-1]
    positive, negative = np.maximum(queries, 0), np.minimum(queries, 0)
    alive = ids[None, :] != own[:, None]
    for depth in DEPTHS if len(vectors) > 8 * k else ():
        at = int(len(vectors) * depth)
        from_top, from_bottom = ranked[-1 - at], ranked[at]
        upper = positive @ np.maximum(vectors, from_top).T + negative @ np.minimum(vectors, from_bottom).T
        lower = (
            positive @ np.where(vectors >= from_top, vectors, low).T
            + negative @ np.where(vectors <= from_bottom, vectors, high).T
        )
        lower[~alive] = -np.inf
        alive &= upper >= np.partition(lower, -k, axis=1)[:, -k, None]
        if alive.sum() <= 4 * k * len(queries):
            break
    left = alive.any(axis=0)
    scores = queries @ vectors[left].T
    scores[~alive[:, left]] = -np.inf
    names, found = ids[left], []
    for row, values in enumerate(scores):
        if len(values) > k:
            near = np.flatnonzero(values >= np.partition(values, -k)[-k])
        else:
            near = np.arange(len(values))
        near = near[np.isfinite(values[near])]
        best = near[np.lexsort((names[near], -values[near]))][:k]
        found += [(row, int(names[i]), int(values[i])) for i in best]
    return found


def _whole_numbers(column: pd.Series) -> np.ndarray:
    return np.floor(np.stack(column.to_numpy()).astype(np.float64) * SCALE)


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding) of the rows with an id and only finite components; repeated rows once."""
    x = F.col("embedding")
    bad = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & x.isNotNull() & (F.size(x) > 0) & ~F.coalesce(bad, F.lit(True))).select(
        F.col("vec_id").cast("long"), "embedding").dropDuplicates()


def nearest(queries: DataFrame, vectors: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query, all if there are fewer.

    Both inputs have vec_id and embedding; other columns are ignored. A
    component x counts as floor(1024 x). Returns query_id, rank (from 1),
    vec_id and score; ties go to the smaller vec_id. A query never finds its
    own id. Vectors that are null, empty or hold null or non-finite components
    take no part, and only vectors of one length are compared. Scores are exact
    up to 2^53.
    """
    queries, vectors = usable(queries), usable(vectors)
    blocks = -(-vectors.count() // VECTOR_BLOCK) or 1
    groups = -(-queries.count() // QUERY_BLOCK) or 1
    spread = F.xxhash64("vec_id", "embedding")
    numbers = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    size = F.size("embedding").alias("_size")
    asked = queries.select("*", size, F.pmod(spread, F.lit(groups)).cast("int").alias("_group"), numbers(blocks).alias("_block"))
    stored = vectors.select("*", size, numbers(groups).alias("_group"), F.pmod(spread, F.lit(blocks)).cast("int").alias("_block"))

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found: list[tuple[int, int, int]] = []
        if len(left) and len(right):
            block, ids = _whole_numbers(right["embedding"]), right["vec_id"].to_numpy()
            for at in range(0, len(left), QUERIES_AT_ONCE):
                part = left.iloc[at:at + QUERIES_AT_ONCE]
                own = part["vec_id"].to_numpy()
                found += [(int(own[q]), v, s) for q, v, s in search_block(_whole_numbers(part["embedding"]), block, ids, own, k)]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"]).astype("int64")

    keys = ["_size", "_group", "_block"]
    found = asked.groupBy(*keys).cogroup(stored.groupBy(*keys)).applyInPandas(search, "query_id BIGINT, vec_id BIGINT, score BIGINT")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 nearest of all embeddings to each whose id is divisible by 100."""
    vectors = tables.load(spark, data_dir, "embeddings")
    return nearest(vectors.where(F.col("vec_id") % 100 == 0), vectors)
