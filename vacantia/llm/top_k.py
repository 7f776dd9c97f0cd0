"""Exact top-k inner products by aggregation over sorted lists, without random access.

Every component of the vectors is a sorted list. A query reads each list from the end that favours it. After every
step, a row's score lies between two bounds: components already read count exactly, the others at most as much as the
last value read and at least as much as the list's far end. Rows whose upper bound is below the k-th best lower bound
are out. When few rows are left, their scores are resolved exactly.

Rows and queries are cut into blocks by key hash, so a task holds one block of each, whatever the table's size; all
bounds of a block come from matrix products. The best k of each block are then merged per query.

Results in the corner cases: vectors that are null or hold a null or non-finite component take no part; absent trailing
components count as zero; equal scores go to the smaller id; with fewer than k other rows all are returned; a repeated
row counts as often as it occurs, but an id is answered once. Scores are exact while they stay below 2**53.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS, QUERIES = 8192, 1024  # vectors and queries in a block
STEPS = (1 / 2, 3 / 4, 7 / 8, 15 / 16, 1)  # share of each list read after each step


def usable(vector: str) -> Column:
    """Whether a vector and all its components are present and finite."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.col(vector).isNotNull() & ~F.coalesce(bad, F.lit(True))


def bounds(rows: np.ndarray, lists: np.ndarray, queries: np.ndarray, read: int) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper score bounds (queries x rows) after reading `read` entries of every list.

    `lists` holds each component's values in ascending order. Positive weights read from the top, negative ones from
    the bottom.
    """
    up, down = np.maximum(queries, 0), np.minimum(queries, 0)
    high, low = lists[len(lists) - read], lists[read - 1]
    upper = up @ np.maximum(rows, high).T + down @ np.minimum(rows, low).T
    lower = up @ np.where(rows >= high, rows, lists[0]).T + down @ np.where(rows <= low, rows, lists[-1]).T
    return lower, upper


def best_in_block(ids: np.ndarray, rows: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
                  k: int) -> pd.DataFrame:
    """The k best rows of the block for each query, as (query_id, vec_id, score)."""
    lists = np.sort(rows, axis=0)
    open_queries = np.arange(len(query_ids))
    found = []
    for share in STEPS:
        lower, upper = bounds(rows, lists, queries[open_queries], max(1, math.ceil(share * len(rows))))
        own = query_ids[open_queries][:, None] == ids[None, :]
        lower[own] = upper[own] = -np.inf
        place = min(k, len(ids))
        needed = -np.partition(-lower, place - 1, axis=1)[:, place - 1]
        possible = (upper >= needed[:, None]) & ~own
        settled = (possible.sum(1) <= 8 * k) | (share == 1)
        for q, candidates in zip(open_queries[settled], possible[settled]):
            at = np.flatnonzero(candidates)
            score = rows[at] @ queries[q]
            top = np.lexsort((ids[at], -score))[:k]
            found.append(pd.DataFrame({"query_id": query_ids[q], "vec_id": ids[at[top]], "score": score[top]}))
        open_queries = open_queries[~settled]
        if not len(open_queries):
            break
    return pd.concat(found).astype("int64") if found else pd.DataFrame(columns=["query_id", "vec_id", "score"])


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width))
    for i, v in enumerate(vectors):
        out[i, :len(v)] = v
    return out


def top_k(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024, vec_id: str = "vec_id",
          vector: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the k best other rows for each row where `is_query` holds.

    Components are scaled and rounded down to integers first.
    """
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    rows = vectors.where(usable(vector)).select(F.col(vec_id).alias("vec_id"), whole.alias("v"), is_query.alias("q"))
    n, queries = rows.agg(F.count("*"), F.count_if("q")).first()
    row_blocks, query_blocks = math.ceil(n / ROWS) or 1, math.ceil(queries / QUERIES) or 1

    def block(blocks: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(blocks).cast("long"))

    def each(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))

    stored = rows.select("vec_id", "v", block(row_blocks).alias("r"), each(query_blocks).alias("s"))
    asked = rows.where("q").groupBy("vec_id").agg(F.min("v").alias("v"))
    asked = asked.select("vec_id", "v", each(row_blocks).alias("r"), block(query_blocks).alias("s"))

    def best(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame(columns=["query_id", "vec_id", "score"])
        width = max(left["v"].map(len).max(), right["v"].map(len).max(), 1)
        return best_in_block(left["vec_id"].to_numpy(), _matrix(left["v"], width), right["vec_id"].to_numpy(),
                             _matrix(right["v"], width), k)

    near = stored.groupBy("r", "s").cogroup(asked.groupBy("r", "s")).applyInPandas(
        best, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
