"""Exact top-k inner-product search with one KD-tree per shard of the vectors.

A tree halves its shard at the median of the widest dimension and keeps the
tight bounding box of every node. A query visits nodes best first: by the
largest inner product that any point of the box could reach. It stops when that
bound falls below its k-th best score. Each query first searches the shard that
holds it; the k-th score found there travels with it to all other shards, so
those start pruning at once.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hotgrid.llm.integer_vectors import largest_norm, matrix, products, whole_vectors

LEAF_ROWS = 256
_NONE = np.iinfo(np.int64).min
_HITS = "query_row long, query_id long, vec_id long, vec_row long, score long"


class KdTree:
    """Median-split tree over the rows of ``points``; node 0 is the root."""

    def __init__(self, points: np.ndarray, leaf_rows: int = LEAF_ROWS):
        self.points, self.low, self.high, self.children, self.members = points, [], [], [], []
        self.norm = largest_norm(points)
        waiting = [(np.arange(len(points)), -1, 0)]
        while waiting:
            rows, parent, side = waiting.pop()
            node, own = len(self.low), points[rows]
            self.low.append(own.min(0))
            self.high.append(own.max(0))
            self.children.append([-1, -1])
            if parent >= 0:
                self.children[parent][side] = node
            spread = self.high[node] - self.low[node]
            if len(rows) <= leaf_rows or not spread.max():
                self.members.append(rows)
                continue
            self.members.append(None)
            half = len(rows) // 2
            order = np.argpartition(own[:, spread.argmax()], half)
            waiting += [(rows[order[:half]], node, 0), (rows[order[half:]], node, 1)]

    def bound(self, queries: np.ndarray, node: int) -> np.ndarray:
        """Largest inner product of each query with any point of the node's box, widened for rounding."""
        high, low = self.high[node].astype(float), self.low[node].astype(float)
        reach = np.maximum(np.abs(high), np.abs(low))
        return np.maximum(queries, 0) @ high + np.minimum(queries, 0) @ low + 1e-12 * (np.abs(queries) @ reach)

    def search(self, queries: np.ndarray, own: np.ndarray, floor: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Best ``k`` points of each query with scores of at least ``floor``, as point indexes and scores.

        ``own`` is the point to leave out, or -1. Ties go to the smaller index.
        Missing places hold index -1.
        """
        real, norm = queries.astype(float), largest_norm(queries) * self.norm
        index, score = np.full((len(queries), k), -1), np.full((len(queries), k), _NONE)
        ahead = np.full((len(queries), len(self.low)), -np.inf)
        ahead[:, 0] = self.bound(real, 0)
        while True:
            node = ahead.argmax(1)
            top = ahead[np.arange(len(queries)), node]
            live = (top >= floor) & (top > -np.inf)
            if not live.any():
                break
            for at in np.unique(node[live]):
                who = np.flatnonzero(live & (node == at))
                ahead[who, at] = -np.inf
                rows = self.members[at]
                if rows is None:
                    for child in self.children[at]:
                        ahead[who, child] = self.bound(real[who], child)
                    continue
                for part in range(0, len(rows), 4 * LEAF_ROWS):  # equal points may fill a large leaf
                    some = rows[part : part + 4 * LEAF_ROWS]
                    found = products(queries[who], self.points[some], norm)
                    usable = (found >= floor[who, None]) & (own[who, None] != some)
                    asks = usable.any(1)
                    if not asks.any():
                        continue
                    asking = who[asks]
                    scores = np.concatenate([score[asking], np.where(usable[asks], found[asks], _NONE)], 1)
                    places = np.concatenate([index[asking], np.where(usable[asks], some, -1)], 1)
                    order = np.lexsort((places, ~scores), axis=1)[:, :k]  # ~x turns the order round without overflow
                    score[asking], index[asking] = np.take_along_axis(scores, order, 1), np.take_along_axis(places, order, 1)
                    full = asking[index[asking, -1] >= 0]
                    floor[full] = np.maximum(floor[full], score[full, -1])
        return index, score


def _search(vectors: pa.Table, queries: pa.Table, dims: int, k: int) -> pa.Table:
    vectors = vectors.sort_by([("vec_id", "ascending"), ("row", "ascending")])  # so that ties go to the smaller id
    rows, ids = vectors["row"].to_numpy(), vectors["vec_id"].to_numpy()
    wanted, floor = queries["row"].to_numpy(), queries["floor"].to_numpy()
    order = np.argsort(rows)
    at = order[np.minimum(np.searchsorted(rows, wanted, sorter=order), len(rows) - 1)]
    own = np.where(rows[at] == wanted, at, -1)
    index, score = KdTree(matrix(vectors["vector"], dims)).search(matrix(queries["vector"], dims), own, floor.copy(), k)
    who, place = np.nonzero((index >= 0) & (score >= floor[:, None]))
    found = index[who, place]
    return pa.table({"query_row": wanted[who], "query_id": queries["vec_id"].to_numpy()[who],
                     "vec_id": ids[found], "vec_row": rows[found], "score": score[who, place]})


def top_k_search(vectors: DataFrame, is_query: Column, k: int = 20, scale: int = 64, shard_rows: int = 8192,
                 query_rows: int = 4096) -> DataFrame:
    """The ``k`` vectors with the highest inner product for every query row, ranked from 1.

    ``vectors`` has ``vec_id`` and ``embedding``; components count as
    ``floor(scale * x)``, and scores are exact as long as they fit 64 bits. ``is_query`` selects the queries,
    which are compared with every row but themselves. Ties go to the smaller
    ``vec_id``; fewer rows come back if there are fewer candidates. Rows with a
    null id, or a null or empty vector, or null or non-finite components take no
    part. Vectors meet only those of their own length. Repeated rows are ranked
    each, and every repeated query row gets its own result; an empty table gives
    an empty one. Other columns are ignored.
    """
    rows = whole_vectors(vectors, scale).checkpoint()
    shards = max(1, math.ceil(rows.count() / shard_rows))
    rows = rows.withColumn("shard", F.pmod(F.xxhash64("row"), F.lit(shards)).cast("int"))
    queries = rows.filter(is_query)
    blocks = max(1, math.ceil(queries.count() / query_rows))

    def at_home(key: tuple, table: pa.Table) -> pa.Table:
        asked = table.filter(table["asks"]).append_column("floor", pa.array([_NONE] * sum(table["asks"].to_pylist()), pa.int64()))
        return _search(table, asked, key[0].as_py(), k)

    def elsewhere(key: tuple, table: pa.Table, asked: pa.Table) -> pa.Table:
        if not table.num_rows or not asked.num_rows:
            return pa.table({f: pa.array([], pa.int64()) for f in ("query_row", "query_id", "vec_id", "vec_row", "score")})
        return _search(table, asked, key[0].as_py(), k)

    near = (rows.withColumn("asks", F.coalesce(is_query, F.lit(False))).groupBy("dims", "shard")
            .applyInArrow(at_home, _HITS).checkpoint())
    kth = near.groupBy("query_row").agg(F.when(F.count("*") >= k, F.min("score")).alias("floor"))
    away = (queries.withColumnRenamed("row", "query_row").join(kth, "query_row", "left")
            .select(*[F.col(c).alias(c) for c in ("dims", "vec_id", "vector")], F.col("query_row").alias("row"), F.coalesce("floor", F.lit(int(_NONE))).alias("floor"),
                    F.pmod(F.xxhash64("query_row", F.lit(1)), F.lit(blocks)).cast("int").alias("block"),
                    F.explode(F.array_remove(F.sequence(F.lit(0), F.lit(shards - 1)), F.col("shard"))).alias("shard")))
    placed = rows.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    far = (placed.groupBy("dims", "shard", "block").cogroup(away.groupBy("dims", "shard", "block"))
           .applyInArrow(elsewhere, _HITS))
    best = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id", "vec_row")
    return (near.unionByName(far).withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
