"""Hard negatives for contrastive training: rows of other labels that score close below an anchor's positives.

Every vector stores its angles to a few reference directions. By the triangle
inequality for angles, the angle between an anchor and a vector lies between the
difference and the sum of their angles to any reference. That gives an interval
for their cosine and, times both norms, for their inner product. Neighbouring
vectors share one interval. Only where it overlaps the window of scores that an
anchor still looks for are whole-number inner products taken.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hotgrid.llm.integer_vectors import largest_norm, matrix, products, whole_vectors
from hotgrid.llm.stages import written

REFERENCES = 16
SAMPLE_ROWS = 2000  # the references are chosen among so many vectors; they only steer how much is skipped
LEAF_ROWS = 64
_LOWEST = np.iinfo(np.int64).min
_FOUND = "anchor_row long, anchor_id long, window long, row long, vec_id long, score long"


def reference_directions(vectors: np.ndarray, count: int = REFERENCES) -> np.ndarray:
    """Unit vectors that lie far apart: each is the one farthest from those chosen before."""
    norms = np.linalg.norm(vectors, axis=1)
    units = vectors[norms > 0] / norms[norms > 0, None]
    if not len(units):
        return np.zeros((0, vectors.shape[1]))
    chosen, nearest = [0], units @ units[0]
    while len(chosen) < min(count, len(units)):
        chosen.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, units @ units[chosen[-1]])
    return units[chosen]


def _angles(vectors: np.ndarray, norms: np.ndarray, references: np.ndarray) -> np.ndarray:
    """Angle of every vector to every reference; a null vector gets right angles, which its norm of 0 makes harmless."""
    return np.arccos(np.clip(vectors @ references.T / np.where(norms > 0, norms, 1)[:, None], -1, 1))


class AngleIndex:
    """Vectors sorted into leaves of similar angles, with the range of angles and norms of each leaf."""

    def __init__(self, vectors: np.ndarray, references: np.ndarray):
        self.vectors, self.references = vectors, references
        real = vectors.astype(np.float64)
        norms = np.linalg.norm(real, axis=1)
        angles = _angles(real, norms, references)
        self.leaves, waiting = [], [np.arange(len(vectors))]
        while waiting:
            rows = waiting.pop()
            spread = np.ptp(angles[rows], axis=0) if angles.shape[1] else np.zeros(1)
            if len(rows) <= LEAF_ROWS:
                self.leaves.append(rows)
                continue
            half = len(rows) // 2
            order = np.argpartition(angles[rows, spread.argmax()], half) if spread.max() else np.arange(len(rows))
            waiting += [rows[order[:half]], rows[order[half:]]]
        low, high = (np.array([f(angles[rows], axis=0) for rows in self.leaves]) for f in (np.min, np.max))
        self.low, self.high = low, high
        self.norms = np.array([(norms[rows].min(), norms[rows].max()) for rows in self.leaves])

    def bounds(self, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Lowest and highest inner product of every anchor with any vector of every leaf, widened for rounding."""
        real = anchors.astype(np.float64)
        norms = np.linalg.norm(real, axis=1)
        nearest = np.zeros((len(anchors), len(self.leaves)))
        farthest = np.full_like(nearest, np.pi)
        for own, low, high in zip(_angles(real, norms, self.references).T[:, :, None], self.low.T, self.high.T):
            nearest = np.maximum(nearest, np.maximum(own - high, low - own))
            farthest = np.minimum(farthest, np.minimum(own + high, 2 * np.pi - own - low))
        least, most = np.cos(np.clip(farthest + 1e-7, 0, np.pi)), np.cos(np.clip(nearest - 1e-7, 0, np.pi))
        short, long = norms[:, None] * self.norms[:, 0], norms[:, None] * self.norms[:, 1]
        slack = 1 + 1e-9 * long
        return np.minimum(least * short, least * long) - slack, np.maximum(most * short, most * long) + slack

    def best(self, anchors: np.ndarray, allowed, low: np.ndarray, high: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` vectors with the highest scores in each of an anchor's windows, from ``low`` to ``high``.

        ``low`` and ``high`` have a row per anchor and a column per window.
        ``allowed(anchor, vector)`` says which vectors an anchor may find. Equal
        scores go to the smaller index; missing places hold index -1.
        """
        shape = (*low.shape, k)
        index, score = np.full(shape, -1), np.full(shape, _LOWEST)
        low = low.copy()
        least, most = self.bounds(anchors)
        bound = largest_norm(anchors) * float(self.norms.max(initial=0))
        for leaf in np.argsort(-most.max(0, initial=-np.inf)):  # leaves with high scores first, as they raise the floor
            rows = np.sort(self.leaves[leaf])
            overlap = (most[:, leaf, None] >= low) & (least[:, leaf, None] <= high) & (low <= high)
            who = np.flatnonzero(overlap.any(1))
            if not len(who):
                continue
            found = products(anchors[who], self.vectors[rows], bound)
            for window in range(low.shape[1]):
                at = np.flatnonzero(overlap[who, window])
                here = found[at]
                anchor = who[at]
                fits = (here >= low[anchor, window, None]) & (here <= high[anchor, window, None]) & allowed(anchor[:, None], rows)
                some = fits.any(1)
                if not some.any():
                    continue
                anchor, here, fits = anchor[some], here[some], fits[some]
                both = np.concatenate([score[anchor, window], np.where(fits, here, _LOWEST)], 1)
                ids = np.concatenate([index[anchor, window], np.where(fits, rows, -1)], 1)
                order = np.lexsort((np.where(ids < 0, np.iinfo(np.int64).max, ids), ~both), axis=1)[:, :k]  # ~x turns the order round without overflow
                score[anchor, window] = np.take_along_axis(both, order, 1)
                index[anchor, window] = np.take_along_axis(ids, order, 1)
                low[anchor, window] = np.maximum(low[anchor, window], score[anchor, window, -1])
        return index, score


def _search(references: dict[int, np.ndarray], k: int, same_label: bool):
    def search(vectors: pa.Table, anchors: pa.Table) -> pa.Table:
        if not vectors.num_rows or not anchors.num_rows:
            return pa.table({f.split()[0]: pa.array([], pa.int64()) for f in _FOUND.split(", ")})
        vectors = vectors.sort_by([("vec_id", "ascending"), ("row", "ascending")])  # so that ties go to the smaller id
        dims = vectors["dims"][0].as_py()
        rows, ids, asked = (column.to_numpy() for column in (vectors["row"], vectors["vec_id"], anchors["row"]))
        labels = pa.concat_tables([vectors.select(["label"]), anchors.select(["label"])])["label"].combine_chunks().dictionary_encode().indices.to_numpy()
        theirs, own = labels[: len(rows)], labels[len(rows) :]
        low, high = (matrix(anchors[c], len(anchors[c][0])) for c in ("low", "high"))
        allowed = lambda anchor, vector: ((theirs[vector] == own[anchor]) == same_label) & (rows[vector] != asked[anchor])
        index, score = AngleIndex(matrix(vectors["vector"], dims), references[dims] if dims in references else np.zeros((0, dims))).best(
            matrix(anchors["vector"], dims), allowed, low, high, k)
        who, window, place = np.nonzero(index >= 0)
        found = index[who, window, place]
        return pa.table({"anchor_row": asked[who], "anchor_id": anchors["vec_id"].to_numpy()[who], "window": window,
                         "row": rows[found], "vec_id": ids[found], "score": score[who, window, place]})
    return search


def _divide(score: Column, percent: int, up: bool) -> Column:
    """``percent`` of a score, in whole numbers, rounded up or down."""
    rest = F.pmod(score * percent, F.lit(100))
    return F.call_function("div", score * percent - rest, F.lit(100)) + ((rest > 0).cast("int") if up else 0)


def _best_in_windows(placed: DataFrame, asked: DataFrame, blocks: int, search, k: int) -> DataFrame:
    """The ``k`` best rows in every window of every anchor, where anchors and rows share ``dims``, ``bucket`` and ``shard``."""
    placed = placed.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    asked = asked.withColumn("block", F.pmod(F.xxhash64("row", F.lit(1)), F.lit(blocks)).cast("int"))
    key = ["dims", "bucket", "shard", "block"]
    found = placed.groupBy(*key).cogroup(asked.groupBy(*key)).applyInArrow(search, _FOUND)
    best = Window.partitionBy("anchor_row", "window").orderBy(F.desc("score"), "vec_id", "row")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, least_percent: int = 30,
                        most_percent: int = 90, scale: int = 256, shard_rows: int = 16384, anchor_rows: int = 4096) -> DataFrame:
    """The best ``negatives`` of other labels for each of an anchor's best ``positives`` of its own label.

    A negative's score lies between ``least_percent`` and ``most_percent`` of the
    positive's. Scores are inner products of components ``floor(scale * x)``;
    higher ones come first, equal ones by ascending ``vec_id``. Returns
    ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``. Anchors without a positive, and
    positives without a negative, give no row, nor does an empty table.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; other columns are
    ignored. Rows with a null id, label or vector, or with null or non-finite
    components take no part. Repeated rows count as rows of their own. Vectors
    meet only those of their own length. Scores are exact up to 10**17.
    ``spark.checkpoint.dir`` must be set.
    """
    rows = written(whole_vectors(vectors.filter("label is not null"), scale, "label"))
    count = rows.count()
    shards = max(1, math.ceil(count / shard_rows))
    sample: dict[int, list] = {}
    for row in rows.select("vector").orderBy(F.xxhash64("row")).limit(SAMPLE_ROWS).collect():
        sample.setdefault(len(row[0]), []).append(row[0])
    references = {dims: reference_directions(np.array(found, float)) for dims, found in sample.items()}
    anchors = rows.filter(is_anchor).select(*[F.col(c).alias(c) for c in rows.columns])  # columns of their own, as they meet those of rows
    blocks = max(1, math.ceil(anchors.count() / anchor_rows))

    # Positives: rows of one label meet in one bucket; a label with more rows than a shard holds is dealt over several.
    large = rows.groupBy("label").count().filter(F.col("count") > shard_rows).select("label", F.ceil(F.col("count") / shard_rows).cast("int").alias("parts"))
    bucket = F.pmod(F.xxhash64("label"), F.lit(shards)).cast("int")
    by_label = lambda some: some.join(large, "label", "left").withColumns({"bucket": bucket, "parts": F.coalesce("parts", F.lit(1))})
    number = F.pmod(F.xxhash64("row"), "parts").cast("int")
    every = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    whole = {"low": F.array(F.lit(-(2**62))), "high": F.array(F.lit(2**62))}
    near = written(_best_in_windows(by_label(rows).withColumn("shard", number), by_label(anchors).withColumns({"shard": every, **whole}), blocks,
                                    _search(references, positives, True), positives))

    # Negatives: every anchor asks all shards for one window of scores per positive.
    windows = (near.groupBy("anchor_row").agg(F.array_sort(F.collect_list(F.struct("rank", "score"))).alias("found"))
               .select(F.col("anchor_row").alias("row"), F.col("found.score").alias("scores")))
    score = lambda i: F.get("scores", i)
    limits = {"low": F.transform(F.sequence(F.lit(0), F.lit(positives - 1)), lambda i: F.coalesce(_divide(score(i), least_percent, up=True), F.lit(1))),
              "high": F.transform(F.sequence(F.lit(0), F.lit(positives - 1)), lambda i: F.coalesce(_divide(score(i), most_percent, up=False), F.lit(0)))}
    asked = (anchors.join(windows, "row").withColumns(limits).drop("scores")
             .withColumns({"bucket": F.lit(0), "shard": F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))}))
    placed = rows.withColumns({"bucket": F.lit(0), "shard": F.pmod(F.xxhash64("row"), F.lit(shards)).cast("int")})
    far = _best_in_windows(placed, asked, blocks, _search(references, negatives, False), negatives)
    chosen = near.select("anchor_row", "anchor_id", (F.col("rank") - 1).alias("window"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return (far.select("anchor_row", "window", "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
            .join(chosen, ["anchor_row", "window"])
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
