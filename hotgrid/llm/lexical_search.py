"""Ranked search of documents by words, with the terms divided among owners that work one after another.

The index holds, for each term and block of documents, the documents with the
term and what one occurrence in a query adds to their scores. Terms have one of
three owners: rare, less common and common ones. A bundle carries an item's terms
and the scores it has gathered so far in one block. It visits the owners in turn,
rarest terms first, and each adds the scores of its own terms. Between two visits,
documents leave the bundle that can't get among the item's best any more: those
whose score, plus the most that the later owners can add, stays below the k-th
best score so far. All scores are whole numbers, so the order of adding is free.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hotgrid.llm.stages import written
from hotgrid.llm.words import ALPHANUMERIC, find_words, slices

# The owner of a term by the share of documents that hold it.
OWNER_LIMITS = (0.002, 0.05)
OWNERS = len(OWNER_LIMITS) + 1
BLOCK_POSTINGS = 2_000_000
BLOCK_DOCS = 65_536
ITEMS_PER_PART = 256
FILTER_BITS = 22  # the filter of query terms takes half a megabyte, whatever the number of items
_CHUNK = "block string, term long, count long, peak long, docs binary, adds binary, doc_ids binary"
_HITS = "item_row long, doc_id long, score long"
_BUNDLE = "part int, block string, item_row long, terms array<long>, weights array<long>, later array<long>, docs binary, scores binary, best array<long>"


def _terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in slices(batches):
        words = find_words(data, offsets, ALPHANUMERIC, fold=True)
        owner = np.repeat(np.arange(len(words.first)), words.last - words.first)
        yield pa.RecordBatch.from_arrays([rows["item_row"].take(pa.array(owner)), pa.array(words.hashes.view(np.int64))], ["item_row", "term"])


def _totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    docs = terms = 0
    for _, data, offsets in slices(batches):
        inside = np.concatenate([[False], ALPHANUMERIC[data]])
        opens = inside[1:] & ~inside[:-1]
        edges = offsets[:-1][offsets[:-1] < offsets[1:]]
        opens[edges] = inside[edges + 1]  # a text's first word starts anew
        counts = np.diff(np.concatenate([[0], np.cumsum(opens)])[offsets])
        docs, terms = docs + int((counts > 0).sum()), terms + int(counts.sum())
    yield pa.RecordBatch.from_arrays([pa.array([docs]), pa.array([terms])], ["docs", "terms"])


class _Index:
    """Turns texts into chunks of the index: one per term and block, and one with the block's document ids."""

    def __init__(self, wanted: np.ndarray, docs: int, terms: int):
        self.wanted, self.docs, self.terms = wanted, docs, terms

    def chunks(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, ids, postings, blocks = [], [], 0, 0
        for rows, data, offsets in slices(batches):
            words = find_words(data, offsets, ALPHANUMERIC, fold=True)
            size = words.last - words.first
            owner = np.repeat(np.arange(len(size)), size)
            asked = self.wanted[words.hashes >> np.uint64(64 - FILTER_BITS)]
            term, owner = words.hashes[asked], owner[asked]
            order = np.lexsort((owner, term))
            term, owner = term[order], owner[order]
            new = np.flatnonzero((np.diff(term, prepend=~term[:1]) != 0) | (np.diff(owner, prepend=-1) != 0))
            times = np.diff(new, append=len(term))
            held.append((term[new], owner[new] + sum(map(len, ids)), self.add(times, size[owner[new]])))
            ids.append(rows["doc_id"].to_numpy())
            postings += len(new)
            if postings >= BLOCK_POSTINGS or sum(map(len, ids)) >= BLOCK_DOCS:
                yield self.block(held, ids, blocks)
                held, ids, postings, blocks = [], [], 0, blocks + 1
        if ids:
            yield self.block(held, ids, blocks)

    def add(self, times: np.ndarray, size: np.ndarray) -> np.ndarray:
        """What a term of weight 1 adds to a document of ``size`` terms that holds it ``times`` times."""
        length = np.array([25 * int(n) * self.docs // self.terms for n in size], np.int64) if 25 * self.docs * int(size.max(initial=0)) >= 2**63 \
            else 25 * size * self.docs // max(self.terms, 1)
        return 1_000_000_000 * times // (1000 * times + 12 * (75 + length))

    def block(self, held: list, ids: list, number: int) -> pa.RecordBatch:
        ids = np.concatenate(ids)
        by_id = np.argsort(ids, kind="stable")  # so that equal scores in document order are in id order
        place = np.empty(len(ids), np.int32)
        place[by_id] = np.arange(len(ids))
        term, doc, add = (np.concatenate(x) for x in zip(*held))
        order = np.argsort(term, kind="stable")
        term, doc, add = term[order], place[doc[order]], add[order]
        starts = np.flatnonzero(np.diff(term, prepend=~term[:1]) != 0)
        ends = np.append(starts[1:], len(term))
        name = f"{TaskContext.get().partitionId()}-{number}"
        cut = lambda array, kind: [array[a:b].astype(kind).tobytes() for a, b in zip(starts, ends)] + [None]
        columns = [[name] * (len(starts) + 1), term[starts].view(np.int64).tolist() + [None], (ends - starts).tolist() + [0],
                   (np.maximum.reduceat(add, starts) if len(starts) else add).tolist() + [0], cut(doc, np.int32), cut(add, np.int32),
                   [None] * len(starts) + [ids[by_id].tobytes()]]
        kinds = [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], [f.split()[0] for f in _CHUNK.split(", ")])


def _visit(bundles: pa.Table, chunks: pa.Table, owner: int, k: int) -> Iterator[tuple[dict, np.ndarray, np.ndarray]]:
    """Each bundle of one block with its documents and scores after the owner added those of its terms."""
    found = {t: (np.frombuffer(d, np.int32), np.frombuffer(a, np.int32).astype(np.int64))
             for t, d, a in zip(*(chunks[c].to_pylist() for c in ("term", "docs", "adds"))) if t is not None}
    size = max((int(d.max()) + 1 for d, _ in found.values()), default=0)
    for bundle in bundles.to_pylist():
        docs, scores = np.frombuffer(bundle["docs"], np.int32), np.frombuffer(bundle["scores"], np.int64)
        total = np.zeros(max(size, int(docs.max(initial=-1)) + 1), np.int64)
        total[docs] = scores
        for term, weight in zip(bundle["terms"], bundle["weights"]):
            if term in found:
                at, add = found[term]
                total[at] += weight * add
        docs = np.flatnonzero(total)
        scores = total[docs]
        floor = bundle["floor"]
        if len(docs) > k:
            floor = max(floor, int(np.partition(scores, len(scores) - k)[len(scores) - k]))
        stay = scores + bundle["later"][owner] >= floor
        yield bundle, docs[stay], scores[stay]


def _add_scores(owner: int, k: int):
    def visit(bundles: pa.Table, chunks: pa.Table) -> pa.Table:
        out = []
        for bundle, docs, scores in _visit(bundles, chunks, owner, k):
            del bundle["floor"]
            out.append(bundle | {"docs": docs.astype(np.int32).tobytes(), "scores": scores.tobytes(), "best": np.sort(scores)[-k:].tolist()})
        kinds = [("part", pa.int32()), ("block", pa.string()), ("item_row", pa.int64()), ("terms", pa.list_(pa.int64())), ("weights", pa.list_(pa.int64())),
                 ("later", pa.list_(pa.int64())), ("docs", pa.binary()), ("scores", pa.binary()), ("best", pa.list_(pa.int64()))]
        return pa.Table.from_pylist(out, pa.schema(kinds))
    return visit


def _select_best(owner: int, k: int):
    def visit(bundles: pa.Table, chunks: pa.Table) -> pa.Table:
        ids = next((np.frombuffer(x, np.int64) for x in chunks["doc_ids"].to_pylist() if x is not None), None)
        items, found, values = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for bundle, docs, scores in _visit(bundles, chunks, owner, k):
            best = np.lexsort((docs, -scores))[:k]
            items.append(np.full(len(best), bundle["item_row"]))
            found.append(ids[docs[best]])
            values.append(scores[best])
        return pa.table({"item_row": np.concatenate(items), "doc_id": np.concatenate(found), "score": np.concatenate(values)})
    return visit


def _kth_best(scores: DataFrame, k: int) -> DataFrame:
    """``floor``: the k-th best score of every item that has so many."""
    best = Window.partitionBy("item_row").orderBy(F.desc("score"))
    return (scores.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .groupBy("item_row").agg(F.min("score").alias("floor"), F.max("rank").alias("n")).filter(F.col("n") == k).drop("n"))


def search_documents(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of the ``k`` best documents for every row of ``items``.

    Terms are runs of digits, letters and non-ASCII characters; A-Z equal a-z.
    A rare term counts more than a common one, repeated occurrences in a
    document count less and less, and long documents count a little less than
    short ones. A term that an item repeats counts each time. Only scores above 0
    are returned, equal ones by ascending ``doc_id``.

    Null and empty texts have no terms and find nothing. Documents without an id
    take no part. Repeated documents are ranked each, and every repeated row of
    ``items`` gets a result of its own. Other columns are ignored; empty tables
    give an empty result. ``spark.checkpoint.dir`` must be set.
    """
    docs = docs.filter("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    asked = written(items.select("item_id", "text").withColumn("item_row", F.monotonically_increasing_id()))
    terms = written(asked.select("item_row", "text").mapInArrow(_terms, "item_row long, term long").groupBy("item_row", "term").agg(F.count("*").alias("times")))
    places = terms.select(F.shiftrightunsigned("term", 64 - FILTER_BITS).cast("int").alias("place")).distinct().toPandas()["place"]
    wanted = np.zeros(1 << FILTER_BITS, bool)
    wanted[places.to_numpy(np.int64)] = True

    n_docs, n_terms = docs.select("text").mapInArrow(_totals, "docs long, terms long").agg(F.sum("docs"), F.sum("terms")).first()
    n_docs, n_terms = n_docs or 0, n_terms or 0
    index = written(docs.mapInArrow(_Index(wanted, n_docs, n_terms).chunks, _CHUNK))

    df = F.col("df")
    weight = F.floor(1000 * F.log((2.0 * n_docs + 2) / (2.0 * df + 1)))
    owner = sum(((df > limit * n_docs).cast("int") for limit in OWNER_LIMITS), F.lit(0))
    known = (index.filter("term is not null").groupBy("term").agg(F.sum("count").alias("df"), F.max("peak").alias("peak"))
             .select("term", weight.alias("weight"), "peak", owner.alias("owner")).filter("weight > 0"))
    known = written(terms.join(known, "term").withColumn("weight", F.col("weight") * F.col("times")))

    # What each item can still gain after each owner, and its terms as two lists.
    gain = lambda after: F.coalesce(F.sum(F.when(F.col("owner") > after, F.col("weight") * F.col("peak"))), F.lit(0))
    parts = math.ceil(asked.count() / ITEMS_PER_PART) or 1
    part = F.pmod(F.xxhash64("item_row"), F.lit(parts)).cast("int").alias("part")
    bundles = (known.groupBy("item_row").agg(F.array_sort(F.collect_list(F.struct("term", "weight"))).alias("known"), F.array(*map(gain, range(OWNERS))).alias("later"))
               .select(part, "item_row", F.col("known.term").alias("terms"), F.col("known.weight").alias("weights"), "later"))
    nothing = F.lit(b"")
    lists = (index.filter("term is null").withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
             .select("block", "term", nothing.alias("docs"), nothing.alias("adds"), "doc_ids", F.lit(OWNERS - 1).alias("owner"), "part"))
    bundles = written(lists.select("part", "block").join(bundles, "part")
                      .select("part", "block", "item_row", "terms", "weights", "later", nothing.alias("docs"), nothing.alias("scores"), F.lit(0).cast("long").alias("floor")))
    owned = index.join(known.select("term", "owner", part).distinct(), "term", "left").select("block", "term", "docs", "adds", "doc_ids", "owner", "part")
    for stage in range(OWNERS):
        last = stage == OWNERS - 1
        served = owned.filter(F.col("owner") == stage)
        if last:
            served = served.unionByName(lists)
        visit = (_select_best if last else _add_scores)(stage, k)
        moved = bundles.groupBy("part", "block").cogroup(served.groupBy("part", "block")).applyInArrow(visit, _HITS if last else _BUNDLE)
        if not last:
            moved = written(moved)
            floors = written(_kth_best(moved.select("item_row", F.explode("best").alias("score")), k))
            bundles = moved.drop("best").join(floors, "item_row", "left").withColumn("floor", F.coalesce("floor", F.lit(0)))
    best = Window.partitionBy("item_row").orderBy(F.desc("score"), "doc_id")
    return (moved.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .join(asked.select("item_row", "item_id"), "item_row").select("item_id", "rank", "doc_id", "score"))
