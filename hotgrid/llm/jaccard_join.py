"""Exact Jaccard join of documents' word shingles by partitioning the universe of shingles.

Two sets that are similar enough differ in at most H shingles, a bound that
follows from their sizes. Hashing cuts the universe into more than H segments, so
the sets agree on whole segments. Sets are compared within size bands, since the
number of segments must suit their sizes.

* A set doesn't index all of its segments but the best H + 1: those with most
  shingles that are rare in the corpus. Two sets that agree on more segments than
  either leaves out share an indexed one, as both rank equal segments alike. This
  spends the surplus of segments where it saves most false candidates.
* The smallest sets, where H is 1, are one segment with its one-deletion
  neighbourhood.

Candidates are verified exactly. Within a group of sets that share a segment,
all are compared with one leader first; only what is then still unconnected is
compared further. So groups of many near copies need no comparison of all pairs.
Before texts are fetched, a parity sketch of each set gives a lower bound of the
difference of two sets, which rules out most pairs that aren't similar.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hotgrid.llm.components import connected_components
from hotgrid.llm.stages import join_small, unused_name, written
from hotgrid.llm.words import _GRAM_BASE, _spans_hash, find_words, mix, slices

COUNTERS = 1 << 21
COUNTER_PARTS = 64
MEMBERS_PER_TASK = 256
SKETCH_LONGS = 16
FINE_FROM = 512  # sets of so many shingles have a second sketch that grows with them


def shingle_sets(data: np.ndarray, offsets: np.ndarray, k: int) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of the ``k``-word shingles of every text; a shorter text is one shingle."""
    words = find_words(data, offsets, fold=True)
    grams = words.grams(k)
    for first, last in zip(words.first.tolist(), words.last.tolist()):
        if last - first >= k:
            found = np.sort(grams[first : last - k + 1])
            yield found[np.diff(found, prepend=~found[:1]) != 0]
        elif last > first:
            yield _spans_hash(words.hashes[first:last], np.array([0]), np.array([last - first]), _GRAM_BASE)
        else:
            yield grams[:0]


def _set_id(tokens: np.ndarray) -> int:
    return int(mix(mix(tokens).sum(keepdims=True) + np.uint64(len(tokens))).view(np.int64)[0])


def _parity_sketch(tokens: np.ndarray, longs: int) -> np.ndarray:
    """Bits that each element flips once: two sketches never differ in more bits than the sets do in elements."""
    if not longs:
        return np.zeros(0, np.int64)
    places = (tokens >> np.uint64(7)).astype(np.int64) % (64 * longs)
    return np.packbits((np.bincount(places, minlength=64 * longs) & 1).astype(np.uint8)).view(np.int64)


def _fine_longs(size: int) -> int:
    """Length of a larger set's second sketch, of two to four bits an element."""
    return 1 << (size.bit_length() - 5) if size >= FINE_FROM else 0


def _close(apart: Column, percent: int) -> Column:
    return apart * (100 + percent) <= (F.col("x.n") + F.col("y.n")) * (100 - percent)


def _may_be_similar(percent: int) -> Column:
    """False only for pairs ``x`` and ``y`` whose sizes or first sketches rule out the similarity."""
    size = F.col("x.n"), F.col("y.n")
    apart = sum((F.bit_count(F.get("x.sketch", F.lit(i)).bitwiseXOR(F.get("y.sketch", F.lit(i)))) for i in range(SKETCH_LONGS)), F.lit(0))
    return (F.least(*size) * 100 >= F.greatest(*size) * percent) & _close(apart, percent)


def _may_be_similar_at_length(percent: int) -> Column:
    """The same from second sketches of equal length."""
    apart = F.aggregate(F.zip_with("x.fine", "y.fine", lambda a, b: F.bit_count(a.bitwiseXOR(b))), F.lit(0), lambda total, bits: total + bits)
    return (F.size("x.fine") != F.size("y.fine")) | _close(apart, percent)


class Segments:
    """Keys of a set such that two sets with similarity of at least ``percent`` share one.

    The lowest bit of a key tells odd from even bands, so it tells in which of its two bands a set has the key.
    """

    def __init__(self, percent: int, frequent: np.ndarray):
        self.percent, self.frequent = percent, np.append(np.sort(frequent), np.uint64(2**64 - 1))

    def most_apart(self, a: int, b: int) -> int:
        """Largest number of elements in which similar sets of these sizes can differ."""
        return (a + b) * (100 - self.percent) // (100 + self.percent)

    def keys(self, tokens: np.ndarray) -> np.ndarray:
        size, out = len(tokens), []
        rare = self.frequent[np.searchsorted(self.frequent, tokens)] != tokens
        largest = 100 * size // self.percent
        for band in {size.bit_length(), largest.bit_length()}:  # similar sets meet in the band of the larger one
            top = (1 << band) - 1
            apart = self.most_apart(size, min(largest, top))
            if not apart:
                continue  # only equal sets are similar, and those share an id
            salt = np.uint64(band << 40)
            most = self.most_apart(top, top)
            scrambled = mix(tokens + salt)
            if most == 1:
                whole = scrambled.sum()
                out.append(mix(np.append(whole - scrambled, whole)) & ~np.uint64(1) | np.uint64(band & 1))
                continue
            count = -(-5 * (most + 1) // 4)
            segment = (scrambled >> np.uint64(20)).astype(np.int64) % count
            order = np.argsort(segment, kind="stable")
            held = np.bincount(segment, minlength=count)
            there = held > 0
            sums = np.zeros(count, np.uint64)
            sums[there] = np.add.reduceat(scrambled[order], (np.cumsum(held) - held)[there])
            keys = mix(sums + mix(salt + np.arange(count, dtype=np.uint64))) & ~np.uint64(1) | np.uint64(band & 1)
            value = np.bincount(segment[rare], minlength=count) * 64 + np.minimum(held, 63)
            out.append(keys[np.lexsort((keys, value))[-(apart + 1) :]])
        return np.concatenate(out) if out else np.zeros(0, np.uint64)


def _counter(tokens: np.ndarray) -> np.ndarray:
    return (mix(tokens) % np.uint64(COUNTERS)).astype(np.int64)


def _packed(counts: np.ndarray) -> list[bytes]:
    """The counters in ``COUNTER_PARTS`` compressed parts."""
    return [zlib.compress(part, 1) for part in np.split(counts, COUNTER_PARTS)]


def _frequent_shingles(docs: DataFrame, k: int, least: float) -> np.ndarray:
    """Shingles that stand in at least ``least`` documents. They only steer which segments are indexed.

    The first pass counts all shingles in a fixed number of shared counters. The
    second counts exactly those whose counter reached ``least``, which leaves out
    nearly all rare ones. A task's counters travel packed: those of small tasks
    are mostly zeros, and one task merges a part of them from all tasks at once.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.int32)
        for _, data, offsets in slices(batches):
            np.add.at(counts, _counter(np.concatenate(list(shingle_sets(data, offsets, k)))), 1)
        if counts.any():
            yield pa.RecordBatch.from_arrays([pa.array(range(COUNTER_PARTS), pa.int32()), pa.array(_packed(counts), pa.binary())], ["part", "counts"])

    def reached(counts: pa.Table) -> pa.Table:
        total = np.zeros(COUNTERS // COUNTER_PARTS, np.int64)
        for part in counts["counts"]:
            total += np.frombuffer(zlib.decompress(part.as_buffer()), np.int32)
        return pa.table({"counter": np.flatnonzero(total >= least) + counts["part"][0].as_py() * len(total)})

    rows = docs.mapInArrow(count, "part int, counts binary").groupBy("part").applyInArrow(reached, "counter long").collect()
    high = np.zeros(COUNTERS, bool)
    high[[r[0] for r in rows]] = True

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data, offsets in slices(batches):
            tokens = np.concatenate(list(shingle_sets(data, offsets, k)))
            found, n = np.unique(tokens[high[_counter(tokens)]], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n, pa.int64())], ["shingle", "n"])

    if not rows:
        return np.zeros(0, np.uint64)
    counted = docs.mapInArrow(shingles, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    return np.array([r[0] for r in counted.filter(F.col("n") >= least).select("shingle").collect()], np.int64).view(np.uint64)


def _verify(docs: DataFrame, pairs: DataFrame, sets: DataFrame, k: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``: set ids) that are similar. Texts travel to the leader ``a``, in salted groups."""
    x, y = (sets.select("set_id", "n", "sketch", "doc_id").alias(name) for name in "xy")
    pairs = (pairs.join(x, F.col("a") == F.col("x.set_id")).join(y, (F.col("b") == F.col("y.set_id")) & _may_be_similar(percent))
             .select("a", "b", F.col("x.doc_id").alias("doc_a"), F.col("y.doc_id").alias("doc_b")))
    groups = pairs.groupBy("a", "doc_a").agg(F.ceil(F.count("*") / MEMBERS_PER_TASK).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("b"), "parts").cast("int")
    wants = (pairs.join(groups.select("a", "parts"), "a").select(F.col("doc_b").alias("doc_id"), "a", part.alias("part"), F.col("b").alias("member"))
             .unionByName(groups.select(F.col("doc_a").alias("doc_id"), "a", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"),
                                        F.lit(None).cast("long").alias("member"))))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leader, own = None, None
        for rows, data, offsets in slices(batches):
            found = []
            for a, b, tokens in zip(rows["a"].to_pylist(), rows["member"].to_pylist(), shingle_sets(data, offsets, k)):
                if _set_id(tokens) != (a if b is None else b):
                    continue  # another text under the same document id
                if b is None:
                    leader, own = a, tokens
                elif a == leader:
                    at = np.minimum(np.searchsorted(own, tokens), len(own) - 1)
                    common = int((own[at] == tokens).sum())
                    if 100 * common >= percent * (len(own) + len(tokens) - common):
                        found.append((a, b))
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)], ["a", "b"])

    texts = join_small(docs, wants, "inner")
    return texts.repartition("a", "part").sortWithinPartitions("a", "part", F.col("member").asc_nulls_first()).mapInArrow(compare, "a long, b long")


def _to_leaders(groups: DataFrame) -> DataFrame:
    """Pairs of each group's leader and its other members (``a``, ``b``).

    The leader is the set that meets most others in all its groups: among near
    copies, that is the text from which they stem or one close to it.
    """
    sizes = groups.groupBy("key").agg(F.count("*").alias("size"))
    met = groups.join(sizes, "key").groupBy("set_id").agg((F.sum("size") * 2**20 + F.pmod("set_id", F.lit(2**20))).alias("met"))
    leaders = groups.join(met, "set_id").groupBy("key").agg(F.max_by("set_id", "met").alias("a"))
    return groups.join(leaders, "key").filter("set_id <> a").select("a", F.col("set_id").alias("b")).distinct()


def _unconnected_pairs(groups: DataFrame, labels: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets that share a group but no component, and that may be similar (``a``, ``b``).

    Many groups have the same members, since similar sets share many segments;
    one of them is enough. Large sets are compared by their second sketches, as
    the first are too short to tell them apart. In a band, a set that belongs to
    it folds its sketch once, and one from the band below has that length already.
    """
    placed = groups.join(labels.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    split = (placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("size"),
                                       F.bit_xor(F.xxhash64("set_id")).alias("members"))
             .filter("low < high").groupBy("members", "size").agg(F.min("key").alias("key")).select("key"))
    half = (F.size("fine") / 2).cast("int")
    folded = F.zip_with(F.slice("fine", F.lit(1), half), F.slice("fine", half + 1, half), lambda a, b: a.bitwiseXOR(b))
    own_band = F.pmod(F.length(F.bin("n")), F.lit(2)) == F.pmod("key", F.lit(2))
    rows = written(placed.join(split, "key").join(sets.drop("doc_id"), "set_id").withColumn("fine", F.when(own_band, folded).otherwise(F.col("fine"))))
    x, y = rows.alias("x"), rows.alias("y")
    return (x.join(y, (F.col("x.key") == F.col("y.key")) & (F.col("x.set_id") < F.col("y.set_id")) & (F.col("x.component") != F.col("y.component"))
                   & _may_be_similar(percent) & _may_be_similar_at_length(percent))
            .select(F.col("x.set_id").alias("a"), F.col("y.set_id").alias("b")).distinct())


def near_duplicates(docs: DataFrame, k: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row of ``docs``.

    Two documents are linked when the Jaccard similarity of their distinct
    ``k``-word shingles is at least ``percent`` / 100; ``component_id`` is the
    smallest id that links reach, itself included. A-Z equal a-z, and words are
    separated by ASCII white space. A text of fewer than ``k`` words is one
    shingle; null and empty texts have none and are linked with nothing. Rows
    without an id are linked with nothing and have no component. Repeated rows
    get equal results, and an empty table gives an empty one.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in slices(batches):
            sets = [(_set_id(tokens), len(tokens), _parity_sketch(tokens, SKETCH_LONGS), _parity_sketch(tokens, _fine_longs(len(tokens))))
                    for tokens in shingle_sets(data, offsets, k)]
            columns = [pa.array(c, t) for c, t in zip(zip(*sets), (pa.int64(), pa.int64(), *[pa.list_(pa.int64())] * 2))]
            yield pa.RecordBatch.from_arrays([rows["doc_id"], *columns], ["doc_id", "set_id", "n", "sketch", "fine"])

    member = written(docs.mapInArrow(members, "doc_id long, set_id long, n long, sketch array<long>, fine array<long>"))
    known = docs.filter("doc_id is not null and text is not null")
    frequent = max(8, 0.002 * member.filter("n > 0 and doc_id is not null").count())
    segments = Segments(percent, _frequent_shingles(known, k, frequent))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # copies within a task index their common set once
        for _, data, offsets in slices(batches):
            keys, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
            for tokens in shingle_sets(data, offsets, k):
                own = _set_id(tokens)
                if len(tokens) and own not in seen:
                    seen = seen if len(seen) < 1_000_000 else set()
                    seen.add(own)
                    keys.append(segments.keys(tokens))
                    owners.append(np.full(len(keys[-1]), own, np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.concatenate(owners))], ["key", "set_id"])

    sets = written(member.filter("n > 0 and doc_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.first("n").alias("n"), F.first("sketch").alias("sketch"),
                                                                                              F.first("fine").alias("fine")))
    same = Window.partitionBy("key")
    groups = written(known.mapInArrow(index, "key long, set_id long").withColumns({"least": F.min("set_id").over(same), "most": F.max("set_id").over(same)})
                     .filter("least < most").select("key", "set_id").distinct())
    links = written(_verify(known, _to_leaders(groups), sets, k, percent))
    labels = connected_components(links)
    more = written(_verify(known, _unconnected_pairs(groups, labels, sets, percent), sets, k, percent))
    if more.limit(1).count():
        labels = connected_components(links.union(more))

    placed = member.drop("sketch", "fine").join(labels.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    least = (placed.filter("n > 0").groupBy("component").agg(F.min("doc_id").alias("component_id")))
    return placed.join(least, "component", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.when((F.col("n") > 0) & F.col("doc_id").isNotNull(), F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def drop_near_duplicates(docs: DataFrame, k: int = 5, percent: int = 80) -> DataFrame:
    """Keeps one row of every group of ``near_duplicates``, that of the smallest ``doc_id``.

    Texts without words and rows without an id belong to no group and stay. Of
    repeated rows one stays. Rows that share an id but not the text stay or go
    together. All columns are kept, whatever their names.
    """
    copies = unused_name(docs, "copies")
    groups = near_duplicates(docs, k, percent)
    chosen = written(groups.filter("doc_id = component_id").groupBy("doc_id").agg(F.count("*").alias(copies)))
    kept = join_small(docs, chosen, "left").filter(F.col(copies).isNotNull() | F.col("doc_id").isNull())
    if chosen.filter(F.col(copies) > 1).limit(1).count():
        once = kept.filter(F.col("doc_id").isNull() | (F.col(copies) == 1))
        kept = once.union(kept.filter(F.col(copies) > 1).dropDuplicates(["doc_id", "text"]))
    return kept.select(*[F.col(f"`{c}`") for c in docs.columns])
