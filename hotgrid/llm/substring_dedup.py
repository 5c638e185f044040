"""Removes passages that repeat across documents, found through difference-cover anchors.

Short anchor windows are hashed only at word positions that belong to a
difference cover modulo a period. For any two places where the same long passage
stands, some shift below the period brings both onto cover positions, so they
share an anchor. Only around anchors that several documents share are the full
windows then compared, over all documents.

A passage may stand in a third of all documents. Each task therefore settles
equal windows of its own texts first and sends only one of them on.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hotgrid.llm.stages import join_small
from hotgrid.llm.words import find_words, mix, slices

# Perfect difference covers: every shift modulo the period is a difference of two positions.
COVERS = {7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (0, 1, 4, 14, 16), 31: (0, 1, 3, 8, 12, 18), 57: (0, 1, 3, 13, 32, 36, 43, 52)}
SHARED_BYTES = 1 << 20  # texts whose equal windows are settled together
_PLACES = "key long, doc_id long, start int, end int, known boolean"


def _send(hashes: np.ndarray, docs: np.ndarray, starts: np.ndarray, all_known: bool) -> pa.RecordBatch:
    """Rows for one place per distinct hash, that of the smallest document, and runs of places already settled here.

    A place is settled if a smaller document of this batch has the same hash or,
    with ``all_known``, if any other one has.
    """
    order = np.lexsort((starts, docs, hashes))
    hashes, docs, starts = hashes[order], docs[order], starts[order]
    first = np.diff(hashes, prepend=~hashes[:1]) != 0
    group = np.cumsum(first) - 1
    least = docs[first][group]
    known = docs > least
    if all_known:
        known |= np.bincount(group, known).astype(bool)[group] if len(group) else known
    asked_doc, asked_start = docs[first], starts[first]
    # A document may repeat a window; all its places ask unless one that asks for them stands in a smaller document.
    more = ~first & (docs == least) & ~known
    by_place = np.lexsort((starts[known], docs[known]))
    doc, start = docs[known][by_place], starts[known][by_place]
    opens = np.flatnonzero((np.diff(start, prepend=-9) != 1) | (np.diff(doc, prepend=doc[:1]) != 0))
    ends = start[np.append(opens[1:], len(start)) - 1] + 1 if len(start) else start
    run_key = mix(doc[opens].astype(np.uint64) * np.uint64(2**32 + 15) + start[opens].astype(np.uint64))
    columns = [np.concatenate([hashes[first], hashes[more], run_key]).view(np.int64), np.concatenate([asked_doc, docs[more], doc[opens]]),
               np.concatenate([asked_start, starts[more], start[opens]]).astype(np.int32),
               np.concatenate([asked_start + 1, starts[more] + 1, ends]).astype(np.int32),
               np.arange(first.sum() + more.sum() + len(opens)) >= first.sum() + more.sum()]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", "doc_id", "start", "end", "known"])


def _anchors(size: int, period: int):
    cover, width = np.isin(np.arange(period), COVERS[period]), size - period + 1

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in slices(batches, SHARED_BYTES):
            words = find_words(data, offsets)
            hashes, count = words.grams(width), words.last - words.first
            doc = np.repeat(np.arange(len(count)), count)
            place = np.arange(len(doc)) - words.first[doc]
            at = np.flatnonzero(cover[place % period] & (place + width <= count[doc]) & (count[doc] >= size))
            yield _send(hashes[at], rows["doc_id"].to_numpy()[doc[at]], place[at], True)

    return find


def _windows(size: int, period: int):
    reach = period - 1

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in slices(batches, SHARED_BYTES):
            words = find_words(data, offsets)
            hashes, count = words.grams(size), words.last - words.first
            doc = np.repeat(np.arange(len(count)), count)
            place = np.arange(len(doc)) - words.first[doc]
            low, high = rows["low"].to_numpy(), rows["high"].to_numpy()
            at = np.flatnonzero((place + size <= count[doc]) & (place >= low[doc] - reach) & (place < high[doc]))
            yield _send(hashes[at], rows["doc_id"].to_numpy()[doc[at]], place[at], False)

    return find


def repeated_windows(docs: DataFrame, size: int = 50) -> DataFrame:
    """Runs of window starts ``start .. end-1`` whose words also stand in a document with a smaller id."""
    period = max(p for p in COVERS if p <= 0.62 * size)
    docs = docs.select(F.col("doc_id").cast("long"), "text").filter("doc_id is not null and text is not null")
    same = Window.partitionBy("key")
    anchors = docs.mapInArrow(_anchors(size, period), _PLACES)
    shared = anchors.withColumns({"least": F.min("doc_id").over(same), "most": F.max("doc_id").over(same)}).filter("known or least < most")
    near = shared.groupBy("doc_id").agg(F.min("start").alias("low"), F.max("end").alias("high"))
    windows = join_small(docs, near, "inner").mapInArrow(_windows(size, period), _PLACES)
    return windows.withColumn("least", F.min("doc_id").over(same)).filter("known or least < doc_id").select("doc_id", "start", "end")


def _merge(size: int):
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            runs = rows["runs"]
            starts, ends = (runs.flatten().field(i).to_numpy() for i in (0, 1))
            at = np.concatenate([[0], np.cumsum(pa.compute.list_value_length(runs).to_numpy())])
            cut_from, cut_to = [], []
            for a, b in zip(at[:-1], at[1:]):
                order = np.argsort(starts[a:b], kind="stable")
                start, reach = starts[a:b][order], np.maximum.accumulate(ends[a:b][order] + size - 1)
                opens = np.flatnonzero(np.append(True, start[1:] > reach[:-1]))
                cut_from.append(start[opens])
                cut_to.append(reach[np.append(opens[1:], len(start)) - 1])
            kind = pa.list_(pa.int32())
            yield pa.RecordBatch.from_arrays([rows["doc_id"], pa.array(cut_from, kind), pa.array(cut_to, kind)], ["doc_id", "cut_from", "cut_to"])

    return merge


def remove_repeats(docs: DataFrame, size: int = 50, keep_text: bool = True) -> DataFrame:
    """Drops every word covered by ``size`` consecutive words that also stand in a document with a smaller id.

    Returns ``doc_id``, ``n_words``, ``n_removed``, ``kept_sha256`` and, with
    ``keep_text``, ``kept_text``: the remaining words joined by one blank. Words
    are separated by ASCII white space and compared as they are. Windows are
    judged on the input, not on what is left. Null and empty texts have no
    words. Repeated rows never count as repeats of each other and get equal
    results; an id stands for one text. Rows without an id lose nothing.
    """
    runs = repeated_windows(docs, size).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("runs"))
    cuts = runs.mapInArrow(_merge(size), "doc_id long, cut_from array<int>, cut_to array<int>")
    names = ["doc_id", "n_words", "n_removed", "kept_sha256", *["kept_text"] * keep_text]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in slices(batches):
            out = []
            whole = data.tobytes()
            for doc, start, end, a, b in zip(rows["doc_id"].to_pylist(), rows["cut_from"].to_pylist(), rows["cut_to"].to_pylist(), offsets[:-1], offsets[1:]):
                words = whole[a:b].split()
                count = len(words)
                for x, y in zip(reversed(start or ()), reversed(end or ())):
                    del words[x : min(y, count)]
                text = b" ".join(words)
                out.append((doc, count, count - len(words), hashlib.sha256(text).hexdigest(), text.decode() if keep_text else ""))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k, _ in zip(zip(*out), kinds, names)], names)

    joined = join_small(docs.select(F.col("doc_id").cast("long"), "text"), cuts, "left")
    return joined.mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept_sha256 string" + ", kept_text string" * keep_text)
