"""Finds and removes passages of benchmark items in training texts.

Every shard of texts gets an FM-index; the word windows of all benchmark items
are searched in it backwards. A shard only indexes stretches of words that all
occur in the benchmark, since no window can contain another word.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from hotgrid.llm.fm_index import FmIndex
from hotgrid.llm.words import ALPHANUMERIC, Words, find_words, slices, text_buffer

BLOCK_BYTES = 8 << 20
SHARD_BYTES = 1 << 20
_FOUND = {"n_words": "long", "hit_spans": "array<struct<start:int,end:int>>", "items": "array<string>"}


class Windows:
    """Distinct word windows of benchmark items, as numbers of their words from 2 on."""

    def __init__(self, items: list[tuple], size: int):
        words = find_words(*text_buffer(pa.array([text for _, text in items], pa.string())), ALPHANUMERIC, fold=True)
        self.vocabulary, numbers = np.unique(words.hashes, return_inverse=True)
        owners: dict[tuple, set] = defaultdict(set)
        for (item, _), first, last in zip(items, words.first, words.last):
            for at in range(first, max(last - size, first) + 1 if last > first else first):
                owners[tuple(numbers[at : min(at + size, last)] + 2)].add(str(item))
        self.items = [sorted(x) for x in owners.values()]
        self.lengths = np.array([len(x) for x in owners], np.int64)
        self.patterns = np.zeros((len(owners), size), np.int64)
        for row, window in zip(self.patterns, owners):
            row[size - len(window) :] = window

    def search(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Window number and first word of every occurrence inside the texts."""
        if not len(self.patterns) or not len(words.hashes):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        at = np.minimum(np.searchsorted(self.vocabulary, words.hashes), len(self.vocabulary) - 1)
        known = np.concatenate([[False], self.vocabulary[at] == words.hashes, [False]])
        opens = known[1:-1] & ~known[:-2]
        opens[words.first[words.first < len(opens)]] = known[1:-1][words.first[words.first < len(opens)]]
        stretch = np.cumsum(opens)  # a stretch ends at an unknown word or with its text
        long_enough = np.bincount(stretch[known[1:-1]], minlength=stretch[-1] + 1) >= self.lengths.min()
        kept = np.flatnonzero(known[1:-1] & long_enough[stretch])
        if not len(kept):
            return kept, kept
        gap = np.diff(stretch[kept], prepend=-1) != 0  # 1 stands between stretches
        place = np.arange(len(kept)) + np.cumsum(gap)
        text = np.ones(place[-1] + 1, np.int64)
        text[place] = at[kept] + 2
        source = np.zeros(len(text), np.int64)
        source[place] = kept
        window, position = FmIndex(text).find(self.patterns, self.lengths)
        return window, source[position]


def _merge(covered: np.ndarray) -> list[dict]:
    edges = np.flatnonzero(np.diff(np.concatenate([[0], covered, [0]])))
    return [{"start": int(a), "end": int(b)} for a, b in edges.reshape(-1, 2)]


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, size: int = 10, cut: bool = False) -> DataFrame:
    """Adds ``n_words``, ``hit_spans`` (word positions, end exclusive, merged) and ``items`` to every row of ``docs``.

    A word is hit inside any occurrence of ``size`` consecutive words of a
    benchmark item, or of a whole item with fewer words. Words are runs of ASCII
    letters and digits and non-ASCII characters; A-Z equal a-z. Null and empty
    texts have no words; items without words match nothing. Existing columns of
    the added names are replaced. With ``cut``, no columns are added; instead
    every span leaves ``text``, with the characters up to the next word. Texts
    without hits then stay exactly as they are. Repeated rows get equal results,
    and an empty table stays empty.

    The benchmark travels to the tasks in blocks of at most 8 MB (or one longer
    item), with one pass over the texts for each.
    """
    own = docs.schema
    docs = docs if cut else docs.drop(*_FOUND)
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), "text").filter("item is not null and text is not null")
    blocks = max(1, math.ceil((items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / BLOCK_BYTES))
    found = StructType.fromDDL(", ".join(f"{k} {v}" for k, v in _FOUND.items()))
    if cut:  # kept apart from columns of the same name that the table may have
        found = StructType([StructField(f"_found_{f.name}", f.dataType) for f in found])
    schema = StructType([*docs.schema, *found])
    for block in range(blocks):
        chosen = items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block)
        windows, last = Windows([tuple(r) for r in chosen.collect()], size), block == blocks - 1
        docs = docs.mapInArrow(_marker(windows, schema.names, block > 0, cut and last), own if cut and last else schema)
    return docs


def _marker(windows: Windows, names: list[str], again: bool, cut: bool):
    own = names[: -len(_FOUND)]

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in slices(batches, SHARD_BYTES):
            words = find_words(data, offsets, ALPHANUMERIC, fold=True)
            window, start = windows.search(words)
            change = np.zeros(len(words.starts) + 1, np.int64)
            np.add.at(change, start, 1)
            np.add.at(change, start + windows.lengths[window], -1)
            covered = (np.cumsum(change[:-1]) > 0).astype(np.int8)
            owner = np.searchsorted(words.last, start, "right")
            found: dict[int, set] = defaultdict(set)
            for doc, w in set(zip(owner.tolist(), window.tolist())):
                found[doc].update(windows.items[w])
            if again:
                for doc, (spans, items) in enumerate(zip(rows[names[-2]].to_pylist(), rows[names[-1]].to_pylist())):
                    found[doc].update(items)
                    for span in spans:
                        covered[words.first[doc] + span["start"] : words.first[doc] + span["end"]] = 1
            spans = [_merge(covered[a:b]) if doc in found else [] for doc, (a, b) in enumerate(zip(words.first, words.last))]
            if cut:
                yield pa.RecordBatch.from_arrays([_without(rows["text"], spans, words, offsets) if name == "text" else rows[name] for name in own], own)
                continue
            new = [pa.array(words.last - words.first, pa.int64()),
                   pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                   pa.array([sorted(found.get(doc, ())) for doc in range(rows.num_rows)], pa.list_(pa.string()))]
            yield pa.RecordBatch.from_arrays([*(rows[name] for name in own), *new], names)

    return mark


def _without(texts: pa.Array, spans: list[list[dict]], words: Words, offsets: np.ndarray) -> pa.Array:
    """The texts without the words of their spans."""
    if not any(spans):
        return texts
    out = texts.to_pylist()
    for doc, own in enumerate(spans):
        first, last, kept, at = words.first[doc], words.last[doc], [], offsets[doc]
        for span in own:
            kept.append(words.data[at : words.starts[first + span["start"]]].tobytes())
            end = first + span["end"]
            at = words.starts[end] if end < last else offsets[doc + 1]
        if own:
            out[doc] = b"".join([*kept, words.data[at : offsets[doc + 1]].tobytes()]).decode()
    return pa.array(out, texts.type)
