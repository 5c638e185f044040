"""Packs documents into as few training sequences as possible with a grouping genetic algorithm.

Pieces of documents are dealt to islands. On each island a small population of
packings evolves: a child takes over whole well-filled sequences of one parent,
drops what it then holds twice, and puts displaced pieces where they fit best.
After an epoch the elite, sequences that are full or nearly so, is settled. The
pieces of all others migrate to new islands, fewer each time, until one is left.
Pieces that find no partners don't gather there: once epochs settle hardly
anything, every island settles all its sequences but the emptiest.
"""

from __future__ import annotations

import math
import random
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hotgrid.llm.tokens import TEXT_BYTES, shared_tokenizer
from hotgrid.llm.words import slices

ISLAND_PIECES = 4096
EPOCHS = 12  # after these, sequences are settled however full they are
_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
_PLACED = "row long, doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long, settled boolean"


def tokenize_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """One row per piece of every document: its token range and the CRC-32 of its ids (little-endian, 32 bits each).

    Every document ends with ``end_id``. Only documents longer than ``capacity``
    are cut, into full pieces; the first one takes the rest. Null and empty
    texts consist of the end id alone.
    """
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = shared_tokenizer(tokenizer_path)
        for rows, data, offsets in slices(batches, TEXT_BYTES):
            ids, bounds = tokenizer.encode(data, offsets)
            out = []
            for doc, a, b in zip(rows["doc_id"].to_pylist(), bounds[:-1].tolist(), bounds[1:].tolist()):
                own = np.append(ids[a:b], np.uint32(end_id)).astype("<u4")
                start, piece = 0, 0
                while start < len(own):
                    end = start + ((len(own) - start) % capacity or capacity)
                    out.append((doc, piece, start, end - start, zlib.crc32(own[start:end].tobytes())))
                    start, piece = end, piece + 1
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int32(), *[pa.int64()] * 3))],
                                             ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(split, _PIECES)


class Packing:
    """Sequences with their pieces; a bit per free size shows at once which sequence fits best."""

    def __init__(self, capacity: int):
        self.capacity, self.bins, self.free = capacity, {}, {}
        self.open, self.mask, self.next = [set() for _ in range(capacity + 1)], 0, 0

    def _list(self, bin_: int, free: int) -> None:
        self.free[bin_] = free
        self.open[free].add(bin_)
        self.mask |= 1 << free

    def _unlist(self, bin_: int) -> int:
        free = self.free.pop(bin_)
        self.open[free].discard(bin_)
        if not self.open[free]:
            self.mask &= ~(1 << free)
        return free

    def add_bin(self, pieces: list[int], size: int) -> None:
        self.bins[self.next] = pieces
        self._list(self.next, self.capacity - size)
        self.next += 1

    def drop_bin(self, bin_: int) -> list[int]:
        self._unlist(bin_)
        return self.bins.pop(bin_)

    def best_fit(self, piece: int, size: int) -> None:
        fitting = self.mask >> size
        if not fitting:
            self.add_bin([piece], size)
            return
        bin_ = next(iter(self.open[size + (fitting & -fitting).bit_length() - 1]))
        free = self._unlist(bin_)
        self.bins[bin_].append(piece)
        self._list(bin_, free - size)

    def fitness(self) -> tuple[int, int]:
        """Fewer sequences first, then fuller ones beside emptier ones."""
        return -len(self.bins), sum(free * free for free in self.free.values())


def _pack(order: list[int], sizes: list[int], capacity: int) -> Packing:
    packing = Packing(capacity)
    for piece in order:
        packing.best_fit(piece, sizes[piece])
    return packing


def _cross(mother: Packing, father: Packing, sizes: list[int], rng: random.Random) -> Packing:
    """The mother's packing with whole sequences of the father put in, mostly well-filled ones.

    Her sequences that share a piece with those are dissolved, and so are her
    emptiest and a few others. Their pieces go where they fit best.
    """
    injected = sorted(father.bins, key=lambda b: father.free[b] + rng.random())[: rng.randrange(len(father.bins) // 2 + 1)]
    taken = {piece for b in injected for piece in father.bins[b]}
    dissolved = set(sorted(mother.bins, key=lambda b: -mother.free[b])[: 1 + rng.randrange(3)])
    dissolved.update(rng.sample(list(mother.bins), min(rng.randrange(3), len(mother.bins))))
    child, displaced = Packing(mother.capacity), []
    for b in injected:
        child.add_bin(list(father.bins[b]), father.capacity - father.free[b])
    for b, pieces in mother.bins.items():
        if b not in dissolved and taken.isdisjoint(pieces):
            child.add_bin(list(pieces), mother.capacity - mother.free[b])
        else:
            displaced += [p for p in pieces if p not in taken]
    least = rng.choice((0.0, 0.5, 0.9))  # from any order to nearly the largest first
    displaced.sort(key=lambda p: -sizes[p] * rng.uniform(least, 1))
    for piece in displaced:
        child.best_fit(piece, sizes[piece])
    return child


def evolve(sizes: list[int], capacity: int, population: int = 8, effort: int = 40_000, seed: int = 0) -> Packing:
    """Best packing found; stops early when no packing can have fewer sequences.

    ``effort`` is the number of pieces that all children together may hold, so
    small islands evolve for more generations. Each child takes the place of the
    worst packing unless it is worse still; the best ones always survive.
    """
    rng = random.Random(seed)
    decreasing = sorted(range(len(sizes)), key=lambda i: -sizes[i])
    least = -(-sum(sizes) // capacity)
    found = [_pack(decreasing, sizes, capacity)]
    while len(found) < min(population, 1 + effort // max(len(sizes), 1)) and len(found[0].bins) > least:
        shaken = sorted(decreasing, key=lambda i: -sizes[i] * rng.uniform(0.8, 1.2))
        found.append(_pack(shaken, sizes, capacity))
        effort -= len(sizes)
    while effort > 0 and len(found) > 1:
        found.sort(key=Packing.fitness, reverse=True)
        if len(found[0].bins) <= least:
            break
        mother, father = rng.sample(found[: len(found) // 2 + 1], 2)
        child = _cross(mother, father, sizes, rng)
        effort -= len(sizes)
        if child.fitness() >= found[-1].fitness():
            found[-1] = child
    return max(found, key=Packing.fitness)


def _island(capacity: int, epoch: int, slack: int, closing: bool, last: bool):
    """Evolves one island's packing and marks the sequences that are settled."""

    def island(key: tuple, table: pa.Table) -> pa.Table:
        number, sizes = key[0].as_py(), table["length"].to_pylist()
        best = evolve(sizes, capacity, seed=number)
        emptiest = None if last or len(best.bins) == 1 else max(best.free, key=best.free.get)
        at, sequence, offset, settled = [], [], [], []
        for b, own in best.bins.items():
            place = 0
            for piece in own:
                at.append(piece)
                sequence.append(epoch << 58 | number << 20 | b)
                offset.append(place)
                settled.append(best.free[b] <= slack or closing and b != emptiest)
                place += sizes[piece]
        placed = table.drop_columns(["island"]).take(pa.array(at, pa.int64()))
        for name, column in (("sequence_id", pa.array(sequence, pa.int64())), ("offset", pa.array(offset, pa.int64())), ("settled", pa.array(settled))):
            placed = placed.append_column(name, column)
        return placed.select([c.split()[0] for c in _PLACED.split(", ")])

    return island


def pack_pieces(pieces: DataFrame, capacity: int = 1024, island_pieces: int = ISLAND_PIECES) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` (gapless from 0) to every piece.

    ``pieces`` are rows of ``tokenize_pieces``. Full pieces are sequences of
    their own. Equal and repeated rows are packed like any others, and an empty
    table gives an empty result.
    """
    rows = pieces.withColumn("row", F.monotonically_increasing_id()).checkpoint()
    whole = rows.filter(F.col("length") >= capacity).withColumns(
        {"sequence_id": -F.col("row") - 1, "offset": F.lit(0).cast("long"), "settled": F.lit(True)})
    done, loose = [whole], rows.filter(F.col("length") < capacity)
    count, epoch, slack, closing = loose.count(), 0, 0, False
    while count:
        islands = math.ceil(count / island_pieces)
        last = islands == 1
        closing = closing or last or epoch >= EPOCHS
        dealt = loose.withColumn("island", F.pmod(F.xxhash64("row", F.lit(epoch)), F.lit(islands)))
        placed = dealt.groupBy("island").applyInArrow(_island(capacity, epoch, slack, closing, last), _PLACED).checkpoint()
        done.append(placed.filter("settled"))
        loose = placed.filter("not settled").drop("sequence_id", "offset", "settled")
        left = 0 if last else loose.count()
        slack = slack + 1 if left > 0.5 * count else slack  # too few full sequences: settle for a little less
        closing = closing or left > 0.95 * count  # new neighbours don't help these pieces
        count, epoch = left, epoch + 1
    result = done[0]
    for part in done[1:]:
        result = result.unionByName(part)
    return result.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
