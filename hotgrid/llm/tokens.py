"""Token ids of many texts with a byte-level BPE tokenizer, fast through a cache of text pieces.

A tokenizer of this kind never joins a word with the blank before the next one,
nor with a mark behind it. Texts are cut there, each distinct piece is encoded
once, and its ids are copied wherever the piece occurs again. Added tokens, such
as end-of-text marks, stay whole, and the text between them is encoded as if it
stood alone, as the tokenizer itself does. They have to match as they are written,
without taking neighbouring blanks along.
"""

from __future__ import annotations

import functools
import os
import re

import numpy as np
from tokenizers import Tokenizer

from hotgrid.llm.words import _EXACT, _spans_hash, _WORD_BASE

SLOTS = 1 << 20
POOL = 1 << 23
TEXT_BYTES = 1 << 20  # texts encoded together; more of them share more pieces
# First bytes of characters that are surely no white space: printable ASCII, and the lead bytes of scripts without any.
_SOLID = np.array([0x21 <= b <= 0x7E or b >= 0xC3 and b not in (0xE1, 0xE2, 0xE3) for b in range(256)])
_LETTER = np.array([48 <= b <= 57 or 65 <= b <= 90 or 97 <= b <= 122 for b in range(256)])
_MARK = np.array([0x21 <= b <= 0x7E and chr(b) != "'" for b in range(256)]) & ~_LETTER  # an apostrophe may begin an ending


class PieceTokenizer:
    """Encodes texts that lie one after another in a byte buffer. ``path`` is a tokenizer file in JSON form."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        added = sorted((t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
        self.added = re.compile(b"|".join(map(re.escape, added)) or rb"(?!)")  # the longest of several wins
        self.id_type = np.min_scalar_type(max(self.tokenizer.get_vocab().values(), default=0))  # the pool stays in memory between tasks
        self._clear()

    def _clear(self) -> None:
        self.keys, self.at, self.size = np.zeros(SLOTS, np.uint64), np.zeros(SLOTS, np.int32), np.zeros(SLOTS, np.int32)
        self.pool, self.used = np.zeros(POOL, self.id_type), 0

    def _added_tokens(self, data: np.ndarray, offsets: np.ndarray) -> list[tuple[int, int]]:
        """Start and end of every added token that lies within one text."""
        raw = data.tobytes()
        if not self.added.search(raw):
            return []
        return [m.span() for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()) for m in self.added.finditer(raw, a, b)]

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        added = self._added_tokens(data, offsets)
        if added:
            offsets = np.unique(np.concatenate([offsets, np.ravel(added)]))
        cut = np.zeros(len(data) + 1, bool)
        solid_next = np.append(_SOLID[data[1:]], False)
        cut[:-1] = (data == 32) & solid_next
        accented = (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)  # all but the signs for times and divided by
        word_end = _LETTER[data]
        word_end[1:] |= accented
        cut[1:-1] |= word_end[:-1] & _MARK[data[1:]]
        alone = np.flatnonzero((data[1:] == 10) & solid_next[1:] & (data[:-1] > 32) & (data[:-1] < 127)) + 1
        cut[alone] = cut[alone + 1] = True  # a single line break between characters is a piece of its own
        # A text's last byte has no next one, and its first no previous one.
        ends = offsets[1:][np.diff(offsets) > 0] - 1
        cut[ends[data[ends] == 32]] = False
        broken = ends[data[ends] == 10]
        cut[broken] = False
        cut[offsets] = True
        for start, end in added:
            cut[start + 1 : end] = False
        return np.flatnonzero(cut[:-1])

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, and the place where each text's ids begin (one more for the end)."""
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        if len(data) > 4 * TEXT_BYTES:  # one very long text
            return self._encode_long(data, offsets)
        starts = self._cuts(data, offsets)
        ends = np.append(starts[1:], len(data))
        hashes = _spans_hash(_EXACT[data], starts, ends, _WORD_BASE)
        slot = (hashes & np.uint64(SLOTS - 1)).astype(np.int64)
        at, size = self.at[slot], self.size[slot]
        missing = np.flatnonzero(self.keys[slot] != hashes)
        if len(missing):
            new, first, which = np.unique(hashes[missing], return_index=True, return_inverse=True)
            first = missing[first]
            texts = [data[a:b].tobytes().decode() for a, b in zip(starts[first], ends[first])]
            ids = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
            sizes = np.array([len(x) for x in ids], np.int64)
            if self.used + sizes.sum() > len(self.pool):
                self._clear()
                if sizes.sum() > POOL:
                    self.pool = np.zeros(int(sizes.sum()), self.id_type)
                return self.encode(data, offsets)
            places = self.used + np.cumsum(sizes) - sizes
            self.pool[self.used : self.used + sizes.sum()] = np.fromiter((i for x in ids for i in x), np.uint32, int(sizes.sum()))
            self.used += int(sizes.sum())
            at[missing], size[missing] = places[which], sizes[which]
            slots = (new & np.uint64(SLOTS - 1)).astype(np.int64)
            self.keys[slots], self.at[slots], self.size[slots] = new, places, sizes
            # Where two new pieces share a slot, all three arrays keep the later one.
        total = np.concatenate([[0], np.cumsum(size)])
        take = np.repeat(at - total[:-1], size) + np.arange(total[-1])
        return self.pool[take].astype(np.uint32), total[np.searchsorted(starts, offsets)]

    def _encode_long(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        parts, bounds = [], [0]
        for a, b in zip(offsets[:-1], offsets[1:]):
            cuts, n = self._cuts(data[a:b], np.array([0, b - a])) if b > a else np.zeros(0, int), 0
            edges = [a, *(a + cuts[np.flatnonzero(np.diff(cuts // TEXT_BYTES)) + 1]), b]
            for x, y in zip(edges[:-1], edges[1:]):
                if y - x > 4 * TEXT_BYTES:  # no blank for megabytes
                    ids = np.array(self.tokenizer.encode(data[x:y].tobytes().decode(), add_special_tokens=False).ids, np.uint32)
                else:
                    ids = self.encode(data[x:y], np.array([0, y - x]))[0]
                parts.append(ids)
                n += len(ids)
            bounds.append(bounds[-1] + n)
        return np.concatenate(parts), np.array(bounds)


@functools.lru_cache(maxsize=1)
def shared_tokenizer(path: str) -> PieceTokenizer:
    """One tokenizer for all tasks that a worker process runs in turn."""
    return PieceTokenizer(path)
