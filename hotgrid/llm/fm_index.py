"""FM-index over a sequence of small whole numbers, with wavelet-tree ranks and sampled suffix positions."""

from __future__ import annotations

import numpy as np


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start of every suffix in sorted order, by doubling the compared length."""
    n, step = len(text), 1
    rank = np.unique(text, return_inverse=True)[1].astype(np.int64)
    while True:
        after = np.zeros(n, np.int64)
        after[: n - step] = rank[step:] + 1
        key = rank * (n + 1) + after
        order = np.argsort(key, kind="stable")
        steps = np.diff(key[order], prepend=key[order[0]]) != 0
        rank[order] = np.cumsum(steps)
        if step >= n or rank[order[-1]] == n - 1:
            return order
        step *= 2


class FmIndex:
    """Finds every place of many patterns at once by backward search.

    ``text`` holds numbers from 1; the index adds the end mark 0.
    """

    def __init__(self, text: np.ndarray, every: int = 8):
        text = np.append(text, 0).astype(np.int64)
        order = suffix_array(text)
        last = text[order - 1]  # the symbol before each suffix
        self.size, self.bits = len(text), max(1, int(text.max()).bit_length())
        self.before = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=1 << self.bits))])
        self.zeros, self.ones_from, level = [], [], last
        for bit in reversed(range(self.bits)):  # one level of the wavelet tree per bit, zeros to the left
            one = (level >> bit & 1).astype(bool)
            self.zeros.append(np.concatenate([[0], np.cumsum(~one)]))
            self.ones_from.append(int((~one).sum()))
            level = np.concatenate([level[~one], level[one]])
        self.last, self.sampled = last, order % every == 0
        self.kept = np.cumsum(self.sampled) - 1
        self.position = order[self.sampled]

    def rank(self, symbols: np.ndarray, upto: np.ndarray) -> np.ndarray:
        """How often each symbol stands among the first ``upto`` symbols of the transformed text."""
        start = np.zeros_like(upto)
        for depth, (zeros, ones_from) in enumerate(zip(self.zeros, self.ones_from)):
            one = (symbols >> (self.bits - 1 - depth) & 1).astype(bool)
            start = np.where(one, ones_from + start - zeros[start], zeros[start])
            upto = np.where(one, ones_from + upto - zeros[upto], zeros[upto])
        return upto - start

    def find(self, patterns: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pattern number and text position of every occurrence. Rows of ``patterns`` are right-aligned."""
        who = np.flatnonzero(patterns.max(1) < 1 << self.bits)
        low, high = np.zeros(len(who), np.int64), np.full(len(who), self.size)
        done: list[tuple] = []
        for back in range(1, patterns.shape[1] + 1):
            ended = lengths[who] < back
            done.append((who[ended], low[ended], high[ended]))
            who, low, high = who[~ended], low[~ended], high[~ended]
            symbols = patterns[who, -back]
            low, high = self.before[symbols] + self.rank(symbols, low), self.before[symbols] + self.rank(symbols, high)
            there = low < high
            who, low, high = who[there], low[there], high[there]
        who, low, high = (np.concatenate(x) for x in zip(*done, (who, low, high)))
        count = high - low
        at = np.repeat(low, count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        return np.repeat(who, count), self.locate(at)

    def locate(self, at: np.ndarray) -> np.ndarray:
        """Text position of suffixes: steps back to the nearest sampled one and adds the steps."""
        found, steps, waiting = np.zeros(len(at), np.int64), 0, np.arange(len(at))
        while len(waiting):
            hit = self.sampled[at]
            found[waiting[hit]] = self.position[self.kept[at[hit]]] + steps
            waiting, at = waiting[~hit], at[~hit]
            at = self.before[self.last[at]] + self.rank(self.last[at], at)
            steps += 1
        return found
