"""Packing against the tokenizer itself and the rules for sequences. Texts are made up for the tests."""

from __future__ import annotations

import random
import struct
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from hotgrid.llm import packing, tokens
from hotgrid.llm.packing import evolve, pack_pieces, tokenize_pieces
from hotgrid.llm.queries import tokenizer_path
from hotgrid.llm.words import text_buffer

ODD = ["a  b\n\nc \n d\ne", "", " ", "\n", None, "a\n", " a", "   x", "don't 's <|endoftext|>", "é\né a  b", "a \u0085b", "x" * 300, "a b" * 100]


@pytest.mark.parametrize("slice_bytes", [1 << 20, 40])
def test_cached_ids_equal_the_tokenizer(monkeypatch, slice_bytes):
    monkeypatch.setattr(tokens, "TEXT_BYTES", slice_bytes)
    rng, fast, plain = random.Random(1), tokens.PieceTokenizer(tokenizer_path()), Tokenizer.from_file(tokenizer_path())
    texts = ODD + ["".join(rng.choice("ab \n\t\r'sé×  ñ.,1!<|😀　\u0085") for _ in range(rng.randrange(60))) for _ in range(2000)]
    texts += ["end.<|endoftext|>Next", "cut <|endo", "ftext|> here", "<|endoftext|>" * 3]
    texts += ["".join(rng.choice(["<|endoftext|>", *"ab \n's.é|>"]) for _ in range(rng.randrange(30))) for _ in range(2000)]
    ids, at = fast.encode(*text_buffer(pa.array(texts)))
    for text, a, b in zip(texts, at[:-1], at[1:]):
        assert ids[a:b].tolist() == plain.encode(text or "", add_special_tokens=False).ids, text


def test_long_text_keeps_added_tokens(monkeypatch):
    monkeypatch.setattr(tokens, "TEXT_BYTES", 50)
    text = "some words.<|endoftext|>\nMore <|endoftext|> " * 40
    ids, _ = tokens.PieceTokenizer(tokenizer_path()).encode(*text_buffer(pa.array([text])))
    assert ids.tolist() == Tokenizer.from_file(tokenizer_path()).encode(text, add_special_tokens=False).ids


def test_pieces_fill_sequences_without_gaps(spark):
    rng, plain = random.Random(2), Tokenizer.from_file(tokenizer_path())
    texts = ODD + ["word " * rng.randrange(1, 300) for _ in range(300)] + ["long text " * 2000]
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, length int").repartition(3)
    rows = pack_pieces(tokenize_pieces(docs, tokenizer_path(), 256), 256, island_pieces=100).collect()
    sequences, pieces = defaultdict(list), defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append(r)
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 256
    for i, text in enumerate(texts):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 2]
        own = sorted(pieces[i], key=lambda r: r.piece)
        assert [r.piece for r in own] == list(range(len(own))) and sum(r.length for r in own) == len(ids)
        assert all(r.length == 256 for r in own[1:])
        for r in own:
            part = ids[r.start : r.start + r.length]
            assert r.ids_crc32 == zlib.crc32(struct.pack(f"<{len(part)}I", *part))
    assert len(sequences) <= 1.03 * sum(r.length for r in rows) / 256 + 1


def test_pieces_without_partners_stay_on_small_islands(spark, monkeypatch):
    plain = packing._island

    def watched(*args):
        island = plain(*args)

        def small(key, table):
            assert table.num_rows <= 100
            return island(key, table)

        return small

    monkeypatch.setattr(packing, "_island", watched)
    pieces = spark.range(400).selectExpr("id doc_id", "0 piece", "0L start", "IF(id % 4 = 0, 20L, 70L) length", "0L ids_crc32")
    rows = pack_pieces(pieces, 100, island_pieces=50).collect()
    sizes = defaultdict(int)
    for r in rows:
        sizes[r.sequence_id] += r.length
    assert len(rows) == 400 and max(sizes.values()) <= 100 and len(sizes) == 300


def test_evolution_keeps_every_piece():
    sizes = np.random.default_rng(3).integers(1, 100, 500).tolist()
    best = evolve(sizes, 100, population=5, effort=8000)
    assert sorted(p for pieces in best.bins.values() for p in pieces) == list(range(500))
    assert all(sum(sizes[p] for p in pieces) + best.free[b] == 100 for b, pieces in best.bins.items())


def test_empty_table(spark):
    assert pack_pieces(tokenize_pieces(spark.createDataFrame([], "doc_id long, text string"), tokenizer_path())).count() == 0


def fewest(sizes, capacity):
    """Fewest sequences for a few pieces, by trying every way to fill them."""
    best = len(sizes)

    def place(rest, loads):
        nonlocal best
        if len(loads) >= best:
            return
        if not rest:
            best = len(loads)
            return
        for i in range(len(loads)):
            if loads[i] + rest[0] <= capacity and loads[i] not in loads[:i]:
                place(rest[1:], [*loads[:i], loads[i] + rest[0], *loads[i + 1 :]])
        place(rest[1:], [*loads, rest[0]])

    place(sorted(sizes, reverse=True), [])
    return best


def test_small_inputs_need_the_fewest_sequences():
    rng = random.Random(6)
    for _ in range(150):
        sizes = [rng.randrange(1, 60) for _ in range(rng.randrange(1, 13))]
        assert len(evolve(sizes, 100).bins) == fewest(sizes, 100)
