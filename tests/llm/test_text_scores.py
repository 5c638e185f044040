"""Licenses, personal data, toxicity and quality against plain restatements. All texts are made up for the tests."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from hotgrid.llm import licenses, pii, quality, toxicity

ODD_TEXTS = [
    None, "", " \n\t ", "a", "Licensed under the Apache  License, Version 2.0. MIT license; mit-license cc by CC-BY 4",
    "GNU General Public License gnu general public license mit", "cc cc by by", "x" * 50_000, "1 " * 20_000, "a." * 20_000,
    "me@example.org,you@x.y.z%w@q.r a@b @c.d é@é.fr jo.81@mail7.example.com.", "call +1 (499) 555-6503 or 499 555 6503 now",
    "1.2.3.4.5.6.7.8 999.1.1.1 0255.1.2.3 10.0.0.256 1.2.3", "card 4111 1111 1111 1111 4111-1111-1111-1112 41111111111111111111",
    "IBAN GB82 WEST 1234 5698 7654 32 and GB83WEST12345698765432", "ñ😀 4111111111111111 😀 +499 1234 5678 9",
]


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, label string").repartition(3)


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain_spans(text):
    found = []
    for rank, (kind, pattern) in enumerate({
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m[0].split("."))
                    or kind == "card" and 14 <= len(digits) <= 19 and luhn(digits) or kind == "phone" and 10 <= len(digits) <= 15):
                found.append((m.start(), rank, kind, m.end()))
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def test_base_spans_equal_plain_patterns(spark):
    rng = random.Random(5)
    noise = ["".join(rng.choice("0123456789 .-+()@a%é") for _ in range(rng.randrange(120))) for _ in range(400)]
    texts = [t for t in ODD_TEXTS if len(t or "") < 1000] + noise
    for row in pii.find_personal_data(documents(spark, texts)).collect():
        got = [(s.kind, s.start, s.end) for s in row.pii_spans if s.kind in pii.BASE_KINDS]
        assert got == plain_spans(texts[row.doc_id]), texts[row.doc_id]


def test_long_runs_and_added_kinds(spark):
    rows = {r.doc_id: r for r in pii.find_personal_data(documents(spark, ODD_TEXTS)).collect()}
    assert len(rows) == len(ODD_TEXTS)
    assert [s.kind for s in rows[14].pii_spans] == ["iban"]
    assert "local_phone" in [s.kind for s in rows[11].pii_spans]


def test_very_many_short_numbers_and_clashing_columns(spark):
    text = "17, " * 200_000 + "me@example.org"
    docs = documents(spark, [text, None]).selectExpr("*", "1 as _text", "2 as _email", "3 as _card")
    found = pii.find_personal_data(docs)
    assert found.columns == [*docs.columns, "pii_spans"]
    assert sorted([(s.kind, s.start) for s in r.pii_spans] for r in found.collect()) == [[], [("email", 800_000)]]


def test_redaction_replaces_every_span(spark):
    docs = documents(spark, ["mail me@example.org now", None, "nothing", "a +499 1234 5678 9 b"])
    text = {r.doc_id: r.text for r in pii.redact(pii.find_personal_data(docs)).collect()}
    assert text == {0: "mail [EMAIL] now", 1: None, 2: "nothing", 3: "a [PHONE] b"}


def test_license_places_equal_a_plain_search(spark):
    rng = random.Random(6)
    vocabulary = "gnu general public license apache cc by mit x".split()
    texts = ODD_TEXTS + [" ".join(rng.choice(vocabulary) for _ in range(60)) for _ in range(80)]
    for row in licenses.find_licenses(documents(spark, texts)).collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), texts[row.doc_id] or ""))
        places = [(i, label) for phrase, label in licenses.PHRASES.items() for i in range(len(words))
                  if words[i : i + len(phrase.split())] == phrase.split()]
        starts = [i for i, _ in places]
        assert (row.n_words, row.n_base, row.first_word, row.last_word, row.base_labels) == (
            len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places})))
        assert set(filter(None, row.base_labels.split(","))) <= set(row.labels.split(","))
        assert 0 <= row.license_score <= 1


def test_changed_notice_is_still_found(spark):
    text = "Permission is hereby granted, free of any charge, to any person obtaining one copy of this software"
    assert licenses.find_licenses(documents(spark, [text])).first().labels == "mit"


def test_repeated_words_are_no_notice(spark):
    texts = ["all rights all rights", "rights reserved and rights reserved", "All rights reserved."]
    rows = {r.doc_id: (r.labels, r.license_score) for r in licenses.find_licenses(documents(spark, texts)).collect()}
    assert rows == {0: ("", 0.5), 1: ("", 0.5), 2: ("all-rights-reserved", 1.0)}


def test_repeated_rows_keep_results_of_their_own(spark):
    docs = documents(spark, ["mit license"]).union(documents(spark, ["mit license"]))
    assert [r.n_base for r in licenses.find_licenses(docs).collect()] == [1, 1]


def test_clause_grammar_tells_who_is_meant():
    assert toxicity.matches("You are an idiot.")["aimed insult"] == 1
    assert toxicity.matches("You are not an idiot.")["denied insult"] == 1
    assert toxicity.matches("She said: fine. He called you an idiot")["quoted insult"] == 1
    assert toxicity.matches("You! An idiot.") == {"insult": 1}
    assert toxicity.matches("I will hurt you") == {"threat": 1} and not toxicity.matches("")


def test_insults_are_learned_by_their_stems(spark):
    rng = random.Random(7)
    word = lambda: "".join(rng.choice("abcdefg") for _ in range(6))
    clean = [" ".join(word() for _ in range(30)) for _ in range(200)]
    toxic = [f"{t} zork{word()}" for t in clean[:100]]
    docs = documents(spark, clean + toxic)
    labels = spark.createDataFrame([(i, int(i >= 200)) for i in range(300)], "doc_id long, toxic int")
    scored = toxicity.score_toxicity(docs, toxicity.train_toxicity(docs, labels)).collect()
    assert all((r.toxicity_score >= 0.7) == (r.doc_id >= 200) for r in scored)
    assert 0 <= toxicity.score_toxicity(documents(spark, [None]), toxicity.Grammar()).first().toxicity_score <= 1


def test_repeated_slurs_mark_a_text_and_single_ones_do_not():
    # Made-up words: those that begin with "drobak" also occur in clean texts, but only once in each.
    endings = "abcdefghijklmnopqrstuvwxyz"
    clean = [f"plain words here{' drobak' + endings[i % 26] if i % 5 == 0 else ''} and there" for i in range(200)]
    toxic = [f"plain drobak{endings[i % 26]} words drobak{endings[(7 * i + 3) % 26]} here drobak{endings[(3 * i + 1) % 26]}" for i in range(40)]
    model = toxicity.learn_grammar(clean + toxic, [0] * 200 + [1] * 40)
    score = lambda text: model.score(toxicity.matches(text, model.stems, model.slurs))
    assert score("one drobakxy and drobakyz then drobakzq") >= 0.7 > score("one drobakxy only")


def test_quality_network_learns_byte_patterns(spark):
    rng = random.Random(8)
    good = [" ".join("".join(rng.choice("abcdefg") for _ in range(5)) for _ in range(rng.randrange(1, 150))) for _ in range(150)]
    bad = [t.replace(" ", "## ") + "##" for t in good]
    docs = documents(spark, good + bad)
    labels = spark.createDataFrame([(i, int(i < 150)) for i in range(300)], "doc_id long, quality int")
    scored = quality.score_quality(docs, quality.train_quality(docs, labels)).filter(quality.held_out()).collect()
    assert np.mean([(r.quality_score >= 0.5) == (r.doc_id < 150) for r in scored]) > 0.95


@pytest.mark.parametrize("labels, score", [([], 0.5), ([1], 1.0)])
def test_quality_without_two_kinds_of_labels_is_constant(spark, labels, score):
    docs = documents(spark, ["a", None])
    known = spark.createDataFrame([(0, x) for x in labels], "doc_id long, quality int")
    model = quality.train_quality(docs, known)
    assert {r.quality_score for r in quality.score_quality(docs, model).collect()} == {score}


def test_long_text_is_scored_whole():
    model = quality.ByteConvNet()
    data = np.frombuffer(b"abc " * 100_000 + b"!!!!!!!!", np.uint8)
    whole = model.predict(data, np.array([0, len(data)]))
    assert whole.shape == (1,) and whole != model.predict(data[:-8], np.array([0, len(data) - 8]))


def test_network_equals_plain_loops():
    net = quality.ByteConvNet(filters=3, embed=2)
    p = {name: value.astype(float) for name, value in net.params.items()}
    texts = [b"", b"short", b"ab" * 200, bytes(range(32, 127)) * 9]
    data, offsets = np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)])
    for text, score in zip(texts, net.predict(data, offsets, block=3)):
        answers, at = [], 0
        while not at or at + quality.CHUNK - quality.HOP < len(text):
            piece = text[at : at + quality.CHUNK]
            chunk = piece.ljust(quality.CHUNK)
            strongest = [max(sum(p["embed"][chunk[i + j], e] * p["filters"][2 * j + e, f] for j in range(quality.WIDTH) for e in range(2)) + p["bias"][f]
                             for i in range(0, quality.CHUNK - quality.WIDTH + 1, quality.STRIDE)) for f in range(3)]
            seen = [chunk[i : i + 4] for i in range(quality.CHUNK - 3)]
            again = max(len(seen) - len(set(seen)) - max(quality.CHUNK - len(piece) - 4, 0), 0) / max(len(piece), 1)
            answers.append([*np.tanh(strongest), again])
            at += quality.HOP
        pooled = np.concatenate([np.max(answers, 0), np.mean(answers, 0)])
        assert score == pytest.approx(1 / (1 + np.exp(-(pooled @ p["out"] + p["out_bias"][0]))), abs=1e-5)
