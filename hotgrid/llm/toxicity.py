"""Toxicity scores from a weighted finite-state grammar over clauses.

A lexicon transducer turns words into classes: insult, threat, target, negation
or reported speech. Besides listed words it accepts the stems of insults that
were learned from labelled texts, with any ending. Other learned stems mark slurs: a single such word may be
harmless, several are not. A clause transducer then reads the classes of one clause from left to right; its states remember an open negation, a report and a target,
and its output is what the clause says: a plain insult, one aimed at somebody,
a threat, or one that is denied or merely quoted. Scores come from the weights
of these matches, not from words alone. The weights are fitted to labels.
"""

from __future__ import annotations

import functools
import re
from collections import Counter
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from hotgrid.llm.quality import labelled_sample

# Words of each class in English, German, French and Spanish, in lower case.
LEXICON = {
    "insult": """idiot idiots idiotic moron morons moronic stupid loser losers pathetic scum worthless trash garbage
        disgusting clown clowns dumb imbecile fool vermin filth filthy ugly freak bastard
        dummkopf trottel abschaum wertlos widerlich blödmann versager
        imbécile crétin ordure minable abruti racaille
        idiota imbécil estúpido estúpida basura escoria inútil asqueroso payaso""",
    "threat": """kill hurt destroy beat shoot stab burn strangle punish crush
        töten umbringen verprügeln tuer frapper détruire matar golpear destruir""",
    "target": """you your yourself he she they them him her people everyone du dich ihr euch sie
        tu toi vous ils elles tú vosotros ustedes ellos ellas""",
    "negation": "not never no isn't aren't don't didn't won't nicht kein keine nie pas jamais aucun nunca jamás ningún",
    "report": """said says told called wrote quoted claimed reported sagte nannte schrieb
        disait appelé écrit dijo llamó escribió""",
}
WORD_CLASS = {word: kind for kind, words in LEXICON.items() for word in words.split()}
STRONG = frozenset(w for w, kind in WORD_CLASS.items() if kind in ("insult", "threat"))
_TOKENS = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?|[.!?;:\n|]")
_WORDS = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")

# The clause transducer: (state, class) -> (next state, output). A state is the set of what was seen before in
# the clause: d(enied), q(uoted), a(imed). Outputs are the features that get weights.
STATES = ("", "a", "d", "da", "q", "qa", "qd", "qda")
OUTPUTS = ("insult", "aimed insult", "denied insult", "quoted insult", "threat", "aimed threat", "denied threat", "quoted threat", "slur")


def _clause_transducer() -> dict[tuple[str, str], tuple[str, str | None]]:
    arcs: dict = {}
    for state in STATES:
        for kind, mark in (("target", "a"), ("negation", "d"), ("report", "q")):
            arcs[state, kind] = ("".join(m for m in "qda" if m in state or m == mark), None)
        arcs[state, "slur"] = (state, "slur")
        how = "quoted " if "q" in state else "denied " if "d" in state else "aimed " if "a" in state else ""
        for kind in ("insult", "threat"):
            if kind == "threat" and not how:
                arcs[state, kind] = (state, "threat")
            else:
                arcs[state, kind] = (state.replace("d", ""), how + kind)  # a negation covers one expression
    return arcs


CLAUSE = _clause_transducer()


STEM_LENGTHS = range(3, 9)


def _stems(word: str) -> list[str]:
    """Beginnings of a word that leave an ending, and the whole word, marked by a blank."""
    return [word[:n] for n in STEM_LENGTHS if n < len(word)] + [word + " "]


def matches(text: str, stems: frozenset = frozenset(), slurs: frozenset = frozenset()) -> Counter:
    """How often each output of the grammar occurs in ``text``. Words with one of ``stems`` are insults, others with one of ``slurs`` slurs."""
    found: Counter = Counter()
    low = text.lower()
    words = set(_WORDS.findall(low))
    learned = {}
    if stems or slurs:
        for word in words:
            own = _stems(word)
            if not stems.isdisjoint(own):
                learned[word] = "insult"
            elif word not in WORD_CLASS and not slurs.isdisjoint(own):
                learned[word] = "slur"
    if not learned and STRONG.isdisjoint(words):
        return found
    state = ""
    for token in _TOKENS.findall(low):
        kind = learned.get(token) or WORD_CLASS.get(token)
        if kind:
            state, output = CLAUSE[state, kind]
            if output:
                found[output] += 1
        elif len(token) == 1 and not token.isalpha():
            state = ""
    return found


def learn_stems(texts: list[str], labels: list[int], times: int = 1, least: int = 5, purity: float = 40.0,
                clean_cost: int = 10) -> frozenset:
    """Word stems that mark toxic texts by standing in them at least ``times``.

    Each marks ``least`` toxic texts or more, and a share of them ``purity`` times as large as its share of clean ones.
    Stems are taken greedily by the number of toxic texts that no earlier stem explains, less ``clean_cost`` for each
    clean text; among equals, the longest is taken.
    """
    def present(text: str, stems_of: Callable[[str], list[str]]) -> set[str]:
        words = Counter(_WORDS.findall(text.lower()))
        count: Counter = Counter()
        for word, n in words.items():
            for stem in stems_of(word):
                count[stem] += 1 if times == 1 else n
        return {stem for stem, n in count.items() if n >= times}

    # Only stems of toxic texts matter, so the clean ones are counted for those alone.
    toxic, clean = Counter(), Counter()
    for text, label in zip(texts, labels):
        if label:
            toxic.update(present(text, _stems))
    often = {s for s, n in toxic.items() if n >= least}
    known = functools.cache(lambda word: [s for s in _stems(word) if s in often])
    left = []
    for text, label in zip(texts, labels):
        found = present(text, known)
        if label:
            left.append(found)
        else:
            clean.update(found)
    ratio = max(len(labels) - sum(labels), 1) / max(sum(labels), 1)
    marks = {s for s in often if toxic[s] * ratio >= purity * (clean[s] + 0.5)}
    left = [stems & marks for stems in left]
    chosen = set()
    while True:
        gain = Counter(s for stems in left for s in stems)
        gain = {s: n - clean_cost * clean[s] for s, n in gain.items()}
        if not gain or max(gain.values()) < least:
            return frozenset(chosen)
        best = min(gain, key=lambda s: (-gain[s], -len(s), s))
        chosen.add(best)
        left = [stems for stems in left if best not in stems]


def _features(found: Counter) -> np.ndarray:
    """Counts of the outputs, three at most; what is aimed at somebody also counts as said plainly. The first slur is free."""
    plain = [min(found[name] + found[f"aimed {name}"], 3) for name in OUTPUTS[:-1]]
    return np.array([*plain, min(max(found["slur"] - 1, 0), 3)], float)


# Prior weights of the outputs: how clearly each one speaks for toxicity before any label is seen.
PRIOR = np.array([2.0, 1.0, 0.5, 0.5, 0.3, 2.7, 0.0, 0.2, 1.0])
PRIOR_BIAS = -2.0


def fit_weights(texts: list[str], labels: list[int], stems: frozenset = frozenset(), slurs: frozenset = frozenset(),
                pull: float = 0.1, steps: int = 3000) -> tuple[np.ndarray, float]:
    """Logistic weights of the outputs, held near the prior where labels say little; never negative."""
    weights, bias = PRIOR.copy(), PRIOR_BIAS
    if not texts:
        return weights, bias
    x, y = np.stack([_features(matches(t, stems, slurs)) for t in texts]), np.asarray(labels, float)
    for _ in range(steps):
        off = 1 / (1 + np.exp(-(x @ weights + bias))) - y
        weights = np.maximum(weights - 2.0 * (off @ x / len(y) + pull * (weights - PRIOR) / len(y)), 0)
        bias -= 2.0 * (off.mean() + pull * (bias - PRIOR_BIAS) / len(y))
    return weights, float(bias)


class Grammar(NamedTuple):
    """Learned parts of the grammar: stems of insults and of slurs, and the outputs' weights."""

    stems: frozenset = frozenset()
    slurs: frozenset = frozenset()
    weights: np.ndarray = PRIOR
    bias: float = PRIOR_BIAS

    def score(self, found: Counter) -> float:
        return float(1 / (1 + np.exp(-(_features(found) @ self.weights + self.bias))))


def learn_grammar(texts: list[str], labels: list[int]) -> Grammar:
    """All learned parts, from texts with labels 0 and 1."""
    stems, slurs = learn_stems(texts, labels), learn_stems(texts, labels, times=2, purity=10.0, clean_cost=3)
    return Grammar(stems, slurs, *fit_weights(texts, labels, stems, slurs))


def train_toxicity(docs: DataFrame, labels: DataFrame, rows: int = 4000) -> Grammar:
    """Learns both kinds of stems and the weights from a bounded labelled sample (``rows`` texts, whole)."""
    sample = sorted(labelled_sample(docs, labels, "toxic", rows).collect(), key=lambda r: (r["doc_id"], r["text"] or "", r["label"]))
    return learn_grammar([r["text"] or "" for r in sample], [r["label"] for r in sample])


def score_toxicity(docs: DataFrame, model: Grammar) -> DataFrame:
    """Adds ``toxicity_score`` (0 to 1) and ``toxic_matches``, the grammar's outputs with their counts.

    Null and empty texts match nothing and get the score of a clean text.
    Repeated rows get equal scores, and an empty table stays empty. Existing
    columns of these names are replaced.
    """
    docs = docs.drop("toxicity_score", "toxic_matches")
    schema = StructType([*docs.schema, StructField("toxicity_score", DoubleType()), StructField("toxic_matches", StringType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [matches(text.as_py() or "", model.stems, model.slurs) for text in batch.column("text")]
            scores = [model.score(f) for f in found]
            said = [", ".join(f"{name}: {f[name]}" for name in OUTPUTS if f[name]) for f in found]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64()), pa.array(said, pa.string())], schema.names)

    return docs.mapInArrow(score, schema)
