"""Quality classifier: a small byte-level convolutional network in numpy.

Learned filters slide over the bytes of overlapping chunks that together cover
the whole text. Each filter also sees how alike neighbouring stretches of the
chunk are, which shows repetition. The strongest answer of every filter in a
chunk is pooled over the text, as its maximum and as its mean over chunks, and
combined into one probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from hotgrid.llm.words import slices

WIDTH, STRIDE, CHUNK, HOP = 8, 4, 256, 192
PLACES = (CHUNK - WIDTH) // STRIDE + 1


def _adam(params: dict, grads: dict, state: dict, rate: float) -> None:
    state["t"] = t = state.get("t", 0) + 1
    for name, g in grads.items():
        m, v = state.get(name, (0.0, 0.0))
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        state[name] = (m, v)
        params[name] -= (rate * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.999**t)) + 1e-7)).astype(np.float32)


class ByteConvNet:
    """Embeds bytes, convolves, pools by chunk and text, and ends in one logistic unit."""

    def __init__(self, filters: int = 16, embed: int = 4, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.params = {
            "embed": rng.normal(0, 0.5, (256, embed)).astype(np.float32),
            "filters": rng.normal(0, 0.25, (WIDTH * embed, filters)).astype(np.float32),
            "bias": np.zeros(filters, np.float32),
            "out": rng.normal(0, 0.1, 2 * filters + 2).astype(np.float32),
            "out_bias": np.zeros(1, np.float32),
        }

    @staticmethod
    def chunks(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Overlapping chunks of every text (blank-padded), the text each belongs to, and their bytes of text.

        An empty text has one chunk.
        """
        sizes = np.diff(offsets)
        count = np.maximum(1, -(-(sizes - CHUNK) // HOP) + 1)
        text = np.repeat(np.arange(len(sizes)), count)
        number = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
        at = offsets[text][:, None] + number[:, None] * HOP + np.arange(CHUNK)
        inside = at < offsets[text + 1][:, None]
        padded = np.append(data, np.uint8(32))
        return padded[np.where(inside, at, len(data))], text, inside.sum(1)

    @staticmethod
    def repetition(chunks: np.ndarray, filled: np.ndarray) -> np.ndarray:
        """Share of a chunk's 4-byte pieces that occurred earlier in the chunk; padding doesn't count."""
        wide = chunks.astype(np.uint32)
        pieces = wide[:, :-3] | wide[:, 1:-2] << 8 | wide[:, 2:-1] << 16 | wide[:, 3:] << 24
        pieces.sort(1)
        again = (pieces[:, 1:] == pieces[:, :-1]).sum(1) - np.maximum(CHUNK - filled - 4, 0)
        return (np.maximum(again, 0) / np.maximum(filled, 1)).astype(np.float32)

    def _convolve(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        p = self.params
        embedded = p["embed"][chunks].reshape(len(chunks), -1)
        size = p["embed"].shape[1]
        windows = np.lib.stride_tricks.sliding_window_view(embedded, WIDTH * size, 1)[:, :: STRIDE * size]
        return windows, windows.reshape(-1, WIDTH * size) @ p["filters"] + p["bias"]

    def _pool(self, chunks: np.ndarray, text: np.ndarray, filled: np.ndarray) -> tuple:
        windows, answers = self._convolve(chunks)
        answers = answers.reshape(len(chunks), PLACES, -1)
        place = answers.argmax(1)
        strongest = np.tanh(np.take_along_axis(answers, place[:, None], 1)[:, 0])
        each = np.concatenate([strongest, self.repetition(chunks, filled)[:, None]], 1)
        first = np.flatnonzero(np.diff(text, prepend=-1))
        count = np.diff(np.append(first, len(text)))[:, None]
        return np.maximum.reduceat(each, first), np.add.reduceat(each, first) / count, each, windows, place, count

    def predict(self, data: np.ndarray, offsets: np.ndarray, block: int = 1024) -> np.ndarray:
        """Probability of label 1 for every text. Long texts go through in blocks of chunks."""
        n, width = len(offsets) - 1, len(self.params["bias"]) + 1
        if not n:
            return np.zeros(0)
        most, total, count = np.full((n, width), -np.inf, np.float32), np.zeros((n, width)), np.zeros((n, 1))
        chunks, text, filled = self.chunks(data, offsets)
        for at in range(0, len(text), block):
            part = text[at : at + block]
            high, mean, *_, size = self._pool(chunks[at : at + block], part, filled[at : at + block])
            texts = np.unique(part)
            most[texts] = np.maximum(most[texts], high)
            total[texts] += mean * size
            count[texts] += size
        return self._probability(np.concatenate([most, total / count], 1))

    def _probability(self, pooled: np.ndarray) -> np.ndarray:
        z = pooled.astype(np.float64) @ self.params["out"].astype(np.float64) + float(self.params["out_bias"][0])
        return 1 / (1 + np.exp(-np.clip(z, -40, 40)))

    def fit(self, texts: list[bytes], labels: np.ndarray, epochs: int = 8, batch: int = 48, rate: float = 0.01, seed: int = 3) -> ByteConvNet:
        """Gradient descent on balanced log loss; the sample is visited in seeded random order."""
        rng, state, p = np.random.default_rng(seed), {}, self.params
        labels = np.asarray(labels, np.float64)
        weight = np.where(labels == 1, 0.5 / max(labels.mean(), 1e-9), 0.5 / max(1 - labels.mean(), 1e-9))
        width = len(p["bias"])
        for epoch in range(epochs):
            order = rng.permutation(len(texts))
            for at in range(0, len(order), batch):
                some = order[at : at + batch]
                offsets = np.concatenate([[0], np.cumsum([len(texts[i]) for i in some])])
                chunks, text, filled = self.chunks(np.frombuffer(b"".join(texts[i] for i in some), np.uint8), offsets)
                high, mean, each, windows, place, count = self._pool(chunks, text, filled)
                pooled = np.concatenate([high, mean], 1)
                off = ((self._probability(pooled) - labels[some]) * weight[some] / len(some)).astype(np.float32)
                back = off[:, None] * p["out"]
                is_top = each == high[text]  # the maximum passes its gradient to the chunks that reach it
                share = is_top / np.add.reduceat(is_top, np.flatnonzero(np.diff(text, prepend=-1)))[text]
                to_chunk = back[text, : width + 1] * share + (back[:, width + 1 :] / count)[text]
                to_answer = (to_chunk * (1 - each**2))[:, :width].astype(np.float32)
                chosen = windows[np.arange(len(chunks))[:, None], place]
                grads = {"out": off @ pooled, "out_bias": off.sum(keepdims=True), "bias": to_answer.sum(0),
                         "filters": np.einsum("cfw,cf->wf", chosen, to_answer)}
                to_bytes = (to_answer[:, :, None] * p["filters"].T).reshape(len(chunks), width, WIDTH, -1)
                seen = chunks[np.arange(len(chunks))[:, None, None], place[:, :, None] * STRIDE + np.arange(WIDTH)]
                grads["embed"] = np.stack([np.bincount(seen.ravel(), to_bytes[..., e].ravel(), 256) for e in range(to_bytes.shape[-1])], 1)
                _adam(p, grads, state, rate * (1 - epoch / epochs))
        return self


def held_out(doc_id: str = "doc_id") -> F.Column:
    """True for the third of ids that no classifier may learn from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """At most ``rows`` labelled texts outside the held-out third, with equal parts of both labels if there are enough.

    Rows are taken in the order of a hash of their id, so the sample is the same on every run.
    """
    known = labels.filter(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out()).select("doc_id", F.col(label).alias("label"))
    order = F.xxhash64("doc_id", F.lit(11))
    ids = known.filter("label = 1").orderBy(order, "doc_id").limit(rows // 2).union(
        known.filter("label = 0").orderBy(order, "doc_id").limit(rows // 2))
    return docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id").select("doc_id", "text", "label")


def train_quality(docs: DataFrame, labels: DataFrame, rows: int = 3000) -> ByteConvNet | float:
    """Fits the network on a bounded labelled sample (``rows`` texts, whole).

    With labels of one kind only there is nothing to tell apart; the score is
    then that kind as a constant (0.5 without any labels).
    """
    sample = sorted(labelled_sample(docs, labels, "quality", rows).collect(), key=lambda r: (r["doc_id"], r["text"] or "", r["label"]))
    kinds = {r["label"] for r in sample}
    if len(kinds) < 2:
        return float(kinds.pop()) if kinds else 0.5
    return ByteConvNet().fit([(r["text"] or "").encode() for r in sample], [r["label"] for r in sample])


def score_quality(docs: DataFrame, model: ByteConvNet | float) -> DataFrame:
    """Adds ``quality_score``, the probability that a text is good, to every row of ``docs``.

    Whole texts are scored; null and empty texts count as one blank chunk.
    Repeated rows get equal scores, and an empty table stays empty. An existing
    ``quality_score`` column is replaced.
    """
    docs = docs.drop("quality_score")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in slices(batches):
            scores = np.full(rows.num_rows, model) if isinstance(model, float) else model.predict(data, offsets)
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(scores, pa.float64())], [*rows.schema.names, "quality_score"])

    return docs.mapInArrow(score, StructType([*docs.schema, StructField("quality_score", DoubleType())]))
