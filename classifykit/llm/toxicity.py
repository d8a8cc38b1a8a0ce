"""Toxicity scores from a small recurrent network.

A bidirectional gated recurrent network reads overlapping windows of words.
Each word enters with what a labelled sample says about the word itself and
about its character n-grams, so inflected and compounded forms of known
insults are seen too. Attention pools a window's states, and a text is as toxic
as its worst window. Training and scoring are numpy; every window of every text is scored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classifykit.llm.learning import calibrate, fold, labelled_sample, sigmoid
from classifykit.llm.storage import read_table
from classifykit.llm.words import Words, text_slices

WINDOW, STRIDE, HIDDEN = 16, 8, 8
_BITS = 18
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_GRAMS = (3, 5)


def _codes(words: Words) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Hash codes of the words, and for each n-gram length the codes at every byte and whether they lie in one word."""
    data = _LOWER[words.data].astype(np.uint64)
    room = np.zeros(len(data), np.int64)
    room[words.starts] = words.ends - words.starts
    inside = np.repeat(words.ends, words.ends - words.starts)
    at = np.arange(len(inside)) + np.repeat(words.starts - np.concatenate([[0], np.cumsum(words.ends - words.starts)[:-1]]), words.ends - words.starts) if len(inside) else np.zeros(0, np.int64)
    grams = []
    for n in _GRAMS:
        codes = np.zeros(len(data), np.uint64)
        for k in range(n):
            codes[: max(len(data) - k, 0)] |= data[k:] << np.uint64(8 * k)
        fits = at[inside - at >= n]
        grams.append(((codes[fits] * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - _BITS)).astype(np.int32), fits))
    return (words.hashes(lower=True) >> np.uint64(64 - _BITS)).astype(np.int32), grams


def _word_inputs(words: Words, tables: list[np.ndarray]) -> np.ndarray:
    """Five numbers per word, and a row of zeros for the place after a text's end."""
    own, grams = _codes(words)
    n = len(own)
    out = np.zeros((n + 1, 1 + 2 * len(grams)), np.float32)
    out[:n, 0] = tables[0][own]
    for k, (codes, at) in enumerate(grams):
        if not len(at):
            continue
        word = np.searchsorted(words.starts, at, "right") - 1 if n < 1000 else np.repeat(np.arange(n), np.maximum(words.ends - words.starts - _GRAMS[k] + 1, 0))
        values = tables[k + 1][codes]
        first = np.flatnonzero(np.diff(word, prepend=-1))
        out[word[first], 1 + 2 * k] = np.maximum.reduceat(values, first)
        out[word[first], 2 + 2 * k] = np.add.reduceat(values, first) / np.diff(np.append(first, len(word)))
    return out


def _windows(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, first word, end of the row's words) of all overlapping windows; a text has at least one."""
    counts = words.counts()
    each = np.maximum(-(-(counts - WINDOW) // STRIDE), 0) + 1
    row = np.repeat(np.arange(len(counts)), each)
    step = np.arange(len(row)) - np.repeat(np.cumsum(each) - each, each)
    return row, words.first[row] + STRIDE * step, words.first[row + 1]


class Network:
    """The recurrent network's weights, its forward pass and its gradient."""

    def __init__(self, inputs: int, seed: int = 3):
        random = np.random.default_rng(seed)
        h = HIDDEN
        shapes = {"wf": (inputs, 3 * h), "uf": (h, 3 * h), "bf": (3 * h,), "wb": (inputs, 3 * h), "ub": (h, 3 * h), "bb": (3 * h,), "attend": (2 * h,), "out": (2 * h,), "bias": (1,)}
        self.weights = {k: (random.normal(0, 0.3, s) if len(s) > 1 or k in ("attend", "out") else np.zeros(s)).astype(np.float32) for k, s in shapes.items()}

    def _direction(self, x: np.ndarray, w: str, steps: range, keep: list | None) -> np.ndarray:
        """States (time, windows, hidden) for inputs (time, windows, features) read in the order of ``steps``."""
        weights, u, b, h = self.weights["w" + w], self.weights["u" + w], self.weights["b" + w], HIDDEN
        state = np.zeros((x.shape[1], h), np.float32)
        states = np.empty((len(steps), x.shape[1], h), np.float32)
        for t in steps:
            given, past = x[t] @ weights + b, state @ u
            gates = 1 / (1 + np.exp(-(given[:, : 2 * h] + past[:, : 2 * h])))
            z, r = gates[:, :h], gates[:, h:]
            new = np.tanh(given[:, 2 * h :] + r * past[:, 2 * h :])
            if keep is not None:
                keep.append((t, state, z, r, new, past[:, 2 * h :]))
            state = new + z * (state - new)
            states[t] = state
        return states

    def forward(self, x: np.ndarray, kept: dict | None = None) -> np.ndarray:
        """The logit of each window."""
        front: list | None = None if kept is None else []
        back: list | None = None if kept is None else []
        steps = range(x.shape[0])
        states = np.concatenate([self._direction(x, "f", steps, front), self._direction(x, "b", steps[::-1], back)], 2)
        heed = states @ self.weights["attend"]
        heed = np.exp(heed - heed.max(0))
        heed /= heed.sum(0)
        pooled = np.einsum("tn,tnh->nh", heed, states)
        if kept is not None:
            kept.update(states=states, heed=heed, pooled=pooled, front=front, back=back)
        return pooled @ self.weights["out"] + self.weights["bias"][0]

    def gradient(self, x: np.ndarray, wrong: np.ndarray, kept: dict) -> dict[str, np.ndarray]:
        """Gradient of the loss, given its derivative ``wrong`` by each logit."""
        h, states, heed, pooled = HIDDEN, kept["states"], kept["heed"], kept["pooled"]
        into = wrong[:, None] * self.weights["out"]
        by_heed = heed * (np.einsum("nh,tnh->tn", into, states) - (into * pooled).sum(1))
        found = {"out": wrong @ pooled, "bias": np.array([wrong.sum()]), "attend": np.einsum("tn,tnh->h", by_heed, states)}
        by_state = heed[:, :, None] * into + by_heed[:, :, None] * self.weights["attend"]
        for w, steps, part in (("f", kept["front"], slice(0, h)), ("b", kept["back"], slice(h, 2 * h))):
            u = self.weights["u" + w]
            sums = [np.zeros_like(self.weights[k + w]) for k in "wub"]
            carried = np.zeros_like(steps[0][1])
            for t, before, z, r, new, past in reversed(steps):
                by = by_state[t][:, part] + carried
                by_new = by * (1 - z) * (1 - new**2)
                by_z, by_r = by * (before - new) * z * (1 - z), by_new * past * r * (1 - r)
                given = np.concatenate([by_z, by_r, by_new], 1)
                through = np.concatenate([by_z, by_r, by_new * r], 1)
                for total, add in zip(sums, (x[t].T @ given, before.T @ through, given.sum(0))):
                    total += add
                carried = by * z + through @ u.T
            found |= {k + w: total for k, total in zip("wub", sums)}
        return found


@dataclass
class ToxicityModel:
    tables: list[np.ndarray]
    network: Network
    slope: float
    offset: float

    def worst(self, words: Words, tables: list[np.ndarray] | None = None, batch: int = 4096) -> tuple[np.ndarray, np.ndarray]:
        """For each row the highest logit of its windows, and that window's inputs."""
        inputs = _word_inputs(words, tables or self.tables)
        row, first, end = _windows(words)
        logits = np.empty(len(row), np.float32)
        for at in range(0, len(row), batch):
            logits[at : at + batch] = self.network.forward(_gather(inputs, first[at : at + batch], end[at : at + batch]))
        order = np.lexsort((-logits, row))
        best = order[np.flatnonzero(np.diff(row[order], prepend=-1))]
        return logits[best], _gather(inputs, first[best], end[best])


def _gather(inputs: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    places = first + np.arange(WINDOW)[:, None]
    return inputs[np.where(places < end, places, len(inputs) - 1)]


def _evidence(sample: Iterable[Words], labels: np.ndarray) -> tuple[list[np.ndarray], list[list[np.ndarray]]]:
    """Log-odds of a toxic text given a word or n-gram, and the same as seen without the text itself.

    A sampled text must not vote on its own words while the network trains, so the
    second result has one set of tables for clean texts and one for toxic ones.
    """
    counts = np.zeros((2, 1 + len(_GRAMS), 1 << _BITS), np.float32)
    for words, label in zip(sample, labels):
        own, grams = _codes(words)
        for k, codes in enumerate([own, *(codes for codes, _ in grams)]):
            counts[label, k, np.unique(codes)] += 1
    sizes = np.bincount(labels, minlength=2) + 2.0

    def odds(clean: np.ndarray, toxic: np.ndarray) -> np.ndarray:
        return (np.log((toxic + 1) / sizes[1]) - np.log((clean + 1) / sizes[0])).astype(np.float32)

    left = [odds(np.maximum(counts[0] - 1, 0), counts[1]), odds(counts[0], np.maximum(counts[1] - 1, 0))]
    return list(odds(*counts)), [list(t) for t in left]


def train_toxicity(sample: pd.DataFrame, epochs: int = 24, rate: float = 0.02, batch: int = 256) -> ToxicityModel:
    """Train on texts labelled 1 (toxic) or 0; a fifth of them calibrates the probabilities.

    Only texts are labelled, not windows: a toxic text teaches by the window that looks worst
    so far, a clean one by its worst window and by its first. Without both classes every text gets the same score.
    """
    labels = sample["label"].to_numpy()
    sizes = 1 + 2 * len(_GRAMS)
    network = Network(sizes)
    if len(set(labels)) < 2:
        return ToxicityModel([np.zeros(1 << _BITS, np.float32)] * (1 + len(_GRAMS)), network, 0.0, 20.0 if len(labels) and labels.all() else -20.0)
    texts = [part for text in sample["text"] for _, part in text_slices(pa.array([text], pa.string()))]
    tables, without = _evidence(map(Words, texts), labels)
    model = ToxicityModel(tables, network, 1.0, 0.0)
    inputs = [(_word_inputs(words, without[label]), *_windows(words)[1:]) for words, label in zip(map(Words, texts), labels)]
    owner = np.repeat(np.arange(len(texts)), [len(first) for _, first, _ in inputs])
    windows = np.concatenate([_gather(*x) for x in inputs], 1)
    del inputs
    starts = np.searchsorted(owner, np.arange(len(texts)))
    spare = np.arange(len(texts)) % 5 == 4
    moments = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in network.weights.items()}
    random, step = np.random.default_rng(5), 0

    def worst(scores: np.ndarray) -> np.ndarray:
        order = np.lexsort((-scores, owner))
        return order[starts]

    scores = windows[:, :, 0].max(0) + windows[:, :, 3].max(0)
    for epoch in range(epochs):
        if epoch and epoch % 4 == 0:
            scores = np.concatenate([network.forward(windows[:, a : a + 4096]) for a in range(0, len(owner), 4096)])
        chosen = worst(scores)
        lessons = np.concatenate([chosen[~spare], starts[~spare & (labels == 0)]])
        for at in np.array_split(random.permutation(lessons), max(1, len(lessons) // batch)):
            x, kept = windows[:, at], {}
            wrong = ((sigmoid(network.forward(x, kept)) - labels[owner[at]]) / len(at)).astype(np.float32)
            step += 1
            for k, g in network.gradient(x, wrong, kept).items():
                mean, square = moments[k]
                mean += 0.1 * (g - mean)
                square += 0.01 * (g**2 - square)
                network.weights[k] -= (rate * (1 - epoch / epochs) * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)).astype(np.float32)
    scores = np.concatenate([network.forward(windows[:, a : a + 4096]) for a in range(0, len(owner), 4096)])
    top = np.maximum.reduceat(scores, starts)
    held = spare if len(set(labels[spare])) == 2 else ~spare
    model.slope, model.offset = calibrate(top[held], labels[held])
    return model


def _score(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = model.value
        for batch in batches:
            for start, texts in text_slices(batch.column(1), 1 << 20):
                logits, _ = m.worst(Words(texts))
                scores = pa.array(sigmoid(m.slope * logits.astype(np.float64) + m.offset))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, len(texts)), scores], names=["doc_id", "score"])

    return run


def score_toxicity(docs: DataFrame, model: ToxicityModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: doc_id and score, from 0 (clean) to 1 (toxic).

    Null texts count as empty; empty ones get the score of a window without words. Rows
    are scored one by one, repeated ones alike; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text")).mapInArrow(_score(shared), "doc_id bigint, score double")


def _learned(docs: DataFrame, labels: DataFrame, per_class: int = 2000) -> ToxicityModel:
    return train_toxicity(labelled_sample(docs, labels, "toxic", folds=5, per_class=per_class, max_chars=20_000))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every text of ``documents``, learned from at most 2,000 toxic and 2,000 clean labelled ones."""
    docs = read_table(spark, folder, "documents")
    scored = score_toxicity(docs, _learned(docs, read_table(spark, folder, "labels")))
    return scored.select("doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5, text: str = "text") -> DataFrame:
    """The documents whose text scores below ``threshold``, with their own columns."""
    shared = docs.sparkSession.sparkContext.broadcast(_learned(docs, labels))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch in batches:
            for start, texts in text_slices(batch.column(batch.schema.get_field_index(text)), 1 << 20):
                clean = sigmoid(m.slope * m.worst(Words(texts))[0].astype(np.float64) + m.offset) < threshold
                yield batch.slice(start, len(texts)).filter(pa.array(clean))

    return docs.mapInArrow(keep, docs.schema)
