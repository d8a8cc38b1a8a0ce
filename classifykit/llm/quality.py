"""Quality rules: a few counted rules and a hashed logistic regression.

The classifier sees word and character n-grams, hashed into fixed tables of
weights, is trained on a bounded sample of labelled rows and calibrated to
probabilities. Scoring reads Arrow batches: the weights of all n-grams of a
text are averaged, whatever its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classifykit.llm.learning import calibrate, labelled_sample, sigmoid
from classifykit.llm.storage import read_table
from classifykit.llm.words import Words, mix, ngrams, row_sums, text_slices

_BITS = 16
_CHAR_BITS = 16
_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True


@dataclass
class QualityModel:
    """Weights per hashed word, word pair and character n-gram, and the calibration."""

    words: np.ndarray
    pairs: np.ndarray
    chars: np.ndarray
    slope: float
    offset: float

    def score(self, words: Words) -> np.ndarray:
        """The probability that each row's text is good."""
        total = np.zeros(len(words.rows) - 1)
        for weights, (codes, rows) in zip((self.words, self.pairs, self.chars), _features(words)):
            counts = np.diff(rows)
            # Each row's sum starts from zero, so neighbours in the batch don't even change its rounding.
            total += np.bincount(np.repeat(np.arange(len(counts)), counts), weights[codes], len(counts)) / np.maximum(counts, 1)
        return sigmoid(self.slope * total + self.offset)


def _features(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(codes, offset of each row's first code) of words, word pairs and character 4-grams."""
    hashes, row = words.hashes(), words.row_of_words()
    shift = np.uint64(64 - _BITS)
    yield (hashes >> shift).astype(np.int32), words.first
    pairs, at = ngrams(hashes, row, 2)
    yield (pairs >> shift).astype(np.int32), np.searchsorted(at, words.first)
    data = words.data
    codes = np.zeros(len(data), np.uint32)
    for k in range(4):
        codes[: max(len(data) - k, 0)] |= data[k:].astype(np.uint32) << np.uint32(8 * k)
    codes = (codes * np.uint32(2654435761)) >> np.uint32(32 - _CHAR_BITS)
    whole = np.ones(len(data) + 3, bool)
    for k in range(1, 4):
        whole[words.rows[1:] - k] = False
    yield codes[whole[: len(data)]].astype(np.int32), np.append(0, np.cumsum(np.maximum(np.diff(words.rows) - 3, 0)))


def train_quality(sample: pd.DataFrame, steps: int = 200, rate: float = 0.5, penalty: float = 1e-5) -> QualityModel:
    """Logistic regression by Adagrad on four fifths of the sample, calibrated on the rest.

    ``sample`` has columns text and label (1: good). Without rows of both
    classes every text gets the share of good rows (1 if there are none).
    """
    sizes = [1 << _BITS, 1 << _BITS, 1 << _CHAR_BITS]
    weights = np.zeros(sum(sizes))
    labels = sample["label"].to_numpy()
    if len(set(labels)) < 2:
        return QualityModel(*np.split(weights, np.cumsum(sizes)[:-1]), 0.0, 20.0 if labels.all() else -20.0)
    at, doc, value, n = [], [], [], 0
    for _, texts in text_slices(pa.array(sample["text"], pa.string())):
        words, base = Words(texts), 0
        for size, (codes, rows) in zip(sizes, _features(words)):
            counts = np.diff(rows)
            owner = np.repeat(np.arange(len(counts)), counts)
            keys, seen = np.unique(owner * size + codes[: rows[-1]], return_counts=True)
            at.append(keys % size + base)
            doc.append(keys // size + n)
            value.append(seen / counts[keys // size])
            base += size
        n += len(texts)
    at, doc, value = np.concatenate(at), np.concatenate(doc), np.concatenate(value)
    spare = np.arange(n) % 5 == 4
    balance = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean())) * ~spare / n
    history, bias, scale = np.full(len(weights), 1e-8), 0.0, 10.0
    for _ in range(steps):
        scores = np.bincount(doc, weights[at] * value, n)
        wrong = (sigmoid(scale * scores + bias) - labels) * balance
        slope = np.bincount(at, wrong[doc] * value, len(weights)) * scale + penalty * weights
        history += slope**2
        weights -= rate * slope / np.sqrt(history)
        bias -= wrong.sum()
    scores = np.bincount(doc, weights[at] * value, n)
    held = spare if len(set(labels[spare])) == 2 else ~spare
    return QualityModel(*(w.astype(np.float32) for w in np.split(weights, np.cumsum(sizes)[:-1])), *calibrate(scores[held], labels[held]))


def _repeated_words(words: Words, window: int = 8) -> np.ndarray:
    """Words in windows of eight that occur at least twice in the same text."""
    row = words.row_of_words()
    found, at = ngrams(words.hashes(), row, window)
    keys = mix(found ^ row[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    again = np.zeros(len(keys), bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    marks = np.zeros(len(row) + 1, np.int32)
    marks[at[again]] += 1
    marks[at[again] + window] -= 1
    return row_sums(np.cumsum(marks)[:-1] > 0, words.first)


def _repeated_lines(words: Words) -> np.ndarray:
    """Lines with a word that equal an earlier line of the same text."""
    breaks = np.unique(np.concatenate([words.rows, np.flatnonzero(words.data == 10) + 1]))
    starts, ends = breaks[:-1], breaks[1:].copy()
    ends[words.data[ends - 1] == 10] -= 1
    filled = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends = starts[filled], ends[filled]
    row = np.searchsorted(words.rows, starts, "right") - 1
    keys = mix(words.hash_spans(starts, ends) ^ row.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    _, first = np.unique(keys, return_index=True)
    again = np.ones(len(keys), bool)
    again[first] = False
    return np.bincount(row[again], minlength=len(words.rows) - 1)


def _judge(model, threshold: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in text_slices(batch.column(1)):
                words = Words(texts)
                n_words, repeated = words.counts(), _repeated_words(words)
                inside = np.zeros(len(words.data) + 1, np.int8)
                inside[words.starts] += 1
                inside[words.ends] -= 1
                letters = (np.cumsum(inside[:-1], dtype=np.int8) > 0) & ((words.data & 0xC0) != 0x80)
                failed = (n_words < 20) | (100 * repeated > 30 * n_words)
                good = model.value.score(words)
                columns = [n_words, row_sums(letters, words.rows), row_sums(_SYMBOLS[words.data], words.rows), _repeated_lines(words), repeated]
                arrays = [batch.column(0).slice(start, len(texts)), *(pa.array(c, pa.int64()) for c in columns), pa.array(failed), pa.array(~failed & (good >= threshold)), pa.array(good, pa.float64())]
                yield pa.RecordBatch.from_arrays(arrays, names=["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality"])

    return run


def judge_quality(docs: DataFrame, model: QualityModel, threshold: float = 0.5, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: doc_id, counts, base_failed, kept, quality.

    Null texts count as empty and fail for having under 20 words, as do all
    short ones; texts in which over 30 % of the words stand in repeated
    8-word windows fail too. The others are kept if the model's probability reaches
    ``threshold``. Rows are judged one by one, so repeated ids and rows each
    get their own; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    columns = "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, base_failed boolean, kept boolean, quality double"
    return docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text)).mapInArrow(_judge(shared, threshold), columns)


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every text of ``documents``, learned from at most 3,000 good and 3,000 bad labelled ones."""
    docs = read_table(spark, folder, "documents")
    sample = labelled_sample(docs, read_table(spark, folder, "labels"), "quality", folds=5, per_class=3000, max_chars=20_000)
    return judge_quality(docs, train_quality(sample))
