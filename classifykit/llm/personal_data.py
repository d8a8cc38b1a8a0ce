"""Personal data in texts: counted patterns, and spans found by a semi-Markov random field.

The patterns find well-formed e-mail and IP addresses, card and phone numbers.
The semi-Markov conditional random field reads runs of words that hold a digit
or an at sign. It scores whole candidate spans, up to the longest written form of
a number, and dynamic programming picks the boundaries and types together. It learns from the
patterns' own finds, and adds spans that look alike but break a pattern's rule.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classifykit.llm.storage import read_table

KINDS = ("email", "ip", "card", "phone")
# A card number has up to 19 digits, and each may stand alone.
MAX_WORDS = 19
# An address can only begin where a run of its characters does, or right after another one.
# Trying nothing else keeps long runs from taking quadratic time.
_EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
_PATTERNS = {
    "email": re.compile(r"(?<![A-Za-z0-9._%+-])" + _EMAIL),
    "ip": re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
_NEXT_EMAIL = re.compile(_EMAIL)
_NEEDS = {"email": "@", "ip": ".", "card": "", "phone": "+"}
_RUN = re.compile(r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D0-9@]*[0-9@][^\x20\x09-\x0D]*(?:\x20[^\x20\x09-\x0D0-9@]*[0-9@][^\x20\x09-\x0D]*)*")
_WORD = re.compile(r"[^\x20]+")
Span = tuple[int, int, str]


def luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _valid(kind: str, found: str) -> bool:
    if kind == "email":
        return True
    if kind == "ip":
        return all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in found.split("."))
    digits = re.sub(r"[^0-9]", "", found)
    return 14 <= len(digits) <= 19 and luhn(digits) if kind == "card" else 10 <= len(digits) <= 15


def _matches(kind: str, text: str) -> Iterator[re.Match]:
    """The leftmost matches of a pattern that don't overlap."""
    if kind != "email":
        yield from _PATTERNS[kind].finditer(text)
        return
    found = _PATTERNS[kind].search(text)
    while found:
        yield found
        found = _NEXT_EMAIL.match(text, found.end()) or _PATTERNS[kind].search(text, found.end())


def pattern_spans(text: str) -> list[Span]:
    """(start, end, kind) of the valid matches of each pattern, in code points."""
    spans = [(m.start(), m.end(), k) for k in _PATTERNS if _NEEDS[k] in text for m in _matches(k, text) if _valid(k, m[0])]
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def _features(span: str, words: int) -> np.ndarray:
    """What the field sees of a whole span: its digits, signs, shape and number of words."""
    digits = re.sub(r"[^0-9]", "", span)
    n = len(digits)
    parts = span.split(".")
    plain = not re.search(r"[^0-9+(). -]", span)
    seen = [1, n == 0, 0 < n < 7, 7 <= n < 10, 10 <= n < 14, 14 <= n < 20, n >= 20, plain, plain and span.startswith("+"), "@" in span, bool(re.search(r"@[^@.]+\.[^@]+$", span))]
    seen += [len(parts) == 4 and all(p.isdigit() and len(p) < 4 for p in parts), n > 13 and plain and luhn(digits), words == 1, words == 2, words > 2, words > 4, words > 7, "(" in span, span.count("@") > 1]
    return np.array(seen, float)


def _candidates(run: str, words: list[tuple[int, int]], first: int = 0, last: int | None = None) -> tuple[list[tuple[int, int, int, int]], np.ndarray]:
    """(spans as (first word, end word, start, end), features) of a run, for spans that begin at the words from ``first`` to ``last``."""
    spans, seen = [], []
    for i, (start, _) in enumerate(words[first:last], first):
        for j in range(i, min(i + MAX_WORDS, len(words))):
            end = start + len(run[start : words[j][1]].rstrip(".,;:!?)\"'"))
            begin = start + len(run[start:end]) - len(run[start:end].lstrip("\"'"))
            spans.append((i, j + 1, begin, end))
            seen.append(_features(run[begin:end], j + 1 - i))
    return spans, np.array(seen)


def _forward(n: int, spans: list, scores: np.ndarray, reverse: bool = False) -> np.ndarray:
    """Log-sums over all ways to cut the words before (or after) each boundary into typed spans."""
    sums = np.full(n + 1, -np.inf)
    sums[n if reverse else 0] = 0
    total = np.logaddexp.reduce(scores, 1)
    for k in reversed(range(len(spans))) if reverse else sorted(range(len(spans)), key=lambda k: spans[k][0]):
        i, j = spans[k][:2]
        into, out = (i, j) if reverse else (j, i)
        sums[into] = np.logaddexp(sums[into], sums[out] + total[k])
    return sums


def train_field(texts: list[str], steps: int = 60, rate: float = 0.5, most: int = 1500) -> np.ndarray:
    """Weights (feature, type) by gradient ascent on the likelihood of the patterns' spans; type 0 is none."""
    lessons = []
    for text in texts:
        known = {(a, b): KINDS.index(k) + 1 for a, b, k in pattern_spans(text)}
        for m in _RUN.finditer(text):
            if m.end() - m.start() > 300 or len(lessons) == most:
                continue
            words = [w.span() for w in _WORD.finditer(m[0])]
            n, (spans, seen) = len(words), _candidates(m[0], words)
            gold, at = [], 0
            while at < n:
                here = [(k, known[m.start() + s[2], m.start() + s[3]]) for k, s in enumerate(spans) if s[0] == at and (m.start() + s[2], m.start() + s[3]) in known]
                k, kind = here[0] if here else (next(k for k, s in enumerate(spans) if s[:2] == (at, at + 1)), 0)
                gold.append((k, kind))
                at = spans[k][1]
            lessons.append((n, spans, seen, gold))
    weights = np.zeros((20, len(KINDS) + 1))
    history = np.full_like(weights, 1e-6)
    for _ in range(steps if lessons else 0):
        slope = -0.001 * weights
        for n, spans, seen, gold in lessons:
            scores = seen @ weights
            before, after = _forward(n, spans, scores), _forward(n, spans, scores, True)
            share = np.exp(np.array([before[s[0]] + after[s[1]] for s in spans])[:, None] + scores - before[n])
            for k, kind in gold:
                share[k, kind] -= 1
            slope -= seen.T @ share / len(lessons)
        history += slope**2
        weights += rate * slope / np.sqrt(history)
    return weights


def field_spans(text: str, weights: np.ndarray) -> list[Span]:
    """The best joint choice of boundaries and types in every run of the text."""
    found = []
    for m in _RUN.finditer(text):
        words = [w.span() for w in _WORD.finditer(m[0])]
        best: list = [(0.0, 0, 0, 0, 0)] + [(-np.inf, 0, 0, 0, 0)] * len(words)
        for at in range(0, len(words), 64):
            spans, seen = _candidates(m[0], words, at, at + 64)
            scores = seen @ weights
            for (i, j, start, end), score, kind in zip(spans, scores.max(1).tolist(), scores.argmax(1).tolist()):
                if best[i][0] + score > best[j][0]:
                    best[j] = (best[i][0] + score, i, start, end, kind)
        n = len(words)
        while n:
            _, before, start, end, kind = best[n]
            if kind:
                found.append((m.start() + start, m.start() + end, KINDS[kind - 1]))
            n = before
    return found


def _text_of(spans: list[Span]) -> str:
    return ",".join(f"{k}:{a}:{b}" for a, b, k in spans)


def _find(weights):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1):
                text = text.as_py() or ""
                base = pattern_spans(text)
                more = [s for s in field_spans(text, weights.value) if not any(s[0] < b and a < s[1] for a, b, _ in base)]
                every = sorted(base + more, key=lambda s: (s[0], KINDS.index(s[2])))
                rows.append((*(sum(s[2] == k for s in base) for k in KINDS), hashlib.sha256(_text_of(base).encode()).hexdigest(), _text_of(every)))
            columns = list(zip(*rows)) or [()] * 6
            arrays = [pa.array(c, pa.int64() if k < 4 else pa.string()) for k, c in enumerate(columns)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *arrays], names=["doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"])

    return run


def find_personal_data(docs: DataFrame, sample_rows: int = 4000, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: doc_id, pattern counts, base_sha256 of the patterns' spans, and all spans.

    The field learns from at most ``sample_rows`` texts of up to 20,000 characters that hold an at or plus sign,
    in a fixed pseudo-random order; repeated rows count once there. Null texts count as empty and have no spans. Rows are read
    one by one, repeated ones alike; other columns are ignored.
    """
    rows = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
    # Rows are chosen by number first, so that only chosen texts leave the executors.
    numbered = rows.where(F.col("text").rlike("[@+]") & (F.length("text") <= 20_000)).select(F.xxhash64("doc_id", "text").alias("number"), "text")
    chosen = numbered.select("number").distinct().orderBy("number").limit(sample_rows)
    sample = numbered.join(F.broadcast(chosen), "number").dropDuplicates(["number"]).collect()
    weights = docs.sparkSession.sparkContext.broadcast(train_field([r.text for r in sorted(sample)]))
    return rows.mapInArrow(_find(weights), "doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, base_sha256 string, spans string")


def find_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every text of ``documents``."""
    return find_personal_data(read_table(spark, folder, "documents"))
