"""Language-model scores from a log-frequency Bloom filter.

The filter stores no n-grams, only how often they occur, on a logarithmic
scale: an n-gram with quantised count q is entered q times, as (n-gram, 1) to
(n-gram, q). Probing level after level until one is missing gives the count
back. Filters are built in slices of fixed size, as many as the corpus needs,
and sent to the workers in parts of bounded size. The smoothed
log-probability is a sum of terms that each need one part only, so every part
adds its share in a pass of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from classifykit.llm.learning import fold
from classifykit.llm.storage import read_table, stored
from classifykit.llm.words import Words, mix, text_slices

_END = np.uint64(0x5851F42D4C957F2D)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_SLICE_WORDS = 1 << 17
_BITS_PER_ENTRY = 12
_COMMON_SHARE = 1 << 20
_BUFFER = 1 << 22
_PLACE_BITS = 24


@dataclass
class CommonWords:
    """Exact counts of every token that makes up at least 1/2^20 of the corpus, so of at most 2^20 tokens."""

    hashes: np.ndarray
    counts: np.ndarray

    def find(self, tokens: np.ndarray) -> np.ndarray:
        """Each token's count, 0 where it isn't common."""
        if not len(self.hashes):
            return np.zeros(len(tokens), np.int64)
        at = np.minimum(np.searchsorted(self.hashes, tokens), len(self.hashes) - 1)
        return np.where(self.hashes[at] == tokens, self.counts[at], 0)


def _tokens(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each row's words and its end, and the offset of each row's first token."""
    tokens = np.insert(words.hashes(lower=True), words.first[1:], _END)
    return tokens, words.first + np.arange(len(words.first))


def _pairs(tokens: np.ndarray) -> np.ndarray:
    """A hash of each token with the one before it; a text's first token follows an end."""
    before = np.concatenate([[_END], tokens[:-1]])
    return mix(before * _STEP + tokens)


def _level(counts: np.ndarray) -> np.ndarray:
    """Counts in half powers of two: 1 for 1, 3 for 2, 5 for 4."""
    return 1 + np.floor(2 * np.log2(counts) + 1e-9).astype(np.int64)


def _count_grams(common):
    """(place, gram, n) of tokens, or with ``common`` of token pairs, added up over many texts at a time.

    Only the first bits of a place travel; they tell up to 2^24 slices apart.
    A place that starts as its n-gram does is null and takes no room.
    """

    def added(parts: list[np.ndarray], places: list[np.ndarray]) -> pa.RecordBatch:
        grams, first, n = np.unique(np.concatenate(parts), return_index=True, return_counts=True)
        place, own = (p >> np.uint64(64 - _PLACE_BITS) for p in (np.concatenate(places)[first], grams))
        return pa.RecordBatch.from_arrays([pa.array(place.astype(np.int32), mask=place == own), pa.array(grams.view(np.int64)), pa.array(n)], names=["place", "gram", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, places, held = [], [], 0
        for batch in batches:
            for _, texts in text_slices(batch.column(0)):
                tokens, _ = _tokens(Words(texts))
                grams = tokens if common is None else _pairs(tokens)
                parts.append(grams)
                places.append(grams if common is None else np.where(common.value.find(tokens) > 0, grams, tokens))
                held += len(grams)
                if held > _BUFFER:
                    yield added(parts, places)
                    parts, places, held = [], [], 0
        if held:
            yield added(parts, places)

    return run


def _entry(grams: np.ndarray, level: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
    """The word of a slice and the four bits in it that stand for an n-gram at a level."""
    h = mix(grams + np.asarray(level).astype(np.uint64) * _STEP)
    one, low = np.uint64(1), np.uint64(63)
    bits = one << (h & low)
    for shift in (6, 12, 18):
        bits |= one << ((h >> np.uint64(shift)) & low)
    return ((h >> np.uint64(32)) % np.uint64(_SLICE_WORDS)).astype(np.int64), bits


def _fill_slice(table: pa.Table) -> pa.Table:
    grams, levels = table["gram"].to_numpy().view(np.uint64), _level(table["n"].to_numpy())
    words = np.zeros(_SLICE_WORDS, np.uint64)
    for level in range(1, int(levels.max()) + 1):
        at, bits = _entry(grams[levels >= level], level)
        np.bitwise_or.at(words, at, bits)
    return pa.table({"slice": table["slice"][:1], "bits": pa.array([words.tobytes()], pa.binary())})


@dataclass
class FilterPart:
    """Consecutive slices of the filter; ``shift`` turns an n-gram's place into its slice."""

    first: int
    shift: int
    words: np.ndarray

    def holds(self, places: np.ndarray) -> np.ndarray:
        number = (places >> np.uint64(self.shift)).astype(np.int64) - self.first
        return (number >= 0) & (number < len(self.words) // _SLICE_WORDS)

    def count(self, places: np.ndarray, grams: np.ndarray) -> np.ndarray:
        """The quantised count of each n-gram, by probes at rising levels until one misses."""
        base = ((places >> np.uint64(self.shift)).astype(np.int64) - self.first) * _SLICE_WORDS
        levels, left, level = np.zeros(len(grams), np.int64), np.arange(len(grams)), 1
        while len(left) and level < 128:
            at, bits = _entry(grams[left], level)
            left = left[self.words[base[left] + at] & bits == bits]
            levels[left] = level
            level += 1
        return np.where(levels > 0, 2.0 ** ((levels - 1) / 2), 0.0)


@dataclass
class LanguageModel:
    """``counts``: table (gram, n) of all tokens; ``slices``: the filter; ``n``, ``v``: tokens and distinct tokens."""

    counts: DataFrame
    common: CommonWords
    slices: DataFrame
    n_slices: int
    n: int
    v: int

    def parts(self, part_bytes: int) -> Iterator[FilterPart]:
        """The filter in parts of at most ``part_bytes`` (one slice at least), read one at a time."""
        step = max(part_bytes // (8 * _SLICE_WORDS), 1)
        for first in range(0, self.n_slices, step):
            end = min(first + step, self.n_slices)
            words = np.zeros((end - first) * _SLICE_WORDS, np.uint64)
            for row in self.slices.where(F.col("slice").between(first, end - 1)).toLocalIterator():
                at = (row["slice"] - first) * _SLICE_WORDS
                words[at : at + _SLICE_WORDS] = np.frombuffer(row["bits"], np.uint64)
            yield FilterPart(first, 64 - (self.n_slices.bit_length() - 1), words)


def learn_language_model(texts: DataFrame) -> LanguageModel:
    """Count all tokens and token pairs of a one-column table of texts and build the filter."""
    shape = "place int, gram bigint, n bigint"
    counts = stored(texts.mapInArrow(_count_grams(None), shape).groupBy("gram").agg(F.sum("n").alias("n")), "lm-words")
    n, v = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    is_common = F.col("n") >= n / _COMMON_SHARE
    found = counts.where(is_common).toArrow()
    hashes = found["gram"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    common = CommonWords(hashes[order], found["n"].to_numpy()[order])

    shared = texts.sparkSession.sparkContext.broadcast(common)
    pairs = texts.mapInArrow(_count_grams(shared), shape).groupBy("place", "gram").agg(F.sum("n").alias("n"))
    grams = stored(pairs.unionAll(counts.where(~is_common).select(F.lit(None).cast("int").alias("place"), "gram", "n")), "lm-grams")
    entries = grams.agg(F.sum(1 + F.floor(2 * F.log2("n")))).first()[0] or 0
    n_slices = 1 << min(_PLACE_BITS, max(1, int(np.ceil(np.log2(max(entries, 1) * _BITS_PER_ENTRY / (64 * _SLICE_WORDS))))))
    place = F.coalesce("place", F.shiftrightunsigned("gram", 64 - _PLACE_BITS).cast("int"))
    numbered = grams.select(F.shiftrightunsigned(place, _PLACE_BITS - (n_slices.bit_length() - 1)).cast("bigint").alias("slice"), "gram", "n")
    slices = stored(numbered.groupBy("slice").applyInArrow(_fill_slice, "slice bigint, bits binary"), "lm-filter")
    return LanguageModel(counts, common, slices, n_slices, n, v)


def _score(common, part, is_first: bool, n: int, v: int, prior: float):
    """Each text's terms that this part of the filter can tell; the first part adds the exact ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = n + 0.1 * (v + 1)
        for batch in batches:
            for start, texts in text_slices(batch.column(2)):
                tokens, rows = _tokens(Words(texts))
                exact = common.value.find(tokens)
                pairs = _pairs(tokens)
                places = np.where(exact > 0, pairs, tokens)
                score = np.zeros(len(tokens))

                here = np.flatnonzero(part.value.holds(places))
                seen, rare = exact[here].astype(float), exact[here] == 0
                seen[rare] = part.value.count(tokens[here[rare]], tokens[here[rare]])
                score[here] = np.log10(part.value.count(places[here], pairs[here]) + prior * (seen + 0.1) / total)

                before, known = np.concatenate([[_END], tokens[:-1]]), np.concatenate([common.value.find(np.array([_END])), exact[:-1]])
                here = np.flatnonzero(part.value.holds(before))
                seen, rare = known[here].astype(float), known[here] == 0
                seen[rare] = part.value.count(before[here[rare]], before[here[rare]])
                score[here] -= np.log10(seen + prior)

                sums = lambda values: np.add.reduceat(values, rows[:-1])
                columns = [batch.column(0).slice(start, len(texts)), batch.column(1).slice(start, len(texts))]
                if is_first:
                    rare = exact == 0
                    lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sums(rare.astype(np.int64)))), pa.int32()), pa.array(tokens[rare].view(np.int64)))
                    base = np.where(rare, 0.0, np.log10((exact + 0.1) / total))
                    columns += [pa.array(np.ones(len(texts), np.int64)), pa.array(np.diff(rows)), pa.array(sums((~rare).astype(np.int64))), pa.array(sums(base)), pa.array(sums(score)), lists]
                else:
                    nothing = pa.array(np.zeros(len(texts), np.int64))
                    columns += [nothing, nothing, nothing, pa.array(np.zeros(len(texts))), pa.array(sums(score)), pa.nulls(len(texts), pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "content", "copies", "n_tokens", "n_known", "base_score", "score", "rare"])

    return run


def score_texts(docs: DataFrame, model: LanguageModel, prior: float = 100.0, part_bytes: int = 128 << 20, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: doc_id, n_tokens, n_known, base_score, score.

    Tokens are lower-cased (A-Z) words and one end, so null, empty and blank texts have one token.
    ``score`` is the log10 probability of the text: a token's count after the one before it,
    smoothed with ``prior`` times its overall probability. ``base_score`` uses exact overall
    counts alone. Repeated rows and null ids are scored like others; other columns are ignored.
    An empty table gives an empty result, and a model without tokens knows none.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.xxhash64(F.coalesce(F.col(text), F.lit(""))).alias("content"), F.col(text).alias("text"))
    shape = "doc_id bigint, content bigint, copies bigint, n_tokens bigint, n_known bigint, base_score double, score double, rare array<bigint>"
    common, terms = spark.sparkContext.broadcast(model.common), None
    for part in model.parts(part_bytes):
        sent = spark.sparkContext.broadcast(part)
        found = stored(rows.mapInArrow(_score(common, sent, terms is None, model.n, model.v, prior), shape), "lm-terms")
        sent.destroy()
        terms = found if terms is None else terms.unionAll(found)

    seen = terms.select("doc_id", "content", F.explode("rare").alias("gram")).groupBy("doc_id", "content", "gram").agg(F.count("*").alias("times"))
    total = model.n + 0.1 * (model.v + 1)
    known = seen.join(model.counts, "gram", "left").select(
        "doc_id", "content", F.lit(0).alias("copies"), F.lit(0).alias("n_tokens"), F.when(F.col("n") > 0, F.col("times")).otherwise(0).alias("n_known"),
        (F.col("times") * F.log10((F.coalesce("n", F.lit(0)) + 0.1) / total)).alias("base_score"), F.lit(0.0).alias("score"),
    )
    sums = terms.drop("rare").unionAll(known).groupBy("doc_id", "content").agg(*(F.sum(c).alias(c) for c in ("copies", "n_tokens", "n_known", "base_score", "score")))
    each = [(F.col(c) / F.col("copies")).cast(kind).alias(c) for c, kind in (("n_tokens", "bigint"), ("n_known", "bigint"), ("base_score", "double"), ("score", "double"))]
    return sums.select("doc_id", *each, F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")).drop("copy")


def held_out(doc_id: Column, folds: int = 10) -> Column:
    """Whether a document is kept from training."""
    return fold(doc_id, folds) == 0


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every text of ``documents`` under a model of nine tenths of them."""
    docs = read_table(spark, folder, "documents")
    model = learn_language_model(docs.where(~held_out(F.col("doc_id"))).select("text"))
    found = score_texts(docs, model)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "n_tokens", "n_known", F.lit(model.n).cast("bigint").alias("train_tokens"), "base_score", "score")
