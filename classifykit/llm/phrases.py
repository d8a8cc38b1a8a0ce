"""Phrases whose words occur together more often than apart, with exact counts.

Every n-gram is known by a Rabin-Karp fingerprint, made for all words at once
from prefix sums of a polynomial. Spark adds up the fingerprints' counts, one
phrase length after the other: a phrase can only be frequent if both phrases
that are one word shorter are, and a bitmap of fixed size tells which ones are
not. Each fingerprint carries the place of one occurrence, where the words of
frequent phrases are read at last; no other phrase ever becomes text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from classifykit.llm.storage import read_table, stored
from classifykit.llm.words import Words, mix, text_slices

_GAPS = np.zeros(256, np.uint8)
_GAPS[[32, 9]] = 1
_GAPS[[10, 11, 12, 13, *b".,;:!?"]] = 2
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = 0xA24BAED4963EE407
_CODES = np.random.default_rng(12).integers(1, 1 << 63, (2, 256), dtype=np.uint64)[:, _LOWER]
_BLOCK = 1 << 18
_POWERS = np.full((2, _BLOCK + 1), [[_BASE], [pow(_BASE, -1, 1 << 64)]], np.uint64)
_POWERS[:, 0] = 1
_POWERS = np.cumprod(_POWERS, axis=1, dtype=np.uint64)
_SPREAD = 2654435761
_COUNTS = "lang string, print bigint, proof int, n int, place int"
_TEXTS = "lang string, print bigint, proof int, phrase string"


def _span_hashes(codes: np.ndarray, values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The polynomial over ``codes[values]`` in each span, from its prefix sums; spans go from left to right.

    Works in blocks, so that the sums stay small. A span longer than a block is
    summed up from pieces.
    """
    out = np.zeros(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        low = int(starts[first])
        last = max(first + 1, int(np.searchsorted(ends, low + _BLOCK, "right")))
        if ends[first] - low > _BLOCK:
            cuts = np.arange(low, ends[first] + _BLOCK, _BLOCK).clip(max=ends[first])
            out[first] = reduce(lambda total, h: mix(total * np.uint64(_BASE) + h), _span_hashes(codes, values, cuts[:-1], cuts[1:]), np.zeros(1, np.uint64))[0]
            last = first + 1
        else:
            block = values[low : int(ends[last - 1])]
            sums = np.zeros(len(block) + 1, np.uint64)
            np.cumsum((codes[block] if len(codes) else block) * _POWERS[0, : len(block)], out=sums[1:])
            a, b = starts[first:last] - low, ends[first:last] - low
            out[first:last] = mix((sums[b] - sums[a]) * _POWERS[1, a])
        first = last
    return out


class Phrases:
    """Fingerprints of the n-grams of a text slice, as two hashes: ``print`` and ``proof``.

    An n-gram lies inside one piece of one text. Its language is part of it.
    """

    def __init__(self, texts: pa.Array, langs: np.ndarray, bits: int):
        self.words = words = Words(texts, _GAPS > 0)
        self.row = words.row_of_words()
        self._langs, self._mask = langs, np.uint64((1 << bits) - 1)
        self._hashes = [_span_hashes(codes, words.data, words.starts, words.ends) for codes in _CODES]
        breaks = np.flatnonzero(_GAPS[words.data] == 2)
        self._piece = np.searchsorted(breaks, words.starts)

    def grams(self, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(print, proof, row, first word) of every n-gram; with n = 0, of one empty phrase in every text."""
        if not n:
            rows = np.arange(len(self._langs))
            return self._finish([np.zeros(len(rows), np.uint64)] * 2, rows, np.zeros(len(rows), np.int64))
        last = np.arange(n - 1, len(self.row))
        at = last - (n - 1)
        at = at[(self._piece[at] == self._piece[last]) & (self.row[at] == self.row[last])]
        whole = np.zeros(0, np.uint64)
        return self._finish([h[at] if n == 1 else _span_hashes(whole, h, at, at + n) for h in self._hashes], self.row[at], at)

    def _finish(self, hashes: list[np.ndarray], row: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        lang = self._langs[row]
        return (mix(hashes[0] + lang) & self._mask).view(np.int64), mix(hashes[1] ^ lang).astype(np.uint32).view(np.int32), row, at

    def text(self, first: int, n: int) -> str:
        w = self.words
        return b" ".join(_LOWER[w.data[a:b]].tobytes() for a, b in zip(w.starts[first : first + n], w.ends[first : first + n])).decode()


def _in(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    slots = keys & (len(bitmap) * 64 - 1)
    return (bitmap[slots >> 6] >> (slots & 63)) & 1 == 1


def _slices(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[tuple[Phrases, np.ndarray, pa.Array]]:
    """(phrases, places, languages) of the rows of each slice of lang, place and text."""
    for batch in batches:
        for start, texts in text_slices(batch.column(2)):
            langs = batch.column(0).slice(start, len(texts)).dictionary_encode()
            names = langs.dictionary.to_pylist()
            joined = np.frombuffer("".join(names).encode(), np.uint8)
            ends = np.cumsum([len(name.encode()) for name in names], dtype=np.int64)
            codes = _span_hashes(_CODES[0], joined, np.append(0, ends[:-1]), ends)
            yield Phrases(texts, codes[langs.indices.to_numpy()], bits), batch.column(1).slice(start, len(texts)).to_numpy(), langs


def _counted(prints: np.ndarray, proofs: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(place of one of each distinct fingerprint, sum of its counts)."""
    order = np.argsort(prints)
    same = prints[order][1:] == prints[order][:-1]
    if (same & (proofs[order][1:] != proofs[order][:-1])).any():
        order = np.lexsort((proofs, prints))
        same = (prints[order][1:] == prints[order][:-1]) & (proofs[order][1:] == proofs[order][:-1])
    new = np.flatnonzero(np.append(True, ~same))
    return order[new], np.add.reduceat(counts[order], new)


def _count_slices(n: int, shorter, bits: int):
    """Counts of each slice's n-grams whose shorter parts are in the bitmap. The empty phrase counts once for each word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for phrases, places, langs in _slices(batches, bits):
            prints, proofs, rows, at = phrases.grams(n)
            if n == 1:
                counts = np.append(np.ones(len(at), np.int64), phrases.words.counts())
                prints, proofs, rows = (np.append(a, b) for a, b in zip((prints, proofs, rows), phrases.grams(0)))
            else:
                keys, *_, places_in_text = phrases.grams(n - 1)
                likely = np.zeros(len(phrases.row) + 1, bool)
                likely[places_in_text] = _in(shorter.value, keys)
                keep = likely[at] & likely[at + 1]
                prints, proofs, rows = prints[keep], proofs[keep], rows[keep]
                counts = np.ones(len(rows), np.int64)
            if len(prints):
                one, counts = _counted(prints, proofs, counts)
                columns = [langs.take(pa.array(rows[one])).cast(pa.string()), pa.array(prints[one]), pa.array(proofs[one]), pa.array(counts.astype(np.int32)), pa.array(places[rows[one]])]
                yield pa.RecordBatch.from_arrays(columns, names=["lang", "print", "proof", "n", "place"])

    return run


def _read_slices(sizes: int, wanted, bits: int):
    """The words of n-grams whose fingerprint and place are in the bitmap."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for phrases, places, langs in _slices(batches, bits):
            for n in range(sizes + 1):
                prints, proofs, rows, at = phrases.grams(n)
                hits = np.flatnonzero(_in(wanted.value, prints ^ (places[rows].astype(np.int64) * _SPREAD)))
                texts = [phrases.text(k, n) for k in at[hits]]
                columns = [langs.take(pa.array(rows[hits])).cast(pa.string()), pa.array(prints[hits]), pa.array(proofs[hits]), pa.array(texts, pa.string())]
                whole = pa.Table.from_arrays(columns, names=["lang", "print", "proof", "phrase"])
                yield from whole.group_by(whole.column_names).aggregate([]).to_batches()

    return run


def _bitmap(keys: DataFrame, bits: int):
    """A broadcast bitmap of ``2 ** bits`` slots, of which the keys' are set. Its size doesn't grow with the keys."""
    slot = F.col("key").bitwiseAND((1 << bits) - 1)
    filled = keys.select(F.shiftrightunsigned(slot, 6).alias("at"), F.expr("shiftleft(1L, cast(key & 63 as int))").alias("bit")).groupBy("at").agg(F.bit_or("bit").alias("set")).toArrow()
    bitmap = np.zeros(1 << (bits - 6), np.int64)
    bitmap[filled.column("at").to_numpy()] = filled.column("set").to_numpy()
    return keys.sparkSession.sparkContext.broadcast(bitmap)


def frequent_phrases(docs: DataFrame, max_words: int = 3, min_count: int = 10, doc_id: str = "doc_id", text: str = "text", lang: str = "lang", bitmap_bits: int = 27, print_bits: int = 64) -> DataFrame:
    """Every phrase of up to ``max_words`` words that occurs ``min_count`` times or more in its language: lang, phrase, size, n.

    The empty phrase (size 0) counts once for each word, so its n is the
    language's number of words. A wider bitmap sorts out more of the rare
    phrases before the shuffle; narrower fingerprints collide and are then told
    apart by their second hash. Neither changes the result.
    """
    rows = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), F.hash(F.col(doc_id), F.col(text)).alias("place"), F.col(text).alias("text"))
    found, shorter = [], None
    for n in range(1, max_words + 1):
        parts = rows.mapInArrow(_count_slices(n, shorter, print_bits), _COUNTS)
        sums = parts.groupBy("lang", "print", "proof").agg(F.sum("n").alias("n"), F.min("place").alias("place"))
        found.append(stored(sums.where(F.col("n") >= min_count), f"phrases-{n}"))
        shorter = _bitmap(found[-1].select(F.col("print").alias("key")), bitmap_bits) if n < max_words else None
    every = reduce(DataFrame.unionAll, found)
    wanted = _bitmap(every.select(F.col("print").bitwiseXOR(F.col("place").cast("bigint") * _SPREAD).alias("key")), bitmap_bits)
    texts = rows.mapInArrow(_read_slices(max_words, wanted, print_bits), _TEXTS).distinct()
    size = F.when(F.col("phrase") == "", 0).otherwise(F.size(F.split("phrase", " ")))
    return stored(every.join(texts, ["lang", "print", "proof"]).select("lang", "phrase", size.alias("size"), "n"), "phrases")


def _part(start: Column, length: Column) -> Column:
    return F.array_join(F.slice(F.split("phrase", " "), start, length), " ")


def collocations(docs: DataFrame, max_words: int = 3, min_count: int = 10, absorbed_percent: int = 50, top: int = 2000, **options) -> DataFrame:
    """Each language's ``top`` phrases by how much their words belong together: lang, rank, phrase, a, l, r, n, score.

    Words are runs of characters other than space and tab, with A-Z in lower
    case; phrases don't reach across line breaks or any of ``.,;:!?``. ``a`` is
    the number of a phrase's occurrences, overlapping ones included. It is cut
    into two parts with ``l`` and ``r`` occurrences where
    ``floor(1000000 * a * a / (l * r))``, the score, is lowest (the first such
    cut). ``n`` is the language's number of words. A phrase is left out if a
    longer one that contains it occurs at least ``absorbed_percent`` of 100
    times as often. Equal scores go by ``a``, then by the phrase's bytes.

    A null language is ``und``; null and empty texts have no words. Repeated
    rows count as often as they occur. An empty table gives an empty one.
    ``options`` are those of ``frequent_phrases``.
    """
    phrases = frequent_phrases(docs, max_words, min_count, **options)
    known = phrases.select("lang", "phrase", F.col("n").cast("decimal(19,0)").alias("n"))
    candidates = phrases.where("size > 1").withColumnRenamed("n", "a")
    cuts = candidates.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.select("lang", "phrase", "a", "k", _part(F.lit(1), F.col("k")).alias("first"), _part(F.col("k") + 1, F.col("size") - F.col("k")).alias("rest"))
    cuts = cuts.join(known.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
    cuts = cuts.join(known.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
    cuts = cuts.withColumn("score", F.expr("(1000000 * cast(a as decimal(19,0)) * a) div (l * r)"))
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inner = candidates.where("size > 2").select("lang", "a", F.explode(F.array(_part(F.lit(1), F.col("size") - 1), _part(F.lit(2), F.col("size") - 1))).alias("phrase"))
    longer = inner.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = scored.join(longer, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < absorbed_percent * F.col("a"), F.lit(True)))

    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    rows = kept.select("lang", "phrase", "a", F.col("cut.l").cast("bigint").alias("l"), F.col("cut.r").cast("bigint").alias("r"), "cut.score", (F.hash("phrase") % 16).alias("part"))
    # Each language's best come from the best of its parts, so that no task ranks a whole language.
    best = rows.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))).where(F.col("rank") <= top)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("bigint")).where(F.col("rank") <= top)
    return best.join(phrases.where("size = 0").select("lang", "n"), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def find_document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of two or three words of each language in ``documents``."""
    return collocations(read_table(spark, folder, "documents"))
