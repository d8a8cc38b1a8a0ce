"""Removal of passages that an earlier document has too, by compressed FM-indexes.

Every 13-word window belongs to the smallest hash among its six-word runs, so
equal windows always meet in one shard. Neighbouring windows with the same
smallest hash travel as one segment, and only if several documents have that
hash. Each shard indexes its segments in a wavelet matrix and searches it
backwards with the windows of the same segments as they stream by. Only texts
that lose words are shuffled to meet the places found; the others stay put.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classifykit.llm.marks import is_marked, marks_of, split_marked
from classifykit.llm.storage import read_table, settled, stored
from classifykit.llm.words import Words, ngrams, text_slices

_RUN = 6
_MARK_BITS = 27
_FOUND = "doc_id bigint, content bigint, first int, segment bigint, anchor bigint, low bigint, high bigint, words binary"


class FMIndex:
    """Counts and places of word sequences in a text of small integers, 0 being a separator.

    Suffixes are sorted by their first ``depth`` symbols or more, which is all that patterns up
    to that length need.
    """

    def __init__(self, text: np.ndarray, depth: int):
        n, rank, reach = len(text), text.astype(np.int64), 1
        while reach < depth:
            after = np.append(rank[reach:] + 1, np.zeros(min(reach, n), np.int64))
            rank = np.unique(rank * (int(after.max()) + 1) + after, return_inverse=True)[1]
            reach *= 2
        self.places = np.argsort(rank, kind="stable")
        self.starts = np.append(0, np.cumsum(np.bincount(text)))
        self._levels = []
        row = text[self.places - 1]
        for shift in reversed(range(max(int(text.max()).bit_length(), 1))):
            bits = (row >> shift & 1).astype(bool)
            packed = np.packbits(np.append(bits, np.zeros(-n % 64 + 64, bool)), bitorder="little").view(np.uint64)
            ones = np.append(0, np.cumsum(np.bitwise_count(packed), dtype=np.int64))
            self._levels.append((shift, packed, ones, n - int(bits.sum())))
            row = np.concatenate([row[~bits], row[bits]])

    def _rank(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before a place of the transformed text."""
        start = np.zeros(len(at), np.int64)
        for shift, packed, ones, zeros in self._levels:
            is_one = (symbols >> shift & 1).astype(bool)
            for place in (start, at):
                word = place >> 6
                before = ones[word] + np.bitwise_count(packed[word] & ((np.uint64(1) << (place & 63).astype(np.uint64)) - np.uint64(1)))
                place[:] = np.where(is_one, zeros + before, place - before)
        return at - start

    def extend(self, symbols: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The suffixes that start with a symbol followed by what [low, high) starts with."""
        both = self._rank(np.concatenate([symbols, symbols]), np.concatenate([low, high]))
        return self.starts[symbols] + both[: len(low)], self.starts[symbols] + both[len(low) :]


def shared_windows(text: np.ndarray, at: np.ndarray, size: int) -> tuple[FMIndex, np.ndarray, np.ndarray, np.ndarray]:
    """(index, which, low, high): the windows starting ``at`` that occur twice or more, and their suffixes.

    A search ends as soon as one suffix is left, for that is the window itself.
    """
    index = FMIndex(text, size)
    which = np.arange(len(at))
    last = text[at + size - 1]
    low, high = index.starts[last], index.starts[last + 1]
    for back in range(size - 2, -1, -1):
        go = high - low > 1
        which, low, high = which[go], low[go], high[go]
        low, high = index.extend(text[at[which] + back], low, high)
    go = high - low > 1
    return index, which[go], low[go], high[go]


def _segments(words: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(row, first word, end word, anchor) of each run of windows with one smallest hash."""
    row, n = words.row_of_words(), len(words.starts) - size + 1
    if n <= 0:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    runs = np.full(len(row), np.iinfo(np.uint64).max, np.uint64)
    found, at = ngrams(words.hashes(), row, _RUN)
    runs[at] = found
    anchor = runs[:n].copy()
    for k in range(1, size - _RUN + 1):
        np.minimum(anchor, runs[k : n + k], out=anchor)
    at = np.flatnonzero(row[:n] == row[size - 1 :])
    if not len(at):
        return at, at, at, np.zeros(0, np.uint64)
    new = np.append(True, (at[1:] != at[:-1] + 1) | (anchor[at[1:]] != anchor[at[:-1]]))
    begin = np.flatnonzero(new)
    last = np.append(begin[1:], len(at)) - 1
    return row[at[begin]], at[begin], at[last] + size, anchor[at[begin]]


def _anchors(size: int):
    """The smallest and largest document of each anchor, among a slice of texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for start, texts in text_slices(batch.column(2)):
                row, _, _, anchor = _segments(Words(texts), size)
                docs = ids[start + row]
                order = np.lexsort((docs, anchor))
                anchor, docs = anchor[order], docs[order]
                first = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1])[: len(anchor)])
                last = np.append(first[1:], len(anchor))[: len(first)] - 1
                yield pa.RecordBatch.from_arrays([pa.array(anchor[first].view(np.int64)), pa.array(docs[first]), pa.array(docs[last])], names=["anchor", "low", "high"])

    return run


def _shared_anchors(rows: DataFrame, size: int) -> np.ndarray:
    """Marks for anchors of two documents or more."""
    found = rows.mapInArrow(_anchors(size), "anchor bigint, low bigint, high bigint").groupBy("anchor").agg(F.min("low").alias("low"), F.max("high").alias("high"))
    return marks_of(stored(found.where("low < high").select("anchor"), "passage-anchors"), "anchor", _MARK_BITS)


def _cut(size: int, marks):
    """For each marked segment its place in a document, and once for each slice of texts its words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, contents = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            for start, texts in text_slices(batch.column(2)):
                words = Words(texts)
                row, first, end, anchor = _segments(words, size)
                marked = is_marked(marks.value, anchor, _MARK_BITS)
                row, first, end, anchor = (a[marked] for a in (row, first, end, anchor))
                if not len(row):
                    continue
                docs = ids[start + row]
                segment = words.hash_spans(words.starts[first], words.ends[end - 1]).view(np.int64)
                order = np.lexsort((docs, segment))
                new = np.flatnonzero(np.append(True, segment[order[1:]] != segment[order[:-1]]))
                one, low, high = order[new], docs[order[new]], docs[order[np.append(new[1:], len(order)) - 1]]
                in_text = np.argsort(one)
                one, low, high = one[in_text], low[in_text], high[in_text]
                data = words.data.tobytes()
                held = pa.array([data[a:b] for a, b in zip(words.starts[first[one]], words.ends[end[one] - 1])], pa.binary())
                places = [docs, contents[start + row], (first - words.first[row]).astype(np.int32), segment]
                no = lambda n, kind: pa.nulls(n, kind)
                n, m, long = len(row), len(one), pa.int64()
                names = ["doc_id", "content", "first", "segment", "anchor", "low", "high", "words"]
                yield pa.RecordBatch.from_arrays([*map(pa.array, places), no(n, long), no(n, long), no(n, long), no(n, pa.binary())], names=names)
                yield pa.RecordBatch.from_arrays([no(m, long), no(m, long), no(m, pa.int32()), *map(pa.array, (segment[one], anchor[one].view(np.int64), low, high)), held], names=names)

    return run


def _search_shard(rows: list[pa.RecordBatch], size: int) -> pa.RecordBatch:
    """For each segment that has one, the smallest document of every window."""
    table = pa.Table.from_batches(rows)
    segment, low, high = (table[c].to_numpy() for c in ("segment", "low", "high"))
    names, one, which = np.unique(segment, return_index=True, return_inverse=True)
    least, most = np.full(len(names), np.iinfo(np.int64).max), np.full(len(names), np.iinfo(np.int64).min)
    np.minimum.at(least, which, low)
    np.maximum.at(most, which, high)
    words = Words(table["words"].cast(pa.large_binary()).combine_chunks().take(pa.array(one)))
    lengths = words.counts()
    ids = np.unique(words.hashes(), return_inverse=True)[1] + 1
    begins = np.cumsum(lengths + 1) - lengths - 1
    text = np.zeros(len(ids) + len(lengths), np.int64)
    owner = np.repeat(np.arange(len(lengths)), lengths + 1)
    inside = np.ones(len(text), bool)
    inside[begins + lengths] = False
    text[inside] = ids

    counts = lengths - size + 1
    bounds = np.append(0, np.cumsum(counts))
    of = np.repeat(np.arange(len(lengths)), counts)
    at = begins[of] + np.arange(len(of)) - bounds[of]
    index, found, lo, hi = shared_windows(text, at, size)
    earliest = least[of]
    if len(found):
        lo, first, back = np.unique(lo, return_index=True, return_inverse=True)
        docs = np.append(least[owner[index.places]], np.iinfo(np.int64).max)
        earliest[found] = np.minimum.reduceat(docs, np.stack([lo, hi[first]], 1).ravel())[::2][back]
    wanted = np.minimum.reduceat(earliest, bounds[:-1]) < most
    lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts[wanted])), pa.int32()), pa.array(earliest[np.repeat(wanted, counts)]))
    return pa.RecordBatch.from_arrays([pa.array(names[wanted]), lists], names=["segment", "earliest"])


def _search(size: int, shard_bytes: int):
    """Shards of about ``shard_bytes`` of text from rows sorted by anchor, never cut inside one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, total = [], 0
        for batch in batches:
            if not len(batch):
                continue
            if total >= shard_bytes:
                anchor = batch.column(1).to_numpy()
                cut = int(np.argmax(np.append(anchor, anchor[-1] ^ 1) != held[-1].column(1)[-1].as_py()))
                if cut < len(batch):
                    yield _search_shard([*held, batch.slice(0, cut)], size)
                    held, total, batch = [], 0, batch.slice(cut)
            held.append(batch)
            total += batch.column(4).nbytes
        if held:
            yield _search_shard(held, size)

    return run


def _remove(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in text_slices(batch.column(1)):
                words, shared = Words(texts), batch.column(2).slice(start, len(texts))
                edges = np.zeros(len(words.starts) + 1, np.int64)
                for k in np.flatnonzero(shared.is_valid().to_numpy(zero_copy_only=False)):
                    at = np.unique(shared[int(k)].values.to_numpy()) + words.first[k]
                    edges[at] += 1
                    edges[at + size] -= 1
                gone = np.cumsum(edges)[:-1] > 0
                data, marks = np.append(words.data, np.uint8(32)), np.zeros(len(words.data) + 2, np.int8)
                ends = words.ends[~gone]
                inner = ends < words.rows[1:][words.row_of_words()[~gone]]
                data[ends[inner]] = 32
                marks[words.starts[~gone]] += 1
                marks[ends + inner] -= 1
                keep = np.cumsum(marks[: len(words.data)], dtype=np.int8) > 0
                kept, cuts = data[:-1][keep].tobytes(), np.append(0, np.cumsum(keep))[words.rows]
                digests = [hashlib.sha256(kept[a:b].rstrip(b" ")).hexdigest() for a, b in zip(cuts[:-1], cuts[1:])]
                removed = np.diff(np.append(0, np.cumsum(gone))[words.first])
                columns = [batch.column(0).slice(start, len(texts)), pa.array(words.counts(), pa.int64()), pa.array(removed, pa.int64()), pa.array(digests, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_words", "n_removed", "kept_sha256"])

    return run


def remove_shared_passages(docs: DataFrame, size: int = 13, shard_bytes: int = 8 << 20, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: doc_id, n_words, n_removed, kept_sha256 (of the words left, joined by spaces).

    A word goes if it stands in a run of ``size`` words that also starts in a document with a
    smaller id; the first document keeps it. Null, empty and short texts lose nothing, nor do rows
    with a null id, which don't count as earlier ones either. Rows that share an id are one document
    and don't take words from each other. Other columns are ignored.
    """
    rows = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.xxhash64(F.coalesce(F.col(text), F.lit(""))).alias("content"), F.col(text).alias("text"))
    named = rows.where("doc_id is not null")

    def places() -> DataFrame:
        marks = docs.sparkSession.sparkContext.broadcast(_shared_anchors(named, size))
        found = stored(named.mapInArrow(_cut(size, marks), _FOUND), "passage-segments")
        segments = found.where("words is not null").select("segment", "anchor", "low", "high", "words")
        searched = segments.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_search(size, shard_bytes), "segment bigint, earliest array<bigint>")
        earliest = stored(searched, "passage-earliest")
        repeated, _ = split_marked(found.where("doc_id is not null").select("doc_id", "content", "first", "segment"), "segment", earliest)
        starts = F.expr("filter(transform(earliest, (d, k) -> if(d < doc_id, first + k, -1)), x -> x >= 0)")
        shared = repeated.join(earliest, "segment").select("doc_id", "content", starts.alias("starts")).where(F.size("starts") > 0)
        return shared.groupBy("doc_id", "content").agg(F.flatten(F.collect_list("starts")).alias("starts"))

    shared = settled(places, "passage-places")
    losing, others = split_marked(rows, "content", shared)
    moved = losing.join(shared, ["doc_id", "content"], "left").select("doc_id", "text", "starts")
    still = others.select("doc_id", "text", F.lit(None).cast("array<bigint>").alias("starts"))
    return moved.unionAll(still).mapInArrow(_remove(size), "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string")


def remove_from_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every text of ``documents`` without the 13-word passages of earlier ones."""
    return remove_shared_passages(read_table(spark, folder, "documents"))
