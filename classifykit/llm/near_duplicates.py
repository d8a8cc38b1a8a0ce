"""Exact Jaccard join of word n-gram sets, with token-combination prefixes.

Every set is read in one global order, rare n-grams first. If two sets are
similar enough, few n-grams of either are missing in the other, so a short
prefix already shares one. Frequent n-grams say little alone: prefixes are
extended until they must share a pair of them, and pairs are indexed instead.
Documents under one index entry are compared with the entry's centre; the
links found so join most documents into components, and only pairs of different
components are left to compare. The distances to the centre rule out many of
them, and parity bits that differ too much rule out others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from classifykit.llm.components import smallest_reachable
from classifykit.llm.marks import split_marked
from classifykit.llm.storage import read_table, settled, sparing, stored
from classifykit.llm.words import Words, mix, ngrams, text_slices

_TABLE_BITS = 20
_PIECES = 64
_CLASSES = 64
_SMALL = 100
_MARK_BITS = 24
_PARITY_BITS = 10
_NONE = np.zeros(0, np.uint64)


def shingle_sets(texts: pa.Array, size: int, classes: np.ndarray | None = None) -> Iterator:
    """The sorted distinct n-gram hashes of each text; a shorter text is one n-gram by itself.

    With ``classes`` of words and n-grams, pairs of the set and its n-grams' classes. An n-gram is at
    least as rare as its rarest word and as all n-grams that share its place in the table.
    """
    for _, part in text_slices(texts):
        words = Words(part)
        hashes, row = words.hashes(lower=True), words.row_of_words()
        grams, at = ngrams(hashes, row, size)
        cuts = np.searchsorted(at, words.first)
        if classes is not None:
            rarity = classes[0][_places(hashes)]
            levels = np.minimum.reduce([classes[1][_places(grams)], *(rarity[at + k] for k in range(size))])
        for k, (first, end) in enumerate(zip(words.first[:-1], words.first[1:])):
            if end - first >= size:
                found, places = np.unique(grams[cuts[k] : cuts[k + 1]], return_index=True)
            else:
                found = ngrams(hashes[first:end], row[first:end], end - first)[0] ^ np.uint64(end - first) if end > first else _NONE
            if classes is None:
                yield found
            else:
                yield found, levels[cuts[k] + places] if end - first >= size else np.zeros(len(found), np.uint8)


def _key(s: np.ndarray) -> int:
    """64 bits that tell equal sets."""
    return int(mix(s).sum(dtype=np.uint64).astype(np.int64))


def _describe(size: int):
    """For each document: id, set size and the set's key."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(len(s), _key(s)) for s in shingle_sets(batch.column(1), size)]
            sizes, keys = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64())], names=["doc_id", "n_shingles", "key"])

    return run


def _places(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)


def _count(size: int):
    """Occurrences of words and of n-grams by hash prefix; the bytes of each number lie apart, as most are 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, 1 << _TABLE_BITS), np.int64)
        for batch in batches:
            for _, texts in text_slices(batch.column(1)):
                words = Words(texts)
                hashes = words.hashes(lower=True)
                for table, found in zip(counts, (hashes, ngrams(hashes, words.row_of_words(), size)[0])):
                    table += np.bincount(_places(found), minlength=len(table))
        parts = np.minimum(counts, 2**32 - 1).astype(np.uint32).reshape(_PIECES, -1)
        split = [p.view(np.uint8).reshape(-1, 4).T.tobytes() for p in parts]
        yield pa.RecordBatch.from_arrays([pa.array(range(_PIECES), pa.int32()), pa.array(split, pa.binary())], names=["piece", "counts"])

    return run


def _add_up(table: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(c.as_py(), np.uint8).reshape(4, -1).T.copy().view(np.uint32).ravel().astype(np.uint64) for c in table["counts"])
    return pa.table({"piece": table["piece"][:1], "counts": pa.array([np.minimum(total, 2**32 - 1).astype(np.uint32).tobytes()], pa.binary())})


def frequency_classes(rows: DataFrame, size: int) -> np.ndarray:
    """Classes of words and of n-grams by hash prefix, from 0 (rare) to 60 (every one), in half powers of two.

    The two tables have a fixed size, so they can be sent to every worker whatever
    the corpus. They only set the order and kind of index entries, never a result.
    """
    counted = rows.mapInArrow(_count(size), "piece int, counts binary").groupBy("piece").applyInArrow(_add_up, "piece int, counts binary")
    with sparing(rows.sparkSession):
        pieces = sorted(counted.collect())
    counts = np.concatenate([np.zeros(0, np.uint32), *(np.frombuffer(r.counts, np.uint32) for r in pieces)])
    if not counts.sum():
        return np.zeros((2, 1 << _TABLE_BITS), np.uint8)
    counts = counts.reshape(2, -1)
    share = np.maximum(counts, 1e-9) / np.maximum(counts.sum(1, keepdims=True), 1)
    return np.clip(60 + 2 * np.log2(share), 0, 60).astype(np.uint8)


def index_entries(s: np.ndarray, level: np.ndarray, percent: int, frequent: int) -> np.ndarray:
    """The entries under which a set is indexed: any two sets that link share one."""
    n = len(s)
    misses = n - -(-percent * n // 100)
    order = np.lexsort((s, level))
    s, level = s[order], level[order]
    entries = []
    if n < _SMALL * 100 / percent:
        entries.append(s[: misses + 1])
    if n >= _SMALL * percent / 100:
        rare = int(np.searchsorted(level, frequent))
        if rare > misses:
            entries.append(mix(s[: misses + 1]))
        else:
            rest = s[rare:]
            group = (rest % np.uint64(_CLASSES)).astype(np.int64)
            _, first = np.unique(group, return_index=True)
            adds = np.ones(len(rest), np.int64)
            adds[first] = 0
            end = int(np.searchsorted(np.cumsum(adds), misses + 1 - rare)) + 1
            rest, group = rest[:end], group[:end]
            entries.append(mix(s[:rare]))
            by_group = np.argsort(group, kind="stable")
            rest, group = rest[by_group], group[by_group]
            for gap in range(1, int(np.bincount(group).max(initial=0))):
                same = group[gap:] == group[:-gap]
                a, b = rest[gap:][same], rest[:-gap][same]
                entries.append(mix(np.minimum(a, b) * np.uint64(3) + mix(np.maximum(a, b))))
    return np.unique(np.concatenate(entries))


def _index(size: int, percent: int, frequent: int, classes):
    """(entry, key, n) of every set, once for each batch that holds it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {_key(s): (len(s), index_entries(s, level, percent, frequent)) for s, level in shingle_sets(batch.column(0), size, classes.value) if len(s)}
            counts = [len(e) for _, e in found.values()]
            flat = np.concatenate([_NONE, *(e for _, e in found.values())])
            columns = [flat.view(np.int64), np.repeat(np.fromiter(found, np.int64, len(found)), counts), np.repeat(np.array([n for n, _ in found.values()], np.int32), counts)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["entry", "key", "n"])

    return run


def _with_centres(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Name each entry's first set its centre and return the others; rows come sorted by entry and key."""
    last, centre = (None, None), (None, None)
    for batch in batches:
        if not len(batch):
            continue
        entry, key, n = (batch.column(k).to_numpy() for k in range(3))
        new = np.append(entry[0] != last[0], entry[1:] != entry[:-1])
        repeated = np.append((entry[0], key[0]) == last, (entry[1:] == entry[:-1]) & (key[1:] == key[:-1]))
        begins = np.maximum.accumulate(np.where(new, np.arange(len(entry)), -1))
        centres, sizes = key[begins], n[begins]
        if centre[0] is not None:
            centres[begins < 0], sizes = centre[0], np.where(begins < 0, centre[1], sizes)
        last, centre = (entry[-1], key[-1]), (centres[-1], sizes[-1])
        rest = ~new & ~repeated
        yield pa.RecordBatch.from_arrays([pa.array(c[rest]) for c in (entry, key, n, centres, sizes.astype(np.int32))], names=["entry", "id", "n", "centre", "centre_n"])


def _mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen = np.zeros(1 << _MARK_BITS, bool)
    for batch in batches:
        seen[batch.column(0).to_numpy().view(np.uint64) >> np.uint64(64 - _MARK_BITS)] = True
    parts = np.packbits(seen).reshape(_PIECES, -1)
    yield pa.RecordBatch.from_arrays([pa.array(range(_PIECES), pa.int32()), pa.array([p.tobytes() for p in parts], pa.binary())], names=["piece", "bits"])


def _merge_marks(table: pa.Table) -> pa.Table:
    bits = np.bitwise_or.reduce([np.frombuffer(b.as_buffer(), np.uint8) for b in table["bits"]])
    return pa.table({"piece": table["piece"][:1], "bits": pa.array([bits.tobytes()], pa.binary())})


def parity(s: np.ndarray) -> np.ndarray:
    """Whether each hash prefix occurs an odd number of times; two sets differ in at least as many n-grams as in these bits."""
    odd = np.bincount((s >> np.uint64(64 - _PARITY_BITS)).astype(np.int64), minlength=1 << _PARITY_BITS) & 1
    return np.packbits(odd.astype(bool)).view(np.int64)


def pack(s: np.ndarray) -> bytes:
    """The upper 48 bits of each hash: by them, two sets of 1,000 n-grams share one by chance once in 280 million pairs."""
    return (s >> np.uint64(16)).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def unpack(packed: pa.Scalar) -> np.ndarray:
    parts = np.frombuffer(packed.as_buffer(), np.uint8).reshape(-1, 6)
    return np.pad(parts, ((0, 0), (0, 2))).view("<u8").ravel()


def _marked_sets(size: int, marks):
    """The sets whose key is marked; a few others pass, since the marks have a fixed size."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.unpackbits(np.frombuffer(marks.value, np.uint8))
        for batch in batches:
            found = {}
            for s in shingle_sets(batch.column(0), size):
                key = _key(s)
                if len(s) and wanted[(key % (1 << 64)) >> (64 - _MARK_BITS)]:
                    found[key] = (len(s), parity(s), pack(s))
            n, odd, sets = zip(*found.values()) if found else ((), (), ())
            columns = [pa.array(found.keys(), pa.int64()), pa.array(n, pa.int64()), pa.array(odd, pa.list_(pa.int64())), pa.array(sets, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "n", "odd", "shingles"])

    return run


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        common, union = [], []
        for a, b in zip(batch.column(2), batch.column(3)):
            both = np.concatenate([unpack(a), unpack(b)])
            both.sort()
            common.append(int(np.count_nonzero(both[1:] == both[:-1])))
            union.append(len(both) - common[-1])
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(common, pa.int64()), pa.array(union, pa.int64())], names=["a", "b", "common", "whole"])


def _parity_fits(a: str, b: str, n_a: str, n_b: str, percent: int) -> Column:
    """Whether the parity bits of two sets leave a similarity of ``percent`` % possible."""
    differing = F.aggregate(F.zip_with(a, b, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda x, y: x + y)
    return differing * F.lit(100 + percent) <= (F.col(n_a) + F.col(n_b)) * F.lit(100 - percent)


def _close(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose sizes and parity bits leave a similarity of ``percent`` % possible."""
    left, right = (sets.select(F.col("id").alias(c), F.col("n").alias(f"n_{c}"), F.col("odd").alias(f"odd_{c}")) for c in "ab")
    return pairs.join(left, "a").join(right, "b").where(_parity_fits("odd_a", "odd_b", "n_a", "n_b", percent)).select("a", "b")


def _measure(pairs: DataFrame, texts: DataFrame, size: int, percent: int = 0) -> tuple[DataFrame, DataFrame]:
    """The sizes of intersection and union of each pair (a, b) of set keys, and the sets; pairs surely below ``percent`` % may be missing."""
    pairs = stored(pairs, "near-pairs")
    keys = pairs.select("a").unionAll(pairs.select("b"))
    marks = keys.mapInArrow(_mark, "piece int, bits binary").groupBy("piece").applyInArrow(_merge_marks, "piece int, bits binary")
    with sparing(pairs.sparkSession):
        bits = b"".join(bytes(r.bits) for r in sorted(marks.collect()))
    marked = pairs.sparkSession.sparkContext.broadcast(bits or bytes(1 << _MARK_BITS - 3))
    sets = stored(texts.mapInArrow(_marked_sets(size, marked), "id bigint, n bigint, odd array<bigint>, shingles binary").dropDuplicates(["id"]), "near-candidates")
    if percent:
        pairs = stored(_close(pairs, sets, percent), "near-close")
    left, right = (sets.select(F.col("id").alias(c), F.col("shingles").alias(f"set_{c}")) for c in "ab")
    found = pairs.join(left, "a").join(right, "b").select("a", "b", "set_a", "set_b").mapInArrow(_compare, "a bigint, b bigint, common bigint, whole bigint")
    return found, sets


def _around_centres(entries: DataFrame, texts: DataFrame, size: int, percent: int, similar: Column) -> tuple[DataFrame, ...]:
    """Compare each entry's sets with its centre.

    Returns the sets of each entry with their distance to the centre and their component, the
    components found so, the pairs compared, and the parity bits of the sets.
    """
    shared = entries.repartition("entry").sortWithinPartitions("entry", "key").mapInArrow(_with_centres, "entry bigint, id bigint, n int, centre bigint, centre_n int")
    shared = stored(shared, "near-shared")
    fits = F.lit(100) * F.least("n", "centre_n") >= F.lit(percent) * F.greatest("n", "centre_n")
    near = shared.where(fits).select(F.col("centre").alias("a"), F.col("id").alias("b")).distinct()
    first, sets = _measure(near, texts, size)
    first = stored(first, "near-compared")
    joined = smallest_reachable(first.where(similar).select(F.col("a").alias("u"), F.col("b").alias("v")))

    distances = first.select(F.col("a").alias("centre"), F.col("b").alias("id"), (1 - F.col("common") / F.col("whole")).alias("distance"))
    far = shared.join(distances, ["centre", "id"], "left")
    for c in ("centre", "id"):
        far = far.join(joined.select(F.col("u").alias(c), F.col("v").alias(f"{c}_group")), c, "left").withColumn(f"{c}_group", F.coalesce(f"{c}_group", c))
    previous = Window.partitionBy("centre", "id").orderBy("entry")
    earlier = F.array(*(F.lag("entry", k).over(previous) for k in (1, 2, 3)))
    far = far.select("entry", "id", "n", "distance", F.col("id_group").alias("group"), (F.col("id_group") != F.col("centre_group")).alias("apart"), earlier.alias("earlier"))
    return far, joined, first.select("a", "b"), sets.select("id", "odd")


def near_duplicate_groups(docs: DataFrame, percent: int = 80, size: int = 5, frequent: int = 28, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id.

    Two documents link when their sets of ``size``-word n-grams (A-Z lower-cased) have a Jaccard
    similarity of at least ``percent`` %; component_id is the smallest id reachable by links. Texts
    shorter than an n-gram count as one. Null, empty and blank texts have no n-grams and link with
    nothing. A null id stays null, links with nothing and is its own component. Repeated rows share
    their id and result. Other columns are ignored.
    """
    rows = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
    described = stored(rows.mapInArrow(_describe(size), "doc_id bigint, n_shingles bigint, key bigint"), "near-sets")
    alike = stored(described.where("n_shingles > 0 and doc_id is not null").groupBy("key").agg(F.min("doc_id").alias("class_id")), "near-classes")

    send = docs.sparkSession.sparkContext.broadcast
    texts = rows.select("text")
    entries = texts.mapInArrow(_index(size, percent, frequent, send(frequency_classes(rows, size))), "entry bigint, key bigint, n int")
    similar = F.lit(100) * F.col("common") >= F.lit(percent) * F.col("whole")
    far, joined, first, odd = settled(lambda: _around_centres(entries, texts, size, percent, similar), "near-centres")
    far = far.join(far.where("apart").select("entry").distinct(), "entry", "left_semi").join(odd, "id", "left")

    x, y = far.where("apart").alias("x"), far.alias("y")
    possible = (
        (F.col("x.entry") == F.col("y.entry")) & (F.col("x.group") != F.col("y.group")) & (~F.col("y.apart") | (F.col("x.id") < F.col("y.id")))
        & (100 * F.least("x.n", "y.n") >= percent * F.greatest("x.n", "y.n"))
        & F.coalesce(F.abs(F.col("x.distance") - F.col("y.distance")) <= 1 - percent / 100 + 1e-9, F.lit(True))
        & ~F.coalesce(F.arrays_overlap("x.earlier", "y.earlier"), F.lit(False))  # an earlier entry of the same centre has the pair
        & F.coalesce(_parity_fits("x.odd", "y.odd", "x.n", "y.n", percent), F.lit(True))
    )
    more = x.join(y, possible).select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct()
    more = more.join(first, ["a", "b"], "left_anti")
    links = settled(lambda: _measure(more, texts, size, percent)[0].where(similar).select(F.col("a").alias("u"), F.col("b").alias("v")), "near-links")

    reached = smallest_reachable(joined.unionAll(links))
    placed = stored(alike.join(reached.withColumnRenamed("u", "key"), "key", "left").select("key", "class_id", F.coalesce("v", "key").alias("group")), "near-placed")
    named = placed.join(placed.groupBy("group").agg(F.min("class_id").alias("component_id")), "group").select("key", "component_id")
    joined = described.join(named, "key", "left")
    own = F.col("n_shingles").eqNullSafe(0) | F.col("doc_id").isNull()
    return joined.select("doc_id", "n_shingles", F.when(own, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", **options) -> DataFrame:
    """One document of each group stays, the one with the smallest id, with its own columns.

    Documents with a null id and those without words stay, and so do all rows that share the id
    that stays. An empty table stays empty.
    """
    key = F.xxhash64(F.col(doc_id).cast("bigint")).alias("__key")
    groups = lambda: near_duplicate_groups(docs, doc_id=doc_id, **options).where("doc_id != component_id").select(F.xxhash64("doc_id").alias("__key"), F.col("doc_id").alias("__gone")).distinct()
    gone = settled(groups, "near-gone")
    doubtful, others = split_marked(docs.select("*", key), "__key", gone)
    kept = doubtful.join(gone.drop("__key"), F.col(doc_id).cast("bigint") == F.col("__gone"), "left_anti")
    return kept.unionAll(others).drop("__key")


def group_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of ``documents`` linked by three-word n-grams at a similarity of 0.9."""
    return near_duplicate_groups(read_table(spark, folder, "documents"), percent=90, size=3)
