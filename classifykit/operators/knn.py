"""Exact k-nearest-neighbour search and voting as Spark joins.

Points have numeric coordinates (``x``, array<double>, unscaled) and
optionally categorical codes (``cats``, array<int>). A categorical feature
stands for a one-hot block, so two codes contribute 0 to the squared
distance when equal, 2 when both are known categories and differ, and 1
when the query's code is unseen (-1, an all-zero block).

The search never pairs every query with every training row:

1. Identical training points are collapsed, keeping the k smallest
   (id, label) rows of each, so heavily repeated points cost no more than k
   rows.
2. The points form a partition tree. A node with more than ``capacity`` rows is
   cut at quantiles of its widest feature, so crowded regions are split further
   and on other features. Every node knows the bounds of its points.
3. Each query first meets the rows of the nearest leaf with at least k rows; its
   k-th distance there is an upper bound ``r`` of the one it looks for.
4. Then it visits every other leaf whose bounds come within ``r``. The k smallest
   rows by (distance, id, label) of all visits are its neighbours.

Spark brings queries and rows together by leaf; a task measures one leaf at a
time, in blocks. Only the leaves' bounds, one for some thousand rows, reach the
driver.

The result is the same as a brute-force scan, ties included.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from classifykit.session import materialize

QID = "qid"
TID = "tid"
LABEL = "label"
X = "x"
CATS = "cats"

NODE = "node"
PLACE = "place"
POINT = "point"
PART = "part"

DEFAULT_CAPACITY = 4096
FAN_OUT = 8
# pairs of a query and a row that a task measures at once
BLOCK = 2_000_000
# queries that meet a leaf's rows in one group; more are dealt out to several
CROWD = 50_000


@dataclass
class KnnIndex:
    """Training points prepared for search.

    ``rows``: tid, label, x, cats, node (the leaf), place (in the leaf, by tid
    and label); ``inner``: node, children
    (id, rows, lo, hi) of every node that was split. No leaf has more rows than
    ``capacity``.
    """

    rows: DataFrame
    inner: DataFrame
    depth: int
    dims: int
    cats: int
    size: int
    capacity: int


def _coordinates(dims: int, cats: int) -> Column:
    """A point's features as one array, categories after the numbers."""
    x = F.slice(X, 1, dims).cast("array<double>")
    return F.concat(x, F.slice(CATS, 1, cats).cast("array<double>")) if cats else x


def _complete(dims: int, cats: int) -> Column:
    """Whether a point has all its features; others are at no distance from anything."""
    return F.coalesce(F.forall(_coordinates(dims, cats), lambda v: v.isNotNull()), F.lit(False))


def build_index(train: DataFrame, k: int, dims: int, cats: int = 0, capacity: int = DEFAULT_CAPACITY) -> KnnIndex:
    """Prepare training points (tid, label, x, cats) for exact search."""
    if k < 1:
        raise ValueError("k must be at least 1")
    # A node is cut into at most 2 * FAN_OUT - 1 children, one of which must have k rows.
    capacity = max(capacity, 2 * FAN_OUT * k)
    pts = train.select(TID, LABEL, X, (F.col(CATS) if cats else F.array().cast("array<int>")).alias(CATS))
    pts = pts.filter(_complete(dims, cats))
    # collapse identical points: only the k smallest (id, label) of each can be neighbours
    w_dup = Window.partitionBy(X, CATS).orderBy(TID, LABEL)
    pts = pts.withColumn("__r", F.row_number().over(w_dup)).filter(F.col("__r") <= k).drop("__r")
    held = materialize(pts.withColumn(NODE, F.lit(0).cast("bigint")))
    n = held.count()
    if n < k:
        raise ValueError(f"k = {k} exceeds the {n} training rows")

    leaves, inner, depth = [], [], 0
    width = dims + cats
    while True:
        at = [_coordinates(dims, cats).getItem(i) for i in range(width)]
        bounds = [F.array(*[f(c) for c in at]).cast("array<double>").alias(name) for f, name in ((F.min, "lo"), (F.max, "hi"))]
        nodes = materialize(held.groupBy(NODE).agg(F.count("*").alias("n"), *bounds))
        if depth:
            parent = F.floor((F.col(NODE) - 1) / (2 * FAN_OUT)).cast("bigint")
            inner.append(nodes.groupBy(parent.alias(NODE)).agg(F.collect_list(F.struct(F.col(NODE).alias("id"), "n", "lo", "hi")).alias("children")))
        # differing categories are sqrt(2) apart, however far their codes are
        spread = [F.get("hi", i) - F.get("lo", i) if i < dims else F.when(F.get("hi", i) > F.get("lo", i), 2**0.5).otherwise(0.0) for i in range(width)]
        widest = F.array_max(F.array(*[F.struct(s.alias("s"), F.lit(i).alias("i")) for i, s in enumerate(spread)]))["i"] if width else F.lit(0)
        large = nodes.filter(F.col("n") > capacity).select(NODE, widest.alias("axis"))
        if not depth and nodes.filter(F.col("n") > capacity).isEmpty():
            leaves.append(held)
            break
        leaves.append(held.join(F.broadcast(nodes.filter(F.col("n") <= capacity).select(NODE)), NODE))
        split = held.join(F.broadcast(large), NODE).withColumn("__v", F.get(_coordinates(dims, cats), F.col("axis")))
        cuts = split.groupBy(NODE).agg(F.array_distinct(F.percentile_approx("__v", [i / FAN_OUT for i in range(1, FAN_OUT)], 1000)).alias("cuts"))
        # a cut's own value is a side of its own, so that every cut makes progress
        side = F.size(F.filter("cuts", lambda c: c < F.col("__v"))) + F.size(F.filter("cuts", lambda c: c <= F.col("__v")))
        held = materialize(split.join(F.broadcast(cuts), NODE).withColumn(NODE, F.col(NODE) * (2 * FAN_OUT) + side + 1).select(*held.columns))
        if held.isEmpty():
            break
        depth += 1
    place = F.row_number().over(Window.partitionBy(NODE).orderBy(TID, LABEL))
    rows = materialize(reduce(DataFrame.unionByName, leaves).withColumn(PLACE, place))
    empty = "node bigint, children array<struct<id: bigint, n: bigint, lo: array<double>, hi: array<double>>>"
    tree = materialize(reduce(DataFrame.unionByName, inner)) if inner else train.sparkSession.createDataFrame([], empty)
    return KnnIndex(rows, tree, depth, dims, cats, n, capacity)


class Bounds:
    """The partition tree as arrays: one entry a node below the root, siblings side by side."""

    def __init__(self, index: KnnIndex):
        inner = sorted(index.inner.collect(), key=lambda r: r[NODE])
        children = [c for r in inner for c in r["children"]]
        ends = np.cumsum([0] + [len(r["children"]) for r in inner])
        spans = {r[NODE]: (ends[i], ends[i + 1]) for i, r in enumerate(inner)}
        width = index.dims + index.cats
        self.dims = index.dims
        self.root = spans.get(0, (0, 0))
        self.ids = np.array([c["id"] for c in children], np.int64)
        self.rows = np.array([c["n"] for c in children], np.int64)
        self.low, self.high = (np.array([c[side] for c in children], float).reshape(-1, width).T.copy() for side in ("lo", "hi"))
        self.below = np.array([spans.get(c["id"], (0, 0)) for c in children], np.int64).reshape(-1, 2)

    def _open(self, queries: np.ndarray, spans: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each query with every node of its span."""
        sizes = spans[:, 1] - spans[:, 0]
        first = np.repeat(spans[:, 0] - np.cumsum(sizes) + sizes, sizes)
        return np.repeat(queries, sizes), first + np.arange(sizes.sum())

    def _gap(self, points: np.ndarray, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Squared distance from queries to the bounds of nodes."""
        total = np.zeros(len(nodes))
        for i, (low, high) in enumerate(zip(self.low, self.high)):
            q, low, high = points[queries, i], low[nodes], high[nodes]
            if i < self.dims:
                gap = np.maximum(np.maximum(low - q, q - high), 0.0)
                total += gap * gap
            else:
                total += np.where((q < low) | (q > high), np.where(q < 0, 1.0, 2.0), 0.0)
        return total

    def nearest(self, points: np.ndarray, k: int) -> np.ndarray:
        """For each point the id of a near leaf with at least k rows."""
        leaf = np.zeros(len(points), np.int64)
        queries, spans = np.arange(len(points)), np.tile(self.root, (len(points), 1))
        while len(queries) and spans[0, 1]:
            pair, node = self._open(queries, spans)
            gap = np.where(self.rows[node] >= k, self._gap(points, pair, node), np.inf)
            starts = np.flatnonzero(np.diff(pair, prepend=-1))
            least = np.repeat(np.fmin.reduceat(gap, starts), np.diff(starts, append=len(pair)))
            hits = np.flatnonzero(~(gap > least))
            best = hits[np.diff(pair[hits], prepend=-1) > 0]
            queries, node = pair[best], node[best]
            leaf[queries] = self.ids[node]
            inner = self.below[node, 1] > 0
            queries, spans = queries[inner], self.below[node[inner]]
        return leaf

    def within(self, points: np.ndarray, reach: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a point's number and the id of a leaf that comes within its reach."""
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
        limit = (reach * (1.0 + 1e-9) + 1e-12) ** 2
        queries, spans = np.arange(len(points)), np.tile(self.root, (len(points), 1))
        while len(queries) and spans[0, 1]:
            pair, node = self._open(queries, spans)
            close = ~(self._gap(points, pair, node) > limit[pair])
            pair, node = pair[close], node[close]
            inner = self.below[node, 1] > 0
            found.append((pair[~inner], self.ids[node[~inner]]))
            queries, spans = pair[inner], self.below[node[inner]]
        return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def _matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    points = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    if any(n != width for n in np.unique(points.value_lengths().to_numpy(zero_copy_only=False))):
        raise ValueError(f"a point does not have {width} features")
    return points.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _different(q: np.ndarray, t: np.ndarray) -> np.ndarray:
    """What two codes of one category add to the squared distance."""
    return np.where(q == t, 0.0, np.where(q < 0, 1.0, 2.0))


def closest(q: np.ndarray, t: np.ndarray, k: int, dims: int, reach: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Up to k nearest rows of ``t`` for each row of ``q``, none beyond ``reach``:
    numbers in ``q``, numbers in ``t`` and distances, ordered by query, distance
    and number in ``t``.

    A matrix product rules out most pairs. The others' squares are summed left to
    right in feature order, numbers first, so equal distances come out equal.
    """
    with np.errstate(all="ignore"):
        middle = t[:, :dims].mean(axis=0)
        a, b = q[:, :dims] - middle, t[:, :dims] - middle
        aa, bb = (a * a).sum(axis=1), (b * b).sum(axis=1)
        rough = a @ (-2.0 * b.T)
        rough += aa[:, None]
        rough += bb
        for j in range(dims, q.shape[1]):
            rough += _different(q[:, j, None], t[:, j])
        if reach is not None:
            limit = reach * reach * (1.0 + 1e-9)
        else:
            limit = np.partition(rough, k - 1, axis=1)[:, k - 1] if len(t) > k else np.full(len(q), np.inf)
        # far more than the product's rounding error; what isn't a number stays in
        qi, ti = np.nonzero(~(rough > (limit + 1e-12 * (aa + bb.max()) + 1e-300)[:, None]))
        total = np.zeros(len(qi))
        for i in range(q.shape[1]):
            x, y = q[qi, i], t[ti, i]
            if i < dims:
                total += (x - y) * (x - y)
            else:
                # a differing known category sets two one-hot positions apart, added one at a time
                total += x != y
                total += (x != y) & (x >= 0)
        distance = np.sqrt(total)
        if reach is not None:
            near = ~(distance > reach[qi])
            qi, ti, distance = qi[near], ti[near], distance[near]
    order = np.lexsort((ti, distance, qi))
    qi, ti, distance = qi[order], ti[order], distance[order]
    first = np.searchsorted(qi, np.arange(len(q)))
    best = np.arange(len(qi)) - first[qi] < k
    return qi[best], ti[best], distance[best]


def _enter(bounds: Bounds, k: int, width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Give each query the leaf that it meets first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf = bounds.nearest(_matrix(batch.column(POINT), width), k)
            yield pa.RecordBatch.from_arrays([batch.column(QID), batch.column(POINT), pa.array(leaf)], [QID, POINT, NODE])

    return run


def _measure(bounds: Bounds | None, k: int, dims: int, width: int, names: list[str]) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Measure the queries of one leaf against its rows. With ``bounds`` this is
    a query's first leaf, and the leaves it has to visit next are returned too."""

    def run(queries: pa.Table, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by(PLACE).combine_chunks()
        queries = queries.combine_chunks()
        t = _matrix(rows[POINT], width)
        step = max(1, BLOCK // max(1, len(rows)))
        out = []
        for start in range(0, len(queries) if len(rows) else 0, step):
            some = queries.slice(start, step)
            q = _matrix(some[POINT], width)
            reach = None if bounds else some["r"].to_numpy()
            qi, ti, distance = closest(q, t, k, dims, reach)
            found = {QID: some[QID].take(pa.array(qi)), TID: rows[TID].take(pa.array(ti)), LABEL: rows[LABEL].take(pa.array(ti)), "distance": pa.array(distance)}
            if bounds:
                last = np.searchsorted(qi, np.arange(len(q)), side="right") - 1
                r = np.where(np.bincount(qi, minlength=len(q)) == k, distance[last], np.inf)
                pair, leaf = bounds.within(q, r)
                other = leaf != some[NODE].to_numpy()[pair]
                pair, leaf = pair[other], leaf[other]
                visits = {QID: some[QID].take(pa.array(pair)), POINT: some[POINT].take(pa.array(pair)), NODE: pa.array(leaf), "r": pa.array(r[pair])}
                types = {n: c.type for n, c in (found | visits).items()}
                for part, n in ((found, len(qi)), (visits, len(pair))):
                    out.append(pa.table({c: part[c] if c in part else pa.nulls(n, types[c]) for c in names}))
            else:
                out.append(pa.table({c: found[c] for c in names}))
        return pa.concat_tables(out) if out else pa.table({c: [] for c in names})

    return run


def _meet(queries: DataFrame, index: KnnIndex, measure: Callable, schema: T.StructType) -> DataFrame:
    """Bring queries and rows of the same leaf together and measure them."""
    spark = queries.sparkSession
    crowds = queries.groupBy(NODE).agg(F.ceil(F.count("*") / CROWD).cast("int").alias("parts"))
    rows = index.rows.select(TID, LABEL, _coordinates(index.dims, index.cats).alias(POINT), NODE, PLACE)
    rows = rows.join(F.broadcast(crowds), NODE).withColumn(PART, F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts")
    queries = queries.join(F.broadcast(crowds), NODE).withColumn(PART, F.pmod(F.xxhash64(QID), "parts").cast("int")).drop("parts")
    # a fixed number, because little data can mean much work here
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), index.size // 200_000)
    left, right = (d.repartition(parts, NODE, PART).groupBy(NODE, PART) for d in (queries, rows))
    return left.cogroup(right).applyInArrow(measure, schema)


def neighbors(query: DataFrame, index: KnnIndex, k: int) -> DataFrame:
    """The k nearest training rows of every query row.

    ``query``: qid, x, cats. Output: qid, rank (1..k), tid, label, distance.
    Equal distances are ordered by tid, then label.
    """
    dims, width, bounds = index.dims, index.dims + index.cats, Bounds(index)
    q = query.filter(F.col(QID).isNotNull() & _complete(index.dims, index.cats)).select(QID, _coordinates(index.dims, index.cats).alias(POINT))
    parts = int(query.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    entered = T.StructType([*q.schema.fields, T.StructField(NODE, T.LongType())])
    # hashed on its own, so that few queries aren't left to the few tasks that made them
    q = materialize(q.repartition(parts, F.xxhash64(QID)).mapInArrow(_enter(bounds, k, width), entered))

    found = T.StructType([T.StructField(QID, q.schema[QID].dataType), *(T.StructField(c, index.rows.schema[c].dataType) for c in (TID, LABEL)), T.StructField("distance", T.DoubleType())])
    both = T.StructType([*found.fields, T.StructField(POINT, q.schema[POINT].dataType), T.StructField(NODE, T.LongType()), T.StructField("r", T.DoubleType())])
    first = materialize(_meet(q, index, _measure(bounds, k, dims, width, both.names), both))
    visits = first.filter(F.col(NODE).isNotNull()).select(QID, POINT, NODE, "r")
    pairs = first.filter(F.col(NODE).isNull()).select(*found.names)
    if index.depth:
        pairs = pairs.unionByName(_meet(visits, index, _measure(None, k, dims, width, found.names), found))
    w = Window.partitionBy(QID).orderBy("distance", TID, LABEL)
    return (
        pairs.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= k)
        .select(QID, "rank", TID, LABEL, "distance")
    )


def vote(nbrs: DataFrame, k: int, n_classes: int) -> DataFrame:
    """Majority vote of each query's neighbours over class ids 0..n-1.

    Output: qid, prediction (class id with most votes, ties to the smallest
    id), probability (votes / k per class id) and votes (array<int>).
    """
    counts = nbrs.groupBy(QID, F.col(LABEL).cast("int").alias("c")).agg(F.count(F.lit(1)).alias("v"))
    per_q = counts.groupBy(QID).agg(
        F.min_by("c", F.struct((-F.col("v")).alias("nv"), F.col("c").alias("cc"))).alias("prediction"),
        F.map_from_entries(F.collect_list(F.struct("c", "v"))).alias("m"),
    )
    votes = F.transform(F.sequence(F.lit(0), F.lit(n_classes - 1)), lambda i: F.coalesce(F.element_at(F.col("m"), i), F.lit(0)))
    return per_q.select(
        QID,
        F.col("prediction").cast("double").alias("prediction"),
        F.transform(votes, lambda v: v.cast("double") / F.lit(float(k))).alias("probability"),
        votes.cast("array<int>").alias("votes"),
    )
