"""Connected components of an edge table that is too large for one machine."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classifykit.llm.storage import stored

_EDGES = 1 << 20


def stars(edges: np.ndarray) -> np.ndarray:
    """The same components with one edge for each node but the smallest, to that smallest one; ``edges`` has two rows."""
    nodes, ends = np.unique(edges, return_inverse=True)
    (u, v), root = ends.reshape(2, -1), np.arange(len(nodes))
    while True:
        before, least = root.copy(), np.minimum(root[u], root[v])
        np.minimum.at(root, before[u], least)
        np.minimum.at(root, before[v], least)
        root = root[root]
        if (root == before).all():
            hung = root < np.arange(len(nodes))
            return np.stack([nodes[hung], nodes[root[hung]]])


def _thin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace a task's edges by fewer ones than it has nodes, about a million edges at a time."""
    held, size = [], 0
    for batch in batches:
        held.append(np.stack([batch.column(0).to_numpy(), batch.column(1).to_numpy()]))
        size += len(batch)
        if size > _EDGES:
            held = [stars(np.concatenate(held, 1))]
            size = held[0].shape[1]
            if size > _EDGES // 2:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in held[0]], names=["u", "v"])
                held, size = [], 0
    if size:
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in stars(np.concatenate(held, 1))], names=["u", "v"])


def _to_smallest(edges: DataFrame, larger: bool) -> DataFrame:
    """Hang neighbours on the smallest one: for every node its larger neighbours, or its smaller ones and itself."""
    both = edges.select("u", "v").unionAll(edges.select(F.col("v").alias("u"), F.col("u").alias("v"))) if larger else edges
    least = both.groupBy("u").agg(F.min("v").alias("least")).withColumn("least", F.least("u", "least"))
    if larger:
        moved = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("least").alias("v"))
    else:
        moved = both.join(least, "u").select(F.col("v").alias("u"), F.col("least").alias("v")).unionAll(least.select("u", F.col("least").alias("v")))
    return moved.where("u != v").distinct()


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """(u, v) for every node ``u`` of ``edges`` (u, v) but the smallest of each component, with ``v`` that smallest one.

    Every task first thins out its own edges, so a dense group costs no more than its
    nodes. Then large-star and small-star steps alternate, which need few rounds even for
    long chains and spread a node with many neighbours by pre-aggregated minima.
    """
    edges = stored(edges.select("u", "v").where("u != v").mapInArrow(_thin, "u bigint, v bigint").distinct(), "links")
    state = None
    while True:
        edges = stored(_to_smallest(_to_smallest(edges, True), False), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            return edges
        state = now
