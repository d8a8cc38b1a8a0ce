"""Labelled samples and small numpy helpers shared by the trained operators."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """crc32 of the id's decimal text modulo ``folds``; a null id falls in fold 0."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds, F.lit(0))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, folds: int, per_class: int, max_chars: int, doc_id: str = "doc_id", text: str = "text") -> pd.DataFrame:
    """At most ``per_class`` texts of each class outside fold 0, in a fixed pseudo-random order.

    Texts over ``max_chars`` are left out of the sample, not cut, so the sample
    is bounded in bytes too. Only whole 0/1 labels count. Columns: text, label.
    """
    marked = labels.where(F.col(label).isin(0, 1)).select(F.col(doc_id).cast("bigint").alias("__id"), F.col(label).cast("int").alias("__label"))
    marked = marked.where(F.col("__id").isNotNull() & (fold(F.col("__id"), folds) != 0))
    order = F.xxhash64("__id")
    chosen = None
    for value in (0, 1):
        part = marked.where(F.col("__label") == value).orderBy(order, "__id").limit(per_class)
        chosen = part if chosen is None else chosen.unionAll(part)
    rows = docs.select(F.col(doc_id).cast("bigint").alias("__id"), F.col(text).alias("__text")).where(F.length("__text") <= max_chars)
    found = rows.join(F.broadcast(chosen), "__id").select("__id", F.col("__text").alias("text"), F.col("__label").alias("label")).toPandas()
    return found.sort_values(["__id", "text"], ignore_index=True)[["text", "label"]]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))


def calibrate(scores: np.ndarray, labels: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """(slope, offset) of the logistic curve that turns scores into probabilities.

    Newton's method on smoothed labels (Platt's targets), so that separable
    scores don't drive the slope to infinity.
    """
    ones, n = labels.sum(), len(labels)
    wanted = np.where(labels == 1, (ones + 1) / (ones + 2), 1 / (n - ones + 2))
    x = np.stack([scores, np.ones(n)], 1)
    at = np.zeros(2)
    for _ in range(steps):
        p = sigmoid(x @ at)
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-6 * np.eye(2)
        step = np.linalg.solve(hessian, x.T @ (p - wanted))
        at -= np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return float(at[0]), float(at[1])
