"""Logistic regression for every group of a table, all fitted in the same jobs.

One model per file, branch or run would cost one series of Spark jobs each. Here
Spark brings the rows of each small group together, and one job fits all of them
where they lie. Groups too large for a task share their jobs as well: a step of
the optimiser is a single job, in which every task adds up its rows' share of the
loss and gradient of each group, Spark sums the shares, and the driver moves the
coefficients. The number of jobs doesn't depend on the number of groups, and what
reaches the driver depends on the large groups alone.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Generator, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from classifykit.functions.columns import quote
from classifykit.session import materialize

MAX_PARAMETERS = 5_000_000
TASK_NUMBERS = 4_000_000
_HISTORY = 10
_BLOCK = 200_000
_BLOCK_TYPES = {"g": np.int32, "y": np.int32, "row": np.int32, "f": np.int32, "v": np.float64}
_BLOCK_SCHEMA = ", ".join(f"{name} binary" for name in _BLOCK_TYPES)


@dataclass
class _Layout:
    """Where each group's coefficients lie in one long vector: ``classes`` rows of ``width`` features and an intercept."""

    classes: np.ndarray
    width: np.ndarray

    def __post_init__(self) -> None:
        sizes = self.classes * (self.width + 1)
        self.start = np.cumsum(sizes) - sizes
        self.total = int(sizes.sum())

    def part(self, vector: np.ndarray, g: int) -> np.ndarray:
        """Group ``g``'s coefficients, one row for each class."""
        return vector[self.start[g] : self.start[g] + self.classes[g] * (self.width[g] + 1)].reshape(self.classes[g], -1)


def _numbers(batch: pa.RecordBatch | pa.Table) -> tuple[np.ndarray, ...]:
    """Class of each row, then row, feature and value of each stored value."""
    features, values = (pa.concat_arrays(c.chunks) if isinstance(c, pa.ChunkedArray) else c for c in (batch["i"], batch["v"]))
    row = np.repeat(np.arange(len(features)), features.value_lengths().to_numpy())
    return batch["y"].to_numpy(), row, features.flatten().to_numpy(), values.flatten().to_numpy()


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows as blocks of plain numbers, which every later pass reads without converting them again."""
    for batch in batches:
        stored = max(1, len(batch["i"].flatten()))
        step = max(1, len(batch) * _BLOCK // stored)
        for start in range(0, len(batch), step):
            part = batch.slice(start, step)
            arrays = (part["g"].to_numpy(), *_numbers(part))
            yield pa.RecordBatch.from_pydict({name: pa.array([a.astype(kind).tobytes()], pa.binary()) for a, (name, kind) in zip(arrays, _BLOCK_TYPES.items())})


def _batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """(group, class, row of each stored value, its feature, the value) of each block."""
    for batch in batches:
        for k in range(len(batch)):
            yield tuple(np.frombuffer(batch[name][k].as_buffer(), kind) for name, kind in _BLOCK_TYPES.items())


def _summed(found: np.ndarray) -> pa.RecordBatch:
    at = np.flatnonzero(found)
    return pa.RecordBatch.from_arrays([pa.array(at), pa.array(found[at])], names=["at", "v"])


def _add_up(layout, work):
    """Run ``work`` on each batch's rows and return the sums of a whole task, zeros left out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for rows in _batches(batches):
            part = work(layout.value, *rows)
            total = part if total is None else total + part
        if total is not None:
            yield _summed(total)

    return run


def _moments(layout: _Layout, group, label, row, feature, value) -> np.ndarray:
    """Rows of each group, then sums and sums of squares of each of its features."""
    places = layout.total
    at = layout.start[group][row] + feature
    return np.concatenate([np.bincount(group, minlength=len(layout.start)).astype(float), np.bincount(at, value, places), np.bincount(at, value * value, places)])


def _losses(coefficients: np.ndarray):
    """Loss of each group and its gradient at these coefficients."""

    def work(layout: _Layout, group, label, row, feature, value) -> np.ndarray:
        n = len(group)
        start, width, classes = layout.start[group], layout.width[group] + 1, layout.classes[group]
        margins = np.full((n, int(classes.max())), -np.inf)
        places = []
        for k in range(margins.shape[1]):
            has = k < classes
            has = slice(None) if has.all() else has
            stored = has if isinstance(has, slice) else has[row]
            at = (start + k * width)[row[stored]] + feature[stored]
            places.append((has, stored, at))
            margins[has, k] = coefficients[(start + (k + 1) * width - 1)[has]] + np.bincount(row[stored], value[stored] * coefficients[at], n)[has]
        top = margins.max(axis=1, keepdims=True)
        weights = np.exp(margins - top)
        total = weights.sum(axis=1, keepdims=True)
        loss = (np.log(total) + top)[:, 0] - margins[np.arange(n), label]
        pull = weights / total
        pull[np.arange(n), label] -= 1
        gradient = np.zeros(layout.total)
        for k, (has, stored, at) in enumerate(places):
            gradient += np.bincount(at, value[stored] * pull[row[stored], k], layout.total)
            gradient += np.bincount((start + (k + 1) * width - 1)[has], pull[has, k], layout.total)
        return np.concatenate([np.bincount(group, loss, len(layout.start)), gradient])

    return work


def _minimise(size: int, max_iter: int, tol: float) -> Generator[np.ndarray, tuple[float, np.ndarray], tuple[np.ndarray, int, bool]]:
    """Limited-memory BFGS as a generator: it yields points and is sent their loss and gradient."""
    x = np.zeros(size)
    loss, gradient = yield x
    history: deque[tuple[np.ndarray, np.ndarray, float]] = deque(maxlen=_HISTORY)
    for done in range(max_iter):
        if np.abs(gradient).max(initial=0) <= tol * max(1.0, abs(loss)):
            return x, done, True
        step, kept = gradient.copy(), []
        for s, y, r in reversed(history):
            kept.append(r * (s @ step))
            step -= kept[-1] * y
        if history:
            s, y, r = history[-1]
            step /= r * (y @ y)
        for (s, y, r), a in zip(history, reversed(kept)):
            step += s * (a - r * (y @ step))
        slope = gradient @ step
        length = 1.0 if history else min(1.0, 1 / np.linalg.norm(gradient))
        while True:
            found = yield x - length * step
            if found[0] <= loss - 1e-4 * length * slope:
                break
            length /= 2
            if length < 1e-12:
                return x, done, False
        move, turn = -length * step, found[1] - gradient
        if move @ turn > 1e-12 * (turn @ turn):
            history.append((move, turn, 1 / (move @ turn)))
        gain = (loss - found[0]) / max(abs(loss), abs(found[0]), 1e-6)
        x, (loss, gradient) = x + move, found
        if gain < tol:
            return x, done + 1, True
    return x, max_iter, False


def fit_logistic_groups(df: DataFrame, group: str, label: str, indices: str = "indices", values: str = "values", max_iter: int = 100, tol: float = 1e-6, max_parameters: int = MAX_PARAMETERS, task_numbers: int = TASK_NUMBERS) -> DataFrame:
    """One unpenalised multinomial model for each group: group, labels, coefficients, iterations, converged.

    Rows hold sparse features as 0-based ``indices`` and ``values``. ``labels``
    are the group's own label values in ascending order; ``coefficients`` has an
    array for each of them, with one number a feature and the intercept last. A
    group with one label always predicts it. A group is fitted in one task if its
    labels times its stored values and features are at most ``task_numbers``. Only
    coefficients of larger groups reach the driver, ``max_parameters`` at a time:
    beyond that, groups are fitted in turns, and a single group with more is an
    error. Rows without a label are left out.
    """
    spark = df.sparkSession
    rows = df.select(F.col(quote(group)).alias("group"), F.col(quote(label)).alias("label"), F.col(quote(indices)).cast("array<int>").alias("i"), F.col(quote(values)).cast("array<double>").alias("v")).filter("label is not null")
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    width = F.coalesce(F.max(F.array_max("i")) + 1, F.lit(0))
    sizes = rows.groupBy("group").agg(F.array_sort(F.collect_set("label")).alias("labels"), width.alias("width"), F.sum(F.size("i") + 1).alias("stored"))
    sizes = materialize(sizes.withColumn("parameters", F.size("labels") * (F.col("width") + 1).cast("bigint")))
    for g in sizes.filter(F.col("parameters") > max_parameters).take(1):
        raise ValueError(f"group {g['group']!r} needs {g['parameters']} coefficients; at most {max_parameters} are fitted at once")
    fits = F.size("labels") * F.col("stored") + F.col("parameters") <= task_numbers
    schema = f"group {rows.schema['group'].dataType.simpleString()}, labels array<{rows.schema['label'].dataType.simpleString()}>"
    batches, room = [], 0
    for g in sizes.filter(~fits).orderBy("group").collect():
        if not batches or g["parameters"] > room:
            batches.append([])
            room = max_parameters
        batches[-1].append(g)
        room -= g["parameters"]
    fitted = [row for batch in batches for row in _fit_batch(rows, batch, schema, max_iter, tol)]
    large = spark.createDataFrame(fitted, f"{schema}, {_FITTED}")
    models = materialize(_fit_in_tasks(rows, sizes.filter(fits), max_iter, tol).unionByName(large))
    rows.unpersist()
    return models


_FITTED = "coefficients array<array<double>>, iterations int, converged boolean"


def _class_id() -> Column:
    return (F.array_position("labels", F.col("label")) - 1).cast("int").alias("y")


def _fit_in_tasks(rows: DataFrame, sizes: DataFrame, max_iter: int, tol: float) -> DataFrame:
    """The models of groups that each fit into a task."""

    def fit(table: pa.Table) -> pa.Table:
        numbers = _numbers(table)
        layout = _Layout(np.array([table["k"][0].as_py()]), np.array([table["width"][0].as_py()]))
        group = np.zeros(len(table), int)
        ((_, coefficients, iterations, converged),) = _optimise(layout, lambda work, _: work(layout, group, *numbers), max_iter, tol)
        found = {"coefficients": [coefficients], "iterations": [iterations], "converged": [converged]}
        types = (pa.list_(pa.list_(pa.float64())), pa.int32(), pa.bool_())
        return pa.table({"group": table["group"].slice(0, 1)} | {name: pa.array(v, t) for (name, v), t in zip(found.items(), types)})

    # a group is little data but much work, so Spark must not join small partitions into one task
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    named = sizes.select(F.col("group").alias("named"), "labels", "width")
    data = rows.join(named, rows["group"].eqNullSafe(F.col("named"))).select("group", F.size("labels").alias("k"), "width", _class_id(), "i", "v")
    kind = rows.schema["group"].dataType.simpleString()
    found = data.repartition(parts, "group").groupBy("group").applyInArrow(fit, f"group {kind}, {_FITTED}")
    return found.join(named, found["group"].eqNullSafe(F.col("named"))).select("group", "labels", "coefficients", "iterations", "converged")


def _fit_batch(rows: DataFrame, groups: list[Row], schema: str, max_iter: int, tol: float) -> list[tuple]:
    """The result rows of some large groups."""
    spark = rows.sparkSession
    layout = _Layout(np.array([len(g["labels"]) for g in groups]), np.array([g["width"] for g in groups]))
    numbers = F.broadcast(spark.createDataFrame([(g["group"], g["labels"], k) for k, g in enumerate(groups)], f"{schema}, g int"))
    data = rows.join(numbers, rows["group"].eqNullSafe(numbers["group"])).select("g", _class_id(), "i", "v")
    # rows of one group often lie in one partition, which every step would wait for
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    data = data.repartition(parts).mapInArrow(_blocks, _BLOCK_SCHEMA).persist(StorageLevel.MEMORY_AND_DISK)
    shared = spark.sparkContext.broadcast(layout)

    def total(work, size: int) -> np.ndarray:
        sums = data.mapInArrow(_add_up(shared, work), "at bigint, v double").groupBy("at").agg(F.sum("v").alias("v")).toArrow()
        out = np.zeros(size)
        out[sums.column("at").to_numpy()] = sums.column("v").to_numpy()
        return out

    fitted = {g: (groups[g]["group"], groups[g]["labels"], *found) for g, *found in _optimise(layout, total, max_iter, tol)}
    data.unpersist()
    return [fitted[g] for g in range(len(groups))]


def _optimise(layout: _Layout, total: Callable, max_iter: int, tol: float) -> Iterator[tuple]:
    """(group, coefficients, iterations, converged) of all groups of a layout.

    ``total`` sums up a function of the rows over all of them, wherever they are.
    """
    groups = len(layout.start)
    count, sums, squares = np.split(total(_moments, groups + 2 * layout.total), [groups, groups + layout.total])
    mean, scale = [], []
    for g in range(groups):
        mean.append(layout.part(sums, g)[0][:-1] / count[g])
        spread = np.sqrt(np.maximum(layout.part(squares, g)[0][:-1] / count[g] - mean[g] ** 2, 0))
        scale.append(np.where(spread > 1e-9 * np.abs(mean[g]), 1 / np.where(spread > 0, spread, 1), 0))

    def plain(x: np.ndarray, g: int) -> np.ndarray:
        """Coefficients of the features as they are, from those of centred features of equal spread."""
        c = x.reshape(layout.classes[g], -1)
        inner = c[:, :-1] * scale[g]
        return np.column_stack([inner, c[:, -1] - inner @ mean[g]])

    runs = [_minimise(int(layout.classes[g] * (layout.width[g] + 1)), max_iter, tol) for g in range(groups)]
    points = {g: next(run) for g, run in enumerate(runs)}
    theta = np.zeros(layout.total)
    while points:
        for g, x in points.items():
            layout.part(theta, g)[:] = plain(x, g)
        losses, gradient = np.split(total(_losses(theta), groups + layout.total), [groups])
        for g in list(points):
            raw = layout.part(gradient, g) / count[g]
            slope = np.column_stack([(raw[:, :-1] - raw[:, -1:] * mean[g]) * scale[g], raw[:, -1]]).ravel()
            try:
                points[g] = runs[g].send((losses[g] / count[g], slope))
            except StopIteration as end:
                x, iterations, converged = end.value
                yield g, plain(x, g).tolist(), iterations, converged
                del points[g]


def _margin(coefficients: Column, indices: Column, values: Column) -> Column:
    inner = F.zip_with(indices, values, lambda i, v: F.when(i < F.size(coefficients) - 1, F.get(coefficients, i) * v).otherwise(0.0))
    return F.aggregate(inner, F.element_at(coefficients, -1), lambda a, b: a + b)


def score_logistic_groups(models: DataFrame, df: DataFrame, group: str, indices: str = "indices", values: str = "values") -> DataFrame:
    """The rows of groups that have a model, with prediction (one of its labels) and probability (in the order of its labels)."""
    fitted = models.select(F.col("group").alias("__ck_group"), "labels", "coefficients")
    joined = df.join(fitted, F.col(quote(group)).eqNullSafe(F.col("__ck_group")))
    margins = F.transform("coefficients", lambda c: _margin(c, F.col(quote(indices)), F.col(quote(values)).cast("array<double>")))
    weights = F.transform("__ck_m", lambda m: F.exp(m - F.array_max("__ck_m")))
    scored = joined.withColumn("__ck_m", margins).withColumn("__ck_w", weights)
    total = F.aggregate("__ck_w", F.lit(0.0), lambda a, b: a + b)
    best = F.get("labels", (F.array_position("__ck_m", F.array_max("__ck_m")) - 1).cast("int"))
    return scored.select(*[F.col(quote(c)) for c in df.columns], best.alias("prediction"), F.transform("__ck_w", lambda w: w / total).alias("probability"))
