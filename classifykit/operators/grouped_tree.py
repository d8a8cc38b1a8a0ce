"""A decision tree for every group of a table, all grown in the same jobs.

Trees grow level by level. One keyed aggregate counts the classes in every bin
of every feature, for all nodes of all groups at once; the best split of each
node follows from these counts. The number of jobs depends on the depth alone,
and no group has to fit into a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from classifykit.functions.columns import quote
from classifykit.session import materialize

_NODE = ["g", "node"]


def _thresholds(cells: DataFrame, max_bins: int) -> DataFrame:
    """Up to ``max_bins - 1`` values of each group's feature; zero is one, as most entries of sparse features are zeros."""
    steps = max_bins - 1
    cuts = F.percentile_approx("v", [k / steps for k in range(1, steps)], 10_000)
    return cells.groupBy("g", "f").agg(F.array_sort(F.array_distinct(F.concat(F.array(F.lit(0.0)), cuts))).alias("cuts"))


def _bin(cuts: Column, value: Column) -> Column:
    """How many of a feature's thresholds lie below a value."""
    return F.size(F.filter(cuts, lambda c: c < value))


def _best_splits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Gini gain and last bin of the left side of each feature's best split, from the class counts of its bins."""
    for batch in batches:
        gains, cuts = [], []
        for cells, total, zero in zip(batch["cells"], batch["total"], batch["zero"]):
            total = np.asarray(total, float)
            counts = np.zeros((max(max(c["b"] for c in cells), zero) + 1, len(total)))
            for c in cells:
                counts[c["b"], c["y"]] += c["n"]
            counts[zero] += total - counts.sum(axis=0)
            left = counts.cumsum(axis=0)[:-1]
            right = total - left
            n_left, n_right = left.sum(axis=1), right.sum(axis=1)
            usable = (n_left > 0) & (n_right > 0)
            inner = (left**2).sum(axis=1) / np.maximum(n_left, 1) + (right**2).sum(axis=1) / np.maximum(n_right, 1)
            gain = np.where(usable, (inner - (total**2).sum() / total.sum()) / total.sum(), 0.0).round(12)
            gains.append(float(gain.max(initial=0)))
            cuts.append(int(gain.argmax()) if len(gain) else 0)
        yield batch[["g", "node", "f"]].assign(gain=gains, cut=cuts)


def fit_tree_groups(df: DataFrame, group: str, label: str, indices: str = "indices", values: str = "values", max_depth: int = 5, max_bins: int = 32) -> DataFrame:
    """One classification tree for each group: group, labels, nodes.

    Splits have the largest Gini gain; equal ones go to the smaller feature,
    then to the smaller threshold. Rows hold sparse features as 0-based
    ``indices`` and ``values``. ``labels`` are the group's label values in
    ascending order. ``nodes`` maps node numbers (1 is the root, 2n and 2n + 1
    are the sides of n) to feature, threshold (left up to it) and class counts;
    leaves have no feature. Rows without a label are left out.
    """
    rows = df.select(F.struct(F.col(quote(group)).alias("group")).alias("g"), F.col(quote(label)).alias("label"), F.col(quote(indices)).cast("array<int>").alias("i"), F.col(quote(values)).cast("array<double>").alias("v"))
    rows = rows.filter("label is not null")
    labels = materialize(rows.groupBy("g").agg(F.array_sort(F.collect_set("label")).alias("labels")))
    classes = (F.array_position("labels", F.col("label")) - 1).cast("int")
    rows = materialize(rows.join(labels, "g").select("g", F.monotonically_increasing_id().alias("id"), classes.alias("y"), F.size("labels").alias("k"), "i", "v"))
    cells = rows.select("g", "id", F.explode(F.arrays_zip("i", "v")).alias("c")).select("g", "id", F.col("c.i").alias("f"), F.col("c.v").alias("v"))
    cuts = _thresholds(cells, max_bins)
    cuts = materialize(cuts.withColumn("zero", _bin(F.col("cuts"), F.lit(0.0))))
    binned = cells.join(cuts, ["g", "f"]).groupBy("id").agg(F.collect_list(F.struct("f", _bin(F.col("cuts"), F.col("v")).alias("b"))).alias("cells"))
    held = rows.select("g", "id", "y", "k").join(binned, "id", "left").withColumn("node", F.lit(1))

    levels = []
    for depth in range(max_depth + 1):
        held = materialize(held)
        counts = held.groupBy(*_NODE, "k", "y").agg(F.count("*").alias("n")).groupBy(*_NODE, "k").agg(F.map_from_entries(F.collect_list(F.struct("y", "n"))).alias("m"))
        totals = counts.select(*_NODE, F.transform(F.sequence(F.lit(0), F.col("k") - 1), lambda y: F.coalesce(F.try_element_at("m", y), F.lit(0))).alias("total"))
        if depth == max_depth:
            levels.append(totals.select("*", F.lit(None).cast("int").alias("f"), F.lit(None).cast("int").alias("cut")))
            break
        filled = held.select(*_NODE, "y", F.explode("cells").alias("c")).groupBy(*_NODE, "c.f", "c.b", "y").agg(F.count("*").alias("n"))
        features = filled.groupBy(*_NODE, "f").agg(F.collect_list(F.struct("b", "y", "n")).alias("cells"))
        features = features.join(totals, _NODE).join(cuts.select("g", "f", "zero"), ["g", "f"]).select(F.to_json("g").alias("g"), "node", "f", "cells", "total", "zero")
        gains = features.mapInPandas(_best_splits, "g string, node int, f int, gain double, cut int").where("gain > 0")
        best = gains.groupBy(*_NODE).agg(F.max(F.struct("gain", (-F.col("f")).alias("f"), (-F.col("cut")).alias("cut"))).alias("best"))
        best = best.select(F.from_json("g", rows.schema["g"].dataType).alias("g"), "node", (-F.col("best.f")).alias("f"), (-F.col("best.cut")).alias("cut"))
        splits = materialize(best)
        levels.append(totals.join(splits, _NODE, "left"))
        own = F.get(F.filter("cells", lambda c: c["f"] == F.col("f")), 0)["b"]
        moved = held.join(splits.join(cuts.select("g", "f", "zero"), ["g", "f"]), _NODE)
        held = moved.select("g", "id", "y", "k", "cells", (F.col("node") * 2 + (F.coalesce(own, "zero") > F.col("cut")).cast("int")).alias("node"))

    nodes = reduce(DataFrame.unionByName, levels).join(cuts.select("g", "f", "cuts"), ["g", "f"], "left")
    node = F.struct(F.col("f").alias("feature"), F.get("cuts", F.col("cut")).alias("threshold"), F.col("total").alias("counts"))
    trees = nodes.groupBy("g").agg(F.map_from_entries(F.collect_list(F.struct("node", node))).alias("nodes"))
    return materialize(labels.join(trees, "g").select(F.col("g.group").alias("group"), "labels", "nodes"))


def score_tree_groups(trees: DataFrame, df: DataFrame, group: str, indices: str = "indices", values: str = "values") -> DataFrame:
    """The rows of groups that have a tree, with prediction (the commonest label of the leaf, the smallest of equally common ones) and probability (the leaf's shares)."""
    fitted = trees.select(F.col("group").alias("__ck_group"), "labels", "nodes")
    joined = df.join(fitted, F.col(quote(group)).eqNullSafe(F.col("__ck_group")))

    def step(at: Column, _: Column) -> Column:
        node = F.try_element_at("nodes", at)
        place = F.array_position(F.col(quote(indices)), node["feature"]).cast("int")
        value = F.coalesce(F.get(F.col(quote(values)).cast("array<double>"), place - 1), F.lit(0.0))
        return F.when(node["feature"].isNull(), at).otherwise(at * 2 + (value > node["threshold"]).cast("int"))

    depth = F.floor(F.log2(F.array_max(F.map_keys("nodes")).cast("double"))).cast("int")
    leaf = F.aggregate(F.sequence(F.lit(0), depth), F.lit(1), step)
    counts = F.try_element_at("nodes", F.col("__ck_leaf"))["counts"]
    scored = joined.withColumn("__ck_leaf", leaf).withColumn("__ck_n", counts)
    total = F.aggregate("__ck_n", F.lit(0).cast("bigint"), lambda a, b: a + b)
    best = F.get("labels", (F.array_position("__ck_n", F.array_max("__ck_n")) - 1).cast("int"))
    return scored.select(*[F.col(quote(c)) for c in df.columns], best.alias("prediction"), F.transform("__ck_n", lambda n: n / total).alias("probability"))
