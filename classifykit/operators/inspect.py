"""Fitted-model contents as DataFrames: coefficients and tree nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classifykit.operators.models import TrainedModel
from classifykit.session import shared_dir


def feature_names(model: TrainedModel) -> list[str]:
    """Names of the assembled vector's slots: numerics, then column=category."""
    names = list(model.spec.numeric)
    for c in model.spec.categorical:
        names += [f"{c}={v}" for v in model.categories[c]]
    return names


def coefficient_table(spark: SparkSession, model: TrainedModel) -> DataFrame:
    """class_name, feature, coefficient for a logistic model; the intercept
    is the feature '(intercept)'. A binomial model has one row set, for the
    positive class."""
    lr = model.classifier
    names = feature_names(model)
    matrix = lr.coefficientMatrix.toArray()
    intercepts = lr.interceptVector.toArray()
    labels = model.classes.labels
    binomial = matrix.shape[0] == 1
    rows = []
    for r in range(matrix.shape[0]):
        cls = labels[1] if binomial and len(labels) > 1 else labels[r]
        rows.append((cls, "(intercept)", float(intercepts[r])))
        for j, name in enumerate(names):
            rows.append((cls, name, float(matrix[r, j])))
    return spark.createDataFrame(rows, "class_name string, feature string, coefficient double")


def tree_table(spark: SparkSession, model: TrainedModel) -> DataFrame:
    """One row per node of a fitted tree, read from the model's saved form:
    node id, prediction (class name), impurity, gain, children, the split
    feature and threshold, and the class counts reaching the node."""
    path = shared_dir(spark, "tree-model")
    model.classifier.write().save(path)
    names = feature_names(model)
    labels = model.classes.labels
    nodes = spark.read.parquet(f"{path}/data")
    name_arr = F.array(*[F.lit(n) for n in names]) if names else F.array().cast("array<string>")
    label_arr = F.array(*[F.lit(x) for x in labels])
    feat = F.col("split.featureIndex")
    leaf = F.col("leftChild") < 0
    return nodes.select(
        F.col("id").cast("int").alias("node_id"),
        leaf.alias("is_leaf"),
        F.element_at(label_arr, F.col("prediction").cast("int") + 1).alias("prediction"),
        F.col("impurity"),
        F.when(~leaf, F.col("gain")).alias("gain"),
        F.when(~leaf, F.col("leftChild")).cast("int").alias("left_child"),
        F.when(~leaf, F.col("rightChild")).cast("int").alias("right_child"),
        F.when(~leaf, F.element_at(name_arr, feat + 1)).alias("feature"),
        F.when(~leaf & (F.col("split.numCategories") < 0), F.element_at("split.leftCategoriesOrThreshold", 1)).alias("threshold"),
        F.col("impurityStats").alias("class_counts"),
    ).orderBy("node_id")
