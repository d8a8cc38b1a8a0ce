"""Models on existing label and feature vectors, without cleaning or encoding.

This is the path of LIBSVM files and of precomputed features. Features may be
arrays or ML vectors (as Spark's LIBSVM reader returns them), labels any class
values, such as -1 and +1.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from classifykit.functions.columns import quote
from classifykit.operators import knn as K
from classifykit.operators.encode import MAX_CLASSES, distinct_sorted
from classifykit.operators.models import KNN, LOGISTIC, make_classifier

_LABEL, _FEATURES, _POINT = "__ck_y", "__ck_x", "__ck_point"


@dataclass
class VectorModel:
    """A fitted model; ``labels`` are the class values in the order of its probabilities."""

    model: str
    labels: list[float]
    fitted: PipelineModel | K.KnnIndex
    k: int = 0


def _is_vector(df: DataFrame, features: str) -> bool:
    return isinstance(df.schema[features].dataType, VectorUDT)


def feature_array(df: DataFrame, features: str) -> Column:
    """The features as array<double>."""
    c = F.col(quote(features))
    return vector_to_array(c, "float64") if _is_vector(df, features) else c.cast("array<double>")


def feature_vector(df: DataFrame, features: str) -> Column:
    """The features as an ML vector; sparse ones stay sparse."""
    c = F.col(quote(features))
    return c if _is_vector(df, features) else array_to_vector(c.cast("array<double>"))


def complete(df: DataFrame, features: str) -> Column:
    """Whether a row has features and none of them is missing."""
    c = F.col(quote(features))
    stored = F.unwrap_udt(c)["values"] if _is_vector(df, features) else c
    return F.coalesce(~F.exists(stored, lambda v: v.isNull() | F.isnan(v)), F.lit(False))


def labelled_vectors(df: DataFrame, label: str, features: str) -> DataFrame:
    """Rows with a label and no missing feature."""
    value = F.col(quote(label)).cast("double")
    return df.filter(value.isNotNull() & ~F.isnan(value) & complete(df, features))


def _classes(values: list[float]) -> list[float]:
    """Whole labels from 0 are class ids already, the ones between them included; others are numbered in ascending order."""
    ids = all(v >= 0 and v == int(v) for v in values) and values and values[-1] < MAX_CLASSES
    return [float(i) for i in range(int(values[-1]) + 1)] if ids else values


def _class_id(labels: list[float], label: Column) -> Column:
    if labels == [float(i) for i in range(len(labels))]:
        return label
    return (F.array_position(F.array(*map(F.lit, labels)), label) - 1).cast("double")


def fit_vectors(train: DataFrame, key: str, label: str = "label", features: str = "features", model: str = LOGISTIC, params: dict | None = None) -> VectorModel:
    """Fit one model on the rows that have a label and no missing feature.

    k-NN prefers the smaller ``key`` among equally near rows and keeps the
    training classes alone; the other models' probabilities cover every class
    id up to the largest, where labels are such ids.
    """
    rows = labelled_vectors(train, label, features)
    value = F.col(quote(label)).cast("double")
    values = distinct_sorted(rows.select(value.alias("label")))
    if not values:
        raise ValueError("no row has both a label and complete features")
    if model == KNN:
        k = int((params or {}).get("k", 5))
        dims = len(rows.select(feature_array(train, features)).first()[0])
        points = rows.select(F.col(quote(key)).alias(K.TID), _class_id(values, value).alias(K.LABEL), feature_array(train, features).alias(K.X))
        return VectorModel(model, values, K.build_index(points, k, dims), k)
    labels = _classes(values)
    vectors = rows.select(_class_id(labels, value).alias(_LABEL), feature_vector(train, features).alias(_FEATURES))
    return VectorModel(model, labels, Pipeline(stages=[make_classifier(model, params, _LABEL, _FEATURES)]).fit(vectors))


def predict_vectors(model: VectorModel, df: DataFrame, key: str, features: str = "features", keep: list[str] | None = None) -> DataFrame:
    """Key and kept columns with prediction (a class value) and probability.

    A row with a missing feature stays, with both null. ``key`` identifies a row.
    """
    columns = [F.col(quote(c)) for c in [key, *(keep or [])]]
    value = F.element_at(F.array(*map(F.lit, model.labels)), F.col("prediction").cast("int") + 1)
    if model.model == KNN:
        queries = df.filter(complete(df, features)).select(F.col(quote(key)).alias(K.QID), feature_array(df, features).alias(K.X))
        votes = K.vote(K.neighbors(queries, model.fitted, model.k), model.k, len(model.labels))
        found = votes.select(F.col(K.QID).alias(_POINT), value.alias("prediction"), "probability")
        return df.select(*columns).join(found, F.col(quote(key)) == F.col(_POINT), "left").drop(_POINT)
    blank = array_to_vector(F.array_repeat(F.lit(0.0), model.fitted.stages[-1].numFeatures))
    usable = complete(df, features)
    vectors = df.select(*columns, usable.alias(_POINT), F.when(usable, feature_vector(df, features)).otherwise(blank).alias(_FEATURES))
    scored = model.fitted.transform(vectors)
    return scored.select(*columns, F.when(F.col(_POINT), value).alias("prediction"), F.when(F.col(_POINT), vector_to_array("probability", "float64")).alias("probability"))
