"""Saving fitted models and loading them in another session.

A model's folder holds everything that scoring needs: the fitted pipeline or
the training points of a k-NN model, and one row with fill values, categories
and class names. That row is written last, so a folder with it is complete.
"""

from __future__ import annotations

import json
from dataclasses import asdict

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classifykit.operators import knn as K
from classifykit.operators.encode import FeatureEncoder, LabelDictionary
from classifykit.operators.knn_table import TableKnn
from classifykit.operators.models import TrainedModel
from classifykit.operators.prepare import FeatureSpec
from classifykit.operators.vector_models import VectorModel

Model = TrainedModel | TableKnn | VectorModel


def _points(index: K.KnnIndex) -> DataFrame:
    return index.rows.select(K.TID, K.LABEL, K.X, K.CATS)


def save_model(model: Model, folder: str) -> str:
    """Write a fitted model to a new folder and return the folder. An existing one is an error."""
    about = {"kind": type(model).__name__}
    if isinstance(model, VectorModel):
        about |= {"model": model.model, "labels": model.labels, "k": model.k}
        fitted = model.fitted
    else:
        about |= {"spec": asdict(model.spec), "classes": model.classes.labels, "categories": model.categories}
        about |= {"k": model.k} if isinstance(model, TableKnn) else {"model": model.model}
        fitted = model.index if isinstance(model, TableKnn) else model.encoder.pipeline
    if isinstance(fitted, K.KnnIndex):
        about |= {"dims": fitted.dims, "cats": fitted.cats}
        _points(fitted).write.parquet(f"{folder}/points")
    else:
        fitted.save(f"{folder}/pipeline")
    spark = SparkSession.active()
    spark.range(1).select(F.lit(json.dumps(about)).alias("about")).write.parquet(f"{folder}/about")
    return folder


def load_model(spark: SparkSession, folder: str) -> Model:
    """The model that ``save_model`` wrote to ``folder``; it scores as the saved one did."""
    about = json.loads(spark.read.parquet(f"{folder}/about").first()["about"])
    if "dims" in about:
        fitted = K.build_index(spark.read.parquet(f"{folder}/points"), about["k"], about["dims"], about["cats"])
    else:
        fitted = PipelineModel.load(f"{folder}/pipeline")
    if about["kind"] == VectorModel.__name__:
        return VectorModel(about["model"], about["labels"], fitted, about["k"])
    spec = FeatureSpec(**{k: tuple(v) if isinstance(v, list) else v for k, v in about["spec"].items()})
    classes, categories = LabelDictionary(about["classes"]), about["categories"]
    if about["kind"] == TableKnn.__name__:
        return TableKnn(spec, categories, classes, fitted, about["k"])
    return TrainedModel(spec, classes, FeatureEncoder(spec, categories, fitted), about["model"])
