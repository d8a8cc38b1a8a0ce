"""End-to-end holdout workflows: clean, encode, split, fit, score, evaluate.

``classify_table`` is the workbench's main path for a labelled table with a
key column. Fill values and the class dictionary are learned over all rows
with a target (so every test label has a class id); category indexes and the
model are learned from training rows only.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from classifykit.functions.columns import quote, split_is_train
from classifykit.operators.encode import (
    LABEL_COL,
    LabelDictionary,
    fit_label_dictionary,
    fit_numeric_label_dictionary,
)
from classifykit.operators.knn_table import TableKnn, fit_table_knn, table_predict
from classifykit.operators.models import KNN, TrainedModel, fit_classifier, score
from classifykit.operators.prepare import FeatureSpec, apply_spec, drop_missing_target, learn_spec
from classifykit.operators.split import ROW_KEY, with_row_key
from classifykit.operators.vector_models import fit_vectors, labelled_vectors, predict_vectors


@dataclass
class PreparedTable:
    """Cleaned labelled rows (key, target, class id, features) and their spec."""

    rows: DataFrame
    spec: FeatureSpec
    classes: LabelDictionary
    key: str
    cached: DataFrame

    def split(self, ratio: float = 0.7, seed: int = 42) -> tuple[DataFrame, DataFrame]:
        flag = split_is_train(self.key, ratio, seed)
        return self.rows.filter(flag), self.rows.filter(~flag)

    def release(self) -> None:
        """Free the cached input; rows that are still read come from the source again."""
        self.cached.unpersist()


def prepare_labelled(
    df: DataFrame,
    key: str,
    target: str,
    features: list[str],
    classes: LabelDictionary | None = None,
    relative_error: float = 0.01,
) -> PreparedTable:
    """Select, drop rows without a target, learn fills, fill, index the target.

    The pruned, filtered input is persisted once so the fill, dictionary,
    encoder and model passes read it from the cache instead of the source.
    """
    needed = [key, target] + [c for c in features if c not in (key, target)]
    base = drop_missing_target(df.select(*[F.col(quote(c)) for c in needed]), target)
    base = base.persist(StorageLevel.MEMORY_AND_DISK)
    spec = learn_spec(base, target, list(features), relative_error)
    cleaned = apply_spec(base, spec, keep=[key, target])
    if isinstance(df.schema[target].dataType, NumericType):
        # numeric class values are matched as the text of their double value
        cleaned = cleaned.withColumn(target, F.col(quote(target)).cast("double").cast("string"))
    if classes is None:
        if isinstance(df.schema[target].dataType, NumericType):
            classes = fit_numeric_label_dictionary(cleaned, target)
        else:
            classes = fit_label_dictionary(cleaned, target)
    labelled = cleaned.withColumn(LABEL_COL, classes.encode(F.col(quote(target))))
    return PreparedTable(rows=labelled, spec=spec, classes=classes, key=key, cached=base)


@dataclass
class HoldoutRun:
    prepared: PreparedTable
    model: TrainedModel | TableKnn
    scored: DataFrame


def classify_table(
    df: DataFrame,
    key: str | None,
    target: str,
    features: list[str],
    model: str = "logistic_regression",
    params: dict | None = None,
    ratio: float = 0.7,
    seed: int = 42,
) -> HoldoutRun:
    """Hash-split holdout run. ``scored`` holds key, actual (target text),
    label (class id), prediction, predicted and probability for every test row.

    A table without a key (None) gets row numbers first, written once to
    shared storage; the split draws on them, so it is random whatever the rows
    hold, and exact repeats may part. ``scored`` has no key then."""
    if key is None:
        run = classify_table(with_row_key(df.select(*map(quote, [target, *features]))), ROW_KEY, target, features, model, params, ratio, seed)
        run.scored = run.scored.drop(ROW_KEY)
        return run
    prepared = prepare_labelled(df, key, target, features)
    train, test = prepared.split(ratio, seed)
    keep = [key, target, LABEL_COL]
    if model == KNN:
        # k-NN numbers the training classes in text order (its probability
        # order and tie rule); prediction is mapped back to the table's ids
        knn = fit_table_knn(train, prepared.spec, key, target, int((params or {}).get("k", 5)))
        scored = table_predict(knn, test, keep=keep).withColumn(
            "prediction", prepared.classes.encode(F.col("predicted")).cast("double")
        )
        trained = knn
    else:
        trained = fit_classifier(train, prepared.spec, prepared.classes, model, params)
        scored = score(trained, test, keep=keep)
    scored = scored.withColumnRenamed(target, "actual").withColumnRenamed(LABEL_COL, "label")
    return HoldoutRun(prepared=prepared, model=trained, scored=scored)


def fit_on_all(
    df: DataFrame,
    key: str,
    target: str,
    features: list[str],
    model: str = "logistic_regression",
    params: dict | None = None,
) -> tuple[PreparedTable, TrainedModel]:
    """Fit on every row with a target (no holdout), for scoring new rows."""
    prepared = prepare_labelled(df, key, target, features)
    trained = fit_classifier(prepared.rows, prepared.spec, prepared.classes, model, params)
    return prepared, trained


def classify_vectors(
    df: DataFrame,
    key: str,
    label: str = "label",
    features: str = "features",
    model: str = "logistic_regression",
    params: dict | None = None,
    ratio: float = 0.7,
    seed: int = 42,
) -> DataFrame:
    """Holdout run on existing label and feature columns (arrays or ML
    vectors), without cleaning or encoding. Rows with a missing label or
    feature are left out; labels may be any class values.

    Returns key, label, prediction and probability for every test row.
    """
    usable = labelled_vectors(df, label, features)
    flag = split_is_train(key, ratio, seed)
    fitted = fit_vectors(usable.filter(flag), key, label, features, model, params)
    scored = predict_vectors(fitted, usable.filter(~flag), key, features, keep=[label])
    return scored.select(quote(key), F.col(quote(label)).cast("double").alias("label"), "prediction", "probability")
