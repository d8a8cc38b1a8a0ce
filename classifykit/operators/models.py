"""Training and scoring with MLlib classifiers.

A :class:`TrainedModel` bundles everything needed to score new rows the way
the training rows were scored: the feature spec (roles and fill values), the
class dictionary and the fitted pipeline (category indexes, encoder,
assembler and classifier). Scoring returns an ordinary DataFrame; nothing is
collected.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classifykit.functions.columns import quote
from classifykit.operators.encode import (
    DEFAULT_CARDINALITY_LIMIT,
    FEATURES_COL,
    LABEL_COL,
    FeatureEncoder,
    LabelDictionary,
    encode_features,
    fit_feature_pipeline,
)
from classifykit.operators.prepare import FeatureSpec, apply_spec

LOGISTIC = "logistic_regression"
TREE = "decision_tree"
KNN = "knn"
MODELS = (LOGISTIC, TREE, KNN)

PREDICTION_COL = "prediction"
PROBABILITY_COL = "probability"
RAW_COL = "rawPrediction"


def logistic_regression(
    reg_param: float = 0.0,
    elastic_net: float = 0.0,
    max_iter: int = 100,
    tol: float = 1e-6,
    family: str = "auto",
    label_col: str = LABEL_COL,
    features_col: str = FEATURES_COL,
) -> LogisticRegression:
    """Binomial or multinomial logistic regression (none, L2, L1 or elastic-net penalty)."""
    return LogisticRegression(
        featuresCol=features_col,
        labelCol=label_col,
        predictionCol=PREDICTION_COL,
        probabilityCol=PROBABILITY_COL,
        rawPredictionCol=RAW_COL,
        regParam=float(reg_param),
        elasticNetParam=float(elastic_net),
        maxIter=int(max_iter),
        tol=float(tol),
        family=family,
    )


def decision_tree(
    max_depth: int = 5,
    seed: int = 42,
    max_bins: int = 32,
    label_col: str = LABEL_COL,
    features_col: str = FEATURES_COL,
) -> DecisionTreeClassifier:
    """One Gini classification tree; the seed is passed so reruns agree."""
    return DecisionTreeClassifier(
        featuresCol=features_col,
        labelCol=label_col,
        predictionCol=PREDICTION_COL,
        probabilityCol=PROBABILITY_COL,
        rawPredictionCol=RAW_COL,
        maxDepth=int(max_depth),
        maxBins=int(max_bins),
        impurity="gini",
        seed=int(seed),
    )


def make_classifier(model: str, params: dict | None = None, label_col: str = LABEL_COL, features_col: str = FEATURES_COL):
    p = dict(params or {})
    if model == LOGISTIC:
        return logistic_regression(
            reg_param=p.get("reg_param", 0.0) or 0.0,
            elastic_net=p.get("elastic_net", 0.0) or 0.0,
            max_iter=p.get("max_iter", 100) or 100,
            tol=p.get("tol", 1e-6),
            family=p.get("family", "auto"),
            label_col=label_col,
            features_col=features_col,
        )
    if model == TREE:
        return decision_tree(
            max_depth=p.get("max_depth", 5) or 5,
            seed=p.get("seed", 42) if p.get("seed") is not None else 42,
            max_bins=p.get("max_bins", 32),
            label_col=label_col,
            features_col=features_col,
        )
    raise ValueError(f"unknown MLlib model {model!r}; expected one of {LOGISTIC}, {TREE}")


@dataclass
class TrainedModel:
    """A fitted model plus the cleaning and class dictionary it depends on."""

    spec: FeatureSpec
    classes: LabelDictionary
    encoder: FeatureEncoder
    model: str

    @property
    def categories(self) -> dict[str, list[str]]:
        return self.encoder.categories

    @property
    def classifier(self):
        return self.encoder.pipeline.stages[-1]


def fit_classifier(
    train: DataFrame,
    spec: FeatureSpec,
    classes: LabelDictionary,
    model: str = LOGISTIC,
    params: dict | None = None,
    cardinality_limit: int = DEFAULT_CARDINALITY_LIMIT,
) -> TrainedModel:
    """Fit feature encoders and the classifier on cleaned training rows.

    ``train`` must already hold the filled features and the class-id
    column ``LABEL_COL``.
    """
    clf = make_classifier(model, params)
    encoder = fit_feature_pipeline(train, spec, clf, cardinality_limit)
    return TrainedModel(spec=spec, classes=classes, encoder=encoder, model=model)


def score(model: TrainedModel, df: DataFrame, keep: list[str] | None = None, cleaned: bool = True) -> DataFrame:
    """Score rows: keep columns plus prediction (class id), probability
    (array, class-id order) and predicted (class name).

    With ``cleaned=False`` the rows are first cast and filled with the
    stored fill values, so new uploads are scored exactly like training rows.
    """
    keep = list(keep or [])
    rows = df if cleaned else apply_spec(df, model.spec, keep=keep)
    out = encode_features(model.encoder, rows)
    return out.select(
        *[F.col(quote(c)) for c in keep],
        F.col(PREDICTION_COL).alias("prediction"),
        vector_to_array(F.col(PROBABILITY_COL), "float64").alias("probability"),
        model.classes.decode(F.col(PREDICTION_COL)).alias("predicted"),
    )
