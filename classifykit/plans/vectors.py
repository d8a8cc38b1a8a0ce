"""Jobs over labelled dense feature vectors (``signal_vectors``).

Vectors take the workbench's LIBSVM path: no cleaning or encoding, the
label is the class value itself. Rows with a null label or a NaN element are
left out of training and testing; the hash split keys on ``vec_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classifykit.functions.columns import split_is_train
from classifykit.operators import knn as K
from classifykit.operators.encode import distinct_sorted
from classifykit.operators.model_store import load_model, save_model
from classifykit.operators.models import KNN, LOGISTIC, TREE
from classifykit.operators.split import random_split
from classifykit.operators.vector_models import fit_vectors, predict_vectors
from classifykit.plans.workflow import classify_vectors
from classifykit.session import shared_dir
from classifykit.sources.tables import read_table

KEY = "vec_id"
RATIO = 0.7
SEED = 42


def raw_vectors(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "signal_vectors")


def usable(df: DataFrame) -> DataFrame:
    """Rows with a label and no NaN element."""
    return df.filter(F.col("label").isNotNull() & ~F.isnan("label") & ~F.exists("features", lambda x: F.isnan(x)))


def _split(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    df = usable(raw_vectors(spark, base))
    flag = split_is_train(KEY, RATIO, SEED)
    return df.filter(flag), df.filter(~flag)


def classify_vectors_logistic(spark: SparkSession, base: str) -> DataFrame:
    """Multinomial logistic regression on the raw vectors; each test vector's
    label, prediction and class probabilities (ids 0..max training label)."""
    return classify_vectors(raw_vectors(spark, base), KEY, model=LOGISTIC, params={"family": "multinomial", "max_iter": 100})


def classify_vectors_tree(spark: SparkSession, base: str) -> DataFrame:
    """Depth-5 Gini tree (32 bins, seed 42) on the raw vectors."""
    return classify_vectors(raw_vectors(spark, base), KEY, model=TREE, params={"max_depth": 5, "seed": SEED, "max_bins": 32})


def knn_inputs(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame, int]:
    train, test = _split(spark, base)
    dims = len(train.select("features").first()["features"]) if train.take(1) else 0
    tr = train.select(F.col(KEY).alias(K.TID), F.col("label").alias(K.LABEL), F.col("features").alias(K.X))
    te = test.select(F.col(KEY).alias(K.QID), F.col("features").alias(K.X))
    return tr, te, dims


def knn_neighbors_vectors(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """The k nearest training vectors of each test vector (exact, Euclidean)."""
    tr, te, dims = knn_inputs(spark, base)
    index = K.build_index(tr, k, dims)
    nb = K.neighbors(te, index, k)
    return nb.select(F.col(K.QID).alias(KEY), F.col(K.TID).alias("neighbor_id"), "rank", "distance")


def _class_list(tr: DataFrame) -> list[float]:
    """Distinct training labels in ascending order (a handful of classes)."""
    return distinct_sorted(tr.select(K.LABEL))


def _with_class_ids(nb: DataFrame, classes: list[float]) -> DataFrame:
    mapping = F.create_map(*[x for i, c in enumerate(classes) for x in (F.lit(float(c)), F.lit(i))])
    return nb.withColumn(K.LABEL, F.element_at(mapping, F.col(K.LABEL).cast("double")))


def _knn_votes(spark: SparkSession, base: str, k: int) -> tuple[DataFrame, list[float], DataFrame]:
    tr, te, dims = knn_inputs(spark, base)
    classes = _class_list(tr)
    index = K.build_index(tr, k, dims)
    nb = _with_class_ids(K.neighbors(te, index, k), classes)
    return K.vote(nb, k, len(classes)), classes, te


def _decode(classes: list[float], ids):
    arr = F.array(*[F.lit(float(c)) for c in classes])
    return F.element_at(arr, ids.cast("int") + 1)


def classify_vectors_knn(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """Majority vote of the k nearest training vectors (ties to the smaller
    class) and vote shares over the training classes in ascending order."""
    return classify_vectors(raw_vectors(spark, base), KEY, model=KNN, params={"k": k})


def score_unlabelled_vectors(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """The class that each of the three models predicts for every vector
    without a label. The models learn from all labelled vectors, are stored
    under ``folder`` and predict as loaded from there. A vector with a missing
    feature keeps its row, with no prediction."""
    df = raw_vectors(spark, base)
    folder = folder or shared_dir(spark, "vector-models")
    out = df.filter(F.col("label").isNull() | F.isnan("label"))
    models = {LOGISTIC: {"family": "multinomial", "max_iter": 100}, TREE: {"max_depth": 5, "seed": SEED, "max_bins": 32}, KNN: {"k": 5}}
    for name, params in models.items():
        save_model(fit_vectors(df, KEY, model=name, params=params), f"{folder}/{name}")
        scored = predict_vectors(load_model(spark, f"{folder}/{name}"), out, KEY, keep=[c for c in out.columns if c != KEY])
        out = scored.withColumnRenamed("prediction", name).drop("probability")
    return out.select(KEY, *models)


def knn_vote_shares(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """Each test vector's votes and vote share for every training class."""
    votes, classes, _ = _knn_votes(spark, base, k)
    cls = F.array(*[F.lit(float(c)) for c in classes])
    return votes.select(
        F.col(K.QID).alias(KEY), F.posexplode(F.arrays_zip(cls.alias("class"), F.col("votes").alias("votes"))).alias("i", "cv")
    ).select(KEY, F.col("cv.class").alias("class"), F.col("cv.votes").cast("int").alias("votes"), (F.col("cv.votes") / F.lit(float(k))).alias("share"))


def knn_small_k_ties(spark: SparkSession, base: str) -> DataFrame:
    """Predictions with one and with two neighbours; a 1-1 tie at k = 2 goes
    to the smaller label."""
    tr, te, dims = knn_inputs(spark, base)
    classes = _class_list(tr)
    index = K.build_index(tr, 2, dims)
    nb = _with_class_ids(K.neighbors(te, index, 2), classes)
    v2 = K.vote(nb, 2, len(classes))
    first = nb.filter(F.col("rank") == 1).select(K.QID, F.col(K.LABEL).alias("c1"))
    return v2.join(first, K.QID).select(
        F.col(K.QID).alias(KEY),
        _decode(classes, F.col("c1")).alias("pred_k1"),
        _decode(classes, F.col("prediction")).alias("pred_k2"),
        F.array_max("probability").alias("p_k2"),
    )


def random_split_sizes(spark: SparkSession, base: str) -> DataFrame:
    """Keyless seeded split of labelled vectors: total, training and test rows."""
    df = raw_vectors(spark, base).filter(F.col("label").isNotNull()).select(KEY)
    train, test = random_split(df, RATIO, SEED)
    n_train = train.count()
    n_test = test.count()
    return spark.createDataFrame([(n_train + n_test, n_train, n_test)], "rows bigint, train_rows bigint, test_rows bigint")


def vector_elements(spark: SparkSession, base: str) -> DataFrame:
    """One row per vector element: vec_id, 0-based position, value."""
    return raw_vectors(spark, base).select(KEY, F.posexplode("features").alias("position", "value")).select(
        KEY, F.col("position").cast("int"), F.col("value").cast("double")
    )


def drop_missing_target(spark: SparkSession, base: str) -> DataFrame:
    """Rows with a target from both labelled tables, target as text."""
    from classifykit.operators.prepare import drop_missing_target as keep_labelled

    req = keep_labelled(read_table(spark, base, "loan_requests"), "decision").select(
        F.lit("loan_requests").alias("source"), F.col("request_id").alias("row_key"), F.col("decision").alias("target")
    )
    vec = keep_labelled(raw_vectors(spark, base), "label").select(
        F.lit("signal_vectors").alias("source"), F.col(KEY).alias("row_key"), F.col("label").cast("string").alias("target")
    )
    return req.unionByName(vec)


# ------------------------------------------------------- reference SQL (DuckDB)
# Plain SQL stating what some jobs return, over the tables registered as views
# under their names; the tests compare the jobs with these statements.

VECTOR_ELEMENTS_SQL = """
SELECT vec_id, CAST(i - 1 AS INT) AS position, features[i] AS value
FROM signal_vectors, range(1, len(features) + 1) AS t(i)
"""

DROP_MISSING_TARGET_SQL = """
SELECT 'loan_requests' AS source, request_id AS row_key, decision AS target FROM loan_requests WHERE decision IS NOT NULL
UNION ALL
SELECT 'signal_vectors', vec_id, CASE WHEN label = floor(label) THEN printf('%.1f', label) ELSE label::VARCHAR END
FROM signal_vectors WHERE label IS NOT NULL AND NOT isnan(label)
"""
