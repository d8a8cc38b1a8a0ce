from pyspark.sql import functions as F

from classifykit.operators.encode import (
    LABEL_COL,
    category_dictionary,
    encode_features,
    features_array,
    fit_feature_pipeline,
    fit_label_dictionary,
)
from classifykit.operators.models import fit_classifier, score
from classifykit.operators.prepare import FeatureSpec


def test_frequency_order_and_unseen(spark):
    train = spark.createDataFrame([("b",), ("b",), ("c",), ("a",)], "c string")
    d = {r["category"]: r["idx"] for r in category_dictionary(train, ["c"]).collect()}
    assert d == {"b": 0, "a": 1, "c": 2}
    spec = FeatureSpec("y", (), ("c",))
    enc = fit_feature_pipeline(train, spec)
    test = spark.createDataFrame([("a",), ("zzz",), ("",)], "c string")
    got = [r["v"] for r in encode_features(enc, test).select(features_array().alias("v")).collect()]
    assert got == [[0.0, 1.0, 0.0], [0.0, 0.0, 0.0], [0.0, 0.0, 0.0]]


def test_empty_text_is_a_category(spark):
    train = spark.createDataFrame([("",), ("",), ("x",)], "c string")
    enc = fit_feature_pipeline(train, FeatureSpec("y", (), ("c",)))
    got = [r["v"] for r in encode_features(enc, train).select(features_array().alias("v")).collect()]
    assert sorted(map(tuple, got)) == [(0.0, 1.0), (1.0, 0.0), (1.0, 0.0)]


def test_two_string_classes_give_two_probabilities(spark):
    rows = [("y", float(i % 7), "p" if i % 2 else "q") for i in range(40)] + [("n", float(i % 5) + 3, "q") for i in range(40)]
    df = spark.createDataFrame(rows, "t string, x double, c string")
    classes = fit_label_dictionary(df, "t")
    assert classes.labels == ["n", "y"]  # equal counts: text order
    labelled = df.withColumn(LABEL_COL, classes.encode(F.col("t")))
    model = fit_classifier(labelled, FeatureSpec("t", ("x",), ("c",)), classes, "logistic_regression")
    out = score(model, labelled, keep=["t"]).collect()
    assert all(len(r["probability"]) == 2 and abs(sum(r["probability"]) - 1) < 1e-9 for r in out)
    assert {r["predicted"] for r in out} <= {"n", "y"}
