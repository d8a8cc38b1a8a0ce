import math

import pytest
from pyspark.sql import types as T

from classifykit.operators.prepare import (
    apply_spec,
    column_medians,
    column_roles,
    dedupe_names,
    exact_lower_medians,
    prepare,
    safe_names,
    select_features,
)


def test_median_ignores_null_and_nan(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,), (float("nan"),)], "x double")
    assert column_medians(df, ["x"])["x"] == 2.0
    exact = exact_lower_medians(df, ["x"]).first()
    assert exact["fill"] == 2.0 and exact["n"] == 4


def test_fill_null_nan_and_empty_column(spark):
    schema = "y string, x double, z double, c string"
    rows = [("a", 1.0, None, None), ("b", 2.0, None, "p"), ("a", 3.0, None, "q"), ("b", 10.0, None, "p"),
            ("a", None, None, "p"), ("b", float("nan"), None, None), (None, 5.0, None, "p")]
    df = spark.createDataFrame(rows, schema)
    cleaned, spec = prepare(df, "y", ["x", "z", "c"])
    out = cleaned.collect()
    assert len(out) == 6  # the row without a target is dropped
    assert spec.fills == {"x": 2.0, "z": 0.0}
    assert sorted(r["x"] for r in out) == [1.0, 2.0, 2.0, 2.0, 3.0, 10.0]
    assert all(r["z"] == 0.0 for r in out)
    assert sorted(r["c"] for r in out).count("Unknown") == 2


def test_apply_spec_keeps_unseen_categories(spark):
    df = spark.createDataFrame([("a", 1.0, "p"), ("b", 3.0, "q")], "y string, x double, c string")
    _, spec = prepare(df, "y", ["x", "c"])
    new = spark.createDataFrame([(None, "never seen"), (float("nan"), None)], "x double, c string")
    got = apply_spec(new, spec).collect()
    assert [r["c"] for r in got] == ["never seen", "Unknown"]
    assert all(not math.isnan(r["x"]) for r in got)


def test_roles_by_type():
    schema = T.StructType([
        T.StructField("t", T.StringType()), T.StructField("a", T.ByteType()), T.StructField("b", T.DecimalType(12, 2)),
        T.StructField("c", T.BooleanType()), T.StructField("d", T.DateType()), T.StructField("e", T.TimestampNTZType()),
    ])
    roles = {c: r for c, _, r in column_roles(schema, "t")}
    assert roles == {"a": "numeric", "b": "numeric", "c": "categorical", "d": "categorical", "e": "categorical"}


def test_names_sanitised_and_distinct():
    assert safe_names([" a b ", "a-b", "a.b", "x/y"]) == ["a_b", "a_b_2", "a_b_3", "x_y"]
    assert dedupe_names(["Decision", "Decision", "Decision"], ".", 1) == ["Decision", "Decision.1", "Decision.2"]


def test_no_features_is_an_error(spark):
    df = spark.createDataFrame([("a",)], "y string")
    with pytest.raises(ValueError):
        select_features(df, "y", [])


def test_exact_medians_of_every_kind_of_column(spark):
    rows = [(float(i % 1009), 1.0 if i < 2001 else 2.0, None, float("nan") if i % 3 else 5.0) for i in range(4001)]
    df = spark.createDataFrame(rows, "many double, `two values` double, none double, one double").repartition(7)
    got = {r["column"]: (r["fill"], r["n"]) for r in exact_lower_medians(df, df.columns).collect()}
    assert got == {"many": (sorted(r[0] for r in rows)[2000], 4001), "two values": (1.0, 4001), "none": (0.0, 0), "one": (5.0, 1334)}
    assert [tuple(r) for r in exact_lower_medians(df.where("false"), ["many"]).collect()] == [("many", 0.0, 0)]


def test_exact_median_of_a_heavily_repeated_value(spark):
    import random

    rnd = random.Random(2)
    vals = [float(rnd.randint(0, 1000)) for _ in range(5000)] + [500.0] * 1500 + [None] * 30
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    got = exact_lower_medians(df, ["x"]).first()
    present = sorted(v for v in vals if v is not None)
    assert got["n"] == len(present)
    assert got["fill"] == present[math.ceil(0.5 * len(present)) - 1]
