import hashlib

from pyspark.sql import functions as F

from classifykit.functions.columns import numeric_or_null, split_fraction, split_is_train
from classifykit.operators.split import random_split


def expected_u(key, seed=42):
    return int(hashlib.md5(f"{seed}:{key}".encode()).hexdigest()[:8], 16) / 2**32


def test_split_fraction_matches_md5(spark):
    keys = [0, 1, 42, 5230000002842, -7, 2**40]
    df = spark.createDataFrame([(k,) for k in keys], "k bigint")
    got = {r["k"]: r["u"] for r in df.select("k", split_fraction("k", 42).alias("u")).collect()}
    for k in keys:
        assert abs(got[k] - expected_u(k)) < 1e-15


def test_split_independent_of_partitioning(spark):
    df = spark.range(0, 5000).withColumnRenamed("id", "k")
    a = df.repartition(1).filter(split_is_train("k", 0.7, 7)).agg(F.count("*"), F.sum("k")).first()
    b = df.repartition(13).filter(split_is_train("k", 0.7, 7)).agg(F.count("*"), F.sum("k")).first()
    assert tuple(a) == tuple(b)
    n = sum(1 for k in range(5000) if expected_u(k, 7) < 0.7)
    assert a[0] == n


def test_random_split_is_complete_and_disjoint(spark):
    df = spark.range(0, 3000)
    train, test = random_split(df, 0.7, 42)
    t, s = train.count(), test.count()
    assert t + s == 3000
    assert train.join(test, "id").count() == 0
    assert abs(t / 3000 - 0.7) < 4 * (0.21 / 3000) ** 0.5


def test_numeric_target_classes_ascending(spark):
    from classifykit.plans.workflow import classify_table

    rows = [(i, float(-1 if i % 3 else 1), float(i % 7), "a" if i % 2 else "b") for i in range(120)]
    df = spark.createDataFrame(rows, "k bigint, y double, x double, c string")
    run = classify_table(df, "k", "y", ["x", "c"], model="logistic_regression")
    assert run.prepared.classes.labels == ["-1.0", "1.0"]
    out = run.scored.collect()
    assert {r["actual"] for r in out} <= {"-1.0", "1.0"} and all(len(r["probability"]) == 2 for r in out)


def test_read_dataset_dispatch(spark, tmp_path):
    from classifykit.sources.dataset import format_of, read_dataset

    assert [format_of(p) for p in ["a.CSV", "b.data", "c.xls", "d.svm"]] == ["csv", "libsvm", "excel", None]
    p = tmp_path / "t.txt"
    p.write_text("1 1:0.5\n0 2:1.5\n")
    df = read_dataset(spark, str(p), num_features=2)
    assert df.count() == 2


def test_text_that_is_no_number_reads_as_missing(spark):
    rows = spark.createDataFrame([("1.5",), ("n/a",), (None,)], "v string")
    assert [r[0] for r in rows.select(numeric_or_null(F.col("v"))).collect()] == [1.5, None, None]
