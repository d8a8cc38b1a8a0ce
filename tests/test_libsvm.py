import os
import tempfile

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from classifykit.plans.uploads import classify_libsvm_lines
from classifykit.sources import libsvm as L


def lines_df(spark, lines, name="f.libsvm"):
    return spark.createDataFrame([(name, i + 1, s) for i, s in enumerate(lines)], "file_name string, line_no int, line string")


def test_parse_rules(spark):
    # made-up upload lines covering each rule
    lines = [
        "+1 1:0.5 3:2",
        "-1\t2:1.5  ",
        "",
        "   # a comment",
        "1 0:1.0",
        "1 2:abc",
        "0 3:1 2:1",
        "0 2:1 2:1",
        "x 1:1",
        "2.5 1:0",
    ]
    acc, bad = L.parse_lines(lines_df(spark, lines))
    got = {r["line_no"]: (r["label"], r["indices"], r["values"]) for r in acc.collect()}
    assert got == {1: (1.0, [0, 2], [0.5, 2.0]), 2: (-1.0, [1], [1.5]), 10: (2.5, [0], [0.0])}
    assert sorted(r["line_no"] for r in bad.collect()) == [5, 6, 7, 8, 9]
    summary = L.file_summary(lines_df(spark, lines)).first()
    assert (summary["lines"], summary["skipped"], summary["rejected"], summary["accepted"], summary["width"]) == (10, 2, 5, 3, 3)
    assert summary["labels"] == [-1.0, 1.0, 2.5]
    classes = {r["label"]: (r["class_id"], r["valid"]) for r in L.label_classes(acc).collect()}
    assert classes == {-1.0: (0, True), 1.0: (1, True), 2.5: (None, False)}


def test_only_decimal_text_is_a_number(spark):
    # made-up lines; Java would read each of the bad ones as a number
    good = ["1 1:2", "+1. 1:.5", "-1e0 2:1E-3"]
    bad = ["1d 1:2", "1 1:2f", "0x1p3 1:1", "1 1:NaN", "1 1:Infinity", "1 1:1e999"]
    acc, rejected = L.parse_lines(lines_df(spark, good + bad))
    assert sorted((r["label"], r["values"]) for r in acc.collect()) == [(-1.0, [0.001]), (1.0, [0.5]), (1.0, [2.0])]
    assert rejected.count() == len(bad)


@pytest.mark.parametrize("model", ["logistic_regression", "decision_tree"])
def test_a_model_for_each_upload(spark, model):
    # made-up uploads: two that can be learned, one with a single label, one of bad lines only, one of another kind
    rows = [("a/x.libsvm", i, f"{1 if i % 9 > 4 else -1} 1:{i % 9}") for i in range(1, 301)]
    rows += [("b.TXT", i, f"{i % 3} {i % 3 + 1}:1 9:{i % 5 + 1}") for i in range(1, 201)]
    rows += [("one.data", i, "3 1:1") for i in range(1, 30)] + [("bad.txt", 1, "1 0:1"), ("bad.txt", 2, "0.5 1:1"), ("x.csv", 1, "1 1:1")]
    work = os.path.join(tempfile.mkdtemp(prefix="svm-"), "work")
    report, unsupported = classify_libsvm_lines(spark, spark.createDataFrame(rows, "file_name string, line_no int, line string"), work, model)
    got = {r["file_name"]: (r["rows"], r["width"], r["accuracy"]) for r in report.collect()}
    assert got == {"a/x.libsvm": (300, 1, 1.0), "b.TXT": (200, 9, 1.0), "one.data": (29, 1, None), "bad.txt": (0, None, None)}
    assert [r["file_name"] for r in unsupported.collect()] == ["x.csv"]
    assert sorted(r["reason"] for r in spark.read.parquet(f"{work}/quarantine").collect()) == ["fractional label", "index below 1"]


def test_write_then_read_with_declared_width(spark):
    acc, _ = L.parse_lines(lines_df(spark, ["-1 1:0.5 3:2", "1 2:1.5"]))
    folder = os.path.join(tempfile.mkdtemp(prefix="svm-"), "out")
    acc.select(L.to_text(F.col("label"), F.col("indices"), F.col("values")).alias("value")).coalesce(1).write.text(folder)
    back = L.read_libsvm(spark, folder, 3).select("label", vector_to_array("features").alias("f")).orderBy("label").collect()
    assert [(r["label"], r["f"]) for r in back] == [(-1.0, [0.5, 0.0, 2.0]), (1.0, [0.0, 1.5, 0.0])]


def test_extension_and_format(spark):
    df = spark.createDataFrame([("a/b.LIBSVM",), ("x.svm",), ("y.xlsx",), ("noext",)], "p string")
    got = {r["p"]: (r["e"], r["f"]) for r in df.select("p", L.extension(F.col("p")).alias("e"), L.upload_format(L.extension(F.col("p"))).alias("f")).collect()}
    assert got == {"a/b.LIBSVM": ("libsvm", "libsvm"), "x.svm": ("svm", None), "y.xlsx": ("xlsx", "excel"), "noext": ("", None)}


def test_round_trip_job_returns_the_source_vectors(spark, data_dir):
    from classifykit.plans.uploads import libsvm_round_trip_vectors
    from classifykit.plans.vectors import raw_vectors, usable

    base = os.path.join(data_dir, "sf0.001")
    src = {r["vec_id"]: (r["label"], list(r["features"])) for r in usable(raw_vectors(spark, base)).collect()}
    got = {r["vec_id"]: (r["label"], list(r["features"])) for r in libsvm_round_trip_vectors(spark, base, buckets=3).collect()}
    assert got == src


def test_folder_reader_numbers_lines(spark):
    root = tempfile.mkdtemp(prefix="svm-lines-")
    with open(os.path.join(root, "f.txt"), "w") as fh:
        fh.write("1 1:1\n\n0 2:1\r\n")
    got = sorted((r["line_no"], r["line"]) for r in L.read_lines(spark, root).collect())
    assert got == [(1, "1 1:1"), (2, ""), (3, "0 2:1")]


def test_models_of_many_small_uploads_are_fitted_where_their_lines_lie(spark, tmp_path):
    # made-up uploads: the label follows the first feature
    lines = [(f"up/{k}.libsvm", n, f"{n % 2} 1:{n % 2 * 3 + (n % 7) / 4} {2 + n % 5}:1") for k in range(12) for n in range(1, 61)]
    spark.sparkContext.setJobGroup("uploads", "uploads")
    report, _ = classify_libsvm_lines(spark, spark.createDataFrame(lines, "file_name string, line_no int, line string"), str(tmp_path / "work"))
    found = report.collect()
    jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup("uploads"))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(found) == 12 and all(r["rows"] == 60 and r["accuracy"] > 0.9 for r in found)
    assert jobs < 60  # steps of the optimiser need no jobs, so nothing of them passes through the driver
