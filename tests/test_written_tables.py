"""Jobs that write rejected rows or unsupported files aside: what the tables hold."""

import tempfile

import pytest
from pyspark.sql import functions as F

from classifykit.plans import runs, uploads


def test_upload_report_has_every_readable_file(spark):
    good = [("a.txt", k + 1, f"{'+1' if k % 2 else '-1'} 1:{k % 2}.5 3:{k}") for k in range(60)]
    lines = good + [("rejected.data", 1, "1 0:5"), ("rejected.data", 2, "x 1:1"), ("one.libsvm", 1, "2 1:1"), ("notes.pdf", 1, "1 1:1")]
    work = tempfile.mkdtemp(prefix="uploads-")
    report, unsupported = uploads.classify_libsvm_lines(spark, spark.createDataFrame(lines, "file_name string, line_no int, line string"), work)
    found = {r.file_name: r for r in report.collect()}
    assert set(found) == {"a.txt", "rejected.data", "one.libsvm"}
    assert (found["a.txt"].rows, found["a.txt"].width, found["a.txt"].accuracy) == (60, 3, 1.0)
    assert tuple(found["rejected.data"])[1:] == (0, None, 0, None)
    assert (found["one.libsvm"].rows, found["one.libsvm"].accuracy) == (1, None)
    assert [tuple(r) for r in unsupported.collect()] == [tuple(r) for r in spark.read.parquet(f"{work}/unsupported").collect()] == [("notes.pdf", "pdf")]
    assert {(r.file_name, r.line_no) for r in spark.read.parquet(f"{work}/quarantine").collect()} == {("rejected.data", 1), ("rejected.data", 2)}


def test_bad_scores_are_set_aside_with_their_reasons(spark, data_dir):
    folder = tempfile.mkdtemp(prefix="scores-") + "/bad"
    report = runs.validate_holdout_scores(spark, f"{data_dir}/sf0.001", folder)
    flags = ["bad_class", "bad_length", "bad_sum", "not_argmax"]
    counted = report.agg(*[F.sum(c).alias(c) for c in flags]).first().asDict()
    held = spark.read.parquet(folder)
    assert {c: held.where(F.array_contains(F.split("reason", ","), c)).count() for c in flags} == {c: n or 0 for c, n in counted.items()}


def test_wide_confusion_counts_refuse_runs_with_more_classes(spark, data_dir):
    with pytest.raises(ValueError, match="classes"):
        runs.confusion_matrix_wide(spark, f"{data_dir}/sf0.001", max_classes=1)
