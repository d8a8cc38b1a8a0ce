import os
import tempfile

from pyspark.sql import functions as F

from classifykit.streaming import holdout, ingest

SCHEMA = "run_id bigint, request_id bigint, label double, prediction double"


def test_running_accuracy_ignores_redeliveries_across_restarts(spark):
    work = tempfile.mkdtemp(prefix="stream-")
    waves = [
        [(1, 1, 1.0, 1.0), (1, 2, 0.0, 1.0), (2, 1, 0.0, 0.0)],
        [(1, 1, 1.0, 1.0), (1, 3, 1.0, 1.0)],  # (1, 1) delivered again
        [(2, 1, 0.0, 0.0), (2, 2, 1.0, 0.0)],  # (2, 1) delivered again
    ]
    schema = spark.createDataFrame([], SCHEMA).schema
    for rows in waves:
        spark.createDataFrame(rows, SCHEMA).write.mode("append").parquet(f"{work}/in")
        q = holdout.start_accuracy(spark, f"{work}/in", schema, f"{work}/ck", f"{work}/out")
        q.processAllAvailable()
        q.stop()
    got = {r["run_id"]: (r["rows_tested"], r["correct"]) for r in holdout.accuracy_table(spark, f"{work}/out").collect()}
    assert got == {1: (3, 2), 2: (2, 1)}


def test_libsvm_files_parsed_once(spark):
    root = tempfile.mkdtemp(prefix="svm-stream-")
    folder = os.path.join(root, "in")
    os.makedirs(os.path.join(folder, "a"))
    batches = [{"a/one.libsvm": "1 1:0.5\n# note\n0 0:1\n"}, {"two.txt": "-1 2:1.5 3:2\n"}]
    for files in batches:
        for name, text in files.items():
            with open(os.path.join(folder, name), "w") as fh:
                fh.write(text)
        q = ingest.start_libsvm_ingest(spark, folder, f"{root}/ck", f"{root}/out", f"{root}/bad")
        q.processAllAvailable()
        q.stop()
    rows = sorted((r["file_name"], r["line_no"], r["label"], r["indices"]) for r in ingest.batches_table(spark, f"{root}/out").collect())
    assert rows == [("a/one.libsvm", 1, 1.0, [0]), ("two.txt", 1, -1.0, [1, 2])]
    bad = spark.read.parquet(f"{root}/bad").select("file_name", "line_no", "reason").collect()
    assert [(r["file_name"], r["line_no"]) for r in bad] == [("a/one.libsvm", 3)]
    assert F is not None
