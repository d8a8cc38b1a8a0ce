import csv
import datetime
import math
import os
import tempfile
from decimal import Decimal

import pytest

from classifykit.plans.ingest import ingest_csv_uploads, merge_by_key
from classifykit.sources.csv import read_csv, write_csv, write_predictions

SCHEMA = "id bigint, t string, x double, d decimal(12,2), ts timestamp_ntz, day date, ok boolean"


def sample(spark):
    # made-up rows: empty text, null, quotes, commas, a line break, NaN, non-ASCII and trailing space
    rows = [
        (1, "", 1.5, Decimal("0.01"), datetime.datetime(2025, 1, 1, 1, 2, 3, 456789), datetime.date(2025, 1, 2), True),
        (2, None, float("nan"), None, None, None, None),
        (3, 'say "hi", then\nleave', -2.0, Decimal("12345.67"), datetime.datetime(2026, 6, 30, 23, 59, 59), datetime.date(2026, 6, 30), False),
        (4, "wéb declined ", None, Decimal("0.00"), datetime.datetime(2025, 3, 1), datetime.date(2025, 3, 1), None),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b
    return a == b


def test_declared_round_trip_keeps_every_value(spark):
    df = sample(spark)
    folder = os.path.join(tempfile.mkdtemp(prefix="csv-"), "in")
    write_csv(df.repartition(2), folder)
    out = os.path.join(tempfile.mkdtemp(prefix="csv-"), "t")
    back = ingest_csv_uploads(spark, folder, df.schema, f"{out}/table", f"{out}/bad")
    got = {r["id"]: tuple(r) for r in back.collect()}
    for r in df.collect():
        assert all(same(x, y) for x, y in zip(got[r["id"]], tuple(r)))
    assert spark.read.parquet(f"{out}/bad").count() == 0


def test_unparseable_rows_go_to_quarantine(spark):
    folder = tempfile.mkdtemp(prefix="csv-bad-")
    with open(os.path.join(folder, "a.csv"), "w") as fh:
        fh.write("id,t,x,d,ts,day,ok\n1,a,1.0,2.00,2025-01-01 00:00:00,2025-01-01,true\n2,b,not-a-number,1.00,,,\n")
    out = tempfile.mkdtemp(prefix="csv-out-")
    good = ingest_csv_uploads(spark, folder, sample(spark).schema, f"{out}/t", f"{out}/q")
    assert [r["id"] for r in good.collect()] == [1]
    bad = spark.read.parquet(f"{out}/q").collect()
    assert len(bad) == 1 and bad[0]["file"].endswith("a.csv")


def test_inferred_types(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="csv-inf-"), "in")
    write_csv(sample(spark).coalesce(1), folder)
    types = dict(read_csv(spark, folder).dtypes)
    assert types["id"] == "int" and types["x"] == "double" and types["d"] == "double"
    assert types["ok"] == "boolean" and types["day"] == "date" and types["t"] == "string"


def test_predictions_export_and_merge(spark):
    scored = spark.createDataFrame([(1, "a ", [0.25, 0.75]), (2, "é", [1.0, 0.0])], "id bigint, actual string, probability array<double>")
    back = write_predictions(scored, os.path.join(tempfile.mkdtemp(prefix="pred-"), "out"))
    assert sorted(tuple(r) for r in back.collect()) == [("1", "a ", "[0.25,0.75]"), ("2", "é", "[1.0,0.0]")]
    root = os.path.join(tempfile.mkdtemp(prefix="merge-"), "t")
    first = spark.createDataFrame([(1, 1, 0.5), (1, 2, 0.1), (1, 2, 0.1)], "run_id bigint, request_id bigint, p double")
    second = spark.createDataFrame([(1, 2, 0.9), (2, 1, 0.3)], "run_id bigint, request_id bigint, p double")
    merge_by_key(spark, root, first, ["run_id", "request_id"])
    merge_by_key(spark, root, second, ["run_id", "request_id"])
    again = merge_by_key(spark, root, second, ["run_id", "request_id"])
    assert sorted(tuple(r) for r in again.collect()) == [(1, 1, 0.5), (1, 2, 0.9), (2, 1, 0.3)]


def test_merge_fails_on_an_unreadable_table_instead_of_starting_anew(spark, tmp_path):
    # A file that is no Parquet, made up to stand for a damaged table.
    (tmp_path / "version=0").mkdir()
    (tmp_path / "version=0" / "part-0.parquet").write_bytes(b"not a table" * 10)
    with pytest.raises(Exception):
        merge_by_key(spark, str(tmp_path), spark.createDataFrame([(1, "a")], "id int, v string"), ["id"])
    assert [p.name for p in tmp_path.iterdir()] == ["version=0"]


def test_tasks_share_a_file_whose_fields_span_lines(spark, tmp_path):
    # made-up notes: quotes, commas and line breaks, some of them longer than a task's part of the file
    notes = ['say "hi",\nthen leave', "plain", '5" pipe', "\n".join(f'line {i}, "quoted"' for i in range(40)), ""]
    with open(tmp_path / "notes.csv", "w", newline="") as fh:
        writer = csv.writer(fh, lineterminator="\r\n")
        writer.writerow(["id", "notes"])
        writer.writerows((i, notes[i % len(notes)]) for i in range(200))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300b")
    try:
        rows = read_csv(spark, str(tmp_path))
        assert rows.dtypes == [("id", "int"), ("notes", "string")]
        assert rows.rdd.getNumPartitions() > 10
        assert sorted((r["id"], r["notes"] or "") for r in rows.collect()) == [(i, notes[i % len(notes)]) for i in range(200)]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
