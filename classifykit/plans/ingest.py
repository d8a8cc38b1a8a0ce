"""Batch ingest of uploaded request files and merging of delivered scores."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from classifykit.sources.csv import read_csv, read_csv_checked


def read_request_csv(spark: SparkSession, folder: str) -> DataFrame:
    """CSV uploads of requests with a header and types inferred from all values."""
    return read_csv(spark, folder)


def ingest_csv_uploads(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    table: str,
    quarantine: str,
    mode: str = "errorifexists",
) -> DataFrame:
    """Read CSV uploads with a declared schema, write accepted rows to
    ``table`` and unreadable rows (file, raw text, reason) to ``quarantine``.

    The same files always produce the same table; with ``mode='overwrite'``
    a rerun replaces the earlier result instead of failing.
    """
    accepted, bad = read_csv_checked(spark, folder, schema)
    accepted.write.mode(mode).parquet(table)
    bad.write.mode(mode).parquet(quarantine)
    return spark.read.parquet(table)


def _versions(spark: SparkSession, root: str) -> list[int]:
    """Committed versions of a versioned table, from its file listing."""
    try:
        files = spark.read.parquet(root).inputFiles()
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):  # no folder, or no file in it yet
            return []
        raise
    found = set()
    for f in files:
        for part in f.split("/"):
            if part.startswith("version=") and part[8:].isdigit():
                found.add(int(part[8:]))
    return sorted(found)


def current_table(spark: SparkSession, root: str) -> DataFrame | None:
    """The latest committed version of a versioned table, or None."""
    vs = _versions(spark, root)
    if not vs:
        return None
    return spark.read.parquet(root).filter(F.col("version") == vs[-1]).drop("version")


def merge_by_key(spark: SparkSession, root: str, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Upsert ``batch`` into the versioned table at ``root`` by ``keys``.

    A delivered row replaces the stored row with the same key; the batch's
    own repeats collapse to one row. The result is appended as a new
    ``version=N`` partition in one committed job, so readers never see a
    half-written table, and re-merging the same batch yields the same rows.
    """
    incoming = batch.dropDuplicates(keys)
    current = current_table(spark, root)
    merged = incoming if current is None else current.join(incoming.select(*keys), keys, "left_anti").unionByName(incoming)
    vs = _versions(spark, root)
    nxt = (vs[-1] + 1) if vs else 0
    merged.withColumn("version", F.lit(nxt)).write.mode("append").partitionBy("version").parquet(root)
    return spark.read.parquet(root).filter(F.col("version") == nxt).drop("version")
