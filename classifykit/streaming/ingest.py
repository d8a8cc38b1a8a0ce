"""Incremental ingest of uploaded files: CSV requests and LIBSVM text.

Sources track processed files in the checkpoint folder, so every file is
taken once even across stops and restarts. Each micro-batch writes its
accepted and quarantined rows under folders named by the batch id; a batch
replayed after a failure overwrites its own folders, so nothing is added
twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from classifykit.sources import libsvm as L
from classifykit.sources.csv import parse_records, split_parsed, with_corrupt
from classifykit.sources.csv_records import csv_lines, csv_records
from classifykit.streaming.files import file_stream


def _per_batch(table: str, quarantine: str, split):
    def write(batch: DataFrame, batch_id: int) -> None:
        good, bad = split(batch)
        good.write.mode("overwrite").parquet(f"{table}/batch={batch_id:012d}")
        bad.write.mode("overwrite").parquet(f"{quarantine}/batch={batch_id:012d}")

    return write


def start_csv_ingest(
    spark: SparkSession, folder: str, schema: T.StructType, checkpoint: str, table: str, quarantine: str, files_per_batch: int | None = None
) -> StreamingQuery:
    """Append CSV request files landing in ``folder`` to ``table``."""
    src = csv_lines(file_stream(spark, files_per_batch), folder)

    def split(batch: DataFrame):
        return split_parsed(parse_records(csv_records(batch), with_corrupt(schema)), schema)

    return src.writeStream.option("checkpointLocation", checkpoint).foreachBatch(_per_batch(table, quarantine, split)).start()


def _strip_scheme(path: str) -> str:
    """A local path without its 'file:' scheme (other schemes are kept)."""
    for prefix in ("file://", "file:"):
        if path.startswith(prefix):
            return path[len(prefix):]
    return path


def _local_path(path: F.Column) -> F.Column:
    return F.regexp_replace(path, r"^file:(//)?", "")


def _escape(text: str) -> str:
    out = []
    for ch in text:
        out.append("\\" + ch if ch in r".^$*+?()[]{}|\\" else ch)
    return "".join(out)


def start_libsvm_ingest(
    spark: SparkSession, folder: str, checkpoint: str, table: str, quarantine: str, files_per_batch: int | None = None
) -> StreamingQuery:
    """Parse LIBSVM files landing in ``folder`` into labelled sparse rows;
    bad lines go to ``quarantine`` with file, line number and reason."""
    files = (
        file_stream(spark, files_per_batch)
        .option("recursiveFileLookup", "true")
        .text(folder, wholetext=True)
        .select(F.col("_metadata.file_path").alias("path"), "value")
    )
    body = F.regexp_replace(F.col("value"), r"\n$", "")
    lines = files.select(
        F.regexp_replace(_local_path(F.col("path")), "^" + _escape(_strip_scheme(folder).rstrip("/")) + "/", "").alias("file_name"),
        F.posexplode(F.split(body, "\n")).alias("pos", "line"),
    ).select("file_name", (F.col("pos") + 1).cast("int").alias("line_no"), F.regexp_replace("line", "\r$", "").alias("line"))
    return lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(_per_batch(table, quarantine, L.parse_lines)).start()


def batches_table(spark: SparkSession, table: str, schema: T.StructType | None = None) -> DataFrame:
    """All rows written by the micro-batches of an ingest stream."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table).drop("batch")
