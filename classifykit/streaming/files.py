"""The file source that the streams of this package share."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader


def file_stream(spark: SparkSession, files_per_batch: int | None = None) -> DataStreamReader:
    """A reader that takes all waiting files in one micro-batch, or at most ``files_per_batch``."""
    reader = spark.readStream
    return reader if files_per_batch is None else reader.option("maxFilesPerTrigger", files_per_batch)
