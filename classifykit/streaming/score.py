"""Scoring new requests as they arrive, with a model fitted once.

The fitted model (fill values, category lists, encoder and classifier) is
built before the stream starts and reused by every micro-batch. Exact
repeat rows are dropped by request id across batches, and the file sink
records committed batches in its own metadata, so a restart neither skips
nor repeats a request.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from classifykit.operators.models import TrainedModel, score
from classifykit.streaming.files import file_stream


def start_scoring(
    spark: SparkSession,
    model: TrainedModel,
    folder: str,
    schema: T.StructType,
    checkpoint: str,
    table: str,
    key: str = "request_id",
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Score parquet request files landing in ``folder`` into ``table``."""
    src = file_stream(spark, files_per_batch).schema(schema).parquet(folder).dropDuplicates([key])
    scored = score(model, src, keep=[key], cleaned=False).select(F.col(key), "predicted", "probability")
    return scored.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", table).outputMode("append").start()
