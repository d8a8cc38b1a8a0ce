"""Running metrics over holdout scores that arrive as a stream of files.

Re-delivered (run, request) pairs are dropped with streaming de-duplication,
whose state lives in the checkpoint folder, so a pair counted before a stop
is not counted again after a restart. Each micro-batch rewrites the small
per-run result table under a folder named by the batch id, which makes a
replayed batch overwrite its own output instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from classifykit.streaming.files import file_stream

KEYS = ["run_id", "request_id"]


def score_stream(spark: SparkSession, folder: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """Parquet score files landing in ``folder`` as a de-duplicated stream."""
    src = file_stream(spark, files_per_batch).schema(schema).parquet(folder)
    return src.dropDuplicates(KEYS)


def _complete_to_table(table: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table}/batch={batch_id:012d}")

    return write


def start_accuracy(spark: SparkSession, folder: str, schema: T.StructType, checkpoint: str, table: str) -> StreamingQuery:
    """Per-run rows tested and correct rows, kept up to date as files land."""
    agg = (
        score_stream(spark, folder, schema)
        .groupBy("run_id")
        .agg(F.count(F.lit(1)).alias("rows_tested"), F.sum((F.col("prediction") == F.col("label")).cast("long")).alias("correct"))
    )
    return agg.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(_complete_to_table(table)).start()


def start_prediction_counts(spark: SparkSession, folder: str, schema: T.StructType, checkpoint: str, table: str) -> StreamingQuery:
    """Per-run counts of each predicted class, kept up to date as files land."""
    agg = score_stream(spark, folder, schema).groupBy("run_id", "prediction").agg(F.count(F.lit(1)).alias("n"))
    return agg.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(_complete_to_table(table)).start()


def latest_result(spark: SparkSession, table: str) -> DataFrame:
    """The result table written by the latest micro-batch."""
    batches = spark.read.parquet(table)
    last = batches.agg(F.max("batch")).first()[0]
    return batches.filter(F.col("batch") == last).drop("batch")


def accuracy_table(spark: SparkSession, table: str) -> DataFrame:
    r = latest_result(spark, table)
    return r.select("run_id", F.col("rows_tested").cast("bigint"), F.col("correct").cast("bigint"), (F.col("correct") / F.col("rows_tested")).alias("accuracy"))


def prediction_counts_table(spark: SparkSession, table: str) -> DataFrame:
    return latest_result(spark, table).select("run_id", "prediction", F.col("n").cast("bigint"))
