"""Tables and folders that the corpus operators keep between phases."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from classifykit.session import ensure_checkpoint_dir, shared_dir

_SPARING = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",  # what a job returns or writes replaces its shuffles
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",  # the texts that a Python task holds at once
}
_written: ContextVar[list[str] | None] = ContextVar("written", default=None)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder of tables."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _ready(spark: SparkSession) -> None:
    configured = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not configured and spark.sparkContext.master.split("[")[0] == "local":
        ensure_checkpoint_dir(spark, tempfile.mkdtemp(prefix="corpus-"))


@contextmanager
def sparing(spark: SparkSession) -> Iterator[None]:
    """Jobs started inside hold few texts at once and leave no shuffle files behind."""
    before = {k: spark.conf.get(k) for k in _SPARING}
    try:
        for k, v in _SPARING.items():
            spark.conf.set(k, v)
        yield
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared checkpoint folder and read it back.

    Later phases then neither recompute it nor depend on the executors that
    made it, and read only the columns they use. A temporary folder stands in
    only where everything runs in one local process and no folder is set.
    """
    spark = df.sparkSession
    _ready(spark)
    path = shared_dir(spark, purpose)
    if _written.get() is not None:
        _written.get().append(path)
    with sparing(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def settled(make: Callable[[], DataFrame | tuple[DataFrame, ...]], purpose: str) -> DataFrame | tuple[DataFrame, ...]:
    """Store the tables that ``make`` returns, then remove those that ``make`` itself stored on the way."""
    written: list[str] = []
    outer = _written.set(written)
    try:
        made = make()
    finally:
        _written.reset(outer)
    several = isinstance(made, tuple)
    kept = tuple(stored(df, purpose) for df in (made if several else (made,)))
    spark = kept[0].sparkSession
    for path in map(spark._jvm.org.apache.hadoop.fs.Path, written):
        path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)
    return kept if several else kept[0]
