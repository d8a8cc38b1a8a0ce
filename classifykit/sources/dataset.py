"""Read an upload by its format: CSV, LIBSVM, or spreadsheet cells."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from classifykit.sources.csv import read_csv
from classifykit.sources.libsvm import SUPPORTED, read_libsvm


def format_of(path: str) -> str | None:
    """How a file is read from its lower-cased last extension; None if unsupported."""
    name = path.rstrip("/").rsplit("/", 1)[-1]
    ext = name.rsplit(".", 1)[-1].lower() if "." in name else ""
    return SUPPORTED.get(ext)


def read_dataset(spark: SparkSession, path: str, format: str | None = None, **options) -> DataFrame:
    """Load an upload: ``format`` overrides the extension.

    csv: header and inferred types (or ``schema=``); libsvm: Spark's LIBSVM
    reader (give ``num_features=`` to skip the width-finding pass); excel:
    workbooks must arrive as stored cells, read with
    :mod:`classifykit.sources.sheets`.
    """
    fmt = format or format_of(path)
    if fmt == "csv":
        return read_csv(spark, path, options.get("schema"))
    if fmt == "libsvm":
        n = options.get("num_features")
        if n is None:
            return spark.read.format("libsvm").load(path)
        return read_libsvm(spark, path, int(n))
    if fmt == "excel":
        raise ValueError(f"{path}: spreadsheets are read from their stored cells (classifykit.sources.sheets), not as files")
    raise ValueError(f"{path}: unsupported file type")
