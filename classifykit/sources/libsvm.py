"""LIBSVM text: parsing with quarantine, writing and reading back.

A LIBSVM line is ``label index:value ...`` with 1-based, strictly
increasing indices. Parsing runs as column expressions over a table of
(file_name, line_no, line) rows, so malformed lines are found in parallel
and sent to quarantine with their reason instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

LINE_COLS = ["file_name", "line_no", "line"]
SUPPORTED = {"csv": "csv", "xlsx": "excel", "xls": "excel", "txt": "libsvm", "data": "libsvm", "libsvm": "libsvm"}


def extension(path: Column) -> Column:
    """Text after the last dot, lower-cased ('' when there is none)."""
    name = F.element_at(F.split(path, "/"), -1)
    return F.when(F.instr(name, ".") > 0, F.lower(F.element_at(F.split(name, r"\."), -1))).otherwise(F.lit(""))


def upload_format(ext: Column) -> Column:
    """How an upload is read from its extension; null when unsupported."""
    m = F.create_map(*[x for k, v in SUPPORTED.items() for x in (F.lit(k), F.lit(v))])
    return F.element_at(m, ext)


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Text files of a folder as (file_name, line_no, line), line numbers
    1-based. Each file is read whole by one task, which is what keeps the
    line order; the lines are then exploded and processed in parallel."""
    files = spark.read.option("recursiveFileLookup", "true").text(folder, wholetext=True)
    files = files.select(F.col("_metadata.file_path").alias("file_name"), F.col("value"))
    body = F.regexp_replace(F.col("value"), r"\n$", "")
    return files.select("file_name", F.posexplode(F.split(body, "\n")).alias("pos", "line")).select(
        "file_name", (F.col("pos") + 1).cast("int").alias("line_no"), F.regexp_replace("line", "\r$", "").alias("line")
    )


def _number(text: Column) -> Column:
    """A finite double from decimal text, else null; Java's type suffixes and hexadecimal forms are no numbers here."""
    v = F.when(text.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"), text.try_cast("double"))
    return F.when(F.abs(v) < F.lit(float("inf")), v)


def classify_lines(lines: DataFrame, whole_labels: bool = False) -> DataFrame:
    """Add ``outcome`` (skipped, rejected or accepted), ``reason``, and for
    accepted lines ``label``, ``indices`` (0-based) and ``values``. With
    ``whole_labels``, lines with a fractional label are rejected too.

    The token shape is checked with one regular expression per line; index
    and value arrays are then built once and checked with single passes.
    """
    trimmed = F.regexp_replace(F.col("line"), r"^[ \t]+|[ \t]+$", "")
    tokens = F.split(trimmed, r"[ \t]+")
    pairs = F.slice(tokens, 2, F.greatest(F.size(tokens) - 1, F.lit(0)))
    staged = lines.select(
        *lines.columns,
        ((trimmed == "") | trimmed.startswith("#")).alias("__skip"),
        trimmed.rlike(r"^\S+([ \t]+[0-9]+:[^\s:]+)*$").alias("__shape"),
        _number(F.element_at(tokens, 1)).alias("__label"),
        F.transform(pairs, lambda t: F.substring_index(t, ":", 1).try_cast("int")).alias("__idx"),
        F.transform(pairs, lambda t: _number(F.substring_index(t, ":", -1))).alias("__val"),
    )
    idx_ok = F.coalesce(F.array_min("__idx"), F.lit(1)) >= 1
    idx_whole = ~F.exists("__idx", lambda i: i.isNull())
    val_ok = ~F.exists("__val", lambda v: v.isNull())
    increasing = F.aggregate(
        "__idx",
        F.struct(F.lit(0).alias("prev"), F.lit(True).alias("ok")),
        lambda acc, i: F.struct(i.alias("prev"), (acc["ok"] & (i > acc["prev"])).alias("ok")),
        lambda acc: acc["ok"],
    )
    reason = (
        F.when(F.col("__skip"), F.lit(None))
        .when(F.col("__label").isNull(), F.lit("label is not a number"))
        .when(~F.col("__shape") | ~idx_whole, F.lit("token is not index:value"))
        .when(~idx_ok, F.lit("index below 1"))
        .when(~val_ok, F.lit("value is not a number"))
        .when(~increasing, F.lit("indices not strictly increasing"))
        .when(F.lit(whole_labels) & (F.col("__label") != F.floor("__label")), F.lit("fractional label"))
    )
    out = staged.withColumn("reason", reason)
    outcome = F.when(F.col("__skip"), "skipped").when(F.col("reason").isNotNull(), "rejected").otherwise("accepted")
    out = out.withColumn("outcome", outcome)
    acc = F.col("outcome") == "accepted"
    return out.select(
        *lines.columns,
        "outcome",
        "reason",
        F.when(acc, F.col("__label")).alias("label"),
        F.when(acc, F.transform("__idx", lambda i: i - 1)).alias("indices"),
        F.when(acc, F.col("__val")).alias("values"),
    )


def parse_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted rows, quarantined rows) of LIBSVM lines.

    Accepted: file_name, line_no, label, indices, values. Quarantined:
    file_name, line_no, line, reason.
    """
    return split_classified(classify_lines(lines))


def split_classified(c: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted rows, quarantined rows) of already classified lines."""
    accepted = c.filter(F.col("outcome") == "accepted").select(
        "file_name", F.col("line_no").cast("int"), "label", "indices", "values"
    )
    quarantined = c.filter(F.col("outcome") == "rejected").select("file_name", "line_no", "line", "reason")
    return accepted, quarantined


def file_summary(lines: DataFrame) -> DataFrame:
    """Per file: lines by outcome, width (largest accepted index, 1-based)
    and the distinct accepted labels in ascending order."""
    c = classify_lines(lines)
    counts = c.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum((F.col("outcome") == "skipped").cast("long")).alias("skipped"),
        F.sum((F.col("outcome") == "rejected").cast("long")).alias("rejected"),
        F.sum((F.col("outcome") == "accepted").cast("long")).alias("accepted"),
        F.max(F.array_max("indices") + 1).alias("width"),
    )
    labels = (
        c.filter(F.col("outcome") == "accepted")
        .select("file_name", "label")
        .distinct()
        .groupBy("file_name")
        .agg(F.array_sort(F.collect_list("label")).alias("labels"))
    )
    return counts.join(labels, "file_name", "left").select(
        "file_name",
        *[F.col(x).cast("bigint") for x in ["lines", "skipped", "rejected", "accepted"]],
        F.col("width").cast("int"),
        F.coalesce("labels", F.array().cast("array<double>")).alias("labels"),
    )


def label_classes(accepted: DataFrame) -> DataFrame:
    """Per (file, label): lines, whether the label is a whole number, and
    its class id (whole labels numbered 0.. in ascending order per file)."""
    counts = accepted.groupBy("file_name", "label").agg(F.count(F.lit(1)).alias("n"))
    valid = F.col("label") == F.floor("label")
    w = Window.partitionBy("file_name", valid).orderBy("label")
    return counts.select(
        "file_name",
        "label",
        F.when(valid, F.dense_rank().over(w) - 1).cast("int").alias("class_id"),
        F.col("n").cast("bigint"),
        valid.alias("valid"),
    )


def to_text(label: Column, indices: Column, values: Column) -> Column:
    """One LIBSVM line from 0-based indices and values (1-based on disk)."""
    pairs = F.transform(F.arrays_zip(indices.alias("i"), values.alias("v")), lambda p: F.concat((p["i"] + 1).cast("string"), F.lit(":"), p["v"].cast("string")))
    return F.concat_ws(" ", label.cast("string"), pairs)


def dense_to_text(label: Column, features: Column) -> Column:
    """One LIBSVM line from a dense array, non-zero entries only."""
    kept = F.filter(F.transform(features, lambda v, i: F.struct(i.alias("i"), v.alias("v"))), lambda p: p["v"] != 0.0)
    return to_text(label, F.transform(kept, lambda p: p["i"]), F.transform(kept, lambda p: p["v"]))


def read_libsvm(spark: SparkSession, path: str, num_features: int) -> DataFrame:
    """Spark's LIBSVM reader with a declared width (no inference pass)."""
    return spark.read.format("libsvm").option("numFeatures", int(num_features)).load(path)


def sparse_to_dense(indices: Column, values: Column, width: int | Column) -> Column:
    """Dense array<double> of ``width`` from 0-based indices and values."""
    m = F.map_from_arrays(indices, values)
    w = width if isinstance(width, Column) else F.lit(int(width))
    return F.transform(F.sequence(F.lit(0), w - 1), lambda i: F.coalesce(F.element_at(m, i), F.lit(0.0)))
