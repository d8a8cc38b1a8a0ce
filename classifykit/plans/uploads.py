"""Jobs over uploaded files: LIBSVM lines and format detection.

``svm_lines`` holds upload files as (file_name, line_no, line) rows; the
same jobs run on files read from a folder with
:func:`classifykit.sources.libsvm.read_lines`.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from classifykit.functions.columns import split_fraction
from classifykit.operators.grouped_logistic import fit_logistic_groups, score_logistic_groups
from classifykit.operators.grouped_tree import fit_tree_groups, score_tree_groups
from classifykit.operators.models import LOGISTIC, TREE
from classifykit.session import materialize, shared_dir
from classifykit.sources import libsvm as L
from classifykit.sources.tables import read_table

RATIO = 0.7
SEED = 42
GROUPED = {LOGISTIC: (fit_logistic_groups, score_logistic_groups), TREE: (fit_tree_groups, score_tree_groups)}


def svm_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "svm_lines")


def parse_libsvm_lines(spark: SparkSession, base: str, quarantine: str | None = None) -> DataFrame:
    """Accepted LIBSVM lines as labelled sparse rows (0-based indices);
    rejected lines go to ``quarantine`` with file, line and reason (by default
    a new folder under the shared checkpoint folder)."""
    # parse once: the quarantine write and the accepted rows share the result
    classified = L.classify_lines(svm_lines(spark, base)).persist(StorageLevel.MEMORY_AND_DISK)
    accepted, quarantined = L.split_classified(classified)
    quarantined.write.parquet(quarantine or shared_dir(spark, "libsvm-quarantine"))
    return accepted


def libsvm_file_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per upload file: line counts by outcome, width and labels present."""
    return L.file_summary(svm_lines(spark, base))


def encode_numeric_target(spark: SparkSession, base: str) -> DataFrame:
    """Per file and label: class id 0..n-1 for whole labels in ascending
    order; fractional labels are not classes (class_id null, valid false)."""
    accepted, _ = L.parse_lines(svm_lines(spark, base))
    return L.label_classes(accepted)


def detect_upload_format(spark: SparkSession, base: str) -> DataFrame:
    """How each uploaded path is read, by extension; null when unsupported."""
    paths = (
        svm_lines(spark, base)
        .select(F.col("file_name").alias("path"))
        .union(read_table(spark, base, "sheet_cells").select(F.col("workbook").alias("path")))
        .distinct()
    )
    ext = L.extension(F.col("path"))
    return paths.select("path", ext.alias("extension"), L.upload_format(ext).alias("format"))


def _sparse(vectors: Column) -> list[Column]:
    """``indices`` and ``values`` of an ML vector column."""
    v = F.unwrap_udt(vectors)
    dense = F.sequence(F.lit(0), F.size(v["values"]) - 1)
    return [F.coalesce(v["indices"], dense).alias("indices"), v["values"].alias("values")]


def classify_libsvm_lines(spark: SparkSession, lines: DataFrame, work: str, model: str = LOGISTIC) -> tuple[DataFrame, DataFrame]:
    """Train one model per LIBSVM upload file on its hash split, for all files in the same jobs.

    Lines are parsed (bad ones quarantined under ``work``), each file's accepted
    lines written as LIBSVM text with the file's own labels and read back with
    Spark's LIBSVM reader. Returns (per-file report, unsupported files); the
    unsupported ones are also written under ``work``. A file without an accepted
    line is reported with no rows and no width. accuracy is null where a file has
    no test lines, no training lines or fewer than two labels; a test line whose
    label no training line has counts as wrong.
    """
    ext = L.extension(F.col("file_name"))
    fmt = L.upload_format(ext)
    lines.filter(fmt.isNull() | (fmt != "libsvm")).select("file_name", ext.alias("extension")).distinct().write.parquet(f"{work}/unsupported")
    readable = lines.filter(fmt == "libsvm")
    classified = L.classify_lines(readable, whole_labels=True).persist(StorageLevel.MEMORY_AND_DISK)
    accepted, quarantined = L.split_classified(classified)
    quarantined.write.parquet(f"{work}/quarantine")
    key = F.concat(F.col("file_name"), F.lit(":"), F.col("line_no").cast("string"))
    side = F.when(split_fraction(key, SEED) < RATIO, "train").otherwise("test")
    text = L.to_text(F.col("label"), F.col("indices"), F.col("values")).alias("value")
    accepted.select(F.md5("file_name").alias("file_key"), side.alias("side"), text).write.partitionBy("file_key", "side").text(f"{work}/libsvm")
    sizes = accepted.groupBy("file_name", F.md5("file_name").alias("file_key")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.max(F.array_max("indices") + 1).alias("width"),
        F.sum((side == "test").cast("long")).alias("rows_tested"),
        (F.countDistinct("label") > 1).alias("several"),
    )
    sizes = materialize(readable.select("file_name").distinct().join(sizes, "file_name", "left"))
    classified.unpersist()

    width = sizes.agg(F.max("width")).first()[0]
    report = sizes.withColumn("accuracy", F.lit(None).cast("double"))
    if width is not None:
        several = sizes.filter("several").select("file_key")
        rows = L.read_libsvm(spark, f"{work}/libsvm", width).join(several, "file_key").select("file_key", "side", "label", *_sparse(F.col("features")))
        fit, predict = GROUPED[model]
        scored = predict(fit(rows.filter("side = 'train'"), "file_key", "label"), rows.filter("side = 'test'"), "file_key")
        right = scored.groupBy("file_key").agg(F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"))
        report = sizes.join(right, "file_key", "left")
    report = report.select("file_name", F.coalesce("rows", F.lit(0)).alias("rows"), F.col("width").cast("int"), F.coalesce("rows_tested", F.lit(0)).alias("rows_tested"), "accuracy")
    return report, spark.read.schema("file_name string, extension string").parquet(f"{work}/unsupported")


def classify_libsvm_uploads(spark: SparkSession, base: str) -> DataFrame:
    """Per LIBSVM upload file: accepted rows, width, test rows and test
    accuracy of a logistic model trained on the file's own split."""
    return classify_libsvm_lines(spark, svm_lines(spark, base), shared_dir(spark, "libsvm-uploads"))[0]


def classify_libsvm_uploads_tree(spark: SparkSession, base: str) -> DataFrame:
    """The same report for a decision tree of depth 5 per file."""
    return classify_libsvm_lines(spark, svm_lines(spark, base), shared_dir(spark, "libsvm-uploads"), TREE)[0]


def libsvm_round_trip_vectors(spark: SparkSession, base: str, width: int = 24, buckets: int | None = None) -> DataFrame:
    """Write labelled dense vectors as LIBSVM text (non-zero entries only)
    and read them back as dense vectors of the declared width.

    LIBSVM lines carry no key, so rows are written to hash buckets in key
    order (one file per bucket) and matched back by (bucket, line number).
    """
    from classifykit.plans.vectors import KEY, raw_vectors, usable

    src = usable(raw_vectors(spark, base))
    n_buckets = buckets or max(1, spark.sparkContext.defaultParallelism)
    src = src.withColumn("bucket", F.pmod(F.xxhash64(KEY), F.lit(n_buckets)).cast("int"))
    folder = shared_dir(spark, "libsvm-round-trip")
    (
        src.select("bucket", KEY, L.dense_to_text(F.col("label"), F.col("features")).alias("value"))
        .repartition(n_buckets, "bucket")
        .sortWithinPartitions("bucket", KEY)
        .select("bucket", "value")
        .write.partitionBy("bucket")
        .text(folder)
    )
    lines = spark.read.text(folder, wholetext=True).select(
        F.col("bucket").cast("int"), F.posexplode(F.split(F.regexp_replace("value", r"\n$", ""), "\n")).alias("pos", "line")
    )
    parsed = L.classify_lines(lines.select(F.col("bucket").alias("file_name"), (F.col("pos") + 1).alias("line_no"), "line"))
    from pyspark.sql import Window

    keys = src.select("bucket", KEY).withColumn("line_no", F.row_number().over(Window.partitionBy("bucket").orderBy(KEY)))
    back = parsed.filter(F.col("outcome") == "accepted").select(
        F.col("file_name").alias("bucket"), "line_no", "label", L.sparse_to_dense(F.col("indices"), F.col("values"), width).alias("features")
    )
    return keys.join(back, ["bucket", "line_no"]).select(KEY, "label", "features")


# ------------------------------------------------------- reference SQL (DuckDB)

DETECT_UPLOAD_FORMAT_SQL = """
WITH p AS (SELECT file_name AS path FROM svm_lines UNION SELECT workbook FROM sheet_cells),
e AS (SELECT path, lower(regexp_extract(path, '\\.([^./]*)$', 1)) AS extension FROM p)
SELECT path, extension,
       CASE extension WHEN 'csv' THEN 'csv' WHEN 'xlsx' THEN 'excel' WHEN 'xls' THEN 'excel'
                      WHEN 'txt' THEN 'libsvm' WHEN 'data' THEN 'libsvm' WHEN 'libsvm' THEN 'libsvm' END AS format
FROM e
"""
