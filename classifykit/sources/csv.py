"""CSV uploads: inferred reads, declared reads with quarantine, and writes.

Quoting follows RFC 4180 (a quote inside a field is doubled) and fields may
span lines. White space is never trimmed, so text such as 'declined '
survives a round trip byte for byte. Large files are read by several tasks.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from classifykit.sources.csv_records import FILE, RECORD, csv_lines, csv_records

CORRUPT = "_corrupt_record"
# A quoted empty field ("") would otherwise read back as null, because it
# equals the null marker (an unquoted empty field); it is read as this marker
# and turned back into empty text.
EMPTY_MARK = "\u0000"

_COMMON = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "nanValue": "NaN",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
    "dateFormat": "yyyy-MM-dd",
}


def restore_empty(df: DataFrame) -> DataFrame:
    """Empty text for fields that were written as a quoted empty string."""
    text = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType) and f.name != CORRUPT]
    return df.withColumns({c: F.when(F.col(f"`{c}`") == EMPTY_MARK, F.lit("")).otherwise(F.col(f"`{c}`")) for c in text})


def read_options(**options) -> dict:
    opts = dict(_COMMON)
    opts["emptyValue"] = EMPTY_MARK
    opts.update({k: str(v) for k, v in options.items()})
    return opts


def csv_reader(spark: SparkSession, **options):
    return spark.read.options(**read_options(**options))


def parse_records(records: DataFrame, schema: T.StructType | str) -> DataFrame:
    """``_file`` and the fields of each record; text that doesn't fit goes to the ``CORRUPT`` column, if ``schema`` has it."""
    options = read_options(mode="PERMISSIVE", columnNameOfCorruptRecord=CORRUPT, lineSep="\n")
    ddl = schema if isinstance(schema, str) else schema.toDDL()
    return records.select(F.col(FILE).alias("_file"), F.from_csv(RECORD, ddl, options).alias("__row")).select("_file", "__row.*")


def _inferred(spark: SparkSession, names: list[str], records: DataFrame) -> T.StructType:
    """Column types that fit all values."""
    # a first record without values, because the first one decides on the number of columns
    blank = spark.sparkContext.parallelize(["," * (len(names) - 1)], 1)
    reader = csv_reader(spark, header="false", inferSchema="true", lineSep="\n")
    fields = reader.csv(blank.union(records.select(RECORD).rdd.map(lambda r: r[0]))).schema.fields
    return T.StructType([T.StructField(name, f.dataType) for name, f in zip(names, fields)])


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """Read CSV with a header; infer types from all values unless a schema
    is given (inference costs an extra pass over the files)."""
    records = csv_records(csv_lines(spark.read, path))
    if schema is None:
        first = csv_reader(spark).csv(path)  # reads one header
        if not first.columns:
            return first
        schema = _inferred(spark, first.columns, records)
    return restore_empty(parse_records(records, schema).drop("_file"))


def with_corrupt(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField(CORRUPT, T.StringType(), True)])


def split_parsed(parsed: DataFrame, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """(accepted rows, quarantined rows with file, raw text and reason)."""
    bad = F.col(CORRUPT).isNotNull()
    accepted = restore_empty(parsed.filter(~bad).select(*[F.col(f"`{f.name}`") for f in schema.fields]))
    quarantined = parsed.filter(bad).select(
        F.col("_file").alias("file"), F.col(CORRUPT).alias("raw"), F.lit("field does not parse to its declared type").alias("reason")
    )
    return accepted, quarantined


def read_csv_checked(spark: SparkSession, path: str, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """Read with a declared schema; returns (accepted rows, quarantined rows).

    A row is accepted when every field parses to its declared type or is
    empty; anything else goes to quarantine with its file, raw text and reason.
    """
    parsed = parse_records(csv_records(csv_lines(spark.read, path)), with_corrupt(schema))
    # parse once: both results share it
    return split_parsed(parsed.persist(StorageLevel.MEMORY_AND_DISK), schema)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a CSV folder with a header and no index column."""
    opts = {k: v for k, v in _COMMON.items() if k not in ("multiLine", "nanValue")}
    df.write.mode(mode).options(**opts).csv(path)


def write_predictions(scored: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write scored rows as UTF-8 CSV (arrays as JSON text) and return the
    folder as read back, every field as text."""
    flat = scored.select(
        *[
            (F.to_json(F.col(f"`{f.name}`")) if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)) else F.col(f"`{f.name}`").cast("string")).alias(
                f.name
            )
            for f in scored.schema.fields
        ]
    )
    write_csv(flat, path, mode)
    schema = T.StructType([T.StructField(f.name, T.StringType(), True) for f in flat.schema.fields])
    return read_csv(scored.sparkSession, path, schema)
