"""Profiling of an uploaded table before cleaning.

Most profiles are one or two aggregate passes: wide tables are unpivoted into
(column, value) pairs so a single grouped aggregate with map-side combining
covers every column. Missing values are counted column by column.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from classifykit.functions.columns import as_category_text, quote


def overview(df: DataFrame, file_type: str) -> DataFrame:
    """rows, columns and the format the table was read from."""
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(
        "rows", F.lit(len(df.columns)).cast("int").alias("columns"), F.lit(file_type).alias("file_type")
    )


def preview(df: DataFrame, n: int = 30, order_by: list[str] | None = None) -> DataFrame:
    """``n`` actual rows; in key order when ``order_by`` is given."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def missing_counts(df: DataFrame) -> DataFrame:
    """Per column: nulls, NaNs (floating columns), blank texts (empty or
    white space only) and exact distinct non-null values.

    Each column is counted on its own, so a task holds the distinct values of
    one column at a time and reads nothing else."""
    counts = []
    for f in df.schema.fields:
        c = F.col(quote(f.name))
        floating = isinstance(f.dataType, (T.DoubleType, T.FloatType))
        text = isinstance(f.dataType, T.StringType)
        counts.append(
            df.agg(
                F.count_if(c.isNull()).alias("nulls"),
                F.count_if(F.isnan(c) if floating else F.lit(False)).alias("nans"),
                F.count_if(c.rlike(r"^\s*$") if text else F.lit(False)).alias("blanks"),
                F.countDistinct(c).alias("distinct_values"),
            ).select(F.lit(f.name).alias("column"), "nulls", "nans", "blanks", "distinct_values")
        )
    return reduce(DataFrame.unionByName, counts)


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """Rows per exact value (null its own value) and share of all rows."""
    counts = df.groupBy(F.col(quote(col))).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    return counts.select(F.col(quote(col)), F.col("n").cast("bigint"), (F.col("n") / total).alias("share"))


def text_pairs(df: DataFrame, cols: list[str], fill: str = "Unknown") -> DataFrame:
    """(column, value) pairs with each categorical value as filled text."""
    return df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column"), as_category_text(F.col(quote(c)), fill).alias("value")) for c in cols])).alias(
            "kv"
        )
    ).select("kv.column", "kv.value")


def category_values(df: DataFrame, cols: list[str], limit: int = 200, fill: str = "Unknown") -> DataFrame:
    """Sorted distinct values per categorical feature, the first ``limit``
    kept: column, position, value. A feature without values offers only the
    fill value. The per-column limit is applied map-side before the shuffle."""
    pairs = text_pairs(df, cols, fill).distinct()
    w = Window.partitionBy("column").orderBy("value")
    ranked = pairs.withColumn("position", (F.row_number().over(w) - 1).cast("int")).filter(F.col("position") < limit)
    spark = df.sparkSession
    names = spark.createDataFrame([(c, 0, fill) for c in cols], "column string, position int, value string")
    empty = names.join(ranked.select("column").distinct(), "column", "left_anti")
    return ranked.select("column", "position", "value").unionByName(empty)


def exact_cardinality(df: DataFrame, cols: list[str], limit: int = 10000, fill: str = "Unknown") -> DataFrame:
    """Exact distinct filled values per feature and whether it exceeds ``limit``."""
    pairs = text_pairs(df, cols, fill).distinct()
    counts = pairs.groupBy("column").agg(F.count(F.lit(1)).cast("bigint").alias("distinct_values"))
    return counts.select("column", "distinct_values", (F.col("distinct_values") > F.lit(limit)).alias("over_limit"))


def approx_cardinality(df: DataFrame, cols: list[str], rsd: float = 0.02, exact_below: int = 100, fill: str = "Unknown") -> DataFrame:
    """Distinct values per feature estimated with HyperLogLog++ in one pass.

    Columns whose estimate is small are then counted exactly in a second
    pass restricted to them; their few distinct values collapse map-side,
    so that pass shuffles almost nothing.
    """
    est = df.agg(*[F.approx_count_distinct(as_category_text(F.col(quote(c)), fill), rsd).alias(f"e{i}") for i, c in enumerate(cols)]).first()
    approx = {c: int(est[f"e{i}"]) for i, c in enumerate(cols)}
    small = [c for c, v in approx.items() if v <= 2 * exact_below]
    exact = {}
    if small:
        for r in exact_cardinality(df, small, fill=fill).collect():
            exact[r["column"]] = int(r["distinct_values"])
    rows = [(c, exact.get(c, approx[c])) for c in cols]
    return df.sparkSession.createDataFrame(rows, "column string, approx_distinct bigint")


def latest_rows(df: DataFrame, key: str, time_col: str, tie_col: str | None = None, full_ties: bool = False) -> DataFrame:
    """One row per key: the latest ``time_col``; ties by ``tie_col`` text
    ascending with nulls last. With ``full_ties`` any remaining tie is broken
    by the other columns in table order (ascending, nulls last), so the
    choice never depends on row order. The per-key limit runs map-side first."""
    order = [F.col(quote(time_col)).desc()]
    if tie_col:
        order.append(F.col(quote(tie_col)).asc_nulls_last())
    if full_ties:
        order += [F.col(quote(c)).asc_nulls_last() for c in df.columns if c not in (key, time_col, tie_col)]
    w = Window.partitionBy(F.col(quote(key))).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") == 1).drop("__rn")
