"""Column selection, renaming, type roles, casting and imputation.

These steps turn an uploaded table into the cleaned labelled table a model
is trained on: the target is present, numeric features are filled doubles
and categorical features are filled text. Fill values are learned with one
distributed aggregate and kept in a :class:`FeatureSpec`, so the exact same
cleaning can be applied later to new rows.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from classifykit.functions.columns import as_category_text, numeric_or_null, quote
from classifykit.operators.running import running_totals

DEFAULT_FEATURE_COUNT = 8
MISSING_CATEGORY = "Unknown"
_UNSAFE_NAME_CHARS = (" ", "/", "-", ".")


@dataclass(frozen=True)
class FeatureSpec:
    """Roles and learned fill values of a cleaned table.

    ``fills`` maps each numeric feature to the value that replaces its null
    and NaN entries; categorical nulls become ``missing_category``.
    """

    target: str
    numeric: tuple[str, ...]
    categorical: tuple[str, ...]
    fills: dict[str, float] = field(default_factory=dict)
    missing_category: str = MISSING_CATEGORY

    @property
    def features(self) -> tuple[str, ...]:
        return self.numeric + self.categorical

    def with_fills(self, fills: dict[str, float]) -> FeatureSpec:
        return replace(self, fills=dict(fills))


# ---------------------------------------------------------------- selection


def default_features(df: DataFrame, target: str, count: int = DEFAULT_FEATURE_COUNT) -> list[str]:
    """The first ``count`` non-target columns in table order."""
    return [c for c in df.columns if c != target][:count]


def select_features(df: DataFrame, target: str, features: list[str] | None = None) -> DataFrame:
    """Keep the target followed by the features (default: first eight others)."""
    if target not in df.columns:
        raise ValueError(f"target column {target!r} is not in the table")
    feats = list(features) if features is not None else default_features(df, target)
    if not feats:
        raise ValueError("choose at least one feature column")
    missing = [c for c in feats if c not in df.columns]
    if missing:
        raise ValueError(f"feature columns not in the table: {missing}")
    return df.select(*[F.col(quote(c)) for c in [target] + feats])


def safe_name(name: str) -> str:
    """Strip a column name and replace space, '/', '-' and '.' with '_'."""
    out = name.strip()
    for ch in _UNSAFE_NAME_CHARS:
        out = out.replace(ch, "_")
    return out


def dedupe_names(names: list[str], sep: str = ".", start: int = 1) -> list[str]:
    """Make names distinct in order: a name used to its left gets the first
    free suffix ``sep + k`` with k counting from ``start``."""
    used: set[str] = set()
    out = []
    for name in names:
        candidate = name
        k = start
        while candidate in used:
            candidate = f"{name}{sep}{k}"
            k += 1
        used.add(candidate)
        out.append(candidate)
    return out


def safe_names(names: list[str]) -> list[str]:
    """Sanitised, distinct column names (collisions get _2, _3, ...)."""
    return dedupe_names([safe_name(n) for n in names], sep="_", start=2)


def sanitize_columns(df: DataFrame) -> DataFrame:
    """Rename every column to its safe, distinct name in one projection."""
    return df.toDF(*safe_names(df.columns))


# -------------------------------------------------------------------- roles


def is_numeric_type(dt: T.DataType) -> bool:
    return isinstance(dt, T.NumericType)


def column_roles(schema: T.StructType, target: str) -> list[tuple[str, str, str]]:
    """(column, SQL type name, role) for every non-target column in order.

    Every numeric type (tinyint and decimal included) is numeric; text,
    boolean, date and timestamp are categorical. Nested types and intervals
    cannot be features.
    """
    out = []
    for f in schema.fields:
        if f.name == target:
            continue
        dt = f.dataType
        if is_numeric_type(dt):
            role = "numeric"
        elif isinstance(dt, (T.StringType, T.BooleanType, T.DateType, T.TimestampType, T.TimestampNTZType)):
            role = "categorical"
        elif isinstance(dt, (T.ArrayType, T.MapType, T.StructType)) or "interval" in dt.simpleString():
            role = "unsupported"
        else:
            role = "categorical"
        out.append((f.name, dt.simpleString(), role))
    return out


def split_roles(df: DataFrame, target: str, features: list[str]) -> tuple[list[str], list[str]]:
    """Numeric and categorical features, each in selection order."""
    roles = {name: role for name, _, role in column_roles(df.schema, target)}
    bad = [c for c in features if roles.get(c) == "unsupported"]
    if bad:
        raise ValueError(f"columns of unsupported type cannot be features: {bad}")
    numeric = [c for c in features if roles[c] == "numeric"]
    categorical = [c for c in features if roles[c] == "categorical"]
    return numeric, categorical


# ------------------------------------------------------------ row filtering


def target_present(df: DataFrame, target: str) -> Column:
    """True when the target is not null and, for a floating target, not NaN."""
    c = F.col(quote(target))
    dt = df.schema[target].dataType
    if isinstance(dt, (T.DoubleType, T.FloatType)):
        return c.isNotNull() & ~F.isnan(c)
    return c.isNotNull()


def drop_missing_target(df: DataFrame, target: str) -> DataFrame:
    """Remove rows whose target is null or NaN; blank text is a real value."""
    return df.filter(target_present(df, target))


# ------------------------------------------------------- casting and filling


def cast_numeric(df: DataFrame, cols: list[str]) -> DataFrame:
    """Cast the given columns to double in one projection (NaN kept, text that is no number becomes null)."""
    return df.withColumns({c: F.col(quote(c)).try_cast("double") for c in cols})


def column_medians(df: DataFrame, cols: list[str], relative_error: float = 0.01) -> dict[str, float]:
    """Approximate median of each column, null and NaN ignored; 0.0 if empty.

    One pass of Spark's quantile sketch over all columns at once; the
    returned value is an observed value whose rank is within
    ``relative_error * n`` of the median rank.
    """
    if not cols:
        return {}
    cleaned = df.select(*[numeric_or_null(F.col(quote(c))).alias(f"m{i}") for i, c in enumerate(cols)])
    result = cleaned.approxQuantile([f"m{i}" for i in range(len(cols))], [0.5], relative_error)
    fills = {}
    for c, q in zip(cols, result):
        fills[c] = float(q[0]) if q else 0.0
    return fills


def exact_lower_medians(df: DataFrame, cols: list[str]) -> DataFrame:
    """Exact lower median (value at rank ceil(n/2)) and n per column.

    Counts of distinct values, with running totals over ranges of values, tell
    which value holds the rank; no task ever holds a whole column. Output:
    column, fill, n (fill 0.0 when n is 0).
    """
    names = [F.struct(F.lit(c).alias("column"), numeric_or_null(F.col(quote(c))).alias("v")) for c in cols]
    values = df.select(F.explode(F.array(*names)).alias("c")).select("c.*").filter("v is not null")
    counts = values.groupBy("column", "v").agg(F.count("v").alias("k"))
    ranked = running_totals(counts, ["column"], "v", ["k"])
    totals = ranked.groupBy("column").agg(F.sum("k").alias("n"))
    rank = F.ceil(F.col("n") / 2)
    middle = ranked.join(totals, "column").filter((F.col("k_before") < rank) & (rank <= F.col("k_before") + F.col("k")))
    every = df.sparkSession.createDataFrame([(c,) for c in cols], "column string")
    return every.join(middle, "column", "left").select("column", F.coalesce("v", F.lit(0.0)).alias("fill"), F.coalesce("n", F.lit(0)).alias("n"))


def fill_numeric(df: DataFrame, fills: dict[str, float]) -> DataFrame:
    """Cast to double and replace null and NaN with the stored fill value."""
    return df.withColumns({c: F.coalesce(numeric_or_null(F.col(quote(c))), F.lit(float(v))) for c, v in fills.items()})


def fill_categorical(df: DataFrame, cols: list[str], fill: str = MISSING_CATEGORY) -> DataFrame:
    """Cast to text and replace null with ``fill``."""
    return df.withColumns({c: as_category_text(F.col(quote(c)), fill) for c in cols})


def learn_spec(df: DataFrame, target: str, features: list[str], relative_error: float = 0.01) -> FeatureSpec:
    """Roles plus numeric fill values learned from rows that have a target."""
    numeric, categorical = split_roles(df, target, features)
    labelled = drop_missing_target(df.select(*[F.col(quote(c)) for c in [target] + list(features)]), target)
    fills = column_medians(labelled, numeric, relative_error)
    return FeatureSpec(target=target, numeric=tuple(numeric), categorical=tuple(categorical), fills=fills)


def apply_spec(df: DataFrame, spec: FeatureSpec, keep: list[str] | None = None) -> DataFrame:
    """Cast and fill features exactly as ``spec`` says; other columns in
    ``keep`` pass through unchanged. Rows are never dropped here."""
    keep = [c for c in (keep or []) if c not in spec.features]
    fills = {c: spec.fills.get(c, 0.0) for c in spec.numeric}
    out = df.select(
        *[F.col(quote(c)) for c in keep],
        *[F.coalesce(numeric_or_null(F.col(quote(c))), F.lit(float(fills[c]))).alias(c) for c in spec.numeric],
        *[as_category_text(F.col(quote(c)), spec.missing_category).alias(c) for c in spec.categorical],
    )
    return out


def prepare(
    df: DataFrame,
    target: str,
    features: list[str] | None = None,
    keep: list[str] | None = None,
    relative_error: float = 0.01,
) -> tuple[DataFrame, FeatureSpec]:
    """Drop rows without a target, learn fill values over those rows and
    apply them. Returns the cleaned table (keep columns, target, features)
    and the spec to reuse on new rows."""
    feats = list(features) if features is not None else default_features(df, target)
    if not feats:
        raise ValueError("choose at least one feature column")
    spec = learn_spec(df, target, feats, relative_error)
    labelled = drop_missing_target(df, target)
    cleaned = apply_spec(labelled, spec, keep=list(keep or []) + [target])
    return cleaned, spec


def rank_bound_ok(rank: int, n: int, relative_error: float = 0.01) -> bool:
    """Whether an observed rank is within the sketch's guarantee of the median rank."""
    return abs(rank - math.ceil(0.5 * n)) <= relative_error * n
