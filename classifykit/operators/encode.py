"""Target and feature encoding.

Text targets become class ids ordered by descending frequency, ties by text
(code-point order). Categorical features are indexed the same way from the
training rows only and one-hot encoded with width = number of training
categories, so an unseen value encodes as all zeros. Numeric features come
first in the assembled vector, unscaled.

Dictionaries are counted with a distributed aggregate; only the (bounded,
checked) category lists reach the driver, where they become literal maps
inside the plan, so encoding a row never leaves the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from classifykit.functions.columns import quote
from classifykit.operators.prepare import FeatureSpec

WORK_PREFIX = "__ck_"
LABEL_COL = WORK_PREFIX + "label"
FEATURES_COL = WORK_PREFIX + "features"
DEFAULT_CARDINALITY_LIMIT = 10000
MAX_CLASSES = 10000


def distinct_sorted(col_df: DataFrame, limit: int = MAX_CLASSES) -> list:
    """Distinct values of a one-column DataFrame in ascending order, failing
    when there are more than ``limit`` (class lists must stay model-sized)."""
    values = col_df.distinct().orderBy(col_df.columns[0]).limit(limit + 1).collect()
    if len(values) > limit:
        raise ValueError(f"more than {limit} distinct classes in {col_df.columns[0]!r}; is the target continuous?")
    return [r[0] for r in values]


def idx_col(c: str) -> str:
    return f"{WORK_PREFIX}{c}_idx"


def vec_col(c: str) -> str:
    return f"{WORK_PREFIX}{c}_vec"


def frequency_index(df: DataFrame, group_cols: list[str], value_col: str, name: str = "idx") -> DataFrame:
    """Count rows per value within each group and number the values
    0, 1, ... by count descending, then value ascending.

    The window runs over the aggregated (group, value) counts, which are
    bounded by the number of distinct categories, not by the row count.
    """
    counts = df.groupBy(*[F.col(quote(c)) for c in group_cols], F.col(quote(value_col))).agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy(*[F.col(quote(c)) for c in group_cols]).orderBy(F.col("n").desc(), F.col(quote(value_col)).asc())
    return counts.withColumn(name, (F.row_number().over(w) - 1).cast("int"))


def long_categories(df: DataFrame, cols: list[str]) -> DataFrame:
    """(column, category) rows for the given text columns."""
    return df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column"), F.col(quote(c)).cast("string").alias("category")) for c in cols])
        ).alias("kv")
    ).select("kv.column", "kv.category")


def category_dictionary(df: DataFrame, cols: list[str]) -> DataFrame:
    """column, category, n, idx for every category of every column."""
    return frequency_index(long_categories(df, cols), ["column"], "category")


def collect_dictionaries(dictionary: DataFrame, cols: list[str], limit: int | None) -> dict[str, list[str]]:
    """Category lists per column in index order, after checking each column
    has at most ``limit`` categories (failing with the column's name)."""
    if not cols:
        return {}
    sizes = {r["column"]: r["k"] for r in dictionary.groupBy("column").agg(F.count(F.lit(1)).alias("k")).collect()}
    if limit is not None:
        over = {c: k for c, k in sizes.items() if k > limit}
        if over:
            raise ValueError(
                "categorical features have too many values to one-hot encode (limit "
                f"{limit}): " + ", ".join(f"{c} ({k} values)" for c, k in sorted(over.items()))
            )
    rows = dictionary.select("column", "category", "idx").collect()
    out: dict[str, list[str]] = {c: [None] * sizes.get(c, 0) for c in cols}
    for r in rows:
        out[r["column"]][r["idx"]] = r["category"]
    return out


def lookup_index(values: list[str], c: Column) -> Column:
    """Index of ``c`` in ``values``; len(values) for an unseen value."""
    n = len(values)
    if n == 0:
        return F.lit(0.0)
    mapping = F.create_map(*[x for i, v in enumerate(values) for x in (F.lit(v), F.lit(float(i)))])
    return F.coalesce(F.element_at(mapping, c), F.lit(float(n)))


def nominal(c: Column, name: str, size: int) -> Column:
    """Tag an index column as nominal with ``size`` values (no value names)."""
    return c.alias(name, metadata={"ml_attr": {"type": "nominal", "num_vals": int(size)}})


@dataclass
class LabelDictionary:
    """Class names in class-id order (frequency descending, then text)."""

    labels: list[str]

    @property
    def size(self) -> int:
        return len(self.labels)

    def decode(self, ids: Column) -> Column:
        """Class name for a class-id column; null when out of range."""
        arr = F.array(*[F.lit(x) for x in self.labels])
        i = ids.cast("int")
        return F.when((i >= 0) & (i < len(self.labels)), F.element_at(arr, i + 1))

    def encode(self, target: Column) -> Column:
        """Class id (double, nominal metadata) for a text target column."""
        return nominal(lookup_index(self.labels, target.cast("string")), LABEL_COL, self.size)


def fit_label_dictionary(df: DataFrame, target: str, limit: int | None = 10000) -> LabelDictionary:
    """Class dictionary of a text target over the given rows."""
    d = category_dictionary(df, [target])
    return LabelDictionary(labels=collect_dictionaries(d, [target], limit)[target])


def fit_numeric_label_dictionary(df: DataFrame, target: str) -> LabelDictionary:
    """Class dictionary of a numeric target: whole values in ascending order
    become ids 0..n-1 (so -1/+1 become 0/1 and 0..n-1 stay as they are).
    Names are Spark's text of the values as doubles (such as '3.0'); the
    target column is matched through the same cast."""
    c = F.col(target).cast("double")
    frac = df.filter(c.isNotNull() & ((c != F.floor(c)) | F.isnan(c))).limit(1).count()
    if frac:
        raise ValueError(f"target {target!r} has fractional values; class labels must be whole numbers")
    values = df.select(c.alias("v"), c.cast("string").alias("t")).distinct().orderBy("v").limit(MAX_CLASSES + 1).collect()
    if len(values) > MAX_CLASSES:
        raise ValueError(f"more than {MAX_CLASSES} distinct classes in {target!r}; is the target continuous?")
    return LabelDictionary(labels=[r["t"] for r in values if r["v"] is not None])


@dataclass
class FeatureEncoder:
    """Fitted encoding of a feature spec: category lists per categorical
    feature plus the one-hot/assembler pipeline."""

    spec: FeatureSpec
    categories: dict[str, list[str]]
    pipeline: PipelineModel | None = None
    extra: dict = field(default_factory=dict)

    def index_columns(self, df: DataFrame) -> DataFrame:
        """Add one nominal index column per categorical feature."""
        return df.withColumns(
            {
                idx_col(c): nominal(lookup_index(self.categories[c], F.col(quote(c))), idx_col(c), len(self.categories[c]))
                for c in self.spec.categorical
            }
        )

    @property
    def width(self) -> int:
        return len(self.spec.numeric) + sum(len(self.categories[c]) for c in self.spec.categorical)


def vector_stages(spec: FeatureSpec) -> list:
    """One-hot encoder and assembler stages; index columns must exist."""
    cats = list(spec.categorical)
    stages: list = []
    if cats:
        stages.append(
            OneHotEncoder(
                inputCols=[idx_col(c) for c in cats],
                outputCols=[vec_col(c) for c in cats],
                dropLast=True,
                handleInvalid="keep",
            )
        )
    stages.append(
        VectorAssembler(
            inputCols=list(spec.numeric) + [vec_col(c) for c in cats],
            outputCol=FEATURES_COL,
            handleInvalid="keep",
        )
    )
    return stages


def fit_encoder(train: DataFrame, spec: FeatureSpec, cardinality_limit: int | None = DEFAULT_CARDINALITY_LIMIT) -> FeatureEncoder:
    """Learn the training category dictionaries (checked against the limit)."""
    cats = list(spec.categorical)
    categories = collect_dictionaries(category_dictionary(train, cats), cats, cardinality_limit) if cats else {}
    return FeatureEncoder(spec=spec, categories=categories)


def fit_feature_pipeline(
    train: DataFrame, spec: FeatureSpec, classifier=None, cardinality_limit: int | None = DEFAULT_CARDINALITY_LIMIT
) -> FeatureEncoder:
    """Fit dictionaries, then the one-hot/assembler stages and optionally a
    classifier on the training rows."""
    enc = fit_encoder(train, spec, cardinality_limit)
    stages = vector_stages(spec)
    if classifier is not None:
        stages.append(classifier)
    enc.pipeline = Pipeline(stages=stages).fit(enc.index_columns(train))
    return enc


def encode_features(enc: FeatureEncoder, df: DataFrame) -> DataFrame:
    """Add the assembled feature vector (and any fitted model outputs)."""
    return enc.pipeline.transform(enc.index_columns(df))


def features_array(col: str = FEATURES_COL) -> Column:
    """A vector column as a plain array<double>."""
    return vector_to_array(F.col(col), "float64")
