"""A decision model for every branch with enough history, and one for the others."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from classifykit.functions.columns import as_category_text, numeric_or_null, split_is_train
from classifykit.operators.encode import category_dictionary
from classifykit.operators.grouped_logistic import fit_logistic_groups, score_logistic_groups
from classifykit.operators.prepare import drop_missing_target
from classifykit.session import materialize
from classifykit.sources.tables import read_table

KEY, TARGET, BRANCH, MODEL = "request_id", "decision", "branch_code", "model"
NUMERIC = ["annual_income", "loan_amount", "credit_score", "term_months"]
CATEGORICAL = ["employment", "channel"]
SHARED = "all"


def _own_model() -> Column:
    """A branch's name among the models, never equal to the shared one's."""
    return F.concat(F.lit("branch "), F.col(BRANCH))


def _medians(train: DataFrame) -> DataFrame:
    """Each model's fill values, from its own training rows."""
    middle = [F.coalesce(F.percentile_approx(numeric_or_null(F.col(c)), 0.5, 1000), F.lit(0.0)).alias(f"fill_{c}") for c in NUMERIC]
    return train.groupBy(MODEL).agg(*middle)


def _features(df: DataFrame, fills: DataFrame, slots: DataFrame) -> DataFrame:
    """Add each row's sparse features: filled numbers first, then one slot for each known category."""
    # most rows belong to the shared model: a shuffle by model would bring them all to one task
    filled = df.join(F.broadcast(fills), MODEL)
    for c in CATEGORICAL:
        own = slots.filter(F.col("column") == c).select(F.col("category").alias(f"name_{c}"), (F.col("slot") + len(NUMERIC)).alias(f"slot_{c}"))
        filled = filled.join(F.broadcast(own), as_category_text(F.col(c)) == F.col(f"name_{c}"), "left")
    known = F.filter(F.array(*[F.col(f"slot_{c}") for c in CATEGORICAL]), lambda s: s.isNotNull())
    numbers: list[Column] = [F.coalesce(numeric_or_null(F.col(c)), F.col(f"fill_{c}")) for c in NUMERIC]
    indices = F.concat(F.sequence(F.lit(0), F.lit(len(NUMERIC) - 1)), known)
    return filled.select(*df.columns, indices.alias("indices"), F.concat(F.array(*numbers), F.transform(known, lambda _: F.lit(1.0))).alias("values"))


def _slots(train: DataFrame) -> DataFrame:
    """One slot for every training category: column, category, slot."""
    texts = train.select(*[as_category_text(F.col(c)).alias(c) for c in CATEGORICAL])
    numbered = category_dictionary(texts, CATEGORICAL)
    first = numbered.filter(F.col("column") == CATEGORICAL[0]).agg(F.count("*").cast("int").alias("before"))
    slot = F.when(F.col("column") == CATEGORICAL[0], F.col("idx")).otherwise(F.col("idx") + F.col("before"))
    return materialize(numbered.crossJoin(F.broadcast(first)).select("column", "category", slot.alias("slot")))


def classify_by_branch(df: DataFrame, min_rows: int = 200, ratio: float = 0.7, seed: int = 42) -> DataFrame:
    """Predict each holdout request with its branch's own model, or with the shared one.

    A branch has its own logistic model if it has ``min_rows`` training rows and
    two different decisions among them; it learns fill values, categories and
    coefficients from these rows alone. The shared model learns from all training
    rows. All models are fitted in the same jobs. Returns request_id,
    branch_code, model (the branch or 'all'), actual and predicted.
    """
    rows = drop_missing_target(df.select(KEY, BRANCH, TARGET, *NUMERIC, *CATEGORICAL), TARGET)
    train = rows.filter(split_is_train(KEY, ratio, seed))
    history = train.groupBy(BRANCH).agg(F.count("*").alias("n"), F.min(TARGET).alias("low"), F.max(TARGET).alias("high"))
    own = history.filter((F.col("n") >= min_rows) & (F.col("low") != F.col("high"))).select(BRANCH)
    learn = train.join(own, BRANCH).withColumn(MODEL, _own_model()).unionByName(train.withColumn(MODEL, F.lit(SHARED)))
    learn = materialize(learn)
    fills = materialize(_medians(learn))
    # A category that a model never saw in training keeps a coefficient of zero there.
    slots = _slots(train)
    models = fit_logistic_groups(_features(learn, fills, slots), MODEL, TARGET)
    test = rows.filter(~split_is_train(KEY, ratio, seed)).join(own.withColumn(MODEL, _own_model()), BRANCH, "left").fillna(SHARED, [MODEL])
    scored = score_logistic_groups(models, _features(test, fills, slots), MODEL)
    return scored.select(KEY, BRANCH, F.when(F.col(MODEL) == SHARED, SHARED).otherwise(F.col(BRANCH)).alias(MODEL), F.col(TARGET).alias("actual"), F.col("prediction").alias("predicted"))


def classify_requests_per_branch(spark: SparkSession, base: str) -> DataFrame:
    """Every holdout request's decision, predicted by its branch's model or the shared one."""
    return classify_by_branch(read_table(spark, base, "loan_requests"))
