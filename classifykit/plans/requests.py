"""Jobs over labelled loan requests (``loan_requests``) and new ones to score
(``new_requests``).

The target is the decision text exactly as uploaded: 'Approved' and
'approved' are different classes. Rows are keyed by ``request_id`` for the
hash split; repeated rows are separate training rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classifykit.functions.columns import split_is_train
from classifykit.operators import profile
from classifykit.operators.encode import (
    category_dictionary,
    encode_features,
    features_array,
    fit_feature_pipeline,
    frequency_index,
)
from classifykit.operators.encode import DEFAULT_CARDINALITY_LIMIT, LABEL_COL, LabelDictionary
from classifykit.operators.inspect import coefficient_table, tree_table
from classifykit.operators.knn_table import fit_table_knn, table_neighbors, table_predict
from classifykit.operators.metrics import confusion_counts, evaluate, full_confusion
from classifykit.operators.model_store import load_model, save_model
from classifykit.operators.models import KNN, LOGISTIC, TREE, fit_classifier, score
from classifykit.session import materialize, shared_dir
from classifykit.sources.csv import write_predictions
from classifykit.operators.prepare import (
    FeatureSpec,
    apply_spec,
    cast_numeric,
    column_medians,
    column_roles,
    drop_missing_target,
    exact_lower_medians,
    fill_categorical,
    learn_spec,
    prepare,
    select_features,
)
from classifykit.operators.split import IN_TRAIN, hash_split
from classifykit.plans.workflow import classify_table, fit_on_all, prepare_labelled
from classifykit.sources.tables import read_table

KEY = "request_id"
TARGET = "decision"
FEATURES = ["annual_income", "loan_amount", "credit_score", "term_months", "employment", "channel"]
KNN_FEATURES = ["credit_score", "term_months", "annual_income", "employment"]


def labelled_requests(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "loan_requests")


def new_requests(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "new_requests")


def _holdout(spark: SparkSession, base: str, model: str, features: list[str], params: dict | None = None):
    return classify_table(labelled_requests(spark, base), KEY, TARGET, features, model=model, params=params)


def _prediction_rows(scored: DataFrame) -> DataFrame:
    return scored.select(
        F.col(KEY).cast("bigint").alias(KEY),
        F.col("actual").cast("string"),
        F.col("predicted").cast("string"),
        F.col("probability"),
    )


def classify_requests_logistic(spark: SparkSession, base: str, model_folder: str | None = None) -> DataFrame:
    """Logistic regression holdout: every test request with actual and
    predicted decision and one probability per class. The fitted model stays
    in ``model_folder``, by default a new one under the checkpoint folder."""
    run = _holdout(spark, base, LOGISTIC, FEATURES)
    save_model(run.model, model_folder or shared_dir(spark, "request-model"))
    return _prediction_rows(run.scored)


def classify_keyless_requests(spark: SparkSession, base: str) -> DataFrame:
    """The logistic holdout job for an upload without a key column: each row
    is drawn into one side of the split, and exact repeats may part."""
    upload = labelled_requests(spark, base).drop(KEY)
    return classify_table(upload, None, TARGET, FEATURES, LOGISTIC).scored.select(F.col("actual").cast("string"), "predicted", "probability")


def classify_requests_tree(spark: SparkSession, base: str) -> DataFrame:
    """Depth-5 decision tree holdout (seed 42, Gini, 32 bins)."""
    return _prediction_rows(_holdout(spark, base, TREE, FEATURES, {"max_depth": 5, "seed": 42}).scored)


def flagship_confusion_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Holdout confusion matrix of the logistic job with decoded class names:
    one row per (actual, predicted) over the classes seen, zeros included."""
    scored = _holdout(spark, base, LOGISTIC, FEATURES).scored
    counts = confusion_counts(scored, [], label="actual", prediction="predicted")
    return full_confusion(counts, []).select(
        F.col("actual").cast("string"), F.col("predicted").cast("string"), F.col("n").cast("bigint")
    )


# ------------------------------------------------------------------ profiling

ALL_NUMERIC = ["applicant_age", "annual_income", "loan_amount", "term_months", "credit_score", "dependents"]
CATEGORICAL = ["branch_code", "channel", "employment", "home_owner", "application_date"]
CARDINALITY_FEATURES = CATEGORICAL + ["submitted_at", "received_at", "notes"]


def dataset_overview(spark: SparkSession, base: str) -> DataFrame:
    """Row and column count of the raw upload, before any cleaning."""
    return profile.overview(labelled_requests(spark, base), "parquet")


def preview_requests(spark: SparkSession, base: str) -> DataFrame:
    """The first 30 raw rows for inspection (which rows is not defined)."""
    return profile.preview(labelled_requests(spark, base), 30)


def column_missing_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per column of the raw upload: nulls, NaNs, blank texts, distinct values."""
    return profile.missing_counts(labelled_requests(spark, base))


def target_class_counts(spark: SparkSession, base: str) -> DataFrame:
    """Raw decision values (null included) with rows and share of all rows."""
    return profile.value_counts(labelled_requests(spark, base), TARGET).select(
        F.col(TARGET).cast("string"), "n", "share"
    )


def select_default_features(spark: SparkSession, base: str) -> DataFrame:
    """The target followed by the first eight other columns, rows untouched."""
    return select_features(labelled_requests(spark, base), TARGET)


def column_roles_table(spark: SparkSession, base: str) -> DataFrame:
    """Numeric or categorical role of every non-target column, by type."""
    df = labelled_requests(spark, base)
    rows = [(i + 1, name, dtype, role) for i, (name, dtype, role) in enumerate(column_roles(df.schema, TARGET))]
    return spark.createDataFrame(rows, "position int, column string, data_type string, role string")


def cast_numeric_features(spark: SparkSession, base: str) -> DataFrame:
    """Numeric features as double, null and NaN kept."""
    df = labelled_requests(spark, base)
    return cast_numeric(df.select(KEY, *ALL_NUMERIC), ALL_NUMERIC)


def numeric_fill_values(spark: SparkSession, base: str) -> DataFrame:
    """Approximate medians (1% rank error) over rows with a decision."""
    df = drop_missing_target(labelled_requests(spark, base), TARGET)
    fills = column_medians(df, ALL_NUMERIC, 0.01)
    return spark.createDataFrame([(c, float(fills[c])) for c in ALL_NUMERIC], "column string, fill double")


def numeric_fill_values_exact(spark: SparkSession, base: str) -> DataFrame:
    """Exact lower medians (rank ceil(n/2)) and n over rows with a decision."""
    df = drop_missing_target(labelled_requests(spark, base), TARGET)
    return exact_lower_medians(df, ALL_NUMERIC)


def fill_categorical_features(spark: SparkSession, base: str) -> DataFrame:
    """Categorical features as text with null as 'Unknown', every row kept."""
    df = labelled_requests(spark, base)
    return fill_categorical(df.select(KEY, *CATEGORICAL), CATEGORICAL)


def prepare_requests(spark: SparkSession, base: str) -> DataFrame:
    """The cleaned labelled table: decision present, numeric features filled
    doubles, categorical features filled text."""
    cleaned, _ = prepare(labelled_requests(spark, base), TARGET, FEATURES, keep=[KEY])
    return cleaned.select(KEY, TARGET, *FEATURES)


def conform_new_requests(spark: SparkSession, base: str) -> DataFrame:
    """New requests cast and filled with the fill values learned from the
    labelled ones; unseen categories kept as they are."""
    spec = learn_spec(labelled_requests(spark, base), TARGET, FEATURES)
    return apply_spec(new_requests(spark, base), spec, keep=[KEY]).select(KEY, *FEATURES)


def encode_string_target(spark: SparkSession, base: str) -> DataFrame:
    """Class dictionary of the decision: ids by frequency, ties by text."""
    df = drop_missing_target(labelled_requests(spark, base), TARGET)
    return frequency_index(df, [], TARGET, "class_id").select(
        F.col("class_id").cast("int"), F.col(TARGET).alias("class_name"), F.col("n").cast("bigint")
    )


def hash_split_requests(spark: SparkSession, base: str) -> DataFrame:
    """Seeded hash split of every labelled request (u and its side)."""
    df = drop_missing_target(labelled_requests(spark, base).select(KEY, TARGET), TARGET)
    return hash_split(df, KEY, 0.7, 42, with_u=True).select(KEY, "u", IN_TRAIN)


def split_class_balance(spark: SparkSession, base: str) -> DataFrame:
    """Rows of each class on the training and test sides of the hash split."""
    df = drop_missing_target(labelled_requests(spark, base).select(KEY, TARGET), TARGET)
    flagged = hash_split(df, KEY, 0.7, 42)
    out = flagged.groupBy(F.col(TARGET).alias("class_name")).agg(
        F.sum(F.col(IN_TRAIN).cast("long")).alias("train_rows"),
        F.sum((~F.col(IN_TRAIN)).cast("long")).alias("test_rows"),
    )
    return out.select(
        "class_name",
        F.col("train_rows").cast("bigint"),
        F.col("test_rows").cast("bigint"),
        (F.col("train_rows") / (F.col("train_rows") + F.col("test_rows"))).alias("train_share"),
    )


def _training_rows(spark: SparkSession, base: str, cols: list[str]) -> DataFrame:
    df = drop_missing_target(labelled_requests(spark, base).select(KEY, TARGET, *cols), TARGET)
    return fill_categorical(df, cols).filter(split_is_train(KEY, 0.7, 42))


def index_categories(spark: SparkSession, base: str) -> DataFrame:
    """Frequency-ordered index of employment and channel from training rows."""
    train = _training_rows(spark, base, ["employment", "channel"])
    d = category_dictionary(train, ["employment", "channel"])
    return d.select("column", "category", F.col("n").cast("bigint"), F.col("idx").cast("int"))


def one_hot_categories(spark: SparkSession, base: str) -> DataFrame:
    """Each test request's employment one-hot over training categories;
    unseen values are all zeros."""
    df = drop_missing_target(labelled_requests(spark, base).select(KEY, TARGET, "employment"), TARGET)
    df = fill_categorical(df, ["employment"])
    spec = FeatureSpec(target=TARGET, numeric=(), categorical=("employment",))
    enc = fit_feature_pipeline(df.filter(split_is_train(KEY, 0.7, 42)), spec)
    test = df.filter(~split_is_train(KEY, 0.7, 42))
    return encode_features(enc, test).select(KEY, "employment", features_array().alias("employment_vec"))


def assemble_feature_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Feature vector of every labelled request: filled numerics, then one
    one-hot block per categorical over training categories."""
    prepared = prepare_labelled(labelled_requests(spark, base), KEY, TARGET, FEATURES)
    flag = split_is_train(KEY, 0.7, 42)
    enc = fit_feature_pipeline(prepared.rows.filter(flag), prepared.spec)
    return encode_features(enc, prepared.rows).select(KEY, flag.alias(IN_TRAIN), features_array().alias("features"))


def category_values(spark: SparkSession, base: str) -> DataFrame:
    """Choices per categorical feature when scoring by hand: sorted distinct
    values, at most 200 per feature."""
    df = drop_missing_target(labelled_requests(spark, base), TARGET)
    return profile.category_values(df, CATEGORICAL, 200)


def category_cardinality(spark: SparkSession, base: str) -> DataFrame:
    """Exact distinct values per categorical feature, flagged above 10,000."""
    df = drop_missing_target(labelled_requests(spark, base), TARGET)
    return profile.exact_cardinality(df, CARDINALITY_FEATURES, DEFAULT_CARDINALITY_LIMIT)


def approx_category_cardinality(spark: SparkSession, base: str) -> DataFrame:
    """Cheap distinct-value estimates per categorical feature."""
    df = drop_missing_target(labelled_requests(spark, base), TARGET)
    return profile.approx_cardinality(df, CARDINALITY_FEATURES)


def latest_request_rows(spark: SparkSession, base: str) -> DataFrame:
    """One current row per request: latest received_at, ties by decision."""
    df = labelled_requests(spark, base)
    return profile.latest_rows(df, KEY, "received_at", TARGET, full_ties=True)


# ------------------------------------------------------------------- models


def classify_requests_knn(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """Majority vote of the 5 nearest training requests in the encoded,
    unscaled feature space; probabilities are vote shares in class text order."""
    run = classify_table(labelled_requests(spark, base), KEY, TARGET, KNN_FEATURES, model=KNN, params={"k": k})
    return _prediction_rows(run.scored)


def knn_neighbors_requests(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """The 5 nearest training requests of every test request."""
    prepared = prepare_labelled(labelled_requests(spark, base), KEY, TARGET, KNN_FEATURES)
    train, test = prepared.split(0.7, 42)
    model = fit_table_knn(train, prepared.spec, KEY, TARGET, k)
    nb = table_neighbors(model, test, keep=[KEY])
    return nb.select(KEY, F.col("rank").cast("int"), F.col("neighbor_id").cast("bigint"), "distance")


def _distinct_new(spark: SparkSession, base: str) -> DataFrame:
    """New requests, one row per request id (equal ids are exact copies)."""
    return new_requests(spark, base).dropDuplicates([KEY])


def stored_request_model(spark: SparkSession, base: str, model: str, params: dict | None = None, folder: str | None = None) -> str:
    """Fit a model on all labelled requests and store it with its fill values and categories; returns its folder."""
    prepared, trained = fit_on_all(labelled_requests(spark, base), KEY, TARGET, FEATURES, model, params)
    path = save_model(trained, folder or shared_dir(spark, "request-model"))
    prepared.release()
    return path


def _score_new(spark: SparkSession, base: str, folder: str) -> DataFrame:
    model = load_model(spark, folder)
    return score(model, _distinct_new(spark, base), keep=[KEY], cleaned=False).select(KEY, "predicted", "probability")


def score_new_requests(spark: SparkSession, base: str) -> DataFrame:
    """Score every new request with logistic regression fitted on all
    labelled requests, as loaded from storage with its fill values and categories."""
    return _score_new(spark, base, stored_request_model(spark, base, LOGISTIC))


def score_new_requests_tree(spark: SparkSession, base: str) -> DataFrame:
    """Score every new request with a depth-5 tree fitted on all labelled requests."""
    return _score_new(spark, base, stored_request_model(spark, base, TREE, {"max_depth": 5, "seed": 42}))


def score_new_requests_knn(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """Score every new request by its 5 nearest labelled requests."""
    prepared = prepare_labelled(labelled_requests(spark, base), KEY, TARGET, KNN_FEATURES)
    model = fit_table_knn(prepared.rows, prepared.spec, KEY, TARGET, k)
    rows = apply_spec(_distinct_new(spark, base), prepared.spec, keep=[KEY])
    return table_predict(model, rows, keep=[KEY]).select(KEY, "predicted", "probability")


def approval_probability_binary(spark: SparkSession, base: str) -> DataFrame:
    """Binary logistic model of approved versus any other decision; each
    test request's approval probability."""
    df = labelled_requests(spark, base)
    binary = df.select(
        KEY, *FEATURES, F.when(F.col(TARGET).isNull(), None).when(F.col(TARGET) == "approved", "1").otherwise("0").alias("approved")
    )
    classes = LabelDictionary(labels=["0", "1"])
    prepared = prepare_labelled(binary, KEY, "approved", FEATURES, classes=classes)
    train, test = prepared.split(0.7, 42)
    model = fit_classifier(train, prepared.spec, classes, LOGISTIC)
    scored = score(model, test, keep=[KEY, LABEL_COL])
    return scored.select(
        KEY, F.col(LABEL_COL).alias("label"), F.element_at("probability", 2).alias("p_approved"), F.col("prediction").cast("double")
    )


def logistic_rates_by_employment(spark: SparkSession, base: str) -> DataFrame:
    """Unpenalised logistic regression on employment alone: each training
    category's class probabilities (which equal its training class shares)."""
    prepared = prepare_labelled(labelled_requests(spark, base), KEY, TARGET, ["employment"])
    train, _ = prepared.split(0.7, 42)
    model = fit_classifier(train, prepared.spec, prepared.classes, LOGISTIC, {"max_iter": 1000, "tol": 1e-12})
    cats = train.select("employment").distinct()
    scored = score(model, cats, keep=["employment"])
    names = F.array(*[F.lit(x) for x in prepared.classes.labels])
    return scored.select(
        "employment", F.explode(F.arrays_zip(names.alias("class_name"), F.col("probability").alias("p"))).alias("z")
    ).select("employment", F.col("z.class_name").alias("class_name"), F.col("z.p").alias("probability"))


def logistic_penalised_coefficients(spark: SparkSession, base: str, reg_param: float = 0.1, elastic_net: float = 0.5) -> DataFrame:
    """Coefficients of an elastic-net penalised logistic regression on the
    encoded request features: one row per (class, feature) plus intercepts."""
    prepared = prepare_labelled(labelled_requests(spark, base), KEY, TARGET, FEATURES)
    train, _ = prepared.split(0.7, 42)
    model = fit_classifier(train, prepared.spec, prepared.classes, LOGISTIC, {"reg_param": reg_param, "elastic_net": elastic_net})
    return coefficient_table(spark, model)


def decision_tree_structure(spark: SparkSession, base: str, max_depth: int = 5) -> DataFrame:
    """Split rules and leaf class counts of a depth-limited tree on the
    encoded request features, one row per node."""
    prepared = prepare_labelled(labelled_requests(spark, base), KEY, TARGET, FEATURES)
    train, _ = prepared.split(0.7, 42)
    model = fit_classifier(train, prepared.spec, prepared.classes, TREE, {"max_depth": max_depth, "seed": 42})
    return tree_table(spark, model)


def compare_models_same_split(spark: SparkSession, base: str) -> DataFrame:
    """Holdout metrics of logistic regression, a depth-5 tree and 5-NN on the
    same cleaned split, side by side."""
    prepared = prepare_labelled(labelled_requests(spark, base), KEY, TARGET, FEATURES)
    train, test = prepared.split(0.7, 42)
    keep = [KEY, TARGET, LABEL_COL]
    outs = []
    for name in (LOGISTIC, TREE):
        m = fit_classifier(train, prepared.spec, prepared.classes, name, {"max_depth": 5, "seed": 42})
        outs.append(score(m, test, keep=keep).select(F.lit(name).alias("model"), LABEL_COL, "prediction"))
    knn = fit_table_knn(train, prepared.spec, KEY, TARGET, 5)
    kp = table_predict(knn, test, keep=keep).withColumn("prediction", prepared.classes.encode(F.col("predicted")).cast("double"))
    outs.append(kp.select(F.lit(KNN).alias("model"), LABEL_COL, "prediction"))
    # the metrics read the scored rows several times; materialise them once
    scored = materialize(outs[0].unionByName(outs[1]).unionByName(outs[2]))
    return evaluate(scored, ["model"], label=LABEL_COL, prediction="prediction", score=None, binary=False)


def seed_stability_logistic(spark: SparkSession, base: str, seeds: tuple[int, ...] = (1, 7, 42, 2024, 31337)) -> DataFrame:
    """The logistic holdout job repeated over several split seeds."""
    prepared = prepare_labelled(labelled_requests(spark, base), KEY, TARGET, FEATURES)
    outs = []
    for seed in seeds:
        train, test = prepared.split(0.7, seed)
        m = fit_classifier(train, prepared.spec, prepared.classes, LOGISTIC)
        outs.append(score(m, test, keep=[LABEL_COL]).select(F.lit(seed).alias("seed"), LABEL_COL, "prediction"))
    scored = outs[0]
    for o in outs[1:]:
        scored = scored.unionByName(o)
    ev = evaluate(materialize(scored), ["seed"], label=LABEL_COL, prediction="prediction", score=None, binary=False)
    return ev.select(F.col("seed").cast("int"), "rows_tested", "accuracy", "f1")


def export_scored_requests(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Write every scored test request of the logistic job as UTF-8 CSV with
    a header (probabilities as JSON text) and return what the folder reads
    back as."""
    scored = _prediction_rows(_holdout(spark, base, LOGISTIC, FEATURES).scored)
    target = folder or shared_dir(spark, "scored-requests")
    return write_predictions(scored, target, mode="overwrite")


# ------------------------------------------------------- reference SQL (DuckDB)
# Plain SQL stating what some jobs return, over the tables registered as views
# under their names; the tests compare the jobs with these statements.

SPLIT_FRACTION_SQL = "('0x' || substr(md5('42:' || request_id::VARCHAR), 1, 8))::BIGINT / 4294967296.0"

HASH_SPLIT_REQUESTS_SQL = f"""
SELECT request_id, u, u < 0.7 AS in_train
FROM (SELECT request_id, {SPLIT_FRACTION_SQL} AS u FROM loan_requests WHERE decision IS NOT NULL)
"""

SPLIT_CLASS_BALANCE_SQL = f"""
SELECT decision AS class_name,
       sum(CASE WHEN {SPLIT_FRACTION_SQL} < 0.7 THEN 1 ELSE 0 END)::BIGINT AS train_rows,
       sum(CASE WHEN {SPLIT_FRACTION_SQL} < 0.7 THEN 0 ELSE 1 END)::BIGINT AS test_rows,
       sum(CASE WHEN {SPLIT_FRACTION_SQL} < 0.7 THEN 1 ELSE 0 END) / count(*) AS train_share
FROM loan_requests WHERE decision IS NOT NULL GROUP BY decision
"""

ENCODE_STRING_TARGET_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n DESC, class_name) - 1 AS INT) AS class_id, class_name, n
FROM (SELECT decision AS class_name, count(*)::BIGINT AS n FROM loan_requests WHERE decision IS NOT NULL GROUP BY decision)
"""

TARGET_CLASS_COUNTS_SQL = """
SELECT decision, count(*)::BIGINT AS n, count(*) / (SELECT count(*) FROM loan_requests) AS share
FROM loan_requests GROUP BY decision
"""

DATASET_OVERVIEW_SQL = """
SELECT count(*)::BIGINT AS rows, 16::INT AS columns, 'parquet' AS file_type FROM loan_requests
"""

LATEST_REQUEST_ROWS_SQL = """
SELECT * FROM loan_requests
QUALIFY row_number() OVER (
  PARTITION BY request_id
  ORDER BY received_at DESC, decision ASC NULLS LAST, branch_code ASC NULLS LAST, channel ASC NULLS LAST,
           submitted_at ASC NULLS LAST, applicant_age ASC NULLS LAST, annual_income ASC NULLS LAST,
           loan_amount ASC NULLS LAST, term_months ASC NULLS LAST, credit_score ASC NULLS LAST,
           employment ASC NULLS LAST, home_owner ASC NULLS LAST, dependents ASC NULLS LAST,
           application_date ASC NULLS LAST, notes ASC NULLS LAST) = 1
"""

INDEX_CATEGORIES_SQL = f"""
WITH train AS (
  SELECT coalesce(employment, 'Unknown') AS employment, coalesce(channel, 'Unknown') AS channel
  FROM loan_requests WHERE decision IS NOT NULL AND {SPLIT_FRACTION_SQL} < 0.7
), pairs AS (
  SELECT 'employment' AS "column", employment AS category FROM train
  UNION ALL SELECT 'channel', channel FROM train
), counts AS (SELECT "column", category, count(*)::BIGINT AS n FROM pairs GROUP BY ALL)
SELECT "column", category, n,
       CAST(row_number() OVER (PARTITION BY "column" ORDER BY n DESC, category) - 1 AS INT) AS idx
FROM counts
"""

FILL_CATEGORICAL_FEATURES_SQL = """
SELECT request_id, coalesce(branch_code, 'Unknown') AS branch_code, coalesce(channel, 'Unknown') AS channel,
       coalesce(employment, 'Unknown') AS employment, coalesce(home_owner::VARCHAR, 'Unknown') AS home_owner,
       coalesce(application_date::VARCHAR, 'Unknown') AS application_date
FROM loan_requests
"""

CAST_NUMERIC_FEATURES_SQL = """
SELECT request_id, applicant_age::DOUBLE AS applicant_age, annual_income::DOUBLE AS annual_income,
       loan_amount::DOUBLE AS loan_amount, term_months::DOUBLE AS term_months,
       credit_score::DOUBLE AS credit_score, dependents::DOUBLE AS dependents
FROM loan_requests
"""

SELECT_DEFAULT_FEATURES_SQL = """
SELECT decision, request_id, branch_code, channel, submitted_at, received_at, applicant_age, annual_income, loan_amount
FROM loan_requests
"""

_LABELLED_TEXT_PAIRS_SQL = """
WITH r AS (SELECT * FROM loan_requests WHERE decision IS NOT NULL),
pairs AS (
  SELECT 'branch_code' AS "column", coalesce(branch_code, 'Unknown') AS value FROM r
  UNION SELECT 'channel', coalesce(channel, 'Unknown') FROM r
  UNION SELECT 'employment', coalesce(employment, 'Unknown') FROM r
  UNION SELECT 'home_owner', coalesce(home_owner::VARCHAR, 'Unknown') FROM r
  UNION SELECT 'application_date', coalesce(application_date::VARCHAR, 'Unknown') FROM r
  {more}
)
"""

CATEGORY_VALUES_SQL = _LABELLED_TEXT_PAIRS_SQL.format(more="") + """
SELECT "column", CAST(row_number() OVER (PARTITION BY "column" ORDER BY value) - 1 AS INT) AS position, value
FROM pairs QUALIFY position < 200
"""

CATEGORY_CARDINALITY_SQL = _LABELLED_TEXT_PAIRS_SQL.format(
    more="""UNION SELECT 'submitted_at', coalesce(submitted_at::VARCHAR, 'Unknown') FROM r
  UNION SELECT 'received_at', coalesce(received_at::VARCHAR, 'Unknown') FROM r
  UNION SELECT 'notes', coalesce(notes, 'Unknown') FROM r"""
) + """
SELECT "column", count(*)::BIGINT AS distinct_values, count(*) > 10000 AS over_limit FROM pairs GROUP BY "column"
"""

NUMERIC_FILL_VALUES_EXACT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS "column", coalesce(quantile_disc(v, 0.5), 0.0) AS fill, count(v)::BIGINT AS n
FROM (SELECT {c}::DOUBLE AS v FROM loan_requests
      WHERE decision IS NOT NULL AND {c} IS NOT NULL AND NOT isnan({c}::DOUBLE))"""
    for c in ALL_NUMERIC
)
