"""Jobs over delivered holdout scores of earlier model runs.

``holdout_scores`` holds one row per (run, request) scored, possibly
delivered more than once; a re-delivered pair is an identical copy and is
counted once. ``run_settings`` holds each run's configuration, including the
class names in class-id order (``label_names``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from classifykit.operators import metrics as M
from classifykit.operators.profile import latest_rows
from classifykit.session import shared_dir
from classifykit.sources.tables import read_table

RUN = "run_id"
REQ = "request_id"
PROB_TOLERANCE = 0.001


def raw_scores(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "holdout_scores")


def run_settings(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "run_settings")


def distinct_scores(df: DataFrame) -> DataFrame:
    """One row per (run, request): re-deliveries are identical copies."""
    return df.dropDuplicates([RUN, REQ])


def scores(spark: SparkSession, base: str) -> DataFrame:
    return distinct_scores(raw_scores(spark, base))


def class_name(names: Column, class_id: Column) -> Column:
    """label_names entry at a class id; null when out of range or fractional."""
    i = class_id.cast("int")
    ok = (class_id == i.cast("double")) & (i >= 0) & (i < F.size(names))
    return F.when(ok, F.element_at(names, i + 1))


def accuracy_by_run(spark: SparkSession, base: str) -> DataFrame:
    """Rows tested, correct rows and accuracy per run."""
    return (
        scores(spark, base)
        .groupBy(RUN)
        .agg(F.count(F.lit(1)).alias("rows_tested"), F.sum((F.col("prediction") == F.col("label")).cast("long")).alias("correct"))
        .select(RUN, F.col("rows_tested").cast("bigint"), F.col("correct").cast("bigint"), (F.col("correct") / F.col("rows_tested")).alias("accuracy"))
    )


def evaluate_by_run(spark: SparkSession, base: str) -> DataFrame:
    """Accuracy, support-weighted F1 and exact ROC AUC per run; AUC only for
    two-class runs whose test rows hold both labels."""
    sc = scores(spark, base)
    counts = M.confusion_counts(sc, [RUN])
    acc = M.accuracy_f1(counts, [RUN])
    binary_runs = run_settings(spark, base).filter(F.size("label_names") == 2).select(RUN)
    auc = M.exact_auc(sc.join(binary_runs, RUN, "left_semi"), [RUN], F.element_at("probability", 2), "label")
    return acc.join(auc, RUN, "left").select(RUN, "rows_tested", "accuracy", "f1", "auc")


def per_class_f1_by_run(spark: SparkSession, base: str) -> DataFrame:
    """Precision, recall and F1 of every class of every run."""
    counts = M.confusion_counts(scores(spark, base), [RUN])
    return M.per_class_metrics(counts, [RUN])


def roc_auc_binned_by_run(spark: SparkSession, base: str) -> DataFrame:
    """ROC AUC per two-class run on a curve of at most 1,000 bins."""
    sc = scores(spark, base)
    binary_runs = run_settings(spark, base).filter(F.size("label_names") == 2).select(RUN)
    return M.binned_auc(sc.join(binary_runs, RUN, "left_semi"), [RUN], F.element_at("probability", 2), "label", num_bins=1000)


def roc_curve_by_run(spark: SparkSession, base: str) -> DataFrame:
    """Every point of each two-class run's ROC curve, from which a user picks
    the score that counts as approved."""
    binary_runs = run_settings(spark, base).filter(F.size("label_names") == 2).select(RUN)
    return M.roc_curve(scores(spark, base).join(binary_runs, RUN, "left_semi"), [RUN], F.element_at("probability", 2), "label")


def confusion_matrix_by_run(spark: SparkSession, base: str) -> DataFrame:
    """Confusion counts per run over the union of its classes, zeros
    included, with class names decoded from the run's label_names."""
    counts = M.confusion_counts(scores(spark, base), [RUN])
    grid = M.full_confusion(counts, [RUN])
    names = run_settings(spark, base).select(RUN, "label_names")
    return grid.join(names, RUN, "left").select(
        RUN,
        F.col("actual").cast("double"),
        F.col("predicted").cast("double"),
        class_name(F.col("label_names"), F.col("actual")).alias("actual_name"),
        class_name(F.col("label_names"), F.col("predicted")).alias("predicted_name"),
        "n",
    )


def confusion_matrix_wide(spark: SparkSession, base: str, max_classes: int = 3) -> DataFrame:
    """One row per (run, actual class id) with one count column per
    predicted class id; columns past the run's class count are null. Fails
    if a run has more than ``max_classes``, whose counts would have no column."""
    counts = M.confusion_counts(scores(spark, base), [RUN])
    settings = run_settings(spark, base).select(RUN, "label_names", F.size("label_names").alias("m"))
    most = settings.agg(F.max("m")).first()[0] or 0
    if most > max_classes:
        raise ValueError(f"a run has {most} classes; the table has columns for {max_classes}")
    ids = settings.select(RUN, "label_names", "m", F.explode(F.sequence(F.lit(0), F.col("m") - 1)).alias("actual"))
    whole = counts.filter(F.col("actual") == F.floor(F.col("actual")))
    wide = whole.groupBy(RUN, F.col("actual").cast("int").alias("actual")).pivot(
        "predicted", [float(i) for i in range(max_classes)]
    ).agg(F.sum("n"))
    joined = ids.join(wide, [RUN, "actual"], "left")
    cols = []
    for i in range(max_classes):
        src = F.col(f"`{float(i)}`") if f"{float(i)}" in wide.columns else F.lit(None)
        cols.append(F.when(F.col("m") > i, F.coalesce(src, F.lit(0))).cast("bigint").alias(f"pred_{i}"))
    return joined.select(
        RUN,
        F.col("actual").cast("int"),
        F.element_at("label_names", F.col("actual") + 1).alias("actual_name"),
        *cols,
    )


def prediction_distribution_by_run(spark: SparkSession, base: str) -> DataFrame:
    """Rows per predicted class of each run and their share of the run."""
    counts = scores(spark, base).groupBy(RUN, "prediction").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy(RUN))
    return counts.select(RUN, "prediction", F.col("n").cast("bigint"), (F.col("n") / total).alias("share"))


def prediction_sample_by_run(spark: SparkSession, base: str, n: int = 200) -> DataFrame:
    """The first ``n`` scored rows of each run by request id; the per-run
    limit is applied in each partition before the shuffle."""
    w = Window.partitionBy(RUN).orderBy(REQ)
    return (
        scores(spark, base)
        .withColumn("position", F.row_number().over(w).cast("int"))
        .filter(F.col("position") <= n)
        .select(RUN, "position", REQ, "label", "prediction", "probability")
    )


def prediction_table(spark: SparkSession, base: str) -> DataFrame:
    """Every delivered row with decoded actual and predicted class names,
    the probability list and the probability of class 1."""
    names = run_settings(spark, base).select(RUN, "label_names")
    return raw_scores(spark, base).join(names, RUN, "left").select(
        RUN,
        REQ,
        class_name(F.col("label_names"), F.col("label")).alias("actual"),
        class_name(F.col("label_names"), F.col("prediction")).alias("predicted"),
        "probability",
        F.when(F.size("probability") >= 2, F.element_at("probability", 2)).alias("p_class_1"),
    )


def score_checks(df: DataFrame, settings: DataFrame) -> DataFrame:
    """Flag each delivered row: bad class ids, probability length or sum,
    prediction not at a largest probability, unknown run."""
    s = settings.select(RUN, F.size("label_names").alias("m"), F.lit(True).alias("known"))
    j = df.join(s, RUN, "left")
    m = F.col("m")

    def bad_id(c: Column) -> Column:
        # rows of an unknown run have no class count; they are flagged as unknown_run only
        return F.coalesce(~((c == F.floor(c)) & (c >= 0) & (c < m)), F.lit(False))

    length_ok = F.coalesce(F.size("probability") == m, F.lit(False))
    total = F.aggregate("probability", F.lit(0.0), lambda acc, x: acc + x)
    top = F.array_max("probability")
    pred_i = F.col("prediction").cast("int")
    at_pred = F.when((pred_i >= 0) & (pred_i < F.size("probability")), F.element_at("probability", pred_i + 1))
    return j.select(
        "*",
        (bad_id(F.col("label")) | bad_id(F.col("prediction"))).alias("bad_class"),
        F.coalesce(F.size("probability") != m, F.lit(False)).alias("bad_length"),
        (F.abs(total - 1.0) > PROB_TOLERANCE).alias("bad_sum"),
        (length_ok & F.coalesce(at_pred < top, F.lit(True))).alias("not_argmax"),
        F.col("known").isNull().alias("unknown_run"),
    )


def split_valid_scores(df: DataFrame, settings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid rows, and quarantined rows with the reasons they failed."""
    checked = score_checks(df, settings)
    flags = ["bad_class", "bad_length", "bad_sum", "not_argmax", "unknown_run"]
    any_bad = F.lit(False)
    for f in flags:
        any_bad = any_bad | F.col(f)
    reasons = F.concat_ws(",", *[F.when(F.col(f), F.lit(f)) for f in flags])
    cols = df.columns
    return checked.filter(~any_bad).select(*cols), checked.filter(any_bad).select(*cols, reasons.alias("reason"))


def validate_holdout_scores(spark: SparkSession, base: str, quarantine: str | None = None) -> DataFrame:
    """Per run: rows, re-deliveries and counts of each kind of bad row.

    Bad rows are first written to ``quarantine`` with the reasons they failed
    (by default a new folder under the shared checkpoint folder)."""
    delivered, settings = raw_scores(spark, base), run_settings(spark, base)
    _, failed = split_valid_scores(delivered, settings)
    failed.write.parquet(quarantine or shared_dir(spark, "score-quarantine"))
    checked = score_checks(delivered, settings)
    per_pair = checked.groupBy(RUN, REQ).agg(F.count(F.lit(1)).alias("c"))
    dups = per_pair.groupBy(RUN).agg(F.sum(F.col("c") - 1).alias("duplicates"))
    agg = checked.groupBy(RUN).agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.sum(F.col(f).cast("long")).alias(f) for f in ["bad_class", "bad_length", "bad_sum", "not_argmax", "unknown_run"]],
    )
    return agg.join(dups, RUN).select(
        RUN,
        F.col("rows").cast("bigint"),
        F.col("duplicates").cast("bigint"),
        *[F.col(f).cast("bigint") for f in ["bad_class", "bad_length", "bad_sum", "not_argmax", "unknown_run"]],
    )


def request_branches(requests: DataFrame) -> DataFrame:
    """Each request's branch on its latest row; ties to the smallest branch."""
    return latest_rows(requests.select(REQ, "received_at", "branch_code"), REQ, "received_at", "branch_code").select(
        REQ, "branch_code"
    )


def metrics_by_branch(spark: SparkSession, base: str) -> DataFrame:
    """Accuracy per run and branch; scores of unknown requests count under a
    null branch. The per-branch grouping combines map-side, so a branch
    holding a large share of rows does not concentrate the shuffle."""
    branches = request_branches(read_table(spark, base, "loan_requests"))
    j = scores(spark, base).join(branches, REQ, "left")
    return (
        j.groupBy(RUN, "branch_code")
        .agg(F.count(F.lit(1)).alias("rows_tested"), F.sum((F.col("prediction") == F.col("label")).cast("long")).alias("correct"))
        .select(
            RUN,
            "branch_code",
            F.col("rows_tested").cast("bigint"),
            F.col("correct").cast("bigint"),
            (F.col("correct") / F.col("rows_tested")).alias("accuracy"),
        )
    )


# ------------------------------------------------------- reference SQL (DuckDB)
# Plain SQL stating what some jobs return, over the tables registered as views
# under their names; the tests compare the jobs with these statements.

DISTINCT_SCORES_SQL = "(SELECT DISTINCT ON (run_id, request_id) * FROM holdout_scores)"

ACCURACY_BY_RUN_SQL = f"""
SELECT run_id, count(*)::BIGINT AS rows_tested,
       sum(CASE WHEN prediction = label THEN 1 ELSE 0 END)::BIGINT AS correct,
       sum(CASE WHEN prediction = label THEN 1 ELSE 0 END) / count(*) AS accuracy
FROM {DISTINCT_SCORES_SQL} GROUP BY run_id
"""

PREDICTION_DISTRIBUTION_BY_RUN_SQL = f"""
SELECT run_id, prediction, count(*)::BIGINT AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY run_id) AS share
FROM {DISTINCT_SCORES_SQL} GROUP BY run_id, prediction
"""

PER_CLASS_F1_BY_RUN_SQL = f"""
WITH s AS {DISTINCT_SCORES_SQL},
classes AS (SELECT run_id, label AS class FROM s UNION SELECT run_id, prediction FROM s),
c AS (
  SELECT k.run_id, k.class,
         (SELECT count(*) FROM s WHERE s.run_id = k.run_id AND s.label = k.class)::BIGINT AS support,
         (SELECT count(*) FROM s WHERE s.run_id = k.run_id AND s.prediction = k.class)::BIGINT AS predicted,
         (SELECT count(*) FROM s WHERE s.run_id = k.run_id AND s.label = k.class AND s.prediction = k.class)::BIGINT AS tp
  FROM classes k
)
SELECT run_id, class, support, predicted, tp,
       CASE WHEN predicted = 0 THEN 0.0 ELSE tp / predicted END AS precision,
       CASE WHEN support = 0 THEN 0.0 ELSE tp / support END AS recall,
       CASE WHEN support + predicted = 0 THEN 0.0 ELSE 2 * tp / (support + predicted) END AS f1
FROM c
"""

PREDICTION_SAMPLE_BY_RUN_SQL = f"""
SELECT run_id, CAST(row_number() OVER (PARTITION BY run_id ORDER BY request_id) AS INT) AS position,
       request_id, label, prediction, probability
FROM {DISTINCT_SCORES_SQL}
QUALIFY position <= 200
"""

METRICS_BY_BRANCH_SQL = f"""
WITH branch AS (
  SELECT request_id, branch_code FROM loan_requests
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY received_at DESC, branch_code) = 1
)
SELECT s.run_id, b.branch_code, count(*)::BIGINT AS rows_tested,
       sum(CASE WHEN s.prediction = s.label THEN 1 ELSE 0 END)::BIGINT AS correct,
       sum(CASE WHEN s.prediction = s.label THEN 1 ELSE 0 END) / count(*) AS accuracy
FROM {DISTINCT_SCORES_SQL} s LEFT JOIN branch b USING (request_id)
GROUP BY s.run_id, b.branch_code
"""

CONFUSION_MATRIX_BY_RUN_SQL = f"""
WITH s AS {DISTINCT_SCORES_SQL},
c AS (SELECT run_id, label AS actual, prediction AS predicted, count(*) AS n FROM s GROUP BY ALL),
k AS (SELECT run_id, label AS cls FROM s UNION SELECT run_id, prediction FROM s),
g AS (SELECT a.run_id, a.cls AS actual, p.cls AS predicted FROM k a JOIN k p USING (run_id))
SELECT g.run_id, g.actual, g.predicted,
       CASE WHEN g.actual = floor(g.actual) AND g.actual >= 0 AND g.actual < len(r.label_names)
            THEN r.label_names[trunc(g.actual)::INT + 1] END AS actual_name,
       CASE WHEN g.predicted = floor(g.predicted) AND g.predicted >= 0 AND g.predicted < len(r.label_names)
            THEN r.label_names[trunc(g.predicted)::INT + 1] END AS predicted_name,
       coalesce(c.n, 0)::BIGINT AS n
FROM g LEFT JOIN run_settings r USING (run_id) LEFT JOIN c USING (run_id, actual, predicted)
"""

CONFUSION_MATRIX_WIDE_SQL = f"""
WITH s AS {DISTINCT_SCORES_SQL},
c AS (SELECT run_id, label, prediction, count(*) AS n FROM s GROUP BY ALL),
ids AS (SELECT run_id, label_names, len(label_names) AS m, unnest(range(len(label_names))) AS actual FROM run_settings)
SELECT ids.run_id, CAST(ids.actual AS INT) AS actual, ids.label_names[ids.actual + 1] AS actual_name,
       (SELECT coalesce(sum(n), 0) FROM c WHERE c.run_id = ids.run_id AND c.label = ids.actual AND c.prediction = 0)::BIGINT AS pred_0,
       (SELECT coalesce(sum(n), 0) FROM c WHERE c.run_id = ids.run_id AND c.label = ids.actual AND c.prediction = 1)::BIGINT AS pred_1,
       CASE WHEN ids.m > 2 THEN (SELECT coalesce(sum(n), 0) FROM c WHERE c.run_id = ids.run_id AND c.label = ids.actual AND c.prediction = 2) END::BIGINT AS pred_2
FROM ids
"""

VALIDATE_HOLDOUT_SCORES_SQL = """
WITH j AS (
  SELECT h.*, len(r.label_names) AS m, r.run_id IS NOT NULL AS known
  FROM holdout_scores h LEFT JOIN (SELECT run_id, label_names FROM run_settings) r USING (run_id)
), f AS (
  SELECT run_id, request_id,
         coalesce(NOT (label = floor(label) AND label >= 0 AND label < m), false)
           OR coalesce(NOT (prediction = floor(prediction) AND prediction >= 0 AND prediction < m), false) AS bad_class,
         coalesce(len(probability) <> m, false) AS bad_length,
         abs(list_reduce(list_prepend(0.0, probability), lambda a, b: a + b) - 1) > 0.001 AS bad_sum,
         coalesce(len(probability) = m, false) AND coalesce(
           CASE WHEN trunc(prediction) >= 0 AND trunc(prediction) < len(probability)
                THEN probability[trunc(prediction)::INT + 1] END < list_max(probability), true) AS not_argmax,
         NOT known AS unknown_run
  FROM j
)
SELECT run_id, count(*)::BIGINT AS rows, (count(*) - count(DISTINCT request_id))::BIGINT AS duplicates,
       sum(bad_class::INT)::BIGINT AS bad_class, sum(bad_length::INT)::BIGINT AS bad_length,
       sum(bad_sum::INT)::BIGINT AS bad_sum, sum(not_argmax::INT)::BIGINT AS not_argmax,
       sum(unknown_run::INT)::BIGINT AS unknown_run
FROM f GROUP BY run_id
"""

PREDICTION_TABLE_SQL = """
SELECT h.run_id, h.request_id,
       CASE WHEN h.label = floor(h.label) AND h.label >= 0 AND h.label < len(r.label_names)
            THEN r.label_names[trunc(h.label)::INT + 1] END AS actual,
       CASE WHEN h.prediction = floor(h.prediction) AND h.prediction >= 0 AND h.prediction < len(r.label_names)
            THEN r.label_names[trunc(h.prediction)::INT + 1] END AS predicted,
       h.probability,
       CASE WHEN len(h.probability) >= 2 THEN h.probability[2] END AS p_class_1
FROM holdout_scores h LEFT JOIN (SELECT run_id, label_names FROM run_settings) r USING (run_id)
"""

ROC_CURVE_BY_RUN_SQL = """
WITH s AS (
    SELECT DISTINCT run_id, request_id, label, probability[2] AS score FROM holdout_scores
    WHERE run_id IN (SELECT run_id FROM run_settings WHERE len(label_names) = 2)
), c AS (
    SELECT run_id, score, sum((label = 1)::INT) AS p, sum((label <> 1)::INT) AS q FROM s GROUP BY run_id, score
), t AS (
    SELECT run_id, score AS threshold,
           sum(p) OVER w AS tp, sum(q) OVER w AS fp, sum(p) OVER (PARTITION BY run_id) AS np, sum(q) OVER (PARTITION BY run_id) AS nq
    FROM c WINDOW w AS (PARTITION BY run_id ORDER BY score DESC)
)
SELECT run_id, threshold, tp::BIGINT AS tp, fp::BIGINT AS fp, tp / np AS tpr, fp / nq AS fpr FROM t WHERE np > 0 AND nq > 0
"""
