"""Models of many groups, fitted in the same jobs, equal models fitted one by one."""

import random

import pytest
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from classifykit.operators.grouped_logistic import fit_logistic_groups, score_logistic_groups
from classifykit.operators.grouped_tree import fit_tree_groups, score_tree_groups


@pytest.fixture(scope="module")
def rows(spark):
    draw, out = random.Random(4), []
    for group, n, labels in (("a", 500, 3), ("b", 200, 2), ("one label", 20, 1), (None, 150, 2)):
        for _ in range(n):
            x = [draw.gauss(50_000, 9_000), draw.gauss(0, 1), float(draw.random() < 0.3)]
            pull = x[1] + (x[0] - 50_000) / 9_000 * (1 if group == "a" else -1) + draw.gauss(0, 1.5)
            label = 7.0 if labels == 1 else float(sum(pull > cut for cut in ([-1, 1] if labels == 3 else [0]))) * 2 - 1
            out.append((group, label, x))
    frame = spark.createDataFrame(out, "grp string, y double, x array<double>").repartition(6)
    kept = F.filter(F.sequence(F.lit(0), F.lit(2)), lambda i: F.get("x", i) != 0)
    return frame.select("grp", "y", "x", kept.alias("indices"), F.transform(kept, lambda i: F.get("x", i)).alias("values"))


def test_each_group_s_model_equals_a_separate_fit(spark, rows):
    models = fit_logistic_groups(rows, "grp", "y").persist()
    assert {m["group"]: m["labels"] for m in models.collect()} == {"a": [-1.0, 1.0, 3.0], "b": [-1.0, 1.0], "one label": [7.0], None: [-1.0, 1.0]}
    assert all(m["converged"] and m["iterations"] < 60 for m in models.collect())
    scored = score_logistic_groups(models, rows, "grp").collect()
    assert len(scored) == rows.count()
    assert {r["prediction"] for r in scored if r["grp"] == "one label"} == {7.0}
    for group in ("a", None):
        part = rows.where(F.col("grp").eqNullSafe(F.lit(group))).select(((F.col("y") + 1) / 2).alias("label"), array_to_vector("x").alias("features"), "x")
        fit = LogisticRegression(family="multinomial", tol=1e-10, maxIter=500).fit(part)
        want = {tuple(r["x"]): list(r["probability"]) for r in fit.transform(part).collect()}
        for r in scored:
            if r["grp"] == group:
                assert r["probability"] == pytest.approx(want[tuple(r["x"])], abs=5e-3)


def test_jobs_don_t_grow_with_groups(spark, rows):
    def jobs(df, name):
        spark.sparkContext.setJobGroup(name, name)
        fit_logistic_groups(df, "grp", "y", max_iter=5)
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(name))

    many = rows.where("grp = 'a'").drop("grp").withColumn("grp", F.explode(F.sequence(F.lit(1), F.lit(40))))
    assert jobs(many, "forty groups") <= jobs(rows.where("grp = 'a'"), "one group") + 2


def test_no_rows_and_too_wide_groups(rows):
    assert fit_logistic_groups(rows.where("false"), "grp", "y").count() == 0
    with pytest.raises(ValueError, match="coefficients"):
        fit_logistic_groups(rows, "grp", "y", max_parameters=5)


def test_groups_fitted_in_turns_get_the_same_models(rows):
    whole, turns = (fit_logistic_groups(rows, "grp", "y", max_iter=8, max_parameters=n).collect() for n in (1000, 12))
    assert [r["group"] for r in whole] == [r["group"] for r in turns]
    for a, b in zip(whole, turns):
        assert [x for c in a["coefficients"] for x in c] == pytest.approx([x for c in b["coefficients"] for x in c], rel=1e-6)


def test_each_group_s_tree_equals_a_separate_fit(spark):
    draw, out = random.Random(9), []
    for group, n in (("a", 600), (None, 200), ("one label", 10)):
        for _ in range(n):
            x = [float(draw.randint(-3, 5)), float(draw.randint(0, 12)), float(draw.random() < 0.2)]
            pull = (x[0] > 1) + (x[1] > 6 or x[2] > 0) * (2 if group else 1) + (draw.random() < 0.1)
            out.append((group, 5.0 if group == "one label" else float(min(pull, 2)) - 1, x))
    frame = spark.createDataFrame(out, "grp string, y double, x array<double>")
    kept = F.filter(F.sequence(F.lit(0), F.lit(2)), lambda i: F.get("x", i) != 0)
    rows = frame.select("grp", "y", "x", kept.alias("indices"), F.transform(kept, lambda i: F.get("x", i)).alias("values"))
    trees = fit_tree_groups(rows, "grp", "y", max_depth=4)
    scored = score_tree_groups(trees, rows, "grp").collect()
    assert len(scored) == len(out)
    assert {r["prediction"] for r in scored if r["grp"] == "one label"} == {5.0}
    for group in ("a", None):
        part = frame.where(F.col("grp").eqNullSafe(F.lit(group))).select((F.col("y") + 1).alias("label"), array_to_vector("x").alias("features"), "x")
        want = {tuple(r["x"]): r["prediction"] - 1 for r in DecisionTreeClassifier(maxDepth=4, seed=42).fit(part).transform(part).collect()}
        got = {tuple(r["x"]): r["prediction"] for r in scored if r["grp"] == group}
        assert {x: (want[x], got[x]) for x in want if want[x] != got[x]} == {}
        for tree in trees.where(F.col("group").eqNullSafe(F.lit(group))).collect():
            assert sum(tree["nodes"][1]["counts"]) == part.count() == sum(sum(n["counts"]) for n in tree["nodes"].values() if n["feature"] is None)


def test_groups_fitted_in_tasks_and_across_tasks_get_the_same_models(spark, rows):
    def fit(name, **how):
        spark.sparkContext.setJobGroup(name, name)
        models = sorted(fit_logistic_groups(rows, "grp", "y", max_iter=8, **how).collect(), key=lambda r: str(r["group"]))
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return models, len(spark.sparkContext.statusTracker().getJobIdsForGroup(name))

    inside, few = fit("inside tasks")
    across, many = fit("across tasks", task_numbers=0)
    turns, _ = fit("in turns", task_numbers=0, max_parameters=12)
    assert few <= 20 < many
    for a, b, c in zip(inside, across, turns, strict=True):
        assert a["group"] == b["group"] == c["group"] and a["labels"] == b["labels"] == c["labels"]
        flat = [[x for row in m["coefficients"] for x in row] for m in (a, b, c)]
        assert flat[0] == pytest.approx(flat[1], rel=1e-6) and flat[1] == pytest.approx(flat[2], rel=1e-6)
