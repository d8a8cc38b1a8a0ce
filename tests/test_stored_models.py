"""Models come back from storage as they were, also in another session; vectors and keyless tables train like others."""

import os
import subprocess
import sys
import tempfile

import pytest
from pyspark.sql import functions as F
from classifykit.operators.model_store import load_model, save_model
from classifykit.operators.models import score
from classifykit.operators.vector_models import fit_vectors, predict_vectors
from classifykit.plans.workflow import classify_table, classify_vectors
from classifykit.sources import libsvm

MODELS = ["logistic_regression", "decision_tree", "knn"]


def new_folder():
    return os.path.join(tempfile.mkdtemp(prefix="models-"), "model")


@pytest.fixture(scope="module")
def loans(spark):
    # made-up applications: a missing amount and kind here and there, and one kind only among new rows
    rows = [(i, None if i % 17 == 0 else float(i % 50), None if i % 13 == 0 else f"k{i % 3}", "yes" if i % 50 > 20 + i % 3 * 5 else "no") for i in range(600)]
    return spark.createDataFrame(rows, "id bigint, amount double, `the kind` string, y string")


@pytest.fixture(scope="module")
def points(spark):
    rows = [(i, 1.0 if i % 20 > 9 else -1.0, [float(i % 20), float(i % 7), 0.0]) for i in range(300)]
    return spark.createDataFrame([*rows, (900, None, [1.0, 1.0, 1.0]), (901, 1.0, [float("nan"), 0.0, 0.0])], "id bigint, label double, features array<double>")


@pytest.mark.parametrize("model", MODELS)
def test_vector_models_score_alike_after_loading(spark, points, model):
    fitted = fit_vectors(points, "id", model=model)
    back = load_model(spark, save_model(fitted, new_folder()))
    got = {r["id"]: (r["prediction"], r["probability"]) for r in predict_vectors(back, points, "id").collect()}
    assert got == {r["id"]: (r["prediction"], r["probability"]) for r in predict_vectors(fitted, points, "id").collect()}
    assert len(got) == 302 and got[901] == (None, None)
    assert {p for p, _ in got.values()} == {-1.0, 1.0, None}
    assert got[900][0] == -1.0


def test_a_model_loads_in_a_new_process(spark, loans):
    run = classify_table(loans, "id", "y", ["amount", "the kind"], "decision_tree")
    folder = save_model(run.model, new_folder())
    code = f"""
import sys
sys.path[:0] = {sys.path!r}
from classifykit.operators.model_store import load_model
from classifykit.operators.models import score
from classifykit.session import build_session
spark = build_session("local[1]", 1)
new = spark.createDataFrame([(1, None, "k1"), (2, 40.0, "other")], "id bigint, amount double, `the kind` string")
print("scores", sorted((r["id"], r["predicted"], r["probability"]) for r in score(load_model(spark, {folder!r}), new, ["id"], cleaned=False).collect()))
"""
    out = subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, timeout=300, env=os.environ | {"CLASSIFYKIT_DRIVER_MEMORY": "1g"})
    new = spark.createDataFrame([(1, None, "k1"), (2, 40.0, "other")], "id bigint, amount double, `the kind` string")
    want = sorted((r["id"], r["predicted"], r["probability"]) for r in score(run.model, new, ["id"], cleaned=False).collect())
    assert f"scores {want}" in out.stdout, out.stderr[-2000:]


@pytest.mark.parametrize("model", MODELS)
def test_a_libsvm_file_trains_every_model(spark, model):
    folder = tempfile.mkdtemp(prefix="svm-")
    with open(os.path.join(folder, "upload.txt"), "w") as file:
        file.writelines(f"{'+1' if i % 20 > 9 else '-1'} 1:{i % 20} 3:{i % 7 + 1}\n" for i in range(300))
    rows = libsvm.read_libsvm(spark, folder, 3).withColumn("id", F.monotonically_increasing_id())
    scored = classify_vectors(rows, "id", model=model).collect()
    assert len(scored) > 50
    assert sum(r["label"] == r["prediction"] for r in scored) / len(scored) > 0.9
    assert all(len(r["probability"]) == 2 and abs(sum(r["probability"]) - 1) < 1e-9 for r in scored)


@pytest.mark.parametrize("model", ["decision_tree", "knn"])
def test_a_table_without_a_key_is_split_by_one_draw(loans, model):
    upload = loans.drop("id").unionAll(loans.drop("id"))
    run = classify_table(upload, None, "y", ["amount", "the kind"], model)
    assert run.scored.columns[0] == "actual"
    rows, train = run.scored.count(), run.prepared.split()[0].count()
    assert rows + train == 1200
    assert abs(rows / 1200 - 0.3) < 0.06
    assert run.scored.where("actual = predicted").count() / rows > 0.8
