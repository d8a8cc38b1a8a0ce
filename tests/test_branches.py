"""Branches with enough history get a model of their own, which no other branch's rows change."""

import random

from pyspark.sql import functions as F

from classifykit.plans.branches import classify_by_branch

SCHEMA = "request_id bigint, branch_code string, decision string, annual_income double, loan_amount decimal(12,2), credit_score int, term_months int, employment string, channel string"


def requests(flip):
    # made-up requests: branch A decides by score, branch B the other way round, the small ones like A
    draw, rows = random.Random(2), []
    for i in range(1500):
        branch = ["A", "B", f"small {i % 40}"][i % 3]
        score = None if i % 50 == 0 else draw.randint(300, 850)
        good = (score or 600) > 600
        if branch == "B":
            good = not good if not flip else i % 2 == 0
        rows.append((i, branch, None if i % 97 == 0 else "yes" if good else "no", draw.choice([None, float("nan"), 50_000.0, 90_000.0]), None, score, 12, draw.choice(["x", None]), f"c{i % 3}"))
    return [*rows, *[(5000 + i, "always", "yes", 1.0, None, 500, 12, "x", "c0") for i in range(400)]]


def test_own_and_shared_models(spark):
    scored = classify_by_branch(spark.createDataFrame(requests(False), SCHEMA)).collect()
    models = {(r["branch_code"][:5], r["model"]) for r in scored}
    assert models == {("A", "A"), ("B", "B"), ("small", "all"), ("alway", "all")}
    for branch in "AB":
        own = [r["actual"] == r["predicted"] for r in scored if r["model"] == branch]
        assert len(own) > 100 and sum(own) / len(own) > 0.9
    again = classify_by_branch(spark.createDataFrame(requests(True), SCHEMA).repartition(3, F.rand(1))).collect()
    a, b = ({r["request_id"]: r["predicted"] for r in run if r["model"] == "A"} for run in (scored, again))
    assert a == b
