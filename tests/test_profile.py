import datetime

from classifykit.operators import profile


def test_missing_counts_per_column(spark):
    rows = [(1, "a", 1.0), (2, "", float("nan")), (3, "  ", None), (4, None, 1.0), (4, "a", float("nan"))]
    df = spark.createDataFrame(rows, "k bigint, t string, x double")
    got = {r["column"]: (r["nulls"], r["nans"], r["blanks"], r["distinct_values"]) for r in profile.missing_counts(df).collect()}
    assert got == {"k": (0, 0, 0, 4), "t": (1, 0, 2, 3), "x": (1, 2, 0, 2)}


def test_category_values_sorted_limited_and_filled(spark):
    rows = [("b", None), ("a", None), ("é", None), ("B", None), ("a", None)]
    df = spark.createDataFrame(rows, "c string, d date")
    got = sorted((r["column"], r["position"], r["value"]) for r in profile.category_values(df, ["c", "d"], limit=3).collect())
    # code-point order: upper case before lower case, accented letters last
    assert got == [("c", 0, "B"), ("c", 1, "a"), ("c", 2, "b"), ("d", 0, "Unknown")]
    empty = spark.createDataFrame([], "c string")
    assert [tuple(r) for r in profile.category_values(empty, ["c"]).collect()] == [("c", 0, "Unknown")]


def test_cardinality_exact_and_estimated(spark):
    df = spark.createDataFrame([(f"v{i % 50}", f"w{i}") for i in range(3000)], "small string, wide string")
    exact = {r["column"]: (r["distinct_values"], r["over_limit"]) for r in profile.exact_cardinality(df, ["small", "wide"], 1000).collect()}
    assert exact == {"small": (50, False), "wide": (3000, True)}
    approx = {r["column"]: r["approx_distinct"] for r in profile.approx_cardinality(df, ["small", "wide"]).collect()}
    assert approx["small"] == 50 and abs(approx["wide"] - 3000) <= 300


def test_latest_row_per_key_with_ties(spark):
    t1 = datetime.datetime(2025, 1, 1)
    t2 = datetime.datetime(2025, 1, 2)
    rows = [(1, t1, "b", "x"), (1, t2, "declined", "y"), (1, t2, "approved", None), (1, t2, None, "z"), (2, t1, None, "p")]
    df = spark.createDataFrame(rows, "id bigint, at timestamp_ntz, decision string, other string")
    got = {r["id"]: (r["decision"], r["other"]) for r in profile.latest_rows(df, "id", "at", "decision", full_ties=True).collect()}
    assert got == {1: ("approved", None), 2: (None, "p")}


def test_preview_returns_actual_rows(spark, data_dir):
    import collections
    import os

    from classifykit.plans.requests import labelled_requests, preview_requests

    base = os.path.join(data_dir, "odd")
    shown = [tuple(r) for r in preview_requests(spark, base).collect()]
    source = collections.Counter(repr(tuple(r)) for r in labelled_requests(spark, base).collect())
    assert len(shown) == 30
    for row, n in collections.Counter(repr(r) for r in shown).items():
        assert source[row] >= n


def test_distinct_values_are_counted_one_column_at_a_time(spark):
    rows = [(1, "a", float("nan")), (2, " ", 1.0), (2, None, None), (None, "a", 1.0)]
    counts = profile.missing_counts(spark.createDataFrame(rows, "n int, t string, `d.x` double"))
    assert [tuple(r) for r in counts.collect()] == [("n", 1, 0, 0, 2), ("t", 1, 0, 1, 2), ("d.x", 1, 1, 0, 2)]
    # several distinct counts in one aggregate copy every row for each of them
    assert "Expand" not in counts._jdf.queryExecution().optimizedPlan().toString()
