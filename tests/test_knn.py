import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from classifykit.operators import knn as K


def brute(train, queries, k, cats=False):
    out = {}
    for qid, qx, qc in queries:
        scored = []
        for tid, label, tx, tc in train:
            d2 = 0.0
            for a, b in zip(qx, tx):
                d2 += (a - b) * (a - b)
            if cats:
                for a, b in zip(qc, tc):
                    d2 = d2 if a == b else (d2 + 1.0 if a < 0 else d2 + 1.0 + 1.0)
            scored.append((np.sqrt(d2), tid, label))
        scored.sort()
        out[qid] = [(t, lab) for _, t, lab in scored[:k]]
    return out


def run(spark, train, queries, k, dims, ncats):
    tdf = spark.createDataFrame(train, "tid bigint, label double, x array<double>, cats array<int>")
    qdf = spark.createDataFrame(queries, "qid bigint, x array<double>, cats array<int>")
    index = K.build_index(tdf if ncats else tdf.drop("cats"), k, dims, ncats)
    got = {}
    for r in K.neighbors(qdf if ncats else qdf.drop("cats"), index, k).orderBy("qid", "rank").collect():
        got.setdefault(r["qid"], []).append((r["tid"], r["label"]))
    return got


def test_matches_brute_force_with_ties_repeats_and_outliers(spark):
    rnd = random.Random(11)
    train = []
    for i in range(400):
        # integer coordinates make equal distances common; a few huge values stretch one axis
        x = [float(rnd.randint(0, 20)), float(rnd.randint(0, 5)), float(rnd.randint(0, 3))]
        if i % 97 == 0:
            x[0] = 1e6
        train.append((i, float(rnd.randint(0, 2)), x, [rnd.randint(0, 3)]))
    # the same point many times (a hot key) and the same id twice with different labels
    train += [(1000 + i, float(i % 2), [5.0, 2.0, 1.0], [1]) for i in range(60)]
    train += [(7, 2.0, [5.0, 2.0, 1.0], [1])]
    queries = [(j, [float(rnd.randint(0, 20)), float(rnd.randint(0, 5)), float(rnd.randint(0, 3))], [rnd.randint(-1, 3)]) for j in range(80)]
    queries.append((500, [5.0, 2.0, 1.0], [1]))
    queries.append((501, [2e6, 0.0, 0.0], [-1]))
    for k in (1, 5):
        assert run(spark, train, queries, k, 3, 1) == brute(train, queries, k, cats=True)


def test_hand_tie_case(spark):
    train = [(1, 1.0, [-1.0], []), (2, 0.0, [1.0], [])]
    queries = [(9, [0.0], [])]
    tdf = spark.createDataFrame(train, "tid bigint, label double, x array<double>, cats array<int>").drop("cats")
    qdf = spark.createDataFrame(queries, "qid bigint, x array<double>, cats array<int>").drop("cats")
    one = K.vote(K.neighbors(qdf, K.build_index(tdf, 1, 1), 1), 1, 2).first()
    assert one["prediction"] == 1.0
    two = K.vote(K.neighbors(qdf, K.build_index(tdf, 2, 1), 2), 2, 2).first()
    assert two["prediction"] == 0.0 and two["probability"] == [0.5, 0.5]
    with pytest.raises(ValueError):
        K.build_index(tdf, 3, 1)


def test_same_neighbours_after_repartitioning(spark):
    rnd = random.Random(5)
    train = [(i, float(i % 3), [rnd.gauss(0, 1), rnd.gauss(0, 100)], []) for i in range(300)]
    queries = [(j, [rnd.gauss(0, 1), rnd.gauss(0, 100)], []) for j in range(40)]
    tdf = spark.createDataFrame(train, "tid bigint, label double, x array<double>, cats array<int>").drop("cats")
    qdf = spark.createDataFrame(queries, "qid bigint, x array<double>, cats array<int>").drop("cats")
    a = K.neighbors(qdf, K.build_index(tdf, 4, 2), 4).orderBy("qid", "rank").collect()
    b = K.neighbors(qdf.repartition(7), K.build_index(tdf.repartition(5), 4, 2), 4).orderBy("qid", "rank").collect()
    assert [(r.qid, r.tid) for r in a] == [(r.qid, r.tid) for r in b]
    assert F is not None


def test_hot_point_across_categories(spark):
    rnd = random.Random(8)
    # one numeric point shared by many rows that differ only in category
    train = [(i, float(i % 3), [1.0, 1.0], [i % 40, i % 3]) for i in range(600)]
    train += [(1000 + i, float(i % 3), [rnd.uniform(0, 50), rnd.uniform(0, 50)], [rnd.randint(0, 39), rnd.randint(0, 2)]) for i in range(300)]
    queries = [(j, [1.0, 1.0], [j % 40, j % 3]) for j in range(60)]
    queries += [(100 + j, [rnd.uniform(0, 50), rnd.uniform(0, 50)], [rnd.randint(-1, 39), rnd.randint(0, 2)]) for j in range(40)]
    for k in (3, 20):
        assert run(spark, train, queries, k, 2, 2) == brute(train, queries, k, cats=True)


@pytest.mark.parametrize("k", [1, 6])
def test_crowded_regions_are_split_until_leaves_are_small(spark, k):
    rnd = random.Random(21)
    # nine tenths of the rows share the first coordinate, and most of those the second too
    train = [(i, float(i % 2), [0.0 if i % 10 else rnd.uniform(-9, 9), 5.0 if i % 4 else rnd.gauss(0, 1), rnd.gauss(0, 3)], [i % 5 if i % 7 else 0]) for i in range(3000)]
    queries = [(j, [rnd.choice([0.0, rnd.uniform(-20, 20)]), rnd.choice([5.0, 0.1]), rnd.gauss(0, 4)], [rnd.randint(-1, 5)]) for j in range(60)]
    tdf = spark.createDataFrame(train, "tid bigint, label double, x array<double>, cats array<int>")
    index = K.build_index(tdf, k, 3, 1, capacity=20)
    assert index.rows.count() == 3000 and index.depth > 1
    assert index.rows.groupBy("node").count().agg(F.max("count")).first()[0] <= index.capacity <= max(20, 16 * k)
    got = {}
    for r in K.neighbors(spark.createDataFrame(queries, "qid bigint, x array<double>, cats array<int>"), index, k).orderBy("qid", "rank").collect():
        got.setdefault(r["qid"], []).append((r["tid"], r["label"]))
    assert got == brute(train, queries, k, cats=True)


def test_many_queries_of_one_leaf_meet_its_rows_in_blocks():
    rng = np.random.default_rng(3)
    rows = np.column_stack([rng.normal(5e4, 2e4, (2000, 3)), rng.integers(0, 4, 2000)]).round(1)
    queries = np.column_stack([rng.normal(5e4, 2e4, (300, 3)), rng.integers(-1, 4, 300)]).round(1)
    rows[50:60] = rows[50]
    queries[0] = rows[50]
    qi, ti, distance = K.closest(queries, rows, 7, 3)
    expected = brute([(i, 0.0, r[:3], r[3:]) for i, r in enumerate(rows)], [(i, q[:3], q[3:]) for i, q in enumerate(queries)], 7, cats=True)
    assert [[(t, 0.0) for t in ti[qi == i]] for i in range(300)] == list(expected.values())
    # nothing beyond the reach, and the distance at the reach itself is kept
    reach = distance[qi.searchsorted(np.arange(300)) + 2]
    near = K.closest(queries, rows, 7, 3, reach)
    assert (np.bincount(near[0], minlength=300) >= 3).all() and (near[2] <= reach[near[0]]).all()


def test_crowds_of_queries_are_dealt_out(spark, monkeypatch):
    monkeypatch.setattr(K, "CROWD", 10)
    rnd = random.Random(4)
    train = [(i, float(i % 2), [rnd.gauss(0, 1), rnd.gauss(0, 1)], [i % 3]) for i in range(900)]
    queries = [(j, [rnd.gauss(0, 0.1), rnd.gauss(0, 0.1)], [j % 3]) for j in range(150)]
    tdf = spark.createDataFrame(train, "tid bigint, label double, x array<double>, cats array<int>")
    index = K.build_index(tdf, 3, 2, 1, capacity=100)
    got = {}
    for r in K.neighbors(spark.createDataFrame(queries, "qid bigint, x array<double>, cats array<int>"), index, 3).orderBy("qid", "rank").collect():
        got.setdefault(r["qid"], []).append((r["tid"], r["label"]))
    assert got == brute(train, queries, 3, cats=True)
