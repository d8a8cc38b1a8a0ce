"""Links between documents: components, groups that share passages, and what the filtering steps keep."""

import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from classifykit.llm import components, exact_dedup, mixing, near_duplicates
from classifykit.llm.storage import stored


def reachable(edges):
    """The smallest node reachable from each node, one edge at a time."""
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for u, v in edges:
        a, b = find(u), find(v)
        parent[max(a, b)] = min(a, b)
    return {(x, find(x)) for x in list(parent) if find(x) != x}


@pytest.fixture(scope="module")
def edges():
    draw = random.Random(3)
    dense = [(draw.randrange(40), draw.randrange(40)) for _ in range(500)]
    return dense + [(k, k + 1) for k in range(100, 160)] + [(-5, 300), (300, 7_000_000_000), (900, 900)]


def test_stars_keep_components(edges):
    found = components.stars(np.array(edges).T)
    assert set(zip(*found.tolist())) == reachable(edges)


def test_smallest_reachable_equals_union_find(spark, edges):
    found = components.smallest_reachable(spark.createDataFrame(edges, "u bigint, v bigint").repartition(7))
    assert {tuple(r) for r in found.collect()} == reachable(edges)


@pytest.fixture(scope="module")
def texts():
    """Made up for this test: texts around one common passage, and groups of edited copies whose links form chains."""
    draw = random.Random(11)
    word = lambda: f"w{draw.randrange(3000)}"
    passage = [word() for _ in range(150)]
    found = [passage + [word() for _ in range(draw.choice([5, 12, 30, 150]))] for _ in range(120)]
    for _ in range(6):
        text = [word() for _ in range(draw.choice([40, 140, 400]))]
        for _ in range(15):
            text = list(text)
            text[draw.randrange(len(text))] = word()
            found.append(text)
    return [(k, " ".join(t)) for k, t in enumerate(found)]


@pytest.mark.parametrize("percent, size, frequent", [(80, 5, 28), (90, 3, 28), (90, 3, 50), (80, 5, 60)])
def test_groups_around_a_common_passage_equal_brute_force(spark, texts, percent, size, frequent):
    sets = [{tuple(t.split()[k : k + size]) for k in range(len(t.split()) - size + 1)} for _, t in texts]
    links = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if 100 * len(a & b) >= percent * len(a | b)]
    want = {**{k: k for k, _ in texts}, **dict(reachable(links))}
    docs = spark.createDataFrame(texts, "doc_id bigint, text string").repartition(5)
    found = near_duplicates.near_duplicate_groups(docs, percent=percent, size=size, frequent=frequent)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == {k: (len(sets[k]), want[k]) for k in want}


def test_filtering_steps_keep_clean_documents_whole(spark, texts):
    rows = [(k, t, "s", k) for k, t in texts] + [(1000, texts[0][1], "s", 1), (None, "no id at all", "s", 2), (None, None, None, 3), (1001, "", None, 4)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, component_id int")
    one_each = exact_dedup.drop_exact_copies(docs)
    assert one_each.columns == docs.columns
    assert {r.doc_id for r in one_each.collect()} == {k for k, _ in texts} | {None, 1001}
    groups = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_groups(docs).collect() if r.doc_id is not None}
    left = near_duplicates.drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.where("doc_id is not null").collect()) == sorted(k for k, c in groups.items() if k == c)
    assert left.where("doc_id is null").count() == 2


def test_copies_in_the_mix_follow_the_words_taken(spark, texts):
    docs = spark.createDataFrame([(k, t, None if k % 3 else "rare", 0) for k, t in texts] + [(5000, " ", "rare", 0)], "doc_id bigint, text string, source string, __copies int")
    taken = mixing.mix_sources(docs, shard_words=2000).where("size > 0")
    want = {r.doc_id: r.copies for r in mixing.whole_copies(taken).where("copies > 0").collect()}
    mixed = mixing.draw_mix(docs, shard_words=2000)
    assert mixed.columns == docs.columns
    assert {r.doc_id: r["count"] for r in mixed.groupBy("doc_id").count().collect()} == want


def test_filtering_steps_take_empty_tables(spark):
    nothing = spark.createDataFrame([], "doc_id bigint, text string, source string")
    for step in (exact_dedup.drop_exact_copies, near_duplicates.drop_near_duplicates, mixing.draw_mix):
        assert step(nothing).count() == 0


def test_phases_remove_the_tables_they_no_longer_need(spark):
    texts = [" ".join(f"w{i % 9}x{k + (i % 3 == 0)}" for k in range(150)) for i in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    folder = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    before = set(folder.iterdir())
    assert near_duplicates.near_duplicate_groups(docs, percent=90, size=3).count() == 60
    left = {p.name.rsplit("-", 1)[0] for p in set(folder.iterdir()) - before}
    assert "near-sets" in left and not left & {"near-shared", "near-pairs", "near-candidates", "near-close", "near-compared"}


def test_packed_sets_keep_what_they_share():
    a = np.sort(np.random.default_rng(1).integers(0, 1 << 63, 900, dtype=np.uint64))
    packed = [near_duplicates.unpack(pa.scalar(near_duplicates.pack(s), pa.binary())) for s in (a[:700], a[200:])]
    assert [len(near_duplicates.pack(a)), *map(len, packed), len(np.intersect1d(*packed))] == [5400, 700, 700, 500]


def test_tasks_hold_few_texts_at_once(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"bytes": [batch.nbytes]})

    texts = spark.range(0, 3000, numPartitions=1).select(F.repeat(F.lit("made up "), 1000).alias("text"))
    held = stored(texts.mapInArrow(sizes, "bytes long"), "sizes")
    assert held.agg(F.sum("bytes")).first()[0] > 24_000_000 > 3 * held.agg(F.max("bytes")).first()[0]
