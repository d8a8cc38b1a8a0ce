"""Corpus operators against brute force, on small made-up texts with awkward rows."""

import hashlib
import math
import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from classifykit.llm import bpe, exact_dedup, language_model, license_templates, licenses, mixing, near_duplicates, passages, personal_data

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LONG = " ".join(f"word{k % 97} other{k}" for k in range(3000))
BASE = " ".join(f"w{k}" for k in range(60))
# Invented for these tests, the personal data included.
TEXTS = [
    (1, "The cat sat."), (2, "The  cat\nsat."), (3, None), (4, ""), (5, "é ü x <|endoftext|> don't STOP!?"), (6, LONG), (7, LONG + " end"),
    (8, BASE), (9, BASE + " more"), (10, BASE.replace("w30", "zz")), (11, "two words"), (12, "Two WORDS"), (13, " \n\t"),
    (14, "mail a.b@c.example.org or +1 (555) 010-9999, card 4111 1111 1111 1111 from 10.0.0.255"), (15, "Intro\nReleased under the MIT License.\nend"), (None, "no id"),
]
SCHEMA = "doc_id bigint, text string, source string, key string, entry int"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, None if (i or 0) % 5 == 0 else f"s{(i or 0) % 3}", "clash", 1) for i, t in TEXTS], SCHEMA)


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.where("false")


@pytest.mark.parametrize("bucket_bytes", [1 << 26, 50])
def test_exact_copies_equal_brute_force(docs, bucket_bytes):
    groups = {}
    for i, t in TEXTS:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", t or ""), []).append((-len(t or ""), i))
    want = {(i, min(g)[1], len(g), i == min(g)[1], hashlib.sha256(c.encode()).hexdigest()) for c, g in groups.items() for _, i in g}
    assert {tuple(r) for r in exact_dedup.exact_copies(docs, bucket_bytes=bucket_bytes).collect()} == want


def test_dropping_exact_copies_keeps_one_row_of_repeated_ones(docs):
    kept = exact_dedup.drop_exact_copies(docs.unionAll(docs))
    assert kept.columns == docs.columns
    assert kept.count() == len({re.sub(r"[\x20\x09-\x0D]", "", t or "") for _, t in TEXTS})


def test_encoding_equals_the_library(docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    for row in bpe.encode_texts(docs, path).collect():
        ids = library.encode(dict(TEXTS)[row.doc_id] or "", add_special_tokens=False).ids
        assert (row.ids, row.n_tokens, row.decoded) == (ids, len(ids), library.decode(ids, skip_special_tokens=False))


def linked_groups(texts):
    """Size and smallest linked id of each text, from all pairs of three-word sets at a similarity of 0.9."""
    def shingles(text):
        w = WORD.findall((text or "").lower())
        return {tuple(w[k : k + 3]) for k in range(len(w) - 2)} if len(w) > 2 else {tuple(w)} - {()}

    sets = {i: shingles(t) for i, t in texts if i is not None}
    links = [(a, b) for a, x in sets.items() for b, y in sets.items() if x and y and 100 * len(x & y) >= 90 * len(x | y)]
    name, before = {i: i for i in sets}, None
    while name != before:
        before = dict(name)
        for a, b in links:
            name[a] = name[b] = min(name[a], name[b])
    return {i: (len(s), name[i]) for i, s in sets.items()}


def test_near_duplicates_equal_brute_force(docs):
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicate_groups(docs, percent=90, size=3).collect()}
    assert found.pop(None) == (1, None)
    assert found == linked_groups(TEXTS)


def test_edited_copies_link_as_in_brute_force(spark):
    """Made-up copies with one to twelve changed words: some link with the first, some only with each other, some not at all."""
    rng, texts = np.random.default_rng(5), []
    for group in range(3):
        words = [f"g{group}w{k}" for k in range(300)]
        for copy in range(50):
            edited = list(words)
            for at in rng.integers(0, 300, copy % 12 + 1):
                edited[at] = f"x{rng.integers(40)}"
            texts.append((group * 50 + copy, " ".join(edited)))
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(texts, "doc_id bigint, text string"), percent=90, size=3)
    want = linked_groups(texts)
    assert 3 < len({name for _, name in want.values()}) < 150
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == want


def test_highest_quotients_equal_seat_by_seat_allocation(spark):
    votes = [("a", 53.0), ("b", 24.0), ("c", 23.0), ("d", 0.0), (None, 7.0)]
    given = dict.fromkeys([n for n, _ in votes], 0)
    for _ in range(17):
        given[max(votes, key=lambda v: v[1] / (2 * given[v[0]] + 1))[0]] += 1
    rows = mixing.highest_quotients(spark.createDataFrame(votes, "name string, votes double"), [], "name", "votes", F.lit(17)).collect()
    assert {r.name: r.quota for r in rows} == given


def test_mix_stays_within_bounds(docs):
    rows = mixing.mix_sources(docs).collect()
    assert len(rows) == len(TEXTS)
    assert all(0 <= r.taken <= 2 * r.size for r in rows)
    assert {r.doc_id: r.size for r in rows} == {i: len(WORD.findall(t or "")) for i, t in TEXTS}


@pytest.mark.parametrize("share", [0.4, 0.6, 1.4])
def test_a_mix_of_long_texts_meets_its_target(spark, share):
    """Made-up texts that each fill a shard."""
    texts = spark.range(60).select(F.col("id").alias("doc_id"), F.repeat(F.lit("word "), (900 + F.col("id") * 7).cast("int")).alias("text"), F.when(F.col("id") % 3 > 0, "long").alias("source"))
    options = {"weights": (1,), "share": share, "shard_words": 1000}
    wanted = {r.source: r.target for r in mixing.mix_sources(texts, **options).select("source", "target").distinct().collect()}
    drawn = mixing.draw_mix(texts, **options).groupBy("source").agg(F.sum(F.regexp_count("text", F.lit("word"))).alias("words"))
    found = {r.source: r.words for r in drawn.collect()}
    assert found.keys() == wanted.keys()
    assert all(abs(found[s] - wanted[s]) <= 1313 / 2 + 64 for s in wanted)


def test_personal_data_and_notices(docs):
    rows = {r.doc_id: r for r in personal_data.find_personal_data(docs).collect()}
    assert tuple(rows[14][1:5]) == (1, 1, 1, 1)
    assert rows[3].spans == ""
    assert [(r.doc_id, r.license) for r in licenses.find_notices(docs).collect()] == [(15, "MIT")]


def test_long_numbers_are_found_whole_in_long_lists():
    """Made-up phone numbers in six groups, at every place around the 64th word of a line."""
    numbers = [f"+33 {k % 9 + 1} {k + 10} {k + 20} {k + 30} {k + 40}" for k in range(40)]
    weights = personal_data.train_field([f"call {number} or room {k} 12a 7b" for k, number in enumerate(numbers)])
    for before in range(56, 68):
        text = "7b " * before + numbers[5] + " 12a" * 80
        assert personal_data.field_spans(text, weights) == [(3 * before, 3 * before + len(numbers[5]), "phone")]


def test_every_notice_has_its_own_span(spark):
    """Made-up texts: two notices in one line, one wrapped over comment lines, and a long text without line breaks."""
    texts = ["Released under the MIT License. All rights reserved.", "x\n# Licensed under the\n# Apache License,\n# Version 2.0.", "Released under the MIT License. and so on " * 30]
    found = {}
    for r in licenses.find_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect():
        found.setdefault(r.doc_id, []).append((r.license, texts[r.doc_id][r.start : r.end]))
    mit = ("MIT", "Released under the MIT License")
    assert found == {0: [mit, ("all-rights-reserved", "All rights reserved")], 1: [("Apache-2.0", texts[1][4:-1])], 2: [mit] * 30}


def test_every_license_wording_is_found():
    templates = license_templates.license_templates()
    matcher = licenses.NoticeMatcher(templates)
    assert {"MIT", "ISC", "LGPL-2.1", "AGPL-3.0", "BSD-2-Clause", "GPL-2.0"} <= {spdx for spdx, _, _ in templates}
    for spdx, wording, _ in templates:
        assert [(n[2], n[4]) for n in matcher.notices(f"Some words before. {wording}\nAnd after.")] == [(spdx, 0)], wording[:80]


@pytest.mark.parametrize("shard_bytes", [8 << 20, 1])
def test_passage_removal_equals_brute_force(docs, shard_bytes):
    first, want = {}, {(None, 2, 0, hashlib.sha256(b"no id").hexdigest())}
    for i, t in sorted((i, t) for i, t in TEXTS if i is not None):
        words = WORD.findall(t or "")
        gone = {k + j for k in range(len(words) - 12) if first.setdefault(tuple(words[k : k + 13]), i) < i for j in range(13)}
        want.add((i, len(words), len(gone), hashlib.sha256(" ".join(w for k, w in enumerate(words) if k not in gone).encode()).hexdigest()))
    assert any(n for _, _, n, _ in want)
    assert {tuple(r) for r in passages.remove_shared_passages(docs, shard_bytes=shard_bytes).collect()} == want


def test_index_finds_every_repeated_window():
    text = np.append(np.random.default_rng(3).integers(1, 4, 400), 0)
    at = np.arange(len(text) - 5)
    _, which, low, high = passages.shared_windows(text, at, 5)
    seen = Counter(tuple(text[k : k + 5]) for k in at)
    assert {int(k): int(h - l) for k, l, h in zip(which, low, high)} == {k: seen[tuple(text[k : k + 5])] for k in at if seen[tuple(text[k : k + 5])] > 1}


@pytest.mark.parametrize("part_bytes", [128 << 20, 1])
def test_language_model_counts_and_scores(docs, part_bytes):
    tokens = [(i, [*WORD.findall((t or "").lower()), None]) for i, t in TEXTS]
    counts = Counter(w for i, ws in tokens if i is not None and i % 2 for w in ws)
    pairs = Counter(p for i, ws in tokens if i is not None and i % 2 for p in zip([None, *ws], ws))
    total = sum(counts.values()) + 0.1 * (len(counts) + 1)
    model = language_model.learn_language_model(docs.where("doc_id % 2 = 1").select("text"))
    found = {r.doc_id: r for r in language_model.score_texts(docs.unionAll(docs), model, part_bytes=part_bytes).collect()}
    assert len(found) == len(TEXTS)
    for i, ws in tokens:
        base = sum(math.log10((counts[w] + 0.1) / total) for w in ws)
        exact = sum(math.log10((pairs[p] + 100 * (counts[p[1]] + 0.1) / total) / (counts[p[0]] + 100)) for p in zip([None, *ws], ws))
        assert (found[i].n_tokens, found[i].n_known) == (len(ws), sum(counts[w] > 0 for w in ws))
        assert found[i].base_score == pytest.approx(base)
        assert abs(found[i].score - exact) < 0.2 * len(ws)


def test_empty_tables(nothing):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    for result in (
        exact_dedup.exact_copies(nothing), near_duplicates.near_duplicate_groups(nothing), mixing.mix_sources(nothing),
        bpe.encode_texts(nothing, path), personal_data.find_personal_data(nothing), licenses.find_notices(nothing),
        passages.remove_shared_passages(nothing), language_model.score_texts(nothing, language_model.learn_language_model(nothing.select("text"))),
    ):
        assert result.count() == 0


def test_counted_tokens_travel_without_a_place_of_their_own(spark):
    rows = spark.createDataFrame([("one two two",), (None,)], "text string").coalesce(1)
    found = rows.mapInArrow(language_model._count_grams(None), "place int, gram bigint, n bigint").collect()
    assert sorted(r["n"] for r in found) == [1, 2, 2] and all(r["place"] is None for r in found)
