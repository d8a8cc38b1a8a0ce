"""Pattern finds against the plain patterns, on invented texts and very long runs."""

import random
import re
import time

from classifykit.llm import personal_data as P

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    found = [(m.start(), m.end(), k) for k, p in PLAIN.items() for m in re.finditer(p, text) if P._valid(k, m[0])]
    return sorted(found, key=lambda s: (s[0], P.KINDS.index(s[2])))


def test_finds_equal_the_plain_patterns():
    draw, seen = random.Random(6), 0
    pieces = ["a@b.c", "x.y@host-1.example.org", "@", ".", "_", "+", "%", "10.0.0.1", "1.2", "256.1.1.1", "4111 1111 1111 1111", "+1 (555) 010-9999", " ", "é", "-", "77", "a"]
    for _ in range(20_000):
        text = "".join(draw.choices(pieces, k=draw.randint(0, 9)))
        assert P.pattern_spans(text) == plain_spans(text), text
        seen += len(plain_spans(text))
    assert seen > 20_000


def test_long_runs_take_linear_time():
    began = time.perf_counter()
    for text in ["7" * 1_000_000 + "@.", "a" * 1_000_000 + " @", "a.b" * 300_000 + "@", "1." * 400_000]:
        P.pattern_spans(text)
    assert time.perf_counter() - began < 20


def test_learns_from_repeated_rows_once_and_finds_in_each(spark):
    rows = [(1, "write to me@example.org"), (None, None), (2, "")] + [(3, "call +1 (555) 010-9999 now")] * 50
    found = P.find_personal_data(spark.createDataFrame(rows, "doc_id bigint, text string"), sample_rows=2).collect()
    assert len(found) == 53
    assert sorted((r["doc_id"] or 0, r["n_email"], r["n_phone"]) for r in found) == [(0, 0, 0), (1, 1, 0), (2, 0, 0)] + [(3, 0, 1)] * 50
