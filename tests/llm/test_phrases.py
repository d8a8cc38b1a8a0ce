"""Collocations against plain counting, on made-up texts with awkward rows."""

import random
import re
from collections import Counter

import pytest

from classifykit.llm import phrases

_draw = random.Random(3)
_WORDS = ["new", "York", "city", "of", "the", "bank", "Größe", "x", "a" * 40, "don't", "—"]
TEXTS = [(k, None if k % 11 == 0 else ["en", "de", "und"][k % 3], "".join(_draw.choice(_WORDS) + _draw.choice([" ", " ", " ", "  ", "\t", ", ", "\n", "\r\n"]) for _ in range(_draw.randint(0, 90)))) for k in range(150)]
TEXTS += [(500, "en", "New York city " * 400), (501, "en", None), (502, None, ""), (503, "fr", "one two"), (7, "en", "same id"), (None, "en", "new york, New York"), *[(600, "de", "Bank of the city")] * 30]


def expected(rows, max_words, min_count, absorbed, top):
    counts, totals = {}, Counter()
    for _, lang, text in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\x0a-\x0d]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for n in range(1, max_words + 1):
                counts.setdefault(lang, Counter()).update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        longest = Counter()
        for p, a in f.items():
            if a >= min_count:
                for i in range(len(p)):
                    for j in range(i + 2, len(p) + 1):
                        if j - i < len(p):
                            longest[p[i:j]] = max(longest[p[i:j]], a)
        found = []
        for p, a in f.items():
            if len(p) > 1 and a >= min_count and not (longest[p] and 100 * longest[p] >= absorbed * a):
                score, _, l, r = min((1000000 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i, p.decode(), -a, l, r, totals[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("options", [{}, {"bitmap_bits": 6}, {"print_bits": 5}, {"max_words": 4, "min_count": 3, "absorbed_percent": 80, "top": 20}])
def test_collocations_equal_plain_counting(spark, options):
    docs = spark.createDataFrame([(i, lang, text, 1, "x") for i, lang, text in TEXTS], "doc_id bigint, lang string, text string, n int, phrase string").repartition(5)
    want = expected(TEXTS, options.get("max_words", 3), options.get("min_count", 10), options.get("absorbed_percent", 50), options.get("top", 2000))
    assert sorted(map(tuple, phrases.collocations(docs, **options).collect())) == want
    assert len(want) > 20


def test_no_documents_have_no_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([], "doc_id bigint, lang string, text string")).count() == 0


def test_hashes_of_long_spans_don_t_depend_on_their_place(monkeypatch):
    import numpy as np

    values = np.frombuffer(b"ab " + b"xyz" * 200_000 + b" cd " + b"xyz" * 200_000, np.uint8)
    starts, ends = np.array([0, 3, 600_004, 600_007]), np.array([2, 600_003, 600_006, 1_200_007])
    found = phrases._span_hashes(phrases._CODES[0], values, starts, ends)
    assert found[1] == found[3] and len(set(found.tolist())) == 3
