"""Quality rules against plain counting, and a model that judges each text on its own. All texts are made up."""

import re
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa

from classifykit.llm import quality
from classifykit.llm.words import Words

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SENTENCE = "the quick brown fox jumps over one lazy dog and then rests under a tall green tree by the river until noon"


def test_a_text_scores_the_same_alone_and_among_others():
    draw = np.random.default_rng(1)
    model = quality.QualityModel(draw.normal(size=1 << quality._BITS), draw.normal(size=1 << quality._BITS), draw.normal(size=1 << quality._CHAR_BITS), 1.0, 0.0)
    texts = ["", "a", "ab", "abc", "abcd", SENTENCE, "é", "next text", SENTENCE, "zz " * 50, ""]
    together = model.score(Words(pa.array(texts, pa.large_string())))
    assert together.tolist() == [model.score(Words(pa.array([t], pa.large_string())))[0] for t in texts]


def plain_counts(text):
    words = WORD.findall(text)
    windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    repeated = {j for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed


def test_counts_and_held_out_verdicts(spark):
    good = [" ".join(np.random.default_rng(i).permutation(SENTENCE.split())) for i in range(300)]
    bad = [" ".join(np.random.default_rng(i).permutation("BUY now!!! cheap $$$ click here best price win cash prize free offer act fast limited deal today only visit site".split())) for i in range(300)]
    model = quality.train_quality(pd.DataFrame({"text": good[:200] + bad[:200], "label": [1] * 200 + [0] * 200}))
    odd = ["", None, "one line\none line\n\n one line", SENTENCE + "\n" + SENTENCE, "é ü # $ " * 9]
    rows = [(i, t, "x") for i, t in enumerate(good[200:] + bad[200:] + odd)]
    got = {r["doc_id"]: r for r in quality.judge_quality(spark.createDataFrame(rows, "doc_id bigint, text string, kept string"), model).collect()}
    for i, text, _ in rows:
        r = got[i]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"], r["base_failed"]) == plain_counts(text or ""), text
        assert not (r["base_failed"] and r["kept"])
    assert sum(got[i]["kept"] for i in range(100)) >= 95
    assert sum(got[i]["kept"] for i in range(100, 200)) <= 5
