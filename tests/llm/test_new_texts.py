"""Token counts and rearranged texts against the library and by hand, on made-up texts with awkward rows."""

import hashlib
import os
import random
import re

import pyarrow as pa
import pytest

from classifykit.llm import fill_in_middle, token_counts

TEXTS = [
    (1, "The cat sat on the mat."), (2, None), (3, ""), (4, " "), (5, "é ü 你好 😀 \n\n\ttab"), (6, "has <S> inside"), (7, "word " * 3000), (7, "word " * 3000), (8, "x" * 9000), (9, " " * 999),
    (10, "<s> </s> <unk> <0x0A> ▁▁"), (None, "no id"), (11, "a"), *((100 + k, "Größe über alles: naïve café " * (k % 7 + 1)) for k in range(60)),
]
MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "clash", 5, True) for i, t in TEXTS], "doc_id bigint, text string, form string, n int, restored boolean")


def test_token_counts_equal_the_library(docs):
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_file=MODEL)
    want = sorted((i or 0, len((t or "").encode()), len(library.encode(t or "")), len(library.encode(t or "")) > 100) for i, t in TEXTS)
    assert sorted((r.doc_id or 0, r.n_bytes, r.n_tokens, r.over_limit) for r in token_counts.count_tokens(docs, MODEL, limit=100).collect()) == want
    assert token_counts.count_tokens(docs.where("false"), MODEL).count() == 0


@pytest.mark.parametrize("block", [64, 1 << 20])
def test_token_counts_of_random_texts(monkeypatch, block):
    from sentencepiece import SentencePieceProcessor

    monkeypatch.setattr(token_counts, "_BLOCK_BYTES", block)
    library = SentencePieceProcessor(model_file=MODEL)
    with open(MODEL, "rb") as file:
        counter = token_counts.TokenCounter(file.read())
    draw = random.Random(5)
    alphabets = ["the and ", "-=_ ", "th", " \n", "etaoin srh", "012.5 ", "éèç ab", "𝔸😀你好的 a"]
    texts = ["".join(draw.choices(draw.choice(alphabets), k=draw.randint(0, 80))) for _ in range(1500)]
    assert counter.count(pa.array(texts, pa.large_string())).tolist() == [len(x) for x in library.encode(texts)]


def parts(doc_id, text, seed, share, suffix_first):
    """The stated rule in plain string operations."""
    h = [int(x, 16) for x in re.findall(".{8}", hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest())]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= share:
        return len(text), "plain", None, None, text
    a, b = sorted((h[0] % (len(text) + 1), h[1] % (len(text) + 1)))
    if h[3] % 100 < suffix_first:
        return len(text), "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return len(text), "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


@pytest.mark.parametrize("seed, share, suffix_first", [(1, 90, 20), (8, 100, 50)])
def test_rearranged_texts_follow_the_rule_and_come_back(docs, seed, share, suffix_first):
    rows = fill_in_middle.restore_texts(fill_in_middle.fill_in_middle(docs, seed, share, suffix_first)).collect()
    want = [(i, *parts(i, t or "", seed, share, suffix_first), t or "") for i, t in TEXTS]
    assert sorted(map(repr, map(tuple, rows))) == sorted(map(repr, want))
    assert {r.form for r in rows} == {"plain", "psm", "spm"}
    assert fill_in_middle.fill_in_middle(docs.where("false")).count() == 0


def test_long_texts_are_cut_between_characters():
    text = "aé你😀" * 5000
    for k in (0, 1, 9999, 19999, 20000):
        assert fill_in_middle.character_places(text.encode(), [k]) == (20000, [len(text[:k].encode())])
