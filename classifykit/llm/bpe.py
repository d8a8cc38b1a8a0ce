"""Byte-pair encoding and decoding of whole texts, cut at forced boundaries.

If no token of the vocabulary holds byte ``b`` right after byte ``a``, no merge
can ever join them, so a text may be cut there and its fragments encoded
independently. White space never occurs inside a token: texts fall into words
first. Words fall into further fragments at every other such pair. Encoded
words are remembered, so the frequent ones are encoded once per worker.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import lru_cache
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classifykit.llm.storage import read_table

_PUNCTUATION = ".,;:!?'\"()-"


class FragmentEncoder:
    """Encodes words with a tokenizer file's vocabulary and merges.

    ``ids[word]`` is the word's ids as decimal text joined by spaces, and
    ``tokens[word]`` its decoded text. Both hold at most ``remember`` words and
    then start anew, which changes no result.
    """

    def __init__(self, tokenizer_json: str, remember: int = 700_000):
        from tokenizers import Tokenizer, models

        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._normalize = self._tokenizer.normalizer.normalize_str
        self._split = self._tokenizer.pre_tokenizer.pre_tokenize_str
        self._plain = self._pieces("Ab.,'") == ["ab", ".,'"]
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        if spec.get("decoder") or spec.get("post_processor") or (model.get("continuing_subword_prefix") or ""):
            raise ValueError("only tokenizers without decoder, post-processor and subword prefix can be cut at byte pairs")
        self._suffix = model.get("end_of_word_suffix") or ""
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        self._last = models.BPE(model["vocab"], merges, end_of_word_suffix=self._suffix)
        self._inner = models.BPE(model["vocab"], merges)
        self._special = [t["content"] for t in spec["added_tokens"]]
        self._mark = os.path.commonprefix(self._special)
        self._joined = self._joined_pairs(model["vocab"])
        self._remember = remember
        self.ids: dict[bytes, bytes] = {}
        self.tokens: dict[bytes, bytes] = {}

    def _joined_pairs(self, vocab: dict[str, int]) -> set[str]:
        """Every pair of neighbouring byte symbols inside some token."""
        pairs = set()
        for token in vocab:
            symbols = token.removesuffix(self._suffix) if self._suffix else token
            pairs.update(symbols[k : k + 2] for k in range(len(symbols) - 1))
        return pairs

    def fragments(self, piece: str) -> list[str]:
        """Cut a piece of byte symbols wherever no token can span the cut."""
        joined = map(self._joined.__contains__, map(add, piece, piece[1:]))
        cuts = [k for k, whole in enumerate(joined, 1) if not whole]
        return [piece[a:b] for a, b in zip([0, *cuts], [*cuts, len(piece)])] if cuts else [piece]

    def _pieces(self, word: str) -> list[str]:
        """The tokenizer's pieces of a word, as byte symbols."""
        return [piece for piece, _ in self._split(self._normalize(word))]

    def _pieces_of(self, word: str) -> list[str]:
        """The same, without the library for ASCII letters before punctuation, if it treats those as two pieces."""
        letters = word.rstrip(_PUNCTUATION)
        if self._plain and letters.isalpha() and letters.isascii():
            return [letters.lower(), word[len(letters) :]] if len(letters) < len(word) else [letters.lower()]
        return self._pieces(word)

    def _encode(self, word: str) -> tuple[list[int], list[str]]:
        if self._mark in word and any(s in word for s in self._special):
            found = self._tokenizer.encode(word, add_special_tokens=False)
            return found.ids, found.tokens
        tokens = []
        for piece in self._pieces_of(word):
            *inner, last = self.fragments(piece)
            for part in inner:
                tokens += self._inner.tokenize(part)
            tokens += self._last.tokenize(last)
        return [t.id for t in tokens], [t.value for t in tokens]

    def learn(self, words: set[bytes]) -> None:
        """Encode the words not remembered yet."""
        if len(self.ids) + len(words) > self._remember:
            self.ids.clear()
            self.tokens.clear()
        for word in words:
            if word not in self.ids:
                ids, tokens = self._encode(word.decode())
                self.ids[word] = " ".join(map(str, ids)).encode()
                self.tokens[word] = " ".join(tokens).encode()

    def encode(self, text: bytes) -> tuple[bytes, bytes]:
        """(ids joined by spaces, decoded text) of a whole text."""
        words = text.split()
        self.learn(set(words))
        return b" ".join(filter(None, map(self.ids.__getitem__, words))), b" ".join(filter(None, map(self.tokens.__getitem__, words)))


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> FragmentEncoder:
    """The worker's encoder, with the words remembered from its earlier tasks."""
    return FragmentEncoder(tokenizer_json)


def _encode_batches(tokenizer_json, digests: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_json.value)
        for batch in batches:
            texts = batch.column(1).cast(pa.large_binary())
            for at in range(0, max(1, len(texts)), 500):
                counts, left, right = [], [], []
                for text in texts.slice(at, 500):
                    ids, decoded = encoder.encode(text.as_py() or b"")
                    counts.append(ids.count(b" ") + 1 if ids else 0)
                    left.append(hashlib.sha256(ids).hexdigest() if digests else np.fromstring(ids, np.int32, sep=" "))
                    right.append(hashlib.sha256(decoded).hexdigest() if digests else decoded.decode())
                columns = [pa.array(counts, pa.int64()), pa.array(left, pa.string() if digests else pa.list_(pa.int32())), pa.array(right, pa.string())]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, 500), *columns], names=["doc_id", "n_tokens", "ids_sha256" if digests else "ids", "decoded_sha256" if digests else "decoded"])

    return run


def encode_texts(docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text", digests: bool = False) -> DataFrame:
    """One row per document: doc_id, n_tokens, ids, decoded.

    ``tokenizer`` is the path of a BPE tokenizer file on the driver. The ids
    are those of the tokenizers library without special tokens, and ``decoded``
    is its decoding of them. A null text counts as empty and has no ids; rows are neither merged nor
    dropped, whatever their id; other columns are ignored. With ``digests`` the
    lists and texts are replaced by their SHA-256 (columns ids_sha256, of the
    decimal ids joined by spaces, and decoded_sha256), so that nothing large is
    written when only a comparison is wanted.
    """
    with open(tokenizer, encoding="utf-8") as file:
        spec = docs.sparkSession.sparkContext.broadcast(file.read())
    columns = "ids_sha256 string, decoded_sha256 string" if digests else "ids array<int>, decoded string"
    rows = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(_encode_batches(spec, digests), f"doc_id bigint, n_tokens bigint, {columns}")


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every text of ``documents``, with the word tokenizer in $TOKENIZER_DIR."""
    return encode_texts(read_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), digests=True)
