"""Token counts of whole texts, by merging all pre-tokens of a batch in step.

Two characters that stand side by side in no piece of the vocabulary can never
be joined, so texts fall into pre-tokens there. The distinct pre-tokens of a
batch lie one after another in ragged numpy arrays. Each step applies the
lowest-ranked pair of every pre-token at once; what is left in the end are its
tokens. Only counts are made, never token texts or ids.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classifykit.llm.storage import read_table

_SPACE = "▁"
_NEVER = np.iinfo(np.int32).max
_BLOCK_BYTES = 1 << 20


class TokenCounter:
    """Counts tokens as a sentencepiece BPE model splits texts.

    ``model`` is the content of a model file that leaves texts as they are
    (identity normalisation with a leading space) and spells unknown characters
    in bytes.
    """

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        library = SentencePieceProcessor(model_proto=model)
        ids = range(library.get_piece_size())
        if library.encode("ﬁ  Å ", out_type=str) and library.decode(library.encode("ﬁ  Å ")) != "ﬁ  Å ":
            raise ValueError("the model rewrites texts; only identity normalisation can be counted")
        if not any(map(library.is_byte, ids)) or any(map(library.is_unused, ids)):
            raise ValueError("only models with byte fallback and without unused pieces can be counted")
        scores = {library.id_to_piece(i): library.get_score(i) for i in ids if not (library.is_unknown(i) or library.is_control(i) or library.is_byte(i))}
        characters = sorted({c for piece in scores for c in piece})
        self._symbols = {s: i for i, s in enumerate([*characters, *(p for p in scores if len(p) > 1)], 1)}
        self._n = len(self._symbols) + 1
        self._width = np.ones(self._n, np.int64)
        for c in characters:
            if c not in scores:
                self._width[self._symbols[c]] = len(c.encode())
        self._symbol_of = np.zeros(0x110000, np.int32)
        self._symbol_of[[ord(c) for c in characters]] = np.arange(1, len(characters) + 1)
        self._symbol_of[32] = self._space = self._symbols[_SPACE]
        self._learn_merges(scores)
        self._joined = np.zeros((len(characters) + 1,) * 2, bool)
        for piece in scores:
            for a, b in zip(piece, piece[1:]):
                self._joined[self._symbols[a], self._symbols[b]] = True
        self._run = self._filled_run(scores)

    def _learn_merges(self, scores: dict[str, float]) -> None:
        """Every pair of symbols that makes a piece, with the piece and its rank."""
        order = {score: rank for rank, score in enumerate(sorted(set(scores.values()), reverse=True))}
        pairs = []
        for piece, score in scores.items():
            for k in range(1, len(piece)):
                left, right = self._symbols.get(piece[:k]), self._symbols.get(piece[k:])
                if left and right:
                    pairs.append((left * self._n + right, self._symbols[piece], order[score], left, right))
        keys, made, ranks, left, right = np.array(sorted(pairs), np.int64).T
        self._keys, self._made, self._ranks = np.append(keys, np.iinfo(np.int64).max), np.append(made, 0), np.append(ranks, _NEVER).astype(np.int32)
        rank_of = np.full(self._n, -1)
        rank_of[made] = ranks
        #: Pieces that some neighbour joins at a rank no later than their own. That join may come before other pairs of their rank.
        self._hasty = np.zeros(self._n, bool)
        self._hasty[left[rank_of[left] >= ranks]] = True
        self._hasty[right[rank_of[right] >= ranks]] = True

    def _filled_run(self, scores: dict[str, float]) -> int | None:
        """The length at which runs of spaces may be cut from the left, if the model fills its longest piece first."""
        runs = [len(p) for p in scores if p == _SPACE * len(p)]
        longest = max(runs)
        if longest == 1 or {scores[_SPACE * n] for n in runs if n > 1} != {min(scores.values())}:
            return None
        sizes = np.arange(1, 4 * longest)
        tokens = self.merged_lengths(np.full(sizes.sum(), self._space), np.cumsum(sizes) - sizes)
        tokens = np.append(0, tokens)
        return longest if all(tokens[n] == n // longest + tokens[n % longest] for n in sizes) else None

    def _pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Place of each pair among the merges, or the last place if it is none."""
        keys = left.astype(np.int64) * self._n + right
        at = np.searchsorted(self._keys, keys)
        return np.where(self._keys[at] == keys, at, len(self._keys) - 1)

    def merged_lengths(self, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Number of tokens of each pre-token; ``starts`` are their places in ``symbols``."""
        found = np.zeros(len(starts), np.int64)
        token = np.arange(len(starts))
        pair = np.full(len(symbols), len(self._keys) - 1)
        pair[:-1] = self._pairs(symbols[:-1], symbols[1:])
        pair[starts[1:] - 1] = len(self._keys) - 1
        while len(starts):
            rank = self._ranks[pair]
            lowest = np.minimum.reduceat(rank, starts)
            sizes = np.diff(starts, append=len(symbols))
            done = lowest == _NEVER
            if done.any():
                found[token[done]] = np.add.reduceat(self._width[symbols], starts)[done]
                stay = np.repeat(~done, sizes)
                symbols, pair, rank = symbols[stay], pair[stay], rank[stay]
                token, lowest, sizes = token[~done], lowest[~done], sizes[~done]
                starts = np.cumsum(sizes) - sizes
                if not len(starts):
                    break
            hits = np.flatnonzero(rank == np.repeat(lowest, sizes))
            # Of pairs that overlap, every second one counts, from the left.
            run = np.flatnonzero(np.diff(hits, prepend=-2) > 1)
            hits = hits[(np.arange(len(hits)) - np.repeat(run, np.diff(run, append=len(hits)))) % 2 == 0]
            made = self._made[pair[hits]]
            if self._hasty[made].any():
                hits = self._until_overtaken(symbols, starts, lowest, hits, made)
            symbols[hits] = self._made[pair[hits]]
            pair[hits] = pair[hits + 1]
            keep = np.ones(len(symbols), bool)
            keep[hits + 1] = False
            ends = np.zeros(len(symbols), bool)
            ends[np.append(starts[1:], len(symbols)) - 1] = True
            ends[hits] = ends[hits + 1]
            moved = np.cumsum(keep) - 1
            symbols, pair, ends = symbols[keep], pair[keep], ends[keep]
            starts = np.append(0, np.flatnonzero(ends)[:-1] + 1)
            changed = np.zeros(len(symbols) + 1, bool)
            changed[moved[hits]] = changed[moved[hits] - 1] = True
            at = np.flatnonzero(changed[:-1] & ~ends)
            pair[at] = self._pairs(symbols[at], symbols[at + 1])
        return found

    def _until_overtaken(self, symbols: np.ndarray, starts: np.ndarray, lowest: np.ndarray, hits: np.ndarray, made: np.ndarray) -> np.ndarray:
        """The pairs of each pre-token up to the first that makes a piece to be joined before the rest of them."""
        owner = np.searchsorted(starts, hits, "right") - 1
        rank = lowest[owner]
        before = np.where(np.diff(hits, prepend=-2) == 2, np.roll(made, 1), symbols[hits - 1])
        after = symbols[np.minimum(hits + 2, len(symbols) - 1)]
        overtaken = (self._ranks[self._pairs(before, made)] <= rank) & (hits > starts[owner])
        overtaken |= (self._ranks[self._pairs(made, after)] <= rank) & (hits + 2 < np.append(starts, len(symbols))[owner + 1])
        earlier = np.cumsum(overtaken) - overtaken
        return hits[earlier == earlier[np.searchsorted(owner, owner)]]

    def _distinct_lengths(self, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """``merged_lengths``, worked out once for pre-tokens that are alike."""
        sizes = np.diff(starts, append=len(symbols))
        inside = np.arange(len(symbols)) - np.repeat(starts, sizes)
        codes = (symbols.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)) * (inside.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD94) + np.uint64(0xBF58476D1CE4E5B9))
        codes ^= codes >> np.uint64(31)
        sums = np.add.reduceat(codes * np.uint64(0x94D049BB133111EB), starts)
        _, chosen, like = np.unique(sums, return_index=True, return_inverse=True)
        alike = sizes == sizes[chosen][like]
        if alike.all() and (symbols == symbols[np.repeat(starts[chosen][like], sizes) + inside]).all():
            picked = sizes[chosen]
            places = np.cumsum(picked) - picked
            rows = np.repeat(starts[chosen] - places, picked) + np.arange(picked.sum())
            return self.merged_lengths(symbols[rows], places)[like]
        return self.merged_lengths(symbols.copy(), starts)

    def _cuts(self, symbols: np.ndarray, row_starts: np.ndarray) -> np.ndarray:
        """Where pre-tokens begin."""
        cut = np.ones(len(symbols), bool)
        cut[1:] = ~self._joined[symbols[:-1], symbols[1:]]
        cut[row_starts] = True
        if self._run:
            # Long runs of spaces fill whole pieces from the left; only their last space can go with a word.
            inner = (symbols == self._space) & ~cut
            if inner.any():
                places = np.arange(len(symbols))
                since = places - np.maximum.accumulate(np.where(inner, 0, places))
                cut |= inner & (since % self._run == 0)
        return cut

    def count(self, texts: pa.Array) -> np.ndarray:
        """Number of tokens of each text of a large_string column without nulls."""
        texts = pc.binary_join_element_wise(pc.if_else(pc.equal(pc.binary_length(texts), 0), "", " ").cast(pa.large_string()), texts, pa.scalar("", pa.large_string()))
        rows = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
        total = np.zeros(len(texts), np.int64)
        at, size = int(rows[0]), _BLOCK_BYTES
        while at < rows[-1]:
            end = min(at + size, int(rows[-1]))
            while end < rows[-1] and data[end] & 0xC0 == 0x80:
                end -= 1
            points = np.frombuffer(data[at:end].tobytes().decode().encode("utf-32-le"), np.uint32)
            places = at + np.flatnonzero(data[at:end] & 0xC0 != 0x80)
            symbols = self._symbol_of[points]
            inside = rows[(rows >= at) & (rows < end)]
            starts = np.flatnonzero(self._cuts(symbols, np.searchsorted(places, inside)))
            if end < rows[-1]:
                if len(starts) == 1:
                    size *= 2
                    continue
                symbols, end, starts = symbols[: starts[-1]], int(places[starts[-1]]), starts[:-1]
            row = np.searchsorted(rows, places[starts], "right") - 1
            total += np.bincount(row, self._distinct_lengths(symbols, starts), len(total)).astype(np.int64)
            strange = np.flatnonzero(symbols == 0)
            width = (points[strange] >= 0x80).astype(np.int64) + (points[strange] >= 0x800) + (points[strange] >= 0x10000)
            total += np.bincount(np.searchsorted(rows, places[strange], "right") - 1, width, len(total)).astype(np.int64)
            at, size = end, _BLOCK_BYTES
        return total


@lru_cache(maxsize=1)
def _counter(model: bytes) -> TokenCounter:
    return TokenCounter(model)


def _count_batches(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(model.value)
        for batch in batches:
            texts = batch.column(1).cast(pa.large_string()).fill_null("")
            sizes = pc.binary_length(texts).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), sizes, pa.array(counter.count(texts))], names=["doc_id", "n_bytes", "n_tokens"])

    return run


def count_tokens(docs: DataFrame, model: str, limit: int = 4096, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: doc_id, n_bytes, n_tokens, over_limit.

    ``model`` is the path of a sentencepiece BPE model file on the driver, and
    n_tokens what that library gives without begin and end tokens. over_limit
    tells whether a text has more than ``limit`` tokens. A null text counts as
    empty: 0 bytes and 0 tokens. Rows are neither merged nor dropped, whatever
    their id; other columns are ignored; an empty table gives an empty one.
    Long texts are worked through in blocks, so memory doesn't grow with them.
    """
    with open(model, "rb") as file:
        content = docs.sparkSession.sparkContext.broadcast(file.read())
    rows = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
    counted = rows.mapInArrow(_count_batches(content), "doc_id bigint, n_bytes bigint, n_tokens bigint")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def count_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Sizes of every text of ``documents`` in bytes and in tokens of the piece tokenizer in $TOKENIZER_DIR."""
    return count_tokens(read_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
