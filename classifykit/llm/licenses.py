"""License notices by conditional compression.

A text that speaks of rights is cut into overlapping blocks, sized to each
template that shares enough word pairs with them. Approximate matching finds the
spans in a block that differ from the template in few words. Where spans of
several templates overlap, each is compressed once alone and once with its
template as a raw zstandard dictionary, and the one that saves most bytes wins.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classifykit.llm.license_templates import Template, license_templates
from classifykit.llm.storage import read_table

# Every template holds one of these. They are single words, since a notice may be wrapped anywhere.
CUES = ("licen", "copyright", "reserved", "domain", "spdx", "permission", "permitted", "redistribut", "warrant", "released", "distributed", "available", "governed", "subject")
_WORD = re.compile(r"\w+(?:[.-]+\w+)*")
Notice = tuple[int, int, str, int, int]


def _words(text: str) -> list[str]:
    return [w.lower() for w in _WORD.findall(text)]


def changed_words(wanted: list[str], words: list[str], anchored: bool = False) -> list[int]:
    """For each word, the fewest changes that turn ``wanted`` into words ending there.

    Those words start anywhere, or with the first one if ``anchored``. One
    integer holds a column of the table of edit distances (Myers, 1999).
    """
    places: dict[str, int] = {}
    for k, word in enumerate(wanted):
        places[word] = places.get(word, 0) | 1 << k
    full, last, up, down, score, found = (1 << len(wanted)) - 1, 1 << len(wanted) - 1, (1 << len(wanted)) - 1, 0, len(wanted), []
    for word in words:
        same = places.get(word, 0)
        across = (((same & up) + up) ^ up) | same
        more, less = down | ~(across | up) & full, up & across
        score += bool(more & last) - bool(less & last)
        more, less, same = (more << 1 | anchored) & full, less << 1 & full, same | down
        up, down = less | ~(same | more) & full, more & same
        found.append(score)
    return found


class NoticeMatcher:
    """Finds the notices of a text, each with its own span."""

    def __init__(self, templates: list[Template], most_changed: float = 0.2):
        self._templates = [(spdx, text, _words(text), f" {' '.join(_words(name))} " if name else "") for spdx, text, name in templates]
        self._most = [int(most_changed * len(words)) for _, _, words, _ in self._templates]
        self._pairs: dict[tuple[str, str], int] = {}
        held = [{self._pairs.setdefault(p, len(self._pairs)) for p in zip(words, words[1:])} for _, _, words, _ in self._templates]
        self._holds = np.zeros((len(self._pairs) + 1, len(templates)), bool)
        for k, pairs in enumerate(held):
            self._holds[list(pairs), k] = True
        # One changed word breaks two pairs at most.
        self._least = np.array([max(1, len(t[2]) - 1 - 2 * most) for t, most in zip(self._templates, self._most)])
        self._saved = lru_cache(10_000)(self._compress)

    def _compress(self, k: int, block: str) -> tuple[int, int]:
        """(bytes that the template saves on the block, the same less the bytes that the block leaves of the template)."""
        import zstandard

        def size(data: bytes, given: bytes | None = None) -> int:
            known = zstandard.ZstdCompressionDict(given, dict_type=zstandard.DICT_TYPE_RAWCONTENT) if given else None
            return len(zstandard.ZstdCompressor(level=3, dict_data=known).compress(data))

        data, template = block.encode(), " ".join(self._templates[k][2]).encode()
        saved = size(data) - size(data, template)
        return saved, saved - size(template, data)

    def _blocks(self, k: int, pairs: np.ndarray) -> Iterator[tuple[int, int]]:
        """Word ranges that hold enough of a template's pairs; overlapping ones are joined."""
        length = len(self._templates[k][2]) + self._most[k]
        sums = np.concatenate([[0], np.cumsum(self._holds[pairs, k])])
        ends = np.minimum(np.arange(len(pairs)) + length - 1, len(pairs))
        starts = np.flatnonzero(sums[ends] - sums[:-1] >= self._least[k])
        if len(starts):
            cuts = np.flatnonzero(np.diff(starts) > length) + 1
            for part in np.split(starts, cuts):
                yield int(part[0]), min(int(part[-1]) + length, len(pairs) + 1)

    def _spans(self, k: int, words: list[str]) -> Iterator[tuple[int, int, int]]:
        """(first word, end word, words changed) of each place that a template matches."""
        _, _, wanted, name = self._templates[k]
        most, after = self._most[k], 0
        scores = changed_words(wanted, words)
        for end, score in enumerate(scores):
            if score > most or end < after:
                continue
            best = min(range(end, min(end + 2 * most + 1, len(scores))), key=scores.__getitem__)
            back = changed_words(wanted[::-1], words[max(0, best + 1 - len(wanted) - most) : best + 1][::-1], True)
            start = best - back.index(min(back))
            after = best + len(wanted) - most
            if name in f" {' '.join(words[start : best + 1])} ":
                yield start, best + 1, scores[best]

    def notices(self, text: str) -> list[Notice]:
        """(start, end, license, bytes saved, words changed) of every notice, in order, in code points."""
        lowered = text.lower()
        if not any(cue in lowered for cue in CUES):
            return []
        places = [m.span() for m in _WORD.finditer(text)]
        words = [text[a:b].lower() for a, b in places]
        pairs = np.array([self._pairs.get(p, len(self._pairs)) for p in zip(words, words[1:])], int)
        kinds, counts = np.unique(pairs[pairs < len(self._pairs)], return_counts=True)
        likely = np.flatnonzero(counts @ self._holds[kinds] >= self._least) if len(kinds) else []
        joined, found = f" {' '.join(words)} ", defaultdict(list)
        for k in map(int, likely):
            if self._templates[k][3] in joined:
                for low, high in self._blocks(k, pairs):
                    for start, end, changed in self._spans(k, words[low:high]):
                        found[low + start].append((low + end, changed, k))
        ranked = []
        for start, ends in found.items():
            for end, changed, k in ends:
                saved, rank = self._saved(k, " ".join(words[start:end]))
                # A name with its version goes before the bare name.
                if saved > 0 and not any(e > end and c <= changed for e, c, _ in ends):
                    ranked.append((-rank, changed, self._templates[k][0], start, end, saved))
        taken, kept = np.zeros(len(words), bool), []
        for _, changed, spdx, start, end, saved in sorted(ranked):
            if not taken[start:end].any():
                taken[start:end] = True
                kept.append((places[start][0], places[end - 1][1], spdx, saved, changed))
        return sorted(kept)


def _scan(templates: list[Template]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = NoticeMatcher(templates)
        for batch in batches:
            rows = [(doc, *notice) for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)) for notice in matcher.notices(text.as_py() or "")]
            columns = list(zip(*rows)) or [()] * 6
            names = ["doc_id", "start", "end", "license", "bytes_saved", "words_changed"]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.string() if n == "license" else pa.int64()) for n, c in zip(names, columns)], names=names)

    return run


def find_notices(docs: DataFrame, templates: list[Template] | None = None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per notice: doc_id, start, end (code points), license, bytes_saved, words_changed.

    A span reaches from a notice's first word to its last, across lines; a notice inside a longer one
    is part of it. Null and empty texts, and texts without a notice, give no row. Each repeated notice
    and row gives its own. A null id stays null; other columns are ignored.
    """
    rows = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text))
    return rows.mapInArrow(_scan(templates or license_templates()), "doc_id bigint, start bigint, end bigint, license string, bytes_saved bigint, words_changed bigint")


def find_document_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in every text of ``documents``."""
    return find_notices(read_table(spark, folder, "documents"))
