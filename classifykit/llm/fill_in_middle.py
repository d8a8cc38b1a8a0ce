"""Rearranges texts so that a model learns to fill in a missing middle.

A text is cut at two places into prefix, middle and suffix. Each part gets a
sentinel before it, and the parts change places inside one bytearray: reversing
two neighbouring blocks and then both together exchanges them. The same
rotations, run backwards, restore the text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classifykit.llm.storage import read_table

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
_ROWS = 500


def exchange(data: bytearray, start: int, cut: int, end: int) -> None:
    """Exchange the blocks ``start:cut`` and ``cut:end`` in place, by three reversals."""
    for a, b in ((start, cut), (cut, end), (start, end)):
        data[a:b] = data[a:b][::-1]


def character_places(data: bytes, wanted: list[int]) -> tuple[int, list[int]]:
    """Number of characters in UTF-8 text, and the byte places of some of them (the end included)."""
    begins = np.frombuffer(data, np.uint8) & 0xC0 != 0x80
    n = int(np.count_nonzero(begins))
    if n == len(data):
        return n, wanted
    places = []
    for left in wanted:
        low, high = 0, len(data)
        while high - low > 4096:
            half = (low + high) // 2
            inside = int(np.count_nonzero(begins[low:half]))
            low, high, left = (half, high, left - inside) if left >= inside else (low, half, left)
        found = np.flatnonzero(begins[low:high])
        places.append(low + int(found[left]) if left < len(found) else high)
    return n, places


def rearrange(data: bytes, numbers: tuple[int, ...], share: int, suffix_first: int) -> tuple[int, str, int | None, int | None, bytes]:
    """(characters, form, characters of the prefix, of the middle, output) of one text.

    ``numbers``: two that choose the cuts and two that choose the form.
    """
    n = int(np.count_nonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80))
    if not n or numbers[2] % 100 >= share or any(mark in data for mark in (PREFIX, SUFFIX, MIDDLE)):
        return n, "plain", None, None, data
    first, second = sorted(number % (n + 1) for number in numbers[:2])
    _, (a, b) = character_places(data, [first, second])
    out = bytearray(data)
    out[b:b] = SUFFIX
    out[a:a] = MIDDLE
    out[:0] = PREFIX
    middle, suffix = a + 3, b + 6
    form = "spm" if numbers[3] % 100 < suffix_first else "psm"
    exchange(out, 0 if form == "spm" else middle, suffix, len(out))
    return n, form, first, second - first, bytes(out)


def restore(output: bytes, form: str) -> bytes:
    """The text that ``rearrange`` was given."""
    if form == "plain":
        return output
    out = bytearray(output)
    suffix = out.index(SUFFIX)
    cut = out.index(PREFIX if form == "spm" else MIDDLE)
    exchange(out, suffix, cut, len(out))
    for mark in (SUFFIX, MIDDLE, PREFIX):
        at = out.index(mark)
        del out[at : at + 3]
    return bytes(out)


def _numbers(seed: int, doc_id: int | None) -> tuple[int, ...]:
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return tuple(int.from_bytes(digest[k : k + 4]) for k in range(0, 16, 4))


def _rearrange_batches(seed: int, share: int, suffix_first: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.large_binary())
            for at in range(0, len(texts), _ROWS):
                ids = batch.column(0).slice(at, _ROWS)
                made = [rearrange(text.as_py() or b"", _numbers(seed, i.as_py()), share, suffix_first) for i, text in zip(ids, texts.slice(at, _ROWS))]
                n, form, prefix, middle, output = zip(*made)
                columns = [pa.array(n, pa.int64()), pa.array(form), pa.array(prefix, pa.int64()), pa.array(middle, pa.int64()), pa.array(output, pa.binary()).cast(pa.string())]
                yield pa.RecordBatch.from_arrays([ids, *columns], names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    return run


def fill_in_middle(docs: DataFrame, seed: int = 1, share: int = 90, suffix_first: int = 20, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: doc_id, n, form, prefix_chars, middle_chars, output.

    ``share`` of 100 texts are rearranged, ``suffix_first`` of 100 of those as
    suffix, prefix, middle (form ``spm``) and the others as prefix, suffix,
    middle (``psm``). The rest, empty texts and texts that contain a sentinel
    stay as they are (``plain``, without prefix_chars and middle_chars). Seed
    and document id alone decide, so reruns agree and rows with the same id
    and text get the same output. A null id draws like an empty one. A null
    text counts as empty. ``n`` and the parts are counted in characters. Other
    columns are ignored; an empty table gives an empty one.
    """
    rows = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(_rearrange_batches(seed, share, suffix_first), "doc_id bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint, output string")


def _restore_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        forms, outputs = batch.column("form"), batch.column("output").cast(pa.large_binary())
        texts = [restore(output.as_py(), form.as_py()) for form, output in zip(forms, outputs)]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary()).cast(pa.string())], names=[*batch.schema.names, "restored"])


def restore_texts(rearranged: DataFrame) -> DataFrame:
    """The rows of ``fill_in_middle`` with their texts rebuilt from ``form`` and ``output``, as column ``restored``."""
    return rearranged.mapInArrow(_restore_batches, f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in rearranged.schema)}, restored string")


def rearrange_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Forms, parts and digests of every text of ``documents``, rearranged and restored."""
    rows = restore_texts(fill_in_middle(read_table(spark, folder, "documents")))
    return rows.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), F.sha2("restored", 256).alias("restored_sha256"))
