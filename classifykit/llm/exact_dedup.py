"""Exact deduplication of whole texts by Grace hashing.

Texts are equal when they are identical after deleting white space. Each
task first folds the copies it sees itself, so a text that fills a third of the
corpus crosses the network once per task. The distinct texts are then hashed
into partitions, and a partition that is too large for memory is split again
into spill files until every bucket fits an open-addressing table, which
compares complete texts.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classifykit.llm.marks import split_marked
from classifykit.llm.storage import settled, stored
from classifykit.llm.words import SPACE_BYTES

_FOUND = "doc_id bigint, fold bigint, text_sha256 string, bucket bigint, n_rows bigint, best_length bigint, best_id bigint, content binary"
_NO_ID = (1 << 63) - 1


class ContentTable:
    """Open-addressing hash table from complete contents to slots 0, 1, 2, ...

    Collisions move on to the next free place; a hit is a hit only if the
    whole content is equal.
    """

    def __init__(self, places: int = 1024):
        self._places = [-1] * places
        self._hashes: list[int] = []
        self.contents: list[bytes] = []
        self.size = 0

    def slot(self, digest: int, content: bytes) -> int:
        mask = len(self._places) - 1
        at = digest & mask
        while (slot := self._places[at]) >= 0:
            if self._hashes[slot] == digest and self.contents[slot] == content:
                return slot
            at = (at + 1) & mask
        slot = self._places[at] = len(self.contents)
        self._hashes.append(digest)
        self.contents.append(content)
        self.size += len(content) + 100
        if 2 * len(self.contents) > len(self._places):
            self._grow()
        return slot

    def _grow(self) -> None:
        self._places = [-1] * (2 * len(self._places))
        mask = len(self._places) - 1
        for slot, digest in enumerate(self._hashes):
            at = digest & mask
            while self._places[at] >= 0:
                at = (at + 1) & mask
            self._places[at] = slot


def _better(a: tuple[int, int], b: tuple[int, int]) -> tuple[int, int]:
    """Of two (length, id), the longer text's; of equal lengths, the smaller id's."""
    return a if (-a[0], a[1]) <= (-b[0], b[1]) else b


def _fold_copies(table_bytes: int):
    """Rows for each document, and for each distinct text of a task one row with its content."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("doc_id", pa.int64()), ("fold", pa.int64()), ("text_sha256", pa.string()), ("bucket", pa.int64()), ("n_rows", pa.int64()), ("best_length", pa.int64()), ("best_id", pa.int64()), ("content", pa.binary())])
        task = TaskContext.get()
        base = (task.partitionId() if task else 0) << 36
        table, groups = ContentTable(), []

        def flush() -> Iterator[pa.RecordBatch]:
            for at in range(0, len(groups), 500):
                part = groups[at : at + 500]
                columns = [[None] * len(part), [base + at + k for k in range(len(part))], [None] * len(part), [g[0] for g in part], [g[1] for g in part], [g[2][0] for g in part], [None if g[2][1] == _NO_ID else g[2][1] for g in part], table.contents[at : at + 500]]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

        for batch in batches:
            ids, texts = batch.column(0).to_pylist(), batch.column(1).cast(pa.large_string()).fill_null("")
            lengths = pc.utf8_length(texts).to_pylist()
            rows: list[tuple] = []
            for doc, text, length in zip(ids, texts.cast(pa.large_binary()), lengths):
                content = text.as_py().translate(None, SPACE_BYTES)
                digest = hashlib.sha256(content)
                bucket = int.from_bytes(digest.digest()[:8], "big") >> 1
                slot = table.slot(bucket, content)
                best = (length, _NO_ID if doc is None else doc)
                if slot == len(groups):
                    groups.append([bucket, 1, best])
                else:
                    groups[slot][1] += 1
                    groups[slot][2] = _better(groups[slot][2], best)
                rows.append((doc, base + slot, digest.hexdigest()))
                if table.size > table_bytes:
                    yield from flush()
                    base += len(groups)
                    table, groups = ContentTable(), []
            nothing = pa.nulls(len(rows), pa.int64())
            columns = [pa.array(c, schema.field(k).type) for k, c in enumerate(zip(*rows))] if rows else [pa.array([], schema.field(k).type) for k in range(3)]
            yield pa.RecordBatch.from_arrays([*columns, nothing, nothing, nothing, nothing, pa.nulls(len(rows), pa.binary())], schema=schema)
        yield from flush()

    return run


def _settle(rows: Iterator[tuple], level: int, bucket_bytes: int, fan_out: int) -> Iterator[tuple[int, int, int]]:
    """(fold, keep id, group size) of rows (bucket hash, fold, rows, length, id, content).

    Rows that exceed ``bucket_bytes`` go to ``fan_out`` spill files by further
    bits of their hash, and each file is settled by itself.
    """
    table, groups, folds = ContentTable(), [], []
    for row in rows:
        digest, fold, n, length, best_id, content = row
        slot = table.slot(digest, content)
        if slot == len(groups):
            groups.append([0, (length, best_id)])
        groups[slot][0] += n
        groups[slot][1] = _better(groups[slot][1], (length, best_id))
        folds.append((fold, slot, n, length, best_id))
        if table.size > bucket_bytes and level * 5 < 60 and len(groups) > 1:
            held = ((table._hashes[s], f, n, length, i, table.contents[s]) for f, s, n, length, i in folds)
            yield from _split(held, rows, level, bucket_bytes, fan_out)
            return
    for fold, slot, *_ in folds:
        size, (_, keep) = groups[slot]
        yield fold, keep, size


def _split(held: Iterator[tuple], rows: Iterator[tuple], level: int, bucket_bytes: int, fan_out: int) -> Iterator[tuple[int, int, int]]:
    files = [tempfile.TemporaryFile() for _ in range(fan_out)]
    for part in (held, rows):
        for row in part:
            pickle.dump(row, files[(row[0] >> (5 * level)) % fan_out], pickle.HIGHEST_PROTOCOL)
    for file in files:
        file.seek(0)
        yield from _settle(_unspill(file), level + 1, bucket_bytes, fan_out)
        file.close()


def _unspill(file) -> Iterator[tuple]:
    while True:
        try:
            yield pickle.load(file)
        except EOFError:
            return


def _grace(bucket_bytes: int, fan_out: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            (digest, fold, n, length, _NO_ID if best is None else best, content)
            for batch in batches
            for digest, fold, n, length, best, content in zip(*(c.to_pylist() for c in batch.columns))
        )
        out: list[tuple] = []
        for found in _settle(rows, 0, bucket_bytes, fan_out):
            out.append(found)
            if len(out) == 10_000:
                yield _settled(out)
                out = []
        yield _settled(out)

    return run


def _settled(out: list[tuple]) -> pa.RecordBatch:
    folds, keeps, sizes = zip(*out) if out else ((), (), ())
    return pa.RecordBatch.from_arrays(
        [pa.array(folds, pa.int64()), pa.array([None if k == _NO_ID else k for k in keeps], pa.int64()), pa.array(sizes, pa.int64())], names=["fold", "keep_id", "group_size"]
    )


def exact_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", bucket_bytes: int = 64 << 20, fan_out: int = 32) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Of equal texts the longest original stays (in code points), then the
    smallest id; a null id comes last. A null text counts as empty, so all
    empty texts are one group. Repeated rows with the same id are copies of
    each other: the id stays, and every such row says so. Other columns are
    ignored, and an empty table gives an empty result. ``bucket_bytes`` bounds
    the contents that a task holds in memory.
    """
    found = stored(docs.select(F.col(doc_id).cast("bigint"), F.col(text)).mapInArrow(_fold_copies(bucket_bytes), _FOUND), "exact-copies")
    folded = found.where(F.col("content").isNotNull()).select("bucket", "fold", "n_rows", "best_length", "best_id", "content")
    groups = folded.repartition("bucket").mapInArrow(_grace(bucket_bytes, fan_out), "fold bigint, keep_id bigint, group_size bigint")
    members = found.where(F.col("text_sha256").isNotNull()).select("doc_id", "fold", "text_sha256")
    return members.join(groups, "fold").select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_exact_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that stay, with their own columns; of repeated rows, one.

    Null and empty texts are copies of each other. Of rows with equal ids and texts that differ in
    other columns or in spaces, any one may stay. Only texts that occur more than once are shuffled.
    An empty table stays empty.
    """
    content = F.sha2(F.translate(F.coalesce(F.col(text), F.lit("")), SPACE_BYTES.decode(), ""), 256)
    repeated = settled(lambda: exact_copies(docs, doc_id, text).where("kept and group_size > 1").select(F.xxhash64("text_sha256").alias("__content"), "text_sha256", "keep_id").distinct(), "exact-repeated")
    doubtful, others = split_marked(docs.select("*", F.xxhash64(content).alias("__content")), "__content", repeated)
    marked = doubtful.withColumns({"__text": content, "__id": F.col(doc_id).cast("bigint")})
    found = repeated.select(F.col("text_sha256").alias("__same"), F.col("keep_id").alias("__keep"))
    gone = (F.col("__text") == F.col("__same")) & ~F.col("__id").eqNullSafe(F.col("__keep"))
    kept = marked.join(found, gone, "left_anti").dropDuplicates(["__id", "__text"])
    return kept.drop("__text", "__id").unionAll(others).drop("__content")


def find_exact_copies(spark, folder: str) -> DataFrame:
    """Which document stays for each text of ``documents``, and how many share it."""
    from classifykit.llm.storage import read_table

    return exact_copies(read_table(spark, folder, "documents"))
