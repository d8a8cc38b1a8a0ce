"""Marks of a fixed size that tell which rows a join may concern, so that the others need no shuffle."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ROW_BITS = 24


def marks_of(rows: DataFrame, column: str, bits: int) -> np.ndarray:
    """A bit for each prefix of the hashes in a column.

    The marks have a fixed size, whatever the corpus. Where they collide, rows travel in vain; none
    is lost.
    """
    bit = F.expr(f"shiftleft(1L, cast(shiftrightunsigned({column}, {64 - bits}) & 63 as int))")
    marks = rows.groupBy(F.shiftrightunsigned(column, 64 - bits + 6).alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
    packed = np.zeros(1 << (bits - 6), np.int64)
    packed[marks["word"].to_numpy()] = marks["bits"].to_numpy()
    return packed.view(np.uint64)


def is_marked(marks: np.ndarray, hashes: np.ndarray, bits: int) -> np.ndarray:
    place = hashes >> np.uint64(64 - bits)
    return (marks[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)


def _chosen(marks, at: int, marked: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(is_marked(marks.value, batch.column(at).to_numpy().view(np.uint64), _ROW_BITS) == marked))

    return run


def split_marked(rows: DataFrame, column: str, wanted: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows that may have a hash of ``wanted``, rows that surely have none); both tables hold it in ``column``."""
    marks = rows.sparkSession.sparkContext.broadcast(marks_of(wanted, column, _ROW_BITS))
    found = (rows.mapInArrow(_chosen(marks, rows.columns.index(column), marked), rows.schema) for marked in (True, False))
    return tuple(found)
