"""Whole CSV records from files that several tasks read at once.

A file is cut into blocks of lines. Whether a line break ends a record depends on
the quotes before it, so a first pass finds out what each block does to an open
quoted field, and a second one joins lines into records. Only records that cross
the border of a block are shuffled. A file's first line tells how its lines end;
all line breaks come out as line feeds.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameReader, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

FILE = "file"
RECORD = "record"

# A line that ends inside a quoted field. Quotes only count where a field starts;
# what follows a closing quote is text up to the next comma.
_OPEN = re.compile(r'(?:(?:"(?:[^"]++|"")*+"[^,]*+|[^",][^,]*+|),)*+"(?:[^"]++|"")*+')


def ends_open(line: str, was_open: bool) -> bool:
    """Whether a quoted field is open after a line."""
    return _OPEN.fullmatch('"' + line if was_open else line) is not None if '"' in line else was_open


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, int, Iterator[str]]]:
    """(file, start, lines) of each block of a task."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    for (file, start), block in groupby(rows, key=lambda r: r[:2]):
        yield file, start, (line for *_, line in block)


def _effects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each block whether a quoted field is open after it, if none was before and if one was,
    and whether its first line ends in a carriage return."""
    for file, start, lines in _blocks(batches):
        closed, opened, returns = False, True, None
        for line in lines:
            returns = line.endswith("\r") if returns is None else returns
            if '"' in line:
                same = closed == opened
                closed = ends_open(line, closed)
                opened = closed if same else ends_open(line, opened)
        yield pa.RecordBatch.from_pydict({FILE: [file], "start": [start], "closed": [closed], "opened": [opened], "returns": [returns]})


def _without_returns(lines: Iterator[str], start: int, returns: bool) -> Iterator[str]:
    if start == 0:
        first = next(lines)
        returns = first.endswith("\r")
        # a file without any line feed has carriage returns alone
        yield from first.removesuffix("\r").split("\r")
    for line in lines:
        yield line.removesuffix("\r") if returns else line


def _join_lines(inside: set[tuple[str, int]], returns: set[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Records of each block without the file's header. ``side`` tells parts of a record that
    crosses a border: 0 goes on from the block before, 1 begins here; it is null for whole records."""

    def records(file: str, start: int, lines: Iterator[str]) -> Iterator[tuple]:
        is_open, header, held = (file, start) in inside, start == 0, []
        side = 0 if is_open else None
        for line in _without_returns(lines, start, file in returns):
            held.append(line)
            is_open = ends_open(line, is_open)
            if not is_open:
                text = "\n".join(held)
                if side == 0 or text and not header:
                    yield file, start, side, False, text
                header, side, held = header and not text, None, []
        if held:
            yield file, start, 1 if side is None else side, header, "\n".join(held)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        for block in _blocks(batches):
            for row in records(*block):
                found.append(row)
                if len(found) == 10_000:
                    yield _batch(found)
                    found = []
        if found:
            yield _batch(found)

    return run


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    types = {FILE: pa.string(), "start": pa.int64(), "side": pa.int32(), "header": pa.bool_(), RECORD: pa.string()}
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types.values())], names=list(types))


def csv_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """The lines of CSV files with the file and the block that each comes from."""
    block = F.col("_metadata.file_path").alias(FILE), F.col("_metadata.file_block_start").alias("start")
    return reader.option("lineSep", "\n").text(path).select(*block, "value")


def csv_records(lines: DataFrame) -> DataFrame:
    """(file, record) of every record in ``csv_lines`` but the files' headers and blank lines."""
    effects = lines.mapInArrow(_effects, f"{FILE} string, start bigint, closed boolean, opened boolean, returns boolean")
    # one row for each block of the files that have several
    split = effects.withColumn("blocks", F.count("*").over(Window.partitionBy(FILE))).filter("blocks > 1").collect()
    inside, last, is_open = set(), None, False
    for row in sorted(split, key=lambda r: (r[FILE], r["start"])):
        is_open = is_open and row[FILE] == last
        if is_open:
            inside.add((row[FILE], row["start"]))
        last, is_open = row[FILE], row["opened"] if is_open else row["closed"]

    returns = {row[FILE] for row in split if row["start"] == 0 and row["returns"]}

    found = lines.mapInArrow(_join_lines(inside, returns), f"{FILE} string, start bigint, side int, header boolean, {RECORD} string")
    if not inside:
        return found.filter("not header").select(FILE, RECORD)
    number = F.sum("side").over(Window.partitionBy(FILE).orderBy("start", "side"))
    parts = F.sort_array(F.collect_list(F.struct("start", "side", RECORD)))
    crossing = found.filter("side is not null").withColumn("number", number).groupBy(FILE, "number")
    crossing = crossing.agg(F.array_join(parts[RECORD], "\n").alias(RECORD), F.max("header").alias("header")).filter("not header")
    return found.filter("side is null").select(FILE, RECORD).unionAll(crossing.select(FILE, RECORD))
