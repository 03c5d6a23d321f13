"""Shared helpers of the training-data operators: column names, texts, checkpoints."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cxtriage.session import shared_work_dir, ship_package
from cxtriage.sources.tables import read_table

__all__ = ["SPACE", "bounded_sample", "byte_characters", "free_name", "persisted", "read_table", "ship_package", "text_or_empty", "text_slices"]

# White space as the text operators define it: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = " \t\n\x0b\x0c\r"


def byte_characters() -> dict[int, int]:
    """The character that stands for each byte in byte-level vocabularies: itself if printable, else the next from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    return {b: b for b in printable} | {b: 256 + i for i, b in enumerate(rest)}


def free_name(df: DataFrame, stem: str) -> str:
    """A column name that ``df`` does not have yet, ignoring case as Spark does."""
    taken = {c.lower() for c in df.columns}
    name = stem
    while name.lower() in taken:
        name += "_"
    return name


def text_or_empty(name: str) -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def persisted(df: DataFrame) -> DataFrame:
    """The rows written to the shared checkpoint folder, so later stages and lost executors reread them."""
    shared_work_dir(df.sparkSession)
    return df.checkpoint()


def bounded_sample(rows: DataFrame, key: str, most: int, seed: int) -> DataFrame:
    """At most ``most`` rows, drawn by a hash of ``key``: the same on every run.

    About twice as many pass a threshold on the hash, so that no task sends more than its share to the final choice.
    """
    draw = F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(1 << 40))
    share = min(1.0, 2 * most / max(1, rows.count()))
    return rows.filter(draw <= int(share * (1 << 40))).orderBy(draw, key).limit(most)


def text_slices(batch: pa.RecordBatch, text_index: int, max_bytes: int = 4_000_000) -> Iterator[tuple[pa.RecordBatch, list]]:
    """Slices of an Arrow batch holding about ``max_bytes`` of text each, with their texts (null: empty).

    One very long text makes a slice of its own; no text is cut.
    """
    column = batch.column(text_index)
    empty = b"" if pa.types.is_binary(column.type) else ""
    start, size = 0, 0
    sizes = pc.binary_length(column).to_pylist()
    for i, n in enumerate(sizes):
        size += n or 0
        if size >= max_bytes or i == len(sizes) - 1:
            part = batch.slice(start, i + 1 - start)
            yield part, [t or empty for t in part.column(text_index).to_pylist()]
            start, size = i + 1, 0
