"""Small helpers for Arrow columns inside Python tasks, and for tables with any columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, functions as F

from rosterkit.sources import cut_lineage


def as_bytes(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text; null counts as empty."""
    return [b"" if v is None else v for v in column.cast(pa.binary()).to_pylist()]


def parts(batches: Iterator[pa.Array], rows: int = 256) -> Iterator[pa.Array]:
    """The same rows in smaller arrays, so that a task holds few texts and results at once."""
    for batch in batches:
        yield from (batch.slice(start, rows) for start in range(0, len(batch), rows))


def frees_memory(task: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """Let a function over batches give the memory that Arrow keeps for reuse back when it ends.

    Python workers stay alive between tasks, and idle ones would hold it beside those at work.
    """
    @wraps(task)
    def run(batches: Iterator) -> Iterator:
        yield from task(batches)
        pa.default_memory_pool().release_unused()

    return run


def slices(batch: pa.RecordBatch, column: str, most_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that the texts of each part hold about ``most_bytes``, one row at least.

    Keeps a task's memory bounded when a batch holds many very long texts.
    """
    start = held = 0
    for i, size in enumerate(pa.compute.binary_length(batch.column(column)).to_pylist()):
        if held and held + (size or 0) > most_bytes:
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += size or 0
    if start < batch.num_rows:
        yield batch.slice(start)


def joined(batches: Iterator[pa.RecordBatch], column: str, most_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose texts hold up to about ``most_bytes``, so small ones are put together.

    What a task adds up for each batch then comes in fewer rows.
    """
    held, size = [], 0
    for part in (part for batch in batches for part in slices(batch, column, most_bytes)):
        own = part.column(column).nbytes
        if held and size + own > most_bytes:
            yield pa.concat_batches(held)
            held, size = [], 0
        held.append(part)
        size += own
    if held:
        yield pa.concat_batches(held)


def free_name(columns: list[str], name: str) -> str:
    """``name``, made longer until no column is called so in any case."""
    taken = {c.lower() for c in columns}
    while name.lower() in taken:
        name += "_"
    return name


def without_rows(docs: DataFrame, find: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``docs`` without the rows whose ids ``find`` returns (doc_id).

    ``find`` gets the texts with an id made for each row in the order of the table, so rows are
    told apart even if they share a doc_id or have none.
    """
    row = free_name(docs.columns, "row")
    numbered = cut_lineage(docs.withColumn(row, F.monotonically_increasing_id()))
    found = find(numbered.select(F.col(row).alias("doc_id"), "text")).select(F.col("doc_id").alias(row))
    return numbered.join(found, row, "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])
