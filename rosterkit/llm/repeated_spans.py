"""Removal of every long byte string that occurs earlier in the corpus.

A suffix array of the corpus would put equal strings side by side. Only the first ``SPAN``
bytes of each suffix matter here, so the suffixes are sorted into buckets by bucket-pointer
refinement: a bucket identifier for the first bytes is combined with the identifier that
stands as many bytes later, which doubles the length the bucket tells apart, and the refined
identifiers are used again for the next doubling, up to ``GRAM`` and then ``SPAN`` bytes.
Identifiers are hashes, so that tasks agree on them without meeting.

Most suffixes are never sorted. Each string of ``SPAN`` bytes is filed under the smallest
``GRAM``-byte bucket within it, and neighbouring strings under one bucket make up a run. Runs
in a bucket of their own have no repeats. Equal runs need no closer look either: all but the
first are repeats. Only unequal runs that share a bucket are refined string by string.

Runs travel as packed arrays, dealt out by bucket. Equal runs are reduced to the first of
each task before they are sent. Buckets that hold very many unequal runs, such as the edges
of a passage that a third of all documents share, are dealt out by string instead of by run.

Texts are UTF-8 bytes and null counts as empty. Rows without a doc_id come after all others.
Rows that repeat a doc_id are one document: what they share at the same place stays in both.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StringType, StructType

from rosterkit.llm.columns import as_bytes, frees_memory, slices
from rosterkit.sources import cut_lineage

SPAN = 100
GRAM = 32
CROWDED = 256  # unequal runs in a bucket, as one task sees it, from which on it is dealt by string
GROUP_BYTES = 64 << 20  # texts that one group holds on average, at most
BLOCK = 1 << 17  # strings of a document that are looked at together
LAST = (1 << 63) - 1

RUN = np.dtype([("gram", "u8"), ("whole", "u8"), ("doc", "i8"), ("copy", "i4"), ("start", "i4"),
                ("n", "i4"), ("kind", "u1")])
OPEN, REPEAT, UNEQUAL, BY_STRING, MARK = range(5)

_odd = np.random.default_rng(1).integers(1 << 62, 1 << 64, 300, np.uint64) | np.uint64(1)
BYTES, FACTORS = _odd[:256], _odd[256:]


def _join(left: np.ndarray, right: np.ndarray, level: int) -> np.ndarray:
    """One identifier from two, as good as random."""
    out = left * FACTORS[level]
    out += right
    out ^= out >> np.uint64(29)
    out *= FACTORS[-1]
    out ^= out >> np.uint64(32)
    return out


def refine(buckets: np.ndarray, length: int, wanted: int, level: int) -> np.ndarray:
    """Bucket identifiers of ``wanted`` bytes at each place, from those of ``length`` bytes."""
    while length < wanted:
        later = min(length, wanted - length)
        buckets = _join(buckets[:-later], buckets[later:], level)
        length, level = length + later, level + 1
    return buckets


def runs_of(text: bytes) -> np.ndarray:
    """The runs of one text."""
    found = []
    for first in range(0, max(0, len(text) - SPAN + 1), BLOCK - SPAN):
        part = np.frombuffer(text, np.uint8, min(BLOCK - 1, len(text) - first), first)
        if len(part) < SPAN:
            break
        grams = refine(BYTES[part], 1, GRAM, 0)
        strings = refine(grams, GRAM, SPAN, 8)
        least = grams >> np.uint64(17) << np.uint64(17) | np.arange(len(grams), dtype=np.uint64)
        width = 1
        while width < SPAN - GRAM + 1:
            step = min(width, SPAN - GRAM + 1 - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        at = least & np.uint64(BLOCK - 1)
        starts = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
        ends = np.append(starts[1:], len(at))
        run = np.zeros(len(starts), RUN)
        run["gram"] = grams[at[starts]]
        run["n"] = ends - starts
        run["whole"] = _join(strings[starts], strings[ends - 1], 16) + run["n"].astype("u8")
        run["start"] = starts + first
        found.append(run)
    return np.concatenate(found) if found else np.empty(0, RUN)


def strings_of(runs: np.ndarray, texts: list[bytes]) -> np.ndarray:
    """One record for each string of ``SPAN`` bytes in the given runs, whose texts follow."""
    if not len(runs):
        return runs
    joined = refine(BYTES[np.frombuffer(b"".join(texts), np.uint8)], 1, GRAM, 0)
    strings = refine(joined, GRAM, SPAN, 8)
    out = np.repeat(runs, runs["n"])
    before = np.cumsum(runs["n"]) - runs["n"]
    within = np.arange(len(out)) - np.repeat(before, runs["n"])
    begin = np.cumsum(runs["n"] + SPAN - 1) - (runs["n"] + SPAN - 1)
    out["whole"] = out["gram"]
    out["gram"] = strings[np.repeat(begin, runs["n"]) + within]
    out["start"] += within.astype(np.int32)
    out["n"], out["kind"] = 1, OPEN
    return out


def begins(*columns: np.ndarray) -> np.ndarray:
    """Where a sorted array moves on to another value in any of the columns."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return new


def packed(runs: np.ndarray, keys: np.ndarray, buckets: int, texts: list[bytes] | None = None) -> pa.RecordBatch:
    """Rows (bucket, runs, texts): the runs of each bucket, column after column."""
    bucket = keys.astype(np.int64) % buckets
    order = np.argsort(bucket, kind="stable")
    runs, bucket = runs[order], bucket[order]
    cuts = np.flatnonzero(np.diff(bucket, prepend=-1))
    parts = np.split(runs, cuts[1:]) if len(cuts) else []
    data = [b"".join(part[name].tobytes() for name in RUN.names) for part in parts]
    joined = [b""] * len(parts)
    if texts is not None:
        joined = [b"".join(texts[i] for i in part) for part in np.split(order, cuts[1:])] if parts else []
    return pa.RecordBatch.from_arrays([pa.array(bucket[cuts]), pa.array(data, pa.binary()),
                                       pa.array(joined, pa.binary())], ["bucket", "runs", "texts"])


def unpacked(rows: pa.Table) -> np.ndarray:
    parts = []
    for data in rows.column("runs").to_pylist():
        part, at = np.empty(len(data) // RUN.itemsize, RUN), 0
        for name in RUN.names:
            part[name] = np.frombuffer(data, RUN[name], len(part), at)
            at += part[name].nbytes
        parts.append(part)
    return np.concatenate([np.empty(0, RUN), *parts])


def judge(runs: np.ndarray, most: int) -> np.ndarray:
    """Sort open runs and tell repeats of equal runs from those that need a closer look."""
    runs = runs[np.lexsort((runs["start"], runs["doc"], runs["whole"], runs["gram"]))]
    new = begins(runs["gram"], runs["whole"])
    first = np.flatnonzero(new)[np.cumsum(new) - 1]
    later = (runs["doc"] != runs["doc"][first]) | (runs["start"] != runs["start"][first])
    bucket = np.cumsum(begins(runs["gram"])) - 1
    unequal = np.bincount(bucket, new)[bucket]
    marked = np.bincount(bucket, runs["kind"] == MARK)[bucket] > 0
    runs["kind"] = np.select([runs["kind"] == MARK, later, marked | (unequal > most), unequal > 1],
                             [MARK, REPEAT, BY_STRING, UNEQUAL], OPEN)
    return runs


def merged(spans: np.ndarray) -> np.ndarray:
    """Repeats of a document that follow each other without a gap, as one."""
    spans = spans[np.lexsort((spans["start"], spans["copy"], spans["doc"]))]
    if not len(spans):
        return spans
    ends = spans["start"] + spans["n"]
    new = begins(spans["doc"], spans["copy"])
    new[1:] |= spans["start"][1:] != ends[:-1]
    out = spans[new]
    out["n"] = ends[np.append(np.flatnonzero(new)[1:], len(spans)) - 1] - out["start"]
    return out


@arrow_udf(StringType())
def whole_characters(texts: pa.Array) -> pa.Array:
    """Bytes as text, without the parts of characters that a cut has split."""
    return pa.array([text.decode("utf-8", "ignore") for text in as_bytes(texts)], pa.string())


PACKED = "bucket long, runs binary, texts binary"


def without_repeats(docs: DataFrame) -> DataFrame:
    """(row, kept, n_removed, n_spans) for each row of ``docs`` (doc_id, text, any others).

    ``row`` holds the columns of ``docs`` without the text, and ``kept`` the bytes of the text
    that no repeated string covers, joined.
    """
    n_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # A group is held in memory, so their number follows the texts and not only the partitions.
    buckets = max(16 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), n_bytes // GROUP_BYTES) + 1
    doc = F.coalesce("doc_id", F.lit(LAST))
    rows = docs.select(doc.alias("doc"), F.hash("text").alias("copy"), "text", F.pmod(doc, F.lit(buckets)).alias("bucket"),
                       F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("row"))
    texts = rows.select("doc", "copy", "text")

    @frees_memory
    def file_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text", 32 << 20)):
            found = [np.empty(0, RUN)]
            for doc, copy, text in zip(*(batch.column(i).to_pylist() for i in (0, 1)), as_bytes(batch.column(2))):
                found.append(runs_of(text))
                found[-1]["doc"], found[-1]["copy"] = doc, copy
            runs = judge(np.concatenate(found), CROWDED)
            settled = runs["kind"] == BY_STRING
            marks = runs[settled][np.unique(runs["gram"][settled], return_index=True)[1]]
            marks["kind"] = MARK
            settled |= runs["kind"] == REPEAT
            rest = runs[~settled]
            rest["kind"] = OPEN
            done = runs[settled]
            done = np.concatenate([merged(done[done["kind"] == REPEAT]), done[done["kind"] == BY_STRING]])
            yield packed(np.concatenate([done, rest, marks]),
                         np.concatenate([done["doc"].astype("u8"), rest["gram"], marks["gram"]]), buckets)

    def compare_runs(rows: pa.Table) -> pa.Table:
        runs = unpacked(rows)
        settled = (runs["kind"] == REPEAT) | (runs["kind"] == BY_STRING)
        judged = judge(runs[~settled], CROWDED * 16)
        judged = judged[(judged["kind"] != OPEN) & (judged["kind"] != MARK)]
        runs = np.concatenate([runs[settled], judged])
        return pa.Table.from_batches([packed(runs, runs["doc"], buckets)])

    def cut_strings(texts: pa.Table, rows: pa.Table) -> pa.Table:
        """Take the texts of unequal runs to where their bucket is compared."""
        runs = unpacked(rows)
        runs = runs[runs["kind"] != REPEAT]
        where = {(d, c): t for d, c, t in zip(texts.column("doc").to_pylist(), texts.column("copy").to_pylist(),
                                              as_bytes(texts.column("text")))}
        pieces = [where[d, c][s:s + n + SPAN - 1] for d, c, s, n in
                  zip(*(runs[f].tolist() for f in ("doc", "copy", "start", "n")))]
        single = runs["kind"] == BY_STRING
        strings = judge(strings_of(runs[single], [p for p, one in zip(pieces, single) if one]), LAST)
        done = merged(strings[strings["kind"] == REPEAT])
        strings = strings[strings["kind"] != REPEAT]
        strings["kind"] = BY_STRING
        whole = runs[~single]
        every = np.concatenate([whole, strings, done])
        keys = np.concatenate([whole["gram"], strings["gram"], done["doc"].astype("u8")])
        pieces = [p for p, one in zip(pieces, single) if not one] + [b""] * (len(strings) + len(done))
        return pa.Table.from_batches([packed(every, keys, buckets, pieces)])

    def compare_strings(rows: pa.Table) -> pa.Table:
        runs = unpacked(rows)
        whole = runs["kind"] == UNEQUAL
        data = b"".join(rows.column("texts").to_pylist())
        ends = np.cumsum(runs["n"][whole] + SPAN - 1).tolist()
        pieces = [data[a:b] for a, b in zip([0, *ends], ends)]
        strings = np.concatenate([strings_of(runs[whole], pieces), runs[runs["kind"] == BY_STRING]])
        strings["kind"] = OPEN
        strings = judge(strings, LAST)
        spans = np.concatenate([merged(strings[strings["kind"] == REPEAT]), runs[runs["kind"] == REPEAT]])
        return pa.Table.from_batches([packed(spans, spans["doc"], buckets)])

    def remove(texts: pa.Table, rows: pa.Table) -> pa.Table:
        spans = unpacked(rows)
        spans = merged(spans[spans["kind"] == REPEAT])
        cuts = np.flatnonzero(begins(spans["doc"], spans["copy"]))[1:] if len(spans) else []
        of = {(int(own["doc"][0]), int(own["copy"][0])): own for own in np.split(spans, cuts) if len(own)}
        kept, removed, n_spans = [], [], []
        for doc, copy, text in zip(texts.column("doc").to_pylist(), texts.column("copy").to_pylist(),
                                   as_bytes(texts.column("text"))):
            edges = np.zeros(len(text) + 1, np.int32)
            if (own := of.get((doc, copy))) is not None:
                np.add.at(edges, own["start"], 1)
                np.add.at(edges, own["start"] + own["n"] + SPAN - 1, -1)
            gone = np.cumsum(edges[:-1]) > 0
            kept.append(np.frombuffer(text, np.uint8)[~gone].tobytes())
            removed.append(int(gone.sum()))
            n_spans.append(int((np.diff(gone.astype(np.int8), prepend=0) > 0).sum()))
        return pa.table({"row": texts.column("row"), "kept": pa.array(kept, pa.binary()),
                         "n_removed": pa.array(removed, pa.int64()), "n_spans": pa.array(n_spans, pa.int64())})

    def by_bucket(frame: DataFrame):
        return frame.groupBy("bucket")

    judged = cut_lineage(by_bucket(texts.mapInArrow(file_runs, PACKED)).applyInArrow(compare_runs, PACKED))
    strings = (by_bucket(rows.drop("row")).cogroup(by_bucket(judged)).applyInArrow(cut_strings, PACKED))
    spans = judged.unionByName(by_bucket(strings).applyInArrow(compare_strings, PACKED))
    result = StructType([rows.schema["row"]]).add("kept", "binary").add("n_removed", "long").add("n_spans", "long")
    return by_bucket(rows).cogroup(by_bucket(spans)).applyInArrow(remove, result)
