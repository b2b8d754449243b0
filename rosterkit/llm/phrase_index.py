"""Benchmark decontamination through a positional inverted index.

The index is split by document: each row holds the postings of some megabytes of text, that
is, for each term the places where it stands in the joined words of that part. A phrase is
looked up in a part by taking the postings of its rarest term, moved back by the term's place
in the phrase, and keeping those starts that the other terms confirm, rarest first. With a
slop, a term may stand up to so many words from its place. No posting is ever shuffled. The places
are stored as the bytes of 32-bit integers, as arrays of millions of numbers would take a reader
several times that memory, and in small row groups, since a reader loads a whole one at once.

Words are runs of digits, letters and non-ASCII characters, with A-Z lower-cased. Null texts
have no words. Phrases without words match nothing, and repeated rows are judged one by one.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from rosterkit.llm.columns import as_bytes, frees_memory, slices
from rosterkit.sources import cut_lineage

WINDOW = 10
ITEMS_AT_ONCE = 5_000
LETTERS = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()  # maps a byte to its letter or a space
INDEX = ("part string, doc_ids array<long>, doc_ends array<int>, terms array<binary>, "
         "term_ends array<int>, places binary")
# A row takes megabytes, so the writer has to look at the size after every row, not after a hundred.
SMALL_GROUPS = {"parquet.block.size": 16 << 20, "parquet.block.size.row.check.min": 1, "parquet.block.size.row.check.max": 1,
                "parquet.page.size.row.check.min": 1, "parquet.page.size.row.check.max": 1}


def words_of(text: bytes) -> list[bytes]:
    return text.translate(LETTERS).split()


def build_index(docs: DataFrame) -> DataFrame:
    """Store the postings of all words of ``docs`` (doc_id, text); any phrases can be looked up in them later."""

    @frees_memory
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, parts = TaskContext.get().partitionId(), 0
        for batch in (part for whole in batches for part in slices(whole, "text")):
            numbers: dict[bytes, int] = defaultdict()
            numbers.default_factory = numbers.__len__
            found, ends, end = [np.empty(0, np.int32)], [], 0
            for text in as_bytes(batch.column("text")):
                words = words_of(text)
                found.append(np.fromiter(map(numbers.__getitem__, words), np.int32, len(words)))
                ends.append(end := end + len(words))
            found = np.concatenate(found)
            row = {"part": f"{task}-{parts}", "doc_ids": batch.column("doc_id").to_pylist(),
                   "doc_ends": ends, "terms": list(numbers), "term_ends": np.cumsum(np.bincount(found, minlength=len(numbers))),
                   "places": np.argsort(found, kind="stable").astype("<i4").tobytes()}
            parts += 1
            yield pa.RecordBatch.from_pylist([row], pa.schema([
                ("part", pa.string()), ("doc_ids", pa.list_(pa.int64())),
                ("doc_ends", pa.list_(pa.int32())), ("terms", pa.list_(pa.binary())),
                ("term_ends", pa.list_(pa.int32())), ("places", pa.binary())]))

    return cut_lineage(docs.select("doc_id", "text").mapInArrow(index, INDEX), **SMALL_GROUPS)


def term_counts(index: DataFrame, terms: DataFrame) -> DataFrame:
    """(term, n): how often each of a bounded list of ``terms`` (term) stands in the corpus, if at all.

    All others are dropped before anything is added up, as a corpus has very many different terms.
    """
    ends = F.col("term_ends")
    before = F.concat(F.array(F.lit(0)), F.slice(ends, 1, F.greatest(F.size(ends) - 1, F.lit(0))))
    counts = F.zip_with(ends, before, lambda end, start: end - start)
    pairs = index.select(F.explode(F.arrays_zip("terms", counts.alias("counts"))).alias("pair"))
    wanted = pairs.select(F.col("pair.terms").alias("term"), F.col("pair.counts").alias("n")).join(F.broadcast(terms), "term")
    return wanted.groupBy("term").agg(F.sum("n").alias("n"))


def phrase_starts(phrase: list[tuple[int, bytes]], postings: dict[bytes, np.ndarray],
                  slop: int = 0, doc_ends: np.ndarray | None = None) -> np.ndarray:
    """Where a phrase begins; it is given as (place in the phrase, term), rarest term first.

    With ``doc_ends``, all its terms stand in one document.
    """
    starts, low, high = None, 0, np.iinfo(np.int64).max
    for place, term in phrase:
        if (at := postings.get(term)) is None:
            return np.empty(0, np.int64)
        if starts is None:
            starts = at - place
            if doc_ends is not None:
                owner = np.searchsorted(doc_ends, at, "right")
                low, high = np.concatenate([[0], doc_ends])[owner], doc_ends[owner] - 1
            low, high = (np.broadcast_to(edge, starts.shape) for edge in (low, high))
            continue
        near = np.searchsorted(at, np.maximum(starts + (place - slop), low))
        fits = near < len(at)
        fits[fits] = at[near[fits]] <= np.minimum(starts[fits] + (place + slop), high[fits])
        starts, low, high = starts[fits], low[fits], high[fits]
        if not len(starts):
            break
    return np.empty(0, np.int64) if starts is None else np.maximum(starts, low)


def find_phrases(index: DataFrame, items: list[tuple[int, list[bytes]]], window: int = WINDOW,
                 slop: int = 0) -> DataFrame:
    """Look up every ``window``-word phrase of a bounded list of items in the index.

    One row per document: part, place (together its identity), doc_id, n_words, items (ids
    of those found) and hits (places of words that lie in a found phrase). An item with
    fewer words is one phrase.
    """
    phrases: dict[tuple[bytes, ...], set[int]] = defaultdict(set)
    for item, words in items:
        for start in range(max(1, len(words) - window + 1) if words else 0):
            phrases[tuple(words[start:start + window])].add(item)
    session = index.sparkSession
    terms = session.createDataFrame([(t,) for t in {t for p in phrases for t in p}], "term binary")
    counts = {bytes(term): n for term, n in term_counts(index, terms).collect()}
    plans = [(sorted(enumerate(p), key=lambda at: counts[at[1]]), ids)
             for p, ids in phrases.items() if all(term in counts for term in p)]
    shared = session.sparkContext.broadcast((plans, pa.array({t for plan, _ in plans for _, t in plan}, pa.binary())))

    @frees_memory
    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plans, wanted = shared.value
        for row in (batch.slice(i, 1) for batch in batches for i in range(batch.num_rows)):
            part, ids, doc_ends, terms, term_ends, places = (c[0] for c in row.columns)
            places = np.frombuffer(places.as_buffer(), "<i4").astype(np.int64)
            doc_ends = np.asarray(doc_ends.values, np.int64)
            asked = np.flatnonzero(pa.compute.is_in(terms.values, wanted))
            ends = np.concatenate([[0], np.asarray(term_ends.values)])
            postings = {term: places[ends[i]:ends[i + 1]] for term, i in zip(terms.values.take(pa.array(asked)).to_pylist(), asked)}
            doc_starts = np.concatenate([[0], doc_ends[:-1]])
            found, hits = defaultdict(set), defaultdict(set)
            for phrase, items_of in plans:
                starts = phrase_starts(phrase, postings, slop, doc_ends)
                owners = np.searchsorted(doc_ends, starts, "right")
                for start, owner in zip(starts.tolist(), owners.tolist()):
                    end = min(start + len(phrase), int(doc_ends[owner]))
                    if slop or end == start + len(phrase):
                        found[owner] |= items_of
                        hits[owner].update(range(start - int(doc_starts[owner]), end - int(doc_starts[owner])))
            n = range(len(doc_ends))
            yield pa.RecordBatch.from_arrays([
                pa.array([part.as_py()] * len(n)), pa.array(n, pa.int32()), ids.values,
                pa.array(doc_ends - doc_starts),
                pa.array([list(found.get(i, ())) for i in n], pa.list_(pa.int64())),
                pa.array([sorted(hits.get(i, ())) for i in n], pa.list_(pa.int32()))],
                ["part", "place", "doc_id", "n_words", "items", "hits"])

    return index.mapInArrow(match, "part string, place int, doc_id long, n_words long, "
                                   "items array<long>, hits array<int>")


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                  slop: int = 0) -> DataFrame:
    """(doc_id, n_words, items, hits) for each row of ``docs`` against ``benchmark`` (item_id, text).

    The benchmark is read in blocks of ``ITEMS_AT_ONCE`` items, each looked up in one index.
    """
    texts = benchmark.select("item_id", "text").where("text IS NOT NULL")
    index = build_index(docs)
    rows = ((row.item_id, words_of(row.text.encode())) for row in texts.toLocalIterator())
    found = find_phrases(index, list(islice(rows, ITEMS_AT_ONCE)), window, slop)
    while block := list(islice(rows, ITEMS_AT_ONCE)):
        found = found.unionByName(find_phrases(index, block, window, slop))
    return found.groupBy("part", "place").agg(
        F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"),
        F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"),
        F.array_distinct(F.flatten(F.collect_list("hits"))).alias("hits")).drop("part", "place")
