"""Phrases whose words stand together far more often than chance, per language.

Texts are parsed into chunks that begin where a hash of the following letters says so, so
repeated passages fall into the same chunks wherever they stand (prefix-free parsing). Each
chunk reaches some words into the next one, so no phrase is cut; those words also go into the
dictionary of chunks by themselves with the weight -1, so that they count once. Phrases are
counted inside the distinct chunks only, times the chunk's weight.

A phrase can't be more frequent than its parts. So phrases are counted only where all their words
and pairs may be frequent, which bit maps of fixed size tell. The one of pairs comes from counts by
hash, which take far less room than the pairs themselves. A map never denies a frequent word or pair,
and those it lets through by mistake are dropped once they are counted. All counts are exact.

Null texts hold no words and a null ``lang`` counts as ``und``. Repeated rows count each time,
also those with one id. No other column is read.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window, functions as F

from rosterkit.llm.columns import as_bytes, joined, slices
from rosterkit.llm.hashes import bit_map, frequency_map, may_hold, mixed, pair_hashes, slot_counts, text_hashes
from rosterkit.sources import cut_lineage

LONGEST = 5  # words in a phrase
CHUNK_WORDS = 64  # between the beginnings of two chunks, on average
PIECE_END = b" . "  # a full stop ends a piece, so no word holds one
# In decimals of 38 digits, as the products pass 64 bits.
SCORE = ("(CAST(1000 AS DECIMAL(4)) * CAST(a AS DECIMAL(17)) * CAST(total AS DECIMAL(17)))"
         " div (CAST(l AS DECIMAL(19)) * CAST(r AS DECIMAL(19)))")
_ends = re.compile(rb"[.,;:!?\x0A-\x0D]+")


def parse(text: bytes) -> Iterator[tuple[bytes, int]]:
    """The chunks of a text with weight 1, and what each shares with the next with weight -1."""
    text = b" ".join(_ends.sub(PIECE_END, text.lower()).split())
    starts = np.concatenate([[0], np.flatnonzero(np.frombuffer(text, np.uint8) == 32) + 1])
    windows = np.ndarray(len(text) + 1, "<u8", text + bytes(8), strides=(1,))  # the eight bytes from each place on
    first_words = np.flatnonzero(mixed(windows[starts]) % np.uint64(CHUNK_WORDS) == 0)
    begin = 0
    for word in first_words[first_words > 0].tolist():
        after = word + LONGEST - 1
        end = int(starts[after]) - 1 if after < len(starts) else len(text)
        yield text[begin:end], 1
        begin = int(starts[word])
        yield text[begin:end], -1
    yield text[begin:], 1


def chunk_weights(docs: DataFrame) -> DataFrame:
    """(lang, chunk, weight): the distinct chunks of ``docs`` (lang, text)."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                langs, chunks, weights = [], [], []
                for lang, text in zip(part.column("lang").to_pylist(), as_bytes(part.column("text"))):
                    for chunk, weight in parse(text):
                        langs.append(lang)
                        chunks.append(chunk)
                        weights.append(weight)
                yield pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(chunks, pa.binary()).cast(pa.string()),
                                                  pa.array(weights, pa.int64())], ["lang", "chunk", "weight"])

    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    chunks = texts.mapInArrow(cut, "lang string, chunk string, weight long")
    return chunks.groupBy("lang", "chunk").agg(F.sum("weight").alias("weight")).where("weight != 0")


class Words:
    """The words of a batch of chunks as numbers, one for each word of each language."""

    def __init__(self, langs: pa.Array, chunks: pa.Array):
        lists = pc.ascii_split_whitespace(chunks)
        words = pc.dictionary_encode(pc.list_flatten(lists))
        self.row = np.asarray(pc.list_parent_indices(lists))
        langs = pc.dictionary_encode(langs)
        kinds = max(1, len(words.dictionary))
        kept, self.number = distinct(np.asarray(langs.indices, np.int64)[self.row] * kinds + np.asarray(words.indices))
        self.text = words.dictionary.take(pa.array(kept % kinds))
        self.lang = langs.dictionary.take(pa.array(kept // kinds))
        self.hash = word_hashes(self.lang, self.text)
        self.real = ~np.asarray(pc.is_in(self.text, pa.array([".", ""])), bool)[self.number]


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different values, and for each value which of them it is."""
    found = pc.dictionary_encode(pa.array(values))
    return np.asarray(found.dictionary), np.asarray(found.indices, np.int64)


def word_hashes(langs: pa.Array, words: pa.Array) -> np.ndarray:
    return pair_hashes(text_hashes(langs), text_hashes(words))


def phrase_counts(chunks: DataFrame, sizes: range, words=None, pairs=None) -> DataFrame:
    """(lang, phrase, n) for the phrases of ``sizes`` words, as long as their parts may be frequent.

    ``words`` and ``pairs`` are broadcast bit maps of what may be frequent; None lets all pass.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in joined(batches, "chunk"):
            found = Words(part.column("lang"), part.column("chunk"))
            weight = np.asarray(part.column("weight"))[found.row]
            good = found.real
            if words is not None:
                good = good & may_hold(words, found.hash)[found.number]
            phrase, members = found.number, [np.arange(len(found.text))]  # of each distinct phrase
            together = good[:-1] & good[1:] & (found.row[:-1] == found.row[1:])
            if pairs is not None:
                both = pair_hashes(found.hash[found.number[:-1]], found.hash[found.number[1:]])
                together &= may_hold(pairs, both)
            start = np.flatnonzero(good)
            phrase = phrase[start]
            for size in range(1, sizes.stop):
                if size > 1:
                    longer = start + size - 2 < len(together)
                    longer[longer] = together[start[longer] + size - 2]
                    start, phrase = start[longer], phrase[longer]
                    last = found.number[start + size - 1]
                    kinds = max(1, len(found.text))
                    new, phrase = distinct(phrase * kinds + last)
                    members = [m[new // kinds] for m in members] + [new % kinds]
                if size in sizes:
                    n = np.bincount(phrase, weight[start], len(members[0])).astype(np.int64)
                    some = np.flatnonzero(n)
                    texts = [found.text.take(pa.array(m[some])) for m in members]
                    joint = pc.binary_join_element_wise(*texts, " ") if size > 1 else texts[0]
                    yield pa.RecordBatch.from_arrays(
                        [found.lang.take(pa.array(members[0][some])), joint, pa.array(n[some])], ["lang", "phrase", "n"])

    counted = chunks.mapInArrow(count, "lang string, phrase string, n long")
    return counted.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where("n > 0")


def word_map(words: DataFrame) -> Broadcast:
    """A bit map of the words in ``words`` (lang, phrase)."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield pa.RecordBatch.from_arrays([pa.array(word_hashes(*batch.columns).view(np.int64))], ["hash"])

    return bit_map(words.select("lang", "phrase").mapInArrow(hashed, "hash long"))


def pair_map(chunks: DataFrame, words: Broadcast, least: int) -> Broadcast:
    """A bit map of the pairs of ``words`` that may occur ``least`` times."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in joined(batches, "chunk"):
            found = Words(part.column("lang"), part.column("chunk"))
            good = found.real & may_hold(words, found.hash)[found.number]
            first = np.flatnonzero(good[:-1] & good[1:] & (found.row[:-1] == found.row[1:]))
            both = pair_hashes(found.hash[found.number[first]], found.hash[found.number[first + 1]])
            yield slot_counts(both, np.asarray(part.column("weight"))[found.row[first]])

    return frequency_map(chunks.mapInArrow(count, "block int, slots binary, counts binary"), least)


def frequent_phrases(docs: DataFrame, least: int = 100) -> tuple[DataFrame, DataFrame]:
    """(lang, phrase, size, n) of phrases of up to five words, and (lang, total) words of all.

    ``n`` counts every occurrence in ``docs`` (lang, text) within a piece, overlaps included;
    phrases with fewer than ``least`` are left out.
    """
    chunks = cut_lineage(chunk_weights(docs))
    every = cut_lineage(phrase_counts(chunks, range(1, 2)))
    totals = every.groupBy("lang").agg(F.sum("n").alias("total"))
    enough = F.col("n") >= least
    words = every.where(enough)
    frequent = word_map(words)
    phrases = phrase_counts(chunks, range(2, LONGEST + 1), frequent, pair_map(chunks, frequent, least)).where(enough)
    found = cut_lineage(words.unionByName(phrases))
    return found.withColumn("size", F.size(F.split("phrase", " "))), totals


def collocations(docs: DataFrame, least: int = 100, most: int = 2000) -> DataFrame:
    """The ``most`` strongest phrases of two to five words of each language.

    A phrase's score is the lowest over all ways to cut it in two: 1000 times how often it
    occurs (``a``), over how often its parts (``l``, ``r``) would meet by chance among the ``n``
    words of the language, rounded down. Ties go to the earliest cut. A phrase that never
    occurs outside a longer one is left out. Columns: lang, rank, phrase, a, l, r, n, score.
    """
    found, totals = frequent_phrases(docs, least)
    counts = found.select("lang", "phrase", "n")
    phrases = found.where("size > 1").withColumn("words", F.split("phrase", " "))

    def part(first: str, length: str):
        return F.expr(f"array_join(slice(words, {first}, {length}), ' ')")

    inner = phrases.where("size > 2").select("lang", "n", F.explode(F.array(
        part("1", "size - 1"), part("2", "size - 1"))).alias("phrase"))
    swallowed = inner.groupBy("lang", "phrase").agg(F.max("n").alias("inside"))
    alone = phrases.join(swallowed, ["lang", "phrase"], "left").where("inside IS NULL OR inside < n")
    cuts = (alone.select("lang", "phrase", F.col("n").alias("a"), "size", "words", F.explode(F.expr("sequence(1, size - 1)")).alias("k"))
            .select("lang", "phrase", "a", "k", part("1", "k").alias("left"), part("k + 1", "size - k").alias("right")))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    scored = cuts.join(totals, "lang").withColumn("score", F.expr(SCORE))
    best = scored.groupBy("lang", "phrase").agg(F.min_by(F.struct("a", "l", "r", "total", "score"), F.struct("score", "k")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("cut.a"), "phrase")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return ranked.select("lang", F.col("rank").cast("long"), "phrase", "cut.a", "cut.l", "cut.r", F.col("cut.total").alias("n"), "cut.score")
