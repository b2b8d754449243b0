"""Quality rules: plain text statistics and a hashed n-gram log-likelihood ratio.

Two multinomial models over hashed byte 4-grams are counted, one over trusted texts and one
over the whole raw corpus. A text's ratio is the mean, over its 4-grams, of the log of their
probability in the trusted model against the raw one. Text of the trusted kind scores about
zero or more; symbol clutter, shouting and lists, which the trusted texts lack, score well
below. Each text is judged against one fixed threshold, so equal texts get equal verdicts.

Null texts count as empty. A text without a 4-gram, and every text when the trusted set is
empty, has a ratio of zero. Repeated rows are counted as often as they occur.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.functions import arrow_udf

from rosterkit.llm.columns import as_bytes, frees_memory, parts, slices

BUCKETS = 1 << 16
SYMBOLS = b"#*$%&|<>"
LEAST_WORDS = 50
MOST_REPEATED = 0.5  # share of words in three-word windows that occur again
THRESHOLD = -0.5
STATISTICS = ("struct<n_words:long,word_chars:long,n_symbols:long,n_dup_lines:long,"
              "n_repeat_words:long,llr:double>")


def gram_buckets(text: bytes) -> np.ndarray:
    """A bucket from 0 to 65,535 for each run of four bytes."""
    b = np.frombuffer(text, np.uint8).astype(np.uint32)
    if len(b) < 4:
        return np.empty(0, np.uint32)
    grams = b[:-3] | b[1:-2] << 8 | b[2:-1] << 16 | b[3:] << 24
    return grams * np.uint32(2654435761) >> 16


def log_ratios(docs: DataFrame, trusted_ids: list[int], smoothing: float = 1.0) -> np.ndarray:
    """For each bucket, the log of its trusted probability over its corpus probability.

    ``docs`` (doc_id, text) is the raw corpus. ``trusted_ids`` is a bounded list of the
    documents among them that are known to be good. Every task sends one row for each bucket
    it has met, and the sums are of the fixed size ``BUCKETS``.
    """
    trusted = frozenset(trusted_ids)

    @frees_memory
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw, good = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
        for batch in (part for whole in batches for part in slices(whole, "text")):
            for doc_id, text in zip(batch.column(0).to_pylist(), as_bytes(batch.column(1))):
                found = np.bincount(gram_buckets(text), minlength=BUCKETS)
                raw += found
                if doc_id in trusted:
                    good += found
        met = np.flatnonzero(raw)
        yield pa.RecordBatch.from_arrays([pa.array(met), pa.array(raw[met]), pa.array(good[met])],
                                         ["bucket", "raw", "good"])

    counts = (docs.select("doc_id", "text").mapInArrow(count, "bucket long, raw long, good long")
              .groupBy("bucket").agg(F.sum("raw"), F.sum("good")).collect())
    raw, good = np.full(BUCKETS, smoothing), np.full(BUCKETS, smoothing)
    for bucket, n_raw, n_good in counts:
        raw[bucket] += n_raw
        good[bucket] += n_good
    if good.sum() == BUCKETS * smoothing:
        return np.zeros(BUCKETS)
    return np.log(good / good.sum()) - np.log(raw / raw.sum())


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in a three-word window that occurs twice or more."""
    windows = Counter(zip(words, words[1:], words[2:]))
    if len(windows) == max(0, len(words) - 2):
        return 0
    again = np.fromiter((windows[w] > 1 for w in zip(words, words[1:], words[2:])), bool)
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift:len(again) + shift] |= again
    return int(covered.sum())


def text_statistics(text: bytes, ratios: np.ndarray) -> tuple:
    """The fields of ``STATISTICS`` for one text."""
    words = text.split()  # at space and the five ASCII controls from tab to return
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    grams = gram_buckets(text)
    return (len(words), len(b"".join(words).decode()), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words),
            float(ratios[grams].mean()) if len(grams) else 0.0)


def with_statistics(docs: DataFrame, ratios: np.ndarray, name: str = "stats") -> DataFrame:
    """``docs`` with one more column that holds the text statistics of each row."""
    shared = docs.sparkSession.sparkContext.broadcast(ratios)
    kind = pa.struct([(f, pa.float64() if f == "llr" else pa.int64()) for f in
                      ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "llr")])

    @arrow_udf(STATISTICS)
    @frees_memory
    def measure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in parts(batches):
            rows = [text_statistics(text, shared.value) for text in as_bytes(texts)]
            fields = [pa.array(values, f.type) for values, f in zip(zip(*rows), kind)]
            yield pa.StructArray.from_arrays(fields, fields=list(kind))

    return docs.withColumn(name, measure("text"))


def fails_base_rules(stats: str = "stats") -> Column:
    """Too few words, or mostly repeated ones."""
    s = F.col(stats)
    return (s.n_words < LEAST_WORDS) | (s.n_repeat_words > MOST_REPEATED * s.n_words)


def passes(stats: str = "stats", threshold: float = THRESHOLD) -> Column:
    """The verdict: the base rules hold and the text is like the trusted ones."""
    return ~fails_base_rules(stats) & (F.col(stats).llr >= threshold)
