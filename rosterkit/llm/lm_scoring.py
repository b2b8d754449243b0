"""Language-model scoring by the difference of two cross-entropies.

Two bigram models, one of trusted texts and one of the whole corpus, share one vocabulary and
one way of smoothing, so their losses on a token can be compared. A document's score is the
mean, over its tokens, of the corpus model's loss less the trusted model's: the higher, the
more it reads like the trusted texts.

Every word and every pair of words of every text is counted, and no task holds all counts.
Documents are dealt into parts. Each part sends its different words and pairs, as 64-bit
hashes, to the buckets that add them up, and each bucket answers with the sums. So a common
word is sent once for each part, however many documents hold it.

Null texts count as empty, and a document without words has losses and a score of zero.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from hashlib import blake2b
from itertools import chain, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, functions as F

from rosterkit.llm.columns import as_bytes, slices
from rosterkit.sources import cut_lineage

SMOOTHING = 8.0  # tokens of the unigram model that are added to each word's followers
PART_BYTES = 16 << 20  # text that a part holds on average, at most
ODD = np.uint64(1)  # the last bit of a hash: 0 for words, 1 for pairs
MIX = np.uint64(0x9E3779B97F4A7C15)


class Terms(NamedTuple):
    """The different words and pairs of some texts; word 0 stands for the beginning of a text."""

    hashes: np.ndarray  # of the words, then of the pairs
    before: np.ndarray  # first word of each pair
    after: np.ndarray  # second word of each pair
    pair: np.ndarray  # of each token, with the word before it
    text: np.ndarray  # of each token


def pair_hashes(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    out = (before ^ before >> np.uint64(31)) * MIX + after
    out = (out ^ out >> np.uint64(29)) * MIX
    return out ^ out >> np.uint64(32) | ODD


def terms_of(column: pa.ChunkedArray) -> Terms:
    words: defaultdict[bytes, int] = defaultdict(count().__next__)
    sizes: list[int] = []

    def split(text: bytes) -> list[bytes]:
        own = [b"", *text.split()]
        sizes.append(len(own) - 1)
        return own

    texts = (text for start in range(0, len(column), 256) for text in as_bytes(column.slice(start, 256)))
    numbers = np.fromiter(map(words.__getitem__, chain.from_iterable(map(split, texts))), np.int32)
    hashes = np.frombuffer(b"".join(blake2b(word, digest_size=8).digest() for word in words), "<u8") & ~ODD
    n_words = max(1, len(words))
    del words
    later = np.flatnonzero(numbers)  # all but the beginnings
    pairs = numbers[later - 1] * np.int64(n_words) + numbers[later]
    del numbers, later
    order = np.argsort(pairs)
    pairs = pairs[order]
    first = np.diff(pairs, prepend=-1) != 0
    pair = np.empty(len(pairs), np.int32)
    pair[order] = np.cumsum(first, dtype=np.int32) - 1
    del order
    before, after = (part.astype(np.int32) for part in np.divmod(pairs[first], n_words))
    return Terms(np.concatenate([hashes, pair_hashes(hashes[before], hashes[after])]), before, after, pair,
                 np.repeat(np.arange(len(sizes), dtype=np.int32), sizes))


def counts_of(terms: Terms, tokens: np.ndarray) -> np.ndarray:
    """How often each word and pair occurs among the chosen tokens; for word 0, the texts it begins."""
    pairs = np.bincount(terms.pair[tokens], minlength=len(terms.before))
    words = np.bincount(terms.after, pairs, len(terms.hashes) - len(pairs))
    words[:1] = pairs[terms.before == 0].sum()
    return np.concatenate([words, pairs]).astype("<u4")


def packed(numbers: np.ndarray) -> bytes:
    """All first bytes, then all second bytes and so on, as small numbers compress well this way."""
    return numbers.view("u1").reshape(len(numbers), -1).T.tobytes()


def unpacked(data: bytes, kind: str) -> np.ndarray:
    return np.frombuffer(data, "u1").reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


def model_sizes(docs: DataFrame, trusted: DataFrame) -> tuple[int, int, int, int]:
    """Number of bytes, of different words, of all tokens, and of those in trusted texts."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text")):
            met, sizes, lengths, new = set(), [], [], []
            for text in as_bytes(batch["text"]):
                words = text.split()
                sizes.append(len(words))
                lengths.append(len(text))
                new.append(list(set(words) - met))
                met.update(new[-1])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(lengths, pa.int64()),
                                              pa.array(new, pa.list_(pa.binary()))], ["doc_id", "n", "bytes", "new_words"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = cut_lineage(docs.select("doc_id", "text").mapInArrow(tally, f"doc_id {kind}, n long, bytes long, new_words array<binary>"))
    n_bytes, n_tokens = (n or 0 for n in texts.agg(F.sum("bytes"), F.sum("n")).first())
    n_trusted = texts.join(trusted, "doc_id", "left_semi").agg(F.sum("n")).first()[0] or 0
    return n_bytes, texts.select(F.explode("new_words")).distinct().count(), n_tokens, n_trusted


def losses(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """(doc_id, n_tokens, corpus_loss, trusted_loss, score) for each row of ``docs`` (doc_id, text).

    ``trusted`` (doc_id) names the documents of the wanted kind. Losses are in nats per token.
    """
    n_bytes, n_words, *n_tokens = model_sizes(docs, trusted)
    least = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), n_bytes // PART_BYTES)
    parts, buckets = least + 1, np.uint64(2 * least + 1)
    kind = docs.schema["doc_id"].dataType

    def part(key: str) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(parts))

    texts = docs.select(F.when(F.isnull("doc_id"), part("text")).otherwise(part("doc_id")).alias("part"), "doc_id", "text")
    names = (trusted.select(F.col("doc_id").cast(kind)).where("doc_id IS NOT NULL")
             .select(part("doc_id").alias("part"), "doc_id"))

    def ask(texts: pa.Table, names: pa.Table) -> pa.Table:
        terms = terms_of(texts["text"])
        wanted = pa.compute.is_in(texts["doc_id"], names["doc_id"].combine_chunks()).to_numpy().astype(bool)
        order = np.argsort(terms.hashes)
        hashes = terms.hashes[order]
        corpus, good = (counts_of(terms, tokens)[order] for tokens in (slice(None), wanted[terms.text]))
        del terms, order
        bucket = ((hashes >> np.uint64(32)) * buckets >> np.uint64(32)).astype(np.int64)
        starts = np.flatnonzero(np.diff(bucket, prepend=-1))
        rows = [slice(a, b) for a, b in zip(starts, [*starts[1:], len(bucket)])]
        bucket = bucket[starts]
        own = texts["part"][0].as_py() if len(texts) else 0
        return pa.table({"bucket": pa.array(bucket), "part": pa.array([own] * len(rows), pa.int64()),
                         "hashes": pa.array([packed(np.diff(hashes[row], prepend=np.uint64(0))) for row in rows], pa.binary()),
                         "corpus": pa.array([packed(corpus[row]) for row in rows], pa.binary()),
                         "trusted": pa.array([packed(good[row]) for row in rows], pa.binary())})

    def answer(rows: pa.Table) -> pa.Table:
        asked = [np.cumsum(unpacked(own.as_py(), "<u8"), dtype="u8") for own in rows["hashes"]]
        ends = np.cumsum([len(own) for own in asked])[:-1]
        place = np.unique(np.concatenate(asked), return_inverse=True)[1]
        out = {"part": rows["part"], "bucket": rows["bucket"]}
        for name in ("corpus", "trusted"):
            sums = np.bincount(place, np.concatenate([unpacked(own.as_py(), "<u4") for own in rows[name]])).astype("<i8")
            out[name] = pa.array([packed(sums[own]) for own in np.split(place, ends)], pa.binary())
        return pa.table(out)

    def measure(texts: pa.Table, answers: pa.Table) -> pa.Table:
        terms = terms_of(texts["text"])
        order, answers = np.argsort(terms.hashes), answers.sort_by("bucket")
        sizes = np.bincount(terms.text, minlength=len(texts))
        out = {"doc_id": texts["doc_id"], "n_tokens": pa.array(sizes)}
        for name, total in zip(("corpus", "trusted"), n_tokens):
            counts = np.empty(len(order))
            counts[order] = np.concatenate([np.empty(0), *(unpacked(own.as_py(), "<i8") for own in answers[name])])
            words, pairs = np.split(counts, [len(order) - len(terms.before)])
            single = (words[terms.after] + 1) / max(1, total + n_words)
            loss = -np.log((pairs + SMOOTHING * single) / (words[terms.before] + SMOOTHING))
            out[f"{name}_loss"] = pa.array(np.bincount(terms.text, loss[terms.pair], len(texts)) / np.maximum(sizes, 1))
        return pa.table(out)

    asked = texts.groupBy("part").cogroup(names.groupBy("part")).applyInArrow(
        ask, "bucket long, part long, hashes binary, corpus binary, trusted binary")
    answers = asked.groupBy("bucket").applyInArrow(answer, "part long, bucket long, corpus binary, trusted binary")
    measured = texts.groupBy("part").cogroup(answers.groupBy("part")).applyInArrow(
        measure, f"doc_id {kind.simpleString()}, n_tokens long, corpus_loss double, trusted_loss double")
    return measured.withColumn("score", F.col("corpus_loss") - F.col("trusted_loss"))
