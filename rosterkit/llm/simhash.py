"""SimHash near-duplicates, found through Golay-code keys.

A fingerprint is cut into three segments. Two fingerprints that differ in two bits or fewer
have a segment without an error whose successor (in a ring) has one error at most. So each
fingerprint is filed under each segment's own bits joined with the Golay codewords near the
next one. The Golay code of 23 bits is perfect: each word has one codeword within three bits.
A word one bit away is within four bits of that codeword, and no word has more than six such
codewords. One side of the join uses the nearest codeword, the other side all within four
bits, and a bit count verifies each candidate.

Equal fingerprints are one node, so groups of copies cost one row. Where many different
fingerprints share a key, comparing them in pairs would grow with the square of their number.
Those are linked through common neighbours instead: each is filed under itself and its 64
one-bit changes. Two fingerprints share such an entry exactly if they differ in two bits or
fewer, and linking each to the smallest one in the entry keeps groups connected.

Null and empty texts have no words and the fingerprint zero, which links like any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F
from pyspark.sql.functions import arrow_udf
from xxhash import xxh64_intdigest

from rosterkit.llm.columns import as_bytes, frees_memory, parts
from rosterkit.llm.components import connected_components
from rosterkit.sources import cut_lineage

SEED = 42
SHINGLE = 3
MOST_BITS = 2
CROWDED = 64  # fingerprints under one key from which on common neighbours replace pairs
SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and width
GENERATOR = 0b101011100011  # of the binary Golay code of length 23


def fingerprint(text: bytes, shingle: int = SHINGLE) -> int:
    """The majority vote of the shingles' hashes on each of 64 bits, as a signed integer."""
    words = text.lower().split()  # ASCII letters and white space only, as text is bytes
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words])
    starts = np.concatenate([[0], ends[:-1]])
    width = min(shingle, len(words))
    spans = zip(starts[:len(words) - width + 1].tolist(), (ends[width - 1:] - 1).tolist())
    hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in spans], "<u8")
    votes = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 1 << 16):
        octets = hashes[part:part + (1 << 16)].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(octets, axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """The fingerprint of each row of ``docs`` (doc_id, text)."""

    @arrow_udf("long")
    @frees_memory
    def measure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in parts(batches):
            yield pa.array([fingerprint(text, shingle) for text in as_bytes(texts)], pa.int64())

    return docs.select("doc_id", measure("text").alias("fingerprint"))


def syndromes(words: np.ndarray) -> np.ndarray:
    """The remainder of 23-bit words, as polynomials, by the generator; zero for codewords."""
    rest = words.copy()
    for bit in range(22, 10, -1):
        rest ^= np.where(rest >> bit & 1, GENERATOR << bit - 11, 0)
    return rest


def error_patterns() -> np.ndarray:
    """For each of 2,048 syndromes, the ways to reach a codeword by up to four changed bits.

    Six columns; the first is the way to the nearest codeword, and -1 fills up the rest.
    """
    bits = 1 << np.arange(23)
    patterns = [np.zeros(1, np.int64)]
    for _ in range(4):
        longer = patterns[-1][:, None] | bits
        patterns.append(np.unique(longer[longer != patterns[-1][:, None]]))
    table = np.full((2048, 6), -1, np.int64)
    used = np.zeros(2048, np.int64)
    patterns = np.concatenate(patterns)
    for pattern, rest in zip(patterns.tolist(), syndromes(patterns).tolist()):
        table[rest, used[rest]] = pattern
        used[rest] += 1
    return table


def golay_keys(nodes: DataFrame) -> DataFrame:
    """(key, fingerprint, nearest) for each fingerprint of ``nodes``; see the module's text."""
    table = error_patterns()

    def file_under(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.asarray(batch.column(0))
            parts = [prints >> first & (1 << width) - 1 for first, width in SEGMENTS]
            for k, exact in enumerate(parts):
                fuzzy = parts[(k + 1) % 3]
                errors = table[syndromes(fuzzy)]
                words = (fuzzy[:, None] ^ errors) >> 11  # the upper 12 bits tell codewords apart
                keys = (exact[:, None] << 12 | words) << 2 | k
                row, column = np.nonzero(errors >= 0)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[row, column]), pa.array(prints[row]), pa.array(column == 0)],
                    ["key", "fingerprint", "nearest"])

    return nodes.select("fingerprint").mapInArrow(
        file_under, "key long, fingerprint long, nearest boolean")


def similar_fingerprints(nodes: DataFrame) -> DataFrame:
    """Links (a, b) that connect all of ``nodes`` (fingerprint) within ``MOST_BITS`` bits."""
    filed = cut_lineage(golay_keys(nodes))
    crowded = cut_lineage(filed.groupBy("key").count().where(F.col("count") > CROWDED).select("key"))
    few = filed.join(crowded, "key", "left_anti")
    a = few.where("nearest").select("key", F.col("fingerprint").alias("a"))
    b = few.select("key", F.col("fingerprint").alias("b"))
    pairs = a.join(b, "key").where((F.col("a") < F.col("b"))
                                   & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MOST_BITS))
    many = filed.join(crowded, "key", "left_semi").select(F.col("fingerprint").alias("a")).distinct()
    changes = F.array(F.lit(0), *[F.lit(1 << i if i < 63 else -1 << 63) for i in range(64)])
    entries = many.select("a", F.explode(changes).alias("change")).select(
        "a", F.col("a").bitwiseXOR(F.col("change")).alias("entry"))  # 65 fingerprints at most
    common = entries.select("a", F.min("a").over(Window.partitionBy("entry")).alias("b"))
    return pairs.select("a", "b").unionByName(common.where("a != b").distinct())


def near_duplicate_groups(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """(doc_id, fingerprint, component_id) for each row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest doc_id that links reach from the row, itself included.
    """
    prints = cut_lineage(fingerprints(docs, shingle))
    nodes = cut_lineage(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    linked = connected_components(cut_lineage(similar_fingerprints(nodes))).withColumnRenamed("node", "fingerprint")
    linked = cut_lineage(linked.join(nodes, "fingerprint"))
    least = linked.groupBy("component").agg(F.min("first").alias("least"))
    groups = nodes.join(linked.join(least, "component").select("fingerprint", "least"),
                        "fingerprint", "left")
    groups = groups.select("fingerprint", F.coalesce("least", "first").alias("component_id"))
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")
