"""Near-duplicates by the similarity of their word shingles, found through SetSketch registers.

A text's set holds its distinct shingles of three words. Its sketch has ``REGISTERS`` numbers:
the smallest value of each of as many hash functions over the set, on an exponential scale that
is cut off at its ends. The sketch of a union is the larger of each two registers, and the more
alike two sets are, the more registers agree. Texts that agree in a whole band of registers are
compared: first by the similarity that is most likely given how many registers are equal, higher
and lower, then by their full sets. A pair of similarity 0.85 shares no band once in five million
cases.

Texts with equal sets are one node, so copies cost one row each. Every text is first compared with
one other only, the one that shares bands with most texts; then those that share a band but are
still in different groups, with each other. So a group of thousands of near copies of one text
costs about one comparison each. Where many texts share a band, they meet in blocks of bounded
size, which compare full sets at once and return no more links than they have texts.

Null texts and texts without words have an empty set and link with nothing. A text of one or two
words is one shingle. Rows with the same doc_id are separate texts, each with a group of its own
text. Other columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import BooleanType
from xxhash import xxh3_128_digest

from rosterkit.llm.columns import as_bytes, slices
from rosterkit.llm.components import connected_components
from rosterkit.llm.hashes import bit_map, may_hold, mixed, pair_hashes, text_hashes
from rosterkit.sources import cut_lineage

PERCENT = 85  # the least similarity of a link
BANDS, BAND = 40, 7
REGISTERS = BANDS * BAND
# Estimates may lie five standard errors below the limit, so that hardly any link is lost.
LEAST = PERCENT / 100 - 5 * (PERCENT / 100 * (1 - PERCENT / 100) / REGISTERS) ** 0.5
CROWDED = 4  # texts in a band above which they are compared in blocks
BLOCK = 4096  # texts on each side of a block
SHORT = 512  # shingles of a text up to which its full set goes along into the blocks
BASE, RATE = 1.001, 20.0  # of the exponential scale
MULTIPLIERS = np.random.default_rng(85).integers(0, 1 << 31, REGISTERS, np.uint32) * np.uint32(2) + np.uint32(1)


def shingle_sets(texts: list[bytes]) -> Iterator[np.ndarray]:
    """The sorted 64-bit hashes of each text's distinct shingles."""
    split = [text.lower().split() for text in texts]  # as bytes: ASCII letters and white space only
    words = text_hashes(pa.array([word for words in split for word in words], pa.binary()))
    end = 0
    for count in map(len, split):
        start, end = end, end + count
        shingles = words[start:end]
        for width in range(1, min(count, 3)):
            shingles = pair_hashes(shingles[:-1], words[start + width:end])
        yield np.unique(shingles)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """The registers of a set."""
    least = np.full(REGISTERS, (1 << 32) - 1, np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for part in range(0, len(short), 128):
        np.minimum(least, (short[part:part + 128, None] * MULTIPLIERS).min(0), out=least)
    exponential = -np.log1p(-(least + 0.5) / 2 ** 32) / RATE
    return np.clip(np.floor(1 - np.log(exponential) / np.log(BASE)), 0, (1 << 16) - 1).astype(np.uint16)


def likely_similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """The most likely similarity of pairs of sets, given their sketches (one a row) and sizes."""
    higher, lower = (a > b).sum(1), (a < b).sum(1)
    equal = a.shape[1] - higher - lower
    share_a, share_b = size_a / (size_a + size_b), size_b / (size_a + size_b)
    best, likely = np.full(len(a), -np.inf), np.zeros(len(a))

    def chance(part):  # that a register of one set exceeds the other's
        return np.clip(-np.log1p(-part * (BASE - 1) / BASE) / np.log(BASE), 1e-12, 1)

    for similarity in np.linspace(0, 1, 101):
        up, down = chance(share_a - share_b * similarity), chance(share_b - share_a * similarity)
        fit = higher * np.log(up) + lower * np.log(down) + equal * np.log(np.clip(1 - up - down, 1e-12, 1))
        likely = np.where(fit > best, similarity, likely)
        best = np.maximum(fit, best)
    return likely


def sketches(docs: DataFrame) -> DataFrame:
    """(doc_id, node, n_shingles, registers) of each row; texts with equal sets share a node."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sets = list(shingle_sets(as_bytes(part.column("text"))))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array([xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                     pa.array(map(len, sets), pa.int64()), pa.array([sketch(s).tobytes() for s in sets], pa.binary())],
                    ["doc_id", "node", "n_shingles", "registers"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(measure, f"doc_id {id_type}, node binary, n_shingles long, registers binary")


def bands(nodes: DataFrame) -> DataFrame:
    """(band, number, node): what each node of ``nodes`` (node, registers) is filed under, and which of its bands that is."""

    def file_under(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            registers = np.frombuffer(b"".join(batch.column("registers").to_pylist()), np.uint16).reshape(-1, BANDS, BAND)
            keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), registers.shape[:2])
            for i in range(BAND):
                keys = pair_hashes(keys, registers[:, :, i].astype(np.uint64))
            node = batch.column("node").take(pa.array(np.repeat(np.arange(len(registers)), BANDS)))
            number = np.tile(np.arange(BANDS, dtype=np.int32), len(registers))
            yield pa.RecordBatch.from_arrays([pa.array(keys.ravel().view(np.int64)), pa.array(number), node], ["band", "number", "node"])

    return nodes.select("node", "registers").mapInArrow(file_under, "band long, number int, node binary")


@arrow_udf(BooleanType())
def _likely(a: pa.Array, b: pa.Array, size_a: pa.Array, size_b: pa.Array) -> pa.Array:
    tables = [np.frombuffer(b"".join(c.to_pylist()), np.uint16).reshape(-1, REGISTERS) for c in (a, b)]
    return pa.array(likely_similarity(*tables, np.asarray(size_a), np.asarray(size_b)) >= LEAST)


@arrow_udf(BooleanType())
def _similar(a: pa.Array, b: pa.Array) -> pa.Array:
    def similar(a: bytes, b: bytes) -> bool:
        both = len(np.intersect1d(np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64), assume_unique=True))
        return 100 * both >= PERCENT * ((len(a) + len(b)) // 8 - both)

    return pa.array([similar(x.as_py(), y.as_py()) for x, y in zip(a, b)], pa.bool_())


def _id_hash() -> F.Column:
    return F.xxhash64("doc_id")


def parsed_sets(docs: DataFrame, wanted: Broadcast) -> DataFrame:
    """(node, shingles) of the rows whose hashed id may be ``wanted``; no other text is parsed."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(may_hold(wanted, np.asarray(batch.column("hash")).view(np.uint64))))
            for part in slices(batch, "text"):
                sets = [s.tobytes() for s in shingle_sets(as_bytes(part.column("text")))]
                yield pa.RecordBatch.from_arrays([pa.array(map(xxh3_128_digest, sets), pa.binary()), pa.array(sets, pa.binary())],
                                                 ["node", "shingles"])

    return docs.select(_id_hash().alias("hash"), "text").mapInArrow(measure, "node binary, shingles binary")


def full_sets(docs: DataFrame, measured: DataFrame, wanted: DataFrame) -> DataFrame:
    """(node, shingles) of the ``wanted`` (node), each from one of its texts."""
    one_each = measured.select("node", "doc_id").join(wanted, "node").groupBy("node").agg(F.min(_id_hash()).alias("hash"))
    sets = parsed_sets(docs, bit_map(one_each.select("hash")))
    return cut_lineage(sets.join(wanted, "node", "left_semi").dropDuplicates(["node"]))


def _both_sides(pairs: DataFrame, values: DataFrame) -> DataFrame:
    """``pairs`` (a, b) with the columns of ``values`` (node, ...) for each side, ending in _a and _b."""
    for side in "ab":
        pairs = pairs.join(values.select(*[F.col(c).alias(side if c == "node" else f"{c}_{side}") for c in values.columns]), side)
    return pairs


def links(docs: DataFrame, measured: DataFrame, nodes: DataFrame, pairs: DataFrame) -> DataFrame:
    """Those of ``pairs`` (a, b) whose full sets are similar."""
    likely = cut_lineage(_both_sides(pairs, nodes).where(_likely("registers_a", "registers_b", "n_shingles_a", "n_shingles_b"))
                         .select("a", "b"))
    sets = full_sets(docs, measured, likely.select(F.explode(F.array("a", "b")).alias("node")).distinct())
    return cut_lineage(_both_sides(likely, sets).where(_similar("shingles_a", "shingles_b")).select("a", "b"))


def pairs_with_hub(filed: DataFrame) -> DataFrame:
    """Each node of ``filed`` (band, node) with the one of its bands' nodes that shares bands with most others.

    What many near copies were made from is such a hub, and like most of them.
    """
    shared = filed.join(filed.groupBy("band").agg(F.count("*").alias("size")).where("size > 1"), "band")
    weights = shared.groupBy("node").agg(F.sum("size").alias("weight"))
    weighted = cut_lineage(shared.join(weights, "node").select("band", "node", F.struct("weight", "node").alias("place")))
    hubs = weighted.groupBy("band").agg(F.max("place").alias("hub"))
    return (weighted.join(hubs, "band").where("place != hub").groupBy(F.col("node").alias("a"))
            .agg(F.max("hub").alias("hub")).select("a", F.col("hub.node").alias("b")))


def similar_sets(own: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """Which of the ``others`` are similar to a set; all are sorted and none is empty."""
    every, sizes = np.concatenate(others), np.array([len(s) for s in others])
    found = own[np.minimum(np.searchsorted(own, every), len(own) - 1)] == every
    both = np.add.reduceat(found, np.cumsum(sizes) - sizes, dtype=np.int64)
    return 100 * both >= PERCENT * (len(own) + sizes - both)


def compare_block(rows: pa.Table) -> pa.Table:
    """Links and possible links (a, b, sure) between texts of a band whose groups differ.

    Each pair is compared only in the first band that it shares. A link joins two groups, so
    those that would join them again are left out. Pairs with a long text are returned unsure.
    """
    outside, main = np.asarray(rows["outside"]), np.asarray(rows["main"])
    registers = np.frombuffer(b"".join(rows["registers"].to_pylist()), np.uint16).reshape(-1, REGISTERS)
    sets = [np.frombuffer(s or b"", np.uint64) for s in rows["shingles"].to_pylist()]
    short = np.array([len(s) > 0 for s in sets])
    group = np.array(rows["component"].combine_chunks().dictionary_encode().indices)
    order = np.unique(np.array(rows["node"].to_pylist(), object), return_inverse=True)[1]
    members, number = np.flatnonzero(~outside), rows["number"][0].as_py()
    found = []
    for row in np.flatnonzero(outside):
        apart = members[(group[members] != group[row]) & (main[members] | (order[members] < order[row]))]
        equal = registers[apart] == registers[row]
        first = equal.reshape(-1, BANDS, BAND).all(2).argmax(1) == number
        near = apart[first & (equal.sum(1) >= LEAST * REGISTERS)]
        known = near[short[near] & short[row]]
        unsure = near[~(short[near] & short[row])].tolist()
        linked = known[similar_sets(sets[row], [sets[i] for i in known])].tolist() if len(known) else []
        for other in linked:
            if group[other] != group[row]:
                group[group == group[other]] = group[row]
                found.append((row, other, True))
        found += [(row, other, False) for other in unsure]
    a, b, sure = zip(*found) if found else ((), (), ())
    return pa.table({"a": rows["node"].take(pa.array(a, pa.int64())), "b": rows["node"].take(pa.array(b, pa.int64())),
                     "sure": pa.array(sure, pa.bool_())})


def links_across_groups(docs: DataFrame, measured: DataFrame, filed: DataFrame, groups: DataFrame, nodes: DataFrame) -> DataFrame:
    """Links (a, b) between nodes in one band that ``groups`` (node, component) doesn't join yet.

    Nodes outside a band's largest group meet all others, so the largest is never paired with
    itself. Links that join the same two groups again may be missing.
    """
    known = filed.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    sizes = known.groupBy("band", "component").count()
    mixed_bands = (sizes.groupBy("band").agg(F.count("*").alias("groups"), F.sum("count").alias("size"),
                                             F.max_by("component", F.struct("count", "component")).alias("largest"))
                   .where("groups > 1").drop("groups"))
    known = cut_lineage(known.join(mixed_bands, "band").withColumn("main", F.expr("component = largest")).drop("largest"))
    few = known.where(F.col("size") <= CROWDED)
    rest = few.where("NOT main").select("band", F.col("node").alias("a"), F.col("component").alias("group_a"))
    met = rest.join(few.withColumnRenamed("node", "b"), "band").where("group_a != component AND (main OR a < b)").select("a", "b")

    crowded = known.where(F.col("size") > CROWDED)
    short = nodes.where(F.col("n_shingles") <= SHORT).join(crowded.select("node").distinct(), "node").select("node")
    carried = nodes.select("node", "registers").join(full_sets(docs, measured, short), "node", "left")
    crowded = crowded.join(carried, "node")
    parts = F.ceil(F.col("size") / BLOCK)
    own, every = F.pmod(F.xxhash64("node"), parts), F.explode(F.sequence(F.lit(0).cast("long"), parts - 1))
    columns = ["number", "node", "component", "main", "registers", "shingles"]
    members = crowded.select("band", own.alias("p"), every.alias("q"), F.lit(False).alias("outside"), *columns)
    outsiders = crowded.where("NOT main").select("band", every.alias("p"), own.alias("q"), F.lit(True).alias("outside"), *columns)
    compared = cut_lineage(members.unionByName(outsiders).groupBy("band", "p", "q").applyInArrow(compare_block, "a binary, b binary, sure boolean"))
    unsure = met.unionByName(compared.where("NOT sure").select("a", "b"))
    unsure = unsure.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    return links(docs, measured, nodes, unsure).unionByName(compared.where("sure").select("a", "b"))


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) for each row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest doc_id that links reach from the row, itself included.
    """
    measured = cut_lineage(sketches(docs))
    filled = measured.where("n_shingles > 0")
    nodes = cut_lineage(filled.select("node", "n_shingles", "registers").dropDuplicates(["node"]))
    filed = cut_lineage(bands(nodes))
    found = links(docs, measured, nodes, pairs_with_hub(filed))
    more = links_across_groups(docs, measured, filed, connected_components(found), nodes)
    groups = connected_components(found.unionByName(more))
    first = filled.groupBy("node").agg(F.min("doc_id").alias("first"))
    grouped = cut_lineage(first.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node")))
    least = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    named = grouped.join(least, "component").select("node", "component_id")
    empty = measured.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return filled.join(named, "node").select("doc_id", "n_shingles", "component_id").unionByName(empty)
