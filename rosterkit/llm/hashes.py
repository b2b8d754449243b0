"""Hashes of whole Arrow columns, and bit maps of fixed size that tell which hashes may be listed or frequent."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, functions as F

SLOT_BITS = 27  # a bit map of 16 MB
BLOCK_BITS = 16  # slots of a block, whose counts are added up together


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every bit of unsigned 64-bit numbers over all others."""
    values = (values ^ values >> np.uint64(32)) * np.uint64(0x9E3779B97F4A7C15)
    return values ^ values >> np.uint64(29)


def pair_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One hash of two, which depends on their order."""
    return mixed(left * np.uint64(3) + right)


def text_hashes(texts: pa.Array) -> np.ndarray:
    """A polynomial hash of each text's bytes, modulo 2^64."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    letters = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    place = np.arange(len(letters)) - np.repeat(offsets[:-1] - offsets[0], np.diff(offsets))
    powers = np.cumprod(np.full(place.max(initial=0) + 1, 0x100000001B3, np.uint64))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((letters + np.uint64(1)) * powers[place])])
    return mixed(np.diff(sums[offsets - offsets[0]]))


def bit_map(hashes: DataFrame) -> Broadcast:
    """Broadcast which slots the hashes of ``hashes`` (hash long) fall into.

    The map's size doesn't depend on their number. The more there are, the more others pass too,
    so what passes has to be checked.
    """
    slot = F.shiftrightunsigned("hash", 64 - SLOT_BITS)
    blocks = hashes.select(slot.alias("slot")).groupBy(F.expr("slot >> 15").alias("block")).agg(
        F.expr("bitmap_construct_agg(slot & 32767)").alias("bits"))
    bits = bytearray(1 << SLOT_BITS - 3)
    for row in blocks.toLocalIterator():  # at most 4,096 blocks of 4 KB
        bits[row.block << 12:row.block + 1 << 12] = row.bits
    return hashes.sparkSession.sparkContext.broadcast(bytes(bits))


def slot_counts(hashes: np.ndarray, weights: np.ndarray) -> pa.RecordBatch:
    """(block, slots, counts): the summed weights of all hashes in each slot, packed by block."""
    slots, place = np.unique(hashes >> np.uint64(64 - SLOT_BITS), return_inverse=True)
    counts = np.bincount(place, weights, len(slots)).astype("<i8")
    blocks = (slots >> np.uint64(BLOCK_BITS)).astype(np.int32)
    starts = np.flatnonzero(np.diff(blocks, prepend=-1))
    rows = [slice(a, b) for a, b in zip(starts, [*starts[1:], len(blocks)])]
    low = slots.astype("<u2")  # the bits within a block
    return pa.RecordBatch.from_arrays(
        [pa.array(blocks[starts]), pa.array([low[row].tobytes() for row in rows], pa.binary()),
         pa.array([counts[row].tobytes() for row in rows], pa.binary())], ["block", "slots", "counts"])


def frequency_map(counts: DataFrame, least: int) -> Broadcast:
    """Broadcast which slots hold ``least`` or more, by the rows of ``slot_counts``.

    As a slot's count is at least that of each hash in it, no frequent hash is missed. Its size
    doesn't depend on the number of hashes.
    """

    def add_up(rows: pa.Table) -> pa.Table:
        slots, own = (np.frombuffer(b"".join(rows[name].to_pylist()), kind) for name, kind in (("slots", "<u2"), ("counts", "<i8")))
        enough = np.bincount(slots, own, 1 << BLOCK_BITS) >= least
        return pa.table({"block": rows["block"][:1], "bits": pa.array([np.packbits(enough, bitorder="little").tobytes()], pa.binary())})

    bits, size = bytearray(1 << SLOT_BITS - 3), 1 << BLOCK_BITS - 3
    for row in counts.groupBy("block").applyInArrow(add_up, "block int, bits binary").toLocalIterator():  # at most 2,048 blocks of 8 KB
        bits[row.block * size:(row.block + 1) * size] = row.bits
    return counts.sparkSession.sparkContext.broadcast(bytes(bits))


def may_hold(bits: Broadcast, hashes: np.ndarray) -> np.ndarray:
    """Whether each unsigned hash may be among those of a bit map; False is certain."""
    slots = hashes >> np.uint64(64 - SLOT_BITS)
    found = np.frombuffer(bits.value, np.uint8)[slots >> np.uint64(3)]
    return found >> (slots & np.uint64(7)).astype(np.uint8) & 1 == 1
