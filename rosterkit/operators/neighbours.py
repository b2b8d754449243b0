"""The nearest other rows of every row, by Euclidean distance, without comparing all pairs."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from rosterkit.operators.joins import join_lookup
from rosterkit.sources.sinks import cut_lineage

BLOCK_ROWS = 1_000
MOST_CENTRES = 4_096


def _matrix(points: pa.ListScalar, rows: int) -> np.ndarray:
    return points.values.to_numpy(zero_copy_only=False).reshape(rows, -1)


def _nearest(asked: np.ndarray, others: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and distances of the ``k`` nearest ``others`` of each row, unordered."""
    squares = np.zeros((len(asked), len(others)))
    for a, b in zip(asked.T, others.T):  # plain differences: exact for points that almost agree
        squares += np.subtract.outer(a, b) ** 2
    k = min(k, len(others))
    places = np.argpartition(squares, k - 1, axis=1)[:, :k]
    return places, np.sqrt(np.take_along_axis(squares, places, axis=1))


def _blocks(points: DataFrame, block_rows: int) -> DataFrame:
    """(block, ids, points): the points in blocks of about ``block_rows`` that lie close together.

    Points go to the nearest of some centres, which are points picked by hash. A centre with
    many points has several blocks.
    """
    n = points.count()
    centres = min(MOST_CENTRES, math.ceil(n / block_rows))
    picked = points.orderBy(F.xxhash64("id"), "id").limit(centres).collect()
    middle = np.array([r["point"] for r in picked])

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows = batch.column("point").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
                cells = np.concatenate([_nearest(rows[i:i + 1000], middle, 1)[0][:, 0] for i in range(0, len(rows), 1000)])
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells, pa.int32())], ["id", "point", "cell"])

    filed = cut_lineage(points.select("id", "point").mapInArrow(assign, "id string, point array<double>, cell int"))
    parts = filed.groupBy("cell").agg(F.ceil(F.count("*") / block_rows).alias("parts"))
    dealt = filed.join(F.broadcast(parts), "cell")  # at most MOST_CENTRES rows
    members = F.collect_list(F.struct("id", "point"))
    grouped = dealt.groupBy("cell", F.pmod(F.xxhash64("id"), "parts").alias("part")).agg(members.alias("members"))
    return grouped.select(F.concat_ws("-", "cell", "part").alias("block"), F.col("members.id").alias("ids"),
                          F.flatten("members.point").alias("points"))


def _surroundings(blocks: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Name, middle and radius of each block: a few numbers for every ``BLOCK_ROWS`` rows."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, ids, points in zip(*batch.columns):
                rows = _matrix(points, len(ids))
                middle = rows.mean(axis=0)
                radius = np.sqrt(((rows - middle) ** 2).sum(axis=1)).max()
                yield pa.RecordBatch.from_pylist([{"block": block.as_py(), "middle": middle.tolist(), "radius": float(radius)}])

    found = blocks.mapInArrow(measure, "block string, middle array<double>, radius double").collect()
    return np.array([r["block"] for r in found]), np.array([r["middle"] for r in found]), np.array([r["radius"] for r in found])


def _nearest_gaps(rows: np.ndarray, middles: np.ndarray, radii: np.ndarray) -> np.ndarray:
    """The least distance that any point of each block can have from each row."""
    squares = np.zeros((len(rows), len(middles)))
    for a, b in zip(rows.T, middles.T):
        squares += np.subtract.outer(a, b) ** 2
    return np.sqrt(squares) - radii


def _distinct_neighbours(points: DataFrame, k: int, block_rows: int) -> DataFrame:
    """(id, near, distance): the ``k`` nearest points of each point, itself included; exact.

    The k-th nearest within a point's own block bounds how far it has to look. It then
    meets only the blocks that reach into that distance.
    """
    blocks = cut_lineage(_blocks(points, block_rows))
    names, middles, radii = _surroundings(blocks)
    slack = 1 + 1e-9  # rounding must not hide a block

    def look_around(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, points in zip(batch.column("ids"), batch.column("points")):
                rows = _matrix(points, len(ids))
                reach = _nearest(rows, rows, k)[1].max(axis=1) if len(rows) >= k else np.full(len(rows), np.inf)
                for start in range(0, len(names), 1000):
                    part = slice(start, start + 1000)
                    gaps = _nearest_gaps(rows, middles[part], radii[part])
                    for place in np.flatnonzero((gaps <= reach[:, None] * slack + 1e-9).any(axis=0)):
                        asking = np.flatnonzero(gaps[:, place] <= reach * slack + 1e-9)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([names[start + place]], pa.string()), pa.array([ids.values.take(pa.array(asking)).to_pylist()], pa.list_(pa.string())),
                             pa.array([rows[asking].ravel()], pa.list_(pa.float64()))], ["block", "asked", "asked_points"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for asked, asked_points, ids, points in zip(*(batch.column(c) for c in ("asked", "asked_points", "ids", "points"))):
                places, distances = _nearest(_matrix(asked_points, len(asked)), _matrix(points, len(ids)), k)
                yield pa.RecordBatch.from_arrays(
                    [asked.values.take(pa.array(np.repeat(np.arange(len(asked)), places.shape[1]))),
                     ids.values.take(pa.array(places.ravel())), pa.array(distances.ravel())], ["id", "near", "distance"])

    visits = blocks.mapInArrow(look_around, "block string, asked array<string>, asked_points array<double>")
    pairs = join_lookup(visits, blocks, ["block"], most_rows=100, slices=8)  # 100 blocks are about 10 MB
    found = pairs.select("asked", "asked_points", "ids", "points").mapInArrow(compare, "id string, near string, distance double")
    closest = Window.partitionBy("id").orderBy("distance", "near")
    return found.withColumn("_place", F.row_number().over(closest)).where(F.col("_place") <= k).drop("_place")


def nearest_rows(df: DataFrame, key: str, point: str, k: int, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """(key, rank, peer, distance): the ``k`` rows nearest to each row of ``df``, never itself; exact.

    ``key`` is a unique text and ``point`` an array of doubles of one length, without nulls.
    With ``k`` or fewer other rows, all are listed; equally near ones come in order of their
    key. Rows at the same point are compared once for all of them, however many they are.
    """
    rows = cut_lineage(df.select(F.col(key).alias("id"), F.col(point).alias("point")))
    if rows.isEmpty():
        empty = df.select(key, F.lit(0).alias("rank"), F.col(key).alias("peer"), F.lit(0.0).alias("distance"))
        return empty.where("false")
    # one more than asked for, since a row finds itself too
    first = rows.withColumn("_place", F.row_number().over(Window.partitionBy("point").orderBy("id"))).where(F.col("_place") <= k + 1)
    places = cut_lineage(first.groupBy("point").agg(F.min("id").alias("id"), F.sort_array(F.collect_list("id")).alias("there")))
    near = _distinct_neighbours(places, k + 1, block_rows)
    there = near.join(places.select(F.col("id").alias("near"), "there"), "near")
    each = there.select("id", F.explode(F.transform("there", lambda peer: F.struct(F.col("distance"), peer.alias("peer")))).alias("peer"))
    lists = each.groupBy("id").agg(F.slice(F.sort_array(F.collect_list("peer")), 1, k + 1).alias("peers"))
    by_point = places.join(lists, "id").select("point", "peers")
    own = join_lookup(rows, by_point, ["point"])
    others = F.slice(F.filter("peers", lambda peer: peer["peer"] != F.col("id")), 1, k)
    return own.select(F.col("id").alias(key), F.posexplode(others).alias("rank", "peer")).select(
        key, (F.col("rank") + 1).alias("rank"), "peer.peer", "peer.distance")
