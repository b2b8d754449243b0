"""Row selection per key, unions and attribute lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from rosterkit.functions._cols import ColumnOrName, col


def _pick_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName],
                  last: bool) -> DataFrame:
    keys = list(keys)
    payload = [c for c in df.columns if c not in keys]
    if not payload:
        return df.select(*keys).distinct()
    ordering = F.struct(*[col(c) for c in order_by])
    pick = F.max_by if last else F.min_by
    # An aggregate, not a window: partial aggregation runs before the shuffle, so a key
    # holding a large share of the rows never lands whole in one task.
    picked = df.groupBy(*keys).agg(pick(F.struct(*payload), ordering).alias("_row"))
    return picked.select(*[F.col(k) if k in keys else F.col("_row")[k].alias(k) for k in df.columns])


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Keep, per key, the row with the smallest ``order_by`` tuple (a total order)."""
    return _pick_per_key(df, keys, order_by, last=False)


def last_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Keep, per key, the row with the largest ``order_by`` tuple (a total order)."""
    return _pick_per_key(df, keys, order_by, last=True)


def latest_per_key(df: DataFrame, keys: Sequence[str], date: str,
                   tie_breakers: Sequence[ColumnOrName]) -> DataFrame:
    """Keep, per key, the row with the latest ``date``; dated rows beat undated ones.

    Ties, including groups with no date at all, go to the largest ``tie_breakers`` tuple.
    The chosen row is kept whole, even when its value columns are null.
    """
    order: list[Column] = [F.col(date).isNotNull(), F.col(date), *[col(c) for c in tie_breakers]]
    return _pick_per_key(df, keys, order, last=True)


def union_sources(tables: Sequence[DataFrame]) -> DataFrame:
    """Bag union aligned by column name; columns a table lacks are null."""
    out = tables[0]
    for t in tables[1:]:
        out = out.unionByName(t, allowMissingColumns=True)
    return out
