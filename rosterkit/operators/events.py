"""Dated events: look-back windows and per-key rollups."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from rosterkit.functions._cols import ColumnOrName, col

DAYS_PER_MONTH = 30


def lookback_cutoff(as_of: dt.date, months: int) -> dt.date:
    """First day inside a look-back of ``months`` 30-day months ending at ``as_of``."""
    return as_of - dt.timedelta(days=DAYS_PER_MONTH * months)


def in_lookback(date: ColumnOrName, as_of: dt.date, months: int) -> Column:
    """True for rows dated on or after the cutoff, for undated rows and for future rows."""
    d = col(date)
    return d.isNull() | (d >= F.lit(lookback_cutoff(as_of, months)))


def event_rollup(df: DataFrame, key: str, amount: str | None = None, flag: str | None = None,
                 count_name: str = "events", amount_name: str = "amount_total",
                 flag_name: str = "any_flag") -> DataFrame:
    """Per key: row count, sum of ``amount`` (0 when all null), max of the 0/1 ``flag``.

    Repeated rows count each time. A missing amount or flag column gives 0.
    """
    aggs = [F.count(F.lit(1)).alias(count_name)]
    aggs.append((F.coalesce(F.sum(amount), F.lit(0.0)) if amount else F.lit(0.0)).cast("double").alias(amount_name))
    aggs.append((F.coalesce(F.max(flag), F.lit(0)) if flag else F.lit(0)).cast("int").alias(flag_name))
    return df.groupBy(key).agg(*aggs)


def sum_by_key(df: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    """Per key, the sum of each column; null values add nothing and an all-null sum is 0."""
    return df.groupBy(key).agg(*[F.coalesce(F.sum(c), F.lit(0.0)).cast("double").alias(c) for c in cols])


def windowed_counts(df: DataFrame, key: str, date: str, as_of: dt.date,
                    months: Sequence[int], amount: str | None = None) -> DataFrame:
    """Per key, row counts (and amount sums) for several look-backs in one pass."""
    aggs = []
    for m in months:
        inside = in_lookback(date, as_of, m)
        aggs.append(F.count_if(inside).alias(f"events_{m}"))
    if amount:
        for m in months:
            inside = in_lookback(date, as_of, m)
            aggs.append(F.coalesce(F.sum(F.when(inside, F.col(amount))), F.lit(0.0)).alias(f"amount_{m}"))
    return df.groupBy(key).agg(*aggs)
