"""Joins for keys of uneven size: small lookups, values known at a time, dates within a range."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from rosterkit.sources.sinks import cut_lineage


def join_lookup(df: DataFrame, lookup: DataFrame, keys: Sequence[str], most_rows: int = 100_000, slices: int = 32) -> DataFrame:
    """Left-join a lookup with few keys, each of which may hold a large part of ``df``.

    The lookup is stored and counted. Up to ``most_rows`` it is broadcast, so ``df`` isn't
    shuffled. A larger one is repeated ``slices`` times and each key's rows are dealt over the
    copies by a hash of their values, so no key's rows meet in one task.
    """
    lookup = cut_lineage(lookup)
    if lookup.count() <= most_rows:
        return df.join(F.broadcast(lookup), list(keys), "left")
    dealt = df.withColumn("_slice", F.pmod(F.xxhash64(*df.columns), F.lit(slices)))
    copies = lookup.withColumn("_slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1)).cast("array<long>")))
    return dealt.join(copies, [*keys, "_slice"], "left").drop("_slice")


def last_known(events: DataFrame, readings: DataFrame, keys: Sequence[str], event_date: str, reading_date: str,
               order: Sequence[Column], values: Sequence[str]) -> DataFrame:
    """``events`` with the ``values`` of the best reading dated before each (as-of join).

    The best has the largest ``order`` tuple. Both tables are sorted together once by key and
    date, and the best reading so far is carried forward, so an event never meets all earlier
    readings. Readings of the event's own day don't count; without any the values are null.
    """
    best = F.struct(*[c.alias(f"_{i}") for i, c in enumerate(order)], *values)
    seen = readings.select(*keys, F.col(reading_date).alias("_at"), F.lit(1).alias("_reading"), best.alias("_best"))
    asked = events.select(*keys, F.col(event_date).alias("_at"), F.lit(0).alias("_reading"), F.struct(*events.columns).alias("_event"))
    by_date = Window.partitionBy(*keys).orderBy("_at", "_reading").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = asked.unionByName(seen, allowMissingColumns=True).withColumn("_best", F.max("_best").over(by_date))
    return carried.where("_reading = 0").select("_event.*", *[F.col(f"_best.{v}").alias(v) for v in values])


def preceding(events: DataFrame, causes: DataFrame, keys: Sequence[str], event_date: str, cause_date: str, days: int) -> DataFrame:
    """Each event joined with every cause of the same keys from 0 to ``days`` days before it (range join).

    Causes are filed by key and span of ``days`` + 1 days. An event looks into its own span and
    the one before, so only rows at most two spans apart meet. Events without causes drop out.
    """
    def span(date: str) -> Column:
        return F.floor(F.unix_date(date) / (days + 1))

    asked = events.withColumn("_span", F.explode(F.array(span(event_date), span(event_date) - 1)))
    filed = causes.withColumn("_span", span(cause_date))
    near = F.datediff(event_date, cause_date).between(0, days)
    return asked.join(filed, [*keys, "_span"]).where(near).drop("_span")
