"""Month-to-month upkeep: facility versions, facility profiles, and what the publisher restated."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, functions as F

from rosterkit.operators.records import union_sources

VERSION = ("provider_name", "parent_organization_name", "ownership_type", "number_of_certified_beds")
AGE = "days_since_last_health_survey"  # moves by itself from month to month
TOLERANCE = 1e-6


def first_versions(roster: DataFrame, month: dt.date) -> DataFrame:
    """A new history: every facility of ``roster`` as it is from ``month`` on."""
    return roster.select("ccn", F.lit(month).alias("valid_from"), F.lit(None).cast("date").alias("valid_to"), *VERSION)


def merge_month(history: DataFrame, roster: DataFrame, month: dt.date) -> DataFrame:
    """``history`` (ccn, valid_from, valid_to, ...) after the roster of ``month``.

    A facility that changed or left ends its open version, and one that changed or is new
    begins another. Facilities whose history already goes beyond the month stay as they are,
    so loading a month again changes nothing.
    """
    last = history.groupBy("ccn").agg(F.max(F.struct("valid_from", "valid_to", *VERSION)).alias("last"))
    both = last.join(roster.select("ccn", F.struct(*VERSION).alias("now")), "ccn", "full")
    same = F.col("now").isNotNull()
    for name in VERSION:
        same = same & F.col(f"last.{name}").eqNullSafe(F.col(f"now.{name}"))
    is_open = F.col("last").isNotNull() & F.col("last.valid_to").isNull()
    beyond = F.coalesce(F.greatest("last.valid_from", "last.valid_to") > F.lit(month), F.lit(False))
    moved = both.where(~beyond & ~(is_open & same))
    ended = moved.where(is_open).select("ccn", F.col("last.valid_from").alias("valid_from"), F.lit(month).alias("ended"))
    kept = (history.join(ended, ["ccn", "valid_from"], "left")
            .withColumn("valid_to", F.coalesce("valid_to", "ended")).drop("ended")
            .where(F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from"))))
    begun = first_versions(moved.where(F.col("now").isNotNull()).select("ccn", "now.*"), month)
    return kept.select(begun.columns).unionByName(begun)


def profile_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """(ccn, change, changed_columns) for each facility whose profile isn't the same in both."""
    def differs(name: str, kind: str):
        a, b = F.col(f"old.{name}"), F.col(f"new.{name}")
        if kind != "double":
            return ~a.eqNullSafe(b)
        return (a.isNull() != b.isNull()) | F.coalesce(F.abs(a - b) > TOLERANCE, F.lit(False))

    names = sorted((name, kind) for name, kind in new.dtypes if name not in ("ccn", AGE))
    changed = F.array_compact(F.array(*[F.when(differs(name, kind), F.lit(name)) for name, kind in names]))
    change = F.when(F.col("old.ccn").isNull(), "added").when(F.col("new.ccn").isNull(), "removed").otherwise("changed")
    both = old.alias("old").join(new.alias("new"), F.col("old.ccn") == F.col("new.ccn"), "full")
    rows = both.select(F.coalesce("old.ccn", "new.ccn").alias("ccn"), change.alias("change"), changed.alias("changed"))
    is_changed = F.col("change") == "changed"
    return rows.where(~is_changed | (F.size("changed") > 0)).select(
        "ccn", "change", F.when(is_changed, F.col("changed")).otherwise(F.array().cast("array<string>"))
        .alias("changed_columns"))


def apply_changes(stored: DataFrame, new: DataFrame, changes: DataFrame) -> DataFrame:
    """``stored`` brought up to ``new``: only changed facilities' rows are replaced."""
    same = stored.join(changes, "ccn", "left_anti").drop(AGE).join(new.select("ccn", AGE), "ccn")
    replaced = new.join(changes.where("change != 'removed'"), "ccn", "left_semi")
    return same.select(new.columns).unionByName(replaced)


def restatements(extracts: dict[str, tuple[DataFrame, DataFrame]], until: dt.date,
                 since: dict[str, dt.date], tolerance: float = 1e-4) -> DataFrame:
    """What changed in history between two extracts of the same sources: revised, withdrawn and added rows.

    ``extracts`` maps each source to its typed rows (ccn, event_date, item, amount, received_at)
    before and now. Only rows received from ``since`` (where the source has one) to ``until``
    count, in UTC days: later ones are new arrivals, earlier ones may have left the publisher's
    window. Rows are counted and summed per facility, day and item in one pass over both
    extracts; groups that agree within ``tolerance`` drop out. Repeated rows count each time.
    """
    def midnight(day: dt.date):
        return F.lit(dt.datetime.combine(day, dt.time(), dt.timezone.utc))

    rows = []
    for source, versions in extracts.items():
        for now, version in enumerate(versions):
            kept = version.where(F.col("received_at") < midnight(until + dt.timedelta(days=1)))
            if source in since:
                kept = kept.where(F.col("received_at") >= midnight(since[source]))
            rows.append(kept.select(F.lit(source).alias("source"), "ccn", "event_date", "item",
                                    F.col("amount").cast("double").alias("amount"), F.lit(bool(now)).alias("now")))
    sides = {"before": ~F.col("now"), "now": F.col("now")}
    totals = union_sources(rows).groupBy("source", "ccn", "event_date", "item").agg(
        *[F.count_if(side).alias(f"rows_{name}") for name, side in sides.items()],
        *[F.coalesce(F.sum(F.when(side, F.col("amount"))), F.lit(0.0)).alias(f"amount_{name}") for name, side in sides.items()])
    moved = F.abs(F.col("amount_now") - F.col("amount_before")) > tolerance
    return totals.where((F.col("rows_before") != F.col("rows_now")) | moved)
