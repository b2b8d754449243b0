"""Alerts for facilities that nobody has inspected for too long, raised by timers in stream state.

Silence can't be seen in arriving rows, so time is a stream of its own: a folder that
receives the current date, for instance once a day (``tick``). Its dates drive the event-time
watermark. Facilities are dealt over a fixed number of groups, since each call of a state function
costs far more than a facility's dates. A group's timer goes off when the watermark passes the
first due date in it.
"""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from rosterkit.functions import parse_date
from rosterkit.operators.events import DAYS_PER_MONTH
from rosterkit.operators.roles import table_roles
from rosterkit.plans import facility as fac
from rosterkit.streaming.jobs import _finish, _run, arrivals
from rosterkit.streaming.upsert import read_upserted

OVERDUE_AFTER = 15 * DAYS_PER_MONTH
DAY_MS = 86_400_000
GROUPS = 1_024  # a stream's checkpoint holds its state by group, so this number must stay
CLOCK_SCHEMA = StructType().add("today", "date")
ALERT_SCHEMA = "ccn string, last_health_survey_date date, due_date date, overdue boolean"
STATE_SCHEMA = "ccns array<string>, days array<array<int>>, alerted array<int>"


def tick(spark: SparkSession, clock_dir: str, today: dt.date) -> None:
    """Tell the stream that reads ``clock_dir`` what day it is."""
    spark.createDataFrame([(today,)], CLOCK_SCHEMA).coalesce(1).write.mode("append").parquet(clock_dir)


def review(days: set[int], today: int, allowed: int) -> tuple[set[int], int | None, bool, int | None]:
    """What a facility's inspection days (as day numbers) say ``today``.

    Returns the days still needed, the last inspection up to today, whether it lies more than
    ``allowed`` days back, and the day after which to look again (None: no need to).
    """
    last = max((d for d in days if d <= today), default=None)
    later = {d for d in days if d > today}
    overdue = last is not None and today - last > allowed
    if last is not None and not overdue:
        wake = last + allowed
    else:
        wake = min(later) - 1 if later else None
    return later | ({last} if last is not None else set()), last, overdue, wake


def _watch(allowed: int):
    """The state function: for each facility of a group its inspection days and the day of the alert it has raised."""
    def update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        held = zip(*state.get) if state.exists else ()
        days, alerted = defaultdict(set), {}
        for ccn, known, raised in held:
            days[ccn], alerted[ccn] = set(known), raised
        if not state.hasTimedOut:
            for batch in batches:
                for ccn, day in zip(batch["ccn"], batch["day"]):
                    days[ccn].add(int(day))
        now = state.getCurrentWatermarkMs()
        changed, wakes = [], []
        if now <= 0:  # nobody has told the time yet
            state.update(([*days], [sorted(d) for d in days.values()], [alerted.get(ccn) for ccn in days]))
            state.setTimeoutTimestamp(1)
            return
        for ccn in days:
            days[ccn], last, overdue, wake = review(days[ccn], now // DAY_MS, allowed)
            raised = last if overdue else None
            if wake is not None:
                wakes.append(wake)
            if raised != alerted.get(ccn):
                day = dt.date(1970, 1, 1) + dt.timedelta(days=last)
                changed.append((ccn, day, day + dt.timedelta(days=allowed), overdue))
            alerted[ccn] = raised
        state.update(([*days], [sorted(d) for d in days.values()], [alerted[ccn] for ccn in days]))
        if wakes:
            state.setTimeoutTimestamp(min(wakes) * DAY_MS)
        if changed:
            yield pd.DataFrame(changed, columns=["ccn", "last_health_survey_date", "due_date", "overdue"])

    return update


def overdue_inspections(spark: SparkSession, source_dir: str, clock_dir: str, out_dir: str, schema: StructType,
                        roster: DataFrame, allowed: int = OVERDUE_AFTER, available_now: bool = True,
                        files_per_batch: int = 1) -> list[StreamingQuery]:
    """Alert once for each facility of ``roster`` whose last inspection lies over ``allowed`` days back.

    ``source_dir`` receives inspection dates and ``clock_dir`` the current date. An alert needs
    no new row of its facility, and isn't raised again after a restart. When a newer inspection
    arrives later, the alert is withdrawn. Dates still to come count from their day on; older
    dates and repeated rows change nothing. Facilities without any date get no alert.
    """
    raw = arrivals(spark, source_dir, schema, files_per_batch)
    roles = table_roles("survey_dates", raw.columns)
    dates = F.array_distinct(F.array(*[parse_date(c) for c in roles["dates"]]))
    inspections = raw.select(fac.keyed(raw, "survey_dates", roles["key"]).alias("ccn"), F.explode(dates).alias("date"))
    inspections = inspections.where("ccn IS NOT NULL AND date IS NOT NULL").join(roster.select("ccn").distinct(), "ccn", "left_semi")
    # Only the clock's rows have a time: an inspection, however late, neither moves it nor is dropped as late.
    clock = arrivals(spark, clock_dir, CLOCK_SCHEMA).select(
        F.lit(None).cast("string").alias("ccn"), F.lit(None).cast("int").alias("day"),
        F.timestamp_seconds(F.unix_date("today").cast("long") * 86_400).alias("at"))
    events = inspections.select("ccn", F.unix_date("date").alias("day"), F.lit(None).cast("timestamp").alias("at"))
    timed = events.unionByName(clock).withWatermark("at", "0 seconds").where(F.col("at").isNull())
    # A facility's repeated days are dropped before its rows meet.
    grouped = timed.dropDuplicates(["ccn", "day"]).withColumn("group", F.pmod(F.xxhash64("ccn"), F.lit(GROUPS)))
    alerts = grouped.groupBy("group").applyInPandasWithState(
        _watch(allowed), ALERT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout)
    return _finish([_run(alerts, out_dir, "overdue", "append", available_now, ["ccn"])], available_now)


def read_overdue(spark: SparkSession, out_dir: str) -> DataFrame:
    """The alerts in force: (ccn, last_health_survey_date, due_date)."""
    return read_upserted(spark, os.path.join(out_dir, "overdue"), ["ccn"]).where("overdue").drop("overdue")
