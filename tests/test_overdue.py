"""Overdue inspections: alerts come from time passing, once each, also over restarts."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd

from rosterkit.streaming import overdue

SCHEMA = "cms_certification_number_ccn string, health_survey_date string, prior_health_survey_date string"



def test_review():
    assert overdue.review({100, 300}, 750, 450) == ({300}, 300, False, 750)
    assert overdue.review({100, 300}, 751, 450) == ({300}, 300, True, None)
    assert overdue.review({300, 900}, 751, 450) == ({300, 900}, 300, True, 899)
    assert overdue.review({900}, 751, 450) == ({900}, None, False, 899)


def test_alerts_follow_the_clock(spark, scratch):
    landing, clock, out = (os.path.join(scratch, name) for name in ("in", "clock", "out"))
    roster = spark.createDataFrame([("015009",), ("015010",), ("015011",), ("015012",)], "ccn string")

    def run(rows, today=None):
        df = spark.createDataFrame(rows, SCHEMA)
        if rows or not os.path.exists(landing):
            df.coalesce(1).write.mode("append").parquet(landing)
        if today:
            overdue.tick(spark, clock, dt.date.fromisoformat(today))
        overdue.overdue_inspections(spark, landing, clock, out, df.schema, roster)
        return {r.ccn: (str(r.last_health_survey_date), str(r.due_date)) for r in overdue.read_overdue(spark, out).collect()}

    def raised():
        return spark.read.parquet(os.path.join(out, "overdue")).where("overdue").count()

    first = [("015009", "2024-01-01", "2023-01-01"), ("15009", "1/1/2024", None), ("015010", "2024-06-01", "2030-01-01"),
             ("015011", None, None), ("999999", "2020-01-01", None), (None, "2020-01-01", None), ("015012", "2025-04-01", None)]
    os.makedirs(clock)
    assert run(first) == {}                                    # nobody has told the time
    assert run([], "2025-03-26") == {}                         # the due date itself
    late = {"015009": ("2024-01-01", "2025-03-26")}
    assert run([], "2025-03-27") == late                       # no new row, only a day later
    assert run([("015009", "2022-05-05", None), ("015009", "2024-01-01", None)]) == late
    assert raised() == 1                                       # older and repeated dates raise nothing
    assert run([], "2025-09-30") == late | {"015010": ("2024-06-01", "2025-08-25")}
    assert run([("015009", "2025-02-01", None)]) == {"015010": ("2024-06-01", "2025-08-25")}
    assert raised() == 2
    assert run([], "2030-01-01") == {"015009": ("2025-02-01", "2026-04-27"), "015012": ("2025-04-01", "2026-06-25")}


class State:
    """Stands in for the state of one group of facilities."""

    exists = hasTimedOut = False

    def getCurrentWatermarkMs(self):
        return 1_000 * overdue.DAY_MS

    def update(self, held):
        self.get, self.exists = held, True

    def setTimeoutTimestamp(self, at):
        self.wakes = at // overdue.DAY_MS


def test_one_call_watches_many_facilities():
    state, watch = State(), overdue._watch(450)
    rows = pd.DataFrame({"ccn": ["a", "b", "b", "c", "d"], "day": [100, 100, 900, 540, 700]})
    raised = [ccn for alerts in watch((3,), iter([rows]), state) for ccn in alerts["ccn"]]
    assert raised == ["a", "c"] and state.wakes == 700 + 450
    newer = pd.DataFrame({"ccn": ["a"], "day": [990]})
    (withdrawn,) = watch((3,), iter([newer]), state)
    assert withdrawn[["ccn", "overdue"]].values.tolist() == [["a", False]]
