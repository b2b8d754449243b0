"""Case-review jobs against plain loops over the typed rows, on the shipped extracts and odd ones."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import pytest

from rosterkit.plans import facility as fac
from rosterkit.plans import jobs, reviews
from rosterkit.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def citations(spark, folder):
    rows = fac.citation_events(read_table(spark, folder, "health_citations"), keep=("deficiency_prefix", "deficiency_tag_number"))
    return [r for r in rows.collect() if r.ccn and r.survey_date]


def test_penalty_causes(spark, folder, citations):
    fines, cited = defaultdict(list), defaultdict(list)
    for r in fac.penalty_events(read_table(spark, folder, "penalties")).collect():
        if r.ccn and r.penalty_date:
            fines[r.ccn, r.penalty_date].append(r.fine_amount or 0.0)
    for r in citations:
        cited[r.ccn].append(r)
    want = {}
    for (ccn, day), amounts in fines.items():
        near = [r for r in cited[ccn] if 0 <= (day - r.survey_date).days <= 90]
        want[ccn, day] = (len(amounts), round(sum(amounts), 2), len(near), float(sum(r.weight for r in near)),
                          max((r.survey_date for r in near), default=None))
    got = {(r.ccn, r.penalty_date): (r.penalties, round(r.total_fines, 2), r.citations, r.severity_weight, r.last_survey_date)
           for r in jobs.penalty_causes(spark, folder).collect()}
    assert got == want and any(v[2] for v in want.values()) and any(not v[2] for v in want.values())


def test_repeat_deficiency_spells(spark, folder, citations):
    days = defaultdict(dict)
    for r in citations:
        if r.survey_date <= jobs.AS_OF:
            tag = r.deficiency_prefix.strip() + r.deficiency_tag_number.strip()
            seen = days[r.ccn, tag]
            seen[r.survey_date] = max(seen.get(r.survey_date, 0), r.weight)
    want = set()
    for key, seen in days.items():
        spell = []
        for day in [*sorted(seen), None]:
            if spell and (day is None or (day - spell[-1]).days > 450):
                if len(spell) > 1:
                    want.add((*key, spell[0], spell[-1], len(spell), max(seen[d] for d in spell)))
                spell = []
            spell.append(day)
    got = [tuple(r) for r in jobs.repeat_deficiency_spells(spark, folder).collect()]
    assert set(got) == want and len(got) == len(want) > 0


def test_measure_warning_power(spark, folder, citations):
    inspections = defaultdict(bool)
    for r in citations:
        if r.survey_date <= jobs.AS_OF:
            inspections[r.ccn, r.survey_date] |= r.weight in (4, 8)
    rows = defaultdict(list)
    measures = set()
    for source, table in (("claims", "qm_claims"), ("mds", "qm_mds")):
        for r in fac.measure_rows(read_table(spark, folder, table), source, table, ("received_at",)).collect():
            measures.add(r.measure_id)
            order = (r.period_end is not None, r.period_end or dt.date.min, source == "mds", r.line_no)
            rows[r.ccn, r.measure_id].append((r.received_at.date(), order, r.value))
    lower = {r.measure_id for r in read_table(spark, folder, "measure_direction").collect() if r.direction == "lower_is_better"}
    got = {r.measure_id: r for r in jobs.measure_warning_power(spark, folder).collect()}
    assert set(got) == measures
    for measure in sorted(measures)[:3] + sorted(measures)[-2:]:
        sides = ([], [])
        for (ccn, day), serious in inspections.items():
            known = max((r for r in rows[ccn, measure] if r[0] < day), key=lambda r: r[1], default=None)
            if known and known[2] is not None:
                sides[serious].append(known[2] if measure in lower else -known[2])
        won = sum((a > b) + (a == b) / 2 for a in sides[1] for b in sides[0])
        pairs = len(sides[0]) * len(sides[1])
        found = got[measure]
        assert (found.inspections, found.serious) == (len(sides[0]) + len(sides[1]), len(sides[1]))
        assert found.warning_auc == (pytest.approx(won / pairs) if pairs else None)


def test_regional_totals(spark, folder):
    found = jobs.regional_totals(spark, folder).collect()
    facilities = [r for r in found if r.level == "facility"]
    roster = {r.ccn: r for r in jobs.roster_clean(spark, folder).collect()}
    assert {r.ccn: (r.state, r.beds) for r in facilities} == {
        ccn: (r.state, r.number_of_certified_beds or 0.0) for ccn, r in roster.items()}
    for level, key in (("nation", lambda r: ()), ("state", lambda r: (r.state,)), ("county", lambda r: (r.state, r.county))):
        sums = defaultdict(lambda: [0, 0.0, 0, 0.0])
        for r in facilities:
            for i, value in enumerate((r.facilities, r.beds, r.penalty_events, r.total_fines)):
                sums[key(r)][i] += value
        rows = [r for r in found if r.level == level]
        assert {key(r): pytest.approx([r.facilities, r.beds, r.penalty_events, r.total_fines]) for r in rows} == dict(sums)
        assert len(rows) == len(sums)


def test_deficiency_spread(spark, folder, citations):
    cited = defaultdict(set)
    for r in citations:
        cited[r.deficiency_prefix.strip() + r.deficiency_tag_number.strip(), r.survey_date.year * 12 + r.survey_date.month].add(r.ccn)
    found = jobs.deficiency_spread(spark, folder).collect()
    assert len(found) == 106 * len({tag for tag, _ in cited})
    for r in found:
        month = r.month.year * 12 + r.month.month
        exact = len(set().union(*(cited.get((r.tag, m), ()) for m in range(month - 11, month + 1))))
        assert abs(r.facilities - exact) <= 0.05 * exact


def test_event_log_keeps_unknown_columns(spark):
    rows = [("15009", "3/1/2024", "NA", "N/A", dt.datetime(2024, 3, 2, 23, 5, 9, 700), " new ", None, "20240102"),
            (None, "TBD", " ", "Y", None, "NULL", None, "soon")]  # made up
    penalties = spark.createDataFrame(rows, "cms_certification_number_ccn string, penalty_date string, fine_amount string, payment_denial string,"
                                            " received_at timestamp, added_later string, empty string, start_day string")
    log = [(r.source, r.ccn, r.event_date, r.details) for r in reviews.event_log({"penalties": penalties}).collect()]
    assert log == [("penalties", "015009", dt.date(2024, 3, 1), {"received_at": "2024-03-02 23:05:09", "added_later": " new ", "start_day": "2024-01-02"}),
                   ("penalties", None, None, {"fine_amount": " ", "payment_denial": "Y"})]


def test_event_log_has_every_row(spark, folder):
    log = jobs.facility_event_log(spark, folder)
    assert log.count() == sum(read_table(spark, folder, t).count() for t in ("penalties", "health_citations"))
