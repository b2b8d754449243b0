"""Jobs over whole extracts against plain Python that works out the same results row by row.

Where a result builds on jobs that have reference SQL, their results are taken as given.
"""

from __future__ import annotations

import datetime as dt
import os
import re
import unicodedata
from collections import Counter, defaultdict
from statistics import fmean, median

import pyarrow.parquet as pq
import pytest

from rosterkit.functions.codes import US_STATE_CODES
from rosterkit.plans import jobs
from tests.compare import rows_of

READER_MARKERS = {"", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "#N/A"}
EMPTY_WORDS = {"", "na", "n/a", "null", "none", "unknown", "nan", ".", "-", "--"}
TEXTS = ["provider_name", "legal_business_name", "parent_organization_name", "address", "city", "county", "zip",
         "ownership_type", "chain_owner", "in_hospital", "sprinkler_status", "resident_and_family_councils"]
NUMBERS = ["number_of_certified_beds", "average_number_of_residents_per_day", "overall_rating", "staffing_rating",
           "rn_staffing_rating", "qm_rating"]
NUMBER_COLUMNS = {
    "provider_info": NUMBERS,
    "penalties": ["fine_amount"],
    "survey_summary": ["deficiency_count", "complaint_count", "revisit_count", "fire_deficiency_count"],
    "vbp_performance": ["performance_score", "incentive_payment_multiplier"],
    "qm_claims": ["score"],
    "qm_mds": ["score"],
    "state_averages": ["state_mean", "state_std", "us_mean", "us_std"],
}
DATE_COLUMNS = {"penalties": "penalty_date", "health_citations": "survey_date", "qm_claims": "period_end_date",
                "qm_mds": "period_end_date"}
WINDOW_START = dt.date(2022, 10, 16)


def key(row):
    digits = re.search("[0-9]+", row["cms_certification_number_ccn"] or "")
    return digits and digits[0][-6:].zfill(6)


def read(text):
    return None if text in READER_MARKERS else text


def number(text):
    text = re.sub("[,$%]", "", text or "").strip()
    return float(text) if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text) else None


def tidy(text):
    text = re.sub("[\u200b-\u200d\ufeff]", "", unicodedata.normalize("NFKD", text or ""))
    return " ".join(text.split()).translate(str.maketrans("‘’“”", "''\"\""))


def clean(text):
    return None if tidy(text) in EMPTY_WORDS else tidy(text)


def state(text):
    code = (clean(text) or "").upper()
    return code if code in US_STATE_CODES else None


def day(text):
    for shape, layout in ((r"\d{4}-\d\d-\d\d", "%Y-%m-%d"), (r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", "%Y-%m-%d %H:%M:%S"),
                          (r"\d\d?/\d\d?/\d{4}", "%m/%d/%Y"), (r"\d{8}", "%Y%m%d")):
        if re.fullmatch(shape, text or ""):
            try:
                return dt.datetime.strptime(text, layout).date()
            except ValueError:
                return None
    return None


def weight(code):
    letter = re.search("[A-L]", (read(code) or "").upper())
    return (1, 2, 4, 8)["ABCDEFGHIJKL".index(letter[0]) // 3] if letter else 0


def total(values):
    """Sum of the values that are there; None if there are none, as in SQL."""
    values = [v for v in values if v is not None]
    return sum(values) if values else None


def mean(values):
    values = [v for v in values if v is not None]
    return fmean(values) if values else None


class Extracts:
    """The extracts of one folder as lists of rows, and the results of jobs over them."""

    def __init__(self, spark, folder):
        self.spark, self.folder = spark, folder

    def rows(self, table):
        return pq.read_table(os.path.join(self.folder, f"{table}.parquet")).to_pylist()

    def job(self, name):
        return [row.asDict() for row in getattr(jobs, name)(self.spark, self.folder).collect()]

    def by_ccn(self, name):
        return {row["ccn"]: row for row in self.job(name)}

    def roster(self):
        first = {}
        for row in sorted(self.rows("provider_info"), key=lambda row: row["line_no"]):
            if key(row):
                first.setdefault(key(row), row)
        return first


def roster_clean(x):
    for ccn, row in x.roster().items():
        yield ({"ccn": ccn, "line_no": row["line_no"], "state": state(row["state"]), "processing_date": row["processing_date"]}
               | {c: clean(read(row[c])) for c in TEXTS} | {c: number(row[c]) for c in NUMBERS})


def county_frequencies(x):
    counties = Counter(row["county"] for row in roster_clean(x))
    return [{"county": county, "facilities": n} for county, n in counties.items() if county is not None]


def state_centered_numerics(x):
    rows = list(roster_clean(x))
    values = defaultdict(list)
    for row in rows:
        for c in NUMBERS:
            if row[c] is not None:
                values[row["state"], c].append(row[c])
    for row in rows:
        yield {"ccn": row["ccn"], "state": row["state"]} | {
            c: None if row["state"] is None or row[c] is None else row[c] - median(values[row["state"], c]) for c in NUMBERS}


def measure_benchmark_zscores(x):
    states = {ccn: state(row["state"]) for ccn, row in x.roster().items()}
    published = {(row["state"], row["measure_id"]): row for row in x.rows("state_averages")}
    lower = {row["measure_id"] for row in x.rows("measure_direction") if row["direction"] == "lower_is_better"}
    scores = defaultdict(lambda: ([], []))
    for row in x.job("latest_measure_values"):
        own = published.get((states.get(row["ccn"]), row["measure_id"]), {})
        for scope, out in zip(("state", "us"), scores[row["ccn"]]):
            average, deviation = number(own.get(f"{scope}_mean")), number(own.get(f"{scope}_std"))
            if None not in (row["value"], average) and deviation:
                out.append((row["value"] - average) / deviation * (-1 if row["measure_id"] in lower else 1))
    return [{"ccn": ccn, "qm_domain_z_state": mean(own), "qm_domain_z_us": mean(us)} for ccn, (own, us) in scores.items()]


def facility_profile(x):
    parts = [(x.by_ccn(name), columns) for name, columns in {
        "penalty_rollup": ["penalty_events_36mo", "total_fines_usd_36mo", "had_any_payment_denial"],
        "survey_recency": ["last_health_survey_date", "days_since_last_health_survey"],
        "citation_severity_rate": ["severity_rate_per_100_beds"],
        "vbp_multiplier": ["vbp_incentive_multiplier"]}.items()]
    parts.append(({row["ccn"]: row for row in measure_benchmark_zscores(x)}, ["qm_domain_z_state", "qm_domain_z_us"]))
    for row in roster_clean(x):
        yield {c: row[c] for c in ("ccn", "state", "number_of_certified_beds")} | {
            c: part.get(row["ccn"], {}).get(c) for part, columns in parts for c in columns}


def top_severity_by_state(x):
    states = {ccn: state(row["state"]) for ccn, row in x.roster().items()}
    rated = defaultdict(list)
    for row in x.job("citation_severity_rate"):
        if row["severity_rate_per_100_beds"] is not None and states.get(row["ccn"]):
            rated[states[row["ccn"]]].append((-row["severity_rate_per_100_beds"], row["ccn"]))
    return [{"state": code, "rank": rank, "ccn": ccn, "severity_rate_per_100_beds": -rate}
            for code, rates in rated.items() for rank, (rate, ccn) in enumerate(sorted(rates)[:10], 1)]


def deficiency_tag_catalog(x):
    tags = defaultdict(list)
    for row in x.rows("health_citations"):
        tags[row["deficiency_prefix"].strip() + row["deficiency_tag_number"].strip()].append(row)
    for tag, rows in tags.items():
        yield {"tag": tag, "citations": len(rows), "facilities": len({key(row) for row in rows} - {None}),
               "mean_weight": fmean(weight(row["scope_severity_code"]) for row in rows),
               "descriptions": sorted({clean(read(row["deficiency_description"])) for row in rows} - {None})}


def chain_penalty_summary(x):
    penalties = defaultdict(list)
    for row in x.rows("penalties"):
        if (day(row["penalty_date"]) or WINDOW_START) >= WINDOW_START:
            penalties[key(row)].append(number(row["fine_amount"]))
    chains = defaultdict(list)
    for ccn, row in x.roster().items():
        chains[tidy(row["parent_organization_name"]).upper()].append((ccn, number(row["number_of_certified_beds"])))
    for chain, members in chains.items():
        if chain:
            fines = [fine for ccn, _ in members for fine in penalties[ccn]]
            yield {"chain": chain, "facilities": len(members), "beds": total(beds for _, beds in members),
                   "penalty_events": len(fines), "total_fines": total(fines) or 0.0}


def benchmark_gap(x):
    data = {(row["state"], row["measure_id"]): row for row in x.job("measure_peer_stats") if row["state"] != "US"}
    published = {(row["state"].strip().upper(), row["measure_id"]): number(row["state_mean"]) for row in x.rows("state_averages")}
    for pair in data.keys() | published.keys():
        own, other = data.get(pair, {"mean": None, "n": 0}), published.get(pair)
        yield {"state": pair[0], "measure_id": pair[1], "data_mean": own["mean"], "published_mean": other,
               "gap": None if None in (own["mean"], other) else own["mean"] - other, "facilities": own["n"]}


def state_quality_summary(x):
    penalties, severity, scores = map(x.by_ccn, ("penalty_rollup", "citation_severity_totals", "measure_peer_zscores"))
    states = defaultdict(list)
    for row in roster_clean(x):
        if row["state"]:
            states[row["state"]].append(row)
    for code, rows in states.items():
        def column(part, name):
            return [part.get(row["ccn"], {}).get(name) for row in rows]
        beds = total(row["number_of_certified_beds"] for row in rows)
        yield {"state": code, "facilities": len(rows), "beds": beds,
               "penalty_events": total(column(penalties, "penalty_events_36mo")) or 0,
               "total_fines": total(column(penalties, "total_fines_usd_36mo")) or 0.0,
               "severity_per_100_beds": (total(column(severity, "severity_weight_sum_36mo")) or 0) * 100 / beds if beds else None,
               "mean_z_us": mean(column(scores, "qm_domain_z_us"))}


def text_cleaning_changes(x):
    rows = x.rows("provider_info")
    for c in TEXTS:
        values = [row[c] for row in rows if row[c] is not None]
        yield {"column_name": c, "present": len(values), "changed": sum(clean(v) not in (None, v) for v in values),
               "nulled": sum(clean(v) is None for v in values), "non_ascii": sum(not v.isascii() for v in values)}


def state_code_audit(x):
    spellings = Counter(row["state"] for row in x.rows("provider_info"))
    return [{"raw_state": raw, "rows": n} for raw, n in spellings.items() if raw is not None and not state(raw)]


def numeric_parse_audit(x):
    for table, columns in NUMBER_COLUMNS.items():
        rows = x.rows(table)
        for c in columns:
            values = [row[c] for row in rows if read(row[c]) is not None]
            yield {"table_name": table, "column_name": c, "present": len(values),
                   "failed": sum(number(v) is None for v in values)}


def late_arrival_report(x):
    for table, column in DATE_COLUMNS.items():
        years = defaultdict(list)
        for row in x.rows(table):
            arrival, event = row["received_at"].date(), day(row[column])
            years[arrival.year].append(event and (arrival - event).days)
        for year, lags in years.items():
            dated = [lag for lag in lags if lag is not None]
            yield {"table_name": table, "arrival_year": year, "rows": len(lags), "dated": len(dated),
                   "late": sum(lag > 365 for lag in dated), "max_lag_days": max(dated, default=None)}


def roster_duplicate_conflicts(x):
    copies = defaultdict(list)
    for row in x.rows("provider_info"):
        copies[key(row)].append(row)
    for ccn, rows in copies.items():
        if ccn and len(rows) > 1:
            lines = [row["line_no"] for row in rows]
            beds = {number(row["number_of_certified_beds"]) for row in rows} - {None}
            names = {tidy(row["provider_name"]) for row in rows if row["provider_name"] is not None}
            yield {"ccn": ccn, "rows": len(rows), "first_line_no": min(lines), "last_line_no": max(lines),
                   "bed_values": len(beds), "name_values": len(names), "conflict": len(beds) > 1 or len(names) > 1}


RECOMPUTED = [roster_clean, county_frequencies, state_centered_numerics, measure_benchmark_zscores, facility_profile,
              top_severity_by_state, deficiency_tag_catalog, chain_penalty_summary, benchmark_gap, state_quality_summary,
              text_cleaning_changes, state_code_audit, numeric_parse_audit, late_arrival_report, roster_duplicate_conflicts]


@pytest.mark.parametrize("expected", RECOMPUTED, ids=lambda f: f.__name__)
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_job_equals_recomputation(spark, data_root, which, expected):
    extracts = Extracts(spark, os.path.join(data_root, which))
    got, want = extracts.job(expected.__name__), list(expected(extracts))
    assert want and got[0].keys() == want[0].keys()
    got, want = (rows_of(rows, sorted(want[0]), 6) for rows in (got, want))
    assert len(got) == len(want)
    assert not [pair for pair in zip(got, want) if pair[0] != pair[1]][:5]
