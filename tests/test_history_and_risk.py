"""Facility versions, profile updates and penalty risk on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import math

from rosterkit.plans import history, jobs, risk

AUGUST, SEPTEMBER = dt.date(2025, 8, 1), dt.date(2025, 9, 1)
ROSTER = "ccn string, provider_name string, parent_organization_name string, ownership_type string, number_of_certified_beds double"


def found(df):
    return sorted((tuple(row) for row in df.collect()), key=repr)


def test_versions_of_facilities(spark):
    before = spark.createDataFrame([("1", "A", None, "x", 10.0), ("2", "B", "P", "x", 20.0), ("3", "C", "P", "x", None)], ROSTER)
    now = spark.createDataFrame([("1", "A", None, "x", 10.0), ("2", "b", "P", "x", 20.0), ("4", "D", None, None, None)], ROSTER)
    first = history.first_versions(before, AUGUST)
    merged = history.merge_month(first, now, SEPTEMBER)
    assert found(merged.select("ccn", "valid_from", "valid_to", "provider_name")) == [
        ("1", AUGUST, None, "A"), ("2", AUGUST, SEPTEMBER, "B"), ("2", SEPTEMBER, None, "b"),
        ("3", AUGUST, SEPTEMBER, "C"), ("4", SEPTEMBER, None, "D")]
    assert found(history.merge_month(merged, now, SEPTEMBER)) == found(merged)
    assert found(history.merge_month(merged, before, AUGUST)) == found(merged)


def test_profile_update(spark):
    schema = "ccn string, state string, fines double, days_since_last_health_survey int"
    old = spark.createDataFrame([("1", "AL", 1.0, 5), ("2", "AL", None, 5), ("3", "AL", 1.0, 5)], schema)
    new = spark.createDataFrame([("1", "AL", 1.0 + 1e-9, 35), ("2", None, 0.0, 35), ("4", "CA", 1.0, 1)], schema)
    changes = history.profile_changes(old, new)
    assert found(changes) == [("2", "changed", ["fines", "state"]), ("3", "removed", []), ("4", "added", [])]
    updated = history.apply_changes(old, new, changes)
    assert found(history.profile_changes(updated, new)) == []
    assert found(updated.select("ccn", "days_since_last_health_survey")) == [("1", 35), ("2", 35), ("4", 1)]


def risk_tables(spark, late):
    """Two facilities; ``late`` adds rows that arrived after the date under test."""
    def rows(data, names):
        schema = ", ".join(f"{n} {'timestamp' if n == 'received_at' else 'long' if n == 'line_no' else 'string'}" for n in names)
        return spark.createDataFrame(data, schema)
    on_time, after = dt.datetime(2022, 9, 30, 23, 59, tzinfo=dt.timezone.utc), dt.datetime(2022, 10, 1, tzinfo=dt.timezone.utc)
    measures = ["line_no", "ccn", "measure_id", "score", "period_end_date", "received_at"]
    claims = [(1, "000001", "M", "1", "2022-01-01", on_time), (2, "000002", "M", "3", "2022-01-01", on_time)]
    return {
        "provider_info": rows([(1, "000001", "AL", "9"), (2, "000002", "AL", "9")], ["line_no", "ccn", "state", "number_of_certified_beds"]),
        "penalties": rows([("000001", "2022-01-01", "100", "Y", on_time), ("000001", None, "10", None, on_time),
                           ("000001", "2019-01-01", "7", None, on_time)] + late * [("000001", "2022-02-01", "5", None, after),
                           ("000002", "2023-09-30", None, None, after)],
                          ["ccn", "penalty_date", "fine_amount", "payment_denial", "received_at"]),
        "health_citations": rows([("000002", "2022-01-01", "J", on_time)] + late * [("000002", "2022-01-01", "J", after)],
                                 ["ccn", "survey_date", "scope_severity_code", "received_at"]),
        "qm_claims": rows(claims + late * [(3, "000001", "M", "9", "2022-06-01", after)], measures),
        "qm_mds": rows([], measures),
        "measure_direction": spark.createDataFrame([("M", "lower_is_better")], "measure_id string, direction string"),
    }


def test_panel_knows_only_what_had_arrived(spark):
    date = dt.date(2022, 9, 30)
    early, late = (found(risk.risk_panel(risk_tables(spark, n), [date])) for n in (0, 1))
    assert [row[:5] for row in late] == [("000001", date, 2, 110.0, 1), ("000002", date, 0, 0.0, 0)]
    assert [row[:-1] for row in early] == [row[:-1] for row in late]
    assert late[0][5] == 0 and late[1][5] > 0 and late[0][6] > 0 > late[1][6]
    assert [row[-1] for row in early] == [0, 0] and [row[-1] for row in late] == [0, 1]


def test_risk_is_the_regularized_optimum(spark):
    schema = ("ccn string, penalty_events_36mo long, total_fines_usd_36mo double, had_any_payment_denial int, "
              "severity_weight_sum_36mo double, qm_domain_z_us double, penalized_next_year int")
    rows = [(str(i), i % 4, 1.0, 0, None, None, int(i % 4 > 1 or i % 5 == 0)) for i in range(40)]
    panel = spark.createDataFrame(rows, schema)
    risks = dict(found(risk.risk_scores(panel, panel)))
    mean, sd = 1.5, math.sqrt(1.25)
    x = [(r[1] - mean) / sd for r in rows]
    weight = (math.log(risks["3"] / (1 - risks["3"])) - math.log(risks["0"] / (1 - risks["0"]))) * sd / 3
    errors = [risks[r[0]] - r[-1] for r in rows]
    assert abs(sum(errors)) / 40 < 1e-6
    assert abs(sum(e * v for e, v in zip(errors, x)) / 40 + 2 * risk.WEIGHT_PENALTY * weight) < 1e-6
    same = panel.withColumn("penalized_next_year", panel.had_any_payment_denial)
    assert {r for _, r in found(risk.risk_scores(same, panel))} == {0.0}


def test_manifest_and_report_fit_the_feature_table(spark, odd_dir):
    features = jobs.facility_feature_table(spark, odd_dir)
    names = jobs.feature_manifest(spark, odd_dir).orderBy("position").collect()
    assert [row.feature for row in names] == features.columns
    assert jobs.run_report(spark, odd_dir).first()["feature_rows"] == features.count()
