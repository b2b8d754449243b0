"""Data-quality audits of the raw extracts: markers, parse failures, repeats, keys, rules.

Each audit is one aggregate pass per table (column-wise counts are computed together and
unpivoted afterwards), so profiling costs about one scan of every extract.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from rosterkit.functions import (
    clean_text, derive_key, nfkd, numeric_parses, parse_date, parse_flag, raw_identifier,
    reader_nulls, severity_letter, severity_weight, utc_date,
)
from rosterkit.functions._cols import literals, quoted, sql_string
from rosterkit.functions.codes import US_STATE_CODES
from rosterkit.functions.text import CSV_NA_MARKERS, READER_NULL_MARKERS, WHITESPACE_RUN, ZERO_WIDTH_MARKS
from rosterkit.operators.headers import snake_case_map
from rosterkit.operators.quality import check_codes, check_column_order, check_dates, check_keys, check_ranges, rule_counts
from rosterkit.operators.roles import TABLE_ROLES, table_roles
from rosterkit.plans.facility import keyed, roster_core

FACT_TABLES = ("penalties", "survey_dates", "survey_summary", "health_citations", "vbp_performance",
               "qm_claims", "qm_mds")


def _unpivot(row_df: DataFrame, table: str, names: Sequence[str], metrics: Sequence[str]) -> DataFrame:
    """Turn a one-row aggregate with ``<metric>__<column>`` fields into one row per column.

    One ``stack`` expression does it, so a table with many columns costs one expression.
    """
    rows = ", ".join(", ".join([sql_string(c), *[quoted(f"{m}__{c}") for m in metrics]]) for c in names)
    out_cols = ", ".join(quoted(m) for m in metrics)
    stacked = row_df.selectExpr(f"stack({len(names)}, {rows}) AS (column_name, {out_cols})")
    return stacked.select(F.lit(table).alias("table_name"), "column_name", *metrics)


def _union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def null_marker_counts(tables: dict[str, DataFrame], names: Sequence[str]) -> DataFrame:
    """Per text column: rows, true nulls, and values equal to one of the CSV reader markers."""
    parts = []
    markers = ", ".join(sql_string(m) for m in CSV_NA_MARKERS)
    for t in names:
        df = tables[t]
        cols = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
        aggs = [F.expr(f"count(1) AS {quoted('rows__' + c)}") for c in cols]
        aggs += [F.expr(f"count_if({quoted(c)} IS NULL) AS {quoted('nulls__' + c)}") for c in cols]
        aggs += [F.expr(f"count_if({quoted(c)} IN ({markers})) AS {quoted('markers__' + c)}") for c in cols]
        parts.append(_unpivot(df.agg(*aggs), t, cols, ["rows", "nulls", "markers"]))
    return _union_all(parts)


def header_snake_case(spark: SparkSession, tables: dict[str, DataFrame], names: Sequence[str]) -> DataFrame:
    """Per column of each table, in schema order: raw header and its snake-case name."""
    rows = []
    for t in names:
        mapping = snake_case_map(tables[t].columns)
        rows += [(t, i + 1, c, mapping[c]) for i, c in enumerate(tables[t].columns)]
    return spark.createDataFrame(rows, "table_name string, position int, raw_name string, clean_name string")


def column_roles(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Which source column plays each role in each extract, one row per (table, role, column)."""
    rows = []
    for t, df in tables.items():
        if t not in TABLE_ROLES:
            continue
        for role, found in table_roles(t, df.columns).items():
            cols = found if isinstance(found, list) else [found]
            for c in cols:
                rows.append((t, role, c))
    return spark.createDataFrame(rows, "table_name string, role string, column_name string")


def text_cleaning_changes(provider_info: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per text column: present values, values cleaning changes, values it nulls, non-ASCII values."""
    aggs = []
    for c in cols:
        raw, cleaned = F.col(c), clean_text(c)
        aggs += [F.count(raw).alias(f"present__{c}"),
                 F.count_if(raw.isNotNull() & cleaned.isNotNull() & (cleaned != raw)).alias(f"changed__{c}"),
                 F.count_if(raw.isNotNull() & cleaned.isNull()).alias(f"nulled__{c}"),
                 F.count_if(raw.rlike("[^\\x00-\\x7F]")).alias(f"non_ascii__{c}")]
    return (_unpivot(provider_info.agg(*aggs), "provider_info", cols, ["present", "changed", "nulled", "non_ascii"])
            .drop("table_name"))


def state_code_audit(provider_info: DataFrame) -> DataFrame:
    """Raw state spellings that validation turns into null, with their row counts."""
    rows = provider_info.where(F.col("state").isNotNull())
    cleaned = F.upper(clean_text("state"))
    bad = rows.where(cleaned.isNull() | ~cleaned.isin(*literals(US_STATE_CODES)))
    return bad.groupBy(F.col("state").alias("raw_state")).agg(F.count(F.lit(1)).alias("rows"))


def denial_flag_values(penalties: DataFrame) -> DataFrame:
    """Every raw payment-denial spelling (null included), its rows and the flag it yields."""
    r = table_roles("penalties", penalties.columns)
    counts = penalties.groupBy(F.col(r["flag"]).alias("raw_value")).agg(F.count(F.lit(1)).alias("rows"))
    return counts.withColumn("flag", parse_flag("raw_value"))


def severity_code_audit(citations: DataFrame) -> DataFrame:
    """Every raw scope-and-severity spelling (null included), its rows, letter and weight."""
    r = table_roles("health_citations", citations.columns)
    counts = citations.groupBy(F.col(r["severity"]).alias("raw_value")).agg(F.count(F.lit(1)).alias("rows"))
    return counts.select("raw_value", "rows", severity_letter("raw_value").alias("letter"),
                         severity_weight("raw_value").alias("weight"))


def ccn_key_collisions(tables: dict[str, DataFrame], names: Sequence[str]) -> DataFrame:
    """Derived keys reached from two or more distinct raw identifiers, across all extracts."""
    parts = []
    for t in names:
        src = table_roles(t, tables[t].columns)["key"]
        parts.append(tables[t].select(F.col(src).alias("raw")))
    raw = _union_all(parts)
    keyed_rows = raw.select(derive_key("raw").alias("ccn"), raw_identifier("raw").alias("ident"))
    out = (keyed_rows.where(F.col("ccn").isNotNull()).groupBy("ccn")
           .agg(F.count_distinct("ident").alias("idents"), F.count(F.lit(1)).alias("rows")))
    return out.where(F.col("idents") >= 2)


def _present(c: str):
    return F.col(c).isNotNull() & ~F.col(c).isin(*literals(READER_NULL_MARKERS))


def date_parse_audit(tables: dict[str, DataFrame], columns: dict[str, Sequence[str]], as_of: dt.date) -> DataFrame:
    """Per date column: present values, values that fail to parse, parsed dates after ``as_of``."""
    parts = []
    for t, cols in columns.items():
        df = tables[t]
        aggs = []
        for c in cols:
            d = parse_date(c)
            aggs += [F.count_if(_present(c)).alias(f"present__{c}"),
                     F.count_if(_present(c) & d.isNull()).alias(f"failed__{c}"),
                     F.count_if(d > F.lit(as_of)).alias(f"future__{c}")]
        parts.append(_unpivot(df.agg(*aggs), t, cols, ["present", "failed", "future"]))
    return _union_all(parts)


def numeric_parse_audit(tables: dict[str, DataFrame], columns: dict[str, Sequence[str]]) -> DataFrame:
    """Per numeric column: present values and values that are not plain decimals."""
    parts = []
    for t, cols in columns.items():
        df = tables[t]
        aggs = []
        for c in cols:
            aggs += [F.count_if(_present(c)).alias(f"present__{c}"),
                     F.count_if(_present(c) & ~numeric_parses(c)).alias(f"failed__{c}")]
        parts.append(_unpivot(df.agg(*aggs), t, cols, ["present", "failed"]))
    return _union_all(parts)


def repeated_row_counts(tables: dict[str, DataFrame], names: Sequence[str]) -> DataFrame:
    """Per table: rows, distinct rows (nulls equal), repeats and the largest copy count."""
    parts = []
    for t in names:
        df = tables[t]
        groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
        parts.append(groups.agg(
            F.lit(t).alias("table_name"),
            F.coalesce(F.sum("copies"), F.lit(0)).cast("long").alias("rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.coalesce(F.max("copies"), F.lit(0)).cast("long").alias("max_copies"),
        ).select("table_name", "rows", "distinct_rows", (F.col("rows") - F.col("distinct_rows")).alias("repeated"),
                 "max_copies"))
    return _union_all(parts)


def late_arrival_report(tables: dict[str, DataFrame], event_dates: dict[str, str],
                        late_days: int = 365) -> DataFrame:
    """Per table and UTC arrival year: rows, dated rows, rows arriving over a year late, max lag."""
    parts = []
    for t, c in event_dates.items():
        df = tables[t]
        arrival = utc_date("received_at")
        lag = F.datediff(arrival, parse_date(c))
        rows = df.select(F.year(arrival).alias("arrival_year"), lag.alias("lag"))
        parts.append(rows.groupBy("arrival_year").agg(
            F.count(F.lit(1)).alias("rows"),
            F.count("lag").alias("dated"),
            F.count_if(F.col("lag") > late_days).alias("late"),
            F.max("lag").alias("max_lag_days"),
        ).select(F.lit(t).alias("table_name"), "arrival_year", "rows", "dated", "late", "max_lag_days"))
    return _union_all(parts)


def unrostered_activity(tables: dict[str, DataFrame], names: Sequence[str]) -> DataFrame:
    """Per fact table: keyed rows and facilities, and those naming a facility off the roster."""
    pi = tables["provider_info"]
    roster_keys = (pi.select(keyed(pi, "provider_info").alias("ccn")).where(F.col("ccn").isNotNull())
                   .distinct().withColumn("_on_roster", F.lit(True)))
    parts = []
    for t in names:
        df = tables[t]
        # Count rows per facility first: the join then sees one row per facility.
        per_key = (df.select(keyed(df, t).alias("ccn")).where(F.col("ccn").isNotNull())
                   .groupBy("ccn").agg(F.count(F.lit(1)).alias("n")))
        j = per_key.join(roster_keys, "ccn", "left")
        orphan = F.col("_on_roster").isNull()
        parts.append(j.agg(
            F.lit(t).alias("table_name"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows"),
            F.coalesce(F.sum(F.when(orphan, F.col("n"))), F.lit(0)).cast("long").alias("orphan_rows"),
            F.count(F.lit(1)).alias("facilities"),
            F.count_if(orphan).alias("orphan_facilities"),
        ))
    return _union_all(parts)


def spacing_normalized(c) -> "F.Column":
    """NFKD, zero-width marks deleted, white-space runs collapsed, trimmed; case and quotes kept."""
    s = F.regexp_replace(nfkd(c), ZERO_WIDTH_MARKS, "")
    return F.trim(F.regexp_replace(s, WHITESPACE_RUN, " "))


def roster_duplicate_conflicts(provider_info: DataFrame) -> DataFrame:
    """Facilities delivered more than once, and whether the copies disagree on beds or name."""
    from rosterkit.functions import parse_number
    rows = provider_info.withColumn("ccn", keyed(provider_info, "provider_info")).where(F.col("ccn").isNotNull())
    # Names are normalized only for keys seen twice, so the Unicode step skips the rest.
    repeated = (rows.groupBy("ccn").agg(F.count(F.lit(1)).alias("rows"))
                .where(F.col("rows") >= 2))
    dup_rows = rows.join(repeated, "ccn", "left_semi")
    out = dup_rows.groupBy("ccn").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("line_no").alias("first_line_no"),
        F.max("line_no").alias("last_line_no"),
        F.count_distinct(parse_number("number_of_certified_beds")).alias("bed_values"),
        F.count_distinct(spacing_normalized("provider_name")).alias("name_values"),
    )
    return out.withColumn("conflict", (F.col("bed_values") > 1) | (F.col("name_values") > 1))


ROSTER_RANGES = {
    "number_of_certified_beds": (0, None),
    "average_number_of_residents_per_day": (0, None),
    "overall_rating": (1, 5), "staffing_rating": (1, 5), "rn_staffing_rating": (1, 5), "qm_rating": (1, 5),
}
ROSTER_RANGE_NAMES = {"number_of_certified_beds": "beds_nonnegative",
                      "average_number_of_residents_per_day": "residents_nonnegative"}
DATE_RULES = (("health_survey_date_not_future", "survey_dates", "health_survey_date"),
              ("penalty_date_not_future", "penalties", "penalty_date"),
              ("citation_date_not_future", "health_citations", "survey_date"))


def roster_quality_checks(tables: dict[str, DataFrame], as_of: dt.date) -> DataFrame:
    """Violations of the data-quality rules: keys, ranges, bed consistency, state codes, dates.

    Counts only; nothing is changed. Key rules run over raw roster rows, value rules over
    the cleaned roster (first row per facility), date rules over every row of their table.
    """
    pi = tables["provider_info"]
    src = table_roles("provider_info", pi.columns)["key"]
    parts = [rule_counts(pi, check_keys(src, derive_key(src)))]
    roster = roster_core(pi, keep_raw_state=True)
    state = clean_text("raw_state")
    value_rules = [*check_ranges(ROSTER_RANGES, ROSTER_RANGE_NAMES),
                   check_column_order("average_number_of_residents_per_day", "number_of_certified_beds",
                                      "residents_within_beds"),
                   check_codes(F.upper(state), US_STATE_CODES, "state_valid")]
    parts.append(rule_counts(roster, value_rules))
    for rule, table, column in DATE_RULES:
        if table in tables:
            parts.append(rule_counts(tables[table], check_dates([parse_date(column)], as_of, [rule])))
    return _union_all(parts)


def run_report(provider_info: DataFrame, features: DataFrame) -> DataFrame:
    """One-row build summary: raw roster rows, rows without a key, facilities, feature rows."""
    ccn = keyed(provider_info, "provider_info")
    raw = provider_info.select(F.lit(1).alias("provider_row"), ccn.alias("ccn"), F.lit(0).alias("feature_row"))
    feat = features.select(F.lit(0).alias("provider_row"), F.lit(None).cast("string").alias("ccn"),
                           F.lit(1).alias("feature_row"))
    both = raw.unionByName(feat)
    return both.agg(F.count_if(F.col("provider_row") == 1).alias("provider_rows"),
                    F.count_if((F.col("provider_row") == 1) & F.col("ccn").isNull()).alias("null_key_rows"),
                    F.count_distinct("ccn").alias("roster_facilities"),
                    F.count_if(F.col("feature_row") == 1).alias("feature_rows"))
