"""Case review: what preceded inspections and penalties, repeated problems, and totals that drill down."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window, functions as F

from rosterkit.functions import parse_date, reader_nulls, utc_date
from rosterkit.functions._cols import strip
from rosterkit.functions.text import CSV_NA_MARKERS
from rosterkit.operators.events import DAYS_PER_MONTH
from rosterkit.operators.features import quoted
from rosterkit.operators.headers import promote_date_columns
from rosterkit.operators.joins import last_known, preceding
from rosterkit.operators.records import latest_per_key
from rosterkit.operators.roles import table_roles
from rosterkit.plans import facility as fac
from rosterkit.plans.reports import chain_members
from rosterkit.sources.sinks import cut_lineage

SERIOUS_WEIGHTS = (4, 8)
SPELL_GAP = 15 * DAYS_PER_MONTH
SKETCH_BITS = 14  # distinct counts are off by 0.8% (one standard error)


def inspection_readings(citations: DataFrame, measures: DataFrame, as_of: dt.date) -> DataFrame:
    """(ccn, survey_date, serious, measure_id, value): each inspection with the measures known before it.

    ``measures`` are long measure rows with ``received_at``. A measure is known by the row with
    the latest period among those received on an earlier day; if its value is null, there is no
    reading. Both sides are reduced to one row per day first, so a facility with very many rows
    stays small.
    """
    dated = fac.citation_events(citations).where(F.col("ccn").isNotNull() & (F.col("survey_date") <= F.lit(as_of)))
    inspections = dated.groupBy("ccn", "survey_date").agg(F.max(F.col("weight").isin(*SERIOUS_WEIGHTS)).alias("serious"))
    rows = measures.where(F.col("ccn").isNotNull()).withColumn("received", utc_date("received_at"))
    rank = [F.col("source") == "mds", F.col("line_no")]
    daily = cut_lineage(latest_per_key(rows.select("ccn", "measure_id", "received", "value", "period_end", "source", "line_no"),
                                       ["ccn", "measure_id", "received"], "period_end", rank))
    asked = inspections.join(daily.select("ccn", "measure_id").distinct(), "ccn")
    order = [F.col("period_end").isNotNull(), F.col("period_end"), *rank]
    return last_known(asked, daily, ["ccn", "measure_id"], "survey_date", "received", order, ["value"]).where("value IS NOT NULL")


def warning_power(readings: DataFrame, measure_ids: DataFrame, signs: DataFrame) -> DataFrame:
    """Per measure, how often the worse of two values came before the serious one of two inspections.

    Equal values count half. The pairs are never formed: values are counted, then each serious
    inspection is credited with the others whose value is better.
    """
    signed = readings.join(F.broadcast(signs), "measure_id", "left")  # one row per measure
    badness = -F.coalesce("sign", F.lit(1)) * F.col("value")
    counts = signed.groupBy("measure_id", badness.alias("badness")).agg(
        F.count_if("serious").alias("serious"), F.count_if(~F.col("serious")).alias("other"))
    better = F.sum("other").over(Window.partitionBy("measure_id").orderBy("badness")) - F.col("other") / 2
    sums = counts.withColumn("won", F.col("serious") * better).groupBy("measure_id").agg(
        F.sum("serious").alias("serious"), F.sum("other").alias("other"), F.sum("won").alias("won"))
    pairs = F.col("serious").cast("double") * F.col("other")
    return measure_ids.distinct().join(sums, "measure_id", "left").select(
        "measure_id", F.coalesce(F.col("serious") + F.col("other"), F.lit(0)).alias("inspections"),
        F.coalesce("serious", F.lit(0)).alias("serious"), F.when(pairs > 0, F.col("won") / pairs).alias("warning_auc"))


def penalty_causes(penalties: DataFrame, citations: DataFrame, days: int = 90) -> DataFrame:
    """Per facility and penalty day: its penalties, and the citations of the ``days`` before."""
    fines = fac.penalty_events(penalties).where("ccn IS NOT NULL AND penalty_date IS NOT NULL").groupBy("ccn", "penalty_date").agg(
        F.count("*").alias("penalties"), F.coalesce(F.sum("fine_amount"), F.lit(0.0)).alias("total_fines"))
    cited = fac.citation_events(citations).where("ccn IS NOT NULL AND survey_date IS NOT NULL").groupBy("ccn", "survey_date").agg(
        F.count("*").alias("n"), F.sum("weight").alias("weight"))
    fines = cut_lineage(fines)
    found = preceding(fines.select("ccn", "penalty_date"), cited, ["ccn"], "penalty_date", "survey_date", days)
    sums = found.groupBy("ccn", "penalty_date").agg(
        F.sum("n").alias("citations"), F.sum("weight").cast("double").alias("severity_weight"), F.max("survey_date").alias("last_survey_date"))
    return fines.join(sums, ["ccn", "penalty_date"], "left").fillna(0, ["citations", "severity_weight"])


def tagged_citations(citations: DataFrame) -> DataFrame:
    """Typed citation rows with the deficiency's whole tag."""
    return fac.citation_events(citations.withColumn("tag", F.concat(strip("deficiency_prefix"), strip("deficiency_tag_number"))), keep=("tag",))


def cited_tags(citations: DataFrame) -> DataFrame:
    """(ccn, tag, survey_date, weight) of citations with a facility and a date."""
    return tagged_citations(citations).where("ccn IS NOT NULL AND survey_date IS NOT NULL").select("ccn", "tag", "survey_date", "weight")


def repeat_spells(citations: DataFrame, as_of: dt.date, gap: int = SPELL_GAP) -> DataFrame:
    """Spells in which a facility is cited for one deficiency at least twice, never more than ``gap`` days apart."""
    days = (cited_tags(citations).where(F.col("survey_date") <= F.lit(as_of))
            .groupBy("ccn", "tag", "survey_date").agg(F.max("weight").alias("weight")))
    in_order = Window.partitionBy("ccn", "tag").orderBy("survey_date")
    begins = F.coalesce(F.datediff("survey_date", F.lag("survey_date").over(in_order)) > gap, F.lit(True))
    spells = days.withColumn("begins", begins.cast("int")).withColumn("spell", F.sum("begins").over(in_order))
    return spells.groupBy("ccn", "tag", "spell").agg(
        F.min("survey_date").alias("first_date"), F.max("survey_date").alias("last_date"), F.count("*").alias("times_cited"),
        F.max("weight").cast("int").alias("worst_weight")).where("times_cited > 1").drop("spell")


def regional_totals(provider_info: DataFrame, penalties: DataFrame, as_of: dt.date, months: int = fac.LOOKBACK_MONTHS) -> DataFrame:
    """Totals of the nation, each state, county and facility from one pass over the facilities.

    ``level`` tells totals from the groups of facilities without a state or county.
    """
    roster = fac.clean_roster(provider_info, columns=["state", "county", "number_of_certified_beds"])
    facilities = (roster.withColumn("county", F.upper("county"))
                  .join(chain_members(provider_info).select("ccn", "chain"), "ccn", "left")
                  .join(fac.penalty_rollup(penalties, as_of, months), "ccn", "left"))
    levels = {"nation": [], "state": ["state"], "county": ["state", "county"], "facility": ["state", "county", "ccn"]}
    totals = facilities.groupingSets([[F.col(c) for c in names] for names in levels.values()], "state", "county", "ccn").agg(
        (F.grouping("state") + F.grouping("county") + F.grouping("ccn")).alias("folded"),
        F.count("*").alias("facilities"), F.countDistinct("chain").alias("chains"),
        F.coalesce(F.sum("number_of_certified_beds"), F.lit(0.0)).alias("beds"),
        F.coalesce(F.sum(f"penalty_events_{months}mo"), F.lit(0)).alias("penalty_events"),
        F.coalesce(F.sum(f"total_fines_usd_{months}mo"), F.lit(0.0)).alias("total_fines"))
    level = F.element_at(F.array(*map(F.lit, reversed(levels))), F.col("folded").cast("int") + 1)
    return totals.select(level.alias("level"), "state", "county", "ccn", "facilities", "chains", "beds", "penalty_events", "total_fines")


def monthly_sketches(citations: DataFrame) -> DataFrame:
    """(tag, month, cited): a mergeable summary of the facilities cited for each deficiency in each month."""
    return cited_tags(citations).groupBy("tag", F.trunc("survey_date", "month").alias("month")).agg(
        F.hll_sketch_agg("ccn", SKETCH_BITS).alias("cited"))


def spread_over_months(sketches: DataFrame, first: dt.date, last: dt.date, span: int = 12) -> DataFrame:
    """(tag, month, facilities): distinct facilities of the ``span`` months up to each month, from summaries alone."""
    months = F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 MONTH")))
    asked = sketches.select("tag").distinct().select("tag", months.alias("month"))
    reach = F.explode(F.sequence(F.lit(0), F.lit(span - 1)))
    merged = (sketches.withColumn("later", reach).select("tag", F.add_months("month", F.col("later")).alias("month"), "cited")
              .groupBy("tag", "month").agg(F.hll_sketch_estimate(F.hll_union_agg("cited")).cast("double").alias("facilities")))
    return asked.join(merged, ["tag", "month"], "left").fillna(0.0, ["facilities"])


DATE_WORDS = ("date", "survey", "start", "end")


def event_log(tables: dict[str, DataFrame]) -> DataFrame:
    """(source, ccn, event_date, details): every penalty and citation with all its other columns in a map.

    Columns that no job knows are kept too. Null markers are left out; text columns named like
    dates and holding at least one read yyyy-MM-dd.
    """
    logs = []
    for name, df in tables.items():
        roles = table_roles(name, df.columns)
        kinds = dict(df.dtypes)
        others = [c for c in df.columns if c not in (roles["key"], roles["date"])]
        candidates = [c for c in others if kinds[c] == "string" and any(word in c.lower() for word in DATE_WORDS)]
        dated = dict(promote_date_columns(df, candidates).dtypes)
        entries = []
        for c in others:
            value = F.col(quoted(c))
            if kinds[c] == "timestamp":
                second = F.pmod(F.floor(F.unix_micros(value) / 1_000_000), F.lit(86_400))
                clock = [F.lpad((F.floor(second / size) % 60).cast("string"), 2, "0") for size in (60, 1)]
                hour = F.lpad(F.floor(second / 3600).cast("string"), 2, "0")
                value = F.concat(utc_date(value).cast("string"), F.lit(" "), F.concat_ws(":", hour, *clock))
            elif kinds[c] == "string":
                value = parse_date(value).cast("string") if dated[c] == "date" else reader_nulls(value, CSV_NA_MARKERS)
            entries.append(F.struct(F.lit(c), value.cast("string").alias("value")))
        details = F.map_from_entries(F.filter(F.array(*entries), lambda entry: entry["value"].isNotNull()))
        logs.append(df.select(F.lit(name).alias("source"), fac.keyed(df, name).alias("ccn"),
                              parse_date(roles["date"]).alias("event_date"), details.alias("details")))
    out = logs[0]
    for log in logs[1:]:
        out = out.unionByName(log)
    return out
