"""URL filter: rules by host and path, and a tree of path templates for what no rule names.

Per host, positions of the path whose segments vary become wildcards, and every template is a
branch of the host's tree. Labelled examples are the urls that a rule decides and, of all others,
those whose page has been judged by its text. A branch whose share of blocked examples can't be
told from that of its siblings borrows their examples as well. It is rejected, with all that lies
below it, if its smoothed share of blocked examples is high enough, so branches without examples
are allowed unless they lie below a rejected one.

A null url, or one without ``://``, has an empty host and path and is allowed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LEAST_VARIETY = 5  # different segments from which on a position may be variable
ALIKE = 0.05  # highest chance that two urls share the segment at a variable position
PRIOR_URLS = 2.0  # examples, half of them blocked, that smooth each share
REJECT = 0.9
SIMILAR_Z = 1.96
LETTERS = 0.75  # least share of letters in the visible text of a page that isn't clutter
PARTS = 16  # tasks that the urls of one host are dealt out to


def host_of(url: Column) -> Column:
    host = F.regexp_extract(url, "(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, "(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def is_clutter(html: Column) -> Column:
    """Whether too little of a page's visible text is letters; null for a null page."""
    text = F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1>|<[^>]*>|\s+", "")
    return F.length(F.regexp_replace(text, r"\P{L}+", "")) < LETTERS * F.length(text)


def matching_rule(rules: list[tuple[str, str, str]]) -> tuple[Column, Column]:
    """The longest of the rules (verdict, host, path) that fits, and its verdict; else null.

    A rule fits its host and all subdomains if the url's path begins with the rule's.
    """
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for says, host, path in sorted(rules, key=lambda rule: (len(rule[1] + rule[2]), len(rule[1]))):
        fits = F.concat(F.lit("."), F.col("host")).endswith(f".{host}") & F.col("path").startswith(path)
        name = F.when(fits, host + path).otherwise(name)
        verdict = F.when(fits, says).otherwise(verdict)
    return name, verdict


def join_dealt_out(urls: DataFrame, table: DataFrame, keys: list[str], by: str) -> DataFrame:
    """Left-join a table with few rows for each host, so that a very common host isn't one task's work."""
    parts = F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1)))
    dealt = urls.withColumn("part", F.pmod(F.xxhash64(by), F.lit(PARTS)).cast("int"))
    return dealt.join(table.withColumn("part", parts), [*keys, "part"], "left").drop("part")


def rejected_templates(urls: DataFrame) -> DataFrame:
    """(host, template) of the branches to reject; ``urls`` has host, segments and blocked (0, 1, null)."""
    paths = urls.groupBy("host", "segments").agg(
        F.count("*").alias("urls"), F.count("blocked").alias("n"), F.coalesce(F.sum("blocked"), F.lit(0)).alias("bad"))
    variable = variable_positions(paths)
    templates = (join_dealt_out(paths, variable, ["host"], "segments").withColumn("template", template())
                 .groupBy("host", "template").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad")))
    branches = (templates.where(F.size("template") > 0)
                .select("host", F.explode(prefixes()).alias("template"), "n", "bad")
                .groupBy("host", "template").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
                .withColumn("stem", F.slice("template", 1, F.size("template") - 1)).where("n > 0"))
    stems = branches.groupBy("host", "stem").agg(F.sum("n").alias("all_n"), F.sum("bad").alias("all_bad"))
    n, bad, rest, rest_bad = F.col("n"), F.col("bad"), F.col("all_n") - F.col("n"), F.col("all_bad") - F.col("bad")
    share = F.col("all_bad") / F.col("all_n")
    spread = F.sqrt(share * (1 - share) * (1 / n + 1 / F.greatest(rest, F.lit(1))))
    similar = (rest > 0) & (F.abs(bad / n - rest_bad / F.greatest(rest, F.lit(1))) <= SIMILAR_Z * spread)
    purity = (F.when(similar, F.col("all_bad")).otherwise(bad) + PRIOR_URLS / 2) \
        / (F.when(similar, F.col("all_n")).otherwise(n) + PRIOR_URLS)
    return branches.join(stems, ["host", "stem"]).where(purity >= REJECT).select("host", "template")


def prefixes() -> Column:
    """The template, which isn't empty, and all branches that it lies below."""
    return F.transform(F.sequence(F.lit(1), F.size("template")), lambda i: F.slice("template", 1, i))


def variable_positions(paths: DataFrame) -> DataFrame:
    """(host, variable): the positions at which a host's paths vary.

    The chance that two urls share a segment doesn't depend on how many urls the host has.
    """
    places = (paths.select("host", F.posexplode("segments").alias("place", "segment"), "urls")
              .groupBy("host", "place", "segment").agg(F.sum("urls").alias("urls"))
              .groupBy("host", "place").agg(F.count("*").alias("kinds"), F.sum(F.col("urls").cast("double")).alias("urls"),
                   F.sum(F.col("urls").cast("double") * (F.col("urls") - 1)).alias("alike")))
    vary = (F.col("kinds") >= LEAST_VARIETY) & (F.col("alike") <= ALIKE * F.col("urls") * (F.col("urls") - 1))
    return places.where(vary).groupBy("host").agg(F.collect_list("place").alias("variable"))


def template() -> Column:
    """The segments with a wildcard at each variable position, and for each plain number."""
    return F.transform("segments", lambda segment, i: F.when(
        F.coalesce(F.array_contains("variable", i), F.lit(False)) | segment.rlike("^[0-9]+$"), "*").otherwise(segment))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]], unwanted: Column | None = None) -> DataFrame:
    """(page_id, host, path, rule, verdict) for each row of ``pages`` (page_id, url).

    ``unwanted`` is a condition on ``pages`` that makes examples of the urls without a rule; null
    where a page can't be judged.
    """
    name, verdict = matching_rule(rules)
    unwanted = F.lit(None) if unwanted is None else unwanted
    urls = (pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"),
                         unwanted.cast("int").alias("unwanted"))
            .withColumns({"rule": name, "ruled": verdict})
            .withColumn("segments", F.filter(F.split("path", "/"), lambda segment: segment != "")))
    blocked = F.when(F.col("ruled").isNotNull(), (F.col("ruled") == "block").cast("int")).otherwise(F.col("unwanted"))
    examples = urls.select("host", "segments", blocked.alias("blocked"))
    branches = rejected_templates(examples).withColumnRenamed("template", "branch")
    variable = variable_positions(examples.groupBy("host", "segments").agg(F.count("*").alias("urls")))
    open_urls = join_dealt_out(urls.where("rule IS NULL"), variable, ["host"], "page_id").withColumn("template", template())
    templates = open_urls.where(F.size("template") > 0).select("host", "template").distinct()
    rejected = (templates.withColumn("branch", F.explode(prefixes())).join(branches, ["host", "branch"], "left_semi")
                .select("host", "template").distinct().withColumn("rejected", F.lit(True)))
    judged = join_dealt_out(open_urls, rejected, ["host", "template"], "page_id").withColumn(
        "ruled", F.when(F.col("rejected"), "block").otherwise("allow"))
    columns = ["page_id", "host", "path", "rule", F.col("ruled").alias("verdict")]
    return urls.where("rule IS NOT NULL").select(columns).unionByName(judged.select(columns))
