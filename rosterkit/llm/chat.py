"""Chat formatting: the best path through each tree of replies, as one training text.

Paths are found by self-joins that double their reach: a message knows its parent, then the
message two above it, then four, so the number of joins grows with the logarithm of a tree's
depth, and messages that have reached the root of their tree take no part in later joins. Each
leaf thereby learns the mean score of its path. The best leaves are kept, and
the same tables, applied from the longest reach to the shortest, list all messages above them.

A turn is written as ``<turn role>``, a line break, the text and ``</turn>`` with a line break.
Where a text itself holds ``<turn`` or ``</turn``, with any backslashes after the ``<``, one more
backslash goes there; nothing else changes, and taking one away gives the text back.

Null texts and roles count as empty. A message whose parent is missing begins a tree of its
own path; messages that only reply to each other in a ring have no path and are left out, as are
messages without a tree or node.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from rosterkit.sources import cut_lineage

ASSISTANT = "assistant"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*/?turn)", r"<\\$1")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*/?turn)", "<$1")


def best_paths(messages: DataFrame, most: int = 1) -> DataFrame:
    """(tree, leaf, node, depth): the messages on the ``most`` best paths of each tree.

    ``messages`` has tree, node (unique in its tree), parent (null at a root) and score. Paths
    rank by their mean score, then by leaf; a null score counts as zero.
    """
    known = messages.select("tree", F.col("node").alias("parent"), F.lit(True).alias("known"))
    reach = messages.select("tree", "node", "parent", F.coalesce("score", F.lit(0.0)).alias("total"))
    reach = reach.join(known, ["tree", "parent"], "left").select(
        "tree", "node", F.when(F.col("known"), F.col("parent")).alias("above"), "total",
        F.lit(1).alias("depth"))
    tables = [cut_lineage(reach)]
    whole = tables[0].where("above IS NULL")  # messages whose path is known up to its root
    n = tables[0].count()
    while 1 << len(tables) - 1 <= n and tables[-1].where("above IS NOT NULL").limit(1).count():
        rest = tables[-1].where("above IS NOT NULL")
        low, high = rest.alias("low"), whole.unionByName(rest).alias("high")
        joined = low.join(high, (F.col("low.tree") == F.col("high.tree")) & (F.col("low.above") == F.col("high.node")))
        tables.append(cut_lineage(joined.select(
            "low.tree", "low.node", "high.above", (F.col("low.total") + F.col("high.total")).alias("total"),
            (F.col("low.depth") + F.col("high.depth")).alias("depth"))))
        whole = whole.unionByName(tables[-1].where("above IS NULL"))
    parents = tables[0].select("tree", F.col("above").alias("node")).where("node IS NOT NULL")
    rank = F.row_number().over(Window.partitionBy("tree").orderBy(F.desc("mean"), "node"))
    chosen = (whole.join(parents, ["tree", "node"], "left_anti")
              .withColumn("mean", F.col("total") / F.col("depth")).withColumn("rank", rank)
              .where(F.col("rank") <= most).select("tree", F.col("node").alias("leaf"), "node"))
    for table in reversed(tables):
        chosen = cut_lineage(chosen)
        above = chosen.join(table, ["tree", "node"]).where("above IS NOT NULL")
        chosen = chosen.unionByName(above.select("tree", "leaf", F.col("above").alias("node")))
    return chosen.join(whole.select("tree", "node", "depth"), ["tree", "node"])


def formatted(messages: DataFrame, most: int = 1) -> DataFrame:
    """(tree, leaf, text, loss) for each chosen path of ``messages``, which also has role, text.

    ``loss`` lists where in ``text`` the assistant's words stand, as start and length in code
    points; a model is trained on those only.
    """
    head = F.concat(F.lit("<turn "), F.url_encode(F.coalesce("role", F.lit(""))), F.lit(">\n"))
    turns = best_paths(messages, most).join(messages.select(
        "tree", "node", (F.col("role") == ASSISTANT).alias("learn"), head.alias("head"),
        escaped(F.coalesce("text", F.lit(""))).alias("body")), ["tree", "node"])
    turns = turns.withColumn("turn", F.concat("head", "body", F.lit("</turn>\n")))
    before = Window.partitionBy("tree", "leaf").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.length("turn")).over(before), F.lit(0)) + F.length("head")
    rows = turns.select("tree", "leaf", F.struct(
        "depth", "turn", "learn", start.alias("start"), F.length("body").alias("length")).alias("t"))
    paths = rows.groupBy("tree", "leaf").agg(F.array_sort(F.collect_list("t")).alias("turns"))
    return paths.select(
        "tree", "leaf", F.array_join(F.transform("turns", lambda t: t.turn), "").alias("text"),
        F.transform(F.filter("turns", lambda t: t.learn),
                    lambda t: F.struct(t.start.alias("start"), t.length.alias("length"))).alias("loss"))


def turns_of(text: Column) -> Column:
    """Read a formatted text back: an array of (role, text)."""
    parts = F.filter(F.split(text, "</turn>\n"), lambda part: part != "")
    return F.transform(parts, lambda part: F.struct(
        F.url_decode(F.regexp_extract(part, "^<turn ([^>]*)>", 1)).alias("role"),
        unescaped(F.substr(part, F.instr(part, "\n") + 1)).alias("text")))


def linear_trees(conversations: DataFrame) -> DataFrame:
    """Conversations (conv_id, turn, role, text) as trees in which each turn answers the last.

    Rows without a turn come first; rows of the same turn follow by role and text.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    rows = conversations.select("conv_id", "role", "text", F.row_number().over(order).alias("node"))
    return rows.select(F.col("conv_id").alias("tree"), "node", (F.col("node") - 1).alias("parent"),
                       "role", "text", F.lit(0.0).alias("score"))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format every conversation, read it back and report digests of what was read."""
    texts = formatted(linear_trees(conversations)).select(
        F.col("tree").alias("conv_id"), "text", turns_of(F.col("text")).alias("turns"), "loss")
    learned = F.array_join(F.transform("loss", lambda span: unescaped(
        F.substr(F.col("text"), (span.start + 1).cast("int"), span.length))), "")
    said = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return texts.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                        F.sha2(said, 256).alias("turns_sha256"), F.length(learned).cast("long").alias("loss_chars"),
                        F.sha2(learned, 256).alias("loss_sha256"), F.length("text").cast("long").alias("formatted_chars"))
