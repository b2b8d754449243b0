"""Groups spellings of one word: rare words that are one letter away from a much more frequent one.

The frequent enough words of a corpus form a trie, kept as a table of edges by depth. A word
walks down it and may make one edit on its way. What it has reached is a row (word, letters
used, node), and one join with the edges of the next depth moves all words one level down. A row
that has used its whole word at the end of another one is a neighbour. Each edge also tells the
letters that may follow it, so hopeless rows are dropped before they are stored.

Near the root all words would meet all branches. So edits are only made in the second half of a
word, and reversed words walk down a trie of their own, which covers the first half. Far from
the root, where hardly any words branch, a level takes more letters at once, so words of any
length need few levels.

Null texts hold no words. Repeated rows count each time. Other columns are not read.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from rosterkit.llm.columns import slices
from rosterkit.sources import cut_lineage

LETTERS = "A-Za-zÀ-ÿ"
SINGLE_LEVELS = 32  # depths up to which a level is one letter


def frequent_words(docs: DataFrame, shortest: int = 6, least: int = 5) -> DataFrame:
    """(word, n): the runs of letters in ``docs`` (text), A to Z in lower case, and their counts."""
    runs = re.compile(f"[{LETTERS}]{{{shortest},}}").findall

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = Counter()
                for text in part.column("text"):
                    found.update(runs((text.as_py() or "").encode().lower().decode()))
                yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())],
                                                 ["word", "n"])

    counted = docs.select("text").mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def levels(shortest: int, longest: int) -> Iterator[tuple[int, int]]:
    """The depths at which each level begins and ends, down to the ``longest`` word."""
    depth = shortest // 2
    while depth < longest:
        below = depth + 1 if depth < SINGLE_LEVELS else 2 * depth
        yield depth, below
        depth = below


def edges(ways: DataFrame, depth: int, below: int) -> DataFrame:
    """(back, node, label, next, ends): the trie's edges from ``depth`` to ``below``.

    ``next`` holds the letters that follow the label in some word; ``ends``: a word ends there.
    """
    return (ways.where(F.length("way") > depth)
            .groupBy("back", F.substring("way", 1, depth).alias("node"), F.substring("way", depth + 1, below - depth).alias("label"))
            .agg(F.array_join(F.collect_set(F.substring("way", below + 1, 1)), "").alias("next"),
                 F.max(F.length("way") <= below).alias("ends")))


def neighbours(words: DataFrame) -> DataFrame:
    """(word, near) for all ``words`` (word) that differ in one letter put in, left out or replaced."""
    ways = cut_lineage(words.select(F.lit(False).alias("back"), F.col("word").alias("way"))
                       .unionByName(words.select(F.lit(True).alias("back"), F.reverse("word").alias("way"))))
    shortest, longest = ways.agg(F.min(F.length("way")), F.max(F.length("way"))).first()
    reached = ways.sparkSession.createDataFrame([], "back boolean, way string, used int, node string, arrived boolean")
    steps = [reached]
    for depth, below in levels(shortest or 0, longest or 0):
        branches = edges(ways, depth, below)
        # words that have made no edit yet stand at their own beginning
        whole = ways.where((F.length("way") >= depth) & (F.length("way") / 2 < below + 1)).withColumn("node", F.substring("way", 1, depth))
        edited = (whole.join(branches, ["back", "node"])
                  .withColumn("used", F.explode(F.array(*[F.length("label") + depth + more for more in (-1, 0, 1)])))
                  .where(F.expr(f"used <= length(way) AND levenshtein(label, substring(way, {depth + 1}, used - {depth})) = 1")))
        ahead = reached.where("NOT arrived").withColumn("label", F.expr(f"substring(way, used + 1, {below - depth})"))
        ahead = ahead.join(branches, ["back", "node", "label"]).withColumn("used", F.col("used") + F.length("label"))
        both = edited.unionByName(ahead.drop("arrived"))
        done = F.col("used") == F.length("way")
        reached = cut_lineage(both.where((done & F.col("ends")) | (~done & F.expr("instr(next, substring(way, used + 1, 1)) > 0")))
                              .select("back", "way", "used", F.concat("node", "label").alias("node"), done.alias("arrived")).distinct())
        steps.append(reached)
    found = steps[0]
    for step in steps[1:]:
        found = found.unionByName(step)
    word, near = (F.when(F.col("back"), F.reverse(c)).otherwise(F.col(c)) for c in ("way", "node"))
    return found.where("arrived").select(word.alias("word"), near.alias("near")).distinct()


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root): where the chain of ``forms`` (word, form) that begins at each word ends."""
    hops = cut_lineage(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = hops.select(F.col("word").alias("root"), F.col("root").alias("further"))
        jumped = cut_lineage(hops.join(onward, "root", "left"))
        if jumped.where("further IS NOT NULL").isEmpty():
            return hops
        hops = jumped.select("word", F.coalesce("further", "root").alias("root"))


def variants(docs: DataFrame, times: int = 5) -> DataFrame:
    """Each frequent word of ``docs`` (text) with the word it is a variant of.

    ``form`` is the most frequent neighbour (of equal ones the first in code-point order), if it
    occurs at least ``times`` as often; ``root`` the end of the chain of forms, or the word itself.
    Columns: word, form, root, n, n_near (its neighbours), form_n.
    """
    words = cut_lineage(frequent_words(docs))
    pairs = cut_lineage(neighbours(words))
    counted = pairs.join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = counted.groupBy("word").agg(F.count("*").alias("n_near"), F.min_by(F.struct("near", "near_n"), F.struct(-F.col("near_n"), "near")).alias("best"))
    is_form = F.col("best.near_n") >= times * F.col("n")
    known = cut_lineage(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, F.col("best.near")).alias("form"), F.when(is_form, F.col("best.near_n")).alias("form_n")))
    roots = last_forms(known.where("form IS NOT NULL"))
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
