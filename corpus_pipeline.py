"""From raw documents to token ids, in five stages.

    from corpus_pipeline import run
    tokens = run(spark, "/path/to/tables")

The folder holds ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` and
``benchmark`` as Parquet. Each stage's result is written to the shared checkpoint folder and
read again by the next, so a lost executor costs at most the tasks of one stage. Every row is
judged by itself, also where several share a doc_id or have none; null texts count as empty, and
further columns pass through all stages but the last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from rosterkit.llm import phrase_index, quality_rules, queries, repeated_spans, simhash
from rosterkit.llm.columns import free_name, without_rows
from rosterkit.sources import cut_lineage


def good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject; repeated rows fare alike."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    ratios = quality_rules.log_ratios(docs, queries.trusted_ids(labels))
    name = free_name(docs.columns, "statistics")
    return quality_rules.with_statistics(docs, ratios, name).where(quality_rules.passes(name)).drop(name)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first row of each group of near-duplicates, in the order of the table."""
    return without_rows(docs, lambda rows: simhash.near_duplicate_groups(rows).where("doc_id != component_id"))


def first_occurrences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut strings of 100 bytes that occur earlier out of the texts.

    A character that a cut has split is dropped; ``n_chars`` follows the text. Of rows with one
    doc_id, any one may count as the earlier; rows without a doc_id come last.
    """
    cut = repeated_spans.without_repeats(docs).select("row", repeated_spans.whole_characters("kept").alias("text"))
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return cut.select(*[new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def unseen_by_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a ten-word phrase of a benchmark item."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return without_rows(docs, lambda rows: phrase_index.contamination(rows, benchmark).where(F.size("hits") > 0))


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts: doc_id, n_tokens, digests of ids and decoded bytes, and the ids."""
    return queries.encoded_documents(docs, "ids")


STAGES = [
    ("quality_rules", good_text),
    ("near_duplicates", one_of_each_group),
    ("repeated_strings", first_occurrences),
    ("benchmark_decontamination", unseen_by_benchmarks),
    ("tokens", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir))
    return docs
