"""Jobs over a folder of corpus tables: ``(spark, data_dir) -> DataFrame``.

The folder holds ``documents`` (doc_id, text, ...), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text) and ``pages`` (page_id, url, html) as Parquet. Each job applies
one operator of this package to a whole table and reports digests of what it made.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from rosterkit.llm import (bpe, collocations, lm_scoring, neighbour_quality, phrase_index, quality_rules,
                           repeated_spans, setsketch, simhash, url_templates, warc)
from rosterkit.sources import cut_lineage, shared_folder

VOCABULARY = "byte_bpe_50k.tiktoken"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document with the vocabulary in ``$TOKENIZER_DIR``, then decode it again."""
    return encoded_documents(_table(spark, data_dir, "documents"))


def encoded_documents(docs: DataFrame, *more: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes; ``more``: also "ids".

    The ids are stored before they are decoded, so that no executor runs an encoder and a
    decoder for each task at the same time.
    """
    rank_file = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    ranks = bpe.share_ranks(docs.sparkSession, rank_file)
    encode, decode = bpe.token_encoder(ranks), bpe.token_decoder(ranks)
    ids = cut_lineage(docs.select("doc_id", encode("text").alias("ids")))
    return ids.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(decode("ids"), 256).alias("decoded_sha256"), *more)


TRUSTED = "quality = 1 AND toxic = 0 AND doc_id IS NOT NULL"


def trusted_ids(labels: DataFrame, most: int = 20_000) -> list[int]:
    """Ids of up to ``most`` documents labelled good and not toxic, picked by a hash of the id."""
    good = labels.where(TRUSTED).select("doc_id")
    return [row.doc_id for row in good.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most).collect()]


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    ratios = quality_rules.log_ratios(docs, trusted_ids(_table(spark, data_dir, "labels")))
    return quality_rules.with_statistics(docs, ratios).select(
        "doc_id", "stats.n_words", "stats.word_chars", "stats.n_symbols", "stats.n_dup_lines",
        "stats.n_repeat_words", quality_rules.fails_base_rules().alias("base_failed"),
        quality_rules.passes().alias("kept"), "stats.llr")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicate_groups(_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                         "component_id")


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document lie in a ten-word phrase of a benchmark item."""
    hits = phrase_index.contamination(_table(spark, data_dir, "documents"),
                                      _table(spark, data_dir, "benchmark"))
    names = F.array_sort(F.col("items").cast("array<string>"))
    return hits.select("doc_id", "n_words", F.size("hits").cast("long").alias("n_hit"),
                       F.size("items").cast("long").alias("n_items"),
                       F.sha2(F.array_join(names, ","), 256).alias("items_sha256"),
                       (F.size("hits") > 0).alias("contaminated"))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once strings of 100 bytes that occur earlier are cut out."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    cut = repeated_spans.without_repeats(docs)
    return cut.select("row.doc_id", (F.octet_length("kept") + F.col("n_removed")).alias("n_bytes"),
                      "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


# verdict, host, beginning of the path
URL_RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"),
             ("allow", "org", "/fr/")]


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge the url of every page by ``URL_RULES`` and the template tree, which learns from the pages' text too."""
    return url_templates.judge_urls(_table(spark, data_dir, "pages"), URL_RULES, url_templates.is_clutter(F.col("html")))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to WARC packages in the shared folder and read the records back."""
    folder = shared_folder(spark)
    packages = warc.write_packages(_table(spark, data_dir, "pages"), folder)
    return warc.read_packages(packages, folder, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much more every document reads like the trusted ones than like the corpus."""
    trusted = _table(spark, data_dir, "labels").where(TRUSTED).select("doc_id")
    return lm_scoring.losses(_table(spark, data_dir, "documents"), trusted)


def quality_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document by its nearest labelled ones; a fifth of the labels is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = _table(spark, data_dir, "labels").where(~held_out)
    scored = neighbour_quality.scores(_table(spark, data_dir, "documents"),
                                      labels.select("doc_id", F.col("quality").alias("label")))
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def strongest_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words stand together most above chance."""
    return collocations.collocations(_table(spark, data_dir, "documents"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share 85% of their three-word shingles; the first of each group stays."""
    groups = setsketch.near_duplicate_groups(_table(spark, data_dir, "documents"))
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))
