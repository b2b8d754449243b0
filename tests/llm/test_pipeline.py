"""The corpus pipeline's stages on a few rows made up for the test, odd ones among them."""

import random

import pytest

import corpus_pipeline
from rosterkit.sources import cut_lineage, shared_folder

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, `a.b` int, statistics string"


def prose(seed, length=90):
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("aeiourstlnd", k=pick.randint(2, 8))) for _ in range(length))


@pytest.fixture(scope="module")
def folder(spark):
    folder = shared_folder(spark)
    spark.createDataFrame([(i, 1, 0) for i in range(5)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, prose(50, 12))], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    texts = [(7, prose(1)), (7, prose(2)), (8, prose(1)), (None, prose(3)), (None, prose(4)), (None, prose(3)), (9, None), (10, ""),
             (11, prose(5) + " " + prose(50, 12)), (11, prose(6)), (12, prose(7))]
    rows = [(i, text, "en", "s", len(text or ""), "r", 3, "s") for i, text in texts]
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{folder}/documents.parquet")
    return folder


def test_stages_judge_each_row_by_itself(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, folder)
        assert found.columns == docs.columns
        assert stage(spark, cut_lineage(docs.limit(0)), folder).count() == 0
        kept[name] = sorted((r.doc_id or 0, r.text or "") for r in found.collect())
    groups = [(0, prose(3)), (0, prose(4)), (7, prose(1)), (7, prose(2)), (9, ""), (11, prose(6)), (12, prose(7))]
    assert kept["near_duplicates"] == sorted([*groups, (11, prose(5) + " " + prose(50, 12))])
    assert (11, prose(6)) in kept["benchmark_decontamination"] and len(kept["benchmark_decontamination"]) == 10
    assert not {(9, ""), (10, "")} & set(kept["quality_rules"])


def test_the_whole_pipeline_keeps_both_texts_of_one_id(spark, folder):
    found = sorted(r.doc_id or 0 for r in corpus_pipeline.run(spark, folder).collect())
    assert found == [0, 0, 7, 7, 11, 12]
