"""Memory and parts of the language-model scores; all texts are made up for the test."""

import random
import tracemalloc

import pyarrow as pa
import pytest

from rosterkit.llm import lm_scoring


def some_texts(n: int, words: int) -> list[str]:
    pick = random.Random(3)
    return [" ".join(str(pick.randrange(2000)) for _ in range(words)) for _ in range(n)]


def test_counting_terms_needs_little_memory_for_each_token():
    texts = pa.chunked_array([some_texts(400, 500)])
    tracemalloc.start()
    try:
        terms = lm_scoring.terms_of(texts)
        assert len(terms.pair) == 200_000
        assert tracemalloc.get_traced_memory()[1] < 65 * len(terms.pair)
    finally:
        tracemalloc.stop()


def test_scores_do_not_depend_on_the_size_of_parts(spark, monkeypatch):
    docs = spark.createDataFrame(list(enumerate([*some_texts(60, 100), "", None])), "doc_id long, text string")
    scores = []
    for size in (lm_scoring.PART_BYTES, 1000):
        monkeypatch.setattr(lm_scoring, "PART_BYTES", size)
        scores.append({r.doc_id: r.score for r in lm_scoring.losses(docs, docs.where("doc_id % 3 = 0")).collect()})
    assert len(scores[0]) == 62 and scores[1] == pytest.approx(scores[0])
