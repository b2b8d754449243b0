"""The stored phrase index: compact rows that any phrase can be looked up in."""

import numpy as np

from rosterkit.llm import phrase_index


def test_places_take_four_bytes_a_word(spark):
    docs = spark.createDataFrame([(1, "one two One"), (2, None), (3, "two three")], "doc_id long, text string").coalesce(1)
    index = phrase_index.build_index(docs)
    (row,) = index.collect()
    assert [bytes(term) for term in row.terms] == [b"one", b"two", b"three"] and row.term_ends == [2, 4, 5]
    assert np.frombuffer(row.places, "<i4").tolist() == [0, 2, 1, 3, 4]
    found = phrase_index.find_phrases(index, [(7, [b"two", b"three"]), (8, [b"one", b"two", b"three"])])
    assert sorted((r.doc_id, r["items"], r.hits) for r in found.collect()) == [(1, [], []), (2, [], []), (3, [7], [0, 1])]


def test_only_terms_asked_for_are_added_up(spark):
    docs = spark.createDataFrame([(1, "one two One"), (2, "two three one")], "doc_id long, text string").repartition(2)
    terms = spark.createDataFrame([(b"one",), (b"four",)], "term binary")
    counts = phrase_index.term_counts(phrase_index.build_index(docs), terms)
    assert [(bytes(r.term), r.n) for r in counts.collect()] == [(b"one", 3)]
