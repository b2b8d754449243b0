"""Operators over documents against brute force, on small texts made up for the tests."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from rosterkit.llm import (chat, lm_scoring, neighbour_quality, phrase_index, quality_rules,
                           repeated_spans, simhash, url_templates, warc)
from rosterkit.llm.components import connected_components
from rosterkit.sources import shared_folder

SCHEMA = "doc_id long, text string, fingerprint string, bucket int, part string"


def made_up_texts(n, seed):
    pick = random.Random(seed)
    words = ["".join(pick.choices("abcdeé", k=pick.randint(1, 6))) for _ in range(60)]
    passage = " ".join(pick.choices(words, k=40))
    texts = [None, "", " \n", "x", "a" * 450]
    while len(texts) < n:
        text = " ".join(pick.choices(words, k=pick.randint(3, 90)))
        texts += [text, text + " End", passage + text, text[:60] + passage][:pick.randint(1, 4)]
    return texts[:n]


@pytest.fixture(scope="module")
def rows():
    texts = made_up_texts(120, 3)
    return [(i, text) for i, text in enumerate(texts)] + [(7, texts[7]), (None, texts[9])]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(*row, "f", 1, "p") for row in rows], SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def by_text(result, *columns):
    return sorted(map(str, (tuple(row[c] for c in columns) for row in result.collect())))


@pytest.mark.parametrize("crowded", [256, 1])
def test_repeated_spans(docs, rows, no_docs, crowded, monkeypatch):
    monkeypatch.setattr(repeated_spans, "CROWDED", crowded)
    monkeypatch.setattr(repeated_spans, "GROUP_BYTES", 100 * crowded)
    first, want = {}, []
    at = [((1 << 63) - 1 if i is None else i, i, (text or "").encode()) for i, text in rows]
    for key, _, text in at:
        for s in range(len(text) - 99):
            first[text[s:s + 100]] = min(first.get(text[s:s + 100], (key, s)), (key, s))
    for key, i, text in at:
        gone = {s + k for s in range(len(text) - 99) if first[text[s:s + 100]] < (key, s) for k in range(100)}
        want.append(str((i, bytearray(b for k, b in enumerate(text) if k not in gone), len(gone),
                         len([k for k in gone if k - 1 not in gone]))))
    got = repeated_spans.without_repeats(docs).select("row.doc_id", "kept", "n_removed", "n_spans")
    assert sorted(str((r[0], bytearray(r[1]), r[2], r[3])) for r in got.collect()) == sorted(want)
    assert repeated_spans.without_repeats(no_docs).count() == 0


def test_different_surroundings_of_a_phrase_are_no_repeats(spark):
    # made-up texts around one phrase; the hashes of each pair agree in 32 bits
    pairs = [(13484, 127710), (44169, 191909), (77194, 244639)]
    rows = [(i, f"{i:034d}{1599:032d}{i:034d}") for pair in pairs for i in pair]
    cut = repeated_spans.without_repeats(spark.createDataFrame(rows, "doc_id long, text string"))
    assert [r.n_removed for r in cut.collect()] == [0] * 6


@pytest.mark.parametrize("crowded", [64, 1])
def test_simhash_groups(docs, no_docs, crowded, monkeypatch):
    monkeypatch.setattr(simhash, "CROWDED", crowded)
    found = simhash.near_duplicate_groups(docs).collect()
    group = {r.fingerprint: {r.fingerprint} for r in found}
    for a in group:
        for b in group:
            if ((a ^ b) & (1 << 64) - 1).bit_count() <= 2 and group[a] is not group[b]:
                group[a] |= group[b]
                for c in group[b]:
                    group[c] = group[a]
    for row in found:
        ids = [r.doc_id for r in found if r.fingerprint in group[row.fingerprint] and r.doc_id is not None]
        assert row.component_id == min(ids)
    assert simhash.near_duplicate_groups(no_docs).count() == 0


def test_golay_table_is_perfect():
    table = simhash.error_patterns()
    assert (np.bitwise_count(table[:, 0]) <= 3).all() and (table[:, 0] >= 0).all()


def test_components(spark):
    chain = [(i, i + 1) for i in range(0, 40)] + [(100, 101), (101, 100), (7, 7), (None, 5)]
    found = connected_components(spark.createDataFrame(chain, "a long, b long")).collect()
    assert {(r.node, r.component) for r in found} == {(i, 0) for i in range(41)} | {(100, 100), (101, 100)}
    assert len(found) == 43


def test_phrases(spark, docs, rows, no_docs):
    items = [(1, rows[8][1]), (2, "Zz qq"), (3, None), (3, rows[20][1]), (None, rows[30][1])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    split = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+").findall
    windows = {}
    for item, text in items:
        words = split((text or "").lower())
        for s in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[s:s + 10]), set()).add(item)
    want = []
    for i, text in rows:
        words, hits, found = split((text or "").lower()), set(), set()
        for window, ids in windows.items():
            for s in range(len(words) - len(window) + 1):
                if tuple(words[s:s + len(window)]) == window:
                    hits.update(range(s, s + len(window)))
                    found |= ids
        want.append(str((i, len(words), sorted(hits), sorted(found, key=str))))
    got = phrase_index.contamination(docs, benchmark).collect()
    assert sorted(str((r.doc_id, r.n_words, sorted(r.hits), sorted(r["items"], key=str))) for r in got) == sorted(want)
    assert phrase_index.contamination(no_docs, benchmark).count() == 0
    assert phrase_index.contamination(docs, benchmark.limit(0)).where("size(hits) > 0").count() == 0


def test_phrases_with_slop():
    postings = {b"a": np.array([0, 10]), b"b": np.array([2, 14])}
    phrase = [(0, b"a"), (1, b"b")]
    assert phrase_index.phrase_starts(phrase, postings).tolist() == []
    assert phrase_index.phrase_starts(phrase, postings, slop=1).tolist() == [0]


def test_near_phrases_stay_within_a_document(spark):
    rows = [(1, "aa xx"), (2, "bb aa cc bb"), (3, None), (4, "yy bb"), (5, "aa"), (6, "bb")]  # made up
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    benchmark = spark.createDataFrame([(1, "aa bb")], "item_id long, text string")
    found = {r.doc_id: sorted(r.hits) for r in phrase_index.contamination(docs, benchmark, slop=1).collect()}
    assert found == {1: [], 2: [1, 2], 3: [], 4: [], 5: [], 6: []}


def test_quality_rules_tell_clutter_from_prose(spark, no_docs):
    pick = random.Random(5)
    words = [a + b for a in ("river", "stone", "light", "gard", "wind", "pap") for b in ("", "en", "ing", "ow", "er", "ly")]
    rows = [(i, " ".join(pick.choices(words, k=80)) if i % 4 else "###$$$ ||| " * 40 + " ".join(map(str, range(60))))
            for i in range(80)] + [(90, None), (91, "short text")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    good = [i for i in range(40) if i % 4]
    stats = quality_rules.with_statistics(docs, quality_rules.log_ratios(docs, good))
    kept = {r.doc_id for r in stats.where(quality_rules.passes()).collect()}
    assert kept == {i for i in range(80) if i % 4}
    assert quality_rules.repeated_words(b"a b c d a b c".split()) == 6
    assert not quality_rules.log_ratios(no_docs, []).any()
    scored = {r.doc_id: r.score for r in lm_scoring.losses(docs, docs.where(F.col("doc_id").isin(good))).collect()}
    assert min(scored[i] for i in range(80) if i % 4) > max(scored[i] for i in range(0, 80, 4)) and scored[90] == 0
    labels = docs.where("doc_id < 40").selectExpr("doc_id", "int(doc_id % 4 > 0) AS label")
    votes = {r.doc_id: r.score for r in neighbour_quality.scores(docs, labels).collect()}
    assert all((votes[i] >= 0.5) == (i % 4 > 0) for i in range(40, 80)) and 0 <= votes[90] <= 1
    assert lm_scoring.losses(no_docs, no_docs).count() == neighbour_quality.scores(no_docs, labels).count() == 0


def test_losses_count_every_word_and_pair(spark, docs, rows):
    # made-up words, more of them than a fixed vocabulary of 50,000 would hold
    many = [(1000 + i, " ".join(f"w{i}x{k}" for k in range(600))) for i in range(100)]
    every = docs.select("doc_id", "text").union(spark.createDataFrame(many, "doc_id long, text string"))
    trusted = every.where("doc_id % 3 = 0").select("doc_id")
    models = []
    for chosen in (lambda i: True, lambda i: i is not None and i % 3 == 0):
        words, pairs = Counter(), Counter()
        for i, text in rows + many:
            split = (text or "").encode().split()
            if chosen(i):
                words.update([b""][:len(split)] + split)
                pairs.update(zip([b"", *split], split))
        models.append((words, pairs, words.total() - words[b""]))
    kinds = len(models[0][0]) - 1
    want = []
    for i, text in rows + many:
        split = (text or "").encode().split()
        mean = [sum(-math.log((pairs[a, b] + 8 * (words[b] + 1) / (total + kinds)) / (words[a] + 8))
                    for a, b in zip([b"", *split], split)) / max(1, len(split)) for words, pairs, total in models]
        want.append((-1 if i is None else i, len(split), *mean))
    got = [(-1 if r.doc_id is None else r.doc_id, r.n_tokens, r.corpus_loss, r.trusted_loss)
           for r in lm_scoring.losses(every, trusted).collect()]
    assert np.allclose(sorted(got), sorted(want))


def test_warc_round_trip(spark):
    rows = [(3, "http://a/\r\n%0A", "same"), (1, None, "same"), (2, "http://é", None), (None, "x", "same"), (4, "y", ""),
            (5, "z", "\r\n\r\nWARC/1.1\r\n" * 3000)]
    folder = shared_folder(spark)
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    packages = warc.write_packages(pages, folder)
    found = {r.page_id: r for r in warc.read_packages(packages, folder).collect()}
    assert {(i, r.url) for i, r in found.items()} == {(i, url) for i, url, _ in rows}
    assert {i: r.refers_to for i, r in found.items()} == {1: None, 2: None, 3: 1, 4: 2, 5: None, None: None}
    assert bytes(found[5].payload).decode() == rows[5][2] and found[3].payload_bytes == 4
    none = warc.write_packages(pages.limit(0), shared_folder(spark))
    assert warc.read_packages(none, folder).count() == 0


def test_best_reply_path(spark):
    rows = [(1, 1, None, "user", r"<\turn </turn>", 0.0), (1, 2, 1, "assistant", "no", 0.1), (1, 3, 1, "assistant", "yes\n", 0.9),
            (1, 4, 3, None, None, None), (2, 1, 99, "user", "alone", 1.0), (3, 1, 2, "user", "ring", 1.0), (3, 2, 1, "user", "ring", 1.0)]
    messages = spark.createDataFrame(rows, "tree long, node long, parent long, role string, text string, score double")
    texts = chat.formatted(messages)
    found = {r.tree: [tuple(t) for t in r.turns] for r in texts.select("tree", chat.turns_of(texts.text).alias("turns")).collect()}
    assert found == {1: [("user", r"<\turn </turn>"), ("assistant", "yes\n"), ("", "")], 2: [("user", "alone")]}
    assert chat.formatted(messages.limit(0)).count() == 0


def test_url_templates(spark):
    rows = [(i, f"http://Shop.a.com/ads/{i}/x?q") for i in range(20)] + [(30, "http://shop.a.com/ads"), (31, None), (32, "no url"),
            (33, "http://shop.a.com/news/5"), (34, "ftp://b.a.com#x")]
    pages = spark.createDataFrame(rows, "page_id long, url string")
    rules = [("block", "a.com", "/ads/"), ("allow", "com", "/ads/7")]
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_templates.judge_urls(pages, rules).collect()}
    assert found[3] == ("shop.a.com", "/ads/3/x", "a.com/ads/", "block")
    assert found[30] == ("shop.a.com", "/ads", None, "block")  # the top of a branch that rules block
    assert found[31] == found[32] == ("", "", None, "allow") and found[34] == ("b.a.com", "", None, "allow")
    assert found[33][3] == "allow" and len(found) == len(rows)


def test_url_templates_learn_from_text(spark):
    # made-up pages; no rule names their host
    clutter, prose = "<p>$$$ 100 % ||| 777</p>", "<style>p{margin:0}</style><p>A quiet river</p>"
    rows = [(i, f"http://b.org/win/{i}", clutter) for i in range(20)] + [(20 + i, f"http://b.org/news/{i}", prose) for i in range(20)]
    rows += [(50, "http://b.org/win/3/more/below", None), (51, "http://b.org/news/3/more", None), (52, "http://b.org/", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    judged = url_templates.judge_urls(pages, [], url_templates.is_clutter(F.col("html"))).collect()
    assert len(judged) == len(rows)
    assert {r.page_id for r in judged if r.verdict == "block"} == {*range(20), 50}


@pytest.mark.parametrize("pages_each", [1, 50])
def test_variable_positions_do_not_depend_on_size(spark, pages_each):
    rows = [("a.org", [("en", "de")[i % 2], f"user{i}"], pages_each) for i in range(40)]
    paths = spark.createDataFrame(rows, "host string, segments array<string>, urls long")
    assert [r.variable for r in url_templates.variable_positions(paths).collect()] == [[1]]
