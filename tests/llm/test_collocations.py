"""Collocations against counting by hand, on texts made up for the test."""

import random
import re
from collections import Counter

import pyarrow as pa

from rosterkit.llm import collocations
from rosterkit.llm.columns import joined
from rosterkit.llm.hashes import may_hold, pair_hashes


def by_hand(rows, least, most):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", low):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, 6):
                counts.update((lang or "und", *words[i:i + size]) for i in range(len(words) - size + 1))
    phrases = {p: a for p, a in counts.items() if a >= least and len(p) > 2}
    found = []
    for p, a in phrases.items():
        lang, words = p[0], p[1:]
        inside = any(q[0] == lang and len(q) > len(p) and b >= a and words in [q[i:i + len(words)] for i in range(1, len(q))]
                     for q, b in phrases.items())
        if not inside:
            n = totals[lang]
            score, _, l, r = min((1000 * a * n // (counts[(lang, *words[:k])] * counts[(lang, *words[k:])]), k,
                                  counts[(lang, *words[:k])], counts[(lang, *words[k:])]) for k in range(1, len(words)))
            found.append((lang, -score, -a, " ".join(words).encode(), l, r, n))
    found.sort()
    ranks = Counter()
    for lang, score, a, phrase, l, r, n in found:
        ranks[lang] += 1
        if ranks[lang] <= most:
            yield lang, ranks[lang], phrase.decode(), -a, l, r, n, -score


def made_up_rows():
    pick = random.Random(4)
    words = ["Red", "fox", "é", "runs", "Ünder", "the", "old", "bridge", "x" * 40, "ß z"]
    passage = "the old red fox runs under the old bridge again and again till night falls. " * 12
    rows = [("en", None), (None, "red fox"), ("en", ""), ("de", " \t\n"), ("und", "Red\tfox"), ("en", "a " * 4000)]
    for i in range(300):
        text = "".join(w + pick.choice([" ", " ", " ", "  ", ", ", "\t", "\n", ".", " . "]) for w in pick.choices(words, k=pick.randint(0, 60)))
        rows.append((pick.choice(["en", "en", "de", None]), text + passage * (i % 9 == 0)))
    return rows + rows[40:60]


def test_collocations_by_hand(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(lang, text, 1) for lang, text in rows], "lang string, text string, n long").repartition(5)
    for least, most in ((12, 1000), (5, 7)):
        got = sorted(tuple(r) for r in collocations.collocations(docs, least, most).collect())
        assert got == sorted(by_hand(rows, least, most)) and got
    assert collocations.collocations(docs.limit(0)).count() == 0


def test_chunks_count_each_word_once():
    text = (" ".join(map(str, range(5000))) + ". " + "la " * 900).encode()
    parts = list(collocations.parse(text))
    assert len(parts) > 50
    total = Counter()
    for chunk, weight in parts:
        for word in chunk.split():
            total[word] += weight
    assert total == Counter(text.replace(b".", b" .").split())


def test_products_beyond_64_bits(spark):
    a, l, r, total = 10**12 + 7, 10**13 + 9, 3 * 10**12 + 1, 10**16 - 3
    row = spark.createDataFrame([(a, l, r, total)], "a long, l long, r long, total long").selectExpr(collocations.SCORE).first()
    assert row[0] == 1000 * a * total // (l * r)


def test_pairs_are_told_by_counts_of_their_hashes(spark):
    chunks = spark.createDataFrame([("en", "red fox runs", 3), ("en", "red fox", 2), ("en", "fox runs", -1), ("de", "red fox", 4)],
                                   "lang string, chunk string, weight long").repartition(3)
    words = collocations.word_map(chunks.selectExpr("lang", "explode(split(chunk, ' ')) AS phrase"))
    pairs = collocations.pair_map(chunks, words, 5)

    def passes(lang, left, right):
        hashes = [collocations.word_hashes(pa.array([lang]), pa.array([word])) for word in (left, right)]
        return may_hold(pairs, pair_hashes(*hashes)).tolist() == [True]

    assert passes("en", "red", "fox")  # 3 + 2
    assert not passes("en", "fox", "runs")  # 3 - 1
    assert not passes("de", "red", "fox")


def test_small_batches_are_put_together():
    batches = [pa.RecordBatch.from_pydict({"text": ["x" * 30, None, "y" * 30]})] * 5
    found = list(joined(iter(batches), "text", 150))
    assert [row for batch in found for row in batch.to_pylist()] == [row for batch in batches for row in batch.to_pylist()]
    assert len(found) < len(batches)
