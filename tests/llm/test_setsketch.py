"""SetSketch near-duplicates against brute force, on texts made up for the test."""

import random

import numpy as np
import pytest

from rosterkit.llm import setsketch


def by_hand(rows):
    sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and group[i] != group[j] and 100 * len(a & b) >= 85 * len(a | b):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    for (i, _), s, g in zip(rows, sets, group):
        yield i, len(s), min(j for (j, _), h in zip(rows, group) if h == g)


@pytest.mark.parametrize("crowded, block, short", [(4, 4096, 512), (1, 5, 512), (1, 5, 40), (99, 1, 1)])
def test_groups_by_hand(spark, crowded, block, short, monkeypatch):
    monkeypatch.setattr(setsketch, "SHORT", short)
    monkeypatch.setattr(setsketch, "CROWDED", crowded)
    monkeypatch.setattr(setsketch, "BLOCK", block)
    pick = random.Random(12)
    words = ["".join(pick.choices("abcdeé", k=5)) for _ in range(200)]
    texts = [None, "", " \n", "x", "X", "x y", "y x", "x y x y x y", "a" * 9000]
    base = pick.choices(words, k=80)
    for i in range(150):  # near copies of one text, some of which are like another only through a third
        base = pick.choices(words, k=pick.randint(3, 80)) if i % 40 == 39 else base
        copy = list(base)
        for _ in range(pick.randint(0, 3)):
            copy[pick.randrange(len(copy))] = pick.choice(words)
        texts.append(" ".join(copy))
        base = copy if i % 5 == 0 else base
    rows = list(enumerate(texts))
    pick.shuffle(rows)
    docs = spark.createDataFrame([(i, text, b"x", 0) for i, text in rows], "doc_id long, text string, node binary, band long").repartition(5)
    got = sorted(tuple(r) for r in setsketch.near_duplicate_groups(docs).collect())
    want = sorted(by_hand(rows))
    assert got == want and len({g for *_, g in want}) < 100
    assert setsketch.near_duplicate_groups(docs.limit(0)).count() == 0
    odd = spark.createDataFrame([(None, "a b c d"), (5, "a b c d"), (5, "q r s"), (None, None)], "doc_id long, text string")
    assert sorted(map(str, setsketch.near_duplicate_groups(odd).collect())) == sorted(
        f"Row(doc_id={i}, n_shingles={n}, component_id={c})" for i, n, c in ((None, 2, 5), (5, 2, 5), (5, 1, 5), (None, 0, None)))


def test_likely_similarity_is_near_the_true_one():
    numbers = np.random.default_rng(3).integers(0, 1 << 63, 3000).astype(np.uint64)
    for shared in (0, 500, 900, 990):
        a, b = np.sort(numbers[:1000]), np.sort(numbers[1000 - shared:2000 - shared])
        found = setsketch.likely_similarity(*(setsketch.sketch(s)[None] for s in (a, b)), np.array([1000]), np.array([1000]))
        assert abs(found[0] - shared / (2000 - shared)) < 0.12


def test_a_sketch_of_a_union_is_the_larger_of_each_two_registers():
    numbers = np.random.default_rng(4).integers(0, 1 << 63, 700).astype(np.uint64)
    a, b, both = (setsketch.sketch(s) for s in (numbers[:400], numbers[300:], numbers))
    assert (np.maximum(a, b) == both).all()
