"""Spelling variants against brute force, on words made up for the test."""

import random
import re
from collections import Counter

from rosterkit.llm import spelling


def one_edit_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[same + 1:] == b[same + 1:] if len(a) == len(b) else a[same:] == b[same + 1:])


def by_hand(texts):
    counts = Counter()
    for text in texts:
        counts.update(w for w in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if len(w) > 5)
    counts = {w: n for w, n in counts.items() if n >= 5}
    near = {w: [v for v in counts if one_edit_apart(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 5 * counts[w] else None
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        yield w, form[w], root, counts[w], len(near[w]), counts.get(form[w])


def test_variants_by_hand(spark):
    pick = random.Random(9)
    words = ["abcabc", "Bridge", "bridges", "ébridg", "ÉCOLES", "école", "a" * 90, "a" * 91, "a" * 300, "ab" * 60, "short"]
    words += ["".join(pick.choices("abé", k=pick.randint(5, 9))) for _ in range(60)]
    for word in list(words):
        for _ in range(4):
            i = pick.randrange(len(word))
            words.append(pick.choice([word[:i] + word[i + 1:], word[:i] + "b" + word[i:], word[:i] + "c" + word[i + 1:], word + "a"]))
    texts = [None, "", "×÷×÷×÷ 1234567"]
    for word in words:
        texts += [f"{word} {word}, 7{word}_"] * pick.choice([1, 2, 2, 8, 40, 200])
    docs = spark.createDataFrame([(text, 1) for text in texts], "text string, n long").repartition(5)
    got = sorted(map(str, map(tuple, spelling.variants(docs).collect())))
    want = sorted(str(row) for row in by_hand(texts))
    assert got == want and sum("None" not in row for row in want) > 20
    assert spelling.variants(docs.limit(0)).count() == 0
