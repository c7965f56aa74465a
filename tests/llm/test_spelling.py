"""Spelling variants against a comparison of every pair of words."""

import random
from collections import Counter

import pytest

from tripyard.llm import spelling


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def brute_force(words, shortest=6, fewest=5, ratio=5):
    counts = {w: n for w, n in Counter(words).items() if w is not None and len(w) >= shortest and n >= fewest}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w, n in counts.items():
        best = min(near[w], key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best is not None and counts[best] >= ratio * n else None
    out = []
    for w, n in counts.items():
        root = w
        while form[root]:
            root = form[root]
        out.append((w, n, len(near[w]), form[w], counts.get(form[w]), root))
    return sorted(out)


@pytest.mark.parametrize("blocks", [1, spelling.BLOCKS])
def test_variants(spark, monkeypatch, blocks):
    monkeypatch.setattr(spelling, "BLOCKS", blocks)  # one block a pass, or all at once
    rng = random.Random(blocks)
    seeds = ["aaaaaa", "abcabc", "naïveté", "ÿÀéßéßé", "thousand", "z" * 300] + ["".join(rng.choices("abcé", k=rng.randrange(5, 9))) for _ in range(20)]
    words = [None, ""] * 9
    for word in seeds:
        for _ in range(8):
            words += [word] * rng.choice([1, 4, 5, 6, 25, 130])
            i = rng.randrange(len(word))
            word = word[:i] + rng.choice(["", "a", "é", word[i] * 2]) + word[i + rng.randrange(2) :]
    df = spark.createDataFrame([(w, i) for i, w in enumerate(words)], "word string, n long")
    got = spelling.spelling_variants(df)
    assert sorted(map(tuple, got.select("word", "n", "n_near", "form", "form_n", "root").collect())) == brute_force(words)


def test_no_words(spark):
    words = spark.createDataFrame([("short",), (None,), ("rarely seen",)], "word string")
    assert spelling.spelling_variants(words).count() == 0


def test_words_are_runs_of_latin_letters(spark):
    df = spark.createDataFrame([("It's ÉCLAIR-Time, naïve×2 Ōsaka",), (None,), ("",), ("12 — ж",)], "text string")
    got = [r.w for r in df.select(spelling.words_of(df.text).alias("w")).collect()]
    assert got == [["it", "s", "Éclair", "time", "naïve×", "saka"], None, [], []]
