"""Similar documents against a comparison of every pair of sets."""

import random

import numpy as np

from tripyard.llm import jaccard


def brute_force(rows, shingle=5, percent=80):
    """Components by comparing all pairs of shingle sets, kept as tuples of words."""
    sets = []
    for _, text in rows:
        low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        words = low.encode().split()
        sets.append({tuple(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))} if words else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    return sorted(((i, len(s), least[g]) for (i, _), s, g in zip(rows, sets, group)), key=str)


def test_similar_documents(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    passage = rng.choices(words, k=60)
    texts = [None, "", " \t\n", "one", "One", "a b c d", "A b c d", "a b c d e", "a b c d e f", "é ß ½", "x " * 3000, "x " * 2999 + "y"]
    base = rng.choices(words, k=120)
    for _ in range(120):  # copies with up to twelve changed words, so that some are similar and some are not
        copy = list(base)
        for _ in range(rng.randrange(13) // 2):
            copy[rng.randrange(len(copy))] = rng.choice(words)
        texts.append(" ".join(copy))
    for k in range(80):  # different documents with a common passage
        texts.append(" ".join(rng.choices(words, k=rng.choice([3, 12, 40, 200])) + passage))
    for k in range(60):  # short texts of a few words, many of them alike
        texts.append(" ".join(rng.choices(words[:2], k=rng.randrange(1, 12))))
    texts += texts[20:30]
    rows = [(i, t) for i, t in enumerate(texts)] + [(3, "one"), (None, texts[40]), (None, "alone among these texts")]
    rng.shuffle(rows)
    df = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, key int, node string").repartition(5)
    got = jaccard.similar_groups(df)
    assert got.columns == ["doc_id", "n_shingles", "component_id"]
    assert sorted(map(tuple, got.collect()), key=str) == brute_force(rows)
    assert jaccard.similar_groups(df.limit(0)).count() == 0
    # No text has a shingle.
    assert sorted(map(tuple, jaccard.similar_groups(df.where("trim(text) = ''").select("doc_id", "text")).collect())) == [(1, 0, 1)]


def test_similar_sets_share_a_key_with_enough_room():
    rng = np.random.default_rng(3)
    for trial in range(3000):
        levels = rng.integers(0, 40, jaccard.SLOTS // 64).repeat(64).astype(np.uint16) if trial % 300 == 0 else levels
        size = int(rng.choice([1, 2, 5, 9, 15, 16, 17, 31, 33, 64, 100, 400, 1500]))
        one = rng.integers(0, 2**64, size, dtype=np.uint64)
        lost = rng.integers(0, size // 5 + 1)
        new = rng.integers(0, 2**64, rng.integers(0, size // 4 + 1), dtype=np.uint64)
        one, two = np.unique(one), np.unique(np.append(one[lost:], new))
        common = len(np.intersect1d(one, two))
        if 100 * common < 80 * len(np.union1d(one, two)):
            continue
        frequent = int(rng.integers(0, 41))
        (a, room_a), (b, room_b) = (jaccard.index_keys(s, levels, frequent) for s in (one, two))
        shared, i, j = np.intersect1d(a, b, return_indices=True)
        assert len(shared) and np.minimum(room_a[i], room_b[j]).max() >= common
