"""Hard negatives against the scores of all pairs."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from tripyard.llm import hard_negatives as hn


def brute_force(rows, is_anchor):
    """Every anchor's positives and their negatives, with exact whole-number scores."""
    kept = []
    for i, v, label in rows:
        if i is None or label is None or v is None or any(x is None or not math.isfinite(x) for x in v):
            continue
        kept.append((i, [math.floor(256 * x) for x in v], label))
    out = []
    for i, v, label in kept:
        if not is_anchor(i):
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), j, other) for j, w, other in kept if j != i)
        for minus, p, _ in [s for s in scored if s[2] == label][:5]:
            good = [s for s in scored if s[2] != label and 80 * -minus <= 100 * -s[0] <= 100 * -minus][:5]
            out += [(i, p, k + 1, n, -minus, -score) for k, (score, n, _) in enumerate(good)]
    return sorted(out)


def test_hard_negatives(spark):
    rng = random.Random(2)
    centres = [[rng.gauss(0, 0.3) for _ in range(7)] for _ in range(5)]
    rows = [(i, [x + rng.gauss(0, 0.15) for x in centres[i % 5]], rng.choice([0, 1, 1, 1, 2, 7])) for i in range(900)]
    rows += [(900 + i, [0.5] * 7, i % 2) for i in range(60)]  # one vector many times
    rows += [(1000, None, 1), (1001, [None, 1.0], 1), (1002, [math.nan, 1.0], 1), (1003, [1.0, -math.inf], 1), (1004, [0.2, 0.1], None), (1010, [], 1), (1020, [0.4, 0.3], 1), (1030, [0.0] * 7, 2), (None, [0.1] * 7, 1)]
    rng.shuffle(rows)
    df = spark.createDataFrame([(*r, 0, 0) for r in rows], "vec_id long, embedding array<double>, label int, vector int, query int")
    got = hn.hard_negatives(df, F.col("vec_id") % 10 == 0)
    want = brute_force(rows, lambda i: i % 10 == 0)
    assert len(want) > 1000 and sorted(map(tuple, got.collect())) == want
    assert hn.hard_negatives(df.limit(0), F.col("vec_id") % 10 == 0).count() == 0
    assert hn.hard_negatives(df, F.col("vec_id") < 0).count() == 0


def test_very_large_components_stay_exact(spark):
    rows = [(0, [60000.0, 1.0], 0), (1, [59999.99609375, 1.0], 0), (2, [59999.9921875, 1.0], 1), (3, [1e30, 0.0], 1), (4, [-1e30, 0.0], 1)]
    got = hn.hard_negatives(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), F.col("vec_id") == 0).collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 2, 15360000 * 15359999 + 65536, 15360000 * 15359998 + 65536)]


def test_boxes_bound_the_scores():
    rng = np.random.default_rng(4)
    labels, vectors = rng.integers(0, 3, 5000), rng.integers(-300, 300, (5000, 6))
    order = hn.packed_order(labels, vectors, 32)
    assert sorted(order) == list(range(5000))
    tree = hn.packed_tree(order, labels[order], vectors[order], 32)
    query = rng.integers(-300, 300, 6)
    up, down = np.maximum(query, 0), np.minimum(query, 0)
    high, low = tree.high @ up + tree.low @ down, tree.low @ up + tree.high @ down
    scores = tree.vectors @ query
    for leaf in range(157):
        part = scores[leaf * 32 : leaf * 32 + 32]
        assert low[leaf] <= part.min() and part.max() <= high[leaf]
    for node, children in enumerate(tree.children):
        for child in children or ():
            assert high[node] >= high[child] and low[node] <= low[child]
    # Packed leaves are smaller than leaves of rows in any order.
    assert (tree.high - tree.low)[:157].sum() < 0.8 * sum(np.ptp(vectors[k : k + 32], axis=0).sum() for k in range(0, 5000, 32))
