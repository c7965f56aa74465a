"""Exact shard sizes, gapless slots and a uniform law of the shuffle."""

from collections import Counter
from math import comb

import numpy as np

from tripyard.llm import sharding


def test_counts_follow_the_hypergeometric_law():
    rng = np.random.default_rng(1)
    for good, bad, drawn in [(5, 7, 4), (3, 3, 6), (1, 9, 5), (8, 2, 9)]:
        seen = Counter(sharding.hypergeometric(rng, good, bad, drawn) for _ in range(20_000))
        for k in range(drawn + 1):
            want = comb(good, k) * comb(bad, drawn - k) / comb(good + bad, drawn)
            assert abs(seen[k] / 20_000 - want) < 0.015
    big = [sharding.hypergeometric(rng, 10**11, 7 * 10**11, 10**7) for _ in range(400)]
    assert abs(np.mean(big) - 1.25e6) < 300 and 900 < np.std(big) < 1200


def test_matrix_has_exact_sums():
    rng = np.random.default_rng(2)
    rows, sizes = [0, 5, 1000, 3, 77], sharding.shard_sizes(1085, 8)
    matrix = sharding.communication_matrix(rng, rows, sizes)
    assert matrix.sum(1).tolist() == rows and matrix.sum(0).tolist() == sizes and matrix.min() == 0


def test_every_row_gets_one_slot(spark):
    rows = [(i % 90 or None, "same" if i % 3 else None, i) for i in range(1003)]
    df = spark.createDataFrame(rows, "doc_id long, text string, shuffle_key long").repartition(5)
    out = sharding.shuffle_into_shards(df, 8, seed=4).collect()
    assert sorted(r.shuffle_key for r in out) == list(range(1003))
    for s in range(8):
        assert sorted(r.slot for r in out if r.shard == s) == list(range(126 if s < 3 else 125))
    # Neighbours in the input are no neighbours any more, and other seeds give other orders.
    order = [r.shuffle_key for r in sorted(out, key=lambda r: (r.shard, r.slot))]
    assert abs(np.corrcoef(order, range(1003))[0, 1]) < 0.15
    assert order != [r.shuffle_key for r in sorted(sharding.shuffle_into_shards(df, 8, seed=5).collect(), key=lambda r: (r.shard, r.slot))]
    assert sharding.shuffle_into_shards(df.limit(0), 8).count() == 0
    assert sharding.shuffle_into_shards(df.limit(2), 8).count() == 2


def test_partitions_without_rows_and_columns_of_the_same_names(spark):
    df = spark.range(6).selectExpr("id", "id as Shard", "'old' as slot")
    for rows in (df.repartition(9), df.repartition(2).where("id < 3").union(df.limit(0)), df.where("id < 0")):
        out = sharding.shuffle_into_shards(rows, 4).collect()
        assert sorted(r.id for r in out) == sorted(r.id for r in rows.collect())
        sizes = sharding.shard_sizes(len(out), 4)
        assert sorted((r.shard, r.slot) for r in out) == [(s, k) for s in range(4) for k in range(sizes[s])]
