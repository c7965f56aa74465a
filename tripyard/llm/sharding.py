"""A uniform shuffle of a whole table into shards of exact sizes.

How many rows each input partition sends to each shard is drawn first, from the
law a uniform shuffle gives these counts (a multivariate hypergeometric one).
Every partition then deals its rows to the shards in a random order that meets
its counts, the shards receive them, and each is put in a random order again.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.ordered import number_in_order
from ..session import shared_dir
from .common import free_name


def hypergeometric(rng: np.random.Generator, good: int, bad: int, drawn: int) -> int:
    """How many of ``drawn`` items taken from ``good + bad`` are good.

    Exact to double precision at any size: the probabilities are multiplied up
    from the likeliest count over 12 standard deviations to either side.
    """
    total = good + bad
    low, high = max(0, drawn - bad), min(good, drawn)
    if low == high:
        return low
    mode = min(max((good + 1) * (drawn + 1) // (total + 2), low), high)
    width = int(12 * np.sqrt(drawn * (good / total) * (bad / total) * (1 - drawn / total) + 1)) + 12
    k = np.arange(max(low, mode - width), min(high, mode + width), dtype=np.float64)
    steps = np.log((good - k) * (drawn - k)) - np.log((k + 1) * (bad - drawn + k + 1))
    weight = np.cumsum(np.append(0.0, steps))
    weight = np.cumsum(np.exp(weight - weight.max()))
    return int(max(low, mode - width) + np.searchsorted(weight, rng.random() * weight[-1], "right"))


def communication_matrix(rng: np.random.Generator, rows: Sequence[int], sizes: Sequence[int]) -> np.ndarray:
    """Rows that each partition sends to each shard; sums are exactly ``rows`` and ``sizes``."""
    free = [int(s) for s in sizes]
    matrix = np.zeros((len(rows), len(sizes)), dtype=np.int64)
    for p, left in enumerate(rows):
        left = int(left)
        others = sum(free)
        for s, room in enumerate(free):
            others -= room
            matrix[p, s] = taken = hypergeometric(rng, room, others, left)
            left -= taken
            free[s] -= taken
    return matrix


def shard_sizes(rows: int, shards: int) -> list[int]:
    """Shard sizes that add up to ``rows`` and differ by one at most."""
    return [rows // shards + (s < rows % shards) for s in range(shards)]


def shuffle_into_shards(df: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """``df`` with ``shard`` (from 0) and ``slot`` (0, 1, 2, ... in each shard), every order being equally likely.

    Every row counts, repeated ones and nulls too.  The rows are written once to
    the checkpoint folder, so that a task that runs again deals the same rows.
    Columns that ``df`` already has under these two names are replaced.
    """
    shared_dir(df.sparkSession)
    df = df.drop("shard", "slot")
    key = free_name(df, "shuffle_key")
    rows = df.checkpoint()
    counts = dict(rows.groupBy(F.spark_partition_id()).count().collect())
    parts = sorted(counts)
    sizes = shard_sizes(sum(counts.values()), shards)
    matrix = dict(zip(parts, communication_matrix(np.random.default_rng(seed), [counts[p] for p in parts], sizes)))
    schema = T.StructType([*rows.schema.fields, T.StructField("shard", T.IntegerType()), T.StructField(key, T.LongType())])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        rng = np.random.default_rng([seed, part])
        target = rng.permutation(np.repeat(np.arange(shards, dtype=np.int32), matrix.get(part, 0)))
        done = 0
        for batch in batches:
            n = batch.num_rows
            keys = rng.integers(-(2**63), 2**63, n, dtype=np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(target[done : done + n]), pa.array(keys)], [*batch.schema.names, "shard", key])
            done += n

    dealt = number_in_order(rows.mapInArrow(deal, schema), [F.col("shard"), F.col(key)], "slot")
    start = F.array(*[F.lit(int(x)).cast("long") for x in np.cumsum([0, *sizes])])
    return dealt.withColumn("slot", F.col("slot") - 1 - start[F.col("shard")]).drop(key)
