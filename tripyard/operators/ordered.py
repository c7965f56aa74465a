"""Operators over a total order of the whole table, without funnelling it through one task.

A plain ``row_number()`` or running ``max()`` over an un-partitioned window
moves every row into a single task.  Here the table is range-partitioned by
the ordering instead (the sampled bounds split even a heavily repeated leading
key, because the ordering ends in a unique column), sorted within each range,
and frozen with a reliable checkpoint so that partition membership is fixed.
A per-range summary (row count or maximum: one row per range) is then carried
across ranges, and each range finishes its own rows in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import shared_dir

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits
_NONE = np.iinfo(np.int64).min


def _ranges(spark) -> int:
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))


def ordered_ranges(df: DataFrame, order: Sequence[Column], ranges: int | None = None) -> DataFrame:
    """``df`` range-partitioned and sorted by ``order``, checkpointed so its partitions stay fixed."""
    spark = df.sparkSession
    shared_dir(spark)
    n = ranges or _ranges(spark)
    return df.repartitionByRange(n, *order).sortWithinPartitions(*order).checkpoint(eager=True)


def number_in_order(df: DataFrame, order: Sequence[Column], seq_col: str = "seq", ranges: int | None = None) -> DataFrame:
    """Add ``seq`` = 1, 2, 3, ... following ``order`` over the whole table.

    Only one count per range reaches the driver; the numbering itself is a
    JVM-side expression evaluated in every range at once.
    """
    ranged = ordered_ranges(df, order, ranges)
    counts = {r["p"]: r["n"] for r in ranged.groupBy(F.spark_partition_id().alias("p")).agg(F.count(F.lit(1)).alias("n")).collect()}
    offsets, total = [], 0
    for p in sorted(counts):
        offsets += [F.lit(p), F.lit(total)]
        total += counts[p]
    start = F.element_at(F.create_map(*offsets), F.spark_partition_id()) if offsets else F.lit(0)
    local = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return ranged.withColumn(seq_col, (start + local + F.lit(1)).cast("long"))


def prior_running_max(df: DataFrame, order: Sequence[Column], value_col: str, out_col: str, ranges: int | None = None) -> DataFrame:
    """Add ``out_col``: the largest ``value_col`` (a long) among rows strictly earlier by ``order``.

    NULL for the first row.  Each range's own maximum is collected (one value
    per range) and the running maximum inside a range is a vectorised
    ``numpy`` scan over Arrow batches.
    """
    ranged = ordered_ranges(df, order, ranges)
    maxima = {
        r["p"]: r["m"]
        for r in ranged.groupBy(F.spark_partition_id().alias("p")).agg(F.max(value_col).alias("m")).collect()
    }
    carry_in, running = {}, None
    for p in sorted(maxima):
        carry_in[p] = running
        m = maxima[p]
        if m is not None:
            running = m if running is None else max(running, m)

    # The range's number travels as a column: a task's own number changes when
    # the result is coalesced or becomes part of a union.
    part = "_range_number"

    def scan(batches):
        current, carry = None, _NONE
        for pdf in batches:
            if not len(pdf):
                continue
            if pdf[part].iloc[0] != current:
                current = pdf[part].iloc[0]
                carry = carry_in.get(current)
                carry = _NONE if carry is None else int(carry)
            pdf = pdf.drop(columns=part)
            values = pdf[value_col].astype("Int64").fillna(_NONE).to_numpy(dtype="int64")
            prior = np.full(len(values), carry, dtype="int64")
            if len(values):
                acc = np.maximum.accumulate(values)
                prior[1:] = np.maximum(acc[:-1], carry)
                carry = max(carry, int(acc[-1]))
            pdf[out_col] = pd.array(prior, dtype="Int64")
            pdf.loc[prior == _NONE, out_col] = pd.NA
            yield pdf

    schema = T.StructType(ranged.schema.fields + [T.StructField(out_col, T.LongType(), True)])
    return ranged.withColumn(part, F.spark_partition_id()).mapInPandas(scan, schema)
