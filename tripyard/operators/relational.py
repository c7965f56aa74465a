"""Relational building blocks shared by the flight, taxi and bike jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Largest side, in estimated bytes, that is shipped whole to every task in a
# join.  Lookups (carriers, airports, zones) are a few kilobytes; anything past
# this bound is joined by a shuffle instead.
BROADCAST_BYTE_LIMIT = 32 * 1024 * 1024


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def estimated_bytes(df: DataFrame) -> int:
    """Catalyst's size estimate of ``df`` (from file sizes, without running a job)."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame, max_bytes: int = BROADCAST_BYTE_LIMIT) -> bool:
    """True when Catalyst's size estimate of ``df`` is at most ``max_bytes``.

    The estimate starts from the bytes of the files scanned and never shrinks
    through operators whose output size is unknown, so a side of unbounded
    size is never reported as small.
    """
    return estimated_bytes(df) <= max_bytes


def bounded_broadcast(df: DataFrame, max_bytes: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only after checking its size against ``max_bytes``.

    A larger side is returned unmarked, so the planner falls back to a shuffle
    join (with adaptive skew handling) instead of shipping an unbounded table
    to every task.
    """
    return F.broadcast(df) if fits_broadcast(df, max_bytes) else df


def for_date(df: DataFrame, col: str, date=None) -> DataFrame:
    """Rows of one date, or all rows when ``date`` is None."""
    return df if date is None else df.where(F.col(col) == F.lit(date))


def require_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows with a NULL in any of ``cols`` (empty text passes)."""
    cond = None
    for c in cols:
        term = F.col(c).isNotNull()
        cond = term if cond is None else cond & term
    return df.where(cond)


def latest_slice(df: DataFrame, col: str) -> DataFrame:
    """Rows whose ``col`` equals the table-wide maximum of ``col``.

    The one-row maximum is joined back with a left-semi join, which Spark
    broadcasts; the maximum itself is a partial-then-final aggregate.
    """
    top = df.agg(F.max(col).alias("_latest_value"))
    return df.join(F.broadcast(top), F.col(col) == F.col("_latest_value"), "left_semi")


def top_n(df: DataFrame, partition_cols: Sequence[str], order: Sequence[Column], n: int, rank_col: str = "rank_no") -> DataFrame:
    """Number rows 1, 2, 3 within each partition by ``order`` and keep ranks up to ``n``.

    A literal bound on ``row_number`` lets Spark insert a per-partition group
    limit before the shuffle, so only the top ``n`` of each group travel.
    """
    w = Window.partitionBy(*partition_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= F.lit(n))


def stack_rows(df: DataFrame, keep: Sequence[str], rows: Sequence[Sequence[Column]], names: Sequence[str]) -> DataFrame:
    """Turn each input row into ``len(rows)`` output rows (an unpivot).

    ``rows`` lists, per output row, one expression per name in ``names``.
    """
    structs = [F.struct(*[_col(e).alias(nm) for e, nm in zip(r, names)]) for r in rows]
    return df.select(*keep, F.inline(F.array(*structs)))


def last_non_null(value: Column | str, order: Column | str) -> Column:
    """Aggregate: the value at the largest ``order`` among rows where the value is not NULL."""
    v = _col(value)
    return F.max_by(v, F.when(v.isNotNull(), _col(order)))
