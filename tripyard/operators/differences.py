"""Where two versions of a dated table differ: first by digests, then row by row on the dates that do."""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_hash(df: DataFrame, *first: Column) -> Column:
    """64-bit hash of a whole row that tells NULLs in different columns apart; another one for another ``first``."""
    return F.xxhash64(*first, *df.columns, F.concat(*[F.col(c).isNull().cast("string") for c in df.columns]))


def date_digests(df: DataFrame, date_col: str) -> DataFrame:
    """Per date: rows and the sum of their hashes, which does not depend on their order."""
    return df.groupBy(F.col(date_col).alias("_day")).agg(F.count(F.lit(1)).alias("rows"), F.sum(row_hash(df).cast("decimal(20,0)")).alias("digest"))


def compared_dates(old: DataFrame, new: DataFrame, date_col: str) -> DataFrame:
    """Per date (``_day``) of ``old`` or ``new``: the rows of both, and whether they are the same."""
    before, after = date_digests(old, date_col).alias("o"), date_digests(new, date_col).alias("n")
    same = F.col("o.rows").eqNullSafe(F.col("n.rows")) & F.col("o.digest").eqNullSafe(F.col("n.digest"))
    both = before.join(after, F.col("o._day").eqNullSafe(F.col("n._day")), "full_outer")
    rows = lambda side: F.coalesce(f"{side}.rows", F.lit(0))
    return both.select(F.coalesce("o._day", "n._day").alias("_day"), rows("o").alias("old_cnt"), rows("n").alias("new_cnt"), same.alias("same"))


def differing_dates(old: DataFrame, new: DataFrame, date_col: str) -> DataFrame:
    """The dates (``_day``) on which ``old`` and ``new`` do not hold the same rows."""
    return compared_dates(old, new, date_col).where("NOT same").select("_day")


def row_differences(old: DataFrame, new: DataFrame, date_col: str, suspected: Collection[dt.date | None] = (), equal_dates: bool = False) -> DataFrame:
    """Per date that differs: rows of both versions, and rows that one has beyond the other.

    Columns must have the same names and types.  NULL equals NULL, and a row found three
    times in one version and once in the other counts twice.  Only dates whose digests
    differ are read again and compared.  Dates ``suspected`` to differ are compared without
    digests and so read once; if they turn out equal, they are left out all the same.  Rows
    of a date are told apart by 128 bits of hashes, so a wide row travels as two numbers.
    With ``equal_dates``, dates that do not differ are listed too, with the rows the digests counted.
    """
    columns = old.columns

    def on(days: Collection[dt.date | None]) -> Column:
        named = F.col(date_col).isin([d for d in days if d is not None])
        return named | F.col(date_col).isNull() if None in days else named

    unsure = ~F.coalesce(on(suspected), F.lit(False))
    dates = compared_dates(old.where(unsure), new.where(unsure), date_col)
    dates = (dates if equal_dates else dates.where("NOT same")).collect()  # calendar dates
    days = [*suspected, *[r["_day"] for r in dates if not r["same"]]]
    both = old.select("*", F.lit(1).alias("_old"), F.lit(0).alias("_new")).unionByName(new.select(*columns, F.lit(0).alias("_old"), F.lit(1).alias("_new")))
    hashes = row_hash(old).alias("_hash"), row_hash(old, F.lit(1)).alias("_other")
    counted = both.where(on(days)).groupBy(date_col, *hashes).agg(F.sum("_old").alias("_old"), F.sum("_new").alias("_new"))
    beyond = lambda a, b: F.sum(F.greatest(F.col(a) - F.col(b), F.lit(0))).cast("long")
    out = counted.groupBy(date_col).agg(
        F.sum("_old").cast("long").alias("old_cnt"), F.sum("_new").cast("long").alias("new_cnt"),
        beyond("_old", "_new").alias("only_old_cnt"), beyond("_new", "_old").alias("only_new_cnt"),
    )
    if not equal_dates:
        return out.where("only_old_cnt + only_new_cnt > 0")
    equal = [(r["_day"], r["old_cnt"], r["new_cnt"], 0, 0) for r in dates if r["same"]]
    return out.unionByName(old.sparkSession.createDataFrame(equal, out.schema))
