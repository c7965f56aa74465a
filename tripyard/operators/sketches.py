"""Small summaries that are stored once and merged into answers for any longer period."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Size of a quantile sketch: ranks are right within about 0.5 % of the rows.
QUANTILE_K = 400
# Base-2 logarithm of the values a distinct sketch keeps: counts are right within about 1.5 % (one deviation 0.8 %).
DISTINCT_LG_K = 14


def quantile_summaries(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Per group: rows with a ``value`` (``n``) and a sketch of how it is spread."""
    rows = df.where(F.col(value).isNotNull())
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_bigint(F.col(value).cast("long"), F.lit(QUANTILE_K)).alias("spread"))


def merged_quantiles(summaries: DataFrame, keys: list[Column | str], shares: dict[str, float]) -> DataFrame:
    """Per coarser group: rows, and the value at each of ``shares`` (by column name), from the summaries alone."""
    merged = summaries.groupBy(*keys).agg(F.sum("n").alias("n"), F.kll_merge_agg_bigint("spread", F.lit(QUANTILE_K)).alias("_spread"))
    return merged.select("*", *[F.kll_sketch_get_quantile_bigint("_spread", F.lit(p)).alias(name) for name, p in shares.items()]).drop("_spread")


def distinct_summaries(df: DataFrame, keys: list[Column | str], value: str) -> DataFrame:
    """Per group: a sketch (``seen``) of the distinct non-NULL values."""
    # A sketch leaves out empty text, so every value gets a first character.
    return df.groupBy(*keys).agg(F.theta_sketch_agg(F.concat(F.lit("="), F.col(value).cast("string")), DISTINCT_LG_K).alias("seen"))


def merged_distinct(seen: Column | str) -> Column:
    """Aggregate: one distinct sketch from several; NULLs add nothing."""
    return F.theta_union_agg(seen, DISTINCT_LG_K)


def distinct_estimate(seen: Column) -> Column:
    """How many distinct values a sketch stands for; 0 where there is none."""
    return F.coalesce(F.theta_sketch_estimate(seen), F.lit(0)).cast("double")
