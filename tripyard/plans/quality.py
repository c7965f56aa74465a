"""Data-quality checks over the taxi trip detail and the dimensions.

Rules report, never block: a failed rule is a row with ``check_status =
'failed'``; the job carries on.  All per-date rule counts come from one
aggregate over the detail, unpivoted afterwards, so the detail is read once no
matter how many rules there are.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import lenient_int, rate_or_zero, rounded_ratio_double
from ..operators.relational import fits_broadcast, latest_slice, stack_rows
from .taxi import all_valid, any_invalid, trip_rollup

QUALITY_OVERVIEW_SCHEMA = (
    "biz_date date, total_trip_cnt bigint, valid_trip_cnt bigint, invalid_trip_cnt bigint, "
    "invalid_amount_cnt bigint, invalid_distance_cnt bigint, invalid_location_cnt bigint, "
    "invalid_amount_rate double, invalid_distance_rate double, invalid_location_rate double, "
    "overall_invalid_rate double"
)
RULE_RESULT_SCHEMA = (
    "biz_date date, rule_name string, rule_target string, check_status string, failed_count bigint, "
    "total_count bigint, failed_rate double, expected_value string"
)
RUN_HISTORY_SCHEMA = RULE_RESULT_SCHEMA + ", run_id string, run_at timestamp"


@dataclass(frozen=True)
class Rule:
    """A row-level quality rule: ``fails`` is true on a failing row."""

    name: str
    target: str
    expected: str
    fails: Column


def default_rules() -> list[Rule]:
    """The three standing rules on the trip detail, as they are reported."""
    return [
        Rule("non_negative", "fare_amount,total_amount", "fare_amount >= 0 and total_amount >= 0", F.col("is_valid_amount") == 0),
        Rule("non_negative", "trip_distance", "trip_distance >= 0", F.col("is_valid_distance") == 0),
        Rule("fk_exists", "PULocationID,DOLocationID", "pickup and dropoff location exist in dim_taxi_zone", F.col("is_valid_location") == 0),
    ]


def non_negative(cols: Sequence[str]) -> Column:
    """Row check: 1 when every column is at least 0 (NULL and NaN fail, zero passes), else 0."""
    cond = None
    for c in cols:
        term = (F.col(c) >= 0) & ~F.isnan(F.col(c).cast("double"))
        cond = term if cond is None else cond & term
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def check_fk_exists(df: DataFrame, cols: Sequence[str], dim: DataFrame, key: str, flag: str) -> DataFrame:
    """Add ``flag``: 1 when every column in ``cols`` matches some ``dim[key]``, else 0 (NULL fails).

    The distinct dimension keys are joined once per column with a size-checked
    broadcast, so the fact side is not shuffled and a repeated key does not
    multiply rows.  A row failing on several columns still counts once.
    """
    keys = dim.where(F.col(key).isNotNull()).select(F.col(key).alias("_fk_key")).distinct()
    small = fits_broadcast(keys)
    out, markers = df, []
    for i, c in enumerate(cols):
        marker = f"_fk_hit_{i}"
        side = keys.select(F.col("_fk_key").alias(marker))
        side = F.broadcast(side) if small else side
        out = out.join(side, out[c] == side[marker], "left")
        markers.append(F.col(marker).isNotNull())
    ok = markers[0]
    for m in markers[1:]:
        ok = ok & m
    return out.withColumn(flag, F.when(ok, F.lit(1)).otherwise(F.lit(0))).drop(*[f"_fk_hit_{i}" for i in range(len(cols))])


def not_null_rule(cols: Sequence[str]) -> Rule:
    """A rule failing rows with a NULL in any of ``cols`` (a row counts once)."""
    cond = None
    for c in cols:
        term = F.col(c).isNull()
        cond = term if cond is None else cond | term
    return Rule("not_null", ",".join(cols), " and ".join(f"{c} is not null" for c in cols), cond)


def _overview_counts() -> list[Column]:
    return [
        F.count_if(F.col("is_valid_amount") == 0).alias("invalid_amount_cnt"),
        F.count_if(F.col("is_valid_distance") == 0).alias("invalid_distance_cnt"),
        F.count_if(F.col("is_valid_location") == 0).alias("invalid_location_cnt"),
    ]


def _overview_finish(agg: DataFrame) -> DataFrame:
    total = F.col("total_trip_cnt")
    return agg.select(
        "biz_date", "total_trip_cnt", "valid_trip_cnt", "invalid_trip_cnt",
        "invalid_amount_cnt", "invalid_distance_cnt", "invalid_location_cnt",
        rate_or_zero(F.col("invalid_amount_cnt"), total).alias("invalid_amount_rate"),
        rate_or_zero(F.col("invalid_distance_cnt"), total).alias("invalid_distance_rate"),
        rate_or_zero(F.col("invalid_location_cnt"), total).alias("invalid_location_rate"),
        rate_or_zero(F.col("invalid_trip_cnt"), total).alias("overall_invalid_rate"),
    )


def quality_overview(detail: DataFrame) -> DataFrame:
    """Per business date: total, valid and invalid trips, per-rule failures and rates."""
    agg = detail.groupBy("biz_date").agg(
        F.count(F.lit(1)).alias("total_trip_cnt"),
        F.count_if(all_valid()).alias("valid_trip_cnt"),
        F.count_if(any_invalid()).alias("invalid_trip_cnt"),
        *_overview_counts(),
    )
    return _overview_finish(agg)


def _rules_finish(agg: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    long = stack_rows(
        agg,
        ["biz_date", "total_count"],
        [[F.lit(r.name), F.lit(r.target), F.col(f"_failed_{i}"), F.lit(r.expected)] for i, r in enumerate(rules)],
        ["rule_name", "rule_target", "failed_count", "expected_value"],
    )
    return long.select(
        "biz_date", "rule_name", "rule_target",
        F.when(F.col("failed_count") == 0, "passed").otherwise("failed").alias("check_status"),
        F.col("failed_count").cast("long").alias("failed_count"),
        F.col("total_count").cast("long").alias("total_count"),
        rate_or_zero(F.col("failed_count"), F.col("total_count")).alias("failed_rate"),
        "expected_value",
    )


def rule_results(detail: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """Per business date and rule: failed and total rows, failure rate and status, in long format.

    One grouped aggregate computes every rule's failure count in a single scan
    of the detail; an ``inline`` of literal structs then unpivots the counts.
    """
    rules = list(rules) if rules is not None else default_rules()
    agg = detail.groupBy("biz_date").agg(
        F.count(F.lit(1)).alias("total_count"),
        *[F.count_if(r.fails).alias(f"_failed_{i}") for i, r in enumerate(rules)],
    )
    return _rules_finish(agg, rules)


def rollup_with_rules(detail: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """A ``trip_rollup`` that also counts each rule's failures, so that one scan serves summaries and quality tables."""
    rules = list(rules) if rules is not None else default_rules()
    return trip_rollup(detail, *_overview_counts(), *[F.count_if(r.fails).alias(f"_failed_{i}") for i, r in enumerate(rules)])


def overview_from_rollup(rollup: DataFrame) -> DataFrame:
    """The quality overview from a ``rollup_with_rules`` brought together by date."""
    agg = rollup.select(
        "biz_date",
        F.col("trip_cnt").alias("total_trip_cnt"),
        "valid_trip_cnt",
        F.col("abnormal_trip_cnt").alias("invalid_trip_cnt"),
        "invalid_amount_cnt", "invalid_distance_cnt", "invalid_location_cnt",
    )
    return _overview_finish(agg)


def rule_results_from_rollup(rollup: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """The rule results from a ``rollup_with_rules`` of the same rules, brought together by date."""
    rules = list(rules) if rules is not None else default_rules()
    agg = rollup.select("biz_date", F.col("trip_cnt").alias("total_count"), *[f"_failed_{i}" for i in range(len(rules))])
    return _rules_finish(agg, rules)


def not_null_check(detail: DataFrame, cols: Sequence[str]) -> DataFrame:
    """The declared not-null rule, per business date, reported like the standing rules."""
    res = rule_results(detail, [not_null_rule(cols)])
    return res.select("biz_date", "rule_name", "rule_target", "check_status", "failed_count", "total_count", "failed_rate")


def row_count_fluctuation(detail: DataFrame, max_ratio: float = 0.5) -> DataFrame:
    """Flag dates whose row count changes by more than ``max_ratio`` from the previous date present.

    The detail is reduced to one row per date first; the ordered ``lag`` then
    runs over that small per-date table only.
    """
    daily = detail.groupBy("biz_date").agg(F.count(F.lit(1)).alias("cnt"))
    prev = F.lag("cnt").over(Window.orderBy("biz_date"))
    with_prev = daily.select("biz_date", "cnt", prev.alias("prev_cnt"))
    diff = F.abs(F.col("cnt") - F.col("prev_cnt"))
    # Exact comparison of diff / prev_cnt > max_ratio, with the ratio as a fraction a / b.
    ratio = Fraction(str(max_ratio))
    exceeded = diff.cast("decimal(38,0)") * F.lit(ratio.denominator) > F.col("prev_cnt").cast("decimal(38,0)") * F.lit(ratio.numerator)
    return with_prev.select(
        "biz_date",
        F.col("cnt").cast("long").alias("cnt"),
        F.col("prev_cnt").cast("long").alias("prev_cnt"),
        rounded_ratio_double(diff, F.col("prev_cnt"), 4).alias("change_ratio"),
        F.when(F.col("prev_cnt").isNotNull() & exceeded, "failed").otherwise("passed").alias("check_status"),
    )


def weekday_anomalies(detail: DataFrame, spreads: int = 3, least_ratio: float = 0.1) -> DataFrame:
    """Flag dates whose row count is unusual for their weekday.

    A date is compared with the median of all dates present of the same
    weekday.  It fails when it is off by more than ``spreads`` times the median
    distance from that median, and by more than ``least_ratio`` of it, so that
    one outlier moves neither measure and small changes on steady days pass.
    The windows run over one row per date.
    """
    daily = detail.groupBy("biz_date").agg(F.count(F.lit(1)).alias("cnt")).withColumn("weekday", F.date_format("biz_date", "EEEE"))
    same_day = Window.partitionBy("weekday")
    rows = daily.withColumn("usual_cnt", F.median("cnt").over(same_day))
    rows = rows.withColumn("off", F.abs(F.col("cnt") - F.col("usual_cnt"))).withColumn("spread", F.median("off").over(same_day))
    unusual = F.col("off") > F.greatest(F.col("spread") * F.lit(spreads), F.col("usual_cnt") * F.lit(least_ratio))
    return rows.select("biz_date", "weekday", "cnt", "usual_cnt", "spread", F.when(unusual, "failed").otherwise("passed").alias("check_status"))


def quality_by_area(detail: DataFrame) -> DataFrame:
    """Failed trips per business date, pickup borough and zone, with subtotals per borough, per date and in all.

    ``level`` says what a row adds up (``zone``, ``borough``, ``date``, ``all``);
    the columns below it are null.  Trips are counted by zone first, so only
    those few counts are multiplied for the subtotals.
    """
    area = ["biz_date", "pickup_borough", "pickup_zone"]
    by_zone = detail.groupBy(*area).agg(F.count(F.lit(1)).alias("total_trip_cnt"), F.count_if(any_invalid()).alias("invalid_trip_cnt"), *_overview_counts())
    counts = by_zone.columns[len(area):]
    level = F.element_at(F.array(*map(F.lit, ("zone", "borough", "", "date", "", "", "", "all"))), F.grouping_id().cast("int") + 1)
    sums = by_zone.rollup(*area).agg(level.alias("level"), *[F.sum(c).alias(c) for c in counts])
    return sums.select("level", *area, *counts, rate_or_zero(F.col("invalid_trip_cnt"), F.col("total_trip_cnt")).alias("invalid_rate"))


def tag_run(results: DataFrame, run_id: str, run_at: str) -> DataFrame:
    """Rule results tagged with a run id and run time (``yyyy-MM-dd HH:mm:ss``, session zone)."""
    return results.select(*results.columns, F.lit(run_id).alias("run_id"), F.lit(run_at).cast("timestamp").alias("run_at"))


def newest_runs(history: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` newest runs in a history table: rule rows and failed rules per run."""
    per_run = history.groupBy("run_id", "run_at").agg(
        F.count(F.lit(1)).alias("result_rows"),
        F.count_if(F.col("check_status") == "failed").alias("failed_rules"),
    )
    return per_run.orderBy(F.desc("run_at"), F.desc("run_id")).limit(n).select(
        "run_id", "run_at", F.col("result_rows").cast("long"), F.col("failed_rules").cast("long")
    )


def dimension_key_check(dims: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Keys present more than once in a dimension: ``(dimension, key_value, copies)``.

    ``dims`` maps a dimension name to the dimension and its key column.  Keys
    are compared exactly and written as text.
    """
    parts = []
    for name, (df, key) in dims.items():
        counted = df.groupBy(F.col(key).cast("string").alias("key_value")).agg(F.count(F.lit(1)).alias("copies"))
        parts.append(counted.where(F.col("copies") >= 2).select(F.lit(name).alias("dimension"), "key_value", F.col("copies").cast("long")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- configured rules

CONFIGURED_RESULT_SCHEMA = (
    "rule_name string, table_name string, rule_target string, check_status string, "
    "failed_count bigint, total_count bigint, failed_rate double"
)


def _with_check(rows: DataFrame, rule: Mapping, tables: Mapping[str, DataFrame], flag: str) -> DataFrame:
    """``rows`` with ``flag``: 1 where the rule holds, else 0."""
    target = rule["target"]
    if rule["rule"] == "not_null":
        return rows.withColumn(flag, F.when(not_null_rule(target).fails, 0).otherwise(1))
    if rule["rule"] == "non_negative":
        kinds = dict(rows.dtypes)
        read = {c: f"{flag}_{i}" for i, c in enumerate(target)}
        typed = rows.withColumns({name: lenient_int(c) if kinds[c] == "string" else F.col(c) for c, name in read.items()})
        return typed.withColumn(flag, non_negative(list(read.values()))).drop(*read.values())
    if rule["rule"] == "fk_exists":
        lookup = tables[rule["lookup"]]
        return check_fk_exists(rows, target, lookup.where(F.col(rule["key"]).cast("string") != ""), rule["key"], flag)
    raise ValueError(f"unknown rule {rule['rule']!r}")


def run_rules(rules: Sequence[Mapping], tables: Mapping[str, DataFrame]) -> DataFrame:
    """Check configured rules over whole tables; one row per rule, whether it fails or not.

    A rule names its ``rule``, ``table`` and ``target`` columns, and for ``fk_exists`` the
    ``lookup`` table and its ``key``.  ``not_null``, ``non_negative`` and ``fk_exists`` count
    rows, all rules of a table in one scan; text is read as a whole number where one is asked
    for, and an empty key is never found.  ``row_count_fluctuation`` counts dates of its target.
    """
    parts = []
    for table in dict.fromkeys(r["table"] for r in rules):
        by_row = [r for r in rules if r["table"] == table and r["rule"] != "row_count_fluctuation"]
        rows = tables[table]
        for i, rule in enumerate(by_row):
            rows = _with_check(rows, rule, tables, f"_holds_{i}")
        counts = rows.agg(F.count(F.lit(1)).alias("total"), *[F.count_if(F.col(f"_holds_{i}") == 0).alias(f"_failed_{i}") for i in range(len(by_row))])
        if by_row:
            parts.append(stack_rows(counts, [], [[F.lit(r["rule"]), F.lit(table), F.lit(",".join(r["target"])), F.col(f"_failed_{i}"), F.col("total")] for i, r in enumerate(by_row)], _CHECKED))
        for rule in rules:
            if rule["table"] == table and rule["rule"] == "row_count_fluctuation":
                (column,) = rule["target"]
                dated = tables[table].where(F.col(column).isNotNull()).select(F.to_date(column).alias("biz_date"))
                failed = F.count_if(F.col("check_status") == "failed")
                parts.append(row_count_fluctuation(dated).agg(failed.alias("failed"), F.count(F.lit(1)).alias("total")).select(
                    F.lit(rule["rule"]).alias("rule_name"), F.lit(table).alias("table_name"), F.lit(column).alias("rule_target"), F.col("failed").alias("failed_count"), F.col("total").alias("total_count"),
                ))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select(
        "rule_name", "table_name", "rule_target", F.when(F.col("failed_count") == 0, "passed").otherwise("failed").alias("check_status"),
        "failed_count", "total_count", rate_or_zero("failed_count", "total_count").alias("failed_rate"),
    )


_CHECKED = ["rule_name", "table_name", "rule_target", "failed_count", "total_count"]


def newest_results(history: DataFrame) -> DataFrame:
    """The rule results of the latest run in a history table."""
    return latest_slice(history, "run_at").drop("run_id", "run_at")
