"""Physical-plan checks: the plans Spark chooses for the jobs are the ones they are designed for."""

from __future__ import annotations

from tripyard.jobs import bikes, flights, taxi
from tripyard.plans import taxi as tx
from tripyard.sources.files import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_dimension_joins_are_broadcast_and_scans_pruned(spark, data_root):
    plan = _plan(flights.airline_day_stat_frame(spark, f"{data_root}/sf0.001"))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "arrival_delay" in line][0]
    assert "scheduled_time" not in scan and "tail_number" not in scan  # unused raw columns are not read


def test_rankings_limit_each_date_before_the_shuffle(spark, data_root):
    plan = _plan(flights.airline_delay_rank_frame(spark, f"{data_root}/sf0.001"))
    lines = plan.splitlines()
    limits = [i for i, line in enumerate(lines) if "WindowGroupLimit" in line]
    exchange = [i for i, line in enumerate(lines) if "Exchange hashpartitioning(flight_date" in line]
    assert len(limits) == 2 and exchange and limits[0] < exchange[0] < limits[1]


def test_single_date_ingest_filter_reaches_the_scan(spark, data_root):
    raw = read_table(spark, f"{data_root}/sf0.001", "taxi_trips")
    plan = _formatted(tx.taxi_ingest(raw, "2025-01-15"))
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters")][0]
    assert "GreaterThanOrEqual(tpep_pickup_datetime" in pushed and "LessThan(tpep_pickup_datetime" in pushed


def test_quality_and_taxi_summaries_aggregate_partially_before_shuffling(spark, data_root):
    plan = _plan(taxi.rules_frame(spark, f"{data_root}/sf0.001"))
    assert "partial_count" in plan and plan.count("Exchange hashpartitioning(biz_date") == 1


def test_exact_distinct_riders_use_a_two_level_aggregate(spark, data_root):
    plan = _plan(bikes.counts_frame(spark, f"{data_root}/sf0.001"))
    assert "partial_count(distinct user_id" in plan
    assert "Exchange hashpartitioning(window" in plan and "user_id" in plan.split("Exchange hashpartitioning(window")[2].splitlines()[0]
