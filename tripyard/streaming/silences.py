"""Live alerts for grid cells that fall silent: no trip starts there for a set time.

Trips that start less than that time apart form one busy span of their cell, so
a cell's saved state is a few spans, however many trips it has.  Spans are
formed before the shuffle already; a cell with a large share of all trips sends
a few rows per task.  A span's end becomes an alert once the watermark has
passed the end of the quiet time, whether or not the cell has another trip.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ..plans import bikes as bk
from ..session import STATE_SETTINGS, apply_settings, state_partitions
from ..sources.tables import empty_like, path_exists
from .bikes import COMMIT_INTERVAL, WATERMARK_DELAY

QUIET = dt.timedelta(hours=2)
SILENCES_SCHEMA = "start_grid string, last_start timestamp, silent_from timestamp"
SPANS = "start_grid string, first_us bigint, last_us bigint"


def join_spans(spans: pd.DataFrame, quiet_us: int) -> pd.DataFrame:
    """Spans of each cell, with those less than ``quiet_us`` apart joined to one, in order of time."""
    spans = spans.reset_index(drop=True)
    cell = pd.Series(pd.factorize(spans["start_grid"])[0], spans.index, name="cell")
    spans = spans.astype({"first_us": "int64", "last_us": "int64"}).assign(cell=cell).sort_values(["cell", "first_us"], ignore_index=True)
    reached = spans.groupby("cell")["last_us"].cummax()
    gap = spans["first_us"] - reached.groupby(spans["cell"]).shift()
    number = (~(gap < quiet_us)).cumsum()  # a cell's first span has no gap and opens a new one
    return pd.DataFrame({
        "start_grid": spans["start_grid"].groupby(number).first(),
        "first_us": spans["first_us"].groupby(number).min(),
        "last_us": spans["last_us"].groupby(number).max(),
    }).astype({"start_grid": object})


def silences(events: DataFrame, quiet: dt.timedelta = QUIET, delay: str = WATERMARK_DELAY) -> DataFrame:
    """One row per silence in a stream of events with ``rt`` and ``start_grid``.

    A cell falls silent when no trip starts there for less than ``quiet`` after
    its last one, and can do so again after a new trip.  Events without a time
    are left out; those without a cell only move the watermark.  Events behind
    the watermark may be ignored.
    """
    quiet_us = quiet // dt.timedelta(microseconds=1)

    def shorten(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield join_spans(batch, quiet_us)

    def settle(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if key[0] is None:
            return
        first, last = state.get if state.exists else ([], [])
        spans = pd.DataFrame({"start_grid": key[0], "first_us": list(first), "last_us": list(last)})
        for batch in batches:
            spans = join_spans(pd.concat([spans, batch[["start_grid", "first_us", "last_us"]]]), quiet_us)
        over = spans["last_us"] + quiet_us <= state.getCurrentWatermarkMs() * 1000
        yield spans.loc[over, ["start_grid", "last_us"]]
        spans = spans[~over]
        if spans.empty:
            state.remove()
        else:
            state.update((spans["first_us"].tolist(), spans["last_us"].tolist()))
            state.setTimeoutTimestamp(int(-(-(spans["last_us"].min() + quiet_us) // 1000)))

    time = F.unix_micros("rt")
    starts = events.where(F.col("rt").isNotNull()).select("start_grid", time.alias("first_us"), time.alias("last_us"))
    # A task's latest span ends with its latest event, so the watermark is that of the single events.
    spans = starts.mapInPandas(shorten, SPANS).withColumn("rt", F.timestamp_micros("last_us")).withWatermark("rt", delay)
    found = spans.groupBy("start_grid").applyInPandasWithState(
        settle, "start_grid string, last_us bigint", "first array<bigint>, last array<bigint>", "append", GroupStateTimeout.EventTimeTimeout
    )
    return found.select(
        "start_grid", F.timestamp_micros("last_us").alias("last_start"), F.timestamp_micros(F.col("last_us") + F.lit(quiet_us)).alias("silent_from")
    )


def start_silence_alerts(
    spark: SparkSession, messages: DataFrame, out_dir: str, checkpoint_dir: str,
    quiet: dt.timedelta = QUIET, available_now: bool = False, commit_interval: str = COMMIT_INTERVAL, partitions: int | None = None,
) -> StreamingQuery:
    """Write the silences in a message stream to ``out_dir``, each once, also across restarts.

    ``available_now`` takes what is there and stops; ``partitions`` is as in ``session.state_partitions``.
    """
    apply_settings(spark, STATE_SETTINGS)
    found = silences(bk.decode_events(messages), quiet)
    writer = found.writeStream.outputMode("append").format("parquet").option("path", out_dir).option("checkpointLocation", checkpoint_dir)
    with state_partitions(spark, partitions):
        return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=commit_interval)).start()


def read_silences(spark: SparkSession, out_dir: str) -> DataFrame:
    """All silences reported so far (only committed files are read)."""
    if not path_exists(spark, f"{out_dir}/_spark_metadata"):
        return empty_like(spark, SILENCES_SCHEMA)
    return spark.read.schema(SILENCES_SCHEMA).parquet(out_dir)
