"""Session settings shared by every job: UTC time and the shared scratch folder."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Business dates, pickup hours, trip keys and event times all depend on the
    session zone; pinning it keeps results independent of the machine.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """Root of the cluster's shared scratch folder, as named by ``spark.checkpoint.dir``.

    Jobs write their tables and checkpoints below it.  Only when the session
    names no folder at all and runs on this machine alone is a private one
    created and registered as the checkpoint folder; on a cluster, whose
    machines could not see it, that is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext._jsc.sc().getCheckpointDir()
        if current.isDefined():
            root = current.get()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise ValueError("spark.checkpoint.dir must name a folder that all machines of the cluster share")
        root = tempfile.mkdtemp(prefix="tripyard-")
        spark.sparkContext.setCheckpointDir(root)
    if spark.sparkContext._jsc.sc().getCheckpointDir().isEmpty():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder below the shared scratch folder for one job run."""
    return f"{shared_dir(spark)}/tripyard/{name}-{uuid.uuid4().hex[:12]}"


# Settings the jobs are designed for on a large cluster.  ``apply_settings``
# sets only those the session has not set itself, so a cluster's own tuning wins.
RECOMMENDED_SETTINGS = {
    # Adaptive execution: coalesce small shuffle partitions, split skewed ones,
    # and turn joins into broadcasts when a side turns out small at run time.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * 1024 * 1024),
    # Scan splits of 256 MB keep per-task memory bounded on wide raw tables.
    "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
    # Window state of the live job lives off-heap in RocksDB; a commit stores what changed, not a whole snapshot.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}
STATE_SETTINGS = {key: value for key, value in RECOMMENDED_SETTINGS.items() if ".stateStore." in key}
LEAST_STATE_PARTITIONS = 8


def apply_settings(spark: SparkSession, settings: dict[str, str] | None = None) -> dict[str, str]:
    """Set each recommended setting the session leaves unset; return what was set."""
    applied = {}
    for key, value in (settings or RECOMMENDED_SETTINGS).items():
        if spark.conf.get(key, None) in (None, ""):
            spark.conf.set(key, value)
            applied[key] = value
    return applied


@contextmanager
def state_partitions(spark: SparkSession, partitions: int | None = None) -> Iterator[None]:
    """Streams started within keep their state in ``partitions`` parts; by default in one for every core.

    Every micro-batch opens and commits each part, also an empty one, so the
    session's number of shuffle partitions, meant for large batch jobs, would
    cost far more than the work on the rows.  It is the upper limit here.  A
    stream that restarts from its checkpoint keeps the number it began with.
    """
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    cores = max(spark.sparkContext.defaultParallelism, LEAST_STATE_PARTITIONS)
    spark.conf.set(key, str(partitions or min(int(before), cores)))
    try:
        yield
    finally:
        spark.conf.set(key, before)
