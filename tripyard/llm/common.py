"""Helpers shared by the text operators."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from ..operators.relational import bounded_broadcast
from ..session import new_run_dir, shared_dir, use_utc
from ..sources.files import read_table

# ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = b" \t\n\x0b\x0c\r"
# Second and later bytes of a UTF-8 character; all other bytes start one.
CONTINUATION = bytes(range(0x80, 0xC0))
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")

# Text handed to a Python worker at once, so that its memory does not depend on how long texts are.
BATCH_BYTES = 4 * 1024 * 1024


_MIX = np.uint64(0xD6E8FEB86659FD93)


def mixed(x: np.ndarray) -> np.ndarray:
    """64-bit numbers scattered over their whole range, each to another one."""
    x = (x ^ (x >> np.uint64(32))) * _MIX
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(32))


def prepare(spark: SparkSession) -> None:
    """Session settings the text operators rely on: the shared scratch folder and small Arrow batches."""
    use_utc(spark)
    shared_dir(spark)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def read_texts(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    """The table ``name`` of ``data_dir``, with the session prepared."""
    prepare(spark)
    return read_table(spark, data_dir, name)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared scratch folder and return it read back.

    Later jobs start from the files, so a lost executor costs only its own
    tasks, and the planner knows the table's true size.
    """
    path = f"{new_run_dir(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, base: str) -> str:
    """``base``, lengthened until ``df`` has no column of that name in either case."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def without_ids(docs: DataFrame, ids: DataFrame, column: str = "doc_id") -> DataFrame:
    """Rows of ``docs`` whose ``column`` is not in the one-column table ``ids``; rows without an id stay.

    The ids are shipped to every task if their size is within the broadcast
    bound; a larger list is joined by a shuffle.
    """
    key = free_name(docs, "removed_id")
    gone = bounded_broadcast(ids.toDF(key).distinct())
    return docs.join(gone, docs[column] == gone[key], "left_anti")
