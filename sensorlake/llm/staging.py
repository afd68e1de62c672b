"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake import session

#: Some 100 MB in memory for rows of a few numbers.
BROADCAST_ROWS = 2_000_000

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stage(frame: DataFrame, name: str) -> DataFrame:
    """Write a frame once under ``spark.checkpoint.dir`` and read it back.

    The result has no lineage to recompute and survives lost executors.  The
    shuffle files of the write are dropped as soon as it ends.
    """
    spark = frame.sparkSession
    path = session.work_dir(spark, name)
    before = spark.conf.get(_CLEANUP, "false")
    spark.conf.set(_CLEANUP, "true")
    try:
        frame.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(_CLEANUP, before)
    return spark.read.schema(frame.schema).parquet(path)


def beside(frame: DataFrame, rows: int | None = None) -> DataFrame:
    """A staged frame to join with: broadcast if it has few rows, else left to a sorted join.

    ``rows`` says how many the frame counts for when its rows hold arrays.
    """
    return F.broadcast(frame) if (frame.count() if rows is None else rows) <= BROADCAST_ROWS else frame


def partitions(frame: DataFrame) -> int:
    """The session's number of shuffle partitions."""
    return int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))
