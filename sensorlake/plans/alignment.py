"""Loggers of one machine on a common time line.

The loggers of a file set write at different instants. Aligned, every instant of the
set shows the latest number of each of its sensors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions.names import base_name, prefix_of
from sensorlake.functions.text import text_to_number


def aligned_file_sets(readings: DataFrame) -> DataFrame:
    """One row per file set and instant: ``cells`` of (parameter_name, value, read_at), sorted by name.

    Texts and nulls never replace a number. Several numbers of a sensor at one instant:
    the first by id, file, unit and text counts. Rows without a time are left out.
    """
    number = text_to_number(F.col("value"))
    rows = readings.where(F.col("timestamp").isNotNull()).select(
        prefix_of(base_name("source_file")).alias("prefix"),
        "timestamp",
        "parameter_name",
        F.struct("parameter_id", "source_file", "unit", "value", number.alias("number")).alias("read"),
    )
    # The only shuffle: all steps below work within a set.
    first = F.min(F.when(F.col("read.number").isNotNull(), F.col("read")))["number"]
    cells = rows.repartition("prefix").groupBy("prefix", "timestamp", "parameter_name").agg(first.alias("value"))
    # Instants are numbered, and each number holds from its own to the one before the sensor's next.
    in_set, sensor = Window.partitionBy("prefix"), Window.partitionBy("prefix", "parameter_name", F.col("value").isNull())
    cells = cells.withColumn("at", F.dense_rank().over(in_set.orderBy("timestamp"))).withColumn("last", F.max("at").over(in_set))
    until = F.coalesce(F.lead("at").over(sensor.orderBy("timestamp")) - 1, "last")
    held = cells.withColumn("until", F.when(F.col("value").isNull(), F.col("at")).otherwise(until))
    shown = held.select("*", F.explode(F.sequence("at", "until")).alias("instant"))
    cell = F.when(F.col("value").isNotNull(), F.struct("parameter_name", "value", F.col("timestamp").alias("read_at")))
    return (
        shown.groupBy("prefix", "instant")
        .agg(F.max("timestamp").alias("timestamp"), F.array_sort(F.collect_list(cell)).alias("cells"))
        .select("prefix", "timestamp", "cells")
    )
