"""Periods in which a sensor logged the same status text, such as RUN or STOP."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions.text import strip_unicode_space, text_to_number
from sensorlake.plans.datasets import first_values

SENSOR = ["plant_code", "machine_code", "parameter_name"]

# A longer pause between two readings ends a period.
LONGEST_PAUSE = "INTERVAL 2 HOURS"


def merge_runs(runs: DataFrame, *keys: str) -> DataFrame:
    """Join runs (status, start_time, end_time, n_readings) that follow one another without a longer pause."""
    order = Window.partitionBy(*keys).orderBy("start_time")
    pause = F.col("start_time") > F.lag("end_time").over(order) + F.expr(LONGEST_PAUSE)
    new = F.lag("start_time").over(order).isNull() | pause | ~F.col("status").eqNullSafe(F.lag("status").over(order))
    numbered = runs.withColumn("_new", new.cast("int")).withColumn("_run", F.sum("_new").over(order))
    merged = numbered.groupBy(*keys, "_run").agg(
        F.first("status").alias("status"),
        F.min("start_time").alias("start_time"),
        F.max("end_time").alias("end_time"),
        F.sum("n_readings").alias("n_readings"),
    )
    return merged.drop("_run")


def status_periods(readings: DataFrame) -> DataFrame:
    """One row per longest run of a sensor's readings that hold the same status.

    A status is a text that is neither blank nor a number; it compares exactly. Any other
    value ends a period. Readings are joined day by day first, so the history of one
    sensor is never sorted in one task; then the few runs of its days are joined.
    """
    values = first_values(readings.where("timestamp IS NOT NULL"), *SENSOR, "timestamp")
    text = F.col("value")
    status = F.when((strip_unicode_space(text) != "") & text_to_number(text).isNull(), text)
    single = values.select(
        *SENSOR,
        F.to_date("timestamp").alias("_day"),
        status.alias("status"),
        F.col("timestamp").alias("start_time"),
        F.col("timestamp").alias("end_time"),
        F.lit(1).cast("long").alias("n_readings"),
    )
    periods = merge_runs(merge_runs(single, *SENSOR, "_day").drop("_day"), *SENSOR)
    return periods.where("status IS NOT NULL").select(*SENSOR, "status", "start_time", "end_time", "n_readings")
