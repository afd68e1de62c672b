"""Sensor levels during events, compared with all other times of the same machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake import schemas
from sensorlake.functions.text import text_to_number
from sensorlake.session import materialize

SENSOR = ["plant_code", "machine_code", "parameter_name"]


def median_of_counts(counts: DataFrame, n: str, *keys: str) -> DataFrame:
    """(keys, n, median) of numbers given as (keys, number, n): the mean of the two middle ones if they are even in number."""
    every = Window.partitionBy(*keys)
    ranked = counts.where(F.col(n) > 0).withColumns(
        {"_total": F.sum(n).over(every), "_upto": F.sum(n).over(every.orderBy("number"))}
    )

    def at(place: F.Column) -> F.Column:
        return F.min(F.when(F.col("_upto") >= place, F.col("number")))

    middle = (at(F.expr("(_total + 1) DIV 2")) + at(F.expr("(_total + 2) DIV 2"))) / 2
    return ranked.groupBy(*keys).agg(F.first("_total").alias(n), middle.alias(f"median_{n[2:]}"))


def event_sensor_contrast(readings: DataFrame, ledger_marks: DataFrame, event_windows: DataFrame) -> DataFrame:
    """Per event and sensor: how many numbers lie inside and outside the event, and their medians.

    Inside are readings in the window from files marked for the event; outside are those
    before or after the window, whatever their marks. A repeated row counts once, and only
    finite numbers count. Readings are reduced to how often each number occurs before any
    event is looked at; what lies outside an event is all less what lies in its window.
    """
    # Equal rows are of one file, and the rows of a file, kept together, compress well in the shuffle.
    rows = readings.where("timestamp IS NOT NULL").select(*schemas.READING_COLUMNS).repartition("source_file").distinct()
    number = text_to_number(F.col("value"))
    rows = rows.select(*SENSOR, "timestamp", "source_file", number.alias("number")).where(F.abs("number") < float("inf"))
    # Minus zero and zero are one number.
    rows = materialize(rows.withColumn("number", F.col("number") + F.lit(0.0)), "numbers")

    windows = event_windows.where("start_time <= end_time").select("event", "start_time", "end_time")
    days = windows.withColumn("_day", F.explode(F.sequence(F.to_date("start_time"), F.to_date("end_time"))))
    within = rows.withColumn("_day", F.to_date("timestamp")).join(days, "_day")
    within = within.where(F.col("timestamp").between(F.col("start_time"), F.col("end_time")))
    marked = ledger_marks.select("source_file", "event", F.lit(True).alias("_marked")).distinct()
    within = within.join(marked, ["source_file", "event"], "left").groupBy("event", *SENSOR, "number").agg(
        F.count("_marked").alias("n_inside"), F.count("*").alias("_within")
    )
    within = materialize(within, "numbers-in-windows")

    sensor = ["event", *SENSOR]
    inside = materialize(median_of_counts(within, "n_inside", *sensor), "inside")
    everywhere = rows.groupBy(*SENSOR, "number").agg(F.count("*").alias("_all"))
    others = everywhere.join(inside.select(*sensor), SENSOR).join(within.drop("n_inside"), [*sensor, "number"], "left")
    others = others.withColumn("n_outside", F.col("_all") - F.coalesce("_within", F.lit(0)))
    outside = median_of_counts(others, "n_outside", *sensor)
    return inside.join(outside, sensor, "left").fillna(0, ["n_outside"]).select(
        *sensor, "n_inside", "median_inside", "n_outside", "median_outside"
    )
