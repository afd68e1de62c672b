"""Readings seen through the ledger: which stored rows belong to which event.

A ledger mark covers a whole file, so selecting by event is a semi join of the
readings with the files marked for it; the event's own window is a separate,
optional clip.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake import schemas
from sensorlake.functions.names import base_name, parse_logger_name
from sensorlake.functions.text import ntz_literal, text_to_number
from sensorlake.operators.ledger import current_state
from sensorlake.plans.discovery import TWO_HOURS

# Up to this many store partitions become a literal filter on the scan.
LISTED_PARTITIONS = 1_000

LEDGER_CURRENT_SQL = """
WITH ordered AS (
  SELECT *, row_number() OVER (
      PARTITION BY source_file, event
      ORDER BY run_seq, event_ord, source_zip NULLS FIRST) AS k
  FROM ledger_marks
), firsts AS (
  SELECT source_file, event, source_zip FROM ordered WHERE k = 1
), best AS (
  SELECT source_file, event, start_time, end_time, row_number() OVER (
      PARTITION BY source_file, event
      ORDER BY end_time DESC, run_seq, event_ord, source_zip NULLS FIRST) AS b
  FROM ledger_marks
)
SELECT f.source_file, f.source_zip, f.event, b.start_time, b.end_time
FROM firsts f JOIN best b ON f.source_file = b.source_file AND f.event = b.event AND b.b = 1
"""


def ledger_current(ledger_marks: DataFrame) -> DataFrame:
    """Current state per (source_file, event) of the mark log."""
    return current_state(ledger_marks)


def event_window(event_windows: DataFrame, event: str):
    """The (start_time, end_time) of a named window, or None if it is not listed."""
    row = (
        event_windows.where(F.col("event") == F.lit(event))
        .select("start_time", "end_time")
        .limit(1)
        .collect()
    )
    return (row[0]["start_time"], row[0]["end_time"]) if row else None


def files_marked_for(ledger_marks: DataFrame, event: str) -> DataFrame:
    """Distinct source files with a current ledger row for ``event``."""
    return (
        ledger_marks.where(F.col("event") == F.lit(event))
        .select("source_file")
        .distinct()
    )


def partition_filter(files: DataFrame) -> Column:
    """A literal filter that leaves out store partitions without readings of ``files``.

    A reading's partition follows from the name of its file. Up to ``LISTED_PARTITIONS``
    partitions are listed; more are bounded by their file dates. A file whose name does
    not parse can be anywhere, so then all partitions stay.
    """
    name = parse_logger_name(base_name("source_file"))
    parts = files.select(name.alias("name")).select("name.plant_code", "name.machine_code", F.to_date("name.start_time").alias("file_date"))
    found = parts.distinct().limit(LISTED_PARTITIONS + 1).collect()
    if len(found) > LISTED_PARTITIONS:
        first, last, known = parts.agg(F.min("file_date"), F.max("file_date"), F.every(F.col("file_date").isNotNull())).first()
        return F.col("file_date").between(F.lit(first), F.lit(last)) if known else F.lit(True)
    if any(p["file_date"] is None for p in found):
        return F.lit(True)
    listed = [F.col(c).isin(sorted({p[c] for p in found})) for c in schemas.STORE_PARTITIONS]
    return reduce(Column.__and__, listed)


def readings_by_event(readings: DataFrame, ledger_marks: DataFrame) -> DataFrame:
    """Each reading once per event its file is marked for; unmarked files once with null."""
    # ledger_current has exactly one row per distinct (source_file, event) of the log.
    events = ledger_marks.select("source_file", "event").distinct()
    return readings.join(events, "source_file", "left").select(
        *schemas.READING_COLUMNS, "event"
    )


READINGS_BY_EVENT_SQL = f"""
WITH cur AS (SELECT DISTINCT source_file, event FROM ledger_marks)
SELECT r.*, c.event FROM readings r LEFT JOIN cur c ON r.source_file = c.source_file
"""


def event_readings(readings: DataFrame, ledger_marks: DataFrame, event: str) -> DataFrame:
    """All stored rows of files marked for ``event``, whatever their timestamps."""
    marked = files_marked_for(ledger_marks, event)
    within = readings.where(partition_filter(marked))
    return within.join(marked, "source_file", "left_semi").select(*schemas.READING_COLUMNS)


EVENT_READINGS_SQL = """
SELECT * FROM readings
WHERE source_file IN (SELECT source_file FROM ledger_marks WHERE event = 'vibration_survey')
"""


def event_window_readings(
    readings: DataFrame, ledger_marks: DataFrame, event_windows: DataFrame, event: str
) -> DataFrame:
    """Rows of ``event_readings`` inside the event's own window, bounds inclusive."""
    bounds = event_window(event_windows, event)
    rows = event_readings(readings, ledger_marks, event)
    if bounds is None or bounds[0] > bounds[1]:
        return rows.limit(0)
    # The two bounds are literals, so the clip reaches the Parquet scan.
    return rows.where(F.col("timestamp").between(ntz_literal(bounds[0]), ntz_literal(bounds[1])))


EVENT_WINDOW_READINGS_SQL = """
SELECT r.* FROM readings r, event_windows w
WHERE w.event = 'vibration_survey' AND w.start_time <= w.end_time
  AND r."timestamp" BETWEEN w.start_time AND w.end_time
  AND r.source_file IN (SELECT source_file FROM ledger_marks WHERE event = 'vibration_survey')
"""


def event_sensor_catalog(
    readings: DataFrame, ledger_marks: DataFrame, event_windows: DataFrame, event: str
) -> DataFrame:
    """Sensors each machine recorded during the event's window, with numeric counts."""
    rows = event_window_readings(readings, ledger_marks, event_windows, event)
    return rows.groupBy(
        "plant_code", "machine_code", "parameter_name", "parameter_id", "unit"
    ).agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.count(text_to_number(F.col("value"))).alias("n_numeric"),
    )


def event_sensor_catalog_sql() -> str:
    """DuckDB statement of ``event_sensor_catalog`` for the default event."""
    from sensorlake.plans.audits import VALUE_TO_NUMBER_SQL

    return "WITH numbers AS (" + VALUE_TO_NUMBER_SQL + "), rows AS (" + EVENT_WINDOW_READINGS_SQL + """)
SELECT plant_code, machine_code, parameter_name, parameter_id, unit,
       count(*) AS n_readings, count(n.number) AS n_numeric
FROM rows LEFT JOIN numbers n ON rows.value = n.value
GROUP BY ALL
"""


def event_coverage_gaps(readings: DataFrame, ledger_marks: DataFrame, event_windows: DataFrame) -> DataFrame:
    """Stretches of each event's window that no loaded file of a machine covers.

    A file marked for the event covers two hours from the start in its name. As all
    files cover equally long, a gap lies between the end of one and the start of the
    next; two stand-ins that end and start at the window's bounds close the row.
    """
    machine = ["plant_code", "machine_code"]
    files = readings.select(*machine, "source_file").distinct()
    windows = event_windows.where("start_time < end_time").select("event", "start_time", "end_time")
    span = F.expr(TWO_HOURS)
    # The result has a row for every machine and event without files, so all of them are paired.
    pairs = files.select(*machine).distinct().crossJoin(windows)
    bounds = pairs.select("event", *machine, F.explode(F.array(F.col("start_time") - span, "end_time")).alias("start"))
    starts = files.withColumn("start", parse_logger_name(base_name("source_file"))["start_time"])
    marked = ledger_marks.select("source_file", "event").distinct()
    covered = starts.join(marked, "source_file").join(windows, "event")
    covered = covered.where((F.col("start") < F.col("end_time")) & (F.col("start") + span > F.col("start_time")))
    after = F.lead("start").over(Window.partitionBy("event", *machine).orderBy("start"))
    stretches = bounds.union(covered.select("event", *machine, "start")).withColumn("gap_end", after)
    return stretches.select("event", *machine, (F.col("start") + span).alias("gap_start"), "gap_end").where("gap_start < gap_end")
