"""Health checks over the stored readings and the ledger.

Each check is one grouped aggregation or anti join over the whole store, so it
scales with partial (map-side) aggregation and never gathers a group in one
place. The ``*_SQL`` constants state the same results in DuckDB SQL over the
tables registered as views under their names; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake import schemas
from sensorlake.functions.names import base_name, parse_logger_name
from sensorlake.functions.text import text_to_number
from sensorlake.session import materialize


def repeated_rows(readings: DataFrame, keys: list[str]) -> DataFrame:
    """The rows that share ``keys`` with another row, nulls equal.

    Almost every group holds one row, so distinct values are gathered of these rows only. They stay
    where the one shuffle brought them, however many they are.
    """
    n_rows = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    return readings.withColumn("_n_rows", n_rows).where(F.col("_n_rows") > 1).drop("_n_rows")


def pivot_conflicts(readings: DataFrame) -> DataFrame:
    """(plant, machine, timestamp, name) held by two or more rows; they make a pivot fail."""
    keys = ["plant_code", "machine_code", "timestamp", "parameter_name"]
    rows = repeated_rows(readings.select(*keys, "parameter_id", "source_file"), keys)
    return rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.size(F.collect_set("parameter_id")).cast("long").alias("n_ids"),
        F.size(F.collect_set("source_file")).cast("long").alias("n_files"),
    )


PIVOT_CONFLICTS_SQL = """
SELECT plant_code, machine_code, "timestamp", parameter_name,
       count(*) AS n_rows, count(DISTINCT parameter_id) AS n_ids,
       count(DISTINCT source_file) AS n_files
FROM readings
GROUP BY plant_code, machine_code, "timestamp", parameter_name
HAVING count(*) >= 2
"""


def machine_sensor_catalog(readings: DataFrame) -> DataFrame:
    """Every machine's sensors with counts, first and last times and sensor types."""
    return readings.groupBy(
        "plant_code", "machine_code", "parameter_name", "parameter_id", "unit"
    ).agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
        F.array_sort(F.collect_set("sensor_type")).alias("sensor_types"),
    )


MACHINE_SENSOR_CATALOG_SQL = """
SELECT plant_code, machine_code, parameter_name, parameter_id, unit,
       count(*) AS n_readings, min("timestamp") AS first_time, max("timestamp") AS last_time,
       list_sort(list_distinct(list(sensor_type))) AS sensor_types
FROM readings
GROUP BY plant_code, machine_code, parameter_name, parameter_id, unit
"""


def catalog_conflicts(readings: DataFrame) -> DataFrame:
    """Sensor names of a machine that map to several (id, unit) pairs."""
    pairs = readings.select(
        "plant_code", "machine_code", "parameter_name", "parameter_id", "unit"
    ).distinct()
    return (
        pairs.groupBy("plant_code", "machine_code", "parameter_name")
        .agg(
            F.count(F.lit(1)).alias("n_pairs"),
            F.array_sort(F.collect_set("parameter_id")).alias("ids"),
            F.array_sort(F.collect_set("unit")).alias("units"),
        )
        .where(F.col("n_pairs") >= 2)
    )


CATALOG_CONFLICTS_SQL = """
WITH pairs AS (
  SELECT DISTINCT plant_code, machine_code, parameter_name, parameter_id, unit FROM readings
)
SELECT plant_code, machine_code, parameter_name, count(*) AS n_pairs,
       list_sort(list_distinct(list(parameter_id))) AS ids,
       list_sort(list_distinct(list(unit))) AS units
FROM pairs
GROUP BY plant_code, machine_code, parameter_name
HAVING count(*) >= 2
"""


def store_duplicate_rows(readings: DataFrame) -> DataFrame:
    """Distinct store rows occurring more than once (nulls equal)."""
    # Equal rows are of one file, and the rows of a file, kept together, compress well in the shuffle.
    return (
        readings.repartition("source_file")
        .groupBy(*schemas.READING_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


STORE_DUPLICATE_ROWS_SQL = """
SELECT "timestamp", parameter_id, parameter_name, unit, value, source_file, sensor_type,
       plant_code, machine_code, file_date, count(*) AS copies
FROM readings
GROUP BY ALL
HAVING count(*) > 1
"""


def conflicting_readings(readings: DataFrame) -> DataFrame:
    """(file, timestamp, id) stored with several distinct values, null counting as one."""
    keys = ["source_file", "timestamp", "parameter_id"]
    has_null = F.max(F.col("value").isNull())
    # Two distinct values need two rows: only repeated groups are examined.
    rows = repeated_rows(readings.where(F.col("timestamp").isNotNull()).select(*keys, "value"), keys)
    return (
        rows.groupBy(*keys)
        .agg(
            (F.countDistinct("value") + F.when(has_null, 1).otherwise(0)).alias("n_values"),
            F.array_sort(F.collect_set("value")).alias("vals"),
            has_null.alias("has_null"),
            F.count(F.lit(1)).alias("n_rows"),
        )
        .where(F.col("n_values") >= 2)
    )


CONFLICTING_READINGS_SQL = """
SELECT source_file, "timestamp", parameter_id,
       count(DISTINCT value) + CASE WHEN bool_or(value IS NULL) THEN 1 ELSE 0 END AS n_values,
       coalesce(list_sort(list_distinct(list(value) FILTER (WHERE value IS NOT NULL))), []) AS vals,
       bool_or(value IS NULL) AS has_null,
       count(*) AS n_rows
FROM readings
WHERE "timestamp" IS NOT NULL
GROUP BY source_file, "timestamp", parameter_id
HAVING count(DISTINCT value) + CASE WHEN bool_or(value IS NULL) THEN 1 ELSE 0 END >= 2
"""


def out_of_span_readings(readings: DataFrame) -> DataFrame:
    """Rows with no time, or outside their file's nominal two-hour span."""
    # Each name is parsed once; the written names have a known size, so few are broadcast.
    names = readings.select("source_file").distinct()
    names = names.withColumn("_start", parse_logger_name(base_name("source_file"))["start_time"])
    start = F.col("_start")
    end = start + F.expr("INTERVAL 2 HOURS")
    ts = F.col("timestamp")
    issue = (
        F.when(start.isNull(), "unparsed_name")
        .when(ts.isNull(), "null_time")
        .when(ts < start, "before_start")
        .when(ts > end, "after_end")
    )
    return (
        readings.join(materialize(names, "file-starts"), "source_file")
        .withColumn("issue", issue)
        .where(F.col("issue").isNotNull())
        .select(*schemas.READING_COLUMNS, "issue")
    )


OUT_OF_SPAN_READINGS_SQL = r"""
WITH f AS (
  SELECT DISTINCT source_file,
         regexp_extract(regexp_extract(source_file, '[^/]*$'), '^[A-Z]+#([0-9]{13,})_[^.]+', 1) AS digits
  FROM readings
), s AS (
  SELECT source_file,
         CASE WHEN digits <> '' AND CAST(substr(right(digits, 12), 11, 2) AS INTEGER) < 60
              THEN try_strptime(right(digits, 12), '%d%m%y%H%M%S') END AS st
  FROM f
)
SELECT r.*,
       CASE WHEN s.st IS NULL THEN 'unparsed_name'
            WHEN r."timestamp" IS NULL THEN 'null_time'
            WHEN r."timestamp" < s.st THEN 'before_start'
            WHEN r."timestamp" > s.st + INTERVAL 2 HOUR THEN 'after_end' END AS issue
FROM readings r JOIN s USING (source_file)
WHERE s.st IS NULL OR r."timestamp" IS NULL OR r."timestamp" < s.st OR r."timestamp" > s.st + INTERVAL 2 HOUR
"""


def store_partition_profile(readings: DataFrame) -> DataFrame:
    """Rows, logger files and bytes of each store partition.

    ``size_bytes`` is what the rows' values take uncompressed, as they travel in a shuffle.
    """
    texts = [f.name for f in schemas.READINGS if f.dataType.simpleString() == "string"]
    size = sum((F.coalesce(F.octet_length(c), F.lit(0)) for c in texts), F.lit(12))  # a time and a date
    # Counted per file first, so files need no distinct count over all rows.
    files = readings.groupBy(*schemas.STORE_PARTITIONS, "source_file").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum(size.cast("long")).alias("size_bytes")
    )
    return files.groupBy(*schemas.STORE_PARTITIONS).agg(
        F.sum("n_rows").alias("n_rows"),
        F.count("source_file").alias("n_files"),
        F.sum("size_bytes").alias("size_bytes"),
    )


STORE_PARTITION_PROFILE_SQL = """
SELECT plant_code, machine_code, file_date, count(*) AS n_rows, count(DISTINCT source_file) AS n_files,
       CAST(sum(12 + strlen(parameter_id) + strlen(parameter_name) + strlen(unit) + coalesce(strlen(value), 0)
                + strlen(source_file) + strlen(sensor_type) + strlen(plant_code) + strlen(machine_code)) AS BIGINT) AS size_bytes
FROM readings
GROUP BY plant_code, machine_code, file_date
"""


def orphan_loaded_files(readings: DataFrame, ledger_marks: DataFrame) -> DataFrame:
    """Files with stored readings and no ledger mark at all."""
    counts = readings.groupBy("source_file").agg(F.count(F.lit(1)).alias("n_rows"))
    marked = ledger_marks.select("source_file")
    return counts.join(marked, "source_file", "left_anti")


ORPHAN_LOADED_FILES_SQL = """
SELECT source_file, count(*) AS n_rows
FROM readings r
WHERE NOT EXISTS (SELECT 1 FROM ledger_marks m WHERE m.source_file = r.source_file)
GROUP BY source_file
"""


def value_to_number(readings: DataFrame) -> DataFrame:
    """Each distinct non-null value text with its numeric reading (or null)."""
    values = readings.where(F.col("value").isNotNull()).select("value").distinct()
    return values.withColumn("number", text_to_number(F.col("value")))


def hourly_sensor_profile(readings: DataFrame) -> DataFrame:
    """Per machine, sensor and wall-clock hour: readings, numeric readings and value range.

    ``n_numeric`` counts values that read as numbers (infinity included);
    ``min_value``, ``max_value`` and ``mean_value`` cover the finite ones.
    Rows without a timestamp belong to no hour and are left out.
    """
    number = text_to_number(F.col("value"))
    finite = F.when(~F.isnan(number) & (F.abs(number) < F.lit(float("inf"))), number)
    hour = F.make_timestamp_ntz(
        F.year("timestamp"), F.month("timestamp"), F.dayofmonth("timestamp"),
        F.hour("timestamp"), F.lit(0), F.lit(0),
    )
    return (
        readings.where(F.col("timestamp").isNotNull())
        .select(
            "plant_code", "machine_code", "parameter_name", "parameter_id", "unit",
            hour.alias("hour"), number.alias("_n"), finite.alias("_f"),
        )
        .groupBy("plant_code", "machine_code", "parameter_name", "parameter_id", "unit", "hour")
        .agg(
            F.count(F.lit(1)).alias("n_readings"),
            F.count("_n").alias("n_numeric"),
            F.min("_f").alias("min_value"),
            F.max("_f").alias("max_value"),
            F.avg("_f").alias("mean_value"),
        )
    )


# Unicode White_Space characters, as an RE2 class for DuckDB.
_WS = r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

VALUE_TO_NUMBER_SQL = rf"""
WITH v AS (
  SELECT DISTINCT value FROM readings WHERE value IS NOT NULL
), s AS (
  SELECT value, regexp_replace(regexp_replace(value, '^{_WS}+', ''), '{_WS}+$', '') AS t FROM v
), d AS (
  SELECT value, t,
         regexp_replace(regexp_replace(t, '([0-9])_([0-9])', '\1\2', 'g'),
                        '([0-9])_([0-9])', '\1\2', 'g') AS u
  FROM s
)
SELECT value,
       CASE
         WHEN regexp_full_match(u, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
           THEN CAST(u AS DOUBLE)
         WHEN regexp_full_match(lower(t), '[+-]?inf(inity)?')
           THEN CASE WHEN t LIKE '-%' THEN '-inf'::DOUBLE ELSE 'inf'::DOUBLE END
       END AS number
FROM d
"""


HOURLY_SENSOR_PROFILE_SQL = VALUE_TO_NUMBER_SQL.replace(
    "SELECT DISTINCT value FROM readings WHERE value IS NOT NULL",
    "SELECT DISTINCT value FROM readings",
).join(["WITH numbers AS (", ")"]) + """
SELECT plant_code, machine_code, parameter_name, parameter_id, unit,
       date_trunc('hour', "timestamp") AS hour,
       count(*) AS n_readings, count(n.number) AS n_numeric,
       min(CASE WHEN isfinite(n.number) THEN n.number END) AS min_value,
       max(CASE WHEN isfinite(n.number) THEN n.number END) AS max_value,
       avg(CASE WHEN isfinite(n.number) THEN n.number END) AS mean_value
FROM readings r LEFT JOIN numbers n ON r.value = n.value
WHERE "timestamp" IS NOT NULL
GROUP BY ALL
"""
