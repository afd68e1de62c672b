"""Declared schemas of the stored tables and of intermediate frames.

Stored tables are always read with these schemas, never inferred, so that
machine codes such as ``007`` stay text and times stay without zone.
"""

from pyspark.sql import types as T

READING_COLUMNS = [
    "timestamp",
    "parameter_id",
    "parameter_name",
    "unit",
    "value",
    "source_file",
    "sensor_type",
    "plant_code",
    "machine_code",
    "file_date",
]

# Store partition columns, in directory order.
STORE_PARTITIONS = ["plant_code", "machine_code", "file_date"]

READINGS = T.StructType(
    [
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("parameter_id", T.StringType()),
        T.StructField("parameter_name", T.StringType()),
        T.StructField("unit", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("sensor_type", T.StringType()),
        T.StructField("plant_code", T.StringType()),
        T.StructField("machine_code", T.StringType()),
        T.StructField("file_date", T.DateType()),
    ]
)

LEDGER_MARK_COLUMNS = [
    "source_file",
    "source_zip",
    "event",
    "start_time",
    "end_time",
    "run_seq",
    "event_ord",
]

LEDGER_MARKS = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("source_zip", T.StringType()),
        T.StructField("event", T.StringType()),
        T.StructField("start_time", T.TimestampNTZType()),
        T.StructField("end_time", T.TimestampNTZType()),
        T.StructField("run_seq", T.LongType()),
        T.StructField("event_ord", T.IntegerType()),
    ]
)

LEDGER_STATE_COLUMNS = ["source_file", "source_zip", "event", "start_time", "end_time"]

LOG_FILES = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modified", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)

EVENT_WINDOWS = T.StructType(
    [
        T.StructField("event", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("start_time", T.TimestampNTZType()),
        T.StructField("end_time", T.TimestampNTZType()),
    ]
)

PLANTS = T.StructType(
    [
        T.StructField("plant_code", T.StringType()),
        T.StructField("plant_name", T.StringType()),
        T.StructField("time_zone", T.StringType()),
    ]
)

INGEST_RUNS = T.StructType(
    [
        T.StructField("run_seq", T.LongType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("folder", T.StringType()),
        T.StructField("name_patterns", T.ArrayType(T.StringType())),
        T.StructField("encoding", T.StringType()),
        T.StructField("events", T.ArrayType(T.StringType())),
    ]
)

EXTRACT_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("plant_code", T.StringType()),
        T.StructField("machine_code", T.StringType()),
        T.StructField("start_time", T.TimestampNTZType()),
        T.StructField("end_time", T.TimestampNTZType()),
        T.StructField("event", T.StringType()),
        T.StructField("sensor_names", T.ArrayType(T.StringType())),
        T.StructField("row_limit", T.IntegerType()),
    ]
)

TABLE_SCHEMAS = {
    "readings": READINGS,
    "ledger_marks": LEDGER_MARKS,
    "log_files": LOG_FILES,
    "event_windows": EVENT_WINDOWS,
    "plants": PLANTS,
    "ingest_runs": INGEST_RUNS,
    "extract_requests": EXTRACT_REQUESTS,
}

FILE_KEY = ["source_file", "source_zip"]
