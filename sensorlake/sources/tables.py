"""Reading the project's tables with their declared schemas.

A *location* is a folder or file of Parquet data. Stored tables (readings and
the ledger mark log) may span several locations: a read-only snapshot and the
folder this deployment appends to. A location that does not exist yet reads
as an empty frame with the declared schema.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from sensorlake import schemas


def _file_system(spark: SparkSession, location: str):
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Whether a file, or a folder with any data file (not only markers), lies at ``location``."""
    fs, path = _file_system(spark, location)
    if not fs.exists(path):
        return False
    if fs.getFileStatus(path).isDirectory():
        names = (status.getPath().getName() for status in fs.listStatus(path))
        return any(not name.startswith(("_", ".")) for name in names)
    return True


def subfolders(spark: SparkSession, location: str) -> list[str]:
    """Names of the folders in ``location``; none if it does not exist."""
    fs, path = _file_system(spark, location)
    return [s.getPath().getName() for s in fs.listStatus(path) if s.isDirectory()] if fs.exists(path) else []


def read_parquet(spark: SparkSession, schema, locations: Iterable[str]) -> DataFrame:
    """Union of the existing locations, read with ``schema``; empty if none exist."""
    found = [loc for loc in locations if loc and exists(spark, loc)]
    if not found:
        return spark.createDataFrame([], schema)
    frames = [spark.read.schema(schema).parquet(loc) for loc in found]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out.select(*schema.fieldNames())


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One of the project's tables, ``<folder>/<name>.parquet``, with its schema."""
    schema = schemas.TABLE_SCHEMAS.get(name)
    path = f"{folder.rstrip('/')}/{name}.parquet"
    if schema is None:
        return spark.read.parquet(path)
    return read_parquet(spark, schema, [path])


def read_readings(spark: SparkSession, *locations: str) -> DataFrame:
    """Stored readings over all given locations; missing stores read as empty."""
    return read_parquet(spark, schemas.READINGS, locations)


def read_ledger_marks(spark: SparkSession, *locations: str) -> DataFrame:
    """The append-only ledger mark log over all given locations."""
    return read_parquet(spark, schemas.LEDGER_MARKS, locations)
