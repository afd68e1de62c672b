"""A record of the files that ingest runs reject.

A file that cannot be read stays pending, so every later run would read and reject
it again. The record holds each rejection with the encoding it was read in and the
version of the file (modification time and length; an archive's for its members). A
run skips a pending file that is on record unchanged, and reports it without reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorlake.plans.logs import FILE, zip_key
from sensorlake.sources.tables import read_parquet

VERSION = ["modified", "length"]

SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("source_zip", T.StringType()),
        T.StructField("encoding", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("modified", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("run_seq", T.LongType()),
        T.StructField("skipped", T.BooleanType()),
    ]
)


def file_versions(files: DataFrame, listing: DataFrame) -> DataFrame:
    """(source_file, source_zip, modified, length) of the given files, from their listing rows."""
    versions = listing.select("path", *VERSION)
    keyed = files.select(*FILE, F.coalesce("source_zip", "source_file").alias("path"))
    return keyed.join(versions, "path").select(*FILE, *VERSION)


class Rejections:
    """An append-only log of rejections and skips over ``locations``, written to the last one."""

    def __init__(self, spark: SparkSession, *locations: str):
        self.spark = spark
        self.locations = locations

    def part(self, name: str) -> Rejections:
        """The same record, with a location of its own to write to."""
        return Rejections(self.spark, *self.locations, f"{self.locations[-1]}-{name}")

    def read(self) -> DataFrame:
        return read_parquet(self.spark, SCHEMA, self.locations)

    def known(self, files: DataFrame, listing: DataFrame, encoding: str) -> DataFrame:
        """Those of the files that are on record unchanged, with their reason."""
        record = self.read().where((F.col("encoding") == encoding) & ~F.col("skipped"))
        record = record.select("source_file", zip_key().alias("_zip"), *VERSION, "reason").distinct()
        versions = file_versions(files, listing).withColumn("_zip", zip_key())
        return versions.join(record, ["source_file", "_zip", *VERSION]).select(*FILE, *VERSION, "reason")

    def append(self, rejected: DataFrame, encoding: str, run_seq: int, skipped: bool) -> None:
        """Record files (with version and reason) that a run rejected, or skipped as known."""
        rows = rejected.withColumns(
            {"encoding": F.lit(encoding), "run_seq": F.lit(run_seq).cast("long"), "skipped": F.lit(skipped)}
        )
        rows.select(*SCHEMA.fieldNames()).coalesce(1).write.mode("append").parquet(self.locations[-1])

    def state(self) -> DataFrame:
        """One row per file and encoding: the last rejection, the first run that rejected it and how many skipped it.

        A run that is repeated after a stop counts once.
        """
        last = F.max_by(F.struct("reason", *VERSION), F.when(~F.col("skipped"), F.col("run_seq")))
        return (
            self.read()
            .groupBy(*FILE, "encoding")
            .agg(
                last.alias("last"),
                F.min(F.when(~F.col("skipped"), F.col("run_seq"))).alias("first_run"),
                F.size(F.collect_set(F.when(F.col("skipped"), F.col("run_seq")))).cast("long").alias("n_skips"),
            )
            .select(*FILE, "encoding", "last.reason", "last.modified", "last.length", "first_run", "n_skips")
        )
