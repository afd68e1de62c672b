"""Readings that truncated archives still hold; ingest skips such archives whole."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake import schemas
from sensorlake.functions.names import base_name
from sensorlake.plans import discovery, logs
from sensorlake.plans.backfill import path_encodings
from sensorlake.session import materialize
from sensorlake.sources import archives
from sensorlake.sources.salvage import MEMBER_SCHEMA, salvage_archives


def archive_salvage(listing: DataFrame, ingest_runs: DataFrame) -> DataFrame:
    """Long readings of every logger file found in an archive that does not open.

    Members are read like loose files, in the encoding of the latest run whose folder
    holds the archive; those that cannot be read give no rows. ``complete`` tells whether
    the whole member was there. Nothing is left out for being in another file as well.
    """
    broken = archives.corrupt_archives(archives.archive_entries(listing)).select("path")
    content = listing.select("path", "content").join(broken, "path", "left_semi")
    found = content.mapInArrow(salvage_archives, MEMBER_SCHEMA).withColumn("file_name", base_name("member"))
    named = discovery.with_name_fields(found).where("start_time IS NOT NULL").drop("_matched")
    # A member may repeat in its archive, so files are known by their place in it.
    named = materialize(named.withColumn("path", F.concat_ws("/", "source_zip", "place")), "salvaged-members")

    encodings = path_encodings(named.select(F.col("source_zip").alias("path")).distinct(), ingest_runs)
    files = named.drop("content").join(encodings.withColumnRenamed("path", "source_zip"), "source_zip")
    origin = files.select(F.col("path").alias("source_file"), "member", F.col("source_zip").alias("archive"), "complete")
    files = files.select(
        F.col("path").alias("source_file"),
        *(F.lit(None).cast("string").alias(c) for c in ("source_zip", "internal_path")),
        *("sensor_type", "plant_code", "machine_code", "start_time", "prefix", "encoding"),
    )
    tables = logs.file_tables(named.select("path", "content"), files, F.col("encoding"))
    rows = logs.wide_to_long(logs.data_cells(tables), logs.header_cleanup(tables), files)
    rows = rows.drop("source_zip").join(origin, "source_file").drop("source_file")
    return rows.withColumnsRenamed({"member": "source_file", "archive": "source_zip"}).select(
        *schemas.READING_COLUMNS, "source_zip", "complete"
    )
