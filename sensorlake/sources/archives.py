"""ZIP archives inside a listing: member directories, and member bytes.

Opening archives is per-row work on the executors through ``mapInArrow``;
Python's ``zipfile`` reads the central directory. Archives arrive as binary
cells or, where a listing has no contents, are opened by path, whatever their size. Everything around it (which archives, which members, joins to
requests) stays in Spark.
"""

from __future__ import annotations

import zipfile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.sources.folders import open_file
from sensorlake.sources.listing import has_suffix

ENTRY_SCHEMA = "source_zip string, internal_path string, member_size long, error string"


def _list_archives(batches):
    for batch in batches:
        rows, paths, sizes, errors = [], [], [], []

        def add(row, path=None, size=None, error=None):
            for column, value in zip((rows, paths, sizes, errors), (row, path, size, error)):
                column.append(value)

        for row, (path, content) in enumerate(zip(batch.column("path").to_pylist(), batch.column("content").to_pylist())):
            try:
                with open_file(path, content) as file, zipfile.ZipFile(file) as archive:
                    infos = archive.infolist()
            except Exception as exc:  # any unreadable archive is reported, not raised
                add(row, error=f"{type(exc).__name__}: {exc}"[:200])
                continue
            add(row)  # a marker row records that the archive opened, even with no members
            for info in infos:
                add(row, info.filename, info.file_size)
        found = {
            "source_zip": batch.column("path").take(pa.array(rows, pa.int64())),
            "internal_path": pa.array(paths, pa.string()),
            "member_size": pa.array(sizes, pa.int64()),
            "error": pa.array(errors, pa.string()),
        }
        carried = batch.drop_columns(["path", "content"]).take(pa.array(rows, pa.int64()))
        yield pa.RecordBatch.from_pydict(found | dict(zip(carried.schema.names, carried.columns)))


def archive_entries(listing: DataFrame, *carried: str) -> DataFrame:
    """Per ZIP-suffixed listing row: a marker row, then one row per member; or one error row.

    ``carried`` names further text columns of the listing to repeat on each row.
    """
    zips = listing.where(has_suffix(F.col("path"), ".zip")).select("path", "content", *carried)
    return zips.mapInArrow(_list_archives, ", ".join([ENTRY_SCHEMA, *(f"`{c}` string" for c in carried)]))


def zip_members(entries: DataFrame, *carried: str) -> DataFrame:
    """Members of readable archives: (source_zip, internal_path, member_size) and the carried columns."""
    return entries.where(F.col("error").isNull() & F.col("internal_path").isNotNull()).select(
        "source_zip", "internal_path", "member_size", *carried
    )


def readable_archives(entries: DataFrame) -> DataFrame:
    return entries.where(F.col("error").isNull()).select("source_zip").distinct()


def corrupt_archives(entries: DataFrame) -> DataFrame:
    """ZIP-suffixed files that do not open as archives, with the reason."""
    return entries.where(F.col("error").isNotNull()).select(
        F.col("source_zip").alias("path"), F.col("error").alias("reason")
    )
