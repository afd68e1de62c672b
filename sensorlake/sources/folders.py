"""Real folders: complete listings, and files opened by path inside tasks.

Spark's file sources leave out empty files and names that start with ``_`` or
``.``, and hold a whole file in one cell. Here folders are listed and files are
opened by the tasks themselves, through Arrow's file systems (local or mounted
paths, and object stores and HDFS by URI). A file is read by position, so an
archive of any size costs only the bytes of what is taken from it.
"""

from __future__ import annotations

import hashlib
import io
import re
import zipfile
from collections.abc import Callable, Iterator
from functools import lru_cache, reduce

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.session import materialize
from sensorlake.sources.listing import has_suffix

CHUNK_BYTES = 4 << 20
#: Members of one archive that a task reads together.
MEMBERS_PER_TASK = 64
#: A task reads up to about this many files, and this many bytes.
FILES_PER_TASK = 256
BYTES_PER_TASK = 128 << 20

_URI = re.compile(r"([A-Za-z][A-Za-z0-9+.-]*)://([^/]*)(.*)", re.DOTALL)


@lru_cache(maxsize=64)
def _store(scheme: str, authority: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(f"{scheme}://{authority}/")


def locate(path: str) -> tuple[fs.FileSystem, str, str]:
    """The file system of a path, the path inside it, and what to put before such paths again.

    Only the part before the path is read as a URI, so ``#``, ``%`` and spaces in names are kept.
    """
    found = _URI.fullmatch(path)
    if found is None or found[1].lower() == "file":
        return fs.LocalFileSystem(), found[3] if found else re.sub(r"^file:", "", path), ""
    store, base = _store(found[1], found[2])
    base = base.rstrip("/")
    return store, base + found[3], f"{found[1]}://{found[2]}" if not base else f"{found[1]}://"


def open_file(path: str, content: bytes | None = None) -> io.IOBase | pa.NativeFile:
    """A readable, seekable file: the given content, or the file at ``path`` if there is none."""
    if content is not None:
        return io.BytesIO(content)
    store, inside, _ = locate(path)
    return store.open_input_file(inside)


def _list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for folder in batch.column("path").to_pylist():
            store, inside, before = locate(folder)
            found = store.get_file_info(fs.FileSelector(inside))
            yield pa.RecordBatch.from_pydict(
                {
                    "path": pa.array([before + i.path for i in found], pa.string()),
                    "modified": pa.array([i.mtime_ns and i.mtime_ns // 1000 for i in found], pa.timestamp("us", "UTC")),
                    "length": pa.array([i.size for i in found], pa.int64()),
                    "is_folder": pa.array([i.type == fs.FileType.Directory for i in found], pa.bool_()),
                }
            )


def list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Every file below ``folder``: (path, modified, length), hidden and empty ones included.

    Folders are listed level by level, those of one level side by side.
    """
    level = spark.createDataFrame([(folder.rstrip("/") or "/",)], "path string")
    files = []
    while True:
        found = level.mapInArrow(_list_folders, "path string, modified timestamp, length long, is_folder boolean")
        found = materialize(found, "folder-level")
        files.append(found.where(~F.col("is_folder")).drop("is_folder"))
        level = found.where("is_folder").select("path")
        folders = level.count()
        if not folders:
            return reduce(DataFrame.unionByName, files)
        level = level.repartition(min(folders, 2 * spark.sparkContext.defaultParallelism + folders // FILES_PER_TASK))


def listing_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """A real folder as a listing table: (path, modified, length, content).

    ``content`` is null: tasks that need a file open it by its path.
    """
    return list_folder(spark, folder).withColumn("content", F.lit(None).cast("binary"))


def _digest(file: io.IOBase | pa.NativeFile) -> str:
    digest = hashlib.sha256()
    while chunk := file.read(CHUNK_BYTES):
        digest.update(chunk)
    return digest.hexdigest()


def _per_row(row: Callable[..., object], name: str, kind: pa.DataType, *columns: str) -> Callable:
    """A mapInArrow body that adds one column, computed from each row's ``columns``."""

    def body(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [row(*cells) for cells in zip(*(batch.column(c).to_pylist() for c in columns))]
            yield batch.append_column(name, pa.array(values, kind))

    return body


def _file_digest(path: str) -> str:
    with open_file(path) as file:
        return _digest(file)


def _members(path: str) -> list[dict] | None:
    """The entries of an archive in their stored order, or None if it does not open."""
    try:
        with open_file(path) as file, zipfile.ZipFile(file) as archive:
            return [{"at": k, "member": i.filename, "size": i.file_size} for k, i in enumerate(archive.infolist())]
    except Exception:  # whatever is wrong with it, it is not an archive
        return None


def _member_digests(path: str, members: list[dict]) -> list[str | None]:
    """Checksums of some entries of an archive; None for those that cannot be read."""
    found: list[str | None] = []
    with open_file(path) as file, zipfile.ZipFile(file) as archive:
        entries = archive.infolist()
        for member in members:
            try:
                with archive.open(entries[member["at"]]) as content:
                    found.append(_digest(content))
            except Exception:  # damaged, encrypted or packed in an unknown way
                found.append(None)
    return found


def _spread(items: DataFrame, size: Column) -> DataFrame:
    """Rows that each name something to read, of ``size`` bytes, dealt out to tasks of a fair load."""
    n, size = items.agg(F.count("*"), F.coalesce(F.sum(size), F.lit(0))).first()
    tasks = max(2 * items.sparkSession.sparkContext.defaultParallelism, n // FILES_PER_TASK, size // BYTES_PER_TASK)
    return items.repartition(max(1, min(n, tasks)))


def folder_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Every file below ``folder`` and every archive member, with size and SHA-256.

    Columns: path (below the folder, with a leading slash), member (null for the file
    itself), size, modified (whole seconds, null for members) and sha256 (null for a member
    that cannot be read). An archive is a file named ``.zip``; one that does not open gives
    only its own row. Members are read in groups, so a large archive is shared by many tasks.
    """
    _, inside, before = locate(folder)
    files = materialize(list_folder(spark, folder), "folder-files")
    below = F.expr(f"substring(path, {len(before + inside.rstrip('/')) + 1})")
    spread = _spread(files, F.col("length"))
    own = spread.mapInArrow(
        _per_row(_file_digest, "sha256", pa.string(), "path"), "path string, modified timestamp, length long, sha256 string"
    ).select(
        below.alias("path"),
        F.lit(None).cast("string").alias("member"),
        F.col("length").alias("size"),
        F.date_trunc("second", "modified").alias("modified"),
        "sha256",
    )
    entry = "struct<at: long, member: string, size: long>"
    entry_type = pa.struct([("at", pa.int64()), ("member", pa.string()), ("size", pa.int64())])
    archives = spread.where(has_suffix(F.col("path"), ".zip")).select("path")
    opened = archives.mapInArrow(
        _per_row(_members, "members", pa.list_(entry_type), "path"), f"path string, members array<{entry}>"
    )
    groups = F.transform(
        F.sequence(F.lit(1), F.size("members"), F.lit(MEMBERS_PER_TASK)), lambda k: F.slice("members", k, MEMBERS_PER_TASK)
    )
    grouped = materialize(opened.where(F.size("members") > 0).select("path", F.explode(groups).alias("members")), "archive-members")
    unpacked = F.aggregate("members", F.lit(0).cast("long"), lambda total, m: total + m["size"])
    read = _spread(grouped, unpacked).mapInArrow(
        _per_row(_member_digests, "digests", pa.list_(pa.string()), "path", "members"),
        f"path string, members array<{entry}>, digests array<string>",
    )
    members = read.select("path", F.explode(F.arrays_zip("members", "digests")).alias("m")).select(
        below.alias("path"),
        F.col("m.members.member").alias("member"),
        F.col("m.members.size").alias("size"),
        F.lit(None).cast("timestamp").alias("modified"),
        F.col("m.digests").alias("sha256"),
    )
    return own.unionByName(members)
