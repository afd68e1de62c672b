"""From a listing to logger files: names, discovery for a request, spans and sets.

All steps are column expressions, filters and small aggregations over the
listing; only the archives under the request's folder are opened.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.names import base_name, parse_logger_name
from sensorlake.functions.text import local_wall_clock
from sensorlake.session import materialize
from sensorlake.sources import archives
from sensorlake.sources.listing import ancestor_folders, has_suffix, matches_any, under_folder

TWO_HOURS = "INTERVAL 2 HOURS"

FILE_STRUCT_FIELDS = ["source_file", "source_zip", "sensor_type", "start_time", "end_time"]


def candidate_names(listing: DataFrame, entries: DataFrame) -> DataFrame:
    """Loose CSV files and all archive members, with base names and mtimes.

    ``entries`` is ``archives.archive_entries`` of the same listing.
    Columns: source_file, source_zip, internal_path, file_name, modified.
    """
    loose = listing.where(has_suffix(F.col("path"), ".csv")).select(
        F.col("path").alias("source_file"),
        F.lit(None).cast("string").alias("source_zip"),
        F.lit(None).cast("string").alias("internal_path"),
        base_name("path").alias("file_name"),
        "modified",
    )
    members = archives.zip_members(entries).select(
        F.col("internal_path").alias("source_file"),
        "source_zip",
        "internal_path",
        base_name("internal_path").alias("file_name"),
        F.lit(None).cast("timestamp").alias("modified"),
    )
    return loose.unionByName(members)


def with_name_fields(files: DataFrame) -> DataFrame:
    """Add the parsed name fields; ``start_time`` is null for unparsable names."""
    meta = parse_logger_name(F.col("file_name"))
    return files.withColumn("_meta", meta).select(
        "*",
        F.col("_meta.matched").alias("_matched"),
        F.col("_meta.plant_code").alias("plant_code"),
        F.col("_meta.machine_code").alias("machine_code"),
        F.col("_meta.start_time").alias("start_time"),
        F.col("_meta.sensor_type").alias("sensor_type"),
        F.col("_meta.prefix").alias("prefix"),
    ).drop("_meta")


def filename_metadata(names: DataFrame) -> DataFrame:
    """Parsed logger names: plant, machine, start, sensor type and prefix."""
    parsed = with_name_fields(names).where(F.col("start_time").isNotNull())
    return parsed.select(
        "source_file", "source_zip", "plant_code", "machine_code", "start_time", "sensor_type", "prefix"
    )


def rejected_names(names: DataFrame) -> DataFrame:
    """Names that do not parse: 'no_match' (wrong shape) or 'bad_datetime'."""
    parsed = with_name_fields(names).where(F.col("start_time").isNull())
    return parsed.select(
        "source_file",
        "source_zip",
        "file_name",
        F.when(F.col("_matched"), "bad_datetime").otherwise("no_match").alias("reason"),
    )


def discover(
    listing: DataFrame, folder: str, patterns: list[str], entries: DataFrame | None = None, carried: tuple[str, ...] = ()
) -> DataFrame:
    """Logger files a request sees under ``folder`` whose names match ``patterns`` and parse.

    Columns: source_file, source_zip, internal_path, file_name, modified,
    plant_code, machine_code, start_time, sensor_type, prefix, and the listing's text
    columns named in ``carried``.
    ``entries`` may hold ``archives.archive_entries`` computed earlier for a
    superset of the listing; only archives present in ``listing`` are used.
    """
    scoped = listing.where(under_folder(F.col("path"), folder))
    loose = scoped.where(has_suffix(F.col("path"), ".csv") & matches_any(base_name("path"), patterns))
    loose = loose.select(
        F.col("path").alias("source_file"),
        F.lit(None).cast("string").alias("source_zip"),
        F.lit(None).cast("string").alias("internal_path"),
        base_name("path").alias("file_name"),
        "modified",
        *carried,
    )
    if entries is None:
        entries = archives.archive_entries(scoped if patterns else scoped.where(F.lit(False)), *carried)
    else:
        visible = scoped.select(F.col("path").alias("source_zip"))
        entries = entries.join(visible, "source_zip", "left_semi")
    members = (
        archives.zip_members(entries, *carried)
        .where(matches_any(F.col("internal_path"), patterns))
        .select(
            F.col("internal_path").alias("source_file"),
            "source_zip",
            "internal_path",
            base_name("internal_path").alias("file_name"),
            F.lit(None).cast("timestamp").alias("modified"),
            *carried,
        )
    )
    files = with_name_fields(loose.unionByName(members))
    return files.where(F.col("start_time").isNotNull()).drop("_matched")


def discover_runs(listing: DataFrame, entries: DataFrame, runs: DataFrame) -> DataFrame:
    """``discover`` for many requests in one plan, tagged with run_seq.

    ``runs`` holds run_seq, folder, name_patterns and started_micros (the
    request's start; a run sees listing rows modified at or before it).
    Requests meet the listing through an equi-join on the folders each path
    lies under, so no request is compared with every path.
    """
    paths = listing.select(
        "path", "modified", F.explode(ancestor_folders(F.col("path"))).alias("folder")
    )
    seen = paths.join(runs, "folder").where(
        F.col("started_micros").isNull() | (F.unix_micros("modified") <= F.col("started_micros"))
    )

    def any_pattern(text):
        return F.exists("name_patterns", lambda p: text.contains(p))

    loose = seen.where(has_suffix(F.col("path"), ".csv") & any_pattern(base_name("path"))).select(
        "run_seq",
        F.col("path").alias("source_file"),
        F.lit(None).cast("string").alias("source_zip"),
        F.lit(None).cast("string").alias("internal_path"),
        base_name("path").alias("file_name"),
        "modified",
    )
    zips = seen.where(has_suffix(F.col("path"), ".zip")).select(
        "run_seq", "name_patterns", F.col("path").alias("source_zip")
    )
    members = (
        zips.join(archives.zip_members(entries), "source_zip")
        .where(any_pattern(F.col("internal_path")))
        .select(
            "run_seq",
            F.col("internal_path").alias("source_file"),
            "source_zip",
            "internal_path",
            base_name("internal_path").alias("file_name"),
            F.lit(None).cast("timestamp").alias("modified"),
        )
    )
    files = with_name_fields(loose.unionByName(members))
    return files.where(F.col("start_time").isNotNull()).drop("_matched")


def with_spans(files: DataFrame, plants: DataFrame) -> DataFrame:
    """Add ``end_time``: start + 2 h, cut at the file's mtime read in its plant's zone.

    Members have no mtime, and files of unknown plants no zone; both keep
    start + 2 h. An mtime before the start gives an inverted span, kept as is.
    """
    zones = plants.select(F.col("plant_code").alias("_plant"), F.col("time_zone").alias("_tz"))
    joined = files.join(zones, F.col("plant_code") == F.col("_plant"), "left")
    nominal = F.col("start_time") + F.expr(TWO_HOURS)
    local_mtime = F.when(
        F.col("_tz").isNotNull() & F.col("modified").isNotNull(),
        local_wall_clock(F.col("modified"), F.col("_tz")),
    )
    return joined.withColumn("end_time", F.least(nominal, local_mtime)).drop("_plant", "_tz")


def file_coverage(names: DataFrame, plants: DataFrame) -> DataFrame:
    parsed = with_name_fields(names).where(F.col("start_time").isNotNull())
    return with_spans(parsed, plants).select(
        "source_file", "source_zip", "plant_code", "start_time", "end_time"
    )


def file_sets(files: DataFrame) -> DataFrame:
    """One row per prefix with the set's span and its ordered member list."""
    member = F.struct(
        F.col("source_zip").isNotNull().alias("_is_member"),
        F.col("source_file").alias("_f"),
        F.coalesce(F.col("source_zip"), F.lit("")).alias("_z"),
        F.struct(*[F.col(c) for c in FILE_STRUCT_FIELDS]).alias("file"),
    )
    sets = files.groupBy("prefix").agg(
        F.first("plant_code").alias("plant_code"),
        F.first("machine_code").alias("machine_code"),
        F.min("start_time").alias("start_time"),
        F.max("end_time").alias("end_time"),
        F.count(F.lit(1)).alias("n_files"),
        F.array_sort(F.collect_list(member)).alias("_members"),
    )
    return sets.select(
        "prefix",
        "plant_code",
        "machine_code",
        "start_time",
        "end_time",
        "n_files",
        F.transform("_members", lambda m: m["file"]).alias("files"),
    )


def file_set_gaps(files: DataFrame) -> DataFrame:
    """Sensor types each file set has, and those usual for its machine that it lacks.

    ``files`` is ``filename_metadata``. A type is usual if at least half of the
    machine's file sets have it. Sets are staged: archives are opened once.
    """
    machine = ["plant_code", "machine_code"]
    sets = files.groupBy("prefix", *machine, "start_time").agg(F.array_sort(F.collect_set("sensor_type")).alias("present"))
    sets = materialize(sets, "file-sets")
    totals = sets.groupBy(*machine).agg(F.count(F.lit(1)).alias("n_sets"))
    types = sets.select(*machine, F.explode("present").alias("type")).groupBy(*machine, "type").count()
    usual = types.join(totals, machine).where(2 * F.col("count") >= F.col("n_sets"))
    usual = usual.groupBy(*machine).agg(F.collect_list("type").alias("usual"))
    missing = F.array_sort(F.array_except(F.coalesce("usual", F.array().cast("array<string>")), "present"))
    return sets.join(usual, machine, "left").select("prefix", *machine, "start_time", "present", missing.alias("missing"))
