"""Which files an ingest request must read, and which ledger marks it writes.

A request names a folder, name patterns, an encoding and events (named time
windows). A discovered file is *pending* when some request event overlaps its
span and the ledger's current period for (file, event) does not contain the
event's window. All of this is joins on small frames: the request's events are
few, the ledger state is one row per (file, event).
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorlake.functions.names import base_name, parse_logger_name
from sensorlake.operators.intervals import overlap_join
from sensorlake.operators.ledger import current_state
from sensorlake.plans import discovery
from sensorlake.sources import archives
from sensorlake.session import materialize
from sensorlake.sources.listing import ancestor_folders


@dataclass(frozen=True)
class IngestRequest:
    run_seq: int
    folder: str
    name_patterns: list[str] = field(default_factory=list)
    encoding: str = "utf-8"
    events: list[str] = field(default_factory=list)
    started_at: datetime | None = None
    # The start as microseconds since the epoch (zone-free, for comparisons).
    started_micros: int | None = None


def next_run_seq(ingest_runs: DataFrame, ledger_marks: DataFrame) -> int | None:
    """The smallest run_seq above every run_seq of the ledger."""
    last = ledger_marks.agg(F.max("run_seq")).collect()[0][0]
    runs = ingest_runs if last is None else ingest_runs.where(F.col("run_seq") > F.lit(last))
    return runs.agg(F.min("run_seq")).collect()[0][0]


def request_from_table(
    ingest_runs: DataFrame, ledger_marks: DataFrame, run_seq: int | None = None
) -> IngestRequest:
    """One ingest_runs row as a request; by default the first run after the ledger's last."""
    if run_seq is None:
        run_seq = next_run_seq(ingest_runs, ledger_marks)
    rows = (
        ingest_runs.where(F.col("run_seq") == F.lit(run_seq))
        .withColumn("_micros", F.unix_micros("started_at"))
        .limit(1)
        .collect()
    )
    if not rows:
        raise ValueError(f"no ingest run {run_seq}")
    return request_from_row(rows[0])


def request_from_row(r) -> IngestRequest:
    """An ingest_runs row (with ``_micros``, the start in epoch microseconds) as a request."""
    return IngestRequest(
        run_seq=int(r["run_seq"]),
        folder=r["folder"],
        name_patterns=list(r["name_patterns"] or []),
        encoding=r["encoding"],
        events=list(r["events"] or []),
        started_at=r["started_at"],
        started_micros=r["_micros"],
    )


def requests_after(ingest_runs: DataFrame, last_run_seq: int | None) -> list[IngestRequest]:
    """Every request with run_seq above ``last_run_seq``, ascending (request rows are small)."""
    runs = ingest_runs if last_run_seq is None else ingest_runs.where(F.col("run_seq") > F.lit(last_run_seq))
    rows = runs.withColumn("_micros", F.unix_micros("started_at")).orderBy("run_seq").collect()
    return [request_from_row(r) for r in rows]


def listed_windows(event_windows: DataFrame, requests: list[IngestRequest]) -> dict:
    """Windows of every event name the requests list: name -> (start_time, end_time)."""
    names = sorted({e for r in requests for e in r.events})
    if not names:
        return {}
    found = event_windows.where(F.col("event").isin(names)).select("event", "start_time", "end_time")
    out: dict = {}
    for w in found.collect():
        out.setdefault(w["event"], (w["start_time"], w["end_time"]))
    return out


EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("event", T.StringType()),
        T.StructField("event_ord", T.IntegerType()),
        T.StructField("event_start", T.TimestampNTZType()),
        T.StructField("event_end", T.TimestampNTZType()),
    ]
)


def run_events(
    spark: SparkSession, event_windows: DataFrame, r: IngestRequest, windows: dict | None = None
) -> DataFrame:
    """The request's events found in event_windows, with 0-based list position (first wins).

    A request lists a handful of names, so their windows are fetched to the
    driver (at most one row per listed name) and returned as a local frame.
    """
    first_pos: dict[str, int] = {}
    for pos, name in enumerate(r.events):
        first_pos.setdefault(name, pos)
    if not first_pos:
        return spark.createDataFrame([], EVENTS_SCHEMA)
    if windows is not None:
        rows = [(n, p, *windows[n]) for n, p in first_pos.items() if n in windows]
        return spark.createDataFrame(sorted(rows, key=lambda x: x[1]), EVENTS_SCHEMA)
    found = (
        event_windows.where(F.col("event").isin(list(first_pos)))
        .select("event", "start_time", "end_time")
        .dropDuplicates(["event"])
        .collect()
    )
    rows = [(w["event"], first_pos[w["event"]], w["start_time"], w["end_time"]) for w in found]
    return spark.createDataFrame(sorted(rows, key=lambda x: x[1]), EVENTS_SCHEMA)


@dataclass
class Plan:
    """The planning frames of one request (all lazily evaluated)."""

    discovered: DataFrame  # discovered files with spans
    events: DataFrame  # request events
    overlap: DataFrame  # (file, event) pairs whose spans overlap
    unprocessed: DataFrame  # pairs the ledger does not cover
    ledger_state: DataFrame  # current ledger
    sets: DataFrame  # file sets over all discovered files
    pending: DataFrame  # pending files with set span


def plan_request(
    spark: SparkSession,
    listing: DataFrame,
    plants: DataFrame,
    event_windows: DataFrame,
    ledger_marks: DataFrame,
    r: IngestRequest,
    entries: DataFrame | None = None,
    discovered: DataFrame | None = None,
    windows: dict | None = None,
) -> Plan:
    """Plan one request. ``discovered`` may hold this request's discovered files
    (from ``discovery.discover_runs``), ``windows`` its events' windows."""
    if discovered is not None:
        files = discovery.with_spans(discovered, plants)
    else:
        # Discovery opens archives; fix its small result once for all later steps.
        files = materialize(
            discovery.with_spans(discovery.discover(listing, r.folder, r.name_patterns, entries), plants),
            "discovered",
        )
    events = run_events(spark, event_windows, r, windows)
    overlap = overlap_join(
        files, events, ("start_time", "end_time"), ("event_start", "event_end"), known_rows=len(r.events)
    )
    state = current_state(ledger_marks)
    covered = state.select(
        F.col("source_file").alias("_l_file"),
        F.col("event").alias("_l_event"),
        F.col("start_time").alias("_l_start"),
        F.col("end_time").alias("_l_end"),
    )
    unprocessed = overlap.join(
        covered,
        (F.col("source_file") == F.col("_l_file"))
        & (F.col("event") == F.col("_l_event"))
        & (F.col("_l_start") <= F.col("event_start"))
        & (F.col("_l_end") >= F.col("event_end")),
        "left_anti",
    )
    sets = discovery.file_sets(files)
    spans = sets.select(
        "prefix", F.col("start_time").alias("set_start"), F.col("end_time").alias("set_end")
    )
    pending_keys = unprocessed.select(
        "source_file", F.coalesce("source_zip", F.lit("")).alias("_zip")
    ).distinct()
    pending = (
        files.withColumn("_zip", F.coalesce("source_zip", F.lit("")))
        .join(pending_keys, ["source_file", "_zip"], "left_semi")
        .join(spans, "prefix")
        .drop("_zip")
    )
    pending = materialize(pending)
    return Plan(files, events, overlap, unprocessed, state, sets, pending)


def event_overlap(plan: Plan) -> DataFrame:
    return plan.overlap.select("source_file", "source_zip", "event", "event_ord")


def unprocessed_pairs(plan: Plan) -> DataFrame:
    return plan.unprocessed.select("source_file", "source_zip", "event")


def pending_files(plan: Plan) -> DataFrame:
    return plan.pending.select("source_file", "source_zip", "prefix", "sensor_type", "set_start", "set_end")


def pending_by_event(plan: Plan) -> DataFrame:
    """Per request event: files overlapping it, already done, still pending."""
    overlapping = plan.overlap.groupBy("event").agg(F.count(F.lit(1)).alias("files_overlapping"))
    pending = plan.unprocessed.groupBy("event").agg(F.count(F.lit(1)).alias("files_pending"))
    out = (
        plan.events.select("event", "event_ord")
        .join(overlapping, "event", "left")
        .join(pending, "event", "left")
        .fillna(0, ["files_overlapping", "files_pending"])
    )
    return out.select(
        "event",
        "event_ord",
        "files_overlapping",
        (F.col("files_overlapping") - F.col("files_pending")).alias("files_done"),
        "files_pending",
    )


def reread_pairs(plan: Plan) -> DataFrame:
    """Pending pairs that the ledger holds but whose stored period no longer covers the window."""
    stored = plan.ledger_state.select(
        F.col("source_file").alias("_l_file"),
        F.col("event").alias("_l_event"),
        F.col("start_time").alias("stored_start"),
        F.col("end_time").alias("stored_end"),
    )
    return plan.unprocessed.join(
        stored, (F.col("source_file") == F.col("_l_file")) & (F.col("event") == F.col("_l_event"))
    ).select(
        "source_file",
        "source_zip",
        "event",
        "stored_start",
        "stored_end",
        "event_start",
        "event_end",
    )


def ingest_request_check(
    ingest_runs: DataFrame, event_windows: DataFrame, log_files: DataFrame
) -> DataFrame:
    """One row per request and problem: no patterns or events, unknown or inverted events, no files."""
    none = F.lit(None).cast("string")
    no_patterns = ingest_runs.where(F.size("name_patterns") == 0).select(
        "run_seq", F.lit("no_patterns").alias("problem"), none.alias("detail")
    )
    no_events = ingest_runs.where(F.size("events") == 0).select(
        "run_seq", F.lit("no_events").alias("problem"), none.alias("detail")
    )
    listed = ingest_runs.select("run_seq", F.explode("events").alias("event")).distinct()
    windows = event_windows.select("event", "start_time", "end_time")
    unknown = listed.join(windows, "event", "left_anti").select(
        "run_seq", F.lit("unknown_event").alias("problem"), F.col("event").alias("detail")
    )
    inverted = (
        listed.join(windows, "event")
        .where(F.col("start_time") > F.col("end_time"))
        .select("run_seq", F.lit("inverted_event").alias("problem"), F.col("event").alias("detail"))
        .distinct()
    )
    # Every folder that some listed path lies under, as an equi-join key.
    folders = log_files.select(F.explode(ancestor_folders(F.col("path"))).alias("folder")).distinct()
    no_files = ingest_runs.join(folders, "folder", "left_anti").select(
        "run_seq", F.lit("no_files").alias("problem"), none.alias("detail")
    )
    return (
        no_patterns.unionByName(no_events)
        .unionByName(unknown)
        .unionByName(inverted)
        .unionByName(no_files)
    )


INGEST_REQUEST_CHECK_SQL = """
SELECT run_seq, 'no_patterns' AS problem, NULL AS detail FROM ingest_runs WHERE len(name_patterns) = 0
UNION ALL
SELECT run_seq, 'no_events', NULL FROM ingest_runs WHERE len(events) = 0
UNION ALL
SELECT DISTINCT run_seq, 'unknown_event', e FROM (SELECT run_seq, unnest(events) AS e FROM ingest_runs) x
WHERE e NOT IN (SELECT event FROM event_windows)
UNION ALL
SELECT DISTINCT run_seq, 'inverted_event', e FROM (SELECT run_seq, unnest(events) AS e FROM ingest_runs) x
JOIN event_windows w ON w.event = x.e WHERE w.start_time > w.end_time
UNION ALL
SELECT run_seq, 'no_files', NULL FROM ingest_runs r
WHERE NOT EXISTS (SELECT 1 FROM log_files f WHERE starts_with(f.path, r.folder || '/'))
"""


def shared_ledger_keys(entries: DataFrame) -> DataFrame:
    """Member paths with a parsable logger name held by two or more archives."""
    members = archives.zip_members(entries)
    meta = parse_logger_name(base_name("internal_path"))
    parsed = members.where(meta["start_time"].isNotNull())
    return (
        parsed.groupBy(F.col("internal_path").alias("source_file"))
        .agg(
            F.countDistinct("source_zip").alias("n_archives"),
            F.array_sort(F.collect_set("source_zip")).alias("archives"),
        )
        .where(F.col("n_archives") >= 2)
    )


def stale_ledger_entries(ledger_marks: DataFrame, log_files: DataFrame, entries: DataFrame) -> DataFrame:
    """Current ledger rows whose file is gone: missing file, archive or member."""
    state = current_state(ledger_marks)
    paths = log_files.select(F.col("path").alias("_path"))
    loose = state.where(F.col("source_zip").isNull()).join(
        paths, F.col("source_file") == F.col("_path"), "left_anti"
    ).withColumn("reason", F.lit("missing_file"))
    members = archives.zip_members(entries).select(
        F.col("source_zip").alias("_zip"), F.col("internal_path").alias("_member")
    )
    readable = archives.readable_archives(entries).select(F.col("source_zip").alias("_ok_zip"))
    zipped = (
        state.where(F.col("source_zip").isNotNull())
        .join(
            members,
            (F.col("source_zip") == F.col("_zip")) & (F.col("source_file") == F.col("_member")),
            "left_anti",
        )
        .join(readable, F.col("source_zip") == F.col("_ok_zip"), "left")
        .withColumn(
            "reason", F.when(F.col("_ok_zip").isNull(), "missing_archive").otherwise("missing_member")
        )
        .drop("_ok_zip")
    )
    return loose.unionByName(zipped).select(
        "source_file", "source_zip", "event", "start_time", "end_time", "reason"
    )
