"""Ready-to-run jobs over a folder of the project's tables.

Each function takes a SparkSession and the folder holding ``readings``,
``ledger_marks``, ``log_files``, ``ingest_runs``, ``event_windows``, ``plants``
and ``extract_requests`` as Parquet, and returns the job's result DataFrame.
Jobs that write (ingest, append, ledger merge) keep the given tables read-only
and write to a fresh folder under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.operators.pivot import unpivot_wide as unpivot
from sensorlake.plans import (
    alignment,
    audits,
    backfill,
    contrast,
    datasets,
    discovery,
    events,
    extract,
    ingest,
    logs,
    planning,
    salvage,
    statuses,
    withdrawal,
)
from sensorlake.plans.rejections import Rejections
from sensorlake.plans.store import Ledger, Store
from sensorlake.session import configure, materialize, work_dir
from sensorlake.sources import archives
from sensorlake.sources.tables import table

DEFAULT_EVENT = "vibration_survey"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    configure(spark)
    return table(spark, folder, name)


# --- store and ledger health -------------------------------------------------


def readings_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored reading with its declared schema (an absent store reads as empty)."""
    return _table(spark, folder, "readings")


def pivot_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Timestamp and sensor-name pairs held by several rows of a machine; they make a wide extract fail."""
    return audits.pivot_conflicts(_table(spark, folder, "readings"))


def machine_sensor_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Each machine's sensors over the whole store, with counts, first and last times and sensor types."""
    return audits.machine_sensor_catalog(_table(spark, folder, "readings"))


def catalog_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Sensor names mapping to several (id, unit) pairs on one machine, which make catalogs ambiguous."""
    return audits.catalog_conflicts(_table(spark, folder, "readings"))


def store_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows occurring more than once, which the append's duplicate check should prevent."""
    return audits.store_duplicate_rows(_table(spark, folder, "readings"))


def conflicting_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Readings stored with several values for one file, time and id, as a reloaded changed file leaves."""
    return audits.conflicting_readings(_table(spark, folder, "readings"))


def out_of_span_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows without a time or outside their file's nominal two-hour span."""
    return audits.out_of_span_readings(_table(spark, folder, "readings"))


def orphan_loaded_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files with stored readings but no ledger mark, as a stop between the two writes leaves."""
    return audits.orphan_loaded_files(_table(spark, folder, "readings"), _table(spark, folder, "ledger_marks"))


def hourly_sensor_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per machine, sensor and hour: readings, numeric readings and the finite value range."""
    return audits.hourly_sensor_profile(_table(spark, folder, "readings"))


def value_to_number(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct stored value text with its numeric reading, null where it is not a number."""
    return audits.value_to_number(_table(spark, folder, "readings"))


def store_partition_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, files and bytes of each store partition, to size shuffles and spot hot machines."""
    return audits.store_partition_profile(_table(spark, folder, "readings"))


def aligned_file_sets(spark: SparkSession, folder: str) -> DataFrame:
    """The latest number of each sensor at every instant of each stored file set."""
    return alignment.aligned_file_sets(_table(spark, folder, "readings"))


def status_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Periods in which a sensor logged the same status text, such as RUN or STOP."""
    return statuses.status_periods(_table(spark, folder, "readings"))


# --- ledger and events -------------------------------------------------------


def ledger_current(spark: SparkSession, folder: str) -> DataFrame:
    """Current ledger period per (file, event) derived from the append-only mark log."""
    return events.ledger_current(_table(spark, folder, "ledger_marks"))


def readings_by_event(spark: SparkSession, folder: str) -> DataFrame:
    """Stored readings tagged with every event their file is marked for."""
    return events.readings_by_event(_table(spark, folder, "readings"), _table(spark, folder, "ledger_marks"))


def event_readings(spark: SparkSession, folder: str, event: str = DEFAULT_EVENT) -> DataFrame:
    """All stored rows of the files marked for an event, whatever their times."""
    return events.event_readings(
        _table(spark, folder, "readings"), _table(spark, folder, "ledger_marks"), event
    )


def event_window_readings(spark: SparkSession, folder: str, event: str = DEFAULT_EVENT) -> DataFrame:
    """Stored rows of the files marked for an event, clipped to the event's window."""
    return events.event_window_readings(
        _table(spark, folder, "readings"),
        _table(spark, folder, "ledger_marks"),
        _table(spark, folder, "event_windows"),
        event,
    )


def event_sensor_catalog(spark: SparkSession, folder: str, event: str = DEFAULT_EVENT) -> DataFrame:
    """Sensors each machine recorded during an event's window, with numeric counts."""
    return events.event_sensor_catalog(
        _table(spark, folder, "readings"),
        _table(spark, folder, "ledger_marks"),
        _table(spark, folder, "event_windows"),
        event,
    )


def event_datasets(spark: SparkSession, folder: str) -> DataFrame:
    """Every event's analysis dataset: its sensors' numbers per machine and instant.

    Also written as a wide table per event and machine, with sensor catalogs.
    """
    readings, marks = _table(spark, folder, "readings"), _table(spark, folder, "ledger_marks")
    return datasets.event_datasets(readings, marks, _table(spark, folder, "event_windows"), work_dir(spark, "datasets"))


def event_sensor_contrast(spark: SparkSession, folder: str) -> DataFrame:
    """Each sensor's median during every event and at all other times."""
    readings, marks = _table(spark, folder, "readings"), _table(spark, folder, "ledger_marks")
    return contrast.event_sensor_contrast(readings, marks, _table(spark, folder, "event_windows"))


def event_coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Per event and machine, the parts of the event's window that no loaded file covers."""
    return events.event_coverage_gaps(
        _table(spark, folder, "readings"), _table(spark, folder, "ledger_marks"), _table(spark, folder, "event_windows")
    )


# --- extract -------------------------------------------------------------------


def extract_request(spark: SparkSession, folder: str, request_id: int | None):
    """One extract request of the folder's extract_requests (the smallest id by default)."""
    return extract.request_from_table(_table(spark, folder, "extract_requests"), request_id)


def filtered_readings(spark: SparkSession, folder: str, request_id: int | None = None) -> DataFrame:
    """One machine's readings filtered by the request's event, time bounds and sensor names."""
    q = extract_request(spark, folder, request_id)
    return extract.filtered_readings(_table(spark, folder, "readings"), _table(spark, folder, "ledger_marks"), q)


def earliest_readings(spark: SparkSession, folder: str, request_id: int | None = None) -> DataFrame:
    """The request's first N filtered long rows in time order, ranked."""
    q = extract_request(spark, folder, request_id)
    return extract.earliest_readings(_table(spark, folder, "readings"), _table(spark, folder, "ledger_marks"), q)


def wide_extract_result(
    spark: SparkSession, folder: str, request_id: int | None = None, on_duplicate: str = "fail"
) -> extract.WideExtract:
    """The wide extract of a request together with its sensor catalog."""
    q = extract_request(spark, folder, request_id)
    return extract.wide_extract(
        _table(spark, folder, "readings"), _table(spark, folder, "ledger_marks"), q, on_duplicate
    )


def wide_extract(spark: SparkSession, folder: str, request_id: int | None = None) -> DataFrame:
    """The request served wide: one row per timestamp, one numeric column per sensor."""
    return wide_extract_result(spark, folder, request_id).rows


def wide_extract_first(spark: SparkSession, folder: str, request_id: int | None = None) -> DataFrame:
    """As wide_extract, taking the lowest-ranked row where a timestamp and name repeat."""
    return wide_extract_result(spark, folder, request_id, on_duplicate="first").rows


def sensor_catalog(spark: SparkSession, folder: str, request_id: int | None = None) -> DataFrame:
    """Name, id and unit of the sensors in the request's limited rows."""
    q = extract_request(spark, folder, request_id)
    return extract.sensor_catalog(_table(spark, folder, "readings"), _table(spark, folder, "ledger_marks"), q)


def unpivot_wide(spark: SparkSession, folder: str, request_id: int | None = None) -> DataFrame:
    """The wide extract turned back into one long cell per timestamp and sensor."""
    return unpivot(wide_extract_first(spark, folder, request_id))


def batch_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Every extract request's earliest rows at once, tagged with request id and rank."""
    return extract.batch_extract(
        _table(spark, folder, "readings"),
        _table(spark, folder, "ledger_marks"),
        _table(spark, folder, "extract_requests"),
    )


def extract_request_check(spark: SparkSession, folder: str) -> DataFrame:
    """Problems of the extract requests: unknown machine, event or sensor, bad bounds or limit."""
    return extract.extract_request_check(
        _table(spark, folder, "readings"),
        _table(spark, folder, "ledger_marks"),
        _table(spark, folder, "extract_requests"),
    )


# --- listing, names and archives -----------------------------------------------


def listing(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's file listing table (path, modified, length, content)."""
    return _table(spark, folder, "log_files")


def zip_members(spark: SparkSession, folder: str) -> DataFrame:
    """Every member of every readable ZIP archive in the listing."""
    return archives.zip_members(archives.archive_entries(listing(spark, folder)))


def corrupt_archives(spark: SparkSession, folder: str) -> DataFrame:
    """ZIP files of the listing that do not open as archives."""
    return archives.corrupt_archives(archives.archive_entries(listing(spark, folder)))


def logger_names(spark: SparkSession, folder: str) -> DataFrame:
    """Loose CSV files and all archive members with their base names."""
    listed = listing(spark, folder)
    return discovery.candidate_names(listed, archives.archive_entries(listed))


def filename_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Plant, machine, start and sensor type parsed from logger file names."""
    return discovery.filename_metadata(logger_names(spark, folder))


def rejected_names(spark: SparkSession, folder: str) -> DataFrame:
    """CSV files and members whose names do not parse or hold an impossible date."""
    return discovery.rejected_names(logger_names(spark, folder))


def file_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Each parsed logger file's covered span, cut at its modification time."""
    return discovery.file_coverage(logger_names(spark, folder), _table(spark, folder, "plants"))


def file_set_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Per file set, the sensor types present and the machine's usual types missing."""
    return discovery.file_set_gaps(filename_metadata(spark, folder))


def shared_ledger_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Member paths held by several archives, which share one ledger key."""
    return planning.shared_ledger_keys(archives.archive_entries(listing(spark, folder)))


def stale_ledger_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Current ledger entries whose file, archive or member is gone from the listing."""
    listed = listing(spark, folder)
    return planning.stale_ledger_entries(
        _table(spark, folder, "ledger_marks"), listed, archives.archive_entries(listed)
    )


def ingest_request_check(spark: SparkSession, folder: str) -> DataFrame:
    """Problems of the ingest requests: no patterns, events or files; unknown or inverted events."""
    return planning.ingest_request_check(
        _table(spark, folder, "ingest_runs"), _table(spark, folder, "event_windows"), listing(spark, folder)
    )


# --- planning one request --------------------------------------------------------


def ingest_request(spark: SparkSession, folder: str, run_seq: int | None):
    """One ingest request (by default the first run after the ledger's last)."""
    return planning.request_from_table(
        _table(spark, folder, "ingest_runs"), _table(spark, folder, "ledger_marks"), run_seq
    )


def ingest_plan(spark: SparkSession, folder: str, run_seq: int | None):
    """The planning frames of one ingest request."""
    r = ingest_request(spark, folder, run_seq)
    return planning.plan_request(
        spark,
        listing(spark, folder),
        _table(spark, folder, "plants"),
        _table(spark, folder, "event_windows"),
        _table(spark, folder, "ledger_marks"),
        r,
    )


def file_discovery(spark: SparkSession, folder: str, run_seq: int | None = None) -> DataFrame:
    """Logger files an ingest request sees under its folder, loose or in archives."""
    r = ingest_request(spark, folder, run_seq)
    files = discovery.discover(listing(spark, folder), r.folder, r.name_patterns)
    return files.select("source_file", "source_zip", "internal_path", "file_name", "modified")


def file_sets(spark: SparkSession, folder: str, run_seq: int | None = None) -> DataFrame:
    """A request's discovered files grouped by name prefix, with spans and member lists."""
    return ingest_plan(spark, folder, run_seq).sets


def event_overlap(spark: SparkSession, folder: str, run_seq: int | None = None) -> DataFrame:
    """Discovered files paired with every request event overlapping their span."""
    return planning.event_overlap(ingest_plan(spark, folder, run_seq))


def unprocessed_pairs(spark: SparkSession, folder: str, run_seq: int | None = None) -> DataFrame:
    """Overlapping file-event pairs the ledger does not cover yet."""
    return planning.unprocessed_pairs(ingest_plan(spark, folder, run_seq))


def pending_files(spark: SparkSession, folder: str, run_seq: int | None = None) -> DataFrame:
    """Files the request must read, with their set's full span."""
    return planning.pending_files(ingest_plan(spark, folder, run_seq))


def pending_by_event(spark: SparkSession, folder: str, run_seq: int | None = None) -> DataFrame:
    """Per request event: files overlapping, already done and still pending."""
    return planning.pending_by_event(ingest_plan(spark, folder, run_seq))


def reread_pairs(spark: SparkSession, folder: str, run_seq: int | None = None) -> DataFrame:
    """Pending pairs the ledger holds with a period that no longer covers the window."""
    return planning.reread_pairs(ingest_plan(spark, folder, run_seq))


# --- reading the pending files -------------------------------------------------------


def ingest_batch(spark: SparkSession, folder: str, run_seq: int | None):
    """Everything one request reads before any write (plan, per-file tables, batch, marks)."""
    r = ingest_request(spark, folder, run_seq)
    return ingest.build_batch(
        spark,
        listing(spark, folder),
        _table(spark, folder, "plants"),
        _table(spark, folder, "event_windows"),
        _table(spark, folder, "ledger_marks"),
        r,
    )


def decoded_lines(spark: SparkSession, folder: str, run_seq: int | None = None) -> DataFrame:
    """Cleaned lines of the request's pending files, decoded in its encoding."""
    return logs.decoded_lines(ingest_batch(spark, folder, run_seq).tables)


def rejected_files(spark: SparkSession, folder: str, run_seq: int | None = None) -> DataFrame:
    """Pending files that cannot be read, each with the first reason that applies."""
    # One row per file, with the first reason that applies (decode, header, row_too_long).
    return ingest_batch(spark, folder, run_seq).rejected


def header_table(spark: SparkSession, folder: str, run_seq: int | None = None) -> DataFrame:
    """The three header rows of each readable pending file, per column position."""
    return logs.header_table(ingest_batch(spark, folder, run_seq).tables)


def header_cleanup(spark: SparkSession, folder: str, run_seq: int | None = None) -> DataFrame:
    """Kept sensor columns of each file, without repeats and placeholders, texts trimmed."""
    return ingest_batch(spark, folder, run_seq).kept


def header_text_strip(spark: SparkSession, folder: str, run_seq: int | None = None) -> DataFrame:
    """Each distinct header text with surrounding Unicode white space removed."""
    return logs.header_text_strip(ingest_batch(spark, folder, run_seq).tables)


def data_cells(spark: SparkSession, folder: str, run_seq: int | None = None) -> DataFrame:
    """Data records of each readable pending file as cell lists as wide as its header."""
    return ingest_batch(spark, folder, run_seq).cells


def time_text_parse(spark: SparkSession, folder: str, run_seq: int | None = None) -> DataFrame:
    """Distinct time cells of the pending files read as wall-clock timestamps."""
    return logs.time_text_parse(ingest_batch(spark, folder, run_seq).cells)


def wide_to_long(spark: SparkSession, folder: str, run_seq: int | None = None) -> DataFrame:
    """Long readings of each readable pending file, one per record and kept column."""
    return logs.batch_columns(ingest_batch(spark, folder, run_seq).long_rows)


def first_file_wins(spark: SparkSession, folder: str, run_seq: int | None = None) -> DataFrame:
    """The request's batch: per file set, each parameter id from the first file holding it."""
    return logs.batch_columns(ingest_batch(spark, folder, run_seq).rows)


def ledger_new_marks(spark: SparkSession, folder: str, run_seq: int | None = None) -> DataFrame:
    """The ledger marks the request writes: pending files times events overlapping their set."""
    return ingest_batch(spark, folder, run_seq).marks


# --- jobs that write -------------------------------------------------------------------


def store_and_ledger(spark: SparkSession, folder: str, work: str):
    """Store and ledger over the folder's tables (read-only) appending under ``work``."""
    base = folder.rstrip("/")
    store = Store(spark, (f"{base}/readings.parquet",), f"{work}/readings")
    ledger = Ledger(spark, (f"{base}/ledger_marks.parquet",), f"{work}/ledger_marks")
    return store, ledger


def run_ingest(spark: SparkSession, folder: str, run_seq: int | None = None, work: str | None = None):
    """One ingest request over the tables in ``folder``; writes go to ``work``.

    The given readings and ledger_marks stay read-only snapshots of the store
    and ledger; new rows and marks are appended under ``work`` (by default a
    fresh folder under the session's checkpoint folder). Runs that share ``work``
    build on each other, and on its last ``ledger_compaction``.
    """
    work = work or work_dir(spark, "ingest")
    store, ledger = store_and_ledger(spark, folder, work)
    r = planning.request_from_table(_table(spark, folder, "ingest_runs"), ledger.read(), run_seq)
    return ingest.incremental_ingest(
        spark,
        listing(spark, folder),
        _table(spark, folder, "plants"),
        _table(spark, folder, "event_windows"),
        _table(spark, folder, "ingest_runs"),
        store,
        ledger,
        r,
    )


def incremental_ingest(spark: SparkSession, folder: str, run_seq: int | None = None) -> DataFrame:
    """Run one ingest request; returns the store rows it added."""
    return run_ingest(spark, folder, run_seq).appended


def ingest_counts(spark: SparkSession, folder: str, run_seq: int | None = None) -> DataFrame:
    """Run one ingest request; per file set, rows offered and rows added."""
    return ingest.ingest_counts(run_ingest(spark, folder, run_seq))


def ledger_upsert(spark: SparkSession, folder: str, run_seq: int | None = None) -> DataFrame:
    """Append one request's marks to the ledger and return the resulting current state."""
    marks = materialize(ingest_batch(spark, folder, run_seq).marks, "marks")
    _, ledger = store_and_ledger(spark, folder, work_dir(spark, "ledger"))
    return ingest.ledger_upsert(ledger, marks)


def archive_salvage(spark: SparkSession, folder: str) -> DataFrame:
    """Readings recovered from archives that no longer open, as far as their data goes."""
    return salvage.archive_salvage(listing(spark, folder), _table(spark, folder, "ingest_runs"))


def full_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the store from every logger file of the listing; returns the new store's rows."""
    runs = _table(spark, folder, "ingest_runs")
    store = Store(spark, (), f"{work_dir(spark, 'backfill')}/readings")
    return backfill.full_backfill(listing(spark, folder), runs, store).store.read()


def store_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Write the store anew with every row once and few files per partition; returns its rows."""
    configure(spark)
    work = work_dir(spark, "repair")
    store, _ = store_and_ledger(spark, folder, work)
    return store.repair(f"{work}/repaired").read()


def event_withdrawal(spark: SparkSession, folder: str, event: str = "load_test_b") -> DataFrame:
    """Write store and ledger anew without an event; returns the readings taken out."""
    configure(spark)
    work = work_dir(spark, "withdrawal")
    return withdrawal.withdraw_event(*store_and_ledger(spark, folder, work), event, f"{work}/without").removed


def ledger_compaction(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Compact the ledger under ``work``, so that later runs read only newer marks; returns its state and last run."""
    configure(spark)
    _, ledger = store_and_ledger(spark, folder, work or work_dir(spark, "compaction"))
    ledger.compact()
    marks = ledger.read()
    last = marks.agg(F.max("run_seq")).first()[0]
    return events.ledger_current(marks).withColumn("snapshot_run", F.lit(last).cast("long"))


def replay(spark: SparkSession, folder: str) -> ingest.Replay:
    """Run every request after the ledger's last run, in order, each on what the one before left."""
    work = work_dir(spark, "replay")
    store, ledger = store_and_ledger(spark, folder, work)
    last = ledger.read().agg(F.max("run_seq")).collect()[0][0]
    runs = _table(spark, folder, "ingest_runs")
    return ingest.replay_runs(
        spark,
        listing(spark, folder),
        _table(spark, folder, "plants"),
        _table(spark, folder, "event_windows"),
        runs,
        store,
        ledger,
        planning.requests_after(runs, last),
        Rejections(spark, f"{work}/rejections"),
    )


def daily_ingest_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Replay every request after the ledger's last run, in order; rows tagged by run."""
    return replay(spark, folder).appended


def rejection_record(spark: SparkSession, folder: str) -> DataFrame:
    """The files that a replay of all later requests rejects, with the runs that then skipped them unread."""
    return replay(spark, folder).record.state()
