"""Incremental ingest: plan, read, reshape, deduplicate, append, mark.

One request runs as one Spark plan over all its file sets (never a loop over
sets). Order of effects: the new store rows and the ledger marks are both
computed and staged first (they derive from the store and ledger about
to be appended to), then the store is appended, then the ledger. A stop
between the two writes repeats the load on the next run, which the duplicate
check turns into no new rows, and writes the missing marks.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorlake import schemas
from sensorlake.functions.names import base_name, prefix_of
from sensorlake.operators.intervals import overlap_join
from sensorlake.operators.ledger import current_state
from sensorlake.plans import discovery, logs, planning
from sensorlake.plans.planning import IngestRequest, Plan
from sensorlake.plans.rejections import Rejections, file_versions
from sensorlake.plans.store import Ledger, Store, new_rows, rows_of_files
from sensorlake.session import materialize
from sensorlake.sources import archives
from sensorlake.sources.listing import under_folder

log = logging.getLogger(__name__)

# Rejected files that a run names in its log; all are in its result.
LOGGED_FILES = 20


@dataclass
class Batch:
    """Everything one request reads, before any write."""

    plan: Plan
    tables: logs.FileTables
    cells: DataFrame
    kept: DataFrame
    long_rows: DataFrame  # wide_to_long of readable pending files
    winning: DataFrame  # ids the batch takes from each file
    rows: DataFrame  # first_file_wins: the batch offered to the store
    rejected: DataFrame
    marks: DataFrame
    skipped: DataFrame | None = None  # rejected files that were on record and not read again


def build_batch(
    spark: SparkSession,
    listing: DataFrame,
    plants: DataFrame,
    event_windows: DataFrame,
    ledger_marks: DataFrame,
    r: IngestRequest,
    entries: DataFrame | None = None,
    discovered: DataFrame | None = None,
    windows: dict | None = None,
    record: Rejections | None = None,
) -> Batch:
    """Plan a request and read its pending files, but for those ``record`` knows to be unreadable."""
    plan = planning.plan_request(
        spark, listing, plants, event_windows, ledger_marks, r, entries, discovered, windows
    )
    pending = plan.pending
    # Pending files all lie under the request's folder: a prefix filter the scan can use.
    inside = listing.where(under_folder(F.col("path"), r.folder))
    skipped = None
    if record is not None and not pending.isEmpty():
        skipped = materialize(record.known(pending, inside, r.encoding), "skipped-files")
        bad = skipped.select("source_file", logs.zip_key().alias("_zip"))
        pending = pending.withColumn("_zip", logs.zip_key()).join(bad, ["source_file", "_zip"], "left_anti").drop("_zip")
    tables = logs.file_tables(inside, pending, r.encoding)
    cells = logs.data_cells(tables)
    kept = logs.header_cleanup(tables)
    long_rows = logs.wide_to_long(cells, kept, pending)
    with_data = logs.files_with_data(tables)
    winning = logs.winning_columns(kept, with_data, pending)
    rows = logs.wide_to_long(cells, logs.first_file_wins(kept, winning), pending)
    rejected = tables.rejected
    if skipped is not None:
        rejected = rejected.unionByName(skipped.select(*logs.FILE, "reason"))
    claimants = (
        kept.select("source_file", logs.zip_key().alias("_zip"))
        .distinct()
        .join(with_data.select("source_file", logs.zip_key().alias("_zip")), ["source_file", "_zip"], "left_semi")
    )
    marks = new_marks(plan, claimants, rejected, r)
    return Batch(plan, tables, cells, kept, long_rows, winning, rows, rejected, marks, skipped)


def sets_with_batch_rows(plan: Plan, claimants: DataFrame) -> DataFrame:
    """Prefixes of sets whose first-file-wins batch is not empty.

    A set has batch rows exactly when one of its readable files has a data
    record and a kept column (``claimants``, keyed by source_file and _zip):
    the first such file keeps all its columns. So this needs only the
    per-file header table, not the batch itself.
    """
    return (
        plan.pending.withColumn("_zip", logs.zip_key())
        .join(claimants, ["source_file", "_zip"], "left_semi")
        .select("prefix")
        .distinct()
    )


def new_marks(plan: Plan, claimants: DataFrame, rejected: DataFrame, r: IngestRequest) -> DataFrame:
    """Each pending file with every request event overlapping its set's span.

    Rejected files get no marks, nor do the files of a set that yielded no rows.
    """
    sets_with_rows = sets_with_batch_rows(plan, claimants)
    bad = rejected.select("source_file", logs.zip_key().alias("_zip"))
    files = (
        plan.pending.join(sets_with_rows, "prefix", "left_semi")
        .withColumn("_zip", logs.zip_key())
        .join(bad, ["source_file", "_zip"], "left_anti")
        .drop("_zip")
    )
    marks = overlap_join(
        files, plan.events, ("set_start", "set_end"), ("event_start", "event_end"), known_rows=len(r.events)
    )
    return marks.select(
        "source_file",
        "source_zip",
        "event",
        F.col("event_start").alias("start_time"),
        F.col("event_end").alias("end_time"),
        F.lit(r.run_seq).cast("long").alias("run_seq"),
        F.col("event_ord").cast("int"),
    )


@dataclass
class IngestResult:
    appended: DataFrame  # rows written to the store
    marks: DataFrame  # marks written to the ledger
    rejected: DataFrame  # files skipped whole, with a reason
    problems: DataFrame  # request check findings
    batch: Batch | None  # None for a replayed run


def request_problems(
    spark: SparkSession, event_windows: DataFrame, listing: DataFrame, r: IngestRequest
) -> list[tuple[int, str, str | None]]:
    """The checks of ``planning.ingest_request_check`` for one request, as a list.

    One request needs only its listed windows and one probe of the listing.
    """
    problems: list[tuple[int, str, str | None]] = []
    if not r.name_patterns:
        problems.append((r.run_seq, "no_patterns", None))
    if not r.events:
        problems.append((r.run_seq, "no_events", None))
    names = list(dict.fromkeys(r.events))
    windows = {}
    if names:
        for w in event_windows.where(F.col("event").isin(names)).collect():
            windows.setdefault(w["event"], []).append(w)
    for name in names:
        if name not in windows:
            problems.append((r.run_seq, "unknown_event", name))
        elif any(w["start_time"] > w["end_time"] for w in windows[name]):
            problems.append((r.run_seq, "inverted_event", name))
    if listing.where(F.col("path").startswith(r.folder + "/")).limit(1).count() == 0:
        problems.append((r.run_seq, "no_files", None))
    return problems


def incremental_ingest(
    spark: SparkSession,
    listing: DataFrame,
    plants: DataFrame,
    event_windows: DataFrame,
    ingest_runs: DataFrame,
    store: Store,
    ledger: Ledger,
    r: IngestRequest,
    entries: DataFrame | None = None,
    discovered: DataFrame | None = None,
    windows: dict | None = None,
    problems: list | None = None,
    record: Rejections | None = None,
) -> IngestResult:
    """Run one request against ``store`` and ``ledger``; returns what it wrote.

    The optional arguments carry work done before: archive entries, discovered files,
    event windows and the request check. With a ``record``, rejected files are recorded, and those
    on record unchanged are skipped unread.
    """
    found = problems if problems is not None else request_problems(spark, event_windows, listing, r)
    for seq, problem, detail in found:
        log.warning("ingest request %s: %s %s", seq, problem, detail or "")
    problems = spark.createDataFrame(found, "run_seq long, problem string, detail string")
    batch = build_batch(
        spark, listing, plants, event_windows, ledger.read(), r, entries, discovered, windows, record
    )
    if batch.plan.pending.isEmpty():
        # Nothing to read: an absent store or ledger is still created, empty.
        empty = spark.createDataFrame([], schemas.READINGS)
        no_marks = spark.createDataFrame([], schemas.LEDGER_MARKS)
        store.append(empty)
        ledger.append(no_marks)
        no_files = spark.createDataFrame([], "source_file string, source_zip string, reason string")
        return IngestResult(empty, no_marks, no_files, problems, batch)
    # Read from the per-file table, which is already staged.
    rejected = batch.rejected
    for f in rejected.limit(LOGGED_FILES).collect():
        log.warning("skipped file %s (archive %s): %s", f["source_file"], f["source_zip"], f["reason"])
    if record is not None:
        found = file_versions(batch.tables.rejected, listing).withColumn("_zip", logs.zip_key())
        reasons = batch.tables.rejected.select("source_file", logs.zip_key().alias("_zip"), "reason")
        record.append(found.join(reasons, ["source_file", "_zip"]), r.encoding, r.run_seq, skipped=False)
        record.append(batch.skipped, r.encoding, r.run_seq, skipped=True)
    # The new rows are defined against the store about to be appended to: fix
    # them first. The marks derive only from the staged pending list and
    # per-file table, so they are the same before and after the ledger write.
    appended = materialize(new_rows(batch.rows, store.read(), touched_files(batch.plan)), "appended")
    marks = batch.marks
    store.fill(appended)
    ledger.append(marks)
    batch.tables.records.unpersist()
    return IngestResult(appended, marks, rejected, problems, batch)


def touched_files(plan: Plan) -> DataFrame:
    """The pending files with the store partitions that their rows go to."""
    return plan.pending.select("plant_code", "machine_code", F.to_date("start_time").alias("file_date"), "source_file")


def ingest_counts(result: IngestResult) -> DataFrame:
    """Per file set with a pending file: long rows offered and rows actually added."""
    batch = result.batch
    sets = batch.plan.pending.select("prefix").distinct()
    offered = logs.offered_rows(batch.tables, batch.kept, batch.winning)
    offered = offered.groupBy(prefix_of(base_name("source_file")).alias("prefix")).agg(F.sum("rows_offered").alias("rows_offered"))
    added = result.appended.groupBy(prefix_of(base_name("source_file")).alias("prefix")).agg(
        F.count(F.lit(1)).alias("rows_added")
    )
    return (
        sets.join(offered, "prefix", "left")
        .join(added, "prefix", "left")
        .fillna(0, ["rows_offered", "rows_added"])
        .select("prefix", "rows_offered", "rows_added")
    )


def ledger_upsert(ledger: Ledger, marks: DataFrame) -> DataFrame:
    """Append a run's marks to the log and return the resulting current state."""
    ledger.append(marks)
    return current_state(ledger.read())


@dataclass
class Replay:
    """What a replay wrote, tagged by run, and the store and ledger it left."""

    run_seqs: list[int]
    store: Store
    ledger: Ledger
    record: Rejections | None
    appended: DataFrame  # rows added to the store, with the run that added each (appended_by)
    marks: DataFrame
    rejected: DataFrame
    problems: DataFrame

    @property
    def results(self) -> list[tuple[int, IngestResult]]:
        """The result of each run, in run order."""
        return [(seq, self._result(seq)) for seq in self.run_seqs]

    def _result(self, seq: int) -> IngestResult:
        mine = F.col("run_seq") == seq
        rows = self.appended.where(F.col("appended_by") == seq).drop("appended_by")
        rejected = self.rejected.where(mine).select(*logs.FILE, "reason")
        return IngestResult(rows, self.marks.where(mine), rejected, self.problems.where(mine), None)


@F.udf(T.ArrayType(T.IntegerType()))
def _files_taken(files):
    """Positions of a set's files, listed per run, that are pending given what the marks of earlier runs cover."""
    covered: set[tuple[str, str]] = set()
    taken = []
    by_run = groupby(sorted(range(len(files)), key=lambda i: files[i].run_seq), key=lambda i: files[i].run_seq)
    for _, run in by_run:
        pending = [
            i for i in run if files[i].lasting or any((files[i].source_file, e) not in covered for e in files[i].open_events)
        ]
        taken += pending
        if any(files[i].claims for i in pending):  # a set without rows gets no marks
            covered.update((files[i].source_file, e) for i in pending if files[i].reason is None for e in files[i].set_events)
    return taken


def replay_runs(
    spark: SparkSession,
    listing: DataFrame,
    plants: DataFrame,
    event_windows: DataFrame,
    ingest_runs: DataFrame,
    store: Store,
    ledger: Ledger,
    requests: list[IngestRequest],
    record: Rejections | None = None,
) -> Replay:
    """Run requests in order, each on the store and ledger the previous one left.

    Each run sees only listing rows modified at or before its start. Runs depend on
    each other only within a file set, through its marks: so all files are read once,
    the runs that take each file follow from small per-file facts, and a row belongs
    to the first run that offers it. All store rows are written before any marks, so
    a stop between the two is mended by a repeat, as for a single run.
    """
    if not requests:
        none = spark.createDataFrame([], schemas.READINGS).withColumn("appended_by", F.lit(None).cast("long"))
        no_marks = spark.createDataFrame([], schemas.LEDGER_MARKS)
        no_files = spark.createDataFrame([], "source_file string, source_zip string, reason string, run_seq long")
        no_problems = spark.createDataFrame([], "run_seq long, problem string, detail string")
        return Replay([], store, ledger, record, none, no_marks, no_files, no_problems)
    runs = spark.createDataFrame(
        [(r.run_seq, r.folder, r.name_patterns, r.started_micros) for r in requests],
        "run_seq long, folder string, name_patterns array<string>, started_micros long",
    )
    encodings = spark.createDataFrame([(r.run_seq, r.encoding) for r in requests], "run_seq long, encoding string")
    entries = materialize(archives.archive_entries(listing), "entries")
    discovered = discovery.with_spans(discovery.discover_runs(listing, entries, runs), plants)
    discovered = materialize(discovered.withColumn("_zip", logs.zip_key()), "discovered-runs")
    checks = planning.ingest_request_check(
        ingest_runs.where(F.col("run_seq").isin([r.run_seq for r in requests])), event_windows, listing
    ).collect()

    windows = planning.listed_windows(event_windows, requests)
    listed = [(r.run_seq, e, r.events.index(e), *windows[e]) for r in requests for e in dict.fromkeys(r.events) if e in windows]
    events = F.broadcast(
        spark.createDataFrame(
            listed, "run_seq long, event string, event_ord int, event_start timestamp_ntz, event_end timestamp_ntz"
        )
    )

    def overlapping(start: str, end: str) -> Column:
        return (F.col("event_start") <= F.col(end)) & (F.col(start) < F.col("event_end"))

    sets = discovered.groupBy("run_seq", "prefix").agg(F.min("start_time").alias("set_start"), F.max("end_time").alias("set_end"))
    set_events = materialize(sets.join(events, "run_seq").where(overlapping("set_start", "set_end")), "set-events")

    # A mark never replaces a period that ends as late, so such a file stays pending whatever is marked.
    state = current_state(ledger.read()).select("source_file", "event", F.col("start_time").alias("_from"), F.col("end_time").alias("_to"))
    pairs = discovered.join(events, "run_seq").where(overlapping("start_time", "end_time")).join(state, ["source_file", "event"], "left")
    reaches = F.coalesce(F.col("_to") >= F.col("event_end"), F.lit(False))
    lineage = ["prefix", "plant_code", "machine_code", "sensor_type", "start_time", "internal_path"]
    unprocessed = (
        pairs.where(~(reaches & F.coalesce(F.col("_from") <= F.col("event_start"), F.lit(False))))
        .groupBy("run_seq", *logs.FILE, "_zip", *lineage)
        .agg(F.collect_set("event").alias("open_events"), F.max(reaches).alias("lasting"))
        .join(F.broadcast(encodings), "run_seq")
    )
    unprocessed = materialize(unprocessed, "unprocessed")

    def read_files(encoding: str) -> tuple:
        files = unprocessed.where(F.col("encoding") == encoding).select(*logs.FILE, "_zip", *lineage).distinct()
        known = None
        if record is not None:
            known = materialize(record.known(files, listing, encoding), "skipped-files").withColumn("_zip", logs.zip_key())
            files = files.join(known, logs.BY_FILE, "left_anti")
        files = materialize(files, "replayed-files")
        tables = logs.file_tables(listing, files.drop("_zip"), encoding)
        kept = logs.header_cleanup(tables)
        with_columns = kept.select("source_file", logs.zip_key().alias("_zip")).distinct().withColumn("_kept", F.lit(True))
        info = tables.info.withColumn("_zip", logs.zip_key()).join(with_columns, logs.BY_FILE, "left")
        claims = F.col("reason").isNull() & (F.col("n_records") > 3) & F.col("_kept").isNotNull()
        info = info.select(*logs.BY_FILE, "reason", F.coalesce(claims, F.lit(False)).alias("claims"), F.lit(False).alias("known"))
        if known is not None:
            info = info.unionByName(known.select(*logs.BY_FILE, "reason", F.lit(False).alias("claims"), F.lit(True).alias("known")))
        return encoding, tables, kept, files, info.withColumn("encoding", F.lit(encoding))

    # Encodings do not depend on each other: their many short jobs run side by side.
    with ThreadPoolExecutor(4) as pool:
        reads = list(pool.map(read_files, sorted({r.encoding for r in requests})))

    named = set_events.groupBy("run_seq", "prefix").agg(F.collect_set("event").alias("set_events"))
    facts = unprocessed.join(reduce(DataFrame.unionByName, [info for *_, info in reads]), [*logs.BY_FILE, "encoding"]).join(named, ["run_seq", "prefix"])
    # Few bytes, but a call for each set: a fixed number of tasks, as Spark would merge them by bytes.
    spread = facts.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "prefix")
    decisive = F.struct("run_seq", "source_file", "open_events", "set_events", "lasting", "claims", "reason")
    kept_facts = F.struct(*[c for c in facts.columns if c not in ("open_events", "set_events", "lasting")])
    sets = spread.groupBy("prefix").agg(F.collect_list(F.struct(decisive.alias("d"), kept_facts.alias("f"))).alias("files"))
    taken = sets.select("files.f", F.explode(_files_taken("files.d")).alias("i"))
    pending = materialize(taken.select(F.col("f")[F.col("i")].alias("f")).select("f.*"), "pending-runs")

    offered = []
    for encoding, tables, kept, files, _ in reads:
        taken = pending.where(F.col("encoding") == encoding).withColumn("prefix", F.struct("run_seq", "prefix"))
        winning = logs.winning_columns(kept, logs.files_with_data(tables), taken)
        first = winning.groupBy(*logs.BY_FILE, "parameter_id").agg(F.min("prefix.run_seq").alias("appended_by"))
        columns = kept.withColumn("_zip", logs.zip_key()).join(first, [*logs.BY_FILE, "parameter_id"])
        rows = logs.wide_to_long(logs.data_cells(tables), columns, files.drop("_zip"), "appended_by")
        offered.append(rows.select(*schemas.READING_COLUMNS, "appended_by"))
    touched = pending.select("plant_code", "machine_code", F.to_date("start_time").alias("file_date"), "source_file")
    stored = rows_of_files(store.read().select(*schemas.READING_COLUMNS), touched).withColumn("appended_by", F.lit(None).cast("long"))
    new = reduce(DataFrame.unionByName, [*offered, stored]).repartition("source_file").groupBy(*schemas.READING_COLUMNS)
    new = new.agg(F.min("appended_by").alias("appended_by"), F.max(F.col("appended_by").isNull()).alias("_stored"))
    appended = materialize(new.where(~F.col("_stored")).drop("_stored"), "appended")

    with_rows = pending.where("claims").select("run_seq", "prefix").distinct()
    marks = (
        pending.where(F.col("reason").isNull())
        .join(with_rows, ["run_seq", "prefix"], "left_semi")
        .join(set_events, ["run_seq", "prefix"])
        .select(*logs.FILE, "event", F.col("event_start").alias("start_time"), F.col("event_end").alias("end_time"), "run_seq", "event_ord")
    )
    marks = materialize(marks, "marks")
    rejected = pending.where(F.col("reason").isNotNull())
    for f in rejected.select(*logs.FILE, "reason").distinct().limit(LOGGED_FILES).collect():
        log.warning("skipped file %s (archive %s): %s", f["source_file"], f["source_zip"], f["reason"])
    if record is not None:
        by_run = Window.partitionBy(*logs.BY_FILE, "encoding").orderBy("run_seq")
        skipped = F.col("known") | (F.row_number().over(by_run) > 1)
        versions = file_versions(rejected.select(*logs.FILE).distinct(), listing).withColumn("_zip", logs.zip_key()).drop("source_zip")
        met = rejected.withColumn("skipped", skipped).join(versions, logs.BY_FILE)
        record.append(met, F.col("encoding"), F.col("run_seq"), F.col("skipped"))
    store.fill(appended)
    ledger.append(marks)
    for _, tables, *_ in reads:
        tables.records.unpersist()

    found = [(c["run_seq"], c["problem"], c["detail"]) for c in checks]
    for seq, problem, detail in sorted(found, key=lambda p: p[0]):
        log.warning("ingest request %s: %s %s", seq, problem, detail or "")
    problems = spark.createDataFrame(found, "run_seq long, problem string, detail string")
    return Replay([r.run_seq for r in requests], store, ledger, record, appended, marks, rejected, problems)
