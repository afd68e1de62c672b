"""Planning a request: discovery, spans, overlap boundaries, ledger coverage, re-reads."""

from datetime import datetime, timezone

from sensorlake import schemas
from sensorlake.plans import discovery, planning
from sensorlake.sources import archives
from tests import logfixtures as fx


def _windows(spark):
    h = lambda hh, mm=0: datetime(2024, 11, 21, hh, mm)
    return spark.createDataFrame(
        [("e0102", None, h(1), h(2)), ("e0303", None, h(3), h(3, 30)), ("e0405", None, h(4), h(5)),
         ("e0401", None, h(4, 1), h(5)), ("inv", None, h(9), h(8))],
        schemas.EVENT_WINDOWS,
    )


def _listing(spark):
    # A file starting 02:00 whose mtime (Tokyo wall clock) is far later: span 02:00-04:00.
    late = datetime(2024, 11, 21, 12, tzinfo=timezone.utc)
    files = {
        f"{fx.ROOT}/AB#101211124020000_Cond.csv": b",P1\n,a\n,u\n",
        f"{fx.ROOT}/_old/AB#101211124020000_Vib.csv": b",V1\n,v\n,u\n",
        f"{fx.ROOT}/AB#101211124020000_cond.txt": b"",
        f"{fx.ROOT}/ab#101211124020000_Cond.csv": b"",
        f"{fx.ROOT}/AB#101321124020000_Cond.csv": b"",
        f"{fx.ROOT}/z.zip": fx.zip_bytes({"d/AB#101211124020000_Tmp.csv": b",T\n,t\n,u\n", "Cond/readme.txt": b"x"}),
        "/elsewhere/AB#101211124020000_Cond.csv": b"",
    }
    return fx.listing(spark, files, late)


def test_discovery_names_and_spans(spark):
    listing = _listing(spark)
    found = discovery.discover(listing, fx.ROOT, ["Cond", "Vib", "Tmp"])
    names = sorted((r.file_name, r.source_zip is not None) for r in found.collect())
    assert names == [("AB#101211124020000_Cond.csv", False), ("AB#101211124020000_Tmp.csv", True),
                     ("AB#101211124020000_Vib.csv", False)]
    spans = {r.file_name: (r.start_time, r.end_time) for r in discovery.with_spans(found, fx.plants(spark)).collect()}
    assert spans["AB#101211124020000_Cond.csv"] == (datetime(2024, 11, 21, 2), datetime(2024, 11, 21, 4))
    entries = archives.archive_entries(listing)
    rejected = {r.file_name: r.reason for r in discovery.rejected_names(discovery.candidate_names(listing, entries)).collect()}
    assert rejected == {"ab#101211124020000_Cond.csv": "no_match", "AB#101321124020000_Cond.csv": "bad_datetime",
                        "readme.txt": "no_match"}
    assert discovery.discover(listing, fx.ROOT, []).count() == 0


def test_overlap_and_ledger_coverage(spark):
    listing = _listing(spark)
    r = planning.IngestRequest(7, fx.ROOT, ["Cond"], "utf-8", ["e0102", "e0303", "e0405", "e0401", "e0303", "nope", "inv"])
    cond = f"{fx.ROOT}/AB#101211124020000_Cond.csv"
    h = lambda hh, mm=0: datetime(2024, 11, 21, hh, mm)
    marks = spark.createDataFrame(
        [(cond, None, "e0303", h(2), h(4), 1, 0),      # covers 03:00-03:30: done
         (cond, None, "e0405", h(4, 30), h(5), 1, 0)],  # no longer covers 04:00-05:00: re-read
        schemas.LEDGER_MARKS,
    )
    plan = planning.plan_request(spark, listing, fx.plants(spark), _windows(spark), marks, r)
    overlap = {(x.event, x.event_ord) for x in planning.event_overlap(plan).collect()}
    assert overlap == {("e0303", 1), ("e0405", 2)}
    assert {x.event for x in planning.unprocessed_pairs(plan).collect()} == {"e0405"}
    reread = planning.reread_pairs(plan).collect()
    assert [(x.event, x.stored_start, x.event_start) for x in reread] == [("e0405", h(4, 30), h(4))]
    counts = {x.event: (x.files_overlapping, x.files_done, x.files_pending) for x in planning.pending_by_event(plan).collect()}
    assert counts == {"e0102": (0, 0, 0), "e0303": (1, 1, 0), "e0405": (1, 0, 1), "e0401": (0, 0, 0), "inv": (0, 0, 0)}
    pending = planning.pending_files(plan).collect()
    assert [(x.source_file, x.set_start, x.set_end) for x in pending] == [(cond, h(2), h(4))]


def test_request_check(spark):
    runs = spark.createDataFrame(
        [(1, datetime(2024, 11, 21, tzinfo=timezone.utc), fx.ROOT, [], "utf-8", ["inv", "inv", "nope"]),
         (2, datetime(2024, 11, 21, tzinfo=timezone.utc), "/nowhere", ["Cond"], "utf-8", []),
         (3, datetime(2024, 11, 21, tzinfo=timezone.utc), fx.ROOT, ["Cond"], "utf-8", ["e0102"])],
        schemas.INGEST_RUNS,
    )
    got = {tuple(x) for x in planning.ingest_request_check(runs, _windows(spark), _listing(spark)).collect()}
    assert got == {(1, "no_patterns", None), (1, "inverted_event", "inv"), (1, "unknown_event", "nope"),
                   (2, "no_events", None), (2, "no_files", None)}
