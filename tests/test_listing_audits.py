"""Audits of listing and ledger, and file sets, with expected rows written by hand."""

from datetime import datetime

from pyspark.sql import functions as F

from sensorlake import schemas
from sensorlake.plans import audits, discovery, events, logs, planning
from sensorlake.sources import archives
from tests import logfixtures as fx
from tests.test_datasets import reading

ZIP, BROKEN = f"{fx.ROOT}/a.ZIP", f"{fx.ROOT}/b.zip"
MEMBER = "d/AB#101211124000000_Vib.csv"


def listed(spark):
    archive = fx.zip_bytes({MEMBER: fx.VIB.encode(), "d/readme.txt": b"x"})
    # One archive is not an archive; made up for the test.
    files = {fx.COND_PATH: b"", ZIP: archive, f"{fx.ROOT}/copy.zip": archive, BROKEN: b"PK"}
    return fx.listing(spark, files)


def test_broken_and_shared_archives(spark):
    entries = archives.archive_entries(listed(spark))
    broken = archives.corrupt_archives(entries).collect()
    assert [r.path for r in broken] == [BROKEN] and broken[0].reason
    shared = [(r.source_file, r.n_archives, r.archives) for r in planning.shared_ledger_keys(entries).collect()]
    assert shared == [(MEMBER, 2, [ZIP, f"{fx.ROOT}/copy.zip"])]


def test_stale_ledger_entries(spark):
    start, end = datetime(2024, 11, 21), datetime(2024, 11, 22)
    marks = {
        (fx.COND_PATH, None): None,
        (fx.VIB_PATH, None): "missing_file",
        (MEMBER, ZIP): None,
        ("d/gone.csv", ZIP): "missing_member",
        (MEMBER.replace("101", "102"), BROKEN): "missing_archive",
        (MEMBER.replace("101", "103"), "/no/such.zip"): "missing_archive",
    }
    rows = [(f, z, "E", start, end, 1, 0) for f, z in marks]
    listing = listed(spark)
    stale = planning.stale_ledger_entries(spark.createDataFrame(rows, schemas.LEDGER_MARKS), listing, archives.archive_entries(listing))
    assert {(r.source_file, r.source_zip): r.reason for r in stale.collect()} == {k: v for k, v in marks.items() if v}


def test_file_sets_list_their_members(spark):
    files = discovery.discover(listed(spark), fx.ROOT, ["Cond", "Vib"])
    sets = discovery.file_sets(discovery.with_spans(files, fx.plants(spark))).collect()
    assert len(sets) == 1
    got, two = sets[0], datetime(2024, 11, 21, 2)
    assert (got.prefix, got.plant_code, got.machine_code, got.n_files) == ("AB#101211124000000", "AB", "101", 3)
    assert (got.start_time, got.end_time) == (datetime(2024, 11, 21), two)
    assert [(f.source_file, f.source_zip, f.sensor_type, f.end_time) for f in got.files] == [
        (fx.COND_PATH, None, "Cond", two), (MEMBER, ZIP, "Vib", two), (MEMBER, f"{fx.ROOT}/copy.zip", "Vib", two)
    ]


def test_header_texts_are_stripped(spark):
    text = ",\t P1　,a b\n, Temp , \n,C,-\n2024/11/21 00:00:00,1,2\n"
    files = discovery.discover(fx.listing(spark, {fx.COND_PATH: text.encode()}), fx.ROOT, ["Cond"])
    tables = logs.file_tables(fx.listing(spark, {fx.COND_PATH: text.encode()}), files, "utf-8")
    got = {r.raw: r.stripped for r in logs.header_text_strip(tables).collect()}
    assert got == {"": "", "\t P1　": "P1", "a b": "a b", " Temp ": "Temp", " ": "", "C": "C", "-": "-"}


def test_readings_carry_every_event_of_their_file(spark):
    noon = datetime(2024, 11, 21, 12)
    files = [f"AB#{m}211124000000_Cond.csv" for m in ("101", "102")]
    readings = spark.createDataFrame([reading(files[0], noon, "a", "1")] * 2 + [reading(files[1], None, "b", None)], schemas.READINGS)
    marks = [(files[0], None, e, noon, noon, run, 0) for e, run in (("E", 1), ("E", 2), ("é", 1))] + [("other.csv", None, "E", noon, noon, 1, 0)]
    marks = spark.createDataFrame(marks, schemas.LEDGER_MARKS)
    tagged = events.readings_by_event(readings, marks)
    got = sorted((r.source_file, r.event or "") for r in tagged.collect())
    assert got == [(files[0], "E")] * 2 + [(files[0], "é")] * 2 + [(files[1], "")]
    assert events.event_readings(readings, marks, "é").count() == 2
    assert events.event_readings(readings, marks, "e").count() == 0
    windows = spark.createDataFrame([("E", None, noon, noon)], schemas.EVENT_WINDOWS)
    catalog = events.event_sensor_catalog(readings, marks, windows, "E").collect()
    assert [(r.parameter_name, r.n_readings, r.n_numeric) for r in catalog] == [("a", 2, 2)]
    assert events.event_window_readings(readings, marks, windows.where(F.lit(False)), "E").count() == 0


def test_pivot_conflicts_shuffle_the_store_once(spark):
    """However many conflicts there are: joins with them would shuffle the store again."""
    at = datetime(2024, 11, 21, 1)
    # Readings are made up for the test.
    rows = [reading("AB#101211124000000_Cond.csv", at, "Flow", "1", parameter_id=i) for i in ("P1", "P2", "P2")]
    found = audits.pivot_conflicts(spark.createDataFrame(rows, schemas.READINGS))
    assert [(r.n_rows, r.n_ids, r.n_files) for r in found.collect()] == [(3, 2, 1)]
    plan = found._jdf.queryExecution().sparkPlan().toString() + found._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan
