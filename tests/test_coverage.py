"""Gaps in events and file sets, and alignment of loggers, on rows made up for the tests."""

from datetime import date, datetime

from sensorlake import schemas
from sensorlake.plans.alignment import aligned_file_sets
from sensorlake.plans.discovery import file_set_gaps
from sensorlake.plans.events import event_coverage_gaps


def at(hour, minute=0):
    return datetime(2024, 11, 12, hour, minute)


def reading(time, name, value, file="/a/AB#1121124080000_Cond.csv", machine="1", id_="P1"):
    return (time, id_, name, "u", value, file, "Cond", "AB", machine, date(2024, 11, 12))


def test_event_coverage_gaps(spark):
    name = "/a/AB#1121124{}0000_Cond.csv".format
    files = [name("07"), name("09"), name("12"), name("13"), "odd.csv", name("17")]
    rows = [reading(None, "n", "1", f) for f in files * 2] + [reading(at(9), "n", "1", "/a/AB#2121124090000_Vib.csv", "2")]
    marks = [(f, None, "E", at(8), at(18), 1, 0) for f in files[:5]] + [(files[5], None, "other", at(8), at(18), 1, 0)]
    windows = [("E", None, at(8), at(18)), ("exact", None, at(9), at(11)), ("inverted", None, at(9), at(8)), ("none", None, at(9), at(9))]
    marks.append((name("09"), None, "exact", at(9), at(11), 1, 0))
    got = event_coverage_gaps(
        spark.createDataFrame(rows, schemas.READINGS),
        spark.createDataFrame(marks, schemas.LEDGER_MARKS),
        spark.createDataFrame(windows, schemas.EVENT_WINDOWS),
    )
    assert got.columns == ["event", "plant_code", "machine_code", "gap_start", "gap_end"]
    assert sorted(map(tuple, got.collect())) == [
        ("E", "AB", "1", at(11), at(12)),
        ("E", "AB", "1", at(15), at(18)),
        ("E", "AB", "2", at(8), at(18)),
        ("exact", "AB", "2", at(9), at(11)),
    ]


def test_file_set_gaps(spark):
    sets = {"s1": ["Cond", "Vib", "Vib"], "s2": ["Vib", "Cond"], "s3": ["Tmp"], "s4": ["Vib_X", "Cond"]}
    rows = [(f"{p}_{t}", None, "AB", "1", at(8), t, p) for p, types in sets.items() for t in types]
    rows.append(("t1_Cond", None, "AB", "01", at(8), "Cond", "t1"))
    schema = "source_file string, source_zip string, plant_code string, machine_code string, start_time timestamp_ntz, sensor_type string, prefix string"
    got = {r.prefix: (r.present, r.missing) for r in file_set_gaps(spark.createDataFrame(rows, schema)).collect()}
    assert got == {
        "s1": (["Cond", "Vib"], []),
        "s2": (["Cond", "Vib"], []),
        "s3": (["Tmp"], ["Cond", "Vib"]),
        "s4": (["Cond", "Vib_X"], ["Vib"]),
        "t1": (["Cond"], []),
    }


def test_aligned_file_sets(spark):
    vib = "z/AB#1121124080000_Vib.csv"
    rows = [
        reading(at(8), "a", "ERR"),
        reading(at(8, 1), "a", "1"),
        reading(at(8, 1), "a", "1"),
        reading(at(8, 1), "a", "7", id_="P0"),
        reading(at(8, 2), "b", "inf", vib),
        reading(at(8, 3), "a", None),
        reading(at(8, 4), "a", "2"),
        reading(None, "a", "9"),
        reading(at(9), "a", "RUN", "/a/AB#1121124090000_Cond.csv"),
    ]
    got = aligned_file_sets(spark.createDataFrame(rows, schemas.READINGS)).collect()
    cells = {(r.prefix[-6:-4], r.timestamp): [tuple(c) for c in r.cells] for r in got}
    a, b = ("a", 7.0, at(8, 1)), ("b", float("inf"), at(8, 2))
    assert len(got) == len(cells) and cells == {
        ("08", at(8)): [],
        ("08", at(8, 1)): [a],
        ("08", at(8, 2)): [a, b],
        ("08", at(8, 3)): [a, b],
        ("08", at(8, 4)): [("a", 2.0, at(8, 4)), b],
        ("09", at(9)): [],
    }


def test_alignment_shuffles_readings_once(spark):
    rows = spark.createDataFrame([reading(at(8), "a", "1")], schemas.READINGS)
    plan = aligned_file_sets(rows)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
