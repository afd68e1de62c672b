"""Event datasets against plain Python, the written tables, and partition filters of event queries."""

from collections import defaultdict
from datetime import datetime, timedelta

import pyarrow.parquet as pq

from sensorlake import jobs, schemas
from sensorlake.plans import datasets, events

COLUMNS = ["event", "plant_code", "machine_code", "timestamp", "cells"]


def last(*values):
    return [(v is None, v or "") for v in values]


def plain_cells(readings, marks, windows, numbers):
    marked = defaultdict(set)
    for m in marks:
        marked[m.source_file].add(m.event)
    best = {}
    for r in readings:
        for w in windows:
            if w.event in marked[r.source_file] and r.timestamp and w.start_time <= r.timestamp <= w.end_time:
                key = (w.event, r.plant_code, r.machine_code, r.timestamp), r.parameter_name
                rank = last(r.parameter_id, r.source_file, r.unit, r.value)
                if key not in best or rank < best[key][0]:
                    best[key] = rank, numbers.get(r.value)
    cells = defaultdict(dict)
    for (instant, name), (_, value) in best.items():
        cells[instant][name] = value
    return {k: dict(sorted(v.items())) for k, v in cells.items()}


def test_datasets_match_python_and_their_tables(spark, small, tmp_path):
    readings, marks, windows = (jobs.table(spark, small, t) for t in ("readings", "ledger_marks", "event_windows"))
    numbers = {r.value: r.number for r in jobs.value_to_number(spark, small).collect()}
    cells = datasets.event_datasets(readings, marks, windows, str(tmp_path))
    assert cells.columns == COLUMNS
    got = {tuple(r[:4]): {c.parameter_name: c.value for c in r.cells} for r in cells.collect()}
    assert got == plain_cells(readings.collect(), marks.collect(), windows.collect(), numbers)
    assert all(list(v) == sorted(v) for v in got.values())

    tables = {k[:3] for k in got}
    catalog = spark.read.parquet(f"{tmp_path}/catalog").select("event", "machine_code", "parameter_name").distinct().count()
    assert catalog == len({(k[0], k[2], n) for k, v in got.items() for n in v})
    for key in tables:
        written = pq.ParquetDataset(datasets.table_folder(f"{tmp_path}/tables", *key), partitioning=None).read()
        names = written.column_names[1:]
        assert names == sorted({n for k, v in got.items() if k[:3] == key for n in v})
        columns = [c.to_pylist() for c in written.columns]
        rows = {row[0]: dict(zip(names, row[1:])) for row in zip(*columns)}
        assert len(rows) == written.num_rows
        assert rows == {k[3]: {n: v.get(n) for n in names} for k, v in got.items() if k[:3] == key}


def reading(name, time, sensor, value, **other):
    plant, rest = name.split("#")
    row = {"parameter_id": "P1", "unit": "u", "sensor_type": "Cond", "plant_code": plant, "machine_code": rest[:3], **other}
    return [time, row["parameter_id"], sensor, row["unit"], value, name, row["sensor_type"], row["plant_code"], row["machine_code"], datetime(2024, 11, 21)]


def test_clashing_names_odd_event_names_and_ties(spark, tmp_path):
    # Readings and event names are made up for the test.
    name, noon = "AB#101211124000000_Cond.csv", datetime(2024, 11, 21, 12)
    rows = [
        reading(name, noon, "timestamp", "1"),
        reading(name, noon, "Flow.in", "2", parameter_id=None),
        reading(name, noon, "Flow.in", "RUN", parameter_id="A"),
        reading(name, noon, "flow.in", "inf"),
        reading(name, None, "flow.in", "9"),
        reading("AB#102211124000000_Cond.csv", noon, "other", "3"),
    ]
    readings = spark.createDataFrame(rows + rows, schemas.READINGS)
    event = "試験 50% a/b=c"
    marks = spark.createDataFrame([(name, None, event, noon, noon, 1, 0), (name, None, "gone", noon, noon, 1, 0)], schemas.LEDGER_MARKS)
    windows = spark.createDataFrame([(event, None, noon, noon), ("none", None, noon, noon)], schemas.EVENT_WINDOWS)
    cells = datasets.event_datasets(readings, marks, windows, str(tmp_path)).collect()
    assert [(r.event, r.machine_code, [tuple(c) for c in r.cells]) for r in cells] == [
        (event, "101", [("Flow.in", None), ("flow.in", float("inf")), ("timestamp", 1.0)])
    ]
    spark.conf.set("spark.sql.caseSensitive", "true")
    try:
        read = spark.read.parquet(f"{tmp_path}/tables")
        assert read.columns == ["timestamp_", "Flow.in", "flow.in", "timestamp", "event", "plant_code", "machine_code"]
        assert [r.event for r in read.collect()] == [event]
    finally:
        spark.conf.unset("spark.sql.caseSensitive")
    assert datasets.event_datasets(readings.limit(0), marks, windows, f"{tmp_path}/empty").count() == 0


def test_a_table_is_written_in_few_row_groups(spark, tmp_path):
    # Readings are made up for the test.
    name, noon = "AB#101211124000000_Cond.csv", datetime(2024, 11, 21, 12)
    times = [noon + timedelta(seconds=k) for k in range(400)]
    readings = spark.createDataFrame([reading(name, t, "Flow", "1") for t in times], schemas.READINGS)
    marks = spark.createDataFrame([(name, None, "trial", noon, times[-1], 1, 0)], schemas.LEDGER_MARKS)
    windows = spark.createDataFrame([("trial", None, noon, times[-1])], schemas.EVENT_WINDOWS)
    datasets.event_datasets(readings, marks, windows, str(tmp_path))
    parts = [pq.ParquetFile(p) for p in (tmp_path / "tables").rglob("*.parquet")]
    assert sum(p.metadata.num_rows for p in parts) == 400
    assert all(p.metadata.num_row_groups == 1 for p in parts)
