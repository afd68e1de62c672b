"""Status periods, event contrast and event withdrawal against plain Python over the small tables."""

from collections import defaultdict
from datetime import datetime, timedelta
from statistics import median

import pytest

from sensorlake import jobs, schemas
from sensorlake.plans import statuses, withdrawal
from tests.test_datasets import last, reading


@pytest.fixture(scope="module")
def stored(spark, small):
    return jobs.table(spark, small, "readings").collect()


@pytest.fixture(scope="module")
def numbers(spark, small):
    return {r.value: r.number for r in jobs.value_to_number(spark, small).collect()}


def plain_periods(rows, numbers):
    sensors = defaultdict(dict)
    for r in rows:
        if r.timestamp is not None:
            mine = sensors[r.plant_code, r.machine_code, r.parameter_name]
            rank = last(r.parameter_id, r.source_file, r.unit, r.value)
            mine[r.timestamp] = min(mine.get(r.timestamp, (rank, r.value)), (rank, r.value), key=lambda x: x[0])
    found = []
    for sensor, mine in sensors.items():
        open_ = None
        for time, (_, value) in sorted(mine.items(), key=lambda x: x[0]):
            status = value if value and value.strip() and numbers.get(value) is None else None
            if open_ and (status != open_[0] or time - open_[2] > timedelta(hours=2)):
                found.append((*sensor, *open_))
                open_ = None
            if status is not None:
                open_ = [status, open_[1] if open_ else time, time, open_[3] + 1 if open_ else 1]
        if open_:
            found.append((*sensor, *open_))
    return found


def test_status_periods_match_python(spark, small, stored, numbers):
    got = [tuple(r) for r in jobs.status_periods(spark, small).collect()]
    assert sorted(got) == sorted(plain_periods(stored, numbers)) and got


def test_status_periods_cross_midnight_and_end_at_pauses(spark):
    # Values are made up for the test.
    name, start = "AB#101211124000000_Cond.csv", datetime(2024, 11, 21, 22)
    values = [(0, "RUN"), (2, "RUN"), (4, "RUN"), (6.01, "RUN"), (7, " RUN"), (8, " "), (9, "ERR"), (9.5, None), (10, "ERR"), (10.5, "1_0")]
    rows = [reading(name, start + timedelta(hours=h), "Mode", v) for h, v in values] + [reading(name, None, "Mode", "RUN")]
    frame = spark.createDataFrame(rows + rows, schemas.READINGS)
    got = sorted((r.start_time, r.status, r.n_readings) for r in statuses.status_periods(frame).collect())
    want = [(0, "RUN", 3), (6.01, "RUN", 1), (7, " RUN", 1), (9, "ERR", 1), (10, "ERR", 1)]
    assert got == [(start + timedelta(hours=h), s, n) for h, s, n in want]
    assert statuses.status_periods(frame.limit(0)).count() == 0


def test_event_contrast_matches_python(spark, small, stored, numbers):
    marks = {(m.source_file, m.event) for m in jobs.table(spark, small, "ledger_marks").collect()}
    want = {}
    for w in jobs.table(spark, small, "event_windows").collect():
        inside, outside = defaultdict(list), defaultdict(list)
        for r in set(stored):
            number = numbers.get(r.value)
            if r.timestamp is None or number is None or abs(number) == float("inf"):
                continue
            sensor = (w.event, r.plant_code, r.machine_code, r.parameter_name)
            if r.timestamp < w.start_time or r.timestamp > w.end_time:
                outside[sensor].append(number)
            elif (r.source_file, w.event) in marks:
                inside[sensor].append(number)
        for sensor, values in inside.items():
            other = outside[sensor]
            want[sensor] = (len(values), median(values), len(other), median(other) if other else None)
    got = {tuple(r[:4]): tuple(r[4:]) for r in jobs.event_sensor_contrast(spark, small).collect()}
    assert got == want and got
