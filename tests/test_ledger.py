"""Ledger state: order-free aggregation equals applying marks one by one."""

import random
from datetime import datetime, timedelta

from sensorlake import schemas
from sensorlake.operators.intervals import overlap_join
from sensorlake.operators.ledger import current_state


def _sequential(marks):
    """Apply marks in (run_seq, event_ord, source_zip null first) order, as an upsert would."""
    state = {}
    key_order = lambda m: (m[5], m[6], m[1] is not None, m[1] or "")
    for m in sorted(marks, key=key_order):
        k = (m[0], m[2])
        if k not in state:
            state[k] = [m[1], m[3], m[4]]
        elif m[4] > state[k][2]:
            state[k][1], state[k][2] = m[3], m[4]
    return {(k[0], v[0], k[1], v[1], v[2]) for k, v in state.items()}


def test_fixture_cases(spark):
    h = lambda hh, mm=0: datetime(2024, 1, 1, hh, mm)
    stored = ("f.csv", None, "E", h(1), h(2), 1, 0)
    cases = [
        ((h(1), h(2)), (h(1), h(2))),
        ((h(1, 15), h(1, 45)), (h(1), h(2))),
        ((h(0, 30), h(2)), (h(1), h(2))),
        ((h(1, 30), h(3)), (h(1, 30), h(3))),
    ]
    for (s, e), expected in cases:
        marks = [stored, ("f.csv", "z.zip", "E", s, e, 2, 0)]
        got = current_state(spark.createDataFrame(marks, schemas.LEDGER_MARKS)).collect()
        assert [(r.source_zip, r.start_time, r.end_time) for r in got] == [(None, *expected)]


def test_random_marks_match_sequential_upsert(spark):
    rng = random.Random(7)
    base = datetime(2024, 9, 1)
    marks = []
    for _ in range(400):
        f = rng.choice(["a", "b", "c", "d"])
        e = rng.choice(["E1", "E2"])
        start = base + timedelta(hours=rng.randint(0, 5))
        end = start + timedelta(hours=rng.choice([0, 1, 2, 2, 3]))
        z = rng.choice([None, "x.zip", "y.zip"])
        marks.append((f, z, e, start, end, rng.randint(1, 6), rng.randint(0, 2)))
    df = spark.createDataFrame(marks, schemas.LEDGER_MARKS).repartition(7)
    got = {tuple(r) for r in current_state(df).collect()}
    assert got == _sequential(marks)


def test_overlap_join_boundaries_and_bucketed_path(spark):
    files = spark.createDataFrame(
        [("f", datetime(2024, 1, 1, 2), datetime(2024, 1, 1, 4)),
         ("inverted", datetime(2024, 1, 1, 6), datetime(2024, 1, 1, 5)),
         ("long", datetime(2024, 1, 1, 0), datetime(2024, 1, 4, 0))],
        "name string, fs timestamp_ntz, fe timestamp_ntz",
    )
    events = spark.createDataFrame(
        [("01-02", datetime(2024, 1, 1, 1), datetime(2024, 1, 1, 2)),
         ("03-0330", datetime(2024, 1, 1, 3), datetime(2024, 1, 1, 3, 30)),
         ("04-05", datetime(2024, 1, 1, 4), datetime(2024, 1, 1, 5)),
         ("0401-05", datetime(2024, 1, 1, 4, 1), datetime(2024, 1, 1, 5)),
         ("wide", datetime(2024, 1, 1, 4, 30), datetime(2024, 1, 1, 7)),
         ("day3", datetime(2024, 1, 3, 1), datetime(2024, 1, 3, 2))],
        "event string, es timestamp_ntz, ee timestamp_ntz",
    )
    rows_f = files.collect()
    rows_e = events.collect()
    brute = {(f.name, e.event) for f in rows_f for e in rows_e if e.es <= f.fe and f.fs < e.ee}
    for limit in (100_000, 0):
        got = {(r.name, r.event) for r in overlap_join(files, events, ("fs", "fe"), ("es", "ee"), limit).collect()}
        assert got == brute
    assert ("f", "03-0330") in brute and ("f", "04-05") in brute
    assert ("f", "01-02") not in brute and ("f", "0401-05") not in brute
