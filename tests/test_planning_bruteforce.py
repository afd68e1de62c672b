"""Pending files of a real run against a plain-Python planning of the same tables."""

import io
import os
import re
import zipfile
from datetime import datetime, timedelta, timezone
from zoneinfo import ZoneInfo

import pytest

from sensorlake import jobs
from sensorlake.plans import planning

NAME = re.compile(r"^([A-Z]+)#([0-9]{13,})_([^.]+)")


def _start(name):
    m = NAME.match(name)
    if not m:
        return None
    d = m.group(2)[-12:]
    dd, mm, yy, hh, mi, ss = (int(d[i:i + 2]) for i in range(0, 12, 2))
    try:
        return datetime(1900 + yy if yy >= 69 else 2000 + yy, mm, dd, hh, mi, ss)
    except ValueError:
        return None


def _current(marks):
    state = {}
    for m in sorted(marks, key=lambda m: (m.run_seq, m.event_ord, m.source_zip is not None, m.source_zip or "")):
        k = (m.source_file, m.event)
        if k not in state:
            state[k] = [m.start_time, m.end_time]
        elif m.end_time > state[k][1]:
            state[k] = [m.start_time, m.end_time]
    return state


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_pending_files_match_python(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    r = jobs.ingest_request(spark, folder, None)
    zones = {p.plant_code: p.time_zone for p in jobs.table(spark, folder, "plants").collect()}
    windows = {}
    for w in jobs.table(spark, folder, "event_windows").collect():
        windows.setdefault(w.event, (w.start_time, w.end_time))
    events = {}
    for pos, name in enumerate(r.events):
        if name in windows and name not in events:
            events[name] = windows[name]
    files = []
    for row in jobs.listing(spark, folder).collect():
        path = row.path
        if not path.startswith(r.folder + "/"):
            continue
        base = path.rsplit("/", 1)[-1]
        if base.lower().endswith(".csv") and any(p in base for p in r.name_patterns):
            start = _start(base)
            if start:
                end = start + timedelta(hours=2)
                zone = zones.get(NAME.match(base).group(1))
                if zone and row.modified is not None:
                    mtime = row.modified
                    if mtime.tzinfo is None:
                        mtime = mtime.astimezone()  # collected instants come back in local time
                    local = mtime.astimezone(ZoneInfo(zone)).replace(tzinfo=None)
                    end = min(end, local)
                files.append((path, None, base, start, end))
        elif base.lower().endswith(".zip"):
            try:
                members = zipfile.ZipFile(io.BytesIO(bytes(row.content))).namelist()
            except Exception:
                continue
            for member in members:
                mbase = member.rsplit("/", 1)[-1]
                start = _start(mbase)
                if start and any(p in member for p in r.name_patterns):
                    files.append((member, path, mbase, start, start + timedelta(hours=2)))
    state = _current(jobs.table(spark, folder, "ledger_marks").collect())
    sets = {}
    for f in files:
        prefix = f[2].split("_", 1)[0]
        lo, hi = sets.get(prefix, (f[3], f[4]))
        sets[prefix] = (min(lo, f[3]), max(hi, f[4]))
    want = set()
    for source_file, source_zip, base, start, end in files:
        for name, (es, ee) in events.items():
            if not (es <= end and start < ee):
                continue
            cur = state.get((source_file, name))
            if cur is None or not (cur[0] <= es and cur[1] >= ee):
                prefix = base.split("_", 1)[0]
                want.add((source_file, source_zip, prefix, *sets[prefix]))
    plan = jobs.ingest_plan(spark, folder, None)
    got = {(p.source_file, p.source_zip, p.prefix, p.set_start, p.set_end)
           for p in planning.pending_files(plan).collect()}
    assert got == want
