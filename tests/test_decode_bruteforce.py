"""Lines, headers and cells of a real run against a plain-Python reading of the same bytes."""

import csv
import io
import os
import re
import zipfile

import pytest

from sensorlake import jobs
from sensorlake.functions.text import NA_TOKENS
from sensorlake.plans import logs


def _python_files(spark, folder):
    batch = jobs.ingest_batch(spark, folder, None)
    r = jobs.ingest_request(spark, folder, None)
    pending = batch.plan.pending.select("source_file", "source_zip", "internal_path").collect()
    content = {row.path: bytes(row.content) for row in jobs.listing(spark, folder).select("path", "content").collect()}
    files = {}
    for p in pending:
        try:
            if p.source_zip is None:
                data = content[p.source_file]
            else:
                with zipfile.ZipFile(io.BytesIO(content[p.source_zip])) as z:
                    data = z.read(p.internal_path)
            text = data.decode(r.encoding)
        except Exception:
            files[(p.source_file, p.source_zip)] = None
            continue
        lines = [(i, re.sub(r",+\Z", "", t)) for i, t in enumerate(re.split(r"\r\n|\r|\n", text), start=1)]
        files[(p.source_file, p.source_zip)] = [(i, t) for i, t in lines if t != ""]
    return batch, files


def _records(lines):
    """CSV records of cleaned lines with the physical line each starts on, read as one file."""
    reader = csv.reader([text + "\n" * (k < len(lines)) for k, (_, text) in enumerate(lines, start=1)])
    out, start = [], 0
    for cells in reader:
        out.append((lines[start][0], cells))
        start = reader.line_num
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_lines_and_cells_match_python(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    batch, files = _python_files(spark, folder)
    got_lines = {}
    for row in logs.decoded_lines(batch.tables).collect():
        got_lines.setdefault((row.source_file, row.source_zip), []).append((row.line_no, row.line))
    want_lines = {k: v for k, v in files.items() if v is not None}
    assert {k: sorted(v) for k, v in got_lines.items()} == {k: v for k, v in want_lines.items() if v}
    decode_failed = {k for k, v in files.items() if v is None}
    rejected = {(r.source_file, r.source_zip): r.reason for r in batch.rejected.collect()}
    assert {k for k, v in rejected.items() if v == "decode"} == decode_failed

    want_cells = {}
    for key, lines in want_lines.items():
        recs = _records(lines)
        if len(recs) < 3:
            assert rejected.get(key) == "header"
            continue
        width = max(len(c) for _, c in recs[:3])
        if any(len(c) > width for _, c in recs[3:]):
            assert rejected.get(key) == "row_too_long"
            continue
        for start, cells in recs[3:]:
            padded = cells + [None] * (width - len(cells))
            want_cells[(key, start)] = [None if c in NA_TOKENS else c for c in padded]
    got_cells = {((r.source_file, r.source_zip), r.line_no): r.cells for r in batch.cells.collect()}
    assert got_cells == want_cells


def _kept_positions(header):
    ids, names, units = (row + [""] * (len(max(header, key=len)) - len(row)) for row in header)
    seen, kept = set(), []
    for pos in range(1, len(ids)):
        triple = (ids[pos], names[pos], units[pos])
        if triple in seen:
            continue
        seen.add(triple)
        name, unit = names[pos].strip(), units[pos].strip()
        if name == "-" and unit == "-":
            continue
        kept.append((pos, ids[pos].strip(), name, unit))
    return kept


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_first_file_wins_matches_python(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    batch, files = _python_files(spark, folder)
    rejected = {(r.source_file, r.source_zip) for r in batch.rejected.collect()}
    prefix = {(p.source_file, p.source_zip): p.prefix for p in batch.plan.pending.collect()}
    by_set = {}
    for key, lines in files.items():
        if lines is None or key in rejected:
            continue
        recs = _records(lines)
        by_set.setdefault(prefix[key], []).append((key, recs))
    want = []
    for _, members in by_set.items():
        members.sort(key=lambda m: (m[0][1] is not None, m[0][0], m[0][1] or ""))
        claimed = set()
        for key, recs in members:
            data = recs[3:]
            kept = _kept_positions([c for _, c in recs[:3]])
            if not data:
                continue
            mine = {pid for _, pid, _, _ in kept} - claimed
            claimed |= mine
            for _, cells in data:
                for pos, pid, name, unit in kept:
                    if pid in mine:
                        value = cells[pos] if pos < len(cells) else None
                        want.append((key[0], pid, name, unit, None if value in NA_TOKENS else value))
    got = [(r.source_file, r.parameter_id, r.parameter_name, r.unit, r.value) for r in batch.rows.collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
