"""Bytes of logger files to physical lines, in a chosen encoding.

Input rows are *blobs*: a loose file's bytes, or an archive's bytes with the
list of members to read from it, so an archive is opened once per task for
all of its pending members. Where a row has no bytes, the file is opened by its path. Decoding is strict: a file with any undecodable
byte (or a member that cannot be read) yields one error row and no lines.
Lines end at LF, CR LF or CR; everything else about the text is kept.
"""

from __future__ import annotations

import re
import zipfile

import pyarrow as pa

from sensorlake.sources.folders import open_file

LINE_SCHEMA = "source_file string, source_zip string, line_no int, line string, error string"

_LINE_END = re.compile(r"\r\n|\r|\n")

_ARROW_SCHEMA = pa.schema(
    [
        ("source_file", pa.string()),
        ("source_zip", pa.string()),
        ("line_no", pa.int32()),
        ("line", pa.string()),
        ("error", pa.string()),
    ]
)


def _emit(out, source_file, source_zip, data, encoding):
    try:
        text = data.decode(encoding, errors="strict")
    except (UnicodeDecodeError, LookupError) as exc:
        out["source_file"].append(source_file)
        out["source_zip"].append(source_zip)
        out["line_no"].append(None)
        out["line"].append(None)
        out["error"].append(f"decode: {exc}"[:200])
        return
    for no, line in enumerate(_LINE_END.split(text), start=1):
        out["source_file"].append(source_file)
        out["source_zip"].append(source_zip)
        out["line_no"].append(no)
        out["line"].append(line)
        out["error"].append(None)


def _error(out, source_file, source_zip, message):
    out["source_file"].append(source_file)
    out["source_zip"].append(source_zip)
    out["line_no"].append(None)
    out["line"].append(None)
    out["error"].append(message[:200])


def _emit_members(out, source_zip, content, members, encoding):
    try:
        archive = zipfile.ZipFile(open_file(source_zip, content))
    except Exception as exc:  # unreadable archive: every requested member fails
        for m in members:
            _error(out, m["source_file"], source_zip, f"decode: archive: {exc}")
        return
    with archive:
        for m in members:
            try:
                data = archive.read(m["internal_path"])
            except Exception as exc:  # damaged member
                _error(out, m["source_file"], source_zip, f"decode: member: {exc}")
                continue
            _emit(out, m["source_file"], source_zip, data, encoding)


def decode_blobs(batches):
    """mapInArrow body: blobs (source_file, source_zip, encoding, content, members) to lines."""
    for batch in batches:
        rows = batch.to_pylist()
        out = {name: [] for name in _ARROW_SCHEMA.names}
        for row in rows:
            encoding = row["encoding"]
            content = row["content"]
            members = row["members"]
            if members is None:
                try:
                    with open_file(row["source_file"], content) as file:
                        content = file.read()
                except OSError as exc:
                    _error(out, row["source_file"], None, f"decode: {exc}")
                else:
                    _emit(out, row["source_file"], None, content, encoding)
            else:
                _emit_members(out, row["source_zip"], content, members, encoding)
            if len(out["line_no"]) >= 50_000:
                yield pa.RecordBatch.from_pydict(out, schema=_ARROW_SCHEMA)
                out = {name: [] for name in _ARROW_SCHEMA.names}
        yield pa.RecordBatch.from_pydict(out, schema=_ARROW_SCHEMA)
