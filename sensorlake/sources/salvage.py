"""Members of ZIP archives that no longer open, as after a transfer that broke off.

The directory of an archive stands at its end, but every member also has a header of
its own, so members are found one after the other from the first byte.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import pyarrow as pa

MEMBER_SCHEMA = "source_zip string, place long, member string, complete boolean, content binary"

_HEADER = struct.Struct("<4s5H3I2H")
_STORED, _DEFLATED = 0, 8
_SIZES_FOLLOW, _UTF8 = 0x8, 0x800


def _follow_up(data: memoryview, at: int) -> tuple[int, int] | None:
    """The checksum that follows a member written as a stream, and where the next member starts."""
    at += 4 * (bytes(data[at : at + 4]) == b"PK\x07\x08")
    if at + 12 > len(data):
        return None
    return struct.unpack_from("<I", data, at)[0], at + 12


def members(content: bytes) -> Iterator[tuple[str, bytes, bool]]:
    """(stored path, bytes, complete) of each member from the start of an archive.

    A complete member has the right checksum; others whose data is all there are passed
    over. One cut off by the end of the archive comes as far as it can be unpacked, up to
    its last line end.
    """
    data, at = memoryview(content), 0
    while at + _HEADER.size <= len(data):
        mark, _, flags, method, _, _, checksum, packed, _, n_name, n_extra = _HEADER.unpack_from(data, at)
        start = at + _HEADER.size + n_name + n_extra
        if mark != b"PK\x03\x04" or start > len(data):
            return
        name = bytes(data[at + _HEADER.size :][:n_name]).decode("utf-8" if flags & _UTF8 else "cp437", "replace")
        streamed = bool(flags & _SIZES_FOLLOW) and not packed
        if method not in (_STORED, _DEFLATED) or (streamed and method == _STORED):
            if streamed:
                return  # nothing tells where it ends
            at = start + packed
            continue
        unpacker = zlib.decompressobj(-15)
        part = data[start:] if streamed else data[start : start + packed]
        try:
            text = bytes(part) if method == _STORED else unpacker.decompress(part)
        except zlib.error:
            text = None
        if streamed:
            if text is None:
                return
            end = len(data) - len(unpacker.unused_data) if unpacker.eof else None
            follow = _follow_up(data, end) if end is not None else None
            checksum, end = follow or (None, None)
        else:
            end = start + packed if start + packed <= len(data) else None
            if end is not None and flags & _SIZES_FOLLOW:
                end = (_follow_up(data, end) or (0, len(data)))[1]
        if end is None:
            if text is not None:
                yield name, text[: max(text.rfind(b"\n"), text.rfind(b"\r")) + 1], False
            return
        if text is not None and zlib.crc32(text) == checksum:
            yield name, text, True
        at = end


def salvage_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """mapInArrow body: archives (path, content) to their members, numbered in stored order."""
    for batch in batches:
        for path, content in zip(batch.column("path").to_pylist(), batch.column("content").to_pylist()):
            found = [(path, k, name, complete, text) for k, (name, text, complete) in enumerate(members(content or b""))]
            columns = list(zip(*found)) or [[]] * 5
            kinds = [pa.string(), pa.int64(), pa.string(), pa.bool_(), pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)], ["source_zip", "place", "member", "complete", "content"]
            )
