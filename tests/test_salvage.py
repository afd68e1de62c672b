"""Members recovered from archives that were cut off, made up for the tests."""

import io
import random
import zipfile

import pytest

from sensorlake import schemas
from sensorlake.plans.salvage import archive_salvage
from sensorlake.sources.salvage import members
from tests import logfixtures as fx

RNG = random.Random(11)
TEXTS = {f"d/é{k}.csv": "".join(f"{RNG.random()},{k}\r\n" for _ in range(40)).encode() + b"no end" for k in range(3)}


class Stream(io.RawIOBase):
    """A file that cannot seek, so that sizes follow the members."""

    def __init__(self):
        self.data = bytearray()

    def writable(self):
        return True

    def write(self, data):
        self.data += data
        return len(data)


def packed(method, streamed):
    target = Stream() if streamed else io.BytesIO()
    with zipfile.ZipFile(target, "w", method) as archive:
        for name, text in TEXTS.items():
            archive.writestr(name, text)
    return bytes(target.data) if streamed else target.getvalue()


@pytest.mark.parametrize(("method", "streamed"), [(zipfile.ZIP_DEFLATED, False), (zipfile.ZIP_STORED, False), (zipfile.ZIP_DEFLATED, True)])
def test_members_of_an_archive_cut_at_any_byte(method, streamed):
    whole = packed(method, streamed)
    assert list(members(whole)) == [(n, t, True) for n, t in TEXTS.items()]
    reached = 0
    for cut in range(0, len(whole), 37):
        found = list(members(whole[:cut]))
        complete = [m for m in found if m[2]]
        assert complete == [(n, t, True) for n, t in TEXTS.items()][: len(complete)] and len(found) <= len(complete) + 1
        for name, text, _ in found[len(complete) :]:
            assert TEXTS[name].startswith(text) and (not text or text.endswith((b"\n", b"\r")))
        assert sum(len(m[1]) for m in found) >= reached - 10  # a longer archive never gives less but for a line's end
        reached = sum(len(m[1]) for m in found)


def test_damaged_members_are_passed_over():
    whole = packed(zipfile.ZIP_STORED, False)
    first = TEXTS["d/é0.csv"]
    damaged = whole.replace(first[:20], b"?" * 20, 1)[:-30]
    assert [m[0] for m in members(damaged)] == ["d/é1.csv", "d/é2.csv"]
    assert list(members(b"not an archive")) == list(members(b"")) == []


def test_readings_of_truncated_archives(spark):
    names = [f"d/AB#{m}211124000000_Vib.csv" for m in ("101", "102", "103")]
    long = fx.VIB + "2024/11/21 00:00:03,1,2\n" * 5
    whole = fx.zip_bytes({names[0]: fx.VIB.encode("shift_jis"), "d/readme.txt": b"x", names[1]: b"one line\n", names[2]: long.encode("shift_jis")})
    start = whole.index(b"d/AB#103")
    cut = whole[: start + len(names[2]) + len(fx.VIB.encode("shift_jis")) + 5]  # stored as they are: in the middle of a line
    files = {f"{fx.ROOT}/a.zip": cut, f"{fx.ROOT}/whole.zip": whole, f"{fx.ROOT}/b.zip": b"PK", "/other/c.zip": cut}
    runs = spark.createDataFrame([(1, None, fx.ROOT, [], "shift_jis", [])], schemas.INGEST_RUNS)
    rows = archive_salvage(fx.listing(spark, files), runs)
    got = sorted((r.source_file, r.source_zip, r.complete, r.parameter_name, r.value) for r in rows.collect())
    values = [("Vibration", "0.12"), ("Vibration", "0.15"), ("温度", "77.7"), ("温度", "77.8")]
    assert got == [(n, f"{fx.ROOT}/a.zip", n == names[0], *v) for n in (names[0], names[2]) for v in values]
