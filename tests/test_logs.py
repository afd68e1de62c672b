"""Reading logger files: headers, cells, unpivot, first file wins, rejections."""

from datetime import datetime


from sensorlake import schemas
from sensorlake.plans import ingest, logs, planning
from tests import logfixtures as fx


def _request(**kw):
    base = dict(run_seq=1, folder=fx.ROOT, name_patterns=["Cond", "Vib", "Tmp"], encoding="utf-8",
                events=["startup"])
    base.update(kw)
    return planning.IngestRequest(**base)


def _batch(spark, files, r=None, ledger_marks=None):
    r = r or _request()
    listing = fx.listing(spark, files)
    marks = ledger_marks if ledger_marks is not None else spark.createDataFrame([], schemas.LEDGER_MARKS)
    return ingest.build_batch(spark, listing, fx.plants(spark), fx.event_windows(spark), marks, r)


def test_cond_and_vib_files(spark):
    files = {fx.COND_PATH: fx.COND.encode(), fx.VIB_PATH: fx.VIB.encode()}
    b = _batch(spark, files)
    kept = {(r.source_file.rsplit("_", 1)[1], r.pos, r.parameter_id, r.parameter_name, r.unit)
            for r in b.kept.collect()}
    assert kept == {
        ("Cond.csv", 1, "P1", "温度", "℃"),
        ("Cond.csv", 2, "P2", "Pressure", "kPa"),
        ("Cond.csv", 4, "P4", "Mode", "-"),
        ("Vib.csv", 1, "P1", "温度", "℃"),
        ("Vib.csv", 2, "V1", "Vibration", "mm/s"),
    }
    long_rows = b.long_rows.collect()
    assert sum(r.source_file == fx.COND_PATH for r in long_rows) == 12
    assert sum(r.source_file == fx.VIB_PATH for r in long_rows) == 4
    rows = b.rows.collect()
    assert len(rows) == 14
    assert not any(r.source_file == fx.VIB_PATH and r.parameter_id == "P1" for r in rows)
    bad_time = [r for r in rows if r.timestamp is None]
    assert len(bad_time) == 3 and {r.value for r in bad_time} == {"21.0", None}
    cells = {r.line_no: r.cells for r in b.cells.collect() if r.source_file == fx.COND_PATH}
    assert cells[5] == ["2024/11/21 00:00:01", None, "101.4", "0", "RUN", "99"]
    assert cells[7] == ["bad time", "21.0", None, None, None, None]
    assert b.rejected.count() == 0


def test_columns_are_chosen_before_records_are_unpivoted(spark):
    b = _batch(spark, {fx.COND_PATH: fx.COND.encode(), fx.VIB_PATH: fx.VIB.encode()})
    plan = b.rows._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate inline") < plan.index("Join")  # the last step comes first


def test_zipped_copy_gives_same_values(spark):
    files = {fx.COND_PATH: fx.COND.encode()}
    zipped = {f"{fx.ROOT}/archive/AB101.zip": fx.zip_bytes({"20241121/AB#101211124000000_Vib.csv": fx.VIB.encode()})}
    b = _batch(spark, {**files, **zipped})
    rows = b.rows.collect()
    member = [r for r in rows if r.source_file == "20241121/AB#101211124000000_Vib.csv"]
    assert len(member) == 2 and {r.parameter_id for r in member} == {"V1"}
    assert len(rows) == 14


def test_rejections(spark):
    # Deliberately broken inputs, made up for the test: wrong encoding, a row
    # longer than its header, too few header rows, an empty file, a truncated ZIP.
    sjis_only = "x,テスト\n".encode("shift_jis")
    too_long = ",A\n,a\n,u\n2024/11/21 00:00:00,1,2\n"
    two_headers = ",A\n,a\n"
    header_only = ",A\n,a\n,u\n"
    files = {
        f"{fx.ROOT}/AB#101211124000000_Cond.csv": sjis_only,
        f"{fx.ROOT}/AB#101211124000000_Vib.csv": too_long.encode(),
        f"{fx.ROOT}/AB#101211124000000_Tmp.csv": two_headers.encode(),
        f"{fx.ROOT}/AB#102211124000000_Tmp.csv": header_only.encode(),
        f"{fx.ROOT}/AB#103211124000000_Cond.csv": b"",
        f"{fx.ROOT}/archive/broken.zip": b"PK\x03\x04 truncated",
    }
    b = _batch(spark, files)
    got = {(r.source_file.rsplit("/", 1)[1], r.reason) for r in b.rejected.collect()}
    assert got == {
        ("AB#101211124000000_Cond.csv", "decode"),
        ("AB#101211124000000_Vib.csv", "row_too_long"),
        ("AB#101211124000000_Tmp.csv", "header"),
        ("AB#103211124000000_Cond.csv", "header"),
    }
    assert b.rows.count() == 0
    assert b.marks.count() == 0


def test_quotes_crlf_and_padding(spark):
    text = (
        ',"P,1",P2\r\n'
        ',"na""me",　Flow.in　\r\n'
        ',u1,"multi\r\nline"\r\n'
        "2024-11-21 00:00:00.5,1,2,,,\r\n"
        ",,,\r\n"
        "\r\n"
        "2024-11-21 00:00:01,3\r\n"
    )
    path = f"{fx.ROOT}/AB#101211124000000_Cond.csv"
    b = _batch(spark, {path: text.encode()})
    header = sorted((r.pos, r.parameter_id, r.parameter_name, r.unit) for r in logs.header_table(b.tables).collect())
    assert header == [(0, "", "", ""), (1, "P,1", 'na"me', "u1"), (2, "P2", "　Flow.in　", "multi\nline")]
    cells = {r.line_no: r.cells for r in b.cells.collect()}
    assert cells == {5: ["2024-11-21 00:00:00.5", "1", "2"], 8: ["2024-11-21 00:00:01", "3", None]}
    rows = sorted((r.timestamp, r.parameter_name, r.value) for r in b.long_rows.collect())
    assert rows == [
        (datetime(2024, 11, 21, 0, 0, 0, 500000), "Flow.in", "2"),
        (datetime(2024, 11, 21, 0, 0, 0, 500000), 'na"me', "1"),
        (datetime(2024, 11, 21, 0, 0, 1), "Flow.in", None),
        (datetime(2024, 11, 21, 0, 0, 1), 'na"me', "3"),
    ]


def test_shift_jis_member(spark):
    text = ",T1\n,温度\n,℃\n2024/11/21 00:00:00,1.5\n"
    z = fx.zip_bytes({"d/AB#101211124000000_Tmp.csv": text.encode("shift_jis")})
    b = _batch(spark, {f"{fx.ROOT}/a.zip": z}, r=_request(encoding="shift_jis"))
    rows = b.rows.collect()
    assert [(r.parameter_name, r.unit, r.value) for r in rows] == [("温度", "℃", "1.5")]
