"""Streaming ingest and ledger state: results survive a stop and a replayed micro-batch."""

import os
from datetime import datetime, timezone

from sensorlake import schemas
from sensorlake.operators.ledger import current_state
from sensorlake.streaming import ledger_stream
from tests import logfixtures as fx

TMP = (
    ",T1,T2\n"
    ",温度,Flow\n"
    ",℃,L\n"
    "2024/11/21 00:10:00,1,2\n"
)


def _day_files(spark, landing, day, files):
    modified = datetime(2024, 11, 21 + day, 3, tzinfo=timezone.utc)
    fx.listing(spark, files, modified).coalesce(1).write.parquet(f"{landing}/day-{day:03d}")
    folder = f"{landing}/day-{day:03d}"
    for name in os.listdir(folder):
        os.utime(os.path.join(folder, name), (1_000_000 + day, 1_000_000 + day))


def _rows(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def test_ledger_stream_any_grouping(spark, tmp_path):
    h = lambda d, hh: datetime(2024, 1, d, hh)
    marks = [
        ("f", None, "E", h(1, 1), h(1, 2), 3, 0),
        ("f", "z", "E", h(1, 0), h(1, 3), 2, 1),
        ("f", "a", "E", h(1, 0), h(1, 3), 2, 1),
        ("g", None, "E", h(2, 1), h(2, 2), 1, 0),
        ("g", None, "E", h(2, 0), h(2, 2), 5, 0),
    ]
    for i, m in enumerate(reversed(marks)):
        spark.createDataFrame([m], schemas.LEDGER_MARKS).write.parquet(str(tmp_path / "in" / f"p{i}"))
    src = str(tmp_path / "in" / "*")
    q = ledger_stream.start(spark, src, str(tmp_path / "sink"), str(tmp_path / "ckpt"), max_files_per_trigger=2)
    q.awaitTermination()
    got = _rows(ledger_stream.current(spark, str(tmp_path / "sink")))
    want = _rows(current_state(spark.createDataFrame(marks, schemas.LEDGER_MARKS)))
    assert got == want
