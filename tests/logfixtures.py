"""Hand-written logger files and listings for the ingest tests.

The sensor names, values and paths are made up for the tests.
"""

from __future__ import annotations

import io
import zipfile
from datetime import datetime, timezone

from sensorlake import schemas

COND = (
    ",P1,P2,P3,P4,P1,\n"
    ",温度, Pressure ,-,Mode,温度,\n"
    ",℃,kPa,-,-,℃,\n"
    "2024/11/21 00:00:00,20.5,101.3,0,RUN,99,\n"
    "2024/11/21 00:00:01,NA,101.4,0,RUN,99,\n"
    "2024/11/21 00:00:01,NA,101.4,0,RUN,99,\n"
    "bad time,21.0,,,,,\n"
)

VIB = (
    ",P1,V1,\n"
    ",温度,Vibration,\n"
    ",℃,mm/s,\n"
    "2024/11/21 00:00:00,77.7,0.12,\n"
    "2024/11/21 00:00:02,77.8,0.15,\n"
)

ROOT = "/data/AB"
COND_PATH = f"{ROOT}/2024-11/AB#101211124000000_Cond.csv"
VIB_PATH = f"{ROOT}/2024-11/AB#101211124000000_Vib.csv"


def zip_bytes(members: dict[str, bytes]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, data in members.items():
            z.writestr(name, data)
    return buf.getvalue()


def listing(spark, files: dict[str, bytes], modified: datetime | None = None):
    modified = modified or datetime(2024, 11, 21, 12, 0, tzinfo=timezone.utc)
    rows = [(path, modified, len(data), bytearray(data)) for path, data in files.items()]
    return spark.createDataFrame(rows, schemas.LOG_FILES)


def plants(spark):
    return spark.createDataFrame(
        [("AB", "test plant", "Asia/Tokyo"), ("TX", "other plant", "America/Chicago")], schemas.PLANTS
    )


def event_windows(spark):
    return spark.createDataFrame(
        [
            ("startup", None, datetime(2024, 11, 21, 0, 0), datetime(2024, 11, 21, 0, 30)),
            ("later", "", datetime(2024, 11, 22, 0, 0), datetime(2024, 11, 23, 0, 0)),
        ],
        schemas.EVENT_WINDOWS,
    )


def ingest_runs(spark, run_seq=1, folder=ROOT, patterns=("Cond", "Vib", "Tmp"), encoding="utf-8",
                events=("startup",)):
    return spark.createDataFrame(
        [(run_seq, datetime(2024, 11, 21, 12, tzinfo=timezone.utc), folder, list(patterns), encoding, list(events))],
        schemas.INGEST_RUNS,
    )
