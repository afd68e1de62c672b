"""Column functions on small, hand-made inputs, odd cases included."""

import math
from datetime import datetime

from pyspark.sql import functions as F

from sensorlake.functions.names import parse_logger_name
from sensorlake.functions.text import strip_unicode_space, text_to_number, text_to_timestamp


def _one_col(spark, values, name="v"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def test_logger_names(spark):
    names = [
        "AB#101211124000000_Cond.csv",
        "AB#007211124020000_Vib_X.v2.CSV",
        "AB#1010169000000_Tmp.csv",
        "ab#101211124000000_Cond.csv",
        "AB#211124000000_Cond.csv",
        "AB#101320124000000_Cond.csv",
        "AB#101311124000000_Cond.csv",  # 31 November
        "AB#101211124240000_Cond.csv",  # hour 24
        "AB#101211124000060_Cond.csv",  # second 60
        "summary_Cond.csv",
        "AB#101211124000000_Cond",
    ]
    df = _one_col(spark, names).select("v", parse_logger_name(F.col("v")).alias("m"))
    got = {r["v"]: r["m"] for r in df.collect()}
    a = got["AB#101211124000000_Cond.csv"]
    assert (a.plant_code, a.machine_code, a.start_time, a.sensor_type, a.prefix) == (
        "AB", "101", datetime(2024, 11, 21), "Cond", "AB#101211124000000")
    b = got["AB#007211124020000_Vib_X.v2.CSV"]
    assert (b.machine_code, b.start_time, b.sensor_type) == ("007", datetime(2024, 11, 21, 2), "Vib_X")
    c = got["AB#1010169000000_Tmp.csv"]
    assert (c.machine_code, c.start_time) == ("1", datetime(1969, 1, 1))
    for bad in ["ab#101211124000000_Cond.csv", "AB#211124000000_Cond.csv", "summary_Cond.csv"]:
        assert not got[bad].matched and got[bad].start_time is None
    for impossible in ["AB#101320124000000_Cond.csv", "AB#101311124000000_Cond.csv",
                       "AB#101211124240000_Cond.csv", "AB#101211124000060_Cond.csv"]:
        assert got[impossible].matched and got[impossible].start_time is None
    assert got["AB#101211124000000_Cond"].sensor_type == "Cond"


def test_strip_unicode_space(spark):
    values = ["  a b ", "\tx\t", "　温度　", " y", "   ", "", "ｚ"]
    df = _one_col(spark, values).select("v", strip_unicode_space(F.col("v")).alias("s"))
    got = {r.v: r.s for r in df.collect()}
    assert got["  a b "] == "a b"
    assert got["\tx\t"] == "x"
    assert got["　温度　"] == "温度"
    assert got[" y"] == "y"
    assert got["   "] == ""
    assert got[""] == ""
    assert got["ｚ"] == "ｚ"


def test_value_to_number(spark):
    cases = {
        "42.0": 42.0, " 42.0": 42.0, "-1.5e3": -1500.0, ".5": 0.5, "5.": 5.0, "+7": 7.0,
        "1_000.5": 1000.5, "1__0": None, "_1": None, "inf": math.inf, "-Infinity": -math.inf,
        "+INF": math.inf, "nan": None, "RUN": None, "12d": None, "0x1p3": None, "1,5": None,
        "０.５": None, "": None, "1e": None, "E5": None,
    }
    df = _one_col(spark, list(cases)).select("v", text_to_number(F.col("v")).alias("n"))
    got = {r.v: r.n for r in df.collect()}
    assert got == cases


def test_time_text(spark):
    cases = {
        "2024/11/21 00:00:00": datetime(2024, 11, 21),
        "2024-11-21T01:02": datetime(2024, 11, 21, 1, 2),
        " 2024/1/2 3:04:05 ": datetime(2024, 1, 2, 3, 4, 5),
        "2024/11/21 00:00:01.1234567": datetime(2024, 11, 21, 0, 0, 1, 123456),
        "2024/11/21 00:00:01.5": datetime(2024, 11, 21, 0, 0, 1, 500000),
        "2024/02/29 00:00": datetime(2024, 2, 29),
        "2023/02/29 00:00": None,
        "2024/11/31 00:00": None,
        "2024/11/21 24:00": None,
        "2024/11/21 00:60": None,
        "2024/11/21 00:00:60": None,
        "bad time": None,
        "2024/11/21": None,
        "24/11/21 00:00": None,
        "2024/11/21 00:00:00.": None,
    }
    df = _one_col(spark, list(cases)).select("v", text_to_timestamp(F.col("v")).alias("t"))
    got = {r.v: r.t for r in df.collect()}
    assert got == cases
