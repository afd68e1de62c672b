"""Reading logger and stored texts: white space, numbers, times, NA tokens."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell texts that mean "no value" in a logger file (the pandas CSV defaults),
# in their usual listing order.
NA_TOKENS = [
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
]

# Leading or trailing characters with the Unicode White_Space property.
_OUTER_SPACE = r"(?U)\A\s+|\s+\z"

# A decimal number: sign, digits with optional fraction (or a bare fraction),
# optional exponent. ASCII digits only.
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Most value texts look like this; they need no further reading.
_PLAIN_DECIMAL = r"\A-?[0-9]+(?:\.[0-9]+)?\z"
_INFINITY = r"(?i)^[+-]?inf(inity)?$"
# One underscore between two digits is a digit group separator.
_DIGIT_SEPARATOR = r"(?<=[0-9])_(?=[0-9])"

# Wall-clock time: Y/M/D or Y-M-D, a space or 'T', H:M[:S[.fraction]].
_TIME_TEXT = (
    r"^([0-9]{4})[/-]([0-9]{1,2})[/-]([0-9]{1,2})[ T]"
    r"([0-9]{1,2}):([0-9]{1,2})(?::([0-9]{1,2})(?:\.([0-9]{1,9}))?)?$"
)


def strip_unicode_space(text: Column) -> Column:
    """Remove surrounding Unicode white space (tabs, U+3000, no-break space...)."""
    return F.regexp_replace(text, _OUTER_SPACE, "")


def text_to_number(text: Column) -> Column:
    """Read a value text as DOUBLE where it is a plain decimal or infinity, else null."""
    s = strip_unicode_space(text)
    digits = F.regexp_replace(s, _DIGIT_SEPARATOR, "")
    return (
        F.when(text.rlike(_PLAIN_DECIMAL), text.try_cast("double"))
        .when(digits.rlike(_DECIMAL), digits.try_cast("double"))
        .when(
            s.rlike(_INFINITY),
            F.when(s.startswith("-"), F.lit(float("-inf"))).otherwise(F.lit(float("inf"))),
        )
        .otherwise(F.lit(None).cast("double"))
    )


def text_to_timestamp(text: Column) -> Column:
    """Read a logger time cell as TIMESTAMP_NTZ, null where it cannot be read.

    Fractions beyond microseconds are truncated; impossible dates and times
    (31 November, hour 24, second 60) give null.
    """
    s = strip_unicode_space(text)

    def part(i: int) -> Column:
        return F.regexp_extract(s, _TIME_TEXT, i)

    ok = s.rlike(_TIME_TEXT)
    second = F.when(part(6) == "", F.lit(0)).otherwise(part(6).cast("int"))
    micros = F.when(part(7) == "", F.lit(0)).otherwise(
        F.rpad(F.substring(part(7), 1, 6), 6, "0").cast("int")
    )
    hour = part(4).cast("int")
    minute = part(5).cast("int")
    whole = F.try_make_timestamp_ntz(
        part(1).cast("int"), part(2).cast("int"), part(3).cast("int"), hour, minute, second
    )
    return F.when(
        ok & (hour < 24) & (minute < 60) & (second < 60),
        F.timestamp_add("MICROSECOND", micros, whole),
    )


def utc_wall_clock(instant: Column) -> Column:
    """An instant (TIMESTAMP) as UTC wall-clock TIMESTAMP_NTZ, whatever the session zone."""
    return F.timestamp_add(
        "MICROSECOND", F.unix_micros(instant), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    )


def local_wall_clock(instant: Column, time_zone: Column) -> Column:
    """An instant as wall-clock TIMESTAMP_NTZ in the given IANA zone."""
    return F.convert_timezone(F.lit("UTC"), time_zone, utc_wall_clock(instant))


def ntz_literal(value) -> Column:
    """A Python datetime (or ISO text) as a TIMESTAMP_NTZ literal, independent of the session zone."""
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    text = value if isinstance(value, str) else value.isoformat(sep=" ")
    return F.lit(text).cast("timestamp_ntz")
