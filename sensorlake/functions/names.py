"""Logger file names: ``<PLANT>#<machine><ddMMyy><HHmmss>_<sensor type>...``.

The plant is one or more capitals, the machine all digits but the last twelve
(kept as text, so leading zeros survive), the last twelve digits the start as
day, month, two-digit year, hour, minute and second, and the sensor type the
text after the underscore up to the first dot.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape of a logger file name, anchored at the start of the base name:
# capitals, '#', at least 13 digits (machine + ddMMyyHHmmss), '_', type.
LOGGER_NAME = r"^([A-Z]+)#([0-9]{13,})_([^.]+)"


def base_name(path: Column | str) -> Column:
    """Last path component after '/'."""
    return F.substring_index(F.col(path) if isinstance(path, str) else path, "/", -1)


def prefix_of(name: Column) -> Column:
    """Base name up to its first '_' (the whole name if it has none)."""
    return F.substring_index(name, "_", 1)


def parse_logger_name(name: Column) -> Column:
    """Struct of the parsed name fields.

    Fields: ``matched`` (the shape fits), ``plant_code``, ``machine_code``,
    ``start_time`` (null for an impossible date or time), ``sensor_type``,
    ``prefix``. Two-digit years 69-99 are 19yy, 00-68 are 20yy.
    """
    # One regex evaluation decides the shape: the digit group is empty only
    # when the name does not match.
    digits = F.regexp_extract(name, LOGGER_NAME, 2)
    matched = digits != ""
    n = F.length(digits)
    stamp = F.substring(digits, -12, 12)

    def field(pos: int) -> Column:
        return F.substring(stamp, pos, 2).cast("int")

    day, month, yy, hour, minute, second = (field(p) for p in (1, 3, 5, 7, 9, 11))
    year = F.when(yy >= 69, yy + 1900).otherwise(yy + 2000)
    start = F.when(
        matched & (hour < 24) & (minute < 60) & (second < 60),
        F.try_make_timestamp_ntz(year, month, day, hour, minute, second),
    )
    return F.struct(
        matched.alias("matched"),
        F.when(matched, F.regexp_extract(name, LOGGER_NAME, 1)).alias("plant_code"),
        F.when(matched, F.substring(digits, F.lit(1), n - 12)).alias("machine_code"),
        start.alias("start_time"),
        F.when(matched, F.regexp_extract(name, LOGGER_NAME, 3)).alias("sensor_type"),
        prefix_of(name).alias("prefix"),
    )
