"""Column expressions shared by the jobs; all are built-in Spark SQL functions."""

from sensorlake.functions.names import base_name, parse_logger_name, prefix_of
from sensorlake.functions.text import (
    NA_TOKENS,
    strip_unicode_space,
    text_to_number,
    text_to_timestamp,
    utc_wall_clock,
)

__all__ = [
    "NA_TOKENS",
    "base_name",
    "parse_logger_name",
    "prefix_of",
    "strip_unicode_space",
    "text_to_number",
    "text_to_timestamp",
    "utc_wall_clock",
]
