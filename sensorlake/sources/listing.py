"""File listings: the folder tree as rows of (path, modified, length, content).

A listing can come from a table (as stored by a crawler) or straight from a
folder (``sources.folders``). Selecting only ``path``, ``modified`` and
``length`` never reads file contents; they are read only for the archives to
list and the files to load.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sensorlake.functions.names import base_name


def under_folder(path: Column, folder: str) -> Column:
    """The path lies at any depth below ``folder``."""
    return path.startswith(folder + "/")


def has_suffix(path: Column, suffix: str) -> Column:
    """Case-insensitive extension test on the base name."""
    return F.lower(base_name(path)).endswith(suffix)


def matches_any(text: Column, patterns: list[str]) -> Column:
    """At least one case-sensitive substring matches; an empty list matches nothing."""
    cond = F.lit(False)
    for p in patterns:
        cond = cond | text.contains(F.lit(p))
    return cond


def ancestor_folders(path: Column) -> Column:
    """Every folder F such that the path starts with F + '/' (the root as '')."""
    parts = F.split(path, "/")
    return F.when(
        F.size(parts) > 1,
        F.transform(
            F.sequence(F.lit(1), F.size(parts) - 1),
            lambda k: F.array_join(F.slice(parts, F.lit(1), k), "/"),
        ),
    ).otherwise(F.array().cast("array<string>"))
