"""sensorlake: a Spark-native pipeline for industrial sensor logs.

Logger CSV files (three header rows, one row per instant) are discovered loose
or inside ZIP archives, matched against named time windows ("events"),
reshaped from wide to long, and appended to a partitioned store of readings
with a ledger of which file was loaded for which event. Queries serve those
readings back filtered and pivoted to one column per sensor.

Every step is a DataFrame transformation; see the subpackages:

* ``functions``  column expressions (name parsing, time and number reading, trimming)
* ``sources``    tables, file listings, ZIP archives and charset decoding
* ``operators``  reusable relational building blocks (interval joins, ledger state, pivots)
* ``plans``      the jobs themselves: discovery, planning, log reshaping, ingest, extract, audits
* ``streaming``  Structured Streaming versions of ingest and of the ledger state
"""

__all__ = ["schemas", "session"]
