"""Current ledger state from the append-only mark log.

Each mark is ``(source_file, source_zip, event, start_time, end_time, run_seq,
event_ord)``. A key ``(source_file, event)`` applies its marks in order of
``run_seq``, ``event_ord`` and ``source_zip`` (null first): the first mark
sets the period and the archive, a later mark replaces the period only if its
end is strictly later. The outcome is order-free to compute: the archive of the
first mark, and the period of the greatest end, earliest mark on ties. Both are
minima of structs, so the state is one grouped aggregation with map-side
partial aggregation (no window, no sort of a hot key's marks).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY = ["source_file", "event"]


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def mark_order() -> Column:
    """Sort key of a mark within its key: run_seq, event_ord, source_zip null first."""
    return F.struct(
        F.col("run_seq").alias("run_seq"),
        F.col("event_ord").alias("event_ord"),
        F.col("source_zip").isNotNull().alias("has_zip"),
        F.coalesce(F.col("source_zip"), F.lit("")).alias("zip"),
    )


def state_partials(marks: DataFrame) -> DataFrame:
    """Per key, the two minima that decide the state (mergeable across batches)."""
    order = mark_order()
    return marks.groupBy(*KEY).agg(
        F.min(F.struct(order.alias("o"), F.col("source_zip").alias("source_zip"))).alias("first"),
        F.min(
            F.struct(
                (-F.timestamp_diff("MICROSECOND", _epoch(), F.col("end_time"))).alias("neg_end"),
                order.alias("o"),
                F.col("start_time").alias("start_time"),
                F.col("end_time").alias("end_time"),
            )
        ).alias("best"),
    )


def state_from_partials(partials: DataFrame) -> DataFrame:
    return partials.select(
        "source_file",
        F.col("first.source_zip").alias("source_zip"),
        "event",
        F.col("best.start_time").alias("start_time"),
        F.col("best.end_time").alias("end_time"),
    )


def current_state(marks: DataFrame) -> DataFrame:
    """One row per (source_file, event): source_zip, start_time, end_time."""
    return state_from_partials(state_partials(marks))


def compact(marks: DataFrame) -> DataFrame:
    """The few marks per key that decide its state, now and after any later marks.

    These are the key's first mark and the one that set its period, and its latest,
    so the log's last run stays known. They form a mark log of their own: joined
    with later marks, whatever their order, it gives the state of the whole log.
    """
    fields = ["start_time", "end_time", "source_zip", "run_seq", "event_ord"]
    ordered = F.struct(mark_order().alias("o"), F.struct(*fields).alias("mark"))
    longest = (-F.timestamp_diff("MICROSECOND", _epoch(), F.col("end_time"))).alias("neg_end")
    kept = marks.groupBy(*KEY).agg(
        F.min(ordered).alias("first"),
        F.min(F.struct(longest, *[ordered[c].alias(c) for c in ("o", "mark")])).alias("best"),
        F.max(ordered).alias("last"),
    )
    several = F.array_distinct(F.array("first.mark", "best.mark", "last.mark"))
    return kept.select(*KEY, F.explode(several).alias("mark")).select(*KEY, "mark.*").select(*marks.columns)
