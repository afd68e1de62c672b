"""Interval-overlap join.

Pairs rows of ``left`` and ``right`` whose spans satisfy
``right.start <= left.end AND left.start < right.end`` (a left span ending
exactly at the right start matches; one starting at the right end does not).

Spark has no range-join operator. When the right side is small (checked by a
bounded count, never assumed) it is broadcast and the predicate runs as a
broadcast nested-loop join. Beyond that limit both sides are expanded into the
days their (normalised) spans touch and joined on the day, which turns the
range join into an equi-join; each pair is emitted only on the first day both
spans share, so no pair repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS = 100_000


def _bounded_count(df: DataFrame, limit: int) -> int:
    return df.limit(limit + 1).count()


def overlap_join(
    left: DataFrame,
    right: DataFrame,
    left_span: tuple[str, str],
    right_span: tuple[str, str],
    broadcast_rows: int = BROADCAST_ROWS,
    known_rows: int | None = None,
) -> DataFrame:
    """Inner join on span overlap. Span columns must be distinct between the sides.

    ``known_rows`` is an upper bound on the right side's rows when the caller
    has one (for example, the events listed in one request); otherwise the
    right side is counted, up to ``broadcast_rows + 1``.
    """
    ls, le = (F.col(c) for c in left_span)
    rs, re_ = (F.col(c) for c in right_span)
    cond = (rs <= le) & (ls < re_)
    size = known_rows if known_rows is not None else _bounded_count(right, broadcast_rows)
    if size <= broadcast_rows:
        return left.join(F.broadcast(right), cond, "inner")

    def days(df: DataFrame, s, e, name: str) -> DataFrame:
        lo = F.to_date(F.least(s, e))
        hi = F.to_date(F.greatest(s, e))
        return df.withColumn(name + "_lo", lo).withColumn(
            name, F.explode(F.sequence(lo, hi))
        )

    lx = days(left, ls, le, "_ovl_day_l")
    rx = days(right, rs, re_, "_ovl_day_r")
    joined = lx.join(
        rx,
        (F.col("_ovl_day_l") == F.col("_ovl_day_r"))
        & (F.col("_ovl_day_l") == F.greatest(F.col("_ovl_day_l_lo"), F.col("_ovl_day_r_lo")))
        & cond,
        "inner",
    )
    return joined.drop("_ovl_day_l", "_ovl_day_r", "_ovl_day_l_lo", "_ovl_day_r_lo")
