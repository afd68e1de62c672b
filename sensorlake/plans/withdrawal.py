"""Withdrawing an event, as after a wrongly entered window."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake import schemas
from sensorlake.plans.events import partition_filter
from sensorlake.plans.store import Ledger, Store
from sensorlake.session import materialize


@dataclass
class Withdrawal:
    removed: DataFrame  # the readings taken out
    store: Store
    ledger: Ledger


def files_only_for(ledger_marks: DataFrame, event: str) -> DataFrame:
    """Source files marked for ``event`` and for no other."""
    own = F.col("event") == F.lit(event)
    return ledger_marks.groupBy("source_file").agg(F.every(own).alias("_only")).where("_only").select("source_file")


def withdraw_event(store: Store, ledger: Ledger, event: str, path: str) -> Withdrawal:
    """Write the store and ledger to the new folder ``path`` without what only ``event`` needed.

    All marks of the event go, and all readings of files marked for no other event. The
    old store and ledger stay as they are until readers change over, so after a stop part
    way a repeat into another new folder does the whole removal.
    """
    marks = ledger.read()
    files = materialize(files_only_for(marks, event), "withdrawn-files")
    rows = store.read()
    removed = rows.where(partition_filter(files)).join(files, "source_file", "left_semi").select(*schemas.READING_COLUMNS)
    new_store, new_ledger = Store(store.spark, (), f"{path}/readings"), Ledger(store.spark, (), f"{path}/ledger_marks")
    new_store.fill(rows.join(files, "source_file", "left_anti"))
    new_ledger.append(marks.where(~F.col("event").eqNullSafe(F.lit(event))))
    return Withdrawal(removed, new_store, new_ledger)
