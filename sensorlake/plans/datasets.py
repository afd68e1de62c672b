"""Analysis datasets: each event's readings as one wide table per machine.

The result holds a row for every event, machine and instant, with the sensors
that were read then. The same cells are written as one Parquet table for each event
and machine, with a column for each of its sensors. These tables differ in their
columns, so they are not written through one schema: rows are sorted by table and
time and dealt out in even ranges, and every task writes the parts that fall to it.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.text import text_to_number
from sensorlake.plans.events import partition_filter
from sensorlake.session import materialize
from sensorlake.sources.folders import locate

TABLE = ["event", "plant_code", "machine_code"]

# Rows that a task turns into a wide table at a time.
ROWS_AT_ONCE = 16_384

# Characters that a folder named column=value writes as % and two hex digits.
_RESERVED = re.compile(r"""[\x00-\x1f"#%'*/:=?\\\x7f{\[\]^]""")


def window_readings(readings: DataFrame, ledger_marks: DataFrame, event_windows: DataFrame) -> DataFrame:
    """Readings of the files marked for each event, inside its window; one row per reading and event."""
    marked = ledger_marks.select("source_file", "event").distinct().join(event_windows.select("event", "start_time", "end_time"), "event")
    marked = materialize(marked, "marked-files")
    rows = readings.where(partition_filter(marked)).join(marked, "source_file")
    return rows.where(F.col("timestamp").between(F.col("start_time"), F.col("end_time"))).drop("start_time", "end_time")


def first_values(rows: DataFrame, *keys: str) -> DataFrame:
    """(keys, value): one reading's value text for each key.

    Of several readings the first by id, file, unit and value counts, each ascending with nulls last.
    """
    order = [c for name in ("parameter_id", "source_file", "unit", "value") for c in (F.col(name).isNull().alias(f"no_{name}"), F.col(name))]
    return rows.groupBy(*keys).agg(F.min(F.struct(*order)).alias("first")).select(*keys, "first.value")


def event_cells(rows: DataFrame) -> DataFrame:
    """One row per event, machine and instant; ``cells`` holds its sensors' numbers by name.

    Of several readings of one name at an instant the first counts, even if it is not a number.
    """
    instant = [*TABLE, "timestamp"]
    # Both groupings keep to the partitions of this one shuffle.
    chosen = first_values(rows.repartition(*instant), *instant, "parameter_name")
    cell = F.struct("parameter_name", text_to_number(F.col("value")).alias("value"))
    return chosen.select(*instant, cell.alias("cell")).groupBy(*instant).agg(F.array_sort(F.collect_list("cell")).alias("cells"))


def table_folder(root: str, *values: str) -> str:
    """The folder of one event's and machine's table below ``root``."""
    named = (f"{c}={_RESERVED.sub(lambda m: f'%{ord(m[0]):02X}', v)}" for c, v in zip(TABLE, values))
    return "/".join([root, *named])


def _wide(rows: pa.Table, names: list[str]) -> pa.Table:
    """Rows of one table with a column for each name; the first column is the time."""
    lists = rows["cells"].combine_chunks()
    cells = lists.flatten()
    row = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
    column = pc.index_in(cells.field("parameter_name"), pa.array(names, pa.string())).to_numpy()
    values = cells.field("value")
    numbers, empty = np.zeros((len(names), len(lists))), np.ones((len(names), len(lists)), dtype=bool)
    numbers[column, row] = values.fill_null(0).to_numpy()
    empty[column, row] = values.is_null().to_numpy(False)
    time = "timestamp"
    while time in names:  # a sensor may have that name
        time += "_"
    return pa.table([rows["timestamp"], *(pa.array(n, mask=e) for n, e in zip(numbers, empty))], [time, *names])


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The batches in tables of some size, as each table becomes row groups of its own."""
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows >= ROWS_AT_ONCE:
            yield pa.Table.from_batches(held)
            held, rows = [], 0
    if held:
        yield pa.Table.from_batches(held)


def _write_tables(root: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Write sorted rows to the tables they belong to; gives the rows written to each.

    A part is named after its partition and moved into place when complete, so a task
    that runs again replaces what it wrote before.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        context = TaskContext.get()
        part, store, writer, written = f"part-{context.partitionId():05d}.parquet", locate(root)[0], None, []

        def close() -> None:
            if writer is not None:
                folder = written[-1]["folder"]
                writer.close()
                store.move(f"{folder}/.{context.taskAttemptId()}-{part}", f"{folder}/{part}")

        for table in _gathered(batches):
            keys = list(zip(*(table[c].to_pylist() for c in TABLE)))
            starts = [k for k in range(len(keys)) if k == 0 or keys[k] != keys[k - 1]]
            for start, stop in pairwise([*starts, len(keys)]):
                rows = table.slice(start, stop - start)
                if not written or written[-1]["key"] != keys[start]:
                    close()
                    names = rows["names"][0].as_py()
                    folder = locate(table_folder(root, *keys[start]))[1]
                    store.create_dir(folder, recursive=True)
                    written.append({"key": keys[start], "folder": folder, "rows": 0})
                    wide = _wide(rows, names)
                    writer = pq.ParquetWriter(f"{folder}/.{context.taskAttemptId()}-{part}", wide.schema, filesystem=store, compression="zstd")
                else:
                    wide = _wide(rows, names)
                writer.write_table(wide)
                written[-1]["rows"] += len(rows)
        close()
        counted = [[w["key"][k] for w in written] for k in range(3)] + [[w["rows"] for w in written]]
        yield pa.RecordBatch.from_arrays([*(pa.array(c, pa.string()) for c in counted[:3]), pa.array(counted[3], pa.int64())], [*TABLE, "n"])

    return write


def write_datasets(cells: DataFrame, rows: DataFrame, root: str) -> DataFrame:
    """Write the tables below ``root``/tables and their sensor catalogs to ``root``/catalog.

    Returns the number of rows of each table.
    """
    catalog = rows.select(*TABLE, "parameter_name", "parameter_id", "unit").distinct()
    # Each table's catalog is a file: the number of files makes the work, not their bytes.
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    catalog.repartition(tasks, *TABLE).sortWithinPartitions("parameter_name").write.partitionBy(*TABLE).parquet(f"{root}/catalog")
    names = cells.select(*TABLE, F.explode("cells.parameter_name").alias("name")).groupBy(*TABLE).agg(F.array_sort(F.collect_set("name")).alias("names"))
    order = [*TABLE, "timestamp"]
    dealt = cells.join(names, TABLE).repartitionByRange(*order).sortWithinPartitions(*order)
    parts = dealt.mapInArrow(_write_tables(f"{root}/tables"), "event string, plant_code string, machine_code string, n long")
    return materialize(parts, "tables").groupBy(*TABLE).agg(F.sum("n").alias("n_rows"))


def event_datasets(readings: DataFrame, ledger_marks: DataFrame, event_windows: DataFrame, root: str) -> DataFrame:
    """The cells of every event's dataset, written below ``root`` as wide tables with catalogs."""
    rows = window_readings(readings, ledger_marks, event_windows)
    cells = materialize(event_cells(rows), "event-cells")
    write_datasets(cells, rows, root)
    return cells
