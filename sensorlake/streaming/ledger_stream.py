"""The current ledger state, maintained from the mark log read as a stream.

The state of a key is two minima (see ``operators.ledger``), so it is a
streaming aggregation: Spark keeps the per-key partials in its state store
and checkpoints them. In update mode each micro-batch emits only the keys it
changed; they are appended, per batch id, to a log of partials, and the
current state is the minimum over that log. Marks may arrive in any grouping
and order: minima do not depend on arrival.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake import schemas
from sensorlake.operators.ledger import KEY, state_from_partials, state_partials
from sensorlake.streaming.batches import batch_path
from sensorlake.sources.tables import exists


def start(
    spark: SparkSession,
    marks_folder: str,
    sink: str,
    checkpoint_location: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start the stream from a folder of mark files; returns the StreamingQuery."""
    reader = spark.readStream.schema(schemas.LEDGER_MARKS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    marks = reader.parquet(marks_folder)
    partials = state_partials(marks)

    def write(changed: DataFrame, batch_id: int) -> None:
        changed.write.mode("overwrite").parquet(batch_path(sink, batch_id))

    writer = (
        partials.writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint_location)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current(spark: SparkSession, sink: str) -> DataFrame:
    """Current state per (source_file, event) from the log of emitted partials."""
    if not exists(spark, sink):
        return spark.createDataFrame([], schemas.LEDGER_MARKS).select(*schemas.LEDGER_STATE_COLUMNS)
    log = spark.read.option("basePath", sink).parquet(sink).drop("batch")
    merged = log.groupBy(*KEY).agg(F.min("first").alias("first"), F.min("best").alias("best"))
    return state_from_partials(merged)
