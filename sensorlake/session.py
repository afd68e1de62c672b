"""Session settings the jobs rely on, and the shared work folder.

``configure`` sets the few SQL options whose defaults would change results
(session time zone) or waste resources at scale (adaptive execution, skew
handling).  ``work_dir`` returns the cluster-shared folder named by
``spark.checkpoint.dir``; jobs that must cut lineage or stage writes put their
files under a fresh sub-folder of it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

SQL_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Per-file steps join on (source_file, archive) while lines are hash
    # partitioned on source_file alone; let joins reuse that partitioning
    # instead of shuffling the lines again. A file is bounded, so no skew.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    # Extracts take the first rows of each request: trim up to this many before a shuffle.
    "spark.sql.optimizer.windowGroupLimitThreshold": "100000",
    # Archives and log files travel as whole binary cells into Arrow batches;
    # keep batches small so one batch never holds many large files.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "16",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the SQL settings the jobs expect to a running session."""
    for key, value in SQL_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, or raise if none is set."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
            root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
            )
        # A single-machine session (tests, notebooks): a private scratch folder will do.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="sensorlake-checkpoints-"))
        root = spark.sparkContext.getCheckpointDir()
    return root


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint root for one job's files."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/sensorlake/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df, purpose: str = "stage"):
    """Write a frame once to the shared folder and read it back, cutting its lineage.

    Used where a frame is read several times (a pivot's names, rows and
    catalog; a request's pending files; decoded lines feeding several steps)
    or must be fixed before the tables it derives from are written. Unlike an
    RDD checkpoint, which computes its input twice unless cached, this costs
    one computation and one columnar write, and the result survives the loss
    of any executor.
    """
    spark = df.sparkSession
    path = work_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.parquet(path)
