"""Session helpers: defaults that suit the jobs and shared folders for outputs.

Jobs never create their own session; they take the caller's.  The helpers here
only read settings from it, and set a value only where the session leaves it
unset (as in tests or a laptop run).
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

# Setting that names the folder where jobs write their stored tables.  When it
# is unset the session's warehouse folder is used, which on a cluster is shared
# storage.
OUTPUT_DIR_CONF = "spark.natalis.outputDir"


def build_session(master: str = "local[*]", app_name: str = "natalis",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs are designed for.

    Adaptive execution stays on: it coalesces small shuffle partitions, turns
    joins against a side that proves small at run time into broadcast joins,
    and splits skewed join partitions.  The UI is off because the jobs run
    unattended.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.ansi.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
    )
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the folder used for reliable checkpoints, setting one only if none is set.

    On a cluster ``spark.checkpoint.dir`` names shared storage and is used as
    is.  A session without one gets a fresh folder under :func:`output_dir`
    (the warehouse unless configured), which is shared storage wherever the
    warehouse is, never a machine-local temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = f"{output_dir(spark)}/_checkpoints/{uuid.uuid4().hex[:12]}"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def output_dir(spark: SparkSession) -> str:
    """Folder for stored tables: ``spark.natalis.outputDir`` or the warehouse."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return os.path.join(warehouse.rstrip("/"), "natalis")


def table_path(spark: SparkSession, name: str) -> str:
    """Location of one stored table under :func:`output_dir`."""
    return f"{output_dir(spark)}/{name}"


def run_path(spark: SparkSession, name: str) -> str:
    """A new location for one run's version of a table: earlier results stay readable."""
    return f"{table_path(spark, name)}/{uuid.uuid4().hex}"


def store(rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` to a new location and return them read back."""
    path = run_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)
