"""Session helpers: a configured local session for tests and scripts, and the
shared folder jobs use for their own intermediate output.

Jobs never invent a machine-local scratch folder on a cluster. Intermediate
tables, checkpoints and run logs go below the folder the cluster names in
``spark.checkpoint.dir``; only a local session without that setting gets a
fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "starfold", cores: int = 8,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A local session tuned for the bundled pipelines (tests, scripts, bench)."""
    parts = shuffle_partitions or cores
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(parts))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        # A landing folder has one directory per load date; list a few hundred
        # of them on the driver rather than with a listing job.
        .config("spark.sql.sources.parallelPartitionDiscovery.threshold", "1024")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    shared_folder(spark)
    return spark


def shared_folder(spark: SparkSession) -> str:
    """The folder, shared by all executors, that holds checkpoints and job state.

    Read from ``spark.checkpoint.dir``. Only a local-mode session without the
    setting gets one of its own, a fresh temporary folder.
    """
    folder = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a folder every executor can reach")
        folder = tempfile.mkdtemp(prefix="starfold-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def lasting_folder(spark: SparkSession) -> str:
    """The shared folder for what later sessions read too, such as saved models.

    Spark adds a folder per session below ``spark.checkpoint.dir``; this is the
    one above. Without the setting, it lasts as long as the session.
    """
    return (spark.conf.get("spark.checkpoint.dir", None) or shared_folder(spark)).rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused location below the shared folder for one job's output."""
    return f"{shared_folder(spark)}/starfold/{name}-{uuid.uuid4().hex[:12]}"
