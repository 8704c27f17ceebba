"""Session helpers: UTC time, shared work folder and a local session for tools and tests."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

WORK_DIR_CONF = "solarfleet.work.dir"


def use_utc(spark: SparkSession) -> None:
    """All hours, dates and calendar parts in this library are UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def _configured_checkpoint_base(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster configured, without Spark's per-context subfolder."""
    return spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None)


def checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint folder of this context, set from the cluster's ``spark.checkpoint.dir``.

    Only a local-mode session without one gets a fresh folder of its own; a cluster
    session without it is a configuration error, since a machine-local folder would not
    survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    base = _configured_checkpoint_base(spark)
    if base is None:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
        base = tempfile.mkdtemp(prefix="solarfleet-ckpt-")
        spark.conf.set(WORK_DIR_CONF, f"{base}/solarfleet-tables")
    sc.setCheckpointDir(base)
    return sc.getCheckpointDir() or base


def work_dir(spark: SparkSession) -> str:
    """Folder for the tables jobs write and the state they resume from.

    ``solarfleet.work.dir`` when set, else a fixed folder inside the configured
    ``spark.checkpoint.dir``, so every session of a cluster finds the same tables.
    """
    explicit = spark.conf.get(WORK_DIR_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    checkpoint_dir(spark)
    explicit = spark.conf.get(WORK_DIR_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    # A folder set in code is known only with the context's own subfolder.
    base = _configured_checkpoint_base(spark) or spark.sparkContext.getCheckpointDir().rsplit("/", 1)[0]
    folder = f"{base.rstrip('/')}/solarfleet-tables"
    spark.conf.set(WORK_DIR_CONF, folder)
    return folder


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh output folder for one run of a job, under the work folder."""
    return f"{work_dir(spark)}/{name}/{uuid.uuid4().hex[:12]}"


def local_session(cores: int | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "solarfleet") -> SparkSession:
    """A local session configured the way the jobs expect (UTC, adaptive execution, no UI)."""
    cores = cores or int(os.environ.get("SOLARFLEET_CORES", "8"))
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", os.environ.get("SOLARFLEET_DRIVER_MEMORY", "8g"))
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    checkpoint_dir(spark)
    return spark
