"""Session helpers: the shared work folder and a configured session for local runs.

Jobs never choose where a cluster keeps its intermediate data. They read the
folder the cluster names in ``spark.checkpoint.dir``. Where that is unset, they
use one under the session's warehouse folder, unless only one machine would see it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

_WORK_SUBDIR = "_tunedeck_work"


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job-owned tables."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    if warehouse.startswith(("file:", "/")) and not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return f"{warehouse}/{_WORK_SUBDIR}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure reliable ``checkpoint()`` has a folder; returns the work folder."""
    root = work_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{root}/checkpoints")
    return root


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the work folder for one run of a job."""
    return f"{ensure_checkpoint_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str, partition_by: str | None = None) -> DataFrame:
    """``df``, written once to the work folder and read back; in a folder per value of ``partition_by``, its last column.

    Later reads do not compute it again, and Spark knows its true size when it
    chooses how to join it.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, label)
    df.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(df.schema).parquet(path)


def local_session(app: str = "tunedeck", cores: int | str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A session for local runs and tests, with adaptive execution on and no UI."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, once per session.

    Spark's file server hands the zipped sources to every executor, as it does
    for ``--py-files``; the local zip is only what it is handed.
    """
    import os
    import shutil
    import tempfile

    flag = "spark.tunedeck.shipped"
    if spark.conf.get(flag, "false") == spark.sparkContext.applicationId:
        return
    source = os.path.dirname(os.path.abspath(__file__))
    if os.path.isdir(source):
        folder = os.path.realpath(tempfile.mkdtemp(prefix="tunedeck-"))
        skip = shutil.ignore_patterns("__pycache__")
        shutil.copytree(source, os.path.join(folder, "sources", "tunedeck"), ignore=skip)
        spark.sparkContext.addPyFile(
            shutil.make_archive(os.path.join(folder, "tunedeck-sources"), "zip", os.path.join(folder, "sources"))
        )
    spark.conf.set(flag, spark.sparkContext.applicationId)
