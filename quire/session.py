"""Spark session settings for running the corpus jobs, and the shared scratch folder."""

from __future__ import annotations

import gc
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "quire", shuffle_partitions: int | None = None) -> SparkSession:
    """A session tuned for the corpus jobs.

    Adaptive execution re-plans joins from runtime sizes (a join side is
    broadcast only once its measured size is under the threshold), coalesces
    small shuffle partitions and splits skewed ones.  The web UI stays off.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


_LOCAL_FOLDERS: dict[str, str] = {}


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job state, from `spark.checkpoint.dir`.

    Spark checkpoints DataFrames there by itself when the setting is present.
    When the session names none (a local run), a fresh folder is made once per
    application and registered as the checkpoint folder of its SparkContext.
    """
    context = spark.sparkContext
    configured = context.getConf().get(CHECKPOINT_SETTING, None)
    if configured:
        return configured.rstrip("/")
    app = context.applicationId
    if app not in _LOCAL_FOLDERS:
        if not context.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_SETTING} to a folder that every executor can reach")
        local = tempfile.mkdtemp(prefix="quire-")
        context.setCheckpointDir(os.path.join(local, "checkpoints"))
        _LOCAL_FOLDERS[app] = local
    return _LOCAL_FOLDERS[app]


def saved(rows: DataFrame) -> DataFrame:
    """The same rows, computed once and kept in the checkpoint folder."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stored(rows: DataFrame, path: str) -> DataFrame:
    """The same rows, written to a new folder and read from there."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def fresh_location(spark: SparkSession, kind: str) -> str:
    """A new, unused path under the shared folder for one run's output or state."""
    return f"{shared_folder(spark)}/{kind}-{uuid.uuid4().hex}"


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder of intermediate rows that the caller made under `fresh_location` and no longer reads."""
    if not path.startswith(f"{shared_folder(spark)}/"):
        raise ValueError(f"{path} is not in the shared folder")
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    location.getFileSystem(spark._jsc.hadoopConfiguration()).delete(location, True)


def release_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of rows that nothing refers to any more.

    Spark finds them when the driver's memory is collected, which can take half an
    hour; jobs of many steps would keep all their files until then.
    """
    gc.collect()
    spark._jvm.System.gc()
