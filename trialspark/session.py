"""Session helpers: a configured local session and the shared folders a job writes to."""

from __future__ import annotations

import os
import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.trialspark.outputDir"


def local_session(
    cores: int = 8, shuffle_partitions: int = 8, app: str = "trialspark", checkpoint_dir: str | None = None
) -> SparkSession:
    """A local session with adaptive execution on and the web UI off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


@contextmanager
def setting(spark: SparkSession, name: str, value: str):
    """Runs the queries inside under another value of a session setting."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must be present; a machine-local folder would not survive the loss of
    an executor. In local mode, where it is unset, a fresh folder is made under the system temp dir
    and recorded in the session so later calls reuse it.
    """
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    if current_dir:
        return current_dir
    conf = sc.getConf().get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return conf
    if not _is_local(spark):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    path = tempfile.mkdtemp(prefix="trialspark-ckpt-")
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir() or path


def output_root(spark: SparkSession) -> str:
    """Folder for a job's side outputs (quarantine, logs, saved models).

    Taken from ``spark.trialspark.outputDir`` when set; otherwise a new sub-folder of the checkpoint
    root, so a run never writes into a folder it did not make.
    """
    conf = spark.conf.get(OUTPUT_DIR_CONF, None)
    if conf:
        return conf
    path = os.path.join(checkpoint_root(spark), "outputs")
    spark.conf.set(OUTPUT_DIR_CONF, path)
    return path


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of the named step under the output root."""
    return os.path.join(output_root(spark), name, uuid.uuid4().hex)
