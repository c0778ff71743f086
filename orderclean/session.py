"""Session settings and the shared folders jobs write to.

Jobs never pick a machine-local folder on their own: written tables go under the folder named by
``spark.orderclean.outputDir`` or, when that is unset, under ``spark.checkpoint.dir``.  Both are
cluster settings that point at shared storage.  Only a single-machine session (a ``local`` master)
that names neither gets a scratch folder of its own; on a cluster a missing setting is an error.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.orderclean.outputDir"
CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def configure(spark: SparkSession) -> SparkSession:
    """Apply the SQL settings every job relies on: UTC instants and adaptive execution."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    return spark


def local_session(cores: int = 8, shuffle_partitions: int | None = None) -> SparkSession:
    """A single-machine session for tests and small runs, with the UI off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("orderclean")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return configure(spark)


def is_single_machine(spark: SparkSession) -> bool:
    """True for a ``local`` master, where driver and executors share one machine's disk."""
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder.

    If none is configured and the session runs on one machine, a scratch folder is created for it;
    on a cluster the folder must be configured, because executors need shared storage.
    """
    current = checkpoint_dir(spark)
    if current:
        return current
    if not is_single_machine(spark):
        raise RuntimeError(f"set {CHECKPOINT_DIR_CONF} to a shared folder")
    scratch = tempfile.mkdtemp(prefix="orderclean-ckpt-")
    spark.conf.set(CHECKPOINT_DIR_CONF, scratch)
    spark.sparkContext.setCheckpointDir(scratch)
    return scratch


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The checkpoint folder named by the session, if any."""
    conf_value = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if conf_value:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(conf_value)
        return conf_value
    ctx_value = spark.sparkContext.getCheckpointDir()
    return ctx_value or None


def output_root(spark: SparkSession) -> str:
    """Shared folder for tables the jobs write; falls back to a subfolder of the checkpoint folder."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured
    base = checkpoint_dir(spark) or ensure_checkpoint_dir(spark)
    return os.path.join(base, "orderclean-output")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of one job, so that a run never overwrites another run's output."""
    return os.path.join(output_root(spark), job, uuid.uuid4().hex)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint folder, so that lost executors do not replay the plan."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
