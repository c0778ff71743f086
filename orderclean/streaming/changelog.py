"""Append-only change logs written by micro-batches and read back as current tables.

Layout under a job's work folder::

    log/batch_id=<n>/        changes of micro-batch n (rewritten only by a retry of batch n)
    snapshots/upto=<n>.<id>/ the current table as of batch n, written by ``compact``

The current table is the newest snapshot merged with the log batches after it, so reads stay
proportional to the table plus the changes since the last compaction.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_batch(batch: DataFrame, log_dir: str, batch_id: int) -> None:
    """Write one micro-batch's changes; a retried batch replaces its own earlier attempt."""
    batch.write.mode("overwrite").parquet(os.path.join(log_dir, f"batch_id={batch_id}"))


def read_log(spark: SparkSession, log_dir: str, schema: T.StructType) -> DataFrame:
    """Every change written so far, with its ``batch_id``; empty if nothing was written."""
    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    try:
        return spark.read.schema(full).parquet(log_dir)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], full)
        raise


def _children(spark: SparkSession, path: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory()]


def _has_success(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def latest_snapshot(spark: SparkSession, work_dir: str) -> tuple[int, str] | None:
    """(last batch covered, folder) of the newest complete snapshot, if any."""
    root = os.path.join(work_dir, "snapshots")
    done = [
        (int(n.split("=", 1)[1].split(".", 1)[0]), os.path.join(root, n))
        for n in _children(spark, root)
        if n.startswith("upto=")
    ]
    done = [d for d in done if _has_success(spark, d[1])]
    return max(done) if done else None


def read_current(spark: SparkSession, work_dir: str, schema: T.StructType, keys: list[str]) -> DataFrame:
    """The current table: newest snapshot plus the log batches written after it, newest change per key."""
    log = read_log(spark, os.path.join(work_dir, "log"), schema)
    snapshot = latest_snapshot(spark, work_dir)
    if snapshot is not None:
        upto, folder = snapshot
        snap = spark.read.schema(schema).parquet(folder)
        log = snap.withColumn("batch_id", F.lit(upto).cast("bigint")).unionByName(log.filter(F.col("batch_id") > upto))
    return current(log, keys)


def compact(spark: SparkSession, work_dir: str, schema: T.StructType, keys: list[str]) -> None:
    """Write the current table as a snapshot covering every batch logged so far.

    The snapshot goes to a new folder named after the last batch it covers; readers use it only once
    it is complete, so a compaction interrupted by a failure is simply redone in another folder.
    """
    log = read_log(spark, os.path.join(work_dir, "log"), schema)
    last = log.agg(F.max("batch_id")).first()[0]
    snapshot = latest_snapshot(spark, work_dir)
    if last is None or (snapshot is not None and last <= snapshot[0]):
        return
    target = os.path.join(work_dir, "snapshots", f"upto={last}.{uuid.uuid4().hex}")
    read_current(spark, work_dir, schema, keys).write.mode("errorifexists").parquet(target)


def current(log: DataFrame, keys: list[str]) -> DataFrame:
    """The newest change per key (merge on read)."""
    value_cols = [c for c in log.columns if c not in keys and c != "batch_id"]
    newest = log.groupBy(*keys).agg(F.max_by(F.struct(*value_cols), F.col("batch_id")).alias("__v"))
    return newest.select(*keys, *[F.col(f"__v.{c}").alias(c) for c in value_cols])


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.isFile(hpath)


def stream_table(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int = 1) -> DataFrame:
    """A Parquet table as a stream, a bounded number of files per micro-batch.

    ``path`` is a folder of Parquet files, or a single file (streamed from its folder through a
    file-name filter).
    """
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
    if _is_file(spark, path):
        folder, name = os.path.split(path)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)
