"""Reading raw tables and writing result tables.

Readers take the folder that holds one ``<name>.parquet`` per table and
always apply the declared schema. Each run of a table build writes a folder of
its own, so a job that is stopped and run again neither loses nor doubles
rows: a folder counts once Spark's commit protocol has marked it as complete.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from barkit.sources import schemas

OUTPUT_DIR_CONF = "spark.barkit.outputDir"


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    return spark.read.schema(schemas.BY_NAME[name]).parquet(table_path(tables_dir, name))


def shared_dir(spark: SparkSession) -> str:
    """Folder for written tables and lineage cuts.

    Uses ``spark.barkit.outputDir`` if set, else ``spark.checkpoint.dir``
    (which a cluster points at shared storage). Only a local-mode session
    with neither set gets a fresh private temporary folder."""
    conf = spark.sparkContext.getConf()
    for key in (OUTPUT_DIR_CONF, "spark.checkpoint.dir"):
        value = spark.conf.get(key, None) or conf.get(key, None)
        if value:
            return value
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {OUTPUT_DIR_CONF} or spark.checkpoint.dir to a shared folder"
        )
    folder = tempfile.mkdtemp(prefix="barkit-")
    spark.sparkContext.setCheckpointDir(folder)
    spark.conf.set(OUTPUT_DIR_CONF, folder)
    return folder


def source_tag(tables_dir: str) -> str:
    """A stable name for the input folder, so each source keeps its own
    keyed table. Only a path without a scheme is relative to where the job
    is started."""
    path = tables_dir.rstrip("/") if "://" in tables_dir else os.path.abspath(tables_dir)
    return hashlib.sha1(path.encode()).hexdigest()[:12]


def output_path(spark: SparkSession, name: str, out_dir: str | None = None) -> str:
    return os.path.join(out_dir or shared_dir(spark), name)


def run_path(spark: SparkSession, name: str, out_dir: str | None = None) -> str:
    """A new folder for one run's result, ``<name>/run-<time>-<id>``. A table
    build returns exactly what it wrote there: nothing of earlier runs shows
    in it, and results still held from earlier runs stay readable.
    :func:`newest_run` finds the current one."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return os.path.join(output_path(spark, name, out_dir), f"run-{stamp}-{uuid.uuid4().hex[:12]}")


def newest_run(spark: SparkSession, name: str, out_dir: str | None = None) -> str | None:
    """The folder of the latest finished run of a table build, or None. Spark
    marks a folder as finished by a ``_SUCCESS`` file."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    done = hadoop.Path(os.path.join(output_path(spark, name, out_dir), "run-*", "_SUCCESS"))
    found = done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(done)
    return max((f.getPath().getParent().toString() for f in found or []), default=None)


def write_table(
    df: DataFrame,
    path: str,
    partition_by: list[str] | tuple[str, ...] | None = None,
    fmt: str = "parquet",
) -> None:
    """Overwrite ``path`` with ``df``; with partitions, only the partitions
    present in ``df`` are replaced (dynamic overwrite), which makes re-runs
    idempotent."""
    if partition_by:
        # Rebalance on the partition columns: few files per partition, and
        # adaptive execution splits a partition that holds a hot key.
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by)
    writer.save(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder (reliable, survives the
    loss of an executor) and continue from the stored copy."""
    spark = df.sparkSession
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(os.path.join(shared_dir(spark), "checkpoints"))
    return df.checkpoint(eager=True)
