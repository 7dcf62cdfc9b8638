"""Intermediate tables of the text jobs, written to the shared folder."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from barkit.sources.tables import shared_dir


def new_folder(spark: SparkSession, name: str) -> str:
    """The path of a folder that no other run uses, on shared storage."""
    return f"{shared_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


# the folders written while a table is being made, innermost table last
_written: list[list[str]] = []
# Settings of a write: its shuffle files are removed at its end, as nothing reads
# them again, and texts go to Python a few megabytes at a time, as both sides hold
# a batch more than once.
WRITING = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20),
}


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet and return the written table: what follows
    reads the files, also after an executor is lost."""
    spark, path = df.sparkSession, new_folder(df.sparkSession, name)
    before = {name: spark.conf.get(name, None) for name in WRITING}
    for setting, value in WRITING.items():
        spark.conf.set(setting, value)
    try:
        df.write.parquet(path)
    finally:
        for setting, value in before.items():
            spark.conf.unset(setting) if value is None else spark.conf.set(setting, value)
    if _written:
        _written[-1].append(path)
    return spark.read.schema(df.schema).parquet(path)


def stored_alone(spark: SparkSession, make: Callable[[], DataFrame], name: str) -> DataFrame:
    """Store the table that ``make`` returns, and remove the tables that were
    stored on the way to it."""
    _written.append([])
    try:
        table = stored(make(), name)
    finally:
        *steps, last = _written.pop() or [""]
    if _written:
        _written[-1].append(last)
    for step in steps:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(step)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
    return table


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
