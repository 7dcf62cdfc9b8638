"""Daily bars delivered as CSV files whose headers name the columns."""

from __future__ import annotations

from collections import defaultdict
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

NUMBERS = ["Open", "High", "Low", "Close", "Volume"]
COLUMNS = ["Symbol", "Date", *NUMBERS]
LINE = "_line"


def headers(spark: SparkSession, csv_dir: str) -> dict[str, list[str]]:
    """The files of each distinct header: a line that names all columns."""
    lines = spark.read.text(csv_dir).select("value", F.col("_metadata.file_path").alias("file"))
    named = F.size(F.array_intersect(F.split("value", " *, *"), F.array(*map(F.lit, COLUMNS)))) == len(COLUMNS)
    files = defaultdict(list)
    for r in lines.where(named).distinct().collect():
        files[r.value].append(r.file)
    return files


def read_lines(spark: SparkSession, csv_dir: str) -> DataFrame:
    """The bar columns of every line as text, and the ``reason`` why a line
    cannot be a bar, NULL if it can."""
    parts = []
    for header, files in headers(spark, csv_dir).items():
        names = [n.strip() for n in header.split(",")]
        schema = ", ".join(f"`{n}` string" for n in [*names, LINE])
        reader = spark.read.schema(schema).options(header=True, columnNameOfCorruptRecord=LINE, columnPruning=False)
        parts.append(reader.csv(files).select(*COLUMNS, LINE))
    found = reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], ", ".join(f"{c} string" for c in [*COLUMNS, LINE]))
    reason = F.when(F.col(LINE).isNotNull(), "wrong number of fields").when(F.col("Date").try_cast("date").isNull(), "no date in Date")
    for c in NUMBERS:
        reason = reason.when(F.col(c).isNotNull() & F.col(c).try_cast("double").isNull(), f"text in {c}")
    return found.withColumn("reason", reason)


def parsed(lines: DataFrame) -> DataFrame:
    """Valid lines with the columns of the daily bars table."""
    numbers = [F.col(c).cast("double").alias(c.lower()) for c in NUMBERS]
    missing = [F.lit(None).cast("double").alias(c) for c in ("adj_close", "open_interest")]
    return lines.select(F.col("Symbol").alias("symbol"), F.col("Date").cast("date").alias("bar_date"), *numbers, *missing)
