"""Running totals over a whole table without sorting it in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barkit.llm.storage import stored


def before_each_part(totals: DataFrame) -> DataFrame:
    """(part, before): the sum of ``total`` over all earlier parts. There is
    one row per partition of a table, so one small sorted window does."""
    w = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return totals.select("part", F.coalesce(F.sum("total").over(w), F.lit(0)).alias("before"))


def running_starts(df: DataFrame, by: list[str], value: str) -> DataFrame:
    """Add ``start``: the sum of ``value`` over all rows before, in the order
    of the columns ``by`` (together unique). Rows are split into ranges, each
    range is summed on its own and then moved by the total of those before."""
    ranged = stored(df.repartitionByRange(*by).withColumn("part", F.spark_partition_id()), "ranges")
    before = before_each_part(ranged.groupBy("part").agg(F.sum(value).alias("total")))
    inside = Window.partitionBy("part").orderBy(*by).rowsBetween(Window.unboundedPreceding, -1)
    return (
        ranged.withColumn("inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
        .join(before, "part")
        .withColumn("start", F.col("inside") + F.col("before"))
        .drop("part", "inside", "before")
    )
