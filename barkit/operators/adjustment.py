"""Back-adjusted prices of contracts that roll.

The raw series jumps when one delivery month replaces another; the vendor's
adjusted close doesn't. Their ratio puts the other prices on the same scale
and changes only where the contract rolled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROLL = 0.001


def back_adjusted(bars: DataFrame, roll: float = ROLL) -> DataFrame:
    """Add ``factor``, the adjusted open, high and low, and ``roll``.

    ``factor`` is the adjusted over the raw close, NULL (as all adjusted
    prices then are) where either is missing or not positive. A bar is a roll
    when its factor differs by more than the share ``roll`` from the contract's
    latest earlier one. A roll on a bar without a factor shows on the next bar
    that has one."""
    earlier = Window.partitionBy("symbol").orderBy("bar_date").rowsBetween(Window.unboundedPreceding, -1)
    known = (F.col("close") > 0) & (F.col("adj_close") > 0) & ~F.isnan("close") & ~F.isnan("adj_close")
    found = bars.withColumn("factor", F.when(known, F.col("adj_close") / F.col("close")))
    before = F.last("factor", ignorenulls=True).over(earlier)
    return found.withColumns(
        {f"adj_{price}": F.col(price) * F.col("factor") for price in ("open", "high", "low")}
        | {
            "adj_close": F.when(F.col("factor").isNotNull(), F.col("adj_close")),
            "roll": F.coalesce(F.abs(F.col("factor") / before - 1) > roll, F.lit(False)),
        }
    )
