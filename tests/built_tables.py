"""A small tables folder for the model jobs: two contracts of random-walk
daily bars (made up for the tests), two scenarios sharing one training and
test period, and small 'forest' and 'boosted' grids."""

import datetime as dt
import os

import numpy as np

from barkit.sources import schemas


def write_model_tables(spark, folder):
    rng = np.random.default_rng(3)
    bars = []
    start = dt.date(2014, 1, 1)
    days = [start + dt.timedelta(days=i) for i in range(900)]
    days = [d for d in days if d.weekday() < 5]
    for sym in ["AAA.C1", "BBB.C1"]:
        price = 100.0
        for d in days:
            o = price * (1 + rng.normal(0, 0.01))
            c = o * (1 + rng.normal(0, 0.015))
            h = max(o, c) * (1 + abs(rng.normal(0, 0.006)))
            lo = min(o, c) * (1 - abs(rng.normal(0, 0.006)))
            bars.append((sym, d, o, h, lo, c, c, float(rng.integers(100, 1000)), 50.0))
            price = c
    bars.append(("BBB.C1", days[10], None, None, None, None, None, None, None))  # an empty duplicate bar
    spark.createDataFrame(bars, schemas.DAILY_BARS).write.parquet(os.path.join(folder, "daily_bars.parquet"))
    period = (dt.date(2014, 1, 1), dt.date(2015, 6, 30), dt.date(2015, 7, 1), dt.date(2016, 6, 30))
    scen = [
        (1, 3, 0.01, 0.01, *period, 1, 0.0, 10000.0),
        (2, 5, 0.02, 0.01, *period, 1, 0.0, 10000.0),
    ]
    spark.createDataFrame(scen, schemas.SCENARIOS).write.parquet(os.path.join(folder, "scenarios.parquet"))
    space = [
        ("forest.bootstrap", "forest", "bootstrap", "choice", [1.0], None, None, None),
        ("forest.impurity", "forest", "impurity", "choice", [0.0, 1.0], None, None, None),
        ("forest.max_depth", "forest", "max_depth", "grid", [2.0, 3.0], None, None, None),
        ("forest.min_leaf", "forest", "min_leaf", "grid", [1.0], None, None, None),
        ("forest.n_trees", "forest", "n_trees", "grid", [4.0], None, None, None),
        ("boosted.n_trees", "boosted", "n_trees", "grid", [5.0, 20.0], None, None, None),
        ("boosted.max_depth", "boosted", "max_depth", "grid", [2.0, 4.0], None, None, None),
        ("boosted.learning_rate", "boosted", "learning_rate", "grid", [0.1], None, None, None),
        ("boosted.min_gain", "boosted", "min_gain", "grid", [0.0], None, None, None),
        ("boosted.row_fraction", "boosted", "row_fraction", "grid", [0.7], None, None, None),
        ("boosted.column_fraction", "boosted", "column_fraction", "grid", [0.7], None, None, None),
    ]
    spark.createDataFrame(space, schemas.SEARCH_SPACE).write.parquet(os.path.join(folder, "search_space.parquet"))
    return days, period
