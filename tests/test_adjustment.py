"""Back-adjusted bars and the dates of rolls."""

import datetime as dt

from barkit.operators import adjustment


def test_rolls_show_on_the_next_bar_with_a_factor(spark):
    prices = [
        (100.0, 50.0), (101.0, 50.5),  # the same factor
        (120.0, None), (120.0, 90.0),  # rolled while the adjusted close was missing
        (0.0, 90.0), (-5.0, 3.0), (120.0, float("nan")), (121.0, 90.75),
        (100.0, 75.05),  # less than a thousandth away
    ]
    rows = [("A", dt.date(2020, 1, i + 1), c, c + 1, c - 1, c, a) for i, (c, a) in enumerate(prices)]
    rows.append(("B", dt.date(2020, 1, 9), 10.0, 10.0, 10.0, 10.0, 1.0))
    bars = spark.createDataFrame(rows, "symbol string, bar_date date, open double, high double, low double, close double, adj_close double")
    found = adjustment.back_adjusted(bars).orderBy("symbol", "bar_date").collect()
    assert [r.factor for r in found] == [0.5, 0.5, None, 0.75, None, None, None, 0.75, 0.7505, 0.1]
    assert [i for i, r in enumerate(found) if r.roll] == [3]
    assert found[0].adj_high == 50.5 and found[0].adj_low == 49.5
    assert all(r.adj_open is r.adj_high is r.adj_low is r.adj_close is None for r in found if r.factor is None)
