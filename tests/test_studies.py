"""Studies on closes, against hand-worked results and plain Python."""

import statistics
from datetime import date, datetime, timedelta

import pytest

from quotelake.operators import studies

START = date(2024, 1, 1)


def closes(spark, values, symbol="A.X"):
    rows = [(symbol, START + timedelta(days=i), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "stock_symbol string, date date, close_price double")


def test_trades_run_from_golden_to_death_cross(spark):
    # Means of 1 and 2 rows: the spread has the sign of the last change.
    prices = [5.0, 4.0, 6.0, 6.0, 7.0, float("nan"), 0.0, 3.0, 2.0, 4.0, None, 8.0]
    got = studies.signal_backtest(closes(spark, prices), 1, 2).orderBy("entry_date").collect()
    day = [START + timedelta(days=i) for i in range(12)]
    # 6 -> 6 leaves the spread at 0, so 7 is another golden cross within the first trade.
    assert [tuple(r)[1:7] for r in got] == [(day[2], 6.0, day[7], 3.0, False, 3), (day[9], 4.0, day[11], 8.0, True, 1)]
    assert [r.trade_return for r in got] == [-0.5, 1.0]
    assert studies.signal_backtest(closes(spark, [3.0, 2.0, 1.0]), 1, 2).count() == 0


def test_returns_undo_splits_and_make_an_index(spark):
    a, b = closes(spark, [10.0, None, 6.0, 3.0]), closes(spark, [1.0, 1.0, 1.0, 2.0], "B.X")
    splits = spark.createDataFrame(
        [("A.X", START, 9.0), ("A.X", START + timedelta(days=1), 2.0), ("A.X", START + timedelta(days=3), 0.0)],
        "symbol string, trading_date date, split_ratio double",
    )
    returns = studies.split_free_returns(a.union(b), splits)
    found = {(r.stock_symbol, r.date.day): r.change for r in returns.collect()}
    assert found == {("A.X", 3): pytest.approx(0.2), ("A.X", 4): -0.5, ("B.X", 2): 0.0, ("B.X", 3): 0.0, ("B.X", 4): 1.0}
    stocks = spark.createDataFrame([("A.X", "India"), ("B.X", "India"), ("C.X", None)], "stock_symbol string, country string")
    index = studies.sector_index(returns, stocks).orderBy("date").collect()
    assert [(r.members, r.advancers, r.decliners) for r in index] == [(1, 0, 0), (2, 1, 0), (2, 1, 1)]
    assert [r.index_level for r in index] == pytest.approx([100, 110, 137.5])


def test_faulty_prices_agree_with_plain_medians(spark):
    series = [10.0, 10.5, 9.9, 0.0, 10.2, 10.1, 101.0, 10.0, 10.3, 9.8, 10.0, 20.0, 20.5, 19.8, 20.1, 20.2, 20.4, 2.0]
    rows = [(START + timedelta(days=i), "A.X", v, None, float("nan"), 5.0, datetime(2024, 2, 1)) for i, v in enumerate(series)]
    rows.append((START, "A.X", 99.0, None, None, 5.0, datetime(2024, 1, 1)))  # an older copy
    bronze = spark.createDataFrame(
        rows, "date date, stock_symbol string, open_price double, high_price double, low_price double, close_price double, data_ingestion_timestamp timestamp_ntz"
    )
    expected = set()
    for i, x in enumerate(series):
        near = series[max(0, i - 5) : i + 6]
        m = statistics.median(near)
        d = statistics.median(abs(v - m) for v in near)
        if abs(x - m) > max(3 * 1.4826 * d, 0.1 * m):
            expected.add((START + timedelta(days=i), "open_price", x, m, 5 <= i < len(series) - 5))
    got = {tuple(r)[1:] for r in studies.suspect_prices(bronze).collect()}
    assert got == expected and {r[2] for r in got} >= {0.0, 101.0, 2.0} and 20.0 not in {r[2] for r in got}
