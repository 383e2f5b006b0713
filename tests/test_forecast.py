"""Volatility forecasts, against numpy's least squares on each year's own training rows."""

from datetime import date, timedelta

import numpy as np
import pytest

from quotelake.operators.forecast import volatility_forecast

SCHEMA = "stock_symbol string, date date, change double"


def test_each_year_s_model_sees_earlier_years_only(spark):
    rng = np.random.default_rng(8)
    series = {}
    for symbol, first, n in (("A", date(2020, 9, 1), 300), ("B", date(2020, 11, 20), 200), ("late", date(2023, 1, 5), 25), ("short", date(2020, 1, 1), 19)):
        level = 0.01 * np.exp(rng.normal(size=n).cumsum() / 10)
        series[symbol] = [(first + timedelta(days=2 * i), float(c)) for i, c in enumerate(level * rng.normal(size=n))]
    rows = []
    for symbol, values in series.items():
        squares = np.array([c for _, c in values]) ** 2
        for t in range(19, len(values)):
            later = t + 20 < len(values)
            x = [1.0, squares[t], squares[t - 4 : t + 1].mean(), squares[t - 19 : t + 1].mean()]
            rows.append((symbol, values[t][0], x, squares[t + 1 : t + 21].mean() if later else None, values[t + 20][0] if later else None))
    expected = {}
    for symbol, day, x, y, _ in rows:
        seen = [(r[2], r[3]) for r in rows if r[4] is not None and r[4].year < day.year]
        if len(seen) >= 4:
            b = np.linalg.lstsq(np.array([s[0] for s in seen]), np.array([s[1] for s in seen]), rcond=None)[0]
            actual = None if y is None else pytest.approx((252 * y) ** 0.5)
            expected[symbol, day] = (pytest.approx(max(0.0, 252 * float(b @ x)) ** 0.5, rel=1e-6), actual)
    returns = spark.createDataFrame([(s, *v) for s, values in series.items() for v in values], SCHEMA)
    got = {(r.stock_symbol, r.date): (r.forecast, r.actual) for r in volatility_forecast(returns).collect()}
    assert got == expected and {d.year for _, d in got} == {2021, 2022, 2023}


def test_no_model_without_movement_or_rows(spark):
    still = spark.createDataFrame([("A", date(2020, 1, 1) + timedelta(days=i), 0.01) for i in range(500)], SCHEMA)
    assert volatility_forecast(still).count() == 0
    assert volatility_forecast(still.limit(0)).count() == 0
