"""Closest peers and signals as known at each delivery, against plain pandas."""

from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from quotelake.operators import as_known, peers

START = date(2022, 1, 1)
RETURNS = "stock_symbol string, date date, change double"


def test_closest_peers_agree_with_pandas_in_any_number_of_blocks(spark):
    rng = np.random.default_rng(5)
    market = rng.normal(size=60)
    frame = pd.DataFrame({f"S{i:02}": market * rng.uniform(-1, 2) + rng.normal(size=60) for i in range(12)})
    frame["copy of S03"] = frame["S03"]
    frame["halted"] = 0.1  # never moves, so it has no correlation
    frame = frame.mask(rng.random(frame.shape) < 0.3)
    frame["short"] = frame["S01"].where(np.arange(60) < 15)
    frame["paused"] = np.where(np.arange(60) < 59, 0.25, 3.0)
    frame.loc[59, "S05"] = np.nan  # constant on the days that both have
    rows = [(s, START + timedelta(days=d), float(v)) for s in frame for d, v in frame[s].dropna().items()]
    returns = spark.createDataFrame(rows, RETURNS)
    expected = {}
    for s in frame:
        found = []
        for other in frame.columns.drop(s):
            both = frame[[s, other]].dropna()
            if len(both) >= 20 and (both.nunique() > 1).all():
                found.append((-both.corr().iloc[0, 1], other, len(both)))
        for rank, (r, other, n) in enumerate(sorted(found)[:5], 1):
            expected[s, rank] = (other, pytest.approx(-r, abs=1e-9), n)
    for block_symbols in (100, 4):
        got = peers.closest_peers(returns, 5, 20, block_symbols).collect()
        assert {(r.stock_symbol, r.peer_rank): tuple(r)[2:] for r in got} == expected
    assert expected["S03", 1][0] == "copy of S03" and ("halted", 1) not in expected and ("short", 1) not in expected
    assert peers.closest_peers(returns.limit(0)).count() == 0


def plain_indicators(closes: pd.Series) -> tuple:
    steps = closes.diff()
    gain, loss = steps.clip(lower=0).fillna(0).tail(14).mean(), (-steps).clip(lower=0).fillna(0).tail(14).mean()
    macd = closes.ewm(span=12, adjust=False).mean() - closes.ewm(span=26, adjust=False).mean()
    rsi = 100 * gain / (gain + loss) if gain + loss else None
    return closes.tail(50).mean(), closes.tail(200).mean() if len(closes) >= 200 else None, rsi, macd.iloc[-1]


def test_signals_use_only_what_had_landed(spark):
    rng = np.random.default_rng(6)
    prices = 100 + rng.normal(size=240).cumsum()
    landed = datetime(2023, 1, 1)
    rows = [(landed, "a", i, i, p) for i, p in enumerate(prices[:205])]
    for k in range(205, 240):  # a delivery repeats the last day and adds one
        rows += [(landed + timedelta(days=k), "b", n, k - 1 + n, prices[k - 1 + n]) for n in (0, 1)]
    rows += [
        (landed + timedelta(days=210, hours=1), "c", 1, 204, 500.0),  # a correction that changes the trend
        (landed + timedelta(days=210, hours=1), "c", 0, 204, 1.0),  # an earlier line of the same file
        (landed + timedelta(days=215, hours=1), "d", 0, 215, 0.0),  # takes the latest bar away
        (landed + timedelta(days=230, hours=1), "e", 0, 204, float(prices[204])),  # and back
    ]
    frame = pd.DataFrame(rows, columns=["landed", "file", "line", "day", "close"]).sort_values(["landed", "file", "line"])

    def known(until):
        last = frame[frame["landed"] <= until].groupby("day")["close"].last()
        return last[last > 0]

    def signs(short, long, rsi, macd):
        return long and short > long, rsi and (rsi > 70, rsi < 30), macd > 0

    expected, final = {}, known(datetime.max)
    for at in frame["landed"].unique():
        bars = known(at)
        if len(bars) >= 200:
            values, later = plain_indicators(bars), plain_indicators(final[final.index <= bars.index[-1]])
            expected[pd.Timestamp(at)] = (START + timedelta(days=int(bars.index[-1])), *map(pytest.approx, values), signs(*values) != signs(*later))
    vendor = spark.createDataFrame(
        [("A.X", r.landed.to_pydatetime(), r.file, r.line, str(START + timedelta(days=r.day)), float(r.close)) for r in frame.itertuples()]
        + [("A.X", landed, "z", 9, "N/A", 5.0), ("B.X", landed, "z", 1, "2022-01-01", 5.0)],
        "symbol string, landed_at timestamp, source_file string, line_no long, vendor_date string, vendor_close double",
    )
    got = as_known.signals_as_known(vendor.union(vendor)).collect()
    assert {pd.Timestamp(r.landed_at): tuple(r)[2:] for r in got} == expected
    assert {r.revised for r in got} == {True, False} and {r.symbol for r in got} == {"A.X"}
