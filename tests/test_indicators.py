import math
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from quotelake.operators import indicators as ind

START = date(2020, 1, 1)


def series(spark, symbol, closes):
    rows = [(START + timedelta(days=i), symbol, c) for i, c in enumerate(closes)]
    return spark.createDataFrame(rows, "date date, stock_symbol string, close_price double")


def by_date(df, col):
    return [r[col] for r in df.orderBy("date").collect()]


def gold_last(spark, closes):
    rows = ind.gold_rows(series(spark, "S", closes)).collect()
    assert len(rows) == 1
    return rows[0]


@pytest.mark.parametrize(
    "closes, expected",
    [
        ([100.0] * 200, dict(daily_return=0, ma50=100, ma200=100, volatility=0, rsi=None, macd=0)),
        ([float(t) for t in range(1, 201)], dict(daily_return=0.005025, ma50=175.5, ma200=100.5, volatility=0.002621, rsi=100, macd=6.999997)),
        ([float(201 - t) for t in range(1, 201)], dict(daily_return=-0.5, ma50=25.5, ma200=100.5, volatility=1.815587, rsi=0, macd=-6.999997)),
        ([100.0 if t % 2 else 110.0 for t in range(1, 201)], dict(daily_return=0.1, ma50=105, ma200=105, volatility=1.554659, rsi=50, macd=0.224360)),
    ],
    ids=["flat", "rising", "falling", "zigzag"],
)
def test_gold_values_of_known_series(spark, closes, expected):
    row = gold_last(spark, closes)
    for k, v in expected.items():
        if v is None:
            assert row[k] is None, k
        else:
            assert row[k] == pytest.approx(v, abs=1e-6), k


@pytest.mark.parametrize("n, gold", [(199, 0), (200, 1), (201, 2)])
def test_warmup_trim_leaves_n_minus_199_rows(spark, n, gold):
    assert ind.gold_rows(series(spark, "S", [float(i + 1) for i in range(n)])).count() == gold


def test_daily_return_after_zero_close_is_null_not_error(spark):
    df = series(spark, "S", [10.0, 0.0, 5.0])
    w = ind.series_window()
    out = df.select("date", ind.daily_return(F.col("close_price"), w).alias("r"))
    assert by_date(out, "r") == [None, -1.0, None]


def test_first_values_appear_on_rows_50_21_14(spark):
    out = ind.with_indicators(series(spark, "S", [float(t) for t in range(1, 61)]))
    rows = out.orderBy("date").collect()

    def first(c):
        return next(i + 1 for i, r in enumerate(rows) if r[c] is not None)

    assert (first("ma50"), first("volatility"), first("rsi")) == (50, 21, 14)


def test_ema_span_three(spark):
    out = ind.with_ema(series(spark, "S", [10.0, 20.0, 30.0]), "close_price", {"e": 3})
    assert by_date(out, "e") == pytest.approx([10.0, 15.0, 22.5])


def plain_ema(xs, span):
    a = 2.0 / (span + 1.0)
    out, e = [], None
    for x in xs:
        e = x if e is None else (1 - a) * e + a * x
        out.append(e)
    return out


@pytest.mark.parametrize("span", [2, 12, 26, 90])
def test_ema_equals_recurrence_across_block_boundaries(spark, span):
    # Made-up prices: a deterministic wave with a trend, long enough to cross many blocks.
    xs = [100 + 30 * math.sin(i / 17.0) + i * 0.01 for i in range(5000)]
    out = ind.with_ema(series(spark, "S", xs), "close_price", {"e": span})
    got = by_date(out, "e")
    want = plain_ema(xs, span)
    assert max(abs(g - w) / abs(w) for g, w in zip(got, want)) < 1e-12


def test_ema_span_one_is_identity_and_null_breaks_recursion(spark):
    df = series(spark, "S", [1.0, 2.0, None, 4.0])
    out = ind.with_ema(df, "close_price", {"one": 1, "e": 3})
    assert by_date(out, "one") == [1.0, 2.0, None, None]
    assert by_date(out, "e")[:2] == pytest.approx([1.0, 1.5])
    assert by_date(out, "e")[2:] == [None, None]


def test_symbols_do_not_affect_each_other(spark):
    a = [float(t) for t in range(1, 230)]
    b = [100.0 + (t % 7) for t in range(1, 260)]
    both = series(spark, "A", a).unionByName(series(spark, "B", b))
    together = {(r.stock_symbol, r.date): r for r in ind.gold_rows(both).collect()}
    alone = {(r.stock_symbol, r.date): r for r in ind.gold_rows(series(spark, "A", a)).collect()}
    for k, r in alone.items():
        assert together[k] == r


def test_row_order_and_partitioning_do_not_matter(spark):
    df = series(spark, "S", [100.0 + (i * 37 % 11) for i in range(260)])
    a = sorted(ind.gold_rows(df).collect())
    b = sorted(ind.gold_rows(df.repartition(7).orderBy(F.rand(3))).collect())
    assert a == b


def test_rsi_bounds_and_missing_change_counts_as_zero(spark):
    closes = [10.0, None, 11.0] + [10.0 + (i % 5) for i in range(30)]
    out = ind.with_indicators(series(spark, "S", closes))
    rsis = [r for r in by_date(out, "rsi") if r is not None]
    assert rsis and all(0 <= r <= 100 for r in rsis)


def test_custom_windows(spark):
    params = ind.IndicatorParams(short=3, long=5, vol_n=3, periods=4, rsi_n=2, fast=2, slow=4)
    out = ind.gold_rows(series(spark, "S", [1.0, 2.0, 4.0, 3.0, 5.0, 6.0]), params)
    rows = out.orderBy("date").collect()
    assert len(rows) == 2
    assert rows[0].ma200 == pytest.approx(3.0)
    assert rows[0].ma50 == pytest.approx(4.0)
    assert rows[1].rsi == pytest.approx(100.0)


def test_gold_plan_has_one_exchange_and_no_python(spark, sf001):
    from quotelake.sources.tables import read_table

    plan = ind.gold_rows(read_table(spark, sf001, "processed_stock_prices"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") <= 1
    assert "Python" not in plan and "ArrowEval" not in plan
