"""Value at risk and volatility breaks, against plain Python."""

import math
from datetime import date, timedelta
from functools import cache

import numpy as np

from quotelake.operators import risk

START = date(2023, 12, 1)


def returns(spark, changes, symbol="A.X"):
    rows = [(symbol, START + timedelta(days=i), float(c)) for i, c in enumerate(changes)]
    return spark.createDataFrame(rows, "stock_symbol string, date date, change double")


def test_value_at_risk_is_the_exact_quantile_of_any_months(spark):
    changes = np.random.default_rng(1).normal(size=131).round(2)  # 31 days of 2023, 100 of 2024
    summaries = risk.monthly_losses(returns(spark, changes).union(returns(spark, [0.5], "B.X")))
    got = {(r.stock_symbol, r.period): tuple(r)[2:] for r in risk.value_at_risk(summaries).collect()}
    losses = sorted(-changes[31:])
    assert got["A.X", "2024"] == (100, losses[94], losses[98])
    assert got["A.X", "all"] == (131, sorted(-changes)[124], sorted(-changes)[129])
    assert got["B.X", "2023"] == got["B.X", "all"] == (1, -0.5, -0.5)
    january = risk.value_at_risk(summaries.where("month = '2024-01-01'")).where("period = 'all'").first()
    assert (january.return_count, january.var_95) == (31, sorted(-changes[31:62])[29])


def cost(x):
    return len(x) * math.log(max(float(np.mean(x**2)), 1e-8))


def test_cuts_cost_as_little_as_the_best_of_all_cuts():
    rng = np.random.default_rng(2)
    for _ in range(20):
        x = rng.normal(size=24) * np.repeat(rng.choice([0.0, 0.01, 0.1], 4), 6)

        @cache
        def least(begin):
            whole = cost(x[begin:])
            ends = range(begin + 3, len(x) - 2)
            return min([whole] + [cost(x[begin:e]) + 3 * math.log(len(x)) + least(e) for e in ends])

        ends = risk.best_cuts(x, shortest=3)
        parts = np.split(x, ends[:-1])
        assert min(map(len, parts)) >= 3 and ends[-1] == len(x)
        assert math.isclose(sum(map(cost, parts)) + 3 * math.log(len(x)) * (len(parts) - 1), least(0), abs_tol=1e-6)


def test_a_change_of_volatility_is_found_and_short_histories_give_nothing(spark):
    signs = np.where(np.arange(120) % 2, 1, -1)
    calm_then_wild = np.expm1(signs * np.repeat([0.01, 0.05], 60))
    rows = returns(spark, calm_then_wild).union(returns(spark, [0.1] * 29, "B.X"))
    got = risk.volatility_breaks(rows).orderBy("segment").collect()
    assert [tuple(r)[:5] for r in got] == [
        ("A.X", 1, START, START + timedelta(days=59), 60), ("A.X", 2, START + timedelta(days=60), START + timedelta(days=119), 60),
    ]
    assert np.allclose([r.volatility for r in got], [0.01 * math.sqrt(252), 0.05 * math.sqrt(252)])
