"""Risk from daily returns (stock_symbol, date, change): value at risk and volatility breaks."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

YEAR_DAYS = 252


def monthly_losses(returns: DataFrame) -> DataFrame:
    """One summary per symbol and month: its losses in ascending order.

    A month has at most 23 trading days, so its sorted losses are smaller than any quantile sketch
    and answer exactly.
    """
    month = F.trunc("date", "month").alias("month")
    return returns.groupBy("stock_symbol", month).agg(F.array_sort(F.collect_list(-F.col("change"))).alias("losses"))


def value_at_risk(summaries: DataFrame) -> DataFrame:
    """The losses that 95% and 99% of a symbol's days don't exceed, per year and over all its months.

    Reads only the summaries that :func:`monthly_losses` makes, so any run of months can be asked for
    by filtering them first.
    """
    periods = F.explode(F.array(F.date_format("month", "yyyy"), F.lit("all")))
    losses = summaries.withColumn("period", periods).groupBy("stock_symbol", "period").agg(
        F.array_sort(F.flatten(F.collect_list("losses"))).alias("losses")
    )
    count = F.size("losses")
    return losses.select(
        "stock_symbol", "period", count.cast("long").alias("return_count"),
        *[F.element_at("losses", F.ceil(count * F.lit(p) / 100).cast("int")).alias(f"var_{p}") for p in (95, 99)],
    )


def best_cuts(x: np.ndarray, shortest: int = 30, penalty: float = 3.0) -> list[int]:
    """Ends of the segments of ``x`` with the least total cost, by dynamic programming over all cuts.

    A segment of m values costs m * ln(mean of squares), a break ``penalty`` * ln(len(x)).
    """
    n = len(x)
    total = np.concatenate([[0.0], np.cumsum(x * x)])
    cost, start = np.full(n + 1, np.inf), np.zeros(n + 1, np.int64)
    cost[0] = -penalty * math.log(n)  # the first segment follows no break
    for end in range(shortest, n + 1):
        starts = np.arange(0, end - shortest + 1)
        size = end - starts
        options = cost[starts] + size * np.log(np.maximum((total[end] - total[starts]) / size, 1e-8))
        start[end] = np.argmin(options)
        cost[end] = options[start[end]] + penalty * math.log(n)
    ends = [n]
    while start[ends[-1]] > 0:
        ends.append(int(start[ends[-1]]))
    return ends[::-1]


def _segments(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("date")
    x, found, begin = np.log1p(rows["change"].to_numpy()), [], 0
    for number, end in enumerate(best_cuts(x) if len(x) >= 30 else [], 1):
        spread = math.sqrt(YEAR_DAYS * float(np.mean(x[begin:end] ** 2)))
        found.append((rows["stock_symbol"].iloc[0], number, rows["date"].iloc[begin], rows["date"].iloc[end - 1], end - begin, spread))
        begin = end
    return pd.DataFrame(found, columns=["stock_symbol", "segment", "start_date", "end_date", "return_count", "volatility"])


def volatility_breaks(returns: DataFrame) -> DataFrame:
    """Each symbol's history cut where its volatility changed lastingly; a symbol's days fit one task."""
    return returns.groupBy("stock_symbol").applyInPandas(
        _segments, "stock_symbol string, segment int, start_date date, end_date date, return_count long, volatility double"
    )
