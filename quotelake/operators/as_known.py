"""Indicators as they stood when each delivery landed, and whether later prices revised their signals."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.labels import OVERBOUGHT, OVERSOLD
from quotelake.operators.indicators import DEFAULT_PARAMS, IndicatorParams
from quotelake.operators.ingest import with_trading_date
from quotelake.operators.studies import is_positive
from quotelake.schemas import LANDING_ORDER

LOOK_BACK = 600  # older closes weigh less than 1e-19 in the averages of MACD
KNOWN_SCHEMA = "symbol string, landed long, last_day int, ma50 double, ma200 double, rsi double, macd double, revised boolean"


def _ema(closes: np.ndarray, span: int) -> float:
    """The recursive average at the last of ``closes``, which starts from the first one."""
    a = 2 / (span + 1)
    weights = a * (1 - a) ** np.arange(len(closes) - 1, -1, -1.0)
    weights[0] /= a
    return float((weights * closes).sum())


def latest_indicators(closes: np.ndarray, params: IndicatorParams = DEFAULT_PARAMS) -> tuple:
    """Short mean, long mean, RSI and MACD on the last of ``closes``; None where history is too short."""
    closes = closes[-max(LOOK_BACK, params.long, params.short):]
    short, long = (float(closes[-n:].mean()) if len(closes) >= n else None for n in (params.short, params.long))
    rsi = None
    if len(closes) >= params.rsi_n:
        steps = np.diff(closes[-params.rsi_n - 1:])
        gain, loss = float(steps[steps > 0].sum()), float(-steps[steps < 0].sum())
        rsi = 100 * gain / (gain + loss) if gain + loss > 0 else None
    macd = _ema(closes, params.fast) - _ema(closes, params.slow) if len(closes) else None
    return short, long, rsi, macd


def signals(short, long, rsi, macd) -> tuple:
    """Trend, zone and bias of one row's indicators, as numbers; None for a missing one."""
    trend = None if short is None or long is None else np.sign(short - long)
    zone = None if rsi is None else int(rsi > OVERBOUGHT) - int(rsi < OVERSOLD)
    return trend, zone, None if macd is None else np.sign(macd)


def _with_changes(days: np.ndarray, closes: np.ndarray, new_days: np.ndarray, new_closes: np.ndarray):
    """The known closes by day after a delivery; a new close of NaN takes its day away."""
    if len(days) and len(new_days) and new_days[0] <= days[-1]:
        at = np.searchsorted(days, new_days)
        there = at < len(days)
        there[there] = days[at[there]] == new_days[there]
        days, closes = np.delete(days, at[there]), np.delete(closes, at[there])
    kept = ~np.isnan(new_closes)
    at = np.searchsorted(days, new_days[kept])
    return np.insert(days, at, new_days[kept]), np.insert(closes, at, new_closes[kept])


def _symbol_as_known(key: tuple, deliveries: pd.DataFrame) -> pd.DataFrame:
    days, closes = np.empty(0, np.int64), np.empty(0)
    rows = []
    for landed, new_days, new_closes in deliveries.sort_values("landed").itertuples(index=False):
        if len(new_days):
            days, closes = _with_changes(days, closes, new_days, new_closes)
        if len(days) >= DEFAULT_PARAMS.long:
            rows.append((key[0], landed, days[-1], *latest_indicators(closes)))
    # The same function judges both states, so equal closes give equal signals to the last bit.
    finals = {day: signals(*latest_indicators(closes[: np.searchsorted(days, day, "right")])) for day in {r[2] for r in rows}}
    rows = [(*r, signals(*r[3:]) != finals[r[2]]) for r in rows]
    return pd.DataFrame(rows, columns=[c.split()[0] for c in KNOWN_SCHEMA.split(", ")])


def signals_as_known(vendor: DataFrame) -> DataFrame:
    """One row per symbol and landing time with at least 200 known bars: the indicators of its latest bar.

    Of each date, the last landed row counts; one whose close is not a finite number above 0 takes the
    bar away. ``revised`` tells whether trend, RSI zone or MACD bias differ from what the closes known after all
    landings give for the same date. Rows that repeat what was known are dropped before a symbol's
    deliveries meet, so a task holds a symbol's trading days and real corrections, however often
    its files were delivered again.
    """
    close = F.when(is_positive("vendor_close"), F.col("vendor_close").cast("double"))
    readable = with_trading_date(vendor).where("trading_date is not null")
    landed = readable.groupBy("symbol", "trading_date", "landed_at").agg(
        F.max_by(F.struct(close.alias("close")), F.struct(*LANDING_ORDER))["close"].alias("close")
    )
    before = F.lag("close").over(Window.partitionBy("symbol", "trading_date").orderBy("landed_at"))
    change = F.when(
        ~F.col("close").eqNullSafe(F.col("before")),
        F.struct(F.unix_date("trading_date").cast("long").alias("day"), F.coalesce("close", F.lit(float("nan"))).alias("close")),
    )
    deliveries = landed.withColumn("before", before).groupBy("symbol", F.unix_micros("landed_at").alias("landed")).agg(
        F.array_sort(F.collect_list(change)).alias("changes")
    )
    by_symbol = deliveries.select("symbol", "landed", F.col("changes.day").alias("days"), F.col("changes.close").alias("closes")).groupBy("symbol")

    def judge(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        return _symbol_as_known(key, rows[["landed", "days", "closes"]])

    return by_symbol.applyInPandas(judge, KNOWN_SCHEMA).select(
        "symbol", F.timestamp_micros("landed").alias("landed_at"), F.date_from_unix_date("last_day").alias("last_date"),
        "ma50", "ma200", "rsi", "macd", "revised",
    )
