"""Text labels of indicator values, as a dashboard shows them.  NULL inputs stay NULL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

OVERBOUGHT = 70.0
OVERSOLD = 30.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rsi_zone(rsi: Column | str, upper: float = OVERBOUGHT, lower: float = OVERSOLD) -> Column:
    """'overbought' above ``upper``, 'oversold' below ``lower``, else 'neutral'; bounds are strict."""
    rsi = _col(rsi)
    return (
        F.when(rsi > upper, "overbought")
        .when(rsi < lower, "oversold")
        .when(rsi.isNotNull(), "neutral")
    )


def macd_bias(macd: Column | str) -> Column:
    """'bullish' for a positive MACD line, 'bearish' for a negative one, 'neutral' at zero."""
    macd = _col(macd)
    return F.when(macd > 0, "bullish").when(macd < 0, "bearish").when(macd == 0, "neutral")


def trend(short_mean: Column | str, long_mean: Column | str) -> Column:
    """'up' when the short mean is above the long mean, 'down' below, 'flat' when equal."""
    s, l_ = _col(short_mean), _col(long_mean)
    return F.when(s > l_, "up").when(s < l_, "down").when(s == l_, "flat")
