"""Trading signals read from gold: moving-average crosses, RSI zones, MACD bias."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.labels import macd_bias, rsi_zone, trend


def spread_events(spread: F.Column, previous: F.Column) -> F.Column:
    """'golden' when the spread turns positive, 'death' when it turns negative.

    A golden cross needs the previous spread ``<= 0`` and the current ``> 0``; a death cross
    mirrors it.  A NULL on either side is no cross.
    """
    return F.when((previous <= 0) & (spread > 0), "golden").when(
        (previous >= 0) & (spread < 0), "death"
    )


def crossovers(gold: DataFrame, short: str = "ma50", long: str = "ma200") -> DataFrame:
    """Days on which the short average crosses the long one: date, stock_symbol, event,
    ma50, ma200.  'Previous' is the previous gold row of the symbol, whatever the gap."""
    w = Window.partitionBy("stock_symbol").orderBy("date")
    spread = F.col(short) - F.col(long)
    return (
        gold.select("date", "stock_symbol", short, long)
        .withColumn("event", spread_events(spread, F.lag(spread).over(w)))
        .where(F.col("event").isNotNull())
        .select("date", "stock_symbol", "event", short, long)
    )


def rsi_zones(gold: DataFrame) -> DataFrame:
    return gold.select("date", "stock_symbol", "rsi", rsi_zone("rsi").alias("zone"))


def macd_biases(gold: DataFrame) -> DataFrame:
    return gold.select("date", "stock_symbol", "macd", macd_bias("macd").alias("bias"))


def latest_rows(df: DataFrame, key: str = "stock_symbol", order: str = "date") -> DataFrame:
    """Each key's row with the greatest ``order`` value, as a map-side combined aggregate."""
    payload = [c for c in df.columns if c != key]
    return df.groupBy(key).agg(F.max_by(F.struct(*payload), F.col(order)).alias("__r")).select(
        key, "__r.*"
    )


def latest_signals(gold: DataFrame, stocks: DataFrame) -> DataFrame:
    """Each symbol's most recent gold row with RSI zone, MACD bias, trend and company name."""
    last = latest_rows(gold.select("stock_symbol", "date", "rsi", "macd", "ma50", "ma200"))
    names = stocks.select("stock_symbol", "company_name")
    return last.join(names, "stock_symbol", "left").select(
        "stock_symbol",
        "date",
        "company_name",
        "rsi",
        "macd",
        rsi_zone("rsi").alias("zone"),
        macd_bias("macd").alias("bias"),
        trend("ma50", "ma200").alias("trend"),
    )
