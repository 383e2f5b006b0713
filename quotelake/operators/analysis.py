"""Analyses of stored bars: long-range bars, gaps, versions of a bar, and risk."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.numbers import nan_to_null
from quotelake.operators.ingest import vendor_prices, with_trading_date
from quotelake.schemas import LANDING_ORDER

YEAR_DAYS = 252


def period_bars(silver: DataFrame) -> DataFrame:
    """Weekly (from Monday) and monthly bars per symbol: one aggregate over both periods."""
    def edge(choose, price: str):
        value = nan_to_null(price)
        return choose(F.when(value.isNotNull(), F.struct("date", value.alias("price"))))["price"]

    periods = F.explode(F.array(*[
        F.struct(F.lit(p).alias("period"), F.trunc("date", p).alias("period_start")) for p in ("week", "month")
    ]))
    return (
        silver.withColumn("p", periods).groupBy("stock_symbol", "p.period", "p.period_start")
        .agg(
            edge(F.min, "open_price").alias("open_price"),
            F.max(nan_to_null("high_price")).alias("high_price"),
            F.min(nan_to_null("low_price")).alias("low_price"),
            edge(F.max, "close_price").alias("close_price"),
            F.sum("volume").alias("volume"),
            F.count("*").alias("trading_days"),
        )
    )


def missing_bars(bronze: DataFrame) -> DataFrame:
    """Runs of trading days on which a symbol's exchange traded but the symbol has no bar.

    The exchange's days are numbered; a step of more than one between a symbol's bars is a gap.
    """
    exchange = F.when(F.col("stock_symbol").contains("."), F.substring_index("stock_symbol", ".", -1)).otherwise("")
    bars = bronze.select("stock_symbol", exchange.alias("exchange"), "date").distinct()
    days = bars.select("exchange", "date").distinct().withColumn(
        "day", F.row_number().over(Window.partitionBy("exchange").orderBy("date"))
    )
    before = F.lag("day").over(Window.partitionBy("stock_symbol").orderBy("date"))
    gaps = (
        bars.join(days, ["exchange", "date"]).withColumn("before", before).where("day - before > 1")
        .select("stock_symbol", "exchange", (F.col("before") + 1).alias("first"), (F.col("day") - 1).alias("last"))
    )
    starts = days.select("exchange", F.col("day").alias("first"), F.col("date").alias("gap_start"))
    ends = days.select("exchange", F.col("day").alias("last"), F.col("date").alias("gap_end"))
    return gaps.join(starts, ["exchange", "first"]).join(ends, ["exchange", "last"]).select(
        "stock_symbol", "gap_start", "gap_end", (F.col("last") - F.col("first") + 1).cast("long").alias("missing_days")
    )


def bar_history(vendor: DataFrame) -> DataFrame:
    """Every version of each daily bar and the time from which, and until which, it was the known one."""
    values = vendor_prices(vendor)
    rows = with_trading_date(vendor).where("trading_date is not null").select(
        "symbol", "trading_date", *LANDING_ORDER, *[c.alias(n) for n, c in values.items()]
    )
    landing = Window.partitionBy("symbol", "trading_date").orderBy(*LANDING_ORDER)
    bar = F.struct(*values)
    versions = rows.withColumn("new", ~bar.eqNullSafe(F.lag(bar).over(landing))).where("new")
    return versions.select(
        "symbol", "trading_date",
        F.row_number().over(landing).cast("long").alias("version"),
        *values,
        F.col("landed_at").alias("valid_from"),
        F.lead("landed_at").over(landing).alias("valid_to"),
    )


def risk_report(silver: DataFrame) -> DataFrame:
    """Per symbol: yearly volatility, beta against the mean return of all, and the worst fall."""
    close = F.col("close_price")
    usable = silver.where(~F.isnan(close) & (close > 0) & (close < float("inf"))).select("stock_symbol", "date", "close_price")
    series = Window.partitionBy("stock_symbol").orderBy("date")
    # The highest close so far, and of equal ones the earliest.
    peak = F.max(F.struct("close_price", (-F.unix_date("date")).alias("age"))).over(series)
    daily = usable.withColumns({"change": close / F.lag(close).over(series) - 1, "peak": peak}).withColumn(
        "fall", 1 - close / F.col("peak.close_price")
    )
    market = daily.groupBy("date").agg(F.avg("change").alias("market"))
    paired = daily.join(market, "date").withColumn("market", F.when(F.col("change").isNotNull(), F.col("market")))
    worst = F.min(F.struct((-F.col("fall")).alias("fall"), "date", F.date_from_unix_date(-F.col("peak.age")).alias("peak_date")))
    spread = F.var_samp("market")
    return paired.groupBy("stock_symbol").agg(
        F.count("change").alias("return_count"),
        (F.stddev_samp("change") * F.sqrt(F.lit(YEAR_DAYS))).alias("volatility"),
        F.when(spread != 0, F.covar_samp("change", "market") / spread).alias("beta"),
        worst.alias("worst"),
    ).select(
        "stock_symbol", "return_count", "volatility", "beta",
        (F.lit(0.0) - F.col("worst.fall")).alias("max_drawdown"),
        F.col("worst.peak_date").alias("peak_date"), F.col("worst.date").alias("trough_date"),
    )
