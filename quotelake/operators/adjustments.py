"""Restating stored prices for stock splits the vendor reported later.

An incremental load never fetches older history again, so after a split the stored closes
before the split day stay on the old share basis.  The split factor of a day is the product
of the ratios of all splits strictly after it (a 2:1 split has ratio 2); dividing by it puts
every close on today's basis.  A split's own day is already on the new basis.

Split days are few, so the factors are computed on the split events alone (a running
product per symbol from the latest split backwards) and attached to each price row as the
factor of the nearest later split: one pass over each symbol's rows in date order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def split_factors(splits: DataFrame) -> DataFrame:
    """Per split event (symbol, trading_date, split_ratio): the product of its ratio and the
    ratios of all later splits of the symbol, as ``factor``."""
    later_first = Window.partitionBy("symbol").orderBy(F.col("trading_date").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return splits.where(F.col("split_ratio") > 0).select(
        "symbol", "trading_date", F.product("split_ratio").over(later_first).alias("factor")
    )


def split_adjusted(prices: DataFrame, splits: DataFrame, value: str = "close_price") -> DataFrame:
    """Price rows (date, stock_symbol, ``value``) with ``split_factor`` and ``adjusted_close``."""
    factors = split_factors(splits).select(
        F.col("symbol").alias("stock_symbol"),
        F.col("trading_date").alias("date"),
        F.lit(None).cast("double").alias(value),
        F.col("factor"),
        F.lit(1).alias("__event"),
    )
    rows = prices.select("stock_symbol", "date", value, F.lit(None).cast("double").alias("factor"), F.lit(0).alias("__event"))
    # Latest dates first; on a split's own day the price row comes before the split event,
    # so the event applies only to earlier days.
    newest_first = (
        Window.partitionBy("stock_symbol")
        .orderBy(F.col("date").desc(), F.col("__event"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    factor = F.coalesce(F.last("factor", ignorenulls=True).over(newest_first), F.lit(1.0))
    combined = rows.unionByName(factors).withColumn("split_factor", factor)
    return combined.where(F.col("__event") == 0).select(
        "date", "stock_symbol", value, "split_factor", (F.col(value) / F.col("split_factor")).alias("adjusted_close")
    )
