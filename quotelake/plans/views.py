"""Analysis views over the star schema: the dimension joined to silver and gold.

The dimension holds one row per symbol and the layers one row per symbol and day, so each
view first narrows the large sides with a semi-join on the few selected symbols, then joins
them on the full key.  Joins to the dimension are left to the planner: adaptive execution
broadcasts the dimension when its measured size is small and shuffles it when it is not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.operators.signals import crossovers
from quotelake.schemas import KEY, SILVER_COLUMNS

INDICATORS = ["daily_return", "ma50", "ma200", "volatility", "rsi", "macd"]


def star_slice(
    stocks: DataFrame, silver: DataFrame, gold: DataFrame, names: list[str] | DataFrame
) -> DataFrame:
    """Silver rows of the companies named (exact match) with the same day's indicators;
    indicators are NULL when gold has no row for that day.

    ``names`` is a list, or a frame with a ``company_name`` column (a selection of any
    size, matched by a semi-join instead of a literal list).
    """
    if isinstance(names, DataFrame):
        chosen = stocks.join(names.select("company_name"), "company_name", "left_semi")
    else:
        chosen = stocks.where(F.col("company_name").isin(names))
    chosen = chosen.select("stock_symbol", "company_name")
    symbols = chosen.select("stock_symbol")
    prices = silver.join(symbols, "stock_symbol", "left_semi")
    indicators = gold.join(symbols, "stock_symbol", "left_semi").select(*KEY, *INDICATORS)
    return (
        prices.join(chosen, "stock_symbol")
        .join(indicators, KEY, "left")
        .select("date", "stock_symbol", "company_name", *SILVER_COLUMNS[2:], *INDICATORS)
    )


def price_vs_averages(silver: DataFrame, gold: DataFrame) -> DataFrame:
    """Close price beside its moving averages, for days present in both layers."""
    return (
        silver.select(*KEY, "close_price")
        .join(gold.select(*KEY, "ma50", "ma200"), KEY)
        .select(*KEY, "close_price", "ma50", "ma200", (F.col("close_price") > F.col("ma200")).alias("above_ma200"))
    )


def crossovers_with_names(gold: DataFrame, stocks: DataFrame) -> DataFrame:
    """Golden and death crosses with company name and country (NULL when not in the dimension)."""
    return (
        crossovers(gold)
        .join(stocks.select("stock_symbol", "company_name", "country"), "stock_symbol", "left")
        .select("date", "stock_symbol", "event", "company_name", "country")
    )


def cross_counts_by_country(gold: DataFrame, stocks: DataFrame) -> DataFrame:
    """Golden and death crosses counted per country and calendar year."""
    events = crossovers_with_names(gold, stocks)
    return events.groupBy("country", F.year("date").alias("year")).agg(
        F.count_if(F.col("event") == "golden").alias("golden"),
        F.count_if(F.col("event") == "death").alias("death"),
    )
