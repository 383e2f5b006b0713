"""Volatility forecasts from past volatility over a day, a week and a month."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from quotelake.operators.indicators import full_window, series_window
from quotelake.operators.risk import YEAR_DAYS

TERMS = ["one", "v1", "v5", "v20"]
HORIZON = 20  # trading days ahead


def with_past_and_next(returns: DataFrame) -> DataFrame:
    """Mean squared returns of the last 1, 5 and 20 rows, of the next 20 (``next``), and the year those end in."""
    series, square = series_window(), F.col("change") * F.col("change")
    ahead = series.rowsBetween(1, HORIZON)
    return returns.select(
        "stock_symbol", "date", F.lit(1.0).alias("one"), square.alias("v1"),
        full_window(F.avg, square, series, 5).alias("v5"), full_window(F.avg, square, series, 20).alias("v20"),
        F.when(F.count(square).over(ahead) == HORIZON, F.avg(square).over(ahead)).alias("next"),
        F.year(F.lead("date", HORIZON).over(series)).alias("known_in"),
    ).where("v20 is not null")


def least_squares(products: np.ndarray, targets: np.ndarray) -> np.ndarray | None:
    """Coefficients from the sums of products of the terms; None where they aren't unique."""
    scale = np.sqrt(np.diag(products))
    if not (scale > 0).all():
        return None
    scaled = products / np.outer(scale, scale)
    if np.linalg.eigvalsh(scaled)[0] < 1e-12:
        return None
    return np.linalg.solve(scaled, targets / scale) / scale


def yearly_models(sums: list[Row]) -> list[tuple]:
    """(year, coefficients) of every year with a model, each from the sums of all years before it."""
    by_year = {r["known_in"]: r for r in sums if r["known_in"] is not None}
    products, targets, models = np.zeros((4, 4)), np.zeros(4), []
    for year in range(min(by_year, default=1), max((r["last_year"] for r in sums), default=0) + 1):
        found = least_squares(products, targets)
        if found is not None:
            models.append((year, *map(float, found)))
        if year in by_year:
            products += [[by_year[year]["_".join(sorted((a, b)))] for b in TERMS] for a in TERMS]
            targets += [by_year[year][f"next_{a}"] for a in TERMS]
    return models


def volatility_forecast(returns: DataFrame) -> DataFrame:
    """Each symbol's volatility over its next 20 trading days, forecast and actual.

    A calendar year has one linear model for all symbols, fitted to the days whose next 20 returns all fall before
    it. The fit needs only sums, so the driver gets one row of them per calendar year.
    """
    days = with_past_and_next(returns)
    pairs = {"_".join(sorted((a, b))): F.sum(F.col(a) * F.col(b)) for a in TERMS for b in TERMS}
    pairs |= {f"next_{a}": F.sum(F.col("next") * F.col(a)) for a in TERMS}
    sums = days.groupBy("known_in").agg(F.max(F.year("date")).alias("last_year"), *[c.alias(n) for n, c in pairs.items()])
    models = returns.sparkSession.createDataFrame(
        yearly_models(sums.collect()), "year int, " + ", ".join(f"b_{a} double" for a in TERMS)
    )
    value = sum(F.col(f"b_{a}") * F.col(a) for a in TERMS)
    return days.withColumn("year", F.year("date")).join(F.broadcast(models), "year").select(
        "stock_symbol", "date",
        F.sqrt(YEAR_DAYS * F.greatest(value, F.lit(0.0))).alias("forecast"),
        F.sqrt(YEAR_DAYS * F.col("next")).alias("actual"),
    )
