"""Which symbols' returns move alike, compared in blocks of symbols."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_SYMBOLS = 256  # symbols whose series meet in one task with those of another block
PAIR_SCHEMA = "stock_symbol string, peer_symbol string, correlation double, common_dates long"


def _on_days(series: pd.DataFrame, days: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each symbol's returns less their mean, laid out by ``days``, and where it has one."""
    changes, known = np.zeros((len(series), len(days))), np.zeros((len(series), len(days)))
    for i, (own_days, own) in enumerate(zip(series["days"], series["changes"])):
        at = np.searchsorted(days, own_days)
        changes[i, at] = own - np.mean(own)
        known[i, at] = 1
    return changes, known


def correlations(x: np.ndarray, x_known: np.ndarray, y: np.ndarray, y_known: np.ndarray, least_common: int):
    """Correlation of every row of ``x`` with every row of ``y`` on their common days, and those days' number.

    NaN where fewer than ``least_common`` days are shared or one side is constant on them.
    """
    n = x_known @ y_known.T
    sum_x, sum_y = x @ y_known.T, x_known @ y.T
    square_x, square_y = n * (x**2 @ y_known.T), n * (x_known @ (y**2).T)
    spread_x, spread_y = square_x - sum_x**2, square_y - sum_y**2
    # Differences this small may be rounding alone, so those pairs are decided on their own values.
    unsure = (spread_x <= 1e-6 * square_x) | (spread_y <= 1e-6 * square_y)
    with np.errstate(divide="ignore", invalid="ignore"):
        r = np.clip((n * (x @ y.T) - sum_x * sum_y) / np.sqrt(spread_x * spread_y), -1, 1)
    for i, j in np.argwhere(unsure & (n >= least_common)):
        both = (x_known[i] > 0) & (y_known[j] > 0)
        a, b = x[i, both], y[j, both]
        r[i, j] = np.corrcoef(a, b)[0, 1] if np.ptp(a) > 0 and np.ptp(b) > 0 else np.nan
    r[n < least_common] = np.nan
    return r, n.astype(np.int64)


def _best(names: np.ndarray, others: np.ndarray, r: np.ndarray, n: np.ndarray, peers: int) -> pd.DataFrame:
    place = np.argsort(np.argsort(others))
    order = np.lexsort((np.broadcast_to(place, r.shape), -np.nan_to_num(r, nan=-2.0)), axis=-1)[:, :peers]
    rows = np.repeat(np.arange(len(names)), order.shape[1])
    columns = order.ravel()
    found = pd.DataFrame(
        {"stock_symbol": names[rows], "peer_symbol": others[columns], "correlation": r[rows, columns], "common_dates": n[rows, columns]}
    )
    return found[found["correlation"].notna()]


def closest_peers(returns: DataFrame, peers: int = 5, least_common: int = 252, block_symbols: int = BLOCK_SYMBOLS) -> DataFrame:
    """For each symbol the ``peers`` others with the greatest correlation of returns on common dates.

    A pair needs ``least_common`` shared dates and returns that are not all equal on them. Every pair is
    compared, but a task holds two blocks of symbols only, and of each block a symbol's best ``peers`` leave
    it. A symbol's series has one value per trading day, so a block's size doesn't grow with the rows.
    ``returns`` is read twice.
    """
    count = returns.select("stock_symbol").distinct().count()
    blocks = max(1, math.ceil(count / block_symbols))
    series = returns.groupBy("stock_symbol").agg(
        F.array_sort(F.collect_list(F.struct(F.unix_date("date").alias("day"), "change"))).alias("s")
    )
    block = F.pmod(F.xxhash64("stock_symbol"), F.lit(blocks)).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    dealt = series.select("stock_symbol", F.col("s.day").alias("days"), F.col("s.change").alias("changes"), block.alias("block"), other.alias("other"))

    def compare(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        sides = [group[group["block"] == k] for k in key]
        days = np.unique(np.concatenate(list(group["days"])))
        (x, x_known), (y, y_known) = (_on_days(side, days) for side in sides)
        r, n = correlations(x, x_known, y, y_known, least_common)
        left, right = (side["stock_symbol"].to_numpy(dtype=object) for side in sides)
        if key[0] == key[1]:
            np.fill_diagonal(r, np.nan)
            return _best(left, right, r, n, peers)
        return pd.concat([_best(left, right, r, n, peers), _best(right, left, r.T, n.T, peers)])

    pairs = dealt.groupBy(F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    rank = F.row_number().over(Window.partitionBy("stock_symbol").orderBy(F.desc("correlation"), "peer_symbol"))
    return (
        pairs.applyInPandas(compare, PAIR_SCHEMA).withColumn("peer_rank", rank).where(F.col("peer_rank") <= peers)
        .select("stock_symbol", "peer_rank", "peer_symbol", "correlation", "common_dates")
    )
