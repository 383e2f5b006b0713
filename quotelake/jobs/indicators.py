"""Indicator jobs over the silver layer, one per indicator and one for the whole gold set.

Each reads ``processed_stock_prices`` and returns one row per silver row (or per symbol)
keyed by ``(date, stock_symbol)``.  The SQL constants state the same results in DuckDB's
dialect over the same tables, as an independent statement of each rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.jobs.common import table
from quotelake.operators import indicators as ind
from quotelake.operators.clean import clustered_by_symbol, sequence_numbers
from quotelake.sources.store import TableStore
from quotelake.sources.workspace import new_run_folder

SILVER = "processed_stock_prices"


def _silver(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, SILVER)


def _series():
    return ind.series_window()


def daily_returns(spark: SparkSession, folder: str) -> DataFrame:
    x, w = F.col("close_price"), _series()
    return _silver(spark, folder).select("date", "stock_symbol", ind.daily_return(x, w).alias("daily_return"))


def price_deltas(spark: SparkSession, folder: str) -> DataFrame:
    x, w = F.col("close_price"), _series()
    return _silver(spark, folder).select("date", "stock_symbol", ind.price_delta(x, w).alias("delta"))


def gains_and_losses(spark: SparkSession, folder: str) -> DataFrame:
    x, w = F.col("close_price"), _series()
    d = ind.price_delta(x, w)
    return _silver(spark, folder).select(
        "date", "stock_symbol", ind.gain_of(d).alias("gain"), ind.loss_of(d).alias("loss")
    )


def _avg_gain_loss(df: DataFrame, n: int = 14) -> DataFrame:
    w = _series()
    d = ind.price_delta(F.col("close_price"), w)
    with_gl = df.select("date", "stock_symbol", ind.gain_of(d).alias("gain"), ind.loss_of(d).alias("loss"))
    return with_gl.select(
        "date",
        "stock_symbol",
        ind.simple_mean(F.col("gain"), w, n).alias("avg_gain"),
        ind.simple_mean(F.col("loss"), w, n).alias("avg_loss"),
    )


def average_gains_losses(spark: SparkSession, folder: str) -> DataFrame:
    return _avg_gain_loss(_silver(spark, folder))


def rsi_values(spark: SparkSession, folder: str) -> DataFrame:
    means = _avg_gain_loss(_silver(spark, folder))
    return means.select("date", "stock_symbol", ind.rsi_from_means(F.col("avg_gain"), F.col("avg_loss")).alias("rsi"))


def moving_average_50(spark: SparkSession, folder: str) -> DataFrame:
    df = _silver(spark, folder).select("date", "stock_symbol", "close_price")
    return ind.with_moving_mean(df, "close_price", 50, "ma50").select("date", "stock_symbol", "ma50")


def moving_average_200(spark: SparkSession, folder: str) -> DataFrame:
    df = _silver(spark, folder).select("date", "stock_symbol", "close_price")
    return ind.with_moving_mean(df, "close_price", 200, "ma200").select("date", "stock_symbol", "ma200")


def volatilities(spark: SparkSession, folder: str) -> DataFrame:
    w = _series()
    r = _silver(spark, folder).select(
        "date", "stock_symbol", ind.daily_return(F.col("close_price"), w).alias("r")
    )
    return r.select("date", "stock_symbol", ind.volatility(F.col("r"), w, 20, 252).alias("volatility"))


def emas(spark: SparkSession, folder: str) -> DataFrame:
    df = _silver(spark, folder).select("date", "stock_symbol", "close_price")
    return ind.with_ema(df, "close_price", {"ema12": 12, "ema26": 26}).select(
        "date", "stock_symbol", "ema12", "ema26"
    )


def macd_line(spark: SparkSession, folder: str) -> DataFrame:
    df = _silver(spark, folder).select("date", "stock_symbol", "close_price")
    e = ind.with_ema(df, "close_price", {"e12": 12, "e26": 26})
    return e.select("date", "stock_symbol", (F.col("e12") - F.col("e26")).alias("macd"))


def symbols_with_history(spark: SparkSession, folder: str, min_rows: int = 200) -> DataFrame:
    """Symbols with at least ``min_rows`` silver rows, the minimum for the long average."""
    return (
        _silver(spark, folder)
        .groupBy("stock_symbol")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") >= min_rows)
    )


def rows_after_warmup(spark: SparkSession, folder: str) -> DataFrame:
    w = _series()
    df = _silver(spark, folder).select("date", "stock_symbol", "close_price", ind.row_number(w).alias("t"))
    df = ind.with_moving_mean(df, "close_price", 200, "ma200")
    return ind.trim_warmup(df).select("date", "stock_symbol", "t")


def chronological_order(spark: SparkSession, folder: str) -> DataFrame:
    """Writes silver clustered by symbol and sorted by date, then numbers each symbol's rows."""
    store = TableStore(spark, new_run_folder(spark, "sorted-silver"))
    store.write(SILVER, clustered_by_symbol(_silver(spark, folder)))
    return sequence_numbers(store.read(SILVER)).select("date", "stock_symbol", "seq")


def gold_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """All six indicators over every symbol's full silver history, warm-up rows trimmed."""
    return ind.gold_rows(_silver(spark, folder))


def gold_with_windows(spark: SparkSession, folder: str, params: ind.IndicatorParams = ind.DEFAULT_PARAMS) -> DataFrame:
    """The gold indicators with caller-chosen window lengths and spans."""
    return ind.gold_rows(_silver(spark, folder), params)


# ---------------------------------------------------------------------------------------
# The same results in DuckDB SQL over the input tables.
# ---------------------------------------------------------------------------------------

_SERIES_SQL = """
series AS (
  SELECT date, stock_symbol, close_price AS x,
         row_number() OVER w AS t,
         lag(close_price) OVER w AS px
  FROM processed_stock_prices
  WINDOW w AS (PARTITION BY stock_symbol ORDER BY date)
)"""

_MOVES_SQL = _SERIES_SQL + """,
moves AS (
  SELECT *, CASE WHEN px IS NULL OR x IS NULL OR px = 0 THEN NULL ELSE x / px - 1 END AS r,
         x - px AS d,
         greatest(coalesce(x - px, 0.0), 0.0) AS gain,
         greatest(coalesce(px - x, 0.0), 0.0) AS loss
  FROM series
)"""

DAILY_RETURN_SQL = "WITH" + _MOVES_SQL + "\nSELECT date, stock_symbol, r AS daily_return FROM moves"

PRICE_DELTA_SQL = "WITH" + _MOVES_SQL + "\nSELECT date, stock_symbol, d AS delta FROM moves"

GAIN_LOSS_SQL = "WITH" + _MOVES_SQL + "\nSELECT date, stock_symbol, gain, loss FROM moves"

_MEANS_SQL = _MOVES_SQL + """,
means AS (
  SELECT *,
    CASE WHEN t >= 14 THEN avg(gain) OVER w14 END AS avg_gain,
    CASE WHEN t >= 14 THEN avg(loss) OVER w14 END AS avg_loss
  FROM moves
  WINDOW w14 AS (PARTITION BY stock_symbol ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
)"""

AVG_GAIN_LOSS_SQL = "WITH" + _MEANS_SQL + "\nSELECT date, stock_symbol, avg_gain, avg_loss FROM means"

RSI_SQL = (
    "WITH"
    + _MEANS_SQL
    + """
SELECT date, stock_symbol,
       CASE WHEN avg_gain + avg_loss = 0 THEN NULL ELSE 100.0 * avg_gain / (avg_gain + avg_loss) END AS rsi
FROM means"""
)


def _full_mean_sql(n: int, name: str) -> str:
    return (
        "WITH"
        + _SERIES_SQL
        + f"""
SELECT date, stock_symbol,
       CASE WHEN count(x) OVER wn = {n} THEN avg(x) OVER wn END AS {name}
FROM series
WINDOW wn AS (PARTITION BY stock_symbol ORDER BY date ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"""
    )


MA50_SQL = _full_mean_sql(50, "ma50")
MA200_SQL = _full_mean_sql(200, "ma200")

VOLATILITY_SQL = (
    "WITH"
    + _MOVES_SQL
    + """
SELECT date, stock_symbol,
       CASE WHEN count(r) OVER w20 = 20 THEN stddev_samp(r) OVER w20 * sqrt(252.0) END AS volatility
FROM moves
WINDOW w20 AS (PARTITION BY stock_symbol ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)"""
)


def _ema_sql(span: float) -> str:
    a = 2.0 / (span + 1.0)
    return (
        "list_reduce(list(x) OVER (PARTITION BY stock_symbol ORDER BY date "
        "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), "
        f"lambda e, v: (1.0 - {a!r}) * e + {a!r} * v)"
    )


EMA_SQL = (
    "WITH"
    + _SERIES_SQL
    + f"\nSELECT date, stock_symbol, {_ema_sql(12)} AS ema12, {_ema_sql(26)} AS ema26 FROM series"
)

MACD_SQL = "WITH" + _SERIES_SQL + f"\nSELECT date, stock_symbol, {_ema_sql(12)} - {_ema_sql(26)} AS macd FROM series"

MIN_HISTORY_SQL = """
SELECT stock_symbol, count(*) AS row_count
FROM processed_stock_prices GROUP BY stock_symbol HAVING count(*) >= 200"""

TRIM_WARMUP_SQL = (
    "WITH"
    + _SERIES_SQL
    + """,
m AS (
  SELECT date, stock_symbol, t,
         CASE WHEN count(x) OVER (PARTITION BY stock_symbol ORDER BY date
              ROWS BETWEEN 199 PRECEDING AND CURRENT ROW) = 200 THEN 1 END AS full_window
  FROM series
)
SELECT date, stock_symbol, t FROM m WHERE full_window IS NOT NULL"""
)

SEQUENCE_SQL = """
SELECT date, stock_symbol,
       CAST(row_number() OVER (PARTITION BY stock_symbol ORDER BY date) AS INTEGER) AS seq
FROM processed_stock_prices"""


def gold_sql(
    short: int = 50,
    long: int = 200,
    vol_n: int = 20,
    periods: int = 252,
    rsi_n: int = 14,
    fast: float = 12,
    slow: float = 26,
    source: str = "processed_stock_prices",
) -> str:
    """All six indicators, trimmed to rows with the long mean, in DuckDB SQL."""
    return f"""
WITH series AS (
  SELECT date, stock_symbol, close_price AS x,
         row_number() OVER w AS t, lag(close_price) OVER w AS px
  FROM {source}
  WINDOW w AS (PARTITION BY stock_symbol ORDER BY date)
),
moves AS (
  SELECT *, CASE WHEN px IS NULL OR x IS NULL OR px = 0 THEN NULL ELSE x / px - 1 END AS r,
         greatest(coalesce(x - px, 0.0), 0.0) AS gain,
         greatest(coalesce(px - x, 0.0), 0.0) AS loss
  FROM series
),
ind AS (
  SELECT date, stock_symbol, r AS daily_return,
    CASE WHEN count(x) OVER ws = {short} THEN avg(x) OVER ws END AS ma50,
    CASE WHEN count(x) OVER wl = {long} THEN avg(x) OVER wl END AS ma200,
    CASE WHEN count(r) OVER wv = {vol_n} THEN stddev_samp(r) OVER wv * sqrt({float(periods)!r}) END AS volatility,
    CASE WHEN t >= {rsi_n} THEN avg(gain) OVER wr END AS g,
    CASE WHEN t >= {rsi_n} THEN avg(loss) OVER wr END AS l,
    {_ema_sql(fast)} - {_ema_sql(slow)} AS macd
  FROM moves
  WINDOW ws AS (PARTITION BY stock_symbol ORDER BY date ROWS BETWEEN {short - 1} PRECEDING AND CURRENT ROW),
         wl AS (PARTITION BY stock_symbol ORDER BY date ROWS BETWEEN {long - 1} PRECEDING AND CURRENT ROW),
         wv AS (PARTITION BY stock_symbol ORDER BY date ROWS BETWEEN {vol_n - 1} PRECEDING AND CURRENT ROW),
         wr AS (PARTITION BY stock_symbol ORDER BY date ROWS BETWEEN {rsi_n - 1} PRECEDING AND CURRENT ROW)
)
SELECT date, stock_symbol, daily_return, ma50, ma200, volatility,
       CASE WHEN g + l = 0 THEN NULL ELSE 100.0 * g / (g + l) END AS rsi, macd
FROM ind WHERE ma200 IS NOT NULL"""


GOLD_SQL = gold_sql()
