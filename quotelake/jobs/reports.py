"""Analysis and data-quality reports over the dimension, the layers and the landing area."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.jobs.common import table
from quotelake.jobs.indicators import gold_sql
from quotelake.jobs.ingest import TRADING_DATE_EXPR_SQL
from quotelake.operators import quality
from quotelake.operators.adjustments import split_adjusted
from quotelake.operators.ingest import latest_landed, with_trading_date
from quotelake.operators.signals import crossovers, latest_signals, macd_biases, rsi_zones
from quotelake.plans import views

# Keyword a dashboard search box filters company names by; the matching names are the
# slicer's selection in the star-slice report.
SLICE_KEYWORD = "Arab"


def _gold(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "stock_analytics")


def sliced_by_company(spark: SparkSession, folder: str, names: list[str] | None = None) -> DataFrame:
    """Prices and indicators of the companies chosen by name: the given names, or by default
    every company whose name contains the search keyword."""
    stocks = table(spark, folder, "stocks")
    chosen = stocks.where(F.col("company_name").contains(SLICE_KEYWORD)) if names is None else names
    return views.star_slice(stocks, table(spark, folder, "processed_stock_prices"), _gold(spark, folder), chosen)


def moving_average_crosses(spark: SparkSession, folder: str) -> DataFrame:
    return crossovers(_gold(spark, folder))


def rsi_zone_labels(spark: SparkSession, folder: str) -> DataFrame:
    return rsi_zones(_gold(spark, folder))


def macd_bias_labels(spark: SparkSession, folder: str) -> DataFrame:
    return macd_biases(_gold(spark, folder))


def constraint_breaches(spark: SparkSession, folder: str) -> DataFrame:
    return quality.integrity_checks(
        table(spark, folder, "stocks"),
        table(spark, folder, "raw_stock_data"),
        table(spark, folder, "processed_stock_prices"),
        _gold(spark, folder),
    )


def close_against_averages(spark: SparkSession, folder: str) -> DataFrame:
    return views.price_vs_averages(table(spark, folder, "processed_stock_prices"), _gold(spark, folder))


def latest_symbol_signals(spark: SparkSession, folder: str) -> DataFrame:
    return latest_signals(_gold(spark, folder), table(spark, folder, "stocks"))


def named_crosses(spark: SparkSession, folder: str) -> DataFrame:
    return views.crossovers_with_names(_gold(spark, folder), table(spark, folder, "stocks"))


def crosses_per_country_year(spark: SparkSession, folder: str) -> DataFrame:
    return views.cross_counts_by_country(_gold(spark, folder), table(spark, folder, "stocks"))


def layer_freshness(spark: SparkSession, folder: str) -> DataFrame:
    return quality.symbol_freshness(
        table(spark, folder, "ticker_registry"),
        table(spark, folder, "stocks"),
        table(spark, folder, "raw_stock_data"),
        table(spark, folder, "processed_stock_prices"),
        _gold(spark, folder),
    )


def layer_row_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return quality.layer_coverage(
        table(spark, folder, "raw_stock_data"), table(spark, folder, "processed_stock_prices"), _gold(spark, folder)
    )


def gap_fill_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.fill_report(table(spark, folder, "raw_stock_data"))


def registry_name_drift(spark: SparkSession, folder: str) -> DataFrame:
    return quality.name_drift(table(spark, folder, "ticker_registry"), table(spark, folder, "stocks"))


def stale_gold(spark: SparkSession, folder: str) -> DataFrame:
    """How stored gold differs from indicators recomputed over current silver, per symbol."""
    return quality.gold_drift(table(spark, folder, "processed_stock_prices"), _gold(spark, folder))


def split_adjusted_closes(spark: SparkSession, folder: str) -> DataFrame:
    """Silver closes restated on today's share basis for splits the vendor reported."""
    dated = with_trading_date(table(spark, folder, "vendor_bars")).where(F.col("trading_date").isNotNull())
    latest = latest_landed(
        dated.select("symbol", "trading_date", "stock_splits", "landed_at", "source_file", "line_no")
    )
    splits = latest.select("symbol", "trading_date", F.col("stock_splits").alias("split_ratio"))
    return split_adjusted(table(spark, folder, "processed_stock_prices").select("date", "stock_symbol", "close_price"), splits)


# ---------------------------------------------------------------------------------------
# The same results in DuckDB SQL over the input tables.
# ---------------------------------------------------------------------------------------

_CROSS_SQL = """
s AS (SELECT date, stock_symbol, ma50, ma200, ma50 - ma200 AS sp,
             lag(ma50 - ma200) OVER (PARTITION BY stock_symbol ORDER BY date) AS prev
      FROM stock_analytics),
x AS (SELECT date, stock_symbol, ma50, ma200,
             CASE WHEN prev <= 0 AND sp > 0 THEN 'golden' WHEN prev >= 0 AND sp < 0 THEN 'death' END AS event
      FROM s)"""

MA_CROSSOVERS_SQL = "WITH" + _CROSS_SQL + "\nSELECT date, stock_symbol, event, ma50, ma200 FROM x WHERE event IS NOT NULL"

CROSSOVER_WITH_NAMES_SQL = (
    "WITH"
    + _CROSS_SQL
    + """
SELECT x.date, x.stock_symbol, x.event, s.company_name, s.country
FROM x LEFT JOIN stocks s ON s.stock_symbol = x.stock_symbol WHERE x.event IS NOT NULL"""
)

CROSS_COUNTS_SQL = (
    "WITH"
    + _CROSS_SQL
    + """
SELECT s.country, CAST(year(x.date) AS INTEGER) AS year,
       count(*) FILTER (WHERE x.event = 'golden') AS golden,
       count(*) FILTER (WHERE x.event = 'death') AS death
FROM x LEFT JOIN stocks s ON s.stock_symbol = x.stock_symbol WHERE x.event IS NOT NULL
GROUP BY 1, 2"""
)

_ZONE = "CASE WHEN rsi > 70 THEN 'overbought' WHEN rsi < 30 THEN 'oversold' WHEN rsi IS NOT NULL THEN 'neutral' END"
_BIAS = "CASE WHEN macd > 0 THEN 'bullish' WHEN macd < 0 THEN 'bearish' WHEN macd = 0 THEN 'neutral' END"
_TREND = "CASE WHEN ma50 > ma200 THEN 'up' WHEN ma50 < ma200 THEN 'down' WHEN ma50 = ma200 THEN 'flat' END"

RSI_ZONES_SQL = f"SELECT date, stock_symbol, rsi, {_ZONE} AS zone FROM stock_analytics"

MACD_BIAS_SQL = f"SELECT date, stock_symbol, macd, {_BIAS} AS bias FROM stock_analytics"

LATEST_SIGNALS_SQL = f"""
WITH l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY stock_symbol ORDER BY date DESC) AS rn
                          FROM stock_analytics) WHERE rn = 1)
SELECT l.stock_symbol, l.date, s.company_name, l.rsi, l.macd, {_ZONE} AS zone, {_BIAS} AS bias, {_TREND} AS trend
FROM l LEFT JOIN stocks s ON s.stock_symbol = l.stock_symbol"""

PRICE_VS_AVERAGES_SQL = """
SELECT p.date, p.stock_symbol, p.close_price, g.ma50, g.ma200, p.close_price > g.ma200 AS above_ma200
FROM processed_stock_prices p JOIN stock_analytics g ON g.date = p.date AND g.stock_symbol = p.stock_symbol"""


def star_slice_sql(names: list[str] | None = None) -> str:
    if names is None:
        chosen = f"SELECT company_name FROM stocks WHERE contains(company_name, '{SLICE_KEYWORD}')"
    else:
        chosen = ", ".join("'" + n.replace("'", "''") + "'" for n in names)
    return f"""
SELECT p.date, p.stock_symbol, s.company_name, p.open_price, p.high_price, p.low_price, p.close_price, p.volume,
       g.daily_return, g.ma50, g.ma200, g.volatility, g.rsi, g.macd
FROM processed_stock_prices p
JOIN stocks s ON s.stock_symbol = p.stock_symbol
LEFT JOIN stock_analytics g ON g.date = p.date AND g.stock_symbol = p.stock_symbol
WHERE s.company_name IN ({chosen})"""


STAR_SLICE_SQL = star_slice_sql()

INTEGRITY_SQL = """
SELECT 'duplicate_key' AS "check", 'raw_stock_data' AS table_name, stock_symbol, date, count(*) AS n
  FROM raw_stock_data GROUP BY stock_symbol, date HAVING count(*) > 1
UNION ALL SELECT 'duplicate_key', 'processed_stock_prices', stock_symbol, date, count(*)
  FROM processed_stock_prices GROUP BY stock_symbol, date HAVING count(*) > 1
UNION ALL SELECT 'duplicate_key', 'stock_analytics', stock_symbol, date, count(*)
  FROM stock_analytics GROUP BY stock_symbol, date HAVING count(*) > 1
UNION ALL SELECT 'orphan_symbol', 'raw_stock_data', stock_symbol, NULL::DATE, count(*)
  FROM raw_stock_data WHERE stock_symbol NOT IN (SELECT stock_symbol FROM stocks) GROUP BY stock_symbol
UNION ALL SELECT 'orphan_symbol', 'processed_stock_prices', stock_symbol, NULL::DATE, count(*)
  FROM processed_stock_prices WHERE stock_symbol NOT IN (SELECT stock_symbol FROM stocks) GROUP BY stock_symbol
UNION ALL SELECT 'orphan_symbol', 'stock_analytics', stock_symbol, NULL::DATE, count(*)
  FROM stock_analytics WHERE stock_symbol NOT IN (SELECT stock_symbol FROM stocks) GROUP BY stock_symbol
UNION ALL SELECT 'null_name', 'stocks', stock_symbol, NULL::DATE, 1 FROM stocks WHERE company_name IS NULL
UNION ALL SELECT 'null_silver_value', 'processed_stock_prices', stock_symbol, NULL::DATE, count(*)
  FROM processed_stock_prices
  WHERE open_price IS NULL OR high_price IS NULL OR low_price IS NULL OR close_price IS NULL OR volume IS NULL
  GROUP BY stock_symbol"""

SYMBOL_FRESHNESS_SQL = """
WITH syms AS (SELECT stock_symbol FROM ticker_registry UNION SELECT stock_symbol FROM stocks
              UNION SELECT stock_symbol FROM raw_stock_data UNION SELECT stock_symbol FROM processed_stock_prices
              UNION SELECT stock_symbol FROM stock_analytics)
SELECT y.stock_symbol,
       y.stock_symbol IN (SELECT stock_symbol FROM ticker_registry) AS registered,
       (SELECT max(date) FROM raw_stock_data b WHERE b.stock_symbol = y.stock_symbol) AS bronze_last,
       (SELECT max(date) FROM processed_stock_prices s WHERE s.stock_symbol = y.stock_symbol) AS silver_last,
       (SELECT max(date) FROM stock_analytics g WHERE g.stock_symbol = y.stock_symbol) AS gold_last
FROM syms y"""

LAYER_COVERAGE_SQL = """
WITH b AS (SELECT stock_symbol, count(DISTINCT date) AS n FROM raw_stock_data GROUP BY 1),
s AS (SELECT stock_symbol, count(*) AS n FROM processed_stock_prices GROUP BY 1),
g AS (SELECT stock_symbol, count(*) AS n FROM stock_analytics GROUP BY 1),
y AS (SELECT stock_symbol FROM b UNION SELECT stock_symbol FROM s UNION SELECT stock_symbol FROM g),
c AS (SELECT y.stock_symbol, coalesce(b.n, 0) AS bronze_keys, coalesce(s.n, 0) AS silver_rows,
             coalesce(g.n, 0) AS gold_rows, greatest(coalesce(s.n, 0) - 199, 0) AS expected_gold
      FROM y LEFT JOIN b USING (stock_symbol) LEFT JOIN s USING (stock_symbol) LEFT JOIN g USING (stock_symbol))
SELECT *, silver_rows = bronze_keys AND gold_rows = expected_gold AS consistent FROM c"""

FILL_REPORT_SQL = """
WITH d AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY date, stock_symbol ORDER BY data_ingestion_timestamp DESC) AS rn
  FROM raw_stock_data) WHERE rn = 1),
c AS (SELECT date, stock_symbol, 'open_price' AS column_name, CASE WHEN isnan(open_price) THEN NULL ELSE open_price END AS v FROM d
      UNION ALL SELECT date, stock_symbol, 'high_price', CASE WHEN isnan(high_price) THEN NULL ELSE high_price END FROM d
      UNION ALL SELECT date, stock_symbol, 'low_price', CASE WHEN isnan(low_price) THEN NULL ELSE low_price END FROM d
      UNION ALL SELECT date, stock_symbol, 'close_price', CASE WHEN isnan(close_price) THEN NULL ELSE close_price END FROM d),
f AS (SELECT *, min(date) FILTER (WHERE v IS NOT NULL) OVER (PARTITION BY stock_symbol, column_name) AS first_known FROM c)
SELECT stock_symbol, column_name,
       count(*) FILTER (WHERE v IS NULL) AS null_cells,
       count(*) FILTER (WHERE v IS NULL AND date > first_known) AS filled_forward,
       count(*) FILTER (WHERE v IS NULL AND date < first_known) AS filled_backward,
       count(*) FILTER (WHERE v IS NULL AND first_known IS NULL) AS left_null
FROM f GROUP BY 1, 2 HAVING count(*) FILTER (WHERE v IS NULL) > 0"""

NAME_DRIFT_SQL = """
WITH l AS (SELECT stock_symbol, arg_max(company_name, entry_no) AS latest_name FROM ticker_registry GROUP BY 1)
SELECT l.stock_symbol, s.company_name AS stored_name, l.latest_name
FROM l JOIN stocks s ON s.stock_symbol = l.stock_symbol
WHERE l.latest_name IS DISTINCT FROM s.company_name"""


_INDICATORS = ["daily_return", "ma50", "ma200", "volatility", "rsi", "macd"]


def _differs_sql(c: str) -> str:
    a, b = f"g.{c}", f"r.{c}"
    return (
        f"(({a} IS NULL) <> ({b} IS NULL) OR coalesce(abs({a} - {b}) > 1e-9 * greatest(1.0, abs({a}), abs({b})), false))"
    )


STALE_GOLD_SQL = (
    "WITH r AS ("
    + gold_sql()
    + """),
j AS (SELECT coalesce(g.stock_symbol, r.stock_symbol) AS stock_symbol, coalesce(g.date, r.date) AS date,
             g.date IS NOT NULL AS in_gold, r.date IS NOT NULL AS in_new,
             g.date IS NOT NULL AND r.date IS NOT NULL AND ("""
    + " OR ".join(_differs_sql(c) for c in _INDICATORS)
    + """) AS changed
      FROM stock_analytics g FULL OUTER JOIN r ON g.date = r.date AND g.stock_symbol = r.stock_symbol)
SELECT stock_symbol, count(*) FILTER (WHERE in_gold) AS gold_rows, count(*) FILTER (WHERE in_new) AS recomputed_rows,
       count(*) FILTER (WHERE in_new AND NOT in_gold) AS missing_rows,
       count(*) FILTER (WHERE in_gold AND NOT in_new) AS extra_rows,
       count(*) FILTER (WHERE changed) AS differing_rows,
       min(date) FILTER (WHERE in_gold <> in_new OR changed) AS first_difference
FROM j GROUP BY stock_symbol"""
)

SPLIT_ADJUSTED_SQL = f"""
WITH d AS (SELECT *, {TRADING_DATE_EXPR_SQL} AS trading_date FROM vendor_bars),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY symbol, trading_date
                                                  ORDER BY landed_at DESC, source_file DESC, line_no DESC) AS rn
                     FROM d WHERE trading_date IS NOT NULL) WHERE rn = 1 AND stock_splits > 0),
f AS (SELECT p.date, p.stock_symbol, p.close_price,
             coalesce((SELECT product(l.stock_splits) FROM l
                       WHERE l.symbol = p.stock_symbol AND l.trading_date > p.date), 1.0) AS split_factor
      FROM processed_stock_prices p)
SELECT date, stock_symbol, close_price, split_factor, close_price / split_factor AS adjusted_close FROM f"""
