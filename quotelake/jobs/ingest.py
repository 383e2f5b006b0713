"""Jobs over the landing area (``vendor_bars``) and the bronze loads built on it."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.jobs.common import DEFAULT_START, RUN_TS, RUN_TS_SQL, seeded_store, table
from quotelake.operators import ingest as ops
from quotelake.operators.clean import project_layer
from quotelake.operators.quality import corporate_action_days, late_rows
from quotelake.plans.bronze import (
    BRONZE,
    QUARANTINE,
    load_bronze,
    load_bronze_by_year,
    plan_batch,
    store_by_year,
)
from quotelake.schemas import BRONZE_SCHEMA, SILVER_COLUMNS
from quotelake.sources.store import TableStore
from quotelake.sources.workspace import new_run_folder


def _vendor(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "vendor_bars")


def bars_from(spark: SparkSession, folder: str, start_date: date = DEFAULT_START) -> DataFrame:
    """Typed daily bars from ``start_date`` onward, one per readable landed row."""
    dated = ops.with_trading_date(_vendor(spark, folder))
    cols = ops.vendor_prices(dated)
    return dated.where(F.col("trading_date") >= F.lit(start_date)).select(
        "symbol",
        "trading_date",
        *[c.alias(n) for n, c in cols.items()],
        "source_file",
        "line_no",
        "landed_at",
    )


def symbol_acceptance(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted and rejected symbols of the landed batch; rejected rows go to a quarantine table."""
    iso = ops.isolate_bad_symbols(ops.with_trading_date(_vendor(spark, folder)))
    store = TableStore(spark, new_run_folder(spark, "isolation"))
    store.write(QUARANTINE, iso.quarantined.select("symbol", "source_file", "line_no", "vendor_date", "reason"))
    return iso.summary.select("symbol", "rows", "bad_rows", "accepted")


def renamed_vendor_columns(spark: SparkSession, folder: str) -> DataFrame:
    renamed = ops.rename_vendor_columns(_vendor(spark, folder))
    return renamed.select(
        "symbol", "source_file", "line_no", "date", "open_price", "high_price", "low_price",
        "close_price", "adjusted_close", "volume",
    )


def silver_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze rows projected to the silver column set."""
    return project_layer(table(spark, folder, "raw_stock_data"), SILVER_COLUMNS)


def lineage_tags(spark: SparkSession, folder: str, run_ts: datetime = RUN_TS) -> DataFrame:
    tagged = ops.tag_lineage(_vendor(spark, folder), run_ts)
    return tagged.select("source_file", "line_no", "stock_symbol", "data_ingestion_timestamp")


def trading_dates(spark: SparkSession, folder: str) -> DataFrame:
    dated = ops.with_trading_date(_vendor(spark, folder))
    return dated.select("source_file", "line_no", F.col("vendor_date").alias("date_text"), "trading_date")


def registered_rows(spark: SparkSession, folder: str) -> DataFrame:
    kept = ops.restrict_to_registry(_vendor(spark, folder), table(spark, folder, "ticker_registry"))
    return kept.select("symbol", "source_file", "line_no")


def high_water_marks(spark: SparkSession, folder: str) -> DataFrame:
    return ops.high_water_mark(table(spark, folder, "raw_stock_data"), table(spark, folder, "ticker_registry"))


def cut_rows(spark: SparkSession, folder: str, default_start: date = DEFAULT_START) -> DataFrame:
    dated = ops.with_trading_date(_vendor(spark, folder)).where(F.col("trading_date").isNotNull())
    marks = ops.high_water_marks(table(spark, folder, "raw_stock_data"))
    return ops.incremental_cut(dated, marks, default_start).select("symbol", "source_file", "line_no", "trading_date")


def load_counts(spark: SparkSession, folder: str, run_ts: datetime = RUN_TS) -> DataFrame:
    """Rows one incremental load writes per symbol."""
    batch = plan_batch(
        _vendor(spark, folder),
        table(spark, folder, "ticker_registry"),
        table(spark, folder, "raw_stock_data"),
        run_ts,
        DEFAULT_START,
    )
    return ops.ingest_counts(batch.rows)


def deduplicated_landing(spark: SparkSession, folder: str) -> DataFrame:
    """One bar per symbol and trading date: the last landed copy wins."""
    dated = ops.with_trading_date(_vendor(spark, folder)).where(F.col("trading_date").isNotNull())
    latest = ops.latest_landed(dated)
    return latest.select(
        "symbol",
        "trading_date",
        *[c.alias(n) for n, c in ops.vendor_prices(latest).items()],
        "source_file",
        "line_no",
    )


def quarantined_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Landed rows of rejected symbols with the reason, written to their own table."""
    iso = ops.isolate_bad_symbols(ops.with_trading_date(_vendor(spark, folder)))
    store = TableStore(spark, new_run_folder(spark, "quarantine"))
    store.write(
        QUARANTINE,
        iso.quarantined.select("symbol", "source_file", "line_no", F.col("vendor_date").alias("date_text"), "reason"),
    )
    return store.read(QUARANTINE)


def late_landed_rows(spark: SparkSession, folder: str) -> DataFrame:
    return late_rows(_vendor(spark, folder), table(spark, folder, "raw_stock_data"))


def corporate_actions(spark: SparkSession, folder: str) -> DataFrame:
    return corporate_action_days(_vendor(spark, folder))


def bronze_after_incremental_load(spark: SparkSession, folder: str, run_ts: datetime = RUN_TS) -> DataFrame:
    """Runs an incremental bronze load over the given bronze and returns the new bronze."""
    store = seeded_store(spark, folder, "bronze-load", ["raw_stock_data"])
    load_bronze(store, _vendor(spark, folder), table(spark, folder, "ticker_registry"), run_ts, DEFAULT_START)
    return store.read(BRONZE, BRONZE_SCHEMA)


def bronze_after_full_reload(spark: SparkSession, folder: str, run_ts: datetime = RUN_TS) -> DataFrame:
    """Rebuilds bronze from the whole landing area as a first load."""
    store = TableStore(spark, new_run_folder(spark, "bronze-reload"))
    load_bronze(
        store, _vendor(spark, folder), table(spark, folder, "ticker_registry"), run_ts, DEFAULT_START, full_reload=True
    )
    return store.read(BRONZE, BRONZE_SCHEMA)


def bronze_after_load_by_year(spark: SparkSession, folder: str, run_ts: datetime = RUN_TS) -> DataFrame:
    """Incremental load into a bronze stored by calendar year, rewriting touched years only."""
    store = TableStore(spark, new_run_folder(spark, "bronze-by-year"))
    store_by_year(store, BRONZE, table(spark, folder, "raw_stock_data"))
    load_bronze_by_year(store, _vendor(spark, folder), table(spark, folder, "ticker_registry"), run_ts, DEFAULT_START)
    return store.read(BRONZE, BRONZE_SCHEMA)


# ---------------------------------------------------------------------------------------
# The same results in DuckDB SQL over the input tables.
# ---------------------------------------------------------------------------------------

_DATE_PATTERN_SQL = r"\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?\s?(Z|[+-]\d{2}(:?\d{2})?)?)?"

TRADING_DATE_EXPR_SQL = (
    f"CASE WHEN regexp_full_match(vendor_date, '{_DATE_PATTERN_SQL}') "
    "THEN CAST(try_strptime(substr(vendor_date, 1, 10), '%Y-%m-%d') AS DATE) END"
)


def _nan_null(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


_PRICES_SQL = ", ".join(
    [
        f"{_nan_null('vendor_open')} AS open_price",
        f"{_nan_null('vendor_high')} AS high_price",
        f"{_nan_null('vendor_low')} AS low_price",
        f"{_nan_null('vendor_close')} AS close_price",
        f"{_nan_null('vendor_adj_close')} AS adjusted_close",
        "vendor_volume AS volume",
    ]
)

TRADING_DATE_SQL = f"""
SELECT source_file, line_no, vendor_date AS date_text, {TRADING_DATE_EXPR_SQL} AS trading_date
FROM vendor_bars"""

READ_BARS_SQL = f"""
WITH d AS (SELECT *, {TRADING_DATE_EXPR_SQL} AS trading_date FROM vendor_bars)
SELECT symbol, trading_date, {_PRICES_SQL}, source_file, line_no, landed_at
FROM d WHERE trading_date >= DATE '2020-01-01'"""

ISOLATE_SQL = f"""
WITH d AS (SELECT symbol, {TRADING_DATE_EXPR_SQL} AS trading_date FROM vendor_bars)
SELECT symbol, count(*) AS rows, count(*) FILTER (WHERE trading_date IS NULL) AS bad_rows,
       count(*) FILTER (WHERE trading_date IS NULL) = 0 AS accepted
FROM d GROUP BY symbol"""

RENAME_SQL = """
SELECT symbol, source_file, line_no, vendor_date AS date, vendor_open AS open_price,
       vendor_high AS high_price, vendor_low AS low_price, vendor_close AS close_price,
       vendor_adj_close AS adjusted_close, vendor_volume AS volume
FROM vendor_bars"""

PROJECT_LAYER_SQL = """
SELECT date, stock_symbol, open_price, high_price, low_price, close_price, volume FROM raw_stock_data"""

TAG_LINEAGE_SQL = f"""
SELECT source_file, line_no, symbol AS stock_symbol, {RUN_TS_SQL} AS data_ingestion_timestamp FROM vendor_bars"""

RESTRICT_SQL = """
SELECT symbol, source_file, line_no FROM vendor_bars
WHERE symbol IN (SELECT stock_symbol FROM ticker_registry)"""

HIGH_WATER_MARK_SQL = """
SELECT r.stock_symbol, max(b.date) AS latest_date
FROM (SELECT DISTINCT stock_symbol FROM ticker_registry) r
LEFT JOIN raw_stock_data b ON b.stock_symbol = r.stock_symbol
GROUP BY r.stock_symbol"""

INCREMENTAL_CUT_SQL = f"""
WITH d AS (SELECT symbol, source_file, line_no, {TRADING_DATE_EXPR_SQL} AS trading_date FROM vendor_bars),
m AS (SELECT stock_symbol AS symbol, max(date) AS latest FROM raw_stock_data GROUP BY 1)
SELECT d.symbol, d.source_file, d.line_no, d.trading_date
FROM d LEFT JOIN m ON d.symbol = m.symbol
WHERE d.trading_date IS NOT NULL AND d.trading_date >= coalesce(m.latest, DATE '2020-01-01')"""

VENDOR_DEDUPE_SQL = f"""
WITH d AS (SELECT *, {TRADING_DATE_EXPR_SQL} AS trading_date FROM vendor_bars),
r AS (SELECT *, row_number() OVER (PARTITION BY symbol, trading_date
                                   ORDER BY landed_at DESC, source_file DESC, line_no DESC) AS rn
      FROM d WHERE trading_date IS NOT NULL)
SELECT symbol, trading_date, {_PRICES_SQL}, source_file, line_no FROM r WHERE rn = 1"""

QUARANTINE_SQL = f"""
WITH d AS (SELECT *, {TRADING_DATE_EXPR_SQL} AS trading_date FROM vendor_bars),
bad AS (SELECT DISTINCT symbol FROM d WHERE trading_date IS NULL)
SELECT symbol, source_file, line_no, vendor_date AS date_text,
       CASE WHEN trading_date IS NULL THEN 'unreadable_date' ELSE 'symbol_rejected' END AS reason
FROM d WHERE symbol IN (SELECT symbol FROM bad)"""

LATE_ROWS_SQL = f"""
WITH d AS (SELECT symbol, {TRADING_DATE_EXPR_SQL} AS trading_date FROM vendor_bars),
m AS (SELECT stock_symbol AS symbol, max(date) AS latest FROM raw_stock_data GROUP BY 1)
SELECT d.symbol, count(*) AS late_rows, min(trading_date) AS first_date, max(trading_date) AS last_date
FROM d JOIN m ON d.symbol = m.symbol
WHERE d.trading_date < m.latest
GROUP BY d.symbol"""

CORPORATE_ACTIONS_SQL = f"""
WITH d AS (SELECT *, {TRADING_DATE_EXPR_SQL} AS trading_date FROM vendor_bars),
r AS (SELECT *, row_number() OVER (PARTITION BY symbol, trading_date
                                   ORDER BY landed_at DESC, source_file DESC, line_no DESC) AS rn
      FROM d WHERE trading_date IS NOT NULL)
SELECT symbol, trading_date, dividends, stock_splits AS split_ratio
FROM r WHERE rn = 1 AND (dividends > 0 OR stock_splits > 0)"""


def bronze_batch_sql(incremental: bool = True, bronze: str = "raw_stock_data") -> str:
    """CTEs ending in ``batch``: the bronze rows one load writes, in DuckDB SQL."""
    marks = (
        f"m AS (SELECT stock_symbol AS symbol, max(date) AS latest FROM {bronze} GROUP BY 1)"
        if incremental
        else "m AS (SELECT NULL::VARCHAR AS symbol, NULL::DATE AS latest WHERE false)"
    )
    return f"""
c AS (SELECT *, {TRADING_DATE_EXPR_SQL} AS trading_date FROM vendor_bars
      WHERE symbol IN (SELECT stock_symbol FROM ticker_registry)),
bad AS (SELECT DISTINCT symbol FROM c WHERE trading_date IS NULL),
{marks},
cut AS (SELECT c.* FROM c LEFT JOIN m ON c.symbol = m.symbol
        WHERE c.symbol NOT IN (SELECT symbol FROM bad)
          AND c.trading_date >= coalesce(m.latest, DATE '2020-01-01')),
win AS (SELECT *, row_number() OVER (PARTITION BY symbol, trading_date
                                     ORDER BY landed_at DESC, source_file DESC, line_no DESC) AS rn FROM cut),
batch AS (SELECT trading_date AS date, symbol AS stock_symbol, {_PRICES_SQL},
                 {RUN_TS_SQL} AS data_ingestion_timestamp FROM win WHERE rn = 1)"""


def upsert_sql(target: str, updates: str) -> str:
    """Rows of ``target`` whose key has no update, plus the updates."""
    return f"""SELECT * FROM {target} t WHERE NOT EXISTS
  (SELECT 1 FROM {updates} u WHERE u.date = t.date AND u.stock_symbol = t.stock_symbol)
UNION ALL SELECT * FROM {updates}"""


INGEST_COUNTS_SQL = "WITH " + bronze_batch_sql() + """
SELECT stock_symbol, count(*) AS rows_loaded FROM batch GROUP BY stock_symbol"""

BRONZE_INCREMENTAL_SQL = "WITH " + bronze_batch_sql() + "\n" + upsert_sql("raw_stock_data", "batch")

BRONZE_FULL_RELOAD_SQL = "WITH " + bronze_batch_sql(incremental=False) + "\nSELECT * FROM batch"

BRONZE_BY_YEAR_SQL = BRONZE_INCREMENTAL_SQL
