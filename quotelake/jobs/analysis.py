"""Ready-to-run analyses, the load of raw vendor files, and the one-file lake."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.jobs.common import LAYER_INPUTS, seeded_store, table
from quotelake.operators import analysis, as_known, forecast, peers, risk, studies
from quotelake.operators.quality import corporate_action_days
from quotelake.operators.vendor_files import landed_rows
from quotelake.plans.bronze import BRONZE, load_bronze
from quotelake.schemas import BRONZE_SCHEMA
from quotelake.sources.lake import COMPATIBLE_FILE, lake_table_dir, publish_lake
from quotelake.sources.workspace import new_run_folder

FILES_RUN_TS = datetime(2026, 7, 1, 20, 0, 0)


def long_range_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly and monthly bars of every symbol."""
    return analysis.period_bars(table(spark, folder, "processed_stock_prices"))


def gaps_in_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of trading days that symbols lack in bronze."""
    return analysis.missing_bars(table(spark, folder, "raw_stock_data"))


def bar_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed version of each daily bar."""
    return analysis.bar_history(table(spark, folder, "vendor_bars"))


def risk_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Volatility, beta and worst fall of every symbol."""
    return analysis.risk_report(table(spark, folder, "processed_stock_prices"))


def trend_trades(spark: SparkSession, folder: str) -> DataFrame:
    """What each golden cross earned until the next death cross."""
    return studies.signal_backtest(table(spark, folder, "processed_stock_prices"))


def country_indexes(spark: SparkSession, folder: str) -> DataFrame:
    """Daily price index and breadth of each country's banks."""
    splits = corporate_action_days(table(spark, folder, "vendor_bars"))
    returns = studies.split_free_returns(table(spark, folder, "processed_stock_prices"), splits)
    return studies.sector_index(returns, table(spark, folder, "stocks"))


def silver_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Every silver symbol's daily returns with splits undone."""
    splits = corporate_action_days(table(spark, folder, "vendor_bars"))
    return studies.split_free_returns(table(spark, folder, "processed_stock_prices"), splits)


def losses_rarely_exceeded(spark: SparkSession, folder: str) -> DataFrame:
    """Value at risk per year and overall, from stored monthly summaries."""
    summaries = new_run_folder(spark, "monthly-losses")
    risk.monthly_losses(silver_returns(spark, folder)).write.parquet(summaries)
    return risk.value_at_risk(spark.read.parquet(summaries))


def volatility_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Calm and turbulent periods of every symbol."""
    return risk.volatility_breaks(silver_returns(spark, folder))


def volatility_ahead(spark: SparkSession, folder: str) -> DataFrame:
    """Every symbol's volatility over its next 20 trading days, forecast and actual."""
    return forecast.volatility_forecast(silver_returns(spark, folder))


def most_similar_banks(spark: SparkSession, folder: str) -> DataFrame:
    """The five symbols whose returns move most like each symbol's."""
    stored = new_run_folder(spark, "returns")  # read once to count symbols, once to compare them
    silver_returns(spark, folder).write.parquet(stored)
    return peers.closest_peers(spark.read.parquet(stored))


def indicators_at_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Indicators of every delivery as they stood when it landed."""
    return as_known.signals_as_known(table(spark, folder, "vendor_bars"))


def faulty_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Single prices in bronze that are far from their neighbours."""
    return studies.suspect_prices(table(spark, folder, "raw_stock_data"))


def bronze_after_vendor_files(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze after loading files in the vendor's own text form.

    Refused symbols are reported by file in the store's ``quarantine`` table, with the columns they lack."""
    store = seeded_store(spark, folder, "vendor-files", [BRONZE])
    parsed = new_run_folder(spark, "parsed-files")  # the load reads the rows several times
    landed_rows(table(spark, folder, "vendor_files")).write.parquet(parsed)
    load_bronze(store, spark.read.parquet(parsed), table(spark, folder, "ticker_registry"), FILES_RUN_TS)
    return store.read(BRONZE, BRONZE_SCHEMA)


def lake_of_single_files(spark: SparkSession, folder: str) -> DataFrame:
    """Publishes every table as one file with text dates, and reports what the files hold."""
    root = new_run_folder(spark, "single-files")
    outcome = publish_lake(spark, {n: table(spark, folder, n) for n in LAYER_INPUTS}, root, single_files=True)
    rows = []
    for r in outcome:
        first = last = None
        path = f"{r.folder}/{r.table_name}/{COMPATIBLE_FILE}"
        if r.status == "written":
            written = spark.read.parquet(f"{lake_table_dir(root, r.folder, r.table_name)}/{COMPATIBLE_FILE}")
            if "date" in written.columns:
                first, last = written.agg(F.min("date"), F.max("date")).first()
        rows.append((r.table_name, path, r.row_count, first, last, r.status))
    return spark.createDataFrame(
        rows, "table_name string, path string, row_count long, first_date string, last_date string, status string"
    )
