"""Each job over the input tables, compared with the DuckDB statement of the same result."""

import pytest

from quotelake.jobs import indicators as ind
from quotelake.jobs import ingest as ing
from quotelake.jobs import layers as lay
from quotelake.jobs import reports as rep
from tests.compare import assert_same_rows, duckdb_frame

CASES = [
    (ind.daily_returns, ind.DAILY_RETURN_SQL),
    (ind.price_deltas, ind.PRICE_DELTA_SQL),
    (ind.gains_and_losses, ind.GAIN_LOSS_SQL),
    (ind.average_gains_losses, ind.AVG_GAIN_LOSS_SQL),
    (ind.rsi_values, ind.RSI_SQL),
    (ind.moving_average_50, ind.MA50_SQL),
    (ind.moving_average_200, ind.MA200_SQL),
    (ind.volatilities, ind.VOLATILITY_SQL),
    (ind.emas, ind.EMA_SQL),
    (ind.macd_line, ind.MACD_SQL),
    (ind.symbols_with_history, ind.MIN_HISTORY_SQL),
    (ind.rows_after_warmup, ind.TRIM_WARMUP_SQL),
    (ind.chronological_order, ind.SEQUENCE_SQL),
    (ind.gold_indicators, ind.GOLD_SQL),
    (ing.trading_dates, ing.TRADING_DATE_SQL),
    (ing.bars_from, ing.READ_BARS_SQL),
    (ing.symbol_acceptance, ing.ISOLATE_SQL),
    (ing.renamed_vendor_columns, ing.RENAME_SQL),
    (ing.silver_projection, ing.PROJECT_LAYER_SQL),
    (ing.lineage_tags, ing.TAG_LINEAGE_SQL),
    (ing.registered_rows, ing.RESTRICT_SQL),
    (ing.high_water_marks, ing.HIGH_WATER_MARK_SQL),
    (ing.cut_rows, ing.INCREMENTAL_CUT_SQL),
    (ing.load_counts, ing.INGEST_COUNTS_SQL),
    (ing.deduplicated_landing, ing.VENDOR_DEDUPE_SQL),
    (ing.quarantined_rows, ing.QUARANTINE_SQL),
    (ing.late_landed_rows, ing.LATE_ROWS_SQL),
    (ing.corporate_actions, ing.CORPORATE_ACTIONS_SQL),
    (ing.bronze_after_incremental_load, ing.BRONZE_INCREMENTAL_SQL),
    (ing.bronze_after_full_reload, ing.BRONZE_FULL_RELOAD_SQL),
    (ing.bronze_after_load_by_year, ing.BRONZE_BY_YEAR_SQL),
    (lay.latest_bronze_rows, lay.DEDUPE_SQL),
    (lay.forward_filled_prices, lay.FORWARD_FILL_SQL),
    (lay.gap_filled_prices, lay.BACKWARD_FILL_SQL),
    (lay.filled_volumes, lay.FILL_VOLUME_SQL),
    (lay.bronze_rows, lay.SCAN_LAYER_SQL),
    (lay.silver_upserted_with_latest_bronze, lay.UPSERT_SQL),
    (lay.registry_attributes, lay.DIMENSION_ATTRIBUTES_SQL),
    (lay.missing_dimension_rows, lay.INSERT_IF_ABSENT_SQL),
    (lay.dimension_after_load, lay.DIMENSION_LOAD_SQL),
    (lay.silver_after_refresh, lay.SILVER_REFRESH_SQL),
    (lay.silver_after_incremental_refresh, lay.SILVER_INCREMENTAL_SQL),
    (lay.gold_after_refresh, lay.GOLD_REFRESH_SQL),
    (lay.gold_after_incremental_refresh, lay.GOLD_INCREMENTAL_SQL),
    (lay.layers_initialized, lay.INITIALIZE_SQL),
    (lay.gold_exported, lay.EXPORT_PARQUET_SQL),
    (lay.bronze_exported_compatible, lay.EXPORT_COMPATIBLE_SQL),
    (lay.lake_published, lay.PUBLISH_LAKE_SQL),
    (lay.daily_refresh, lay.REFRESH_ALL_SQL),
    (rep.sliced_by_company, rep.STAR_SLICE_SQL),
    (rep.moving_average_crosses, rep.MA_CROSSOVERS_SQL),
    (rep.rsi_zone_labels, rep.RSI_ZONES_SQL),
    (rep.macd_bias_labels, rep.MACD_BIAS_SQL),
    (rep.constraint_breaches, rep.INTEGRITY_SQL),
    (rep.close_against_averages, rep.PRICE_VS_AVERAGES_SQL),
    (rep.latest_symbol_signals, rep.LATEST_SIGNALS_SQL),
    (rep.named_crosses, rep.CROSSOVER_WITH_NAMES_SQL),
    (rep.crosses_per_country_year, rep.CROSS_COUNTS_SQL),
    (rep.layer_freshness, rep.SYMBOL_FRESHNESS_SQL),
    (rep.layer_row_coverage, rep.LAYER_COVERAGE_SQL),
    (rep.gap_fill_report, rep.FILL_REPORT_SQL),
    (rep.registry_name_drift, rep.NAME_DRIFT_SQL),
    (rep.stale_gold, rep.STALE_GOLD_SQL),
    (rep.split_adjusted_closes, rep.SPLIT_ADJUSTED_SQL),
]

# Jobs whose choice among differing rows tied on the arrival time is left open; on the odd
# tables such ties exist, so only the row count is compared there.
TIE_DEPENDENT = {
    lay.latest_bronze_rows,
    lay.forward_filled_prices,
    lay.gap_filled_prices,
    lay.silver_upserted_with_latest_bronze,
    lay.silver_after_refresh,
    lay.silver_after_incremental_refresh,
    lay.daily_refresh,
    rep.gap_fill_report,
}


@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), duckdb_frame(sql, sf001))


@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_on_odd_tables(spark, odd, job, sql):
    got = job(spark, odd)
    want = duckdb_frame(sql, odd)
    if job in TIE_DEPENDENT:
        assert got.count() == len(want)
    else:
        assert_same_rows(got, want)


def test_scan_layer_for_one_symbol(spark, sf001):
    got = lay.bronze_rows(spark, sf001, "KSTRB.XN")
    want = duckdb_frame("SELECT * FROM raw_stock_data WHERE stock_symbol = 'KSTRB.XN'", sf001)
    assert assert_same_rows(got, want) > 0
    assert lay.bronze_rows(spark, sf001, "kstrb.xn").count() == 0


def test_star_slice_names_match_exactly(spark, sf001):
    assert rep.sliced_by_company(spark, sf001, ["arab indigo capital small finance bank"]).count() == 0
    names = ["Arab Indigo Capital Small Finance Bank", "Amberly Frontier Bank Limited"]
    got = rep.sliced_by_company(spark, sf001, names)
    assert assert_same_rows(got, duckdb_frame(rep.star_slice_sql(names), sf001)) > 0


def test_custom_windows_match_sql(spark, sf001):
    from quotelake.operators.indicators import IndicatorParams

    params = IndicatorParams(short=10, long=30, vol_n=5, periods=250, rsi_n=7, fast=5, slow=35)
    got = ind.gold_with_windows(spark, sf001, params)
    want = duckdb_frame(ind.gold_sql(10, 30, 5, 250, 7, 5, 35), sf001)
    assert assert_same_rows(got, want) > 0
