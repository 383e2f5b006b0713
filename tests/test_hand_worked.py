"""Reports and loads on a few rows whose results are worked out by hand."""

import tempfile
from datetime import date, datetime

from quotelake.operators import analysis
from quotelake.operators.ingest import high_water_mark, ingest_counts, isolate_bad_symbols, with_trading_date
from quotelake.operators.quality import integrity_checks
from quotelake.operators.vendor_files import landed_rows
from quotelake.plans.views import star_slice
from quotelake.schemas import BRONZE_SCHEMA, GOLD_SCHEMA, SILVER_SCHEMA, STOCKS_SCHEMA
from quotelake.sources.lake import publish_lake, read_lake
from quotelake.sources import fs

D1, D2 = date(2024, 1, 1), date(2024, 1, 2)
LOADED = datetime(2024, 1, 3)


def bronze(spark, keys):
    return spark.createDataFrame([(d, s, 1.0, 1.0, 1.0, 1.0, 1.0, 1, LOADED) for d, s in keys], BRONZE_SCHEMA)


def tables(spark):
    stocks = spark.createDataFrame([("A", "A Bank", "Banking", "India"), ("B", None, "Banking", "India")], STOCKS_SCHEMA)
    silver = spark.createDataFrame([(D1, "A", 1.0, 1.0, 1.0, 5.0, 1), (D2, "A", 1.0, None, 1.0, 6.0, 1), (D1, "B", 1.0, 1.0, 1.0, 7.0, 1)], SILVER_SCHEMA)
    gold = spark.createDataFrame([(D2, "A", 0.2, 1.0, 2.0, 3.0, 4.0, 5.0)], GOLD_SCHEMA)
    return stocks, silver, gold


def test_each_constraint_reports_its_breach(spark):
    stocks, silver, gold = tables(spark)
    found = integrity_checks(stocks, bronze(spark, [(D1, "A"), (D1, "A"), (D1, "X"), (D2, "X")]), silver, gold)
    assert {tuple(r) for r in found.collect()} == {
        ("duplicate_key", "raw_stock_data", "A", D1, 2),
        ("orphan_symbol", "raw_stock_data", "X", None, 2),
        ("null_name", "stocks", "B", None, 1),
        ("null_silver_value", "processed_stock_prices", "A", None, 1),
    }


def test_counts_and_latest_dates_per_symbol(spark):
    rows = bronze(spark, [(D1, "A"), (D2, "A"), (D1, "B"), (D2, "X")])
    assert {tuple(r) for r in ingest_counts(rows).collect()} == {("A", 2), ("B", 1), ("X", 1)}
    registry = spark.createDataFrame([("A",), ("A",), ("B",), ("C",)], "stock_symbol string")
    assert {tuple(r) for r in high_water_mark(rows, registry).collect()} == {("A", D2), ("B", D1), ("C", None)}


def test_slice_has_prices_and_the_indicators_of_the_day(spark):
    found = star_slice(*tables(spark), ["A Bank", "b bank"]).orderBy("date").collect()
    assert [(r.date, r.company_name, r.close_price, r.rsi) for r in found] == [(D1, "A Bank", 5.0, None), (D2, "A Bank", 6.0, 4.0)]


def test_versions_of_a_bar_follow_its_landings(spark):
    def row(close, hour, line=1, day="2024-01-01"):
        return "A", f"{day} 00:00:00+05:30", close, close, close, close, close, 1, "f", line, datetime(2024, 1, 2, hour)

    columns = "symbol string, vendor_date string, vendor_open double, vendor_high double, vendor_low double, vendor_close double, vendor_adj_close double, vendor_volume long, source_file string, line_no int, landed_at timestamp"
    vendor = spark.createDataFrame([row(1.0, 1), row(1.0, 2), row(2.0, 3), row(1.0, 5), row(9.0, 4, day="N/A")], columns)
    found = analysis.bar_history(vendor).orderBy("version").collect()
    hours = [(r.version, r.close_price, r.valid_from.hour, r.valid_to and r.valid_to.hour) for r in found]
    assert hours == [(1, 1.0, 1, 3), (2, 2.0, 3, 5), (3, 1.0, 5, None)]


def test_single_files_report_written_skipped_and_failed_tables(spark):
    stocks, silver, gold = tables(spark)
    unreadable = spark.range(1).selectExpr("raise_error('lost') as date")
    root = tempfile.mkdtemp(prefix="quotelake-single-")
    named = {"stocks": stocks, "processed_stock_prices": silver, "stock_analytics": gold.limit(0), "raw_stock_data": unreadable}
    found = {r.table_name: (r.row_count, r.status) for r in publish_lake(spark, named, root, single_files=True)}
    assert found == {
        "stocks": (2, "written"), "processed_stock_prices": (3, "written"), "stock_analytics": (None, "skipped"), "raw_stock_data": (None, "failed"),
    }


def test_readers_leave_a_half_finished_swap_alone(spark):
    root = tempfile.mkdtemp(prefix="quotelake-reader-")
    publish_lake(spark, {"stocks": tables(spark)[0]}, root)
    waiting = f"{root}/dimensions/_new-stocks-1"
    fs.rename(spark, f"{root}/dimensions/stocks", waiting)  # as if between a writer's two renames
    assert read_lake(spark, root, "stocks").count() == 2
    assert fs.exists(spark, waiting) and not fs.exists(spark, f"{root}/dimensions/stocks")


def test_refused_files_name_the_columns_they_lack(spark):
    files = [("in/A.csv", "Date,High,Low,Close,Volume\n2024-01-02,5,1,4,7"), ("in/B.csv", "Date,Open,High,Low,Close,Volume\nsoon,1,1,1,1,1")]
    table = spark.createDataFrame([(p, c, LOADED) for p, c in files], "file_path string, content string, landed_at timestamp")
    refused = isolate_bad_symbols(with_trading_date(landed_rows(table))).quarantined.collect()
    assert {(r.source_file, r.reason) for r in refused} == {("in/A.csv", "missing_column: Open"), ("in/B.csv", "unreadable_date")}
