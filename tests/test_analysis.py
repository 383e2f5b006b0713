"""Analyses, raw vendor files and lake copies, against hand-worked results."""

import os
import tempfile
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from quotelake.functions.labels import macd_bias, rsi_zone
from quotelake.operators import analysis
from quotelake.operators.vendor_files import landed_rows
from quotelake.sources import fs
from quotelake.sources.lake import export_compatible, export_parquet, finish_swap, read_lake
from quotelake.sources.tables import VendorSchemaError, read_vendor_files

SILVER = "date date, stock_symbol string, open_price double, high_price double, low_price double, close_price double, volume long"
NAN = float("nan")


def silver(spark, closes, symbol="A.X", start=date(2024, 1, 29)):
    rows = [(date.fromordinal(start.toordinal() + i), symbol, c, c, c, c, 10) for i, c in enumerate(closes)]
    return spark.createDataFrame(rows, SILVER)


def test_period_bars_cross_months(spark):
    got = {(r.period, str(r.period_start)): r for r in analysis.period_bars(silver(spark, [NAN, 2.0, 5.0, 1.0, None])).collect()}
    assert set(got) == {("week", "2024-01-29"), ("month", "2024-01-01"), ("month", "2024-02-01")}
    week = got["week", "2024-01-29"]
    assert (week.open_price, week.high_price, week.low_price, week.close_price) == (2.0, 5.0, 1.0, 1.0)
    assert (week.volume, week.trading_days) == (50, 5)
    assert got["month", "2024-02-01"].open_price == 1.0


def test_missing_bars_count_only_days_the_exchange_traded(spark):
    rows = [("A.X", d) for d in (1, 2, 5, 8, 9)] + [("B.X", d) for d in (2, 9)] + [("C", d) for d in (1, 20)]
    bronze = spark.createDataFrame([(s, date(2024, 1, d)) for s, d in rows], "stock_symbol string, date date")
    got = analysis.missing_bars(bronze).collect()
    assert [tuple(r) for r in got] == [("B.X", date(2024, 1, 5), date(2024, 1, 8), 2)]


def test_risk_of_a_fall_from_a_peak(spark):
    prices = silver(spark, [10.0, 20.0, 0.0, 15.0, 20.0, 10.0, 10.0])
    (got,) = analysis.risk_report(prices).collect()
    assert got.return_count == 5 and got.beta == pytest.approx(1)
    assert got.max_drawdown == 0.5
    assert (got.peak_date, got.trough_date) == (date(2024, 1, 30), date(2024, 2, 3))
    (still,) = analysis.risk_report(silver(spark, [5.0])).collect()
    assert (still.return_count, still.volatility, still.beta, still.max_drawdown) == (0, None, None, 0.0)


def test_vendor_text_with_varying_columns(spark):
    files = {
        "in/A.X.csv": "Date,Close,Open,High,Low,Volume\r\n2024-01-02,4,1,5,NaN,1200.0\r\n\r\n",
        "in/B.X.csv": "Date,Open,High,Low,Close,Adj Close,Volume\n2024-01-02 00:00:00+05:30,1,5,1,4,,7\n",
        "in/C.X.csv": "Date,High,Low,Close,Volume\n2024-01-02,5,1,4,7",  # no Open
        "in/D.X.csv": "Date,High",
        "in/E.X.csv": "",
    }
    table = spark.createDataFrame([(p, c, datetime(2024, 1, 3)) for p, c in files.items()], "file_path string, content string, landed_at timestamp")
    got = {r.symbol: r for r in landed_rows(table).collect()}
    assert set(got) == {"A.X", "B.X", "C.X"}
    a = got["A.X"]
    assert (a.vendor_open, a.vendor_low, a.vendor_close, a.vendor_adj_close, a.vendor_volume, a.line_no) == (1.0, None, 4.0, 4.0, 1200, 2)
    assert got["B.X"].vendor_adj_close is None
    assert got["C.X"].vendor_date is None and got["C.X"].lacks == ["Open"]


def test_vendor_files_show_their_own_columns(spark, sf0001):
    whole = spark.read.parquet(os.path.join(sf0001, "vendor_bars.parquet"))
    root = tempfile.mkdtemp(prefix="quotelake-vendor-")
    whole.drop("vendor_open").write.parquet(f"{root}/no-open")
    with pytest.raises(VendorSchemaError, match="vendor_open"):
        read_vendor_files(spark, f"{root}/no-open")
    whole.drop("vendor_adj_close").write.parquet(f"{root}/no-adjusted")
    assert "vendor_adj_close" not in read_vendor_files(spark, f"{root}/no-adjusted").columns


def test_any_reader_opens_the_lake_and_a_broken_swap_is_completed(spark):
    root = tempfile.mkdtemp(prefix="quotelake-lake-")
    path = f"{root}/gold_layer/prices"
    for n in (3, 2):
        export_parquet(silver(spark, [1.0] * n), root, "gold_layer", "prices")
        assert spark.read.parquet(path).count() == n
    fs.rename(spark, path, f"{root}/gold_layer/_new-prices-1")  # as if stopped between the renames
    finish_swap(spark, root, "gold_layer", "prices")
    assert spark.read.parquet(path).count() == 2
    export_compatible(silver(spark, [1.0]), root, "gold_layer", "prices")
    assert spark.read.parquet(f"{path}/data.parquet").first().date == "2024-01-29"
    assert read_lake(spark, root, "prices", "gold_layer").first().date == date(2024, 1, 29)


def test_labels_at_their_limits(spark):
    rows = spark.createDataFrame([(70.0, 0.0), (70.1, 0.1), (30.0, -0.1), (29.9, None)], "rsi double, macd double")
    got = rows.select(rsi_zone(F.col("rsi")).alias("zone"), macd_bias(F.col("macd")).alias("bias")).collect()
    assert [r.zone for r in got] == ["neutral", "overbought", "neutral", "oversold"]
    assert [r.bias for r in got][1:3] == ["bullish", "bearish"]


def test_a_vendor_file_is_cut_once_and_not_for_every_line(spark):
    files = spark.createDataFrame([("a/X.csv", "Date,Close\n2024-01-02,1", "t")], "file_path string, content string, landed_at string")
    plan = landed_rows(files)._jdf.queryExecution().optimizedPlan().toString()
    per_line, per_file = plan.split("Generate", 1)
    assert "content" in per_file
    assert "content" not in per_line
