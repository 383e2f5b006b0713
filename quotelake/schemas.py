"""Fixed schemas and column sets of the dimension, the three layers and the vendor input.

Every table of the platform is keyed: the dimension by ``stock_symbol``, the three
layers by ``(date, stock_symbol)``.  Schemas are declared, never inferred, so that
an empty layer still reads back with its types.
"""

from __future__ import annotations

from pyspark.sql import types as T

KEY = ["date", "stock_symbol"]
SYMBOL = "stock_symbol"

# Price columns cleaned by gap filling.  Bronze also carries adjusted_close.
PRICE_COLUMNS = ["open_price", "high_price", "low_price", "close_price"]
BRONZE_PRICE_COLUMNS = PRICE_COLUMNS + ["adjusted_close"]

STOCKS_SCHEMA = T.StructType(
    [
        T.StructField("stock_symbol", T.StringType()),
        T.StructField("company_name", T.StringType()),
        T.StructField("sector", T.StringType()),
        T.StructField("country", T.StringType()),
    ]
)

BRONZE_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("stock_symbol", T.StringType()),
        T.StructField("open_price", T.DoubleType()),
        T.StructField("high_price", T.DoubleType()),
        T.StructField("low_price", T.DoubleType()),
        T.StructField("close_price", T.DoubleType()),
        T.StructField("adjusted_close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("data_ingestion_timestamp", T.TimestampNTZType()),
    ]
)

SILVER_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("stock_symbol", T.StringType()),
        T.StructField("open_price", T.DoubleType()),
        T.StructField("high_price", T.DoubleType()),
        T.StructField("low_price", T.DoubleType()),
        T.StructField("close_price", T.DoubleType()),
        T.StructField("volume", T.LongType()),
    ]
)

GOLD_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("stock_symbol", T.StringType()),
        T.StructField("daily_return", T.DoubleType()),
        T.StructField("ma50", T.DoubleType()),
        T.StructField("ma200", T.DoubleType()),
        T.StructField("volatility", T.DoubleType()),
        T.StructField("rsi", T.DoubleType()),
        T.StructField("macd", T.DoubleType()),
    ]
)

REGISTRY_SCHEMA = T.StructType(
    [
        T.StructField("entry_no", T.LongType()),
        T.StructField("company_name", T.StringType()),
        T.StructField("stock_symbol", T.StringType()),
    ]
)

# Landed vendor files: one row per file line.  The symbol comes from the file's folder.
VENDOR_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("vendor_date", T.StringType()),
        T.StructField("vendor_open", T.DoubleType()),
        T.StructField("vendor_high", T.DoubleType()),
        T.StructField("vendor_low", T.DoubleType()),
        T.StructField("vendor_close", T.DoubleType()),
        T.StructField("vendor_adj_close", T.DoubleType()),
        T.StructField("vendor_volume", T.LongType()),
        T.StructField("dividends", T.DoubleType()),
        T.StructField("stock_splits", T.DoubleType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

# Vendor column name -> bronze column name.
VENDOR_TO_BRONZE = {
    "vendor_date": "date",
    "vendor_open": "open_price",
    "vendor_high": "high_price",
    "vendor_low": "low_price",
    "vendor_close": "close_price",
    "vendor_adj_close": "adjusted_close",
    "vendor_volume": "volume",
}

# Vendor columns a landed file must carry; the adjusted close may be absent.
REQUIRED_VENDOR_COLUMNS = [
    "symbol",
    "vendor_date",
    "vendor_open",
    "vendor_high",
    "vendor_low",
    "vendor_close",
    "vendor_volume",
    "source_file",
    "line_no",
    "landed_at",
]

# Order of landed copies of one bar: the greatest tuple is the latest delivery.
LANDING_ORDER = ["landed_at", "source_file", "line_no"]

TABLE_SCHEMAS = {
    "stocks": STOCKS_SCHEMA,
    "raw_stock_data": BRONZE_SCHEMA,
    "processed_stock_prices": SILVER_SCHEMA,
    "stock_analytics": GOLD_SCHEMA,
}

# Lake folder of each published table.
LAKE_FOLDERS = {
    "stocks": "dimensions",
    "raw_stock_data": "bronze_layer",
    "processed_stock_prices": "silver_layer",
    "stock_analytics": "gold_layer",
}

BRONZE_COLUMNS = BRONZE_SCHEMA.fieldNames()
SILVER_COLUMNS = SILVER_SCHEMA.fieldNames()
GOLD_COLUMNS = GOLD_SCHEMA.fieldNames()
STOCKS_COLUMNS = STOCKS_SCHEMA.fieldNames()
