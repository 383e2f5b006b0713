"""Reading the platform's input tables and landed vendor files with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from quotelake.schemas import (
    BRONZE_SCHEMA,
    GOLD_SCHEMA,
    REGISTRY_SCHEMA,
    REQUIRED_VENDOR_COLUMNS,
    SILVER_SCHEMA,
    STOCKS_SCHEMA,
    VENDOR_SCHEMA,
)

INPUT_SCHEMAS: dict[str, T.StructType] = {
    "ticker_registry": REGISTRY_SCHEMA,
    "stocks": STOCKS_SCHEMA,
    "vendor_bars": VENDOR_SCHEMA,
    "raw_stock_data": BRONZE_SCHEMA,
    "processed_stock_prices": SILVER_SCHEMA,
    "stock_analytics": GOLD_SCHEMA,
}


class VendorSchemaError(ValueError):
    """Landed vendor data lacks a column the bronze load needs."""


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Reads ``<folder>/<name>.parquet`` with the table's declared schema when it has one."""
    if name == "vendor_bars":
        return read_vendor_files(spark, table_path(folder, name))
    reader = spark.read
    schema = INPUT_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(table_path(folder, name))
    return df.select(*schema.fieldNames()) if schema is not None else df


def check_vendor_columns(df: DataFrame) -> DataFrame:
    """Raises before any write when a column the load needs is missing."""
    missing = [c for c in REQUIRED_VENDOR_COLUMNS if c not in df.columns]
    if missing:
        raise VendorSchemaError(f"vendor data lacks required columns: {', '.join(missing)}")
    return df


def read_vendor_files(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    schema: T.StructType = VENDOR_SCHEMA,
    **options: str,
) -> DataFrame:
    """Scans landed vendor files with the declared types of the columns they have.

    The files' own columns are looked at first: a missing required one raises, and an absent
    optional one, such as the adjusted close, stays absent instead of reading as NULL.
    """
    own = spark.read.options(**{"mergeSchema": "true", **options} if fmt == "parquet" else options).format(fmt).load(path)
    check_vendor_columns(own)
    present = T.StructType([f for f in schema.fields if f.name in own.columns])
    return spark.read.schema(present).options(**options).format(fmt).load(path)
