"""Cleaning bronze into silver: last arrival per key, gap filling and zero volume.

Bronze can hold a key several times (a later load replaced it, or a load was repeated).
Deduplication is an aggregation by ``(date, stock_symbol)``, combined map-side, so a key
repeated many times never gathers in one task.  Only the deduplicated daily series, at most
one row per symbol and trading day, is then partitioned by symbol for the fill windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.numbers import nan_to_null
from quotelake.schemas import KEY, PRICE_COLUMNS, SILVER_COLUMNS


def dedupe_keep_last(
    df: DataFrame, key: list[str] = KEY, order: str = "data_ingestion_timestamp"
) -> DataFrame:
    """One row per key: the row with the latest ``order`` value; values returned unchanged.

    Rows tied on ``order`` are whole repeats in practice; if they differ, the remaining
    columns break the tie so that the choice is the same on every run.
    """
    others = [c for c in df.columns if c not in key and c != order]
    latest = F.max(F.struct(F.col(order), *[F.col(c) for c in others])).alias("__last")
    return df.groupBy(*key).agg(latest).select(*key, "__last.*").select(*df.columns)


def nan_as_null(df: DataFrame, columns: list[str]) -> DataFrame:
    """Reads NaN as NULL in the given columns."""
    return df.withColumns({c: nan_to_null(c) for c in columns if c in df.columns})


def _series(symbol: str, order: str):
    return Window.partitionBy(symbol).orderBy(order)


def forward_fill(
    df: DataFrame, columns: list[str], symbol: str = "stock_symbol", order: str = "date"
) -> DataFrame:
    """Each NULL takes the nearest earlier non-NULL value of its column, without limit."""
    upto = _series(symbol, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumns({c: F.last(c, ignorenulls=True).over(upto) for c in columns})


def fill_gaps(
    df: DataFrame, columns: list[str], symbol: str = "stock_symbol", order: str = "date"
) -> DataFrame:
    """Forward fill, then fill leading gaps with the first later value (backward fill).

    After the forward fill only leading gaps remain, and the nearest later value of a
    leading gap is the first non-NULL value of the symbol.  Taking it over the whole
    partition is linear; framing each row to the partition end would be quadratic.
    """
    w = _series(symbol, order)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return df.withColumns(
        {
            c: F.coalesce(F.last(c, ignorenulls=True).over(upto), F.first(c, ignorenulls=True).over(whole))
            for c in columns
        }
    )


def fill_volume(df: DataFrame, column: str = "volume") -> DataFrame:
    """A missing volume becomes 0; it is never carried forward."""
    return df.withColumn(column, F.coalesce(F.col(column), F.lit(0).cast("long")))


def project_layer(df: DataFrame, columns: list[str]) -> DataFrame:
    """Keeps exactly a layer's columns, in the layer's order."""
    return df.select(*columns)


def clean_bronze(bronze: DataFrame) -> DataFrame:
    """Silver rows of a bronze history: last arrival per key, NaN read as NULL, price gaps
    filled within each symbol, NULL volume as 0, silver columns only."""
    latest = dedupe_keep_last(bronze)
    latest = nan_as_null(latest, PRICE_COLUMNS)
    filled = fill_gaps(latest.select(*SILVER_COLUMNS), PRICE_COLUMNS)
    return project_layer(fill_volume(filled), SILVER_COLUMNS)


def sequence_numbers(
    df: DataFrame, symbol: str = "stock_symbol", order: str = "date", out: str = "seq"
) -> DataFrame:
    """1-based position of each row among its symbol's rows in ascending date order."""
    return df.withColumn(out, F.row_number().over(_series(symbol, order)))


def clustered_by_symbol(df: DataFrame, symbol: str = "stock_symbol", order: str = "date") -> DataFrame:
    """Rows range-clustered by symbol and date and sorted within each file, the layout
    silver is written in so that per-symbol scans read few, ordered files; the range split
    on (symbol, date) also spreads a symbol with a long history over several files."""
    return df.repartitionByRange(symbol, order).sortWithinPartitions(symbol, order)
