"""Operators that turn landed vendor rows into bronze rows.

A landed row is one line of a vendor file.  The steps, in the order a load applies them:
keep registered symbols, read the trading date, reject symbols with an unreadable date,
cut at each symbol's high-water mark, keep the latest landed copy of each bar, and map the
vendor columns to bronze names.

The vendor data is skewed: one symbol can be redelivered over and over and hold a large
share of all landed rows.  So nothing here windows over a symbol's raw rows.  Rejection
and the high-water marks are per-symbol aggregates (combined map-side before the shuffle),
and the latest-copy choice groups by ``(symbol, date)``, whose groups are only as large as
the number of copies of one bar, again combined map-side.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.functions.dates import trading_date, wall_clock
from quotelake.functions.numbers import nan_to_null
from quotelake.schemas import BRONZE_COLUMNS, LANDING_ORDER, VENDOR_TO_BRONZE

DEFAULT_START = date(2020, 1, 1)


def rename_vendor_columns(df: DataFrame) -> DataFrame:
    """Vendor column names to bronze names; other columns pass through unchanged."""
    mapping = {k: v for k, v in VENDOR_TO_BRONZE.items() if k in df.columns}
    return df.withColumnsRenamed(mapping)


def adjusted_close_fallback(df: DataFrame) -> DataFrame:
    """Uses the close as adjusted close when the column is absent; NULL cells stay NULL."""
    if "adjusted_close" in df.columns:
        return df
    return df.withColumn("adjusted_close", F.col("close_price"))


def tag_lineage(df: DataFrame, run_ts: datetime, symbol_column: str = "symbol") -> DataFrame:
    """Adds the bronze symbol and one ingestion time for the whole batch."""
    return df.withColumns(
        {
            "stock_symbol": F.col(symbol_column),
            "data_ingestion_timestamp": wall_clock(run_ts),
        }
    )


def with_trading_date(df: DataFrame, text: str = "vendor_date", out: str = "trading_date") -> DataFrame:
    """Adds the exchange-local trading date, NULL for unreadable text."""
    return df.withColumn(out, trading_date(text))


def registered_symbols(registry: DataFrame) -> DataFrame:
    """Distinct registered symbols, exact text."""
    return registry.select(F.col("stock_symbol").alias("symbol")).distinct()


def restrict_to_registry(df: DataFrame, registry: DataFrame, symbol: str = "symbol") -> DataFrame:
    """Rows whose symbol is registered (exact, case-sensitive); duplicates in the registry
    do not multiply rows because the join is a semi-join."""
    keys = registry.select(F.col("stock_symbol").alias(symbol))
    return df.join(keys, symbol, "left_semi")


@dataclass
class Isolation:
    """A landed batch split by symbol: rows of accepted symbols, quarantined rows, summary."""

    accepted: DataFrame
    quarantined: DataFrame
    summary: DataFrame


def isolate_bad_symbols(dated: DataFrame, symbol: str = "symbol") -> Isolation:
    """One unreadable date rejects the symbol's whole batch.

    ``dated`` carries ``trading_date`` (see :func:`with_trading_date`).  The rejected set is
    a per-symbol aggregate, so a heavily redelivered symbol never lands in one task.  Where the
    column ``lacks`` lists columns that a row's file should have but has not, the reason names them.
    """
    bad = F.col("trading_date").isNull()
    summary = dated.groupBy(symbol).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(bad).alias("bad_rows"),
    )
    summary = summary.withColumn("accepted", F.col("bad_rows") == 0)
    rejected = dated.where(bad).select(symbol).distinct()
    accepted = dated.join(rejected, symbol, "left_anti")
    reason = F.when(bad, "unreadable_date").otherwise("symbol_rejected")
    if "lacks" in dated.columns:
        reason = F.when(F.size("lacks") > 0, F.concat(F.lit("missing_column: "), F.array_join("lacks", ", "))).otherwise(reason)
    quarantined = dated.join(rejected, symbol, "left_semi").withColumn("reason", reason)
    return Isolation(accepted, quarantined, summary)


def high_water_marks(bronze: DataFrame) -> DataFrame:
    """Latest stored bronze date per symbol: ``symbol, latest_date``."""
    return bronze.groupBy(F.col("stock_symbol").alias("symbol")).agg(
        F.max("date").alias("latest_date")
    )


def high_water_mark(bronze: DataFrame, registry: DataFrame) -> DataFrame:
    """Latest bronze date per registered symbol, NULL when bronze has none."""
    marks = high_water_marks(bronze).withColumnRenamed("symbol", "stock_symbol")
    return (
        registry.select("stock_symbol")
        .distinct()
        .join(marks, "stock_symbol", "left")
        .select("stock_symbol", "latest_date")
    )


def incremental_cut(
    dated: DataFrame,
    marks: DataFrame | None,
    default_start: date = DEFAULT_START,
    symbol: str = "symbol",
) -> DataFrame:
    """Rows dated on or after the symbol's latest stored date, or ``default_start`` when the
    symbol has none.  The latest stored day itself is kept, so it is fetched again.

    With ``marks`` None every symbol starts at ``default_start`` (a first load).
    """
    start = F.lit(default_start)
    if marks is None:
        return dated.where(F.col("trading_date") >= start)
    joined = dated.join(marks.withColumnRenamed("symbol", symbol), symbol, "left")
    cut = joined.where(F.col("trading_date") >= F.coalesce(F.col("latest_date"), start))
    return cut.drop("latest_date")


def latest_landed(dated: DataFrame, symbol: str = "symbol") -> DataFrame:
    """One row per ``(symbol, trading_date)``: the copy with the greatest
    ``(landed_at, source_file, line_no)``.  Whole repeated rows count once."""
    payload = [c for c in dated.columns if c not in (symbol, "trading_date", *LANDING_ORDER)]
    winner = F.max(F.struct(*LANDING_ORDER, *payload))  # each column travels once
    return dated.groupBy(symbol, "trading_date").agg(winner.alias("__w")).select(
        symbol, "trading_date", *[f"__w.{c}" for c in dated.columns if c not in (symbol, "trading_date")]
    )


def vendor_prices(df: DataFrame) -> dict[str, Column]:
    """Vendor price and volume columns under bronze names, NaN read as NULL."""
    return {
        "open_price": nan_to_null("vendor_open"),
        "high_price": nan_to_null("vendor_high"),
        "low_price": nan_to_null("vendor_low"),
        "close_price": nan_to_null("vendor_close"),
        "adjusted_close": nan_to_null(
            "vendor_adj_close" if "vendor_adj_close" in df.columns else "vendor_close"
        ),
        "volume": F.col("vendor_volume").cast("long"),
    }


def to_bronze_rows(latest: DataFrame, run_ts: datetime, symbol: str = "symbol") -> DataFrame:
    """Bronze rows of a deduplicated batch, stamped with the batch's ingestion time."""
    cols = vendor_prices(latest)
    return latest.select(
        F.col("trading_date").alias("date"),
        F.col(symbol).alias("stock_symbol"),
        *[c.alias(n) for n, c in cols.items()],
        wall_clock(run_ts).alias("data_ingestion_timestamp"),
    ).select(*BRONZE_COLUMNS)


def ingest_counts(batch: DataFrame) -> DataFrame:
    """Rows a load writes per symbol, counting the re-fetched last stored day."""
    return batch.groupBy("stock_symbol").agg(F.count(F.lit(1)).alias("rows_loaded"))
