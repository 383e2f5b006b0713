"""Loading landed vendor bars into bronze.

A load is one plan over all symbols: keep registered symbols, reject symbols with an
unreadable date (their rows go to a quarantine table), cut each symbol at its high-water
mark, keep the latest landed copy of each bar, then merge the batch into bronze by key.

The batch is written once as its own table before the merge.  That cuts the lineage, so
the merge, the per-symbol counts and the quarantine report read the same rows, and a lost
executor re-reads the batch instead of recomputing it from the landing area.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.operators.ingest import (
    DEFAULT_START,
    high_water_marks,
    incremental_cut,
    ingest_counts,
    isolate_bad_symbols,
    latest_landed,
    restrict_to_registry,
    to_bronze_rows,
    with_trading_date,
)
from quotelake.operators.merge import upsert_by_key
from quotelake.schemas import BRONZE_SCHEMA, KEY
from quotelake.sources.store import Commit, TableStore
from quotelake.sources.tables import check_vendor_columns

BRONZE = "raw_stock_data"
BY_SYMBOL = ["stock_symbol", "date"]
BATCH = "bronze_batch"
QUARANTINE = "quarantine"


@dataclass
class BronzeBatch:
    rows: DataFrame  # one bronze row per batch key
    quarantined: DataFrame  # landed rows of rejected symbols, with a reason
    summary: DataFrame  # per landed symbol: rows, bad_rows, accepted


def plan_batch(
    vendor: DataFrame,
    registry: DataFrame,
    bronze: DataFrame | None,
    run_ts: datetime,
    default_start: date = DEFAULT_START,
) -> BronzeBatch:
    """The bronze rows one load writes.  ``bronze`` None plans a first (full) load.

    Rejection looks at every landed row of a symbol (two narrow columns).  The candidate
    rows are read with a literal lower bound on the date text: the earliest start of any
    registered symbol.  A readable date text begins with its ISO date, so the bound keeps
    every candidate, and as a plain string comparison it reaches the Parquet scan, where
    the statistics of old landing files let whole row groups be skipped.
    """
    check_vendor_columns(vendor)
    iso = isolate_bad_symbols(with_trading_date(restrict_to_registry(vendor, registry)))
    marks = high_water_marks(bronze) if bronze is not None else None
    start = earliest_start(registry, marks, default_start)
    # A symbol delivered again and again shrinks to one row per bar before any join on symbols.
    dated = with_trading_date(vendor.where(F.col("vendor_date") >= F.lit(start.isoformat())))
    dated = dated.drop("vendor_date", "dividends", "stock_splits")  # bronze has none of them
    bars = restrict_to_registry(latest_landed(dated.where("trading_date is not null")), registry)
    rejected = iso.summary.where("not accepted").select("symbol")
    cut = incremental_cut(bars.join(rejected, "symbol", "left_anti"), marks, default_start)
    rows = to_bronze_rows(cut, run_ts)
    quarantined = iso.quarantined.select(
        "symbol", "source_file", "line_no", F.col("vendor_date").alias("date_text"), "reason"
    )
    return BronzeBatch(rows, quarantined, iso.summary)


def earliest_start(registry: DataFrame, marks: DataFrame | None, default_start: date = DEFAULT_START) -> date:
    """The earliest date any registered symbol loads from (one small aggregate)."""
    if marks is None:
        return default_start
    starts = registry.select(F.col("stock_symbol").alias("symbol")).distinct().join(marks, "symbol", "left")
    first = starts.agg(F.min(F.coalesce(F.col("latest_date"), F.lit(default_start)))).first()[0]
    return default_start if first is None else first


@dataclass
class BronzeLoad:
    commit: Commit
    batch: DataFrame
    counts: DataFrame
    quarantined: DataFrame


def _stage_batch(store: TableStore, batch: BronzeBatch, run_id: str | None) -> tuple[DataFrame, DataFrame]:
    store.write(QUARANTINE, batch.quarantined, run_id=run_id, step="quarantine")
    store.write(BATCH, batch.rows, run_id=run_id, step="batch", cluster_by=KEY)
    return store.read(BATCH, BRONZE_SCHEMA), store.read(QUARANTINE)


def load_bronze(
    store: TableStore,
    vendor: DataFrame,
    registry: DataFrame,
    run_ts: datetime,
    default_start: date = DEFAULT_START,
    *,
    run_id: str | None = None,
    full_reload: bool = False,
    late_rows: bool = False,
) -> BronzeLoad:
    """Incremental (or, with ``full_reload``, first) load of bronze; writes a new version.

    With ``late_rows`` every symbol is loaded from ``default_start``, not from its latest stored date,
    so late corrections and missed deliveries replace or complete the stored rows.
    """
    current = None if full_reload else store.read(BRONZE, BRONZE_SCHEMA)
    batch = plan_batch(vendor, registry, None if late_rows else current, run_ts, default_start)
    rows, quarantined = _stage_batch(store, batch, run_id)
    new_bronze = rows if full_reload else upsert_by_key(current, rows, KEY)
    commit = store.write(BRONZE, new_bronze, run_id=run_id, step="bronze")
    return BronzeLoad(commit, rows, ingest_counts(rows), quarantined)


def load_bronze_by_year(
    store: TableStore,
    vendor: DataFrame,
    registry: DataFrame,
    run_ts: datetime,
    default_start: date = DEFAULT_START,
    *,
    run_id: str | None = None,
    table: str = BRONZE,
) -> BronzeLoad:
    """Incremental load of a bronze stored by calendar year: only the years the batch
    touches are rewritten; the other years keep their files.  A bronze still stored as one
    folder is laid out by year in the same commit (a one-time full rewrite)."""
    current = store.read(table, BRONZE_SCHEMA)
    batch = plan_batch(vendor, registry, current, run_ts, default_start)
    rows, quarantined = _stage_batch(store, batch, run_id)
    prev = store.current(table)
    relayout = prev is None or not prev.partitioned
    if relayout:
        merged = upsert_by_key(current, rows, KEY)
        years = _years(current.select("date").unionByName(rows.select("date")))
    else:
        years = _years(rows)
        touched = store.read_parts_of(table, [str(y) for y in years], BRONZE_SCHEMA)
        merged = upsert_by_key(touched, rows, KEY)
    commit = store.write_years(
        table, merged, years, run_id=run_id, step="bronze", sort_by=BY_SYMBOL, replace_all=relayout
    )
    return BronzeLoad(commit, rows, ingest_counts(rows), quarantined)


def _years(df: DataFrame) -> list[int]:
    """Distinct calendar years of ``df`` (a short list: one entry per year)."""
    return sorted(r[0] for r in df.select(F.year("date")).distinct().collect())


def store_by_year(store: TableStore, table: str, df: DataFrame) -> Commit:
    """Writes ``df`` as a year-partitioned table (every year present gets a folder)."""
    return store.write_years(table, df, _years(df), step="layout", sort_by=BY_SYMBOL, replace_all=True)
