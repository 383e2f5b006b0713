"""Loading vendor files into bronze continuously, as they land.

The landing folder is read as a file stream with the declared vendor schema.  Each
micro-batch is merged into bronze by key (``foreachBatch``), and the stream ends with the
bronze that one batch load over all the files would give:

* only registered symbols are loaded, cut at each symbol's high-water mark as it was when the
  stream started, or at the default start date;
* per ``(date, symbol)`` the copy with the greatest ``(landed_at, source_file, line_no)``
  wins, whatever order the files arrive in;
* a symbol with any unreadable date adds nothing: when a bad row arrives later, the keys the
  symbol had already loaded are given back their starting rows.

State lives in the table store next to bronze, so a restart from the stream checkpoint
resumes without loss.  Every step of a micro-batch is an idempotent merge and its commits are
tagged with the batch id, so a micro-batch replayed after a failure has no double effect.
Bronze is stored by calendar year and each micro-batch rewrites only the years it touches.
"""

from __future__ import annotations

import json
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from quotelake.operators.ingest import (
    DEFAULT_START,
    high_water_marks,
    incremental_cut,
    latest_landed,
    restrict_to_registry,
    vendor_prices,
    with_trading_date,
)
from quotelake.functions.dates import wall_clock
from quotelake.operators.merge import upsert_by_key
from quotelake.plans.bronze import store_by_year
from quotelake.schemas import BRONZE_COLUMNS, BRONZE_SCHEMA, KEY, LANDING_ORDER, REQUIRED_VENDOR_COLUMNS, VENDOR_SCHEMA
from quotelake.sources import fs
from quotelake.sources.store import TableStore

BRONZE = "raw_stock_data"
BASE = "stream_base"  # bronze as it was when the stream started
MARKS = "stream_marks"
ARRIVALS = "stream_arrivals"  # winning landed row per arrived key, with its batch time
REJECTED = "stream_rejected"
REFUSED = "refused_files"  # landed files without a needed column
STAGED = "stream_batch_rows"  # rows a micro-batch changes
STAGED_REJECTED = "stream_batch_rejected"  # symbols a micro-batch newly rejects

_KEY_V = ["symbol", "trading_date"]
_REJECTED_SCHEMA = T.StructType([T.StructField("symbol", T.StringType())])


def prepare(
    store: TableStore, bronze: DataFrame, *, default_start: date = DEFAULT_START
) -> None:
    """Records the starting bronze and its high-water marks (once per stream).

    Bronze is laid out by year (one write); the stream's record of the starting rows refers
    to the same folders instead of copying them, as table versions are never modified.
    """
    if store.exists(MARKS):
        return
    start = store_by_year(store, BRONZE, bronze.select(*BRONZE_COLUMNS))
    store.adopt_parts(BASE, start.parts, step="start", extra=start.extra)
    store.write(MARKS, high_water_marks(store.read(BASE, BRONZE_SCHEMA)))


def _arrivals_schema() -> T.StructType:
    fields = [T.StructField("trading_date", T.DateType())] + list(VENDOR_SCHEMA.fields)
    fields.append(T.StructField("batch_ts", T.TimestampNTZType()))
    return T.StructType(fields)


def _stage_delta(
    store: TableStore,
    batch: DataFrame,
    tag: str,
    registry: DataFrame,
    batch_ts: datetime,
    default_start: date,
) -> None:
    """Writes what one micro-batch changes, computed against the state before the batch:
    the winning rows that beat the held ones, and the symbols it newly rejects."""
    candidates = with_trading_date(restrict_to_registry(batch, registry))
    rejected_before = store.read(REJECTED, _REJECTED_SCHEMA)
    newly_rejected = (
        candidates.where(F.col("trading_date").isNull())
        .select("symbol")
        .distinct()
        .join(rejected_before, "symbol", "left_anti")
    )
    store.write(STAGED_REJECTED, newly_rejected, step=tag)
    rejected = rejected_before.unionByName(store.read(STAGED_REJECTED, _REJECTED_SCHEMA))
    readable = candidates.where(F.col("trading_date").isNotNull())
    winners = latest_landed(incremental_cut(readable, store.read(MARKS), default_start))
    # Only the years this micro-batch brings can hold a copy it competes with.
    years = [str(y) for y in _years(winners.select(F.col("trading_date").alias("date")))]
    held = store.read_parts_of(ARRIVALS, years, _arrivals_schema()).select(
        *_KEY_V, F.struct(*LANDING_ORDER).alias("__held")
    )
    changed = (
        winners.join(rejected, "symbol", "left_anti")
        .join(held, _KEY_V, "left")
        .where(F.col("__held").isNull() | (F.struct(*LANDING_ORDER) > F.col("__held")))
        .withColumn("batch_ts", wall_clock(batch_ts))
        .select(*_arrivals_schema().fieldNames())
    )
    store.write(STAGED, changed, step=tag)


def apply_batch(
    store: TableStore,
    batch: DataFrame,
    batch_id: int,
    registry: DataFrame,
    batch_ts: datetime,
    default_start: date = DEFAULT_START,
    stream: str = "",
) -> None:
    """Merges one micro-batch of landed rows into bronze.

    The batch's delta is staged first; bronze and then the stream state are updated from
    it.  Each commit carries the stream's and the batch's id, so a batch replayed after a
    failure resumes where it stopped and applies nothing twice, while a stream with a new
    checkpoint, which counts its batches anew, loses none.
    """
    tag = f"batch-{stream}-{batch_id}"

    def done(name: str) -> bool:
        c = store.current(name)
        return c is not None and c.step == tag

    if done(ARRIVALS):
        return
    if not done(STAGED):
        _stage_delta(store, batch, tag, registry, batch_ts, default_start)
    changed = store.read(STAGED, _arrivals_schema())
    newly_rejected = store.read(STAGED_REJECTED, _REJECTED_SCHEMA)
    if newly_rejected.isEmpty():
        given_back = store.spark.createDataFrame([], "date date, stock_symbol string")
    else:
        given_back = (
            store.read(ARRIVALS, _arrivals_schema())
            .join(newly_rejected, "symbol", "left_semi")
            .select(F.col("trading_date").alias("date"), F.col("symbol").alias("stock_symbol"))
        )
    given_back = store.staged(f"{STAGED}__given_back", given_back, step=tag)

    if not done(BRONZE):
        added = changed.select(
            F.col("trading_date").alias("date"),
            F.col("symbol").alias("stock_symbol"),
            *[c.alias(n) for n, c in vendor_prices(changed).items()],
            F.col("batch_ts").alias("data_ingestion_timestamp"),
        )
        years = _years(added.select("date").unionByName(given_back.select("date")))
        old = store.read_parts_of(BRONZE, [str(y) for y in years], BRONZE_SCHEMA)
        restored = store.read(BASE, BRONZE_SCHEMA).join(given_back, KEY, "left_semi")
        merged = upsert_by_key(old.join(given_back, KEY, "left_anti"), added, KEY).unionByName(restored)
        store.write_years(BRONZE, merged, years, step=tag, sort_by=["stock_symbol", "date"])

    if not done(REJECTED):
        rejected = store.read(REJECTED, _REJECTED_SCHEMA).unionByName(newly_rejected).distinct()
        store.write(REJECTED, rejected, step=tag)
    # The arrivals are kept by year of the bar: only the years touched here are rewritten.
    touched = _years(changed.select(F.col("trading_date").alias("date")).unionByName(given_back.select("date")))
    keys = [str(y) for y in touched]
    new_arrivals = (
        store.read_parts_of(ARRIVALS, keys, _arrivals_schema())
        .join(changed.select(*_KEY_V), _KEY_V, "left_anti")
        .join(newly_rejected, "symbol", "left_anti")
        .unionByName(changed)
    )
    store.write_years(ARRIVALS, new_arrivals, touched, date_column="trading_date", step=tag)


def _years(df: DataFrame) -> list[int]:
    """Distinct calendar years of the ``date`` column (a short list)."""
    return sorted(r[0] for r in df.select(F.year("date")).distinct().collect())


def with_own_columns(store: TableStore, batch: DataFrame, fmt: str, tag: str) -> DataFrame:
    """The rows of a micro-batch (with ``file_path``) whose file has every needed column.

    The stream's declared schema reads an absent column as NULL, so each file's own columns are looked
    at. Files that lack a needed one are recorded in the table ``refused_files``; where the adjusted close
    is absent, the close takes its place.
    """
    spark, found = store.spark, []
    for (path,) in batch.select("file_path").distinct().collect():  # the few files of a micro-batch
        own = spark.read.format(fmt).load(path).columns
        found.append((path, [c for c in REQUIRED_VENDOR_COLUMNS if c not in own], "vendor_adj_close" in own))
    files = spark.createDataFrame(found, "file_path string, lacks array<string>, adjusted boolean")
    if any(lacks for _, lacks, _ in found):
        refused = files.where(F.size("lacks") > 0).select("file_path", "lacks")
        before = store.read(REFUSED, refused.schema)
        store.write(REFUSED, before.unionByName(refused).distinct(), step=tag)
    close = F.when(F.col("adjusted"), F.col("vendor_adj_close")).otherwise(F.col("vendor_close"))
    kept = batch.join(F.broadcast(files), "file_path").where(F.size("lacks") == 0)
    return kept.withColumn("vendor_adj_close", close).select(*[c for c in batch.columns if c != "file_path"])


def start_bronze_stream(
    spark: SparkSession,
    store: TableStore,
    registry: DataFrame,
    landing: str,
    checkpoint: str,
    *,
    default_start: date = DEFAULT_START,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    clock=datetime.now,
) -> StreamingQuery:
    """Starts the stream over the landing folder; ``prepare`` must have run once."""
    reader = spark.readStream.schema(VENDOR_SCHEMA).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    landed = reader.load(landing).select("*", F.col("_metadata.file_path").alias("file_path"))

    def each(batch: DataFrame, batch_id: int) -> None:
        # Spark writes the stream's id to the checkpoint before the first batch.
        stream = json.loads(fs.read_text(spark, f"{checkpoint}/metadata"))["id"]
        batch = with_own_columns(store, batch, fmt, f"files-{stream}-{batch_id}")
        apply_batch(store, batch, batch_id, registry, clock().replace(microsecond=0), default_start, stream)

    writer = landed.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
