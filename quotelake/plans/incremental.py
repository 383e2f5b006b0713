"""Incremental silver and gold refreshes that match a full refresh exactly.

Change is found without reading the whole input.  Input tables are stored in parts (bronze
by calendar year, silver by symbol bucket) and every commit lists the folders of its parts,
so the parts rewritten since the last refresh are known from metadata alone.  The outputs are
stored in symbol buckets, so a refresh that touches a few symbols rewrites only their buckets and
leaves the other files in place.

*Silver.*  A symbol's silver rows depend on all of its bronze rows (gap filling looks both ways), so a
symbol whose bronze changed is cleaned over its whole history.  Each refresh keeps a fingerprint
per symbol and part (row count and an order-independent sum of row hashes) of the bronze it
consumed; the next one fingerprints only the rewritten parts and recomputes the symbols whose
fingerprint there differs, plus symbols newly registered.  The fingerprints leave out the
ingestion time, so a load that only fetched the same bars again changes nothing here.

*Gold.*  Indicators look back only.  The rewritten parts of silver are compared with what the last
refresh read, which gives the first date on which a symbol has a new or another close.  Gold is
recomputed from that date on: the averages behind MACD are carried over from the state stored at the
last refresh, and the other windows need a few hundred rows before it.  Other indicator
parameters recompute every symbol from its first row, as does a first refresh.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotelake.operators.clean import clean_bronze
from quotelake.operators.indicators import (
    DEFAULT_PARAMS,
    IndicatorParams,
    can_resume,
    ema_states,
    rows_to_resume,
    trim_warmup,
    with_indicators,
)
from quotelake.operators.merge import upsert_computed
from quotelake.schemas import BRONZE_SCHEMA, GOLD_SCHEMA, KEY, SILVER_SCHEMA
from quotelake.sources.store import WHOLE, Commit, TableStore, read_parts

BUCKETS = 64
BUCKET = "bucket"
BY_SYMBOL = ["stock_symbol", "date"]

FINGERPRINT_SCHEMA = T.StructType(
    [
        T.StructField("stock_symbol", T.StringType()),
        T.StructField("part", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("digest", T.DecimalType(38, 0)),
    ]
)
STATE_SCHEMA = T.StructType(
    [
        T.StructField("stock_symbol", T.StringType()),
        T.StructField("last_date", T.DateType()),
        T.StructField("context_date", T.DateType()),
        T.StructField("context_row", T.LongType()),
        T.StructField("block_row", T.LongType()),
        T.StructField("fast", T.DoubleType()),
        T.StructField("slow", T.DoubleType()),
        T.StructField("broken", T.BooleanType()),
    ]
)
SYMBOLS_SCHEMA = T.StructType([T.StructField("stock_symbol", T.StringType())])
PARTS_SCHEMA = T.StructType([T.StructField("part", T.StringType())])


def bucket_of(symbol: Column | str = "stock_symbol", buckets: int = BUCKETS) -> Column:
    """The storage bucket of a symbol, e.g. ``b007``."""
    symbol = F.col(symbol) if isinstance(symbol, str) else symbol
    return F.format_string("b%03d", F.pmod(F.xxhash64(symbol), F.lit(buckets)))


def all_buckets(buckets: int = BUCKETS) -> list[str]:
    return [f"b{i:03d}" for i in range(buckets)]


def part_of(commit: Commit | None) -> Column:
    """The part label of a row of the table version ``commit`` describes."""
    column = (commit.extra or {}).get("partition") if commit is not None else None
    if column == "year":
        return F.year("date").cast("string")
    if column == BUCKET:
        return bucket_of()
    return F.lit(WHOLE)


def fingerprints_of_latest(rows: DataFrame) -> DataFrame:
    """Per symbol and part: the number of keys and the sum of their last arrivals' hashes.

    Only hashes are shuffled. Where different rows of a key arrived last together, all of them count.
    The hash skips nulls; their flags tell apart values that moved between columns.
    """
    arrival = "data_ingestion_timestamp"
    columns = [c for c in rows.columns if c not in (arrival, "part")]
    row_hash = F.xxhash64(*columns, *[F.col(c).isNull() for c in columns])
    group = [*KEY, "part"]
    hashed = rows.select(*group, arrival, row_hash.alias("hash")).repartition(*KEY).distinct()
    number = T.DecimalType(38, 0)
    arrived = hashed.groupBy(*group, arrival).agg(F.sum(F.col("hash").cast(T.DecimalType(20, 0))).cast(number).alias("digest"))
    latest = arrived.groupBy(*group).agg(F.max(F.struct(arrival, "digest")).alias("last"))
    return latest.groupBy("stock_symbol", "part").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("last.digest").cast(number).alias("digest")
    )


def _write_buckets(store: TableStore, table: str, schema: T.StructType, updates: DataFrame, touched: list[str], **commit) -> Commit:
    """Merges ``updates`` into the touched buckets; a table stored whole is laid out in buckets."""
    prev = store.current(table)
    whole = prev is None or WHOLE in prev.parts
    old = store.read(table, schema) if whole else store.read_parts_of(table, touched, schema)
    old, updates = (df.withColumn(BUCKET, bucket_of()) for df in (old, updates))
    merged = upsert_computed(old, updates, arrange_by=[BUCKET, *BY_SYMBOL])
    return store.write_parts(
        table, merged, BUCKET, all_buckets() if whole else touched, sort_by=BY_SYMBOL, replace_all=whole, arranged=True, **commit
    )


def _buckets_of(symbols: DataFrame) -> list[str]:
    return sorted(r[0] for r in symbols.select(bucket_of()).distinct().collect())


def _rewritten(now: dict[str, str], seen: dict[str, str]) -> list[str]:
    """The parts that differ between two versions of a table."""
    return sorted(k for k in set(now) | set(seen) if now.get(k) != seen.get(k))


def _parts(spark, parts: dict[str, str], chosen: list[str], schema: T.StructType) -> DataFrame:
    return read_parts(spark, {k: parts[k] for k in chosen if k in parts}, schema)


def refresh_silver_incremental(store: TableStore, registry: DataFrame, *, run_id: str | None = None) -> Commit:
    """Silver refresh that recomputes only registered symbols whose bronze changed."""
    spark, table, source, step = store.spark, "processed_stock_prices", "raw_stock_data", "silver"
    state, registered_state = f"{table}__sources", f"{table}__registered"
    src = store.current(source)
    src_parts = dict(src.parts) if src is not None else {}
    seen = store.current(state)
    rewritten = _rewritten(src_parts, seen.extra["source_parts"] if seen is not None else {})

    registered = registry.select("stock_symbol").distinct()
    rows = _parts(spark, src_parts, rewritten, BRONZE_SCHEMA).join(registered, "stock_symbol", "left_semi")
    fresh = fingerprints_of_latest(rows.withColumn("part", part_of(src))).select(*FINGERPRINT_SCHEMA.fieldNames())
    fresh = store.staged(f"{table}__fresh", fresh, step=step)
    if seen is None:
        # No earlier refresh: every registered symbol is recomputed.
        changed = registered
        pending = f"{table}__fresh"
        touched = all_buckets()
    else:
        stored = store.read(state, FINGERPRINT_SCHEMA)
        rewritten_parts = spark.createDataFrame([(k,) for k in rewritten], PARTS_SCHEMA)
        stored_fresh = stored.join(rewritten_parts, "part", "left_semi")
        keys = ["stock_symbol", "part", "rows", "digest"]
        changed = (
            fresh.join(stored_fresh, keys, "left_anti")
            .select("stock_symbol")
            .unionByName(stored_fresh.join(fresh, ["stock_symbol", "part"], "left_anti").select("stock_symbol"))
            .unionByName(registered.join(store.read(registered_state, SYMBOLS_SCHEMA), "stock_symbol", "left_anti"))
            .join(registered, "stock_symbol", "left_semi")
            .distinct()
        )
        changed = store.staged(f"{table}__changed", changed, step=step)
        pending = f"{table}__pending"
        store.write(pending, stored.join(rewritten_parts, "part", "left_anti").unionByName(fresh), step=step)
        touched = _buckets_of(changed)

    inputs = store.read(source, BRONZE_SCHEMA).join(changed, "stock_symbol", "left_semi")
    commit = _write_buckets(store, table, SILVER_SCHEMA, clean_bronze(inputs), touched, run_id=run_id, step=step)
    # The state is committed after the table: a stop in between only repeats work.
    store.write(registered_state, registered, run_id=run_id, step=step)
    pending_path = store.current(pending).parts[WHOLE]
    store.adopt(state, pending_path, run_id=run_id, step=step, extra={"source_parts": src_parts})
    return commit


def first_changed_dates(silver: DataFrame, before: DataFrame) -> DataFrame:
    """Per symbol (stock_symbol, first_date) the earliest date that is new or has another close."""
    old = before.select("date", "stock_symbol", F.struct("close_price").alias("old"))
    differs = F.col("old").isNull() | ~F.col("close_price").eqNullSafe(F.col("old.close_price"))
    return silver.join(old, KEY, "left").where(differs).groupBy("stock_symbol").agg(F.min("date").alias("first_date"))


def refresh_gold_incremental(
    store: TableStore,
    registry: DataFrame,
    params: IndicatorParams = DEFAULT_PARAMS,
    *,
    run_id: str | None = None,
) -> Commit:
    """Gold refresh that recomputes each registered symbol from its first changed date on."""
    spark, table, source, step = store.spark, "stock_analytics", "processed_stock_prices", "gold"
    state, registered_state = f"{table}__averages", f"{table}__registered"
    src = store.current(source)
    src_parts = dict(src.parts) if src is not None else {}
    seen = store.current(state)
    if seen is not None and seen.extra["settings"] != repr(params):
        seen = None
    registered = registry.select("stock_symbol").distinct()
    silver = store.read(source, SILVER_SCHEMA)
    start = F.lit("0001-01-01").cast("date").alias("first_date")
    if seen is None:
        changed, states, touched = registered.select("stock_symbol", start), spark.createDataFrame([], STATE_SCHEMA), all_buckets()
    else:
        seen_parts, states = seen.extra["source_parts"], store.read(state, STATE_SCHEMA)
        rewritten = _rewritten(src_parts, seen_parts)
        now, before = (_parts(spark, parts, rewritten, SILVER_SCHEMA) for parts in (src_parts, seen_parts))
        new = registered.join(store.read(registered_state, SYMBOLS_SCHEMA), "stock_symbol", "left_anti")
        dates = first_changed_dates(now, before).join(registered, "stock_symbol", "left_semi").unionByName(new.select("stock_symbol", start))
        changed = store.staged(f"{table}__changed", dates.groupBy("stock_symbol").agg(F.min("first_date").alias("first_date")), step=step)
        touched = _buckets_of(changed)
        if WHOLE not in src_parts:
            silver = _parts(spark, src_parts, touched, SILVER_SCHEMA)

    rows = rows_to_resume(silver, changed, states if can_resume(params) else states.limit(0))
    gold = trim_warmup(with_indicators(rows, params, resumed=True)).join(changed, "stock_symbol").where("date >= first_date")
    commit = _write_buckets(store, table, GOLD_SCHEMA, gold.drop("first_date"), touched, run_id=run_id, step=step)
    # The state is committed after the table: a stop in between only repeats work.
    kept = states.join(changed, "stock_symbol", "left").where("first_date is null or last_date < first_date").select(*states.columns)
    later = ema_states(rows, params, resumed=True) if can_resume(params) else states.limit(0)
    made = kept.unionByName(later).dropDuplicates(["stock_symbol", "block_row"])
    store.write(f"{state}__pending", made.select(*STATE_SCHEMA.fieldNames()), step=step)
    store.write(registered_state, registered, run_id=run_id, step=step)
    pending_path = store.current(f"{state}__pending").parts[WHOLE]
    store.adopt(state, pending_path, run_id=run_id, step=step, extra={"source_parts": src_parts, "settings": repr(params)})
    return commit
