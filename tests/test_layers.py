from datetime import datetime

import pytest
from pyspark.sql import functions as F

from quotelake.jobs.common import seeded_store
from quotelake.plans.incremental import refresh_gold_incremental, refresh_silver_incremental
from quotelake.plans.refresh import initialize_layers, refresh_all
from quotelake.plans.silver import refresh_silver
from quotelake.schemas import BRONZE_SCHEMA, GOLD_SCHEMA, SILVER_SCHEMA
from quotelake.sources.store import TableStore
from quotelake.sources.tables import read_table
from quotelake.sources.workspace import new_run_folder

RUN = datetime(2026, 7, 1, 6, 0, 0)
LAYERS = ["stocks", "raw_stock_data", "processed_stock_prices", "stock_analytics"]


def _cell(v):
    return "NaN" if isinstance(v, float) and v != v else v


def rows(df):
    """Rows as sorted tuples; NaN, which never equals itself, is compared as a marker."""
    data = [tuple(_cell(v) for v in r) for r in df.collect()]
    return sorted(data, key=lambda r: tuple((v is None, str(v)) for v in r))


def test_incremental_silver_matches_full_and_rewrites_only_changed_buckets(spark, sf001):
    registry = read_table(spark, sf001, "ticker_registry")
    full = seeded_store(spark, sf001, "t-full", ["raw_stock_data", "processed_stock_prices"])
    refresh_silver(full, registry)
    inc = seeded_store(spark, sf001, "t-inc", ["raw_stock_data", "processed_stock_prices"])
    refresh_silver_incremental(inc, registry)
    assert rows(inc.read("processed_stock_prices", SILVER_SCHEMA)) == rows(full.read("processed_stock_prices", SILVER_SCHEMA))

    parts_before = dict(inc.current("processed_stock_prices").parts)
    refresh_silver_incremental(inc, registry)  # nothing changed: no part is rewritten
    assert inc.current("processed_stock_prices").parts == parts_before

    # Change one registered symbol's bronze: only its bucket is rewritten.
    bronze = inc.read("raw_stock_data", BRONZE_SCHEMA)
    symbol = "KSTRB.XN"
    changed = bronze.withColumn(
        "close_price", F.when(F.col("stock_symbol") == symbol, F.col("close_price") + 1).otherwise(F.col("close_price"))
    )
    inc.write("raw_stock_data", changed)
    refresh_silver_incremental(inc, registry)
    parts_after = inc.current("processed_stock_prices").parts
    rewritten = [k for k in parts_after if parts_after[k] != parts_before.get(k)]
    assert len(rewritten) == 1
    full.write("raw_stock_data", changed)
    refresh_silver(full, registry)
    assert rows(inc.read("processed_stock_prices", SILVER_SCHEMA)) == rows(full.read("processed_stock_prices", SILVER_SCHEMA))


def test_incremental_gold_matches_full(spark, sf001):
    from quotelake.plans.gold import refresh_gold

    registry = read_table(spark, sf001, "ticker_registry")
    full = seeded_store(spark, sf001, "g-full", ["processed_stock_prices", "stock_analytics"])
    refresh_gold(full, registry)
    inc = seeded_store(spark, sf001, "g-inc", ["processed_stock_prices", "stock_analytics"])
    refresh_gold_incremental(inc, registry)
    assert rows(inc.read("stock_analytics", GOLD_SCHEMA)) == rows(full.read("stock_analytics", GOLD_SCHEMA))


def test_gold_goes_on_from_the_first_changed_date(spark, sf0001):
    """Stored averages are used, earlier rows stay, and the result is that of a full refresh to the last bit."""
    from quotelake.plans.gold import refresh_gold

    registry = read_table(spark, sf0001, "ticker_registry")
    silver = read_table(spark, sf0001, "processed_stock_prices").join(registry.select("stock_symbol"), "stock_symbol", "left_semi")
    symbol = silver.groupBy("stock_symbol").count().orderBy(F.desc("count"), "stock_symbol").first().stock_symbol
    days = [r.date for r in silver.where(F.col("stock_symbol") == symbol).orderBy("date").collect()]
    assert len(days) > 1200  # several blocks of stored averages
    own = F.col("stock_symbol") == symbol
    first = silver.where(~own | (F.col("date") < days[-3])).select(*SILVER_SCHEMA.fieldNames())
    corrected = F.when(own & (F.col("date") == days[-40]), F.col("close_price") + 1).otherwise(F.col("close_price"))
    stores = [seeded_store(spark, sf0001, f"tail-{i}", ["stock_analytics"]) for i in range(2)]
    for day, table in enumerate((first, silver.select(*SILVER_SCHEMA.fieldNames()), silver.select(*SILVER_SCHEMA.fieldNames()).withColumn("close_price", corrected))):
        for store in stores:
            store.write("processed_stock_prices", table)
        refresh_gold_incremental(stores[0], registry)
        refresh_gold(stores[1], registry)
        one, two = (rows(s.read("stock_analytics", GOLD_SCHEMA)) for s in stores)
        assert one == two
        if day:
            changed = stores[0].read("stock_analytics__changed").collect()
            assert [tuple(r) for r in changed] == [(symbol, days[-3] if day == 1 else days[-40])]
    parts = stores[0].current("stock_analytics").parts
    refresh_gold_incremental(stores[0], registry)  # nothing new: no part is rewritten
    assert stores[0].current("stock_analytics").parts == parts


def test_initialize_creates_missing_tables_only(spark, sf001):
    store = seeded_store(spark, sf001, "init", ["stocks"])
    out = {r.table_name: (r.column_names, r.row_count) for r in initialize_layers(store).collect()}
    assert out["raw_stock_data"][1] == 0 and out["stocks"][1] == 5
    assert out["processed_stock_prices"][0] == SILVER_SCHEMA.fieldNames()
    again = {r.table_name: r.row_count for r in initialize_layers(store).collect()}
    assert again == {k: v[1] for k, v in out.items()}


def _refresh(spark, folder, store, lake, **kw):
    return refresh_all(
        spark,
        store,
        read_table(spark, folder, "ticker_registry"),
        read_table(spark, folder, "vendor_bars"),
        lake,
        RUN,
        **kw,
    )


def test_refresh_is_repeatable_and_restart_equals_one_run(spark, sf0001):
    one = seeded_store(spark, sf0001, "r-one", LAYERS)
    lake_one = new_run_folder(spark, "r-one-lake")
    first = rows(_refresh(spark, sf0001, one, lake_one).published)
    tables_one = {n: rows(one.read(n)) for n in LAYERS}

    class Stop(RuntimeError):
        pass

    def stop(step):
        if step == "silver":
            raise Stop()

    two = seeded_store(spark, sf0001, "r-two", LAYERS)
    lake_two = new_run_folder(spark, "r-two-lake")
    with pytest.raises(Stop):
        _refresh(spark, sf0001, two, lake_two, after_step=stop)
    bronze_commit = two.current("raw_stock_data")
    resumed = _refresh(spark, sf0001, two, lake_two)
    assert "bronze" in resumed.steps_run
    assert two.current("raw_stock_data") == bronze_commit  # not applied twice
    assert rows(resumed.published) == first
    assert {n: rows(two.read(n)) for n in LAYERS} == tables_one

    again = _refresh(spark, sf0001, one, lake_one)
    assert rows(again.published) == first
    assert {n: rows(one.read(n)) for n in LAYERS} == tables_one


def test_store_for_missing_input_starts_empty(spark):
    store = TableStore(spark, new_run_folder(spark, "empty"))
    initialize_layers(store)
    assert store.read("stock_analytics").count() == 0


def test_daily_runs_incremental_equal_full_and_rewrite_few_parts(spark, sf0001):
    registry = read_table(spark, sf0001, "ticker_registry")
    vendor = read_table(spark, sf0001, "vendor_bars")
    early = vendor.where(F.col("landed_at") < F.lit("2026-01-01").cast("timestamp"))
    runs = [
        (early, datetime(2026, 1, 2, 6, 0, 0)),
        (vendor, datetime(2026, 7, 1, 6, 0, 0)),
        (vendor, datetime(2026, 7, 2, 6, 0, 0)),  # refetches each symbol's last day only
    ]
    stores = {}
    for mode in (True, False):
        store = seeded_store(spark, sf0001, f"runs-{mode}", LAYERS)
        lake = new_run_folder(spark, f"runs-lake-{mode}")
        for landed, ts in runs:
            if mode and ts == runs[-1][1]:
                before = dict(store.current("raw_stock_data").parts)
                silver_before = dict(store.current("processed_stock_prices").parts)
            refresh_all(spark, store, registry, landed, lake, ts, incremental=mode)
        stores[mode] = store
    for name in LAYERS:
        assert rows(stores[True].read(name)) == rows(stores[False].read(name)), name
    after = stores[True].current("raw_stock_data").parts
    kept = [y for y in before if after.get(y) == before[y]]
    assert len(kept) >= len(before) - 2, "a refetch of the last day rewrote old years of bronze"
    silver_after = stores[True].current("processed_stock_prices").parts
    assert any(silver_after.get(b) == p for b, p in silver_before.items())
