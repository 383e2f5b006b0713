"""Streaming jobs over small landed files built here (all prices and symbols are made up)."""

import os
import tempfile
from datetime import date, datetime

import pandas as pd

from quotelake.operators.merge import upsert_by_key
from quotelake.plans.bronze import plan_batch
from quotelake.schemas import BRONZE_SCHEMA, GOLD_SCHEMA, VENDOR_SCHEMA
from quotelake.sources.store import TableStore
from quotelake.streaming import alerts, bronze_stream
from quotelake.streaming.alerts import cross_events

RUN = datetime(2026, 7, 1, 6, 0, 0)
REGISTRY_DDL = "entry_no long, company_name string, stock_symbol string"


def landed(spark, rows):
    """rows: (symbol, vendor_date, close, source_file, line_no, landed_at)."""
    return spark.createDataFrame(
        [(s, d, c, c, c, c, c, 10, 0.0, 0.0, f, n, t) for s, d, c, f, n, t in rows], VENDOR_SCHEMA
    )


def bronze_rows(spark, rows):
    return spark.createDataFrame(
        [(d, s, c, c, c, c, c, 10, datetime(2024, 1, 1)) for d, s, c in rows], BRONZE_SCHEMA
    )


CHUNKS = [
    [
        ("A", "2024-01-03 00:00:00+05:30", 3.5, "landing/dt=2024-01-04/A.csv", 1, datetime(2024, 1, 4, 1)),
        ("A", "2024-01-04 00:00:00+05:30", 4.0, "landing/dt=2024-01-04/A.csv", 2, datetime(2024, 1, 4, 1)),
        ("B", "2023-12-29 00:00:00+03:00", 9.5, "landing/dt=2024-01-04/B.csv", 1, datetime(2024, 1, 4, 1)),
        ("B", "2024-01-02 00:00:00+03:00", 9.9, "landing/dt=2024-01-04/B.csv", 2, datetime(2024, 1, 4, 1)),
        ("C", "2024-01-05 00:00:00+05:30", 1.0, "landing/dt=2024-01-05/C.csv", 1, datetime(2024, 1, 5, 1)),
        ("X", "2024-01-05 00:00:00+05:30", 1.0, "landing/dt=2024-01-05/X.csv", 1, datetime(2024, 1, 5, 1)),
    ],
    [
        # A later file restates 2024-01-04; an old redelivery of the same day loses to it.
        ("A", "2024-01-04 00:00:00+05:30", 4.2, "landing/dt=2024-01-06/A.csv", 1, datetime(2024, 1, 6, 1)),
        ("A", "2024-01-04 00:00:00+05:30", 3.9, "landing/dt=2024-01-03/A.csv", 9, datetime(2024, 1, 3, 1)),
        # A deliberately unreadable date: B is rejected after its rows were loaded.
        ("B", "31/12/2025", 9.0, "landing/dt=2024-01-06/B.csv", 1, datetime(2024, 1, 6, 1)),
        ("C", "2019-12-31 00:00:00+05:30", 1.0, "landing/dt=2024-01-06/C.csv", 1, datetime(2024, 1, 6, 1)),
    ],
    [
        ("A", "2024-01-05 00:00:00+05:30", 5.0, "landing/dt=2024-01-07/A.csv", 1, datetime(2024, 1, 7, 1)),
        ("A", "2024-01-05 00:00:00+05:30", 5.0, "landing/dt=2024-01-07/A.csv", 1, datetime(2024, 1, 7, 1)),
    ],
]


def _without_ts(df):
    return sorted(tuple(r) for r in df.drop("data_ingestion_timestamp").collect())


def test_stream_ends_as_one_batch_load_and_gives_back_rejected_keys(spark):
    root = tempfile.mkdtemp(prefix="quotelake-stream-")
    registry = spark.createDataFrame([(1, "A Bank", "A"), (2, "B Bank", "B"), (3, "C Bank", "C")], REGISTRY_DDL)
    start = bronze_rows(
        spark,
        [(date(2024, 1, 2), "A", 2.0), (date(2024, 1, 3), "A", 3.0), (date(2023, 12, 29), "B", 9.0), (date(2023, 12, 29), "B", 9.0)],
    )
    store = TableStore(spark, os.path.join(root, "store"))
    bronze_stream.prepare(store, start)
    landing = os.path.join(root, "landing")
    for i, chunk in enumerate(CHUNKS):
        landed(spark, chunk).coalesce(1).write.parquet(os.path.join(root, f"staging-{i}"))
        staged = [f for f in os.listdir(os.path.join(root, f"staging-{i}")) if f.endswith(".parquet")]
        os.makedirs(landing, exist_ok=True)
        os.rename(os.path.join(root, f"staging-{i}", staged[0]), os.path.join(landing, f"chunk-{i}.parquet"))
        q = bronze_stream.start_bronze_stream(
            spark, store, registry, landing, os.path.join(root, "checkpoint"), max_files_per_trigger=1, clock=lambda: RUN
        )
        q.awaitTermination(300)

    streamed = store.read(bronze_stream.BRONZE, BRONZE_SCHEMA)
    everything = landed(spark, [r for chunk in CHUNKS for r in chunk])
    batch = plan_batch(everything, registry, start, RUN).rows
    expected = upsert_by_key(start, batch)
    assert _without_ts(streamed) == _without_ts(expected)
    got = {(r.stock_symbol, r.date): r.close_price for r in streamed.collect()}
    assert got[("A", date(2024, 1, 4))] == 4.2
    assert got[("B", date(2023, 12, 29))] == 9.0 and ("B", date(2024, 1, 2)) not in got
    assert sum(1 for r in streamed.collect() if r.stock_symbol == "B") == 2  # repeats given back
    assert ("X", date(2024, 1, 5)) not in got


def test_replayed_micro_batch_has_no_double_effect(spark):
    root = tempfile.mkdtemp(prefix="quotelake-replay-")
    registry = spark.createDataFrame([(1, "A Bank", "A")], REGISTRY_DDL)
    store = TableStore(spark, os.path.join(root, "store"))
    bronze_stream.prepare(store, bronze_rows(spark, [(date(2024, 1, 2), "A", 2.0)]))
    batch = landed(spark, CHUNKS[0])
    bronze_stream.apply_batch(store, batch, 0, registry, RUN)
    once = _without_ts(store.read(bronze_stream.BRONZE, BRONZE_SCHEMA))
    commit = store.current(bronze_stream.BRONZE)
    bronze_stream.apply_batch(store, batch, 0, registry, RUN)
    assert store.current(bronze_stream.BRONZE) == commit
    assert _without_ts(store.read(bronze_stream.BRONZE, BRONZE_SCHEMA)) == once


def test_cross_events_use_the_spread_before_the_batch():
    rows = pd.DataFrame(
        {
            "date": [date(2024, 1, d) for d in (2, 3, 4)],
            "stock_symbol": ["S"] * 3,
            "ma50": [1.0, 2.0, 1.0],
            "ma200": [1.5, 1.5, 1.0],
        }
    )
    ev = cross_events(rows, previous_spread=0.2)
    assert list(ev["event"]) == ["death", "golden"]
    first_ever = cross_events(rows, previous_spread=None)
    assert list(first_ever["event"]) == ["golden"]


def test_alert_stream_across_restarts(spark):
    root = tempfile.mkdtemp(prefix="quotelake-alerts-")
    days = [date(2024, 1, d) for d in range(2, 12)]
    spreads = [-1, 1, 1, -1, 0, 1, 0, -1, -1, 2]
    rows = [(d, "S", None, 10.0 + s, 10.0, None, None, None) for d, s in zip(days, spreads)]
    gold = spark.createDataFrame(rows, GOLD_SCHEMA)
    folder = os.path.join(root, "gold")
    for i, part in enumerate([gold.where(gold.date < date(2024, 1, 6)), gold.where(gold.date >= date(2024, 1, 6))]):
        part.coalesce(1).write.parquet(os.path.join(root, f"staging-{i}"))
        f = [n for n in os.listdir(os.path.join(root, f"staging-{i}")) if n.endswith(".parquet")][0]
        os.makedirs(folder, exist_ok=True)
        os.rename(os.path.join(root, f"staging-{i}", f), os.path.join(folder, f"part-{i}.parquet"))
        q = alerts.start_alert_stream(spark, folder, os.path.join(root, "alerts"), os.path.join(root, "cp"))
        q.awaitTermination(300)
    got = sorted((r.date, r.event) for r in alerts.read_alerts(spark, os.path.join(root, "alerts")).collect())
    assert got == [
        (date(2024, 1, 3), "golden"),
        (date(2024, 1, 5), "death"),
        (date(2024, 1, 7), "golden"),
        (date(2024, 1, 9), "death"),
        (date(2024, 1, 11), "golden"),
    ]


def test_stream_looks_at_each_file_s_own_columns(spark):
    root = tempfile.mkdtemp(prefix="quotelake-columns-")
    registry = spark.createDataFrame([(1, "A Bank", "A")], REGISTRY_DDL)
    store = TableStore(spark, os.path.join(root, "store"))
    bronze_stream.prepare(store, bronze_rows(spark, [(date(2024, 1, 1), "A", 2.0)]))
    landing = os.path.join(root, "landing")
    whole = landed(spark, [("A", f"2024-01-0{d} 00:00:00+05:30", float(d), "f", d, datetime(2024, 1, 9)) for d in (2, 3)])
    whole.where("line_no = 2").drop("vendor_adj_close").coalesce(1).write.parquet(landing)
    whole.where("line_no = 3").drop("vendor_open").coalesce(1).write.mode("append").parquet(landing)
    q = bronze_stream.start_bronze_stream(spark, store, registry, landing, os.path.join(root, "checkpoint"), clock=lambda: RUN)
    q.awaitTermination(300)
    got = {r.date.day: r for r in store.read(bronze_stream.BRONZE, BRONZE_SCHEMA).collect()}
    assert set(got) == {1, 2} and got[2].adjusted_close == got[2].close_price == 2.0
    assert [r.lacks for r in store.read(bronze_stream.REFUSED).collect()] == [["vendor_open"]]
