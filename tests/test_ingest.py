from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from quotelake.functions import trading_date
from quotelake.operators import ingest as ops
from quotelake.plans.bronze import plan_batch
from quotelake.schemas import BRONZE_SCHEMA, VENDOR_SCHEMA
from quotelake.sources.tables import VendorSchemaError, check_vendor_columns

RUN = datetime(2026, 7, 1, 6, 0, 0)


def vendor(spark, rows):
    """rows: (symbol, vendor_date, close, source_file, line_no, landed_at)."""
    full = [
        (s, d, c, c, c, c, c, 100, 0.0, 0.0, f, n, t)
        for s, d, c, f, n, t in rows
    ]
    return spark.createDataFrame(full, VENDOR_SCHEMA)


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2024-01-02 00:00:00+05:30", date(2024, 1, 2)),
        ("2024-01-02 00:00:00+03:00", date(2024, 1, 2)),
        ("2024-02-29", date(2024, 2, 29)),
        ("2025-02-30 00:00:00+05:30", None),
        ("2025-13-01", None),
        ("31/12/2025", None),
        ("N/A", None),
        ("null", None),
        ("", None),
        (None, None),
    ],
)
def test_trading_date_is_the_written_date(spark, text, expected):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(trading_date("t").alias("d")).first().d == expected


def test_isolation_rejects_whole_symbol(spark):
    t = datetime(2024, 1, 5)
    df = vendor(
        spark,
        [
            ("BAD", "2024-01-02 00:00:00+05:30", 1.0, "f1", 1, t),
            ("BAD", "31/12/2025", 1.0, "f1", 2, t),
            ("OK", "2024-01-02 00:00:00+05:30", 1.0, "f2", 1, t),
        ],
    )
    iso = ops.isolate_bad_symbols(ops.with_trading_date(df))
    summary = {r.symbol: (r.rows, r.bad_rows, r.accepted) for r in iso.summary.collect()}
    assert summary == {"BAD": (2, 1, False), "OK": (1, 0, True)}
    assert [r.symbol for r in iso.accepted.collect()] == ["OK"]
    reasons = sorted(r.reason for r in iso.quarantined.collect())
    assert reasons == ["symbol_rejected", "unreadable_date"]


def test_incremental_cut_keeps_mark_day_and_default_start(spark):
    t = datetime(2024, 1, 5)
    df = ops.with_trading_date(
        vendor(
            spark,
            [
                ("A", "2024-01-01", 1.0, "f", 1, t),
                ("A", "2024-01-02", 1.0, "f", 2, t),
                ("A", "2024-01-03", 1.0, "f", 3, t),
                ("NEW", "2019-12-31", 1.0, "g", 1, t),
                ("NEW", "2020-01-01", 1.0, "g", 2, t),
            ],
        )
    )
    marks = spark.createDataFrame([("A", date(2024, 1, 2))], "symbol string, latest_date date")
    got = sorted((r.symbol, r.trading_date) for r in ops.incremental_cut(df, marks, date(2020, 1, 1)).collect())
    assert got == [("A", date(2024, 1, 2)), ("A", date(2024, 1, 3)), ("NEW", date(2020, 1, 1))]


def test_latest_landed_copy_wins(spark):
    df = ops.with_trading_date(
        vendor(
            spark,
            [
                ("A", "2024-01-02", 1.0, "landing/dt=1/A.csv", 5, datetime(2024, 1, 2, 8)),
                ("A", "2024-01-02", 2.0, "landing/dt=2/A.csv", 1, datetime(2024, 1, 3, 8)),
                ("A", "2024-01-02", 2.0, "landing/dt=2/A.csv", 1, datetime(2024, 1, 3, 8)),
            ],
        )
    )
    rows = ops.latest_landed(df).collect()
    assert len(rows) == 1 and rows[0].vendor_close == 2.0


def test_adjusted_close_fallback_only_for_absent_column(spark):
    df = spark.createDataFrame([(10.0, None), (11.0, 9.0)], "close_price double, adjusted_close double")
    kept = ops.adjusted_close_fallback(df)
    assert [r.adjusted_close for r in kept.collect()] == [None, 9.0]
    filled = ops.adjusted_close_fallback(df.drop("adjusted_close"))
    assert [r.adjusted_close for r in filled.collect()] == [10.0, 11.0]


def test_vendor_schema_check_raises_before_any_write(spark):
    df = spark.createDataFrame([("A", "2024-01-02")], "symbol string, vendor_date string")
    with pytest.raises(VendorSchemaError):
        check_vendor_columns(df)


def test_two_incremental_loads_equal_one_full_load(spark):
    from quotelake.operators.merge import upsert_by_key

    t1, t2 = datetime(2024, 1, 3), datetime(2024, 1, 6)
    first = [("A", f"2024-01-0{d}", float(d), "f1", d, t1) for d in (1, 2, 3)]
    # The second file refetches the last stored day with another close.
    second = [("A", f"2024-01-0{d}", float(d) + 0.5, "f2", d, t2) for d in (3, 4, 5)]
    registry = spark.createDataFrame([(1, "A Bank", "A")], "entry_no long, company_name string, stock_symbol string")
    empty = spark.createDataFrame([], BRONZE_SCHEMA)
    b1 = plan_batch(vendor(spark, first), registry, empty, RUN, date(2020, 1, 1)).rows
    bronze1 = upsert_by_key(empty, b1)
    b2 = plan_batch(vendor(spark, first + second), registry, bronze1, RUN, date(2020, 1, 1)).rows
    two = sorted(tuple(r) for r in upsert_by_key(bronze1, b2).collect())
    one = sorted(tuple(r) for r in plan_batch(vendor(spark, first + second), registry, None, RUN, date(2020, 1, 1)).rows.collect())
    assert two == one
    assert [r[5] for r in one] == [1.0, 2.0, 3.5, 4.5, 5.5]


def test_registry_duplicates_do_not_multiply_rows(spark):
    df = vendor(spark, [("A", "2024-01-02", 1.0, "f", 1, datetime(2024, 1, 3))])
    registry = spark.createDataFrame(
        [(1, "A", "A"), (2, "A renamed", "A"), (3, "lower", "a")], "entry_no long, company_name string, stock_symbol string"
    )
    assert ops.restrict_to_registry(df, registry).count() == 1


def test_nan_close_becomes_null_in_bronze_rows(spark):
    df = ops.with_trading_date(vendor(spark, [("A", "2024-01-02", float("nan"), "f", 1, datetime(2024, 1, 3))]))
    row = ops.to_bronze_rows(ops.latest_landed(df), RUN).first()
    assert row.close_price is None and row.data_ingestion_timestamp == RUN
    assert row.date == date(2024, 1, 2)


def test_symbol_filter_reaches_the_scan(spark, sf001):
    from quotelake.sources.tables import read_table

    df = read_table(spark, sf001, "raw_stock_data").where(F.col("stock_symbol") == "KSTRB.XN")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(stock_symbol), EqualTo(stock_symbol,KSTRB.XN)]" in plan


def test_landing_scan_gets_the_earliest_start_as_a_literal_bound(spark, sf001):
    from quotelake.plans.bronze import earliest_start
    from quotelake.sources.tables import read_table

    registry = spark.createDataFrame([(1, "A Bank", "A"), (2, "B Bank", "B")], "entry_no long, company_name string, stock_symbol string")
    marks = spark.createDataFrame([("A", date(2024, 3, 1)), ("B", date(2023, 5, 2)), ("Z", date(2001, 1, 1))], "symbol string, latest_date date")
    assert earliest_start(registry, marks, date(2020, 1, 1)) == date(2023, 5, 2)
    newcomer = registry.unionByName(spark.createDataFrame([(3, "C Bank", "C")], registry.schema))
    assert earliest_start(newcomer, marks, date(2020, 1, 1)) == date(2020, 1, 1)

    bronze = read_table(spark, sf001, "raw_stock_data")
    rows = plan_batch(read_table(spark, sf001, "vendor_bars"), read_table(spark, sf001, "ticker_registry"), bronze, RUN).rows
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(vendor_date," in plan


def test_run_time_is_stamped_as_written_in_any_session_time_zone(spark):
    df = vendor(spark, [("A", "2024-01-02", 1.0, "f", 1, datetime(2024, 1, 3))])
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        tagged = ops.tag_lineage(df, RUN).first()
        batch = ops.to_bronze_rows(ops.latest_landed(ops.with_trading_date(df)), RUN).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert tagged.data_ingestion_timestamp == RUN
    assert batch.data_ingestion_timestamp == RUN and batch.date == date(2024, 1, 2)
