from datetime import date, datetime

from pyspark.sql import functions as F

from quotelake.functions import country_of
from quotelake.operators.clean import clean_bronze, dedupe_keep_last, fill_gaps, fill_volume, nan_as_null
from quotelake.operators.merge import first_registered_names, upsert_by_key, upsert_computed
from quotelake.plans.dimension import dimension_frame, new_dimension_rows
from quotelake.plans.incremental import fingerprints_of_latest
from quotelake.schemas import BRONZE_SCHEMA, STOCKS_SCHEMA

NAN = float("nan")


def bronze(spark, rows):
    full = []
    for d, sym, close, vol, ts in rows:
        full.append((d, sym, close, close, close, close, close, vol, ts))
    return spark.createDataFrame(full, BRONZE_SCHEMA)


TS = datetime(2024, 1, 1, 9, 0, 0)


def test_fill_forward_then_backward_in_date_order(spark):
    closes = [None, 10.0, None, NAN, 13.0, None]
    rows = [(date(2024, 1, i + 1), "S", c, 1, TS) for i, c in enumerate(closes)]
    df = bronze(spark, rows).orderBy(F.rand(1)).repartition(3)
    out = clean_bronze(df).orderBy("date").collect()
    assert [r.close_price for r in out] == [10.0, 10.0, 10.0, 10.0, 13.0, 13.0]


def test_all_null_column_stays_null_beside_complete_symbol(spark):
    rows = [(date(2024, 1, i + 1), "EMPTY", None, 1, TS) for i in range(3)]
    rows += [(date(2024, 1, i + 1), "FULL", 5.0 + i, 1, TS) for i in range(3)]
    out = {(r.stock_symbol, r.date): r.close_price for r in clean_bronze(bronze(spark, rows)).collect()}
    assert all(out[("EMPTY", date(2024, 1, i + 1))] is None for i in range(3))
    assert [out[("FULL", date(2024, 1, i + 1))] for i in range(3)] == [5.0, 6.0, 7.0]


def test_fill_volume(spark):
    rows = [(date(2024, 1, i + 1), "S", 1.0, v, TS) for i, v in enumerate([5, None, 7])]
    out = fill_volume(bronze(spark, rows)).orderBy("date").collect()
    assert [r.volume for r in out] == [5, 0, 7]


def test_dedupe_keeps_latest_arrival(spark):
    rows = [
        (date(2024, 1, 2), "S", 1.0, 10, datetime(2024, 1, 2, 9, 0)),
        (date(2024, 1, 2), "S", 2.0, 20, datetime(2024, 1, 2, 17, 0)),
        (date(2024, 1, 2), "S", 2.0, 20, datetime(2024, 1, 2, 17, 0)),  # whole repeat
        (date(2024, 1, 3), "S", NAN, None, datetime(2024, 1, 3, 9, 0)),
    ]
    out = dedupe_keep_last(bronze(spark, rows)).orderBy("date").collect()
    assert [(r.close_price, r.volume) for r in out][0] == (2.0, 20)
    assert len(out) == 2 and out[1].close_price != out[1].close_price  # NaN returned unchanged


def test_nan_as_null(spark):
    df = spark.createDataFrame([(1.0,), (NAN,), (None,)], "x double")
    assert [r.x for r in nan_as_null(df, ["x"]).collect()] == [1.0, None, None]


def test_upsert_replaces_whole_rows_and_is_idempotent(spark):
    schema = "date date, stock_symbol string, close_price double"
    target = spark.createDataFrame([(date(2024, 1, 1), "S", 10.0), (date(2024, 1, 2), "S", 11.0)], schema)
    updates = spark.createDataFrame([(date(2024, 1, 2), "S", None), (date(2024, 1, 3), "S", 12.0)], schema)
    once = upsert_by_key(target, updates)
    twice = upsert_by_key(once, updates)
    want = [(date(2024, 1, 1), "S", 10.0), (date(2024, 1, 2), "S", None), (date(2024, 1, 3), "S", 12.0)]
    assert sorted(tuple(r) for r in once.collect()) == want
    assert sorted(tuple(r) for r in twice.collect()) == want


def test_upsert_keeps_repeats_of_untouched_keys(spark):
    schema = "date date, stock_symbol string, close_price double"
    target = spark.createDataFrame([(date(2024, 1, 1), "S", 10.0)] * 2, schema)
    updates = spark.createDataFrame([(date(2024, 1, 3), "S", 12.0)], schema)
    assert upsert_by_key(target, updates).count() == 3


def test_country_rule_is_case_sensitive(spark):
    names = ["Arab Example Bank", "arab example bank", "ARAB Bank", "Arabiya Bank", "  Arab  spaced "]
    df = spark.createDataFrame([(n,) for n in names], "company_name string")
    got = [r.c for r in df.select(country_of("company_name").alias("c")).collect()]
    assert got == ["Jordan", "India", "India", "Jordan", "Jordan"]


def test_dimension_keeps_first_name_and_existing_rows(spark):
    registry = spark.createDataFrame(
        [(1, "Old Name Bank", "A.XN"), (5, "New Name Bank", "A.XN"), (3, "Arab Trust", "B.XJ"), (4, "Kept Bank", "C.XN")],
        "entry_no long, company_name string, stock_symbol string",
    )
    stocks = spark.createDataFrame([("C.XN", "Stored Name", "Banking", "India")], STOCKS_SCHEMA)
    firsts = {r.stock_symbol: r.company_name for r in first_registered_names(registry).collect()}
    assert firsts["A.XN"] == "Old Name Bank"
    new = {r.stock_symbol: tuple(r) for r in new_dimension_rows(registry, stocks).collect()}
    assert set(new) == {"A.XN", "B.XJ"}
    assert new["B.XJ"] == ("B.XJ", "Arab Trust", "Banking", "Jordan")
    dim = dimension_frame(registry, stocks)
    again = dimension_frame(registry, dim)
    assert sorted(map(tuple, dim.collect())) == sorted(map(tuple, again.collect()))
    assert ("C.XN", "Stored Name", "Banking", "India") in [tuple(r) for r in dim.collect()]


def test_fill_gaps_does_not_cross_symbols(spark):
    df = spark.createDataFrame(
        [(date(2024, 1, 1), "A", 1.0), (date(2024, 1, 2), "B", None), (date(2024, 1, 3), "A", None)],
        "date date, stock_symbol string, close_price double",
    )
    out = {(r.stock_symbol, r.date): r.close_price for r in fill_gaps(df, ["close_price"]).collect()}
    assert out[("B", date(2024, 1, 2))] is None
    assert out[("A", date(2024, 1, 3))] == 1.0


def test_silver_plan_combines_copies_before_shuffling(spark, sf001):
    from quotelake.plans.silver import silver_updates
    from quotelake.sources.tables import read_table

    df = silver_updates(read_table(spark, sf001, "raw_stock_data"), read_table(spark, sf001, "ticker_registry"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2  # by key for the dedupe, by symbol for the fills
    assert "partial_max" in plan  # copies of a key are combined before the first exchange
    assert "Python" not in plan


def test_one_shuffle_serves_the_merge_and_the_order_of_its_rows(spark):
    schema = "date date, stock_symbol string, v int"
    day = date(2026, 1, 5)
    old = spark.createDataFrame([(day, "A", 1), (day, "A", 1), (day, "B", 2), (None, "B", 3)], schema)
    new = spark.createDataFrame([(day, "B", None), (day, "C", 4)], schema)
    merged = upsert_computed(old, new, arrange_by=["stock_symbol", "date"])
    assert sorted(map(tuple, merged.collect()), key=str) == sorted(
        [(day, "A", 1), (day, "A", 1), (None, "B", 3), (day, "B", None), (day, "C", 4)], key=str
    )
    plan = merged._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1]
    assert plan.count("Exchange ") == 1


def test_fingerprints_tell_new_values_from_bars_that_only_arrived_again(spark):
    def digest(*rows):
        frame = spark.createDataFrame(
            [(date(2026, 1, day), "A", close, datetime(2026, 2, hour), "all") for day, close, hour in rows],
            "date date, stock_symbol string, close_price double, data_ingestion_timestamp timestamp, part string",
        )
        return [(r["rows"], r.digest) for r in fingerprints_of_latest(frame).collect()]

    first = digest((5, 1.0, 1), (6, 2.0, 1))
    assert first == digest((5, 1.0, 3), (6, 2.0, 3), (6, 2.0, 3), (6, 9.0, 2))
    assert first[0][0] == 2
    assert first != digest((5, 1.0, 1), (6, 2.5, 1))
    assert first != digest((5, 2.0, 1), (6, 1.0, 1))
