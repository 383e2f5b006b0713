import os
import tempfile
from datetime import date

import pytest
from pyspark.sql import functions as F

from quotelake.schemas import GOLD_SCHEMA
from quotelake.sources import fs
from quotelake.sources.lake import export_compatible, export_parquet, gathered, publish_lake, read_lake, with_text_dates
from quotelake.sources.store import TableStore


@pytest.fixture()
def root():
    return tempfile.mkdtemp(prefix="quotelake-store-")


def gold(spark, n=3, year=2024):
    rows = [(date(year, 1, i + 1), "S", 0.1, 1.0, 2.0, 0.3, 50.0, 0.01) for i in range(n)]
    return spark.createDataFrame(rows, GOLD_SCHEMA)


def test_versions_switch_only_after_a_complete_write(spark, root):
    store = TableStore(spark, root)
    store.write("t", gold(spark, 3))
    assert store.read("t").count() == 3
    failing = gold(spark, 5).withColumn("rsi", F.raise_error(F.lit("write fails half-way")).cast("double"))
    with pytest.raises(Exception):
        store.write("t", failing)
    assert store.read("t", GOLD_SCHEMA).count() == 3
    store.write("t", store.read("t").unionByName(gold(spark, 2, 2025)))
    assert store.read("t").count() == 5
    assert store.current("t").seq == 2


def test_missing_table_reads_empty_with_schema(spark, root):
    store = TableStore(spark, root)
    assert not store.exists("nothing")
    assert store.read("nothing", GOLD_SCHEMA).schema == GOLD_SCHEMA


def test_year_rewrite_keeps_other_years_files(spark, root):
    store = TableStore(spark, root)
    two_years = gold(spark, 3, 2023).unionByName(gold(spark, 3, 2024))
    store.write_years("t", two_years, [2023, 2024])
    before = dict(store.current("t").parts)
    store.write_years("t", gold(spark, 4, 2024), [2024])
    after = store.current("t").parts
    assert after["2023"] == before["2023"]
    assert after["2024"] != before["2024"]
    assert store.read("t", GOLD_SCHEMA).count() == 7


def test_uncommitted_version_is_invisible(spark, root):
    store = TableStore(spark, root)
    store.write("t", gold(spark, 3))
    gold(spark, 9).write.parquet(f"{store.table_dir('t')}/v99999999-cut-off")
    assert store.read("t").count() == 3


def test_export_skips_empty_table_and_keeps_earlier_copy(spark, root):
    first = export_parquet(gold(spark, 3), root, "gold_layer", "stock_analytics")
    assert (first.status, first.row_count) == ("written", 3)
    skipped = export_parquet(gold(spark, 0), root, "gold_layer", "stock_analytics")
    assert skipped.status == "skipped"
    assert read_lake(spark, root, "stock_analytics").count() == 3


def test_compatible_export_is_one_file_with_text_dates(spark, root):
    export_compatible(gold(spark, 3), root, "gold_layer", "stock_analytics")
    export_compatible(gold(spark, 4), root, "gold_layer", "stock_analytics")
    folder = os.path.join(root, "gold_layer", "stock_analytics")
    visible = [n for n in os.listdir(folder) if not n.startswith(("_", "."))]
    assert visible == ["data.parquet"]
    back = spark.read.parquet(os.path.join(folder, "data.parquet"))
    assert dict(back.dtypes)["date"] == "string" and back.count() == 4
    assert read_lake(spark, root, "stock_analytics").schema["date"].dataType.typeName() == "date"


def test_the_writer_of_a_single_file_reads_columns_not_shuffled_rows(spark, root):
    df = gold(spark, 5).repartition(3)
    rows = gathered(df, f"{root}/parts")
    assert "Exchange" not in rows._jdf.queryExecution().executedPlan().toString()
    assert rows.rdd.getNumPartitions() == 1
    assert sorted(rows.collect()) == sorted(with_text_dates(df).collect())
    export_compatible(df, root, "gold_layer", "stock_analytics")
    assert len(fs.list_names(spark, f"{root}/gold_layer")) == 1  # the parts are gone


def test_read_lake_accepts_text_dates(spark, root):
    df = gold(spark, 3)
    export_parquet(with_text_dates(df), root, "gold_layer", "stock_analytics")
    back = read_lake(spark, root, "stock_analytics", schema=GOLD_SCHEMA)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))


def test_publish_isolates_a_failed_table(spark, root):
    broken = gold(spark, 2).withColumn("rsi", F.raise_error(F.lit("cannot read")).cast("double"))
    results = publish_lake(spark, {"stocks": gold(spark, 2), "stock_analytics": broken, "raw_stock_data": gold(spark, 0)}, root)
    status = {r.table_name: r.status for r in results}
    assert status == {"stocks": "written", "stock_analytics": "failed", "raw_stock_data": "skipped"}


def test_published_single_files_leave_no_parts_behind(spark, root):
    tables = {"stock_analytics": gold(spark, 3), "processed_stock_prices": gold(spark, 2)}
    assert [r.status for r in publish_lake(spark, tables, root, single_files=True)] == ["written", "written"]
    for folder, table in (("gold_layer", "stock_analytics"), ("silver_layer", "processed_stock_prices")):
        assert fs.list_names(spark, f"{root}/{folder}") == [table]
        assert len(fs.data_files(spark, f"{root}/{folder}/{table}")) == 1


def test_fs_helpers(spark, root):
    path = f"{root}/x/file.txt"
    fs.mkdirs(spark, f"{root}/x")
    fs.write_text(spark, path, "hello")
    assert fs.read_text(spark, path) == "hello"
    assert fs.list_names(spark, f"{root}/x") == ["file.txt"]
    assert fs.list_names(spark, f"{root}/missing") == []
