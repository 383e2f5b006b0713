"""Shared pieces of the ready-to-run jobs: input tables, run time and scratch stores.

Each job takes a Spark session and the folder holding the input tables
(``<folder>/<table>.parquet``) and returns a DataFrame.  Jobs that write keep their
tables in a fresh folder under the session's shared checkpoint folder.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from quotelake.sources.store import TableStore
from quotelake.sources.tables import read_table, table_path
from quotelake.sources.workspace import new_run_folder

# Run time stamped on rows a job loads, fixed so that a rerun gives the same rows.
RUN_TS = datetime(2026, 7, 1, 6, 0, 0)
RUN_TS_SQL = "TIMESTAMP '2026-07-01 06:00:00'"
DEFAULT_START = date(2020, 1, 1)

LAYER_INPUTS = ["stocks", "raw_stock_data", "processed_stock_prices", "stock_analytics"]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def seeded_store(spark: SparkSession, folder: str, label: str, names: list[str] = LAYER_INPUTS) -> TableStore:
    """A fresh store whose tables start as the given input tables (registered, not copied)."""
    store = TableStore(spark, new_run_folder(spark, label))
    for name in names:
        store.adopt(name, table_path(folder, name), step="seed")
    return store
