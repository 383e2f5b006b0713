"""The daily refresh: layers, dimension, bronze load, silver, gold and lake publication.

Every step writes a new table version and switches to it only once it is complete, so a
reader never sees a partial table.  Each commit records the run and the step that wrote
it.  Starting the refresh again with the same run time after a stop skips the steps whose
commit is already in place and redoes the rest, so the tables end as one uninterrupted run
would leave them and no step is applied twice.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from quotelake.operators.indicators import DEFAULT_PARAMS, IndicatorParams
from quotelake.operators.ingest import DEFAULT_START
from quotelake.plans.bronze import QUARANTINE, load_bronze, load_bronze_by_year
from quotelake.plans.dimension import load_dimension
from quotelake.plans.gold import refresh_gold
from quotelake.plans.incremental import refresh_gold_incremental, refresh_silver_incremental
from quotelake.plans.silver import refresh_silver
from quotelake.schemas import LAKE_FOLDERS, TABLE_SCHEMAS
from quotelake.sources.lake import ExportResult, publish_lake, published_by, results_frame
from quotelake.sources.store import TableStore

LAYER_TABLES = ["stocks", "raw_stock_data", "processed_stock_prices", "stock_analytics"]

INIT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("column_names", T.ArrayType(T.StringType())),
        T.StructField("row_count", T.LongType()),
    ]
)


def ensure_layers(store: TableStore, *, run_id: str | None = None) -> list[str]:
    """Creates each missing table empty with its fixed schema; returns the created names."""
    created = []
    for name in LAYER_TABLES:
        if not store.exists(name):
            schema = TABLE_SCHEMAS[name]
            store.write(name, store.spark.createDataFrame([], schema), run_id=run_id, step="initialize")
            created.append(name)
    return created


def initialize_layers(store: TableStore, *, run_id: str | None = None) -> DataFrame:
    """Creates each missing table empty with its fixed schema; existing tables are untouched.

    Returns one row per table: table_name, column_names, row_count.
    """
    created = ensure_layers(store, run_id=run_id)
    rows = []
    for name in LAYER_TABLES:
        schema = TABLE_SCHEMAS[name]
        count = 0 if name in created else store.read(name, schema).count()
        rows.append((name, schema.fieldNames(), count))
    return store.spark.createDataFrame(rows, INIT_SCHEMA)


def run_id_for(run_ts: datetime) -> str:
    return "refresh-" + run_ts.strftime("%Y%m%dT%H%M%S")


@dataclass
class RefreshResult:
    published: DataFrame
    rejected: DataFrame  # quarantined landed rows of this run
    steps_run: list[str]


def _done(store: TableStore, table: str, run_id: str, step: str) -> bool:
    c = store.current(table)
    return c is not None and c.run_id == run_id and c.step == step


def refresh_all(
    spark: SparkSession,
    store: TableStore,
    registry: DataFrame,
    vendor: DataFrame,
    lake_root: str,
    run_ts: datetime,
    default_start: date = DEFAULT_START,
    params: IndicatorParams = DEFAULT_PARAMS,
    *,
    incremental: bool = True,
    after_step: Callable[[str], None] | None = None,
) -> RefreshResult:
    """Runs (or resumes) the whole refresh for ``run_ts``.

    With ``incremental`` (the default) bronze is kept by calendar year and a load rewrites
    only the years it touches, and silver and gold recompute only the symbols whose input
    changed; the tables equal those of full recomputation.  ``incremental=False`` rewrites
    bronze whole and recomputes silver and gold for every registered symbol.
    ``after_step`` is called with each step's name once its commit is in place, e.g. to
    report progress.
    """
    run_id = run_id_for(run_ts)
    ran: list[str] = []

    def done(step: str) -> None:
        ran.append(step)
        if after_step is not None:
            after_step(step)

    ensure_layers(store, run_id=run_id)
    done("initialize")
    if not _done(store, "stocks", run_id, "dimension"):
        load_dimension(store, registry, run_id=run_id)
    done("dimension")
    if not _done(store, "raw_stock_data", run_id, "bronze"):
        load = load_bronze_by_year if incremental else load_bronze
        load(store, vendor, registry, run_ts, default_start, run_id=run_id)
    done("bronze")
    if not _done(store, "processed_stock_prices", run_id, "silver"):
        if incremental:
            refresh_silver_incremental(store, registry, run_id=run_id)
        else:
            refresh_silver(store, registry, run_id=run_id)
    done("silver")
    if not _done(store, "stock_analytics", run_id, "gold"):
        if incremental:
            refresh_gold_incremental(store, registry, params, run_id=run_id)
        else:
            refresh_gold(store, registry, params, run_id=run_id)
    done("gold")

    pending: dict[str, DataFrame] = {}
    done_before: dict[str, ExportResult] = {}
    for name in LAYER_TABLES:
        folder = LAKE_FOLDERS[name]
        before = published_by(spark, lake_root, folder, name, run_id)
        if before is not None:
            done_before[name] = before
        else:
            pending[name] = store.read(name, TABLE_SCHEMAS[name])
    published = {r.table_name: r for r in publish_lake(spark, pending, lake_root, run_id=run_id)}
    results: list[ExportResult] = []
    for name in LAYER_TABLES:
        results.append(done_before.get(name) or published[name])
        done(f"publish:{name}")
    rejected = store.read(QUARANTINE) if store.exists(QUARANTINE) else spark.createDataFrame([], "symbol string")
    return RefreshResult(results_frame(spark, results), rejected, ran)
