"""Jobs over the dimension and the three layers: cleaning steps, merges, layer refreshes,
lake publication and the whole daily refresh."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.jobs.common import DEFAULT_START, RUN_TS, seeded_store, table
from quotelake.jobs.indicators import gold_sql
from quotelake.jobs.ingest import bronze_batch_sql, upsert_sql
from quotelake.operators.clean import (
    dedupe_keep_last,
    fill_gaps,
    fill_volume,
    forward_fill,
    nan_as_null,
)
from quotelake.operators.indicators import DEFAULT_PARAMS, IndicatorParams
from quotelake.operators.merge import upsert_by_key
from quotelake.plans.bronze import load_bronze, load_bronze_by_year
from quotelake.plans.dimension import (
    STOCKS,
    dimension_attributes,
    load_dimension,
    new_dimension_rows,
)
from quotelake.plans.gold import GOLD, refresh_gold
from quotelake.plans.incremental import refresh_gold_incremental, refresh_silver_incremental
from quotelake.plans.refresh import initialize_layers, refresh_all
from quotelake.plans.silver import SILVER, refresh_silver
from quotelake.schemas import (
    BRONZE_PRICE_COLUMNS,
    GOLD_SCHEMA,
    KEY,
    SILVER_COLUMNS,
    SILVER_SCHEMA,
    STOCKS_SCHEMA,
    TABLE_SCHEMAS,
)
from quotelake.sources import fs
from quotelake.sources.lake import export_compatible, export_parquet, publish_lake, read_lake, results_frame
from quotelake.sources.tables import table_path
from quotelake.sources.workspace import new_run_folder


def _bronze(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "raw_stock_data")


def latest_bronze_rows(spark: SparkSession, folder: str) -> DataFrame:
    """One bronze row per key, the last arrival winning."""
    return dedupe_keep_last(_bronze(spark, folder))


def _clean_input(spark: SparkSession, folder: str) -> DataFrame:
    latest = nan_as_null(dedupe_keep_last(_bronze(spark, folder)), BRONZE_PRICE_COLUMNS)
    return latest.select("date", "stock_symbol", *BRONZE_PRICE_COLUMNS)


def forward_filled_prices(spark: SparkSession, folder: str) -> DataFrame:
    return forward_fill(_clean_input(spark, folder), BRONZE_PRICE_COLUMNS)


def gap_filled_prices(spark: SparkSession, folder: str) -> DataFrame:
    return fill_gaps(_clean_input(spark, folder), BRONZE_PRICE_COLUMNS)


def filled_volumes(spark: SparkSession, folder: str) -> DataFrame:
    return fill_volume(_bronze(spark, folder)).select("date", "stock_symbol", "data_ingestion_timestamp", "volume")


def bronze_rows(spark: SparkSession, folder: str, symbol: str | None = None) -> DataFrame:
    """A layer read whole, or for one symbol (exact match); the filter reaches the scan."""
    df = _bronze(spark, folder)
    return df if symbol is None else df.where(F.col("stock_symbol") == F.lit(symbol))


def silver_upserted_with_latest_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Merges the latest bronze rows (silver columns, no filling) into silver by key and
    writes the merged table as a new version."""
    updates = nan_as_null(dedupe_keep_last(_bronze(spark, folder)), BRONZE_PRICE_COLUMNS).select(*SILVER_COLUMNS)
    store = seeded_store(spark, folder, "upsert", [SILVER])
    merged = upsert_by_key(store.read(SILVER, SILVER_SCHEMA), updates, KEY)
    store.write(SILVER, merged)
    return store.read(SILVER, SILVER_SCHEMA)


def registry_attributes(spark: SparkSession, folder: str) -> DataFrame:
    return dimension_attributes(table(spark, folder, "ticker_registry"))


def missing_dimension_rows(spark: SparkSession, folder: str) -> DataFrame:
    return new_dimension_rows(table(spark, folder, "ticker_registry"), table(spark, folder, "stocks"))


def dimension_after_load(spark: SparkSession, folder: str) -> DataFrame:
    store = seeded_store(spark, folder, "dimension", [STOCKS])
    load_dimension(store, table(spark, folder, "ticker_registry"))
    return store.read(STOCKS, STOCKS_SCHEMA)


def silver_after_refresh(spark: SparkSession, folder: str) -> DataFrame:
    store = seeded_store(spark, folder, "silver", ["raw_stock_data", SILVER])
    refresh_silver(store, table(spark, folder, "ticker_registry"))
    return store.read(SILVER, SILVER_SCHEMA)


def silver_after_incremental_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Silver after a first incremental refresh, which has no earlier state to go on from."""
    store = seeded_store(spark, folder, "silver-incremental", ["raw_stock_data", SILVER])
    refresh_silver_incremental(store, table(spark, folder, "ticker_registry"))
    return store.read(SILVER, SILVER_SCHEMA)


def gold_after_incremental_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Gold after a first incremental refresh, which has no earlier state to go on from."""
    store = seeded_store(spark, folder, "gold-incremental", [SILVER, GOLD])
    refresh_gold_incremental(store, table(spark, folder, "ticker_registry"))
    return store.read(GOLD, GOLD_SCHEMA)


def gold_after_refresh(spark: SparkSession, folder: str, params: IndicatorParams = DEFAULT_PARAMS) -> DataFrame:
    store = seeded_store(spark, folder, "gold", [SILVER, GOLD])
    refresh_gold(store, table(spark, folder, "ticker_registry"), params)
    return store.read(GOLD, GOLD_SCHEMA)


def gold_after_second_day(spark: SparkSession, folder: str) -> DataFrame:
    """Gold after two days: a first refresh of silver and gold, then a day with newly landed bars,
    on which gold is recomputed from each symbol's first changed date only."""
    store = seeded_store(spark, folder, "second-day", ["raw_stock_data", SILVER, GOLD])
    registry = table(spark, folder, "ticker_registry")
    refresh_silver_incremental(store, registry)
    refresh_gold_incremental(store, registry)
    load_bronze_by_year(store, table(spark, folder, "vendor_bars"), registry, RUN_TS)
    refresh_silver_incremental(store, registry)
    refresh_gold_incremental(store, registry)
    return store.read(GOLD, GOLD_SCHEMA)


def gold_after_late_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Gold after late corrections and missed deliveries were brought into bronze and silver.

    Rejected symbols are reported in the store's ``quarantine`` table."""
    store = seeded_store(spark, folder, "late-corrections", ["raw_stock_data", SILVER, GOLD])
    registry = table(spark, folder, "ticker_registry")
    load_bronze(store, table(spark, folder, "vendor_bars"), registry, RUN_TS, late_rows=True)
    refresh_silver(store, registry)
    refresh_gold(store, registry)
    return store.read(GOLD, GOLD_SCHEMA)


def layers_initialized(spark: SparkSession, folder: str) -> DataFrame:
    """Creates missing layer tables; the store starts with the tables present in ``folder``."""
    present = [n for n in TABLE_SCHEMAS if fs.exists(spark, table_path(folder, n))]
    store = seeded_store(spark, folder, "initialize", present)
    return initialize_layers(store)


def gold_exported(spark: SparkSession, folder: str) -> DataFrame:
    """Exports gold to a lake path (skipped when empty) and reads it back."""
    root = new_run_folder(spark, "export")
    export_parquet(table(spark, folder, GOLD), root, "gold_layer", GOLD)
    return read_lake(spark, root, GOLD, schema=GOLD_SCHEMA)


def bronze_exported_compatible(spark: SparkSession, folder: str) -> DataFrame:
    """Exports bronze as one ``data.parquet`` with text dates and reads the file back."""
    root = new_run_folder(spark, "export-compatible")
    export_compatible(_bronze(spark, folder), root, "bronze_layer", "raw_stock_data")
    return spark.read.parquet(f"{root}/bronze_layer/raw_stock_data/data.parquet")


def lake_published(spark: SparkSession, folder: str) -> DataFrame:
    root = new_run_folder(spark, "lake")
    tables = {n: table(spark, folder, n) for n in ["stocks", "raw_stock_data", SILVER, GOLD]}
    return results_frame(spark, publish_lake(spark, tables, root))


def daily_refresh(spark: SparkSession, folder: str, run_ts: datetime = RUN_TS) -> DataFrame:
    """The whole daily refresh over the given tables; returns the publication report."""
    store = seeded_store(spark, folder, "refresh", ["stocks", "raw_stock_data", SILVER, GOLD])
    lake = new_run_folder(spark, "refresh-lake")
    result = refresh_all(
        spark,
        store,
        table(spark, folder, "ticker_registry"),
        table(spark, folder, "vendor_bars"),
        lake,
        run_ts,
        DEFAULT_START,
    )
    return result.published


# ---------------------------------------------------------------------------------------
# The same results in DuckDB SQL over the input tables.
# ---------------------------------------------------------------------------------------


def _nn(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


def latest_bronze_sql(bronze: str = "raw_stock_data", where: str = "") -> str:
    return f"""SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY date, stock_symbol ORDER BY data_ingestion_timestamp DESC) AS rn
  FROM {bronze} {where}) WHERE rn = 1"""


DEDUPE_SQL = latest_bronze_sql()

_CLEAN_INPUT_SQL = (
    "WITH d AS ("
    + latest_bronze_sql()
    + "),\nc AS (SELECT date, stock_symbol, "
    + ", ".join(f"{_nn(c)} AS {c}" for c in BRONZE_PRICE_COLUMNS)
    + " FROM d)"
)

_UP = "(PARTITION BY stock_symbol ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
_ALL = "(PARTITION BY stock_symbol ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"

FORWARD_FILL_SQL = (
    _CLEAN_INPUT_SQL
    + "\nSELECT date, stock_symbol, "
    + ", ".join(f"last_value({c} IGNORE NULLS) OVER {_UP} AS {c}" for c in BRONZE_PRICE_COLUMNS)
    + " FROM c"
)

BACKWARD_FILL_SQL = (
    _CLEAN_INPUT_SQL
    + "\nSELECT date, stock_symbol, "
    + ", ".join(
        f"coalesce(last_value({c} IGNORE NULLS) OVER {_UP}, first_value({c} IGNORE NULLS) OVER {_ALL}) AS {c}"
        for c in BRONZE_PRICE_COLUMNS
    )
    + " FROM c"
)

FILL_VOLUME_SQL = """
SELECT date, stock_symbol, data_ingestion_timestamp, coalesce(volume, 0) AS volume FROM raw_stock_data"""

SCAN_LAYER_SQL = "SELECT * FROM raw_stock_data"

UPSERT_SQL = (
    "WITH d AS ("
    + latest_bronze_sql()
    + "),\nu AS (SELECT date, stock_symbol, "
    + ", ".join(f"{_nn(c)} AS {c}" for c in ["open_price", "high_price", "low_price", "close_price"])
    + ", volume FROM d)\n"
    + upsert_sql("processed_stock_prices", "u")
)


def silver_updates_sql(bronze: str = "raw_stock_data") -> str:
    """Cleaned silver rows of registered symbols, as one SELECT."""
    prices = ["open_price", "high_price", "low_price", "close_price"]
    reg = "WHERE stock_symbol IN (SELECT stock_symbol FROM ticker_registry)"
    return (
        "WITH d AS ("
        + latest_bronze_sql(bronze, reg)
        + "),\nc AS (SELECT date, stock_symbol, "
        + ", ".join(f"{_nn(c)} AS {c}" for c in prices)
        + ", volume FROM d)\nSELECT date, stock_symbol, "
        + ", ".join(
            f"coalesce(last_value({c} IGNORE NULLS) OVER {_UP}, first_value({c} IGNORE NULLS) OVER {_ALL}) AS {c}"
            for c in prices
        )
        + ", coalesce(volume, 0) AS volume FROM c"
    )


def silver_refresh_sql(bronze: str = "raw_stock_data", silver: str = "processed_stock_prices") -> str:
    return f"WITH su AS ({silver_updates_sql(bronze)})\n" + upsert_sql(silver, "su")


def gold_refresh_sql(silver: str = "processed_stock_prices", gold: str = "stock_analytics") -> str:
    source = f"(SELECT * FROM {silver} WHERE stock_symbol IN (SELECT stock_symbol FROM ticker_registry))"
    return f"WITH gu AS ({gold_sql(source=source)})\n" + upsert_sql(gold, "gu")


SILVER_REFRESH_SQL = silver_refresh_sql()
SILVER_INCREMENTAL_SQL = SILVER_REFRESH_SQL
GOLD_REFRESH_SQL = gold_refresh_sql()
GOLD_INCREMENTAL_SQL = GOLD_REFRESH_SQL

_FIRST_NAMES_SQL = """
f AS (SELECT stock_symbol, arg_min(company_name, entry_no) AS company_name FROM ticker_registry GROUP BY 1),
n AS (SELECT stock_symbol, company_name, 'Banking' AS sector,
             CASE WHEN contains(company_name, 'Arab') THEN 'Jordan' ELSE 'India' END AS country
      FROM f WHERE stock_symbol NOT IN (SELECT stock_symbol FROM stocks))"""

INSERT_IF_ABSENT_SQL = "WITH" + _FIRST_NAMES_SQL + "\nSELECT * FROM n"

DIMENSION_LOAD_SQL = "WITH" + _FIRST_NAMES_SQL + "\nSELECT * FROM stocks UNION ALL SELECT * FROM n"

DIMENSION_ATTRIBUTES_SQL = """
SELECT entry_no, company_name, 'Banking' AS sector,
       CASE WHEN contains(company_name, 'Arab') THEN 'Jordan' ELSE 'India' END AS country
FROM ticker_registry"""


def _init_row(name: str) -> str:
    cols = ", ".join(f"'{c}'" for c in TABLE_SCHEMAS[name].fieldNames())
    return f"SELECT '{name}' AS table_name, [{cols}] AS column_names, (SELECT count(*) FROM {name}) AS row_count"


INITIALIZE_SQL = "\nUNION ALL ".join(_init_row(n) for n in TABLE_SCHEMAS)

EXPORT_PARQUET_SQL = "SELECT * FROM stock_analytics"

EXPORT_COMPATIBLE_SQL = """
SELECT strftime(date, '%Y-%m-%d') AS date, stock_symbol, open_price, high_price, low_price, close_price,
       adjusted_close, volume, strftime(data_ingestion_timestamp, '%Y-%m-%d %H:%M:%S') AS data_ingestion_timestamp
FROM raw_stock_data"""

_FOLDERS = {
    "stocks": "dimensions",
    "raw_stock_data": "bronze_layer",
    "processed_stock_prices": "silver_layer",
    "stock_analytics": "gold_layer",
}


def publish_status_sql(relations: dict[str, str]) -> str:
    """Publication report of the given relations (table name -> relation)."""
    rows = []
    for name, rel in relations.items():
        n = f"(SELECT count(*) FROM {rel})"
        rows.append(
            f"SELECT '{name}' AS table_name, '{_FOLDERS[name]}' AS folder, "
            f"CASE WHEN {n} > 0 THEN {n} END AS row_count, "
            f"CASE WHEN {n} > 0 THEN 'written' ELSE 'skipped' END AS status"
        )
    return "\nUNION ALL ".join(rows)


GOLD_SECOND_DAY_SQL = (
    "WITH s0 AS ("
    + silver_refresh_sql()
    + "),\ng0 AS ("
    + gold_refresh_sql("s0")
    + "),\nnb AS (WITH "
    + bronze_batch_sql()
    + "\n"
    + upsert_sql("raw_stock_data", "batch")
    + "),\ns1 AS ("
    + silver_refresh_sql("nb", "s0")
    + ")\n"
    + gold_refresh_sql("s1", "g0").replace("WITH gu AS", "SELECT * FROM (WITH gu AS", 1)
    + ")"
)

PUBLISH_LAKE_SQL = publish_status_sql({n: n for n in _FOLDERS})

REFRESH_ALL_SQL = (
    "WITH\nnd AS ("
    + DIMENSION_LOAD_SQL
    + "),\nnb AS (WITH "
    + bronze_batch_sql()
    + "\n"
    + upsert_sql("raw_stock_data", "batch")
    + "),\nns AS ("
    + silver_refresh_sql("nb", "processed_stock_prices")
    + "),\nng AS ("
    + gold_refresh_sql("ns", "stock_analytics")
    + ")\n"
    + publish_status_sql(
        {"stocks": "nd", "raw_stock_data": "nb", "processed_stock_prices": "ns", "stock_analytics": "ng"}
    )
)
