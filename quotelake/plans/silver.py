"""Cleaning the full bronze history of registered symbols into silver."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quotelake.operators.clean import clean_bronze
from quotelake.operators.merge import upsert_computed
from quotelake.schemas import BRONZE_SCHEMA, KEY, SILVER_SCHEMA
from quotelake.sources.store import Commit, TableStore

SILVER = "processed_stock_prices"


def registered_bronze(bronze: DataFrame, registry: DataFrame) -> DataFrame:
    """Bronze rows of registered symbols only (exact match)."""
    return bronze.join(registry.select("stock_symbol"), "stock_symbol", "left_semi")


def silver_updates(bronze: DataFrame, registry: DataFrame) -> DataFrame:
    """The silver rows a refresh recomputes: one per bronze key of a registered symbol."""
    return clean_bronze(registered_bronze(bronze, registry))


def refresh_silver_frame(bronze: DataFrame, registry: DataFrame, silver: DataFrame) -> DataFrame:
    """New silver: current rows whose key is not recomputed, plus the recomputed rows.
    Dropped symbols keep their rows."""
    return upsert_computed(silver, silver_updates(bronze, registry), KEY)


def refresh_silver(store: TableStore, registry: DataFrame, *, run_id: str | None = None) -> Commit:
    """Writes the refreshed silver as a new version, clustered by symbol, sorted by date."""
    bronze = store.read("raw_stock_data", BRONZE_SCHEMA)
    silver = store.read(SILVER, SILVER_SCHEMA)
    return store.write(
        SILVER, refresh_silver_frame(bronze, registry, silver), run_id=run_id, step="silver", cluster_by=["stock_symbol"], sort_by=KEY[::-1]
    )
