"""Loading the symbol dimension from the registry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions.attributes import country_of, sector_of
from quotelake.operators.merge import first_registered_names, insert_if_absent
from quotelake.schemas import STOCKS_COLUMNS, STOCKS_SCHEMA
from quotelake.sources.store import Commit, TableStore

STOCKS = "stocks"


def dimension_attributes(registry: DataFrame) -> DataFrame:
    """Each registry entry with its sector and country."""
    return registry.select(
        "entry_no",
        "company_name",
        sector_of().alias("sector"),
        country_of("company_name").alias("country"),
    )


def new_dimension_rows(registry: DataFrame, stocks: DataFrame) -> DataFrame:
    """Rows a dimension load adds: registered symbols missing from the dimension, under the
    name of their earliest entry (exactly as typed).  Existing symbols give no row."""
    first = first_registered_names(registry)
    rows = first.select(
        "stock_symbol",
        "company_name",
        sector_of().alias("sector"),
        country_of("company_name").alias("country"),
    )
    return insert_if_absent(stocks, rows).select(*STOCKS_COLUMNS)


def dimension_frame(registry: DataFrame, stocks: DataFrame) -> DataFrame:
    """The new dimension: every current row unchanged plus the new rows."""
    return stocks.select(*STOCKS_COLUMNS).unionByName(new_dimension_rows(registry, stocks))


def load_dimension(store: TableStore, registry: DataFrame, *, run_id: str | None = None) -> Commit:
    stocks = store.read(STOCKS, STOCKS_SCHEMA)
    return store.write(STOCKS, dimension_frame(registry, stocks), run_id=run_id, step="dimension")


def registry_frame(registry: DataFrame) -> DataFrame:
    """The registry's distinct symbols (a small frame reused by every layer job)."""
    return registry.select("stock_symbol").where(F.col("stock_symbol").isNotNull()).distinct()
